"""Command line: the jobs a scheduler runs.

    python -m filinglens daily-run --pages P --history H --marker M --digest D --as-of 2025-03-06
    python -m filinglens digest --history H --digest D --as-of 2025-03-06
    python -m filinglens backfill --pages P --history H --marker M --digest D
    python -m filinglens stream --source 'landing/*' --root R
    python -m filinglens load-archive --rows S --history H --quarantine Q

Each prints one JSON line describing what it did. The exit code is 1 if the
daily run refused its batch, else 0. The Spark master and all
other settings come from spark-submit or the environment.
"""

from __future__ import annotations

import argparse
import json
import sys

from filinglens.operators import messages
from filinglens.session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="filinglens")
    sub = parser.add_subparsers(dest="command", required=True)

    def store_args(p):
        p.add_argument("--pages", required=True, help="landed pages (Parquet)")
        p.add_argument("--history", required=True, help="trade history (Parquet, by day)")
        p.add_argument("--marker", required=True, help="load marker (Parquet, one row)")
        p.add_argument("--digest", required=True, help="digest table (Parquet, by day)")
        p.add_argument("--base", default=messages.DEFAULT_BASE, help="site root of links")
        p.add_argument("--label", default=messages.DEFAULT_LABEL, help="screener link text")

    daily = sub.add_parser("daily-run", help="ingest, store and report one run date")
    store_args(daily)
    daily.add_argument("--as-of", required=True, help="run date, YYYY-MM-DD")
    digest = sub.add_parser("digest", help="write a run date's messages from the stored history")
    digest.add_argument("--history", required=True)
    digest.add_argument("--digest", required=True)
    digest.add_argument("--base", default=messages.DEFAULT_BASE, help="site root of links")
    digest.add_argument("--label", default=messages.DEFAULT_LABEL, help="screener link text")
    digest.add_argument("--as-of", required=True, help="run date, YYYY-MM-DD")
    store_args(sub.add_parser("backfill", help="the daily job for every run date"))

    stream = sub.add_parser("stream", help="process newly landed pages, then stop")
    stream.add_argument("--source", required=True, help="folder or glob of landed pages")
    stream.add_argument("--root", required=True, help="folder of the stream's tables")
    stream.add_argument("--max-files-per-trigger", type=int, default=None)

    archive = sub.add_parser("load-archive", help="load an older scraper's rows")
    archive.add_argument("--rows", required=True, help="scraped rows (Parquet)")
    archive.add_argument("--history", required=True)
    archive.add_argument("--quarantine", required=True)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"filinglens-{args.command}")
    from filinglens import schema
    from filinglens.plans import archive, load
    from filinglens.sources.pages import read_feed_pages
    from filinglens.streaming.page_stream import StreamPaths, run_page_stream

    refused = False
    if args.command == "daily-run":
        result = load.daily_run(spark, read_feed_pages(spark, args.pages), args.history,
                                args.marker, args.digest, args.as_of, args.base, args.label)
        report = {"as_of": str(result.outcome.as_of), "status": result.outcome.status,
                  "rows": result.outcome.rows, "marker": str(result.outcome.marker)}
        refused = result.outcome.refused
    elif args.command == "digest":
        load.publish_digest(spark, args.history, args.digest, args.as_of, args.base, args.label)
        report = {"as_of": args.as_of}
    elif args.command == "backfill":
        result = load.backfill(spark, read_feed_pages(spark, args.pages), args.history,
                               args.marker, args.digest, args.base, args.label)
        counts = result.statuses.groupBy("status").count().collect()
        report = {"statuses": {r["status"]: r["count"] for r in counts},
                  "marker": str(result.marker)}
    elif args.command == "stream":
        stored = run_page_stream(spark, args.source, StreamPaths.under(args.root),
                                 max_files_per_trigger=args.max_files_per_trigger)
        report = {"stored_rows": stored.count()}
    else:
        rows = spark.read.schema(schema.SCRAPED_ROWS).parquet(args.rows)
        result = archive.load_scraped_archive(spark, rows, args.history, args.quarantine)
        counts = result.decisions.groupBy("status").count().collect()
        report = {"run_dates": {r["status"]: r["count"] for r in counts}}
    print(json.dumps({"command": args.command, **report}))
    return int(refused)


if __name__ == "__main__":
    sys.exit(main())
