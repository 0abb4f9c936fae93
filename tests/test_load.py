"""Loading batches into the history: marker rules, reruns, backfill and the page stream."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from filinglens import schema
from filinglens.plans import load
from filinglens.session import scratch_path
from filinglens.sources import history
from filinglens.streaming.page_stream import StreamPaths, run_page_stream
from filinglens.plans.ingest import ingest_last_day
from tests.builders import GOOD_CELLS, GOOD_HREF, page_html, pages_frame, stored_trades, utc

AS_OF = dt.date(2024, 6, 26)
REPORT_DAY = dt.date(2024, 6, 25)


def batch_filed_on(spark, days, ticker="AAA"):
    rows = [(ticker, "Doe & Co", "CEO", dt.datetime(2024, 6, 20), "Buy", 12.5, 1000, 12500,
             250000, dt.datetime(d.year, d.month, d.day, 10, 0), GOOD_HREF) for d in days]
    return spark.createDataFrame(rows, schema.TRADES)


def new_store(spark, marker):
    root = scratch_path(spark, "test-store")
    if marker is not None:
        history.write_load_marker(spark, f"{root}/marker", marker)
    return f"{root}/history", f"{root}/marker"


@pytest.mark.parametrize("marker,days,ticker,status,after", [
    (dt.date(2024, 3, 18), [REPORT_DAY], "AAA", load.STORED, REPORT_DAY),
    (dt.date(2024, 6, 24), [], "AAA", load.EMPTY, dt.date(2024, 6, 24)),
    (REPORT_DAY, [REPORT_DAY], "AAA", load.REFUSED_LOADED, REPORT_DAY),
    (dt.date(2024, 6, 24), [dt.date(2024, 6, 24), REPORT_DAY], "AAA", load.REFUSED_LOADED,
     dt.date(2024, 6, 24)),
    (dt.date(2024, 6, 24), [dt.date(2024, 6, 20)], "AAA", load.STORED, REPORT_DAY),
    (dt.date(2024, 6, 24), [REPORT_DAY], "T" * 21, load.REFUSED_CONSTRAINT, dt.date(2024, 6, 24)),
    (None, [REPORT_DAY], "AAA", load.STORED, REPORT_DAY),
])
def test_marker_rules(spark, marker, days, ticker, status, after):
    history_path, marker_path = new_store(spark, marker)
    outcome = load.load_batch(spark, batch_filed_on(spark, days, ticker), history_path,
                              marker_path, AS_OF, replace_day=False)
    assert outcome.status == status
    assert history.marker_day(spark, marker_path, AS_OF) == after
    stored = (history.scan_transactions(spark, history_path).count()
              if status == load.STORED else 0)
    assert stored == (len(days) if status == load.STORED else 0)


def pages_for(run_dates, broken=(), one_feed=()):
    """Buy and sale pages for each run date, listing trades filed the day before."""
    pages, page_id = [], 1
    for day in run_dates:
        filed = (day - dt.timedelta(days=1)).strftime("%b %d") + " 10:00 AM"
        for tc, side in (("1", "Buy"), ("2", "Sale")):
            if day in one_feed and tc == "2":
                continue
            cells = list(GOOD_CELLS)
            cells[0] = ("X" * 21) if day in broken else f"T{day.day:02d}{side[0]}"
            cells[4], cells[9] = side, filed
            other = list(cells)
            other[0] = "ZZZ"
            html = page_html([(cells, GOOD_HREF), (other, GOOD_HREF)])
            pages.append((page_id, f"https://markets.example/insidertrading.ashx?tc={tc}", html,
                          utc(day.year, day.month, day.day, 5, page_id % 60)))
            page_id += 1
    return pages


RUN_DATES = [dt.date(2024, 6, d) for d in (20, 21, 22, 23, 24, 26)]


def initial_history(spark):
    rows = [("OLD", "CEO", "Buy", 5, utc(2024, 6, d, 9, 0)) for d in (19, 20, 22, 25)]
    return stored_trades(spark, rows)


def store_with(spark, trades, marker):
    history_path, marker_path = new_store(spark, marker)
    history.write_history(trades, history_path)
    return history_path, marker_path


def stored_content(spark, path):
    rows = history.scan_transactions(spark, path).drop("id").collect()
    return sorted(tuple(r) for r in rows)


@pytest.mark.parametrize("marker", [dt.date(2024, 6, 19), dt.date(2024, 6, 20), None])
def test_backfill_equals_daily_runs_in_order(spark, marker):
    pages = pages_frame(spark, pages_for(RUN_DATES, broken={dt.date(2024, 6, 23)},
                                         one_feed={dt.date(2024, 6, 22)}))
    start = initial_history(spark)
    seq_history, seq_marker = store_with(spark, start, marker)
    seq_digest = scratch_path(spark, "test-digest")
    expected = []
    for day in RUN_DATES:
        result = load.daily_run(spark, pages, seq_history, seq_marker, seq_digest, day)
        expected += [tuple(r) for r in result.digest.collect()]
    bf_history, bf_marker = store_with(spark, start, marker)
    result = load.backfill(spark, pages, bf_history, bf_marker, scratch_path(spark, "test-bf"))
    assert sorted(tuple(r) for r in result.digest.collect()) == sorted(expected)
    assert stored_content(spark, bf_history) == stored_content(spark, seq_history)
    assert (history.stored_marker(spark, bf_marker) == history.stored_marker(spark, seq_marker))
    statuses = {r.as_of: r.status for r in result.statuses.collect()}
    assert statuses[dt.date(2024, 6, 22)] == load.EMPTY
    assert statuses[dt.date(2024, 6, 23)] == load.REFUSED_CONSTRAINT
    if marker == dt.date(2024, 6, 19):
        # the first run date reports the marker's day
        assert statuses[dt.date(2024, 6, 20)] == load.REFUSED_LOADED
    if marker == dt.date(2024, 6, 20):
        # the marker's day comes next, but the first run date already moved the marker
        assert statuses[dt.date(2024, 6, 21)] == load.STORED


def test_daily_run_twice_changes_nothing(spark):
    pages = pages_frame(spark, pages_for([AS_OF]))
    history_path, marker_path = store_with(spark, initial_history(spark), dt.date(2024, 6, 1))
    digest_path = scratch_path(spark, "test-digest")
    first = load.daily_run(spark, pages, history_path, marker_path, digest_path, AS_OF)
    first_digest = sorted(tuple(r) for r in first.digest.collect())
    content = stored_content(spark, history_path)
    # the report day's old row is replaced by the batch
    assert [r for r in content if r[-1] == REPORT_DAY and r[0] == "OLD"] == []
    second = load.daily_run(spark, pages, history_path, marker_path, digest_path, AS_OF)
    assert second.outcome.status == load.REFUSED_LOADED
    assert stored_content(spark, history_path) == content
    assert sorted(tuple(r) for r in load.read_digest(spark, digest_path).collect()) == first_digest


def test_page_stream_restarts_and_matches_day_by_day_ingest(spark):
    all_pages = pages_for(RUN_DATES, one_feed={dt.date(2024, 6, 22)})
    # later snapshots of one run date that list nothing (error pages)
    for page_id, tc in ((98, "1"), (99, "2")):
        all_pages.append((page_id, f"https://markets.example/insidertrading.ashx?tc={tc}",
                          "<html><p>Too many requests.</p></html>", utc(2024, 6, 24, 7, 0)))
    source = scratch_path(spark, "test-landing")
    paths = StreamPaths.under(scratch_path(spark, "test-stream"))
    # pages land out of order, a date's feeds in different files, in two sessions of the stream
    order = [5, 0, 3, 10, 1, 2, 7, 4, 6, 8, 9, 11]
    for step, chunk in enumerate([order[:5], order[5:]]):
        for n in chunk:
            frame = pages_frame(spark, [all_pages[n]])
            frame.coalesce(1).write.mode("overwrite").parquet(f"{source}/part-{n:03d}")
        run_page_stream(spark, f"{source}/*", paths, max_files_per_trigger=2)
    before = run_page_stream(spark, f"{source}/*", paths).collect()
    assert [r for r in before if r.as_of == dt.date(2024, 6, 24)]
    frame = pages_frame(spark, all_pages[-2:])
    frame.coalesce(1).write.mode("overwrite").parquet(f"{source}/part-099")
    got = run_page_stream(spark, f"{source}/*", paths).collect()
    pages = pages_frame(spark, all_pages)
    expected = []
    for day in RUN_DATES:
        expected += [(day, *tuple(r)) for r in ingest_last_day(pages, day).collect()]
    assert sorted(tuple(r) for r in got) == sorted(expected)
    assert not [r for r in got if r.as_of == dt.date(2024, 6, 24)]
    assert len(glob.glob(os.path.join(paths.checkpoint.replace("file:", ""), "offsets", "*"))) >= 2


def test_rerun_after_a_crash_between_data_and_marker_writes(spark):
    pages = pages_frame(spark, pages_for([AS_OF]))
    history_path, marker_path = store_with(spark, initial_history(spark), dt.date(2024, 6, 1))
    # the crashed run wrote its batch but never moved the marker
    batch = ingest_last_day(pages, AS_OF)
    history.write_history(history.with_ids(batch), history_path, mode="overwrite")
    assert history.stored_marker(spark, marker_path) == dt.date(2024, 6, 1)
    result = load.daily_run(spark, pages, history_path, marker_path,
                            scratch_path(spark, "test-digest"), AS_OF)
    assert result.outcome.status == load.STORED
    day_rows = [r for r in stored_content(spark, history_path) if r[-1] == REPORT_DAY]
    assert len(day_rows) == batch.count()
    assert history.stored_marker(spark, marker_path) == REPORT_DAY
