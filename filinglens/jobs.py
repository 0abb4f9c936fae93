"""Table-level jobs: read the standard tables from a folder and run one operator.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as
``{name}.parquet`` (feed_pages, scraped_rows, insider_trades, load_marker),
and returns a DataFrame. Parameters take their defaults:

* report jobs report on the last loaded day: ``as_of`` is the load marker's
  day plus one (without a marker, the last stored filing day plus one);
* ingest jobs use the latest run date whose buy and sale pages both landed;
* links use ``messages.DEFAULT_BASE`` and ``messages.DEFAULT_LABEL``.

Jobs that write (digests, repaired history, stream and archive stores) write
below the session's shared checkpoint folder and return what they wrote, read
back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglens import schema
from filinglens.functions.cells import cell
from filinglens.functions.parsing import (
    normalize_side as side_of,
    parse_cost as cost_of,
    parse_filing_time as filing_time_of,
    parse_grouped_int,
    parse_trade_date as trade_date_of,
)
from filinglens.operators import audit, convert, insiders, listings, messages, reports, signals
from filinglens.operators.extract import extract_table_rows as extract_rows_of
from filinglens.plans import archive, ingest as ingest_plan, load
from filinglens.session import ensure_utc, scratch_path
from filinglens.sources import history, pages as page_source
from filinglens.streaming.filing_stream import run_filing_stream
from filinglens.streaming.page_stream import StreamPaths, run_page_stream


# ---------------------------------------------------------------- tables
def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return page_source.read_feed_pages(spark, table_path(data_dir, "feed_pages"))


def scraped(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.schema(schema.SCRAPED_ROWS).parquet(table_path(data_dir, "scraped_rows"))


def trades(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return history.scan_transactions(spark, table_path(data_dir, "insider_trades"))


def marker_path(data_dir: str) -> str:
    return table_path(data_dir, "load_marker")


# ---------------------------------------------------------------- defaults
def report_as_of(spark: SparkSession, data_dir: str) -> dt.date:
    """The run date whose report covers the last loaded filing day."""
    day = history.stored_marker(spark, marker_path(data_dir))
    if day is None:
        day = trades(spark, data_dir).agg(F.max("notification_day")).first()[0]
    return day + dt.timedelta(days=1)


def reported(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dt.date]:
    """The trades of the last loaded filing day, and the run date that reports on it."""
    as_of = report_as_of(spark, data_dir)
    ensure_utc(spark)
    return history.scan_transactions(spark, table_path(data_dir, "insider_trades"), as_of - dt.timedelta(days=1)), as_of


def latest_run_date(spark: SparkSession, data_dir: str) -> dt.date:
    """The latest date on which a buy page and a sale page were fetched successfully (else the latest date)."""
    pages = feed_pages(spark, data_dir).where(F.col("html").isNotNull()).select("url", "fetched_at")
    dated = pages.select(F.to_date("fetched_at").alias("as_of"),
                         page_source.feed_of(F.col("url")).alias("feed"))
    day = (dated.where(F.col("feed").isNotNull()).groupBy("as_of")
           .agg(F.count_distinct("feed").alias("feeds")).where(F.col("feeds") == 2)
           .agg(F.max("as_of")).first()[0])
    if day is None:
        day = dated.agg(F.max("as_of")).first()[0]
    return day


# ---------------------------------------------------------------- cells of scraped rows
def parse_trade_date(spark, data_dir):
    return scraped(spark, data_dir).select(
        "page_id", "row_idx", trade_date_of(cell(F.col("cells"), 4)).alias("trade_date"))


def parse_filing_time(spark, data_dir):
    return scraped(spark, data_dir).select(
        "page_id", "row_idx",
        filing_time_of(cell(F.col("cells"), 10), F.col("as_of")).alias("filed_at"))


def parse_cost(spark, data_dir):
    return scraped(spark, data_dir).select(
        "page_id", "row_idx", cost_of(cell(F.col("cells"), 6)).alias("cost"))


def parse_grouped_ints(spark, data_dir):
    cells = F.col("cells")
    return scraped(spark, data_dir).select(
        "page_id", "row_idx",
        parse_grouped_int(cell(cells, 7)).alias("shares"),
        parse_grouped_int(cell(cells, 8)).alias("value"),
        parse_grouped_int(cell(cells, 9)).alias("shares_total"))


def normalize_side(spark, data_dir):
    return scraped(spark, data_dir).select(
        "page_id", "row_idx", side_of(cell(F.col("cells"), 5)).alias("transaction_type"))


# ---------------------------------------------------------------- scraped rows
def convert_scraped_rows(spark, data_dir):
    return convert.convert_rows(scraped(spark, data_dir))


def reject_malformed_rows(spark, data_dir):
    return convert.reject_rows(scraped(spark, data_dir))


def filter_last_day(spark, data_dir):
    return convert.filter_last_day(convert.convert_rows(scraped(spark, data_dir)))


def skip_header_row(spark, data_dir):
    return convert.skip_header_row(scraped(spark, data_dir))


def project_transactions(spark, data_dir):
    return convert.project_transactions(scraped(spark, data_dir))


def assign_row_id(spark, data_dir):
    window_rows = convert.filter_last_day(convert.convert_rows(scraped(spark, data_dir)))
    return history.assign_row_id(window_rows)


def check_constraints(spark, data_dir):
    return convert.constraint_violations(convert.convert_rows(scraped(spark, data_dir)))


def reject_summary(spark, data_dir):
    return audit.reject_summary(scraped(spark, data_dir))


def ingest_reconciliation(spark, data_dir):
    return audit.ingest_reconciliation(scraped(spark, data_dir))


def load_scraped_archive(spark, data_dir):
    root = scratch_path(spark, "scraped-archive")
    result = archive.load_scraped_archive(spark, scraped(spark, data_dir),
                                          f"{root}/history", f"{root}/quarantine")
    return result.stored


def archive_quarantine(spark, data_dir):
    return archive.archive_quarantine(scraped(spark, data_dir))


# ---------------------------------------------------------------- landed pages
def scan_feed_pages(spark, data_dir):
    return page_source.scan_feed_pages(feed_pages(spark, data_dir))


def extract_table_rows(spark, data_dir):
    return extract_rows_of(feed_pages(spark, data_dir))


def feed_completeness(spark, data_dir):
    return page_source.feed_completeness(feed_pages(spark, data_dir))


def ingest_last_day(spark, data_dir):
    as_of = latest_run_date(spark, data_dir)
    return ingest_plan.ingest_last_day(feed_pages(spark, data_dir), as_of)


def ingest_last_day_corrected(spark, data_dir):
    as_of = latest_run_date(spark, data_dir)
    return ingest_plan.ingest_last_day(feed_pages(spark, data_dir), as_of, corrected=True)


def guard_already_loaded(spark, data_dir):
    marker = history.stored_marker(spark, marker_path(data_dir))
    return load.guard_already_loaded(feed_pages(spark, data_dir), marker)


# The marker read on the latest complete run date, as plain SQL for the tests.
READ_LOAD_MARKER_SQL = history.read_load_marker_sql(page_source.LATEST_RUN_DATE_SQL)


def read_load_marker(spark, data_dir):
    return history.read_load_marker(spark, marker_path(data_dir),
                                    latest_run_date(spark, data_dir))


def union_feeds(spark, data_dir):
    return ingest_plan.feed_rows(feed_pages(spark, data_dir))


def lost_late_filings(spark, data_dir):
    listed = ingest_plan.ingest(feed_pages(spark, data_dir)).accepted
    return audit.lost_late_filings(listed)


def stream_page_archive(spark, data_dir):
    # The glob names just the pages file, so the file source does not take
    # the folder's other tables for landed pages.
    source = table_path(data_dir, "feed_pages")[:-1] + "[t]"
    paths = StreamPaths.under(scratch_path(spark, "page-stream"))
    return run_page_stream(spark, source, paths)


def stream_new_filings(spark, data_dir):
    source = table_path(data_dir, "feed_pages")[:-1] + "[t]"
    root = scratch_path(spark, "filing-stream")
    return run_filing_stream(spark, source, f"{root}/checkpoint", f"{root}/filings")


# ---------------------------------------------------------------- stored history
def scan_transactions(spark, data_dir):
    return trades(spark, data_dir)


def transaction_type_count(spark, data_dir):
    return reports.transaction_type_count(*reported(spark, data_dir))


def relationship_count(spark, data_dir):
    return reports.relationship_count(*reported(spark, data_dir))


def net_value_by_ticker(spark, data_dir):
    return reports.net_value_by_ticker(*reported(spark, data_dir))


def top_buy(spark, data_dir):
    return reports.top_buy(*reported(spark, data_dir))


def top_sell(spark, data_dir):
    return reports.top_sell(*reported(spark, data_dir))


def filter_report_day(spark, data_dir):
    return reports.filter_report_day(*reported(spark, data_dir))


def filter_side(spark, data_dir):
    day = reports.filter_report_day(*reported(spark, data_dir))
    return day.where(F.col("transaction_type").isin(reports.BUY, reports.SALE))


def buy_tickers(spark, data_dir):
    return reports.buy_tickers(*reported(spark, data_dir))


def sale_tickers(spark, data_dir):
    return reports.sale_tickers(*reported(spark, data_dir))


def summary_message(spark, data_dir):
    return messages.summary_message(*reported(spark, data_dir))


def top_buy_message(spark, data_dir):
    return messages.top_buy_message(*reported(spark, data_dir))


def top_sell_message(spark, data_dir):
    return messages.top_sell_message(*reported(spark, data_dir))


def daily_digest(spark, data_dir):
    digest = messages.daily_digest(*reported(spark, data_dir))
    path = scratch_path(spark, "digest")
    load.write_digest(digest, path)
    return load.read_digest(spark, path)


def transaction_type_count_history(spark, data_dir):
    return reports.transaction_type_counts(trades(spark, data_dir))


def relationship_count_history(spark, data_dir):
    return reports.relationship_counts(trades(spark, data_dir))


def side_value_by_ticker(spark, data_dir):
    return reports.side_values(trades(spark, data_dir))


def net_value_by_ticker_history(spark, data_dir):
    return reports.net_values(trades(spark, data_dir))


def top_buy_history(spark, data_dir):
    return reports.top_buys(trades(spark, data_dir))


def top_sell_history(spark, data_dir):
    return reports.top_sells(trades(spark, data_dir))


def side_tickers_history(spark, data_dir):
    return reports.side_tickers(trades(spark, data_dir))


def digest_history(spark, data_dir):
    digest = messages.digest_history(trades(spark, data_dir))
    path = scratch_path(spark, "digest-history")
    load.write_digest(digest, path)
    return load.read_digest(spark, path)


def ticker_link(spark, data_dir):
    return messages.ticker_links(trades(spark, data_dir))


def screener_link(spark, data_dir):
    return messages.screener_links(trades(spark, data_dir))


def duplicate_load_audit(spark, data_dir):
    return audit.duplicate_load_audit(trades(spark, data_dir))


def dedupe_transactions(spark, data_dir):
    path = scratch_path(spark, "deduped-history")
    history.write_history(audit.dedupe_transactions(trades(spark, data_dir)), path)
    return history.scan_transactions(spark, path)


def role_title_variants(spark, data_dir):
    return audit.role_title_variants(trades(spark, data_dir))


def missing_report_days(spark, data_dir):
    return audit.missing_report_days(trades(spark, data_dir))


def cluster_buys(spark, data_dir):
    return signals.cluster_buys(trades(spark, data_dir))


def approx_daily_ticker_counts(spark, data_dir):
    return reports.approx_side_ticker_counts(trades(spark, data_dir))


# ---------------------------------------------------------------- insiders' successive reports
def distinct_trades(spark, data_dir):
    """The stored trades without the copies that repeated loads left."""
    return audit.dedupe_transactions(trades(spark, data_dir))


def holdings_breaks(spark, data_dir):
    return insiders.holdings_breaks(distinct_trades(spark, data_dir))


def amended_filings(spark, data_dir):
    return insiders.amended_filings(distinct_trades(spark, data_dir))


def late_filings(spark, data_dir):
    return insiders.late_filings(distinct_trades(spark, data_dir))


def buying_streaks(spark, data_dir):
    return insiders.buying_streaks(distinct_trades(spark, data_dir))


def owner_name_variants(spark, data_dir):
    return insiders.owner_name_variants(distinct_trades(spark, data_dir))


def unusual_trade_values(spark, data_dir):
    return signals.unusual_trade_values(distinct_trades(spark, data_dir))


# ---------------------------------------------------------------- successive listing pages
def listing_changes(spark, data_dir):
    return listings.listing_changes(feed_pages(spark, data_dir))


def unseen_periods(spark, data_dir):
    return listings.unseen_periods(feed_pages(spark, data_dir))
