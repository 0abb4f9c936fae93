"""Landed pages of a run date -> the typed trades filed on the previous day.

For a run date, the latest buy snapshot and the latest sale snapshot are
chosen; a date lacking either feed is held back. Both pages are cut into
rows, each page's row 0 is skipped, rows are converted (rejects set aside
with their reason) and the day window keeps rows filed strictly inside the
report day. With ``as_of=None`` every complete run date of the archive is
ingested in one job, keyed by ``as_of``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglens import schema
from filinglens.operators.convert import accepted_rows, classify_rows, filter_last_day
from filinglens.operators.extract import extract_rows
from filinglens.sizing import per_run_date
from filinglens.sources.pages import (
    chosen_page_html,
    complete_run_dates,
    fetched_on,
    scan_feed_pages,
)


@dataclass
class Ingested:
    """The outcome of ingesting landed pages (lazy DataFrames over checkpointed keys)."""

    classified: DataFrame  # every listed row with its typed columns and reject_reason
    keys: DataFrame  # chosen page_id, as_of, feed of every complete run date
    corrected: bool

    @property
    def run_dates(self) -> DataFrame:
        """Run dates having both feeds."""
        return self.keys.select("as_of").distinct()

    @property
    def accepted(self) -> DataFrame:
        return accepted_rows(self.classified)

    @property
    def rejects(self) -> DataFrame:
        """Rows that failed conversion: page_id, row_idx, feed, as_of, reject_reason."""
        return (self.classified.where(F.col("reject_reason").isNotNull())
                .select("page_id", "row_idx", "feed", "as_of", "reject_reason"))

    @property
    def batch(self) -> DataFrame:
        """Accepted rows inside the day window, with their run date and source row."""
        return filter_last_day(self.accepted, self.corrected)

    @property
    def trades(self) -> DataFrame:
        """The batch as the eleven trade columns."""
        return self.batch.select(*schema.TRADE_COLUMNS)


def snapshot_keys(pages: DataFrame) -> DataFrame:
    """Chosen buy and sale page (page_id, as_of, feed) of every run date having both feeds.

    At most two rows per run date: materialised once and marked for broadcast.
    """
    chosen = scan_feed_pages(pages)
    complete = chosen.join(complete_run_dates(chosen), "as_of", "left_semi")
    return per_run_date(complete.select("page_id", "as_of", "feed"))


def ingest(pages: DataFrame, as_of=None, corrected: bool = False) -> Ingested:
    """Ingest one run date (or every run date, with ``as_of=None``) from landed pages.

    ``corrected`` fixes the four row-losing quirks of the original loader:
    no row is skipped by position, commas in prices are accepted, December
    filings read in January keep their year, and a filing at exactly 00:00
    of the report day is inside the window.
    """
    if as_of is not None:
        pages = fetched_on(pages, as_of)
    keys = snapshot_keys(pages)
    raw = extract_rows(chosen_page_html(pages, keys))
    return Ingested(classify_rows(raw, corrected), keys, corrected)


def union_feeds(buys: DataFrame, sales: DataFrame) -> DataFrame:
    """Concatenate the rows of the buy feed and of the sale feed, keeping duplicates.

    A row's type comes from its own cell, never from the feed it came from.
    """
    return buys.unionByName(sales)


def feed_rows(pages: DataFrame, as_of=None) -> DataFrame:
    """Raw rows of the chosen buy pages, then of the chosen sale pages, of complete run dates."""
    if as_of is not None:
        pages = fetched_on(pages, as_of)
    keys = snapshot_keys(pages)
    return union_feeds(*[extract_rows(chosen_page_html(pages, keys.where(F.col("feed") == feed)))
                         for feed in ("buy", "sale")])


def ingest_last_day(pages: DataFrame, as_of, corrected: bool = False) -> DataFrame:
    """The eleven trade columns of the run date's batch, the buy page's rows first, as listed."""
    batch = ingest(pages, as_of, corrected).batch
    return batch.orderBy("feed", "page_id", "row_idx").select(*schema.TRADE_COLUMNS)
