"""What successive snapshots of a feed's listing page show, and what none of them can show."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filinglens import schema
from filinglens.operators.convert import listed_filings
from filinglens.operators.extract import extract_table_rows
from filinglens.session import checkpoint_root
from filinglens.sizing import per_run_date

SNAPSHOT = ["feed", "as_of", "fetched_at", "page_id"]


def snapshot_filings(pages: DataFrame) -> DataFrame:
    """Each snapshot's different filings with how often it lists them; redelivered pages count once.

    A filing is the tuple of the eleven trade columns, read by the corrected rules.
    """
    rows = listed_filings(extract_table_rows(pages, keep=["fetched_at"]), [*SNAPSHOT, "row_idx"]).distinct()
    return rows.groupBy(*SNAPSHOT, *schema.TRADE_COLUMNS).agg(F.count("*").alias("times"))


def snapshots_in_order(filings: DataFrame) -> DataFrame:
    """Each snapshot that lists filings, with the time of the earliest filing and the snapshot before it in its feed.

    Snapshots are put in order within each day; the last one of a day precedes
    the first one of the next.
    """
    snapshots = filings.groupBy(*SNAPSHOT).agg(F.min("notification_date").alias("earliest"))
    days = Window.partitionBy("feed").orderBy("as_of")
    last_before = per_run_date(
        snapshots.groupBy("feed", "as_of").agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("last"))
        .select("feed", "as_of", F.lag("last").over(days).alias("last_before")))
    in_day = Window.partitionBy("feed", "as_of").orderBy("fetched_at", "page_id")
    return (snapshots.withColumn("previous", F.lag("page_id").over(in_day)).join(last_before, ["feed", "as_of"])
            .select(*SNAPSHOT, "earliest", F.coalesce("previous", "last_before").alias("previous_page_id")))


def listing_changes(pages: DataFrame) -> DataFrame:
    """Filings that a snapshot lists more or less often than the snapshot of the same feed before it.

    ``scrolled_off`` marks those that may only have dropped off the end of the
    listing: they are no newer than the oldest filing still there.
    """
    checkpoint_root(pages.sparkSession)
    filings = snapshot_filings(pages).checkpoint()
    pairs = snapshots_in_order(filings).where("previous_page_id is not null").select(
        "feed", "page_id", "previous_page_id", "earliest").checkpoint()
    nothing = F.lit(0).cast("long")
    listed = filings.select("page_id", *schema.TRADE_COLUMNS, F.col("times").alias("listed"), nothing.alias("listed_before"))
    before = filings.select(F.col("page_id").alias("previous_page_id"), *schema.TRADE_COLUMNS, nothing.alias("listed"),
                            F.col("times").alias("listed_before"))
    both = pairs.join(listed, "page_id").unionByName(pairs.join(before, "previous_page_id"))
    counts = both.groupBy(*pairs.columns, *schema.TRADE_COLUMNS).agg(
        F.sum("listed").alias("listed"), F.sum("listed_before").alias("listed_before"))
    fewer = F.col("listed") < F.col("listed_before")
    return (counts.where("listed <> listed_before")
            .withColumn("scrolled_off", fewer & (F.col("notification_date") <= F.col("earliest"))).drop("earliest"))


def unseen_periods(pages: DataFrame) -> DataFrame:
    """Runs of minutes between a feed's first and last filing that no snapshot's listing spans.

    A listing holds the newest filings only, so what was filed in such a period
    was never seen if the feed was fetched too seldom.
    """
    checkpoint_root(pages.sparkSession)
    filed = F.date_trunc("minute", "notification_date")
    spans = (listed_filings(extract_table_rows(pages, keep=["fetched_at"]), SNAPSHOT).groupBy("feed", "page_id")
             .agg(F.min(filed).alias("start"), F.max(filed).alias("end")).withColumn("day", F.to_date("start")).checkpoint())
    # How far earlier spans reach: those of earlier days, a row for each day, and those of the same day.
    days = Window.partitionBy("feed").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    until_day = per_run_date(spans.groupBy("feed", "day").agg(F.max("end").alias("end"))
                             .select("feed", "day", F.max("end").over(days).alias("reached_before")))
    in_day = Window.partitionBy("feed", "day").orderBy("start", "end", "page_id").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest(F.max("end").over(in_day), F.col("reached_before"))
    minute = F.expr("interval 1 minute")
    return (spans.join(until_day, ["feed", "day"]).withColumn("reached", reached)
            .select("feed", (F.col("reached") + minute).alias("unseen_from"), (F.col("start") - minute).alias("unseen_to"))
            .where("unseen_from <= unseen_to"))
