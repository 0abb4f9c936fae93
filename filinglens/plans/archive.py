"""Loading an older scraper's table rows into the trade history.

The rows arrive already cut out of pages (page_id, feed, as_of, row_idx,
cells, href). Each run date is one batch: its accepted rows inside the day
window. A batch is stored only when that date has both a buy and a sale page
and no batch row breaks a column limit; otherwise the whole batch goes to a
quarantine table with reason 'feed_missing' or 'constraint'. Rows that fail
conversion are quarantined with their reject reason. All run dates are
decided and written in one pass; there is no marker guard.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filinglens import schema
from filinglens.operators.convert import (
    accepted_rows,
    classify_rows,
    in_day_window,
    violation_flag,
)
from filinglens.session import ensure_utc, path_exists
from filinglens.sizing import per_run_date
from filinglens.sources.history import with_ids, write_history

FEED_MISSING = "feed_missing"
CONSTRAINT = "constraint"
STORED = "stored"
LINEAGE_COLUMNS = ["as_of", "page_id", "row_idx"]


@dataclass
class ArchiveLoad:
    decisions: DataFrame  # as_of, status
    stored: DataFrame  # as_of, page_id, row_idx and the eleven trade columns
    quarantine: DataFrame  # as_of, page_id, row_idx, feed, reason, cells, href


def batch_decisions(raw: DataFrame, window_rows: DataFrame) -> DataFrame:
    """Per run date: 'stored', 'feed_missing' or 'constraint'."""
    feeds = raw.groupBy("as_of").agg(
        F.max(F.col("feed") == "buy").alias("has_buy"),
        F.max(F.col("feed") == "sale").alias("has_sale"))
    broken = window_rows.groupBy("as_of").agg(F.max(violation_flag()).alias("broken"))
    return (feeds.join(broken, "as_of", "left").select(
        "as_of",
        F.when(~(F.col("has_buy") & F.col("has_sale")), F.lit(FEED_MISSING))
        .when(F.coalesce("broken", F.lit(False)), F.lit(CONSTRAINT))
        .otherwise(F.lit(STORED)).alias("status")))


def quarantine_rows(classified: DataFrame, decisions: DataFrame) -> DataFrame:
    """Rows that cannot be stored, as scraped, with the reason: rejected ones and those of refused batches."""
    refused = (accepted_rows(classified).where(in_day_window())
               .join(decisions.where(F.col("status") != STORED), "as_of")
               .select("as_of", "page_id", "row_idx", "feed", F.col("status").alias("reason"), "cells", "href"))
    rejected = (classified.where(F.col("reject_reason").isNotNull())
                .select("as_of", "page_id", "row_idx", "feed", F.col("reject_reason").alias("reason"), "cells", "href"))
    return rejected.unionByName(refused)


def archive_quarantine(raw: DataFrame) -> DataFrame:
    """What loading the archive would quarantine, one row per page and row, with the number of its copies.

    Nothing is written, so the list can be read, mended and loaded again.
    """
    classified = classify_rows(raw, keep_raw=True)
    decisions = per_run_date(batch_decisions(raw, accepted_rows(classified).where(in_day_window())))
    kept = ["as_of", "feed", "reason", "cells", "href"]
    return (quarantine_rows(classified, decisions).groupBy("page_id", "row_idx")
            .agg(F.first(F.struct(*kept)).alias("row"), F.count(F.lit(1)).alias("copies"))
            .select("page_id", "row_idx", *[f"row.{name}" for name in kept], "copies"))


def load_scraped_archive(spark: SparkSession, raw: DataFrame, history_path: str,
                         quarantine_path: str) -> ArchiveLoad:
    """Store every storable run date's batch (fresh ids, partitioned by filing day) and
    quarantine rejected rows and refused batches (partitioned by run date).

    The batches are decided from one aggregate per run date; stored and
    quarantined rows are then written straight from the source.
    """
    ensure_utc(spark)
    classified = classify_rows(raw, keep_raw=True)
    window_rows = accepted_rows(classified).where(in_day_window())
    decisions = per_run_date(batch_decisions(raw, window_rows))

    stored = window_rows.join(decisions.where(F.col("status") == STORED), "as_of", "left_semi")
    write_history(with_ids(stored, keep=LINEAGE_COLUMNS), history_path, mode="append",
                  extra_columns=LINEAGE_COLUMNS)
    (quarantine_rows(classified, decisions).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("as_of")
     .parquet(quarantine_path))

    lineage = [raw.schema[name] for name in LINEAGE_COLUMNS]
    stored_back = read_written(spark, history_path, T.StructType([*lineage, *schema.TRADE_FIELDS]))
    quarantined = T.StructType([*lineage, raw.schema["feed"], T.StructField("reason", T.StringType()),
                                raw.schema["cells"], raw.schema["href"]])
    return ArchiveLoad(decisions, stored_back, read_written(spark, quarantine_path, quarantined))


def read_written(spark: SparkSession, path: str, columns: T.StructType) -> DataFrame:
    """A table just written, also if nothing was: then the folder is empty or missing."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).parquet(path).select(*columns.fieldNames())
