"""Repairing a history that lacks filings or holds days twice.

A daily load misses filings when it did not run, was refused, or read pages
that list them outside its window. Landed pages still list them, so they can be
added later. Loads that ran twice left copies behind. Both change the messages
of the days concerned, which then need publishing again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglens import schema
from filinglens.functions.cells import trim_space
from filinglens.operators import messages
from filinglens.operators.audit import dedupe_transactions
from filinglens.operators.convert import distinct_filings, violation_flag
from filinglens.operators.extract import extract_table_rows
from filinglens.session import checkpoint_root, ensure_utc
from filinglens.sizing import per_run_date
from filinglens.sources.history import history_or_empty, stored_marker, with_ids, write_history

FILING_COLUMNS = [*schema.TRADE_COLUMNS, "notification_day"]


def missing_filings(pages: DataFrame, trades: DataFrame, marker: dt.date | None) -> DataFrame:
    """Filings up to the marker's day that landed pages list and the history lacks, one row each.

    Stored texts are compared without white space at their ends. Later days
    are left to the daily load; without a marker nothing counts as missing.
    """
    checkpoint_root(pages.sparkSession)
    filings = distinct_filings(extract_table_rows(pages, keep=["fetched_at"])).select(*FILING_COLUMNS)
    listed = filings.where(F.col("notification_day") <= F.lit(marker).cast("date")).checkpoint()
    # Only the stored days that pages still list are read.
    first_day, last_day = listed.agg(F.min("notification_day"), F.max("notification_day")).first()
    days = F.col("notification_day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    stored = trades.where(days).select(*[
        (trim_space(F.col(name)) if name in schema.TEXT_LIMITS else F.col(name)).alias(name)
        for name in schema.TRADE_COLUMNS])
    return listed.join(stored.distinct(), schema.TRADE_COLUMNS, "left_anti").select(*FILING_COLUMNS)


def split_missing(spark: SparkSession, pages: DataFrame, history_path: str, marker_path: str,
                  set_aside_path: str) -> DataFrame:
    """Missing filings that can be stored; those that break a column limit are written to a new folder."""
    ensure_utc(spark)
    missing = missing_filings(pages, history_or_empty(spark, history_path),
                              stored_marker(spark, marker_path)).checkpoint()
    missing.where(violation_flag()).write.parquet(set_aside_path)
    return missing.where(~violation_flag())


def restore_missed_filings(spark: SparkSession, pages: DataFrame, history_path: str, marker_path: str,
                           set_aside_path: str) -> DataFrame:
    """Add the missing filings to the history with fresh ids, and return them.

    Running it again adds nothing, also after a run that stopped half-way.
    """
    missing = split_missing(spark, pages, history_path, marker_path, set_aside_path)
    write_history(with_ids(missing), history_path)
    return missing


def republish_repaired_days(spark: SparkSession, pages: DataFrame, history_path: str, marker_path: str, root: str,
                            base: str = messages.DEFAULT_BASE, label: str = messages.DEFAULT_LABEL) -> DataFrame:
    """Write a repaired copy of the history, and return the daily messages that the repair changes.

    Below ``root``, a new folder, ``history`` is the stored history without
    copies and with the missing filings, ``set_aside`` what breaks a column
    limit, and ``messages`` the result: each changed message with its old text,
    null where the day had none. The history and the marker stay as they are.
    """
    trades = history_or_empty(spark, history_path)
    missing = split_missing(spark, pages, history_path, marker_path, f"{root}/set_aside")
    write_history(dedupe_transactions(trades).unionByName(with_ids(missing)), f"{root}/history")
    repaired = history_or_empty(spark, f"{root}/history")

    # A day changed if it gained a filing, or lost a copy and so has fewer rows.
    def rows_per_day(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("notification_day").agg(F.count(F.lit(1)).alias(name))

    days = per_run_date(
        rows_per_day(repaired, "after").join(rows_per_day(trades, "before"), "notification_day", "left")
        .join(rows_per_day(missing, "gained"), "notification_day", "left")
        .where(F.col("gained").isNotNull() | (F.col("after") != F.col("before")))
        .select(F.col("notification_day").alias("report_day")))

    def digest(rows: DataFrame) -> DataFrame:
        changed = days.withColumnRenamed("report_day", "notification_day")
        return messages.digest_for_days(rows.join(changed, "notification_day", "left_semi"), days, base, label)

    before = digest(trades).select("report_day", "seq", F.col("text").alias("old_text"))
    changed = (digest(repaired).where(F.col("text").isNotNull()).join(before, ["report_day", "seq"], "left")
               .where(~F.col("text").eqNullSafe(F.col("old_text")))
               .select("report_day", "seq", "kind", "text", "old_text"))
    (changed.repartition(spark.sparkContext.defaultParallelism, "report_day")
     .write.partitionBy("report_day").parquet(f"{root}/messages"))
    return spark.read.schema(changed.schema).parquet(f"{root}/messages").select(*changed.columns)
