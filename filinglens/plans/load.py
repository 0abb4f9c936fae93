"""Storing ingested batches in the trade history.

A batch is refused whole when one of its rows was filed on the marker's day
(the day was already loaded) or breaks a column limit; an empty batch changes
nothing. A stored batch gets fresh UUID v4 ids and is written partitioned by
filing day; the marker then moves to the report day, and is written only
after the data has been committed.

``daily_run`` overwrites the report day's partition instead of appending, so
an interrupted or repeated run never stores a day twice. ``backfill`` runs
the daily job for every run date of an archive as one set of Spark jobs
instead of a driver loop over dates: every batch row is filed on its own
report day and report days grow with the run date, so once a batch is stored
the marker can no longer match a later batch. Only the run date right after
the starting marker can be refused as already loaded, and only when no earlier
date stored a batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglens import schema
from filinglens.operators import messages
from filinglens.operators.convert import violation_flag
from filinglens.functions.times import as_date
from filinglens.operators.reports import report_day_of
from filinglens.plans.ingest import ingest
from filinglens.session import checkpoint_root, ensure_utc
from filinglens.sizing import per_run_date
from filinglens.sources.history import (
    NEW_INSTALL_LAG_DAYS,
    history_or_empty,
    marker_day,
    stored_marker,
    with_ids,
    write_history,
    write_load_marker,
)

STORED = "stored"
EMPTY = "empty"
REFUSED_LOADED = "already_loaded"
REFUSED_CONSTRAINT = "constraint"


@dataclass
class LoadOutcome:
    """What a load attempt did: status, batch size and the marker afterwards."""

    as_of: dt.date
    status: str
    rows: int
    marker: dt.date

    @property
    def refused(self) -> bool:
        return self.status in (REFUSED_LOADED, REFUSED_CONSTRAINT)


def _marker_or_default(marker: dt.date | None, as_of: Column) -> Column:
    if marker is not None:
        return F.lit(marker)
    return F.date_sub(as_of, NEW_INSTALL_LAG_DAYS)


def batch_checks(batch: DataFrame, marker: dt.date) -> dict:
    """Rows, rows filed on the marker's day and rows breaking a column limit, in one pass."""
    row = batch.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.to_date("notification_date") == F.lit(marker), 1).otherwise(0))
        .alias("matching"),
        F.sum(F.when(violation_flag(), 1).otherwise(0)).alias("violating"),
    ).first()
    return {"rows": row["rows"], "matching": row["matching"] or 0,
            "violating": row["violating"] or 0}


def guard_already_loaded(pages: DataFrame, marker: dt.date | None) -> DataFrame:
    """Per run date with both feeds: batch rows, rows filed on the marker's day, refused.

    Only equality with the marker refuses; older days load again. Without a
    marker each date's default (100 days before it) applies.
    """
    ingested = ingest(pages)
    m = _marker_or_default(marker, F.col("as_of"))
    counts = ingested.batch.groupBy("as_of").agg(
        F.count(F.lit(1)).alias("batch_rows"),
        F.sum(F.when(F.to_date("notification_date") == m, 1).otherwise(0))
        .cast("bigint").alias("matching_rows"))
    return (ingested.run_dates.join(counts, "as_of", "left")
            .select("as_of",
                    F.coalesce("batch_rows", F.lit(0)).alias("batch_rows"),
                    F.coalesce("matching_rows", F.lit(0).cast("bigint")).alias("matching_rows"))
            .withColumn("refused", F.col("matching_rows") > 0))


def load_batch(spark: SparkSession, batch: DataFrame, history_path: str,
               marker_path: str, as_of, replace_day: bool,
               publish: Callable[[], None] | None = None) -> LoadOutcome:
    """Check and store one run date's batch, publish what follows from it, then advance the marker.

    A run that stops before its last step leaves the marker, so it can be repeated whole.
    """
    ensure_utc(spark)
    checkpoint_root(spark)
    as_of = as_date(as_of)
    marker = marker_day(spark, marker_path, as_of)
    batch = batch.select(*schema.TRADE_COLUMNS).checkpoint(eager=True)
    checks = batch_checks(batch, marker)
    if checks["rows"] == 0:
        return LoadOutcome(as_of, EMPTY, 0, marker)
    if checks["matching"] > 0:
        return LoadOutcome(as_of, REFUSED_LOADED, checks["rows"], marker)
    if checks["violating"] > 0:
        return LoadOutcome(as_of, REFUSED_CONSTRAINT, checks["rows"], marker)
    write_history(with_ids(batch), history_path, mode="overwrite" if replace_day else "append")
    if publish:
        publish()
    write_load_marker(spark, marker_path, report_day_of(as_of))
    return LoadOutcome(as_of, STORED, checks["rows"], report_day_of(as_of))


def append_transactions(typed: DataFrame, history_path: str) -> None:
    """Append typed trade rows to the history with fresh ids, without deduplication."""
    write_history(with_ids(typed.select(*schema.TRADE_COLUMNS)), history_path, mode="append")


def load_day_batch(spark: SparkSession, pages: DataFrame, history_path: str,
                   marker_path: str, as_of) -> LoadOutcome:
    """Append the run date's ingested batch to the history, or refuse it whole."""
    return load_batch(spark, ingest(pages, as_of).trades, history_path, marker_path,
                      as_of, replace_day=False)


def write_digest(digest: DataFrame, path: str) -> None:
    """Write digest rows partitioned by report day, replacing the days present.

    A digest has three short rows per day; hashing the days over one task
    per core writes one file per day, in parallel.
    """
    tasks = digest.sparkSession.sparkContext.defaultParallelism
    (digest.select(*schema.DIGEST.fieldNames())
     .repartition(tasks, "report_day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("report_day").parquet(path))


def read_digest(spark: SparkSession, path: str) -> DataFrame:
    """Digest rows as written, in their declared column order."""
    return spark.read.schema(schema.DIGEST).parquet(path).select(*schema.DIGEST.fieldNames())


@dataclass
class RunResult:
    outcome: LoadOutcome
    digest: DataFrame  # the run's digest rows as written (empty when refused)


def publish_digest(spark: SparkSession, history_path: str, digest_path: str, as_of,
                   base: str = messages.DEFAULT_BASE, label: str = messages.DEFAULT_LABEL) -> None:
    """Write the messages of a run date from the stored history, without loading anything."""
    trades = history_or_empty(spark, history_path, report_day_of(as_date(as_of)))
    write_digest(messages.daily_digest(trades, as_of, base, label), digest_path)


def daily_run(spark: SparkSession, pages: DataFrame, history_path: str, marker_path: str,
              digest_path: str, as_of, base: str = messages.DEFAULT_BASE,
              label: str = messages.DEFAULT_LABEL) -> RunResult:
    """Ingest yesterday's filings, replace that day in the history, write the day's digest,
    and advance the marker last. A refused batch writes nothing and yields no digest."""
    as_of = as_date(as_of)

    def publish() -> None:
        publish_digest(spark, history_path, digest_path, as_of, base, label)

    outcome = load_batch(spark, ingest(pages, as_of).trades, history_path, marker_path,
                         as_of, replace_day=True, publish=publish)
    if outcome.refused:
        return RunResult(outcome, spark.createDataFrame([], schema.DIGEST))
    if outcome.status == EMPTY:
        publish()
    day = report_day_of(as_of)
    return RunResult(outcome, read_digest(spark, digest_path)
                     .where(F.col("report_day") == F.lit(day)))


def backfill_statuses(run_dates: DataFrame, batch: DataFrame,
                      marker: dt.date | None) -> DataFrame:
    """Per run date: batch rows, rows breaking a column limit, and the daily job's status.

    ``batch`` holds every complete date's in-window rows (as_of + trade
    columns). See the module docstring for why no sequential loop is needed.
    """
    stats = batch.groupBy("as_of").agg(
        F.count(F.lit(1)).alias("batch_rows"),
        F.sum(F.when(violation_flag(), 1).otherwise(0)).cast("bigint").alias("violating_rows"))
    per_date = (run_dates.join(stats, "as_of", "left")
                .select("as_of", F.coalesce("batch_rows", F.lit(0)).alias("batch_rows"),
                        F.coalesce("violating_rows", F.lit(0).cast("bigint"))
                        .alias("violating_rows")))
    storable = (F.col("batch_rows") > 0) & (F.col("violating_rows") == 0)
    first_storable = per_date.where(storable).agg(F.min("as_of")).first()[0]
    no_earlier = (F.lit(True) if first_storable is None
                  else F.col("as_of") <= F.lit(first_storable))
    hits_marker = (F.date_sub("as_of", 1) == _marker_or_default(marker, F.col("as_of")))
    return per_date.withColumn(
        "status",
        F.when(F.col("batch_rows") == 0, F.lit(EMPTY))
        .when(F.col("violating_rows") > 0, F.lit(REFUSED_CONSTRAINT))
        .when(hits_marker & no_earlier, F.lit(REFUSED_LOADED))
        .otherwise(F.lit(STORED)))


@dataclass
class BackfillResult:
    statuses: DataFrame  # as_of, batch_rows, violating_rows, status
    digest: DataFrame  # digest rows of every date that was not refused
    marker: dt.date | None


def backfill(spark: SparkSession, pages: DataFrame, history_path: str, marker_path: str,
             digest_path: str, base: str = messages.DEFAULT_BASE,
             label: str = messages.DEFAULT_LABEL) -> BackfillResult:
    """The daily job for every run date of the archive, oldest first, as one backfill.

    Writes the stored days (dynamic partition overwrite), then the digest of
    every run date that was not refused, then the final marker.
    """
    ensure_utc(spark)
    checkpoint_root(spark)
    marker = stored_marker(spark, marker_path)
    run_dates = pages.select(F.to_date("fetched_at").alias("as_of")).distinct()
    batch = (ingest(pages).batch.select("as_of", *schema.TRADE_COLUMNS)
             .checkpoint(eager=True))
    statuses = backfill_statuses(run_dates, batch, marker).checkpoint(eager=True)
    stored_dates = per_run_date(statuses.where(F.col("status") == STORED).select("as_of"))
    stored = batch.join(stored_dates, "as_of", "left_semi").drop("as_of")
    write_history(with_ids(stored), history_path, mode="overwrite")
    last = statuses.where(F.col("status") == STORED).agg(F.max("as_of")).first()[0]
    days = per_run_date(
        statuses.where(F.col("status").isin(STORED, EMPTY))
        .select(F.date_sub("as_of", 1).alias("report_day")))
    trades = history_or_empty(spark, history_path).join(
        days.withColumnRenamed("report_day", "notification_day"), "notification_day",
        "left_semi")
    write_digest(messages.digest_for_days(trades, days, base, label), digest_path)
    if last is not None:
        marker = report_day_of(last)
        write_load_marker(spark, marker_path, marker)
    digest = read_digest(spark, digest_path).join(days, "report_day", "left_semi")
    return BackfillResult(statuses, digest, marker)
