"""The stored trade history and its load marker.

The history is a Parquet table partitioned by ``notification_day`` (the UTC
filing day). Loads write whole day partitions with dynamic partition
overwrite, so a rerun replaces a day instead of duplicating it. The marker is
a table of one row (id 1, updated_at) that names the last loaded filing day; it
is written only after the data it describes has been committed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from filinglens import schema
from filinglens.functions.times import as_date
from filinglens.session import path_exists, replace_data_files

# A new installation treats the day 100 days before the run date as loaded.
NEW_INSTALL_LAG_DAYS = 100


class SchemaMismatch(ValueError):
    """A stored table lacks a column or holds one with another type."""


def check_schema(found, expected) -> None:
    """Raise SchemaMismatch unless every expected column exists with its type."""
    types = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in expected.fields:
        if field.name not in types:
            problems.append(f"missing column {field.name}")
        elif types[field.name] != field.dataType:
            problems.append(f"column {field.name} is {types[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))


def stored_schema(reader: DataFrameReader, source: str):
    """The schema that all files below source share; a column of different types in two of them is a mismatch."""
    try:
        return reader.option("mergeSchema", "true").parquet(source).schema
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        raise SchemaMismatch(f"files below {source} differ in the type of a column") from error


def scan_transactions(spark: SparkSession, path: str, day: dt.date | None = None) -> DataFrame:
    """The stored history with its fixed thirteen columns, after checking the files' schema.

    With ``day``, only that filing day is returned, and of a partitioned history
    only the day's files are opened. A missing or retyped column in any opened
    file fails the read before a row is returned. No stored column is ever null,
    so a file that lacks one shows as nulls; the search for nulls is answered
    from the statistics in the files' footers, which Spark's tasks read. Extra
    columns are not returned.
    """
    source, folder, options = path, f"{path}/notification_day={day}", {}
    if day and path_exists(spark, folder):
        source, options = folder, {"basePath": path}
    check_schema(stored_schema(spark.read.options(**options), source), schema.STORED_TRADES)
    trades = spark.read.schema(schema.STORED_TRADES).options(**options).parquet(source)
    if len(trades.inputFiles()) > 1:
        lacking = trades.where(" or ".join(f"{name} is null" for name in schema.STORED_COLUMNS))
        row = lacking.select("*", F.input_file_name().alias("file")).first()
        if row:
            columns = [name for name in schema.STORED_COLUMNS if row[name] is None]
            raise SchemaMismatch(f"missing column {', '.join(columns)} in {row['file']}")
    trades = trades.select(*schema.STORED_COLUMNS)
    return trades.where(F.col("notification_day") == F.lit(day)) if day else trades


def history_or_empty(spark: SparkSession, path: str, day: dt.date | None = None) -> DataFrame:
    """The stored history, or one day of it, or an empty one with its schema when nothing was stored yet."""
    if not path_exists(spark, path) or not spark.read.schema(schema.STORED_TRADES).parquet(path).inputFiles():
        return spark.createDataFrame([], schema.STORED_TRADES)
    return scan_transactions(spark, path, day)


def with_ids(trades: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Stored form of typed trades: a random UUID v4 id and the UTC filing day.

    ``keep`` names extra columns (such as source-row lineage) to carry along.
    """
    return trades.select(F.expr("uuid()").alias("id"), *schema.TRADE_COLUMNS,
                         F.to_date("notification_date").alias("notification_day"), *keep)


def assign_row_id(trades: DataFrame) -> DataFrame:
    """Give each typed trade a fresh random UUID v4 id and its UTC filing day."""
    return with_ids(trades)


def write_history(trades: DataFrame, path: str, mode: str = "append",
                  extra_columns: list[str] = ()) -> None:
    """Write stored rows partitioned by filing day.

    ``mode='overwrite'`` replaces only the day partitions present in
    ``trades`` (dynamic partition overwrite). Rows are rebalanced by day so
    each day is written by as few tasks as its size needs: adaptive
    execution splits a heavy day and merges light ones.
    """
    (trades.select(*schema.STORED_COLUMNS, *extra_columns)
     .hint("rebalance", "notification_day")
     .write.mode(mode)
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("notification_day")
     .parquet(path))


def read_load_marker(spark: SparkSession, path: str | None, as_of) -> DataFrame:
    """One row, ``updated_at``: the marker's day, or 100 days before ``as_of`` without one."""
    default = F.date_sub(F.lit(as_of).cast("date"), NEW_INSTALL_LAG_DAYS)
    if path is None or not path_exists(spark, path):
        return spark.range(1).select(default.alias("updated_at"))
    return latest_marker(spark, path).select(F.coalesce("updated_at", default).alias("updated_at"))


def latest_marker(spark: SparkSession, path: str) -> DataFrame:
    """One row, ``updated_at``: the day in the row of id 1; null without such a row."""
    marker = spark.read.schema(schema.LOAD_MARKER).parquet(path).where(F.col("id") == 1)
    return marker.agg(F.max("updated_at").alias("updated_at"))


def stored_marker(spark: SparkSession, path: str | None) -> dt.date | None:
    """The marker's day (row id 1), or None when there is no such row or table."""
    if path is None or not path_exists(spark, path):
        return None
    return latest_marker(spark, path).first()[0]


def marker_day(spark: SparkSession, path: str | None, as_of) -> dt.date:
    """The marker's day for a run on ``as_of`` (default for a new installation)."""
    day = stored_marker(spark, path)
    if day is None:
        day = as_date(as_of) - dt.timedelta(days=NEW_INSTALL_LAG_DAYS)
    return day


def write_load_marker(spark: SparkSession, path: str, day: dt.date) -> None:
    """Make (1, day) the marker's only row.

    The row is written beside the marker's file and then takes its place in one
    step, so a crash at any moment leaves either the old marker or the new one.
    """
    # Readers skip names that begin with an underscore.
    beside = f"{path}/_next-{uuid.uuid4().hex}"
    spark.createDataFrame([(1, day)], schema.LOAD_MARKER).coalesce(1).write.parquet(beside)
    replace_data_files(spark, path, beside)


# ---------------------------------------------------------------- the same results in SQL
# Plain-SQL statements of the same reads, used by the tests.
SCAN_TRANSACTIONS_SQL = f"SELECT {', '.join(schema.STORED_COLUMNS)} FROM insider_trades"


def read_load_marker_sql(run_date_sql: str) -> str:
    """The marker read for the run date given by ``run_date_sql``."""
    return (f"SELECT coalesce((SELECT max(updated_at) FROM load_marker WHERE id = 1), "
            f"CAST({run_date_sql} - INTERVAL {NEW_INSTALL_LAG_DAYS} DAY AS DATE)) AS updated_at")
