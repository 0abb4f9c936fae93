"""Report each filing as soon as a landed page lists it.

A filing is the tuple of its eleven trade columns. Pages list the same filings
again and again, so every micro-batch looks up what it found among the
filings reported so far, and adds only the new ones, and those that a late page
shows to have been listed earlier. Only the filing days of the batch are looked
up. A batch that runs twice adds nothing the second time, and the order in
which pages land does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filinglens import schema
from filinglens.operators.convert import distinct_filings
from filinglens.operators.extract import extract_table_rows
from filinglens.session import checkpoint_root, ensure_utc, path_exists
from filinglens.streaming.page_stream import process_landed

SIGHTINGS = T.StructType([*schema.TRADE_FIELDS, T.StructField("first_seen", T.TimestampType()),
                          T.StructField("notification_day", T.DateType())])


def read_sightings(spark: SparkSession, path: str) -> DataFrame:
    """All that was reported, a filing once more for each earlier listing that came to light."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], SIGHTINGS)
    return spark.read.schema(SIGHTINGS).parquet(path)


def earliest(sightings: DataFrame) -> DataFrame:
    """One row for each filing, with the earliest time it was seen."""
    return sightings.groupBy(*schema.TRADE_COLUMNS).agg(F.min("first_seen").alias("first_seen"))


def report_new(path: str, pages: DataFrame) -> None:
    """Add the filings of some landed pages that were not reported yet, or only as seen later."""
    spark = pages.sparkSession
    ensure_utc(spark)
    checkpoint_root(spark)
    found = distinct_filings(extract_table_rows(pages, keep=["fetched_at"])).checkpoint()
    first_day, last_day = found.agg(F.min("notification_day"), F.max("notification_day")).first()
    if first_day is None:
        return
    known = earliest(read_sightings(spark, path).where(F.col("notification_day").between(first_day, last_day)))
    new = (found.join(known.withColumnRenamed("first_seen", "reported"), schema.TRADE_COLUMNS, "left")
           .where(F.col("reported").isNull() | (F.col("first_seen") < F.col("reported"))))
    (new.select(*SIGHTINGS.fieldNames()).hint("rebalance", "notification_day")
     .write.mode("append").partitionBy("notification_day").parquet(path))


def run_filing_stream(spark: SparkSession, source: str, checkpoint: str, path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every page landed under ``source`` so far, then stop; return all filings with ``first_seen``.

    Run it again after new pages land, or after a crash, to go on from the checkpoint.
    """
    process_landed(spark, source, checkpoint, lambda pages, _: report_new(path, pages), max_files_per_trigger)
    return earliest(read_sightings(spark, path))
