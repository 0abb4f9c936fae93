"""Keep the trade history current from listing pages landing as a stream.

Landed pages are read with the file stream source; the stream's checkpoint
records which files were processed, so a restart reads only new pages. A
run date's two feeds and its later snapshots may land in different
micro-batches, so a batch only tells which run dates it touches: each of them
is recomputed from all of its pages in the source, and its stored rows and
digest are replaced. The result therefore does not depend on how pages were
split into batches, and a replayed batch rewrites the same output. The source
must keep the pages of a run date for as long as new ones may arrive for it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filinglens import schema
from filinglens.operators import messages
from filinglens.plans.ingest import ingest
from filinglens.plans.load import write_digest
from filinglens.session import checkpoint_root, ensure_utc, path_exists
from filinglens.sources.pages import fetched_on, read_feed_pages

STORE_COLUMNS = ["as_of", *schema.TRADE_COLUMNS]
STORE_SCHEMA = T.StructType([T.StructField("as_of", T.DateType()), *schema.TRADE_FIELDS])


@dataclass(frozen=True)
class StreamPaths:
    """Folders of one stream: its checkpoint, stored trades and digest."""

    checkpoint: str
    store: str
    digest: str

    @classmethod
    def under(cls, root: str) -> "StreamPaths":
        return cls(f"{root}/checkpoint", f"{root}/store", f"{root}/digest")


def process_batch(source: str, paths: StreamPaths, base: str, label: str, pages: DataFrame,
                  batch_id: int) -> None:
    """foreachBatch body: recompute the run dates the batch touches, and replace their rows."""
    spark = pages.sparkSession
    ensure_utc(spark)
    checkpoint_root(spark)
    # A few run dates per batch, one per landed day at most.
    touched = [r["as_of"] for r in pages.select(F.to_date("fetched_at").alias("as_of")).distinct().collect()]
    if not touched:
        return
    all_landed = fetched_on(read_feed_pages(spark, source), *touched)
    batch = ingest(all_landed).batch.select(*STORE_COLUMNS).checkpoint(eager=True)
    (batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("as_of").parquet(paths.store))
    # A run date whose latest snapshots now list nothing inside its window
    # must lose what an earlier snapshot stored: overwrite its partition
    # with no rows.
    filled = {r["as_of"] for r in batch.select("as_of").distinct().collect()}
    empty = spark.createDataFrame([], schema.TRADES)
    for day in touched:
        partition = f"{paths.store}/as_of={day.isoformat()}"
        if day not in filled and path_exists(spark, partition):
            empty.write.mode("overwrite").parquet(partition)
    report_days = messages.days_frame(spark, [d - dt.timedelta(days=1) for d in touched])
    stored = read_store(spark, paths).withColumn("notification_day",
                                                 F.to_date("notification_date"))
    stored = stored.join(report_days.withColumnRenamed("report_day", "notification_day"),
                         "notification_day", "left_semi")
    write_digest(messages.digest_for_days(stored, report_days, base, label), paths.digest)


def read_store(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The trades the stream has stored, with their run date."""
    if not path_exists(spark, paths.store):
        return spark.createDataFrame([], STORE_SCHEMA)
    return spark.read.schema(STORE_SCHEMA).parquet(paths.store).select(*STORE_COLUMNS)


def process_landed(spark: SparkSession, source: str, checkpoint: str,
                   each_batch: Callable[[DataFrame, int], None],
                   max_files_per_trigger: int | None = None) -> None:
    """Hand every page under ``source`` that the checkpoint does not list yet to ``each_batch``, then stop."""
    ensure_utc(spark)
    reader = spark.readStream.schema(schema.FEED_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(source).writeStream.foreachBatch(each_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def run_page_stream(spark: SparkSession, source: str, paths: StreamPaths,
                    base: str = messages.DEFAULT_BASE, label: str = messages.DEFAULT_LABEL,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every page landed under ``source`` so far, then stop; return the store.

    Run it again (after new pages land, or after a crash) to continue from
    the checkpoint.
    """
    process_landed(spark, source, paths.checkpoint,
                   lambda pages, batch_id: process_batch(source, paths, base, label, pages, batch_id),
                   max_files_per_trigger)
    return read_store(spark, paths)
