"""Cut listing pages into raw table rows on the executors.

Each page is parsed independently, so the work runs in the tasks that scan
the pages (``mapInArrow``, Arrow batches in and out) with no shuffle. Page
filters are applied before the Python step, since Spark cannot push them
through it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filinglens import schema
from filinglens.operators import html_rows
from filinglens.sources.pages import feed_listings

# Ship the page parser with each task, so executors need no installed copy
# of this package.
cloudpickle.register_pickle_by_value(html_rows)

MOST_DEALT_BYTES = 1 << 30
ROW_FIELDS = [schema.SCRAPED_ROWS[name] for name in ("row_idx", "cells", "href")]


def spread_pages(pages: DataFrame) -> DataFrame:
    """Give the parser at least one task per core where that costs little.

    The few splits of a small archive would keep most cores idle, so its pages are
    dealt out round-robin. An archive of more than MOST_DEALT_BYTES is parsed where it is
    scanned, however few files it has: its html is never shuffled.
    """
    target = pages.sparkSession.sparkContext.defaultParallelism
    size = int(pages._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    if size <= MOST_DEALT_BYTES and len(pages.inputFiles()) < target:
        return pages.repartition(target)
    return pages


def extract_rows(pages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw listing rows of pages that already carry ``feed`` and ``as_of``.

    ``keep`` names further columns of the page to repeat on each of its rows.
    """
    pages = pages.select("page_id", "feed", F.col("as_of").cast("date").alias("as_of"), *keep, "html")
    fields = [field for field in pages.schema.fields if field.name != "html"]
    return pages.mapInArrow(html_rows.rows_of_pages, T.StructType([*fields, *ROW_FIELDS]))


def extract_table_rows(pages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw rows of every landed buy and sale page; a redelivered page is cut each time."""
    return extract_rows(spread_pages(feed_listings(pages)), keep)
