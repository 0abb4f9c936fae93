"""Landed listing pages: reading, feed detection and snapshot choice.

A page belongs to the buy feed when its url's query has ``tc=1`` and to the
sale feed when it has ``tc=2``; its run date (``as_of``) is the UTC date it was
fetched. The choice of one snapshot per run date and feed works on the page
metadata only; html is read again only for the chosen pages.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglens import schema
from filinglens.functions.times import utc_midnight

BUY_FEED, SALE_FEED = "buy", "sale"


def read_feed_pages(spark: SparkSession, path: str) -> DataFrame:
    """Landed pages with their fixed schema (page_id, url, html, fetched_at)."""
    return spark.read.schema(schema.FEED_PAGES).parquet(path)


def feed_of(url: Column) -> Column:
    """'buy' for a tc=1 listing, 'sale' for tc=2, else null."""
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    tc = F.regexp_extract(query, r"(?:^|&)tc=([^&]*)", 1)
    return F.when(tc == "1", F.lit(BUY_FEED)).when(tc == "2", F.lit(SALE_FEED))


def with_feed(pages: DataFrame) -> DataFrame:
    """Add ``feed`` and ``as_of`` (the UTC fetch date) to landed pages."""
    return pages.withColumn("feed", feed_of(F.col("url"))).withColumn(
        "as_of", F.to_date("fetched_at"))


def fetched_on(pages: DataFrame, *days) -> DataFrame:
    """Pages fetched on some UTC dates, as ranges on fetched_at that the scan can push down."""
    def on(day) -> Column:
        day = F.lit(day).cast("date")
        return (F.col("fetched_at") >= utc_midnight(day)) & (F.col("fetched_at") < utc_midnight(F.date_add(day, 1)))
    return pages.where(reduce(or_, map(on, days)))


def feed_listings(pages: DataFrame) -> DataFrame:
    """Buy and sale pages that were fetched successfully (html present)."""
    return (with_feed(pages)
            .where(F.col("html").isNotNull() & F.col("feed").isNotNull()))


def scan_feed_pages(pages: DataFrame) -> DataFrame:
    """For each run date and feed, the latest landed page (ties: greatest page_id).

    A max_by aggregate on the metadata columns: partial per task, then one
    row per (as_of, feed) after the shuffle; html is never shuffled.
    """
    meta = with_feed(pages.where(F.col("html").isNotNull())
                     .select("page_id", "url", "fetched_at")).where(F.col("feed").isNotNull())
    latest = F.max_by(F.struct("page_id", "url", "fetched_at"),
                      F.struct("fetched_at", "page_id"))
    return (meta.groupBy("as_of", "feed").agg(latest.alias("page"))
            .select("as_of", "feed", "page.page_id", "page.url", "page.fetched_at"))


def complete_run_dates(chosen: DataFrame) -> DataFrame:
    """Run dates whose chosen snapshots include both feeds."""
    return (chosen.groupBy("as_of").agg(F.count_distinct("feed").alias("feeds"))
            .where(F.col("feeds") == 2).select("as_of"))


def chosen_page_html(pages: DataFrame, keys: DataFrame) -> DataFrame:
    """The chosen pages with their html and run date, one row per chosen page.

    ``keys`` (page_id, as_of, feed) has at most two rows per run date and
    comes marked for broadcast, so the pages table is
    filtered where it is scanned. Redelivered copies of a page collapse in
    each task before the shuffle (a page delivered a million times still
    crosses the network about once per task), and the distinct pages are then
    dealt out over one task per core so the parser runs in parallel however
    few pages there are.
    """
    tasks = pages.sparkSession.sparkContext.defaultParallelism
    return (pages.drop("feed", "as_of").join(keys, "page_id")
            .dropDuplicates(["page_id"])
            .repartition(tasks)
            .select("page_id", "feed", "as_of", "url", "html", "fetched_at"))


def feed_completeness(pages: DataFrame) -> DataFrame:
    """Per run date: landed buy, sale, other and failed pages, and whether it is complete."""
    meta = with_feed(pages.select("page_id", "url", "fetched_at",
                                  F.col("html").isNotNull().alias("landed")))
    landed = F.col("landed")

    def count_if(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    counts = meta.groupBy("as_of").agg(
        count_if(landed & (F.col("feed") == BUY_FEED)).alias("buy_pages"),
        count_if(landed & (F.col("feed") == SALE_FEED)).alias("sale_pages"),
        count_if(F.col("feed").isNull()).alias("other_pages"),
        count_if(~landed).alias("failed_pages"))
    return counts.withColumn("complete", (F.col("buy_pages") > 0) & (F.col("sale_pages") > 0))


# ---------------------------------------------------------------- the same results in SQL
# The same results stated in plain SQL over feed_pages, used by the tests.
FEED_SQL = ("CASE regexp_extract(regexp_extract(url, '\\?([^#]*)', 1), '(^|&)tc=([^&]*)', 2) "
            "WHEN '1' THEN 'buy' WHEN '2' THEN 'sale' END")
RUN_DATE_SQL = "CAST(fetched_at AT TIME ZONE 'UTC' AS DATE)"

SCAN_FEED_PAGES_SQL = f"""
WITH p AS (SELECT page_id, url, fetched_at, {RUN_DATE_SQL} AS as_of, {FEED_SQL} AS feed
           FROM feed_pages WHERE html IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY as_of, feed
                                   ORDER BY fetched_at DESC, page_id DESC) AS rn
      FROM p WHERE feed IS NOT NULL)
SELECT as_of, feed, page_id, url, fetched_at FROM r WHERE rn = 1
"""

FEED_COMPLETENESS_SQL = f"""
SELECT as_of, buy_pages, sale_pages, other_pages, failed_pages,
       buy_pages > 0 AND sale_pages > 0 AS complete
FROM (SELECT {RUN_DATE_SQL} AS as_of,
             count(*) FILTER (WHERE html IS NOT NULL AND {FEED_SQL} = 'buy') AS buy_pages,
             count(*) FILTER (WHERE html IS NOT NULL AND {FEED_SQL} = 'sale') AS sale_pages,
             count(*) FILTER (WHERE {FEED_SQL} IS NULL) AS other_pages,
             count(*) FILTER (WHERE html IS NULL) AS failed_pages
      FROM feed_pages GROUP BY ALL) c
"""

# The latest fetch date having a buy page and a sale page.
LATEST_RUN_DATE_SQL = f"""(SELECT max(as_of) FROM (
  SELECT {RUN_DATE_SQL} AS as_of FROM feed_pages WHERE {FEED_SQL} IS NOT NULL AND html IS NOT NULL
  GROUP BY 1 HAVING count(DISTINCT {FEED_SQL}) = 2) c)"""
