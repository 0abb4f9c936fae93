"""Checks and repairs of the loaded data: duplicates, gaps, rejects, lost filings.

All of them are aggregations that Spark combines map-side; none gathers a
whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglens import schema
from filinglens.functions.cells import trim_space
from filinglens.operators.convert import (
    WHITE_SPACE_CLASS_SQL,
    SCRAPED_TYPED_SQL,
    classify_rows,
    in_day_window,
    reject_rows,
    violation_flag,
)
from filinglens.operators.messages import calendar_days


def _flag(condition) -> F.Column:
    return F.when(condition, 1).otherwise(0)


def duplicate_load_audit(trades: DataFrame) -> DataFrame:
    """Per filing day: stored rows, distinct contents (all columns but id), extra copies."""
    contents = trades.groupBy(*schema.CONTENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return (contents.groupBy("notification_day")
            .agg(F.sum("copies").alias("stored_rows"),
                 F.count(F.lit(1)).alias("distinct_rows"))
            .withColumn("extra_copies", F.col("stored_rows") - F.col("distinct_rows")))


def dedupe_transactions(trades: DataFrame) -> DataFrame:
    """One stored row per distinct content, keeping the smallest id (code-point order)."""
    return (trades.groupBy(*schema.CONTENT_COLUMNS).agg(F.min("id").alias("id"))
            .select(*schema.STORED_COLUMNS))


def missing_report_days(trades: DataFrame) -> DataFrame:
    """Calendar days between the first and last filing day with no stored row."""
    present = trades.select(F.col("notification_day").alias("report_day")).distinct()
    return (calendar_days(trades).join(present, "report_day", "left_anti")
            .select("report_day", F.date_format("report_day", "EEEE").alias("weekday")))


def role_title_variants(trades: DataFrame) -> DataFrame:
    """Per filing day, role titles written in more than one way.

    The role reports group titles verbatim, so 'Director' and 'director ' are
    separate roles. This lists, per day and title (lower-cased, edge white
    space trimmed), the verbatim variants found and the rows they hold.
    """
    title = F.lower(trim_space(F.col("relationship")))
    per_variant = (trades.groupBy(F.col("notification_day").alias("report_day"),
                                  title.alias("title"), "relationship")
                   .agg(F.count(F.lit(1)).alias("rows")))
    return (per_variant.groupBy("report_day", "title")
            .agg(F.array_sort(F.collect_list("relationship")).alias("variants"),
                 F.sum("rows").alias("rows"))
            .where(F.size("variants") > 1))


def reject_summary(raw: DataFrame) -> DataFrame:
    """Rejected rows per run date, feed and reason (in place of per-row log lines)."""
    return (reject_rows(raw).groupBy("as_of", "feed", "reject_reason")
            .agg(F.count(F.lit(1)).alias("rejected")))


def ingest_reconciliation(raw: DataFrame) -> DataFrame:
    """Per page: listed rows split into skipped header, accepted and rejected rows,
    with the accepted rows inside the day window and those breaking a column limit."""
    rows = classify_rows(raw, keep_header=True)
    skipped = F.col("row_idx") == 0
    accepted = ~skipped & F.col("reject_reason").isNull()
    return (rows.groupBy("page_id", "feed", "as_of").agg(
        F.count(F.lit(1)).alias("listed_rows"),
        F.sum(_flag(skipped)).cast("bigint").alias("skipped"),
        F.sum(_flag(accepted)).cast("bigint").alias("accepted"),
        F.sum(_flag(~skipped & F.col("reject_reason").isNotNull())).cast("bigint")
        .alias("rejected"),
        F.sum(_flag(accepted & in_day_window())).cast("bigint").alias("in_window"),
        F.sum(_flag(accepted & violation_flag())).cast("bigint").alias("too_long")))


def lost_late_filings(listed: DataFrame) -> DataFrame:
    """Filings that no run date's day window takes in.

    ``listed`` holds the accepted rows of the chosen pages of every complete
    run date (as_of plus the eleven trade columns). A filing is the tuple of
    the eleven columns; it is lost when none of the run dates listing it has
    it inside the window. Output: the filing, its first run date and the
    number of run dates listing it.
    """
    per_date = (listed.groupBy(*schema.TRADE_COLUMNS, "as_of")
                .agg(F.max(_flag(in_day_window())).alias("taken")))
    filings = per_date.groupBy(*schema.TRADE_COLUMNS).agg(
        F.min("as_of").alias("first_listed"),
        F.count(F.lit(1)).alias("listings"),
        F.max("taken").alias("taken"))
    return filings.where(F.col("taken") == 0).drop("taken")


# ---------------------------------------------------------------- the same results in SQL
# The same results stated in plain SQL over the tables, used by the tests.
_CONTENT = ", ".join(schema.CONTENT_COLUMNS)

DUPLICATE_LOAD_AUDIT_SQL = f"""
SELECT notification_day, CAST(sum(copies) AS BIGINT) AS stored_rows, count(*) AS distinct_rows,
       CAST(sum(copies) AS BIGINT) - count(*) AS extra_copies
FROM (SELECT {_CONTENT}, count(*) AS copies FROM insider_trades GROUP BY ALL) c
GROUP BY notification_day
"""

DEDUPE_TRANSACTIONS_SQL = f"""
SELECT min(id) AS id, {", ".join(c for c in schema.CONTENT_COLUMNS)}
FROM insider_trades GROUP BY ALL
"""

MISSING_REPORT_DAYS_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(min(notification_day), max(notification_day),
                                                 INTERVAL 1 DAY)) AS DATE) AS report_day
              FROM insider_trades)
SELECT report_day, dayname(report_day) AS weekday FROM days
WHERE report_day NOT IN (SELECT DISTINCT notification_day FROM insider_trades)
"""

REJECT_SUMMARY_SQL = SCRAPED_TYPED_SQL.replace("@BODY@", """
SELECT as_of, feed, reject_reason, count(*) AS rejected FROM w
WHERE row_idx > 0 AND reject_reason IS NOT NULL GROUP BY ALL
""")

INGEST_RECONCILIATION_SQL = SCRAPED_TYPED_SQL.replace("@BODY@", """
SELECT page_id, max(feed) AS feed, max(as_of) AS as_of, count(*) AS listed_rows,
       count(*) FILTER (WHERE row_idx = 0) AS skipped,
       count(*) FILTER (WHERE row_idx > 0 AND reject_reason IS NULL) AS accepted,
       count(*) FILTER (WHERE row_idx > 0 AND reject_reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE in_window) AS in_window,
       count(*) FILTER (WHERE too_long) AS too_long
FROM w GROUP BY page_id
""")

ROLE_TITLE_VARIANTS_SQL = f"""
WITH v AS (
  SELECT notification_day AS report_day,
         lower(regexp_replace(relationship,
                              '^{WHITE_SPACE_CLASS_SQL}+|{WHITE_SPACE_CLASS_SQL}+$', '', 'g'))
           AS title,
         relationship, count(*) AS n
  FROM insider_trades GROUP BY ALL)
SELECT report_day, title, list_sort(list(relationship)) AS variants, CAST(sum(n) AS BIGINT) AS rows
FROM v GROUP BY report_day, title HAVING count(*) > 1
"""
