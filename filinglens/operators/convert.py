"""Typed trade rows from raw listing rows, with rejects set aside.

Raw rows (page_id, feed, as_of, row_idx, cells, href) come from the page
extractor or from an older scraper's table. A row is accepted when its six
conversions succeed, in the order trade date, filing time, cost, shares,
value, shares total; otherwise it is rejected with the first failure as its
reason. Everything here is a per-row projection: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglens import schema
from filinglens.functions.cells import cell
from filinglens.functions.parsing import (
    normalize_side,
    parse_cost,
    parse_filing_time,
    parse_grouped_int,
    parse_trade_date,
)
from filinglens.functions.times import utc_midnight

ROW_KEYS = ["page_id", "row_idx", "feed", "as_of"]


def typed_columns(corrected: bool = False) -> dict[str, Column]:
    """The eleven trade columns of a raw row, as expressions over ``cells``/``href``/``as_of``.

    ``corrected`` fixes two conversion quirks of the original loader: commas
    in prices are removed, and a filing time that would fall after the run
    date is put in the previous year.
    """
    cells, as_of = F.col("cells"), F.col("as_of")
    return {
        "ticker": cell(cells, 1),
        "owner": cell(cells, 2),
        "relationship": cell(cells, 3),
        "transaction_date": parse_trade_date(cell(cells, 4)),
        "transaction_type": normalize_side(cell(cells, 5)),
        "cost": parse_cost(cell(cells, 6), strip_commas=corrected),
        "shares": parse_grouped_int(cell(cells, 7)),
        "value": parse_grouped_int(cell(cells, 8)),
        "shares_total": parse_grouped_int(cell(cells, 9)),
        "notification_date": parse_filing_time(cell(cells, 10), as_of,
                                               roll_back_future=corrected),
        "url": F.coalesce(F.col("href"), F.lit("")),
    }


def _reject_reason() -> Column:
    checks = [("date", "transaction_date"), ("secDate", "notification_date"),
              ("cost", "cost"), ("shares", "shares"), ("value", "value"),
              ("sharesTotal", "shares_total")]
    reason = F.lit(None).cast("string")
    for name, column in reversed(checks):
        reason = F.when(F.col(column).isNull(), F.lit(name)).otherwise(reason)
    return reason


def skip_header_row(raw: DataFrame) -> DataFrame:
    """Drop each page's first matched row, whatever it holds."""
    return raw.where(F.col("row_idx") > 0)


def listed_rows(raw: DataFrame, skip_header: bool = True) -> DataFrame:
    """Raw rows that take part in conversion: all but each page's row 0, by position."""
    return skip_header_row(raw) if skip_header else raw


def project_transactions(raw: DataFrame, corrected: bool = False) -> DataFrame:
    """Row keys and the eleven typed columns of every listed row, unvalidated
    (a column is null where its conversion fails)."""
    typed = [expr.alias(name) for name, expr in typed_columns(corrected).items()]
    return listed_rows(raw, skip_header=not corrected).select(*ROW_KEYS, *typed)


def classify_rows(raw: DataFrame, corrected: bool = False, keep_header: bool = False,
                  keep_raw: bool = False) -> DataFrame:
    """Listed rows with their typed columns and ``reject_reason`` (null when accepted).

    Row 0 of each page is skipped by position unless ``corrected`` (a header
    row then fails conversion instead) or ``keep_header``. ``keep_raw`` also
    carries the raw ``cells`` and ``href``.
    """
    typed = [expr.alias(name) for name, expr in typed_columns(corrected).items()]
    extra = ["cells", "href"] if keep_raw else []
    rows = raw if keep_header else listed_rows(raw, skip_header=not corrected)
    return (rows.select(*ROW_KEYS, *extra, *typed)
            .withColumn("reject_reason", _reject_reason()))


def accepted_rows(classified: DataFrame) -> DataFrame:
    """The rows of ``classify_rows`` without a reject reason (all columns but the reason).

    The rows pass through a generator instead of a filter: Spark would push
    a filter on the reason below the projection and parse every cell twice,
    once for the test and once for the values.
    """
    columns = [c for c in classified.columns if c != "reject_reason"]
    accepted = F.when(F.col("reject_reason").isNull(), F.struct(*columns))
    return classified.select(F.inline(F.filter(F.array(accepted), lambda r: r.isNotNull())))


def convert_rows(raw: DataFrame, corrected: bool = False) -> DataFrame:
    """Accepted rows: keys plus the eleven typed trade columns."""
    return accepted_rows(classify_rows(raw, corrected))


def listed_filings(raw: DataFrame, keep: list[str]) -> DataFrame:
    """Every filing that raw rows list, by the corrected rules and whatever day it was filed.

    Columns: those named in ``keep``, then the eleven trade columns.
    """
    typed = [expr.alias(name) for name, expr in typed_columns(corrected=True).items()]
    return accepted_rows(raw.select(*keep, *typed).withColumn("reject_reason", _reject_reason()))


def distinct_filings(raw: DataFrame) -> DataFrame:
    """Every filing that raw rows list, once, by the corrected rules and whatever day it was filed.

    A filing is the tuple of the eleven trade columns. ``raw`` carries the
    ``fetched_at`` of its pages; ``first_seen`` is the earliest of them, and
    ``notification_day`` the filing day. Copies collapse in each task before
    the shuffle.
    """
    return (listed_filings(raw, ["fetched_at"]).groupBy(*schema.TRADE_COLUMNS).agg(F.min("fetched_at").alias("first_seen"))
            .withColumn("notification_day", F.to_date("notification_date")))


def reject_rows(raw: DataFrame) -> DataFrame:
    """Rejected rows with the first conversion that failed."""
    return (classify_rows(raw).where(F.col("reject_reason").isNotNull())
            .select(*ROW_KEYS, "reject_reason"))


def in_day_window(corrected: bool = False) -> Column:
    """Filed after the report day's 00:00 (inclusive when corrected) and before the run date's."""
    filed = F.col("notification_date")
    start = utc_midnight(F.date_sub(F.col("as_of"), 1))
    end = utc_midnight(F.col("as_of"))
    lower = filed >= start if corrected else filed > start
    return lower & (filed < end)


def filter_last_day(typed: DataFrame, corrected: bool = False) -> DataFrame:
    """Typed rows filed on the day before their own run date, window ends excluded."""
    return typed.where(in_day_window(corrected))


def constraint_violations(typed: DataFrame) -> DataFrame:
    """One row per typed row and broken column limit: column_name, problem.

    Limits of the stored table: no null column; ``ticker`` at most 20
    characters and the other text columns at most 2,000 (counted in Unicode
    characters).
    """
    problems = []
    for name in schema.TRADE_COLUMNS:
        problems.append(F.when(F.col(name).isNull(),
                               F.struct(F.lit(name).alias("column_name"),
                                        F.lit("null").alias("problem"))))
    for name, limit in schema.TEXT_LIMITS.items():
        problems.append(F.when(F.length(name) > limit,
                               F.struct(F.lit(name).alias("column_name"),
                                        F.lit("too_long").alias("problem"))))
    found = F.filter(F.array(*problems), lambda p: p.isNotNull())
    keys = [c for c in ("page_id", "row_idx", "as_of") if c in typed.columns]
    return typed.select(*keys, F.inline(found))


def violation_flag() -> Column:
    """True when a typed row breaks any column limit (same rules as ``constraint_violations``)."""
    broken = F.lit(False)
    for name in schema.TRADE_COLUMNS:
        broken = broken | F.col(name).isNull()
    for name, limit in schema.TEXT_LIMITS.items():
        broken = broken | F.coalesce(F.length(name) > limit, F.lit(False))
    return broken


# ---------------------------------------------------------------- the same results in SQL
# The same conversions stated in plain SQL over scraped_rows, used by the
# tests to check the DataFrame plans. @BODY@ is replaced by each statement.
# The White_Space characters as a regular-expression class for the SQL statements.
WHITE_SPACE_CLASS_SQL = r"[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_TRADE_DATE_RE = r"^([A-Za-z]{3}) +([0-9]{1,2}) +''([0-9]{2})$"
_FILING_RE = r"^([A-Za-z]{3}) +([0-9]{1,2}) +([0-9]{1,2}):([0-9]{2}) +(AM|PM)$"
_DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_MONTHS_SQL = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"


def _cell_sql(position: int) -> str:
    return (f"regexp_replace(coalesce(cells[{position}], ''), "
            f"'^{WHITE_SPACE_CLASS_SQL}+|{WHITE_SPACE_CLASS_SQL}+$', '', 'g')")


def _int_sql(text: str) -> str:
    digits = f"replace({text}, ',', '')"
    return f"CASE WHEN regexp_matches({digits}, '^[+-]?[0-9]+$') THEN TRY_CAST({digits} AS BIGINT) END"


SCRAPED_TYPED_SQL = f"""
WITH c AS (
  SELECT page_id, row_idx, feed, as_of, href,
         {', '.join(f'{_cell_sql(i)} AS c{i}' for i in range(1, 11))}
  FROM scraped_rows),
t AS (
  SELECT page_id, row_idx, feed, as_of,
    c1 AS ticker, c2 AS owner, c3 AS relationship,
    CASE WHEN regexp_matches(c4, '{_TRADE_DATE_RE}') THEN timezone('UTC', CAST(TRY(make_date(
      CAST(regexp_extract(c4, '{_TRADE_DATE_RE}', 3) AS INT)
        + CASE WHEN CAST(regexp_extract(c4, '{_TRADE_DATE_RE}', 3) AS INT) >= 69 THEN 1900 ELSE 2000 END,
      list_position({_MONTHS_SQL}, lower(regexp_extract(c4, '{_TRADE_DATE_RE}', 1))),
      CAST(regexp_extract(c4, '{_TRADE_DATE_RE}', 2) AS INT))) AS TIMESTAMP)) END AS transaction_date,
    CASE WHEN c5 IN ('Buy', 'Sale') THEN c5 ELSE '' END AS transaction_type,
    CASE WHEN regexp_matches(c6, '{_DECIMAL_RE}') AND isfinite(TRY_CAST(c6 AS DOUBLE))
         THEN TRY_CAST(c6 AS DOUBLE) END AS cost,
    {_int_sql('c7')} AS shares,
    {_int_sql('c8')} AS value,
    {_int_sql('c9')} AS shares_total,
    CASE WHEN regexp_matches(c10, '{_FILING_RE}')
          AND CAST(regexp_extract(c10, '{_FILING_RE}', 3) AS INT) <= 12
          AND CAST(regexp_extract(c10, '{_FILING_RE}', 4) AS INT) <= 59
         THEN timezone('UTC', TRY(make_timestamp(
           year(as_of),
           list_position({_MONTHS_SQL}, lower(regexp_extract(c10, '{_FILING_RE}', 1))),
           CAST(regexp_extract(c10, '{_FILING_RE}', 2) AS INT),
           CAST(regexp_extract(c10, '{_FILING_RE}', 3) AS INT) % 12
             + CASE WHEN regexp_extract(c10, '{_FILING_RE}', 5) = 'PM' THEN 12 ELSE 0 END,
           CAST(regexp_extract(c10, '{_FILING_RE}', 4) AS INT), 0))) END AS notification_date,
    coalesce(href, '') AS url
  FROM c),
k AS (
  SELECT *, CASE WHEN transaction_date IS NULL THEN 'date'
                 WHEN notification_date IS NULL THEN 'secDate'
                 WHEN cost IS NULL THEN 'cost'
                 WHEN shares IS NULL THEN 'shares'
                 WHEN value IS NULL THEN 'value'
                 WHEN shares_total IS NULL THEN 'sharesTotal' END AS reject_reason
  FROM t),
w AS (
  SELECT *, reject_reason IS NULL AND row_idx > 0
            AND notification_date > timezone('UTC', CAST(as_of - 1 AS TIMESTAMP))
            AND notification_date < timezone('UTC', CAST(as_of AS TIMESTAMP)) AS in_window,
         reject_reason IS NULL AND row_idx > 0 AND (
            length(ticker) > 20 OR length(owner) > 2000 OR length(relationship) > 2000
            OR length(transaction_type) > 2000 OR length(url) > 2000) AS too_long
  FROM k)
@BODY@
"""

_TRADE_SELECT = ("page_id, row_idx, feed, as_of, ticker, owner, relationship, transaction_date, "
                 "transaction_type, cost, shares, value, shares_total, notification_date, url")

PARSE_TRADE_DATE_SQL = SCRAPED_TYPED_SQL.replace(
    "@BODY@", "SELECT page_id, row_idx, transaction_date AS trade_date FROM w")
PARSE_FILING_TIME_SQL = SCRAPED_TYPED_SQL.replace(
    "@BODY@", "SELECT page_id, row_idx, notification_date AS filed_at FROM w")
PARSE_COST_SQL = SCRAPED_TYPED_SQL.replace("@BODY@", "SELECT page_id, row_idx, cost FROM w")
PARSE_GROUPED_INTS_SQL = SCRAPED_TYPED_SQL.replace(
    "@BODY@", "SELECT page_id, row_idx, shares, value, shares_total FROM w")
NORMALIZE_SIDE_SQL = SCRAPED_TYPED_SQL.replace(
    "@BODY@", "SELECT page_id, row_idx, transaction_type FROM w")
SKIP_HEADER_ROW_SQL = "SELECT * FROM scraped_rows WHERE row_idx > 0"
PROJECT_TRANSACTIONS_SQL = SCRAPED_TYPED_SQL.replace(
    "@BODY@", f"SELECT {_TRADE_SELECT} FROM w WHERE row_idx > 0")
CONVERT_SCRAPED_ROWS_SQL = SCRAPED_TYPED_SQL.replace(
    "@BODY@", f"SELECT {_TRADE_SELECT} FROM w WHERE row_idx > 0 AND reject_reason IS NULL")
REJECT_MALFORMED_ROWS_SQL = SCRAPED_TYPED_SQL.replace(
    "@BODY@", "SELECT page_id, row_idx, feed, as_of, reject_reason FROM w "
              "WHERE row_idx > 0 AND reject_reason IS NOT NULL")
FILTER_LAST_DAY_SQL = SCRAPED_TYPED_SQL.replace(
    "@BODY@", f"SELECT {_TRADE_SELECT} FROM w WHERE in_window")
CHECK_CONSTRAINTS_SQL = SCRAPED_TYPED_SQL.replace("@BODY@", """
SELECT page_id, row_idx, as_of, column_name, problem FROM (
  SELECT page_id, row_idx, as_of, 'ticker' AS column_name, 'too_long' AS problem
    FROM w WHERE row_idx > 0 AND reject_reason IS NULL AND length(ticker) > 20
  UNION ALL SELECT page_id, row_idx, as_of, 'owner', 'too_long'
    FROM w WHERE row_idx > 0 AND reject_reason IS NULL AND length(owner) > 2000
  UNION ALL SELECT page_id, row_idx, as_of, 'relationship', 'too_long'
    FROM w WHERE row_idx > 0 AND reject_reason IS NULL AND length(relationship) > 2000
  UNION ALL SELECT page_id, row_idx, as_of, 'transaction_type', 'too_long'
    FROM w WHERE row_idx > 0 AND reject_reason IS NULL AND length(transaction_type) > 2000
  UNION ALL SELECT page_id, row_idx, as_of, 'url', 'too_long'
    FROM w WHERE row_idx > 0 AND reject_reason IS NULL AND length(url) > 2000) v
""")
