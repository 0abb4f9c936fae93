"""Daily report figures over the stored trade history.

Every figure is computed per filing day (``report_day`` = ``notification_day``)
so one job covers the whole history; the single-day forms filter the day first,
which prunes the day partition of the stored table, and then drop the key.

All aggregates are sums and counts, so Spark combines them map-side before the
shuffle: a hot ticker (one may hold a tenth of all rows) reaches the exchange as
one partial row per task, never as its raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filinglens.functions.times import as_date

BUY, SALE = "Buy", "Sale"
TOP_K = 20


def report_day_of(as_of) -> dt.date:
    """The filing day a run on ``as_of`` reports: the day before."""
    return as_date(as_of) - dt.timedelta(days=1)


def day_rows(trades: DataFrame, as_of) -> DataFrame:
    """Stored rows filed on the report day of ``as_of`` (midnight filings included)."""
    return trades.where(F.col("notification_day") == F.lit(report_day_of(as_of)))


def filter_report_day(trades: DataFrame, as_of) -> DataFrame:
    """The stored rows the reports of ``as_of`` cover (same as ``day_rows``)."""
    return day_rows(trades, as_of)


def filter_side(trades: DataFrame, side: str) -> DataFrame:
    """Rows whose type is exactly ``side`` ('Buy' or 'Sale')."""
    return trades.where(F.col("transaction_type") == side)


def _by_day(trades: DataFrame) -> DataFrame:
    return trades.withColumnRenamed("notification_day", "report_day")


def _sides(trades: DataFrame) -> DataFrame:
    return trades.where(F.col("transaction_type").isin(BUY, SALE))


# ---------------------------------------------------------------- per type
def transaction_type_counts(trades: DataFrame) -> DataFrame:
    """Rows and summed value per filing day and type ('' is its own type)."""
    return (_by_day(trades)
            .groupBy("report_day", "transaction_type")
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 F.sum("value").alias("total_value")))


def transaction_type_count(trades: DataFrame, as_of) -> DataFrame:
    """The report day's rows and summed value per type, sorted by type ('' first)."""
    return (transaction_type_counts(day_rows(trades, as_of))
            .drop("report_day").orderBy("transaction_type"))


# ---------------------------------------------------------------- per role
def relationship_counts(trades: DataFrame) -> DataFrame:
    """Rows and summed value per day, verbatim role title and type, ranked per day."""
    grouped = (_by_day(trades)
               .groupBy("report_day", "relationship", "transaction_type")
               .agg(F.count(F.lit(1)).alias("transaction_count"),
                    F.sum("value").alias("total_value")))
    order = Window.partitionBy("report_day").orderBy(
        F.desc("total_value"), F.asc("relationship"), F.asc("transaction_type"))
    return grouped.select("report_day", F.row_number().over(order).alias("rank"),
                          "relationship", "transaction_type", "transaction_count",
                          "total_value")


def relationship_count(trades: DataFrame, as_of) -> DataFrame:
    """The report day's role/type totals, largest total first, with their rank."""
    return (relationship_counts(day_rows(trades, as_of))
            .drop("report_day").orderBy("rank"))


# ---------------------------------------------------------------- per ticker
def side_values(trades: DataFrame) -> DataFrame:
    """Count and summed value of buys and of sales per day and ticker."""
    return (_by_day(_sides(trades))
            .groupBy("report_day", "ticker", F.col("transaction_type").alias("side"))
            .agg(F.count(F.lit(1)).alias("trades"), F.sum("value").alias("total_value")))


def signed_value() -> Column:
    """A trade's contribution to net buying: +value for a buy, -value for a sale."""
    return F.when(F.col("transaction_type") == BUY, F.col("value")).otherwise(-F.col("value"))


def net_values(trades: DataFrame) -> DataFrame:
    """Bought minus sold value per day and ticker; tickers with only '' rows are absent.

    Equal to a full outer join of the per-side sums on ticker, computed in one
    scan and one partially aggregated shuffle instead of two scans, two
    shuffles and a sort-merge join.
    """
    return (_by_day(_sides(trades))
            .groupBy("report_day", "ticker")
            .agg(F.sum(signed_value()).alias("total_value")))


def net_value_by_ticker(trades: DataFrame, as_of) -> DataFrame:
    """The report day's net buying per ticker."""
    return net_values(day_rows(trades, as_of)).drop("report_day")


def top_net(net: DataFrame, k: int = TOP_K, highest: bool = True) -> DataFrame:
    """The k highest (or lowest) nets of each day, ties by ticker, with their rank.

    ``row_number() <= k`` over a day window plans as a WindowGroupLimit, so
    each task keeps only its k best rows per day before the day shuffle.
    """
    value_order = F.desc("total_value") if highest else F.asc("total_value")
    order = Window.partitionBy("report_day").orderBy(value_order, F.asc("ticker"))
    return (net.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("report_day", "rank", "ticker", "total_value"))


def top_buys(trades: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per day, the k tickers with the highest net buying (sign kept)."""
    return top_net(net_values(trades), k, highest=True)


def top_sells(trades: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per day, the k tickers with the lowest net buying, most negative first."""
    return top_net(net_values(trades), k, highest=False)


def top_buy(trades: DataFrame, as_of, k: int = TOP_K) -> DataFrame:
    """The report day's k highest nets: rank, ticker, total_value."""
    return top_buys(day_rows(trades, as_of), k).drop("report_day").orderBy("rank")


def top_sell(trades: DataFrame, as_of, k: int = TOP_K) -> DataFrame:
    """The report day's k lowest nets, most negative first."""
    return top_sells(day_rows(trades, as_of), k).drop("report_day").orderBy("rank")


# ---------------------------------------------------------------- shared totals
def day_ticker_totals(trades: DataFrame) -> DataFrame:
    """Rows and summed value per day, ticker and type: one aggregate all reports derive from.

    The type counts, the nets and the side tickers of a day are all sums or
    keys of this table, so a digest scans and shuffles the trades once.
    """
    return (_by_day(trades)
            .groupBy("report_day", "ticker", "transaction_type")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("value").alias("total_value")))


def type_counts_of(totals: DataFrame) -> DataFrame:
    """transaction_type_counts from day-ticker totals."""
    return (totals.groupBy("report_day", "transaction_type")
            .agg(F.sum("rows").alias("transaction_count"),
                 F.sum("total_value").alias("total_value")))


def ticker_days_of(totals: DataFrame) -> DataFrame:
    """Per day and ticker: net buying and whether it had a buy and a sale.

    Derived from day-ticker totals without filtering them, so the plan below
    stays identical across the report branches and Spark reuses its shuffle.
    Only tickers with a buy or a sale carry a net (a side with no rows counts 0).
    """
    side_value = (F.when(F.col("transaction_type") == BUY, F.col("total_value"))
                  .when(F.col("transaction_type") == SALE, -F.col("total_value"))
                  .otherwise(F.lit(0)))
    return (totals.groupBy("report_day", "ticker")
            .agg(F.sum(side_value).alias("total_value"),
                 F.max(F.col("transaction_type") == BUY).alias("has_buy"),
                 F.max(F.col("transaction_type") == SALE).alias("has_sale")))


# ---------------------------------------------------------------- tickers
def side_tickers(trades: DataFrame) -> DataFrame:
    """Distinct (day, side, ticker) for buys and sales."""
    return (_by_day(_sides(trades))
            .select("report_day", F.col("transaction_type").alias("side"), "ticker")
            .distinct())


def tickers_on_side(trades: DataFrame, as_of, side: str) -> DataFrame:
    """Distinct tickers with at least one row of exactly ``side`` on the report day."""
    return filter_side(day_rows(trades, as_of), side).select("ticker").distinct()


def buy_tickers(trades: DataFrame, as_of) -> DataFrame:
    return tickers_on_side(trades, as_of, BUY)


def sale_tickers(trades: DataFrame, as_of) -> DataFrame:
    return tickers_on_side(trades, as_of, SALE)


def approx_side_ticker_counts(trades: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct tickers per day and side, from mergeable HyperLogLog++ sketches.

    The sketches merge map-side, so the shuffle carries one fixed-size sketch
    per task and group instead of the distinct tickers themselves.
    """
    return (_by_day(_sides(trades))
            .groupBy("report_day", F.col("transaction_type").alias("side"))
            .agg(F.approx_count_distinct("ticker", relative_error).alias("tickers")))


# ---------------------------------------------------------------- the same results in SQL
# The same results stated in plain SQL over the tables (insider_trades,
# load_marker), used by the tests to check the DataFrame plans. Single-day
# statements report the day the load marker names (the last loaded day; the
# last stored filing day without a marker), as the table-level jobs do.
REPORT_DAY_SQL = """(SELECT coalesce((SELECT max(updated_at) FROM load_marker WHERE id = 1),
                        (SELECT max(notification_day) FROM insider_trades)))"""

DAY_ROWS_SQL = f"SELECT * FROM insider_trades WHERE notification_day = {REPORT_DAY_SQL}"

FILTER_REPORT_DAY_SQL = DAY_ROWS_SQL
FILTER_SIDE_SQL = f"SELECT * FROM ({DAY_ROWS_SQL}) d WHERE transaction_type IN ('Buy', 'Sale')"

TRANSACTION_TYPE_COUNT_SQL = f"""
SELECT transaction_type, count(*) AS transaction_count, CAST(sum(value) AS BIGINT) AS total_value
FROM ({DAY_ROWS_SQL}) d
GROUP BY transaction_type
"""

RELATIONSHIP_COUNT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_value DESC, relationship, transaction_type) AS INT)
         AS rank, relationship, transaction_type, transaction_count, total_value
FROM (SELECT relationship, transaction_type, count(*) AS transaction_count,
             CAST(sum(value) AS BIGINT) AS total_value
      FROM ({DAY_ROWS_SQL}) d GROUP BY relationship, transaction_type) g
"""

# Net buying as a full outer join of the per-side sums, the literal form of
# the rule (the DataFrame plan uses one conditional aggregate instead).
NET_VALUE_BY_TICKER_SQL = f"""
WITH d AS ({DAY_ROWS_SQL}),
sale AS (SELECT ticker, sum(value) AS v FROM d WHERE transaction_type = 'Sale' GROUP BY ticker),
buy AS (SELECT ticker, sum(value) AS v FROM d WHERE transaction_type = 'Buy' GROUP BY ticker)
SELECT coalesce(sale.ticker, buy.ticker) AS ticker,
       CAST(coalesce(buy.v, 0) - coalesce(sale.v, 0) AS BIGINT) AS total_value
FROM sale FULL OUTER JOIN buy ON sale.ticker = buy.ticker
"""

TOP_BUY_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_value DESC, ticker) AS INT) AS rank,
         ticker, total_value
  FROM ({NET_VALUE_BY_TICKER_SQL}) n) r
WHERE rank <= 20
"""

TOP_SELL_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_value ASC, ticker) AS INT) AS rank,
         ticker, total_value
  FROM ({NET_VALUE_BY_TICKER_SQL}) n) r
WHERE rank <= 20
"""

BUY_TICKERS_SQL = f"SELECT DISTINCT ticker FROM ({DAY_ROWS_SQL}) d WHERE transaction_type = 'Buy'"
SALE_TICKERS_SQL = f"SELECT DISTINCT ticker FROM ({DAY_ROWS_SQL}) d WHERE transaction_type = 'Sale'"

TRANSACTION_TYPE_COUNT_HISTORY_SQL = """
SELECT notification_day AS report_day, transaction_type, count(*) AS transaction_count,
       CAST(sum(value) AS BIGINT) AS total_value
FROM insider_trades GROUP BY notification_day, transaction_type
"""

RELATIONSHIP_COUNT_HISTORY_SQL = """
SELECT report_day,
       CAST(row_number() OVER (PARTITION BY report_day
                               ORDER BY total_value DESC, relationship, transaction_type) AS INT)
         AS rank,
       relationship, transaction_type, transaction_count, total_value
FROM (SELECT notification_day AS report_day, relationship, transaction_type,
             count(*) AS transaction_count, CAST(sum(value) AS BIGINT) AS total_value
      FROM insider_trades GROUP BY notification_day, relationship, transaction_type) g
"""

SIDE_VALUE_BY_TICKER_SQL = """
SELECT notification_day AS report_day, ticker, transaction_type AS side, count(*) AS trades,
       CAST(sum(value) AS BIGINT) AS total_value
FROM insider_trades WHERE transaction_type IN ('Buy', 'Sale')
GROUP BY notification_day, ticker, transaction_type
"""

NET_VALUE_BY_TICKER_HISTORY_SQL = """
WITH sale AS (SELECT notification_day AS report_day, ticker, sum(value) AS v FROM insider_trades
              WHERE transaction_type = 'Sale' GROUP BY ALL),
buy AS (SELECT notification_day AS report_day, ticker, sum(value) AS v FROM insider_trades
        WHERE transaction_type = 'Buy' GROUP BY ALL)
SELECT coalesce(sale.report_day, buy.report_day) AS report_day,
       coalesce(sale.ticker, buy.ticker) AS ticker,
       CAST(coalesce(buy.v, 0) - coalesce(sale.v, 0) AS BIGINT) AS total_value
FROM sale FULL OUTER JOIN buy ON sale.report_day = buy.report_day AND sale.ticker = buy.ticker
"""

TOP_BUY_HISTORY_SQL = f"""
SELECT * FROM (
  SELECT report_day,
         CAST(row_number() OVER (PARTITION BY report_day ORDER BY total_value DESC, ticker) AS INT)
           AS rank, ticker, total_value
  FROM ({NET_VALUE_BY_TICKER_HISTORY_SQL}) n) r
WHERE rank <= 20
"""

TOP_SELL_HISTORY_SQL = f"""
SELECT * FROM (
  SELECT report_day,
         CAST(row_number() OVER (PARTITION BY report_day ORDER BY total_value ASC, ticker) AS INT)
           AS rank, ticker, total_value
  FROM ({NET_VALUE_BY_TICKER_HISTORY_SQL}) n) r
WHERE rank <= 20
"""

SIDE_TICKERS_HISTORY_SQL = """
SELECT DISTINCT notification_day AS report_day, transaction_type AS side, ticker
FROM insider_trades WHERE transaction_type IN ('Buy', 'Sale')
"""
