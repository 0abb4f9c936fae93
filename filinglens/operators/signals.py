"""Signals that only several days of filings together show."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filinglens.operators.reports import BUY, SALE
from filinglens.session import checkpoint_root


def cluster_buys(trades: DataFrame, days: int = 30, min_owners: int = 3) -> DataFrame:
    """Tickers that at least min_owners different insiders bought within some days.

    One row per ticker and filing day with a buy, whose window of that day and
    the days before it holds enough owners. Buys are first summed per ticker,
    day and owner; each of these sums then counts in the windows it falls
    into, so a heavily traded ticker is a few rows per day and owner.
    """
    daily = (trades.where(F.col("transaction_type") == BUY)
             .groupBy("ticker", "notification_day", "owner")
             .agg(F.count(F.lit(1)).alias("trades"), F.sum("value").alias("value")))
    report_days = daily.select("ticker", F.col("notification_day").alias("report_day")).distinct()
    windows = daily.withColumn("report_day", F.explode(F.sequence(
        "notification_day", F.date_add("notification_day", days - 1), F.expr("interval 1 day"))))
    per_owner = (windows.join(report_days, ["ticker", "report_day"], "left_semi")
                 .groupBy("report_day", "ticker", "owner")
                 .agg(F.sum("trades").alias("trades"), F.sum("value").alias("value"),
                      F.min("notification_day").alias("first_day")))
    return (per_owner.groupBy("report_day", "ticker")
            .agg(F.count(F.lit(1)).alias("owners"), F.sum("trades").alias("trades"),
                 F.sum("value").alias("total_value"), F.min("first_day").alias("first_day"))
            .where(F.col("owners") >= min_owners))


def daily_quantiles(trades: DataFrame, keys: list[str], points: int = 100) -> DataFrame:
    """The values of each key and filing day as about ``points`` weighted ones, or all of them on quieter days.

    Ascending values fall into runs of equal length; each run leaves its middle
    value, weighted by its length. A rank among the weighted values is wrong
    by half a run for each day at most.
    """
    day = Window.partitionBy(*keys, "notification_day")
    ranked = trades.select(*keys, "notification_day", "value", (F.row_number().over(day.orderBy("value")) - 1).alias("rank"),
                           F.count("*").over(day).alias("rows"))
    run = F.ceil(F.col("rows") / points)
    place = F.col("rank") % run
    length = F.least(run, F.col("rows") - (F.col("rank") - place))
    return (ranked.where(place == F.floor(length / 2))
            .select(*keys, "notification_day", "value", length.alias("weight")))


def usual_values(daily: DataFrame, keys: list[str], days: int, min_trades: int) -> DataFrame:
    """For each key and filing day: the trades of the ``days`` before it, if enough, and their median value.

    daily holds weighted values as from daily_quantiles. Each block of days is worked out
    with the block before it, so a group has a few values for each of its days,
    and only these are shuffled, not every window of days.
    """
    number = F.datediff("notification_day", F.lit("1970-01-01").cast("date"))
    block = F.floor(number / days)
    # A day's values matter to later days in its own block of days and in the next.
    blocks = daily.select(*keys, "value", "weight", number.alias("number"), F.explode(F.array(block, block + 1)).alias("block"))
    types = {field.name: field.dataType for field in daily.schema.fields}
    found = T.StructType([*[T.StructField(key, types[key]) for key in keys], T.StructField("number", T.IntegerType()),
                          T.StructField("trades", T.LongType()), T.StructField("usual", T.DoubleType())])

    def medians(group: pa.Table) -> pa.Table:
        group = group.sort_by("value")
        number, weight = group["number"].to_numpy(), group["weight"].to_numpy()
        value, known = group["value"].fill_null(0).to_numpy(), group["value"].is_valid().to_numpy()
        rows = []
        for day in np.unique(number[number // days == group["block"][0].as_py()]).tolist():
            before = (number >= day - days) & (number < day)
            trades, reached = int(weight[before].sum()), np.cumsum(weight[before] * known[before])
            if trades >= min_trades and len(reached) and reached[-1]:
                middle = np.searchsorted(reached, [(reached[-1] - 1) // 2, reached[-1] // 2], side="right")
                rows.append((day, trades, float(value[before][middle].mean())))
        columns = [pa.array([group[key][0].as_py()] * len(rows), pa.string()) for key in keys]
        columns += [pa.array([row[i] for row in rows], kind) for i, kind in enumerate((pa.int32(), pa.int64(), pa.float64()))]
        return pa.Table.from_arrays(columns, [*keys, "number", "trades", "usual"])

    return (blocks.groupBy(*keys, "block").applyInArrow(medians, found)
            .select(*keys, F.date_from_unix_date("number").alias("notification_day"), "trades", "usual"))


def unusual_trade_values(trades: DataFrame, days: int = 90, factor: float = 10, min_trades: int = 20) -> DataFrame:
    """Buys and sales worth more than ``factor`` times the median of their ticker and side over the ``days`` before.

    The median comes from quantiles of single days, so old days are not sorted
    again for every new one. Its rank is right within one per cent. Trades with
    fewer than ``min_trades`` to compare with are left out.
    """
    keys = ["ticker", "transaction_type"]
    checkpoint_root(trades.sparkSession)
    # Kept, as they are read twice and the search for copies shuffles whole rows.
    trades = (trades.where(F.col("transaction_type").isin(BUY, SALE) & F.col("notification_day").isNotNull())
              .select("id", "ticker", "owner", "transaction_type", "value", "notification_day").checkpoint())
    usual = usual_values(daily_quantiles(trades, keys), keys, days, min_trades)
    return (trades.join(usual, [*keys, "notification_day"]).where(F.col("value") > factor * F.col("usual"))
            .select("id", "ticker", "owner", "transaction_type", "value", "notification_day", "trades", "usual"))


# The same result in plain SQL over insider_trades, used by the tests.
CLUSTER_BUYS_SQL = """
WITH b AS (SELECT * FROM insider_trades WHERE transaction_type = 'Buy'),
d AS (SELECT DISTINCT ticker, notification_day AS report_day FROM b)
SELECT d.report_day, d.ticker, count(DISTINCT b.owner) AS owners, count(*) AS trades,
       CAST(sum(b.value) AS BIGINT) AS total_value, min(b.notification_day) AS first_day
FROM d JOIN b ON b.ticker = d.ticker
 AND b.notification_day BETWEEN d.report_day - 29 AND d.report_day
GROUP BY ALL HAVING count(DISTINCT b.owner) >= 3
"""
