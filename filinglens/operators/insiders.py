"""What an insider's successive reports tell together: breaks, corrections, delays, streaks and name variants.

All operators take the stored trades without the copies that repeated loads
left. A report is everything an insider filed for a ticker at one time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filinglens import schema
from filinglens.operators.components import smallest_reachable
from filinglens.operators.reports import BUY, SALE
from filinglens.session import checkpoint_root

INSIDER = ["ticker", "owner"]
# A Monday, from which weeks are counted.
SOME_MONDAY = dt.date(1970, 1, 5)
# Words this long may differ by one character between spellings of a name.
LEAST_MISSPELT = 5


def holdings_breaks(trades: DataFrame) -> DataFrame:
    """Reports whose shares held do not follow from the insider's report before.

    A report may state several totals, in unknown order, so each is compared with
    each total of the report before plus the net shares bought since. The
    smallest difference is ``unexplained``. Reports with a trade of unknown
    direction are not judged, but serve as reports before.
    """
    side = F.col("transaction_type")
    net = F.when(side == BUY, F.col("shares")).when(side == SALE, -F.col("shares")).otherwise(0)
    reports = trades.groupBy(*INSIDER, "notification_date").agg(
        F.sum(net).alias("net_shares"), F.collect_set("shares_total").alias("totals"),
        F.min(side.isin(BUY, SALE)).alias("known"))
    earlier = Window.partitionBy(*INSIDER).orderBy("notification_date")
    followed = reports.withColumns({"previous_date": F.lag("notification_date").over(earlier),
                                    "before": F.lag("totals").over(earlier)})
    apart = F.array_min(F.transform("totals", lambda total: F.array_min(F.transform(
        "before", lambda old: F.abs(total - old - F.col("net_shares"))))))
    return (followed.where("known and previous_date is not null")
            .select(*INSIDER, "notification_date", "previous_date", "net_shares", apart.alias("unexplained"))
            .where("unexplained > 0"))


def amended_filings(trades: DataFrame) -> DataFrame:
    """Reports that give other shares or another value than the last earlier report of the same trades.

    The same trades are those of one insider, ticker, trade date and side.
    """
    same = [*INSIDER, "transaction_date", "transaction_type"]
    reports = (trades.where(F.col("transaction_type").isin(BUY, SALE)).groupBy(*same, "notification_date")
               .agg(F.sum("shares").alias("shares"), F.sum("value").alias("value")))
    earlier = Window.partitionBy(*same).orderBy("notification_date")
    corrected = reports.withColumns({name: F.lag(column).over(earlier) for name, column in {
        "corrected_date": "notification_date", "old_shares": "shares", "old_value": "value"}.items()})
    return corrected.where("shares <> old_shares or value <> old_value")


def weekdays_until(day: Column) -> Column:
    """Days from Monday to Friday between a fixed Monday and a day, both included."""
    days = F.datediff(day, F.lit(SOME_MONDAY))
    return F.floor(days / 7) * 5 + F.least(F.pmod(days, F.lit(7)) + 1, F.lit(5))


def late_filings(trades: DataFrame, limit: int = 2, holidays: Iterable[dt.date] = ()) -> DataFrame:
    """Trades reported more than ``limit`` business days after the trade day.

    Business days are Monday to Friday without ``holidays``.
    """
    trade_day, filed = F.to_date("transaction_date"), F.col("notification_day")
    passed = weekdays_until(filed) - weekdays_until(trade_day)
    closed = sorted({day for day in holidays if day.weekday() < 5})
    if closed:
        passed -= F.size(F.filter(F.lit(closed), lambda day: (day > trade_day) & (day <= filed)))
    return (trades.select("id", *INSIDER, "transaction_type", trade_day.alias("trade_day"), "notification_day",
                          F.greatest(passed, F.lit(0)).cast("int").alias("business_days"))
            .where(F.col("business_days") > limit))


def buying_streaks(trades: DataFrame, gap_days: int = 30, min_days: int = 3) -> DataFrame:
    """Runs of days on which an insider bought a ticker, each at most ``gap_days`` after the one before."""
    daily = (trades.where(F.col("transaction_type") == BUY).groupBy(*INSIDER, F.to_date("transaction_date").alias("day"))
             .agg(F.count("*").alias("trades"), F.sum("shares").alias("shares"), F.sum("value").alias("value")))
    earlier = Window.partitionBy(*INSIDER).orderBy("day")
    begins = F.coalesce(F.datediff("day", F.lag("day").over(earlier)) > gap_days, F.lit(True)).cast("int")
    return (daily.withColumn("begins", begins).withColumn("streak", F.sum("begins").over(earlier))
            .groupBy(*INSIDER, "streak")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").alias("buy_days"),
                 *[F.sum(name).alias(name) for name in ("trades", "shares", "value")])
            .where(F.col("buy_days") >= min_days).drop("streak"))


def name_words(owner: Column) -> Column:
    """The lower-cased words of a name in order of the alphabet, without those of one character."""
    words = F.regexp_extract_all(F.lower(owner), F.lit(r"([\p{L}\p{M}\p{Nd}]+)"), F.lit(1))
    return F.array_sort(F.filter(words, lambda word: F.length(word) > 1))


def spelling_keys(words: Column) -> Column:
    """Keys that two names share if they differ by one character in one word, as an array of (a, b, role).

    A word without its i-th character, with the name's other words and i, is a
    key of all words that differ only there (role "replaced"). With -1 for i it is
    a key of words with one character more ("longer") and of the word itself
    ("whole"). Hashes a and b together make the key.
    """
    def keys_of(word: Column, place: Column) -> Column:
        others = F.array_join(F.concat(F.slice(words, 1, place), F.slice(words, place + 2, F.size(words))), " ")

        def key(i: Column, spelled: Column, role: str) -> Column:
            return F.struct(F.xxhash64(others, i, spelled).alias("a"), F.xxhash64(spelled, others, i).alias("b"),
                            F.lit(role).alias("role"))

        shortened = F.transform(F.sequence(F.lit(0), F.length(word) - 1), lambda i: F.concat(
            F.substring(word, F.lit(1), i), F.substring(word, i + 2, F.length(word))))
        replaced = F.transform(shortened, lambda spelled, i: key(i, spelled, "replaced"))
        longer = F.transform(F.filter(F.array_distinct(shortened), lambda spelled: F.length(spelled) >= LEAST_MISSPELT),
                             lambda spelled: key(F.lit(-1), spelled, "longer"))
        return F.when(F.length(word) >= LEAST_MISSPELT,
                      F.concat(replaced, longer, F.array(key(F.lit(-1), word, "whole"))))

    return F.flatten(F.array_compact(F.transform(words, keys_of)))


def shared_keys(names: DataFrame) -> DataFrame:
    """For distinct names (words): those of their spelling keys that another name has too, in whatever ticker.

    The same names recur in many tickers, and most keys belong to one name only, so few are left to compare in each ticker.
    """
    keys = names.select("words", F.explode(spelling_keys(F.col("words"))).alias("key"))
    same_key = Window.partitionBy("key.a", "key.b")
    return (keys.withColumns({"first": F.min("words").over(same_key), "last": F.max("words").over(same_key)})
            .where("first <> last").groupBy("words").agg(F.collect_list("key").alias("keys")))


def owner_name_variants(trades: DataFrame) -> DataFrame:
    """Different spellings of one insider's name within a ticker, with the one that most trades have.

    Names are alike if they have the same words in any order, or would have after
    one character is added, removed or replaced in a word of at least
    LEAST_MISSPELT characters. Names that likeness connects form a group. No
    two names are compared: those that share a key are linked to one of them.
    """
    checkpoint_root(trades.sparkSession)
    owners = (trades.groupBy(*INSIDER).agg(F.count("*").alias("trades"))
              .withColumn("words", name_words(F.col("owner"))).where("size(words) > 0").checkpoint())
    # Names of the same words are one node, whose number the checkpoint keeps.
    nodes = owners.select("ticker", "words").distinct().withColumn("node", F.monotonically_increasing_id()).checkpoint()
    keys = nodes.join(shared_keys(nodes.select("words").distinct()), "words").select("ticker", "node", F.inline("keys"))
    role = F.col("role")
    # All names of a key are linked to one: to the whole word, or, if only one place differs, to the first of them.
    # A key has no more names than there are characters to differ by.
    same_key = Window.partitionBy("ticker", "a", "b")
    anchor = F.coalesce(F.max(F.when(role == "whole", F.col("node"))).over(same_key),
                        F.min(F.when(role == "replaced", F.col("node"))).over(same_key))
    links = keys.withColumn("anchor", anchor).where("node <> anchor")
    linked = smallest_reachable(links.select(F.col("node").alias("a"), F.col("anchor").alias("b")))
    return group_owners(owners, nodes, linked)


def group_owners(owners: DataFrame, nodes: DataFrame, linked: DataFrame) -> DataFrame:
    """Each owner of a group of two or more, with the group's main owner."""
    grouped = (owners.join(nodes, ["ticker", "words"]).join(linked, "node", "left")
               .select(*INSIDER, "trades", F.coalesce("root", "node").alias("root")))
    # The most trades first, then the smallest name.
    groups = grouped.groupBy("root").agg(
        F.min(F.struct((-F.col("trades")).alias("fewer"), "owner")).alias("main"), F.count("*").alias("owners"))
    return (grouped.join(groups.where("owners > 1"), "root")
            .select(*INSIDER, F.col("main.owner").alias("main_owner"), "trades"))


# ---------------------------------------------------------------- the same results in SQL
# The same results in plain SQL over insider_trades, used by the tests.
_CONTENT = ", ".join(schema.CONTENT_COLUMNS)
_TRADES_SQL = f"WITH t AS (SELECT min(id) AS id, {_CONTENT} FROM insider_trades GROUP BY ALL)"

HOLDINGS_BREAKS_SQL = f"""{_TRADES_SQL},
r AS (SELECT ticker, owner, notification_date, list(DISTINCT shares_total) AS totals,
             CAST(sum(CASE transaction_type WHEN 'Buy' THEN shares WHEN 'Sale' THEN -shares ELSE 0 END) AS BIGINT) AS net,
             bool_and(transaction_type IN ('Buy', 'Sale')) AS known
      FROM t GROUP BY ALL),
p AS (SELECT *, lag(notification_date) OVER w AS previous_date, lag(totals) OVER w AS old FROM r
      WINDOW w AS (PARTITION BY ticker, owner ORDER BY notification_date)),
x AS (SELECT ticker, owner, notification_date, previous_date, net, unnest(totals) AS total, old
      FROM p WHERE known AND previous_date IS NOT NULL),
y AS (SELECT * EXCLUDE (old), unnest(old) AS before FROM x)
SELECT ticker, owner, notification_date, previous_date, net AS net_shares, min(abs(total - before - net)) AS unexplained
FROM y GROUP BY ALL HAVING min(abs(total - before - net)) > 0
"""

AMENDED_FILINGS_SQL = f"""{_TRADES_SQL},
r AS (SELECT ticker, owner, transaction_date, transaction_type, notification_date,
             CAST(sum(shares) AS BIGINT) AS shares, CAST(sum(value) AS BIGINT) AS value
      FROM t WHERE transaction_type IN ('Buy', 'Sale') GROUP BY ALL)
SELECT a.*, b.notification_date AS corrected_date, b.shares AS old_shares, b.value AS old_value
FROM r a ASOF JOIN r b ON a.ticker = b.ticker AND a.owner = b.owner AND a.transaction_date = b.transaction_date
 AND a.transaction_type = b.transaction_type AND a.notification_date > b.notification_date
WHERE a.shares <> b.shares OR a.value <> b.value
"""

LATE_FILINGS_SQL = f"""{_TRADES_SQL},
d AS (SELECT *, CAST(transaction_date AT TIME ZONE 'UTC' AS DATE) AS trade_day FROM t),
n AS (SELECT id, ticker, owner, transaction_type, trade_day, notification_day,
             CAST(len(list_filter(generate_series(CAST(trade_day + 1 AS TIMESTAMP), CAST(notification_day AS TIMESTAMP),
                                                  INTERVAL 1 DAY), lambda x: isodow(x) < 6)) AS INTEGER) AS business_days
      FROM d)
SELECT * FROM n WHERE business_days > 2
"""

BUYING_STREAKS_SQL = f"""{_TRADES_SQL},
b AS (SELECT *, CAST(transaction_date AT TIME ZONE 'UTC' AS DATE) AS day FROM t WHERE transaction_type = 'Buy'),
g AS (SELECT *, CASE WHEN day - lag(day) OVER w <= 30 THEN 0 ELSE 1 END AS begins FROM b
      WINDOW w AS (PARTITION BY ticker, owner ORDER BY day)),
s AS (SELECT *, sum(begins) OVER (PARTITION BY ticker, owner ORDER BY day ROWS UNBOUNDED PRECEDING) AS streak FROM g)
SELECT ticker, owner, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS buy_days, count(*) AS trades,
       CAST(sum(shares) AS BIGINT) AS shares, CAST(sum(value) AS BIGINT) AS value
FROM s GROUP BY ticker, owner, streak HAVING count(DISTINCT day) >= 3
"""
