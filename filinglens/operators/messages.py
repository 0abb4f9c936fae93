"""Ready-to-publish report texts and the daily digest.

Each message covers one report day. The trades are first reduced to one row
per day, ticker and type, so a day's texts are built from at most one row per
ticker of that day, however many trades the day holds: the ranking keeps k
lines, and the only list that grows is a side's distinct tickers of the day,
which the screener link must name in full (bounded by the listed companies,
not by the rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filinglens.functions.links import screener_link, ticker_link
from filinglens.operators import reports
from filinglens.session import checkpoint_root

# Message texts of the report format.
SUMMARY_HEADING = "<b>Transaction count and total_value (in $):</b>"
TOP_BUY_HEADING = "<b>Top 20 buy:</b>"
TOP_SELL_HEADING = "<b>Top 20 sell:</b>"
EMPTY_SUMMARY = "transaction type count is empty"
EMPTY_TOP_BUY = "top buy is empty"
EMPTY_TOP_SELL = "top sell is empty"

DEFAULT_BASE = "https://markets.example"
DEFAULT_LABEL = "Open all in screener"


def _joined_lines_where(keep: Column, order: Column, line: Column) -> Column:
    """Aggregate: the lines of the rows where ``keep`` holds, in ``order``, newline-joined."""
    kept = F.collect_list(F.when(keep, F.struct(order.alias("k"), line.alias("line"))))
    return F.array_join(F.transform(F.array_sort(kept), lambda x: x["line"]), "\n")


def days_frame(spark, days) -> DataFrame:
    """A DataFrame of report days from a list of dates."""
    return spark.createDataFrame([(d,) for d in days], "report_day date")


def calendar_days(trades: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last filing day of the history."""
    bounds = trades.agg(F.min("notification_day").alias("lo"),
                        F.max("notification_day").alias("hi"))
    return (bounds.where(F.col("lo").isNotNull())
            .select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY")))
                    .alias("report_day")))


# ---------------------------------------------------------------- texts
def summary_texts(type_counts: DataFrame) -> DataFrame:
    """report_day, text: heading plus '{type}: {count} ({total})' per type."""
    line = F.format_string("%s: %d (%d)", "transaction_type", "transaction_count",
                           "total_value")
    return (type_counts.groupBy("report_day")
            .agg(_joined_lines_where(F.lit(True), F.col("transaction_type"), line)
                 .alias("body"))
            .select("report_day",
                    F.concat_ws("\n", F.lit(SUMMARY_HEADING), "body").alias("text")))


def ranking_texts(ticker_days: DataFrame, base: str, label: str,
                  k: int = reports.TOP_K) -> DataFrame:
    """report_day, buy_text, sell_text for every day with a buy or a sale.

    ``ticker_days`` holds report_day, ticker, total_value, has_buy, has_sale.
    Both rankings and both screener lists of a day come from one aggregation:
    the day's tickers are shuffled by day once, ranked both ways there, and
    gathered without a further exchange. A ranking message is its heading,
    '{link}: {net}' per ranked ticker, then the screener link of all the
    day's tickers of that side (an empty list gives 't=&').
    """
    nets = ticker_days.where(F.col("has_buy") | F.col("has_sale"))
    day = Window.partitionBy("report_day")
    ranked = (nets
              .withColumn("buy_rank", F.row_number().over(
                  day.orderBy(F.desc("total_value"), F.asc("ticker"))))
              .withColumn("sell_rank", F.row_number().over(
                  day.orderBy(F.asc("total_value"), F.asc("ticker")))))
    line = F.concat(ticker_link(F.col("ticker"), base), F.lit(": "),
                    F.col("total_value").cast("string"))
    per_day = ranked.groupBy("report_day").agg(
        _joined_lines_where(F.col("buy_rank") <= k, F.col("buy_rank"), line).alias("buy_body"),
        _joined_lines_where(F.col("sell_rank") <= k, F.col("sell_rank"), line).alias("sell_body"),
        screener_link(F.collect_list(F.when(F.col("has_buy"), F.col("ticker"))), base, label)
        .alias("buy_link"),
        screener_link(F.collect_list(F.when(F.col("has_sale"), F.col("ticker"))), base, label)
        .alias("sell_link"))
    return per_day.select(
        "report_day",
        F.concat_ws("\n", F.lit(TOP_BUY_HEADING), "buy_body", "buy_link").alias("buy_text"),
        F.concat_ws("\n", F.lit(TOP_SELL_HEADING), "sell_body", "sell_link").alias("sell_text"))


def with_error(days: DataFrame, texts: DataFrame, error: str) -> DataFrame:
    """One row per day: the text, or a null text and ``error`` for a day without one."""
    return (days.join(texts, "report_day", "left")
            .select("report_day", "text",
                    F.when(F.col("text").isNull(), F.lit(error)).alias("error")))


# ---------------------------------------------------------------- per-day messages
def summary_messages(trades: DataFrame, days: DataFrame) -> DataFrame:
    return with_error(days, summary_texts(reports.transaction_type_counts(trades)),
                      EMPTY_SUMMARY)


def _ticker_days(trades: DataFrame) -> DataFrame:
    return reports.ticker_days_of(reports.day_ticker_totals(trades))


def top_buy_messages(trades: DataFrame, days: DataFrame, base: str = DEFAULT_BASE,
                     label: str = DEFAULT_LABEL) -> DataFrame:
    texts = ranking_texts(_ticker_days(trades), base, label)
    return with_error(days, texts.select("report_day", F.col("buy_text").alias("text")),
                      EMPTY_TOP_BUY)


def top_sell_messages(trades: DataFrame, days: DataFrame, base: str = DEFAULT_BASE,
                      label: str = DEFAULT_LABEL) -> DataFrame:
    texts = ranking_texts(_ticker_days(trades), base, label)
    return with_error(days, texts.select("report_day", F.col("sell_text").alias("text")),
                      EMPTY_TOP_SELL)


def digest_for_days(trades: DataFrame, days: DataFrame, base: str = DEFAULT_BASE,
                    label: str = DEFAULT_LABEL) -> DataFrame:
    """The three messages of every day in ``days``, stopping a day at its first error.

    Rows: report_day, seq (1 summary, 2 top_buy, 3 top_sell), kind, text, error.
    All three messages derive from one aggregate of the trades by day, ticker
    and type. It is checkpointed (computed once, eagerly, into the shared
    checkpoint folder), so the trades are scanned once, and the lineage below
    the messages is cut.
    """
    checkpoint_root(trades.sparkSession)
    totals = reports.day_ticker_totals(trades).checkpoint(eager=True)
    summary = summary_texts(reports.type_counts_of(totals)).withColumnRenamed("text", "s_text")
    rankings = ranking_texts(reports.ticker_days_of(totals), base, label)
    per_day = (days.join(summary, "report_day", "left").join(rankings, "report_day", "left")
               .select("report_day", "s_text", F.col("buy_text").alias("b_text"),
                       F.col("sell_text").alias("t_text")))

    def message(seq: int, kind: str, tag: str, error: str) -> Column:
        text = F.col(f"{tag}_text")
        return F.struct(F.lit(seq).alias("seq"), F.lit(kind).alias("kind"),
                        text.alias("text"),
                        F.when(text.isNull(), F.lit(error)).alias("error"))

    summary_ok = F.col("s_text").isNotNull()
    buy_ok = summary_ok & F.col("b_text").isNotNull()
    rows = F.array(message(1, "summary", "s", EMPTY_SUMMARY),
                   F.when(summary_ok, message(2, "top_buy", "b", EMPTY_TOP_BUY)),
                   F.when(buy_ok, message(3, "top_sell", "t", EMPTY_TOP_SELL)))
    return per_day.select("report_day", F.inline(F.filter(rows, lambda r: r.isNotNull())))


# ---------------------------------------------------------------- single day
def _one_day(trades: DataFrame, as_of):
    day = reports.report_day_of(as_of)
    return reports.day_rows(trades, as_of), days_frame(trades.sparkSession, [day])


def summary_message(trades: DataFrame, as_of) -> DataFrame:
    rows, days = _one_day(trades, as_of)
    return summary_messages(rows, days)


def top_buy_message(trades: DataFrame, as_of, base: str = DEFAULT_BASE,
                    label: str = DEFAULT_LABEL) -> DataFrame:
    rows, days = _one_day(trades, as_of)
    return top_buy_messages(rows, days, base, label)


def top_sell_message(trades: DataFrame, as_of, base: str = DEFAULT_BASE,
                     label: str = DEFAULT_LABEL) -> DataFrame:
    rows, days = _one_day(trades, as_of)
    return top_sell_messages(rows, days, base, label)


def daily_digest(trades: DataFrame, as_of, base: str = DEFAULT_BASE,
                 label: str = DEFAULT_LABEL) -> DataFrame:
    rows, days = _one_day(trades, as_of)
    return digest_for_days(rows, days, base, label)


def digest_history(trades: DataFrame, base: str = DEFAULT_BASE,
                   label: str = DEFAULT_LABEL) -> DataFrame:
    """The digest of every calendar day of the history; empty days report their error."""
    return digest_for_days(trades, calendar_days(trades), base, label)


def ticker_links(trades: DataFrame, base: str = DEFAULT_BASE) -> DataFrame:
    """One quote-page link per distinct stored ticker."""
    return (trades.select("ticker").distinct()
            .select("ticker", ticker_link(F.col("ticker"), base).alias("link")))


def screener_links(trades: DataFrame, base: str = DEFAULT_BASE,
                   label: str = DEFAULT_LABEL) -> DataFrame:
    """One screener link per filing day and side, empty ticker list included."""
    grid = (trades.select(F.col("notification_day").alias("report_day")).distinct()
            .select("report_day",
                    F.explode(F.array(F.lit(reports.BUY), F.lit(reports.SALE))).alias("side")))
    lists = (reports.side_tickers(trades).groupBy("report_day", "side")
             .agg(F.collect_list("ticker").alias("tickers")))
    return (grid.join(lists, ["report_day", "side"], "left")
            .select("report_day", "side",
                    screener_link(F.coalesce("tickers", F.array().cast("array<string>")),
                                  base, label).alias("link")))


# ---------------------------------------------------------------- the same results in SQL
# The same texts stated in plain SQL over insider_trades (and load_marker for
# the single-day forms), used by the tests to check the DataFrame plans.
# @ROWS@ stands for the trade rows and @DAYS@ for the report days covered.
def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


_QUOTE_LINK_SQL = (
    f"'<a href=''' || {_sql_text(DEFAULT_BASE)} || '/quote.ashx?t=' || url_encode(ticker) "
    "|| '''>' || replace(replace(replace(replace(replace(ticker, '&', '&amp;'), '<', '&lt;'), "
    "'>', '&gt;'), '\"', '&quot;'), '''', '&#39;') || '</a>'")


def _screener_sql(tickers: str) -> str:
    return (f"'<a href=''' || {_sql_text(DEFAULT_BASE)} || '/screener.ashx?v=340&t=' || "
            f"{tickers} || '&o=ticker''>' || {_sql_text(DEFAULT_LABEL)} || '</a>'")


_MESSAGES_SQL = f"""
WITH r AS (@ROWS@),
days AS (@DAYS@),
tc AS (SELECT notification_day AS report_day, transaction_type, count(*) AS n,
              sum(value) AS v FROM r GROUP BY ALL),
summary AS (
  SELECT report_day, {_sql_text(SUMMARY_HEADING)} || chr(10) || string_agg(
           transaction_type || ': ' || CAST(n AS VARCHAR) || ' (' || CAST(v AS VARCHAR) || ')',
           chr(10) ORDER BY transaction_type) AS text
  FROM tc GROUP BY report_day),
net AS (SELECT notification_day AS report_day, ticker,
               sum(CASE WHEN transaction_type = 'Buy' THEN value ELSE -value END) AS total_value
        FROM r WHERE transaction_type IN ('Buy', 'Sale') GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY report_day ORDER BY total_value DESC, ticker) AS b_rank,
         row_number() OVER (PARTITION BY report_day ORDER BY total_value ASC, ticker) AS s_rank
  FROM net),
lists AS (
  SELECT report_day, transaction_type AS side, string_agg(url_encode(ticker), ',' ORDER BY ticker) AS t
  FROM (SELECT DISTINCT notification_day AS report_day, transaction_type, ticker FROM r
        WHERE transaction_type IN ('Buy', 'Sale')) x GROUP BY ALL),
buy AS (
  SELECT b.report_day, {_sql_text(TOP_BUY_HEADING)} || chr(10) || b.body || chr(10) ||
         {_screener_sql("coalesce(l.t, '')")} AS text
  FROM (SELECT report_day, string_agg({_QUOTE_LINK_SQL} || ': ' || CAST(total_value AS VARCHAR),
                                      chr(10) ORDER BY b_rank) AS body
        FROM ranked WHERE b_rank <= 20 GROUP BY report_day) b
  LEFT JOIN (SELECT * FROM lists WHERE side = 'Buy') l USING (report_day)),
sell AS (
  SELECT b.report_day, {_sql_text(TOP_SELL_HEADING)} || chr(10) || b.body || chr(10) ||
         {_screener_sql("coalesce(l.t, '')")} AS text
  FROM (SELECT report_day, string_agg({_QUOTE_LINK_SQL} || ': ' || CAST(total_value AS VARCHAR),
                                      chr(10) ORDER BY s_rank) AS body
        FROM ranked WHERE s_rank <= 20 GROUP BY report_day) b
  LEFT JOIN (SELECT * FROM lists WHERE side = 'Sale') l USING (report_day)),
per_day AS (
  SELECT d.report_day, s.text AS s_text, b.text AS b_text, x.text AS t_text
  FROM days d LEFT JOIN summary s USING (report_day) LEFT JOIN buy b USING (report_day)
  LEFT JOIN sell x USING (report_day))
"""

_ONE_DAY = {
    "@ROWS@": "SELECT * FROM insider_trades WHERE notification_day = "
              "(SELECT coalesce((SELECT max(updated_at) FROM load_marker WHERE id = 1), "
              "(SELECT max(notification_day) FROM insider_trades)))",
    "@DAYS@": "SELECT coalesce((SELECT max(updated_at) FROM load_marker WHERE id = 1), "
              "(SELECT max(notification_day) FROM insider_trades)) AS report_day",
}
_ALL_DAYS = {
    "@ROWS@": "SELECT * FROM insider_trades",
    "@DAYS@": "SELECT CAST(unnest(generate_series(min(notification_day), max(notification_day), "
              "INTERVAL 1 DAY)) AS DATE) AS report_day FROM insider_trades",
}


def _fill(template: str, parts: dict) -> str:
    for key, value in parts.items():
        template = template.replace(key, value)
    return template


_DIGEST_ROWS_SQL = f"""
SELECT report_day, CAST(1 AS INT) AS seq, 'summary' AS kind, s_text AS text,
       CASE WHEN s_text IS NULL THEN {_sql_text(EMPTY_SUMMARY)} END AS error FROM per_day
UNION ALL
SELECT report_day, CAST(2 AS INT), 'top_buy', b_text,
       CASE WHEN b_text IS NULL THEN {_sql_text(EMPTY_TOP_BUY)} END FROM per_day
WHERE s_text IS NOT NULL
UNION ALL
SELECT report_day, CAST(3 AS INT), 'top_sell', t_text,
       CASE WHEN t_text IS NULL THEN {_sql_text(EMPTY_TOP_SELL)} END FROM per_day
WHERE s_text IS NOT NULL AND b_text IS NOT NULL
"""

DAILY_DIGEST_SQL = _fill(_MESSAGES_SQL, _ONE_DAY) + _DIGEST_ROWS_SQL
DIGEST_HISTORY_SQL = _fill(_MESSAGES_SQL, _ALL_DAYS) + _DIGEST_ROWS_SQL

SUMMARY_MESSAGE_SQL = _fill(_MESSAGES_SQL, _ONE_DAY) + f"""
SELECT report_day, s_text AS text,
       CASE WHEN s_text IS NULL THEN {_sql_text(EMPTY_SUMMARY)} END AS error FROM per_day
"""

TOP_BUY_MESSAGE_SQL = _fill(_MESSAGES_SQL, _ONE_DAY) + f"""
SELECT report_day, b_text AS text,
       CASE WHEN b_text IS NULL THEN {_sql_text(EMPTY_TOP_BUY)} END AS error FROM per_day
"""

TOP_SELL_MESSAGE_SQL = _fill(_MESSAGES_SQL, _ONE_DAY) + f"""
SELECT report_day, t_text AS text,
       CASE WHEN t_text IS NULL THEN {_sql_text(EMPTY_TOP_SELL)} END AS error FROM per_day
"""

TICKER_LINK_SQL = f"""
SELECT ticker, {_QUOTE_LINK_SQL} AS link FROM (SELECT DISTINCT ticker FROM insider_trades) t
"""

SCREENER_LINK_SQL = f"""
WITH grid AS (SELECT DISTINCT notification_day AS report_day, unnest(['Buy', 'Sale']) AS side
              FROM insider_trades),
lists AS (SELECT report_day, side, string_agg(url_encode(ticker), ',' ORDER BY ticker) AS t
          FROM (SELECT DISTINCT notification_day AS report_day, transaction_type AS side, ticker
                FROM insider_trades WHERE transaction_type IN ('Buy', 'Sale')) x GROUP BY ALL)
SELECT g.report_day, g.side, {_screener_sql("coalesce(l.t, '')")} AS link
FROM grid g LEFT JOIN lists l USING (report_day, side)
"""
