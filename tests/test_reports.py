"""Report figures and message texts on a hand-built day of trades."""

from __future__ import annotations

import datetime as dt

from filinglens.operators import messages, reports
from tests.builders import AS_OF, DAY_ROWS, stored_trades

BASE, LABEL = "https://quotes.example", "Open all"


def trades(spark, tickers=None):
    rows = [r for r in DAY_ROWS if tickers is None or r[0] in tickers]
    return stored_trades(spark, rows)


def test_type_and_role_counts(spark):
    t = trades(spark)
    assert [tuple(r) for r in reports.transaction_type_count(t, AS_OF).collect()] == [
        ("", 1, 900), ("Buy", 5, 3000), ("Sale", 3, 1600)]
    assert [tuple(r)[1:] for r in reports.relationship_count(t, AS_OF).collect()] == [
        ("CEO", "Buy", 3, 2400), ("Director", "Sale", 2, 1200), ("CEO", "", 1, 900),
        ("CFO", "Sale", 1, 400), ("CFO", "Buy", 1, 300), ("Director", "Buy", 1, 300)]


def test_rankings_keep_the_sign_and_zero_nets(spark):
    t = trades(spark)
    buys = [(r.ticker, r.total_value) for r in reports.top_buy(t, AS_OF).collect()]
    sells = [(r.ticker, r.total_value) for r in reports.top_sell(t, AS_OF).collect()]
    assert buys == [("AAA", 1500), ("CCC", 300), ("FFF", 300), ("DDD", 0), ("BBB", -700)]
    assert sells == [("BBB", -700), ("DDD", 0), ("CCC", 300), ("FFF", 300), ("AAA", 1500)]
    assert [r.rank for r in reports.top_buy(t, AS_OF, k=2).collect()] == [1, 2]


def test_side_tickers(spark):
    t = trades(spark)
    assert sorted(r.ticker for r in reports.buy_tickers(t, AS_OF).collect()) == [
        "AAA", "CCC", "DDD", "FFF"]
    assert sorted(r.ticker for r in reports.sale_tickers(t, AS_OF).collect()) == [
        "AAA", "BBB", "DDD"]


def test_side_values(spark):
    found = sorted((r.report_day.day, r.ticker, r.side, r.trades, r.total_value)
                   for r in reports.side_values(trades(spark)).collect())
    assert found == [(24, "HHH", "Sale", 1, 9999), (25, "AAA", "Buy", 2, 2000), (25, "AAA", "Sale", 1, 500),
                     (25, "BBB", "Sale", 1, 700), (25, "CCC", "Buy", 1, 300), (25, "DDD", "Buy", 1, 400),
                     (25, "DDD", "Sale", 1, 400), (25, "FFF", "Buy", 1, 300), (26, "GGG", "Buy", 1, 9999)]


def test_history_days_equal_single_days(spark):
    t = trades(spark)
    history = {(r.report_day, r.ticker): r.total_value
               for r in reports.net_values(t).collect()}
    for day in {d for d, _ in history}:
        single = {r.ticker: r.total_value
                  for r in reports.net_value_by_ticker(t, day + dt.timedelta(days=1)).collect()}
        assert single == {k: v for (d, k), v in history.items() if d == day}
    assert sum(history.values()) == sum(
        v if side == "Buy" else -v for _, _, side, v, _ in DAY_ROWS if side)


def test_summary_text(spark):
    row = messages.summary_message(trades(spark), AS_OF).first()
    assert row.error is None
    assert row.text == ("<b>Transaction count and total_value (in $):</b>\n"
                        ": 1 (900)\nBuy: 5 (3000)\nSale: 3 (1600)")


def test_top_buy_text(spark):
    row = messages.top_buy_message(trades(spark), AS_OF, BASE, LABEL).first()
    link = "<a href='https://quotes.example/quote.ashx?t={0}'>{0}</a>"
    assert row.text.split("\n") == [
        "<b>Top 20 buy:</b>",
        link.format("AAA") + ": 1500", link.format("CCC") + ": 300",
        link.format("FFF") + ": 300", link.format("DDD") + ": 0",
        link.format("BBB") + ": -700",
        "<a href='https://quotes.example/screener.ashx?v=340&t=AAA,CCC,DDD,FFF&o=ticker'>"
        "Open all</a>"]


def digest_rows(spark, tickers):
    rows = messages.daily_digest(trades(spark, tickers), AS_OF, BASE, LABEL).collect()
    return sorted((r.seq, r.kind, r.text is not None, r.error) for r in rows)


def test_digest_stops_at_the_first_error(spark):
    assert digest_rows(spark, set()) == [(1, "summary", False, "transaction type count is empty")]
    assert digest_rows(spark, {"EEE"}) == [(1, "summary", True, None),
                                           (2, "top_buy", False, "top buy is empty")]
    assert digest_rows(spark, {"BBB"}) == [(1, "summary", True, None), (2, "top_buy", True, None),
                                           (3, "top_sell", True, None)]


def test_side_without_tickers_gives_an_empty_screener_list(spark):
    row = messages.top_buy_message(trades(spark, {"BBB"}), AS_OF, BASE, LABEL).first()
    assert row.text.endswith("screener.ashx?v=340&t=&o=ticker'>Open all</a>")
    assert "BBB</a>: -700" in row.text


def test_links_escape_untrusted_tickers(spark):
    # made-up hostile ticker texts
    t = stored_trades(spark, [("A&B<'x'>", "CEO", "Buy", 1, DAY_ROWS[0][4]),
                              ("BRK.B-1", "CEO", "Buy", 1, DAY_ROWS[0][4]),
                              ("É ü", "CEO", "Sale", 1, DAY_ROWS[0][4])])
    links = {r.ticker: r.link for r in messages.ticker_links(t, BASE).collect()}
    assert links["BRK.B-1"] == "<a href='https://quotes.example/quote.ashx?t=BRK.B-1'>BRK.B-1</a>"
    assert links["A&B<'x'>"] == ("<a href='https://quotes.example/quote.ashx?t=A%26B%3C%27x%27%3E'>"
                                 "A&amp;B&lt;&#39;x&#39;&gt;</a>")
    assert links["É ü"] == "<a href='https://quotes.example/quote.ashx?t=%C3%89%20%C3%BC'>É ü</a>"
    screener = {r.side: r.link for r in messages.screener_links(t, BASE, LABEL).collect()}
    assert "t=A%26B%3C%27x%27%3E,BRK.B-1&" in screener["Buy"]


def test_digest_history_covers_every_calendar_day(spark):
    t = trades(spark)
    rows = messages.digest_history(t, BASE, LABEL).collect()
    days = sorted({r.report_day for r in rows})
    assert days == [dt.date(2024, 6, 24), dt.date(2024, 6, 25), dt.date(2024, 6, 26)]
    one = messages.daily_digest(t, AS_OF, BASE, LABEL).collect()
    assert sorted(tuple(r) for r in one) == sorted(
        tuple(r) for r in rows if r.report_day == dt.date(2024, 6, 25))
