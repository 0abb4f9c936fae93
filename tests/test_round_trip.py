"""Round trips: stored trades rendered as listing pages and ingested back, and random
cell texts through the HTML reader."""

from __future__ import annotations

import datetime as dt
import html

import duckdb
from hypothesis import strategies as st

from filinglens.functions.cells import WHITE_SPACE
from filinglens.plans.ingest import ingest_last_day
from tests.builders import HEADER, pages_frame, utc
from tests.conftest import data_dir


def _trade_date(ts: dt.datetime) -> str:
    return f"{ts:%b} {ts.day} '{ts:%y}"


def _filing_time(ts: dt.datetime) -> str:
    hour = ts.hour % 12 or 12
    return f"{ts:%b %d} {hour:02d}:{ts:%M} {'PM' if ts.hour >= 12 else 'AM'}"


def _grouped(n: int) -> str:
    return f"{n:,}"


def _render(rows) -> str:
    lines = ["<tr>" + "".join(f"<th>{h}</th>" for h in HEADER) + "</tr>"]
    for r in rows:
        cells = [r["ticker"], r["owner"], r["relationship"], _trade_date(r["transaction_date"]),
                 r["transaction_type"] or "Option Exercise", repr(r["cost"]), _grouped(r["shares"]),
                 _grouped(r["value"]), _grouped(r["shares_total"])]
        tds = "".join(f"<td>{html.escape(c, quote=False)}" for c in cells)
        link = _filing_time(r["notification_date"])
        if r["url"]:
            link = f'<a href="{html.escape(r["url"])}">{link}</a>'
        lines.append(f"<tr>{tds}<td>{link}</tr>")
    return ('<html><body><table class="body-table styled-table-new">' + "\n".join(lines)
            + "</table></body></html>")


def test_a_stored_day_survives_rendering_and_ingest(spark):
    folder = data_dir("sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    # a mid-year day: a filing listed on 1 January would read as next December
    day = con.execute(f"""
        SELECT max(notification_day) FROM read_parquet('{folder}/insider_trades.parquet')
        WHERE notification_day < DATE '2024-12-01'""").fetchall()[0][0]
    cursor = con.execute(f"""
        SELECT ticker, owner, relationship, transaction_date::TIMESTAMP AS transaction_date,
               transaction_type, cost, shares, value, shares_total,
               notification_date::TIMESTAMP AS notification_date, url
        FROM read_parquet('{folder}/insider_trades.parquet')
        WHERE notification_day = DATE '{day}'
          AND notification_date::TIMESTAMP > notification_day::TIMESTAMP""")
    names = [d[0] for d in cursor.description]
    rows = [dict(zip(names, r)) for r in cursor.fetchall()]
    as_of = day + dt.timedelta(days=1)
    buys = [r for r in rows if r["transaction_type"] != "Sale"]
    sales = [r for r in rows if r["transaction_type"] == "Sale"]
    fetched = utc(as_of.year, as_of.month, as_of.day, 6, 0)
    pages = pages_frame(spark, [
        (1, "https://markets.example/insidertrading.ashx?tc=1", _render(buys), fetched),
        (2, "https://markets.example/insidertrading.ashx?tc=2", _render(sales), fetched)])
    got = sorted(tuple(r) for r in ingest_last_day(pages, as_of).collect())
    texts = {"ticker", "owner", "relationship"}
    # row 0 of each page is the header; cell texts come back trimmed
    expected = sorted(tuple(r[n].strip(WHITE_SPACE) if n in texts else r[n] for n in names)
                      for r in buys + sales)
    assert len(rows) > 10
    assert got == expected


# made-up cell texts: any printable text, with edge white space and markup characters
_texts = st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc")), max_size=30)
_spaces = st.text(alphabet=st.sampled_from(list(WHITE_SPACE)), max_size=3)
