"""Small hand-built inputs for the tests (all names and figures are made up)."""

from __future__ import annotations

import datetime as dt
import html

from filinglens import schema

HEADER = ["Ticker", "Owner", "Relationship", "Date", "Transaction", "Cost", "#Shares",
          "Value ($)", "#Shares Total", "SEC Form 4"]
GOOD_CELLS = ["AAA", " Doe & Co ", "CEO", "Jun 24 '24", "Buy", "12.50", "1,000", "12,500",
              "250,000", "Jun 25 09:17 PM"]
GOOD_HREF = "https://filings.example/1.xml"


def trade_row(cells, href=GOOD_HREF, close_cells=True):
    parts = []
    for position, text in enumerate(cells, start=1):
        body = html.escape(text, quote=False)
        if position == 10 and href is not None:
            body = f'<a href="{html.escape(href)}">{body}</a>'
        elif position == 1:
            body = f'<a href="/q?t={html.escape(text)}">{body}</a>'
        parts.append(f"<td>{body}</td>" if close_cells else f"<td>{body}")
    return "<tr>" + "".join(parts) + "</tr>"


def page_html(rows, header_in="tbody", with_tbody=True, table_class="wide styled-table-new",
              close_cells=True):
    """A listing page: a decoy table, then the listing with its header row and ``rows``."""
    header = "<tr>" + "".join(f"<th>{h}</th>" for h in HEADER) + "</tr>"
    body = "\n".join(trade_row(cells, href, close_cells) for cells, href in rows)
    decoy = ('<table class="screener-table styled-table-new-small"><tbody>'
             "<tr><td>Latest</td><td>12:00</td></tr></tbody></table>")
    if header_in == "thead":
        inner = f"<thead>{header}</thead><tbody>{body}</tbody>"
    elif with_tbody:
        inner = f"<tbody>{header}\n{body}</tbody>"
    else:
        inner = f"{header}\n{body}"
    return (f"<!DOCTYPE html><html><body>{decoy}<table class=\"{table_class}\">{inner}</table>"
            "<div>footer &nbsp;</div></body></html>")


def pages_frame(spark, pages):
    """pages: list of (page_id, url, html, fetched_at)."""
    return spark.createDataFrame(pages, schema.FEED_PAGES)


def scraped_frame(spark, rows):
    """rows: list of (page_id, feed, as_of, row_idx, cells, href)."""
    return spark.createDataFrame(rows, schema.SCRAPED_ROWS)


def utc(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=dt.timezone.utc)


def stored_trades(spark, rows):
    """rows: (ticker, relationship, transaction_type, value, notification_date) with the
    other columns taken from the good listing row; returns the stored-table form."""
    out = []
    for n, (ticker, relationship, side, value, filed) in enumerate(rows):
        out.append((f"id-{n:04d}", ticker, "Doe & Co", relationship, utc(2024, 6, 24), side,
                    12.5, 1000, value, 250000, filed, GOOD_HREF, filed.date()))
    return spark.createDataFrame(out, schema.STORED_TRADES)


# The query-day fixture: two identical AAA buys, a same-ticker sale, a sale-only
# ticker, a midnight filing, a zero net, an unknown type, and rows of the days
# before and after.
DAY_ROWS = [
    ("AAA", "CEO", "Buy", 1000, utc(2024, 6, 25, 9, 0)),
    ("AAA", "CEO", "Buy", 1000, utc(2024, 6, 25, 9, 0)),
    ("AAA", "Director", "Sale", 500, utc(2024, 6, 25, 10, 0)),
    ("BBB", "Director", "Sale", 700, utc(2024, 6, 25, 23, 59)),
    ("CCC", "CFO", "Buy", 300, utc(2024, 6, 25, 0, 0)),
    ("DDD", "CEO", "Buy", 400, utc(2024, 6, 25, 12, 0)),
    ("DDD", "CFO", "Sale", 400, utc(2024, 6, 25, 12, 1)),
    ("EEE", "CEO", "", 900, utc(2024, 6, 25, 13, 0)),
    ("FFF", "Director", "Buy", 300, utc(2024, 6, 25, 14, 0)),
    ("GGG", "CEO", "Buy", 9999, utc(2024, 6, 26, 0, 0)),
    ("HHH", "CEO", "Sale", 9999, utc(2024, 6, 24, 23, 59)),
]
AS_OF = dt.date(2024, 6, 26)
