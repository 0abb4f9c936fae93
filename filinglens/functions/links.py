"""HTML links to quote and screener pages, escaped for untrusted tickers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes that stay literal in a query value: A-Z, a-z, 0-9 and - . _ ~
_UNRESERVED = r"^[A-Za-z0-9._~-]*\z"


def _byte_is_unreserved(hex_byte: Column) -> Column:
    return (hex_byte.between("30", "39") | hex_byte.between("41", "5A")
            | hex_byte.between("61", "7A") | hex_byte.isin("2D", "2E", "5F", "7E"))


def query_escape(text: Column) -> Column:
    """Percent-encode every UTF-8 byte outside the unreserved set (upper-case hex)."""
    hexed = F.hex(F.encode(text, "UTF-8"))
    byte_count = (F.length(hexed) / 2).cast("int")
    hex_bytes = F.transform(F.sequence(F.lit(1), byte_count),
                            lambda i: F.substring(hexed, i * 2 - 1, 2))
    encoded = F.array_join(
        F.transform(hex_bytes, lambda b: F.when(_byte_is_unreserved(b),
                                                F.decode(F.unhex(b), "UTF-8"))
                    .otherwise(F.concat(F.lit("%"), b))),
        "")
    return F.when(text.rlike(_UNRESERVED), text).otherwise(encoded)


def html_escape(text: Column) -> Column:
    """Escape & < > " ' as HTML entities (& first, so entities are not doubled)."""
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"),
                        ('"', "&quot;"), ("'", "&#39;")):
        text = F.replace(text, F.lit(raw), F.lit(entity))
    return text


def ticker_link(ticker: Column, base: str) -> Column:
    """<a href='{base}/quote.ashx?t={escaped}'>{ticker as HTML text}</a>"""
    return F.concat(F.lit(f"<a href='{base}/quote.ashx?t="), query_escape(ticker),
                    F.lit("'>"), html_escape(ticker), F.lit("</a>"))


def screener_link(tickers: Column, base: str, label: str) -> Column:
    """One link opening a list of tickers, sorted and comma-joined; '' list gives 't=&'."""
    joined = F.array_join(F.transform(F.array_sort(tickers), query_escape), ",")
    return F.concat(F.lit(f"<a href='{base}/screener.ashx?v=340&t="), joined,
                    F.lit(f"&o=ticker'>{label}</a>"))
