"""Column expressions shared by the operators (all JVM-side built-ins)."""

from filinglens.functions.cells import cell, trim_space
from filinglens.functions.links import html_escape, query_escape, screener_link, ticker_link
from filinglens.functions.parsing import (
    normalize_side,
    parse_cost,
    parse_filing_time,
    parse_grouped_int,
    parse_trade_date,
)
from filinglens.functions.times import report_day, utc_midnight

__all__ = [
    "cell", "trim_space", "html_escape", "query_escape", "screener_link", "ticker_link",
    "normalize_side", "parse_cost", "parse_filing_time", "parse_grouped_int",
    "parse_trade_date", "report_day", "utc_midnight",
]
