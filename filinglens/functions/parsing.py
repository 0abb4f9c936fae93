"""Typed values from listing cell texts, as built-in column expressions.

Every parser returns null instead of raising, so that a bad cell rejects
its row rather than failing the job (the session runs in ANSI mode, where
plain casts raise).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from filinglens.functions.times import utc_midnight

# English three-letter month abbreviations, January to December, matched
# without regard to letter case.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec"]


def _month_numbers() -> Column:
    return F.create_map(*[part for number, name in enumerate(MONTH_ABBREVIATIONS, start=1)
                          for part in (F.lit(name), F.lit(number))])


# 'Jun 24 '24': month, day of one or two digits, apostrophe and two-digit year.
TRADE_DATE_PATTERN = r"^([A-Za-z]{3}) +([0-9]{1,2}) +'([0-9]{2})\z"
# 'Nov 23 09:17 PM': month, day, 12-hour clock, upper-case AM or PM; no year.
FILING_TIME_PATTERN = r"^([A-Za-z]{3}) +([0-9]{1,2}) +([0-9]{1,2}):([0-9]{2}) +(AM|PM)\z"
# A plain decimal number with optional sign and exponent; no grouping commas,
# currency signs, 'NaN', 'inf', hexadecimal forms or Java's 'd'/'f' suffixes.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A signed integer once grouping commas are gone. (Patterns end in \z, not $,
# which in Java also matches before a final line break.)
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# Two-digit years from 69 on belong to the last century.
_CENTURY_PIVOT = 69


def _group(text: Column, pattern: str, index: int) -> Column:
    # '' when the text does not match, so the parts below turn null.
    return F.regexp_extract(text, pattern, index)


def _month(text: Column, pattern: str) -> Column:
    return F.try_element_at(_month_numbers(), F.lower(_group(text, pattern, 1)))


def _number(part: Column) -> Column:
    return part.try_cast("int")


# The parsers below avoid CASE branches around their parts: every part is
# evaluated unconditionally, so Spark computes each repeated part (the
# trimmed cell, a regex group) once per row.

def parse_trade_date(text: Column) -> Column:
    """'Jun 24 '24' -> 2024-06-24 00:00 UTC; null when malformed or not a real day."""
    pattern = TRADE_DATE_PATTERN
    short_year = _number(_group(text, pattern, 3))
    year = short_year + F.when(short_year >= _CENTURY_PIVOT, 1900).otherwise(2000)
    return F.try_make_timestamp(year, _month(text, pattern), _number(_group(text, pattern, 2)),
                                F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


# Hour of the day for a 12-hour clock reading of 0 to 12 (index = reading + 1):
# 12 AM and 0 AM are midnight; a PM reading adds 12, so 12 PM is noon.
_CLOCK_HOURS = list(range(12)) + [0]


def parse_filing_time(text: Column, as_of: Column, roll_back_future: bool = False) -> Column:
    """'Nov 23 09:17 PM' read in the year of ``as_of``, as a UTC timestamp.

    With ``roll_back_future`` a time that would fall after the run date is put
    in the previous year (December filings listed in January).
    """
    pattern = FILING_TIME_PATTERN
    day = _number(_group(text, pattern, 2))
    reading = _number(_group(text, pattern, 3))
    minute = _number(_group(text, pattern, 4))
    clock = F.array(*[F.lit(h) for h in _CLOCK_HOURS])
    # null for a reading above 12, or when the text did not match
    hour = (F.try_element_at(clock, reading + 1)
            + F.when(_group(text, pattern, 5) == "PM", 12).otherwise(0))
    month = _month(text, pattern)

    def at_year(year: Column) -> Column:
        # an impossible day or a minute above 59 also gives null
        return F.try_make_timestamp(year, month, day, hour, minute, F.lit(0), F.lit("UTC"))

    stamp = at_year(F.year(as_of))
    if roll_back_future:
        after_run_date = stamp >= utc_midnight(F.date_add(as_of, 1))
        stamp = F.when(after_run_date, at_year(F.year(as_of) - 1)).otherwise(stamp)
    return stamp


def parse_cost(text: Column, strip_commas: bool = False) -> Column:
    """Price text -> finite double; commas are rejected unless ``strip_commas``."""
    if strip_commas:
        text = F.replace(text, F.lit(","), F.lit(""))
    number = text.try_cast("double")
    finite = F.abs(number) < F.lit(float("inf"))
    return F.when(text.rlike(DECIMAL_PATTERN) & finite, number)


def parse_grouped_int(text: Column) -> Column:
    """'1,234' -> 1234 as a 64-bit integer; every comma is dropped first."""
    digits = F.replace(text, F.lit(","), F.lit(""))
    return F.when(digits.rlike(INTEGER_PATTERN), digits.try_cast("bigint"))


def normalize_side(text: Column) -> Column:
    """Exactly 'Buy' or 'Sale' pass; any other text becomes '' (never null)."""
    return F.when(text.isin("Buy", "Sale"), text).otherwise(F.lit(""))
