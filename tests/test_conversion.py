"""Cell conversions, rejects and the day window on scraped rows."""

from __future__ import annotations

import datetime as dt

import pytest

from filinglens.operators import convert
from tests.builders import GOOD_CELLS, GOOD_HREF, scraped_frame

AS_OF = dt.date(2024, 6, 26)


def convert_one(spark, position, text, as_of=AS_OF, corrected=False):
    cells = list(GOOD_CELLS)
    cells[position - 1] = text
    raw = scraped_frame(spark, [(1, "buy", as_of, 1, cells, GOOD_HREF)])
    row = convert.classify_rows(raw, corrected=corrected).first()
    return row


@pytest.mark.parametrize("text,expected", [
    ("Jun 4 '24", dt.datetime(2024, 6, 4)),
    ("Jun 04 '24", dt.datetime(2024, 6, 4)),
    ("jun  4 '24", dt.datetime(2024, 6, 4)),
    ("Jun 4 '69", dt.datetime(1969, 6, 4)),
    ("Jun 4 '68", dt.datetime(2068, 6, 4)),
    ("Feb 29 '24", dt.datetime(2024, 2, 29)),
])
def test_trade_dates(spark, text, expected):
    row = convert_one(spark, 4, text)
    assert row.transaction_date == expected and row.reject_reason is None


@pytest.mark.parametrize("text", ["Feb 30 '24", "", "Date", "Jun 4 24", "Jun 4 '2024",
                                  "Jux 4 '24", "Feb 29 '23"])
def test_bad_trade_dates_reject_with_date(spark, text):
    assert convert_one(spark, 4, text).reject_reason == "date"


@pytest.mark.parametrize("text,expected", [
    ("Option Exercise", ""), ("buy", ""), ("Sale ", "Sale"), ("Buy", "Buy"), ("", "")])
def test_unknown_types_are_kept_as_empty(spark, text, expected):
    row = convert_one(spark, 5, text)
    assert row.transaction_type == expected and row.reject_reason is None


@pytest.mark.parametrize("text,expected,corrected", [
    ("12.50", 12.5, False), ("-0.5", -0.5, False), (".5", 0.5, False), ("5.", 5.0, False),
    ("1e3", 1000.0, False), ("1,234.50", None, False), ("1,234.50", 1234.5, True),
    ("1d", None, False), ("$1", None, False), ("NaN", None, False), ("inf", None, False),
    ("1e999", None, False), ("0x1p3", None, False), ("1 0", None, False), ("", None, False),
])
def test_costs(spark, text, expected, corrected):
    row = convert_one(spark, 6, text, corrected=corrected)
    if expected is None:
        assert row.reject_reason == "cost"
    else:
        assert row.cost == expected and row.reject_reason is None


@pytest.mark.parametrize("text,expected", [
    ("1,2,3", 123), ("-5", -5), ("+7", 7), ("007", 7), ("9223372036854775807", 2**63 - 1)])
def test_grouped_ints(spark, text, expected):
    assert convert_one(spark, 7, text).shares == expected


@pytest.mark.parametrize("position,reason", [(7, "shares"), (8, "value"), (9, "sharesTotal")])
@pytest.mark.parametrize("text", ["1.0", "", "9223372036854775808", "12\n,", "1 000"])
def test_bad_ints_reject_in_order(spark, position, reason, text):
    assert convert_one(spark, position, text).reject_reason == reason


@pytest.mark.parametrize("text,as_of,expected", [
    ("Jun 25 09:17 PM", AS_OF, dt.datetime(2024, 6, 25, 21, 17)),
    ("Jun 25 12:00 AM", AS_OF, dt.datetime(2024, 6, 25, 0, 0)),
    ("Jun 25 00:17 AM", AS_OF, dt.datetime(2024, 6, 25, 0, 17)),
    ("Jun 25 12:05 PM", AS_OF, dt.datetime(2024, 6, 25, 12, 5)),
    ("Jun 25 0:05 PM", AS_OF, dt.datetime(2024, 6, 25, 12, 5)),
    ("Jun  25  9:17  AM", AS_OF, dt.datetime(2024, 6, 25, 9, 17)),
    ("Dec 31 05:00 PM", dt.date(2025, 1, 1), dt.datetime(2025, 12, 31, 17, 0)),
])
def test_filing_times(spark, text, as_of, expected):
    row = convert_one(spark, 10, text, as_of=as_of)
    assert row.notification_date == expected and row.reject_reason is None


@pytest.mark.parametrize("text,as_of", [
    ("Feb 29 09:17 PM", dt.date(2025, 3, 1)), ("Jun 25 09:17 pm", AS_OF),
    ("Jun 25 13:17 PM", AS_OF), ("Jun 25 09:60 PM", AS_OF), ("Jun 25 9:7 PM", AS_OF),
    ("Jun 25 09:17", AS_OF), ("", AS_OF)])
def test_bad_filing_times_reject_with_sec_date(spark, text, as_of):
    assert convert_one(spark, 10, text, as_of=as_of).reject_reason == "secDate"


def test_december_filing_read_in_january_keeps_its_year_when_corrected(spark):
    row = convert_one(spark, 10, "Dec 31 05:00 PM", as_of=dt.date(2025, 1, 1), corrected=True)
    assert row.notification_date == dt.datetime(2024, 12, 31, 17, 0)


def test_date_is_checked_before_cost(spark):
    cells = list(GOOD_CELLS)
    cells[5], cells[9] = "x", "x"
    raw = scraped_frame(spark, [(1, "buy", AS_OF, 1, cells, GOOD_HREF)])
    assert convert.reject_rows(raw).first().reject_reason == "secDate"


def test_short_and_null_cell_lists_read_as_empty_cells(spark):
    raw = scraped_frame(spark, [(1, "buy", AS_OF, 1, ["AAA", None], None),
                                (1, "buy", AS_OF, 2, [], None)])
    reasons = [r.reject_reason for r in convert.reject_rows(raw).orderBy("row_idx").collect()]
    assert reasons == ["date", "date"]


def test_header_row_is_skipped_by_position_and_window_excludes_both_ends(spark):
    rows = []
    for idx, filed in enumerate(["Jun 25 09:17 PM", "Jun 25 09:17 PM", "Jun 25 12:00 AM",
                                 "Jun 26 12:00 AM", "Jun 24 11:59 PM"]):
        cells = list(GOOD_CELLS)
        cells[9] = filed
        rows.append((1, "buy", AS_OF, idx, cells, GOOD_HREF))
    raw = scraped_frame(spark, rows)
    accepted = convert.convert_rows(raw)
    assert accepted.count() == 4
    assert convert.filter_last_day(accepted).count() == 1
    corrected = convert.convert_rows(raw, corrected=True)
    assert convert.filter_last_day(corrected, corrected=True).count() == 3


def test_constraint_violations_count_characters(spark):
    long_owner = "é" * 2000
    rows = [(1, "buy", AS_OF, 1, ["T" * 21] + list(GOOD_CELLS[1:]), GOOD_HREF),
            (1, "buy", AS_OF, 2, ["AAA", long_owner] + list(GOOD_CELLS[2:]), GOOD_HREF),
            (1, "buy", AS_OF, 3, ["AAA", long_owner + "x"] + list(GOOD_CELLS[2:]), GOOD_HREF)]
    found = convert.constraint_violations(convert.convert_rows(scraped_frame(spark, rows)))
    assert sorted((r.row_idx, r.column_name, r.problem) for r in found.collect()) == [
        (1, "ticker", "too_long"), (3, "owner", "too_long")]
