"""Restoring missed filings, republishing repaired days, and reporting new filings from a stream."""

from __future__ import annotations

import datetime as dt

from filinglens import schema
from filinglens.operators import messages
from filinglens.plans import repair
from filinglens.session import scratch_path
from filinglens.sources import history
from filinglens.streaming.filing_stream import run_filing_stream
from tests.builders import GOOD_CELLS, GOOD_HREF, page_html, pages_frame, utc

URL = "https://listing.example/?tc="
MARKER = dt.date(2024, 6, 25)


def row(ticker, filed="Jun 25 09:17 PM", cost="12.50", owner=GOOD_CELLS[1]):
    cells = [ticker, owner, *GOOD_CELLS[2:5], cost, *GOOD_CELLS[6:9], filed]
    return cells, GOOD_HREF


def page(page_id, tc, fetched, *rows):
    return page_id, f"{URL}{tc}", page_html(rows), fetched


# No sale page on the second day, so the daily load would hold that day back.
PAGES = [page(1, 1, utc(2024, 6, 26, 8), row("AAA"), row("BBB"), row("BBB"), row("LONG" * 6), row("NOPE", cost="-")),
         page(2, 2, utc(2024, 6, 26, 9), row("CCC", cost="1,000.00"), row("AAA")),
         page(3, 1, utc(2024, 6, 27, 8), row("LATE", "Jun 26 01:00 PM"), row("OLD", "Jun 20 12:00 AM"), row("BBB"))]


def stored(spark, name, tickers):
    """A history with one row for each ticker, whose owner is stored with white space around it."""
    rows = [(f"id-{n}", ticker, " Doe & Co ", "CEO", utc(2024, 6, 24), "Buy", 12.5, 1000, 12500, 250000,
             utc(2024, 6, 25, 21, 17), GOOD_HREF, MARKER) for n, ticker in enumerate(tickers)]
    root = scratch_path(spark, name)
    history.write_history(spark.createDataFrame(rows, schema.STORED_TRADES), f"{root}/history")
    history.write_load_marker(spark, f"{root}/marker", MARKER)
    return f"{root}/history", f"{root}/marker", root


def test_missed_filings_are_added_once(spark):
    history_path, marker_path, root = stored(spark, "test-restore", ["AAA"])
    pages = pages_frame(spark, PAGES)
    added = repair.restore_missed_filings(spark, pages, history_path, marker_path, f"{root}/aside").collect()
    assert sorted((r.ticker, r.cost, r.notification_day) for r in added) == [
        ("BBB", 12.5, MARKER), ("CCC", 1000.0, MARKER), ("OLD", 12.5, dt.date(2024, 6, 20))]
    assert [r.ticker for r in spark.read.parquet(f"{root}/aside").collect()] == ["LONG" * 6]
    assert history.scan_transactions(spark, history_path).count() == 4
    again = repair.restore_missed_filings(spark, pages, history_path, marker_path, f"{root}/aside-2")
    assert again.count() == 0 and history.scan_transactions(spark, history_path).count() == 4


def test_nothing_is_missing_without_a_marker_or_pages(spark):
    history_path, marker_path, root = stored(spark, "test-restore-nothing", ["AAA"])
    pages = pages_frame(spark, PAGES)
    assert repair.restore_missed_filings(spark, pages, history_path, f"{root}/none", f"{root}/a").count() == 0
    assert repair.restore_missed_filings(spark, pages.limit(0), history_path, marker_path, f"{root}/b").count() == 0


def test_changed_messages_equal_the_difference_of_whole_digests(spark):
    history_path, marker_path, root = stored(spark, "test-republish", ["AAA", "AAA", "BBB", "CCC"])
    trades = history.scan_transactions(spark, history_path)
    pages = pages_frame(spark, PAGES)
    found = repair.republish_repaired_days(spark, pages, history_path, marker_path, f"{root}/first")

    def texts(rows):
        return {(r.report_day, r.seq): r.text for r in messages.digest_history(rows).collect()}
    before, after = texts(trades), texts(history.scan_transactions(spark, f"{root}/first/history"))
    expected = {(*key, text, before.get(key)) for key, text in after.items() if text and text != before.get(key)}
    assert {(r.report_day, r.seq, r.text, r.old_text) for r in found.collect()} == expected
    assert {day for day, *_ in expected} == {MARKER, dt.date(2024, 6, 20)}
    assert trades.count() == 4 and history.stored_marker(spark, marker_path) == MARKER
    again = repair.republish_repaired_days(spark, pages, f"{root}/first/history", marker_path, f"{root}/second")
    assert again.count() == 0


def test_each_filing_is_reported_once_in_any_order_of_pages(spark):
    def run(name, order, stops):
        root = scratch_path(spark, name)
        for n, landed in enumerate(order):
            pages_frame(spark, [PAGES[landed]]).coalesce(1).write.parquet(f"{root}/pages/part-{n}")
            if n in stops:
                run_filing_stream(spark, f"{root}/pages/*", f"{root}/checkpoint", f"{root}/filings")
        found = run_filing_stream(spark, f"{root}/pages/*", f"{root}/checkpoint", f"{root}/filings", 1).collect()
        return sorted((r.ticker, r.cost, r.first_seen.day, r.first_seen.hour) for r in found)
    expected = [("AAA", 12.5, 26, 8), ("BBB", 12.5, 26, 8), ("CCC", 1000.0, 26, 9), ("LATE", 12.5, 27, 8),
                ("LONG" * 6, 12.5, 26, 8), ("OLD", 12.5, 27, 8)]
    assert run("test-filings", [0, 1, 2], []) == expected
    assert run("test-filings-late", [2, 1, 1, 0], [0, 2]) == expected
