"""Archive loading with a quarantine, and the audits of filings and loads."""

from __future__ import annotations

import datetime as dt

from filinglens.operators import audit
from filinglens.plans import archive
from filinglens.plans.ingest import ingest
from filinglens.session import scratch_path
from tests.builders import (
    GOOD_CELLS,
    GOOD_HREF,
    page_html,
    pages_frame,
    scraped_frame,
    stored_trades,
    utc,
)


def _row(page_id, feed, as_of, idx, filed="Jun 25 09:17 PM", ticker="AAA", cost="12.50"):
    cells = list(GOOD_CELLS)
    cells[0], cells[5], cells[9] = ticker, cost, filed
    return (page_id, feed, as_of, idx, cells, GOOD_HREF)


def test_archive_stores_complete_clean_dates_and_quarantines_the_rest(spark):
    ok_day, no_sale_day, long_day = dt.date(2024, 6, 26), dt.date(2024, 6, 27), dt.date(2024, 6, 28)
    rows = [
        _row(1, "buy", ok_day, 0), _row(1, "buy", ok_day, 1), _row(1, "buy", ok_day, 1),
        _row(1, "buy", ok_day, 2, cost="1,000.00"),           # rejected: cost
        _row(1, "buy", ok_day, 3, filed="Jun 24 09:17 PM"),   # accepted, outside the window
        _row(2, "sale", ok_day, 0), _row(2, "sale", ok_day, 1),
        _row(3, "buy", no_sale_day, 0), _row(3, "buy", no_sale_day, 1, filed="Jun 26 10:00 AM"),
        _row(4, "buy", long_day, 0), _row(4, "buy", long_day, 1, filed="Jun 27 10:00 AM"),
        _row(5, "sale", long_day, 0),
        _row(5, "sale", long_day, 1, filed="Jun 27 11:00 AM", ticker="T" * 21),
    ]
    root = scratch_path(spark, "test-archive")
    result = archive.load_scraped_archive(spark, scraped_frame(spark, rows), f"{root}/history",
                                          f"{root}/quarantine")
    stored = sorted((r.as_of, r.page_id, r.row_idx) for r in result.stored.collect())
    assert stored == [(ok_day, 1, 1), (ok_day, 1, 1), (ok_day, 2, 1)]
    decisions = {r.as_of: r.status for r in result.decisions.collect()}
    assert decisions == {ok_day: "stored", no_sale_day: "feed_missing", long_day: "constraint"}
    quarantined = sorted((r.as_of, r.page_id, r.row_idx, r.reason)
                         for r in result.quarantine.collect())
    assert quarantined == [(ok_day, 1, 2, "cost"), (no_sale_day, 3, 1, "feed_missing"),
                           (long_day, 4, 1, "constraint"), (long_day, 5, 1, "constraint")]


def test_lost_late_filings(spark):
    tickers = {"Dec 31 05:00 PM": "T0", "Dec 31 12:00 AM": "T1", "Jan 01 01:00 AM": "T2"}

    def page(page_id, tc, day, filed_texts):
        rows = []
        for filed in filed_texts:
            cells = list(GOOD_CELLS)
            cells[0], cells[9] = tickers[filed], filed
            rows.append((cells, GOOD_HREF))
        return (page_id, f"https://markets.example/insidertrading.ashx?tc={tc}",
                page_html(rows), utc(day.year, day.month, day.day, 6, 0))

    jan1, jan2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    pages = pages_frame(spark, [
        # listed on 1 January: a December filing (read as next December), a
        # midnight filing, and a normal one
        page(1, "1", jan1, ["Dec 31 05:00 PM", "Dec 31 12:00 AM", "Jan 01 01:00 AM"]),
        page(2, "2", jan1, []),
        # listed again on 2 January, where the normal one of 1 January is yesterday's
        page(3, "1", jan2, ["Jan 01 01:00 AM"]),
        page(4, "2", jan2, []),
    ])
    lost = audit.lost_late_filings(ingest(pages).accepted).collect()
    got = sorted((r.ticker, r.notification_date, r.first_listed, r.listings) for r in lost)
    assert got == [("T0", dt.datetime(2025, 12, 31, 17, 0), jan1, 1),
                   ("T1", dt.datetime(2025, 12, 31, 0, 0), jan1, 1)]


def test_duplicate_audit_and_dedupe(spark):
    filed = utc(2024, 6, 25, 9, 0)
    trades = stored_trades(spark, [("AAA", "CEO", "Buy", 1, filed)] * 3
                           + [("BBB", "CEO", "Sale", 2, filed),
                              ("AAA", "CEO ", "Buy", 1, filed)])
    [row] = audit.duplicate_load_audit(trades).collect()
    assert (row.stored_rows, row.distinct_rows, row.extra_copies) == (5, 3, 2)
    kept = audit.dedupe_transactions(trades).collect()
    assert len(kept) == 3 and {r.id for r in kept} == {"id-0000", "id-0003", "id-0004"}
    assert audit.dedupe_transactions(audit.dedupe_transactions(trades)).count() == 3


def test_missing_days_are_named(spark):
    trades = stored_trades(spark, [("AAA", "CEO", "Buy", 1, utc(2024, 6, d, 9, 0))
                                   for d in (21, 24)])
    got = [(r.report_day, r.weekday) for r in audit.missing_report_days(trades).collect()]
    assert sorted(got) == [(dt.date(2024, 6, 22), "Saturday"), (dt.date(2024, 6, 23), "Sunday")]


def test_role_titles_written_several_ways(spark):
    filed = utc(2024, 6, 25, 9, 0)
    trades = stored_trades(spark, [("AAA", "Director", "Buy", 1, filed),
                                   ("BBB", "director ", "Buy", 1, filed),
                                   ("CCC", "Director", "Sale", 1, filed),
                                   ("DDD", "CEO", "Buy", 1, filed)])
    [row] = audit.role_title_variants(trades).collect()
    assert (row.title, row.variants, row.rows) == ("director", ["Director", "director "], 3)
