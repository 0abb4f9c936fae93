"""Laws that hold for any input, checked on randomly built rows (made-up values)."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from filinglens.operators import audit, convert, reports
from tests.builders import GOOD_HREF, scraped_frame, stored_trades, utc

# Cell values drawn per column: mostly valid, with the faults listed pages carry.
CHOICES = {
    0: ["AAA", "BBB", " CCC", "QVRN", "", "T" * 21],
    1: ["Doe & Co", " Roe\n", "", "x" * 2001],
    2: ["CEO", "Director", "director ", "10% Owner"],
    3: ["Jun 24 '24", "Jun  4 '24", "Feb 30 '24", "Jan 1 '99", "", "Date"],
    4: ["Buy", "Sale", "Option Exercise", "buy", "Sale "],
    5: ["12.50", "1,234.50", "", "$3", "0.5", "1e3"],
    6: ["1,000", "12", "1.0", "", "-5"],
    7: ["12,500", "-7", "9223372036854775808", "3"],
    8: ["250,000", "", "7"],
    9: ["Jun 25 09:17 PM", "Jun 25 12:00 AM", "Jun 26 01:00 AM", "Jun 24 11:59 PM",
        "Jun 25 09:17 pm", "Jun 25 13:00 PM", ""],
}


def random_rows(seed: int, pages: int = 6, rows_per_page: int = 40):
    rng = random.Random(seed)
    out = []
    for page_id in range(pages):
        feed = "buy" if page_id % 2 == 0 else "sale"
        as_of = dt.date(2024, 6, 26) + dt.timedelta(days=page_id // 2)
        for row_idx in range(rows_per_page):
            cells = [rng.choice(CHOICES[i]) for i in range(10)]
            if rng.random() < 0.05:
                cells = cells[:rng.randint(0, 9)]
            if rng.random() < 0.05 and cells:
                cells[rng.randrange(len(cells))] = None
            href = rng.choice([GOOD_HREF, "", None])
            out.append((page_id, feed, as_of, row_idx, cells, href))
            if rng.random() < 0.05:
                out.append((page_id, feed, as_of, row_idx, cells, href))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_rows_are_skipped_accepted_or_rejected_exactly_once(spark, seed):
    raw = scraped_frame(spark, random_rows(seed))
    listed = raw.count()
    accepted = convert.convert_rows(raw).count()
    rejected = convert.reject_rows(raw).count()
    skipped = raw.where("row_idx = 0").count()
    assert accepted + rejected + skipped == listed
    for page in audit.ingest_reconciliation(raw).collect():
        assert page.listed_rows == page.skipped + page.accepted + page.rejected
        assert page.in_window <= page.accepted and page.too_long <= page.accepted
    window = convert.filter_last_day(convert.convert_rows(raw)).count()
    assert window <= accepted
    corrected = convert.filter_last_day(convert.convert_rows(raw, corrected=True),
                                        corrected=True).count()
    assert corrected >= window


@pytest.mark.parametrize("seed", [4, 5])
def test_all_days_equal_single_days_and_nets_add_up(spark, seed):
    rng = random.Random(seed)
    rows = [(rng.choice(["AAA", "BBB", "CCC", "QVRN", ""]), rng.choice(["CEO", "CFO"]),
             rng.choice(["Buy", "Sale", ""]), rng.randint(-5, 1000),
             utc(2024, 6, rng.randint(20, 23), rng.randint(0, 23), 0))
            for _ in range(300)]
    trades = stored_trades(spark, rows)
    net = {(r.report_day, r.ticker): r.total_value for r in reports.net_values(trades).collect()}
    assert sum(net.values()) == sum(v if s == "Buy" else -v for _, _, s, v, _ in rows if s)
    tops = reports.top_buys(trades).collect()
    for day in {d for d, _ in net}:
        as_of = day + dt.timedelta(days=1)
        single = [(r.rank, r.ticker, r.total_value) for r in reports.top_buy(trades, as_of).collect()]
        assert single == sorted((r.rank, r.ticker, r.total_value) for r in tops
                                if r.report_day == day)
        types = {r.transaction_type: r.transaction_count
                 for r in reports.transaction_type_count(trades, as_of).collect()}
        assert sum(types.values()) == sum(1 for *_, f in rows if f.date() == day)
