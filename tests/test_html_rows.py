"""Listing rows cut out of HTML pages the way a browser builds the table."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import functions as F

from filinglens.operators.extract import extract_table_rows
from filinglens.operators.html_rows import PAGES_AT_ONCE, listing_rows, rows_of_pages
from filinglens.plans.ingest import ingest, ingest_last_day
from filinglens.session import PAGE_BATCH_BYTES, ensure_utc
from tests.builders import GOOD_CELLS, GOOD_HREF, page_html, pages_frame, utc

TRIMMED = ["AAA", "Doe & Co", "CEO", "Jun 24 '24", "Buy", "12.50", "1,000", "12,500",
           "250,000", "Jun 25 09:17 PM"]


def test_good_page_gives_header_then_trade():
    rows = listing_rows(page_html([(GOOD_CELLS, GOOD_HREF)]))
    assert rows == [([""] * 10, ""), (TRIMMED, GOOD_HREF)]


def test_missing_tbody_and_unclosed_cells_are_implied():
    for page in (page_html([(GOOD_CELLS, GOOD_HREF)], with_tbody=False),
                 page_html([(GOOD_CELLS, GOOD_HREF)], close_cells=False)):
        rows = listing_rows(page)
        assert len(rows) == 2
        assert rows[1] == (TRIMMED, GOOD_HREF)


def test_header_in_thead_is_not_a_matched_row():
    rows = listing_rows(page_html([(GOOD_CELLS, GOOD_HREF)] * 3, header_in="thead"))
    assert len(rows) == 3
    assert all(cells == TRIMMED for cells, _ in rows)


def test_no_link_gives_empty_href_and_other_class_gives_nothing():
    assert listing_rows(page_html([(GOOD_CELLS, None)]))[1][1] == ""
    assert listing_rows(page_html([(GOOD_CELLS, GOOD_HREF)],
                                  table_class="styled-table-new-small")) == []
    assert listing_rows("<html><p>Too many requests.</p></html>") == []


def test_cell_text_joins_descendants_and_decodes_entities():
    page = ('<table class="styled-table-new"><tr><td> <b>A</b>&amp;<i>B</i>&nbsp;</td>'
            '<th>skip</th><td>x</td></tr></table>')
    (cells, href), = listing_rows(page)
    assert cells[:3] == ["A&B", "", "x"] and cells[3:] == [""] * 7 and href == ""


def test_rows_are_numbered_across_tables_and_nested_tables_stay_inside_cells():
    page = ('<table class="styled-table-new"><tr><td>one</td></tr></table>'
            '<table class="x styled-table-new"><tr><td>two<table><tr><td>in</td></tr></table>'
            '</td></tr></table>')
    rows = listing_rows(page)
    assert [cells[0] for cells, _ in rows] == ["one", "twoin"]


def test_link_must_be_a_direct_child_of_the_tenth_cell():
    cells = "".join(f"<td>{i}</td>" for i in range(1, 10))
    page = (f'<table class="styled-table-new"><tr>{cells}'
            '<td><span><a href="/deep">x</a></span><a href="/direct">y</a></td></tr></table>')
    (_, href), = listing_rows(page)
    assert href == "/direct"


def test_spark_extraction_and_one_day_ingest(spark):
    trades = [(GOOD_CELLS, GOOD_HREF)] * 2
    sale = list(GOOD_CELLS)
    sale[4] = "Sale"
    sale[9] = "Jun 25 12:00 AM"  # exactly midnight: outside the window
    pages = pages_frame(spark, [
        (1, "https://markets.example/insidertrading.ashx?tc=1", page_html(trades),
         utc(2024, 6, 26, 5, 0)),
        (1, "https://markets.example/insidertrading.ashx?tc=1", page_html(trades),
         utc(2024, 6, 26, 5, 0)),
        (2, "https://markets.example/insidertrading.ashx?o=x&tc=2",
         page_html([(sale, GOOD_HREF), (GOOD_CELLS, GOOD_HREF)]), utc(2024, 6, 26, 5, 1)),
        (3, "https://markets.example/insidertrading.ashx?tc=3", page_html(trades),
         utc(2024, 6, 26, 5, 2)),
        (4, "https://markets.example/insidertrading.ashx?tc=2", None, utc(2024, 6, 26, 6, 0)),
    ])
    raw = extract_table_rows(pages)
    # the redelivered buy page is cut each time; tc=3 and the failed page are ignored
    assert raw.count() == 3 + 3 + 3
    got = ingest_last_day(pages, dt.date(2024, 6, 26)).collect()
    # buy page (once, though delivered twice): 2 trades; sale page: the midnight row drops
    assert len(got) == 3
    row = got[0]
    assert (row.ticker, row.owner, row.cost, row.shares, row.value, row.shares_total) == (
        "AAA", "Doe & Co", 12.5, 1000, 12500, 250000)
    assert row.notification_date == dt.datetime(2024, 6, 25, 21, 17)
    assert row.transaction_date == dt.datetime(2024, 6, 24)
    corrected = ingest_last_day(pages, dt.date(2024, 6, 26), corrected=True).count()
    assert corrected == 4


def test_date_lacking_a_feed_is_held_back(spark):
    pages = pages_frame(spark, [
        (1, "https://markets.example/insidertrading.ashx?tc=1",
         page_html([(GOOD_CELLS, GOOD_HREF)]), utc(2024, 6, 26, 5, 0))])
    assert ingest_last_day(pages, dt.date(2024, 6, 26)).count() == 0
    assert ingest(pages).run_dates.count() == 0


def _numbered_trades(count):
    rows = []
    for n in range(count):
        cells = list(GOOD_CELLS)
        cells[0] = f"T{n:03d}"
        rows.append((cells, GOOD_HREF))
    return rows


def test_a_full_listing_page_gives_199_trades(spark):
    from filinglens.operators.convert import convert_rows
    page = page_html(_numbered_trades(199))
    pages = pages_frame(spark, [(1, "https://markets.example/insidertrading.ashx?tc=1", page,
                                 utc(2024, 6, 26, 5, 0))])
    assert convert_rows(extract_table_rows(pages)).count() == 199


def test_header_in_thead_costs_the_first_trade_unless_corrected(spark):
    page = page_html(_numbered_trades(200), header_in="thead")
    pages = pages_frame(spark, [
        (1, "https://markets.example/insidertrading.ashx?tc=1", page, utc(2024, 6, 26, 5, 0)),
        (2, "https://markets.example/insidertrading.ashx?tc=2", page_html([]),
         utc(2024, 6, 26, 5, 0))])
    day = dt.date(2024, 6, 26)
    assert ingest_last_day(pages, day).count() == 199
    assert ingest_last_day(pages, day, corrected=True).count() == 200


def test_of_two_filings_a_day_apart_only_yesterdays_is_kept(spark):
    from filinglens.operators.convert import convert_rows, filter_last_day
    from tests.builders import scraped_frame
    rows = []
    for idx, filed in enumerate(["Jun 25 09:00 AM", "Jun 26 09:00 AM"], start=1):
        cells = list(GOOD_CELLS)
        cells[9] = filed
        rows.append((1, "buy", dt.date(2024, 6, 26), idx, cells, GOOD_HREF))
    kept = filter_last_day(convert_rows(scraped_frame(spark, rows))).collect()
    assert [r.notification_date for r in kept] == [dt.datetime(2024, 6, 25, 9, 0)]


def test_pages_of_a_large_batch_are_cut_a_few_at_a_time():
    pages = 3 * PAGES_AT_ONCE + 1
    batch = pa.RecordBatch.from_pydict({"page_id": list(range(pages)), "html": [page_html(_numbered_trades(2))] * (pages - 1) + [None]})
    found = list(rows_of_pages(iter([batch, batch.slice(0, 0)])))
    per_page = len(listing_rows(page_html(_numbered_trades(2))))
    assert max(part.num_rows for part in found) == PAGES_AT_ONCE * per_page
    ids = [page_id for part in found for page_id in part.column("page_id").to_pylist()]
    assert ids == [page_id for page_id in range(pages - 1) for _ in range(per_page)]


def test_many_pages_reach_the_parser_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]})

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    ensure_utc(spark)
    pages = spark.range(0, 100, 1, 1).select(F.repeat(F.lit("x"), 400_000).alias("html"))
    found = [row.bytes for row in pages.mapInArrow(sizes, "bytes long").collect()]
    assert sum(found) >= 40_000_000 and max(found) < PAGE_BATCH_BYTES + 500_000
