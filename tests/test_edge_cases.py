"""Jobs on unusual but ordinary input: odd urls and markup, empty results, and runs that stop half-way."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from filinglens import schema
from filinglens.operators.html_rows import attribute, listing_rows
from filinglens.plans import archive, ingest, load
from filinglens.session import scratch_path
from filinglens.sources import history, pages
from filinglens.streaming.page_stream import StreamPaths, run_page_stream
from tests.builders import DAY_ROWS, GOOD_CELLS, GOOD_HREF, page_html, pages_frame, stored_trades, utc

AS_OF = dt.date(2024, 6, 26)


def table(cells: str, classes: str = "styled-table-new") -> str:
    return f'<table class="{classes}"><tbody><tr>{cells}</tr></tbody></table>'


@pytest.mark.parametrize("url,feed", [
    ("http://x.example/s?o=a b&tc=1", "buy"), ("http://x.example/s?tc=2&o=a|b", "sale"),
    ("/s?tc=1#tc=2", "buy"), ("http://x.example/s?xtc=1", None), ("http://x.example/s#?tc=1", None),
    ("http://x.example/s?tc=10", None), ("http://x.example/tc=1", None)])
def test_feed_is_read_from_the_query_part(spark, url, feed):
    assert spark.range(1).select(pages.feed_of(F.lit(url))).first()[0] == feed


@pytest.mark.parametrize("tag,value", [
    ('<a href="/a?x=1&copy=2&reg=3">', "/a?x=1&copy=2&reg=3"), ('<a href="/a?x=1&amp;y=2&#38;z">', "/a?x=1&y=2&z"),
    ('<a href="&copy;&copy &notit;">', "©© &notit;"), ("<a href=/one href='/two'>", "/one"),
    ('<a data-href="/no" HREF = "/yes">', "/yes"), ("<a>", "")])
def test_attribute_values(tag, value):
    assert attribute(tag, "href") == value


def test_nested_listing_rows_follow_the_row_around_them():
    inner = table("<td>inner</td>")
    rows = listing_rows(table(f"<td>outer</td><td>{inner}</td>"))
    assert [cells[0] for cells, _ in rows] == ["outer", "inner"]


def test_a_history_file_without_a_column_fails_the_read(spark):
    path = scratch_path(spark, "test-history")
    trades = stored_trades(spark, [("AAA", "CEO", "Buy", 5, utc(2024, 6, 19, 9, 0))])
    trades.write.parquet(path)
    assert history.scan_transactions(spark, path).count() == 1
    trades.drop("owner").write.mode("append").parquet(path)
    with pytest.raises(history.SchemaMismatch, match="owner"):
        history.scan_transactions(spark, path)


def scraped(spark, cells, feeds=("buy", "sale")):
    rows = [(page, feed, AS_OF, index, list(row), "") for page, feed in enumerate(feeds)
            for index, row in enumerate([["header"] * 10, cells])]
    return spark.createDataFrame(rows, schema.SCRAPED_ROWS)


def test_archives_with_nothing_to_reject_or_nothing_to_store(spark):
    root = scratch_path(spark, "test-archive")
    clean = archive.load_scraped_archive(spark, scraped(spark, GOOD_CELLS), f"{root}/h1", f"{root}/q1")
    assert (clean.stored.count(), clean.quarantine.count()) == (2, 0)
    broken = archive.load_scraped_archive(spark, scraped(spark, ["?"] * 10), f"{root}/h2", f"{root}/q2")
    assert (broken.stored.count(), broken.quarantine.count()) == (0, 2)


def test_quarantine_lists_refused_batches_once_with_their_copies(spark):
    raw = scraped(spark, GOOD_CELLS, feeds=("buy",))
    rows = archive.archive_quarantine(raw.union(raw)).collect()
    assert [(r.page_id, r.row_idx, r.reason, r.cells, r.copies) for r in rows] == [
        (0, 1, "feed_missing", GOOD_CELLS, 2)]


def no_pages(spark):
    return spark.createDataFrame([], schema.FEED_PAGES)


def test_backfill_of_a_new_installation_without_trades(spark):
    root = scratch_path(spark, "test-new")
    result = load.backfill(spark, no_pages(spark), f"{root}/history", f"{root}/marker", f"{root}/digest")
    assert (result.statuses.count(), result.digest.count(), result.marker) == (0, 0, None)


def test_a_landed_file_without_rows_does_not_stop_the_stream(spark):
    source = scratch_path(spark, "test-empty-landing")
    no_pages(spark).coalesce(1).write.parquet(source)
    paths = StreamPaths.under(scratch_path(spark, "test-empty-stream"))
    assert run_page_stream(spark, source, paths).count() == 0


def listing_pages(spark):
    html = page_html([(GOOD_CELLS, GOOD_HREF)])
    return pages_frame(spark, [(1, "http://x.example/?tc=1", html, utc(2024, 6, 26, 9)),
                               (2, "http://x.example/?tc=2", html, utc(2024, 6, 26, 9))])


@pytest.mark.parametrize("step", ["write_history", "write_digest", "write_load_marker"])
def test_a_daily_run_stopped_before_any_write_can_be_repeated(spark, monkeypatch, step):
    root = scratch_path(spark, "test-stopped")
    places = (f"{root}/history", f"{root}/marker", f"{root}/digest", AS_OF)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(load, step, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            load.daily_run(spark, listing_pages(spark), *places)
    again = load.daily_run(spark, listing_pages(spark), *places)
    assert again.outcome.status == load.STORED
    assert history.scan_transactions(spark, places[0]).count() == 2
    assert again.digest.count() == 3
    assert history.stored_marker(spark, places[1]) == dt.date(2024, 6, 25)


def test_guard_and_feed_order_of_one_run_date(spark):
    found = load.guard_already_loaded(listing_pages(spark), dt.date(2024, 6, 25)).collect()
    assert [tuple(row) for row in found] == [(AS_OF, 2, 2, True)]
    assert [row.feed for row in ingest.feed_rows(listing_pages(spark)).where("row_idx = 1").collect()] == ["buy", "sale"]


def test_feed_completeness_counts_landed_other_and_failed_pages(spark):
    landed = [(1, "http://x.example/?tc=1", "<p>", utc(2024, 6, 26, 9)), (2, "http://x.example/?tc=2", "", utc(2024, 6, 26, 9)),
              (3, None, "<p>", utc(2024, 6, 26, 9)), (4, "http://x.example/?tc=1", "<p>", utc(2024, 6, 27, 9)),
              (5, "http://x.example/?tc=2", None, utc(2024, 6, 27, 9))]
    found = sorted(tuple(row) for row in pages.feed_completeness(pages_frame(spark, landed)).collect())
    assert found == [(AS_OF, 1, 1, 1, 0, True), (dt.date(2024, 6, 27), 1, 0, 0, 1, False)]


def test_a_new_installation_counts_as_loaded_a_hundred_days_before_the_run(spark):
    assert history.read_load_marker(spark, None, "2024-06-26").first()[0] == dt.date(2024, 3, 18)


def test_messages_are_written_without_a_load(spark):
    root = scratch_path(spark, "test-digest")
    load.daily_run(spark, listing_pages(spark), f"{root}/history", f"{root}/marker", f"{root}/first", AS_OF)
    load.publish_digest(spark, f"{root}/history", f"{root}/second", AS_OF)
    first, second = (load.read_digest(spark, f"{root}/{name}").orderBy("seq").collect() for name in ("first", "second"))
    assert len(first) == 3 and first == second


def test_retyped_columns_and_single_days(spark, tmp_path):
    path = str(tmp_path / "history")
    trades = stored_trades(spark, DAY_ROWS)
    history.write_history(trades, path)
    day = history.scan_transactions(spark, path, dt.date(2024, 6, 25))
    assert {file.rsplit("/", 2)[1] for file in day.inputFiles()} == {"notification_day=2024-06-25"}
    assert day.count() == 9 and day.columns == schema.STORED_COLUMNS
    assert history.scan_transactions(spark, path, dt.date(2020, 1, 1)).count() == 0
    retyped = trades.limit(1).withColumn("shares", F.col("shares").cast("int"))
    retyped.drop("notification_day").write.parquet(f"{path}/notification_day=2024-07-01")
    with pytest.raises(history.SchemaMismatch):
        history.scan_transactions(spark, path)
    with pytest.raises(history.SchemaMismatch):
        history.scan_transactions(spark, path, dt.date(2024, 7, 1))
    assert history.scan_transactions(spark, path, dt.date(2024, 6, 25)).count() == 9


def test_marker_has_one_row_after_each_write(spark, tmp_path):
    path = str(tmp_path / "marker")
    for day in (3, 5, 4):
        history.write_load_marker(spark, path, dt.date(2024, 6, day))
        assert [tuple(row) for row in spark.read.parquet(path).collect()] == [(1, dt.date(2024, 6, day))]
    # Several files, as after an appending writer.
    spark.range(3).selectExpr("1 as id", "date'2024-01-01' as updated_at").repartition(3).write.mode("append").parquet(path)
    history.write_load_marker(spark, path, dt.date(2024, 6, 1))
    assert [tuple(row) for row in spark.read.parquet(path).collect()] == [(1, dt.date(2024, 6, 1))]
