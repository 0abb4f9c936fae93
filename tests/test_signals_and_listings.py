"""Name variants, unusual values and successive listings, each against a plain version."""

from __future__ import annotations

import datetime as dt
import os
import re
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from filinglens import jobs, schema
from filinglens.operators import audit, insiders, listings, signals
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


def folder_of(scale):
    folder = data_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    return folder


# ---------------------------------------------------------------- name variants
def words(owner):
    return sorted(word for word in re.findall(r"[^\W_]+", owner.lower()) if len(word) > 1)


def one_apart(a, b):
    """Whether two words are equal but for one character added, removed or replaced."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def alike(a, b):
    only_a, only_b = list((Counter(a) - Counter(b)).elements()), list((Counter(b) - Counter(a)).elements())
    if not a or not b or len(only_a) != len(only_b) or len(only_a) > 1:
        return False
    return not only_a or (min(len(only_a[0]), len(only_b[0])) >= 5 and one_apart(only_a[0], only_b[0]))


def plain_variants(rows):
    """{(ticker, owner, main owner, trades)} by comparing all names of a ticker."""
    counts = Counter(rows)
    names = defaultdict(list)
    for ticker, owner in counts:
        names[ticker].append(owner)
    found = set()
    for ticker, owners in names.items():
        cut = {owner: words(owner) for owner in owners}
        left = set(owners)
        while left:
            group, todo = set(), [left.pop()]
            while todo:
                group.add(one := todo.pop())
                near = {other for other in left if alike(cut[one], cut[other])}
                left -= near
                todo += near
            if len(group) > 1:
                main = min(group, key=lambda owner: (-counts[ticker, owner], owner))
                found |= {(ticker, owner, main, counts[ticker, owner]) for owner in group}
    return found


# Invented names.
NAMES = ["Adamson Bert", "BERT ADAMSON", "Adamsen Bert", "Adamsonn Bert", "Adamsonx Bert", "Adamso Bert", "Dunn Ida", "Dunm Ida",
         "Ida J. Dunn", "", "?!", "x", "Ünal Çelik Ünal", "Celik Ünal", "Çelik Ünal Ünal", "Ruth Ruth Miller", "Ruth Miller",
         "Ruth Ruth Millar", "Abcdef Zz", "Abcxef Zy", "aaaaaa bb", "aaaaa bb", "aaaaaaa bb", "Bert 12345", "Bert 12346"]


def test_name_variants_of_invented_names(spark):
    rows = [(ticker, name) for ticker in "PQ" for i, name in enumerate(NAMES) for _ in range(1 + i % 3)]
    rows += [("R", "Adamson Bert"), ("S", "Adamsen Bert")]
    found = insiders.owner_name_variants(spark.createDataFrame(rows, "ticker string, owner string"))
    assert found.columns == ["ticker", "owner", "main_owner", "trades"]
    assert sorted(map(tuple, found.collect())) == sorted(plain_variants(rows))


@pytest.mark.parametrize("scale", SCALES)
def test_name_variants_of_stored_trades(spark, scale):
    folder = folder_of(scale)
    rows = [tuple(row) for row in jobs.distinct_trades(spark, folder).select("ticker", "owner").collect()]
    assert sorted(map(tuple, jobs.owner_name_variants(spark, folder).collect())) == sorted(plain_variants(rows))


# ---------------------------------------------------------------- unusual values
def check_unusual(trades, found, days=90, factor=10, least=20):
    """Each trade above factor times every allowed median is listed, and none that is above factor times no allowed one."""
    values = defaultdict(list)
    for row in trades:
        values[row.ticker, row.transaction_type].append((row.notification_day, row.value))
    for key in values:
        values[key].sort()
    listed, must = {row.id: row for row in found}, 0
    assert len(listed) == len(found)
    for row in trades:
        if row.transaction_type not in ("Buy", "Sale"):
            assert row.id not in listed
            continue
        all_values, day = values[row.ticker, row.transaction_type], row.notification_day
        first = bisect_left(all_values, (day - dt.timedelta(days=days),))
        before = sorted(value for _, value in all_values[first:bisect_left(all_values, (day,))])
        n = len(before)
        if n < least:
            assert row.id not in listed
            continue
        lowest, highest = before[-(-45 * n // 100) - 1], before[n - -(-45 * n // 100)]
        if row.value > factor * max(lowest, highest):
            must += 1
            assert row.id in listed
        if row.id in listed:
            usual = listed[row.id].usual
            assert listed[row.id].trades == n and row.value > factor * usual
            assert bisect_right(before, usual) >= 0.45 * n and n - bisect_left(before, usual) >= 0.45 * n
    return must


@pytest.mark.parametrize("scale", SCALES)
def test_unusual_values_of_stored_trades(spark, scale):
    folder = folder_of(scale)
    trades = audit.dedupe_transactions(jobs.trades(spark, folder)).collect()
    assert check_unusual(trades, jobs.unusual_trade_values(spark, folder).collect()) > 0


def test_unusual_values_of_busy_days(spark):
    """Days with far more trades than quantile points, in skewed order."""
    day = F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 7).cast("int"))
    trades = spark.range(9000).select(
        F.col("id").cast("string").alias("id"), F.lit("QQ").alias("ticker"), F.lit("o").alias("owner"),
        F.lit("Buy").alias("transaction_type"), day.alias("notification_day"),
        F.expr("case when id % 500 = 0 then 1000000 else id * 7919 % (1 + id % 7) * 1000 + id % 1000 end").alias("value"))
    assert check_unusual(trades.collect(), signals.unusual_trade_values(trades, 5).collect(), 5) > 0
    assert signals.unusual_trade_values(trades.limit(0)).count() == 0


# ---------------------------------------------------------------- successive listings
def snapshots_of(spark, folder):
    """{feed: [(fetched_at, page_id, Counter of filings)]} in order."""
    feeds = defaultdict(lambda: defaultdict(Counter))
    for row in listings.snapshot_filings(jobs.feed_pages(spark, folder)).collect():
        feeds[row.feed][row.fetched_at, row.page_id][tuple(row[name] for name in schema.TRADE_COLUMNS)] += row.times
    return {feed: sorted(((*key, filings) for key, filings in pages.items()), key=lambda page: page[:2])
            for feed, pages in feeds.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_listing_changes_compare_each_snapshot_with_the_one_before(spark, scale):
    folder = folder_of(scale)
    filed = schema.TRADE_COLUMNS.index("notification_date")
    expected = []
    for feed, pages in snapshots_of(spark, folder).items():
        for (_, old_page, old), (_, page, new) in zip(pages, pages[1:], strict=False):
            earliest = min(filing[filed] for filing in new)
            expected += [(feed, page, old_page, *filing, new[filing], old[filing],
                          new[filing] < old[filing] and filing[filed] <= earliest)
                         for filing in new.keys() | old.keys() if new[filing] != old[filing]]
    found = jobs.listing_changes(spark, folder)
    assert found.columns == ["feed", "page_id", "previous_page_id", *schema.TRADE_COLUMNS, "listed", "listed_before", "scrolled_off"]
    assert expected and sorted(map(tuple, found.collect())) == sorted(expected)


@pytest.mark.parametrize("scale", SCALES)
def test_unseen_periods_are_the_minutes_that_no_snapshot_spans(spark, scale):
    folder = folder_of(scale)
    filed, minute = schema.TRADE_COLUMNS.index("notification_date"), dt.timedelta(minutes=1)
    expected = []
    for feed, pages in snapshots_of(spark, folder).items():
        spans = sorted((min(f[filed] for f in filings), max(f[filed] for f in filings)) for _, _, filings in pages)
        reached = spans[0][1]
        for start, end in spans:
            if start > reached + minute:
                expected.append((feed, reached + minute, start - minute))
            reached = max(reached, end)
    assert sorted(map(tuple, jobs.unseen_periods(spark, folder).collect())) == sorted(expected)


def test_usual_values_of_days_in_several_blocks(spark):
    day = [dt.date(2024, 1, 1) + dt.timedelta(days=number) for number in range(25)]
    rows = [("AB", "Buy", day[number], value, 1 + number % 3) for number in range(0, 25, 2) for value in (number, 50 - number)]
    daily = spark.createDataFrame(rows, "ticker string, transaction_type string, notification_day date, value long, weight long")
    found = signals.usual_values(daily, ["ticker", "transaction_type"], 10, 5).collect()
    expected = {}
    for of in {row[2] for row in rows}:
        before = [value for _, _, on, value, weight in rows if 1 <= (of - on).days <= 10 for _ in range(weight)]
        if len(before) >= 5:
            expected[of] = (len(before), statistics.median(before))
    assert len(found) == len(expected)
    assert {row.notification_day: (row.trades, row.usual) for row in found} == expected


def test_only_spelling_keys_of_several_names_are_compared(spark):
    names = spark.createDataFrame([(["anna", "miller"],), (["anna", "muller"],), (["carpenter", "zoe"],)], "words array<string>")
    found = {tuple(row.words): len(row["keys"]) for row in insiders.shared_keys(names).collect()}
    assert found == {("anna", "miller"): 2, ("anna", "muller"): 2}
