"""Operators on web pages. All pages and urls are made up, and some archives are damaged on purpose."""

from __future__ import annotations

import hashlib

import pytest

from filinglens.llm import html_wrappers, url_filters, warc_records, web_archives
from filinglens.session import scratch_path

PAGES = [(1, "http://a.net/x?y", "<p>one</p>" * 20), (2, "http://a.net/x", "<p>one</p>" * 20), (3, None, None),
         (4, "http://b.example.net/en/1", "short"), (5, "http://b.example.net/en/1", "short"), (6, "no url\n", "é" * 60)]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(PAGES, "page_id long, url string, html string")


def test_varying_slots_are_content_and_constant_ones_layout():
    page = ("<html><head><title>t</title></head><body><div>Daily Planet</div><nav><a>menu {n}</a></nav>"
            "<div class='ad-box'>buy {n}</div><div><h1>Title {n}</h1><p>Fish &amp;\n chips <b>no. {n}</b><br>now<p>More {n}"
            "<script>var x='</p>';</script></div><div>All rights reserved</div><div id=comments><p>first {n}</div></body>")
    found = html_wrappers.main_texts([page.format(n=n) for n in range(8)])
    assert found == [f"Title {n}\nFish & chips no. {n} now\nMore {n}" for n in range(8)]


def test_lines_that_all_articles_share_stay_in_them():
    page = ("<body><div>Daily Planet</div><div><h1>Title {n}</h1><p>Story {n}</p><h2>Conclusion</h2><p>End {n}</p></div>"
            "<div>All rights reserved</div></body>")
    found = html_wrappers.main_texts([page.format(n=n) for n in range(8)])
    assert found == [f"Title {n}\nStory {n}\nConclusion\nEnd {n}" for n in range(8)]


def test_copies_of_an_article_do_not_make_it_layout():
    page = "<body><article><h1>One title</h1><p>The same long article on every page.</p></article></body>"
    assert set(html_wrappers.main_texts([page] * 20)) == {"One title\nThe same long article on every page."}


def test_a_notice_longer_than_the_articles_is_layout():
    page = "<body><div>Home News</div><div><p>Story {n}</p></div><p>" + "All prices without warranty. " * 9 + "</p></body>"
    assert html_wrappers.main_texts([page.format(n=n) for n in range(8)]) == [f"Story {n}" for n in range(8)]


def test_pages_may_be_nested_to_any_depth():
    page = "<body>" + ("<section>" + "<div>" * 3000 + "Text {n}</section>") * 2
    assert html_wrappers.main_texts([page.format(n=n) for n in range(3)]) == [f"Text {n}\nText {n}" for n in range(3)]


@pytest.mark.parametrize("page", [
    "<form><nav>menu {n}</nav><article><h1>Title {n}</h1><p>Story {n}</p></article></form>",
    "<form><nav>menu {n}</nav><div><h1>Title {n}</h1><p>Story {n}</p></div></form>",
    "<nav>menu {n}</nav><div class='content no-sidebar'><h1>Title {n}</h1><p>Story {n}</p></div>",
    "<article><div class='article-header'><h1>Title {n}</h1></div><p>Story {n}</p></article><aside>more {n}</aside>"])
def test_regions_that_hold_the_article_stay(page):
    assert html_wrappers.main_texts([page.format(n=n) for n in range(8)]) == [f"Title {n}\nStory {n}" for n in range(8)]


def test_main_text_of_odd_pages(pages):
    found = {r.page_id: r.text for r in html_wrappers.extract_main_text(pages).collect()}
    assert found[3] == "" and found[1] == "\n".join(["one"] * 20) and len(found) == len(PAGES)
    assert html_wrappers.extract_main_text(pages.limit(0)).count() == 0
    dotted = html_wrappers.extract_main_text(pages.withColumnRenamed("page_id", "page.id"))
    assert {r["page.id"]: r.text for r in dotted.collect()} == found


def test_longest_site_rule_decides(pages):
    rules = [url_filters.site_rule("block", "net/"), url_filters.site_rule("allow", "example.net/en/")]
    found = {r.page_id: (r.host, r.path, r["rule"], r.verdict) for r in url_filters.judge_urls(pages, rules).collect()}
    assert found == {1: ("a.net", "/x", "net/", "block"), 2: ("a.net", "/x", "net/", "block"),
                     3: ("", "", None, "allow"), 6: ("", "", None, "allow"),
                     4: ("b.example.net", "/en/1", "example.net/en/", "allow"),
                     5: ("b.example.net", "/en/1", "example.net/en/", "allow")}


def test_archives_come_back_whole(spark, pages):
    path = scratch_path(spark, "test-archives")
    web_archives.write_archives(pages, path)
    found = {r.page_id: r for r in web_archives.read_archives(spark, path).collect()}
    assert {i: (found[i].record_type, found[i].refers_to) for i in found} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("response", None),
        5: ("response", None), 6: ("response", None)}
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        assert found[page_id].payload_digest == hashlib.sha256(payload).hexdigest()
        assert found[page_id].payload_bytes == len(payload)
        assert page_id == 2 or found[page_id].payload == payload


def test_every_row_gets_one_record_though_pages_repeat(spark):
    one, two = "<p>one</p>" * 20, "<p>two</p>" * 20
    rows = [(1, None, one), (2, None, two), (5, None, one), (5, None, one), (5, None, two), (5, None, "own" * 50)]
    path = scratch_path(spark, "test-repeated-pages")
    web_archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    found = [(r.page_id, r.record_type, r.refers_to or 0) for r in web_archives.read_archives(spark, path).collect()]
    assert sorted(found) == [(1, "response", 0), (2, "response", 0), (5, "response", 0), (5, "revisit", 1),
                             (5, "revisit", 1), (5, "revisit", 2)]


@pytest.mark.parametrize("pack", [warc_records.compress_member, bytes])
def test_reading_goes_on_after_damage(pack):
    records = [pack(warc_records.record_bytes({"WARC-Type": "response"}, b"block %d" % n * 40)) for n in range(5)]
    data = bytearray(b"".join(records))
    start, end = len(records[0]), len(records[0]) + len(records[1])
    data[(start + end) // 2] ^= 255
    found = list(warc_records.read_archive(bytes(data)))
    assert [type(part).__name__ for part in found] == ["Record", "Gap", "Record", "Record", "Record"]
    assert (found[1].start, found[1].end) == (start, end)
    cut = list(warc_records.read_archive(b"".join(records)[:-9]))
    # The cut takes the end of a plain record, but of a member only its checksum: that record still proves sound.
    whole = 4 if pack is bytes else 5
    assert [type(part).__name__ for part in cut] == ["Record"] * whole + ["Gap"]
    assert list(warc_records.read_archive(b"")) == []


@pytest.mark.parametrize("level", [0, 6])
def test_sound_records_of_a_damaged_member_come_back(level):
    random = hashlib.shake_256(b"made up").hexdigest(20000)
    blocks = [f"{n} {random[8000 * n:8000 * n + 8000]}".encode() for n in range(5)]
    records = [warc_records.record_bytes({"WARC-Type": "response"}, block) for block in blocks]
    damaged = [*records[:2], records[2].replace(blocks[2][:9], b"#########"), *records[3:]]
    last = warc_records.compress_member(records[0])
    # A sound member with one damaged record, and one whose checksum is wrong as well.
    member = warc_records.compress_member(b"".join(damaged), level)
    for packed in (member, member[:-8] + bytes(4) + member[-4:]):
        found = list(warc_records.read_archive(packed + last))
        assert [part.block for part in found if isinstance(part, warc_records.Record)] == [
            blocks[0], blocks[1], blocks[3], blocks[4], blocks[0]]
        assert [(part.start, part.end) for part in found if isinstance(part, warc_records.Gap)] == [(0, len(packed))]
    # Where the member is cut short, all records before the cut are sound.
    cut = warc_records.compress_member(b"".join(records), level)
    found = list(warc_records.read_archive(cut[:len(cut) * 7 // 10] + last))
    assert [part.block for part in found if isinstance(part, warc_records.Record)] == [*blocks[:3], blocks[0]]


def test_large_archives_leave_the_reader_in_batches(spark, pages, monkeypatch):
    monkeypatch.setattr(web_archives, "BATCH_BYTES", 1500)
    path = scratch_path(spark, "test-batches")
    web_archives.write_archives(pages.coalesce(1), path)
    assert sorted(r.page_id for r in web_archives.read_archives(spark, path).collect()) == [page[0] for page in PAGES]
