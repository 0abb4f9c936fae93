"""Main text of web pages by wrappers learned from the pages of each host.

The pages of a host come from one layout. Their trees are laid over each other
by simple tree matching: children of matched elements are paired in order so
that as many nodes as possible correspond. A slot that shows the same text on
most pages belongs to the layout, unless it stands within the region that holds
the varying text; slots whose text varies hold content. Page
regions that HTML itself, or the class names of the page, mark as menus,
adverts, comments and the like are no content, though their text varies,
unless they hold the article.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Generator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .columns import free_name, quoted
from .page_tree import Node, parse_page
from .small_tables import broadcast_if_few

# Elements that seldom hold article text.
ASIDE_TAGS = {"head", "nav", "footer", "aside", "form", "template", "button", "select", "dialog", "menu", "svg",
              "object", "canvas", "audio", "video"}
# Words in class, id and role that mark such regions.
ASIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "banner", "promo", "promotion",
    "cookie", "cookies", "consent", "gdpr", "notice", "notification", "alert", "popup", "modal", "overlay",
    "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "pagination", "pager", "toolbar",
    "header", "masthead", "footer", "contentinfo", "copyright", "sidebar", "aside", "complementary", "widget",
    "comment", "comments", "reply", "replies", "respond", "disqus", "share", "sharing", "social", "related",
    "recommended", "newsletter", "subscribe", "signup", "login", "search", "form", "skip",
}
COMMENT_NAMES = {"comment", "comments", "reply", "replies", "respond", "disqus"}
# Words that may stand beside them in one name ('ad-box'); others change its sense ('no-sidebar', 'article-header').
FRAME_NAMES = {"box", "wrap", "wrapper", "container", "block", "area", "section", "list", "item", "items", "bar", "panel",
               "slot", "unit", "inner", "outer", "top", "bottom", "left", "right", "site", "global", "main", "primary",
               "secondary", "links", "link", "posts", "articles", "stories", "buttons", "button", "icons", "text"}
CONTENT_TAGS = {"article", "main"}
NAME_WORD = re.compile(r"[a-z]+")
# Pages of one host that are laid over each other at once; larger hosts are dealt into several such groups.
GROUP_PAGES = 400
# A text belongs to the layout if it fills its slot on this share of the pages, and on so many pages at least.
LAYOUT_SHARE, LAYOUT_PAGES = 0.6, 4
# The article's region is the innermost element with this share of the varying text.
REGION_SHARE = 0.9


class Slot:
    """A node of a host's layout: its children, and for a text how often each wording was seen."""

    __slots__ = ("tag", "names", "kids", "wordings", "usual")

    def __init__(self, node: Node):
        self.tag, self.names, self.wordings, self.usual = node.tag, node.names, Counter(), node.text
        self.kids: list[Slot] = []


Matching = Generator[tuple[Slot, Node], int, list[tuple[int, int]] | int]


def match_children(slots: list[Slot], nodes: list[Node]) -> Matching:
    """Pairs (slot, node) of the matching with most corresponding nodes, both in order.

    Asks for the likeness of a slot and a node by yielding them.
    """
    if not slots or not nodes:
        return []
    kinds: dict[tuple[str, str], int] = {}
    slot_kinds = np.array([kinds.setdefault((s.tag, s.names), len(kinds)) for s in slots])
    plain = np.array([only_text(s) is not None for s in slots])
    by_wording: dict[str, list[int]] = {}
    for j, text in enumerate(map(only_text, slots)):
        if text:
            by_wording.setdefault(text.usual, []).append(j)
    best = np.zeros((len(nodes) + 1, len(slots) + 1))
    for i, node in enumerate(nodes):
        same = slot_kinds == kinds.get((node.tag, node.names), -1)
        weight, text = same.astype(float), only_text(node)
        if text:
            # A text corresponds to any text, and better to one that usually has the same wording.
            weight[same & plain] += bool(node.tag)
            weight[[j for j in by_wording.get(text.text, ()) if same[j]]] += 1
        if np.count_nonzero(same) > 1:
            for j in np.flatnonzero(same & ~plain if text else same):
                weight[j] += yield slots[j], node
        paired = np.where(same, best[i, :-1] + weight, 0)
        best[i + 1, 1:] = np.maximum.accumulate(np.maximum(best[i, 1:], paired))
    pairs, i, j = [], len(nodes), len(slots)
    while i and j:
        if best[i, j] == best[i - 1, j]:
            i -= 1
        elif best[i, j] == best[i, j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((j, i))
    return pairs[::-1]


def only_text(node: Slot | Node) -> Slot | Node | None:
    """The text of a text node, or of an element that holds nothing else."""
    if not node.tag:
        return node
    return node.kids[0] if len(node.kids) == 1 and not node.kids[0].tag else None


def likeness(slot: Slot, node: Node) -> Matching:
    """How many nodes below a slot and a node of the same kind correspond."""
    total = 0
    for j, i in (yield from match_children(slot.kids, node.kids)):
        total += 1 + (yield slot.kids[j], node.kids[i])
    return total


def matched(matching: Matching, known: dict[tuple[int, int], int]) -> list[tuple[int, int]]:
    """Result of a matching; each likeness it asks for is computed once, and pages may be nested to any depth."""
    waiting, answer = [(None, matching)], None
    while waiting:
        pair, current = waiting[-1]
        try:
            slot, node = current.send(answer)
        except StopIteration as end:
            waiting.pop()
            answer = known[pair] = end.value
            continue
        asked = id(slot), id(node)
        answer = known.get(asked)
        if answer is None:
            waiting.append((asked, likeness(slot, node)))
    return answer


def lay_over(layout: Slot, page: Node, places: list[tuple[Slot, Node]], counted: bool) -> None:
    """Match a page to the layout, adding slots for what the layout lacks; note where each text went."""
    known: dict[tuple[int, int], int] = {}
    ahead = [(layout, page)]
    while ahead:
        slot, node = ahead.pop()
        if not node.tag:
            slot.wordings[node.text] += counted
            if slot.wordings[node.text] > slot.wordings[slot.usual]:
                slot.usual = node.text
            places.append((slot, node))
            continue
        partner = dict((i, j) for j, i in matched(match_children(slot.kids, node.kids), known))
        at = 0
        kids: list[Slot] = []
        below: list[tuple[Slot, Node]] = []
        for i, child in enumerate(node.kids):
            if i in partner:
                kids += slot.kids[at:partner[i] + 1]
                at = partner[i] + 1
            else:
                kids.append(Slot(child))
            below.append((kids[-1], child))
        slot.kids = kids + slot.kids[at:]
        ahead += reversed(below)


def marks_aside(names: str) -> bool:
    """Whether a class, id or role is made of words for asides, and at most words for frames and places besides."""
    for name in names.split():
        words = {word for word in NAME_WORD.findall(name) if len(word) > 1}
        if words & ASIDE_NAMES and words <= ASIDE_NAMES | FRAME_NAMES:
            return True
    return False


def article_texts(page: Node, sizes: dict[int, int]) -> set[int]:
    """Ids of the text nodes outside asides; sizes has the length of each text that varies, by id.

    A region that looks like an aside stays if it holds the page's article or
    main element, or most of the varying text where no such element lies
    elsewhere. Readers' comments never stay for their length.
    """
    entered, ahead = [], [(page, 0, False, False)]
    any_article = open_article = False
    while ahead:
        node, parent, in_article, in_aside = ahead.pop()
        by_tag = node.tag in ASIDE_TAGS or node.tag == "header" and not in_article
        by_name = node.tag != "body" and bool(node.names) and marks_aside(node.names)
        place = len(entered)
        entered.append((node, parent, by_tag, by_name, in_article))
        in_aside = in_aside or by_tag
        if node.tag in CONTENT_TAGS:
            in_article = any_article = True
            open_article = open_article or not in_aside
        ahead += [(child, place, in_article, in_aside) for child in reversed(node.kids)]
    total = sum(sizes.values())
    size = [sizes.get(id(node), 0) for node, *_ in entered]
    holds = [node.tag in CONTENT_TAGS for node, *_ in entered]
    dropped = [False] * len(entered)
    for i in range(len(entered) - 1, 0, -1):  # children before their parents
        node, parent, by_tag, by_name, in_article = entered[i]
        if by_tag or by_name:
            most = (2 * size[i] > total and (in_article or not any_article)
                    and COMMENT_NAMES.isdisjoint(NAME_WORD.findall(node.names)))
            dropped[i] = not most and not (holds[i] and not (by_tag and open_article))
        if not dropped[i]:
            size[parent] += size[i]
            holds[parent] = holds[parent] or holds[i]
    for i, (_, parent, *_) in enumerate(entered):
        dropped[i] = dropped[i] or dropped[parent]
    return {id(node) for (node, *_), gone in zip(entered, dropped, strict=True) if not node.tag and not gone}


def texts_of(page: Node) -> list[Node]:
    """All text nodes of a page in order."""
    found, ahead = [], [page]
    while ahead:
        node = ahead.pop()
        if node.tag:
            ahead += reversed(node.kids)
        else:
            found.append(node)
    return found


def article_region(page: Node, sizes: dict[int, int]) -> set[int]:
    """Ids of the text nodes in the innermost element with nearly all varying text; sizes has its lengths, by id.

    The body as a whole is no such region: the layout's own texts lie there too.
    """
    entered, ahead = [], [(page, 0)]
    while ahead:
        node, parent = ahead.pop()
        ahead += [(child, len(entered)) for child in reversed(node.kids)]
        entered.append((node, parent))
    size = [sizes.get(id(node), 0) for node, _ in entered]
    for i in range(len(entered) - 1, 0, -1):
        size[entered[i][1]] += size[i]
    # Children come after their parents, and two elements side by side cannot both hold so much.
    region = max(i for i, (node, _) in enumerate(entered) if node.tag and size[i] >= REGION_SHARE * size[0])
    region = entered[region][0]
    return set() if region is page or region.tag in ("html", "body") else {id(node) for node in texts_of(region)}


def main_texts(pages: list[str]) -> list[str]:
    """Main text of each of several pages of one host."""
    trees = [parse_page(html) for html in pages]
    layout, places, seen = Slot(Node("html")), [], set()
    for tree in trees:
        # Copies of one page are one witness of the layout, however many there are and whatever their asides show.
        inside, texts = article_texts(tree, {}), texts_of(tree)
        whole = "\n".join(node.text for node in [node for node in texts if id(node) in inside] or texts)
        whole = hashlib.sha256(whole.encode("utf-8", "surrogatepass")).digest()
        places.append([])
        lay_over(layout, tree, places[-1], counted=whole not in seen)
        seen.add(whole)
    enough = max(LAYOUT_PAGES, LAYOUT_SHARE * len(seen))
    found = []
    for tree, page in zip(trees, places, strict=True):
        varying = [node for slot, node in page if slot.wordings[node.text] < enough]
        inside = article_texts(tree, {id(node): len(node.text) for node in varying})
        kept = {id(node): len(node.text) for node in varying if id(node) in inside}
        if kept and len(kept) < len(inside):
            kept = inside & (kept.keys() | article_region(tree, kept))
        found.append("\n".join(node.text for _, node in page if id(node) in kept))
    return found


def host_of(url):
    """Host of a url column in lower case; empty where there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[^:]*://([^/?#]*)", 1), F.lit("")))


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html", into: str = "text") -> DataFrame:
    """The columns of pages without html, plus the main text of each page.

    White space inside a block becomes one space, blocks are joined by a line
    feed in page order. A null or empty page gives an empty text, pages
    without a host are treated as those of one host, and an existing column of
    the new one's name is replaced. Hosts with more than GROUP_PAGES pages are
    dealt into groups by a hash of the row, so no task holds a whole large
    host or all copies of a page; the groups do not depend on how the table is
    partitioned.
    """
    kept = [field for field in pages.schema.fields if field.name not in (html, into)]
    names = [field.name for field in kept]
    taken = [*pages.columns, into]
    host, groups, cell = (free_name(name, taken) for name in ("page_host", "page_groups", "page_cell"))
    large = (pages.groupBy(host_of(F.col(url)).alias(host)).count().filter(F.col("count") > GROUP_PAGES)
             .select(host, F.ceil(F.col("count") / GROUP_PAGES).alias(groups)))
    source = pages.select(*quoted(names), F.coalesce(html, F.lit("")).alias(html),
                          host_of(F.col(url)).alias(host))
    # One key for host and group: a host's pages must not meet in one task because the join dealt them so.
    hashed = [field.name for field in kept if "map<" not in field.dataType.simpleString()]  # maps have no hash
    group = F.pmod(F.xxhash64(*quoted(hashed), html), F.coalesce(groups, F.lit(1)))
    dealt = source.join(broadcast_if_few(large), host, "left").select(*quoted(names), html, F.concat_ws(" ", host, group).alias(cell))

    # Grouping by Arrow tables takes no column names with dots: the columns go by number until the result.
    numbered = [f"c{i}" for i in range(len(names) + 2)]

    def texts(table: pa.Table) -> pa.Table:
        source = numbered[-2]
        order = pa.compute.sort_indices(table[source])  # the same layout whatever order the rows arrive in
        table = table.take(order)
        found = pa.array(main_texts(table[source].to_pylist()), pa.string())
        return table.select(numbered[:-2]).rename_columns(names).append_column(into, found)

    return (dealt.toDF(*numbered).groupBy(numbered[-1])
            .applyInArrow(texts, T.StructType([*kept, T.StructField(into, T.StringType())])))
