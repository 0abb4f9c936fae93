"""Find passages of benchmark questions and answers in documents.

Every run of ten words of a benchmark item (the whole item, if it has fewer)
goes into one Aho-Corasick automaton, which then reads each document once. It
knows each word of the items by two characters, so it needs twenty nodes for a
word of an item at most (0.9 GB for a million words).
Documents and items are normalised alike: A-Z in lower case, and everything
between words is one space. Normalising works on UTF-8 bytes and keeps their
places, so every hit is known by its place in the original text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 10
# Every worker holds the automaton of all items: 1.5 GB for so many bytes of English.
MOST_ITEM_BYTES = 16 * 1024 * 1024
# Digits, letters and all characters beyond ASCII are parts of words; A-Z count as a-z.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))
LEAK_TYPE = "n_words bigint, n_hit bigint, items array<string>, spans array<struct<start:int,end:int>>"


def plain_words(text: str) -> list[str]:
    """Normalised words; each character stands for one UTF-8 byte."""
    # As latin-1, bytes 0x85 and 0xA0 inside characters read as white space: only 0x20 parts words.
    spaced = b" ".join(text.encode().translate(WORD_BYTES).split()).decode("latin-1")
    return spaced.split(" ") if spaced else []


class LeakFinder:
    """The automaton of all benchmark items, given as (id, text)."""

    def __init__(self, items: list[tuple[str | None, str]]):
        import ahocorasick

        texts = [(item, plain_words(text)) for item, text in items]
        self.numbers: dict[str, int] = {}
        for _, words in texts:
            for word in words:
                self.numbers.setdefault(word, len(self.numbers) + 1)
        # Two digits for each word keep the branches of a node few, which the automaton tries one by one.
        self.base = isqrt(len(self.numbers)) + 1
        # Number of words and items of the windows; windows of the same items share an entry.
        self.kinds: list[tuple[int, frozenset[str]]] = []
        places: dict[tuple[int, frozenset[str]], int] = {}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for item, words in texts:
            code = self.code(words)
            size = min(WINDOW_WORDS, len(words))
            own = frozenset() if item is None else frozenset([item])
            for start in range(len(words) - size + 1 if size else 0):
                window = code[2 * start:2 * (start + size)]
                known = self.automaton.get(window, None)
                kind = (size, own if known is None else self.kinds[known][1] | own)
                if kind not in places:
                    places[kind] = len(self.kinds)
                    self.kinds.append(kind)
                self.automaton.add_word(window, places[kind])
        if self.kinds:
            self.automaton.make_automaton()

    def code(self, words: list[str]) -> str:
        """Two characters for each word, the first and second ones from ranges of their own; unknown words are alike."""
        numbers = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words))
        first, second = np.divmod(numbers, self.base)
        return np.stack([first, second + self.base + 1], axis=1).astype("<u2").tobytes().decode("utf-16-le")

    def search(self, words: list[str]) -> list[tuple[int, int, frozenset[str]]]:
        """Windows in a text: the place behind their last word, their number of words, their items."""
        if not self.kinds or not words:
            return []
        return [((last + 1) // 2, *self.kinds[kind]) for last, kind in self.automaton.iter(self.code(words))]


@lru_cache(maxsize=1)
def leak_finder(items: str) -> LeakFinder:
    """The automaton of items in JSON, built once in each Python process."""
    return LeakFinder(json.loads(items))


def leaks_of(text: str | None, finder: LeakFinder) -> dict:
    words = plain_words(text) if text else []
    found = finder.search(words)
    if not found:
        return {"n_words": len(words), "n_hit": 0, "items": [], "spans": []}
    last = np.array([end for end, _, _ in found])
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, last - [size for _, size, _ in found], 1)
    np.add.at(change, last, -1)
    hit = np.cumsum(change[:-1]) > 0
    edges = np.diff(np.concatenate(([False], hit, [False])).astype(np.int8))
    original = text.encode()
    inside = np.frombuffer(original.translate(WORD_BYTES), np.uint8) != 32
    borders = np.diff(np.concatenate(([False], inside, [False])).astype(np.int8))
    starts, ends = np.flatnonzero(borders == 1), np.flatnonzero(borders == -1)
    characters = np.append(0, np.cumsum((np.frombuffer(original, np.uint8) & 0xC0) != 0x80))
    spans = zip(characters[starts[np.flatnonzero(edges == 1)]].tolist(),
                characters[ends[np.flatnonzero(edges == -1) - 1]].tolist(), strict=True)
    return {"n_words": len(words), "n_hit": int(hit.sum()), "items": sorted(set().union(*(i for _, _, i in found))),
            "spans": [{"start": a, "end": b} for a, b in spans]}


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
               item_text: str = "text", into: str = "leaks") -> DataFrame:
    """All columns of docs plus a struct of what each document shares with the benchmark.

    n_words counts the document's words and n_hit those inside a shared
    passage; items are the ids of the items concerned, as sorted strings;
    spans are the passages, as character offsets into the original text. Null
    and empty texts have no words. Items without words are in no document;
    items with a null id count as hits but are not listed. An existing column
    of the new one's name is replaced. Items of more than MOST_ITEM_BYTES in
    all raise an error: search for them in parts, each into its own column.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.coalesce(item_text, F.lit("")).alias("text"))
    if (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) > MOST_ITEM_BYTES:
        raise ValueError(f"the benchmark has more than {MOST_ITEM_BYTES} bytes")
    shared = spark.sparkContext.broadcast(json.dumps([tuple(row) for row in items.collect()]))

    @F.arrow_udf(LEAK_TYPE)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                          ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
        finder = leak_finder(shared.value)
        for texts in batches:
            yield pa.array((leaks_of(text.as_py(), finder) for text in texts), kind)

    return docs.withColumn(into, search(F.col(text)))
