"""Alignment of two tokenisers' tokens over the same bytes.

Both tokenisers cut a text's bytes into tokens. Where a token of each ends at
the same byte, the text falls into groups, each spelled by some tokens of the
first and some of the second. To find these places, each end of the first
gallops through the ends of the second: from its word's first token it looks
ahead in doubling steps, then halves the last step. The rank found for a
token's end, less that of the one before, is the range of tokens it overlaps.

Neither vocabulary has a token that runs from a word into the space after it,
so a worker keeps the words it has seen. The new words of many texts are read
as one text, and all their tokens are aligned together.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .arrow_text import ragged_positions, text_slices
from .columns import free_name

# A space that follows white space belongs to the same run, which tokenisers may keep together.
SPACE_IN_RUN = r"(?:^|[\t-\r\x1C-\x1F\x{85}\p{Z}]) "
WORD_START = re.compile(r"(?<=\S)(?= )")
# Words a worker remembers, the first it meets: about 200 MB. Frequent words are soon among them.
MOST_WORDS = 300_000
# New words that the tokenisers read as one text.
WORDS_AT_ONCE = 10_000
# Links whose counts every worker holds: 48 MB. Rarer links are counted by a join.
MOST_LINKS = 3_000_000

ALIGNED = ("n_first long, n_second long, n_groups long, n_links long, groups string, "
           "n_best long, count_sum long, rare array<struct<link: long, times: long>>")


def words_of(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The different words of some texts, the place of each word of the texts among them, and the words per text.

    A word has the white space before it, less the one space that every word has.
    """
    empty = pc.fill_null(pc.equal(texts, ""), True).to_numpy(zero_copy_only=False)
    texts = texts.filter(pa.array(~empty))
    in_runs = pc.match_substring_regex(texts, SPACE_IN_RUN).to_numpy(zero_copy_only=False)
    plain = pc.split_pattern(texts.filter(pa.array(~in_runs)), " ")
    others = [[word[1:] for word in WORD_START.split(" " + text)] for text in texts.filter(pa.array(in_runs)).to_pylist()]
    found = pa.concat_arrays([plain.flatten(), pa.array(chain.from_iterable(others), pa.string())]).dictionary_encode()
    lengths = np.concatenate([pc.list_value_length(plain).to_numpy(), np.array([len(words) for words in others], np.int64)])
    # Back from the order of plain and other texts to that of all texts.
    order = np.argsort(np.argsort(in_runs, kind="stable"), kind="stable")
    starts = np.cumsum(lengths) - lengths
    codes = found.indices.to_numpy()[ragged_positions(starts[order], lengths[order])].astype(np.int64)
    sizes = np.zeros(len(empty), np.int64)
    sizes[~empty] = lengths[order]
    return found.dictionary.to_numpy(zero_copy_only=False).tolist(), codes, sizes


def gallop(needles: Sequence[int], items: Sequence[int], starts: Sequence[int] | int = 0) -> list[int]:
    """For each needle, the index of the first item that is not smaller; both ascend, and the last item is the largest.

    Each search begins at its own start, at or before the item it looks for. All of them advance together.
    """
    needles, items = np.asarray(needles), np.asarray(items)
    low = np.zeros(len(needles), np.int64) + starts
    high, step = low, 1
    while (behind := items[high] < needles).any():
        low = np.where(behind, high + 1, low)
        high = np.where(behind, np.minimum(high + step, len(items) - 1), high)
        step *= 2
    while (low < high).any():
        middle = (low + high) // 2
        behind = items[middle] < needles
        low, high = np.where(behind, middle + 1, low), np.where(behind, high, middle)
    return low.tolist()


def bytes_of_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write the 256 bytes: printable ones as they are, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


# How a word's tokens align: each group ends in a semicolon, and there are none (null) if a token's bytes differ.
WORDS = pa.schema([("n_first", pa.int64()), ("n_second", pa.int64()), ("n_groups", pa.int64()), ("groups", pa.string()),
                   ("links", pa.list_(pa.int64()))])


class WordAligner:
    """Aligns words, and remembers them."""

    def __init__(self, byte_level: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core already
        import sentencepiece
        import tokenizers

        self.first = tokenizers.Tokenizer.from_str(byte_level)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        letters = bytes_of_letters()
        named = {i: bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
                 for token, i in self.first.get_vocab().items()}
        self.first_bytes = [named.get(i, b"") for i in range(max(named) + 1)]
        self.second_bytes = [bytes([int(name[3:5], 16)]) if self.second.is_byte(i) else name.replace("▁", " ").encode()
                             for i, name in enumerate(map(self.second.id_to_piece, range(self.second.get_piece_size())))]
        # The model puts a space before every text but the empty one; here, each word has one.
        self.lone_space = [self.second.piece_to_id("▁")]
        self.sizes = [np.array([len(token) for token in side], np.int64) for side in (self.first_bytes, self.second_bytes)]
        # Every id as it is written before another id, before the other side of its group, and before the next group.
        self.most_ids = max(map(len, self.sizes))
        self.written = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(self.most_ids)])
        self.known: dict[str, int] = {}
        self.kept = pa.RecordBatch.from_pylist([], WORDS)

    def align_words(self, words: list[str]) -> pa.RecordBatch:
        """A row of WORDS for each of these different words."""
        places = np.array([self.known.get(word, -1) for word in words], np.int64)
        new = [words[i] for i in np.flatnonzero(places < 0)]
        # White space at a word's end could join the space of the next one, so such words are read alone.
        alone = np.array([not word or word[-1].isspace() for word in new], bool)
        order = np.argsort(alone, kind="stable")
        new, joined = [new[i] for i in order], len(new) - int(alone.sum())
        parts = [new[start:min(start + WORDS_AT_ONCE, joined)] for start in range(0, joined, WORDS_AT_ONCE)]
        parts += [[word] for word in new[joined:]]
        added = pa.concat_batches([self.kept.slice(0, 0), *chain.from_iterable(map(self.align_part, parts))])
        old = places >= 0
        found = pa.concat_batches([self.kept.take(pa.array(places[old])), added])
        places[old] = np.arange(old.sum())
        places[np.flatnonzero(~old)[order]] = np.arange(old.sum(), len(words))
        if room := min(MOST_WORDS - len(self.known), len(new)):
            self.known.update(zip(new[:room], count(len(self.known)), strict=False))
            self.kept = pa.concat_batches([self.kept, added.slice(0, room)])
        return found.take(pa.array(places))

    def align_part(self, words: list[str]) -> list[pa.RecordBatch]:
        """Rows of WORDS for words that are read as one text."""
        text = " ".join(words)
        first = self.first.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids
        second = self.second.encode(text, num_threads=1) or self.lone_space
        spelled = (" " + text).encode()
        word_ends = np.cumsum(pc.binary_length(pa.array(words, pa.string())).to_numpy() + 1)
        ends = [np.cumsum(sizes[ids]) for sizes, ids in zip(self.sizes, (first, second), strict=True)]
        same = (b"".join([self.first_bytes[i] for i in first]) == spelled
                and b"".join([self.second_bytes[i] for i in second]) == spelled
                and all(np.isin(word_ends, side).all() for side in ends))
        if same:
            return [self.align_ids(np.array(first), np.array(second), ends, word_ends)]
        if len(words) == 1:
            odd = {"n_first": 0, "n_second": 0, "n_groups": 0, "groups": None, "links": []}
            return [pa.RecordBatch.from_pylist([odd], WORDS)]
        half = len(words) // 2
        return self.align_part(words[:half]) + self.align_part(words[half:])

    def align_ids(self, first: np.ndarray, second: np.ndarray, ends: list[np.ndarray], word_ends: np.ndarray) -> pa.RecordBatch:
        """Rows of WORDS from the ids of successive words, and the bytes at which tokens and words end."""
        after = [np.searchsorted(side, word_ends) + 1 for side in ends]  # the token after each word
        n_first, n_second = [np.diff(side, prepend=0) for side in after]
        rank = np.array(gallop(*ends, np.repeat(after[1] - n_second, n_first)))
        cut = ends[1][rank] == ends[0]
        start = np.append(0, (rank + cut)[:-1])
        overlaps = rank - start + 1
        links = np.repeat(first * len(self.second_bytes), overlaps) + second[ragged_positions(start, overlaps)]
        link_ends = np.cumsum(overlaps)[after[0] - 1]
        # The tokens in the order in which groups list them, each with the mark that follows it.
        cuts = np.zeros(len(second), bool)
        cuts[rank[cut]] = True
        group = np.concatenate([2 * (np.cumsum(cut) - cut), 2 * (np.cumsum(cuts) - cuts) + 1])
        written = np.concatenate([first + cut * self.most_ids, second + cuts * 2 * self.most_ids])
        tokens = self.written.take(pa.array(written[np.argsort(group, kind="stable")]))
        _, offsets, letters = tokens.buffers()
        offsets = np.frombuffer(offsets, np.int32)[np.append(0, after[0] + after[1])]
        return pa.RecordBatch.from_arrays([
            pa.array(n_first), pa.array(n_second), pa.array(np.diff(np.cumsum(cut)[after[0] - 1], prepend=0)),
            pa.StringArray.from_buffers(len(word_ends), pa.py_buffer(offsets), letters),
            pa.ListArray.from_arrays(pa.array(np.append(0, link_ends), pa.int32()), pa.array(links))], schema=WORDS)


@lru_cache(maxsize=1)
def word_aligner(byte_level: str, pieces: bytes) -> WordAligner:
    """One aligner for each Python process."""
    return WordAligner(byte_level, pieces)


class AlignedTexts:
    """The aligned words of some texts."""

    def __init__(self, aligner: WordAligner, texts: pa.Array):
        words, self.codes, self.sizes = words_of(texts)
        self.words = aligner.align_words(words)
        self.owner = np.repeat(np.arange(len(texts)), self.sizes)
        odd = self.words["groups"].is_null().to_numpy(zero_copy_only=False)
        if odd.any():  # a text with such a word has no tokens
            spoilt = np.unique(self.owner[odd[self.codes]])
            self.codes = self.codes[~np.isin(self.owner, spoilt)]
            self.sizes[spoilt] = 0
            self.owner = np.repeat(np.arange(len(texts)), self.sizes)
        self.lengths = pc.list_value_length(self.words["links"]).to_numpy().astype(np.int64)
        self.names, self.places = np.unique(self.words["links"].flatten().to_numpy(), return_inverse=True)

    def links_of_texts(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's different links among the wanted ones of names: the text, the link's place in names, its occurrences."""
        kept = wanted[self.places]
        lengths = self.sums_of_words(kept)
        places, starts = self.places[kept], np.cumsum(lengths) - lengths
        # Each different word of a text once, with its occurrences.
        pair, times = np.unique(self.owner * max(len(lengths), 1) + self.codes, return_counts=True)
        text, word = np.divmod(pair, max(len(lengths), 1))
        link = places[ragged_positions(starts[word], lengths[word])]
        text, times = np.repeat(text, lengths[word]), np.repeat(times, lengths[word])
        pair, place = np.unique(text * max(len(self.names), 1) + link, return_inverse=True)
        text, link = np.divmod(pair, max(len(self.names), 1))
        return text, link, np.bincount(place, weights=times, minlength=len(pair)).astype(np.int64)

    def sums_of_words(self, values: np.ndarray) -> np.ndarray:
        """Sums per word of a value of each of its links."""
        ends = np.cumsum(self.lengths)
        sums = np.append(0, np.cumsum(values, dtype=np.int64))
        return sums[ends] - sums[ends - self.lengths]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sums per text of a value of each word."""
        sums = np.append(0, np.cumsum(values[self.codes], dtype=np.int64))
        ends = np.cumsum(self.sizes)
        return sums[ends] - sums[ends - self.sizes]

    def joined_groups(self) -> pa.Array:
        """The groups of each text."""
        ends = pa.array(np.append(0, np.cumsum(self.sizes)), pa.int32())
        groups = pa.ListArray.from_arrays(ends, self.words["groups"].take(pa.array(self.codes)))
        return pc.ascii_rtrim(pc.binary_join(groups, ""), ";")


SLICE_BYTES = 1 << 20


class Vocabularies:
    """The files of a byte-level tokeniser and of a SentencePiece model, at hand in every task."""

    def __init__(self, spark: SparkSession, byte_level_path: str, piece_path: str):
        with open(byte_level_path, encoding="utf-8") as first, open(piece_path, "rb") as second:
            self.files: Broadcast = spark.sparkContext.broadcast((first.read(), second.read()))

    def aligner(self) -> WordAligner:
        return word_aligner(*self.files.value)


def count_links(docs: DataFrame, vocabularies: Vocabularies, text: str = "text") -> DataFrame:
    """Every link between a token of each vocabulary, and in how many rows of docs it occurs.

    Returns link (first id times the second vocabulary's size, plus second id),
    count, and best: whether no link of the same first id has a higher count.
    """
    size = len(vocabularies.aligner().second_bytes)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(0), SLICE_BYTES):
                found = AlignedTexts(vocabularies.aligner(), texts)
                _, link, _ = found.links_of_texts(np.ones(len(found.names), bool))
                counts = np.bincount(link, minlength=len(found.names))
                held = counts > 0
                yield pa.RecordBatch.from_arrays([pa.array(found.names[held]), pa.array(counts[held])], ["link", "count"])

    checkpoint_root(docs.sparkSession)
    counts = (docs.select(F.col(f"`{text}`").cast("string").alias("text")).mapInArrow(links, "link long, count long")
              .groupBy("link").agg(F.sum("count").alias("count")).checkpoint())
    highest = counts.groupBy(F.expr(f"link div {size}").alias("first")).agg(F.max("count").alias("highest"))
    # One row for each token of the first vocabulary at most.
    return (counts.withColumn("first", F.expr(f"link div {size}")).join(F.broadcast(highest), "first")
            .select("link", "count", (F.col("count") == F.col("highest")).alias("best")).checkpoint())


def align_column(text: Column, vocabularies: Vocabularies, frequent: Broadcast) -> Column:
    """The ALIGNED struct of a text column; links missing in frequent are listed in rare."""
    @F.arrow_udf(ALIGNED)
    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names, counts, best = frequent.value
        for batch in batches:
            parts = [aligned_slice(AlignedTexts(vocabularies.aligner(), texts), names, counts, best)
                     for texts in text_slices(batch, SLICE_BYTES)]
            yield pa.concat_arrays(parts) if parts else pa.array([], STRUCT)
    return aligned(text)


STRUCT = pa.struct([*[(name, pa.int64()) for name in ("n_first", "n_second", "n_groups", "n_links")], ("groups", pa.string()),
                    ("n_best", pa.int64()), ("count_sum", pa.int64()),
                    ("rare", pa.list_(pa.struct([("link", pa.int64()), ("times", pa.int64())])))])


def aligned_slice(found: AlignedTexts, names: np.ndarray, counts: np.ndarray, best: np.ndarray) -> pa.Array:
    """The ALIGNED structs of some texts."""
    place = np.minimum(np.searchsorted(names, found.names), max(len(names) - 1, 0))
    known = names[place] == found.names if len(names) else np.zeros(len(found.names), bool)
    times_held = np.where(known, counts[place], 0) if len(names) else known.astype(np.int64)
    good = known & best[place] if len(names) else known

    text, link, times = found.links_of_texts(~known) if not known.all() else [np.zeros(0, np.int64)] * 3
    offsets = np.append(0, np.cumsum(np.bincount(text, minlength=len(found.sizes))))
    listed = pa.StructArray.from_arrays([pa.array(found.names[link]), pa.array(times)], ["link", "times"])
    columns = [pa.array(found.totals(values)) for values in (
        *[found.words[name].to_numpy() for name in ("n_first", "n_second", "n_groups")], found.lengths)]
    columns.append(found.joined_groups())
    columns += [pa.array(found.totals(found.sums_of_words(values[found.places]))) for values in (good, times_held)]
    columns += [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), listed)]
    return pa.StructArray.from_arrays(columns, fields=list(STRUCT))


def align_documents(docs: DataFrame, byte_level_path: str, piece_path: str, text: str = "text",
                    into: str = "alignment", most_links: int = MOST_LINKS) -> DataFrame:
    """All columns of docs plus a struct that tells how two tokenisers' tokens of each text align.

    groups lists the groups as "first ids|second ids", joined by semicolons.
    n_first, n_second, n_groups and n_links count tokens, groups and overlapping
    pairs of tokens. A pair of ids counts as often as rows of docs hold it:
    count_sum adds these counts over the links, and n_best counts the links
    that no other link of the same first id outdoes.

    The first tokeniser reads the text with a space before it, as the second
    does by itself. Null and empty texts, and texts that a tokeniser does not
    give back byte by byte, have no tokens: zeros and an empty list of groups.
    An existing column named like the new one is replaced.
    """
    spark = docs.sparkSession
    vocabularies = Vocabularies(spark, byte_level_path, piece_path)
    links = count_links(docs, vocabularies, text)
    more = links.count() > most_links
    # The most frequent links only, so their size is bounded whatever docs holds.
    held = (links.orderBy(F.desc("count"), "link").limit(most_links) if more else links).toArrow().sort_by("link")
    frequent = spark.sparkContext.broadcast(tuple(held[name].to_numpy() for name in ("link", "count", "best")))
    aligned = docs.withColumn(into, align_column(F.col(f"`{text}`").cast("string"), vocabularies, frequent))
    return add_rare(aligned, links, into) if more else aligned.withColumn(into, F.col(f"`{into}`").dropFields("rare"))


def add_rare(aligned: DataFrame, links: DataFrame, into: str) -> DataFrame:
    """Add the counts of links that were not held in memory; none of them is frequent, so no key of the join is hot."""
    row = free_name("row", aligned.columns)
    # Row numbers stay the same once the rows are written.
    aligned = aligned.checkpoint().withColumn(row, F.monotonically_increasing_id())
    sums = (aligned.select(F.col(row).alias("row"), F.inline(F.col(f"`{into}`.rare"))).join(links, "link").groupBy("row")
            .agg(F.sum(F.col("count") * F.col("times")).alias("count_sum"),
                 F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best")))
    sums = sums.select(F.col("row").alias(row), F.struct("count_sum", "n_best").alias(free_name("sums", aligned.columns)))
    joined, more = aligned.join(sums, row, "left"), sums.columns[1]
    fields = [(F.col(f"`{into}`.{name}") + F.coalesce(F.col(f"{more}.{name}"), F.lit(0))).alias(name)
              for name in ("n_best", "count_sum")]
    kept = [F.col(f"`{into}`.{name}").alias(name) for name in ("n_first", "n_second", "n_groups", "n_links", "groups")]
    return joined.withColumn(into, F.struct(*kept, *fields)).drop(row, more)
