"""SentencePiece BPE encoding and decoding with vectorised merge rounds.

A text becomes one flat array of symbols. Neighbouring characters that no
vocabulary piece holds side by side can never end up in one piece, so the
array falls into short words. Each round finds every word's pair of lowest
merge rank, merges it where it stands leftmost, and closes the gaps; words
without a pair left leave the array. Equal words of a slice are encoded once.

Covers byte-pair models with byte fallback whose normaliser only marks spaces
(identity normalisation with a leading space mark), and equals the
sentencepiece library's encode() and decode() on them.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrow_text import map_slices, ragged_positions, word_codes

SPACE = "▁"
NO_RANK = np.int32(2**31 - 1)
# Words beyond this many symbols are merged with a priority queue instead of rounds.
LONG_WORD = 4096
SPACED_WORD = re.compile(r" +[^ ]*")


class PieceModel:
    """Lookup tables of one model file."""

    def __init__(self, model_proto: bytes):
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        size = processor.get_piece_size()
        names = [processor.id_to_piece(i) for i in range(size)]
        self.byte_ids = np.zeros(256, np.int32)
        self.is_byte = np.array([processor.is_byte(i) for i in range(size)])
        pieces: dict[str, int] = {}
        surfaces: list[bytes] = []
        for i, name in enumerate(names):
            if processor.is_byte(i):
                self.byte_ids[int(name[3:5], 16)] = i
                surfaces.append(bytes([int(name[3:5], 16)]))
            elif processor.is_unknown(i):
                surfaces.append(" ⁇ ".encode())
            elif processor.is_control(i):
                surfaces.append(b"")
            else:
                surfaces.append(name.replace(SPACE, " ").encode())
                if not processor.is_unused(i):
                    pieces[name] = i
        if processor.normalize("A  ﬁ ") != f"{SPACE}A{SPACE}{SPACE}ﬁ{SPACE}":
            raise ValueError("the model's normaliser changes more than spaces")
        self.size = size
        self.marked = np.array([name.startswith(SPACE) for name in names])
        self.surface_bytes = np.frombuffer(b"".join(surfaces), np.uint8)
        self.surface_lengths = np.array([len(s) for s in surfaces], np.int64)
        self.surface_starts = np.cumsum(self.surface_lengths) - self.surface_lengths

        scores = {name: processor.get_score(i) for name, i in pieces.items()}
        ranks = {score: r for r, score in enumerate(sorted(set(scores.values()), reverse=True))}
        rank = {name: ranks[score] for name, score in scores.items()}
        characters = sorted({c for name in pieces for c in name})
        missing = [c for c in characters if c not in pieces]
        if missing:
            raise ValueError("some characters of the pieces are no pieces themselves")
        self.char_ids = np.full(0x110000, -1, np.int32)
        self.char_index = np.zeros(size, np.int32)
        for index, c in enumerate(characters, start=1):
            self.char_ids[ord(c)] = pieces[c]
            self.char_index[pieces[c]] = index
        self.touching = np.zeros((len(characters) + 1, len(characters) + 1), bool)
        pairs: dict[int, tuple[int, int]] = {}
        # A merge to one of these pieces can open a pair that comes before the next equal merge.
        self.one_at_a_time = np.zeros(size, bool)
        for name, i in pieces.items():
            for a, b in zip(name, name[1:], strict=False):
                self.touching[self.char_index[pieces[a]], self.char_index[pieces[b]]] = True
            for cut in range(1, len(name)):
                left, right = pieces.get(name[:cut]), pieces.get(name[cut:])
                if left is not None and right is not None:
                    pairs[left * size + right] = (rank[name], i)
                for part, part_id in ((name[:cut], left), (name[cut:], right)):
                    if part_id is not None and rank[part] >= rank[name]:
                        self.one_at_a_time[part_id] = True
        keys = np.array(sorted(pairs), np.int64)
        self.pair_keys = np.append(keys, np.int64(size) * size)
        self.pair_ranks = np.array([pairs[k][0] for k in keys.tolist()] + [NO_RANK], np.int32)
        self.pair_pieces = np.array([pairs[k][1] for k in keys.tolist()] + [0], np.int32)

    def pair_at(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Positions in the pair table; the last entry stands for pairs that never merge."""
        keys = left.astype(np.int64) * self.size + right
        at = np.searchsorted(self.pair_keys, keys)
        at[(self.pair_keys[np.minimum(at, len(self.pair_keys) - 1)] != keys) | (left < 0) | (right < 0)] = -1
        at[at < 0] = len(self.pair_keys) - 1
        return at

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and the number of ids of each word."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.char_ids[points]
        word_starts = np.cumsum(lengths) - lengths
        places = self.char_index[np.maximum(symbols, 0)] * (symbols >= 0)
        cut = np.ones(len(symbols), bool)
        cut[1:] = ~self.touching[places[:-1], places[1:]]
        cut[word_starts[lengths > 0]] = True
        result = np.full(len(symbols), -2, np.int32)
        self._merge(symbols, cut, result)
        kept = result != -2
        counts = np.add.reduceat(np.append(kept, False).astype(np.int64), word_starts) * (lengths > 0) \
            if len(words) else lengths
        ids = result[kept]
        unknown = ids == -1
        if unknown.any():
            ids, counts = self._spell_unknown(ids, unknown, points[kept], counts)
        return ids, counts

    def _merge(self, symbols: np.ndarray, cut: np.ndarray, result: np.ndarray) -> None:
        """Merge the words that begin at the cuts; write each final piece where it begins."""
        starts = np.flatnonzero(cut)
        sizes = np.diff(np.append(starts, len(symbols)))
        single = starts[sizes == 1]
        result[single] = symbols[single]
        for start, size in zip(starts[sizes > LONG_WORD], sizes[sizes > LONG_WORD], strict=True):
            self._merge_long(symbols[start:start + size].tolist(), result[start:start + size])
        chosen = (sizes > 1) & (sizes <= LONG_WORD)
        place = ragged_positions(starts[chosen], sizes[chosen])
        sizes = sizes[chosen]
        symbols = symbols[place]
        while len(symbols):
            starts = np.cumsum(sizes) - sizes
            pair = np.full(len(symbols), len(self.pair_keys) - 1)
            pair[:-1] = self.pair_at(symbols[:-1], symbols[1:])
            pair[starts + sizes - 1] = len(self.pair_keys) - 1
            ranks = self.pair_ranks[pair]
            lowest = np.minimum.reduceat(ranks, starts)
            alive = lowest != NO_RANK
            word = np.repeat(np.arange(len(sizes)), sizes)
            if not alive.all():
                done = ~alive[word]
                result[place[done]] = symbols[done]
            at = np.flatnonzero((ranks == lowest[word]) & (ranks != NO_RANK))
            of = word[at]
            # Of merges that overlap in a row (as in aaaa), the first, third, ... take place.
            row = np.append(True, np.diff(at) != 1)[:len(at)]
            offset = at - at[np.maximum.accumulate(np.where(row, np.arange(len(at)), 0))]
            merged = self.pair_pieces[pair[at]]
            take = offset % 2 == 0
            # Pieces of equal rank may differ: a word's merges stop behind the first that could open an earlier pair.
            opening = np.cumsum(np.append(0, take & self.one_at_a_time[merged]))[:len(at)]
            first = np.append(True, np.diff(of) != 0)[:len(at)]
            take &= opening == opening[np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))]
            at = at[take]
            symbols[at] = merged[take]
            keep = alive[word]
            keep[at + 1] = False
            sizes = (sizes - np.bincount(of[take], minlength=len(sizes)))[alive]
            symbols, place = symbols[keep], place[keep]

    def _merge_long(self, symbols: list[int], result: np.ndarray) -> None:
        """The same merges for one very long word, by a priority queue of its pairs."""
        after = [*range(1, len(symbols)), -1]
        before = [*range(-1, len(symbols) - 1)]
        table = dict(zip(self.pair_keys.tolist(), zip(self.pair_ranks.tolist(), self.pair_pieces.tolist(),
                                                      strict=True), strict=True))
        queue: list[tuple[int, int, int, int, int]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right >= 0 and symbols[left] >= 0 and symbols[right] >= 0:
                found = table.get(symbols[left] * self.size + symbols[right])
                if found:
                    heapq.heappush(queue, (found[0], left, right, symbols[left], symbols[right]))

        for i in range(len(symbols) - 1):
            offer(i, i + 1)
        while queue:
            _, left, right, a, b = heapq.heappop(queue)
            if symbols[left] != a or symbols[right] != b or after[left] != right:
                continue
            symbols[left] = table[a * self.size + b][1]
            symbols[right] = -2
            after[left] = after[right]
            if after[right] >= 0:
                before[after[right]] = left
            offer(before[left], left)
            offer(left, after[left])
        result[:] = symbols

    def _spell_unknown(self, ids: np.ndarray, unknown: np.ndarray, points: np.ndarray,
                       counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters outside the vocabulary by the pieces of their UTF-8 bytes."""
        spelled = points[unknown].astype("<u4").tobytes().decode("utf-32-le")
        octets = np.frombuffer(spelled.encode(), np.uint8)
        lengths = np.ones(len(ids), np.int64)
        lengths[unknown] = [len(c.encode()) for c in spelled]
        word = np.repeat(np.arange(len(counts)), counts)
        longer = np.repeat(ids, lengths)
        longer[np.repeat(unknown, lengths)] = self.byte_ids[octets]
        return longer, np.bincount(word, weights=lengths, minlength=len(counts)).astype(np.int64)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Lists of ids of a string column; null and empty texts give empty lists."""
        words, index, per_text = word_codes(texts, _words)
        ids, counts = self.encode_words([SPACE + word.replace(" ", SPACE) for word in words])
        starts = np.cumsum(counts) - counts
        values = ids[ragged_positions(starts[index], counts[index])] if len(index) else ids
        ends = np.append(0, np.cumsum(counts[index]))[np.append(0, np.cumsum(per_text))]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))

    def decode(self, lists: pa.Array) -> pa.Array:
        """Texts of a column of id lists; null lists give empty texts."""
        lists = lists.fill_null([]) if lists.null_count else lists
        counts = np.asarray(lists.value_lengths(), np.int64)
        ids = np.asarray(lists.flatten(), np.int64)
        if len(ids) and (ids.min() < 0 or ids.max() >= self.size):
            raise ValueError("an id lies outside the vocabulary")
        starts, lengths = self.surface_starts[ids], self.surface_lengths[ids].copy()
        # The first piece that is no control piece loses its leading space mark.
        spoken = np.flatnonzero(lengths > 0)
        owner = np.repeat(np.arange(len(counts)), counts)[spoken]
        first = spoken[np.append(True, np.diff(owner) != 0)[:len(spoken)]]
        marked = first[self.marked[ids[first]]]
        starts[marked] += 1
        lengths[marked] -= 1
        octets = self.surface_bytes[ragged_positions(starts, lengths)].tobytes()
        ends = np.append(0, np.cumsum(lengths))[np.append(0, np.cumsum(counts))]
        try:
            octets.decode()
        except UnicodeDecodeError:
            parts = (octets[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True))
            return pa.array([_replace_broken(part) for part in parts], pa.string())
        return pa.StringArray.from_buffers(len(lists), pa.py_buffer(ends.astype(np.int32).tobytes()),
                                           pa.py_buffer(octets))


def _words(text: str) -> list[str]:
    """The words of a text, each without the one space before it that every word has.

    Space marks of the text itself count as spaces. Further spaces stay with the word they precede, since space marks merge with each other.
    """
    text = text.replace(SPACE, " ")
    if "  " in text or text[0] == " " or text[-1] == " ":
        return [word[1:] for word in SPACED_WORD.findall(" " + text)]
    return text.split(" ")


def _replace_broken(octets: bytes) -> str:
    """Decode UTF-8 with one replacement character for each byte that fits nowhere."""
    text, start = [], 0
    while start < len(octets):
        try:
            text.append(octets[start:].decode())
            break
        except UnicodeDecodeError as error:
            text.append(octets[start:start + error.start].decode() + "�")
            start += error.start + 1
    return "".join(text)


@lru_cache(maxsize=2)
def piece_tables(model_proto: bytes) -> PieceModel:
    """The tables of a model, built once in each Python process."""
    return PieceModel(model_proto)


def load_model(spark: SparkSession, path: str):
    """Broadcast a model file (a vocabulary of fixed size, about half a megabyte)."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_column(model, text: Column | str) -> Column:
    """Array of piece ids of a text column; null and empty texts give an empty array."""
    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = piece_tables(model.value)
        for texts in batches:
            yield map_slices(texts, tables.encode, pa.list_(pa.int32()))
    return encode(text)


def decode_column(model, ids: Column | str) -> Column:
    """Text of an id array column; a null or empty array gives the empty text."""
    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = piece_tables(model.value)
        for lists in batches:
            parts = [tables.decode(lists.slice(i, 256)) for i in range(0, len(lists), 256)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.string())
    return decode(ids)


def encode_documents(docs: DataFrame, model_path: str, text: str = "text",
                     into: str = "token_ids") -> DataFrame:
    """All columns of docs plus the ids of each whole text.

    A null text counts as empty and gets an empty array. An existing column
    named like the new one is replaced; an empty table stays empty.
    """
    return docs.withColumn(into, encode_column(load_model(docs.sparkSession, model_path), text))


def decode_documents(docs: DataFrame, model_path: str, ids: str = "token_ids",
                     into: str = "text") -> DataFrame:
    """All columns of docs plus the text of each id array (null: the empty text)."""
    return docs.withColumn(into, decode_column(load_model(docs.sparkSession, model_path), ids))
