"""Text quality by how well a public tokeniser's vocabulary fits a text.

Prose of a language breaks into pieces of a typical length, hardly ever needs
single bytes, and spreads over many pieces. Markup, keys, tables and filler
leave that range on one side or the other. The bands are learned from all
different texts of a language: its median and spread, so that they follow the
corpus and the vocabulary, however often a text is repeated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrow_text import map_slices, ragged_positions, word_codes
from .sentencepiece_codec import PieceModel, load_model, piece_tables
from .small_tables import broadcast_if_few

WORD = re.compile(r"[^ \t-\r]+")
SYMBOLS = re.compile(r"[#*$%&|<>]")
WINDOW = 8
FEWEST_WORDS, MOST_REPEATED_PERCENT = 20, 30
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES = ("chars_per_token", "byte_share", "token_entropy")
# A text leaves its band where it lies so many robust standard deviations from the median of its
# language, both of all texts and of texts of its length (short texts vary more).
WIDTH, WIDTH_AT_LENGTH = 3.0, 6.0
# Least deviation of each measure, of all texts and times the root of a text's tokens. Few or uniform texts may
# show none at all; plain prose of one style has about as much, and one emoji (four bytes) stays within the band.
LEAST_SPREAD = {"chars_per_token": (0.04, 1.0), "byte_share": (0.005, 0.15), "token_entropy": (0.05, 1.5)}
MEASURED = "struct<" + ",".join([f"{c}:bigint" for c in COUNTS] + [f"{m}:double" for m in (*MEASURES, "n_tokens")]
                                + ["checksum:bigint"]) + ">"


def approximate_median(value: Column) -> Column:
    """Median to a ten-thousandth of the rows, from sketches of fixed size."""
    return F.percentile_approx(value, 0.5, 10_000)


def repeated_words(index: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Words of each text that lie in a window of WINDOW words which the text holds twice or more."""
    windows = np.maximum(sizes - WINDOW + 1, 0)
    at = ragged_positions(np.cumsum(sizes) - sizes, windows)
    row = np.repeat(np.arange(len(sizes)), windows)
    mixed = np.random.default_rng(1).integers(1, 2**63, int(index.max(initial=0)) + 1, np.uint64)[index]
    key = row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for k in range(WINDOW):
        key = key * np.uint64(0xD6E8FEB86659FD93) + mixed[at + k]
    _, inverse, times = np.unique(key, return_inverse=True, return_counts=True)
    again = at[times[inverse] > 1]
    change = np.zeros(len(index) + 1, np.int64)
    np.add.at(change, again, 1)
    np.add.at(change, again + WINDOW, -1)
    covered = np.cumsum(change)[:-1] > 0
    return np.bincount(np.repeat(np.arange(len(sizes)), sizes), covered, len(sizes)).astype(np.int64)


def repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\v\f")]
    return len(lines) - len(set(lines))


def measure_texts(texts: pa.Array, model: PieceModel) -> pa.Array:
    words, index, sizes = word_codes(texts, WORD.findall)
    row = np.repeat(np.arange(len(texts)), sizes)

    def summed(per_word: Iterator[int]) -> np.ndarray:
        values = np.fromiter(per_word, np.int64, len(words))
        return np.bincount(row, values[index], len(texts)).astype(np.int64)

    columns = [sizes, summed(map(len, words)), summed(len(SYMBOLS.findall(word)) for word in words),
               np.array([repeated_lines(text) for text in texts.to_pylist()], np.int64), repeated_words(index, sizes)]

    tokens = model.encode(texts)
    ids, amount = np.asarray(tokens.flatten(), np.int64), np.asarray(tokens.value_lengths(), np.int64)
    owner, some = np.repeat(np.arange(len(texts)), amount), np.maximum(amount, 1)
    pairs, times = np.unique(owner * model.size + ids, return_counts=True)
    surprise = np.bincount(pairs // model.size, times * np.log2(times), len(texts))
    entropy = np.where(amount > 1, (np.log2(some) - surprise / some) / np.log2(np.maximum(amount, 2)), 0)
    characters = np.array([len(text or "") for text in texts.to_pylist()])
    in_bytes = np.bincount(owner, model.is_byte[ids], len(texts))
    checksums = np.array([xxhash.xxh64_intdigest((text or "").encode()) for text in texts.to_pylist()], np.uint64)
    columns += [characters / some, in_bytes / some, entropy, amount.astype(float), checksums.view(np.int64)]
    return pa.StructArray.from_arrays([pa.array(column) for column in columns],
                                      [*COUNTS, *MEASURES, "n_tokens", "checksum"])


def measure_texts_of(docs: DataFrame, model_path: str, text: str = "text", into: str = "measures") -> DataFrame:
    """All columns of docs plus a struct of word counts, tokeniser measures and a checksum of each whole text.

    Null and empty texts have zeros throughout, and one checksum. An existing
    column of the new one's name is replaced.
    """
    model = load_model(docs.sparkSession, model_path)
    kind = pa.struct([(name, pa.int64()) for name in COUNTS] + [(name, pa.float64()) for name in (*MEASURES, "n_tokens")]
                     + [("checksum", pa.int64())])

    @F.arrow_udf(MEASURED)
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = piece_tables(model.value)
        for texts in batches:
            yield map_slices(texts, lambda part: measure_texts(part, tables), kind)

    return docs.withColumn(into, measure(F.col(text)))


def judge_measured(measured: DataFrame, language: str = "lang", measures: str = "measures",
                   into: tuple[str, str] = ("base_failed", "kept")) -> DataFrame:
    """All columns of a measured table plus two verdicts.

    The first tells whether a text has too few words or repeats itself too
    much, the second whether it passes that and lies in all bands of its
    language. The bands come from all different texts that pass the first test,
    and are never narrower than LEAST_SPREAD allows; texts without a language
    form a group of their own. Checkpoint the table before: it is read several
    times.
    """
    failed, kept = into
    m = F.col("row")[measures]
    rows = measured.select(
        F.struct(*[F.col(f"`{name}`") for name in measured.columns if name not in into]).alias("row"),
        F.coalesce(F.col(language), F.lit("")).alias("language"),
    ).withColumn("failed", (m.n_words < FEWEST_WORDS) | (100 * m.n_repeat_words > MOST_REPEATED_PERCENT * m.n_words))
    # Copies of a text have equal measures.
    texts = rows.filter(~F.col("failed")).groupBy("language", m.checksum.alias("checksum")).agg(
        *[F.max(m[name]).alias(f"own_{name}") for name in (*MEASURES, "n_tokens")])
    middle = broadcast_if_few(
        texts.groupBy("language").agg(*[approximate_median(F.col(f"own_{name}")).alias(name) for name in MEASURES]))
    distance = {name: F.abs(F.col(f"own_{name}") - F.col(name)) for name in MEASURES}
    # The median distance of a normal distribution is 1 / 1.4826 of its standard deviation.
    spread = texts.join(middle, "language").groupBy("language").agg(
        *[F.greatest(1.4826 * approximate_median(distance[name]), F.lit(least)).alias(f"{name}_spread")
          for name, (least, _) in LEAST_SPREAD.items()],
        *[F.greatest(1.4826 * approximate_median(distance[name] * F.sqrt("own_n_tokens")), F.lit(least))
          .alias(f"{name}_noise") for name, (_, least) in LEAST_SPREAD.items()])
    off = {name: F.abs(m[name] - F.col(name)) for name in MEASURES}
    outside = [(off[name] > WIDTH * F.col(f"{name}_spread"))
               & (off[name] * F.sqrt(m.n_tokens) > WIDTH_AT_LENGTH * F.col(f"{name}_noise")) for name in MEASURES]
    bands = broadcast_if_few(middle.join(spread, "language"))
    return rows.join(bands, "language", "left").select(
        "row.*", F.col("failed").alias(failed),
        (~F.col("failed") & ~F.coalesce(outside[0] | outside[1] | outside[2], F.lit(False))).alias(kept))
