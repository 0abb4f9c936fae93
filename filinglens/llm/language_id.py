"""The language of a text, by its words first and by ever shorter character runs for unseen words.

A known word counts with the logarithm of its frequency in each language. A
word that training never saw is judged by its character runs: the longest
length of which any run is known speaks for it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow_text import map_slices, word_codes
from .training_samples import sample_labelled_texts

WORD = regex.compile(r"\p{L}+")
LONGEST_RUN = 5
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies by language: of words, and of character runs by their length."""

    languages: list[str]
    words: dict[str, np.ndarray]
    runs: dict[int, dict[str, np.ndarray]]


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def runs_of(word: str, length: int) -> list[str]:
    """Character runs of a word whose ends are marked."""
    marked = f"<{word}>"
    return [marked[i:i + length] for i in range(len(marked) - length + 1)]


def log_frequencies(counts: list[Counter[str]], least: int, most: int) -> dict[str, np.ndarray]:
    """Smoothed log frequencies of the most frequent items seen at least so often."""
    total = sum(counts, Counter())
    kept = [item for item, times in total.most_common(most) if times >= least]
    table = np.array([[own[item] for own in counts] for item in kept], float).reshape(len(kept), len(counts))
    table = np.log((table + 0.1) / (table.sum(axis=0) + 0.1 * max(len(kept), 1)))
    return dict(zip(kept, table, strict=True))


def fit_words(texts: list[tuple[str | None, str]], most_items: int = 200_000) -> LanguageModel:
    """Count the words and character runs of (text, language) pairs."""
    by_language: dict[str, Counter[str]] = {language: Counter() for language in sorted({lang for _, lang in texts})}
    for text, language in texts:
        by_language[language].update(words_of(text or ""))
    words = log_frequencies(list(by_language.values()), 2, most_items)
    runs = {}
    for length in range(LONGEST_RUN, 0, -1):
        counts = []
        for own in by_language.values():
            seen: Counter[str] = Counter()
            for word, times in own.items():
                for run in runs_of(word, length):
                    seen[run] += times
            counts.append(seen)
        runs[length] = log_frequencies(counts, 2, most_items)
    return LanguageModel(list(by_language), words, runs)


def word_evidence(word: str, model: LanguageModel) -> np.ndarray:
    """Log frequency of a word in each language, or the mean of its longest known character runs."""
    known = model.words.get(word)
    if known is not None:
        return known
    for length, table in model.runs.items():
        found = [table[run] for run in runs_of(word, length) if run in table]
        if found:
            return sum(found) / len(found)
    return np.zeros(len(model.languages))


def identify(texts: pa.Array | list[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """Language and score of each text."""
    words, index, sizes = word_codes(texts, words_of)
    if not words or not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    evidence = np.array([word_evidence(word, model) for word in words])
    row = np.repeat(np.arange(len(texts)), sizes)
    total = np.stack([np.bincount(row, evidence[index, k], len(texts)) for k in range(len(model.languages))], axis=1)
    # Words of a text depend on each other: their evidence grows with the root of their number.
    total = total / np.sqrt(np.maximum(sizes, 1))[:, None]
    total = np.exp(total - total.max(axis=1, keepdims=True))
    best = total.argmax(axis=1)
    score = np.where(sizes > 0, total.max(axis=1) / total.sum(axis=1), 0)
    return [model.languages[k] if size else UNKNOWN for k, size in zip(best, sizes, strict=True)], score


def fit_languages(docs: DataFrame, text: str = "text", language: str = "lang", most_texts: int = 6000) -> LanguageModel:
    """Learn from about most_texts different texts at most; rows without a language are passed over."""
    return fit_words(sample_labelled_texts(docs.filter(F.col(language).isNotNull()), text, language, most_texts))


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text", into: str = "language") -> DataFrame:
    """All columns of docs plus a struct (lang, score) for each whole text.

    lang is one of the model's languages, or 'und' with score 0 for null,
    empty and letterless texts; score is the chosen language's share of the
    belief, from 0 to 1. Ties go to the language first in the alphabet. An
    existing column of the new one's name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by fit_words

    def judge(texts: pa.Array) -> pa.Array:
        languages, scores = identify(texts, shared.value)
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores)], ["lang", "score"])

    @F.arrow_udf("lang string, score double")
    def identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])
        for texts in batches:
            yield map_slices(texts, judge, kind)

    return docs.withColumn(into, identified(F.col(text)))
