"""Toxic documents, learned from confirmed examples and unlabelled text alone.

Nobody labels enough clean text to stand for all of it. Non-negative
positive-unlabelled learning needs none: the unlabelled texts hold toxic ones
at a known rate, so the risk of calling a clean text toxic is the risk over
unlabelled texts minus that share of the risk over toxic ones. Where the
estimate falls below zero, the model has begun to memorise, and the step goes
back up. The model is linear in how often a text uses words and word beginnings
that toxic texts use more than others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow_text import map_slices, ragged_positions, word_codes
from .training_samples import sample_texts

WORD = re.compile(r"\w+")
BEGINNINGS = range(3, 9)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the features, the last one being the constant."""

    features: dict[str, int]
    weights: np.ndarray


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def word_features(word: str, lengths: Iterable[int] = (0, *BEGINNINGS)) -> list[str]:
    """The word (length 0) and its beginnings, which end in a hyphen."""
    return [word[:n] + "-" if n else word for n in lengths if n <= len(word)]


def feature_counts(texts: pa.Array | list[str | None],
                   features: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse rows (text, feature, value): how densely each text uses each feature."""
    words, index, sizes = word_codes(texts, words_of)
    uses = [[features[f] for f in word_features(word) if f in features] for word in words]
    amount = np.fromiter(map(len, uses), np.int64, len(uses))
    telling = amount[index] > 0
    row, index = np.repeat(np.arange(len(texts)), sizes)[telling], index[telling]
    flat = np.array([f for use in uses for f in use], np.int64)
    used = flat[ragged_positions((np.cumsum(amount) - amount)[index], amount[index])]
    keys, times = np.unique(np.repeat(row, amount[index]) * max(len(features), 1) + used, return_counts=True)
    row, feature = np.divmod(keys, max(len(features), 1))
    return row, feature, np.log1p(100 * times / (sizes[row] + 20))


def counts_by_portion(texts: list[str | None], features: dict[str, int], portion: int = 250) -> list[np.ndarray]:
    """The same sparse rows for many texts, of which only a portion is split into words at a time."""
    parts = []
    for start in range(0, len(texts), portion):
        row, feature, value = feature_counts(texts[start:start + portion], features)
        parts.append((row + start, feature, value))
    return [np.concatenate(column) for column in zip(*parts, strict=True)]


def pick_features(toxic: list[str | None], unlabelled: list[str | None], most: int) -> dict[str, int]:
    """Features whose share of toxic texts exceeds that of unlabelled ones most clearly."""
    def texts_with(words: list[set[str]], length: int) -> Counter[str]:
        seen: Counter[str] = Counter()
        for own in words:
            seen.update({feature for word in own for feature in word_features(word, (length,))})
        return seen

    p, u = len(toxic), len(unlabelled)
    common: dict[str, float] = {}
    words = [set(words_of(text or "")) for text in toxic]
    for length in (0, *BEGINNINGS):  # one at a time: most features are rare and need not be held together
        common |= {f: n / p for f, n in texts_with(words, length).items() if n >= 5}
    del words
    usual: Counter[str] = Counter()
    for text in unlabelled:
        usual.update({f for word in set(words_of(text or "")) for f in word_features(word)} & common.keys())
    excess = {f: (share - usual[f] / u) / (share / p + usual[f] / u / u) ** 0.5 for f, share in common.items()}
    best = sorted((f for f in excess if excess[f] > 3), key=lambda f: (-excess[f], f))[:most]
    return {f: i for i, f in enumerate(best)}


def fit_non_negative(toxic: list[str], unlabelled: list[str], prior: float, most_features: int = 3000,
                     steps: int = 600, rate: float = 0.05, decay: float = 1e-4) -> ToxicityModel:
    """Minimise the non-negative risk with logistic loss by Adam steps over all examples.

    prior is the share of toxic texts among the unlabelled ones. Without a
    toxic or an unlabelled example, every text scores the prior.
    """
    prior = min(max(prior, 1e-4), 0.5)
    if not toxic or not unlabelled:
        return ToxicityModel({}, np.array([np.log(prior / (1 - prior))]))
    features = pick_features(toxic, unlabelled, most_features)
    sets = [(len(texts), *counts_by_portion(texts, features)) for texts in (toxic, unlabelled)]
    weights = np.zeros(len(features) + 1)
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)

    def gradient(part: tuple, slope: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        size, row, feature, value = part
        margin = np.bincount(row, weights[feature] * value, size) + weights[-1]
        pull = slope(margin) / size
        return np.append(np.bincount(feature, pull[row] * value, len(features)), pull.sum()), margin

    for step in range(1, steps + 1):
        as_toxic, of_toxic = gradient(sets[0], lambda z: -1 / (1 + np.exp(z)))
        toxic_as_clean, _ = gradient(sets[0], lambda z: 1 / (1 + np.exp(-z)))
        as_clean, of_all = gradient(sets[1], lambda z: 1 / (1 + np.exp(-z)))
        clean_risk = np.logaddexp(0, of_all).mean() - prior * np.logaddexp(0, of_toxic).mean()
        clean = as_clean - prior * toxic_as_clean
        total = prior * as_toxic + clean if clean_risk >= 0 else -clean
        total[:-1] += decay * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * total, 0.999 * square + 0.001 * total**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(features, weights)


def score_texts(texts: pa.Array | list[str | None], model: ToxicityModel) -> np.ndarray:
    row, feature, value = feature_counts(texts, model.features)
    margin = np.bincount(row, model.weights[feature] * value, len(texts)) + model.weights[-1]
    return 1 / (1 + np.exp(-margin))


def fit_toxicity(toxic: DataFrame, unlabelled: DataFrame, prior: float, text: str = "text",
                 most_toxic: int = 2000, most_unlabelled: int = 8000, checksum: str | None = None) -> ToxicityModel:
    """Learn from the different texts of two tables, of which about so many are drawn at most.

    prior is the share of toxic texts among the different unlabelled ones;
    checksum names a column of both tables that holds xxhash64 of the text, if
    there is one.
    """
    return fit_non_negative(sample_texts(toxic, text, most_toxic, checksum),
                            sample_texts(unlabelled, text, most_unlabelled, checksum), prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity") -> DataFrame:
    """All columns of docs plus the probability, from 0 to 1, that each whole text is toxic.

    Null, empty and wordless texts get the score of a text without any sign of
    toxicity. An existing column of the new one's name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few thousand features

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield map_slices(texts, lambda part: pa.array(score_texts(part, shared.value)), pa.float64())

    return docs.withColumn(into, score(F.col(text)))
