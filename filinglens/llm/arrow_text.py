"""Helpers for functions that work on Arrow columns of texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 * 1024 * 1024


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a string column into runs of rows of at most max_bytes, one row at least."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1]
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        end = min(max(end, start + 1), len(texts))
        yield texts.slice(start, end - start)
        start = end


def map_slices(texts: pa.Array, function: Callable[[pa.Array], pa.Array], kind: pa.DataType,
               max_bytes: int = SLICE_BYTES) -> pa.Array:
    """Apply a function to a string column slice by slice, so that its memory stays bounded."""
    if not len(texts):
        return pa.array([], type=kind)
    return pa.concat_arrays([function(part) for part in text_slices(texts, max_bytes)])


def ragged_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of all items of the ranges [start, start + length), range after range."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def word_codes(texts: pa.Array | list[str | None],
               words_of: Callable[[str], list[str]]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The different words of some texts, the place of each word of the texts among them, and the words per text."""
    words: list[str] = []
    sizes = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts.to_pylist() if isinstance(texts, pa.Array) else texts):
        if text:
            found = words_of(text)
            sizes[i] = len(found)
            words += found
    codes = dict(zip(dict.fromkeys(words), count(), strict=False))
    return list(codes), np.fromiter(map(codes.__getitem__, words), np.int64, len(words)), sizes
