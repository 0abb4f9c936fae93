"""Bounded samples of different texts for training models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_texts(rows: DataFrame, text: str, most: int, checksum: str | None = None) -> list[str]:
    """About most different texts of the table, or all if there are fewer; null and empty ones are left out."""
    return [row[0] for row in draw_rows(rows, text, most, checksum).select(text).distinct().collect()]


def sample_labelled_texts(rows: DataFrame, text: str, label: str, most: int) -> list[tuple[str, str]]:
    """The same texts, each with the label that most of its rows have."""
    drawn = draw_rows(rows, text, most).groupBy(text).agg(F.mode(label, True))
    return [tuple(row) for row in drawn.collect()]


def draw_rows(rows: DataFrame, text: str, most: int, checksum: str | None = None) -> DataFrame:
    """All rows of about most different texts, drawn evenly by a hash of the text.

    checksum names a column that holds xxhash64 of the text already. If it was
    added before a join, the join moves only the texts that are drawn.
    """
    rows, checksum = rows.filter(F.length(text) > 0), F.col(checksum) if checksum else F.xxhash64(text)
    different = rows.agg(F.approx_count_distinct(checksum, 0.01)).first()[0]
    if different <= most:
        return rows
    return rows.filter(checksum < F.lit(2**64 * most // different - 2**63))
