"""Broadcast of tables whose size is checked first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root

# Rows of a name and a few numbers: about ten megabytes.
MOST_ROWS = 100_000


def broadcast_if_few(table: DataFrame) -> DataFrame:
    """Compute a narrow table once, and mark it for broadcast if it has at most MOST_ROWS rows.

    A larger table is joined by a shuffle, with the same result.
    """
    checkpoint_root(table.sparkSession)
    table = table.checkpoint()
    return F.broadcast(table) if table.count() <= MOST_ROWS else table
