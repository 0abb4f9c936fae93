"""Small tables that are joined by broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglens.session import checkpoint_root


def per_run_date(df: DataFrame) -> DataFrame:
    """Compute a table of at most a few rows per calendar day once, and mark it for broadcast.

    The calendar bounds its size whatever the history holds: a century of run
    dates has 36,525 days.
    """
    checkpoint_root(df.sparkSession)
    return F.broadcast(df.checkpoint(eager=True))
