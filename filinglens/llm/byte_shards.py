"""Contiguous shards of nearly equal bytes by global prefix sums.

Rows lie in a global order. A fixed number of partitions of that order report
their total bytes and rows; prefix sums of these totals tell every partition
where it begins, and running sums inside it where each row lies. Cutting the
line of all bytes at equal targets gives the shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Partitions of the order: ranges of the 32-bit key, each dealt out by the tie-breaking columns.
KEY_RANGES, DEALT = 1024, 16


def byte_shards(rows: DataFrame, size: Column, key: Column, ties: list[str], shards: int,
                into: tuple[str, str] = ("shard", "slot")) -> DataFrame:
    """All columns of rows plus the shard, and the row's gapless position in it from 0.

    size is a row's bytes, above zero. Rows are ordered by key (a long from 0
    to 2**32 - 1; null counts as 0), so rows of equal key lie together; ties
    names columns that tell such rows apart, nulls allowed. Even if one key
    holds most rows, they are spread over DEALT partitions. Rows equal in key
    and ties may swap places. Existing columns named like the new ones are
    replaced, and an empty table stays empty.
    """
    shard, slot = into
    key = F.coalesce(key, F.lit(0))
    part = F.floor(key * KEY_RANGES / 2**32) * DEALT + F.pmod(F.xxhash64(key, *ties), F.lit(DEALT))
    # The caller's columns travel in one struct, so no name of theirs meets one of ours.
    dealt = rows.select(F.struct(*[F.col(f"`{name}`") for name in rows.columns if name not in into]).alias("row"),
                        key.alias("key"), size.cast("long").alias("bytes"), part.alias("part"))
    # At most KEY_RANGES * DEALT rows: small enough for one task and for a broadcast at any input size.
    line = Window.orderBy("part")
    earlier = line.rowsBetween(Window.unboundedPreceding, -1)
    whole = line.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = (dealt.groupBy("part").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows"))
              .select("part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
                      F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
                      F.sum("bytes").over(whole).alias("all_bytes")))
    inside = (Window.partitionBy("part").orderBy("key", *[F.col("row")[name] for name in ties])
              .rowsBetween(Window.unboundedPreceding, 0))
    # A row belongs to the shard in whose range of all bytes its middle lies.
    twice_middle = "(2 * (bytes_before + bytes_to_here) - bytes)"
    lined = (dealt.withColumns({"bytes_to_here": F.sum("bytes").over(inside), "rows_to_here": F.count("*").over(inside)})
             .join(F.broadcast(totals), "part")
             .select("row", (F.col("rows_before") + F.col("rows_to_here")).alias("place"),
                     F.expr(f"int({twice_middle} * {shards} div (2 * all_bytes))").alias("shard")))
    firsts = lined.groupBy("shard").agg(F.min("place").alias("first"))  # one row for each shard
    return lined.join(F.broadcast(firsts), "shard").select(
        "row.*", F.col("shard").alias(shard), (F.col("place") - F.col("first")).alias(slot))
