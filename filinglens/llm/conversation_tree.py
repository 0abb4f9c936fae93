"""The tree of shared beginnings of conversations.

Every distinct sequence of first turns is a node; conversations that begin
with it are its members. A training job that keeps what it has computed for a
beginning saves its tokens for every further member.

Most beginnings belong to one conversation only. A count-min sketch of hashes
of all beginnings finds them: where its estimate is one, the beginning is
certainly single, so the rest of that conversation is written down where it is.
Only beginnings that may be shared are shuffled and grouped exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

# The sketch has this many rows of cells, and 2**27 cells a row at most: 48 MB, as a cell is one bit (counted twice or more).
SKETCH_ROWS, MOST_CELL_BITS = 3, 27
NODE = ["depth", "hash_a", "hash_b"]
# Ids of one row while the ids of a node are put together.
IDS_A_ROW = 10_000


def beginnings(turns: DataFrame) -> DataFrame:
    """A row per conversation and turn: the hashes of all turns so far, their bytes, and those of the turn before.

    Hashes of a beginning are the exclusive or of its turns' hashes, each
    mixed with its place, so running aggregates suffice. Texts are not shuffled.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = turns.select("conv_id", "turn", F.octet_length(text).cast("long").alias("bytes"),
                         *[F.xxhash64(F.lit(i), role, F.octet_length(role), text).alias(f"turn_{i}") for i in (1, 2)])
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "turn_1", "turn_2")
    placed = turns.withColumns({"depth": F.row_number().over(order), "last": F.lead("conv_id").over(order).isNull()})
    placed = placed.withColumns({"turn_1": F.xxhash64("turn_1", "depth"), "turn_2": F.xxhash64("turn_2", "depth")})
    order = Window.partitionBy("conv_id").orderBy("depth")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("conv_id")
    summed = placed.withColumns({"hash_a": F.bit_xor("turn_1").over(so_far), "hash_b": F.bit_xor("turn_2").over(so_far),
                                 "bytes_before": F.sum("bytes").over(so_far) - F.col("bytes"),
                                 "bytes_in_all": F.sum("bytes").over(whole)})
    return summed.select("conv_id", *NODE, F.col("hash_a").bitwiseXOR(F.col("turn_1")).alias("parent_a"),
                         F.col("hash_b").bitwiseXOR(F.col("turn_2")).alias("parent_b"), "bytes_before", "bytes_in_all", "last")


def cells(hash_a: Column, hash_b: Column, bits: int) -> list[Column]:
    """The beginning's cell in each row of the sketch, numbered through."""
    parts = [hash_a, hash_b, F.xxhash64(hash_a, hash_b)]
    return [part.bitwiseAND(F.lit(2**bits - 1)) + i * 2**bits for i, part in enumerate(parts)]


def screen(rows: DataFrame) -> DataFrame:
    """rows plus whether the beginning, and the one before its last turn, may be shared by conversations."""
    bits = min(max((8 * rows.count()).bit_length(), 15), MOST_CELL_BITS)
    counted = (rows.select(F.explode(F.array(*cells(F.col("hash_a"), F.col("hash_b"), bits))).alias("cell"))
               .groupBy("cell").count().filter("count > 1"))
    number = F.col("cell") + 1  # Spark's bitmaps count from 1
    bitmaps = (counted.groupBy(F.bitmap_bucket_number(number).alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits")).collect())
    table = np.zeros((SKETCH_ROWS * 2**bits // 2**15, 2**12), np.uint8)
    for bucket, octets in bitmaps:
        table[bucket - 1] = np.frombuffer(octets, np.uint8)
    sketch = rows.sparkSession.sparkContext.broadcast(table.ravel())

    @F.arrow_udf("boolean")
    def all_shared(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            shared = np.ones(len(columns[0]), bool)
            for column in columns:
                cell = column.to_numpy(zero_copy_only=False)
                shared &= (sketch.value[cell >> 3] >> (cell & 7).astype(np.uint8) & 1).astype(bool)
            yield pa.array(shared)

    return rows.withColumns({
        "maybe_shared": all_shared(*cells(F.col("hash_a"), F.col("hash_b"), bits)),
        "parent_maybe_shared": (F.col("depth") == 1) | all_shared(*cells(F.col("parent_a"), F.col("parent_b"), bits))})


def joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows of a node and an id, put together to rows of a node, its first id of them, and their text."""
    for batch in batches:
        nodes = np.stack([column.to_numpy() for column in batch.columns[:3]], axis=1)
        ids = batch.column(3).to_pylist()
        starts = np.flatnonzero(np.append(True, (np.diff(nodes, axis=0) != 0).any(axis=1)))[:len(ids)].tolist()
        starts = sorted({*starts, *range(0, len(ids), IDS_A_ROW)})
        texts = [",".join(map(str, ids[a:b])) for a, b in zip(starts, [*starts[1:], len(ids)], strict=True)]
        kept = batch.take(pa.array(starts, pa.int64()))
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(texts, pa.string())], [*NODE, "first_id", "ids"])


def hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node with the SHA-256 of its ids, from sorted rows of joined_ids."""
    node, digest = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(NODE, node, strict=True)) | {"ends_sha256": digest.hexdigest()}],
                                          pa.schema([("depth", pa.int32()), ("hash_a", pa.int64()),
                                                     ("hash_b", pa.int64()), ("ends_sha256", pa.string())]))
    for batch in batches:
        ready = []
        for *found, _, ids in zip(*[column.to_pylist() for column in batch.columns], strict=True):
            if found == node:
                digest.update(b",")
            else:
                ready += [done()] if node else []
                node, digest = found, hashlib.sha256()
            digest.update(ids.encode())
        if ready:
            yield pa.Table.from_batches(ready).combine_chunks().to_batches()[0]
    if node:
        yield done()


def digest_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's conversations that end there: ascending ids, joined by commas.

    A node's ids are sorted and written out by many tasks; one task then reads
    their text piece by piece, and holds no more than a piece.
    """
    spelled = (ends.select(*NODE, "conv_id").repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
               .mapInArrow(joined_ids, "depth int, hash_a long, hash_b long, first_id long, ids string"))
    return (spelled.repartition(*NODE).sortWithinPartitions(*NODE, "first_id")
            .mapInArrow(hashed_ids, "depth int, hash_a long, hash_b long, ends_sha256 string"))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the tree of shared beginnings.

    turns has conv_id (long), turn (its order; null first), role and text; null
    roles and texts count as empty, other columns are ignored. conversations may name
    further ids, which have no turns. Rows without conv_id are left out. The root, with depth 0, has all
    conversations as members; without any there is no row.

    Columns: conv_id (smallest member), depth, parent_conv_id (the parent's
    conv_id), n_convs (members), n_children, n_leaves (nodes without children in
    the subtree), saved_tokens (over the subtree: bytes of a node's last text for
    each member but one) and ends_sha256 (SHA-256 of the ids of members that end
    at the node: ascending, joined by commas).
    """
    checkpoint_root(turns.sparkSession)
    rows = beginnings(turns.filter("conv_id is not null")).checkpoint()
    everyone = rows.filter("depth = 1").select("conv_id", "bytes_in_all", F.lit(False).alias("last"))
    if conversations is not None:
        silent = conversations.select("conv_id").filter("conv_id is not null").distinct().join(everyone, "conv_id", "left_anti")
        everyone = everyone.union(silent.select("conv_id", F.lit(0).cast("long"), F.lit(True)))
    none = F.lit(0).cast("long")
    roots = everyone.select("conv_id", F.lit(0).alias("depth"), none.alias("hash_a"), none.alias("hash_b"),
                            none.alias("parent_a"), none.alias("parent_b"), none.alias("bytes_before"), "bytes_in_all", "last",
                            F.lit(True).alias("maybe_shared"), F.lit(True).alias("parent_maybe_shared"))
    screened = screen(rows).checkpoint()
    single = F.expr("not maybe_shared and not parent_maybe_shared")
    shared = screened.filter(~single).unionByName(roots)

    # A node counts for its smallest member. Each conversation stands for its nodes from some depth on;
    # the bytes before that depth are saved, as another member has them already.
    nodes = shared.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.min("bytes_before").alias("bytes_before"),
                                      F.min(F.col("last") | ~F.col("maybe_shared")).alias("leaf"))
    stands_for = nodes.groupBy("conv_id").agg(F.min("depth").alias("own_from"), F.min("bytes_before").alias("bytes_saved"),
                                              F.max(F.col("leaf").cast("int")).alias("leaf"))
    owned = shared.join(stands_for, "conv_id", "left")
    saved = F.greatest(F.coalesce("bytes_saved", "bytes_in_all") - F.col("bytes_before"), F.lit(0))
    has_child = (~F.col("last") & (F.col("own_from") <= F.col("depth") + 1)).cast("int")
    tree = owned.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.min("parent_a").alias("parent_a"), F.min("parent_b").alias("parent_b"),
        F.count("*").alias("n_convs"), F.sum(F.coalesce(has_child, F.lit(0))).alias("n_children"),
        F.sum(F.coalesce("leaf", F.lit(0))).alias("n_leaves"), F.sum(saved).alias("saved_tokens")).checkpoint()
    parents = tree.select((F.col("depth") + 1).alias("depth"), F.col("hash_a").alias("parent_a"),
                          F.col("hash_b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    tree = (tree.join(parents, ["depth", "parent_a", "parent_b"], "left")
            .join(digest_ends(shared.filter("last")), NODE, "left"))
    # A parent that is not in this table belongs to one conversation only, so to the same one as its child.
    parent = F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")).alias("parent_conv_id")
    nobody = F.sha2(F.lit(""), 256)
    one = F.lit(1).cast("long")
    tails = screened.filter(single).select(
        "conv_id", F.col("depth").cast("long"), F.col("conv_id").alias("parent_conv_id"), one.alias("n_convs"),
        (~F.col("last")).cast("long").alias("n_children"), one.alias("n_leaves"), none.alias("saved_tokens"),
        F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(nobody).alias("ends_sha256"))
    return tree.select("conv_id", F.col("depth").cast("long"), parent, "n_convs", "n_children", "n_leaves",
                       "saved_tokens", F.coalesce("ends_sha256", nobody).alias("ends_sha256")).unionByName(tails)
