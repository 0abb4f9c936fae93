"""Near-duplicate documents by SimHash fingerprints compared in tiles.

A document's 64-bit fingerprint has a bit set where most hashes of its word
shingles have it. Two fingerprints are linked if they differ in few bits. Of
65 - radius bits or fewer that agree, one of radius + 1 equal blocks of the
fingerprint must agree whole, so only fingerprints that share a block meet.
Those of one block value are compared exactly, tile by tile: sorted by
population count, a pair of tiles is skipped when the counts differ by more
than the radius, since the fingerprints then differ by more, too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import smallest_reachable
from ..session import checkpoint_root
from .arrow_text import map_slices
from .columns import free_name, quoted

TILE = 512
# Fingerprints that are compared in one go; a block value with more is dealt out in pairs of portions.
PORTION = 16384


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """SimHash of each text, as a signed 64-bit number; 0 for texts without words."""
    hashes: list[int] = []
    counts = np.zeros(len(texts), np.int64)
    digest = xxhash.xxh64_intdigest
    for i, text in enumerate(texts.to_pylist()):
        words = text.encode().lower().split() if text else []  # bytes: only ASCII letters and white space
        if not words:
            continue
        joined = b" ".join(words)
        ends = (np.cumsum(np.fromiter(map(len, words), np.int64, len(words))) + np.arange(len(words))).tolist()
        size = min(shingle_words, len(words))
        starts = [0, *[end + 1 for end in ends[:len(words) - size]]]
        counts[i] = len(starts)
        hashes += [digest(joined[a:b], 42) for a, b in zip(starts, ends[size - 1:], strict=True)]
    result = np.zeros(len(texts), np.uint64)
    if hashes:
        filled = np.flatnonzero(counts)
        firsts = (np.cumsum(counts) - counts)[filled]
        octets = np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8)
        bits = np.empty((len(filled), 64), bool)
        for k in range(8):
            of_octet = np.unpackbits(octets[:, k:k + 1], axis=1, bitorder="little")
            bits[:, 8 * k:8 * k + 8] = np.add.reduceat(of_octet, firsts, axis=0, dtype=np.int64) * 2 \
                > counts[filled, None]
        result[filled] = np.packbits(bits, axis=1, bitorder="little").view(np.uint64)[:, 0]
    return pa.array(result.view(np.int64), pa.int64())


def fingerprint_column(text: Column | str, shingle_words: int) -> Column:
    """Signed 64-bit fingerprint of a text column (null: as the empty text)."""
    @F.arrow_udf("long")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield map_slices(texts, lambda part: fingerprints(part, shingle_words), pa.int64(), 1 << 20)
    return fingerprint(text)


def close_groups(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each of some fingerprints, the index of the first one it is connected to by close pairs."""
    order = np.argsort(np.bitwise_count(prints), kind="stable")
    prints = prints[order]
    ones = np.bitwise_count(prints).astype(np.int64)
    label = np.arange(len(prints))
    for a in range(0, len(prints), TILE):
        for b in range(a, len(prints), TILE):
            if ones[b] - ones[min(a + TILE, len(prints)) - 1] > radius:
                break
            near = np.bitwise_count(prints[a:a + TILE, None] ^ prints[None, b:b + TILE]) <= radius
            left, right = np.nonzero(np.triu(near, 1) if a == b else near)
            pairs = np.stack([label[left + a], label[right + b]])
            for low, high in np.unique(np.sort(pairs[:, pairs[0] != pairs[1]], axis=0), axis=1).T:
                low, high = label[low], label[high]  # earlier pairs may have joined them already
                if low != high:
                    label[label == max(low, high)] = min(low, high)
    first = np.full(len(prints), len(prints))
    np.minimum.at(first, label, order)
    result = np.empty(len(prints), np.int64)
    result[order] = first[label]
    return result


def link_prints(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all of (node, fingerprint) within the radius, without listing all pairs."""
    blocks = radius + 1
    cuts = [round(64 * k / blocks) for k in range(blocks + 1)]
    shared = prints.select("node", "fingerprint", F.posexplode(F.array(*[
        F.shiftrightunsigned(F.shiftleft("fingerprint", 64 - end), 64 - end + start)
        for start, end in zip(cuts, cuts[1:], strict=False)])).alias("block", "value"))
    crowded = (shared.groupBy("block", "value").count().filter(F.col("count") > PORTION)
               .select("block", "value", F.ceil(F.col("count") / PORTION).cast("int").alias("portions")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("portions")).cast("int")
    cell = F.when(F.col("portions").isNull(), F.array(F.struct(F.lit(0).alias("x"), F.lit(0).alias("y")))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("portions") - 1),
                    lambda other: F.struct(F.least(own, other).alias("x"), F.greatest(own, other).alias("y"))))
    dealt = (shared.join(crowded, ["block", "value"], "left")
             .select("block", "value", F.explode(cell).alias("cell"), "node", "fingerprint")
             .select(F.xxhash64("block", "value", "cell").alias("cell"), "node", "fingerprint"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            # The last cell of a batch may go on in the next one.
            cells = np.asarray(batch["cell"])
            cut = int(np.searchsorted(cells, cells[-1])) if len(cells) else 0
            if cut:
                yield linked(pa.Table.from_batches([*rest, batch.slice(0, cut)]), radius)
                rest = []
            elif rest and len(cells) and rest[-1]["cell"][-1].as_py() != cells[0]:
                yield linked(pa.Table.from_batches(rest), radius)
                rest = []
            rest.append(batch.slice(cut))
        if rest:
            yield linked(pa.Table.from_batches(rest), radius)

    return dealt.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long")


def linked(table: pa.Table, radius: int) -> pa.RecordBatch:
    """Links between close fingerprints of each cell of a table sorted by cell."""
    cells, nodes = np.asarray(table["cell"]), np.asarray(table["node"])
    prints = np.asarray(table["fingerprint"]).view(np.uint64)
    starts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1])) if len(cells) else np.array([], np.int64)
    sizes = np.diff(np.append(starts, len(cells)))
    left, right = [np.array([], np.int64)], [np.array([], np.int64)]
    for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist(), strict=True):
        first = close_groups(prints[start:start + size], radius)
        other = np.flatnonzero(first != np.arange(size))
        left.append(nodes[start + other])
        right.append(nodes[start + first[other]])
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["a", "b"])


def with_components(docs: DataFrame, doc_id: str, text: str, shingle_words: int, radius: int) -> DataFrame:
    """(id, checksum of the text, fingerprint, component_id) of each document."""
    checkpoint_root(docs.sparkSession)
    marked = docs.select(F.col(doc_id).cast("long").alias("id"), F.xxhash64(text).alias("checksum"),
                         fingerprint_column(text, shingle_words).alias("fingerprint")).checkpoint()
    prints = marked.groupBy("fingerprint").agg(F.min("id").alias("node"))
    roots = smallest_reachable(link_prints(prints.filter("node is not null"), radius))
    component = (prints.join(roots, "node", "left")
                 .select("fingerprint", F.coalesce("root", "node").alias("component_id")))
    return marked.join(component, "fingerprint")


def group_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                    radius: int = 3) -> DataFrame:
    """(id, fingerprint, component_id) of each document, keeping the id column's name.

    component_id is the smallest id of the documents that a chain of linked
    fingerprints reaches, the document itself included. Null, empty and blank
    texts have fingerprint 0, which is linked like any other. Ids are whole
    numbers; documents with a null id get the component of their fingerprint,
    null if no document with an id belongs to it. Documents of equal
    fingerprints are compared as one.
    """
    grouped = with_components(docs, doc_id, text, shingle_words, radius)
    return grouped.select(F.col("id").alias(doc_id), "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                     radius: int = 3) -> DataFrame:
    """docs with one document of each group: that with the smallest id. Documents with a null id stay.

    If an id stands for several texts, each is judged by its own group. Rows
    that repeat both id and text count as one document, and stay or go together.
    """
    checksum = free_name("checksum", docs.columns)
    copies = (with_components(docs, doc_id, text, shingle_words, radius).filter("id != component_id")
              .select(F.col("id").alias(doc_id), F.col("checksum").alias(checksum)))
    return (docs.withColumn(checksum, F.xxhash64(text)).join(copies, [doc_id, checksum], "left_anti")
            .select(quoted(docs.columns)))
