"""Near-duplicate documents by SimHash, compared in bit-sliced blocks.

Two documents are linked when their 64-bit fingerprints differ in few bits.
Copies are merged first, so each fingerprint is compared once. Splitting the
bits into ``radius + 2`` parts, two fingerprints within the radius agree on at
least two whole parts, so only fingerprints that share a pair of parts meet.
Those are compared a block at a time: the block's bits lie in vertical planes,
64 fingerprints to a machine word, and one pass over the planes updates all
distances at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerpulse.llm.components import connected_components
from sellerpulse.session import written

BITS = 64
#: Fingerprints compared with a whole block in one step.
TILE = 512
#: Shingles hashed at a time, which bounds the memory for a very long text.
CHUNK = 1 << 16
#: Fingerprints that share a key and are compared in one task; more are dealt out in squares.
CELL_ROWS = 1 << 16


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of a UTF-8 text as an unsigned number.

    Words are runs without ASCII white space, A-Z in lower case. Every run of
    ``shingle`` words counts, repeats included; a shorter text is one shingle.
    A bit is set when over half of the shingles' XXH64 (seed 42) have it. A
    text without words, or none, has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingle = min(shingle, len(words))
    ones, total = np.zeros(BITS, np.int64), len(words) - shingle + 1
    for start in range(0, total, CHUNK):
        part = words[start:start + CHUNK + shingle - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle)), strict=False))
        hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(42)))
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS).sum(0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and its ``fingerprint`` as a signed bigint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def within(prints: np.ndarray, start: int, stop: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``i < j`` with ``i`` in ``start:stop`` whose fingerprints differ in at most ``radius`` bits.

    ``start`` is a multiple of 64. Counters of a few bits each add the differing
    bits of 64 fingerprints at once by carry-save addition. They begin so high
    that they overflow just beyond the radius; rows in which every counter has
    overflowed leave the comparison early.
    """
    rest, rows = prints[start:], np.arange(start, stop)
    width = -len(rest) % BITS
    bits = np.unpackbits(np.pad(rest, (0, width)).astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)
    flips = np.where(bits[:stop - start].T, ~np.uint64(0), np.uint64(0))
    columns = np.arange(len(rest) + width)
    done = (columns[None, :] <= (rows - start)[:, None]) | (columns >= len(rest))[None, :]
    over = np.packbits(done, axis=1, bitorder="little").view(np.uint64)
    size = radius.bit_length()
    spare = (1 << size) - 1 - radius
    counters = [np.full_like(over, ~np.uint64(0) if spare >> k & 1 else 0) for k in range(size)]
    for plane in range(BITS):
        carry = planes[plane][None, :] ^ flips[plane][:, None]
        for k, counter in enumerate(counters):
            counters[k], carry = counter ^ carry, counter & carry
        over |= carry
        if plane % 8 == 7:
            live = (over != ~np.uint64(0)).any(axis=1)
            if not live.any():
                return rows[:0], rows[:0]
            if not live.all():
                rows, over, flips = rows[live], over[live], flips[:, live]
                counters = [c[live] for c in counters]
    i, j = np.nonzero(np.unpackbits(~over.view(np.uint8), axis=1, bitorder="little"))
    return rows[i], j + start


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Gives linked rows the smallest label among them, in place."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return
        np.minimum.at(labels, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def block_links(nodes: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the rows of a block as all its close pairs do, at most one a row."""
    labels = np.arange(len(prints))
    for start in range(0, len(prints), TILE):
        _merge(labels, *within(prints, start, min(start + TILE, len(prints)), radius))
    joined = np.flatnonzero(labels != np.arange(len(labels)))
    return nodes[joined], nodes[labels[joined]]


def _keys(radius: int) -> Column:
    """The parts that a fingerprint shares with some close one: every pair of ``radius + 2`` parts."""
    edges = [BITS * i // (radius + 2) for i in range(radius + 3)]
    masks = [sum(1 << bit for bit in range(low, high)) for low, high in zip(edges, edges[1:], strict=False)]
    pairs = [(x | y) - (1 << BITS if (x | y) >> (BITS - 1) else 0) for x, y in combinations(masks, 2)]
    return F.array(*[F.struct(F.lit(n).alias("parts"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("value"))
                     for n, m in enumerate(pairs)])


def close_links(prints: DataFrame, radius: int = 3, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links between different fingerprints that differ in at most ``radius`` bits.

    ``prints`` has one row per distinct fingerprint: ``fingerprint`` and a
    number ``node``. Returns ``a``, ``b``: enough links to connect what all
    close pairs connect. Fingerprints under one key that are too many for a
    task are dealt into groups, and each two groups meet in a task of their own.
    """
    keyed = prints.select("node", "fingerprint", F.explode(_keys(radius)).alias("key"))
    full = (keyed.groupBy("key").count().where(F.col("count") > cell_rows)
            .select("key", F.ceil(F.col("count") / cell_rows).cast("int").alias("groups")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("groups")).cast("int")
    cells = F.when(F.col("groups").isNull(), F.array(F.lit(0))).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("groups") - 1),
        lambda other: F.least(own, other) * F.col("groups") + F.greatest(own, other)))
    dealt = (keyed.join(full, "key", "left")
             .select("node", "fingerprint", "key", F.explode(cells).alias("cell")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, values in _blocks(batches):
            a, b = block_links(nodes, values.view(np.uint64), radius)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return (dealt.repartition("key", "cell").sortWithinPartitions("key", "cell")
            .select("node", "fingerprint", F.xxhash64("key", "cell").alias("cell"))
            .mapInArrow(run, "a long, b long"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Whole cells, small ones together, as arrays of nodes and fingerprints."""
    held: list[np.ndarray] = []
    for batch in batches:
        held.append(np.stack([c.to_numpy() for c in batch.columns]))
        rows = np.concatenate(held, axis=1)
        starts = np.flatnonzero(np.diff(rows[2])) + 1
        while len(starts):
            fitting = starts[starts <= TILE]
            cut = fitting[-1] if len(fitting) else starts[0]
            if cut < TILE // 2 and rows.shape[1] < TILE:
                break
            yield rows[0, :cut], rows[1, :cut]
            rows, starts = rows[:, cut:], starts[starts > cut] - cut
        held = [rows]
    if held and held[0].size:
        yield held[0][0], held[0][1]


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, cell_rows: int = CELL_ROWS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of near-equal documents.

    Returns one row per document: ``doc_id``, its ``fingerprint`` (signed
    bigint), ``component_id`` (the smallest document number reachable over
    links of at most ``radius`` differing bits, itself included). Equal
    fingerprints are linked; documents without words share fingerprint 0.
    Repeated rows are repeated in the result; rows without a number are left out
    and other columns ignored.
    """
    prints = written(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    nodes = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprint-nodes")
    found = connected_components(close_links(nodes, radius, cell_rows))
    groups = nodes.join(found, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """The documents without those that have a near-equal one with a smaller number."""
    kept = near_duplicates(docs, shingle, radius).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)
