"""Exact duplicates by sorting texts until equal ones are neighbours.

Sampled splitters deal the texts to ranges; each range is sorted on disk as
needed, and neighbouring texts are compared in full. Splitters see the start
of a text, its hash and the document's number, never a whole text, so they stay
small; the number lets a text with very many copies span several ranges. The
runs at the ends of a range are then matched across ranges by their text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerpulse.session import written

#: Bytes of a text that splitters see.
START = 24
#: Rows put into one result batch, at least.
BATCH = 8192
RUNS = pa.schema([("doc_id", pa.int64()), ("keep_id", pa.int64()), ("group_size", pa.int64()),
                  ("text_sha256", pa.string()), ("run", pa.int64()), ("text", pa.binary())])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, np.ndarray]]:
    """Each text of a sorted range with the numbers of its documents."""
    text, ids = None, []
    for batch in batches:
        numbers, texts = batch.column(0).to_numpy(), batch.column(1)
        changes = np.flatnonzero(~pc.equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)) + 1
        for start, stop in pairwise([0, *changes.tolist(), len(batch)] if len(batch) else []):
            found = texts[start].as_py()
            if found != text:
                if ids:
                    yield text, np.concatenate(ids)
                text, ids = found, []
            ids.append(numbers[start:stop])
    if ids:
        yield text, np.concatenate(ids)


def _table(runs: list[tuple], pick: Callable) -> pa.RecordBatch:
    """One row per document of the runs; a run at the end of a range has its number and, once, its text."""
    sizes = [len(ids) for _, ids, _ in runs]
    of = pa.array(np.repeat(np.arange(len(runs)), sizes))
    firsts = np.zeros(len(of), bool)
    firsts[np.cumsum([0, *sizes[:-1]])] = True
    columns = [pa.array([int(pick(ids)) for _, ids, _ in runs]), pa.array(sizes),
               pa.array([hashlib.sha256(text).hexdigest() for text, _, _ in runs]),
               pa.array([run for _, _, run in runs], pa.int64())]
    texts = pa.array([None if run is None else text for text, _, run in runs], pa.binary())
    once = pc.if_else(pa.array(firsts), of, pa.scalar(None, of.type))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([ids for _, ids, _ in runs])), *(c.take(of) for c in columns), texts.take(once)],
        schema=RUNS)


def duplicate_groups(docs: DataFrame, keep: str = "smallest", normalise: Callable[[Column], Column] | None = None,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents with equal text.

    Returns one row per document: ``doc_id``, ``keep_id`` (the document of its
    group that stays: the ``smallest`` or ``largest`` number), ``group_size``,
    ``kept``, and ``text_sha256`` of the text compared. ``normalise`` maps the
    text column to what is compared; by default that is the text as it is. A
    missing text is an empty one. Of repeated rows with the number that stays,
    each is kept. Rows without a number are left out and other columns ignored.
    """
    pick = {"smallest": np.min, "largest": np.max}[keep]
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"),
                       (normalise(text) if normalise else text).cast("binary").alias("text"))
    order = [F.substring("text", 1, START), F.xxhash64("text")]
    ranges = rows.repartitionByRange(*order, "doc_id").sortWithinPartitions(*order, "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        out, rows, held, route, at_start = [], 0, [], None, True
        for text, ids in _runs(batches):
            place = text[:START], xxhash.xxh64_intdigest(text, 42)
            if place != route and held:
                out += [(*x, number + n if at_start else None) for n, x in enumerate(held, len(out))]
                held, at_start = [], False
                if rows >= BATCH:
                    yield _table(out, pick)
                    number, out, rows = number + len(out), [], 0
            route, rows = place, rows + len(ids)
            held.append((text, ids))
        if held:
            yield _table(out + [(*x, number + n) for n, x in enumerate(held, len(out))], pick)

    found = written(ranges.mapInArrow(run, "doc_id long, keep_id long, group_size long, text_sha256 string, "
                                           "run long, text binary"), "text-runs")
    best = {"smallest": F.min, "largest": F.max}[keep]
    # About two runs for each range, so the joined table is small at any size of the corpus.
    spanning = (found.where("text is not null").groupBy("text")
                .agg(best("keep_id").alias("best"), F.sum("group_size").alias("total"), F.collect_list("run").alias("run"))
                .select(F.explode("run").alias("run"), "best", "total"))
    keep_id = F.coalesce("best", "keep_id")
    return (found.join(F.broadcast(spanning), "run", "left")
            .select("doc_id", keep_id.alias("keep_id"), F.coalesce("total", "group_size").alias("group_size"),
                    (F.col("doc_id") == keep_id).alias("kept"), "text_sha256"))


def drop_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """The documents without those whose text another one, which stays, has as well."""
    kept = duplicate_groups(docs, keep).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)
