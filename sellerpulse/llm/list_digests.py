"""Digests of long ordered lists, without holding a list anywhere."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Numbers joined into one piece of text.
PIECE = 8192
EMPTY = hashlib.sha256().hexdigest()


def list_digests(members: DataFrame) -> DataFrame:
    """The SHA-256 of each group's numbers in ascending order, as decimals joined by commas.

    ``members`` has two bigint columns without nulls, the group and the number; repeated rows count as often as they
    come. Returns the group and ``sha256``, in lower-case hexadecimal digits. Numbers are sorted and joined in ranges, over
    which a large group spreads; only the pieces of text are then read one after another. A table
    without rows gives none.
    """
    group, number = members.columns

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, numbers = (c.to_pylist() for c in batch.columns)
            out = []
            for start in range(0, len(groups), PIECE):
                rows = zip(groups[start:start + PIECE], numbers[start:start + PIECE], strict=True)
                for key, some in groupby(rows, lambda row: row[0]):
                    some = [n for _, n in some]
                    out.append({group: key, "first": some[0], "last": some[-1], "piece": ",".join(map(str, some))})
            yield pa.RecordBatch.from_pylist(out, pa.schema([(group, pa.int64()), ("first", pa.int64()), ("last", pa.int64()),
                                                             ("piece", pa.string())]))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        out = []
        for key, some in groupby(pieces, lambda row: row[0]):
            found = hashlib.sha256(next(some)[1].encode())
            for _, piece in some:
                found.update(b"," + piece.encode())
            out.append((key, found.hexdigest()))
            if len(out) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], [group, "sha256"])
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], [group, "sha256"])

    pieces = (members.repartitionByRange(group, number).sortWithinPartitions(group, number)
              .mapInArrow(join, f"`{group}` long, first long, last long, piece string"))
    return (pieces.repartition(F.col(group)).sortWithinPartitions(group, "first", "last").select(group, "piece")
            .mapInArrow(digest, f"`{group}` long, sha256 string"))
