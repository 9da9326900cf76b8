"""Counts terms by groups of documents, combined in each task before anything is shuffled."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries of document vectors that a task gathers before it sums them up; they bound its memory.
COUNTED = 4_000_000
#: Turns A-Z into lower case and everything else in ASCII that isn't a letter into a space.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def split_terms(text: bytes) -> list[bytes]:
    """Runs of letters of a UTF-8 text, A-Z in lower case. Every sign beyond ASCII counts as a letter."""
    return text.translate(_LETTERS).split()


def _numbered() -> defaultdict[object, int]:
    """A table that gives every new key the next number."""
    table = defaultdict()
    table.default_factory = table.__len__
    return table


def _summed(vectors: list[tuple[np.ndarray, np.ndarray]], groups: dict[tuple, int], terms: dict[bytes, int],
            by: Sequence[str]) -> pa.RecordBatch:
    """The sums of the groups' document vectors. A vector has the places of a document's terms and their counts."""
    places, counts = map(np.concatenate, zip(*vectors, strict=True))
    order = np.argsort(places)
    places = places[order]
    starts = np.flatnonzero(np.diff(places, prepend=-1))
    names = pa.array(groups, pa.list_(pa.string()))
    of = pa.array(places[starts] >> 32)
    return pa.RecordBatch.from_arrays(
        [*(pc.list_element(names, n).take(of) for n in range(len(by))),
         pa.array(terms, pa.binary()).cast(pa.string()).take(pa.array(places[starts] & 0xFFFFFFFF)),
         pa.array(np.add.reduceat(counts[order], starts)), pa.array(np.diff(starts, append=len(places)))],
        [*by, "term", "n", "docs"])


def term_counts(docs: DataFrame, by: Sequence[str], text_col: str = "text") -> DataFrame:
    """How often each term occurs in the documents of a group, and in how many of them.

    ``by`` names string columns without nulls. Returns them with ``term``, ``n`` and ``docs``, a row
    for each task that has met the term in the group: sum them up. A missing text has no terms.
    """
    schema = ", ".join([*(f"`{c}` string" for c in by), "term string, n long, docs long"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, terms, vectors, counted = _numbered(), _numbered(), [], 0
        for batch in batches:
            for *group, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                vector = Counter(split_terms(text or b""))
                places = np.fromiter(map(terms.__getitem__, vector), np.int64, len(vector))
                vectors.append((places + (groups[tuple(group)] << 32), np.fromiter(vector.values(), np.int64, len(vector))))
                counted += len(vector)
                if counted >= COUNTED:
                    yield _summed(vectors, groups, terms, by)
                    groups, terms, vectors, counted = _numbered(), _numbered(), [], 0
        if counted:
            yield _summed(vectors, groups, terms, by)

    return docs.select(*by, F.col(text_col).cast("binary").alias("text")).mapInArrow(run, schema)
