"""Document quality by regularised quadratic discriminant analysis.

Each document becomes a few transformed statistics of its whole text. Every
class has a mean and a covariance, shrunk towards the variances of all
labelled documents; the score comes from the difference of the classes'
log-densities, with Mahalanobis distances from inverted Cholesky factors that are
computed once and sent along.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerpulse.session import written

#: Kinds of bytes counted in a text.
KINDS = {
    "capitals": range(65, 91),
    "digits": range(48, 58),
    "stops": b".,;:?'\"()-",
    "signs": b"!#$%&*+/<=>@[\\]^_`{|}~",
    "controls": [*range(9), *range(14, 32), 127],
}
FEATURES = (*KINDS, "log_bytes", "log_word_length", "long_words", "repeated", "variety", "top_sign")
_KIND_TABLE = np.array([[byte in kind for kind in KINDS.values()] for byte in range(256)], float)
_SIGNS = np.array([byte in KINDS["signs"] for byte in range(256)])


def statistics(text: bytes | None) -> list[float]:
    """``FEATURES`` of a text. Shares are spread by the arcsine of their root, sizes by a logarithm."""
    raw = text or b""
    words = raw.split()
    size, count = max(len(raw), 1), max(len(words), 1)
    each = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    repeats = sum(map(eq, words, words[1:])) / count
    long_words = sum(len(w) > 24 for w in words) / count
    shares = np.array([*(each @ _KIND_TABLE / size), long_words, repeats, (each * _SIGNS).max() / size])
    shares = np.arcsin(np.sqrt(np.minimum(shares, 1)))
    variety = np.log(len(set(words)) + 1) / np.log(count + 1)
    return [*shares[:-3], np.log1p(len(raw)), np.log(size / count), *shares[-3:-1], min(variety, 1.0), shares[-1]]


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and one column for each of ``FEATURES``, a row per document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([statistics(t.as_py()) for t in batch.column(1)]).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, np.ascontiguousarray(found.T))],
                                             ["doc_id", *FEATURES])

    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, " + ", ".join(f"{x} double" for x in FEATURES))


class ClassDensity(NamedTuple):
    """A class's mean, inverted Cholesky factor and constant part of the log-density."""

    mean: np.ndarray
    factor: np.ndarray
    constant: float

    def log_density(self, x: np.ndarray) -> np.ndarray:
        return self.constant - (((x - self.mean) @ self.factor.T) ** 2).sum(axis=1) / 2


def fit(labelled: DataFrame, shrinkage: float = 0.1) -> dict[int, ClassDensity]:
    """The density of each ``label``, from sums that Spark gathers over all labelled rows.

    Means and covariances need one row per class, whatever the number of documents.
    """
    pairs = list(combinations_with_replacement(FEATURES, 2))
    sums = (labelled.groupBy("label").agg(
        F.count("*").alias("n"), F.array(*[F.sum(x) for x in FEATURES]).alias("x"),
        F.array(*[F.sum(F.col(x) * F.col(y)) for x, y in pairs]).alias("xy")).collect())
    total, moments = sum(r.n for r in sums), {}
    for r in sums:
        mean, square = np.array(r.x) / r.n, np.zeros((len(FEATURES),) * 2)
        square[np.triu_indices(len(FEATURES))] = np.array(r.xy) / r.n
        square = np.triu(square) + np.triu(square, 1).T
        moments[r.label] = r.n / total, mean, square
    if not moments:
        return {}
    mean = sum(share * m for share, m, _ in moments.values())
    spread = sum(share * np.diag(s) for share, _, s in moments.values()) - mean ** 2
    target = np.diag(np.maximum(spread, 0) + 1e-6)
    out = {}
    for label, (share, m, square) in moments.items():
        lower = np.linalg.cholesky((1 - shrinkage) * (square - np.outer(m, m)) + shrinkage * target)
        out[label] = ClassDensity(m, np.linalg.inv(lower), float(np.log(share) - np.log(np.diag(lower)).sum()))
    return out


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Whether a document's label is kept for tests: a quarter of all, by the checksum of its number."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2 if isinstance(doc_id, str) else (
        F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, shrinkage: float = 0.1,
                  id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """Scores every document; learns from the labelled ones that aren't held out.

    Returns one row per document: ``doc_id``, ``held_out``, ``score`` (0 to 1,
    higher for label 1) and ``predicted`` (1 from ``threshold``). Only the text
    enters a score; a missing text counts as empty. Rows without a label teach
    nothing, rows without a number have no score. If only one label is known every score is that label, and 1 if none is.
    """
    found = written(document_statistics(docs, id_col, text_col), "document-statistics")
    known = (labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).cast("long").alias("doc_id"),
                                                             F.col(label_col).cast("int").alias("label"))
             .where(~held_out()).distinct())
    classes = fit(found.join(known, "doc_id"), shrinkage)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([c.to_numpy() for c in batch.columns[1:]])
            if len(classes) == 2:
                apart = classes[0].log_density(x) - classes[1].log_density(x)
                score = 1 / (1 + np.exp(np.clip(apart, -700, 700)))
            else:
                score = np.full(len(x), float(next(iter(classes), 1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], ["doc_id", "score"])

    return found.mapInArrow(run, "doc_id long, score double").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents that the classifier doesn't reject."""
    good = score_quality(docs, labels, threshold).where("predicted = 1").select("doc_id").distinct()
    return docs.join(good, "doc_id", "left_semi").select(docs.columns)
