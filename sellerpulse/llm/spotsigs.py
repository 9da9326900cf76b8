"""Document fingerprints from chains of content words after common words.

Common words are dense in running text and rare in navigation and tables. A
signature is such an anchor with the next content words; the set of a text's
signatures is its fingerprint. Two fingerprints are as alike as the Jaccard
similarity of their sets, which their sizes bound from above.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, repeat
from operator import not_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerpulse.llm.words import split_words

#: Common words of English, German, French and Spanish.
ANCHORS = frozenset(x.encode() for x in (
    "a an and are as at be but by for from had has he in is it not of on or that the they this to was were which with "
    "als auch auf aus bei das dem den der des die ein eine für im ist mit nicht sich sie und von zu "
    "au aux ce dans des du elle en est et il la le les ne pas plus pour que qui sur un une "
    "al como con de del el es ha las lo los más no o para por se su sus y").split())


def signatures(text: bytes, chain: int = 2, distance: int = 1, anchors: frozenset[bytes] = ANCHORS) -> np.ndarray:
    """The sorted, distinct signature hashes of a UTF-8 text.

    Each anchor is joined by the ``chain`` content words that follow it, every
    ``distance``-th one. A text that has no such place, as a very short one, gets a single
    signature of all its words; only texts without words share that of no words.
    """
    words = split_words(text)
    common = list(map(anchors.__contains__, words))
    content = list(compress(words, map(not_, common)))
    reach = distance * (chain - 1) + 1
    ahead = np.cumsum(~np.array(common, bool))[np.flatnonzero(common)]
    ahead = ahead[ahead <= len(content) - reach].tolist()
    links = [[content[k + distance * n] for k in ahead] for n in range(chain)]
    found = list(map(b" ".join, zip(compress(words, common), *links, strict=False))) or [b" ".join(words)]
    return np.unique(np.frombuffer(b"".join(map(xxhash.xxh64_digest, found, repeat(0))), ">u8"))


def similarity(a: np.ndarray, b: np.ndarray, threshold: float = 0.0) -> float:
    """Jaccard similarity of two signature sets, or 0 where it can't reach the threshold.

    Sets of unlike sizes are told apart by size alone.
    """
    if min(len(a), len(b)) < threshold * max(len(a), len(b)):
        return 0.0
    both = len(np.intersect1d(a, b, assume_unique=True))
    found = both / (len(a) + len(b) - both)
    return found if found >= threshold else 0.0


def written_form(found: np.ndarray) -> str:
    """A fingerprint as a string: its signature hashes in ascending order, 16 hexadecimal digits each."""
    return found.astype(">u8").tobytes().hex()


def signature_sets(docs: DataFrame, chain: int = 2, distance: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the ``signatures`` of its text as a sorted array of bigint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.sort(signatures(t.as_py() or b"", chain, distance).astype(np.uint64).view(np.int64))
                     for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))],
                                             ["doc_id", "signatures"])

    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, signatures array<bigint>")


def _length_class(size: Column, threshold: float) -> Column:
    """Sets whose sizes are within the threshold of each other are in one class or in neighbouring ones."""
    return F.floor(F.log(size) / -F.log(F.lit(threshold)) + 1e-9).cast("int")


def similar_documents(docs: DataFrame, threshold: float = 0.8, chain: int = 2, distance: int = 1,
                      id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Pairs of different fingerprints that are alike, and which documents have each.

    Returns ``pairs`` (``a`` < ``b``, ``similarity``) between representatives, the
    smallest document of each fingerprint, and ``members`` (``doc_id``,
    ``representative``). Sets are partitioned by length. Of each set only the
    rarest signatures are looked up, so many that two alike sets share one of
    them; passages that many documents repeat are looked up only by documents that
    consist of little else.
    """
    sets = signature_sets(docs, chain, distance, id_col, text_col)
    groups = sets.groupBy("signatures").agg(F.min("doc_id").alias("representative"))
    members = sets.join(groups, "signatures").select("doc_id", "representative")
    size = F.size("signatures")
    each = groups.select("representative", size.alias("size"), F.explode("signatures").alias("signature"))
    count = each.groupBy("signature").agg(F.count("*").alias("frequency"))
    ordered = (each.join(count, "signature").groupBy("representative", "size")
               .agg(F.array_sort(F.collect_list(F.struct("frequency", "signature"))).alias("ordered")))
    looked_up = F.col("size") - F.ceil(F.col("size") * threshold).cast("int") + 1
    keys = ordered.select("representative", "size", _length_class(F.col("size"), threshold).alias("length"),
                          F.explode(F.slice("ordered", F.lit(1), looked_up)).alias("key"))
    keys = keys.select("representative", "size", "length", F.col("key.signature").alias("signature"))
    other = keys.select(F.col("representative").alias("other"), F.col("size").alias("other_size"), "signature",
                        F.explode(F.array("length", F.col("length") + 1, F.col("length") - 1)).alias("length"))
    near = (F.col("representative") < F.col("other")) & (
        F.least("size", "other_size") >= threshold * F.greatest("size", "other_size"))
    pairs = keys.join(other, ["signature", "length"]).where(near).select("representative", "other").distinct()
    left = groups.select("representative", F.col("signatures").alias("x"))
    right = groups.select(F.col("representative").alias("other"), F.col("signatures").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    return (pairs.join(left, "representative").join(right, "other")
            .select(F.col("representative").alias("a"), F.col("other").alias("b"),
                    (both / (F.size("x") + F.size("y") - both)).alias("similarity"))
            .where(F.col("similarity") >= threshold)), members
