"""Passes every document together with the next one, without a global sort in one task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_with_next(docs: DataFrame, function: Callable[[Iterator[tuple[int, str, str]]], Iterator[pa.RecordBatch]],
                  schema: str) -> DataFrame:
    """Applies a function to ``(doc_id, text, next text)`` in descending order of ``doc_id``.

    After the last document comes the first; a single document is its own next
    one. A missing text is empty; rows without a number are left out. The texts are shuffled once, into ranges of
    numbers; the first document of each range also goes to the end of the range before it.
    """
    rows = docs.where("doc_id is not null").select((-F.col("doc_id").cast("long")).alias("place"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    quantiles = ", ".join(str(i / ranges) for i in range(1, ranges)) or "0"
    splitters = rows.agg(F.expr(f"percentile_approx(place, array({quantiles}))")).first()[0] or []
    listed = ", ".join(f"{x}L" for x in splitters[:ranges - 1])
    own = F.expr(f"size(filter(cast(array({listed}) as array<bigint>), x -> x < place))")
    # One row per range.
    firsts = sorted(tuple(r) for r in rows.groupBy(own.alias("range")).agg(F.min("place")).collect())
    also = ", ".join(f"{first}L, {before}" for (before, _), (_, first) in zip(firsts, [*firsts[1:], *firsts[:1]], strict=True))
    copied = F.expr(f"element_at(cast(map({also}) as map<bigint, int>), place)")
    dealt = rows.select("place", "text", F.explode(F.array(
        F.struct(own.alias("range"), F.lit(False).alias("extra")),
        F.struct(copied.alias("range"), F.lit(True).alias("extra")))).alias("to")).where("to.range is not null")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str, str]]:
        last = None
        for batch in batches:
            for place, text, extra in zip(*(c for c in batch.columns), strict=True):
                text = text.as_py()
                if last is not None:
                    yield *last, text
                if extra.as_py():
                    last = None
                    break  # copies of a repeated row may follow
                last = -place.as_py(), text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(pairs(batches))

    return (dealt.repartitionById(ranges, F.col("to.range")).sortWithinPartitions("to.extra", "place")
            .select("place", "text", "to.extra").mapInArrow(run, schema))
