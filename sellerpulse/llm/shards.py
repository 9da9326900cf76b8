"""Shards of near-equal size, cut at sampled quantiles of the text hash.

Ordering documents by the hash of their text keeps copies together and spreads
everything else evenly. Splitters drawn in proportion to size cut that order
into many ranges, whose exact sizes then give every document its place among
all bytes, and so its shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from sellerpulse.session import written

#: Ranges for each shard, sampled keys for each range, and pieces for a range's worth of copies.
RANGES, SAMPLES, PIECES = 25, 40, 4


def _range_of(key: str, splitters: list[int]) -> Column:
    """How many splitters are not above the key."""
    listed = ", ".join(f"{x}L" for x in splitters)
    return F.expr(f"size(filter(cast(array({listed}) as array<bigint>), x -> x <= {key}))")


def _before(value: str, window: W) -> Column:
    """The sum of ``value`` over the rows before this one."""
    return F.sum(value).over(window.rowsBetween(W.unboundedPreceding, W.currentRow)) - F.col(value)


def size_shards(docs: DataFrame, shards: int = 40, overhead: int = 16,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deals documents to shards of near-equal bytes.

    A document's size is its text's UTF-8 bytes plus ``overhead``; a missing
    text has none. Returns one row per document: ``doc_id``, ``size``,
    ``text_crc32``, ``shard`` (0 to ``shards - 1``) and ``slot``, its place in
    the shard, without gaps from 0. Equal texts share a shard, unless they fill more
    than one of the ``RANGES`` parts of an even share: then they are dealt in pieces. A shard misses
    an even share by no more than half of what stays together at each of its ends, so by one such part
    unless single documents are larger.
    Repeated rows are dealt one by one, rows without a number left out; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = written(docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("key"),
                               (F.octet_length(text).cast("long") + overhead).alias("size"),
                               F.crc32(text.cast("binary")).alias("text_crc32")), "document-sizes")
    total = rows.agg(F.sum("size")).first()[0] or 1
    ranges = shards * RANGES

    # A text whose copies overfill a range is dealt in pieces. There are fewer such texts than ranges.
    large = (rows.groupBy("key").agg(F.sum("size").alias("bytes"), F.count("*").alias("copies"))
             .where((F.col("bytes") * ranges > total) & (F.col("copies") > 1))
             .select("key", F.ceil(F.col("bytes") * ranges * PIECES / total).cast("int").alias("pieces")))
    piece = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("pieces")).cast("int"), F.lit(0))
    rows = rows.join(F.broadcast(large), "key", "left").withColumn("piece", piece).drop("pieces")
    units = written(rows.groupBy("key", "piece").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")), "units")

    chance = F.col("bytes") * (ranges * SAMPLES / total)
    drawn = units.where(F.pmod(F.xxhash64("key", "piece", F.lit("draw")), F.lit(1 << 30)) < chance * (1 << 30))
    quantiles = ", ".join(str(i / ranges) for i in range(1, ranges))
    splitters = drawn.agg(F.expr(f"percentile_approx(key, array({quantiles}), {10 * ranges})")).first()[0]
    units = written(units.withColumn("range", _range_of("key", splitters or [])), "ranged-units")

    # One row per range: few, whatever the size of the corpus.
    starts = (units.groupBy("range").agg(F.sum("bytes").alias("all"))
              .select("range", _before("all", W.orderBy("range")).alias("start")))
    units = (units.join(F.broadcast(starts), "range")
             .withColumn("start", F.col("start") + _before("bytes", W.partitionBy("range").orderBy("key", "piece"))))
    middle = F.col("start") + F.col("bytes") / 2
    units = units.withColumn("shard", F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int"))

    full = (units.groupBy("shard", "range").agg(F.sum("rows").alias("all"))
            .select("shard", "range", _before("all", W.partitionBy("shard").orderBy("range")).alias("slots_before")))
    units = (units.join(F.broadcast(full), ["shard", "range"])
             .select("key", "piece", "shard", (F.col("slots_before") + _before(
                 "rows", W.partitionBy("range", "shard").orderBy("key", "piece"))).alias("first_slot")))
    place = F.row_number().over(W.partitionBy("key", "piece").orderBy("doc_id"))
    return (rows.join(units, ["key", "piece"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + place - 1).alias("slot")))
