"""Mixes sources at a temperature and draws documents to match.

A source's weight is its share of all tokens to the power of an exponent
between 0 (all sources alike) and 1 (as they are). The exponent is narrowed
down until the mix meets a target entropy or a limit on repetition. Each source
is then read in permuted blocks, again and again, until its budget is met.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from sellerpulse.session import written

#: Exponents tried in one pass over the sources, and passes.
SECTIONS, PASSES = 16, 5


def _entropy(exponent: float) -> Column:
    """Entropy of the weights, from each source's ``share``."""
    power = F.pow("share", F.lit(exponent))
    return F.log(F.sum(power)) - exponent * F.sum(power * F.log("share")) / F.sum(power)


def _quota(exponent: float, budget_share: float | None) -> tuple[Column, Column]:
    """Factors of ``share ** (exponent - 1)`` for how often a source is read: its scale, as an aggregate,
    and the most any source is read."""
    if budget_share is None:  # so much that the largest source is read once
        scale = F.pow(F.max("share"), F.lit(1 - exponent))
    else:
        scale = budget_share / F.sum(F.pow("share", F.lit(exponent)))
    return scale, scale * F.pow(F.min("share"), F.lit(exponent - 1))


def find_exponent(shares: DataFrame, entropy: float | None, max_repeats: float | None,
                  budget_share: float | None = None) -> float:
    """The exponent for a mix of sources with ``share`` of all tokens.

    With ``entropy``, a part of the greatest possible from 0 to 1, it is the
    largest exponent whose weights reach that; without, it is 0. It grows as far as
    ``max_repeats`` needs. Both measures fall as the exponent grows, so each pass
    keeps the section in which the answer lies.
    """
    sources = shares.count()
    if sources < 2:
        return 1.0

    def crossing(above: Callable[[float], Column]) -> tuple[float, float]:
        """The last exponent found for which ``above`` is true and the next one; 0 and 0 if it never is."""
        low, high = 0.0, 1.0
        for _ in range(PASSES):
            tried = [low + (high - low) * i / SECTIONS for i in range(SECTIONS + 1)]
            true = shares.agg(*[above(x).alias(str(i)) for i, x in enumerate(tried)]).first()
            if not true[0]:
                return 0.0, 0.0
            n = max(i for i, x in enumerate(true) if x)
            low, high = tried[n], tried[min(n + 1, SECTIONS)]
        return low, high

    wanted = 0.0 if entropy is None else crossing(lambda x: _entropy(x) >= entropy * math.log(sources) - 1e-9)[0]
    needed = 0.0 if max_repeats is None else crossing(
        lambda x: _quota(x, budget_share)[1] > max_repeats + 1e-9)[1]
    return max(wanted, needed)


def mix_sources(docs: DataFrame, entropy: float | None = None, max_repeats: float | None = 2.0,
                budget: int | None = None, parts: int = 64, block_tokens: int = 1 << 20, seed: int = 7,
                tokens: Column | None = None, id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text") -> DataFrame:
    """Draws documents so that sources have their target weights.

    ``budget`` is the number of tokens to draw; without one it is the smallest
    that has every document at least once. ``tokens`` counts a document's
    tokens; by default its words. Returns one row per document drawn:
    ``doc_id``, ``source``, ``tokens``, ``weight`` of the source, ``epoch`` (0
    for its first reading) and ``part``: the draws are dealt to parts 0 to
    ``parts - 1``, each of which has the target mix. A missing source is a source
    of its own. Documents without tokens are drawn with each whole reading of
    their source, and once if the source has no tokens at all. Rows without a
    number are left out.
    """
    count = F.regexp_count(F.col(text_col), F.lit(r"\S+")) if tokens is None else tokens
    rows = written(docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"),
        F.to_json(F.struct(F.col(source_col).alias("source"))).alias("of"),  # a missing source is one too
        F.coalesce(count.cast("long"), F.lit(0)).alias("tokens")), "document-tokens")
    sources = written(rows.groupBy("of").agg(F.sum("tokens").alias("all")), "source-tokens")
    total = sources.agg(F.sum("all")).first()[0] or 1
    shares = sources.where("all > 0").select((F.col("all") / total).alias("share"))
    budget_share = None if budget is None else budget / total
    exponent = find_exponent(shares, entropy, max_repeats, budget_share)
    scale, norm = shares.agg(_quota(exponent, budget_share)[0], F.sum(F.pow("share", F.lit(exponent)))).first()

    share = F.col("all") / total
    repeats = F.when(F.col("all") > 0, F.pow(share, F.lit(exponent - 1)) * (scale or 0.0)).otherwise(1.0)
    # Powers round: a source to be read n times in whole must not miss its last documents or begin once more.
    whole = F.rint(repeats)
    repeats = F.when((whole >= 1) & (F.abs(repeats - whole) < 1e-9), whole).otherwise(repeats)
    plan = sources.select("of", "all", repeats.alias("repeats"), (F.pow(share, F.lit(exponent)) / (norm or 1.0)).alias("weight"),
                          F.ceil(F.col("all") / block_tokens).alias("blocks"))
    draws = (rows.join(plan, "of")
             .withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.greatest("blocks", F.lit(1))))
             .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil("repeats"), F.lit(1)).cast("int") - 1))))

    blocks = draws.groupBy("of", "epoch", "block").agg(F.sum("tokens").alias("block_tokens"))
    shuffled = W.partitionBy("of", "epoch").orderBy(F.xxhash64("block", "epoch", F.lit(seed)), "block")
    blocks = blocks.select("of", "epoch", "block", (F.sum("block_tokens").over(shuffled) - F.col("block_tokens")).alias("start"))
    inside = (W.partitionBy("of", "epoch", "block").orderBy(F.xxhash64("doc_id", "epoch", F.lit(seed)), "doc_id")
              .rowsBetween(W.unboundedPreceding, W.currentRow))
    place = (F.col("epoch") * F.col("all") + F.col("start") + F.sum("tokens").over(inside) - F.col("tokens")).alias("place")
    drawn = (draws.join(blocks, ["of", "epoch", "block"])
             .select("doc_id", "source", "tokens", "weight", "epoch", "repeats", "all", place)
             .where((F.col("epoch") + 1 <= F.col("repeats")) | (F.col("place") < F.col("repeats") * F.col("all"))))
    part = F.floor(parts * F.col("place") / F.greatest(F.col("repeats") * F.col("all"), F.lit(1.0)))
    return drawn.select("doc_id", "source", "tokens", "weight", "epoch",
                        F.least(part, F.lit(parts - 1)).cast("int").alias("part"))


def mixed_documents(docs: DataFrame, max_repeats: float = 2.0) -> DataFrame:
    """The documents as often as a mix draws them, each at least once."""
    drawn = mix_sources(docs, max_repeats=max_repeats).select("doc_id", "epoch").distinct()
    return docs.join(drawn, "doc_id").select([docs[c] for c in docs.columns])
