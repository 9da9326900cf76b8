"""How the sources of each language differ in their words.

The terms that enough documents of a language have are its vocabulary. Counts of them make a sparse
vector for each source, the sum of its documents' vectors. Pairs of sources are compared from the
terms that either has; all others count alike for a pair and enter as one product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from sellerpulse.llm.term_counts import term_counts
from sellerpulse.session import written

#: Shares are whole numbers of this many parts, so that sums don't depend on their order.
PARTS = 1_000_000_000
#: Numbers in the table of a block of terms by sources.
BLOCK = 1 << 20


def _share(count: str, total: str, terms: str) -> Column:
    """A term's share of a group's words in ``PARTS``, each term counted once more than it occurs."""
    return F.expr(f"1 + {PARTS} * cast({count} + 1 as decimal(20, 0)) div ({total} + {terms})").cast("long")


def shares(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The same for groups of ``sizes`` words and terms, in three steps of long division, which no number overflows."""
    rest, found = counts + 1, 0
    for _ in range(3):
        found, rest = found * 1000 + rest * 1000 // sizes, rest * 1000 % sizes
    return found + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The squared difference of two shares over the second one, rounded down."""
    return (p - q) * (p - q) // q


def _pair_sums(shares: np.ndarray, absent: np.ndarray) -> np.ndarray:
    """Sums of divergences over a block of terms, from each source (row) to each other one (column).

    ``shares`` has a row for each term and -1 where a source lacks it, ``absent`` each source's share of such a term.
    """
    has = shares >= 0
    lacks = (~has).astype(float)
    sums = divergence(absent[:, None], absent[None, :]) * (lacks.T @ lacks).astype(np.int64)
    full = np.where(has, shares, absent)
    for x in range(len(absent)):
        own, others, lack = full[has[:, x], x, None], full[has[:, x]], ~has[has[:, x]]
        sums[x] += divergence(own, others).sum(0)
        sums[:, x] += (divergence(absent[None, :], own) * lack).sum(0)
    return sums


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200, lang_col: str = "lang",
                      source_col: str = "source", text_col: str = "text") -> DataFrame:
    """What tells each source from the others of its language, and from the language as a whole.

    A language's terms are those that at least ``min_docs`` of its documents have. Returns ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank``: with part ``pair`` the item is another source of the
    language and the value the sum of ``divergence`` over all terms; with part ``term`` it is one of the ``top_terms`` terms
    that the source has more often than its language, with the term's own divergence. Greater values rank first, then
    smaller items. A missing language, source or text is an empty one; repeated rows count as often as they come.

    The result has a row for each pair of a language's sources, so their number is taken to be moderate: every task
    knows all of them. Terms are never gathered in one place.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in (
        (lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    # Dealt by term, so that sources, documents and the vocabulary are summed up without moving the counts again.
    counts = (term_counts(docs, ["lang", "source"]).repartition("lang", "term")
              .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    terms = written(counts.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("sources"))
        .where(F.col("docs") >= min_docs).drop("docs"), "terms-by-source")

    each = terms.select("lang", "term", "total", F.inline("sources"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("all"))
    own = each.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    groups = written(docs.select("lang", "source").distinct().join(own, ["lang", "source"], "left").join(langs, "lang", "left")
                     .na.fill(0, ["words", "terms", "all"]), "sources")

    q = _share("total", "all", "terms")
    above = (each.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"),
                                                          _share("n", "words", "terms").alias("p"), q.alias("q"))
             .where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value")))
    order = W.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    above = above.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)

    other = groups.select("lang", F.col("source").alias("item"))
    pairs = (groups.select("lang", "source").join(other, "lang").where("source != item")
             .join(_compared(terms, groups), ["lang", "source", "item"], "left").na.fill(0, ["value"])
             .withColumn("rank", F.row_number().over(order)))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("part", F.lit("pair")).select(columns)
            .unionByName(above.withColumn("part", F.lit("term")).select(columns)))


def _compared(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``value`` for each ``source`` and ``item``, another source of its ``lang``, summed over all terms."""
    known: dict[str, list[tuple[str, int]]] = {}
    for lang, source, size in groups.where("terms > 0").select(
            "lang", "source", F.col("words") + F.col("terms")).orderBy("lang", "source").collect():
        known.setdefault(lang, []).append((source, size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {lang: {source: n for n, (source, _) in enumerate(sources)} for lang, sources in known.items()}
        sizes = {lang: np.array([size for _, size in sources]) for lang, sources in known.items()}
        sums = {}
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                rows = batch.filter(pa.array(langs.indices.to_numpy() == code))
                step = max(1, BLOCK // len(place[lang]))
                for start in range(0, len(rows), step):
                    sources, counts = (c.slice(start, step) for c in rows.columns[1:])
                    named = sources.flatten().dictionary_encode()
                    column = np.array([place[lang][x] for x in named.dictionary.to_pylist()])[named.indices.to_numpy()]
                    block = np.full((len(sources), len(place[lang])), -1)
                    block[np.repeat(np.arange(len(sources)), sources.value_lengths()), column] = shares(
                        counts.flatten().to_numpy(), sizes[lang][column])
                    sums[lang] = sums.get(lang, 0) + _pair_sums(block, shares(np.zeros_like(sizes[lang]), sizes[lang]))
        for lang, found in sums.items():
            names = pa.array(place[lang], pa.string())
            for x, row in zip(names, found, strict=True):
                yield pa.RecordBatch.from_arrays([*(pa.repeat(pa.scalar(y, pa.string()), len(names)) for y in (lang, x.as_py())),
                                                  names, pa.array(row)], ["lang", "source", "item", "value"])

    return (terms.select("lang", "sources.source", "sources.n")
            .mapInArrow(run, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
