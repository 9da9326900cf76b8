"""Newest-delivery selection.

Every report re-delivers its business keys; the current row of a key is the
one with the greatest load time, then loader batch, then the remaining
columns in table order (NULL lowest), so that the choice is deterministic
even for rows delivered twice at the same instant.

The ``row_number() == 1`` filter next to its window lets Catalyst plan a
``WindowGroupLimit``, which also runs a partial top-1 before the shuffle.
The window is partitioned by the full business key, whose groups are small
(a key's deliveries), so a hot tenant or product does not concentrate work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RN = "__newest_rank"
#: Words of 64 marks each that tell which keys need more than load time and batch to be ordered.
_WORDS = 1 << 20


def _newest(df: DataFrame, rank: str, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Rows that ``rank`` puts first within their key by ``order`` descending, NULL lowest.

    The window is SQL text: wide reports are ordered by dozens of columns, and
    building each as a column object would take longer than planning the query.
    """
    by = ", ".join(f"`{c}`" for c in keys)
    newest_first = ", ".join(f"`{c}` desc nulls last" for c in order)
    ranked = df.selectExpr("*", f"{rank}() over (partition by {by} order by {newest_first}) as {_RN}")
    return ranked.filter(f"{_RN} = 1").drop(_RN)


def latest_row(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the first by ``order`` descending, NULL lowest."""
    return _newest(df, "row_number", keys, order)


def latest_delivery(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per key: the first by ``delivery_order(columns, keys)`` descending, NULL lowest.

    Load time and batch settle nearly every key. Only rows that share both with another row of
    their key are ordered by the other columns too, so a reader of few columns doesn't have all
    of them sorted and shuffled. Such rows are found by a hash of bounded size; a row marked by
    chance only carries more than it needs.
    """
    load, batch, *rest = delivery_order(columns, keys)
    place = f"xxhash64({', '.join(f'`{c}`' for c in [*keys, load, batch])})"
    word, bit = f"(shiftright({place}, 6) & {_WORDS - 1})", f"cast({place} & 63 as int)"
    shared = (df.selectExpr(f"{place} as place").groupBy("place").count().filter("count > 1")
              .selectExpr(f"shiftright(place, 6) & {_WORDS - 1} as __word", "shiftleft(1L, cast(place & 63 as int)) as mark")
              .groupBy("__word").agg(F.bit_or("mark").alias("__marks")))
    marked = df.join(F.broadcast(shared), F.expr(f"{word} = __word"), "left")
    others = ", ".join(f"`{c}`" for c in rest)
    tied = marked.withColumn("__rest", F.expr(f"if(getbit(coalesce(__marks, 0L), {bit}) = 1, struct({others}), null)"))
    return latest_row(tied, keys, [load, batch, "__rest"]).select(*df.columns)


def latest_batch(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """All rows tied for the newest value of ``order`` within each key."""
    return _newest(df, "dense_rank", keys, order)


def delivery_order(columns: Sequence[str], keys: Sequence[str]) -> list[str]:
    """load_ms, load_batch_id, then every other column in table order."""
    head = ["load_ms", "load_batch_id"]
    skip = set(head) | set(keys)
    return head + [c for c in columns if c not in skip]


def current_state(df: DataFrame, keys: Sequence[str], version: str = "part_key") -> DataFrame:
    """Rows of each key carrying its greatest ``version``.

    Partition overwrites leave stale versions of a key in older partitions;
    reading through this filter gives the current state.
    """
    return latest_batch(df, keys, [version])
