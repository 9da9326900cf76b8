"""Small made-up documents for the tests, odd ones included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, size string, epoch string"


def texts() -> dict[int, str | None]:
    """Invented texts by number: copies, near copies, empty, missing, very short and very long ones."""
    pick = random.Random(5)
    words = ["the", "of", "and", "a", *("".join(pick.choices("abcdefgh", k=pick.randint(3, 8))) for _ in range(400))]
    prose = [" ".join(pick.choices(words, k=pick.randint(30, 300))) for _ in range(60)]
    out: dict[int, str | None] = dict(enumerate(prose))
    out |= {100 + n: prose[3] for n in range(40)} | {200 + n: prose[n] + " end" for n in range(10)}
    out |= {300: None, 301: "", 302: " \t\n", 303: "One", 304: "one", 305: "Ünï çödé ½ 日本 😀", 306: "word " * 70_000,
            307: "<|endoftext|> it's <|endoftext|>", 308: "a\x1cb  c\r\n\r\n d   "}
    return out


def documents(spark, rows: dict[int, str | None] | None = None):
    """The texts as documents, with extra columns whose names operators use themselves."""
    rows = texts() if rows is None else rows
    return spark.createDataFrame(
        [(i, t, None, "big" if i % 3 else None if i % 5 == 0 else f"s{i % 4}", 0, "k", "x", "e") for i, t in rows.items()], SCHEMA)
