"""Byte-pair encoding without merging, and decoding by an offset table.

A word's encoding is the one split into tokens in which every two neighbours
are compatible: no merge across their border would have come first. So the
encoder takes the longest token at each place, from one Aho-Corasick pass over
the word, steps down to shorter tokens where neighbours don't fit, and back
where none does. No place is left twice, which keeps the time linear.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How byte-level vocabularies split a text into words: contractions, then letters, numbers and
#: other signs, each with a space before it, then white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Encoded words and compared pairs that are remembered, in each Python process.
KNOWN_WORDS, KNOWN_PAIRS = 400_000, 1_000_000
NEVER = 1 << 40


def _byte_signs() -> dict[str, int]:
    """The printable sign that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(other)}


class _Words(dict):
    """Encoded words, each as the bytes of its 32-bit token numbers; encodes those it doesn't know."""

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        found = self[word] = np.array(self.encode(word), np.int32).tobytes()
        return found


class ByteTokenizer:
    """A byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, before = spec["model"], spec["pre_tokenizer"] or {}
        if (model["type"], before.get("type"), before.get("add_prefix_space"), spec["normalizer"]) != (
                "BPE", "ByteLevel", False, None):
            raise ValueError("only byte-level BPE without normalisation or added spaces is supported")
        signs = _byte_signs()
        number = {bytes(map(signs.__getitem__, token)): n for token, n in model["vocab"].items()}
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.split = regex.compile(WORDS)
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")

        size = 1 + max([*number.values(), *self.special.values()])
        texts = [b""] * size
        for token, n in [*number.items(), *((t.encode(), n) for t, n in self.special.items())]:
            texts[n] = token
        self.texts = pa.array(texts, pa.binary())
        self.length = [len(t) for t in texts]
        self.shorter = [next((number[t[:k]] for k in range(len(t) - 1, 0, -1) if t[:k] in number), None)
                        if t in number else None for t in texts]
        self.rank, made_of = {}, {}
        for rank, merge in enumerate(model["merges"]):
            left, right = (bytes(map(signs.__getitem__, x)) for x in (merge if isinstance(merge, list) else merge.split(" ")))
            self.rank[number[left], number[right]] = rank
            made_of[number[left + right]] = rank, number[left], number[right]
        self.made_of = made_of
        self.matcher = ahocorasick.Automaton()
        for token, n in number.items():
            self.matcher.add_word(token.decode("latin-1"), n)
        self.matcher.make_automaton()
        self.pairs: dict[tuple[int, int], bool] = {}
        self.words = _Words(self._encode_word)

    def _border(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stand at the token's left (1) or right (2) end while it is merged, each with
        the rank of the merge that takes it up."""
        out, until = [(token, NEVER)], NEVER
        while token in self.made_of:
            until, token = self.made_of[token][0], self.made_of[token][side]
            out.append((token, until))
        return out

    def compatible(self, left: int, right: int) -> bool:
        """Whether the tokens stay apart as neighbours. Of merges of one rank, the left one comes first."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= KNOWN_PAIRS:
                self.pairs.clear()
            starts = self._border(right, 1)
            known = self.pairs[left, right] = not any(
                (rank := self.rank.get((x, y), NEVER)) < until_x and rank <= until_y and rank != NEVER
                for x, until_x in self._border(left, 2) for y, until_y in starts)
        return known

    def _encode_word(self, word: str) -> list[int]:
        text = word.encode().decode("latin-1")
        size, length, shorter = len(text), self.length, self.shorter
        longest = [0] * (size + 1)
        for end, token in self.matcher.iter(text):
            longest[end + 1 - length[token]] = token  # a later end is a longer token
        out: list[int] = []
        usable = [True] * (size + 1)
        place, token = 0, longest[0]
        while place < size:
            end = place + length[token]
            if usable[end] and (not out or self.compatible(out[-1], token)):
                out.append(token)
                place, token = end, longest[end]
            elif shorter[token] is not None:
                token = shorter[token]
            else:
                usable[place] = False
                token = out.pop()
                place -= length[token]
        return out

    def _encode(self, text: str) -> bytes:
        known = self.words.__getitem__
        if not any(map(text.__contains__, self.special)):
            return b"".join(map(known, self.split.findall(text)))
        return b"".join(np.int32(self.special[part]).tobytes() if part in self.special
                        else b"".join(map(known, self.split.findall(part)))
                        for part in self.at_special.split(text))

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Token numbers of each text; a missing text has none."""
        found = [self._encode(t.as_py() or "") for t in texts]
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))

    def decode_batch(self, ids: pa.ListArray) -> pa.StringArray:
        """The text of each list of token numbers, signs that are cut short replaced by U+FFFD."""
        found = joined(ids, self.texts)
        try:
            return found.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([x.as_py().decode("utf-8", "replace") for x in found], pa.string())


def joined(ids: pa.ListArray, table: pa.BinaryArray) -> pa.BinaryArray:
    """Each list's entries of the table, one after another: a single gather, cut at the lists' offsets."""
    ids = pa.concat_arrays([ids]) if ids.offset == 0 else pa.array(ids.to_pylist(), ids.type)
    taken = table.take(ids.values)
    starts = np.frombuffer(taken.buffers()[1], np.int32)[taken.offset:]
    cuts = starts[ids.offsets.to_numpy()].astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(cuts), taken.buffers()[2]])


@lru_cache(maxsize=4)
def tokenizer(definition: str) -> ByteTokenizer:
    """The tokenizer of a definition, built once in each Python process."""
    return ByteTokenizer(definition)


def read_definition(path: str) -> str:
    """The text of a tokenizer file. Functions below take it to the executors with them."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode(text: Column | str, definition: str) -> Column:
    """A text column's token numbers, as ``array<int>``; none for an empty or missing text.

    Special tokens are recognised where a text spells them out.
    """
    def run(texts: pa.Array) -> pa.Array:
        return tokenizer(definition).encode_batch(texts)
    return F.arrow_udf(run, "array<int>")(text)


def encode_and_decode(text: Column | str, definition: str) -> Column:
    """Both at once, as a struct of ``ids`` and ``decoded``. A text that repeats within a batch is encoded only once."""
    def run(texts: pa.Array) -> pa.Array:
        tokens, each = tokenizer(definition), texts.fill_null("").dictionary_encode()
        ids = tokens.encode_batch(each.dictionary)
        return pa.StructArray.from_arrays([ids, tokens.decode_batch(ids)], ["ids", "decoded"]).take(each.indices)
    return F.arrow_udf(run, "ids array<int>, decoded string")(text)


def decode(ids: Column | str, definition: str) -> Column:
    """The text of a column of token numbers, special tokens included; empty for a missing list."""
    def run(lists: pa.Array) -> pa.Array:
        return tokenizer(definition).decode_batch(lists.fill_null([]) if lists.null_count else lists)
    return F.arrow_udf(run, "string")(ids)
