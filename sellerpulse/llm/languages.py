"""Language identification by words first, and by shorter and shorter pieces of words not known.

Labelled documents teach how frequent each word is in each language, and each run of up to four
letters. A text's words are scored by their log frequency per language. A word that isn't known counts
by its longest pieces of which at least one is.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerpulse.llm.term_counts import split_terms, term_counts
from sellerpulse.session import written

#: Letters in a row with the marks that belong to them.
WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
#: Lengths of pieces, in the order in which they are tried.
PIECES = (4, 3, 2, 1)
#: Terms whose scores a task remembers.
REMEMBERED = 1 << 18
UNKNOWN = "und"


def pieces(word: str, length: int) -> list[str]:
    """All pieces of a word of that length; its start and end count as a sign each if there is room for them."""
    framed = f" {word} " if length > 1 else word
    return [framed[i:i + length] for i in range(len(framed) - length + 1)]


class Frequencies(NamedTuple):
    """What is known of words (length 0) and of pieces of each length: their rows in a table of log frequencies,
    which has a column for each language and ends with a row of zeros."""

    languages: list[str]
    rows: dict[int, dict[str, int]]
    table: np.ndarray

    def of_word(self, word: str) -> list[int]:
        """The rows whose mean is the word's score; none where nothing of it is known."""
        found = self.rows[0].get(word)
        if found is not None:
            return [found]
        for length in PIECES:
            known = self.rows[length]
            some = [known[x] for x in pieces(word, length) if x in known]
            if some:
                return some
        return []


class _Scores(dict):
    """Places of terms in a table with a row for each: its scores per language and how many words it has.

    New terms only note their rows; a text's new terms are then looked up together.
    """

    def __init__(self, frequencies: Frequencies):
        super().__init__()
        self.frequencies = frequencies
        self.table = np.zeros((0, len(frequencies.languages) + 1))
        self.rows, self.weights, self.starts, self.words = [], [], [], []

    def __missing__(self, term: bytes) -> int:
        place = self[term] = len(self)
        words = WORD.findall(term.decode().lower())
        self.starts.append(len(self.rows))
        self.words.append(len(words))
        for word in words:
            some = self.frequencies.of_word(word)
            self.rows += some
            self.weights += [1 / max(len(some), 1)] * len(some)
        self.rows.append(-1)  # the row of zeros, so that no term is without
        self.weights.append(0.0)
        return place

    def _look_up(self) -> None:
        new = np.add.reduceat(self.frequencies.table[self.rows] * np.array(self.weights)[:, None], self.starts)
        end = len(self)
        if end > len(self.table):
            self.table = np.concatenate([self.table, np.zeros((max(end, 1 << 12), self.table.shape[1]))])
        self.table[end - len(new):end, :-1], self.table[end - len(new):end, -1] = new, self.words
        self.rows, self.weights, self.starts, self.words = [], [], [], []

    def of_text(self, text: bytes) -> np.ndarray:
        """The sums over a text's words."""
        if len(self) > REMEMBERED:
            self.clear()
        terms = split_terms(text)
        places = np.fromiter(map(self.__getitem__, terms), np.int64, len(terms))
        if self.starts:
            self._look_up()
        return self.table[places].sum(0)


def learn(labelled: DataFrame, words: int = 100_000, pieces_each: int = 20_000) -> Frequencies:
    """Frequencies from all rows of ``labelled`` (``lang``, ``text``).

    Known are the ``words`` words, and the ``pieces_each`` pieces of each length, that have the greatest
    share in any one language, so a small language has as many as a large one. That bounds the
    model, which every task gets; all others count as unseen.
    """
    terms = term_counts(labelled, ["lang"]).groupBy("lang", "term").agg(F.sum("n").alias("n"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[str, int], Counter] = defaultdict(Counter)
            for lang, term, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for word in WORD.findall(term.lower()):
                    found[lang, 0][word] += n
                    for length in PIECES:
                        count = found[lang, length]
                        for piece in pieces(word, length):
                            count[piece] += n
            for (lang, length), count in found.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(count)), pa.repeat(pa.scalar(length, pa.int32()), len(count)),
                     pa.array(count, pa.string()), pa.array(count.values(), pa.int64())], ["lang", "length", "part", "n"])

    counts = written(terms.mapInArrow(run, "lang string, length int, part string, n long")
                     .groupBy("length", "part", "lang").agg(F.sum("n").alias("n")), "word-parts")
    totals = {(r.lang, r.length): r.n for r in counts.groupBy("lang", "length").agg(F.sum("n").alias("n")).collect()}
    languages = sorted({lang for lang, _ in totals})
    all_of = counts.groupBy("lang", "length").agg(F.sum("n").alias("all"))
    shares = counts.join(F.broadcast(all_of), ["lang", "length"]).groupBy("length", "part").agg(
        F.max(F.col("n") / F.col("all")).alias("share"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("n"))
    # Written first, so that executors choose among all parts and the driver reads only those chosen.
    most = written(reduce(DataFrame.unionByName, [
        shares.where(F.col("length") == length).orderBy(F.desc("share"), "part").limit(pieces_each if length else words)
        for length in (0, *PIECES)]).select("length", "part", "n"), "frequent-parts")
    rows, table = {}, []
    for length in (0, *PIECES):
        found = most.where(F.col("length") == length).orderBy("part").collect()
        seen = np.array([[r.n.get(lang, 0) for lang in languages] for r in found], float).reshape(len(found), len(languages))
        total = np.array([totals.get((lang, length), 0) for lang in languages], float)
        rows[length] = {r.part: n for n, r in enumerate(found, sum(map(len, table)))}
        table.append(np.log((seen + 0.5) / (total + 0.5 * len(found) + 1)))
    return Frequencies(languages, rows, np.concatenate([*table, np.zeros((1, len(languages)))]).astype(np.float32))


def identify_languages(docs: DataFrame, labelled: DataFrame, words: int = 100_000, pieces_each: int = 20_000,
                       id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The language of every document, learnt from ``labelled``, rows with a text and its language.

    Returns ``doc_id``, ``lang_pred`` and ``score``, how likely that language is among those learnt (0 to 1).
    A text without any letter, or a missing one, has the language ``und`` and score 0, and so have all if nothing was
    learnt. Of equally likely languages the first by name counts. Rows without a language teach
    nothing, those without a number have no result; repeated rows count and come back as often as they come.
    """
    model = learn(labelled.where(F.col(lang_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")), words, pieces_each)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _Scores(model)
        for batch in batches:
            sums = np.array([scores.of_text(t.as_py() or b"") for t in batch.column(1)]).reshape(len(batch), -1)
            found = (sums[:, -1] > 0) & bool(model.languages)
            best = np.where(found, sums[:, :-1].argmax(1) if model.languages else 0, len(model.languages))
            likely = np.exp(sums[:, :-1] - sums[:, :-1].max(1, initial=-np.inf, keepdims=True)) if model.languages else sums
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([*model.languages, UNKNOWN]).take(pa.array(best)),
                 pa.array(np.where(found, 1 / likely.sum(1).clip(1), 0.0))], ["doc_id", "lang_pred", "score"])

    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"),
                                                        F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")
