"""Licences of files: found in their text, or inherited from the nearest licence file above.

Passages that identify licences are compared with every run of as many words in
a file, by the cosine of TF-IDF vectors, so a statement is found within a longer
line or across several. Word weights come from all files. A run can only reach the
threshold if it shares one of a passage's heavier words, so most files are settled by
looking their words up. It must also have the same words that tell licences and their
versions apart. An SPDX identifier is taken as it is.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerpulse.llm.license_passages import PASSAGES, TELLING
from sellerpulse.llm.words import split_words
from sellerpulse.session import written

#: An expression of licence names, as in ``SPDX-License-Identifier: Apache-2.0 OR MIT``.
IDENTIFIER = re.compile(rb"(?i)SPDX-License-Identifier:[ \t]*([(]*[a-z0-9][\w.:+-]*[)]*"
                        rb"(?:[ \t]+(?:AND|OR|WITH)[ \t]+[(]*[a-z0-9][\w.:+-]*[)]*)*)")
#: Names of licence files; license.py and the like are code.
LICENSE_FILE = (r"(?i)^(?!.*\.(c|cc|cpp|cs|css|go|h|hpp|java|js|json|jsx|kt|php|pyi?|rb|rs|scala|sh|sql|swift|tsx?|xml|ya?ml)$)"
                r"((un)?licen[cs]e|copying)([.-].*)?$")


#: Words in fewer than one of so many files weigh alike. Weights then settle as files are added, and the words to
#: look up stay few.
RAREST = 1000
#: Words that a task counts before it passes them on.
COUNTED = 1 << 18
#: Pairs of words compared at a time.
PAIRS = 1 << 22


def telling(words: Iterable[bytes]) -> frozenset[bytes]:
    """The words that tell licences, versions and variants apart."""
    return frozenset(w for w in words if w in TELLING or not w.isalpha() and any(48 <= b < 58 for b in w))


def _sums(x: np.ndarray, length: int) -> np.ndarray:
    """The sum of each run of ``length`` numbers."""
    total = np.concatenate([[0.0], np.cumsum(x)])
    return total[length:] - total[:-length]


def _closest(runs: np.ndarray, starts: np.ndarray, weight: np.ndarray, shared: np.ndarray, own: Sequence[int],
             marked: np.ndarray) -> tuple[float, int]:
    """The highest cosine of the runs at ``starts`` that have all of ``own`` and no other marked word, and where that
    run starts; 0 if there is none."""
    best = (0.0, 0)
    others = marked.copy()
    others[own] = False
    step = max(1, PAIRS // runs.shape[1] ** 2)
    for some in (starts[i:i + step] for i in range(0, len(starts), step)):
        run = runs[some]
        fits = ~others[run].any(1)
        for word in own:
            fits &= (run == word).any(1)
        run, some = run[fits], some[fits]
        if len(run):
            same = run[:, :, None] == run[:, None, :]
            scores = np.round(shared[run].sum(1) / np.sqrt((same * weight[run][:, None, :] ** 2).sum((1, 2))), 9)
            first = int(np.argmax(scores))
            best = max(best, (float(scores[first]), -int(some[first])))
    return best[0], -best[1]


class Matcher:
    """Compares texts with passages, given how many of ``files`` have each word; words not given are rare."""

    def __init__(self, passages: Mapping[str, Sequence[str]], having: Mapping[bytes, int], files: int, threshold: float):
        self.threshold, files = threshold, max(files, 1)
        self.weight = {t: math.log((2 + files) / (1 + n)) for t, n in having.items()}
        self.other = math.log((2 + files) / (1 + max(1, files / RAREST)))
        self.passages = defaultdict(set)  # by the words of which a run must have one
        self.terms = {}
        for name, text in ((name, text) for name, texts in passages.items() for text in texts):
            words = split_words(text.encode())
            vector = {t: n * self.weight.get(t, self.other) for t, n in Counter(words).items()}
            norm = math.sqrt(sum(x * x for x in vector.values()))
            vector = {t: x / norm for t, x in vector.items()}
            needed, light = set(), 0.0
            for term, x in sorted(vector.items(), key=lambda item: item[1]):
                light += x * x
                if light >= threshold ** 2:
                    needed.add(term)
            own = telling(vector)
            if own:  # the rarest of them settles most files
                needed = {max(own, key=lambda t: (vector[t], t))}
            self.terms[name, text] = (name, len(words), vector, own)
            for term in needed:
                self.passages[term].add((name, text))

    def best(self, text: bytes) -> tuple[str | None, float | None]:
        """The licence that the text's first SPDX identifier names, else the one whose passage some run of words is
        most like, if any reaches the threshold.

        Of equal scores the first place in the text counts, then the longest passage. A licence without version
        gives way to one with it that is also found, as BSD does to BSD-3-Clause.
        """
        identifier = IDENTIFIER.search(text)
        if identifier:
            return identifier[1].decode(errors="replace"), 1.0
        words = split_words(text)
        if self.passages.keys().isdisjoint(words):
            return None, None
        codes: dict[bytes, int] = {}
        at = np.array([codes.setdefault(w, len(codes)) for w in words])
        weight = np.array([self.weight.get(w, self.other) for w in codes])
        marks = telling(codes)
        marked = np.array([w in marks for w in codes])
        found, least = [], {}
        for passage in set().union(*(self.passages[w] for w in self.passages.keys() & codes.keys())):
            name, length, vector, own = self.terms[passage]
            if own <= marks:
                shared = np.zeros(len(codes))
                for word in vector.keys() & codes.keys():
                    shared[codes[word]] = vector[word] * weight[codes[word]]
                size = min(length, len(at))
                if size not in least:
                    # Repeated words only make a vector longer than this, so no run is missed.
                    least[size] = (self.threshold - 1e-6) * np.sqrt(np.maximum(_sums(weight[at] ** 2, size), 0.0))
                starts = np.flatnonzero(_sums(shared[at], size) >= least[size])
                if not len(starts):
                    continue
                runs = np.lib.stride_tricks.sliding_window_view(at, size)
                score, start = _closest(runs, starts, weight, shared, [codes[w] for w in own], marked)
                if score >= self.threshold:
                    found.append((score, -start, length, name))
        if not found:
            return None, None
        name = max(found)[-1]
        score, *_, name = max((x for x in found if x[-1].startswith(f"{name}-")), key=lambda x: (x[0], x[2], x), default=max(found))
        return name, min(score, 1.0)


def word_counts(rows: DataFrame, files: int) -> dict[bytes, int]:
    """How many of the files (``path``, binary ``text``) have each word, without the rarest words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(having.keys(), pa.binary()), pa.array(having.values(), pa.int64())],
                                              ["term", "n"])

        for batch in batches:
            for text in batch.column(1):
                having.update(set(split_words(text.as_py() or b"")))
                if len(having) > COUNTED:
                    yield counted()
                    having.clear()
        yield counted()

    found = rows.mapInArrow(count, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {bytes(r.term): r.n for r in found.where(F.col("n") > max(1, files / RAREST)).collect()}


def stated_licenses(files: DataFrame, threshold: float = 0.8,
                    passages: Mapping[str, Sequence[str]] = PASSAGES) -> DataFrame:
    """``path``, ``license`` and ``score`` for every file; null where its text names no licence."""
    rows = files.select("path", F.col("text").cast("binary").alias("text"))
    count = rows.count()
    matcher = Matcher(passages, word_counts(rows, count), count, threshold)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [matcher.best(t.as_py() or b"") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                ["path", "license", "score"])

    return rows.mapInArrow(match, "path string, license string, score double")


def scan_licenses(files: DataFrame, threshold: float = 0.8,
                  passages: Mapping[str, Sequence[str]] = PASSAGES) -> DataFrame:
    """The licence of every file.

    ``files`` has ``path`` (parts separated by ``/``) and ``text``. Returns one row per
    file: ``path``, ``license``, ``score``, and ``stated_in``: the file itself if
    its text names a licence or it is a licence file, else the licence file of the
    nearest directory at or above its own that has one. ``license`` and ``score`` are
    null if that file's text isn't recognised: a licence from further above doesn't hold
    there. All three are null where there is neither, and for a missing path unless
    the text names one. Of several licence files in a directory the best match
    counts, then the first path.
    """
    found = written(stated_licenses(files, threshold, passages)
                    .withColumn("folder", F.regexp_replace("path", r"/?[^/]*$", "")), "stated-licenses")
    is_license = F.coalesce(F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENSE_FILE), F.lit(False))
    given = (found.where(is_license).groupBy(F.col("folder").alias("above"))
             .agg(F.min(F.struct(F.coalesce(-F.col("score"), F.lit(0.0)).alias("order"), "path", "license", "score")).alias("given")))

    # Directories are joined instead of files: a large one counts once.
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(parts, F.lit(1), n), "/").alias("above")))
    own = F.col("license").isNotNull() | is_license
    folders = found.where(~own & F.col("folder").isNotNull()).select("folder").distinct()
    nearest = (folders.select("folder", F.inline(above)).join(given, "above")
               .groupBy("folder").agg(F.max_by("given", "depth").alias("given")))
    return found.join(nearest, "folder", "left").select(
        "path", F.when(own, F.col("license")).otherwise(F.col("given.license")).alias("license"),
        F.when(own, F.col("score")).otherwise(F.col("given.score")).alias("score"),
        F.when(own, F.col("path")).otherwise(F.col("given.path")).alias("stated_in"))
