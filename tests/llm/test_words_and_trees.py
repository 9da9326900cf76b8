"""Source divergence, language identification and the conversation tree, against plain versions of them."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from sellerpulse.llm import languages, term_counts
from sellerpulse.llm.divergence import source_divergence
from sellerpulse.llm.list_digests import list_digests
from sellerpulse.llm.prefix_tree import prefix_tree
from tests.llm.rows import SCHEMA, documents, texts

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def slow_divergence(rows: list[tuple], min_docs: int, top: int) -> set[tuple]:
    having, total, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in (tuple(x or "" for x in row) for row in rows):
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sources[lang].add(source)
        having[lang].update(set(terms))
        total[lang, source].update(terms)
    out = set()
    for lang, names in sources.items():
        kept = [t for t, n in having[lang].items() if n >= min_docs]
        counts = {s: [total[lang, s][t] for t in kept] for s in names}

        def shares(c: list[int]) -> list[int]:
            return [1 + 10**9 * (n + 1) // (sum(c) + len(kept)) for n in c]

        of, whole = {s: shares(c) for s, c in counts.items()}, shares([sum(x) for x in zip(*counts.values(), strict=True)])
        for s in names:
            pairs = [(-sum((p - q) ** 2 // q for p, q in zip(of[s], of[o], strict=True)), o.encode()) for o in names - {s}]
            terms = [(-((p - q) ** 2 // q), t.encode()) for t, n, p, q in zip(kept, counts[s], of[s], whole, strict=True)
                     if n and p > q]
            out |= {(lang, s, part, item.decode(), -value, rank) for part, found in (("pair", pairs), ("term", sorted(terms)[:top]))
                    for rank, (value, item) in enumerate(sorted(found), 1)}
    return out


@pytest.mark.parametrize("counted", [term_counts.COUNTED, 50])
def test_divergence_matches_plain_counts(spark, monkeypatch, counted):
    monkeypatch.setattr(term_counts, "COUNTED", counted)
    pick = random.Random(2)
    rows = [(i, t, pick.choice(["en", "fr", "", None]), pick.choice(["a", "b", "c", "Ä", None]), 0, "k", "x", "e")
            for i, t in texts().items()]
    rows += [(900, "", "xx", "only", 0, "k", "x", "e"), (901, None, "xx", "other", 0, "k", "x", "e")]  # a language without terms
    docs = spark.createDataFrame(rows + rows[:5], SCHEMA)
    found = [tuple(r) for r in source_divergence(docs, min_docs=3, top_terms=20).collect()]
    assert len(found) == len(set(found))
    assert set(found) == slow_divergence([(r[2], r[3], r[1]) for r in rows + rows[:5]], 3, 20)
    assert source_divergence(docs.limit(0)).count() == 0


def invented(seed: int, n: int) -> list[str]:
    """Texts of an invented language, whose words come from its own syllables."""
    own = random.Random(seed)
    syllables = ["".join(own.choices("abcdefghijklmnopqrstuvwxyzéüñ", k=2)) for _ in range(15)]
    words = ["".join(own.choices(syllables, k=own.randint(1, 4))) for _ in range(300)]
    return [" ".join(own.choices(words, k=own.randint(5, 60))) for _ in range(n)]


def test_languages_of_unseen_texts(spark):
    made = [(n * 1000 + i, t, f"l{n}", None, 0, "k", "x", "e") for n in range(4) for i, t in enumerate(invented(n, 80))]
    docs = spark.createDataFrame(made, SCHEMA)
    odd = {1: None, 2: "", 3: "12 ½ — 😀", 4: "ZZZZ", 5: made[0][1].upper(), 6: "日本語", 7: made[100][1] * 3000}
    asked = docs.where("doc_id % 2 = 1").unionByName(documents(spark, {-i: t for i, t in odd.items()}))
    found = {r.doc_id: r for r in languages.identify_languages(asked, docs.where("doc_id % 2 = 0")).collect()}
    right = [found[i].lang_pred == lang for i, _, lang, *_ in made if i % 2]
    assert sum(right) >= 0.97 * len(right)
    assert all(0 <= r.score <= 1 for r in found.values())
    assert [found[-i].lang_pred for i in (1, 2, 3)] == ["und"] * 3
    assert found[-4].lang_pred != "und" and found[-6].lang_pred != "und"
    assert found[-5].lang_pred == "l0" and found[-7].lang_pred == "l1"
    nothing = languages.identify_languages(asked, docs.limit(0)).select("lang_pred", "score").distinct().collect()
    assert [tuple(r) for r in nothing] == [("und", 0.0)]
    assert languages.identify_languages(asked.limit(0), docs).count() == 0


def test_unknown_words_use_their_longest_known_pieces():
    model = languages.Frequencies(["a"], {0: {"word": 0}, 4: {"ords": 1}, 3: {"wor": 2, "rdy": 3}, 2: {}, 1: {"z": 4}}, None)
    assert [model.of_word(w) for w in ("word", "words", "wordy", "z", "q")] == [[0], [1], [2, 3], [4], []]


def slow_tree(turns: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), Counter()
    for conv, own in turns.items():
        for depth in range(len(own) + 1):
            members[tuple(own[:depth])].append(conv)
    children.update(p[:-1] for p in members if p)
    below = {p: [q for q in members if q[:len(p)] == p] for p in members}
    return {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], sum(not children[q] for q in below[p]),
             sum((len(members[q]) - 1) * len(q[-1][1]) for q in below[p] if q), tuple(sorted(c for c in m if len(turns[c]) == len(p))))
            for p, m in members.items()}


def test_tree_matches_plain_prefixes(spark):
    # Made-up turns; many conversations begin alike.
    pick = random.Random(4)
    turns = {c: [(pick.choice(["user", "tool"]), pick.choice(["hi", "", "ünï 😀"])) for _ in range(pick.randint(0, 6))]
             for c in range(120)} | {500 + c: [("user", "same")] * 3 for c in range(60)} | {900: [("user", "hi")] * 70}
    rows = [(c, None if n == 0 else n, r or None, t or None, "x") for c, own in turns.items() for n, (r, t) in enumerate(own)]
    table = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id long, turn long, role string, text string, id string")
    silent = spark.createDataFrame([(c,) for c in turns], "conv_id long")
    nodes, ends = prefix_tree(table, silent)
    of = defaultdict(list)
    for conv, node in ends.collect():
        of[node].append(conv)
    found = [(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved, tuple(sorted(of[r.id])))
             for r in nodes.collect()]
    assert len(found) == len(set(found)) and set(found) == slow_tree(turns)
    assert [x.count() for x in prefix_tree(table.limit(0))] == [0, 0]


def test_list_digests_do_not_depend_on_ranges(spark):
    lists = {1: list(range(20_000)), 2: [7, 7, -3], 3: [10**12]}
    rows = spark.createDataFrame([(g, n) for g, all_ in lists.items() for n in all_], "g long, n long").repartition(7)
    want = {g: hashlib.sha256(",".join(map(str, sorted(all_))).encode()).hexdigest() for g, all_ in lists.items()}
    assert {r.g: r.sha256 for r in list_digests(rows).collect()} == want
    assert list_digests(rows.limit(0)).count() == 0
