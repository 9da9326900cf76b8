from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sellerpulse.llm import bpe, exact_dedup, mixing, neighbours, quality, queries, shards, simhash, spotsigs
from tests.llm.rows import documents, texts


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark).cache()


@pytest.fixture(scope="module")
def none(spark):
    return documents(spark, {1: "x"}).limit(0)


def slow_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def slow_components(prints: dict[int, int], radius: int) -> dict[int, int]:
    left, out = set(prints), {}
    while left:
        first = min(left)
        group, edge = {first}, [first]
        while edge:
            x = edge.pop()
            near = {y for y in left - group if (prints[x] ^ prints[y]).bit_count() <= radius}
            group |= near
            edge += near
        out |= dict.fromkeys(group, first)
        left -= group
    return out


@pytest.mark.parametrize("cell_rows", [1 << 16, 8])
def test_near_duplicates_match_all_pairs(docs, cell_rows):
    prints = {i: slow_fingerprint(t) for i, t in texts().items()}
    found = simhash.near_duplicates(docs, cell_rows=cell_rows).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == slow_components(prints, 3)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
def test_blocks_find_every_close_pair(radius):
    pick = np.random.default_rng(radius)
    prints = pick.integers(0, 1 << 63, 700, dtype=np.uint64)
    for i in range(0, 600, 3):  # neighbours at up to six bits
        prints[i + 1] = prints[i] ^ np.uint64(sum(1 << int(b) for b in pick.choice(64, i % 7, replace=False)))
    want = {(i, j) for i in range(700) for j in range(i + 1, 700) if int(prints[i] ^ prints[j]).bit_count() <= radius}
    got = [simhash.within(prints, start, min(start + 128, 700), radius) for start in range(0, 700, 128)]
    assert {(int(i), int(j)) for a, b in got for i, j in zip(a, b, strict=True)} == want


def test_a_chain_is_one_component(spark):
    chain = [(n, n + 1) for n in range(200)] + [(500, 501), (501, 501), (501, 500)]
    found = simhash.connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {n: 0 for n in range(1, 201)} | {501: 500}


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_groups(docs, keep):
    groups = defaultdict(list)
    for i, t in texts().items():
        groups[t or ""].append(i)
    best = {"smallest": min, "largest": max}[keep]
    want = {(i, best(ids), len(ids), i == best(ids), hashlib.sha256(t.encode()).hexdigest())
            for t, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact_dedup.duplicate_groups(docs.repartition(5), keep).collect()} == want


def test_copies_that_span_ranges(spark):
    copies = documents(spark, {n: "same text" if n % 3 else f"text {n}" for n in range(3000)})
    found = exact_dedup.duplicate_groups(copies).where("text_sha256 = sha2('same text', 256)")
    assert [tuple(r) for r in found.select("keep_id", "group_size").distinct().collect()] == [(1, 2000)]
    assert found.where("kept").count() == 1
    assert exact_dedup.drop_duplicates(copies).columns == copies.columns


def test_normalised_texts(spark):
    found = exact_dedup.duplicate_groups(documents(spark, {1: "A b", 2: "a B", 3: "c"}), normalise=F.lower)
    assert {r.doc_id: r.keep_id for r in found.collect()} == {1: 1, 2: 1, 3: 3}


@pytest.fixture(scope="module")
def definition():
    return bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_tokens_match_the_reference_tokenizer(docs, definition):
    reference = Tokenizer.from_str(definition)
    found = docs.select("doc_id", bpe.encode("text", definition).alias("ids"))
    for r in found.select("*", bpe.decode("ids", definition).alias("decoded")).collect():
        text = texts()[r.doc_id] or ""
        assert (r.ids, r.decoded) == (reference.encode(text, add_special_tokens=False).ids, text)


def test_tokens_of_random_bytes_and_cut_signs(definition):
    reference, own, pick = Tokenizer.from_str(definition), bpe.tokenizer(definition), np.random.default_rng(3)
    for n in range(400):
        low, high = [(32, 127), (97, 101), (160, 600), (0x4E00, 0x4F00)][n % 4]
        text = "".join(map(chr, pick.integers(low, high, 60)))
        ids = np.frombuffer(own._encode(text), np.int32).tolist()
        assert ids == reference.encode(text, add_special_tokens=False).ids
        lists = bpe.pa.array([ids[1:-1], [], ids], bpe.pa.list_(bpe.pa.int32()))
        assert own.decode_batch(lists).to_pylist() == [reference.decode(x, skip_special_tokens=False) for x in lists.to_pylist()]


def test_quality_on_held_out_labels(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    known = queries.document_quality(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").where("held_out")
    right = known.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert known.count() > 50 and right > 0.95


def test_quality_without_enough_labels(spark, docs):
    for labels, score in (([], 1.0), ([(1, 0), (3, 0), (1, None)], 0.0)):
        found = quality.score_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert {r.score for r in found.collect()} == {score}


def test_shards_are_even_and_keep_copies_together(spark, docs):
    found = shards.size_shards(docs, 7).collect()
    assert {(r.doc_id, r.size, r.text_crc32) for r in found} == {
        (i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in texts().items()}
    for shard in range(7):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    many = shards.size_shards(documents(spark, {n: "hot " * 50 if n % 3 == 0 else f"{n} " * (n % 50) for n in range(3000)}), 8).collect()
    sizes = Counter()
    for r in many:
        sizes[r.shard] += r.size
    assert len(sizes) == 8 and max(sizes.values()) < 1.05 * min(sizes.values())


def test_shards_stay_even_with_groups_about_as_large_as_one(spark):
    """Three groups of copies take just under an even share of ten each, a fourth just over."""
    sizes = {"a": 94, "b": 97, "c": 99, "d": 104}
    rows = {k * 1000 + n: letter * 984 for k, (letter, count) in enumerate(sizes.items()) for n in range(count)}
    rows |= {9000 + n: f"{n:04d}" * 246 for n in range(606)}
    found = Counter()
    for r in shards.size_shards(documents(spark, rows), 10).collect():
        found[r.shard] += r.size
    even = sum(found.values()) / 10
    assert len(found) == 10 and all(abs(x - even) <= 0.05 * even for x in found.values())


def test_token_digests_are_those_of_the_tokenizers_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for r in queries.token_digests(docs, bpe.read_definition(path)).collect():
        ids = library.encode(texts()[r.doc_id] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())


def test_fingerprints_of_edited_and_following_texts(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in queries.document_fingerprints(spark, str(tmp_path)).collect()}
    order = sorted(texts(), reverse=True)
    assert sorted(found, reverse=True) == order
    for i, following in zip(order, [*order[1:], order[0]], strict=True):
        r, text, then = found[i], texts()[i] or "", texts()[following] or ""
        edited = text[:len(text) - len(text) // 2] + then[:len(text) // 2]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        sets = [set(spotsigs.signatures(x.encode()).tolist()) for x in (text, edited, then)]
        assert r.near_edited == pytest.approx(len(sets[0] & sets[1]) / len(sets[0] | sets[1]))
        assert r.near_next == pytest.approx(len(sets[0] & sets[2]) / len(sets[0] | sets[2]))


def test_mix_meets_its_limits(spark):
    rows = {n: "w " * (1 + n % 7) for n in range(900)}
    docs = documents(spark, rows)
    drawn = mixing.mix_sources(docs, max_repeats=2.0, parts=4, block_tokens=200)
    each = {r.doc_id: r.n for r in drawn.groupBy("doc_id").agg(F.count("*").alias("n")).collect()}
    assert set(each) == set(rows) and set(each.values()) == {1, 2}
    tokens = drawn.groupBy("source").agg(F.sum("tokens").alias("n"), F.first("weight").alias("weight")).collect()
    total = sum(r.n for r in tokens)
    assert all(abs(r.n / total - r.weight) < 0.02 for r in tokens)
    parts = [r.n for r in drawn.groupBy("part").agg(F.sum("tokens").alias("n")).collect()]
    assert len(parts) == 4 and max(parts) < 1.1 * min(parts)


@pytest.mark.parametrize("words", [(7, 2), (10, 3)])
def test_mix_keeps_texts_without_words(spark, words):
    """The larger source is read once, which rounding could make a little less."""
    rows = [(0, "w " * words[0], "large"), (1, "w " * words[1], "small"), *((n, "", "large") for n in range(2, 40))]
    drawn = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_repeats=None)
    assert Counter(r.doc_id for r in drawn.where("source = 'large'").collect()) == Counter({0, *range(2, 40)})


def test_mix_reaches_a_target_entropy(spark):
    shares = spark.createDataFrame([(x,) for x in (0.7, 0.2, 0.07, 0.03)], "share double")
    exponent = mixing.find_exponent(shares, 0.9, None)
    power = np.array([0.7, 0.2, 0.07, 0.03]) ** exponent
    weights = power / power.sum()
    assert abs(-(weights * np.log(weights)).sum() / np.log(4) - 0.9) < 1e-4


def test_documents_meet_the_next_one(spark, docs):
    order = sorted(texts(), reverse=True)
    want = {(i, texts()[i] or "", texts()[j] or "") for i, j in zip(order, [*order[1:], order[0]], strict=True)}

    def run(rows):
        for i, text, following in rows:
            yield bpe.pa.RecordBatch.from_pydict({"i": [i], "text": [text], "following": [following]})

    schema = "i long, text string, following string"
    assert {tuple(r) for r in neighbours.map_with_next(docs, run, schema).collect()} == want
    assert [tuple(r) for r in neighbours.map_with_next(documents(spark, {5: "x"}), run, schema).collect()] == [(5, "x", "x")]


def test_similar_documents_match_all_pairs(docs):
    sets = {i: spotsigs.signatures((t or "").encode()) for i, t in texts().items()}
    first = {}
    for i in sorted(sets):
        first.setdefault(sets[i].tobytes(), i)
    pairs, members = spotsigs.similar_documents(docs, 0.8)
    assert {r.doc_id: r.representative for r in members.collect()} == {i: first[s.tobytes()] for i, s in sets.items()}
    own = sorted(first.values())
    assert {(r.a, r.b) for r in pairs.collect()} == {
        (a, b) for a in own for b in own if a < b and spotsigs.similarity(sets[a], sets[b], 0.8)}


def test_empty_tables(spark, none):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for found in (simhash.near_duplicates(none), simhash.drop_near_duplicates(none), exact_dedup.duplicate_groups(none),
                  exact_dedup.drop_duplicates(none), quality.keep_good(none, labels), shards.size_shards(none),
                  mixing.mixed_documents(none), spotsigs.signature_sets(none)):
        assert found.count() == 0


def test_repeated_and_unnumbered_rows(spark, docs):
    odd = docs.where("doc_id < 5").unionByName(docs.where("doc_id < 3")).unionByName(
        docs.where("doc_id = 1").withColumn("doc_id", F.lit(None).cast("long")))
    for found in (simhash.near_duplicates(odd), exact_dedup.duplicate_groups(odd), shards.size_shards(odd, 2),
                  mixing.mix_sources(odd, max_repeats=1.0), mixing.mixed_documents(odd, 1.0)):
        assert Counter(r.doc_id for r in found.collect()) == {0: 2, 1: 2, 2: 2, 3: 1, 4: 1}
