"""The operators applied to the tables of a corpus folder, with production settings."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerpulse.llm import (
    bpe, divergence, exact_dedup, languages, mixing, neighbours, quality, shards, simhash, spotsigs, warc)
from sellerpulse.session import scratch_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are within three bits."""
    return simhash.near_duplicates(_table(spark, root, "documents"), shingle=3, radius=3).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_digests(docs: DataFrame, definition: str) -> DataFrame:
    """Encodes every text, decodes the tokens again, and returns what identifies both.

    One row per document: ``doc_id``, ``n_tokens``, ``ids_sha256`` of the token
    numbers joined by commas, ``decoded_sha256`` of the decoded text.
    """
    def sha256(parts: pa.Array, end: int | None = None) -> pa.Array:
        return pa.array([hashlib.sha256(x.as_buffer()[:end] if x.as_buffer() else b"").hexdigest() for x in parts])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = bpe.tokenizer(definition)
        decimals = pa.array([b"%d," % n for n in range(len(tokens.texts))], pa.binary())
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                ids = tokens.encode_batch(part.column(1))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), ids.value_lengths().cast(pa.int64()), sha256(bpe.joined(ids, decimals), -1),
                     sha256(tokens.decode_batch(ids))], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded."""
    return token_digests(_table(spark, root, "documents"), bpe.read_definition(tokenizer_file()))


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with equal text; the newest, with the largest number, stays."""
    return exact_dedup.duplicate_groups(_table(spark, root, "documents"), keep="largest")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents."""
    return quality.score_quality(_table(spark, root, "documents"), _table(spark, root, "labels"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes."""
    return shards.size_shards(_table(spark, root, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Draws from all documents in a mix as even as reading no source more than four times allows."""
    return mixing.mix_sources(_table(spark, root, "documents"), max_repeats=4.0)


def diverging_sources(spark: SparkSession, root: str) -> DataFrame:
    """How each source differs from the others of its language, and by which words."""
    return divergence.source_divergence(_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The languages of all documents, learnt from those that aren't held out."""
    docs = _table(spark, root, "documents")
    return languages.identify_languages(docs, docs.where(~quality.held_out())).select(
        "doc_id", quality.held_out().alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages as web archive records, written to packages and read back."""
    folder = scratch_dir(spark, "web-archive")
    packages = warc.write_packages(_table(spark, root, "pages"), folder, date="2025-01-01T00:00:00Z")
    return warc.read_packages(packages).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def edited_text(text: str, following: str) -> str:
    """A text whose second half is replaced by the start of the following one."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """How well fingerprints tell half-edited texts and other documents from equal ones.

    Each document is compared with a copy whose second half comes from the next
    document, and with that next document.
    """
    def run(rows: Iterator[tuple[int, str, str]]) -> Iterator[pa.RecordBatch]:
        held, of_next = [], None
        for doc_id, text, following in rows:
            edited = edited_text(text, following).encode()
            own = of_next if of_next is not None else spotsigs.signatures(text.encode())
            changed, of_next = spotsigs.signatures(edited), spotsigs.signatures(following.encode())
            held.append({
                "doc_id": doc_id, "n_chars": len(text), "edited_sha256": hashlib.sha256(edited).hexdigest(),
                "fingerprint": spotsigs.written_form(own), "edited_fingerprint": spotsigs.written_form(changed),
                "near_edited": spotsigs.similarity(own, changed), "near_next": spotsigs.similarity(own, of_next)})
            if len(held) == 500:
                yield pa.RecordBatch.from_pylist(held)
                held = []
        if held:
            yield pa.RecordBatch.from_pylist(held)

    return neighbours.map_with_next(
        _table(spark, root, "documents"), run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                               "edited_fingerprint string, near_edited double, near_next double")
