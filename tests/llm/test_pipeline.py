from __future__ import annotations

import pytest

import corpus_pipeline
from sellerpulse.llm import exact_dedup, simhash
from sellerpulse.session import scratch_dir
from tests.llm.rows import documents, texts


@pytest.mark.parametrize("rows", [texts(), {}])
def test_each_stage_takes_odd_rows_and_keeps_columns(spark, rows):
    """Without labels nothing is rejected, so every text stays once, near copies aside."""
    folder = scratch_dir(spark, "pipeline-test")
    docs = documents(spark, rows or {1: "x"}).limit(len(rows))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns, name
    found = corpus_pipeline.run(spark, folder).collect()
    single = exact_dedup.drop_duplicates(docs, keep="largest")
    want = {r.doc_id for r in simhash.drop_near_duplicates(single).select("doc_id").collect()}
    assert {r.doc_id for r in found} == want
    assert all(r.decoded == (rows[r.doc_id] or "") and bool(r.ids) == bool(r.decoded) for r in found)
