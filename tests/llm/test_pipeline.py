"""The corpus pipeline end to end on the small tables."""

from __future__ import annotations

import corpus_pipeline
from revlens.llm.storage import scratch, written


def test_stages_keep_the_columns_and_drop_what_they_should(spark, root_mid):
    docs = spark.read.parquet(f"{root_mid}/documents.parquet")
    columns, before, folder = docs.columns, docs.count(), scratch(docs, "test")
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        docs = written(stage(spark, docs, root_mid), f"{folder}/{i}")
        if i < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
            assert 0.5 * before < docs.count() <= before
            before = docs.count()
    assert docs.select("doc_id").distinct().count() == before
