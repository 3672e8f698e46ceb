from __future__ import annotations

import os

import corpus_pipeline
from possum.llm.tables import written
from tests.conftest import data_root


def test_stages_narrow_the_corpus(spark):
    tables = os.path.join(data_root(), "sf0.001")
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    columns, before = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, tables), "stage")
        after = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns == columns and after and after <= before, name
        before = after
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert tokens.count() == docs.count()
    assert corpus_pipeline.run(spark, tables).count() == docs.count()
