"""The whole pipeline on small tables with odd rows, made up for the test."""

from __future__ import annotations

import pytest

import corpus_pipeline
from starling.llm.tables import kept
from starling.session import work_dir


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_encodes_what_its_stages_keep(spark, odd_docs, empty):
    root = work_dir(spark, "pipeline-test")
    docs = odd_docs.limit(0) if empty else odd_docs
    docs.write.parquet(f"{root}/documents.parquet")
    labels = docs.where("doc_id % 2 = 0").selectExpr("doc_id", "int(text is not null and length(text) > 40) quality", "0 toxic")
    labels.write.parquet(f"{root}/labels.parquet")
    stage = spark.read.parquet(f"{root}/documents.parquet")
    seen = []
    for name, function in corpus_pipeline.STAGES:
        stage = kept(function(spark, stage, root), "stage")
        seen.append((name, stage.count(), stage.columns))
    assert all(columns == docs.columns for _, _, columns in seen[:-1])
    assert seen[-1][1] == seen[-2][1] == corpus_pipeline.run(spark, root).count()
    good, unique, scanned, *_ = [n for _, n, _ in seen]
    assert (good == unique == 0) if empty else (docs.count() >= good > unique == scanned > 0)
