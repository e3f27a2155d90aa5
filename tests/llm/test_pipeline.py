"""The whole pipeline over the small corpus tables."""

from __future__ import annotations

import os

import corpus_pipeline
from tests.conftest import data_dir


def test_pipeline_keeps_columns_and_encodes_what_is_left(spark):
    folder = os.path.join(data_dir("sf0.001"))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert set(result.columns) == {*docs.columns, "token_ids", "decoded"} - {"text"}
    left = result.join(docs.select("doc_id", "text"), "doc_id")
    assert 0 < left.count() < docs.count()
    assert left.filter("decoded <> text").count() == 0
