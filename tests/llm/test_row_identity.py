"""Rows with null or repeated ids are documents like any other."""

from __future__ import annotations

import random

import corpus_pipeline
from sentimill.llm import queries

SCHEMA = "doc_id long, text string, lang string, source string"


def _prose(seed: int) -> str:
    return " ".join("".join(random.Random(f"{seed}-{i}").choices("abcdefghij", k=5)) for i in range(80))


def test_one_document_of_each_group_stays(spark):
    rows = [(None, _prose(1)), (None, _prose(2)), (None, _prose(2)), (None, _prose(3)), (5, _prose(3)), (4, _prose(3)), (7, _prose(4)), (7, _prose(4)), (7, _prose(5))]
    docs = spark.createDataFrame([(*row, "en", "site") for row in rows], SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    expected = [(None, _prose(1)), (None, _prose(2)), (4, _prose(3)), (7, _prose(4)), (7, _prose(5))]
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted((i or 0, text) for i, text in expected)


def test_every_row_gets_one_quality_verdict(spark, tmp_path):
    rows = [(None, _prose(1)), (None, "short"), (1, _prose(2)), (1, _prose(2)), (2, "short"), (2, "short")]
    spark.createDataFrame([(*row, "en", "site") for row in rows], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    verdicts = queries.quality_verdicts(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in verdicts) == [(0, False), (0, True), (1, True), (1, True), (2, False), (2, False)]
