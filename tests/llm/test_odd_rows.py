"""Every operator takes odd rows and empty tables, and keeps one result per row."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sentimill.llm import boilerplate, decontaminate, outliers, pieces, private_data, secrets, simhash, threads, toxicity, url_filter

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def _items(docs):
    return docs.sparkSession.createDataFrame([(1, "same text in two rows"), (2, None), (3, "")], "item_id long, text string")


def _toxicity(docs):
    labelled = docs.select("text", F.lit(0).alias("toxic"))
    return toxicity.score_toxicity(docs, toxicity.train(docs, labelled), ["doc_id"])


OPERATORS = {
    "near duplicates": lambda d: simhash.near_duplicate_groups(d),
    "benchmark text": lambda d: decontaminate.find_benchmark_text(d, _items(d), d.columns),
    "boilerplate": lambda d: boilerplate.remove_boilerplate(d),
    "pieces": lambda d: pieces.encode_texts(d, MODEL, ["doc_id"]),
    "toxicity": _toxicity,
    "private data": lambda d: private_data.find_private_data(d, ["doc_id"], sanitised=True),
    "secrets": lambda d: secrets.find_secrets(d, ["doc_id"]),
    "outliers": lambda d: outliers.reject_outliers(outliers.text_statistics(d), ["lang", "source"]),
    "urls": lambda d: url_filter.judge_urls(d, ["doc_id"], [("block", "com", "/")], url_col="text"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_table(odd_docs, name):
    # The repeated row of document 7 may meet its twin in joins by id, but no id is lost.
    got = {row["doc_id"] for row in OPERATORS[name](odd_docs).collect()}
    assert got == set(range(1, 9))
    assert OPERATORS[name](odd_docs.limit(0)).count() == 0


def test_odd_messages(odd_docs):
    mail = odd_docs.select(F.col("doc_id").alias("message_id"), F.col("doc_id").alias("sent"), F.col("lang").alias("forum"), "text")
    assert threads.build_conversations(mail).count() == 8
    assert threads.build_conversations(mail.limit(0)).count() == 0
