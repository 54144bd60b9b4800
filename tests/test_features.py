"""Hashing, IDF, word/document vectors and scaling against brute-force versions."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from sentimill.operators import features
from sentimill.plans import feature_jobs, text_jobs


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 x86 32-bit, as a signed int (plain Python, for checking)."""
    c1, c2, h = 0xCC9E2D51, 0x1B873593, seed & 0xFFFFFFFF
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    k = 0
    tail = data[n:]
    for j in reversed(range(len(tail))):
        k = (k << 8) | tail[j]
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def bucket(term: str, n: int = 4096) -> int:
    return murmur3_32(term.encode("utf-8")) % n


def test_known_buckets(spark):
    known = {"good": 2840, "bad": 2020, "movie": 1327, "great": 3822, "terrible": 1884, "a": 611, "10": 1969}
    df = spark.createDataFrame([(t,) for t in known], "token string")
    got = {r.token: r.bucket for r in features.term_buckets(df).collect()}
    assert got == known
    assert all(bucket(t) == b for t, b in known.items())


def test_hashed_counts_match_python(spark, data_dir):
    tables = f"{data_dir}/odd"
    counts = {(r.review_id, r.bucket): r["count"] for r in feature_jobs.hashed_tf(spark, tables).collect()}
    expected = Counter()
    for r in text_jobs.review_token_lists(spark, tables).collect():
        for t in r.tokens:
            expected[(r.review_id, bucket(t))] += 1
    assert counts == dict(expected)


def test_tf_idf_small(spark):
    docs = spark.createDataFrame(
        [(1, ["good", "good", "movie"]), (2, ["bad", "movie"]), (3, ["movie"])], "id int, tokens array<string>"
    )
    counts = features.hashed_counts(docs, "id")
    weights = features.weighted_counts(counts, features.idf_weights(counts, docs.count()))
    got = {(r.id, r.bucket): round(r.weight, 4) for r in weights.collect()}
    assert got == {(1, 1327): 0.0, (1, 2840): 1.3863, (2, 1327): 0.0, (2, 2020): 0.6931, (3, 1327): 0.0}


def test_idf_weights_cover_every_bucket(spark, data_dir):
    rows = feature_jobs.idf_weights(spark, f"{data_dir}/odd").collect()
    assert sorted(r.bucket for r in rows) == list(range(4096))
    n_docs = spark.read.parquet(f"{data_dir}/odd/reviews.parquet").where("review IS NOT NULL AND sentiment IS NOT NULL").count()
    for r in rows:
        assert math.isclose(r.idf, math.log((n_docs + 1) / (r.df + 1)), rel_tol=1e-12)
        assert (r.idf == 0.0) == (r.df == n_docs)


def test_document_vectors_formula(spark):
    tokens = spark.createDataFrame(
        [(1, ["a"]), (2, ["a", "zz"]), (3, ["zz"]), (4, []), (5, ["a", "b", "a"])], "id int, tokens array<string>"
    )
    vectors = spark.createDataFrame([("a", [1.0, 2.0]), ("b", [3.0, -1.0])], "word string, vector array<double>")
    got = {(r.id, r.dim): r.value for r in features.document_vectors(tokens, vectors, "id", vector_size=2).collect()}
    assert got[(1, 0)] == 1.0 and got[(1, 1)] == 2.0
    assert got[(2, 0)] == 0.5 and got[(2, 1)] == 1.0
    assert got[(3, 0)] == 0.0 and got[(4, 1)] == 0.0
    assert got[(5, 0)] == pytest.approx(5.0 / 3) and got[(5, 1)] == pytest.approx(3.0 / 3)


def test_document_vectors_move_only_sums(spark):
    tokens = spark.createDataFrame([(1, ["a"]), (2, ["a", "b"])], "id int, tokens array<string>")
    vectors = spark.createDataFrame([("a", [1.0, 2.0]), ("b", [3.0, -1.0])], "word string, vector array<double>")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As for a vocabulary too large for the planner to broadcast by itself.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = features.document_vectors(tokens, vectors, "id", vector_size=2)
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan
    assert "ObjectHashAggregate" not in plan and "SortAggregate" not in plan


def test_word_counts_of_long_and_odd_lists(spark):
    lists = [["b", "a", "b", None], [], None, [""], [f"w{i * i % 97}" for i in range(20_000)]]
    df = spark.createDataFrame([(tokens,) for tokens in lists], "tokens array<string>")
    got = [{w.word: w.n for w in r.c} for r in df.select(features.word_counts("tokens").alias("c")).collect()]
    assert got == [Counter(t for t in tokens or [] if t is not None) for tokens in lists]


def test_written_idf_table_is_that_of_the_model(spark):
    docs = spark.createDataFrame([(1, ["good", "good"]), (2, ["bad"]), (3, [])], "id int, tokens array<string>")
    tf = features.hashing_tf("tokens", "tf").transform(docs)
    fitted = features.fitted_idf_weights(spark, features.idf_estimator("tf", "features").fit(tf))
    counted = features.idf_weights(features.hashed_counts(docs, "id"), 3)
    assert sorted(fitted.collect()) == [(b, df, pytest.approx(idf)) for b, df, idf in sorted(counted.collect())]


def test_doc_vectors_agree_with_word2vec_transform(spark, data_dir):
    tokens = feature_jobs._prepared_tokens(spark, f"{data_dir}/sf0.001")
    model = features.fit_word_vectors(tokens)
    ours = features.document_vectors(tokens, features.word_vector_table(model), "review_id")
    by_id = {}
    for r in ours.collect():
        by_id.setdefault(r.review_id, {})[r.dim] = r.value
    from pyspark.ml.functions import vector_to_array

    theirs = model.transform(tokens).select("review_id", vector_to_array("w2v").alias("v")).collect()
    for r in theirs:
        np.testing.assert_allclose([by_id[r.review_id][d] for d in range(100)], r.v, rtol=1e-5, atol=1e-7)


def test_word_vectors_are_trained_on_kept_tokens(spark, tmp_path, monkeypatch):
    kept, fit = [], features.fit_word_vectors

    def watched(tokens, **options):
        kept.append(tokens.is_cached)
        return fit(tokens, **options)

    monkeypatch.setattr(features, "fit_word_vectors", watched)
    tokens = spark.createDataFrame([(["a", "b"] * 10,)], "tokens array<string>")
    assert feature_jobs._write_word_vectors(spark, tokens, str(tmp_path)).count() == 2
    assert kept == [True]


def test_large_corpora_are_trained_on_all_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    tokens = spark.range(cores + 1).selectExpr(f"array_repeat('a', {features.TOKENS_PER_PARTITION}) AS tokens")
    assert features.word2vec_partitions(tokens) == max(cores, features.WORD2VEC_PARTITIONS)
    assert features.word2vec_partitions(tokens.limit(1)) == features.WORD2VEC_PARTITIONS
    assert features.word2vec_partitions(tokens.limit(0)) == features.WORD2VEC_PARTITIONS


def test_word_vectors_need_frequent_words(spark):
    tokens = spark.createDataFrame([(["a", "b"],)], "tokens array<string>")
    with pytest.raises(Exception):
        features.fit_word_vectors(tokens, min_count=50)


def test_scaling_small(spark):
    values = spark.createDataFrame(
        [(1, 0, 1.0), (1, 1, 5.0), (2, 0, 3.0), (2, 1, 5.0), (3, 0, 2.0), (3, 1, 5.0)], "id int, dim int, value double"
    )
    ranges = features.dimension_ranges(values)
    got = {(r.id, r.dim): r.value for r in features.scale_by_ranges(values, ranges).collect()}
    assert got == {(1, 0): 0.0, (1, 1): 0.5, (2, 0): 1.0, (2, 1): 0.5, (3, 0): 0.5, (3, 1): 0.5}
    unseen = spark.createDataFrame([(9, 0, 5.0), (9, 1, 9.0)], "id int, dim int, value double")
    got = {r.dim: r.value for r in features.scale_by_ranges(unseen, ranges).collect()}
    assert got == {0: 2.0, 1: 0.5}


def test_merged_build_applies_the_changes_once(spark, data_dir, monkeypatch):
    from sentimill.plans import feature_jobs

    seen = []
    monkeypatch.setattr(feature_jobs, "build_feature_tables", lambda df, root: seen.append(df))
    monkeypatch.setattr(feature_jobs, "feature_summary", lambda spark, build: None)
    feature_jobs.merged_feature_build(spark, f"{data_dir}/sf0.001")
    assert "Join" not in seen[0]._jdf.queryExecution().optimizedPlan().toString()
