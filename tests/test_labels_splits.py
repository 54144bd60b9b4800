"""Label dictionary, keyed splits, folds, samples and null handling on small rows."""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import functions as F

from sentimill.operators import labels
from sentimill.operators.splits import assign_fold, assign_split, keyed_sample


def test_label_order_by_count_then_code_point(spark):
    df = spark.createDataFrame([("pos",), ("neg",), ("z",), ("z",), (None,)], "s string")
    got = {r.s: r.label for r in labels.label_dictionary(df, "s").collect()}
    assert got == {"z": 0.0, "neg": 1.0, "pos": 2.0}
    nums = spark.createDataFrame([("2",), ("10",)], "s string")
    assert labels.class_values(nums, "s") == ["10", "2"]


def test_any_number_of_classes_is_labelled(spark, monkeypatch):
    monkeypatch.setattr(labels, "MAX_CLASSES", 100)
    values = spark.range(5000).select(F.concat(F.lit("c"), F.col("id") % 1700).alias("s"))
    dictionary = {r.s: (r.label, r.n_rows) for r in labels.label_dictionary(values, "s").collect()}
    order = sorted(dictionary, key=lambda s: (-dictionary[s][1], s))
    assert [dictionary[s][0] for s in order] == list(map(float, range(1700)))
    labelled = labels.with_labels(values.repartition(7), "s")
    assert labelled.count() == 5000 and labelled.where("s = 'c5'").first().label == dictionary["c5"][0]
    assert labels.label_dictionary(values.limit(0), "s").count() == 0


def test_keyed_split_rule(spark):
    keys = spark.range(1000).select(F.col("id").cast("string").alias("k"))
    split = assign_split(keys, "k")
    expected = sum(1 for i in range(1000) if int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 100 < 70)
    assert split.where("split = 'train'").count() == expected == 700


def test_split_independent_of_partitioning_and_other_rows(spark):
    keys = spark.range(500).select(F.col("id").cast("string").alias("k"))
    a = {r.k: (r.split, r.fold) for r in assign_fold(assign_split(keys.repartition(7), "k"), "k").collect()}
    b = {r.k: (r.split, r.fold) for r in assign_fold(assign_split(keys.where("id % 3 = 0").coalesce(1), "k"), "k").collect()}
    assert all(a[k] == v for k, v in b.items())
    folds = [v[1] for v in a.values()]
    assert 200 < sum(folds) < 300


def test_sample_is_stable(spark):
    ids = spark.range(20000).select(F.col("id").alias("review_id"))
    a = {r.review_id for r in keyed_sample(ids.repartition(5), "review_id", 0.01).collect()}
    b = {r.review_id for r in keyed_sample(ids.where("review_id % 2 = 0"), "review_id", 0.01).collect()}
    assert b == {i for i in a if i % 2 == 0}
    n = 20000
    assert abs(len(a) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
