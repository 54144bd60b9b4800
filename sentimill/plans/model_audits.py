"""Audits that score reviews with models which have not seen them.

``label_noise_scores`` looks for sentiments that the wording contradicts; ``quarterly_backtest``
replays how a model trained on the past would have done in each following quarter; ``learning_curve``
shows what more labelled reviews would bring.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.operators import labels as label_ops
from sentimill.operators import training
from sentimill.operators.corpus import prepared_corpus
from sentimill.operators.duplicates import text_key
from sentimill.operators.splits import md5_bucket
from sentimill.plans.classify import review_corpus, train_classifier
from sentimill.session import fresh_folder, read_table
from sentimill.sources import sinks


def _fit(train: DataFrame, names: list[str]) -> Callable[[DataFrame], DataFrame]:
    """A TF-IDF classifier over the classes ``names``, all of which occur in ``train``.

    The function returned adds ``probabilities``, one per class in that order, and ``predicted``.
    """
    table = label_ops.label_indexer(names).transform(train).select("label", "tokens").persist()
    try:
        features = training.fit_features(table, "tfidf")
        model = training.logistic_regression().fit(features.transform(table))
    finally:
        table.unpersist()

    def score(rows: DataFrame) -> DataFrame:
        scored = model.transform(features.transform(rows))
        classes = F.lit(names)
        return scored.select(
            *rows.columns,
            vector_to_array("probability").alias("probabilities"),
            F.get(classes, F.col("prediction").cast("int")).alias("predicted"),
        )

    return score


def _stored_corpus(spark: SparkSession, tables_dir: str, purpose: str, *extra_cols: str) -> DataFrame:
    """Prepared reviews with a digest of the clean text, cleaned once for all models."""
    rows = prepared_corpus(read_table(spark, tables_dir, "reviews"), extra_cols=extra_cols)
    path = fresh_folder(spark, purpose)
    sinks.write_table(rows.select("review_id", "sentiment", "tokens", text_key("clean").alias("text_key"), *extra_cols), path)
    return sinks.read_complete(spark, path)


def label_noise_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of each review's own sentiment under a model that never saw its text.

    The corpus is halved by text, so copies stay together, and each half is scored by the other's
    model.  A sentiment that the other half lacks gets probability zero.
    """
    corpus = _stored_corpus(spark, tables_dir, "label-noise")
    corpus = corpus.withColumn("half", md5_bucket(F.col("text_key"), "half:", 2))
    order = label_ops.class_values(corpus)
    parts = []
    for half in (0, 1):
        other = corpus.where(F.col("half") != half)
        present = set(label_ops.class_values(other))
        names = [name for name in order if name in present]
        rows = corpus.where(F.col("half") == half)
        if not names:
            # Without a second text there is no model to ask.
            parts.append(rows.select("review_id", "sentiment", F.lit(0.0).alias("own_probability"), F.lit(None).cast("string").alias("predicted")))
            continue
        own = F.get("probabilities", F.array_position(F.lit(names), F.col("sentiment")).cast("int") - 1)
        scored = _fit(other, names)(rows.select("review_id", "sentiment", "tokens"))
        parts.append(scored.select("review_id", "sentiment", F.coalesce(own, F.lit(0.0)).alias("own_probability"), "predicted"))
    return parts[0].unionByName(parts[1])


BACKTEST_SCHEMA = "quarter_start date, n_train long, n_test long, majority_pct double, accuracy_pct double"


def quarterly_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy in each UTC quarter of a model trained on all reviews posted before it.

    A review is tested in its quarter unless its text was posted in an earlier one.  Sentiments
    that no earlier review has stay in the test and count as wrong.
    """
    corpus = _stored_corpus(spark, tables_dir, "backtest", "posted_at").where(F.col("posted_at").isNotNull())
    day = F.date_from_unix_date(F.floor(F.unix_micros("posted_at") / 86_400_000_000).cast("int"))
    corpus = corpus.select("sentiment", "tokens", "text_key", F.trunc(day, "quarter").alias("quarter"))
    first = corpus.groupBy("text_key").agg(F.min("quarter").alias("first_quarter"))
    fresh = corpus.join(first, "text_key").where("quarter = first_quarter").select("sentiment", "tokens", "quarter")
    quarters = [row["quarter"] for row in fresh.select("quarter").distinct().orderBy("quarter").collect()]
    results = []
    for quarter in quarters:
        train = corpus.where(F.col("quarter") < F.lit(quarter))
        names = label_ops.class_values(train)
        if not names:
            continue
        # Classes are numbered by falling frequency, ties by value, so the first is the commonest.
        right, common = (F.coalesce(c == F.col("sentiment"), F.lit(False)).cast("int") for c in (F.col("predicted"), F.lit(names[0])))
        scored = _fit(train, names)(fresh.where(F.col("quarter") == F.lit(quarter)).select("sentiment", "tokens"))
        stats = scored.agg(F.count(F.lit(1)).alias("n"), (100 * F.avg(common)).alias("common"), (100 * F.avg(right)).alias("right")).first()
        results.append((quarter, train.count(), stats["n"], stats["common"], stats["right"]))
    return spark.createDataFrame(results, BACKTEST_SCHEMA)


TRAIN_SHARES = (5, 10, 25, 50, 100)


def learning_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test accuracy of the TF-IDF classifier trained on growing shares of the training reviews.

    A text's copies join together, and a larger share holds all of a smaller one.  Every model is
    scored on all test rows; sentiments that it never saw count as wrong.
    """
    corpus = review_corpus(spark, tables_dir)
    path = fresh_folder(spark, "learning-curve")
    joins_at = F.when(F.col("split") == "train", md5_bucket(F.col("clean"), "42:", 100, digit=9)).otherwise(-1)
    sinks.write_table(corpus.rows.select("review_id", "sentiment", "label", "tokens", "split", joins_at.alias("joins_at")), path)
    rows = sinks.read_complete(spark, path)
    sizes = rows.agg(
        F.count_if(F.col("split") == "test").alias("test"),
        *[F.count_if((F.col("split") == "train") & (F.col("joins_at") < share)).alias(str(share)) for share in TRAIN_SHARES],
    ).first()
    results = []
    for share in TRAIN_SHARES:
        accuracy = None
        if sizes[str(share)]:
            accuracy = train_classifier(replace(corpus, rows=rows.where(F.col("joins_at") < share))).accuracy_pct
        results.append((share, sizes[str(share)], sizes["test"], accuracy))
    return spark.createDataFrame(results, "train_share int, n_train long, n_test long, accuracy_pct double")
