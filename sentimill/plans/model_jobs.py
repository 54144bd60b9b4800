"""Tuning, comparing, saving and using sentiment classifiers.

``compare_models`` is the training half of the job: for each feature set it
tunes logistic regression by two-fold cross-validation on the training split
(feature state refitted inside each fold), refits the best setting on all
training rows, measures held-out accuracy and saves the whole scoring pipeline.
A failing feature set is recorded and does not stop the others; the job fails
afterwards if any set failed.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentimill.operators import features, training
from sentimill.operators.grid_fit import fit_settings
from sentimill.operators.splits import assign_fold
from sentimill.plans.classify import LabelledCorpus, labelled_corpus, review_corpus
from sentimill.plans.feature_build import run_concurrently
from sentimill.plans.merge_jobs import merged_reviews, write_merged
from sentimill.sources import sinks
from sentimill.session import fresh_folder, read_table

log = logging.getLogger("sentimill")

# Saved scoring pipelines read raw text from this column.
PIPELINE_TEXT_COL = "text"

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("feature_set", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("n_train", T.LongType()),
        T.StructField("n_test", T.LongType()),
        T.StructField("max_iter", T.IntegerType()),
        T.StructField("reg_param", T.DoubleType()),
        T.StructField("accuracy_pct", T.DoubleType()),
    ]
)

GRID_SCHEMA = T.StructType(
    [
        T.StructField("max_iter", T.IntegerType()),
        T.StructField("reg_param", T.DoubleType()),
        T.StructField("cv_accuracy", T.DoubleType()),
        T.StructField("is_best", T.BooleanType()),
    ]
)


class ModelComparisonFailed(RuntimeError):
    """Raised after all feature sets were attempted when at least one failed."""

    def __init__(self, results: DataFrame, failed: list[str]):
        super().__init__(f"feature sets failed: {', '.join(failed)}")
        self.results = results


@dataclass
class ComparedModel:
    feature_set: str
    path: str
    pipeline: object
    #: (label, test rows, those predicted right) per class
    per_class: list[tuple[float, int, int]]


def training_table(corpus: LabelledCorpus, n_folds: int = 2, carried: Sequence[str] = ()) -> DataFrame:
    """What models are tuned on: ids, classes, tokens, split and fold, with the corpus's columns ``carried``."""
    rows = assign_fold(corpus.rows, "clean", n_folds)
    return rows.select(corpus.id_col, corpus.class_col, "label", "tokens", "split", "fold", *carried)


def grid_search(corpus: LabelledCorpus, feature_set: str = "tfidf", w2v_partitions: int | None = None) -> list[dict]:
    """Cross-validated accuracy of every grid setting on the training split."""
    table = training_table(corpus).where(F.col("split") == "train").persist()
    try:
        return training.cross_validate(table, feature_set, w2v_partitions=w2v_partitions)
    finally:
        table.unpersist()


def compare_models(
    corpus: LabelledCorpus,
    models_root: str,
    feature_sets: Sequence[str] = training.FEATURE_SETS,
    w2v_partitions: int | None = None,
    raise_on_failure: bool = True,
    grid: Sequence[tuple[int, float]] = training.PARAM_GRID,
    n_folds: int = 2,
    vector_size: int = features.VECTOR_SIZE,
    min_count: int = features.MIN_WORD_COUNT,
    prepared: DataFrame | None = None,
) -> tuple[DataFrame, dict[str, ComparedModel]]:
    """Tune, evaluate and save one pipeline per feature set; returns the results table.

    ``grid`` lists the (max_iter, reg_param) settings to try in ``n_folds`` folds; word vectors have
    ``vector_size`` dimensions and cover words seen ``min_count`` times.  ``prepared`` passes an already
    persisted :func:`training_table` of ``n_folds``, so that its tokens are held only once.
    """
    spark = corpus.rows.sparkSession
    table = training_table(corpus, n_folds).persist() if prepared is None else prepared
    results, saved = [], {}
    try:
        train = table.where(F.col("split") == "train")
        test = table.where(F.col("split") == "test")
        n_train, n_test = train.count(), test.count()
        vectors = {
            "w2v_partitions": w2v_partitions,
            "vector_size": vector_size,
            "min_count": min_count,
        }

        def evaluate(name: str):
            try:
                tried = training.cross_validate(train, name, n_folds=n_folds, grid=grid, **vectors)
                best = next(g for g in tried if g["is_best"])
                feats = training.fit_features(train, name, **vectors)
                lr = training.logistic_regression(best["max_iter"], best["reg_param"])
                model = fit_settings(feats.transform(train), [lr])[0]
                right = F.count_if(F.col("label") == F.col("prediction"))
                scored = model.transform(feats.transform(test)).groupBy("label").agg(F.count("*"), right)
                per_class = [tuple(r) for r in scored.collect()]
                acc = 100.0 * sum(r[2] for r in per_class) / n_test if n_test else 0.0
                pipeline = training.scoring_pipeline(PIPELINE_TEXT_COL, feats, model, corpus.labels, **corpus.cleaning)
                path = f"{models_root.rstrip('/')}/{name}"
                sinks.save_model(pipeline, path)
                log.info("model %s: accuracy %.2f%%", name, acc)
                row = (name, "ok", None, n_train, n_test, best["max_iter"], best["reg_param"], acc)
                return row, ComparedModel(name, path, pipeline, per_class)
            except Exception as exc:  # one failing feature set must not stop the others
                log.error("model %s failed: %s", name, exc)
                return (name, "failed", f"{type(exc).__name__}: {exc}", n_train, n_test, None, None, None), None

        # Feature sets are independent: tune them concurrently.
        outcomes = run_concurrently(spark, [lambda n=name: evaluate(n) for name in feature_sets])
        for row, entry in outcomes:
            results.append(row)
            if entry is not None:
                saved[entry.feature_set] = entry
    finally:
        if prepared is None:
            table.unpersist()
    frame = spark.createDataFrame(results, RESULT_SCHEMA)
    failed = [r[0] for r in results if r[1] != "ok"]
    if failed and raise_on_failure:
        raise ModelComparisonFailed(frame, failed)
    return frame, saved


# --- jobs over a folder of tables -------------------------------------------------------


def grid_search_cv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-fold cross-validated accuracy of the four settings on TF-IDF features."""
    rows = grid_search(review_corpus(spark, tables_dir), "tfidf")
    return spark.createDataFrame(
        [(r["max_iter"], float(r["reg_param"]), float(r["cv_accuracy"]), r["is_best"]) for r in rows], GRID_SCHEMA
    )


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tune, evaluate and save a pipeline for each of htf, tfidf and w2v."""
    frame, _ = compare_models(review_corpus(spark, tables_dir), fresh_folder(spark, "models"))
    return frame


def model_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save each winning pipeline, reload it, and compare scores of raw test review text."""
    corpus = review_corpus(spark, tables_dir)
    _, saved = compare_models(corpus, fresh_folder(spark, "models"))
    test = corpus.rows.where(F.col("split") == "test").select(F.col("review").alias(PIPELINE_TEXT_COL)).persist()
    try:
        return spark.createDataFrame(
            [(name, *compared_scores(entry.pipeline, sinks.load_model(entry.path), test)) for name, entry in saved.items()],
            "feature_set string, n_scored bigint, n_same bigint",
        )
    finally:
        test.unpersist()


def compared_scores(first: PipelineModel, second: PipelineModel, rows: DataFrame) -> tuple[int, int]:
    """How many rows both pipelines score, and how many get the same class and probabilities from both.

    The second one scores each row where the first one's answer lies, so nothing is joined.
    """
    answer = F.struct("prediction", vector_to_array("probability").alias("probability"))
    before = first.transform(rows).select(PIPELINE_TEXT_COL, answer.alias("before"))
    both = second.transform(before).select("before", answer.alias("after"))
    return tuple(both.agg(F.count("*"), F.count_if(F.col("before") == F.col("after"))).first())


def score_rows(pipeline, rows: DataFrame, id_col: str = "request_id") -> DataFrame:
    """Score ``(id, text)`` rows with a saved pipeline: ``(id, predicted_class, probability)``.

    A null text is scored as an empty document and its outputs are then nulled,
    so the whole batch (or stream) is one projection with no union.
    """
    from sentimill.operators.training import top_probability

    missing = F.col(PIPELINE_TEXT_COL).isNull()
    prepared = rows.withColumn("_missing", missing).withColumn(
        PIPELINE_TEXT_COL, F.coalesce(F.col(PIPELINE_TEXT_COL), F.lit(""))
    )
    scored = pipeline.transform(prepared)
    return scored.select(
        id_col,
        F.when(~F.col("_missing"), F.col("predicted_class")).alias("predicted_class"),
        F.when(~F.col("_missing"), top_probability()).alias("probability"),
    )


def score_requests(pipeline, requests: DataFrame, id_col: str = "request_id", text_col: str = "text") -> DataFrame:
    """``(id, predicted_class, probability)`` of every request; null text gives nulls.

    Retries are identical copies of a request, so every row is scored where it
    lies and only the small result rows are deduplicated by id: the texts are
    never shuffled.  Rows are scored independently, so a result never depends
    on partitioning or on the other requests.
    """
    rows = requests.select(id_col, F.col(text_col).alias(PIPELINE_TEXT_COL))
    return score_rows(pipeline, rows, id_col).dropDuplicates([id_col])


def tfidf_pipeline(spark: SparkSession, tables_dir: str, models_root: str) -> str:
    """Fit (tune, evaluate, save) the tfidf pipeline on the corpus; returns its folder."""
    _, saved = compare_models(review_corpus(spark, tables_dir), models_root, feature_sets=("tfidf",))
    return saved["tfidf"].path


def scoring_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every unlabelled request with the saved tfidf pipeline and write the predictions."""
    folder = fresh_folder(spark, "scoring")
    path = tfidf_pipeline(spark, tables_dir, f"{folder}/models")
    pipeline = sinks.load_model(path)
    predictions = score_requests(pipeline, read_table(spark, tables_dir, "scoring_requests"))
    sinks.write_table(predictions, f"{folder}/predictions")
    return sinks.read_complete(spark, f"{folder}/predictions")


def promote(spark: SparkSession, registry: str, path: str) -> None:
    """Put the model saved at ``path`` to use.

    The registry only grows, by one row a promotion, so a run that fails leaves the model before it in use.
    """
    turn = F.unix_micros(F.current_timestamp())
    spark.range(1).select(turn.alias("turn"), F.lit(path).alias("path")).write.mode("append").parquet(registry)


def model_in_use(spark: SparkSession, registry: str) -> str:
    """Folder of the model promoted last."""
    return spark.read.parquet(registry).agg(F.max_by("path", "turn")).first()[0]


def changed_corpus(spark: SparkSession, tables_dir: str, root: str) -> LabelledCorpus:
    """The labelled corpus with all changes applied, stored under ``root``."""
    merged = merged_reviews(read_table(spark, tables_dir, "reviews"), read_table(spark, tables_dir, "review_updates"))
    return labelled_corpus(write_merged(merged, f"{root}/reviews"))


def retrain_and_promote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retrain on the corpus with all changes applied; promote the new model if it is no less accurate.

    Both models score the raw text of the merged corpus's test rows.  A text's split never changes,
    so neither was fitted on one of them.
    """
    root = fresh_folder(spark, "retrain")
    registry = f"{root}/in-use"
    before, saved = compare_models(review_corpus(spark, tables_dir), f"{root}/current", ("tfidf",))
    current = saved["tfidf"].path
    promote(spark, registry, current)

    corpus = changed_corpus(spark, tables_dir, root)
    after, saved = compare_models(corpus, f"{root}/candidate", ("tfidf",))
    candidate = saved["tfidf"].path

    test = corpus.rows.where(F.col("split") == "test").select(F.col("review").alias(PIPELINE_TEXT_COL), "sentiment")
    models = []
    for name, path, results in (("current", current, before), ("candidate", candidate, after)):
        right = (F.col("predicted_class") == F.col("sentiment")).cast("double")
        stats = sinks.load_model(path).transform(test).agg(F.count(F.lit(1)).alias("n"), (100 * F.avg(right)).alias("pct")).first()
        models.append((name, results.first()["n_train"], stats["n"], stats["pct"], path))
    if (models[1][3] or 0.0) >= (models[0][3] or 0.0):
        promote(spark, registry, candidate)
    in_use = model_in_use(spark, registry)
    return spark.createDataFrame(
        [(*row, path == in_use) for *row, path in models],
        "model string, n_train long, n_test long, accuracy_pct double, in_use boolean",
    )


def logreg_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit logistic regression on the TF-IDF features of the training split; export its coefficients.

    One row per class and coefficient: ``label``, ``sentiment``,
    ``feature`` (bucket; null for the intercept) and ``coefficient``.  The
    coefficient matrix is model state of size classes x buckets.
    """
    corpus = review_corpus(spark, tables_dir)
    table = corpus.rows.select("label", "tokens", "split").persist()
    try:
        train = table.where(F.col("split") == "train")
        feats = training.fit_features(train, "tfidf")
        model = training.logistic_regression().fit(feats.transform(train))
    finally:
        table.unpersist()
    matrix = model.coefficientMatrix.toArray()
    intercepts = model.interceptVector.toArray()
    rows = []
    if model.numClasses == 2 and matrix.shape[0] == 1:
        # Binomial: one coefficient row, for the class with label 1.0.
        classes = [1]
    else:
        classes = list(range(matrix.shape[0]))
    for r, cls in enumerate(classes):
        name = corpus.labels[cls] if cls < len(corpus.labels) else None
        rows.append((float(cls), name, None, float(intercepts[r])))
        for j, v in enumerate(matrix[r]):
            rows.append((float(cls), name, j, float(v)))
    return spark.createDataFrame(rows, "label double, sentiment string, feature int, coefficient double")
