"""Logistic regression training, tuning, scoring and evaluation.

Feature state (IDF weights, word vectors, scaling ranges) is always fitted on
the rows a model is trained on: inside each cross-validation fold and on the
training split for the final model, so held-out rows never leak into it.

A saved scoring pipeline holds everything needed to score raw text: the
cleaning and tokenizing SQL, the fitted feature stages, the classifier and the
label names.  Loading it needs no custom class.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentimill.functions import text
from sentimill.operators import features
from sentimill.operators.grid_fit import accuracies, fit_settings
from sentimill.operators.labels import label_names

FEATURE_SETS = ("htf", "tfidf", "w2v")
# (max_iter, reg_param) settings in search order; the first best one wins.
PARAM_GRID: tuple[tuple[int, float], ...] = ((10, 0.01), (10, 0.1), (20, 0.01), (20, 0.1))
DEFAULT_MAX_ITER = 20
DEFAULT_REG_PARAM = 0.01


def logistic_regression(
    max_iter: int = DEFAULT_MAX_ITER,
    reg_param: float = DEFAULT_REG_PARAM,
    features_col: str = "features",
    label_col: str = "label",
) -> LogisticRegression:
    """L2-penalised logistic regression; binomial for two classes, multinomial for more."""
    return LogisticRegression(
        featuresCol=features_col,
        labelCol=label_col,
        maxIter=max_iter,
        regParam=reg_param,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=True,
        family="auto",
        tol=1e-6,
    )


def feature_stages(
    feature_set: str,
    tokens_col: str = "tokens",
    features_col: str = "features",
    w2v_partitions: int = 1,
    seed: int = 42,
    vector_size: int = features.VECTOR_SIZE,
    min_count: int = features.MIN_WORD_COUNT,
) -> list:
    """Unfitted stages turning a token list into the feature vector of one feature set."""
    if feature_set == "htf":
        return [features.hashing_tf(tokens_col, features_col)]
    if feature_set == "tfidf":
        return [features.hashing_tf(tokens_col, "tf"), features.idf_estimator("tf", features_col)]
    if feature_set == "w2v":
        return [
            features.word2vec_estimator(tokens_col, "w2v", vector_size, min_count, w2v_partitions, seed),
            features.minmax_scaler("w2v", features_col),
        ]
    raise ValueError(f"unknown feature set '{feature_set}'; expected one of {FEATURE_SETS}")


def fit_features(
    train: DataFrame, feature_set: str, tokens_col: str = "tokens", w2v_partitions: int | None = None, **kwargs
) -> PipelineModel:
    """Fit the stages of one feature set; Word2Vec trains in as many parts as suit the rows, if not told."""
    if feature_set == "w2v":
        kwargs["w2v_partitions"] = w2v_partitions or features.word2vec_partitions(train, tokens_col)
    return Pipeline(stages=feature_stages(feature_set, tokens_col, **kwargs)).fit(train)


def text_stage(
    text_col: str, tokens_col: str = "tokens", stop_words: Iterable[str] | None = None, **cleaning: str
) -> SQLTransformer:
    """Cleaning and tokenizing of raw text as a saveable pipeline stage."""
    words = text.default_stop_words() if stop_words is None else list(stop_words)
    expr = text.review_tokens_sql(f"`{text_col}`", words, **cleaning)
    return SQLTransformer(statement=f"SELECT *, {expr} AS `{tokens_col}` FROM __THIS__")


def scoring_pipeline(
    text_col: str, fitted_features: PipelineModel, classifier, labels: list[str], tokens_col: str = "tokens", **cleaning
) -> PipelineModel:
    """Raw text -> tokens -> features -> class probabilities -> ``predicted_class``.

    ``cleaning`` must be what the training tokens were made with (see :func:`text_stage`).
    """
    return PipelineModel(
        stages=[text_stage(text_col, tokens_col, **cleaning), *fitted_features.stages, classifier, label_names(labels)]
    )


def top_probability(probability_col: str = "probability", prediction_col: str = "prediction") -> Column:
    """Probability of the predicted class."""
    probs = vector_to_array(F.col(probability_col), "float64")
    return F.element_at(probs, F.col(prediction_col).cast("int") + 1)


def accuracy_row(predictions: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> Column:
    """100 x share of rows whose prediction equals the label (null for no rows)."""
    return F.avg((F.col(label_col) == F.col(prediction_col)).cast("double")) * 100


def accuracy_fraction(predictions: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> float:
    value = predictions.agg(F.avg((F.col(label_col) == F.col(prediction_col)).cast("double"))).first()[0]
    return float(value) if value is not None else 0.0


def cross_validate(
    train: DataFrame,
    feature_set: str,
    fold_col: str = "fold",
    n_folds: int = 2,
    grid: Sequence[tuple[int, float]] = PARAM_GRID,
    tokens_col: str = "tokens",
    label_col: str = "label",
    parallelism: int = 4,
    **feature_kwargs,
) -> list[dict]:
    """Mean held-out accuracy of each (max_iter, reg_param) setting over the folds.

    For each fold the feature stages are fitted once on the other folds; the
    grid only varies the classifier, so refitting the features per setting
    would only repeat work.  All settings of a fold are fitted together (see
    :mod:`grid_fit`), and up to ``parallelism`` folds run at once.  Each of them
    holds its own rows, so ``parallelism`` trades memory for wall time.  Returns one dict per
    setting in grid order with ``is_best`` marking the first setting of highest mean accuracy.
    """
    from multiprocessing.pool import ThreadPool

    from pyspark.util import inheritable_thread_target

    def score(k: int) -> list[float]:
        fit_part = train.where(F.col(fold_col) != k)
        feats = fit_features(fit_part, feature_set, tokens_col, **feature_kwargs)
        settings = [logistic_regression(max_iter, reg_param, label_col=label_col) for max_iter, reg_param in grid]
        models = fit_settings(feats.transform(fit_part), settings)
        return accuracies(models, feats.transform(train.where(F.col(fold_col) == k)))

    with ThreadPool(processes=max(1, min(parallelism, n_folds))) as pool:
        totals = np.sum(pool.map(inheritable_thread_target(train.sparkSession)(score), range(n_folds)), axis=0).tolist()
    means = [t / n_folds for t in totals]
    best = max(range(len(grid)), key=lambda i: (means[i], -i))
    return [
        {"max_iter": m, "reg_param": r, "cv_accuracy": means[i], "is_best": i == best}
        for i, (m, r) in enumerate(grid)
    ]


def majority_value(train: DataFrame, class_col: str = "sentiment") -> str | None:
    """The commonest class value of the training rows, ties by ascending value."""
    row = (
        train.groupBy(class_col)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc(class_col))
        .select(class_col)
        .first()
    )
    return None if row is None else row[0]


def require_class_column(df: DataFrame, class_col: str) -> None:
    """Fail before any fitting when the table has no class column."""
    if class_col not in df.columns:
        raise ValueError(f"cannot train: class column '{class_col}' is missing from the input")
