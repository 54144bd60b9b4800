"""The feature-table build: prepare the labelled corpus once, write three feature tables.

Plan:

1. profile nulls of every column (one aggregate) and count raw rows;
2. keep rows with text and class, fit the label dictionary, tokenize;
3. persist the narrow ``(id, class, label, tokens)`` table, used by every fit
   and every write below, and release it at the end;
4. htf: hashed counts; tfidf: hashed counts x IDF fitted on all prepared rows;
   w2v: mean word vectors, min-max scaled per dimension;
5. write each table as Parquet partitioned by label, replacing the folder as a
   whole, plus the side tables that later jobs reuse without refitting
   (IDF weights, word vectors, dimension ranges).

A folder is only read back when the committer's ``_SUCCESS`` marker is
present, so a run stopped midway is never mistaken for a complete one, and the
rerun replaces every folder.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.operators import features
from sentimill.operators import labels as label_ops
from sentimill.operators import quality
from sentimill.operators.corpus import prepared_rows, with_tokens
from sentimill.sources import sinks

log = logging.getLogger("sentimill")

FEATURE_SETS = ("htf", "tfidf", "w2v")


@dataclass
class FeatureBuild:
    """Where a build wrote its tables, and the label dictionary it used."""

    root: str
    labels: list[str]
    tables: dict[str, str] = field(default_factory=dict)
    idf_path: str | None = None
    vectors_path: str | None = None
    ranges_path: str | None = None
    null_counts: dict[str, int] = field(default_factory=dict)
    n_raw: int = 0
    n_prepared: int = 0


def build_feature_tables(
    df: DataFrame,
    root: str,
    id_col: str = "review_id",
    text_col: str = "review",
    class_col: str = "sentiment",
    feature_sets: Sequence[str] = FEATURE_SETS,
    w2v_partitions: int | None = None,
    num_features: int = features.NUM_BUCKETS,
    prepared: tuple[DataFrame, list[str]] | None = None,
    vector_size: int = features.VECTOR_SIZE,
    min_count: int = features.MIN_WORD_COUNT,
    carried: Sequence[str] = (),
    **cleaning,
) -> FeatureBuild:
    """Write the feature tables of a labelled table under ``root``, with its columns ``carried``.

    Raises before any fitting if the class column is missing.  Word2Vec
    trains vectors of ``vector_size`` dimensions for words seen ``min_count`` times,
    in ``w2v_partitions`` partitions.  ``cleaning`` takes ``stop_words``, ``removed`` and
    ``replacement`` of :func:`with_tokens`.  ``prepared`` passes an already prepared, persisted
    ``(id, class, label, tokens)`` table and its class names, so a job that
    also trains models cleans the text only once; the caller owns its cache.
    """
    if class_col not in df.columns:
        raise ValueError(f"class column '{class_col}' is missing; cannot build labelled feature tables")
    spark = df.sparkSession

    profile, n_raw = quality.null_counts_and_rows(df)
    log.info("null counts: %s", profile)

    if prepared is None:
        rows = prepared_rows(df.select(*dict.fromkeys([id_col, text_col, class_col, *carried])), text_col, class_col)
        rows = label_ops.cast_class_to_string(rows, class_col)
        names = label_ops.class_values(rows, class_col)
        tokens = with_tokens(rows, text_col=text_col, **cleaning).select(id_col, class_col, "tokens", *carried)
        tokens = label_ops.label_indexer(names, class_col).transform(tokens).persist()
    else:
        tokens, names = prepared[0].select(id_col, class_col, "label", "tokens", *carried), prepared[1]
    build = FeatureBuild(root=root.rstrip("/"), labels=names, null_counts=profile)
    try:
        build.n_raw = n_raw
        build.n_prepared = tokens.count()
        log.info("raw rows: %d, prepared rows: %d", build.n_raw, build.n_prepared)
        keep = [id_col, class_col, "label", "features", *carried]
        tf = features.hashing_tf("tokens", "tf", num_features).transform(tokens)

        def write_htf() -> None:
            path = f"{build.root}/htf"
            sinks.write_table(tf.withColumnRenamed("tf", "features").select(*keep), path, "label")
            build.tables["htf"] = path

        def write_tfidf() -> None:
            idf_model = features.idf_estimator("tf", "features").fit(tf)
            path = f"{build.root}/tfidf"
            sinks.write_table(idf_model.transform(tf).select(*keep), path, "label")
            build.tables["tfidf"] = path
            build.idf_path = f"{build.root}/idf_weights"
            sinks.write_table(features.fitted_idf_weights(spark, idf_model), build.idf_path)

        def write_w2v() -> None:
            w2v_parts = w2v_partitions or features.word2vec_partitions(tokens)
            w2v = features.word2vec_estimator("tokens", "w2v", vector_size, min_count, w2v_parts)
            model = Pipeline(stages=[w2v, features.minmax_scaler("w2v", "features")]).fit(tokens)
            path = f"{build.root}/w2v"
            sinks.write_table(model.transform(tokens).select(*keep), path, "label")
            build.tables["w2v"] = path
            build.vectors_path = f"{build.root}/word_vectors"
            sinks.write_table(features.word_vector_table(model.stages[0]), build.vectors_path)
            scaler = model.stages[1]
            ranges = spark.createDataFrame(
                [
                    (i, float(lo), float(hi))
                    for i, (lo, hi) in enumerate(zip(scaler.originalMin.toArray(), scaler.originalMax.toArray()))
                ],
                "dim int, min_value double, max_value double",
            )
            build.ranges_path = f"{build.root}/dimension_ranges"
            sinks.write_table(ranges, build.ranges_path)

        writers = {"htf": write_htf, "tfidf": write_tfidf, "w2v": write_w2v}
        unknown = [name for name in feature_sets if name not in writers]
        if unknown:
            raise ValueError(f"unknown feature sets {unknown}; expected some of {FEATURE_SETS}")
        run_concurrently(spark, [writers[name] for name in feature_sets])
        build.tables = {name: build.tables[name] for name in feature_sets}
        return build
    finally:
        if prepared is None:
            tokens.unpersist()


def run_concurrently(spark: SparkSession, steps: list) -> list:
    """Run independent steps (each a sequence of Spark jobs) from a thread pool.

    Their jobs interleave on the cluster, as ``CrossValidator`` does for its
    parallelism.  The first failure is raised after all steps have ended.
    """
    from multiprocessing.pool import ThreadPool

    from pyspark.util import inheritable_thread_target

    if len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPool(processes=len(steps)) as pool:
        pending = [pool.apply_async(inheritable_thread_target(spark)(step)) for step in steps]
        outcomes = []
        for p in pending:
            try:
                outcomes.append((True, p.get()))
            except Exception as exc:
                outcomes.append((False, exc))
    for ok, value in outcomes:
        if not ok:
            raise value
    return [value for _, value in outcomes]


def feature_summary(spark: SparkSession, build: FeatureBuild, class_col: str = "sentiment") -> DataFrame:
    """Read the written tables back: ``(feature_set, label, sentiment, n_rows, n_dims)``."""
    parts = []
    for name, path in build.tables.items():
        table = sinks.read_complete(spark, path)
        vector = F.unwrap_udt(F.col("features"))
        # Only sparse vectors store their size.
        n_dims = F.coalesce(vector["size"], F.size(vector["values"]))
        parts.append(
            table.groupBy(F.col("label").cast("double").alias("label"), F.col(class_col).alias("sentiment")).agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.max(n_dims).cast("int").alias("n_dims"),
            ).select(F.lit(name).alias("feature_set"), "label", "sentiment", "n_rows", "n_dims")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
