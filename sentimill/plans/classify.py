"""Train-and-evaluate jobs: one classifier per feature set on a keyed split.

Every job follows the same plan:

1. prepare the rows (text and class present), clean and tokenize once;
2. fit the label dictionary on all prepared rows, so that rare classes keep
   their label in the test split;
3. split on a hash of the clean text (copies never straddle the split);
4. persist the narrow token table, fit feature state and the classifier on
   training rows only, score the test rows;
5. return a one-row metrics table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentimill.operators import labels as label_ops
from sentimill.operators import training
from sentimill.operators.corpus import prepared_rows, with_tokens
from sentimill.operators.splits import assign_split
from sentimill.plans import reference_sql as _sql
from sentimill.session import read_table


@dataclass
class LabelledCorpus:
    """Prepared rows with ``clean``, ``tokens``, ``label`` and ``split``; plus the class names.

    ``cleaning`` holds the settings the tokens were made with, so that saved pipelines use them too.
    """

    rows: DataFrame
    labels: list[str]
    id_col: str
    text_col: str
    class_col: str
    cleaning: dict = field(default_factory=dict)


def labelled_corpus(
    df: DataFrame,
    id_col: str = "review_id",
    text_col: str = "review",
    class_col: str = "sentiment",
    split_key: str = "clean",
    carried: Sequence[str] = (),
    **cleaning,
) -> LabelledCorpus:
    """Prepare, tokenize, index and split a labelled table; its columns ``carried`` stay.

    ``cleaning`` takes ``stop_words``, ``removed`` and ``replacement`` of :func:`with_tokens`.
    """
    training.require_class_column(df, class_col)
    columns = dict.fromkeys([id_col, text_col, class_col, *carried])
    rows = prepared_rows(df.select(*columns), text_col, class_col)
    rows = label_ops.cast_class_to_string(rows, class_col)
    rows = with_tokens(rows, text_col=text_col, **cleaning)
    names = label_ops.class_values(rows, class_col)
    rows = label_ops.label_indexer(names, class_col).transform(rows)
    rows = assign_split(rows, split_key)
    return LabelledCorpus(rows, names, id_col, text_col, class_col, cleaning)


@dataclass
class TrainedClassifier:
    feature_model: PipelineModel
    classifier: object
    labels: list[str]
    n_train: int
    n_test: int
    test_predictions: DataFrame
    accuracy_pct: float | None
    majority_value: str | None
    majority_pct: float | None
    cleaning: dict = field(default_factory=dict)

    def scoring_pipeline(self, text_col: str) -> PipelineModel:
        return training.scoring_pipeline(text_col, self.feature_model, self.classifier, self.labels, **self.cleaning)


def train_classifier(
    corpus: LabelledCorpus,
    feature_set: str = "tfidf",
    max_iter: int = training.DEFAULT_MAX_ITER,
    reg_param: float = training.DEFAULT_REG_PARAM,
    w2v_partitions: int | None = None,
) -> TrainedClassifier:
    """Fit features and one logistic regression on the training split; score the test split.

    The narrow token table is persisted while the estimators make their passes
    and released afterwards.
    """
    keep = [corpus.id_col, corpus.class_col, "label", "tokens", "split"]
    table = corpus.rows.select(*keep).persist()
    try:
        train = table.where(F.col("split") == "train")
        test = table.where(F.col("split") == "test")
        # Rows per (split, class) in one job: gives both split sizes and the majority baseline.
        per_class = table.groupBy("split", corpus.class_col).agg(F.count(F.lit(1)).alias("n")).collect()
        train_counts = {r[corpus.class_col]: r["n"] for r in per_class if r["split"] == "train"}
        test_counts = {r[corpus.class_col]: r["n"] for r in per_class if r["split"] == "test"}
        n_train = sum(train_counts.values())
        majority = min(train_counts, key=lambda v: (-train_counts[v], v)) if train_counts else None
        feats = training.fit_features(train, feature_set, w2v_partitions=w2v_partitions)
        model = training.logistic_regression(max_iter, reg_param).fit(feats.transform(train))
        scored = model.transform(feats.transform(test))
        stats = scored.agg(
            F.count(F.lit(1)).alias("n"), training.accuracy_row(scored).alias("acc")
        ).first()
        majority_pct = None
        if stats["n"]:
            majority_pct = 100.0 * test_counts.get(majority, 0) / stats["n"]
        predictions = scored.select(
            corpus.id_col,
            "label",
            "prediction",
            training.top_probability().alias("probability"),
        )
        return TrainedClassifier(
            feats, model, corpus.labels, n_train, stats["n"], predictions, stats["acc"], majority, majority_pct,
            corpus.cleaning,
        )
    finally:
        table.unpersist()


METRICS_SCHEMA = T.StructType(
    [
        T.StructField("n_train", T.LongType()),
        T.StructField("n_test", T.LongType()),
        T.StructField("accuracy_pct", T.DoubleType()),
    ]
)

METRICS_WITH_MAJORITY_SCHEMA = T.StructType(
    [
        T.StructField("n_train", T.LongType()),
        T.StructField("n_test", T.LongType()),
        T.StructField("majority_pct", T.DoubleType()),
        T.StructField("accuracy_pct", T.DoubleType()),
    ]
)


def metrics_frame(spark: SparkSession, result: TrainedClassifier, with_majority: bool = False) -> DataFrame:
    if with_majority:
        row = (result.n_train, result.n_test, result.majority_pct, result.accuracy_pct)
        return spark.createDataFrame([row], METRICS_WITH_MAJORITY_SCHEMA)
    return spark.createDataFrame([(result.n_train, result.n_test, result.accuracy_pct)], METRICS_SCHEMA)


# --- jobs over a folder of tables ------------------------------------------------


def lang_classifier_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict a document's language tag from its text (TF-IDF + logistic regression)."""
    docs = read_table(spark, tables_dir, "documents")
    corpus = labelled_corpus(docs, "doc_id", "text", "lang")
    return metrics_frame(spark, train_classifier(corpus, "tfidf"))


def _labelled_documents(spark: SparkSession, tables_dir: str, flag: str) -> LabelledCorpus:
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    flags = read_table(spark, tables_dir, "labels").select("doc_id", flag).where(F.col(flag).isNotNull())
    # labels holds at most one row per document and is the smaller side; the
    # join is a plain equi-join that Catalyst may broadcast by its statistics.
    joined = docs.join(flags, "doc_id")
    return labelled_corpus(joined, "doc_id", "text", flag)


def quality_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the binary quality flag of labelled documents from their text."""
    return metrics_frame(spark, train_classifier(_labelled_documents(spark, tables_dir, "quality"), "tfidf"))


def toxic_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the binary (rarely positive) toxic flag of labelled documents from their text."""
    return metrics_frame(spark, train_classifier(_labelled_documents(spark, tables_dir, "toxic"), "tfidf"))


def review_corpus(spark: SparkSession, tables_dir: str) -> LabelledCorpus:
    return labelled_corpus(read_table(spark, tables_dir, "reviews"))


def tfidf_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment classifier on TF-IDF features fitted on training rows only."""
    return metrics_frame(spark, train_classifier(review_corpus(spark, tables_dir), "tfidf"), with_majority=True)


def htf_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment classifier on raw hashed token counts."""
    return metrics_frame(spark, train_classifier(review_corpus(spark, tables_dir), "htf"), with_majority=True)


def w2v_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment classifier on min-max scaled mean word vectors fitted on training rows only."""
    return metrics_frame(spark, train_classifier(review_corpus(spark, tables_dir), "w2v"), with_majority=True)


def predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each test review with the TF-IDF classifier: predicted label and its probability."""
    result = train_classifier(review_corpus(spark, tables_dir), "tfidf")
    return result.test_predictions.select(
        "review_id", "label", "prediction", F.col("probability").cast("double")
    )


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of (actual, predicted) sentiment values of the TF-IDF classifier on the test rows."""
    result = train_classifier(review_corpus(spark, tables_dir), "tfidf")
    names = label_ops.label_names(result.labels, "prediction", "predicted")
    actual = label_ops.label_names(result.labels, "label", "actual")
    named = actual.transform(names.transform(result.test_predictions))
    return named.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("n_rows"))


def class_metrics(predictions: DataFrame, labels: list[str], class_col: str = "sentiment") -> DataFrame:
    """Per class: actual and predicted counts, correct predictions, precision, recall and F1.

    Each prediction contributes one row to its true class and one to its
    predicted class; one partially aggregated group-by adds them up.  The class
    names come from the label dictionary (one row per class).
    """
    actual = predictions.select(
        F.col("label").alias("cls"), F.lit(1).alias("a"), F.lit(0).alias("p"),
        (F.col("label") == F.col("prediction")).cast("int").alias("c"),
    )
    predicted = predictions.select(
        F.col("prediction").alias("cls"), F.lit(0).alias("a"), F.lit(1).alias("p"), F.lit(0).alias("c")
    )
    counts = actual.unionByName(predicted).groupBy("cls").agg(
        F.sum("a").cast("bigint").alias("n_actual"),
        F.sum("p").cast("bigint").alias("n_predicted"),
        F.sum("c").cast("bigint").alias("n_correct"),
    )
    spark = predictions.sparkSession
    names = spark.createDataFrame([(float(i), v) for i, v in enumerate(labels)], f"label double, {class_col} string")
    precision = F.when(F.col("n_predicted") > 0, F.col("n_correct") / F.col("n_predicted"))
    recall = F.when(F.col("n_actual") > 0, F.col("n_correct") / F.col("n_actual"))
    out = counts.join(F.broadcast(names), counts["cls"] == names["label"]).select(
        class_col, "label", "n_actual", "n_predicted", "n_correct",
        precision.alias("precision"), recall.alias("recall"),
    )
    f1 = F.when(
        (F.col("precision") + F.col("recall")) > 0,
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    )
    return out.withColumn("f1", f1)


def per_class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 per sentiment value of the TF-IDF classifier on the test rows."""
    result = train_classifier(review_corpus(spark, tables_dir), "tfidf")
    return class_metrics(result.test_predictions, result.labels)


def majority_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of always predicting the commonest training sentiment value."""
    corpus = review_corpus(spark, tables_dir).rows.select("sentiment", "split")
    majority = training.majority_value(corpus.where(F.col("split") == "train"), "sentiment")
    test = corpus.where(F.col("split") == "test")
    hit = F.col("sentiment") == F.lit(majority) if majority is not None else F.lit(False)
    stats = test.agg(F.count(F.lit(1)).alias("n_test"), F.count(F.when(hit, 1)).alias("n_hit"))
    return stats.select(
        F.lit(majority).cast("string").alias("sentiment"),
        "n_test",
        "n_hit",
        F.when(F.col("n_test") > 0, 100.0 * F.col("n_hit") / F.col("n_test")).alias("majority_pct"),
    )


def _valid_embeddings(spark: SparkSession, tables_dir: str, dims: int = 64) -> DataFrame:
    emb = read_table(spark, tables_dir, "embeddings")
    ok = (
        F.col("embedding").isNotNull()
        & (F.size("embedding") == dims)
        & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x))
    )
    return emb.where(ok)


def embedding_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify stored embedding vectors: min-max scaling fitted on training rows, then logistic regression."""
    from sentimill.operators.features import minmax_scaler

    rows = _valid_embeddings(spark, tables_dir).where(F.col("label").isNotNull())
    rows = rows.select(
        "vec_id",
        F.col("label").cast("string").alias("class"),
        array_to_vector(F.col("embedding").cast("array<double>")).alias("raw"),
    )
    names = label_ops.class_values(rows, "class")
    rows = label_ops.label_indexer(names, "class").transform(rows)
    rows = assign_split(rows, "vec_id").persist()
    try:
        train = rows.where(F.col("split") == "train")
        test = rows.where(F.col("split") == "test")
        scaler = minmax_scaler("raw", "features").fit(train)
        model = training.logistic_regression().fit(scaler.transform(train))
        scored = model.transform(scaler.transform(test))
        stats = scored.agg(F.count(F.lit(1)).alias("n"), training.accuracy_row(scored).alias("acc")).first()
        return spark.createDataFrame([(train.count(), stats["n"], stats["acc"])], METRICS_SCHEMA)
    finally:
        rows.unpersist()


# --- reference SQL (DuckDB) of what the jobs return ----------------------------------------

MAJORITY_CLASS_SHARE_SQL = f"""
    WITH p AS (SELECT sentiment, {_sql.split('clean')} AS split FROM ({_sql.PREPARED})),
    m AS (SELECT sentiment AS majority FROM p WHERE split = 'train'
          GROUP BY sentiment ORDER BY count(*) DESC, sentiment ASC LIMIT 1)
    SELECT (SELECT majority FROM m) AS sentiment, count(*)::BIGINT AS n_test,
           count(*) FILTER (WHERE sentiment = (SELECT majority FROM m))::BIGINT AS n_hit,
           CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE sentiment = (SELECT majority FROM m)) / count(*) END
               AS majority_pct
    FROM p WHERE split = 'test'
"""
