"""Split, fold and sample assignment jobs over the prepared reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.operators.corpus import prepared_rows
from sentimill.operators.duplicates import text_key
from sentimill.operators.splits import fold_of, keyed_sample, split_of
from sentimill.functions import text
from sentimill.plans import reference_sql as _sql
from sentimill.session import read_table


def _prepared_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews = read_table(spark, tables_dir, "reviews").select("review_id", "review", "sentiment")
    return prepared_rows(reviews).select("review_id", text.clean_text("review").alias("clean"))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'train' or 'test' for every prepared review, keyed on its clean text (about 70/30)."""
    return _prepared_clean(spark, tables_dir).select("review_id", split_of(F.col("clean")).alias("split"))


def fold_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validation fold (0 or 1) of every training review, keyed on its clean text."""
    rows = _prepared_clean(spark, tables_dir)
    train = rows.where(split_of(F.col("clean")) == "train")
    return train.select("review_id", fold_of(F.col("clean")).alias("fold"))


def split_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows with an identical clean text in training, for a text-keyed and an id-keyed split.

    One aggregate per distinct clean text (keyed by its digest) counts test rows
    and flags training rows for both splits at once; a group of many copies is
    combined per partition before the shuffle.
    """
    rows = _prepared_clean(spark, tables_dir).select(
        text_key("clean").alias("key"),
        split_of(F.col("clean")).alias("by_text"),
        split_of(F.col("review_id")).alias("by_id"),
    )
    groups = rows.groupBy("key").agg(
        F.count(F.when(F.col("by_text") == "test", 1)).alias("text_test"),
        F.max((F.col("by_text") == "train").cast("int")).alias("text_train"),
        F.count(F.when(F.col("by_id") == "test", 1)).alias("id_test"),
        F.max((F.col("by_id") == "train").cast("int")).alias("id_train"),
    )
    totals = groups.agg(
        F.sum("text_test").alias("text_n_test"),
        F.sum(F.when(F.col("text_train") == 1, F.col("text_test")).otherwise(0)).alias("text_leaked"),
        F.sum("id_test").alias("id_n_test"),
        F.sum(F.when(F.col("id_train") == 1, F.col("id_test")).otherwise(0)).alias("id_leaked"),
    )
    return totals.selectExpr(
        "stack(2, 'clean_text', text_n_test, text_leaked, 'review_id', id_n_test, id_leaked)"
        " AS (key_kind, n_test, n_leaked)"
    ).select(
        "key_kind",
        F.coalesce(F.col("n_test"), F.lit(0)).cast("bigint").alias("n_test"),
        F.coalesce(F.col("n_leaked"), F.lit(0)).cast("bigint").alias("n_leaked"),
    )


def review_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible 1% sample of prepared reviews for manual inspection."""
    reviews = read_table(spark, tables_dir, "reviews").select("review_id", "review", "sentiment")
    return keyed_sample(prepared_rows(reviews), "review_id", fraction, seed).select("review_id")


# --- reference SQL (DuckDB) of what the jobs return ----------------------------------------

TEXT_KEYED_SPLIT_SQL = f"SELECT review_id, {_sql.split('clean')} AS split FROM ({_sql.PREPARED})"

TEXT_KEYED_FOLDS_SQL = f"""
    SELECT review_id, {_sql.fold('clean')} AS fold FROM ({_sql.PREPARED}) WHERE {_sql.split('clean')} = 'train'
"""

SPLIT_LEAKAGE_SQL = f"""
    WITH p AS (SELECT review_id, clean, {_sql.split('clean')} AS by_text,
                      {_sql.split('CAST(review_id AS VARCHAR)')} AS by_id FROM ({_sql.PREPARED})),
    g AS (SELECT clean,
                 count(*) FILTER (WHERE by_text = 'test') AS text_test, bool_or(by_text = 'train') AS text_train,
                 count(*) FILTER (WHERE by_id = 'test') AS id_test, bool_or(by_id = 'train') AS id_train
          FROM p GROUP BY clean)
    SELECT 'clean_text' AS key_kind, coalesce(sum(text_test), 0)::BIGINT AS n_test,
           coalesce(sum(text_test) FILTER (WHERE text_train), 0)::BIGINT AS n_leaked FROM g
    UNION ALL
    SELECT 'review_id', coalesce(sum(id_test), 0)::BIGINT, coalesce(sum(id_test) FILTER (WHERE id_train), 0)::BIGINT FROM g
"""
