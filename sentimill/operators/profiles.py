"""Corpus statistics: term frequencies, top terms, length profiles, approximate sketches.

All counts are group-bys with partial (map-side) aggregation, so a dominant
class, title or token is pre-aggregated inside each input partition before the
shuffle and never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def token_rows(df: DataFrame, tokens_col: str = "tokens", *keep: str) -> DataFrame:
    """One row per token occurrence (plus ``keep`` columns); empty lists give no rows.

    ``explode_outer`` followed by a null filter, rather than ``explode``: for a
    plain explode Catalyst infers a non-empty filter on the array and pushes it
    below the projection that computes the tokens, which would run the whole
    cleaning chain twice.
    """
    rows = df.select(*keep, F.explode_outer(tokens_col).alias("token"))
    return rows.where(F.col("token").isNotNull())


def term_frequencies(df: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """``(token, n_occurrences, n_reviews)`` over the token lists of ``df``.

    Every occurrence contributes (1, 0) and every distinct token of a row
    contributes (0, 1); both come out of one generator per row (so the token
    lists are computed once) and one partially aggregated group-by adds them
    up.  Copies of a text in several rows count once per row.
    """
    occurrences = F.transform(tokens_col, lambda t: F.struct(t.alias("token"), F.lit(1).alias("o"), F.lit(0).alias("r")))
    presence = F.transform(
        F.array_distinct(tokens_col), lambda t: F.struct(t.alias("token"), F.lit(0).alias("o"), F.lit(1).alias("r"))
    )
    rows = df.select(F.explode_outer(F.concat(occurrences, presence)).alias("e")).where(F.col("e").isNotNull())
    return rows.groupBy(F.col("e.token").alias("token")).agg(
        F.sum("e.o").cast("bigint").alias("n_occurrences"), F.sum("e.r").cast("bigint").alias("n_reviews")
    )


def token_counts(df: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """``(token, n_occurrences)`` over all token lists."""
    return token_rows(df, tokens_col).groupBy("token").agg(F.count(F.lit(1)).alias("n_occurrences"))


def top_terms_per_class(df: DataFrame, class_col: str, tokens_col: str = "tokens", k: int = 20) -> DataFrame:
    """The ``k`` most frequent tokens of each class, ties by ascending token.

    The rank filter lets Spark apply a per-partition group limit before the
    shuffle, so each class sends at most ``k`` candidates per partition.
    """
    counts = (
        token_rows(df, tokens_col, class_col)
        .groupBy(class_col, "token")
        .agg(F.count(F.lit(1)).alias("n_occurrences"))
    )
    order = Window.partitionBy(class_col).orderBy(F.desc("n_occurrences"), F.asc("token"))
    return (
        counts.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select(class_col, "rank", "token", "n_occurrences")
    )


def length_profile(df: DataFrame, class_col: str, text_col: str, tokens_col: str = "tokens") -> DataFrame:
    """Per class: rows, mean characters (code points), mean/max tokens, rows without tokens."""
    n_tokens = F.size(tokens_col)
    return df.groupBy(class_col).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.length(text_col).cast("double")).alias("avg_chars"),
        F.avg(n_tokens.cast("double")).alias("avg_tokens"),
        F.max(n_tokens).cast("bigint").alias("max_tokens"),
        F.count(F.when(n_tokens == 0, 1)).alias("n_no_tokens"),
    )


def approx_distinct_tokens(df: DataFrame, tokens_col: str = "tokens", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct tokens (relative std. error ``rsd``).

    Each partition keeps a fixed-size sketch; no token is shuffled.
    """
    return token_rows(df, tokens_col).agg(
        F.approx_count_distinct("token", rsd).cast("bigint").alias("n_terms")
    )


def approx_token_count_quantiles(
    df: DataFrame, class_col: str, tokens_col: str = "tokens", accuracy: int = 10_000
) -> DataFrame:
    """Per class, the 0.5/0.9/0.99 quantiles of the token count (rank error about 1/accuracy).

    ``percentile_approx`` returns values that occur in the data.
    """
    q = F.percentile_approx(F.size(tokens_col).cast("bigint"), [0.5, 0.9, 0.99], accuracy)
    return df.groupBy(class_col).agg(q.alias("q")).select(
        class_col,
        F.col("q")[0].cast("bigint").alias("q50"),
        F.col("q")[1].cast("bigint").alias("q90"),
        F.col("q")[2].cast("bigint").alias("q99"),
    )


def heavy_terms(df: DataFrame, tokens_col: str = "tokens", k: int = 50) -> DataFrame:
    """The ``k`` most frequent tokens with their counts, ranked (ties by ascending token).

    Counts are exact (a partially aggregated group-by), which is within any
    stated error; the top-k is a bounded ordered take, not a full sort.
    """
    counts = token_counts(df, tokens_col)
    top = counts.orderBy(F.desc("n_occurrences"), F.asc("token")).limit(k)
    order = Window.orderBy(F.desc("n_occurrences"), F.asc("token"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "token",
        F.col("n_occurrences").cast("bigint").alias("est_count"),
    )
