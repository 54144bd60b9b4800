"""Applying the review change feed to the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentimill.operators.merge import apply_changes, winning_changes
from sentimill.session import fresh_folder, read_table
from sentimill.sources import sinks

MERGED_COLUMNS = ("review_id", "title_code", "review", "sentiment", "rating", "last_change_id")


def merged_reviews(reviews: DataFrame, updates: DataFrame) -> DataFrame:
    """The corpus after the change feed: latest change per review wins."""
    return apply_changes(reviews, winning_changes(updates)).select(*MERGED_COLUMNS)


def write_merged(merged: DataFrame, target: str) -> DataFrame:
    """Replace ``target`` with the merged table and return it read back."""
    merged.write.mode("overwrite").parquet(target)
    return merged.sparkSession.read.parquet(target)


def change_feed_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of ``changed_at``: changes, and the median, 99th percentile and maximum arrival delay.

    Delays are ``arrived_at - changed_at`` in hours over distinct changes
    (redelivered copies count once).  The quantiles are ``percentile_approx``
    estimates (rank error about 1/10000) of values that occur; they size the
    watermark of the streaming jobs.
    """
    changes = read_table(spark, tables_dir, "review_updates").select("change_id", "changed_at", "arrived_at")
    changes = changes.dropDuplicates(["change_id"])
    delay = (F.unix_micros("arrived_at") - F.unix_micros("changed_at")) / 3_600_000_000.0
    day = F.date_from_unix_date(F.floor(F.unix_micros("changed_at") / 86_400_000_000).cast("int"))
    q = F.percentile_approx(delay, [0.5, 0.99], 10_000)
    return changes.groupBy(day.alias("change_day")).agg(
        F.count(F.lit(1)).alias("n_changes"),
        q.alias("q"),
        F.max(delay).alias("max_delay_hours"),
    ).select(
        "change_day",
        "n_changes",
        F.col("q")[0].alias("median_delay_hours"),
        F.col("q")[1].alias("p99_delay_hours"),
        "max_delay_hours",
    )


def review_upsert_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the change feed to the corpus and write the merged table."""
    merged = merged_reviews(read_table(spark, tables_dir, "reviews"), read_table(spark, tables_dir, "review_updates"))
    return write_merged(merged, f"{fresh_folder(spark, 'merged-reviews')}/reviews")


def version_history(reviews: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of every review, with the time from and until which it held.

    Version 0 is the corpus row; the changes follow by event time, ties by change id.  Identical
    copies of a change count once.  Changes are numbered within a day first and the days of a review
    are then put together, so a review changed very often does not meet in one task.
    """
    changes = updates.dropDuplicates().withColumn("day", F.floor(F.unix_micros("changed_at") / 86_400_000_000))
    in_day = Window.partitionBy("review_id", "day").orderBy("changed_at", "change_id")
    over_days = Window.partitionBy("review_id").orderBy("day")
    days = (
        changes.groupBy("review_id", "day")
        .agg(F.count(F.lit(1)).alias("n"), F.min("changed_at").alias("first_change"))
        .select(
            "review_id",
            "day",
            (F.sum("n").over(over_days) - F.col("n")).alias("earlier"),
            F.lead("first_change").over(over_days).alias("next_day_change"),
        )
    )
    deleted = F.col("op") == "delete"
    changed = (
        changes.withColumn("number", F.row_number().over(in_day))
        .withColumn("next_change", F.lead("changed_at").over(in_day))
        .join(days, ["review_id", "day"])
        .select(
            "review_id",
            (F.col("earlier") + F.col("number")).cast("int").alias("version"),
            "change_id",
            deleted.alias("is_deleted"),
            *[F.when(~deleted, F.col(c)).alias(c) for c in ("review", "sentiment", "rating")],
            F.col("changed_at").alias("valid_from"),
            F.coalesce("next_change", "next_day_change").alias("valid_to"),
        )
    )
    firsts = updates.groupBy("review_id").agg(F.min("changed_at").alias("valid_to"))
    original = reviews.select("review_id", "review", "sentiment", "rating").join(firsts, "review_id", "left").select(
        "review_id",
        F.lit(0).alias("version"),
        F.lit(None).cast("long").alias("change_id"),
        F.lit(False).alias("is_deleted"),
        "review",
        "sentiment",
        "rating",
        F.lit(None).cast("timestamp").alias("valid_from"),
        "valid_to",
    )
    return original.unionByName(changed)


def review_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every review's version history, from which the corpus of any past moment can be rebuilt."""
    history = version_history(read_table(spark, tables_dir, "reviews"), read_table(spark, tables_dir, "review_updates"))
    target = f"{fresh_folder(spark, 'review-history')}/versions"
    sinks.write_table(history, target)
    return sinks.read_complete(spark, target)


# --- reference SQL (DuckDB) of what the job returns ----------------------------------------

MERGED_REVIEWS_SQL = """
    WITH w AS (
        SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY changed_at DESC, change_id DESC) AS rn
                       FROM (SELECT DISTINCT * FROM review_updates))
        WHERE rn = 1
    )
    SELECT coalesce(r.review_id, w.review_id) AS review_id, r.title_code,
           CASE WHEN w.op IS NULL THEN r.review ELSE w.review END AS review,
           CASE WHEN w.op IS NULL THEN r.sentiment ELSE w.sentiment END AS sentiment,
           CASE WHEN w.op IS NULL THEN r.rating ELSE w.rating END AS rating,
           w.change_id AS last_change_id
    FROM reviews r FULL OUTER JOIN w ON r.review_id = w.review_id
    WHERE w.op IS NULL OR w.op <> 'delete'
"""

REVIEW_VERSIONS_SQL = """
    WITH versions AS (
        SELECT review_id, 0 AS version, NULL::BIGINT AS change_id, false AS is_deleted, review, sentiment, rating,
               NULL AS valid_from
        FROM reviews
        UNION ALL
        SELECT review_id, row_number() OVER (PARTITION BY review_id ORDER BY changed_at, change_id)::INT, change_id,
               op = 'delete', CASE WHEN op <> 'delete' THEN review END, CASE WHEN op <> 'delete' THEN sentiment END,
               CASE WHEN op <> 'delete' THEN rating END, changed_at
        FROM (SELECT DISTINCT * FROM review_updates)
    )
    SELECT *, lead(valid_from) OVER (PARTITION BY review_id ORDER BY version) AS valid_to FROM versions
"""
