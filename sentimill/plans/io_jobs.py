"""Ingest and sink jobs: CSV round trip, landing files, label-partitioned Parquet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.operators import labels as label_ops
from sentimill.operators.corpus import prepared_rows
from sentimill.sources import csv_io, landing, sinks
from sentimill.session import fresh_folder, read_table


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents table as CSV and read it back with its original schema."""
    docs = read_table(spark, tables_dir, "documents")
    path = f"{fresh_folder(spark, 'csv-scan')}/documents"
    csv_io.write_csv(docs, path)
    return csv_io.read_csv(spark, path, docs.schema)


def parquet_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the labelled corpus partitioned by label (twice, replacing) and read it back."""
    reviews = read_table(spark, tables_dir, "reviews").select("review_id", "review", "sentiment")
    labelled = label_ops.with_labels(prepared_rows(reviews))
    path = f"{fresh_folder(spark, 'parquet-sink')}/corpus"
    for _ in range(2):
        sinks.write_table(labelled, path, "label")
    back = sinks.read_complete(spark, path)
    return back.select("review_id", "review", "sentiment", F.col("label").cast("double").alias("label"))


def csv_landing_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the landing files into records, write ok records and a quarantine, return all records."""
    parsed = landing.records(read_table(spark, tables_dir, "review_lines"))
    folder = fresh_folder(spark, "landing")
    landing.write_ingested(parsed, f"{folder}/reviews", f"{folder}/quarantine")
    ok = spark.read.parquet(f"{folder}/reviews").select(
        "file_name", "first_line", F.lit(2).alias("n_fields"), "review", "sentiment", F.lit("ok").alias("status")
    )
    held = spark.read.parquet(f"{folder}/quarantine")
    return ok.unionByName(held.select(*ok.columns))


def landing_day() -> Column:
    """The day of a landing file: the first folder of its path named ``dt=<day>``, null without one."""
    return F.nullif(F.regexp_extract("file_name", "(?:^|/)dt=([^/]*)/", 1), F.lit(""))


def load_landing_days(lines: DataFrame, target: str) -> None:
    """Parse landing files into the records table ``target``, replacing only the days that they bring.

    The table has one folder per landing day.  A day whose files hold no record at all brings nothing
    and keeps its earlier rows.
    """
    records = landing.records(lines).withColumn("landing_day", landing_day())
    writer = records.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("landing_day").parquet(target)


def landing_day_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all landing files, load the latest day again, and count each day's files and records."""
    lines = read_table(spark, tables_dir, "review_lines")
    target = f"{fresh_folder(spark, 'landing-days')}/records"
    load_landing_days(lines, target)
    latest = lines.agg(F.max(landing_day())).first()[0]
    load_landing_days(lines.where(landing_day() == latest), target)
    # The schema keeps days as text; Spark would otherwise read the folder names as dates.
    table = spark.read.schema("file_name string, status string, landing_day string").parquet(target)
    ok = F.col("status") == "ok"
    return table.groupBy("landing_day").agg(
        F.count_distinct("file_name").alias("n_files"), F.count_if(ok).alias("n_ok"), F.count_if(~ok).alias("n_bad")
    )


# --- reference SQL (DuckDB) of what the jobs return ----------------------------------------

DOCUMENTS_AFTER_CSV_SQL = """
    SELECT doc_id, nullif(text, '') AS text, nullif(lang, '') AS lang, nullif(source, '') AS source, n_chars
    FROM documents
"""

LABELLED_CORPUS_SQL = """
    SELECT r.review_id, r.review, r.sentiment, l.label
    FROM reviews r JOIN (
        SELECT sentiment, (row_number() OVER (ORDER BY n DESC, sentiment ASC) - 1)::DOUBLE AS label
        FROM (SELECT sentiment, count(*) AS n FROM reviews
              WHERE review IS NOT NULL AND sentiment IS NOT NULL GROUP BY sentiment)
    ) l USING (sentiment)
    WHERE r.review IS NOT NULL
"""
