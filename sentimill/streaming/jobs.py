"""Structured Streaming jobs over file streams.

Every job reads a landing folder as a file stream with an explicit schema,
keeps its progress (processed files, offsets, state) in ``checkpoint`` and
writes through an exactly-once sink:

* the Parquet file sink, whose commit log makes a replayed batch invisible;
* or ``foreachBatch`` writing to a folder named after the batch id, which a
  replay of the same batch overwrites with the same rows;
* or ``foreachBatch`` updating a table that knows the last batch it holds.

No row is dropped for lateness, except by the watermarked hourly counts, whose
feature that is.  Deduplication therefore remembers one id per change or request
for good; with many ids, run with the RocksDB state store, which keeps them on
disk.  Aggregates hold one row per class value or hour.  Each ``start_*``
function returns the running ``StreamingQuery``; ``read_*`` functions read the
current result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sentimill.sources import landing
from sentimill.streaming import merged_table


def _file_stream(spark: SparkSession, source: str, schema: StructType, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _write_batch_folder(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/batch={batch_id}")


# --- running counts per raw sentiment value -------------------------------------------


def start_label_counts(
    spark: SparkSession, source: str, schema: StructType, checkpoint: str, output: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Running row counts per raw sentiment value (null is its own value).

    The aggregate lives in the checkpoint's state store; after every batch the
    complete count table (one row per value) replaces ``output``.
    """
    counts = _file_stream(spark, source, schema, files_per_batch).groupBy("sentiment").agg(
        F.count(F.lit(1)).alias("n_rows")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    return (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .start()
    )


# --- changes per event-time hour ---------------------------------------------------------


def _distinct_changes(spark: SparkSession, source: str, schema: StructType, files_per_batch: int | None) -> DataFrame:
    return _file_stream(spark, source, schema, files_per_batch).dropDuplicates(["change_id"])


def _hourly(changes: DataFrame) -> DataFrame:
    return changes.groupBy(F.window("changed_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.count(F.when(F.col("op") == "delete", 1)).alias("n_deletes"),
    ).select(F.col("w.start").alias("hour_start"), "n_changes", "n_deletes")


def start_hourly_changes(
    spark: SparkSession, source: str, schema: StructType, checkpoint: str, output: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Distinct changes and deletes per UTC hour of ``changed_at``.

    A change arriving days late still counts in its own hour: the hour
    aggregates are kept in state (one row per hour).  Redelivered copies are
    dropped by change id.
    """
    hourly = _hourly(_distinct_changes(spark, source, schema, files_per_batch))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    return (
        hourly.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .start()
    )


def start_watermarked_hourly_changes(
    spark: SparkSession, source: str, schema: StructType, checkpoint: str, output: str,
    delay: str = "24 hours", files_per_batch: int | None = None,
) -> StreamingQuery:
    """Changes per event-time hour, each hour emitted once the watermark passes its end.

    Changes whose ``changed_at`` is older than the watermark (latest event time
    seen minus ``delay``) are dropped; state for closed hours is evicted.
    """
    changes = _file_stream(spark, source, schema, files_per_batch).withWatermark("changed_at", delay)
    distinct = changes.dropDuplicatesWithinWatermark(["change_id"])
    hourly = distinct.groupBy(F.window("changed_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.count(F.when(F.col("op") == "delete", 1)).alias("n_deletes"),
    ).select(F.col("w.start").alias("hour_start"), "n_changes", "n_deletes")
    return (
        hourly.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", output)
        .start()
    )


# --- merged corpus ---------------------------------------------------------------------------


def start_review_merge(
    spark: SparkSession, source: str, schema: StructType, checkpoint: str, reviews: DataFrame, table: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Update the merged corpus at ``table`` after every batch; :func:`merged_table.read` reads it.

    The first start fills the table with ``reviews``.  Of all changes of a review the latest by event time
    wins, so batch boundaries, redelivered changes and late ones (none is dropped) do not alter the result.
    """
    merged_table.create(reviews, table)
    changes = _file_stream(spark, source, schema, files_per_batch)

    def apply(batch: DataFrame, batch_id: int) -> None:
        merged_table.apply_batch(batch, table, batch_id)

    return changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply).start()


# --- scoring --------------------------------------------------------------------------------


def start_scoring(
    spark: SparkSession, source: str, schema: StructType, pipeline, checkpoint: str, output: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Score requests as they arrive, one answer per request id even across retries.

    A request is answered however late it arrives, and its retries are dropped
    by id.  Predictions go to a Parquet file sink.
    """
    from sentimill.plans.model_jobs import PIPELINE_TEXT_COL, score_rows

    requests = _file_stream(spark, source, schema, files_per_batch)
    distinct = requests.dropDuplicates(["request_id"])
    rows = distinct.select("request_id", F.col("text").alias(PIPELINE_TEXT_COL))
    scored = score_rows(pipeline, rows)
    return (
        scored.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", output)
        .start()
    )


# --- CSV landing files ------------------------------------------------------------------------


def start_csv_landing(
    spark: SparkSession, landing_dir: str, checkpoint: str, typed_output: str, quarantine_output: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Ingest CSV files as they land: each file exactly once, records parsed as in batch.

    The file source records processed files in the checkpoint; every batch's
    'ok' records and quarantined records are written under the batch id.
    ``file_name`` is the file's path relative to ``landing_dir``.
    """
    reader = spark.readStream.format("text").options(**landing.LINE_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = landing.lines_with_blocks(reader.load(landing_dir))
    root = _strip_scheme(landing_dir.rstrip("/")) + "/"

    def ingest(batch: DataFrame, batch_id: int) -> None:
        # Spark gives paths as they stand in a URL, where a plus sign means itself.
        path = F.url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B")))
        named = batch.withColumn("file_name", F.substring_index(path, root, -1))
        parsed = landing.records(landing.numbered_lines(named)).persist()
        try:
            _write_batch_folder(parsed.where(F.col("status") == "ok"), typed_output, batch_id)
            _write_batch_folder(parsed.where(F.col("status") != "ok"), quarantine_output, batch_id)
        finally:
            parsed.unpersist()

    return lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(ingest).start()


def _strip_scheme(path: str) -> str:
    """``file:/a/b`` or ``file:///a/b`` -> ``/a/b``; other paths unchanged."""
    import re

    return re.sub(r"^file:/+", "/", path)


def read_landing(spark: SparkSession, typed_output: str, quarantine_output: str) -> DataFrame:
    """All records ingested so far (ok and quarantined), as the batch ingest returns them."""
    cols = ["file_name", "first_line", "n_fields", "review", "sentiment", "status"]
    return spark.read.parquet(typed_output).select(*cols).unionByName(spark.read.parquet(quarantine_output).select(*cols))
