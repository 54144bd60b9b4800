"""The merged review corpus as a table that batches of changes keep current.

Rows lie in buckets by a hash of their review.  A batch of changes rewrites only the buckets of the reviews
it names, into a new folder.  Then the list of which folder holds which bucket is replaced in one step,
so readers see all of a batch or nothing of it, and a batch that was stopped halfway is simply done again.

Every row keeps its latest change, and deleted reviews stay as rows marked so: a change that arrives late can
then be told from a newer one.  Folders of earlier versions stay until whoever owns the table removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.operators.merge import CHANGE_COLUMNS, winning_changes
from sentimill.sources import sinks

#: Buckets of a new table.  One to a few gigabytes each suit a large corpus.
BUCKETS = 32
#: ``last`` orders by event time, then change id; rows without a change have nulls there and come first.
ROWS = (
    "review_id long, title_code string, "
    "last struct<changed_at:timestamp,change_id:long,op:string,review:string,sentiment:string,rating:int>"
)


def _bucket(buckets: int) -> Column:
    return F.pmod(F.hash("review_id"), F.lit(buckets)).alias("bucket")


def _current(spark: SparkSession, table: str) -> tuple[int, list[str | None]]:
    """The last batch applied, and the folder of every bucket (none for an empty one)."""
    rows = sorted(sinks.read_complete(spark, f"{table}/current").collect(), key=lambda row: row["bucket"])
    return rows[0]["batch"], [row["folder"] for row in rows]


def _switch(rows: DataFrame, table: str, batch_id: int, folders: list[str | None]) -> None:
    """Write ``rows`` bucket by bucket and make them current together with the other buckets in ``folders``."""
    spark, root = rows.sparkSession, f"{table}/data/{uuid.uuid4().hex}"
    rows.select("*", _bucket(len(folders))).repartition("bucket").write.partitionBy("bucket").parquet(root)
    written = {row["bucket"] for row in spark.read.schema(f"{ROWS}, bucket int").parquet(root).select("bucket").distinct().collect()}
    listed = [(batch_id, b, f"{root}/bucket={b}" if b in written else folder) for b, folder in enumerate(folders)]
    sinks.write_table(spark.createDataFrame(listed, "batch long, bucket int, folder string").coalesce(1), f"{table}/current")


def _read(spark: SparkSession, folders: list[str | None]) -> DataFrame:
    paths = [folder for folder in folders if folder]
    return spark.read.schema(ROWS).parquet(*paths) if paths else spark.createDataFrame([], ROWS)


def create(reviews: DataFrame, table: str, buckets: int = BUCKETS) -> None:
    """Start the table from a corpus without changes; a table that exists is left as it is."""
    if sinks.is_complete(reviews.sparkSession, f"{table}/current"):
        return
    never = [F.lit(None).cast(kind).alias(name) for name, kind in (("changed_at", "timestamp"), ("change_id", "long"), ("op", "string"))]
    _switch(reviews.select("review_id", "title_code", F.struct(*never, *CHANGE_COLUMNS).alias("last")), table, -1, [None] * buckets)


def apply_batch(changes: DataFrame, table: str, batch_id: int) -> None:
    """Bring the table up to date with a batch of changes; a batch that it already holds has no effect."""
    done, folders = _current(changes.sparkSession, table)
    if batch_id <= done:
        return
    latest = F.struct("changed_at", "change_id", "op", *CHANGE_COLUMNS).alias("new")
    winners = winning_changes(changes).select("review_id", latest).persist()
    try:
        touched = {row["bucket"] for row in winners.select(_bucket(len(folders))).distinct().collect()}
        before = _read(changes.sparkSession, [folders[b] for b in touched])
        merged = before.join(winners, "review_id", "full_outer")
        _switch(merged.select("review_id", "title_code", F.greatest("last", "new").alias("last")), table, batch_id, folders)
    finally:
        winners.unpersist()


def read(spark: SparkSession, table: str) -> DataFrame:
    """The merged corpus as of the last batch: deleted reviews left out, ``last_change_id`` null where nothing changed."""
    _, folders = _current(spark, table)
    rows = _read(spark, folders).where("last.op IS NULL OR last.op != 'delete'")
    return rows.select("review_id", "title_code", *[f"last.{name}" for name in CHANGE_COLUMNS], F.col("last.change_id").alias("last_change_id"))
