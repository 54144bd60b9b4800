"""Prepares a document table for language-model training, one stage after the other.

Each stage takes all that the one before it kept, and its result is written as Parquet and read
back, so a lost executor or a stopped run repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.llm import boilerplate, decontaminate, pieces, simhash, toxicity
from sentimill.llm.batches import read_documents, stored
from sentimill.llm.queries import TOXIC_FROM, piece_model


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose deobfuscated text does not score as toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.train(docs, toxicity.labelled_sample(docs, labels))
    return toxicity.score_toxicity(docs, model, docs.columns).where(F.col("toxicity") < TOXIC_FROM).select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that many sites share; each such line stays in one document."""
    cleaned = boilerplate.remove_boilerplate(docs).select(docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near-duplicates.

    Ids may be null or repeated: null ones come last, and the text and then the position decide
    between equal ones.
    """
    place = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"), F.monotonically_increasing_id().alias("row")
    )
    # Positions are only the same in every later read once they are stored.
    placed = stored(docs.withColumn("__place", place), "placed-documents")
    first = simhash.near_duplicate_groups(placed, "__place").where("__place = component_id").select(F.col("__place.row").alias("__row"))
    return placed.join(first, F.col("__place.row") == F.col("__row"), "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontaminate.find_benchmark_text(docs, benchmark, docs.columns).where("n_hit = 0").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents as piece ids of a SentencePiece vocabulary."""
    return pieces.encode_texts(docs, piece_model(), ["doc_id", "lang", "source"])


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
