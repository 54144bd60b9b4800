"""Corpus-preparation jobs over a folder of tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.llm import (
    boilerplate,
    decontaminate,
    outliers,
    pieces,
    private_data,
    ranked_search,
    secrets,
    simhash,
    suffix_tree,
    toxicity,
    url_filter,
)
from sentimill.llm.batches import read_documents, stored

#: Tokenizer used by the jobs, in the folder that TOKENIZER_DIR names.
PIECE_MODEL = "piece_bpe_32k.model"
#: Toxicity from which a text counts as toxic.
TOXIC_FROM = 0.7


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_documents(spark, tables_dir))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat benchmark items, and a digest of which items."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = decontaminate.find_benchmark_text(read_documents(spark, tables_dir), benchmark, ["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines that many sites share."""
    return boilerplate.remove_boilerplate(read_documents(spark, tables_dir)).select("doc_id", "text", "removed_lines")


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best and second-best piece segmentation of every document."""
    return pieces.encode_texts(read_documents(spark, tables_dir), piece_model(), ["doc_id"])


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labels; the rest is held out."""
    docs = read_documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out)
    model = toxicity.train(docs, toxicity.labelled_sample(docs, labels))
    return toxicity.score_toxicity(docs, model, ["doc_id"]).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
        "toxic_terms",
    )


#: Which parts of the web the page corpus takes: (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
#: Hosts of spam, advertising and adult pages, blocked where no rule decides.
BLOCKED_HOSTS = tuple(
    f"{name}.example.{zone}"
    for name in ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")
    for zone in ("com", "net", "org")
)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the page corpus may use each page's URL, and by which rule."""
    return url_filter.judge_urls(read_documents(spark, tables_dir, "pages"), ["page_id"], URL_RULES, BLOCKED_HOSTS)


def joined_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of direct identifiers, all spans, and the text without them."""
    found = private_data.find_private_data(read_documents(spark, tables_dir), ["doc_id"], sanitised=True)
    spans = F.col("private_spans")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    direct = F.filter(spans, lambda s: s["kind"] != "term")
    return found.select(
        "doc_id",
        *map(count, private_data.KINDS),
        F.sha2(joined_spans(direct), 256).alias("base_sha256"),
        joined_spans(spans).alias("spans"),
        "sanitised_text",
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics of every document and whether it is fit for training."""
    stats = stored(outliers.text_statistics(read_documents(spark, tables_dir)), "text-statistics")
    judged = outliers.reject_outliers(stats.where("NOT base_failed"), ["lang", "source"])
    failed = stats.where("base_failed").withColumns({"distance": F.lit(None).cast("double"), "kept": F.lit(False)})
    return judged.unionByName(failed).select("doc_id", *outliers.STATISTICS, "base_failed", "kept", "distance")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts and digest of pattern matches, and all spans."""
    found = secrets.find_secrets(read_documents(spark, tables_dir), ["doc_id"])
    spans = F.col("secret_spans")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_pattern = F.filter(spans, lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *map(count, secrets.KINDS),
        F.sha2(joined_spans(by_pattern), 256).alias("base_sha256"),
        joined_spans(spans).alias("spans"),
    )


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents whose words come closest to each benchmark item, to look for paraphrased leaks."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return ranked_search.search(read_documents(spark, tables_dir), benchmark, k=50)


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document's wording is, by a model learnt from four fifths of them; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = suffix_tree.score_texts(read_documents(spark, tables_dir), ~held_out, ["doc_id"])
    return scored.select(
        "doc_id",
        (~F.col("learnt")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.col("learnt_tokens").alias("train_tokens"),
        "base_score",
        "score",
    )
