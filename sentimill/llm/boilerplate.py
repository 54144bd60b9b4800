"""Removal of lines that repeat across many sites.

Licence notices, menus and passages syndicated to many sites say nothing about any one of them.  A
HyperLogLog sketch of the sites of every line, keyed by the line's hash, is merged by aggregation.
Sketches that end close to the threshold can be wrong, so only those lines are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentimill.llm.batches import stored

MIN_SITES = 3
#: Shorter lines repeat by chance and are left alone.
MIN_CHARS = 20
SKETCH_LG_K = 12
#: Estimates within this share of the threshold (and at least one site) are counted exactly.
UNSURE = 0.1


def site_lines(docs: DataFrame, id_col: str, site_col: str, text_col: str, min_chars: int) -> DataFrame:
    """(doc, site, line) of every line long enough to judge; ``line`` is a 64-bit hash."""
    lines = docs.select(F.col(id_col).alias("doc"), F.col(site_col).alias("site"), F.explode(F.split(text_col, "\n", -1)).alias("content"))
    return lines.where(F.length(F.trim("content")) >= min_chars).select("doc", "site", line_hash("content").alias("line"))


def line_hash(line: Column | str) -> Column:
    return F.xxhash64(F.trim(line))


def spread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """(line, first_doc) of the lines found on at least ``min_sites`` distinct sites."""
    margin = max(1.0, UNSURE * min_sites)
    sketches = stored(
        lines.groupBy("line")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_LG_K))).alias("sites"), F.min("doc").alias("first_doc"))
        .where(F.col("sites") >= min_sites - margin),
        "line-spread",
    )
    unsure = sketches.where(F.col("sites") <= min_sites + margin).select("line", "first_doc")
    exact = (
        lines.join(unsure.select("line"), "line", "left_semi")
        .groupBy("line", "site")
        .count()
        .groupBy("line")
        .agg(F.count("site").alias("sites"))
        .where(F.col("sites") >= min_sites)
    )
    sure = sketches.where(F.col("sites") > min_sites + margin).select("line", "first_doc")
    return sure.union(unsure.join(exact.select("line"), "line"))


def remove_boilerplate(
    docs: DataFrame,
    id_col: str = "doc_id",
    site_col: str = "source",
    text_col: str = "text",
    min_sites: int = MIN_SITES,
    min_chars: int = MIN_CHARS,
) -> DataFrame:
    """``docs`` with lines found on ``min_sites`` or more sites removed, except in their first document.

    The document with the smallest id keeps the line, so nothing disappears from the corpus.  Every
    document stays, if need be with an empty text.  Adds ``removed_lines``, the number of lines taken
    out.  Lines are compared without surrounding spaces; those shorter than ``min_chars`` are never
    removed.  Rows with a null site do not count as a site, and null texts stay null.  An id may stand for
    several rows, with equal or different texts: each loses only what is shared, and the smallest id keeps
    it in all its rows.  Rows with a null id lose nothing.  An input column named ``removed_lines`` is replaced.
    """
    lines = stored(site_lines(docs, id_col, site_col, text_col, min_chars), "site-lines")
    spread = stored(spread_lines(lines, min_sites), "boilerplate-lines")
    removed = (
        lines.join(spread, "line")
        .where("doc != first_doc")
        .groupBy("doc")
        .agg(F.collect_set("line").alias("__shared"))
        .withColumnRenamed("doc", "__doc")
    )
    columns = [name for name in docs.columns if name.lower() != "removed_lines"]
    parts = F.split(text_col, "\n", -1)
    kept = F.filter(parts, lambda line: ~F.array_contains("__shared", line_hash(line)) | (F.length(F.trim(line)) < min_chars))
    joined = docs.join(removed, docs[id_col] == removed["__doc"], "left").withColumn("__kept", F.when(F.col("__shared").isNotNull(), kept))
    return joined.select(
        *[F.coalesce(F.array_join("__kept", "\n"), text_col).alias(name) if name == text_col else F.col(name) for name in columns],
        F.coalesce(F.size(parts) - F.array_size("__kept"), F.lit(0)).alias("removed_lines"),
    )
