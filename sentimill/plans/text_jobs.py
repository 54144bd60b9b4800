"""Text-cleaning jobs: each cleaning step on its own, and the review token lists.

All of them are single projections (plus an explode for token rows): no
shuffle, one scan that reads only the id and text columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentimill.functions import text
from sentimill.operators.corpus import exploded_tokens, with_tokens
from sentimill.plans import reference_sql as _sql
from sentimill.session import read_table


def strip_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete markup tags from raw web pages (script bodies and entities stay)."""
    pages = read_table(spark, tables_dir, "pages")
    return pages.select("page_id", text.strip_tags("html").alias("text"))


def lowercase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case document text."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", text.lowercase("text").alias("text"))


def keep_alnum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case document text and keep only ``a-z``, ``0-9`` and spaces."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", F.expr(text.keep_alnum_sql(text.lowercase_sql("text"))).alias("text"))


def collapse_spaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn each run of white space into one space, without trimming."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", text.collapse_whitespace("text").alias("text"))


def clean_review_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each review's text as the classifier sees it."""
    reviews = read_table(spark, tables_dir, "reviews")
    return reviews.select("review_id", text.clean_text("review").alias("clean"))


def _document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", text.word_tokens("text").alias("tokens"))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case word tokens of raw document text, split on every non-word character."""
    return exploded_tokens(_document_tokens(spark, tables_dir), "doc_id")


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document tokens without Spark's default English stop words; order and repeats kept."""
    toks = _document_tokens(spark, tables_dir)
    kept = toks.select("doc_id", text.drop_words("tokens", text.default_stop_words()).alias("tokens"))
    return exploded_tokens(kept, "doc_id")


def review_token_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(review_id, tokens)`` for every review with text."""
    reviews = read_table(spark, tables_dir, "reviews").select("review_id", "review")
    return with_tokens(reviews.where(F.col("review").isNotNull())).select("review_id", "tokens")


def review_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per remaining token of every review: ``(review_id, pos, token)``."""
    return exploded_tokens(review_token_lists(spark, tables_dir), "review_id")


def custom_word_list(stop_list: DataFrame, list_name: str) -> DataFrame:
    """Distinct trimmed, lower-cased, non-empty words of one named list."""
    words = stop_list.where(F.col("list_name") == list_name).select(text.normalise_word(F.col("word")).alias("word"))
    return words.where(F.col("word").isNotNull() & (F.col("word") != "")).distinct()


def remove_custom_words(tokens: DataFrame, id_col: str, words: DataFrame) -> DataFrame:
    """Exploded ``(id, pos, token)`` of ``tokens`` without ``words``; positions renumbered.

    The words are anti-joined, so the list may have any size, and positions are
    renumbered per document.
    """
    rows = exploded_tokens(tokens, id_col, pos_col="old_pos")
    kept_rows = rows.join(words.withColumnRenamed("word", "token"), "token", "left_anti")
    order = Window.partitionBy(id_col).orderBy("old_pos")
    return kept_rows.select(id_col, (F.row_number().over(order) - 1).cast("int").alias("pos"), "token")


def custom_stopword_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review tokens without the ``site_extra`` list on top of the default stop words."""
    words = custom_word_list(read_table(spark, tables_dir, "stop_list"), "site_extra")
    return remove_custom_words(review_token_lists(spark, tables_dir), "review_id", words)


# --- reference SQL (DuckDB) of what the jobs return ----------------------------------------


PAGES_WITHOUT_TAGS_SQL = f"SELECT page_id, regexp_replace(html, {_sql.TAG}, '', 'g') AS text FROM pages"

LOWERCASED_DOCUMENTS_SQL = "SELECT doc_id, lower(text) AS text FROM documents"

ALNUM_DOCUMENTS_SQL = "SELECT doc_id, regexp_replace(lower(text), '[^a-z0-9 ]', '', 'g') AS text FROM documents"

COLLAPSED_SPACES_SQL = r"SELECT doc_id, regexp_replace(text, '[ \t\n\v\f\r]+', ' ', 'g') AS text FROM documents"

CLEAN_REVIEWS_SQL = f"SELECT review_id, {_sql.clean('review')} AS clean FROM reviews"

DOCUMENT_TOKENS_SQL = """
    SELECT doc_id, (generate_subscripts(toks, 1) - 1)::INTEGER AS pos, unnest(toks) AS token
    FROM (SELECT doc_id, regexp_extract_all(lower(text), '[A-Za-z0-9_]+') AS toks FROM documents)
"""

DOCUMENT_TOKENS_WITHOUT_STOP_WORDS_SQL = f"""
    SELECT doc_id, (generate_subscripts(toks, 1) - 1)::INTEGER AS pos, unnest(toks) AS token
    FROM (SELECT doc_id,
                 list_filter(regexp_extract_all(lower(text), '[A-Za-z0-9_]+'),
                             lambda t: NOT list_contains({_sql.STOP_LIST}, t)) AS toks
          FROM documents)
"""

REVIEW_TOKENS_SQL = f"""
    SELECT review_id, (generate_subscripts(toks, 1) - 1)::INTEGER AS pos, unnest(toks) AS token
    FROM (SELECT review_id, {_sql.tokens(_sql.clean('review'))} AS toks FROM reviews WHERE review IS NOT NULL)
"""

REVIEW_TOKENS_WITHOUT_SITE_WORDS_SQL = f"""
    WITH words AS (
        SELECT DISTINCT lower({_sql.trim_unicode('word')}) AS word FROM stop_list
        WHERE list_name = 'site_extra' AND word IS NOT NULL
    ),
    toks AS (
        SELECT review_id, generate_subscripts(toks, 1) AS old_pos, unnest(toks) AS token
        FROM (SELECT review_id, {_sql.tokens(_sql.clean('review'))} AS toks FROM reviews WHERE review IS NOT NULL)
    )
    SELECT review_id, (row_number() OVER (PARTITION BY review_id ORDER BY old_pos) - 1)::INTEGER AS pos, token
    FROM toks WHERE token NOT IN (SELECT word FROM words WHERE word <> '')
"""
