"""Feature jobs over the review corpus and the embeddings table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.operators import features, profiles
from sentimill.operators.corpus import prepared_corpus, with_tokens
from sentimill.operators.merge import apply_changes, winning_changes
from sentimill.plans import reference_sql as _sql
from sentimill.plans.feature_build import build_feature_tables, feature_summary
from sentimill.plans.merge_jobs import write_merged
from sentimill.plans.text_jobs import review_token_lists
from sentimill.sources import sinks
from sentimill.session import ensure_parallelism, fresh_folder, read_table

log = logging.getLogger("sentimill")


def _prepared_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepared_corpus(read_table(spark, tables_dir, "reviews")).select("review_id", "sentiment", "tokens")


def hashed_tf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every review counted per hash bucket out of 4096."""
    return features.hashed_counts(review_token_lists(spark, tables_dir), "review_id")


def _prepared_counts(spark: SparkSession, tables_dir: str):
    toks = _prepared_tokens(spark, tables_dir)
    counts = features.hashed_counts(toks, "review_id")
    return counts, toks.count()


def idf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequency and IDF weight of every hash bucket over the prepared corpus."""
    counts, n_docs = _prepared_counts(spark, tables_dir)
    return features.idf_weights(counts, n_docs)


def tf_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each prepared review's hashed counts reweighted by IDF over the whole prepared corpus."""
    counts, n_docs = _prepared_counts(spark, tables_dir)
    weighted = features.weighted_counts(counts, features.idf_weights(counts, n_docs))
    return weighted.select("review_id", "bucket", "weight")


def bucket_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct terms and occurrences per hash bucket, to assess whether the bucket count is enough."""
    terms = profiles.term_frequencies(_prepared_tokens(spark, tables_dir))
    return (
        features.term_buckets(terms, "token")
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n_terms"), F.sum("n_occurrences").cast("bigint").alias("n_occurrences"))
    )


def bucket_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct corpus terms behind each hash bucket, with their occurrences.

    One row per (bucket, token): what a heavily collided bucket mixes together.
    """
    terms = profiles.term_frequencies(_prepared_tokens(spark, tables_dir))
    return features.term_buckets(terms, "token").select("bucket", "token", "n_occurrences")


# --- embeddings ---------------------------------------------------------------------


def valid_embeddings(spark: SparkSession, tables_dir: str, dims: int = 64) -> DataFrame:
    """Embedding rows whose vector is present, has ``dims`` elements and no null or NaN."""
    emb = read_table(spark, tables_dir, "embeddings")
    ok = (
        F.col("embedding").isNotNull()
        & (F.size("embedding") == dims)
        & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x))
    )
    return emb.where(ok)


def _embedding_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    emb = valid_embeddings(spark, tables_dir)
    return emb.select("vec_id", F.posexplode("embedding").alias("dim", "value")).select(
        "vec_id", F.col("dim").cast("int").alias("dim"), F.col("value").cast("double").alias("value")
    )


def minmax_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-dimension minimum and maximum of the embeddings, as a min-max scaler stores them."""
    return features.dimension_ranges(_embedding_values(spark, tables_dir))


def minmax_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding dimension rescaled to [0, 1] by its range over the table."""
    values = _embedding_values(spark, tables_dir)
    return features.scale_by_ranges(values, features.dimension_ranges(values)).select("vec_id", "dim", "value")


# --- word and document vectors ------------------------------------------------------------


def _write_word_vectors(
    spark: SparkSession, tokens: DataFrame, folder: str, w2v_partitions: int | None = None
) -> DataFrame:
    # Training reads the tokens three times.
    held = tokens.select("tokens").persist()
    try:
        model = features.fit_word_vectors(held, num_partitions=w2v_partitions or features.word2vec_partitions(held))
    finally:
        held.unpersist()
    path = f"{folder}/word_vectors"
    sinks.write_table(features.word_vector_table(model), path)
    return sinks.read_complete(spark, path)


def word_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skip-gram word vectors (100 dimensions) of the words seen at least five times."""
    tokens = _prepared_tokens(spark, tables_dir)
    return _write_word_vectors(spark, tokens, fresh_folder(spark, "word-vectors"))


def doc_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean word vector of each prepared review, computed from the written word-vector table."""
    tokens = _prepared_tokens(spark, tables_dir)
    vectors = _write_word_vectors(spark, tokens, fresh_folder(spark, "doc-vectors"))
    return features.document_vectors(tokens, vectors, "review_id")


def scaled_doc_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The w2v feature set: document vectors scaled per dimension to [0, 1]."""
    folder = fresh_folder(spark, "scaled-doc-vectors")
    tokens = _prepared_tokens(spark, tables_dir)
    vectors = _write_word_vectors(spark, tokens, folder)
    docs = features.document_vectors(tokens, vectors, "review_id")
    sinks.write_table(features.dimension_ranges(docs), f"{folder}/dimension_ranges")
    ranges = sinks.read_complete(spark, f"{folder}/dimension_ranges")
    return features.scale_by_ranges(docs, ranges).select("review_id", "dim", "value")


# --- feature tables -----------------------------------------------------------------------


def review_feature_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the htf, tfidf and w2v tables of the corpus (partitioned by label) and summarise them."""
    build = build_feature_tables(read_table(spark, tables_dir, "reviews"), fresh_folder(spark, "features"))
    return feature_summary(spark, build)


def feature_table_readback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read only the label-0.0 folder of the written TF-IDF table.

    The filter is on the partition column, so the scan lists and reads that one
    folder (``PartitionFilters`` in the plan).
    """
    build = build_feature_tables(
        read_table(spark, tables_dir, "reviews"), fresh_folder(spark, "features"), feature_sets=("tfidf",)
    )
    table = sinks.read_complete(spark, build.tables["tfidf"]).where(F.col("label") == 0.0)
    from sentimill.functions.vectors import n_entries

    return table.select(
        "review_id", "sentiment", F.col("label").cast("double").alias("label"), n_entries("features").alias("n_buckets")
    )


def merged_feature_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the three feature tables from the corpus after the change feed is applied."""
    root = fresh_folder(spark, "features")
    reviews = read_table(spark, tables_dir, "reviews")
    merged = apply_changes(reviews, winning_changes(read_table(spark, tables_dir, "review_updates")))
    # The build reads its input several times; stored, the changes are applied once.
    stored = write_merged(merged.select("review_id", "review", "sentiment"), f"{root}/reviews")
    build = build_feature_tables(ensure_parallelism(stored), root)
    return feature_summary(spark, build)


def unlabelled_feature_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed features of the unlabelled scoring requests, written without label folders."""
    requests = read_table(spark, tables_dir, "scoring_requests").distinct()
    rows = with_tokens(requests.where(F.col("text").isNotNull()).select("request_id", "text"), text_col="text")
    table = features.hashing_tf("tokens", "features").transform(rows.select("request_id", "tokens"))
    path = f"{fresh_folder(spark, 'unlabelled-features')}/htf"
    sinks.write_table(table, path)
    from sentimill.functions.vectors import n_entries

    back = sinks.read_complete(spark, path)
    return back.select(
        "request_id", F.size("tokens").cast("int").alias("n_tokens"), n_entries("features").cast("int").alias("n_buckets")
    )


def incremental_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF rows of request texts using the IDF weights saved with the corpus features."""
    build = build_feature_tables(
        read_table(spark, tables_dir, "reviews"), fresh_folder(spark, "features"), feature_sets=("tfidf",)
    )
    weights = sinks.read_complete(spark, build.idf_path)
    requests = read_table(spark, tables_dir, "scoring_requests").select("request_id", "text")
    rows = with_tokens(requests.where(F.col("text").isNotNull()), text_col="text")
    # Retries are identical copies: deduplicate the small (id, bucket) rows, not the texts.
    counts = features.hashed_counts(rows, "request_id").dropDuplicates(["request_id", "bucket"])
    return features.weighted_counts(counts, weights).select("request_id", "bucket", "count", "weight")


# --- reference SQL (DuckDB) of what the jobs return ----------------------------------------

_VALID_EMBEDDING_VALUES = """
    SELECT vec_id, (generate_subscripts(embedding, 1) - 1)::INTEGER AS dim, unnest(embedding)::DOUBLE AS value
    FROM embeddings
    WHERE embedding IS NOT NULL AND len(embedding) = 64
      AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x)))
"""

EMBEDDING_RANGES_SQL = f"""
    SELECT dim, min(value) AS min_value, max(value) AS max_value, count(*)::BIGINT AS n_vectors
    FROM ({_VALID_EMBEDDING_VALUES}) GROUP BY dim
"""

SCALED_EMBEDDINGS_SQL = f"""
    WITH v AS ({_VALID_EMBEDDING_VALUES}),
    r AS (SELECT dim, min(value) AS lo, max(value) AS hi FROM v GROUP BY dim)
    SELECT vec_id, dim, CASE WHEN hi = lo THEN 0.5 ELSE (value - lo) / (hi - lo) END AS value
    FROM v JOIN r USING (dim)
"""

_PREPARED_COUNTS = f"""
    SELECT review_id, bucket, count(*)::INTEGER AS count
    FROM ({_sql.PREPARED_TOKEN_ROWS}) JOIN {_sql.term_buckets(f"({_sql.PREPARED_TOKEN_ROWS})")} USING (token)
    GROUP BY review_id, bucket
"""

_IDF = f"""
    SELECT b.range::INTEGER AS bucket, coalesce(d.df, 0)::BIGINT AS df,
           ln(((SELECT count(*) FROM ({_sql.PREPARED})) + 1.0) / (coalesce(d.df, 0) + 1.0)) AS idf
    FROM range(4096) b LEFT JOIN (SELECT bucket, count(*) AS df FROM ({_PREPARED_COUNTS}) GROUP BY bucket) d
      ON d.bucket = b.range
"""

BUCKET_COUNTS_SQL = f"""
    SELECT review_id, bucket, count(*)::INTEGER AS count
    FROM ({_sql.REVIEW_TOKEN_ROWS}) JOIN {_sql.term_buckets(f"({_sql.REVIEW_TOKEN_ROWS})")} USING (token)
    GROUP BY review_id, bucket
"""

BUCKET_IDF_SQL = _IDF

TFIDF_WEIGHTS_SQL = f"""
    SELECT c.review_id, c.bucket, c.count * w.idf AS weight FROM ({_PREPARED_COUNTS}) c JOIN ({_IDF}) w USING (bucket)
"""

BUCKET_COLLISIONS_SQL = f"""
    SELECT bucket, count(DISTINCT token)::BIGINT AS n_terms, count(*)::BIGINT AS n_occurrences
    FROM ({_sql.PREPARED_TOKEN_ROWS}) JOIN {_sql.term_buckets(f"({_sql.PREPARED_TOKEN_ROWS})")} USING (token)
    GROUP BY bucket
"""

LABEL_ZERO_BUCKETS_SQL = f"""
    SELECT p.review_id, p.sentiment, 0.0::DOUBLE AS label, coalesce(n.n_buckets, 0)::INTEGER AS n_buckets
    FROM ({_sql.PREPARED}) p
    JOIN ({_sql.LABELS}) l ON l.sentiment = p.sentiment AND l.label = 0.0
    LEFT JOIN (SELECT review_id, count(DISTINCT bucket) AS n_buckets FROM ({_PREPARED_COUNTS}) GROUP BY review_id) n
      ON n.review_id = p.review_id
"""

_REQUEST_TOKEN_ROWS = f"""
    SELECT request_id, unnest(toks) AS token
    FROM (SELECT DISTINCT request_id, {_sql.tokens(_sql.clean('text'))} AS toks
          FROM scoring_requests WHERE text IS NOT NULL)
"""

REQUEST_WEIGHTS_SQL = f"""
    WITH c AS (
        SELECT request_id, bucket, count(*)::INTEGER AS count
        FROM ({_REQUEST_TOKEN_ROWS}) JOIN {_sql.term_buckets(f"({_REQUEST_TOKEN_ROWS})")} USING (token)
        GROUP BY request_id, bucket
    )
    SELECT c.request_id, c.bucket, c.count, c.count * w.idf AS weight FROM c JOIN ({_IDF}) w USING (bucket)
"""

UNLABELLED_TOKEN_STATS_SQL = f"""
    WITH r AS (SELECT DISTINCT request_id, {_sql.tokens(_sql.clean('text'))} AS toks
               FROM scoring_requests WHERE text IS NOT NULL),
    t AS (SELECT request_id, unnest(toks) AS token FROM r),
    b AS (SELECT request_id, count(DISTINCT bucket) AS n_buckets
          FROM t JOIN {_sql.term_buckets("t")} USING (token) GROUP BY request_id)
    SELECT r.request_id, len(r.toks)::INTEGER AS n_tokens, coalesce(b.n_buckets, 0)::INTEGER AS n_buckets
    FROM r LEFT JOIN b USING (request_id)
"""

TERMS_PER_BUCKET_SQL = f"""
    SELECT bucket, token, count(*)::BIGINT AS n_occurrences
    FROM ({_sql.PREPARED_TOKEN_ROWS}) JOIN {_sql.term_buckets(f"({_sql.PREPARED_TOKEN_ROWS})")} USING (token)
    GROUP BY bucket, token
"""
