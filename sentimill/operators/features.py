"""Feature extraction: hashed term counts, IDF weights, word and document vectors, scaling.

The estimators are ``pyspark.ml`` stages so that fitted state can be saved in a
pipeline.  The tabular views (one row per review and bucket, per bucket, per
dimension) are plain DataFrame operations on top of them:

* hashed counts are exploded from the stored entries of the sparse vector,
  so no 4096-wide dense array is ever built;
* tables that are joined back to the corpus (IDF per bucket, ranges per
  dimension) are bounded by the feature width, not by the data, which is what
  makes broadcasting them safe;
* the word-vector table is bounded by the vocabulary, which training already
  holds in every task, so it is broadcast too: a shuffled join would move one
  whole vector per document and word.
"""

from __future__ import annotations

from pyspark.ml.feature import IDF, HashingTF, IDFModel, MinMaxScaler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.functions.vectors import sparse_entries
from sentimill.operators.skip_gram import SkipGram

NUM_BUCKETS = 4096
VECTOR_SIZE = 100
MIN_WORD_COUNT = 5


def hashing_tf(tokens_col: str = "tokens", output_col: str = "tf", num_features: int = NUM_BUCKETS) -> HashingTF:
    """Token counts per bucket; bucket = MurmurHash3 x86-32 (seed 42) of the UTF-8 term mod width."""
    return HashingTF(inputCol=tokens_col, outputCol=output_col, numFeatures=num_features)


def idf_estimator(input_col: str = "tf", output_col: str = "features") -> IDF:
    """weight = tf * ln((N + 1) / (df + 1)); no length normalisation, minDocFreq 0."""
    return IDF(inputCol=input_col, outputCol=output_col, minDocFreq=0)


def word2vec_estimator(
    tokens_col: str = "tokens",
    output_col: str = "w2v",
    vector_size: int = VECTOR_SIZE,
    min_count: int = MIN_WORD_COUNT,
    num_partitions: int = 1,
    seed: int = 42,
) -> SkipGram:
    """Skip-gram, window 5, one iteration, step 0.025, words seen ``min_count`` times.

    ``num_partitions`` > 1 trains partitions in parallel (the large-data
    setting); one partition gives the same vectors on every run.
    """
    return SkipGram(tokens_col, output_col, vector_size, min_count, num_partitions, seed)


# Word vectors are trained on this many parts of a corpus side by side at least.  The parts' vectors are
# averaged at the end, so further parts need enough tokens each to learn from.
WORD2VEC_PARTITIONS = 1
TOKENS_PER_PARTITION = 1_000_000


def word2vec_partitions(tokens: DataFrame, tokens_col: str = "tokens") -> int:
    """Parts to train a corpus in: a large one keeps all cores of the cluster busy."""
    n_tokens = tokens.agg(F.sum(F.greatest(F.size(tokens_col), F.lit(0)))).first()[0] or 0
    cores = tokens.sparkSession.sparkContext.defaultParallelism
    return max(WORD2VEC_PARTITIONS, min(cores, n_tokens // TOKENS_PER_PARTITION))


def minmax_scaler(input_col: str = "w2v", output_col: str = "features") -> MinMaxScaler:
    """(x - min) / (max - min) per dimension; a constant dimension becomes 0.5."""
    return MinMaxScaler(inputCol=input_col, outputCol=output_col, min=0.0, max=1.0)


# --- tabular views ---------------------------------------------------------------


def hashed_counts(
    df: DataFrame, id_col: str, tokens_col: str = "tokens", num_features: int = NUM_BUCKETS
) -> DataFrame:
    """``(id, bucket, count)``: per document and bucket hit, the tokens falling in it.

    Collisions add up.  A map-only operation: no shuffle.
    """
    tf = hashing_tf(tokens_col, "_tf", num_features).transform(df.select(id_col, tokens_col))
    entries = tf.select(id_col, F.explode_outer(sparse_entries("_tf")).alias("e")).where(F.col("e").isNotNull())
    return entries.select(
        id_col,
        F.col("e.index").cast("int").alias("bucket"),
        F.col("e.value").cast("int").alias("count"),
    )


def term_buckets(df: DataFrame, token_col: str = "token", num_features: int = NUM_BUCKETS) -> DataFrame:
    """Adds ``bucket``: the hash bucket of each single term (same hash as ``hashed_counts``)."""
    tf = hashing_tf("_one", "_tf", num_features).transform(df.withColumn("_one", F.array(token_col)))
    return tf.withColumn("bucket", F.unwrap_udt(F.col("_tf"))["indices"][0].cast("int")).drop("_one", "_tf")


def idf_weights(counts: DataFrame, n_docs: int, num_features: int = NUM_BUCKETS) -> DataFrame:
    """``(bucket, df, idf)`` for every bucket 0..num_features-1, hit or not.

    ``counts`` is the output of :func:`hashed_counts` (one row per document and
    bucket); ``n_docs`` is the number of documents, those without tokens
    included.  idf = ln((N + 1) / (df + 1)).  The per-bucket table has at most
    ``num_features`` rows, so it is broadcast onto the bucket range.
    """
    spark = counts.sparkSession
    df_per_bucket = counts.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    buckets = spark.range(num_features).select(F.col("id").cast("int").alias("bucket"))
    doc_freq = F.coalesce(F.col("df"), F.lit(0))
    return buckets.join(F.broadcast(df_per_bucket), "bucket", "left").select(
        "bucket",
        doc_freq.cast("bigint").alias("df"),
        F.log(F.lit(float(n_docs + 1)) / (doc_freq + 1)).alias("idf"),
    )


def fitted_idf_weights(spark: SparkSession, model: IDFModel) -> DataFrame:
    """``(bucket, df, idf)`` as a fitted model holds them, without another pass over the documents."""
    rows = [(i, int(df), float(idf)) for i, (df, idf) in enumerate(zip(model.docFreq, model.idf.toArray(), strict=True))]
    return spark.createDataFrame(rows, "bucket int, df bigint, idf double")


def weighted_counts(counts: DataFrame, weights: DataFrame) -> DataFrame:
    """``counts`` with ``weight = count * idf``.

    The weight table has exactly one row per bucket (bounded by the feature
    width), so it is broadcast and the corpus side never shuffles.
    """
    return counts.join(F.broadcast(weights.select("bucket", "idf")), "bucket").withColumn(
        "weight", F.col("count") * F.col("idf")
    )


def fit_word_vectors(
    tokens: DataFrame,
    tokens_col: str = "tokens",
    vector_size: int = VECTOR_SIZE,
    min_count: int = MIN_WORD_COUNT,
    num_partitions: int = 1,
    seed: int = 42,
):
    """Train skip-gram vectors; raises when no word reaches ``min_count``."""
    return word2vec_estimator(tokens_col, "w2v", vector_size, min_count, num_partitions, seed).fit(
        tokens.select(tokens_col)
    )


def word_vector_table(model) -> DataFrame:
    """``(word, vector array<double>)`` of a fitted Word2Vec model, one row per vocabulary word."""
    from pyspark.ml.functions import vector_to_array

    return model.getVectors().select("word", vector_to_array("vector", "float64").alias("vector"))


def word_counts(tokens_col: str) -> Column:
    """Array of (word, n): the distinct tokens of a list and how often each occurs in it.

    Nulls are no words.  Equal words stand together once sorted, so a long list costs little more than its sort.
    """
    words = F.array_sort(F.filter(tokens_col, lambda word: word.isNotNull()))

    def runs(held: Column) -> Column:
        size = F.size(held)
        places = F.when(size > 0, F.sequence(F.lit(0), size - 1)).otherwise(F.array().cast("array<int>"))
        starts = F.filter(places, lambda i: (i == 0) | (F.get(held, i) != F.get(held, i - 1)))

        def counted(start: Column, i: Column, starts: Column) -> Column:
            return F.struct(F.get(held, start).alias("word"), (F.coalesce(F.get(starts, i + 1), size) - start).alias("n"))

        return F.get(F.transform(F.array(starts), lambda s: F.transform(s, lambda start, i: counted(start, i, s))), F.lit(0))

    # A one-element array names the sorted list, which is then computed once per row.
    return F.get(F.transform(F.array(words), runs), F.lit(0))


def document_vectors(
    tokens: DataFrame,
    vectors: DataFrame,
    id_col: str,
    tokens_col: str = "tokens",
    vector_size: int = VECTOR_SIZE,
) -> DataFrame:
    """``(id, dim, value)``: mean word vector of each document, computed from a word-vector table.

    value_d = (sum of the vectors of the document's known tokens, repeats counted)
    / (number of all its tokens).  Documents without tokens or without known
    tokens give 0 in every dimension.

    Each document's repeats are counted where it lies, so the join sees a word once
    per document.  The vocabulary is broadcast, so a document's words stay together and
    only its sums are shuffled.  There is one plain sum per dimension: sums of whole
    vectors are objects, for which Spark sorts all joined rows once a task has more
    than a few documents.
    """
    counted = tokens.select(id_col, F.explode_outer(word_counts(tokens_col)).alias("w")).where("w IS NOT NULL").select(id_col, "w.*")
    known = counted.join(F.broadcast(vectors.select("word", "vector")), "word")
    dims = [f"__{dim}" for dim in range(vector_size)]
    sums = known.groupBy(id_col).agg(*[F.sum(F.get("vector", F.lit(dim)) * F.col("n")).alias(name) for dim, name in enumerate(dims)])
    sums = sums.select(id_col, F.array(*dims).alias("total"))
    values = F.coalesce(F.col("total"), F.array_repeat(F.lit(0.0), vector_size))
    return (
        tokens.select(id_col, F.greatest(F.size(tokens_col), F.lit(1)).alias("n_tokens"))
        .join(sums, id_col, "left")
        .select(id_col, "n_tokens", F.posexplode(values).alias("dim", "total"))
        .select(id_col, F.col("dim").cast("int").alias("dim"), (F.col("total") / F.col("n_tokens")).alias("value"))
    )


def dimension_ranges(long_values: DataFrame) -> DataFrame:
    """``(dim, min_value, max_value, n_vectors)`` of a long ``(id, dim, value)`` table."""
    return long_values.groupBy("dim").agg(
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.count(F.lit(1)).alias("n_vectors"),
    )


def scale_by_ranges(long_values: DataFrame, ranges: DataFrame) -> DataFrame:
    """(x - min) / (max - min) per dimension, 0.5 for a constant dimension.

    The range table has one row per dimension, so it is broadcast.
    """
    joined = long_values.join(F.broadcast(ranges.select("dim", "min_value", "max_value")), "dim")
    span = F.col("max_value") - F.col("min_value")
    return joined.withColumn(
        "value",
        F.when(span == 0, F.lit(0.5)).otherwise((F.col("value") - F.col("min_value")) / span),
    ).drop("min_value", "max_value")
