"""Profiling and bookkeeping jobs over the review corpus.

These are the figures the feature job logs (row and null counts) plus the
audits a data team runs before trusting the labels: class spellings, class
balance, lengths, frequent terms, per-title workload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.functions import text
from sentimill.operators import labels as label_ops
from sentimill.operators import profiles, quality
from sentimill.operators.corpus import prepared_corpus, prepared_rows
from sentimill.operators.splits import split_of
from sentimill.plans import reference_sql as _sql
from sentimill.session import fresh_folder, read_table


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reviews")


def _prepared(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    return prepared_corpus(_reviews(spark, tables_dir), extra_cols=extra)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls of every corpus column, in one pass."""
    return quality.null_profile(_reviews(spark, tables_dir))


def drop_null_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the corpus rows with no missing value in any column."""
    return quality.drop_null_rows(_reviews(spark, tables_dir)).select("review_id")


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows at each stage: raw, prepared, train and test, from a single scan."""
    r = _reviews(spark, tables_dir).select("review", "sentiment")
    prepared = F.col("review").isNotNull() & F.col("sentiment").isNotNull()
    split = split_of(text.clean_text("review"))
    counts = r.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count(F.when(prepared, 1)).alias("prepared"),
        F.count(F.when(prepared & (split == "train"), 1)).alias("train"),
        F.count(F.when(prepared & (split == "test"), 1)).alias("test"),
    )
    return counts.selectExpr(
        "stack(4, 'raw', raw, 'prepared', prepared, 'train', train, 'test', test) AS (stage, n_rows)"
    ).select("stage", F.col("n_rows").cast("bigint"))


def label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The label dictionary of the raw sentiment values."""
    return label_ops.label_dictionary(_reviews(spark, tables_dir), "sentiment")


def sentiment_value_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw sentiment spelling with its count and its normalised form."""
    counts = _reviews(spark, tables_dir).groupBy("sentiment").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("sentiment", text.normalise_word(F.col("sentiment")).alias("normalized"), "n_rows")


def review_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every review; 'ok' rows become training input, the rest go to quarantine.

    Both tables are written under a fresh folder and the statuses are read
    back from what was written.
    """
    validated = quality.validate(_reviews(spark, tables_dir))
    folder = fresh_folder(spark, "review-validation")
    quality.write_validated(validated, f"{folder}/training_input", f"{folder}/quarantine")
    ok = spark.read.parquet(f"{folder}/training_input").select("review_id", F.lit("ok").alias("status"))
    held = spark.read.parquet(f"{folder}/quarantine").select("review_id", "status")
    return ok.unionByName(held)


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy (percent) of the fixed rule "quality = 1 - toxic" on the labels table."""
    lab = read_table(spark, tables_dir, "labels").where(F.col("quality").isNotNull() & F.col("toxic").isNotNull())
    return lab.agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.avg((F.col("quality") == 1 - F.col("toxic")).cast("double")) * 100).alias("accuracy_pct"),
    )


def length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sentiment value: characters, tokens and reviews left without tokens."""
    return profiles.length_profile(_prepared(spark, tables_dir), "sentiment", "review")


def label_share_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared reviews per title and class; the hot title is pre-aggregated per partition."""
    rows = prepared_rows(_reviews(spark, tables_dir).select("title_code", "review", "sentiment"))
    s = F.col("sentiment")
    return rows.groupBy("title_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(s == "positive", 1)).alias("n_positive"),
        F.count(F.when(s == "negative", 1)).alias("n_negative"),
        F.count(F.when((s != "positive") & (s != "negative"), 1)).alias("n_other"),
    )


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per split and sentiment value, with the value's label."""
    rows = _prepared(spark, tables_dir).withColumn("split", split_of(F.col("clean")))
    labels = label_ops.label_dictionary(rows).select("sentiment", "label")
    counts = rows.groupBy("split", "sentiment").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.join(labels, "sentiment").select("split", "sentiment", "label", "n_rows")


def top_terms_per_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty most frequent terms of each sentiment value."""
    return profiles.top_terms_per_class(_prepared(spark, tables_dir), "sentiment")


def term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences and containing reviews of every corpus term."""
    return profiles.term_frequencies(_prepared(spark, tables_dir))


def vocabulary_min_count(spark: SparkSession, tables_dir: str, min_count: int = 5) -> DataFrame:
    """Words seen at least ``min_count`` times: the vocabulary that receives word vectors."""
    counts = profiles.token_counts(_prepared(spark, tables_dir))
    return counts.where(F.col("n_occurrences") >= min_count).select(
        F.col("token").alias("word"), F.col("n_occurrences").cast("bigint")
    )


def rating_sentiment_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw sentiment value: how its star ratings spread and how many contradict it.

    A rating contradicts the class when the normalised value is 'positive' and
    the rating is 1-4, or 'negative' and the rating is 7-10.  Ratings are
    grouped as low (1-4), middle (5-6) and high (7-10); null ratings count in
    ``n_rows`` only.
    """
    r = _reviews(spark, tables_dir).select("sentiment", "rating")
    norm = text.normalise_word(F.col("sentiment"))
    rating = F.col("rating")
    contradicts = ((norm == "positive") & (rating <= 4)) | ((norm == "negative") & (rating >= 7))
    return r.groupBy("sentiment").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("rating").alias("n_rated"),
        F.avg(rating.cast("double")).alias("avg_rating"),
        F.count(F.when(rating <= 4, 1)).alias("n_low"),
        F.count(F.when((rating >= 5) & (rating <= 6), 1)).alias("n_mid"),
        F.count(F.when(rating >= 7, 1)).alias("n_high"),
        F.count(F.when(contradicts, 1)).alias("n_contradicting"),
    )


def stop_word_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stop-word removal takes out of the prepared corpus, per default stop word.

    One row per default stop word that occurs among the tokens of the clean
    text before removal: occurrences, prepared reviews containing it and that
    share of all prepared reviews.  Negations such as 'not' and 'no' show how
    much sentiment signal the removal costs.
    """
    rows = prepared_rows(_reviews(spark, tables_dir).select("review_id", "review", "sentiment"))
    words = text.default_stop_words()
    all_tokens = rows.select(text.clean_tokens_of_text("review").alias("tokens"))
    stops = all_tokens.select(F.filter("tokens", lambda t: t.isin(words)).alias("tokens"))
    counts = profiles.term_frequencies(stops)
    n_reviews = rows.count()
    return counts.select(
        F.col("token").alias("word"),
        "n_occurrences",
        "n_reviews",
        (F.col("n_reviews") / F.lit(float(n_reviews))).alias("review_share"),
    )


def utc_month(col: str) -> F.Column:
    """First day of the UTC month of a timestamp, independent of the session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col(col)) / 86_400_000_000).cast("int"))
    return F.trunc(day, "month")


def late_load_profile(spark: SparkSession, tables_dir: str, late_days: int = 30) -> DataFrame:
    """Per UTC month of ``posted_at``: reviews, reviews loaded more than ``late_days`` days later, worst delay.

    Rows without ``posted_at`` form their own group (null month).  The delay is
    ``loaded_at - posted_at`` in days.
    """
    r = _reviews(spark, tables_dir).select("posted_at", "loaded_at")
    delay = (F.unix_micros("loaded_at") - F.unix_micros("posted_at")) / 86_400_000_000.0
    return r.groupBy(utc_month("posted_at").alias("posted_month")).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count(F.when(delay > late_days, 1)).alias("n_late"),
        F.max(delay).alias("max_delay_days"),
    )


def hourly_load_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews reaching the corpus per UTC hour of ``loaded_at``, to size the streaming ingest."""
    hour = F.timestamp_micros(F.floor(F.unix_micros("loaded_at") / 3_600_000_000) * 3_600_000_000)
    return _reviews(spark, tables_dir).groupBy(hour.alias("hour_start")).agg(F.count(F.lit(1)).alias("n_reviews"))


def length_outliers(spark: SparkSession, tables_dir: str, share: float = 0.999) -> DataFrame:
    """Prepared reviews longer than the given quantile of their class's clean lengths (pasted junk).

    The exact quantile keeps one counter per distinct length, so a dominant class costs no more
    memory than its longest review.
    """
    rows = _prepared(spark, tables_dir).select("review_id", "sentiment", F.length("clean").cast("bigint").alias("clean_length"))
    limits = rows.groupBy("sentiment").agg(F.percentile("clean_length", F.lit(share)).alias("threshold"))
    return rows.join(limits, "sentiment").where("clean_length > threshold").select("review_id", "sentiment", "clean_length", "threshold")


def request_vocabulary_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and client, how much of the requests' wording no labelled review has.

    Retries count once.  Tokens are counted per month and client before they meet the corpus
    vocabulary, so a frequent token costs one row per group.
    """
    requests = read_table(spark, tables_dir, "scoring_requests").dropDuplicates()
    tokens = text.review_tokens("text", text.default_stop_words())
    group = ["month_start", "client"]
    requests = requests.select(utc_month("received_at").alias("month_start"), "client", F.explode_outer(F.coalesce(
        F.concat(F.array(F.lit(None).cast("string")), tokens), F.array(F.lit(None).cast("string"))
    )).alias("token"))
    # Each request gives one row without a token, which counts it, and one row per token.
    counts = requests.groupBy(*group, "token").agg(F.count(F.lit(1)).alias("n"))
    known = _prepared(spark, tables_dir).select(F.explode_outer("tokens").alias("token")).where("token IS NOT NULL").distinct()
    marked = counts.join(known.withColumn("known", F.lit(True)), "token", "left")
    is_token = F.col("token").isNotNull()

    def total(condition: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    totals = marked.groupBy(*group).agg(
        total(~is_token).alias("n_requests"),
        total(is_token).alias("n_tokens"),
        total(is_token & F.col("known").isNull()).alias("n_unseen"),
    )
    return totals.withColumn("unseen_pct", F.when(F.col("n_tokens") > 0, 100.0 * F.col("n_unseen") / F.col("n_tokens")))


def title_sentiment_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title and UTC month of ``posted_at``: prepared reviews and the share whose value is exactly 'positive'.

    Shows whether a title's reception shifts over time.  Reviews without
    ``posted_at`` form a null month.  The hot title is combined inside each
    partition before the shuffle.
    """
    rows = prepared_rows(_reviews(spark, tables_dir).select("title_code", "review", "sentiment", "posted_at"))
    return rows.groupBy("title_code", utc_month("posted_at").alias("posted_month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((F.col("sentiment") == "positive").cast("double")).alias("positive_share"),
    )


def language_tag_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw ``lang`` value: its normalised primary tag, rows and share of the corpus.

    The normalised tag is the value trimmed, lower-cased and cut at the first
    '-' or '_' ('EN', 'en-US' -> 'en'); null stays null.  Shows how much of the
    corpus is not English, which the English stop words and ASCII-only
    cleaning handle poorly.
    """
    r = _reviews(spark, tables_dir).select("lang")
    total = r.count()
    tag = F.substring_index(F.substring_index(text.normalise_word(F.col("lang")), "-", 1), "_", 1)
    return r.groupBy("lang").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "lang", tag.alias("normalized"), "n_rows", (F.col("n_rows") / F.lit(float(total))).alias("row_share")
    )


def reviewer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reviewer handle (anonymous reviews as one null group): reviews, classes and corpus share.

    A single very active handle is combined inside each partition before the
    shuffle, so it costs no more than any other.
    """
    r = _reviews(spark, tables_dir).select("reviewer", "sentiment")
    total = r.count()
    norm = text.normalise_word(F.col("sentiment"))
    return r.groupBy("reviewer").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count(F.when(norm == "positive", 1)).alias("n_positive"),
        F.count(F.when(norm == "negative", 1)).alias("n_negative"),
        F.count(F.when(norm.isNull() | ((norm != "positive") & (norm != "negative")), 1)).alias("n_other"),
    ).withColumn("review_share", F.col("n_reviews") / F.lit(float(total)))


def approx_distinct_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct corpus terms (HyperLogLog++, 1% standard error)."""
    return profiles.approx_distinct_tokens(_prepared(spark, tables_dir))


def approx_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of token counts per sentiment value."""
    return profiles.approx_token_count_quantiles(_prepared(spark, tables_dir), "sentiment")


def approx_heavy_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty most frequent corpus terms and their counts."""
    return profiles.heavy_terms(_prepared(spark, tables_dir), k=50)


# --- reference SQL (DuckDB) of what the jobs return ----------------------------------------

_REVIEW_COLUMNS = ("review_id", "title_code", "reviewer", "review", "sentiment", "rating", "lang", "posted_at", "loaded_at")

NULLS_PER_COLUMN_SQL = (
    "SELECT column_name, n_nulls::BIGINT AS n_nulls FROM (SELECT "
    + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in _REVIEW_COLUMNS)
    + " FROM reviews) UNPIVOT (n_nulls FOR column_name IN ("
    + ", ".join(_REVIEW_COLUMNS)
    + "))"
)

ROWS_WITHOUT_NULLS_SQL = "SELECT review_id FROM reviews WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in _REVIEW_COLUMNS
)

STAGE_ROW_COUNTS_SQL = f"""
    WITH p AS (SELECT {_sql.split(_sql.clean('review'))} AS split FROM reviews
               WHERE review IS NOT NULL AND sentiment IS NOT NULL)
    SELECT 'raw' AS stage, (SELECT count(*) FROM reviews)::BIGINT AS n_rows
    UNION ALL SELECT 'prepared', (SELECT count(*) FROM p)::BIGINT
    UNION ALL SELECT 'train', (SELECT count(*) FROM p WHERE split = 'train')::BIGINT
    UNION ALL SELECT 'test', (SELECT count(*) FROM p WHERE split = 'test')::BIGINT
"""

SENTIMENT_LABELS_SQL = """
    SELECT sentiment, (row_number() OVER (ORDER BY n DESC, sentiment ASC) - 1)::DOUBLE AS label, n::BIGINT AS n_rows
    FROM (SELECT sentiment, count(*) AS n FROM reviews WHERE sentiment IS NOT NULL GROUP BY sentiment)
"""

SENTIMENT_SPELLINGS_SQL = f"""
    SELECT sentiment, lower({_sql.trim_unicode('sentiment')}) AS normalized, count(*)::BIGINT AS n_rows
    FROM reviews GROUP BY sentiment
"""

REVIEW_STATUS_SQL = """
    SELECT review_id, CASE WHEN review IS NULL THEN 'null_review'
                           WHEN sentiment IS NULL THEN 'null_sentiment' ELSE 'ok' END AS status
    FROM reviews
"""

INVERSE_TOXIC_ACCURACY_SQL = """
    SELECT count(*)::BIGINT AS n_rows, 100.0 * avg(CASE WHEN quality = 1 - toxic THEN 1.0 ELSE 0.0 END) AS accuracy_pct
    FROM labels WHERE quality IS NOT NULL AND toxic IS NOT NULL
"""

LENGTHS_PER_SENTIMENT_SQL = f"""
    SELECT sentiment, count(*)::BIGINT AS n_rows, avg(length(review)) AS avg_chars,
           avg(len(tokens)) AS avg_tokens, max(len(tokens))::BIGINT AS max_tokens,
           count(*) FILTER (WHERE len(tokens) = 0)::BIGINT AS n_no_tokens
    FROM ({_sql.PREPARED}) GROUP BY sentiment
"""

TITLE_CLASS_COUNTS_SQL = """
    SELECT title_code, count(*)::BIGINT AS n_rows,
           count(*) FILTER (WHERE sentiment = 'positive')::BIGINT AS n_positive,
           count(*) FILTER (WHERE sentiment = 'negative')::BIGINT AS n_negative,
           count(*) FILTER (WHERE sentiment <> 'positive' AND sentiment <> 'negative')::BIGINT AS n_other
    FROM reviews WHERE review IS NOT NULL AND sentiment IS NOT NULL GROUP BY title_code
"""

SPLIT_CLASS_COUNTS_SQL = f"""
    SELECT s.split, s.sentiment, l.label, s.n::BIGINT AS n_rows
    FROM (SELECT {_sql.split('clean')} AS split, sentiment, count(*) AS n FROM ({_sql.PREPARED}) GROUP BY ALL) s
    JOIN ({_sql.LABELS}) l USING (sentiment)
"""

TOP_TERMS_PER_SENTIMENT_SQL = f"""
    SELECT sentiment, rank, token, n_occurrences FROM (
        SELECT sentiment, token, n_occurrences,
               row_number() OVER (PARTITION BY sentiment ORDER BY n_occurrences DESC, token ASC)::INTEGER AS rank
        FROM (SELECT sentiment, token, count(*)::BIGINT AS n_occurrences
              FROM (SELECT sentiment, unnest(tokens) AS token FROM ({_sql.PREPARED})) GROUP BY ALL))
    WHERE rank <= 20
"""

TERM_COUNTS_SQL = f"""
    SELECT token, count(*)::BIGINT AS n_occurrences, count(DISTINCT review_id)::BIGINT AS n_reviews
    FROM (SELECT review_id, unnest(tokens) AS token FROM ({_sql.PREPARED})) GROUP BY token
"""

FREQUENT_WORDS_SQL = f"""
    SELECT token AS word, count(*)::BIGINT AS n_occurrences
    FROM (SELECT unnest(tokens) AS token FROM ({_sql.PREPARED})) GROUP BY token HAVING count(*) >= 5
"""

RATINGS_PER_SENTIMENT_SQL = f"""
    SELECT sentiment, count(*)::BIGINT AS n_rows, count(rating)::BIGINT AS n_rated, avg(rating::DOUBLE) AS avg_rating,
           count(*) FILTER (WHERE rating <= 4)::BIGINT AS n_low,
           count(*) FILTER (WHERE rating BETWEEN 5 AND 6)::BIGINT AS n_mid,
           count(*) FILTER (WHERE rating >= 7)::BIGINT AS n_high,
           count(*) FILTER (WHERE (lower({_sql.trim_unicode('sentiment')}) = 'positive' AND rating <= 4)
                             OR (lower({_sql.trim_unicode('sentiment')}) = 'negative' AND rating >= 7))::BIGINT
               AS n_contradicting
    FROM reviews GROUP BY sentiment
"""

STOP_WORD_IMPACT_SQL = f"""
    WITH p AS (SELECT review_id, list_filter(string_split({_sql.clean('review')}, ' '),
                                             lambda t: t <> '' AND list_contains({_sql.STOP_LIST}, t)) AS toks
               FROM reviews WHERE review IS NOT NULL AND sentiment IS NOT NULL),
    t AS (SELECT review_id, unnest(toks) AS word FROM p)
    SELECT word, count(*)::BIGINT AS n_occurrences, count(DISTINCT review_id)::BIGINT AS n_reviews,
           count(DISTINCT review_id) / (SELECT count(*) FROM p)::DOUBLE AS review_share
    FROM t GROUP BY word
"""

LATE_LOADS_PER_MONTH_SQL = """
    SELECT date_trunc('month', CAST(epoch_us(posted_at) // 86400000000 AS INTEGER) * INTERVAL 1 DAY + DATE '1970-01-01')::DATE
               AS posted_month,
           count(*)::BIGINT AS n_reviews,
           count(*) FILTER (WHERE (epoch_us(loaded_at) - epoch_us(posted_at)) / 86400000000.0 > 30)::BIGINT AS n_late,
           max((epoch_us(loaded_at) - epoch_us(posted_at)) / 86400000000.0) AS max_delay_days
    FROM reviews GROUP BY 1
"""

LANGUAGE_TAGS_SQL = f"""
    SELECT lang,
           split_part(split_part(lower({_sql.trim_unicode('lang')}), '-', 1), '_', 1) AS normalized,
           count(*)::BIGINT AS n_rows, count(*) / (SELECT count(*) FROM reviews)::DOUBLE AS row_share
    FROM reviews GROUP BY lang
"""

REVIEWER_ACTIVITY_SQL = f"""
    WITH r AS (SELECT reviewer, lower({_sql.trim_unicode('sentiment')}) AS norm FROM reviews)
    SELECT reviewer, count(*)::BIGINT AS n_reviews,
           count(*) FILTER (WHERE norm = 'positive')::BIGINT AS n_positive,
           count(*) FILTER (WHERE norm = 'negative')::BIGINT AS n_negative,
           count(*) FILTER (WHERE norm IS NULL OR (norm <> 'positive' AND norm <> 'negative'))::BIGINT AS n_other,
           count(*) / (SELECT count(*) FROM reviews)::DOUBLE AS review_share
    FROM r GROUP BY reviewer
"""

TITLE_MONTH_POSITIVE_SHARE_SQL = """
    SELECT title_code,
           date_trunc('month', CAST(epoch_us(posted_at) // 86400000000 AS INTEGER) * INTERVAL 1 DAY + DATE '1970-01-01')::DATE
               AS posted_month,
           count(*)::BIGINT AS n_rows,
           avg(CASE WHEN sentiment = 'positive' THEN 1.0 ELSE 0.0 END) AS positive_share
    FROM reviews WHERE review IS NOT NULL AND sentiment IS NOT NULL
    GROUP BY 1, 2
"""

LOADS_PER_HOUR_SQL = """
    SELECT date_trunc('hour', loaded_at) AS hour_start, count(*) AS n_reviews FROM reviews GROUP BY 1
"""

LONG_REVIEWS_SQL = f"""
    WITH rows AS (SELECT review_id, sentiment, length({_sql.clean('review')}) AS clean_length
                  FROM reviews WHERE review IS NOT NULL AND sentiment IS NOT NULL),
    limits AS (SELECT sentiment, quantile_cont(clean_length::DOUBLE, 0.999) AS threshold FROM rows GROUP BY 1)
    SELECT review_id, sentiment, clean_length, threshold FROM rows JOIN limits USING (sentiment) WHERE clean_length > threshold
"""

UNSEEN_REQUEST_WORDS_SQL = f"""
    WITH known AS (SELECT DISTINCT unnest(tokens) AS token FROM ({_sql.PREPARED})),
    requests AS (
        SELECT request_id, date_trunc('month', received_at)::DATE AS month_start, client,
               {_sql.tokens(_sql.clean('text'))} AS tokens
        FROM (SELECT DISTINCT * FROM scoring_requests)
    ),
    words AS (
        SELECT month_start, client, count(*) AS n_tokens, count(*) FILTER (WHERE token NOT IN (FROM known)) AS n_unseen
        FROM (SELECT month_start, client, unnest(tokens) AS token FROM requests) GROUP BY ALL
    )
    SELECT month_start, client, n_requests, coalesce(n_tokens, 0) AS n_tokens, coalesce(n_unseen, 0) AS n_unseen,
           100.0::DOUBLE * n_unseen / n_tokens AS unseen_pct
    FROM (SELECT month_start, client, count(*) AS n_requests FROM requests GROUP BY ALL)
    LEFT JOIN words USING (month_start, client)
"""
