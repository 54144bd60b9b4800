"""What the saved classifier does with the texts sent for scoring, for the people who work with its answers.

``labelling_queue`` says which texts to label next, ``word_impact`` why a text got its answer, and
``rescoring_changes`` which answers a retrained model would change.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.functions import text
from sentimill.operators import features
from sentimill.operators.corpus import prepared_rows
from sentimill.operators.duplicates import has_alnum, text_key
from sentimill.operators.labels import with_row_numbers
from sentimill.plans.model_jobs import PIPELINE_TEXT_COL, changed_corpus, compare_models, score_requests, tfidf_pipeline
from sentimill.session import fresh_folder, read_table
from sentimill.sources import sinks


def unsure_texts(pipeline: PipelineModel, requests: DataFrame, labelled: DataFrame) -> DataFrame:
    """Texts of ``requests`` (request_id, text) by falling doubt of the model, each text once.

    Texts are equal if their clean text is.  Those without a letter or digit are left out, and so are
    those among the clean texts ``labelled`` (clean).  ``margin`` is the gap between the two likeliest
    classes, and ``position`` counts from 1.  Every request is scored where it lies; only ids and digests
    are shuffled.
    """
    rows = requests.where(F.col("text").isNotNull()).withColumn("clean", text.clean_text("text")).where(has_alnum("clean"))
    scored = pipeline.transform(rows.select("request_id", F.col("text").alias(PIPELINE_TEXT_COL), text_key("clean").alias("key")))
    likeliest = F.sort_array(vector_to_array("probability"), asc=False)
    # A model of one class is never in doubt.
    margin = likeliest[0] - F.coalesce(F.get(likeliest, F.lit(1)), F.lit(0.0))
    texts = scored.select("key", "request_id", margin.alias("margin")).groupBy("key").agg(
        F.min("request_id").alias("request_id"), F.count_distinct("request_id").alias("n_requests"), F.max("margin").alias("margin")
    )
    known = labelled.select(text_key("clean").alias("key")).distinct()
    numbered = with_row_numbers(texts.join(known, "key", "left_anti"), F.asc("margin"), F.asc("request_id"), number_col="position")
    return numbered.select("request_id", "n_requests", "margin", (F.col("position") + 1).alias("position"))


def bucket_effects(pipeline: PipelineModel) -> DataFrame:
    """``(bucket, effects)``: how much one token of a bucket adds to the score of each class.

    One row per hash bucket, read from the fitted weights of a TF-IDF pipeline.
    """
    idf, model = pipeline.stages[-3], pipeline.stages[-2]
    weights = model.coefficientMatrix.toArray() * idf.idf.toArray()
    if len(weights) == 1:
        # A model of two classes keeps the second one's weights only.
        weights = np.vstack([np.zeros_like(weights), weights])
    spark = SparkSession.active()
    return spark.createDataFrame([(i, effects) for i, effects in enumerate(weights.T.tolist())], "bucket int, effects array<double>")


def _probability(scores: Column, of: Column) -> Column:
    """Softmax probability of one class; the chosen score may be infinite, as in a model that saw one class only."""
    chosen = F.get(scores, of)
    others = F.transform(scores, lambda score, i: F.when(i == of, F.lit(1.0)).otherwise(F.exp(score - chosen)))
    return 1 / F.aggregate(others, F.lit(0.0), lambda total, part: total + part)


def token_impacts(pipeline: PipelineModel, requests: DataFrame) -> DataFrame:
    """What the predicted class of each request would lose in probability without each of its tokens.

    The classifier adds up one score per class over the tokens, so leaving out a token subtracts its
    share: a text of many tokens needs one pass, not one scoring per token.  Repeated requests count
    once; null texts and texts without tokens give no rows.
    """
    rows = requests.select("request_id", F.col("text").alias(PIPELINE_TEXT_COL)).dropna().dropDuplicates(["request_id"])
    raw = vector_to_array("rawPrediction")
    binary = pipeline.stages[-2].coefficientMatrix.numRows == 1
    scores = F.array(F.lit(0.0), F.get(raw, F.lit(1))) if binary else raw
    scored = pipeline.transform(rows).select(
        "request_id", scores.alias("scores"), F.col("prediction").cast("int").alias("predicted"), F.explode_outer("tokens").alias("token")
    )
    counted = scored.where(F.col("token").isNotNull()).groupBy("request_id", "scores", "predicted", "token").agg(
        F.count(F.lit(1)).alias("n_occurrences")
    )
    joined = features.term_buckets(counted).join(F.broadcast(bucket_effects(pipeline)), "bucket")
    without = F.zip_with("scores", "effects", lambda score, effect: score - F.col("n_occurrences") * effect)
    impact = _probability(F.col("scores"), F.col("predicted")) - _probability(without, F.col("predicted"))
    return joined.select("request_id", "token", "n_occurrences", impact.alias("impact"))


# --- jobs over a folder of tables -------------------------------------------------------


def labelling_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts sent for scoring that nobody has labelled, those the model is least sure of first."""
    pipeline = sinks.load_model(tfidf_pipeline(spark, tables_dir, fresh_folder(spark, "labelling")))
    reviews = prepared_rows(read_table(spark, tables_dir, "reviews").select("review", "sentiment"))
    labelled = reviews.select(text.clean_text("review").alias("clean"))
    return unsure_texts(pipeline, read_table(spark, tables_dir, "scoring_requests").select("request_id", "text"), labelled)


def word_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each word of a scored request spoke for the predicted sentiment, or against it."""
    pipeline = sinks.load_model(tfidf_pipeline(spark, tables_dir, fresh_folder(spark, "word-impact")))
    return token_impacts(pipeline, read_table(spark, tables_dir, "scoring_requests"))


def rescoring_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that a model retrained on the changed corpus answers differently from the model in use.

    Both models are only read, so whichever is in use stays so.
    """
    root = fresh_folder(spark, "rescoring")
    current = tfidf_pipeline(spark, tables_dir, f"{root}/current")
    _, saved = compare_models(changed_corpus(spark, tables_dir, root), f"{root}/candidate", ("tfidf",))
    requests = read_table(spark, tables_dir, "scoring_requests")

    def answers(path: str, name: str) -> DataFrame:
        scored = score_requests(sinks.load_model(path), requests)
        return scored.select("request_id", F.col("predicted_class").alias(f"{name}_class"), F.col("probability").alias(f"{name}_probability"))

    both = answers(current, "current").join(answers(saved["tfidf"].path, "candidate"), "request_id")
    return both.where("current_class <> candidate_class").select(
        "request_id", "current_class", "candidate_class", "current_probability", "candidate_probability"
    )
