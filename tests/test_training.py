"""Classifier invariants: probabilities, reloads, tuning order, refusals, accuracy floors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from sentimill.operators import training
from sentimill.plans import classify, feature_jobs, model_jobs
from sentimill.session import fresh_folder
from sentimill.sources import sinks


@pytest.fixture(scope="module")
def review_model(spark, data_dir):
    corpus = classify.review_corpus(spark, f"{data_dir}/sf0.01")
    return corpus, classify.train_classifier(corpus, "tfidf")


def test_lang_beats_majority(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    corpus = classify.labelled_corpus(spark.read.parquet(f"{tables}/documents.parquet"), "doc_id", "text", "lang")
    result = classify.train_classifier(corpus, "tfidf")
    assert result.accuracy_pct > result.majority_pct


def test_tfidf_beats_majority_and_probabilities(spark, review_model):
    corpus, result = review_model
    assert result.accuracy_pct > result.majority_pct
    n_classes = len(corpus.labels)
    test = corpus.rows.where(F.col("split") == "test")
    scored = result.classifier.transform(result.feature_model.transform(test))
    rows = scored.select("prediction", vector_to_array("probability").alias("p")).collect()
    for r in rows:
        p = np.array(r.p)
        assert abs(p.sum() - 1) < 1e-9
        assert r.prediction == float(np.argmax(p))
        assert 1.0 / n_classes - 1e-12 <= p.max() <= 1.0


def test_probabilities_match_coefficients(spark, review_model):
    corpus, result = review_model
    model = result.classifier
    test = corpus.rows.where(F.col("split") == "test").limit(20)
    feats = result.feature_model.transform(test).select(vector_to_array("features").alias("x"))
    scored = model.transform(result.feature_model.transform(test)).select(vector_to_array("probability").alias("p"))
    coef, icpt = model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    for x, p in zip(feats.collect(), scored.collect()):
        margins = coef @ np.array(x.x) + icpt
        if len(margins) == 1:
            probs = np.array([1 / (1 + np.exp(margins[0])), 1 / (1 + np.exp(-margins[0]))])
        else:
            e = np.exp(margins - margins.max())
            probs = e / e.sum()
        np.testing.assert_allclose(probs, p.p, rtol=1e-7, atol=1e-9)


def test_grid_search_marks_first_best(spark, data_dir):
    rows = model_jobs.grid_search_cv(spark, f"{data_dir}/sf0.001").collect()
    assert [(r.max_iter, r.reg_param) for r in rows] == list(training.PARAM_GRID)
    best = [r for r in rows if r.is_best]
    assert len(best) == 1
    top = max(r.cv_accuracy for r in rows)
    assert best[0].cv_accuracy == top
    assert best[0] == next(r for r in rows if r.cv_accuracy == top)
    assert all(0.0 <= r.cv_accuracy <= 1.0 for r in rows)


def test_saved_pipeline_scores_raw_text_identically(spark, data_dir):
    rows = model_jobs.model_sink(spark, f"{data_dir}/sf0.001").collect()
    assert {r.feature_set for r in rows} == {"htf", "tfidf", "w2v"}
    assert all(r.n_same == r.n_scored > 0 for r in rows)


def test_training_refuses_unlabelled_input(spark, data_dir):
    requests = spark.read.parquet(f"{data_dir}/sf0.001/scoring_requests.parquet")
    with pytest.raises(ValueError, match="sentiment"):
        classify.labelled_corpus(requests, "request_id", "text", "sentiment")
    with pytest.raises(ValueError, match="sentiment"):
        from sentimill.plans.feature_build import build_feature_tables

        build_feature_tables(requests, fresh_folder(spark, "refused"), "request_id", "text", "sentiment")


def test_failed_feature_set_does_not_stop_others(spark, data_dir):
    corpus = classify.review_corpus(spark, f"{data_dir}/sf0.001")
    with pytest.raises(model_jobs.ModelComparisonFailed) as err:
        model_jobs.compare_models(corpus, fresh_folder(spark, "models"), feature_sets=("nope", "htf"))
    rows = {r.feature_set: r for r in err.value.results.collect()}
    assert rows["nope"].status == "failed" and rows["nope"].error
    assert rows["htf"].status == "ok" and rows["htf"].accuracy_pct is not None


def test_scoring_nulls_and_empty_text(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    path = model_jobs.tfidf_pipeline(spark, tables, fresh_folder(spark, "models"))
    pipeline = sinks.load_model(path)
    # Made-up requests: a null text, an empty one, a symbol-only one and a repeated row.
    requests = spark.createDataFrame(
        [(1, None), (2, ""), (3, "?!"), (4, "great movie"), (4, "great movie")], "request_id long, text string"
    )
    rows = {r.request_id: r for r in model_jobs.score_requests(pipeline, requests).collect()}
    assert len(rows) == 4
    assert rows[1].predicted_class is None and rows[1].probability is None
    assert rows[2].predicted_class == rows[3].predicted_class is not None
    labels = pipeline.stages[-1].getLabels()
    assert all(1.0 / len(labels) <= r.probability <= 1.0 for r in rows.values() if r.probability is not None)


def test_incremental_features_do_not_refit(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    full = {(r.request_id, r.bucket): r.weight for r in feature_jobs.incremental_features(spark, tables).collect()}
    idf = {r.bucket: r.idf for r in feature_jobs.idf_weights(spark, tables).collect()}
    counts = {(r.request_id, r.bucket): r["count"] for r in feature_jobs.incremental_features(spark, tables).collect()}
    assert all(abs(full[k] - counts[k] * idf[k[1]]) < 1e-9 for k in full)


def test_class_metrics_add_up(spark, review_model):
    corpus, result = review_model
    rows = classify.class_metrics(result.test_predictions, result.labels).collect()
    assert sum(r.n_actual for r in rows) == result.n_test
    assert sum(r.n_predicted for r in rows) == result.n_test
    correct = sum(r.n_correct for r in rows)
    assert abs(100.0 * correct / result.n_test - result.accuracy_pct) < 1e-9
    for r in rows:
        if r.precision is not None and r.recall is not None and r.precision + r.recall > 0:
            assert abs(r.f1 - 2 * r.precision * r.recall / (r.precision + r.recall)) < 1e-12


def test_features_fitted_on_training_rows_only(spark, review_model):
    corpus, result = review_model
    idf_model = result.feature_model.stages[-1]
    train = corpus.rows.where(F.col("split") == "train")
    assert idf_model.numDocs == train.count()
    assert idf_model.numDocs < corpus.rows.count()


def test_unlabelled_features_have_no_label_folders(spark, data_dir):
    from sentimill.plans import feature_jobs

    df = feature_jobs.unlabelled_feature_write(spark, f"{data_dir}/sf0.001")
    files = df.inputFiles()
    assert files and not any("label=" in f for f in files)
    assert df.where("n_tokens < n_buckets").count() == 0


def test_jobs_release_their_caches(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    before = len(spark.sparkContext._jsc.getPersistentRDDs())
    classify.tfidf_classifier(spark, tables).collect()
    model_jobs.grid_search_cv(spark, tables).collect()
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) == before


def test_saved_pipeline_cleans_text_by_the_settings_it_was_trained_with(spark):
    # Made-up reviews with accented words.
    rows = [(i, f"{'Génial' if i % 2 else 'Médiocre'}<br>film{i} ciné-club", "pos" if i % 2 else "neg") for i in range(80)]
    reviews = spark.createDataFrame(rows, "review_id long, review string, sentiment string")
    corpus = classify.labelled_corpus(reviews, removed="[^\\p{L}0-9 ]", replacement=" ", stop_words=["ciné"])
    results, saved = model_jobs.compare_models(
        corpus, fresh_folder(spark, "models"), ("htf", "w2v"), grid=((5, 0.5),), n_folds=3, vector_size=7, min_count=2
    )
    assert [(r.status, r.max_iter, r.reg_param) for r in results.collect()] == [("ok", 5, 0.5)] * 2
    text = spark.createDataFrame([("Très<b>GÉNIAL</b>, ciné-club!",)], "text string")
    scored = {name: sinks.load_model(model.path).transform(text).first() for name, model in saved.items()}
    assert scored["htf"].tokens == ["très", "génial", "club"]
    assert scored["htf"].predicted_class == "pos"
    assert scored["w2v"].features.size == 7


def test_saved_models_score_each_test_row_once(spark, tmp_path):
    # Made-up reviews that all have the same number.
    words = ["fine plot warm cast", "dull plot weak cast"]
    rows = [(1, f"{words[i % 2]} scene{i % 7} take{i}", "neg" if i % 2 else "pos") for i in range(60)]
    spark.createDataFrame(rows, "review_id long, review string, sentiment string").write.parquet(f"{tmp_path}/reviews.parquet")
    n_test = classify.review_corpus(spark, str(tmp_path)).rows.where("split = 'test'").count()
    scored = sorted(tuple(r) for r in model_jobs.model_sink(spark, str(tmp_path)).collect())
    assert scored == [(name, n_test, n_test) for name in ("htf", "tfidf", "w2v")]
