"""Labelling queue, word impacts and answers that a retrained model would change."""

from __future__ import annotations

from collections import Counter

import pytest

from sentimill.functions.text import clean_text
from sentimill.plans import classify, model_audits, request_jobs
from sentimill.plans.model_jobs import PIPELINE_TEXT_COL

# Reviews and requests made up for the tests.
REVIEWS = [
    ("good plot and warm cast", "positive"), ("warm film, good fun", "positive"), ("a good, good night out", "positive"),
    ("bad plot and cold cast", "negative"), ("cold film, bad sound", "negative"), ("a bad evening", "negative"),
    ("plot fine, cast fine", "mixed"), ("fine film", "mixed"), ("fine sound, slow plot", "mixed"),
]
REQUESTS = [
    (1, "good film with a cold cast, cold"), (1, "good film with a cold cast, cold"), (2, "Fine & slow"), (3, None), (4, ""),
    (5, "!!!"), (6, "fine <b>slow"), (7, "unheard words only"), (8, "Bad EVENING, bad."), (9, "a bad evening"),
]


def pipeline_over(spark, classes):
    rows = [(i, text, name) for i, (text, name) in enumerate(REVIEWS * 6) if name in classes]
    corpus = classify.labelled_corpus(spark.createDataFrame(rows, "review_id long, review string, sentiment string"), split_key="review_id")
    return classify.train_classifier(corpus).scoring_pipeline(PIPELINE_TEXT_COL)


@pytest.fixture(scope="module")
def requests(spark):
    return spark.createDataFrame(REQUESTS, "request_id long, text string")


@pytest.mark.parametrize("classes", [("positive",), ("positive", "negative"), ("positive", "negative", "mixed")])
def test_impact_is_what_scoring_without_the_word_loses(spark, requests, classes):
    pipeline = pipeline_over(spark, classes)
    scored = {r.request_id: r for r in pipeline.transform(requests.dropna()).collect()}
    got = {(r.request_id, r.token): r for r in request_jobs.token_impacts(pipeline, requests).collect()}
    expected = {(key, token): n for key, r in scored.items() for token, n in Counter(r.tokens).items()}
    assert {key: r.n_occurrences for key, r in got.items()} == expected
    rest = [(*key, " ".join(t for t in scored[key[0]].tokens if t != key[1])) for key in expected]
    without = pipeline.transform(spark.createDataFrame(rest, "request_id long, token string, text string")).collect()
    for r in without:
        before = scored[r.request_id]
        chosen = int(before.prediction)
        assert got[r.request_id, r.token].impact == pytest.approx(before.probability[chosen] - r.probability[chosen], abs=1e-9)


def test_queue_holds_each_unlabelled_text_once(spark, requests):
    pipeline = pipeline_over(spark, ("positive", "negative", "mixed"))
    labelled = spark.createDataFrame(REVIEWS, "review string, sentiment string").select(clean_text("review").alias("clean"))
    rows = request_jobs.unsure_texts(pipeline, requests, labelled).orderBy("position").collect()
    # "Fine & slow" and "fine <b>slow" have the same clean text; request 9 has a label.
    assert {r.request_id: r.n_requests for r in rows} == {1: 1, 2: 2, 7: 1, 8: 1}
    assert [r.position for r in rows] == [1, 2, 3, 4]
    assert [r.margin for r in rows] == sorted(r.margin for r in rows) and all(0 <= r.margin <= 1 for r in rows)
    assert request_jobs.unsure_texts(pipeline, requests.limit(0), labelled).count() == 0


def test_retrained_model_changes_listed_answers_only(spark, data_dir):
    rows = request_jobs.rescoring_changes(spark, f"{data_dir}/sf0.001").collect()
    assert len({r.request_id for r in rows}) == len(rows)
    assert all(r.current_class != r.candidate_class and 0 < r.current_probability <= 1 for r in rows)


def test_learning_curve_ends_at_the_full_classifier(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    rows = model_audits.learning_curve(spark, tables).orderBy("train_share").collect()
    full = classify.tfidf_classifier(spark, tables).first()
    assert [r.train_share for r in rows] == list(model_audits.TRAIN_SHARES)
    assert [r.n_train for r in rows] == sorted(r.n_train for r in rows)
    assert (rows[-1].n_train, rows[-1].n_test) == (full.n_train, full.n_test)
    assert rows[-1].accuracy_pct == pytest.approx(full.accuracy_pct)
