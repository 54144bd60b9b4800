"""Audits with models that have not seen the reviews they score, and landing tables kept by day."""

from __future__ import annotations

from collections import Counter

from sentimill.plans import io_jobs, model_audits, model_jobs


def test_label_noise_scores_every_prepared_review(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    rows = model_audits.label_noise_scores(spark, tables).collect()
    reviews = spark.read.parquet(f"{tables}/reviews.parquet").where("review IS NOT NULL AND sentiment IS NOT NULL")
    expected = {r.review_id: r.sentiment for r in reviews.collect()}
    assert {r.review_id: r.sentiment for r in rows} == expected and len(rows) == len(expected)
    assert all(0 <= r.own_probability <= 1 for r in rows)
    classes = len(set(expected.values()))
    assert all(r.own_probability >= 1 / classes for r in rows if r.predicted == r.sentiment)


def test_backtest_trains_on_earlier_reviews_only(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    rows = model_audits.quarterly_backtest(spark, tables).orderBy("quarter_start").collect()
    posted = [
        r.posted_at.date()
        for r in spark.read.parquet(f"{tables}/reviews.parquet")
        .where("review IS NOT NULL AND sentiment IS NOT NULL AND posted_at IS NOT NULL").collect()
    ]
    assert rows
    for r in rows:
        assert r.n_train == sum(day < r.quarter_start for day in posted)
        assert r.n_test > 0 and 0 <= r.accuracy_pct <= 100 and 0 <= r.majority_pct <= 100


def test_reloading_a_day_leaves_the_table_as_it_was(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    records = io_jobs.csv_landing_ingest(spark, tables).withColumn("day", io_jobs.landing_day()).collect()
    expected = Counter((r.day, r.status == "ok") for r in records)
    got = io_jobs.landing_day_reload(spark, tables).collect()
    assert {r.landing_day for r in got} == {r.day for r in records}
    assert all((r.n_ok, r.n_bad) == (expected[r.landing_day, True], expected[r.landing_day, False]) for r in got)


def test_candidate_is_promoted_if_no_less_accurate(spark, data_dir):
    rows = {r.model: r for r in model_jobs.retrain_and_promote(spark, f"{data_dir}/sf0.001").collect()}
    current, candidate = rows["current"], rows["candidate"]
    assert current.n_test == candidate.n_test > 0
    assert candidate.in_use == (candidate.accuracy_pct >= current.accuracy_pct) and current.in_use != candidate.in_use
