"""The approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from sentimill.operators.corpus import prepared_corpus
from sentimill.plans import corpus_jobs, split_jobs


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def corpus(request, spark, data_dir):
    tables = f"{data_dir}/{request.param}"
    rows = prepared_corpus(spark.read.parquet(f"{tables}/reviews.parquet")).select("sentiment", "tokens").collect()
    return tables, rows


def test_distinct_terms_within_five_percent(spark, corpus):
    tables, rows = corpus
    exact = len({t for r in rows for t in r.tokens})
    (got,) = corpus_jobs.approx_distinct_terms(spark, tables).collect()
    assert abs(got.n_terms - exact) <= 0.05 * exact


def test_length_quantiles_rank_error(spark, corpus):
    tables, rows = corpus
    lengths = defaultdict(list)
    for r in rows:
        lengths[r.sentiment].append(len(r.tokens))
    got = {r.sentiment: r for r in corpus_jobs.approx_length_quantiles(spark, tables).collect()}
    assert set(got) == set(lengths)
    for cls, values in lengths.items():
        n = len(values)
        for p, v in ((0.5, got[cls].q50), (0.9, got[cls].q90), (0.99, got[cls].q99)):
            assert v in values
            assert sum(x <= v for x in values) >= (p - 0.01) * n
            assert sum(x < v for x in values) <= (p + 0.01) * n


def test_heavy_terms_error_bounds(spark, corpus):
    tables, rows = corpus
    counts = Counter(t for r in rows for t in r.tokens)
    total = sum(counts.values())
    got = corpus_jobs.approx_heavy_terms(spark, tables).collect()
    assert len(got) == min(50, len(counts))
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    for r in got:
        assert abs(r.est_count - counts[r.token]) <= 0.001 * total
    fiftieth = sorted(counts.values(), reverse=True)[min(50, len(counts)) - 1]
    returned = {r.token for r in got}
    for token, c in counts.items():
        if c > fiftieth + 0.002 * total:
            assert token in returned
        if c < fiftieth - 0.002 * total:
            assert token not in returned


def test_sample_size_within_bounds(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    n = spark.read.parquet(f"{tables}/reviews.parquet").where("review IS NOT NULL AND sentiment IS NOT NULL").count()
    sample = split_jobs.review_sample(spark, tables).count()
    assert abs(sample - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_change_feed_latency_quantiles(spark, data_dir):
    from sentimill.plans import merge_jobs

    tables = f"{data_dir}/sf0.01"
    rows = spark.read.parquet(f"{tables}/review_updates.parquet").dropDuplicates(["change_id"]).collect()
    delays = defaultdict(list)
    for r in rows:
        day = r.changed_at.date()
        delays[day].append((r.arrived_at - r.changed_at).total_seconds() / 3600.0)
    got = {r.change_day: r for r in merge_jobs.change_feed_latency(spark, tables).collect()}
    assert set(got) == set(delays)
    for day, values in delays.items():
        g = got[day]
        assert g.n_changes == len(values)
        assert abs(g.max_delay_hours - max(values)) < 1e-6
        for p, v in ((0.5, g.median_delay_hours), (0.99, g.p99_delay_hours)):
            assert any(abs(v - x) < 1e-6 for x in values)
            n = len(values)
            assert sum(x <= v + 1e-9 for x in values) >= (p - 0.01) * n
            assert sum(x < v - 1e-9 for x in values) <= (p + 0.01) * n
