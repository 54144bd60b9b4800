"""Streaming jobs on small made-up feeds: restarts, redeliveries, late rows, retries."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from sentimill.plans.merge_jobs import merged_reviews
from sentimill.streaming import jobs, merged_table


def _ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 1, day, hour, 0, 0)


def _feed(spark, rows, schema, landing, name):
    """Write one arriving file (a made-up batch) into the landing folder."""
    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(staging + "/out")
    (part,) = [f for f in os.listdir(staging + "/out") if f.endswith(".parquet")]
    os.replace(f"{staging}/out/{part}", f"{landing}/{name}.parquet")


def _run(start):
    query = start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()


UPDATE_SCHEMA = (
    "change_id long, review_id long, op string, review string, sentiment string, rating int, "
    "changed_at timestamp, arrived_at timestamp"
)


def test_review_merge_stream_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = f"{root}/landing"
    os.makedirs(landing)
    # Made-up corpus and change feed: a late change, a redelivered change, a delete,
    # a delete of an unknown id and an insert.
    base = spark.createDataFrame(
        [(1, "T1", "good film", "positive", 9), (2, "T1", "bad film", "negative", 2), (3, "T2", "ok", "neutral", 5)],
        "review_id long, title_code string, review string, sentiment string, rating int",
    )
    first = [
        (10, 1, "upsert", "great film", "positive", 10, _ts(5), _ts(5, 1)),
        (11, 2, "delete", None, None, None, _ts(5), _ts(5, 2)),
        (11, 2, "delete", None, None, None, _ts(5), _ts(5, 2)),
    ]
    second = [
        (9, 1, "upsert", "older text", "negative", 1, _ts(4), _ts(9)),
        (12, 4, "upsert", "new one", "positive", None, _ts(6), _ts(9, 1)),
        (13, 99, "delete", None, None, None, _ts(6), _ts(9, 2)),
        (10, 1, "upsert", "great film", "positive", 10, _ts(5), _ts(5, 1)),
    ]
    table, schema = f"{root}/merged", spark.createDataFrame([], UPDATE_SCHEMA).schema
    for i, seen in enumerate((first, first + second)):
        _feed(spark, seen[len(first) * i :], UPDATE_SCHEMA, landing, f"part-{i}")
        _run(lambda: jobs.start_review_merge(spark, landing, schema, f"{root}/checkpoint", base, table))
        updates = spark.createDataFrame(seen, UPDATE_SCHEMA)
        batch = sorted(map(tuple, merged_reviews(base, updates).collect()))
        assert sorted(map(tuple, merged_table.read(spark, table).collect())) == batch
    assert [r[0] for r in batch] == [1, 3, 4]
    assert batch[0][2] == "great film" and batch[0][5] == 10


def test_merged_table_rewrites_only_touched_buckets_and_applies_a_batch_once(spark):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up corpus with a repeated review.
    rows = [(i % 40, "T1", f"text {i}", "positive", 5) for i in range(41)]
    merged_table.create(spark.createDataFrame(rows, "review_id long, title_code string, review string, sentiment string, rating int"), table)
    _, before = merged_table._current(spark, table)
    change = spark.createDataFrame([(1, 7, "upsert", None, "negative", 1, _ts(1), _ts(1))], UPDATE_SCHEMA)
    older = spark.createDataFrame([(0, 7, "delete", None, None, None, _ts(1), _ts(1))], UPDATE_SCHEMA)
    merged_table.apply_batch(change, table, 0)
    merged_table.apply_batch(older, table, 1)
    merged_table.apply_batch(spark.createDataFrame([(9, 7, "delete", None, None, None, _ts(9), _ts(9))], UPDATE_SCHEMA), table, 1)
    merged_table.apply_batch(change.limit(0), table, 2)
    _, after = merged_table._current(spark, table)
    assert sum(a != b for a, b in zip(before, after, strict=True)) == 1
    got = sorted((tuple(r) for r in merged_table.read(spark, table).collect()), key=str)
    expected = [(7, "T1", None, "negative", 1, 1) if row[0] == 7 else (*row, None) for row in rows]
    assert got == sorted(expected, key=str)


def test_label_counts_survive_restart(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = f"{root}/landing"
    os.makedirs(landing)
    schema = "review_id long, sentiment string, loaded_at timestamp"
    parts = [[(1, "positive", _ts(1)), (2, None, _ts(1))], [(3, "positive", _ts(2)), (4, " positive", _ts(2))]]
    out = f"{root}/counts"
    for i, rows in enumerate(parts):
        _feed(spark, rows, schema, landing, f"part-{i}")
        st = spark.createDataFrame([], schema).schema
        _run(lambda: jobs.start_label_counts(spark, landing, st, f"{root}/checkpoint", out))
    got = {r.sentiment: r.n_rows for r in spark.read.parquet(out).collect()}
    assert got == {"positive": 2, None: 1, " positive": 1}


def test_hourly_changes_count_late_and_redelivered_once(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = f"{root}/landing"
    os.makedirs(landing)
    parts = [
        [(1, 1, "upsert", "a", "positive", 1, _ts(3, 10), _ts(3, 11)), (2, 2, "delete", None, None, None, _ts(3, 10), _ts(3, 12))],
        [(2, 2, "delete", None, None, None, _ts(3, 10), _ts(3, 12)), (3, 3, "upsert", "b", "negative", 2, _ts(1, 5), _ts(20))],
        # Delivered after changes that arrived two weeks later.
        [(4, 4, "upsert", "c", "positive", 3, _ts(1, 5), _ts(4))],
    ]
    out = f"{root}/hourly"
    st = spark.createDataFrame([], UPDATE_SCHEMA).schema
    for i, rows in enumerate(parts):
        _feed(spark, rows, UPDATE_SCHEMA, landing, f"part-{i}")
        _run(lambda: jobs.start_hourly_changes(spark, landing, st, f"{root}/checkpoint", out))
    got = {r.hour_start: (r.n_changes, r.n_deletes) for r in spark.read.parquet(out).collect()}
    assert got == {_ts(3, 10): (2, 1), _ts(1, 5): (2, 0)}


def test_scoring_stream_answers_each_request_once(spark, data_dir):
    from sentimill.plans import model_jobs
    from sentimill.session import fresh_folder
    from sentimill.sources import sinks

    pipeline = sinks.load_model(model_jobs.tfidf_pipeline(spark, f"{data_dir}/sf0.001", fresh_folder(spark, "models")))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = f"{root}/landing"
    os.makedirs(landing)
    schema = "request_id long, text string, client string, received_at timestamp"
    # Made-up requests; request 2 is retried in the next batch, request 3 has no text.
    parts = [
        [(1, "a truly great movie", "web", _ts(1)), (2, "dull and boring", "mobile", _ts(1, 1))],
        [(2, "dull and boring", "mobile", _ts(1, 1)), (3, None, "web", _ts(2)), (4, "?!", "partner_api", _ts(20, 1))],
        # Delivered over two weeks late.
        [(5, "a great story", "web", _ts(1, 2))],
    ]
    out = f"{root}/predictions"
    st = spark.createDataFrame([], schema).schema
    for i, rows in enumerate(parts):
        _feed(spark, rows, schema, landing, f"part-{i}")
        _run(lambda: jobs.start_scoring(spark, landing, st, pipeline, f"{root}/checkpoint", out))
    streamed = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    batch_input = spark.createDataFrame(parts[0] + parts[1] + parts[2], schema)
    batch = sorted(tuple(r) for r in model_jobs.score_requests(pipeline, batch_input).collect())
    assert [r[0] for r in streamed] == [1, 2, 3, 4, 5]
    assert streamed == batch
    assert streamed[2][1] is None and streamed[2][2] is None
