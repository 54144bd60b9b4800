"""Plan shape: JVM-only text work, pruned scans, partition pruning on read-back."""

from __future__ import annotations

import re

from sentimill.plans import corpus_jobs, feature_jobs, text_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_text_jobs_run_without_python(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    for job in (text_jobs.review_tokens, text_jobs.clean_review_text, corpus_jobs.term_frequencies, feature_jobs.tf_idf):
        plan = _plan(job(spark, tables))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(text_jobs.clean_review_text(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<review_id:bigint,review:string>" in plan


def test_feature_readback_prunes_label_folders(spark, data_dir):
    df = feature_jobs.feature_table_readback(spark, f"{data_dir}/sf0.001")
    assert re.search(r"PartitionFilters: \[isnotnull\(label#\d+\), \(label#\d+ = 0\.0\)\]", _plan(df))
    df.collect()
    executed = df._jdf.queryExecution().executedPlan()
    metrics = _scan_metrics(executed)
    assert metrics["numPartitions"] == 1, metrics


def _scan_metrics(plan) -> dict:
    """Metrics of the (single) file scan in an executed plan."""
    stack = [plan]
    while stack:
        node = stack.pop()
        if node.nodeName().startswith("Scan parquet") or "FileSourceScan" in node.getClass().getSimpleName():
            m = node.metrics()
            return {k: m.apply(k).value() for k in ("numFiles", "numPartitions") if m.contains(k)}
        children = node.children()
        for i in range(children.size()):
            stack.append(children.apply(i))
    raise AssertionError("no file scan in plan")
