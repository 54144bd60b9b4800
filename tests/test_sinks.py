"""A failed write leaves the earlier table or model in use."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from sentimill.sources import sinks


def test_failed_write_leaves_the_earlier_table(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(RuntimeError, match="no complete version"):
        sinks.read_complete(spark, path)
    sinks.write_table(spark.range(10).withColumn("half", F.col("id") % 2), path, "half")
    failing = spark.range(100, numPartitions=8).withColumn("half", F.when(F.col("id") > 90, F.raise_error(F.lit("stopped"))).otherwise(0))
    with pytest.raises(Exception, match="stopped"):
        sinks.write_table(failing, path, "half")
    assert sinks.read_complete(spark, path).count() == 10
    # A table may be replaced by what is read from it.
    sinks.write_table(sinks.read_complete(spark, path).where("half = 0"), path)
    assert sorted(r.id for r in sinks.read_complete(spark, path).collect()) == [0, 2, 4, 6, 8]


def test_half_saved_model_is_never_loaded(spark, tmp_path):
    def pipeline(number):
        return PipelineModel([SQLTransformer(statement=f"SELECT *, {number} AS answer FROM __THIS__")])

    path = str(tmp_path / "model")
    sinks.save_model(pipeline(1), path)
    pipeline(2).save(sinks.new_version(spark, path))  # stopped before it was marked as complete
    assert sinks.load_model(path).transform(spark.range(1)).first().answer == 1
    sinks.save_model(pipeline(3), path)
    assert sinks.load_model(path).transform(spark.range(1)).first().answer == 3
