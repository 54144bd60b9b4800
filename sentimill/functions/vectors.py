"""Column helpers for ML vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sparse_entries(vector_col: str) -> Column:
    """``array<struct<index:int, value:double>>`` of the stored entries of a vector.

    For a sparse vector these are exactly its stored indices and values (an
    explicit 0.0 entry is kept); a dense vector lists every position.  Nothing
    is densified, so a 4096-wide hashed vector stays as small as its text.
    """
    raw = F.unwrap_udt(F.col(vector_col))
    dense_values = raw["values"]
    dense_positions = F.when(
        F.size(dense_values) > 0, F.sequence(F.lit(0), F.size(dense_values) - 1)
    ).otherwise(F.array().cast("array<int>"))
    indices = F.when(raw["type"] == 0, raw["indices"]).otherwise(dense_positions)
    return F.arrays_zip(indices.alias("index"), dense_values.alias("value"))


def n_entries(vector_col: str) -> Column:
    """Number of stored entries (distinct buckets for a hashed count vector)."""
    raw = F.unwrap_udt(F.col(vector_col))
    return F.when(raw["type"] == 0, F.size(raw["indices"])).otherwise(F.size(raw["values"]))
