"""Applying a change feed (upserts and deletes) to a keyed table.

The winning change of a key is the one with the latest event time, ties broken
by the larger change id.  It is computed with ``max`` over a struct whose first
fields are the ordering keys: ``max`` is associative, commutative and
idempotent, so

* a key changed millions of times is reduced inside every input partition
  before the shuffle (no window holds all its changes in one task);
* redelivered identical changes and replayed micro-batches have no effect;
* the result does not depend on arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANGE_COLUMNS = ("review", "sentiment", "rating")


def winning_changes(
    changes: DataFrame,
    key_col: str = "review_id",
    time_col: str = "changed_at",
    id_col: str = "change_id",
    value_cols: Sequence[str] = CHANGE_COLUMNS,
) -> DataFrame:
    """One row per key: the latest change (``op``, values and its ``change_id``)."""
    packed = F.struct(
        F.col(time_col).alias("t"),
        F.col(id_col).alias("change_id"),
        F.col("op").alias("op"),
        *[F.col(c).alias(c) for c in value_cols],
    )
    winners = changes.groupBy(key_col).agg(F.max(packed).alias("w"))
    return winners.select(
        key_col,
        F.col("w.t").alias(time_col),
        F.col("w.change_id").alias(id_col),
        F.col("w.op").alias("op"),
        *[F.col(f"w.{c}").alias(c) for c in value_cols],
    )


def apply_changes(
    base: DataFrame,
    winners: DataFrame,
    key_col: str = "review_id",
    value_cols: Sequence[str] = CHANGE_COLUMNS,
    keep_cols: Sequence[str] = ("title_code",),
) -> DataFrame:
    """Merged table: deletes remove, upserts replace the values (nulls included), new keys insert.

    ``keep_cols`` keep their base values (null for inserted keys).  Output has
    ``last_change_id`` (null for rows without changes).  Both sides have one row
    per key, so the full outer join is one-to-one.
    """
    b = base.select(key_col, *keep_cols, *[F.col(c).alias(f"_base_{c}") for c in value_cols])
    w = winners.select(
        key_col, F.col("op").alias("_op"), F.col("change_id").alias("last_change_id"),
        *[F.col(c).alias(f"_new_{c}") for c in value_cols],
    )
    joined = b.join(w, key_col, "full_outer")
    changed = F.col("_op").isNotNull()
    merged = joined.where(~changed | (F.col("_op") != "delete")).select(
        key_col,
        *keep_cols,
        *[F.when(changed, F.col(f"_new_{c}")).otherwise(F.col(f"_base_{c}")).alias(c) for c in value_cols],
        "last_change_id",
    )
    return merged
