"""The label dictionary: raw class values -> 0.0, 1.0, ... by falling frequency."""

from __future__ import annotations

from pyspark.ml.feature import IndexToString, StringIndexerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentimill.session import cut_lineage

#: A model has one row of coefficients per class, so the classes to train on must fit into memory.
MAX_CLASSES = 100_000


def label_dictionary(df: DataFrame, class_col: str = "sentiment", label_col: str = "label") -> DataFrame:
    """One row per distinct non-null class value: value, label and row count.

    Values are compared exactly (case and surrounding spaces count).  Labels run
    0.0, 1.0, ... by falling count; equal counts are ordered by the value in
    code-point order, as Spark's ``StringIndexer`` orders them.  The count is a
    partially aggregated group-by, so a dominant class costs no skew, and no task
    ever holds all values: they are numbered where they lie after a range sort.
    """
    counts = df.where(F.col(class_col).isNotNull()).groupBy(class_col).agg(F.count(F.lit(1)).alias("n_rows"))
    numbered = with_row_numbers(counts, F.desc("n_rows"), F.asc(class_col), number_col=label_col)
    return numbered.select(class_col, F.col(label_col).cast("double").alias(label_col), "n_rows")


def with_row_numbers(df: DataFrame, *order: Column, number_col: str) -> DataFrame:
    """Number the rows 0, 1, 2, ... in a total order, without bringing them together.

    Rows are sorted across partitions; a row's number is its place in its partition plus the sizes of
    the partitions before.  Only these sizes, one per partition, meet in one task.
    """
    # Stored, so that places and sizes come from one and the same sort.
    placed = cut_lineage(df.orderBy(*order).withColumn("__place", F.monotonically_increasing_id()))
    part = F.shiftright("__place", 33)
    sizes = placed.groupBy(part.alias("__part")).agg(F.count("*").alias("n"), F.min("__place").alias("first"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = sizes.select("__part", (before - F.col("first")).alias("__shift"))
    numbered = placed.withColumn("__part", part).join(F.broadcast(shifts), "__part")
    return numbered.withColumn(number_col, F.col("__place") + F.col("__shift")).drop("__place", "__part", "__shift")


def class_values(df: DataFrame, class_col: str = "sentiment") -> list[str]:
    """The class values in label order (index i has label i), for training a model.

    Collects only the distinct values, at most ``MAX_CLASSES`` of them: a
    column with more is rejected instead of being pulled to the driver.  Jobs that only attach labels
    join :func:`label_dictionary` and have no such limit.
    """
    counts = df.where(F.col(class_col).isNotNull()).groupBy(class_col).agg(F.count(F.lit(1)).alias("n_rows"))
    rows = counts.orderBy(F.desc("n_rows"), class_col).select(class_col).limit(MAX_CLASSES + 1).collect()
    if len(rows) > MAX_CLASSES:
        raise ValueError(f"column '{class_col}' has more than {MAX_CLASSES} distinct values; not a class column")
    return [r[0] for r in rows]


def with_labels(df: DataFrame, class_col: str = "sentiment", label_col: str = "label") -> DataFrame:
    """Rows with a class, and the label that :func:`label_dictionary` gives it.

    The planner broadcasts a small dictionary; a large one is joined by value, where adaptive execution
    splits a dominant class.
    """
    dictionary = label_dictionary(df, class_col, label_col)
    return df.join(dictionary.select(class_col, label_col), class_col)


def label_indexer(
    labels: list[str], class_col: str = "sentiment", label_col: str = "label", handle_invalid: str = "error"
) -> StringIndexerModel:
    """A fitted ``StringIndexerModel`` for a known dictionary (no extra pass over the data)."""
    return StringIndexerModel.from_labels(
        labels, inputCol=class_col, outputCol=label_col, handleInvalid=handle_invalid
    )


def label_names(labels: list[str], prediction_col: str = "prediction", output_col: str = "predicted_class") -> IndexToString:
    """Maps a predicted index back to its class value; saved inside scoring pipelines."""
    return IndexToString(inputCol=prediction_col, outputCol=output_col, labels=labels)


def cast_class_to_string(df: DataFrame, class_col: str) -> DataFrame:
    """Class columns of any type are indexed on their decimal/string text."""
    return df.withColumn(class_col, F.col(class_col).cast("string"))
