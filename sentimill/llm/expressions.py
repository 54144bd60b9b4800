"""Small building blocks for nested column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each of an array's integers, ``combine`` of all up to it.

    ``combine`` is associative and leaves a value as it is when combined with 0.  Appending to an array copies it,
    so the values are taken in blocks of about the square root of their number.
    """

    def scan(block: Column) -> Column:
        start = F.struct(F.lit(0).alias("last"), F.array().cast("array<int>").alias("all"))

        def add(state: Column, value: Column) -> Column:
            return let(combine(state["last"], value), lambda new: F.struct(new.alias("last"), F.concat(state["all"], F.array(new)).alias("all")))

        return F.aggregate(block, start, add, lambda state: state["all"])

    def join(blocks: Column) -> Column:
        ends = scan(F.transform(blocks, lambda block: F.coalesce(F.get(block, F.size(block) - 1), F.lit(0))))
        before = let(ends, lambda e: F.transform(blocks, lambda _, i: F.coalesce(F.get(e, i - 1), F.lit(0))))
        pairs = F.arrays_zip(blocks.alias("block"), before.alias("before"))
        return F.flatten(F.transform(pairs, lambda pair: F.transform(pair["block"], lambda value: combine(pair["before"], value))))

    def cut(array: Column) -> Column:
        width = F.greatest(F.ceil(F.sqrt(F.size(array))).cast("int"), F.lit(1))
        starts = F.sequence(F.lit(1), F.greatest(F.size(array), F.lit(1)), width)
        return F.transform(starts, lambda start: scan(F.slice(array, start, width)))

    return let(let(values, cut), join)
