"""Robust multivariate outliers among documents of one language and source.

What is normal differs by language and site, so each (language, source) group gets its own centre and
covariance of transformed text statistics.  Junk would distort a plain estimate; the minimum
covariance determinant uses the three quarters of the group that lie closest together, searched for from
several starting points.  Documents far from the centre in Mahalanobis distance are rejected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentimill.llm.batches import stored
from sentimill.llm.expressions import let

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SPACES = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\f\r"
SYMBOL_CHARS = "#*$%&|<>"
MIN_WORDS = 50
#: Rejected when more than this percentage of words repeat.
MAX_REPEATED = 50

#: Share of a group that the estimate rests on, the number of concentration steps towards it, and after how many
#: of them only the best start goes on.
CORE, STEPS, TRIALS = 0.75, 3, 2
#: Tasks over which one group's rows spread where groups are too many to broadcast their shapes; each shape is
#: repeated so often.
SHARES = 16
#: Squared Mahalanobis distance beyond which four normal variables fall once in a thousand times.
MAX_DISTANCE = 18.5
#: Smallest standard deviation of each value of ``transformed``, on its own scale: in a clean group most
#: hardly vary, yet word length differs far less between ordinary texts than the share of symbols does.
LEAST_DEVIATIONS = (0.1, 0.5, 0.35, 0.1)


def repeated_words(words: Column) -> Column:
    """Number of words inside a run of three that occurs at least twice in the array."""
    windows = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)),
    )

    def covered(windows: Column) -> Column:
        # Equal windows become neighbours; a repeated window covers the words up to the next one, three at most.
        placed = F.sort_array(F.transform(windows, lambda window, i: F.struct(window.alias("w"), i.alias("i"))))
        repeated = let(
            placed,
            lambda p: F.filter(
                p, lambda e, i: e["w"].eqNullSafe(F.get(p, i - 1)["w"]) | e["w"].eqNullSafe(F.get(p, i + 1)["w"])
            ),
        )
        starts = F.sort_array(F.transform(repeated, lambda e: e["i"]))
        return let(
            starts,
            lambda s: F.aggregate(
                F.transform(s, lambda at, i: F.least(F.coalesce(F.get(s, i + 1) - at, F.lit(3)), F.lit(3))),
                F.lit(0),
                lambda total, n: total + n,
            ),
        )

    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)))


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All columns but the text, plus ``STATISTICS`` and ``base_failed``.

    Words are runs without ASCII white space; null texts have none.  ``n_dup_lines`` counts lines with
    a word that equal an earlier one.  ``base_failed`` marks texts that are too short or repeat too
    much.  Input columns named like a result are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.array_remove(F.split(text, SPACES), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACE_CHARS, "")) > 0)
    counts = let(
        words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).cast("long").alias("n_repeat_words"))
    )
    results = {*STATISTICS, "base_failed"}
    kept = [name for name in docs.columns if name != text_col and name.lower() not in results]
    found = docs.select(
        *kept,
        counts.alias("__counts"),
        F.length(F.translate(text, SPACE_CHARS, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOL_CHARS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select(*kept, "__counts.*", "word_chars", "n_symbols", "n_dup_lines")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return found.select(*kept, *STATISTICS, failed.alias("base_failed"))


def transformed() -> list[Column]:
    """The statistics as a vector of roughly normal, length-independent values."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return [
        F.log1p(F.col("word_chars") / words),
        F.log1p(100 * F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1))),
        F.log1p(10 * F.col("n_repeat_words") / words),
        F.log1p(10 * F.col("n_dup_lines") / words),
    ]


def consistency() -> float:
    """Factor that makes the covariance of the central ``CORE`` of four normal variables unbiased."""
    low, high = 0.0, 100.0
    for _ in range(60):
        middle = (low + high) / 2
        inside = 1 - math.exp(-middle / 2) * (1 + middle / 2)
        low, high = (middle, high) if inside < CORE else (low, middle)
    half = low / 2
    return CORE / (1 - math.exp(-half) * (1 + half + half**2 / 2))


def _whitening(moments: DataFrame, size: int, scale: float) -> DataFrame:
    """Replace the covariances ``c{i}{j}`` of each group by the inverse ``w{i}{j}`` of their Cholesky factor."""

    def cell(name: str, i: int, j: int) -> Column:
        return F.col(f"{name}{i}{j}")

    for i in range(size):
        for j in range(i + 1):
            value = scale * cell("c", i, j) - sum((cell("l", i, k) * cell("l", j, k) for k in range(j)), F.lit(0.0))
            if i == j:
                least = LEAST_DEVIATIONS[i] ** 2
                value = F.sqrt(F.greatest(value + least, F.lit(least)))
            else:
                value = value / cell("l", j, j)
            moments = moments.withColumn(f"l{i}{j}", value)
    for i in range(size):
        for j in range(i + 1):
            rest = sum((cell("l", i, k) * cell("w", k, j) for k in range(j, i)), F.lit(0.0))
            moments = moments.withColumn(f"w{i}{j}", ((1.0 if i == j else 0.0) - rest) / cell("l", i, i))
    return moments


def reject_outliers(stats: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """``stats`` plus ``distance``, the squared robust Mahalanobis distance, and ``kept``.

    Concentration steps alternate between the centre and covariance of each group's core and the
    distances that define the core.  They start from the lower quartiles, the medians and the upper quartiles; the
    start whose core has the smallest covariance determinant wins.  Rows with a null group
    column form groups of their own; a group of one or of equal rows is kept whole; no rows give no
    rows.  ``distance`` and ``kept`` in the input are replaced.
    """
    size = 4
    base = [name for name in stats.columns if name.lower() not in ("distance", "kept")]
    hashable = [field.name for field in stats.schema.fields if "map<" not in field.dataType.simpleString()]
    rows = stats.select(
        *base,
        *[value.alias(f"v{i}") for i, value in enumerate(transformed())],
        F.struct(*group_cols).alias("__group"),
        F.pmod(F.xxhash64(*hashable), F.lit(SHARES)).cast("int").alias("__share"),
    )
    shares = F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("__share")
    cells = [(i, j) for i in range(size) for j in range(i + 1)]
    quartiles = rows.groupBy("__group").agg(*[F.percentile_approx(f"v{i}", [0.25, 0.5, 0.75]).alias(f"q{i}") for i in range(size)])
    moments = quartiles.withColumn("__start", F.explode(F.array(*map(F.lit, range(3))))).select(
        "__group",
        "__start",
        *[F.get(f"q{i}", "__start").alias(f"m{i}") for i in range(size)],
        # 1.349 standard deviations lie between the quartiles of a normal variable.
        *[(F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2) if i == j else F.lit(0.0)).alias(f"c{i}{j}") for i, j in cells],
    )
    scale = 1.0
    for step in range(STEPS + 1):
        shape = _whitening(moments, size, scale).drop(*[f"{x}{i}{j}" for x in "cl" for i, j in cells])
        if step == TRIALS:
            # The diagonal of the inverse factor is the larger, the smaller the determinant is.
            density = sum((F.log(f"w{i}{i}") for i in range(size)), F.lit(0.0)).alias("density")
            best = F.max(F.struct(density, *[name for name in shape.columns if name != "__group"])).alias("best")
            shape = shape.groupBy("__group").agg(best).select("__group", "best.*").drop("density")
        shape = stored(shape.select("*", shares), "robust-shapes")
        turned = [sum((F.col(f"w{i}{j}") * (F.col(f"v{j}") - F.col(f"m{j}")) for j in range(i + 1)), F.lit(0.0)) for i in range(size)]
        measured = rows.join(shape, ["__group", "__share"]).withColumn("distance", sum((F.pow(t, 2) for t in turned), F.lit(0.0)))
        if step == STEPS:
            return measured.select(*base, "distance", (F.col("distance") <= MAX_DISTANCE).alias("kept"))
        edges = measured.groupBy("__group", "__start").agg(F.percentile_approx("distance", CORE).alias("edge"))
        edge = stored(edges.select("*", shares), "core-edges")
        core = measured.select("__group", "__start", "__share", "distance", *[f"v{i}" for i in range(size)])
        moments = core.join(edge, ["__group", "__start", "__share"]).where("distance <= edge").groupBy("__group", "__start").agg(
            *[F.avg(f"v{i}").alias(f"m{i}") for i in range(size)], *[F.covar_pop(f"v{i}", f"v{j}").alias(f"c{i}{j}") for i, j in cells]
        )
        scale = consistency()
