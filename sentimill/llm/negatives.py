"""Hard negatives for training embedding models: close vectors of another class.

Scores are exact integer inner products, computed by the method of Four Russians.  Each group of eight
dimensions of an anchor gets a table of all 256 subset sums.  Candidates are stored as bit planes: one
byte per group holds the same bit of eight components.  That byte looks up the sum of the anchor's
components where the bit is set; shifting and adding the planes gives the whole product.

Anchors and candidates travel in blocks.  Each task compares a few pairs of blocks and passes on only the
best rows for each anchor, so neither side must fit into one task and no pair of rows is ever written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructType

from sentimill.llm.batches import map_batches, stored, task_count

GROUP = 8
CANDIDATE_ROWS = 4096
ANCHOR_ROWS = 256
#: Candidates scored at a time, so that the running sums stay in the processor's cache.
STRIP = 512
NO_SCORE = -(1 << 63)

BLOCK = (
    StructType()
    .add("first_label", LongType())
    .add("last_label", LongType())
    .add("ids", BinaryType())
    .add("labels", BinaryType())
    .add("width", IntegerType())
    .add("data", BinaryType())
)


def n_groups(width: int) -> int:
    return max(1, -(-width // GROUP))


def bit_planes(values: np.ndarray) -> np.ndarray:
    """(planes, rows, groups) bytes of whole numbers in two's complement, the sign's plane first.

    Bit ``i`` of a byte belongs to dimension ``i`` of its group.
    """
    padded = np.zeros((len(values), n_groups(values.shape[1]) * GROUP), np.int64)
    padded[:, : values.shape[1]] = values
    bits = max(int(padded.max(initial=0)), ~int(padded.min(initial=0))).bit_length() + 1
    return np.stack([np.packbits((padded >> bit & 1).astype(bool), axis=1, bitorder="little") for bit in range(bits - 1, -1, -1)])


def subset_sums(anchors: np.ndarray, groups: int) -> np.ndarray:
    """(groups, 256, anchors): for every byte, the sum of the anchors' components at its set bits."""
    padded = np.zeros((groups * GROUP, len(anchors)), anchors.dtype)
    shared = min(groups * GROUP, anchors.shape[1])
    padded[:shared] = anchors.T[:shared]
    tables = np.zeros((groups, 1 << GROUP, len(anchors)), anchors.dtype)
    for bit in range(GROUP):
        tables[:, 1 << bit : 2 << bit] = tables[:, : 1 << bit] + padded[bit::GROUP, None]
    return tables


def inner_products(anchors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """One row per anchor, one column per candidate."""
    _, rows, groups = planes.shape
    largest = int(np.abs(anchors).sum(axis=1).max(initial=0)) << len(planes)
    tables = subset_sums(anchors.astype(np.int32 if largest < 1 << 31 else np.int64), groups)
    scores = np.empty((len(anchors), rows), tables.dtype)
    for start in range(0, rows, STRIP):
        strip = planes[:, start : start + STRIP]
        total = np.zeros((strip.shape[1], len(anchors)), tables.dtype)
        for number, plane in enumerate(strip):
            total += total
            for group in range(groups):
                found = tables[group].take(plane[:, group], axis=0)
                # The sign's plane counts negatively.
                total = total + found if number else total - found
        scores[:, start : start + STRIP] = total.T
    return scores


def best_columns(scores: np.ndarray, allowed: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, columns) of each row's best, second best, ... allowed score; the first of equal ones wins."""
    least = np.iinfo(scores.dtype).min
    left = np.where(allowed, scores, least)
    rows = np.arange(len(scores))
    for _ in range(min(k, scores.shape[1])):
        columns = left.argmax(axis=1)
        found = left[rows, columns] > least
        if not found.any():
            return
        yield rows[found], columns[found]
        left[rows, columns] = least


def packed(vectors: DataFrame, rows: int, pack: Callable[[np.ndarray], bytes], partitions: int | None = None) -> DataFrame:
    """Blocks of up to ``rows`` vectors (id, label, vector), each of one label or a few neighbouring ones.

    ``width`` is the longest vector's number of dimensions; shorter ones are filled up with zeros.
    """
    spread = vectors.repartitionByRange(*filter(None, [partitions]), "label", "id").sortWithinPartitions("label", "id")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                # Within a block rows are ordered by id, which settles ties.
                part = part.take(pa.array(np.argsort(part.column(0).to_numpy(), kind="stable")))
                ids, labels = part.column(0).to_numpy(), part.column(1).to_numpy()
                sizes = part.column(2).value_lengths().to_numpy(zero_copy_only=False)
                values = np.zeros((len(ids), int(sizes.max(initial=0))), np.int64)
                values[np.arange(values.shape[1]) < sizes[:, None]] = part.column(2).flatten().to_numpy(zero_copy_only=False)
                row = (int(labels.min()), int(labels.max()), ids.tobytes(), labels.tobytes(), values.shape[1], pack(values))
                yield pa.RecordBatch.from_arrays([pa.array([value]) for value in row], names=BLOCK.names).cast(to_arrow_schema(BLOCK))

    return stored(map_batches(spread.select("id", "label", "vector"), blocks, BLOCK), "vector-blocks")


def best_of_blocks(anchors: DataFrame, candidates: DataFrame, where: Column, carried: int, find: Callable[..., Iterator[tuple]], schema: StructType) -> DataFrame:
    """What ``find`` picks from every pair of blocks that satisfies ``where``.

    It gets the anchors' ids, the first ``carried`` numbers of their vectors, which are no dimensions,
    the candidates' ids, which of them share the anchor's label, and the scores.
    """
    columns = [F.col(f"{side}.{name}").alias(f"{side}_{name}") for side in "ac" for name in ("ids", "labels", "width", "data")]
    pairs = anchors.alias("a").join(candidates.alias("c"), where).select(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                pair = {name: column[i] for name, column in zip(batch.schema.names, batch.columns, strict=True)}
                ids, labels, other_ids, other_labels, values = (
                    np.frombuffer(pair[name].as_buffer(), np.int64) for name in ("a_ids", "a_labels", "c_ids", "c_labels", "a_data")
                )
                values = values.reshape(len(ids), pair["a_width"].as_py())
                planes = np.frombuffer(pair["c_data"].as_buffer(), np.uint8).reshape(-1, len(other_ids), n_groups(pair["c_width"].as_py()))
                scores = inner_products(values[:, carried:], planes)
                for found in find(ids, values[:, :carried], other_ids, labels[:, None] == other_labels, scores):
                    yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in found], names=schema.names)

    return map_batches(pairs, run, schema)


def best_rows(rows: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` best rows of each key with their ``rank``: by falling score, then rising id."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "other")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def closest_of_label(anchors: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """(id, rank, other, score): each anchor's ``k`` best other rows of its label."""

    def find(ids: np.ndarray, _: np.ndarray, others: np.ndarray, same: np.ndarray, scores: np.ndarray) -> Iterator[tuple]:
        for row, column in best_columns(scores, same & (ids[:, None] != others), k):
            yield ids[row], others[column], scores[row, column]

    schema = StructType().add("id", LongType()).add("other", LongType()).add("score", LongType())
    share_label = (F.col("a.first_label") <= F.col("c.last_label")) & (F.col("c.first_label") <= F.col("a.last_label"))
    return stored(best_rows(best_of_blocks(anchors, candidates, share_label, 0, find, schema), ["id"], k), "closest-of-label")


def closest_in_range(anchors: DataFrame, candidates: DataFrame, limits: int, percent: tuple[int, int], k: int) -> DataFrame:
    """(id, limit, rank, other, score): each anchor's ``k`` best rows of other labels for each of its limits.

    The anchors' vectors start with ``limits`` scores; ``percent`` of one bound what belongs to it.
    """

    def find(ids: np.ndarray, tops: np.ndarray, others: np.ndarray, same: np.ndarray, scores: np.ndarray) -> Iterator[tuple]:
        for number, top in enumerate(tops.T, 1):
            given = top != NO_SCORE
            least, most = -(-percent[0] * top // 100), percent[1] * top // 100
            allowed = ~same & given[:, None] & (scores >= least[:, None]) & (scores <= most[:, None])
            for row, column in best_columns(scores, allowed, k):
                yield ids[row], np.full(len(row), number), others[column], scores[row, column]

    schema = StructType().add("id", LongType()).add("limit", LongType()).add("other", LongType()).add("score", LongType())
    one_label = (F.col("a.first_label") == F.col("c.last_label")) & (F.col("c.first_label") == F.col("a.last_label"))
    return best_rows(best_of_blocks(anchors, candidates, ~one_label, limits, find, schema), ["id", "limit"], k)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    k: int = 5,
    positives: int = 5,
    percent: tuple[int, int] = (80, 100),
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """For each anchor and each of its ``positives`` closest rows of the same label, the ``k`` closest rows of
    other labels whose score lies between two percentages of the positive's score.

    ``anchors`` is the condition that chooses the anchors among the vectors.  Components count as whole
    multiples of ``1 / scale``, rounded down; a score is the inner product of such numbers, in 64 bits.
    Equal scores are ordered by id.  Returns (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score).

    Ids and labels are whole numbers.  Rows with a null id, label or vector, or a component that is null
    or not finite, take no part.  An id names one row: of several, the smallest by label and vector
    counts.  Missing dimensions of shorter vectors count as zero.  Anchors without positives, and
    positives without negatives in range, have no rows.
    """
    usable = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    rows = (
        vectors.where(usable)
        .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), whole.alias("vector"), anchors.alias("anchor"))
        .dropna(subset=["id", "label"])
        .groupBy("id")
        .agg(F.min(F.struct("label", "vector", "anchor")).alias("row"))
    )
    rows = stored(rows.select("id", "row.*"), "whole-vectors")
    asking = rows.where("anchor")
    candidates = packed(rows, CANDIDATE_ROWS, lambda values: bit_planes(values).tobytes(), task_count(rows.sparkSession))
    near = closest_of_label(packed(asking, ANCHOR_ROWS, np.ndarray.tobytes), candidates, positives)
    # The positives' scores travel in front of the anchors' dimensions.
    scores = near.groupBy("id").pivot("rank", list(range(1, positives + 1))).agg(F.first("score")).fillna(NO_SCORE)
    limited = asking.join(scores, "id").withColumn("vector", F.concat(F.array(*[f"`{i}`" for i in range(1, positives + 1)]), "vector"))
    found = closest_in_range(packed(limited, ANCHOR_ROWS, np.ndarray.tobytes), candidates, positives, percent, k)
    of_positive = near.select("id", F.col("rank").alias("limit"), F.col("other").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(of_positive, ["id", "limit"]).select(
        F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
