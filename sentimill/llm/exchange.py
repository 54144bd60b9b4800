"""Sums over a corpus for blocks of texts that need them, when the sums outgrow any single task.

Texts stay where they are, in blocks of bounded size, as a table bucketed by block.  A block asks about
each of its distinct keys (words, contexts, texts) once, with its own counts.  The questions are dealt out
by hash and added up, and the sums go back to the blocks that asked.  A very common word is thus one
entry per block, and its counts never meet as rows.
"""

from __future__ import annotations

import gc
import time
import uuid
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, DoubleType, IntegerType, LongType, StringType, StructType

from sentimill.llm.batches import release_memory, stored, task_count
from sentimill.session import fresh_folder

QUESTION = StructType().add("shard", IntegerType()).add("block", LongType()).add("topic", StringType()).add("keys", BinaryType()).add("sums", BinaryType())
ANSWER = (
    StructType()
    .add("shard", IntegerType()).add("block", LongType()).add("topic", StringType()).add("sums", BinaryType())
    .add("total", DoubleType()).add("distinct", LongType())
)



#: Topic, sorted distinct keys, and one row of sums per key.
Question = tuple[str, np.ndarray, np.ndarray]


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sorted distinct keys, place of each key among them)."""
    coded = pa.array(keys).dictionary_encode()
    order = np.argsort(coded.dictionary.to_numpy())
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order), dtype=np.int32)
    return coded.dictionary.to_numpy()[order], rank[coded.indices.to_numpy()]


def packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as gaps, equal bytes of all gaps together, so that their zeros compress away."""
    return np.diff(keys, prepend=keys.dtype.type(0)).view(np.uint8).reshape(-1, keys.itemsize).T.tobytes()


def unpacked_keys(packed: pa.Scalar, kind: type[np.unsignedinteger] = np.uint64) -> np.ndarray:
    gaps = np.frombuffer(packed.as_buffer(), np.uint8).reshape(np.dtype(kind).itemsize, -1).T
    return np.cumsum(np.ascontiguousarray(gaps).view(kind).ravel(), dtype=kind)


def packed_sums(sums: np.ndarray) -> bytes:
    """Sums with one row per key: whole numbers in as few bytes as the largest needs, others in seven digits."""
    whole = sums.astype(np.int64)
    kind = np.min_scalar_type(whole.max(initial=0)) if (whole == sums).all() and whole.min(initial=0) >= 0 else np.dtype(np.float32)
    return kind.str.encode() + sums.astype(kind).tobytes()


def unpacked_sums(packed: pa.Scalar) -> np.ndarray:
    buffer = packed.as_buffer()
    return np.frombuffer(buffer[3:], np.dtype(bytes(buffer[:3]).decode())).astype(np.float64)


def as_it_is(topic: str, sums: np.ndarray) -> np.ndarray:
    return sums


def added_up(group: pa.Table, settle: Callable[[str, np.ndarray], np.ndarray] = as_it_is) -> pa.Table:
    """The answers to one shard's questions: to every block, the sums over all blocks for the keys it named."""
    keys = [unpacked_keys(value) for value in group["keys"]]
    named, places = distinct(np.concatenate(keys))
    values = np.concatenate([unpacked_sums(value) for value in group["sums"]]).reshape(len(places), -1)
    sums = np.stack([np.bincount(places, column, len(named)) for column in values.T], axis=1)
    ends = np.cumsum([len(part) for part in keys])[:-1]
    settled = settle(group["topic"][0].as_py(), sums)
    answers = [packed_sums(settled[part]) for part in np.split(places, ends)]
    size = len(keys)
    return pa.table(
        [group["shard"], group["block"], group["topic"], answers, [float(sums[:, 0].sum())] * size, [int((sums[:, 0] > 0).sum())] * size],
        schema=to_arrow_schema(ANSWER),
    )


def question_rows(block: int, questions: Iterable[Question], bits: int) -> pa.Table:
    """Questions cut into shards by the first ``bits`` of their keys."""
    parts = []
    for topic, keys, sums in questions:
        ends = np.searchsorted(keys >> np.uint64(64 - bits), np.arange(1 << bits, dtype=np.uint64), "right").tolist()
        for shard, (start, end) in enumerate(zip([0, *ends], ends, strict=False)):
            if end > start:
                parts.append((shard, block, topic, packed_keys(keys[start:end]), packed_sums(sums[start:end])))
    return pa.table(list(zip(*parts, strict=True)) or [[]] * len(QUESTION), schema=to_arrow_schema(QUESTION))


def drop_finished_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files that no table needs any more.

    It does so once its driver has collected the garbage that refers to them, which may otherwise come
    long after several exchanges have filled the disks.  What the first collection finds unused lets go
    of the files only a moment later, so it takes two.
    """
    for _ in range(2):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.5)


class BlockedTexts:
    """Rows with a column ``block``, joined with the answers to their questions without being moved.

    A block's function gets its rows and the sums that it asked for so far, by topic, in the order of
    its keys.  ``close`` removes the table's name, and leaves its files to those who read from them.
    """

    def __init__(self, rows: DataFrame) -> None:
        self.spark = rows.sparkSession
        self.name = f"texts_{uuid.uuid4().hex}"
        writer = rows.write.bucketBy(task_count(self.spark), "block").sortBy("block")
        writer.option("compression", "zstd").option("path", fresh_folder(self.spark, "text-blocks")).saveAsTable(self.name)
        self.rows = self.spark.table(self.name)
        self.bits = self.rows.select("block").distinct().count().bit_length() + 1
        self.answers = self.spark.createDataFrame([], ANSWER)

    def map(self, run: Callable[[pa.Table, dict[str, np.ndarray]], pa.Table], schema: StructType, columns: Sequence[str] = ("*",)) -> DataFrame:
        """Apply ``run`` to each block; it gets the ``columns`` of its rows."""

        def with_sums(rows: pa.Table, known: pa.Table) -> pa.Table:
            known, sums = known.sort_by("shard"), {}
            for topic in pc.unique(known["topic"]).to_pylist():
                parts = known.filter(pc.equal(known["topic"], topic))["sums"]
                sums[topic] = np.concatenate([unpacked_sums(part) for part in parts])
            try:
                return run(rows, sums)
            finally:
                release_memory()

        rows = self.rows if "*" in columns else self.rows.select("block", *columns)
        return rows.groupBy("block").cogroup(self.answers.groupBy("block")).applyInArrow(with_sums, schema)

    def ask(
        self,
        run: Callable[[pa.Table, dict[str, np.ndarray]], Iterable[Question]],
        columns: Sequence[str] = ("*",),
        others: DataFrame | None = None,
        settle: Callable[[str, np.ndarray], np.ndarray] = as_it_is,
    ) -> DataFrame:
        """Let every block ask; ``others`` are further questions, of block -1, whose counts are added in.

        ``settle`` turns the sums on a topic into what the blocks need to know.  Returns the answers.
        """
        bits = self.bits

        def rows_of(rows: pa.Table, sums: dict[str, np.ndarray]) -> pa.Table:
            return question_rows(rows["block"][0].as_py(), run(rows, sums), bits)

        questions = self.map(rows_of, QUESTION, columns)
        if others is not None:
            questions = questions.union(others)
        new = stored(questions.groupBy("topic", "shard").applyInArrow(lambda group: added_up(group, settle), ANSWER), "answers")
        self.answers = self.answers.union(new.where("block >= 0"))
        del questions
        drop_finished_shuffles(self.spark)
        return new

    def close(self) -> None:
        self.spark.sql(f"DROP TABLE {self.name}")
