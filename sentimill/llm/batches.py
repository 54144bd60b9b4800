"""Shared plumbing: Arrow batch maps over texts, stored intermediates, and mapped lookup files."""

from __future__ import annotations

import ctypes
import os
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sentimill.session import ensure_parallelism, fresh_folder, send_library

#: Texts handed to one call of a text function, in bytes; longer single texts are passed alone.
SLICE_BYTES = 8 << 20


def read_documents(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    """The table ``name`` of a folder, spread over all cores when it is stored in few splits."""
    return ensure_parallelism(spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet"))


def task_count(spark: SparkSession) -> int:
    """Enough partitions for all cores, and at least as many as the session's shuffles have."""
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def release_memory() -> None:
    """Hand freed memory back to the system.

    Spark keeps Python workers for later tasks; what an idle one still holds is missing elsewhere.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType) -> DataFrame:
    """``mapInArrow`` with this library sent along, so executors need no installed copy of it."""

    def run_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            release_memory()

    send_library(df.sparkSession)
    return df.mapInArrow(run_and_release, schema)


def slices(batch: pa.RecordBatch, column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of one slice stay within ``limit`` bytes; a longer text is alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_texts(
    docs: DataFrame,
    text_col: str,
    keep: Sequence[str],
    added: StructType,
    make: Callable[[], Callable[..., list[list]]],
    using: Sequence[str] = (),
) -> DataFrame:
    """Add the columns ``added``, computed from whole texts, to the columns ``keep`` of ``docs``.

    ``make`` runs once per task and returns a function from a list of texts (nulls included), and
    one list per column named in ``using``, to one list (or Arrow array) of values per added column.  An input column named like an added one
    is replaced.
    """
    new = {name.lower() for name in added.names}
    kept = [name for name in keep if name.lower() not in new]
    extra = [text_col] * (text_col not in kept) + list(using)
    source = docs.select(*kept, *[F.col(name).alias(f"__{i}") for i, name in enumerate(extra)])
    at = kept.index(text_col) if text_col in kept else len(kept)
    others = range(len(kept) + len(extra) - len(using), len(kept) + len(extra))
    schema = StructType([*source.schema.fields[: len(kept)], *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        work = make()
        kinds = [to_arrow_type(field.dataType) for field in added.fields]
        for batch in batches:
            for part in slices(batch, at):
                results = work(part.column(at).to_pylist(), *(part.column(i).to_pylist() for i in others))
                columns = [
                    values if isinstance(values, pa.Array) else pa.array(values, kind)
                    for values, kind in zip(results, kinds, strict=True)
                ]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], *columns], names=schema.names)

    return map_batches(source, run, schema)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and read it back.

    The files survive lost executors, and their known size lets the planner choose between a
    broadcast and a shuffled join.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def ship_arrays(spark: SparkSession, arrays: dict[str, np.ndarray]) -> dict[str, str]:
    """Send arrays to every executor as files; returns the file name of each.

    Spark copies a file once to each executor, also to one that joins later, and all of its
    Python workers map the same pages, so a large table costs its size once per machine.
    """
    folder, names = tempfile.mkdtemp(prefix="arrays-"), {}
    for key, array in arrays.items():
        names[key] = f"{uuid.uuid4().hex}-{key}.npy"
        path = os.path.join(folder, names[key])
        np.save(path, array)
        spark.sparkContext.addFile(path)
    return names


def open_arrays(names: dict[str, str]) -> dict[str, np.ndarray]:
    """Map the arrays sent by :func:`ship_arrays` into the current process, read-only."""
    arrays = {key: np.load(SparkFiles.get(name), mmap_mode="r") for key, name in names.items()}
    return {key: array.view(np.ndarray) for key, array in arrays.items()}
