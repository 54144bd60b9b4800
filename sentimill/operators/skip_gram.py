"""Skip-gram word vectors, trained with matrix products.

Each part of the corpus trains its own copy of the vectors, and the copies are averaged, weighted by how
often each part has the word.  A part reads its texts in blocks.  Within a block, short strips of neighbouring
words are scored against all words around them and against randomly drawn noise words in one product
(negative sampling), which takes a fraction of the time of one word pair after the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.ml import Estimator
from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentimill.session import fresh_folder, send_library

WINDOW = 5
STEP_SIZE = 0.025
#: Vectors start with random components up to this size; from much smaller ones, little text teaches little.
LARGEST_START = 0.05
#: Noise words that each pair of neighbours counts against.
NOISE_PER_PAIR = 5
#: Words whose changes are summed before they take effect, words of a strip, and noise words drawn for a strip.
BLOCK, STRIP, NOISE = 1024, 16, 16
#: Changes of one vector that a block adds up; more, all made from the same old vectors, would overshoot.
MOST_CHANGES = 8
#: Distance of a strip's words from all words in its reach.
DISTANCE = np.abs(np.arange(STRIP)[:, None] + WINDOW - np.arange(STRIP + 2 * WINDOW))


class SkipGram(Estimator):
    """One pass over all texts, window 5, with a step that falls from 0.025 to nearly nothing; fits a ``Word2VecModel``."""

    def __init__(self, tokens_col: str, output_col: str, vector_size: int, min_count: int, num_partitions: int, seed: int) -> None:
        super().__init__()
        self.tokens_col, self.output_col = tokens_col, output_col
        self.vector_size, self.min_count = vector_size, min_count
        self.num_partitions, self.seed = num_partitions, seed

    def _fit(self, dataset: DataFrame) -> Word2VecModel:
        spark = dataset.sparkSession
        tokens = dataset.select(F.col(self.tokens_col).alias("tokens"))
        words = tokens.select(F.explode_outer("tokens").alias("word")).where("word IS NOT NULL").groupBy("word").count()
        vocabulary = words.where(F.col("count") >= self.min_count).orderBy(F.desc("count"), "word").toArrow()
        if not len(vocabulary):
            raise ValueError(f"no word occurs {self.min_count} times; cannot train word vectors")
        vectors = trained_vectors(tokens, vocabulary, self.vector_size, self.num_partitions, self.seed)
        # A model is made from its saved form: that of an untrained one, with these vectors in place of its own.
        folder = fresh_folder(spark, "word-vectors")
        untrained = Word2Vec(inputCol=self.tokens_col, outputCol=self.output_col, vectorSize=self.vector_size, minCount=0, maxIter=0)
        untrained.fit(spark.createDataFrame([(["word"],)], f"`{self.tokens_col}` array<string>")).save(folder)
        vectors.write.mode("overwrite").parquet(f"{folder}/data")
        return Word2VecModel.load(folder)


def trained_vectors(tokens: DataFrame, vocabulary: pa.Table, size: int, parts: int, seed: int) -> DataFrame:
    """``(word, vector array<float>)`` for the words of ``vocabulary`` (word, count)."""
    words = vocabulary["word"].combine_chunks()
    counts = vocabulary["count"].to_numpy()
    send_library(tokens.sparkSession)
    shared = tokens.sparkSession.sparkContext.broadcast((words, counts))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = shared.value
        # All parts start from the same vectors, or their averages would mean nothing.
        inner = np.random.default_rng(seed).uniform(-LARGEST_START, LARGEST_START, (len(words), size)).astype(np.float32)
        outer = np.zeros_like(inner)
        random = np.random.default_rng([seed, TaskContext.get().partitionId()])
        noise = np.cumsum(counts**0.75)
        seen, done, expected = np.zeros(len(words), np.int64), 0, counts.sum() / parts
        for batch in batches:
            texts = batch.column(0)
            places = pc.index_in(texts.flatten(), value_set=words)
            known = places.is_valid().to_numpy(zero_copy_only=False)
            ids, owners = places.drop_null().to_numpy(), pc.list_parent_indices(texts).to_numpy()[known]
            seen += np.bincount(ids, minlength=len(words))
            for start in range(0, len(ids), BLOCK):
                rate = STEP_SIZE * max(1 - done / expected, 0.0001)
                block = slice(start, start + BLOCK)
                learn(inner, outer, ids[block], owners[block], noise, rate, random)
                done += len(ids[block])
        used = np.flatnonzero(seen)
        for start in range(0, len(used), 10_000):
            some = used[start : start + 10_000]
            vectors = pa.FixedSizeListArray.from_arrays(inner[some].astype(np.float64).ravel(), size).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([words.take(pa.array(some)), vectors, pa.array(seen[some].astype(float))], ["word", "vector", "n"])

    trained = tokens.repartition(parts).mapInArrow(train, "word string, vector array<double>, n double")
    means = trained.groupBy("word").agg(Summarizer.mean(array_to_vector("vector"), F.col("n")).alias("vector"))
    return means.select("word", vector_to_array("vector", "float32").alias("vector"))


def learn(
    inner: np.ndarray, outer: np.ndarray, ids: np.ndarray, owners: np.ndarray, noise: np.ndarray, rate: float, random: np.random.Generator
) -> None:
    """Move the vectors of a block's words towards those of their neighbours in the same text, and away from noise."""
    strips = -(-len(ids) // STRIP)
    around = (WINDOW, strips * STRIP - len(ids) + WINDOW)
    near = np.arange(strips)[:, None] * STRIP + np.arange(STRIP + 2 * WINDOW)
    ids, owners = np.pad(ids, around)[near], np.pad(owners, around, constant_values=-1)[near]
    middle = slice(WINDOW, WINDOW + STRIP)
    # As usual for skip-gram, each word looks a random distance around itself, up to the window.
    reach = random.integers(1, WINDOW, (strips, STRIP, 1), endpoint=True)
    pairs = (DISTANCE > 0) & (DISTANCE <= reach) & (owners[:, middle, None] == owners[:, None]) & (owners[:, middle, None] >= 0)
    drawn = np.searchsorted(noise, random.random((strips, NOISE)) * noise[-1], "right")

    others = np.concatenate([ids, drawn], axis=1)
    x, y = inner[ids[:, middle]], outer[others]
    against = np.broadcast_to(pairs.sum(axis=2, keepdims=True) * (NOISE_PER_PAIR / NOISE), (strips, STRIP, NOISE))
    weights = np.concatenate([pairs, against], axis=2, dtype=np.float32)
    change = weights / (-1 - np.exp(-np.clip(x @ y.transpose(0, 2, 1), -30, 30)))
    change[:, :, : pairs.shape[2]] += pairs
    change *= np.float32(rate)
    add_rows(inner, ids[:, middle], change @ y)
    add_rows(outer, others, change.transpose(0, 2, 1) @ x)


def add_rows(table: np.ndarray, places: np.ndarray, rows: np.ndarray) -> None:
    """Add each of the ``rows`` at its place in the table; at a place named more than ``MOST_CHANGES`` times, so many times their mean."""
    places, rows = places.ravel(), rows.reshape(places.size, -1)
    _, which, sizes = np.unique(places, return_inverse=True, return_counts=True)
    rows *= (np.minimum(sizes, MOST_CHANGES) / sizes).astype(np.float32)[which, None]
    # Single numbers are added several times faster than rows.
    width = table.shape[1]
    np.add.at(table.reshape(-1), (places[:, None] * width + np.arange(width)).ravel(), rows.ravel())
