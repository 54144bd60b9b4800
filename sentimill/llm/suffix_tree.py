"""Language-model scores from a probabilistic suffix tree of words.

The tree's states are contexts of different lengths.  A context stays only if the words after it differ
from what its own suffix predicts by more than its size excuses.  Its next-word distribution is smoothed
with that of the longest suffix kept, down to the frequencies of single words.  A word is scored by the
longest state that its history ends in.

The tree grows with the corpus, so no task ever holds it: each block of texts learns only what it needs
of it (see :mod:`sentimill.llm.exchange`).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, BooleanType, DoubleType, LongType, StructType
from xxhash import xxh64_intdigest

from sentimill.llm.batches import map_batches, slices, stored
from sentimill.llm.exchange import BlockedTexts, Question, distinct

#: Longest context, in words.
DEPTH = 2
#: Log-likelihood (nats) that a context must gain for each different word seen after it.
MIN_GAIN = 3.0
BLOCK_BYTES = 8 << 20
#: The sign that ends every text, and comes before its first word.
END = np.uint64(0x9E3779B97F4A7C15)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

BLOCK = StructType().add("block", LongType()).add("codes", BinaryType()).add("words", BinaryType())
SCORES = (
    StructType()
    .add("learnt", BooleanType()).add("n_tokens", LongType()).add("n_known", LongType())
    .add("learnt_tokens", LongType()).add("base_score", DoubleType()).add("score", DoubleType())
)


def joined(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hash of a context followed by a word."""
    x = context * _MIX[0] + word
    x ^= x >> np.uint64(29)
    x *= _MIX[1]
    return x ^ (x >> np.uint64(32))


def named_by(keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys that ``places`` leads to, and the places among these alone."""
    used = np.bincount(places, minlength=len(keys)) > 0
    return keys[used], (np.cumsum(used) - 1)[places]


def coded_words(texts: pa.Array) -> tuple[np.ndarray, list[bytes]]:
    """(sorted hashes of the distinct words, each text's words as places among them), :data:`END` included."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = split.flatten().dictionary_encode()
    words = coded.dictionary.cast(pa.binary()).to_pylist()
    hashes = np.array([END, *map(xxh64_intdigest, words)], np.uint64)
    order = np.argsort(hashes)
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order), dtype=np.uint32)
    places, ends = rank[coded.indices.to_numpy() + 1], split.offsets.to_numpy()
    # White space at the edge of a text leaves an empty string, which is no word.
    filled = coded.indices.to_numpy() != (words.index(b"") if b"" in words else -1)
    end = rank[:1].tobytes()
    return hashes[order], [places[i:j][filled[i:j]].tobytes() + end for i, j in zip(ends - ends[0], ends[1:] - ends[0], strict=False)]


@dataclass
class Block:
    """A block of texts: what it knows of the tree from the ``answers`` so far, and what it asks next."""

    words: np.ndarray
    codes: pa.Array
    learnt: np.ndarray
    answers: dict[str, np.ndarray]
    total: float
    distinct: int
    depth: int

    def __post_init__(self) -> None:
        self.questions: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        codes = np.concatenate([np.frombuffer(text.as_buffer(), np.uint32) for text in self.codes])
        self.sizes = pc.binary_length(self.codes).to_numpy(zero_copy_only=False) // codes.itemsize
        tokens, learnt = self.words[codes], np.repeat(self.learnt, self.sizes).astype(np.float64)
        found = self._ask("count-0", named_by(self.words, codes), learnt)
        if found is None:
            return
        grams, counts = tokens, found[:, 0]
        keys, places = self.words, codes
        self.known = counts > 0
        self.base = self.logs = np.log((counts + 0.5) / (self.total + 0.5 * (self.distinct + 1)))
        for length in range(1, self.depth + 1):
            # The last token is an END, so the first one's context is END as well, like that of every text.
            context, seen = np.roll(grams, 1), np.roll(counts, 1)
            use = np.flatnonzero((seen > 1) & ((length == 1) | (np.roll(tokens, 1) != END)))
            contexts = keys, np.roll(places, 1)[use]
            grams, counts, places = joined(context, tokens), np.zeros(len(tokens)), np.zeros(len(tokens), np.int32)
            keys, places[use] = distinct(grams[use])
            found = self._ask(f"count-{length}", (keys, places[use]), learnt[use])
            if found is None:
                return
            counts[use] = found[:, 0]
            # While a context's state is open, longer ones can be counted, but not compared with it.
            if self.logs is not None:
                self.logs = self._with_states(length, contexts, use, seen[use], counts[use], learnt[use] > 0)

    def _with_states(
        self, length: int, contexts: tuple[np.ndarray, np.ndarray], use: np.ndarray, before: np.ndarray, after: np.ndarray, learnt: np.ndarray
    ) -> np.ndarray | None:
        """The words' log-probabilities after the states of one ``length``; none before these are known.

        ``before`` counts the contexts at the positions ``use``, ``after`` those followed by the same word.
        """
        gain, kinds = np.zeros((2, len(use)), np.float32)
        gain[learnt] = np.log(after[learnt] / before[learnt]) - self.logs[use[learnt]]
        kinds[learnt] = 1 / after[learnt]
        found = self._ask(f"context-{length}", named_by(*contexts), gain, kinds)
        if found is None:
            return None
        kinds = found[:, 0]
        kept = kinds > 0
        logs, use, kinds = self.logs.copy(), use[kept], kinds[kept]
        logs[use] = np.log((after[kept] + kinds * np.exp(logs[use])) / (before[kept] + kinds))
        return logs

    def _ask(self, topic: str, named: tuple[np.ndarray, np.ndarray], *values: np.ndarray) -> np.ndarray | None:
        """The corpus-wide sums of ``values`` for each of the keys ``named``; none if they are yet to be asked for."""
        keys, places = named
        if topic in self.answers or not len(keys):
            return self.answers.get(topic, np.array([])).reshape(len(keys), -1 if len(keys) else 1)[places]
        self.questions[topic] = keys, np.stack([np.bincount(places, value, len(keys)) for value in values], axis=1)
        return None

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.cumsum(self.sizes) - self.sizes)


def in_blocks(texts: DataFrame) -> DataFrame:
    """The rows with their words as ``codes`` instead of ``text``, in numbered blocks of up to ``BLOCK_BYTES``.

    A longer text is a block of its own.  The first row of a block holds the ``words`` that codes stand for.
    """
    limit, at = BLOCK_BYTES, texts.columns.index("text")
    others = [i for i in range(len(texts.columns)) if i != at]
    schema = StructType([texts.schema.fields[i] for i in others] + BLOCK.fields)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, at, limit):
                words, codes = coded_words(part.column(at))
                added = [pa.array([block] * part.num_rows, pa.int64()), pa.array(codes, pa.binary())]
                added.append(pa.array([words.tobytes()] + [None] * (part.num_rows - 1), pa.binary()))
                yield pa.RecordBatch.from_arrays([part.column(i) for i in others] + added, names=schema.names)
                block += 1

    return map_batches(texts, code, schema)


def score_texts(
    docs: DataFrame, learn: Column, keep: Sequence[str], text_col: str = "text", depth: int = DEPTH, min_gain: float = MIN_GAIN
) -> DataFrame:
    """Score every text by a tree learnt from the rows that satisfy ``learn``.

    Returns the columns ``keep`` and: ``learnt``; ``n_tokens``, the words of the text and its end;
    ``n_known``, those that occur in the texts learnt from; ``learnt_tokens``, the size of these texts;
    ``base_score`` and ``score``, the base-10 logarithms of the text's probability by single words and by
    the tree.  Input columns of these names are replaced.

    Words are parted by ASCII white space; A-Z count as a-z.  Null and empty texts consist of their end
    only.  ``depth`` is the longest context in words, ``min_gain`` the log-likelihood (nats) that one must
    gain for each different word seen after it.  Rows whose ``learn`` is null are not learnt from.  Repeated rows are scored, and learnt from,
    one by one.
    """
    spark = docs.sparkSession
    kept = [name for name in keep if name.lower() not in SCORES.names]
    source = docs.select(*[F.col(name).alias(f"kept_{i}") for i, name in enumerate(kept)], F.col(text_col).alias("text"), F.coalesce(learn, F.lit(False)).alias("learnt"))
    texts, size = BlockedTexts(in_blocks(source)), (0.0, 0)

    def open_block(rows: pa.Table, sums: dict[str, np.ndarray]) -> Block:
        words = np.frombuffer(rows["words"].drop_null()[0].as_buffer(), np.uint64)
        return Block(words, rows["codes"], rows["learnt"].to_numpy(), sums, *size, depth)

    def states(topic: str, sums: np.ndarray) -> np.ndarray:
        """Of a context that becomes a state, the number of different words after it; of others, zero."""
        if topic.startswith("count"):
            return sums
        gain, kinds = sums.T
        return np.where(gain >= min_gain * kinds, np.round(kinds), 0)[:, None]

    def ask(rows: pa.Table, sums: dict[str, np.ndarray]) -> list[Question]:
        # A block that had nothing to ask before is ahead of the others, and waits.
        questions = open_block(rows, sums).questions
        return [(topic, *questions[topic]) for topic in topics if topic in questions]

    def score(rows: pa.Table, sums: dict[str, np.ndarray]) -> pa.Table:
        block = open_block(rows, sums)
        ten = np.log(10)
        columns = [block.sizes, block.per_text(block.known), np.full(len(rows), int(size[0])), block.per_text(block.base) / ten, block.per_text(block.logs) / ten]
        return pa.table([*rows.select([f"kept_{i}" for i in range(len(kept))]).columns, rows["learnt"], *columns], schema=to_arrow_schema(result))

    for length in range(depth + 2):
        topics = [f"count-{length}"] * (length <= depth) + [f"context-{length - 1}"] * (length > 1)
        answers = texts.ask(ask, ("codes", "words", "learnt"), settle=states)
        if not length:
            shards = answers.groupBy("shard").agg(F.first("total").alias("total"), F.first("distinct").alias("distinct"))
            size = tuple(shards.agg(F.coalesce(F.sum("total"), F.lit(0.0)), F.coalesce(F.sum("distinct"), F.lit(0))).first())
    result = StructType([*source.schema.fields[: len(kept)], *SCORES.fields])
    scored = texts.map(score, result)
    texts.close()
    return scored.select(*[F.col(f"kept_{i}").alias(name) for i, name in enumerate(kept)], *SCORES.names)
