"""SimHash near-duplicate detection with exact, tiled fingerprint comparison.

A text's fingerprint has a bit set where over half of its shingle hashes have it set.  Texts whose
fingerprints differ in few bits are linked.  Two fingerprints within ``radius`` bits agree on at
least ``BLOCKS - radius`` of ``BLOCKS`` blocks of bits, so rows are grouped by every choice of that
many blocks and only compared inside a group; no link can be missed.  Inside a group, tiles of
fingerprints sorted by their number of set bits are compared by exclusive-or and bit count, and
tiles whose numbers of set bits differ by more than the radius are skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType
from xxhash import xxh64_intdigest

from sentimill.llm.batches import map_batches, map_texts, stored
from sentimill.llm.components import connected_components

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
#: Blocks beyond the radius: two fingerprints agree on at least this many blocks.
EQUAL_BLOCKS = 2
#: A group with more fingerprints than this is spread over several tasks.
GROUP_ROWS = 1 << 15
TILE = 512


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; zero without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(word) + 1 for word in words)]
    ends = starts[min(shingle_words, len(words)) :]
    hashes = np.array([xxh64_intdigest(joined[i : j - 1], SEED) for i, j in zip(starts, ends, strict=False)], np.uint64)
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(bits * 2 > len(hashes)).view(">u8")[0])


def fingerprints(docs: DataFrame, keep: list[str], text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The columns ``keep`` plus ``simhash``, the fingerprint as a signed long.

    Null, empty and blank texts get zero; a text with fewer words is one shingle.
    """

    def make() -> Callable[[list[str | None]], list[list]]:
        return lambda texts: [np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)]

    return map_texts(docs, text_col, keep, StructType().add("simhash", LongType()), make)


def group_links(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Edges that connect all distinct ``values`` reachable from each other within ``radius`` bits.

    Every pair of tiles is compared unless bit counts rule it out.  The linked values are then
    walked breadth-first and each is tied to the first of its component, so a dense group gives as
    many edges as values rather than all its pairs.
    """
    weight = np.bitwise_count(values)
    order = np.argsort(weight, kind="stable")
    values, weight = values[order], weight[order].astype(np.int64)
    linked = np.zeros(len(values), bool)
    for i in range(0, len(values), TILE):
        left = slice(i, i + TILE)
        for j in range(i, int(np.searchsorted(weight, weight[left][-1] + radius, "right")), TILE):
            right = slice(j, j + TILE)
            near = np.bitwise_count(values[left, None] ^ values[None, right]) <= radius
            if i == j:
                np.fill_diagonal(near, False)
            linked[left] |= near.any(axis=1)
            linked[right] |= near.any(axis=0)
    rest, edges = values[linked], []
    while len(rest):
        first, frontier, rest = rest[0], rest[:1], rest[1:]
        while len(frontier) and len(rest):
            near = np.zeros(len(rest), bool)
            for i in range(0, len(frontier), TILE):
                near |= (np.bitwise_count(frontier[i : i + TILE, None] ^ rest[None, :]) <= radius).any(axis=0)
            frontier, rest = rest[near], rest[~near]
            edges += [(int(first), int(value)) for value in frontier]
    return edges


def _compare_groups(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Compare each run of equal group keys in rows sorted by group."""

    def links(runs: list[np.ndarray]) -> pa.RecordBatch:
        edges = np.array([e for run in runs for e in group_links(run.view(np.uint64), radius)], np.uint64)
        edges = edges.reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(edges[:, 0]), pa.array(edges[:, 1])], names=["a", "b"])

    keys, tail = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(i).to_numpy() for i in range(4)]
        group, values = np.stack(columns[:3]), columns[3]
        cuts = np.flatnonzero((group[:, 1:] != group[:, :-1]).any(axis=0)) + 1
        runs = np.split(values, cuts)
        if keys is not None and (group[:, 0] == keys).all():
            tail.append(runs.pop(0))
            if not runs:
                continue
        if tail:
            runs.insert(0, np.concatenate(tail))
        keys, tail = group[:, -1], [runs.pop()]
        yield links([run for run in runs if len(run) > 1])
    if tail:
        yield links([np.concatenate(tail)])


def fingerprint_links(marks: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Edges (a, b) that connect all distinct ``simhash`` values within ``radius`` bits of each other.

    Groups of more than ``GROUP_ROWS`` values are dealt out by number of set bits and a hash, and
    every pair of such parts that can hold a link is compared in a group of its own.
    """
    blocks = radius + EQUAL_BLOCKS
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [
        sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in chosen) for chosen in combinations(range(blocks), EQUAL_BLOCKS)
    ]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    value = F.col("simhash")
    keyed = marks.select(
        value, F.explode(F.array(*[F.struct(F.lit(i).alias("band"), value.bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(signed)])).alias("g")
    ).select("g.band", "g.key", "simhash")
    large = stored(
        keyed.groupBy("band", "key").agg(F.ceil(F.count("*") / GROUP_ROWS).alias("parts")).where("parts > 1"), "large-groups"
    )
    own = F.expr("bit_count(simhash) * parts + pmod(xxhash64(simhash), parts)")
    others = F.expr(
        f"flatten(transform(sequence(-{radius}, {radius}), d -> transform(sequence(0L, parts - 1),"
        " p -> (bit_count(simhash) + d) * parts + p)))"
    )
    pairs = F.transform(others, lambda other: F.struct(F.least(own, other).alias("x"), F.greatest(own, other).alias("y")))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y")))
    dealt = keyed.join(large, ["band", "key"], "left").select(
        "band", "key", "simhash", F.explode(F.when(F.col("parts").isNull(), whole).otherwise(pairs)).alias("t")
    )
    group = dealt.select(F.col("key"), F.col("band").cast("long").alias("band"), F.xxhash64("t.x", "t.y").alias("part"), "simhash")
    sorted_groups = group.repartition("band", "key", "part").sortWithinPartitions("band", "key", "part")
    schema = StructType().add("a", LongType()).add("b", LongType())
    return map_batches(sorted_groups, lambda batches: _compare_groups(batches, radius), schema)


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """(``id_col``, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` is 16 hexadecimal digits; ``component_id`` is the smallest id reachable over
    links of at most ``radius`` differing bits.  Equal fingerprints are collapsed before any
    comparison.  Texts without words share fingerprint zero and are linked like any other; a row
    with a null id gets its group's smallest id; an empty table gives no rows.
    """
    marks = stored(fingerprints(docs, [id_col], text_col, shingle_words), "fingerprints")
    values = stored(marks.groupBy("simhash").agg(F.min(id_col).alias("first_id")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(values, radius))
    placed = values.join(roots.withColumnRenamed("node", "simhash"), "simhash", "left").select(
        "simhash", "first_id", F.coalesce("root", "simhash").alias("root")
    )
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = placed.join(smallest, "root").select("simhash", "component_id")
    return marks.join(component, "simhash").select(
        id_col, F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"
    )
