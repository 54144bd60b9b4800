"""Benchmark decontamination by Wu-Manber multi-pattern search.

Every run of ten consecutive words of a benchmark item is a test string.  Texts are reduced to
lower-case words joined by single spaces and searched for all test strings at once:

* a shift table, indexed by a hash of the last bytes of the current window, says how far the search
  may jump because no test string has that block so near its end;
* where the shift is zero, the block itself selects the few test strings that could end there;
* a direct comparison of bytes confirms an occurrence.

Many windows of a text move through it side by side, so each step is one array operation.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from sentimill.llm.batches import map_texts, open_arrays, ship_arrays

WINDOW_WORDS = 10
#: Bytes per window cursor: the text is cut into stretches of this length that advance together.
STRETCH = 1024
TABLE_BITS = 22
_MIX = np.uint64(0x9E3779B97F4A7C15)

#: ASCII letters in lower case, digits and all non-ASCII bytes belong to words; the rest separates.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text; none for null."""
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


def item_windows(text: str | None, size: int) -> set[bytes]:
    """All runs of ``size`` words of an item, or the whole item when it has fewer."""
    item = words(text)
    return {b" " + b" ".join(item[i : i + size]) + b" " for i in range(max(1, len(item) - size + 1))} if item else set()


def search_tables(patterns: Iterable[bytes]) -> list[dict[str, np.ndarray]]:
    """Shift and suffix tables, one set per power of two of the pattern length.

    Short patterns would shorten every jump, so each length class has tables of its own.
    """
    classes = defaultdict(list)
    for number, pattern in enumerate(patterns):
        classes[len(pattern).bit_length()].append((number, pattern))
    tables = []
    for members in classes.values():
        shortest = min(len(pattern) for _, pattern in members)
        block = min(8, shortest)
        heads = np.frombuffer(b"".join(p[:shortest] for _, p in members), np.uint8).reshape(-1, shortest)
        shift = np.full(1 << TABLE_BITS, shortest - block + 1, np.uint8 if shortest < 256 else np.uint16)
        for end in range(block, shortest + 1):
            keys = np.zeros((len(heads), 8), np.uint8)
            keys[:, 8 - block :] = heads[:, end - block : end]
            keys = keys.view("<u8").ravel()
            np.minimum.at(shift, _slot(keys), shift.dtype.type(shortest - end))
        order = np.argsort(keys, kind="stable")
        tables.append(
            {
                "shift": shift,
                "suffix": keys[order],
                "pattern": np.array([number for number, _ in members], np.int64)[order],
                "size": np.array([shortest, block], np.int64),
            }
        )
    return tables


def _slot(keys: np.ndarray) -> np.ndarray:
    return ((keys * _MIX) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def occurrences(buffer: bytes, table: dict[str, np.ndarray], pattern_of: Callable[[int], bytes]) -> list[tuple[int, int]]:
    """(start, pattern number) of every occurrence in ``buffer`` of the patterns of one table."""
    shortest, block = (int(x) for x in table["size"])
    if len(buffer) < shortest:
        return []
    padded = bytes(8) + buffer
    # blocks[i] holds the eight bytes that end before position i of the buffer
    blocks = np.ndarray((len(buffer) + 1,), "<u8", padded, 0, (1,))
    drop = np.uint64(8 * (8 - block))
    shift, suffix, numbers, found = table["shift"], table["suffix"], table["pattern"], []
    at = np.arange(shortest, len(buffer) + 1, STRETCH)
    stop = np.minimum(at + STRETCH, len(buffer) + 1)
    while len(at):
        keys = (blocks[at] >> drop) << drop
        jump = shift[_slot(keys)].astype(np.int64)
        hits = np.flatnonzero(jump == 0)
        if len(hits):
            first, last = np.searchsorted(suffix, keys[hits], "left"), np.searchsorted(suffix, keys[hits], "right")
            for hit in np.flatnonzero(last > first):
                start = int(at[hits[hit]]) - shortest
                for number in numbers[first[hit] : last[hit]].tolist():
                    if buffer.startswith(pattern_of(number), start):
                        found.append((start, number))
        at = at + np.maximum(jump, 1)
        live = at < stop
        at, stop = at[live], stop[live]
    return found


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    keep: list[str],
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Mark the words of each document that repeat ``window_words`` or more words of a benchmark item.

    Returns the columns ``keep`` plus ``n_words``, ``n_hit`` (words inside an occurrence) and ``items``
    (ids of the items that occur, as sorted strings).  An item with fewer words is searched as a
    whole.  Null and empty texts have no words and no hits; null or wordless items match nothing;
    an item listed twice counts once; an empty benchmark leaves every document clean.

    The benchmark is the list searched for, not the corpus: its items stream through the driver
    into table files that executors map from disk.
    """
    owners: dict[bytes, set[str]] = defaultdict(set)
    for item_id, text in benchmark.select(item_id_col, item_text_col).toLocalIterator():
        for window in item_windows(text, window_words):
            owners[window].add(str(item_id))
    patterns = sorted(owners)
    ids = sorted({item for items in owners.values() for item in items})
    number_of = {item: i for i, item in enumerate(ids)}
    spark = docs.sparkSession
    tables = [ship_arrays(spark, table) for table in search_tables(patterns)]
    texts = ship_arrays(
        spark,
        {
            "bytes": np.frombuffer(b"".join(patterns), np.uint8),
            "ends": np.cumsum([0, *map(len, patterns)]),
            "owners": np.array([number_of[i] for p in patterns for i in sorted(owners[p])], np.int64),
            "owner_ends": np.cumsum([0, *(len(owners[p]) for p in patterns)]),
            "ids": np.array(ids, dtype=np.str_) if ids else np.array([], "U1"),
        },
    )
    added = StructType().add("n_words", LongType()).add("n_hit", LongType()).add("items", ArrayType(StringType()))

    def make() -> Callable[[list[str | None]], list[list]]:
        search, data = [open_arrays(table) for table in tables], open_arrays(texts)

        def pattern_of(number: int) -> bytes:
            return data["bytes"][data["ends"][number] : data["ends"][number + 1]].tobytes()

        def mark(batch: list[str | None]) -> list[list]:
            counts, parts = [], []
            for text in batch:
                found = words(text)
                counts.append(len(found))
                parts.append(b" " + b" ".join(found) + b" ")
            starts = np.cumsum([0, *map(len, parts)])
            per_doc = defaultdict(list)
            buffer = b"".join(parts)
            for table in search:
                for start, number in occurrences(buffer, table, pattern_of):
                    per_doc[int(np.searchsorted(starts, start, "right")) - 1].append((start, number))
            hits, items = [0] * len(batch), [[] for _ in batch]
            for doc, matches in per_doc.items():
                spaces = np.flatnonzero(np.frombuffer(parts[doc], np.uint8) == 32)
                edges = np.zeros(counts[doc] + 1, np.int64)
                which = set()
                for start, number in matches:
                    first = int(np.searchsorted(spaces, start - starts[doc]))
                    edges[first] += 1
                    edges[first + pattern_of(number).count(b" ") - 1] -= 1
                    which.update(data["owners"][data["owner_ends"][number] : data["owner_ends"][number + 1]].tolist())
                hits[doc] = int((np.cumsum(edges) > 0).sum())
                items[doc] = sorted(str(data["ids"][i]) for i in which)
            return [counts, hits, items]

        return mark

    return map_texts(docs, text_col, keep, added, make)
