"""Ranked lexical search for many queries at once.

Queries about one subject share words, so their scores share work.  The terms of all queries are
grouped into sets that occur together; sets that several queries combine become nodes of a graph.
Each task scores every set of a slice of documents once and adds sets up along the graph, so a
shared part costs the same for one query as for a thousand.  The scores are those of every query on
its own: all whole numbers, added in another order.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from sentimill.llm.batches import map_batches, map_texts, stored

#: Queries ranked in one pass over the documents; more take further passes.
QUERIES_PER_PASS = 1000
#: Partial scores held at a time by one task (8 bytes each).
SCORE_CELLS = 4 << 20

#: Letters, digits and everything beyond ASCII belong to terms; A-Z become a-z, the rest separates.
TERM_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(TERM_BYTES).split()


class SharingGraph:
    """Term sets of several queries, and how to add them up with every shared part added once.

    ``leaf_of[t]`` is the node that term ``t`` counts towards.  ``levels`` lists (node, left, right):
    the nodes of a level are sums of earlier ones.  ``parts`` holds the nodes that make up each query.
    """

    def __init__(self, queries: Sequence[frozenset[int]]) -> None:
        askers = defaultdict(list)
        for query, terms in enumerate(queries):
            for term in terms:
                askers[term].append(query)
        # Terms that the same queries ask for are never needed apart.
        leaves = {group: i for i, group in enumerate(dict.fromkeys(map(tuple, askers.values())))}
        self.leaf_of = np.zeros(max(askers, default=-1) + 1, np.int64)
        parts = [set() for _ in queries]
        for term, group in askers.items():
            self.leaf_of[term] = leaves[tuple(group)]
            for query in group:
                parts[query].add(leaves[tuple(group)])
        self.n_leaves = self.n_nodes = len(leaves)
        self.levels: list[np.ndarray] = []
        self._combine(parts)
        self.parts = [np.array(sorted(nodes), np.int64) for nodes in parts]

    def _combine(self, parts: list[set[int]]) -> None:
        """Replace the pair of nodes that most queries have in common by one node, again and again."""
        users = defaultdict(set)
        for query, nodes in enumerate(parts):
            for pair in combinations(sorted(nodes), 2):
                users[pair].add(query)
        heap = [(-len(queries), pair) for pair, queries in users.items() if len(queries) > 1]
        heapq.heapify(heap)
        depth, steps = Counter(), defaultdict(list)
        while heap:
            count, pair = heapq.heappop(heap)
            queries = users[pair]
            if len(queries) < 2 or len(queries) != -count:
                if len(queries) > 1:
                    heapq.heappush(heap, (-len(queries), pair))
                continue
            left, right = pair
            node, self.n_nodes = self.n_nodes, self.n_nodes + 1
            depth[node] = 1 + max(depth[left], depth[right])
            steps[depth[node]].append((node, left, right))
            touched = set()
            for query in list(queries):
                parts[query] -= {left, right}
                for other in parts[query]:
                    for old in pair:
                        users[min(old, other), max(old, other)].discard(query)
                    users[other, node].add(query)
                    touched.add((other, node))
                parts[query].add(node)
            queries.clear()
            for new in touched:
                if len(users[new]) > 1:
                    heapq.heappush(heap, (-len(users[new]), new))
        self.levels = [np.array(steps[level], np.int64).T for level in sorted(steps)]

    def scores(self, leaf: np.ndarray, doc: np.ndarray, value: np.ndarray, n_docs: int) -> np.ndarray:
        """One row per query, one column per document: the sums of ``value`` over the query's leaves."""
        sums = np.zeros((self.n_nodes, n_docs), np.int64)
        np.add.at(sums, (leaf, doc), value)
        for node, left, right in self.levels:
            sums[node] = sums[left] + sums[right]
        return np.array([sums[nodes].sum(axis=0) for nodes in self.parts]).reshape(len(self.parts), n_docs)


def query_term_counts(docs: DataFrame, number_of: dict[bytes, int]) -> DataFrame:
    """(id, n_terms, terms, counts) per document (id, text): its length, and the query terms in it with their occurrences."""

    def make() -> Callable[[list[str | None]], list[list]]:
        def count(texts: list[str | None]) -> list[list]:
            lengths, terms, counts = [], [], []
            for text in texts:
                found = terms_of(text)
                lengths.append(len(found))
                known = Counter(filter(lambda n: n is not None, map(number_of.get, found)))
                terms.append(list(known))
                counts.append(list(known.values()))
            return [lengths, terms, counts]

        return count

    added = StructType().add("n_terms", LongType()).add("terms", ArrayType(IntegerType())).add("counts", ArrayType(IntegerType()))
    return map_texts(docs, "text", ["id"], added, make)


def best_documents(counted: DataFrame, graph: SharingGraph, weights: np.ndarray, n_docs: int, all_terms: int, k: int) -> DataFrame:
    """(query, id, score) of all documents that can be among the ``k`` best of a query."""
    schema = StructType().add("query", IntegerType()).add(counted.schema["id"]).add("score", LongType())
    width = max(16, SCORE_CELLS // max(1, graph.n_nodes + len(graph.parts)))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((len(graph.parts), k), np.int64)
        for batch in batches:
            ordered = batch.take(pc.sort_indices(batch.column(0), null_placement="at_end"))
            for start in range(0, ordered.num_rows, width):
                part = ordered.slice(start, width)
                terms, counts = part.column(2).flatten().to_numpy(zero_copy_only=False), part.column(3).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                doc = np.repeat(np.arange(part.num_rows), pc.list_value_length(part.column(2)).to_numpy(zero_copy_only=False))
                length = 50 + 50 * part.column(1).to_numpy(zero_copy_only=False) * n_docs // all_terms
                value = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * length[doc]))
                scores = graph.scores(graph.leaf_of[terms], doc, value, part.num_rows)
                best = np.partition(np.hstack([best, scores]), -k, axis=1)[:, -k:]
                # Documents are in order of their ids, so a stable sort settles ties.
                queries, places = [], []
                for query, least in enumerate(np.maximum(best[:, 0], 1).tolist()):
                    found = np.flatnonzero(scores[query] >= least)
                    found = found[np.argsort(-scores[query, found], kind="stable")[:k]]
                    queries.append(np.full(len(found), query, np.int32))
                    places.append(found)
                query, place = np.concatenate(queries), np.concatenate(places)
                yield pa.RecordBatch.from_arrays([pa.array(query), part.column(0).take(pa.array(place)), pa.array(scores[query, place])], names=schema.names)

    return map_batches(counted, rank, schema)


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """The ``k`` best documents for each query: (query id, rank, document id, score), best first.

    A term weighs more the fewer documents hold it; repeats count less and less, and long documents
    need more of them.  Equal scores are ordered by document id, null ids last; repeated documents are
    ranked one by one.  Documents without any term of a query are not listed, so null and empty texts
    never are, and queries without terms have no rows.  A query listed twice counts once.

    The queries are a given list, not the corpus: they pass through Spark's driver,
    ``QUERIES_PER_PASS`` at a time.  The documents never do.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_id_col).alias("query_id"), F.col(query_text_col).alias("query_text")).distinct()
    schema = StructType().add(query_id_col, asked.schema["query_id"].dataType).add("rank", IntegerType())
    schema = schema.add(id_col, texts.schema["id"].dataType).add("score", LongType())
    results = spark.createDataFrame([], schema)
    rows = asked.toLocalIterator()
    while block := list(islice(rows, QUERIES_PER_PASS)):
        results = results.union(_search_block(texts, block, k, schema))
    return results


def _search_block(texts: DataFrame, block: list, k: int, schema: StructType) -> DataFrame:
    spark = texts.sparkSession
    number_of: dict[bytes, int] = {}
    wanted = [frozenset(number_of.setdefault(term, len(number_of)) for term in terms_of(row.query_text)) for row in block]
    counted = stored(query_term_counts(texts, number_of), "query-terms")
    n_docs, all_terms = counted.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    if not all_terms or not number_of:
        return spark.createDataFrame([], schema)
    holders = np.zeros(len(number_of), np.int64)
    for term, count in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64)
    found = best_documents(counted, SharingGraph(wanted), weights, n_docs, all_terms, k)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = spark.createDataFrame([(i, row.query_id) for i, row in enumerate(block)], StructType().add("query", IntegerType()).add("query_id", schema[0].dataType))
    return ranked.join(F.broadcast(names), "query").select(
        F.col("query_id").alias(schema[0].name), "rank", F.col("id").alias(schema[2].name), "score"
    )
