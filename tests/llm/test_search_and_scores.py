"""Ranked search, hard negatives and text likelihoods against plain-Python versions on small odd tables."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sentimill.llm import negatives, ranked_search, suffix_tree

WORDS = ["river", "stone", "cloud", "paper", "green", "Music", "north", "table", "light", "été", "ocean", "bread"]


def _prose(seed: int, size: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, weights=range(1, 13), k=size))


def _terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def _ranked(docs, queries, k):
    held = {i: Counter(_terms(text)) for i, text in docs}
    n_docs, df = sum(map(bool, held.values())), Counter(t for c in held.values() for t in c)
    total, rows = sum(df.total() and c.total() for c in held.values()), []
    for query, text in queries:
        found = []
        for i, c in held.items():
            length = 50 + 50 * c.total() * n_docs // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * length)) for t in set(_terms(text)) & c.keys()
            )
            if score:
                found.append((-score, i))
        rows += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:k], 1)]
    return rows


@pytest.mark.parametrize("per_pass", [2, 1000])
def test_ranking_equals_brute_force(spark, monkeypatch, per_pass):
    monkeypatch.setattr(ranked_search, "QUERIES_PER_PASS", per_pass)
    monkeypatch.setattr(ranked_search, "SCORE_CELLS", 512)
    docs = [(i, _prose(i % 50, 3 + i % 7 * 9)) for i in range(120)] + [(200, None), (201, ""), (202, "!?"), (203, "cloud " * 5000)]
    queries = [(1, "river stone, cloud!"), (2, "River stone cloud paper"), (3, "stone cloud ÉTÉ été"), (4, None), (5, "nowhere"), (6, _prose(3, 40))]
    found = ranked_search.search(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(queries, "item_id long, text string"), k=20
    )
    assert sorted(map(tuple, found.collect())) == sorted(_ranked(docs, queries, 20))


def test_shared_terms_are_added_once():
    queries = [frozenset(range(10)), frozenset(range(10)), frozenset(range(5, 15)), frozenset({3, 20})]
    graph = ranked_search.SharingGraph(queries)
    value = np.arange(1, 22)
    scores = graph.scores(graph.leaf_of[np.arange(21)[np.isin(np.arange(21), [*range(15), 20])]], 0, value[[*range(15), 20]], 1)
    assert scores[:, 0].tolist() == [sum(value[t] for t in q) for q in queries]
    assert graph.n_leaves < 16 and graph.levels and sum(map(len, graph.parts)) < sum(map(len, queries)) / 3


def _hard_negatives(rows, k):
    good = [(i, label, np.floor(256 * np.array(v)).astype(int)) for i, v, label in rows if None not in (i, v, label) and None not in v and np.isfinite(v).all()]
    out = []
    for anchor, label, vector in good:
        if anchor % 10:
            continue
        ranked = sorted((-int(v @ vector), i, other) for i, other, v in good)
        for score, positive, _ in [r for r in ranked if r[2] == label and r[1] != anchor][:k]:
            near = [r for r in ranked if r[2] != label and -80 * score <= -100 * r[0] <= -100 * score][:k]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(near, 1)]
    return out


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(negatives, "CANDIDATE_ROWS", 16)
    monkeypatch.setattr(negatives, "ANCHOR_ROWS", 3)
    rng = np.random.default_rng(5)
    vectors = np.round(rng.normal(0.1, 0.2, (150, 11)), 1)  # coarse, so that many scores are equal
    rows = [(i, v.tolist(), 1 if i < 60 else int(i % 4)) for i, v in enumerate(vectors)]
    rows += [(200, None, 1), (210, [None] * 11, 1), (220, [math.nan] * 11, 1), (230, [math.inf] * 11, 2), (240, vectors[0].tolist(), None), (None, vectors[1].tolist(), 1)]
    rows += [(250, (vectors[2] * 1e6).tolist(), 3), (300, vectors[3].tolist(), 77)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = negatives.mine_hard_negatives(df.union(df), F.col("vec_id") % 10 == 0)
    expected = _hard_negatives(rows, 5)
    assert len(expected) > 100
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert negatives.mine_hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def _likelihoods(texts, depth):
    """(base, score) per text, by a dictionary for every length of context."""
    end, learnt = "\0", [t for i, t in texts if i % 4]
    split = lambda text: [*re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split(), end]
    counts = Counter(t for text in learnt for t in split(text))
    total, size = counts.total(), len(counts)
    states = {}

    def probability(history, word):
        p = (counts[word] + 0.5) / (total + 0.5 * (size + 1))
        for length in range(1, len(history) + 1):
            after = states.get(tuple(history[-length:]))
            if after:
                p = (after[word] + len(after) * p) / (after.total() + len(after))
        return p

    for length in range(1, depth + 1):
        seen = defaultdict(Counter)
        for text in learnt:
            words = [end, *split(text)]
            for i in range(length, len(words)):
                seen[tuple(words[i - length : i])][words[i]] += 1
        gains = {s: sum(n * math.log(n / c.total() / probability(s[1:], w)) for w, n in c.items()) for s, c in seen.items() if c.total() > 1}
        states |= {s: seen[s] for s, gain in gains.items() if gain >= 0.5 * len(seen[s])}
    rows = {}
    for i, text in texts:
        words = [end, *split(text)]
        rows[i] = (
            sum(math.log10(probability((), w)) for w in words[1:]),
            sum(math.log10(probability(words[max(0, j - depth) : j], words[j])) for j in range(1, len(words))),
        )
    return rows, {len(s) for s in states}


@pytest.mark.parametrize("depth", [1, 3])
def test_likelihoods_equal_brute_force(spark, monkeypatch, depth):
    monkeypatch.setattr(suffix_tree, "BLOCK_BYTES", 300)
    song = "The ninth wave rolls\tover  the old pier and the gulls go home"
    texts = [(i, _prose(i, i % 30) + (" " + song if i % 3 == 0 else "")) for i in range(60)] + [(61, None), (62, ""), (63, " \n "), (65, "pier " * 300), (64, song)]
    expected, lengths = _likelihoods(texts, depth)
    assert lengths == set(range(1, depth + 1))
    docs = spark.createDataFrame([(*row, "x") for row in texts], "doc_id long, text string, score string")
    rows = suffix_tree.score_texts(docs, F.col("doc_id") % 4 != 0, docs.columns, depth=depth, min_gain=0.5).collect()
    assert {r.doc_id: (r.base_score, r.score) for r in rows} == {i: pytest.approx(pair) for i, pair in expected.items()}
    held_out = [r for r in rows if not r.learnt and r.doc_id == 64]
    assert held_out[0].score > held_out[0].base_score
    assert suffix_tree.score_texts(docs.limit(0), F.lit(True), ["doc_id"]).count() == 0
    assert {r.n_known for r in suffix_tree.score_texts(docs, F.lit(None).cast("boolean"), ["doc_id"]).collect()} == {0}
