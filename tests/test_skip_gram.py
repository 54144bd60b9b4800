"""Word vectors: a block's matrix products against one pair of words after the other, and what the vectors learn."""

from __future__ import annotations

from time import perf_counter

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from sentimill.operators import features, skip_gram
from sentimill.plans.feature_build import FeatureBuild, feature_summary
from sentimill.sources import sinks


def test_block_moves_vectors_as_single_pairs_do():
    ids = np.random.default_rng(1).integers(0, 200, 45)
    owners = np.repeat([0, 1, 2], [20, 1, 24])
    inner, outer = np.random.default_rng(2).normal(size=(2, 200, 4)).astype(np.float32)
    noise = np.cumsum(np.arange(1.0, 201.0))
    strips = -(-len(ids) // skip_gram.STRIP)
    random = np.random.default_rng(3)
    reach = random.integers(1, skip_gram.WINDOW, (strips, skip_gram.STRIP, 1), endpoint=True).ravel()
    drawn = np.searchsorted(noise, random.random((strips, skip_gram.NOISE)) * noise[-1], "right")

    moved = [inner.astype(float), outer.astype(float)]

    def pull(word: int, other: int, wanted: float, weight: float) -> None:
        x, y = inner[word].astype(float), outer[other].astype(float)
        step = 0.1 * weight * (wanted - 1 / (1 + np.exp(-x @ y)))
        moved[0][word] += step * y
        moved[1][other] += step * x

    for i, word in enumerate(ids):
        around = [j for j in range(len(ids)) if 0 < abs(i - j) <= reach[i] and owners[i] == owners[j]]
        for j in around:
            pull(word, ids[j], 1, 1)
        for other in drawn[i // skip_gram.STRIP]:
            pull(word, other, 0, len(around) * skip_gram.NOISE_PER_PAIR / skip_gram.NOISE)

    skip_gram.learn(inner, outer, ids, owners, noise, 0.1, np.random.default_rng(3))
    np.testing.assert_allclose(inner, moved[0], rtol=1e-4, atol=1e-5)
    np.testing.assert_allclose(outer, moved[1], rtol=1e-4, atol=1e-5)


def test_a_word_that_comes_often_takes_no_longer_than_many_words():
    n = 50_000
    table, rows = np.zeros((n, 2), np.float32), np.ones((n, 2), np.float32)

    def seconds(places: np.ndarray) -> float:
        start = perf_counter()
        skip_gram.add_rows(table, places, rows.copy())
        return perf_counter() - start

    once = min(seconds(np.arange(n)) for _ in range(3))
    often = min(seconds(np.zeros(n, int)) for _ in range(3))
    assert often < 10 * once
    # Each time, the first word moved once with all others, or by the most that one call adds up.
    assert table[0] == pytest.approx(3 + 3 * skip_gram.MOST_CHANGES, rel=1e-2)
    assert (table[1:] == 3).all()


@pytest.mark.parametrize("parts", [1, 3])
def test_words_of_like_texts_get_like_vectors(spark, parts):
    random = np.random.default_rng(0)
    texts = [([f"{topic}{i}" for i in random.integers(0, 10, 40)] + [None],) for topic in "ab" * 600 * parts]
    tokens = spark.createDataFrame([*texts, (None,), ([],), (["rare"],)], "tokens array<string>")
    model = features.fit_word_vectors(tokens, vector_size=8, num_partitions=parts)
    vectors = {r.word: np.array(r.vector) for r in features.word_vector_table(model).collect()}
    assert sorted(vectors) == sorted(f"{topic}{i}" for topic in "ab" for i in range(10))
    unit = {word: v / np.linalg.norm(v) for word, v in vectors.items()}
    alike = min(unit[f"{t}{i}"] @ unit[f"{t}{j}"] for t in "ab" for i in range(10) for j in range(10))
    apart = max(unit[f"a{i}"] @ unit[f"b{j}"] for i in range(10) for j in range(10))
    assert alike > apart + 0.2


def test_summary_counts_the_dimensions_of_dense_vectors(spark, tmp_path):
    rows = spark.createDataFrame([(0.0, "good", Vectors.dense([1.0, 2.0, 3.0]))], ["label", "sentiment", "features"])
    sinks.write_table(rows, str(tmp_path / "w2v"), "label")
    summary = feature_summary(spark, FeatureBuild(str(tmp_path), ["good"], {"w2v": str(tmp_path / "w2v")}))
    assert [tuple(r) for r in summary.collect()] == [("w2v", 0.0, "good", 1, 3)]
