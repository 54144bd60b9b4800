"""Long texts take time in proportion to their length, and give the same results as short ones."""

from __future__ import annotations

import os
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from sentimill.llm import outliers, pieces, secrets, url_filter
from sentimill.llm.expressions import running


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 101])
def test_running_values_equal_a_loop(spark, size):
    values = [random.Random(size + i).randrange(100) for i in range(size)]
    array = F.lit(values) if values else F.array().cast("array<int>")
    row = spark.range(1).select(running(array, lambda a, b: a + b).alias("sums"), running(array, F.greatest).alias("tops")).first()
    assert row.sums == [sum(values[: i + 1]) for i in range(size)]
    assert row.tops == [max(values[: i + 1]) for i in range(size)]


def _known_spans(text: str) -> list[tuple[str, int, int]]:
    letters = r"(?i:password|passwd|secret|token|api_?key)"
    found = [("assign", m) for m in re.finditer(rf"{letters}[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", text) if len(m[1]) >= 6]
    found += [("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(((kind, *m.span()) for kind, m in found), key=lambda span: span[1])


def test_secrets_equal_brute_force(spark):
    # Made-up credentials.
    rng, texts = random.Random(5), []
    for _ in range(60):
        parts = []
        for _ in range(rng.randrange(12)):
            run = "".join(rng.choices("0123456789abcdef", k=rng.choice([6, 23, 24, 40])))
            access = "AKIA" + "".join(rng.choices("ABCXYZ0189", k=rng.choice([15, 16, 20])))
            parts.append(rng.choice([run, access, f"token={run}", f"API_KEY : '{access}'", "é😀 word", "secret=ab", f"x{run}/{access}"]))
        texts.append(rng.choice([" ", "\n", ", "]).join(parts))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in secrets.find_secrets(docs, ["doc_id"]).collect():
        spans = [tuple(span) for span in row.secret_spans]
        known = _known_spans(texts[row.doc_id])
        assert [span for span in spans if span[0] != "random"] == known
        assert spans == sorted(spans, key=lambda span: span[1])
        assert not any(a < end and start < b for kind, start, end in spans if kind == "random" for _, a, b in known)


def test_a_text_full_of_keys_takes_seconds(spark):
    # Made-up keys, a megabyte of them.
    key = "0123456789abcdef01234567 "
    docs = spark.createDataFrame([(1, key * 40_000)], "doc_id long, text string")
    start = time.monotonic()
    (row,) = secrets.find_secrets(docs, ["doc_id"]).select(F.size("secret_spans").alias("n"), F.col("secret_spans")[39_999].alias("last")).collect()
    assert (row.n, row.last.start) == (40_000, 39_999 * 25)
    assert time.monotonic() - start < 60


def test_a_word_of_a_megabyte_is_cut_in_seconds():
    lattice = pieces.PieceLattice(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    word = "".join(random.Random(6).choices("abcdefghijklmnopqrstuvwxyz", k=1_000_000))
    start = time.monotonic()
    ids, score, others = lattice.encode(word)
    assert lattice.decode(ids) == word and others[0][0] <= score
    assert time.monotonic() - start < 60


def test_hosts_of_very_many_labels(spark):
    urls = ["http://" + "a." * 200_000 + "spam.org/x", "http://" + "a" * 200_000 + "spam.org/x", "http://xspam.org", "http://spam.org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_filter.judge_urls(pages, ["page_id"], [("allow", "com", "/")], ["spam.org"]).select("page_id", "verdict").collect()
    assert dict(map(tuple, rows)) == {0: "block", 1: "allow", 2: "allow", 3: "block"}


def test_statistics_equal_brute_force(spark):
    rng = random.Random(7)
    texts = ["".join(rng.choices(["a", "b", "c#", " ", "  ", "\n", "\t", "é|"], k=rng.randrange(120))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in outliers.text_statistics(docs).collect():
        text = texts[row.doc_id]
        words, lines = text.split(), [line for line in text.split("\n") if line.split()]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(3)}
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
        assert tuple(row[name] for name in outliers.STATISTICS) == expected
        assert row.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_junk_that_makes_up_a_fifth_of_a_group_is_found(spark):
    rng = random.Random(8)

    def text(size: int, mark: str) -> str:
        return " ".join("".join(rng.choices("abcdefghij", k=size)) + mark * (rng.random() < 0.5) for _ in range(100))

    rows = [(i, text(5 + i % 2, "")) for i in range(240)] + [(i, text(9 + i % 3, "#$")) for i in range(1000, 1060)]
    docs = spark.createDataFrame([(*row, "en", None) for row in rows], "doc_id long, text string, lang string, source string")
    stats = outliers.text_statistics(docs).where("NOT base_failed")
    kept = {r.doc_id for r in outliers.reject_outliers(stats, ["lang", "source"]).collect() if r.kept}
    assert kept == set(range(240))
