"""The personal-data job returns texts that can be passed on."""

from __future__ import annotations

import re
import time
import zlib
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from sentimill.llm import private_data, queries


def test_personal_data_is_replaced_by_its_kind(spark, tmp_path):
    # Made-up contact.
    docs = spark.createDataFrame([(1, "Write to boss@firm.example.com today"), (2, None)], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r.sanitised_text for r in queries.personal_data(spark, str(tmp_path)).collect()}
    assert rows == {1: "Write to <email> today", 2: None}


def _identifiers(text):
    """Every kind by its pattern alone, tried at each position."""
    found = []
    for kind, pattern in (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
        ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
    ):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
            good = {
                "email": True, "ip": all(int(part) < 256 for part in m[0].split(".")) if kind == "ip" else False,
                "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15,
            }
            if good[kind]:
                found.append((kind, *m.span()))
    return found


@given(st.text(alphabet="0149.+-@ a(é\n", max_size=60))
@settings(max_examples=2000, deadline=None)
def test_identifiers_equal_their_patterns(text):
    assert private_data.identifiers(text) == _identifiers(text)


def test_long_runs_of_digits_take_linear_time():
    start = time.perf_counter()
    long = "0" * 1_000_000
    assert private_data.identifiers(long) == []
    assert private_data.identifiers(long + ".1.1.1") == [("ip", 0, len(long) + 6)]
    assert time.perf_counter() - start < 10


def test_copies_do_not_make_a_term_revealing(spark):
    # Made-up contact.  The text with it is repeated in several blocks and counts as one.
    named = "Dear Zanzibar, write to boss@firm.example.com about the river and the stone"
    other = [f"the river and the stone {i} {' '.join(chr(97 + (i * k) % 26) * 5 for k in range(1, 9))}" for i in range(1500)]
    rows = [(i, named) for i in range(40)] + [(None, text) for text in other] + [(-1, "Zanzibar"), (-1, None), (-1, "")]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, private_spans string").repartition(5)
    found = private_data.find_private_data(docs, docs.columns).collect()
    assert len(found) == len(rows)
    terms = {(r.doc_id, r.text[s.start : s.end]) for r in found for s in r.private_spans if s.kind == "term"}
    assert {word for _, word in terms} <= {"Dear", "Zanzibar", "write", "about"} and {(i, "Dear") for i in range(40)} <= terms


def test_stored_terms_take_little_room(spark):
    # Made-up words.
    random = Random(1)
    words = ["".join(random.choices("abcdefghij", k=7)) for _ in range(5000)]
    texts = [random.sample(words, 150) for _ in range(300)]
    docs = spark.createDataFrame([(" ".join(text),) for text in texts], "text string").coalesce(1)
    terms = [bytes(r.terms) for r in private_data.indexed(docs).select("terms").collect()]
    assert len(zlib.compress(b"".join(terms))) < 1.5 * sum(map(len, texts))
