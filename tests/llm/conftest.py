"""Documents with the oddities that every operator must take."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, blank, very long and repeated texts, null columns, and a column named like a result."""
    rows = [
        (1, None, None, None, "x"), (2, "", "en", "a", None), (3, " \n\t ", "en", "a", "x"), (4, "word", "en", None, "x"),
        (5, "one two three four five " * 20_000, "en", "a", "x"), (6, "same text in two rows", "de", "b", "x"),
        (7, "same text in two rows", "de", "c", "x"), (7, "same text in two rows", "de", "c", "x"), (8, "é😀 ▁\x00 x" * 30, "fr", "b", "x"),
    ]
    return spark.createDataFrame(rows, SCHEMA)
