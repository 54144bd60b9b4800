"""Cleaning, tokens and stop words on small hand-made rows, plus properties."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import RegexTokenizer, StopWordsRemover
from pyspark.sql import functions as F

from sentimill.functions import text
from sentimill.functions.stopwords import ENGLISH_STOP_WORDS
from sentimill.operators.corpus import with_tokens

# (input, after cleaning, tokens after stop-word removal)
TEXT_CASES = [
    ("This is a GREAT movie!", "this is a great movie", ["great", "movie"]),
    ("good.<br />Really", "goodreally", ["goodreally"]),
    ("line one\nline two", "line oneline two", ["line", "oneline", "two"]),
    ("well-made, 10/10", "wellmade 1010", ["wellmade", "1010"]),
    ("I don't like it", "i dont like it", ["dont", "like"]),
    ("not good", "not good", ["good"]),
    ("Ação ótima", "ao tima", ["ao", "tima"]),
    ("1 < 2 and 3 > 2", "1 2", ["1", "2"]),
    ("a<b\nc>d", "abcd", ["abcd"]),
    ("x &amp; y", "x amp y", ["x", "amp", "y"]),
    ("  good   good ", " good good ", ["good", "good"]),
    ("it is the", "it is the", []),
    ("?!", "", []),
    ("", "", []),
    (None, None, None),
]


def test_clean_and_tokens(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(TEXT_CASES)], "id int, review string")
    rows = {r.id: r for r in with_tokens(df).collect()}
    for i, (_, clean, tokens) in enumerate(TEXT_CASES):
        assert rows[i].clean == clean, (i, rows[i].clean)
        assert rows[i].tokens == tokens, (i, rows[i].tokens)


def test_strip_tags_keeps_everything_else(spark):
    html = "<p>a &amp; b</p><script>var x = 1 < 2;</script>\n<b\nc> <i>é</i>\r<x>"
    out = spark.createDataFrame([(html,)], "html string").select(text.strip_tags("html").alias("t")).first().t
    # The '<' of "1 < 2" opens a span that the next '>' (of </script>) closes.
    assert out == "a &amp; bvar x = 1 \n<b\nc> é\r"



def test_collapse_and_lowercase(spark):
    df = spark.createDataFrame([(" a\t\tb\r\n\x0bc\x0c  d​e ",), ("ÀÉÎ İ",)], "t string")
    out = [r[0] for r in df.select(text.collapse_whitespace("t")).collect()]
    assert out[0] == " a b c  d​e "
    lowered = df.select(text.lowercase("t")).collect()[1][0]
    assert lowered == "àéî i̇"


def test_word_tokens_split_on_non_word_characters(spark):
    df = spark.createDataFrame([("Café au_lait, x2!",)], "t string")
    assert df.select(text.word_tokens("t")).first()[0] == ["caf", "au_lait", "x2"]


def test_stop_word_list_is_sparks(spark):
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")
    assert len(ENGLISH_STOP_WORDS) == 181 and {"no", "nor", "not"} <= set(ENGLISH_STOP_WORDS)


def test_unicode_trim(spark):
    df = spark.createDataFrame([("  Positive\t",), (" neg ",), (None,)], "s string")
    assert [r[0] for r in df.select(text.normalise_word(F.col("s"))).collect()] == ["positive", "neg", None]


texts = st.text(alphabet=st.sampled_from(list("abcXYZ019 <>/\n\t.,'-é&; ")), max_size=60)


@settings(max_examples=60, deadline=None)
@given(st.lists(texts, min_size=1, max_size=8))
def test_cleaning_is_idempotent_and_matches_ml_stages(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, review string")
    ours = with_tokens(df)
    twice = ours.select("id", "clean", text.clean_text("clean").alias("again"))
    for r in twice.collect():
        assert r.clean == r.again
        assert "  " not in r.clean
    tok = RegexTokenizer(inputCol="clean", outputCol="w", pattern="\\W", minTokenLength=1)
    rem = StopWordsRemover(inputCol="w", outputCol="filtered")
    theirs = rem.transform(tok.transform(ours))
    for r in theirs.collect():
        assert r.tokens == r.filtered, json.dumps([r.review, r.tokens, r.filtered])


@pytest.mark.parametrize("words,expected", [(["the", "film", "The"], ["a", "b"])])
def test_drop_words_keeps_order_and_repeats(spark, words, expected):
    df = spark.createDataFrame([(["a", "the", "b", "film"],)], "tokens array<string>")
    assert df.select(text.drop_words("tokens", words)).first()[0] == expected


def test_capital_sigma_is_final_only_at_the_end_of_a_word(spark):
    cases = {"ΟΔΟΣ ΣΑΣ": "οδος σας", "Σ": "σ", "Σ Α": "σ α", "ΑΣ, ΑΣΑ": "ας, ασα", "οδος": "οδος", "İ": "i̇"}
    df = spark.createDataFrame([(case,) for case in cases], "t string")
    assert {r[0]: r[1] for r in df.select("t", text.lowercase("t")).collect()} == cases


def test_kept_characters_are_listed_one_by_one(spark):
    # Ranges keep the same characters, but cleaning with them takes ten times as long.
    assert "-" not in text.NON_ALNUM_PATTERN
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000), 0x1F600]))
    df = spark.createDataFrame([(every,)], "t string")
    assert df.select(text.keep_alnum("t")).first()[0] == " 0123456789abcdefghijklmnopqrstuvwxyz"
