"""Fragments for the reference SQL of the jobs, in DuckDB's dialect.

Each job module keeps, next to its code, a SQL statement stating what the job
returns over the raw tables (registered as views under their names).  The
tests run those statements in DuckDB and compare them with the Spark results.
These fragments spell out the shared parts once: cleaning, tokens, stop words
and the keyed split.
"""

from __future__ import annotations

from sentimill.functions.stopwords import ENGLISH_STOP_WORDS


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


STOP_LIST = "[" + ", ".join(_quote(w) for w in ENGLISH_STOP_WORDS) + "]"

# RE2 patterns: a tag is '<' up to the first '>' with no line break inside.
TAG = r"'<[^>\n\r\x{85}\x{2028}\x{2029}]*>'"
UNICODE_SPACE = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def clean(expr: str) -> str:
    return (
        "regexp_replace(regexp_replace(lower(regexp_replace("
        f"{expr}, {TAG}, '', 'g')), '[^a-z0-9 ]', '', 'g'), ' {{2,}}', ' ', 'g')"
    )


def tokens(clean_expr: str) -> str:
    return f"list_filter(string_split({clean_expr}, ' '), lambda t: t <> '' AND NOT list_contains({STOP_LIST}, t))"


def split(key_expr: str, seed: int = 42) -> str:
    bucket = f"(('0x' || substr(md5('{seed}:' || {key_expr}), 1, 8))::BIGINT % 100)"
    return f"CASE WHEN {bucket} < 70 THEN 'train' ELSE 'test' END"


def fold(key_expr: str, seed: int = 42) -> str:
    return f"((('0x' || substr(md5('fold:{seed}:' || {key_expr}), 1, 8))::BIGINT % 2)::INTEGER)"


def trim_unicode(expr: str) -> str:
    return f"regexp_replace({expr}, '^{UNICODE_SPACE}+|{UNICODE_SPACE}+$', '', 'g')"


# Prepared reviews with clean text and tokens.
PREPARED = f"""
    SELECT review_id, title_code, review, sentiment,
           {clean('review')} AS clean,
           {tokens(clean('review'))} AS tokens
    FROM reviews
    WHERE review IS NOT NULL AND sentiment IS NOT NULL
"""

# The label dictionary over prepared reviews.
LABELS = """
    SELECT sentiment, (row_number() OVER (ORDER BY n DESC, sentiment ASC) - 1)::DOUBLE AS label, n AS n_rows
    FROM (SELECT sentiment, count(*) AS n FROM reviews
          WHERE review IS NOT NULL AND sentiment IS NOT NULL GROUP BY sentiment)
"""


# --- hash buckets ---------------------------------------------------------------------
# MurmurHash3 x86 32-bit with seed 42 over ASCII terms (every token is [a-z0-9]+),
# taken mod 4096 (non-negative), written in DuckDB arithmetic modulo 2^32.

_M = "4294967296"


def _rotl(x: str, r: int) -> str:
    return f"((({x}) << {r}) | (({x}) >> {32 - r})) % {_M}"


def _mul(x: str, c: str) -> str:
    return f"((({x}) * {c}::UBIGINT) % {_M})"


def _mixed_block(x: str) -> str:
    return _mul(_rotl(_mul(x, "3432918353"), 15), "461845907")


def _byte(t: str, pos: str) -> str:
    return f"ascii(substr({t}, {pos}, 1))::UBIGINT"


def term_buckets(terms: str, num_buckets: int = 4096) -> str:
    """``(token, bucket)`` for the distinct tokens of relation ``terms(token)``."""
    t, n = "token", "length(token)"
    block = (
        f"({_byte(t, '4*i+1')} | ({_byte(t, '4*i+2')} << 8) | "
        f"({_byte(t, '4*i+3')} << 16) | ({_byte(t, '4*i+4')} << 24))"
    )
    body = (
        f"list_reduce(list_transform(range({n} // 4), lambda i: {_mixed_block(block)}), "
        f"lambda h, k: ((({_rotl('xor(h, k)', 13)}) * 5 + 3864292196) % {_M}), 42::UBIGINT)"
    )
    def tail_byte(j: int) -> str:
        return _byte(t, f"({n} // 4) * 4 + {j}")

    tail = (
        f"(CASE WHEN {n} % 4 >= 1 THEN {tail_byte(1)} ELSE 0 END"
        f" | CASE WHEN {n} % 4 >= 2 THEN {tail_byte(2)} << 8 ELSE 0 END"
        f" | CASE WHEN {n} % 4 >= 3 THEN {tail_byte(3)} << 16 ELSE 0 END)"
    )
    return f"""
        (WITH h0 AS (
            SELECT token, xor(xor(CASE WHEN {n} >= 4 THEN {body} ELSE 42::UBIGINT END,
                                  CASE WHEN {n} % 4 > 0 THEN {_mixed_block(tail)} ELSE 0 END),
                              {n}::UBIGINT) AS h
            FROM (SELECT DISTINCT token FROM {terms})
        ),
        h1 AS (SELECT token, {_mul('xor(h, h >> 16)', '2246822507')} AS h FROM h0),
        h2 AS (SELECT token, {_mul('xor(h, h >> 13)', '3266489909')} AS h FROM h1)
        SELECT token, (xor(h, h >> 16) % {num_buckets})::INTEGER AS bucket FROM h2)
    """


# Token rows of every review with text, and of the prepared reviews.
REVIEW_TOKEN_ROWS = f"""
    SELECT review_id, unnest(toks) AS token
    FROM (SELECT review_id, {tokens(clean('review'))} AS toks FROM reviews WHERE review IS NOT NULL)
"""

PREPARED_TOKEN_ROWS = f"SELECT review_id, unnest(tokens) AS token FROM ({PREPARED})"
