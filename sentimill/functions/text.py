"""Text cleaning and tokenizing as Spark SQL expressions.

Each step is written once, as SQL text, and exposed both as a ``Column`` (for
DataFrame code) and as SQL (for the ``SQLTransformer`` stage that a saved
scoring pipeline carries).  Training, batch scoring and streaming scoring
therefore clean text with literally the same expression, and the whole chain
compiles into one generated-code stage with no Python in the loop.

Cleaning order matters: tags are stripped, then the text is lower-cased, then
everything but ``a-z``, ``0-9`` and the space is deleted, then runs of spaces
collapse.  Deleting (rather than replacing) tags, line breaks and punctuation
fuses neighbouring words, e.g. ``good.<br />Really`` becomes ``goodreally``;
this is the documented behaviour of the cleaning step.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from sentimill.functions.stopwords import ENGLISH_STOP_WORDS

# Java regular expressions.  Without DOTALL, '.' matches no line terminator
# (LF, CR, U+0085, U+2028, U+2029), so a tag never spans a line break and the
# lazy '.*?' stops at the first '>' after the '<'.
TAG_PATTERN = "<.*?>"
# Everything that is not an ASCII lower-case letter, a digit or U+0020.  Java looks a listed character up
# in one table but tests ranges one by one, which takes ten times as long.
NON_ALNUM_PATTERN = "[^abcdefghijklmnopqrstuvwxyz0123456789 ]"
# Java's \s: space, tab, LF, vertical tab, form feed and CR.
WHITESPACE_RUN_PATTERN = "\\s+"
# Two or more spaces (after keep_alnum the space is the only white space left).
SPACE_RUN_PATTERN = " {2,}"
# Java's \w: ASCII letters, digits and underscore.
WORD_PATTERN = "\\w+"


def sql_string(value: str) -> str:
    """Quote ``value`` as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


# --- SQL text -----------------------------------------------------------------


def strip_tags_sql(expr: str, replacement: str = "") -> str:
    return f"regexp_replace({expr}, {sql_string(TAG_PATTERN)}, {sql_string(replacement)})"


def lowercase_sql(expr: str) -> str:
    return f"lower({expr})"


def keep_alnum_sql(expr: str, removed: str = NON_ALNUM_PATTERN, replacement: str = "") -> str:
    return f"regexp_replace({expr}, {sql_string(removed)}, {sql_string(replacement)})"


def collapse_whitespace_sql(expr: str) -> str:
    return f"regexp_replace({expr}, {sql_string(WHITESPACE_RUN_PATTERN)}, ' ')"


def collapse_spaces_sql(expr: str) -> str:
    return f"regexp_replace({expr}, {sql_string(SPACE_RUN_PATTERN)}, ' ')"


def clean_text_sql(expr: str, removed: str = NON_ALNUM_PATTERN, replacement: str = "") -> str:
    """Tags out, lower case, keep ``[a-z0-9 ]``, single spaces; nothing trimmed.

    ``removed`` matches the characters to take out, and ``replacement`` is put in place of each of
    them and of each tag.
    """
    without_tags = lowercase_sql(strip_tags_sql(expr, replacement))
    return collapse_spaces_sql(keep_alnum_sql(without_tags, removed, replacement))


def clean_tokens_sql(clean_expr: str) -> str:
    """Maximal runs without spaces in already-clean text, in order, repeats kept."""
    return f"filter(split({clean_expr}, ' '), t -> t != '')"


def without_words_sql(tokens_expr: str, words: Iterable[str]) -> str:
    """Drop tokens found in ``words``; order and repeats of the others are kept.

    Catalyst turns the long IN list into a hash-set lookup (InSet).
    """
    listed = ", ".join(sql_string(w) for w in sorted(set(words)))
    if not listed:
        return tokens_expr
    return f"filter({tokens_expr}, t -> NOT (t IN ({listed})))"


def review_tokens_sql(text_expr: str, stop_words: Iterable[str], **cleaning: str) -> str:
    """Raw review text -> the stop-word-free token list every feature set uses."""
    return without_words_sql(clean_tokens_sql(clean_text_sql(text_expr, **cleaning)), stop_words)


def word_tokens_sql(expr: str) -> str:
    """Lower-case, then split on every character that is not ``[A-Za-z0-9_]``."""
    return f"regexp_extract_all(lower({expr}), {sql_string(WORD_PATTERN)}, 0)"


# --- Columns -------------------------------------------------------------------


def _col_sql(c: str) -> str:
    return _ident(c)


def strip_tags(col: str) -> Column:
    """Delete every shortest ``<...>`` span that has no line break inside."""
    return F.expr(strip_tags_sql(_col_sql(col)))


def lowercase(col: str) -> Column:
    """Locale-independent Unicode lower-casing."""
    return F.expr(lowercase_sql(_col_sql(col)))


def keep_alnum(col: str) -> Column:
    """Delete every character except ``a-z``, ``0-9`` and the space."""
    return F.expr(keep_alnum_sql(_col_sql(col)))


def collapse_whitespace(col: str) -> Column:
    """Each run of space, tab, LF, VT, FF or CR becomes one space; no trim."""
    return F.expr(collapse_whitespace_sql(_col_sql(col)))


def clean_text(col: str, **cleaning: str) -> Column:
    """The full cleaning chain applied to raw review text; see :func:`clean_text_sql`."""
    return F.expr(clean_text_sql(_col_sql(col), **cleaning))


def clean_tokens(clean_col: str) -> Column:
    return F.expr(clean_tokens_sql(_col_sql(clean_col)))


def clean_tokens_of_text(col: str) -> Column:
    """All tokens of the cleaned text of ``col``, stop words included."""
    return F.expr(clean_tokens_sql(clean_text_sql(_col_sql(col))))


def tokens_without_words(col: str, words: Iterable[str]) -> Column:
    """Tokens of the clean text in ``col`` minus ``words``."""
    return F.expr(without_words_sql(clean_tokens_sql(_col_sql(col)), words))


def drop_words(tokens_col: str, words: Iterable[str]) -> Column:
    """Remove ``words`` from an existing token array, keeping order and repeats."""
    return F.expr(without_words_sql(_col_sql(tokens_col), words))


def review_tokens(text_col: str, stop_words: Iterable[str]) -> Column:
    return F.expr(review_tokens_sql(_col_sql(text_col), stop_words))


def word_tokens(col: str) -> Column:
    return F.expr(word_tokens_sql(_col_sql(col)))


def default_stop_words() -> list[str]:
    """Spark's default English stop-word list (181 words, among them no, nor and not)."""
    return list(ENGLISH_STOP_WORDS)


# Unicode White_Space property (tabs, line breaks, no-break and ideographic spaces, ...).
UNICODE_EDGE_SPACE_PATTERN = "^\\p{IsWhite_Space}+|\\p{IsWhite_Space}+$"


def trim_unicode_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (not only U+0020)."""
    return F.regexp_replace(col, UNICODE_EDGE_SPACE_PATTERN, "")


def normalise_word(col: Column) -> Column:
    """Trim Unicode white space and lower-case; used for raw class values and word lists."""
    return F.lower(trim_unicode_space(col))
