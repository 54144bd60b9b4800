"""Preparing a labelled corpus: the rows and token lists every feature set uses."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentimill.functions import text


def prepared_rows(df: DataFrame, text_col: str = "review", class_col: str = "sentiment") -> DataFrame:
    """Rows fit for training: text and class both present.

    Empty or white-space-only texts and unusual class spellings stay; every
    distinct class value becomes its own class.
    """
    if class_col not in df.columns:
        raise ValueError(f"class column '{class_col}' is missing; cannot train on this table")
    return df.where(F.col(text_col).isNotNull() & F.col(class_col).isNotNull())


def with_tokens(
    df: DataFrame,
    text_col: str = "review",
    clean_col: str = "clean",
    tokens_col: str = "tokens",
    stop_words: Iterable[str] | None = None,
    **cleaning: str,
) -> DataFrame:
    """Add the clean text and its stop-word-free token list.

    ``cleaning`` takes ``removed`` and ``replacement`` of :func:`text.clean_text_sql`.

    Both are pure SQL expressions evaluated in the same projection, so cleaning,
    splitting and stop-word filtering run in one generated-code stage.
    """
    words = text.default_stop_words() if stop_words is None else list(stop_words)
    return df.withColumn(clean_col, text.clean_text(text_col, **cleaning)).withColumn(
        tokens_col, text.tokens_without_words(clean_col, words)
    )


def exploded_tokens(
    df: DataFrame, id_col: str, tokens_col: str = "tokens", pos_col: str = "pos", token_col: str = "token"
) -> DataFrame:
    """One row per token: ``(id, pos, token)`` with ``pos`` 0-based; empty lists give no rows."""
    # posexplode_outer plus a null filter: a plain posexplode makes Catalyst
    # push an inferred non-empty filter below the token projection, evaluating
    # the cleaning chain twice.
    rows = df.select(id_col, F.posexplode_outer(tokens_col).alias(pos_col, token_col))
    return rows.where(F.col(token_col).isNotNull()).withColumn(pos_col, F.col(pos_col).cast("int"))


def prepared_corpus(
    reviews: DataFrame,
    id_col: str = "review_id",
    text_col: str = "review",
    class_col: str = "sentiment",
    extra_cols: Iterable[str] = (),
    stop_words: Iterable[str] | None = None,
) -> DataFrame:
    """Prepared rows with ``clean`` and ``tokens``, pruned to the columns a job needs.

    Selecting before any cache or shuffle keeps the scan's ReadSchema narrow.
    """
    cols = [id_col, text_col, class_col, *[c for c in extra_cols if c not in (id_col, text_col, class_col)]]
    rows = prepared_rows(reviews.select(*cols), text_col, class_col)
    return with_tokens(rows, text_col=text_col, stop_words=stop_words)
