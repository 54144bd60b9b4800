"""Reproducible keyed splits, folds and samples.

A row's split depends only on its key and a seed, never on partitioning, row
order or which other rows exist.  Keying on the clean text keeps copies of one
text on the same side, so held-out accuracy is not inflated by duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def md5_bucket(key: Column, salt: str, modulus: int, digit: int = 1) -> Column:
    """``int(8 hex digits of md5(salt + key), from the given one on) mod modulus`` (a bigint in [0, modulus))."""
    digest = F.md5(F.concat(F.lit(salt), key.cast("string")))
    return F.conv(F.substring(digest, digit, 8), 16, 10).cast("bigint") % F.lit(modulus)


def split_of(key: Column, seed: int = 42, train_percent: int = 70) -> Column:
    """'train' when md5('<seed>:' + key) falls in the first ``train_percent`` of 100 buckets, else 'test'."""
    return F.when(md5_bucket(key, f"{seed}:", 100) < train_percent, F.lit("train")).otherwise(F.lit("test"))


def fold_of(key: Column, n_folds: int = 2, seed: int = 42) -> Column:
    """Cross-validation fold in ``[0, n_folds)`` from a salted hash of the key alone."""
    return md5_bucket(key, f"fold:{seed}:", n_folds).cast("int")


def assign_split(df: DataFrame, key_col: str = "clean", seed: int = 42, train_percent: int = 70, split_col: str = "split") -> DataFrame:
    return df.withColumn(split_col, split_of(F.col(key_col), seed, train_percent))


def assign_fold(df: DataFrame, key_col: str = "clean", n_folds: int = 2, seed: int = 42, fold_col: str = "fold") -> DataFrame:
    return df.withColumn(fold_col, fold_of(F.col(key_col), n_folds, seed))


def keyed_sample(df: DataFrame, id_col: str, fraction: float, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a 64-bit hash of (seed, id) mapped to [0, 1): reruns and other
    partitionings keep exactly the same rows, and a row's membership does not
    depend on any other row.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 53)).cast("double") / float(1 << 53)
    return df.where(draw < F.lit(fraction))
