"""Repeatable samples and splits driven by a seeded key hash.

A row's fate depends only on the seed and its key, so repeated rows of one
key always land together, and results do not change with row order,
partitioning or retries of lost tasks. Each use takes its own seed, so two
selections on the same key are independent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brisk.functions.keys import unit_hash


def sample_by_key(df: DataFrame, fraction: float, seed: int, keys: Sequence[str]) -> DataFrame:
    """Rows whose key is selected with probability ``fraction``."""
    return df.where(unit_hash(seed, *keys) < F.lit(fraction))


def split_part(weights: Sequence[float], names: Sequence[str], seed: int, keys: Sequence[str]) -> Column:
    """Name of the part a key falls in, with parts sized by ``weights``."""
    total = float(sum(weights))
    u = unit_hash(seed, *keys)
    expr = None
    bound = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        bound += w / total
        expr = F.when(u < F.lit(bound), F.lit(name)) if expr is None else expr.when(u < F.lit(bound), F.lit(name))
    last = F.lit(names[-1])
    return last if expr is None else expr.otherwise(last)


def split_by_key(
    df: DataFrame, weights: Sequence[float], seed: int, keys: Sequence[str]
) -> list[DataFrame]:
    """Disjoint parts of ``df`` sized by ``weights``; together they are ``df``."""
    names = [str(i) for i in range(len(weights))]
    tagged = df.withColumn("_part", split_part(weights, names, seed, keys))
    return [tagged.where(F.col("_part") == n).drop("_part") for n in names]


def downsample_class(
    df: DataFrame, label: str, key: str, value: int = 0, keep: float = 0.2, seed: int = 7
) -> DataFrame:
    """Keep every row whose label is not ``value`` and a seeded ``keep`` share
    of the keys whose label is ``value``."""
    return df.where((F.col(label) != F.lit(value)) | (unit_hash(seed, key) < F.lit(keep)))
