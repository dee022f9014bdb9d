"""Grouped reports, histograms, arg-max and latest-version selection.

All of these are single ``groupBy().agg()`` plans: Spark computes a partial
aggregate in every map task and shuffles one row per key per task, so a key
that holds a large share of the rows (a hub airport, a popular receiver)
costs no more shuffle than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brisk.functions.money import rounded_mean_cents
from brisk.functions.numbers import nearest_multiple, upper_bound_bucket

DELAY_MEASURES = ("arr_late", "dep_late", "arr_early", "dep_early")


def delay_profile(
    df: DataFrame,
    key: str,
    arr: str = "arr_delay",
    dep: str = "dep_delay",
    cancelled: str = "cancelled",
    threshold: int = 5,
) -> DataFrame:
    """Per ``key``: total rows, late (> threshold) and early (< -threshold)
    arrivals and departures with their percentage of the total, and
    cancellations. A NULL delay counts in neither class but stays in the total.
    """
    counts = delay_counts(df, key, arr, dep, cancelled, threshold)
    return with_delay_percentages(counts, key)


def delay_counts(
    df: DataFrame,
    key: str,
    arr: str = "arr_delay",
    dep: str = "dep_delay",
    cancelled: str = "cancelled",
    threshold: int = 5,
) -> DataFrame:
    """The additive part of :func:`delay_profile`: counts only."""
    t = F.lit(threshold)
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col(arr) > t).alias("arr_late"),
        F.count_if(F.col(dep) > t).alias("dep_late"),
        F.count_if(F.col(arr) < -t).alias("arr_early"),
        F.count_if(F.col(dep) < -t).alias("dep_early"),
        F.count_if(F.col(cancelled) == 1).alias("cancelled"),
    )


def with_delay_percentages(counts: DataFrame, key: str) -> DataFrame:
    cols = [F.col(key), F.col("total")]
    for m in DELAY_MEASURES:
        cols.append(F.col(m))
        cols.append((F.lit(100.0) * F.col(m) / F.col("total")).alias(f"{m}_pct"))
    cols.append(F.col("cancelled"))
    return counts.select(*cols)


def count_where(df: DataFrame, key: str, condition: Column, alias: str = "count") -> DataFrame:
    """Rows matching ``condition`` per key; keys with none are absent."""
    return df.where(condition).groupBy(key).agg(F.count(F.lit(1)).alias(alias))


def pair_flow(
    df: DataFrame, keys: Sequence[str | Column], amount: str, count_name: str = "transfers"
) -> DataFrame:
    """Row count and exact mean amount (rounded half up to cents) per key.

    ``amount`` must be a non-negative ``decimal`` column; NULL amounts count
    as rows but not in the mean. Sums are exact decimals and the mean is
    rounded with integer arithmetic (see ``rounded_mean_cents``).
    """
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.sum(amount).alias("_amount_sum"),
        F.count(amount).alias("_amount_n"),
    )
    return agg.select(
        *agg.columns[: len(keys)],
        F.col(count_name),
        rounded_mean_cents(F.col("_amount_sum"), F.col("_amount_n")).alias("mean_amount"),
    )


def bucket_histogram(df: DataFrame, col: str, width: int, count_name: str = "count") -> DataFrame:
    """Rows per ``width``-wide bucket labelled by its exclusive upper bound,
    NULL values left out, ascending by bucket."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(upper_bound_bucket(col, width).alias("bucket"))
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy("bucket")
    )


def rounded_histogram(
    df: DataFrame, col: str, scale: int = -1, bucket_name: str = "bucket", count_name: str = "count"
) -> DataFrame:
    """Rows per value rounded to ``10 ** -scale``, halves away from zero."""
    return df.groupBy(nearest_multiple(col, scale).alias(bucket_name)).agg(
        F.count(F.lit(1)).alias(count_name)
    )


def arg_max(
    df: DataFrame,
    score: str,
    tie_break: str,
    group: Sequence[str] = (),
    payload: Sequence[str] = (),
) -> DataFrame:
    """Per group, the row with the greatest ``score``; ties go to the smallest
    ``tie_break``. Rows with a NULL score are ignored.

    Written as ``min(struct(-score, tie_break, ...))``, an ordinary aggregate
    with a partial phase, so even one group holding most rows is reduced
    inside every map task instead of being sorted in one task.
    """
    best = F.min(
        F.struct(
            (-F.col(score)).alias("neg_score"),
            F.col(tie_break).alias("tie"),
            *[F.col(p).alias(p) for p in payload],
        )
    ).alias("best")
    rows = df.where(F.col(score).isNotNull())
    agg = rows.groupBy(*group).agg(best) if group else rows.agg(best)
    agg = agg.where(F.col("best").isNotNull())
    return agg.select(
        *group,
        F.col("best.tie").alias(tie_break),
        (-F.col("best.neg_score")).alias(score),
        *[F.col(f"best.{p}").alias(p) for p in payload],
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str] = ()
) -> DataFrame:
    """One row per key: the one greatest in ``order`` (compared left to right).

    ``max(struct(order..., values...))`` is associative and commutative, so
    the result does not depend on input order and partial aggregation keeps
    the shuffle to one row per key per task.
    """
    newest = F.max(F.struct(*[F.col(c) for c in (*order, *values)])).alias("newest")
    return df.groupBy(*keys).agg(newest).select(
        *keys, *[F.col(f"newest.{c}").alias(c) for c in (*order, *values)]
    )


def lookup(df: DataFrame, dim: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Attach ``cols`` of the dimension row with the same ``key``; rows without
    one get NULL. The dimension must be unique on ``key``; Spark broadcasts it
    when its size is under the broadcast threshold."""
    return df.join(dim.select(key, *cols), key, "left")


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with a 1-based rank column.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of
    at most ``k`` rows per partition; ranking happens on those ``k`` rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))
