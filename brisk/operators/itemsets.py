"""Items that often occur together, and what one may expect beside others."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brisk.session import written_step


def frequent_sets(df: DataFrame, basket: str, item: str, least: int, size: int = 3) -> DataFrame:
    """Sets of up to ``size`` items that lie in at least ``least`` baskets, as
    (items in ascending order, count). Repeated rows count once; a NULL basket
    or item is left out.

    Sets grow along a prefix tree. A branch is a prefix with the later items of
    a basket, and equal baskets share their branches. Each level counts the
    prefixes, drops the rare ones and lengthens the rest by one item, so a set
    is only counted if the set without its last item is frequent. Baskets are
    taken to be short, as every one is held in a row."""
    rows = df.select(F.col(basket).alias("basket"), F.col(item).alias("item")).dropna().distinct()
    common = rows.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least).select("item")
    baskets = rows.join(common, "item").groupBy("basket").agg(F.sort_array(F.collect_list("item")).alias("later"))
    branches = written_step(baskets.groupBy("later").agg(F.count(F.lit(1)).alias("n")))
    branches = branches.withColumn("items", F.slice("later", 1, 0))
    levels = []
    for _ in range(size):
        longer = branches.select("n", "items", "later", F.posexplode("later").alias("place", "item")).select(
            "n", F.concat("items", F.array("item")).alias("items"), F.slice("later", F.col("place") + 2, F.size("later")).alias("later")
        )
        counts = written_step(longer.groupBy("items").agg(F.sum("n").alias("count")).where(F.col("count") >= least))
        levels.append(counts)
        branches = longer.where(F.size("later") > 0).join(counts, "items", "left_semi")
    return reduce(DataFrame.unionByName, levels)


def association_rules(sets: DataFrame, baskets: int) -> DataFrame:
    """For every frequent set of two or more items and each ``item`` of it: how
    often baskets with the others (``given``) hold it too (``confidence``), and
    how many times as often as baskets in general (``lift``)."""
    split = sets.where(F.size("items") > 1).select("items", "count", F.explode("items").alias("item"))
    split = split.select("count", "item", F.array_except("items", F.array("item")).alias("given"))
    given = sets.select(F.col("items").alias("given"), F.col("count").alias("given_count"))
    alone = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), F.col("count").alias("item_count"))
    confidence = F.col("count") / F.col("given_count")
    return split.join(given, "given").join(alone, "item").select(
        "given", "item", "count", confidence.alias("confidence"), (confidence * baskets / F.col("item_count")).alias("lift")
    )
