"""Percentiles of arrival delays at every level, from summaries that add up.

Each carrier, origin and month is summed up once in a quantile sketch. Sketches
merge, so all coarser levels and all later months come from them alone, and no
flight is read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisk.sources.tables import load

#: Size of a sketch. Ranks are off by less than 0.3% in 99 of 100 sketches, and
#: exact in a group with fewer flights than this.
SKETCH = 1600
SHARES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def delay_summaries(flights: DataFrame) -> DataFrame:
    """Flights with an arrival delay and the sketch of their delays, per
    carrier, origin and month."""
    return flights.where("arr_delay IS NOT NULL").groupBy("carrier", "origin", "year", "month").agg(
        F.count(F.lit(1)).alias("flights"), F.kll_sketch_agg_bigint("arr_delay", F.lit(SKETCH)).alias("delays")
    )


def percentiles(summaries: DataFrame) -> DataFrame:
    """Percentiles for each carrier, origin and month, each two or one of them,
    and all together; what a row isn't grouped by is NULL. Several summaries of
    the same group add up."""
    levels = summaries.withColumn("time", F.struct("year", "month")).cube("carrier", "origin", "time").agg(
        F.sum("flights").alias("flights"), F.kll_merge_agg_bigint("delays", F.lit(SKETCH)).alias("delays")
    )
    return levels.select(
        "carrier", "origin", "time.year", "time.month", "flights",
        *[F.kll_sketch_get_quantile_bigint("delays", F.lit(q)).cast("int").alias(name) for name, q in SHARES.items()],
    )


def delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of all arrival delays at every level."""
    return percentiles(delay_summaries(load(spark, data_dir, "flights")))
