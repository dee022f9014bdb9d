"""Delays handed on from flight to flight of the same aircraft."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brisk.sources.tables import load

DAY = ["tail_num", "year", "month", "day_of_month"]


def delay_chains(flights: DataFrame, late: int = 5) -> DataFrame:
    """Every departure more than ``late`` minutes behind, with the flight where
    its delay began.

    A late departure inherits its delay from the aircraft's flight just before
    it on the same day, if that arrived late. ``hops`` counts the steps back to
    the flight that inherited nothing. ``gaps`` counts those of them where the
    aircraft left from another airport than it had arrived at, so a flight in
    between is missing. Cancelled flights and those without a tail number belong
    to no aircraft's day. One shuffle by aircraft and day serves all steps.
    """
    order = ["crs_dep_time", "flight_num", "dep_delay", "arr_delay", "origin", "dest"]
    day = Window.partitionBy(*DAY).orderBy(*[F.asc_nulls_last(c) for c in order])
    so_far = day.rowsBetween(Window.unboundedPreceding, 0)
    yes = lambda c: F.coalesce(c, F.lit(False))
    flown = flights.where("cancelled = 0 AND tail_num IS NOT NULL").select(
        *DAY, *order,
        F.row_number().over(day).alias("_nth"),
        yes(F.col("dep_delay") > late).alias("_late"),
        yes(F.lag(F.col("arr_delay") > late).over(day)).alias("_came_late"),
        yes(F.lag("dest").over(day) != F.col("origin")).cast("int").alias("_gap"),
    )
    began = F.when(~(F.col("_late") & F.col("_came_late")), F.struct("crs_dep_time", "flight_num", "origin", "_nth", "_gaps"))
    traced = flown.withColumn("_gaps", F.sum("_gap").over(so_far)).withColumn("_start", F.last(began, ignorenulls=True).over(so_far))
    return traced.where("_late").select(
        "year", "month", "day_of_month", "tail_num", "crs_dep_time", "flight_num", "origin", "dep_delay",
        *[F.col(f"_start.{c}").alias(f"start_{c}") for c in ("crs_dep_time", "flight_num", "origin")],
        (F.col("_nth") - F.col("_start._nth")).cast("int").alias("hops"),
        (F.col("_gaps") - F.col("_start._gaps")).cast("int").alias("gaps"),
    )


def aircraft_delay_chains(spark: SparkSession, data_dir: str, late: int = 5) -> DataFrame:
    """Delay chains of all flights; repeated rows count once."""
    return delay_chains(load(spark, data_dir, "flights").distinct(), late)
