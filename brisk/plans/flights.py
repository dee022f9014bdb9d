"""Flight on-time reports: delay profiles per weekday and per origin airport,
cancellations per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisk.operators.aggregate import DELAY_MEASURES, count_where, delay_profile
from brisk.sources.tables import load


def weekday_delay_report(spark: SparkSession, data_dir: str, threshold: int = 5) -> DataFrame:
    """Per weekday: flights, late and early arrivals and departures (beyond
    +/- ``threshold`` minutes) with percentages, and cancellations."""
    return delay_profile(load(spark, data_dir, "flights"), "day_of_week", threshold=threshold)


def origin_delay_profile(spark: SparkSession, data_dir: str, threshold: int = 5) -> DataFrame:
    """The weekday report's measures grouped by origin airport."""
    return delay_profile(load(spark, data_dir, "flights"), "origin", threshold=threshold)


def carrier_delay_profile(spark: SparkSession, data_dir: str, threshold: int = 5) -> DataFrame:
    """The weekday report's measures grouped by carrier."""
    return delay_profile(load(spark, data_dir, "flights"), "carrier", threshold=threshold)


CAUSES = ["carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay"]


def delay_cause_minutes(spark: SparkSession, data_dir: str, late: int = 15) -> DataFrame:
    """Per carrier: flights arriving ``late`` or more minutes behind, and the
    minutes of delay attributed to each cause over them."""
    flights = load(spark, data_dir, "flights").where(F.col("arr_delay") >= late)
    return flights.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("delayed_flights"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c.replace("_delay", "_minutes")) for c in CAUSES],
    )


def monthly_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled flights per calendar month over all years; months without a
    cancellation are absent."""
    flights = load(spark, data_dir, "flights")
    return count_where(flights, "month", F.col("cancelled") == 1, "cancellations")


def format_delay_report(profile: DataFrame, key: str) -> DataFrame:
    """Render percentages with one decimal and a percent sign, for the report file."""
    cols = [F.col(key), F.col("total")]
    for m in DELAY_MEASURES:
        cols += [F.col(m), F.format_string("%.1f%%", F.col(f"{m}_pct")).alias(f"{m}_pct")]
    return profile.select(*cols, F.col("cancelled"))


def _delay_sql(key: str) -> str:
    return f"""
SELECT {key},
       count(*) AS total,
       count(*) FILTER (WHERE arr_delay > 5) AS arr_late,
       100.0 * count(*) FILTER (WHERE arr_delay > 5) / count(*) AS arr_late_pct,
       count(*) FILTER (WHERE dep_delay > 5) AS dep_late,
       100.0 * count(*) FILTER (WHERE dep_delay > 5) / count(*) AS dep_late_pct,
       count(*) FILTER (WHERE arr_delay < -5) AS arr_early,
       100.0 * count(*) FILTER (WHERE arr_delay < -5) / count(*) AS arr_early_pct,
       count(*) FILTER (WHERE dep_delay < -5) AS dep_early,
       100.0 * count(*) FILTER (WHERE dep_delay < -5) / count(*) AS dep_early_pct,
       count(*) FILTER (WHERE cancelled = 1) AS cancelled
FROM flights
GROUP BY {key}
"""


# DuckDB statement of each report, over a view named ``flights``.
WEEKDAY_DELAY_REPORT_SQL = _delay_sql("day_of_week")
ORIGIN_DELAY_PROFILE_SQL = _delay_sql("origin")
MONTHLY_CANCELLATIONS_SQL = """
SELECT month, count(*) AS cancellations
FROM flights WHERE cancelled = 1 GROUP BY month
"""
CARRIER_DELAY_PROFILE_SQL = _delay_sql("carrier")
DELAY_CAUSE_MINUTES_SQL = """
SELECT carrier, count(*) AS delayed_flights,
       CAST(coalesce(sum(carrier_delay), 0) AS BIGINT) AS carrier_minutes,
       CAST(coalesce(sum(weather_delay), 0) AS BIGINT) AS weather_minutes,
       CAST(coalesce(sum(nas_delay), 0) AS BIGINT) AS nas_minutes,
       CAST(coalesce(sum(security_delay), 0) AS BIGINT) AS security_minutes,
       CAST(coalesce(sum(late_aircraft_delay), 0) AS BIGINT) AS late_aircraft_minutes
FROM flights WHERE arr_delay >= 15 GROUP BY carrier
"""
