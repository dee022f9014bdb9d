import pytest
from pyspark.sql import functions as F

from brisk.operators.aggregate import delay_profile
from brisk.plans import flights as plan
from tests.conftest import assert_matches_sql, assert_rows_equal, data_dir

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_weekday_report_matches_sql(spark, scale):
    d = data_dir(scale)
    assert_matches_sql(plan.weekday_delay_report(spark, d), d, plan.WEEKDAY_DELAY_REPORT_SQL, ["flights"])


@pytest.mark.parametrize("scale", SCALES)
def test_origin_profile_matches_sql(spark, scale):
    d = data_dir(scale)
    assert_matches_sql(plan.origin_delay_profile(spark, d), d, plan.ORIGIN_DELAY_PROFILE_SQL, ["flights"])


@pytest.mark.parametrize("scale", SCALES)
def test_monthly_cancellations_matches_sql(spark, scale):
    d = data_dir(scale)
    assert_matches_sql(plan.monthly_cancellations(spark, d), d, plan.MONTHLY_CANCELLATIONS_SQL, ["flights"])


def test_delay_boundaries(spark):
    df = spark.createDataFrame(
        [(1, 6, 6, 0), (1, 5, 5, 0), (1, -5, -5, 0), (1, -6, -6, 1), (1, None, None, 1)],
        "day_of_week int, arr_delay int, dep_delay int, cancelled int",
    )
    row = delay_profile(df, "day_of_week").collect()[0]
    assert row.total == 5 and row.arr_late == 1 and row.arr_early == 1
    assert row.dep_late == 1 and row.dep_early == 1 and row.cancelled == 2
    assert row.arr_late_pct == pytest.approx(20.0)


def test_report_format(spark):
    df = spark.createDataFrame([(1, 1036201, 338725)], "day_of_week int, total long, arr_late long")
    for m in ("dep_late", "arr_early", "dep_early", "cancelled"):
        df = df.withColumn(m, F.lit(0).cast("long"))
    for m in ("arr_late", "dep_late", "arr_early", "dep_early"):
        df = df.withColumn(f"{m}_pct", F.lit(100.0) * F.col(m) / F.col("total"))
    out = plan.format_delay_report(df, "day_of_week").collect()[0]
    assert out.arr_late_pct == "32.7%"
    assert_rows_equal([(out.dep_late_pct,)], [("0.0%",)])


@pytest.mark.parametrize("scale", SCALES)
def test_carrier_queries_match_sql(spark, scale):
    d = data_dir(scale)
    assert_matches_sql(plan.carrier_delay_profile(spark, d), d, plan.CARRIER_DELAY_PROFILE_SQL, ["flights"])
    assert_matches_sql(plan.delay_cause_minutes(spark, d), d, plan.DELAY_CAUSE_MINUTES_SQL, ["flights"])
