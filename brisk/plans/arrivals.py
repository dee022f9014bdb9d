"""Arrival delays predicted at take-off."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisk.sources.tables import load

TEST_FROM = "2022-01-01"
NUMBERS = ["dep_delay", "taxi_out", "crs_elapsed", "distance"]
#: Features with one weight for each value. Values are hashed, so those that
#: no training flight had, and NULL, need no treatment of their own.
VALUES = ["carrier", "origin", "dest", "tail_num", "month", "day_of_week", "dep_hour"]
#: Strength of the penalty that keeps the weights of rare values near zero.
PENALTY = 2000


def predicted_arrivals(spark: SparkSession, data_dir: str, test_from: str = TEST_FROM) -> DataFrame:
    """Flights from ``test_from`` on that left and arrived, with the predicted
    arrival delay (``prediction``; NULL if there are no earlier flights).

    A linear model learns how much time earlier flights gained or lost after
    take-off, from their schedule, route, aircraft, departure and taxi time."""
    flights = load(spark, data_dir, "flights").where("dep_delay IS NOT NULL AND arr_delay IS NOT NULL")
    columns = ["year", "month", "day_of_month", "carrier", "flight_num", "origin", "dest", "crs_dep_time", "dep_delay", "arr_delay"]
    known = flights.select(
        *columns,
        (F.col("arr_delay") - F.col("dep_delay")).cast("double").alias("_lost"),
        (F.col("year") * 10000 + F.col("month") * 100 + F.col("day_of_month")).alias("_day"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(f"_{c}") for c in NUMBERS],
        *[F.col(c).cast("string").alias(f"_{c}") for c in VALUES if c != "dep_hour"],
        F.floor(F.col("dep_time") / 100).cast("string").alias("_dep_hour"),
    )
    first = int(test_from.replace("-", ""))
    train, test = known.where(F.col("_day") < first), known.where(F.col("_day") >= first)
    flown = train.count()
    if not flown:
        return test.select(*columns, F.lit(None).cast("double").alias("prediction"))
    model = Pipeline(stages=[
        FeatureHasher(inputCols=[f"_{c}" for c in VALUES], outputCol="_values", numFeatures=1 << 14),
        VectorAssembler(inputCols=[*(f"_{c}" for c in NUMBERS), "_values"], outputCol="_features"),
        LinearRegression(
            featuresCol="_features", labelCol="_lost", predictionCol="_gain", solver="l-bfgs", maxIter=50, regParam=PENALTY / flown, standardization=False
        ),
    ]).fit(train)
    return model.transform(test).select(*columns, (F.col("dep_delay") + F.col("_gain")).alias("prediction"))


def monthly_errors(predicted: DataFrame) -> DataFrame:
    """Per month the root mean squared error of the predictions, beside that of
    taking the departure delay for the arrival delay."""
    error = lambda c: F.sqrt(F.avg(F.pow(F.col("arr_delay") - F.col(c), F.lit(2))))
    return predicted.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("flights"), error("dep_delay").alias("naive_rmse"), error("prediction").alias("model_rmse")
    )


def arrival_delay_prediction(spark: SparkSession, data_dir: str, test_from: str = TEST_FROM) -> DataFrame:
    """Monthly errors of the predicted arrival delays from ``test_from`` on."""
    return monthly_errors(predicted_arrivals(spark, data_dir, test_from))
