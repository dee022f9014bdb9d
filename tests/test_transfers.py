from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from brisk.functions.money import amount_after_prefix, rounded_mean_cents
from brisk.operators.aggregate import bucket_histogram, pair_flow
from brisk.plans import transfers as plan
from tests.conftest import assert_matches_sql, data_dir

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize(
    "query,sql",
    [
        (plan.gender_pair_transfer_report, plan.GENDER_PAIR_TRANSFER_REPORT_SQL),
        (plan.account_pair_transfer_flow, plan.ACCOUNT_PAIR_TRANSFER_FLOW_SQL),
        (plan.transfer_amount_histogram, plan.TRANSFER_AMOUNT_HISTOGRAM_SQL),
        (plan.load_transfers, plan.LOAD_TRANSFERS_SQL),
    ],
)
def test_transfer_queries_match_sql(spark, scale, query, sql):
    d = data_dir(scale)
    assert_matches_sql(query(spark, d), d, sql, ["transfers"])


def test_amount_parsing(spark):
    df = spark.createDataFrame(
        [("$1.75",), ("$1,234.56",), ("N/A",), ("-$5.00",), ("",), (None,), ("$7",)], "amount string"
    )
    got = [r[0] for r in df.select(amount_after_prefix("amount")).collect()]
    assert got == [Decimal("1.75"), None, None, None, None, None, Decimal("7.00")]


def test_pair_mean_rounds_half_up(spark):
    df = spark.createDataFrame(
        [("a", Decimal("1.75")), ("a", Decimal("2.75")), ("b", Decimal("0.01")), ("b", Decimal("0.00")),
         ("c", None)],
        "k string, amount decimal(18,2)",
    )
    got = {r.k: (r.transfers, r.mean_amount) for r in pair_flow(df, ["k"], "amount").collect()}
    assert got == {"a": (2, Decimal("2.25")), "b": (2, Decimal("0.01")), "c": (1, None)}


def test_long_means_and_fractions_of_cents_are_exact(spark):
    """Nothing is rounded before the mean is: 10000.00 over two million rows
    is below half a cent, and 9999.999 is below 10000."""
    sums = spark.sql("SELECT CAST(10000 AS DECIMAL(38,10)) AS total, 2000001L AS n")
    assert sums.select(rounded_mean_cents(F.col("total"), F.col("n"))).first()[0] == Decimal("0.00")
    amounts = spark.createDataFrame([("$9999.999",), ("$5\n",)], "amount string").select(amount_after_prefix("amount").alias("amount"))
    assert [tuple(r) for r in bucket_histogram(amounts, "amount", 10000).collect()] == [(10000, 1)]


def test_histogram_upper_bounds(spark):
    df = spark.createDataFrame(
        [(Decimal(x),) for x in ["0", "9999.99", "10000", "269999.99"]], "amount decimal(18,2)"
    )
    rows = [tuple(r) for r in bucket_histogram(df, "amount", 10000).collect()]
    assert rows == [(10000, 2), (20000, 1), (270000, 1)]


def test_quarantine_law(spark):
    d = data_dir("odd")
    rows = plan.transfer_rows(spark, d)
    parsed = plan.parse_transfers(rows)
    good = plan.typed_transfers(parsed).count()
    bad = plan.quarantined_transfers(parsed).distinct().count()
    assert good + bad == rows.distinct().count()
    reasons = plan.quarantined_transfers(parsed).where(F.col("reason") == "").count()
    assert reasons == 0


@pytest.mark.parametrize("scale", SCALES)
def test_quarantine_matches_sql(spark, scale):
    d = data_dir(scale)
    assert_matches_sql(plan.transfer_quarantine(spark, d), d, plan.TRANSFER_QUARANTINE_SQL, ["transfers"])
