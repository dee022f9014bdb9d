"""The hazard model against its own likelihood, and on made-up careers."""

import math
import random

import numpy as np
import pytest

from brisk.operators.hazards import hazard_ratios
from brisk.plans import staff
from brisk.sources.tables import SCHEMAS, load
from tests.conftest import data_dir


def _objective(rows, b, penalty=0.005):
    """Row by row: everyone's risk against that of all who stayed as long."""
    time, event, x = rows[:, 0], rows[:, 1], rows[:, 2:]
    x = (x - x.mean(0)) / x.std(0)
    score = x @ b
    total = sum(score[i] - math.log(np.exp(score[time >= time[i]]).sum()) for i in np.flatnonzero(event))
    return total / len(rows) - penalty * b @ b


def _ratios(spark, rows):
    names = ["time", "event", *(f"f.{i}" for i in range(len(rows[0]) - 2))]
    return hazard_ratios(spark.createDataFrame(rows, names).repartition(3), "time", "event", names[2:])


def _careers(n, effects, seed=5):
    """Made-up careers: each unit of a feature multiplies the yearly risk."""
    rng, rows = random.Random(seed), []
    for _ in range(n):
        x = [rng.gauss(0, 1), float(rng.random() < 0.4)]
        leaves = rng.expovariate(0.02 * math.exp(sum(a * b for a, b in zip(x, effects))))
        watched = rng.uniform(5, 60)
        rows.append((float(math.ceil(min(leaves, watched))), float(leaves < watched), *x))
    return rows


def test_no_other_coefficients_do_better(spark):
    rows = _careers(300, (1.0, -1.5))
    table = np.array(rows)
    b = np.log(list(_ratios(spark, rows).values())) * table[:, 2:].std(0)
    best = _objective(table, b)
    for move in np.vstack([np.eye(2), -np.eye(2)]):
        assert _objective(table, b + 0.001 * move) < best


def test_known_effects_are_recovered(spark):
    ratios = list(_ratios(spark, _careers(20000, (0.5, -0.7))).values())
    assert ratios == pytest.approx([math.exp(0.5), math.exp(-0.7)], rel=0.06)


def test_nobody_left_and_constants(spark):
    assert set(_ratios(spark, [(float(i % 4), 0.0, float(i), 7.0) for i in range(20)]).values()) == {1.0}
    left = _ratios(spark, [(float(i % 4), 1.0, float(i), 7.0) for i in range(20)])
    assert left["f.1"] == 1.0 != left["f.0"]


def test_copies_of_employees_change_nothing(spark, tmp_dir):
    d = data_dir("sf0.01")
    once = {r.feature: r.hazard_ratio for r in staff.attrition_hazards(spark, d).collect()}
    rows = load(spark, d, "staff").dropDuplicates(["id"])
    rows.unionByName(rows.withColumn("id", -1 - rows.id)).write.parquet(f"{tmp_dir}/staff.parquet")
    twice = {r.feature: r.hazard_ratio for r in staff.attrition_hazards(spark, tmp_dir).collect()}
    assert twice == pytest.approx(once, rel=1e-5)
    assert {"satisfaction", "salary=low", "promoted"} < set(once) and "tenure" not in once


def test_no_employees(spark, tmp_dir):
    spark.createDataFrame([], SCHEMAS["staff"]).write.parquet(f"{tmp_dir}/staff.parquet")
    found = staff.attrition_hazards(spark, tmp_dir).collect()
    assert len(found) == 6 and {r.hazard_ratio for r in found} == {1.0}
