import math

import pytest
from pyspark.sql import functions as F

from brisk.operators.encode import nominal
from brisk.operators.models import assemble, decision_tree
from brisk.plans import staff as plan
from tests.conftest import assert_matches_sql, data_dir, duck

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize(
    "query,sql",
    [
        (plan.confusion_matrix, plan.CONFUSION_MATRIX_SQL),
        (plan.class_hit_counts, plan.CLASS_HIT_COUNTS_SQL),
        (plan.error_summary, plan.ERROR_SUMMARY_SQL),
        (plan.detect_categorical_features, plan.DETECT_CATEGORICAL_FEATURES_SQL),
        (plan.repeatable_split, plan.REPEATABLE_SPLIT_SQL),
        (plan.downsample_majority_class, plan.DOWNSAMPLE_MAJORITY_CLASS_SQL),
        (plan.encode_staff_categories, plan.ENCODE_STAFF_CATEGORIES_SQL),
    ],
)
def test_staff_queries_match_sql(spark, scale, query, sql):
    d = data_dir(scale)
    assert_matches_sql(query(spark, d), d, sql, ["staff"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_split_share_and_seed_independence(spark, scale):
    d = data_dir(scale)
    a = {r.id: r.part for r in plan.repeatable_split(spark, d).collect()}
    b = {r.id: r.part for r in plan.repeatable_split(spark, d, seed=99).collect()}
    n = len(a)
    share = sum(p == "train" for p in a.values()) / n
    assert abs(share - 0.7) <= 3 * math.sqrt(0.21 / n)
    assert a != b
    again = {r.id: r.part for r in plan.repeatable_split(spark, d).repartition(3).collect()}
    assert again == a


def test_category_codes_are_byte_ordered(spark):
    from brisk.operators.encode import encode_categories

    df = spark.createDataFrame(
        [(1, "fieldwork "), (2, "IT"), (3, "fieldwork"), (4, "Lab"), (5, "FIELDWORK"), (6, None), (7, "IT")],
        "id long, department string",
    )
    coded, arity = encode_categories(df, ["department"])
    got = {r.id: r.department_code for r in coded.collect()}
    assert got == {5: 0, 2: 1, 7: 1, 4: 2, 3: 3, 1: 4, 6: None}
    assert arity == {"department": 5}
    meta = coded.schema["department_code"].metadata["ml_attr"]
    assert meta["type"] == "nominal" and meta["num_vals"] == 5


def test_tree_splits_category_by_set(spark):
    rows = [(c, 1.0 if c == 1 else 0.0) for c in (0, 1, 2) for _ in range(20)]
    df = spark.createDataFrame(rows, "cat int, y double")
    df = df.select(nominal(F.col("cat").cast("double"), "cat", 3), "y")
    model = decision_tree(1, 32).fit(assemble(df, ["cat"], label="y"))
    text = model.toDebugString
    assert "feature 0 in {0.0,2.0}" in text or "feature 0 in {1.0}" in text


def _majority_share(rows):
    by_label = {}
    for r in rows:
        by_label[r[0]] = by_label.get(r[0], 0) + r[-1]
    return max(by_label.values()) / sum(by_label.values())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_attrition_tree_laws(spark, scale):
    d = data_dir(scale)
    rows = [tuple(r) for r in plan.attrition_tree(spark, d).collect()]
    _, test, _ = plan.prepared_staff(spark, d)
    assert sum(r[2] for r in rows) == test.count()
    accuracy = sum(r[2] for r in rows if r[1]) / sum(r[2] for r in rows)
    assert accuracy > _majority_share(rows)


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_compare_classifiers_laws(spark, scale):
    d = data_dir(scale)
    rows = [tuple(r) for r in plan.compare_classifiers(spark, d).collect()]
    sizes = {}
    for model, label, prediction, n in rows:
        assert prediction in (0, 1)
        sizes[model] = sizes.get(model, 0) + n
    assert set(sizes) == {"tree", "forest", "svm"} and len(set(sizes.values())) == 1
    for model in ("tree", "forest"):
        mine = [(l, p, n) for m, l, p, n in rows if m == model]
        accuracy = sum(n for l, p, n in mine if l == p) / sum(n for _, _, n in mine)
        assert accuracy > _majority_share([(l, n) for l, _, n in mine])


def test_downsample_keeps_all_leavers(spark):
    d = data_dir("sf0.01")
    kept = plan.downsample_majority_class(spark, d)
    leavers = duck(d, "SELECT count(*) FROM staff WHERE left_company = 1", ["staff"])[0][0]
    assert kept.where("left_company = 1").count() == leavers
    n0 = duck(d, "SELECT count(DISTINCT id) FROM staff WHERE left_company = 0", ["staff"])[0][0]
    k0 = kept.where("left_company = 0").select("id").distinct().count()
    assert abs(k0 / n0 - 0.2) <= 3 * math.sqrt(0.16 / n0)


@pytest.mark.parametrize("scale", SCALES)
def test_departments_match_sql(spark, scale):
    d = data_dir(scale)
    assert_matches_sql(plan.attrition_departments(spark, d), d, plan.ATTRITION_DEPARTMENTS_SQL, ["staff"])


def test_training_only_rebalance_keeps_test_mix(spark):
    d = data_dir("sf0.01")
    _, test_all, _ = plan.prepared_staff(spark, d, rebalance_test=False)
    _, test_bal, _ = plan.prepared_staff(spark, d)
    assert test_all.where("label = 0").count() > test_bal.where("label = 0").count()


def test_tree_rules_give_the_tree_predictions(spark):
    d = data_dir("sf0.01")
    rules = {r.node: r for r in plan.attrition_tree_rules(spark, d).collect()}
    model, scored = plan.attrition_tree_model(spark, d)
    assert set(rules) <= set(range(1, 1024)) and any(r.categories for r in rules.values())
    hits = 0
    for row in scored.collect():
        node = 1
        while rules[node].prediction is None:
            rule, value = rules[node], row[rules[node].feature]
            left = str(value) in rule.categories if rule.categories is not None else value <= rule.threshold
            node = 2 * node + (not left)
        assert rules[node].prediction == row.prediction
        hits += row.prediction == row.label
    assert hits


def test_text_features_are_categories_of_the_models(spark):
    train, _, arities = plan.prepared_staff(spark, data_dir("sf0.01"))
    attributes = train.schema["features"].metadata["ml_attr"]["attrs"]
    assert [a["num_vals"] for a in attributes["nominal"]] == [2, 2, arities["department"], arities["salary"]]
