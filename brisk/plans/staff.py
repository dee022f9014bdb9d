"""Employee-attrition data: stand-in scoring, feature inspection, repeatable
sampling and splitting, category coding, tree / forest / SVM models, and the
risk of leaving over time."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisk.functions.keys import unit_hash_sql
from brisk.operators import evaluate
from brisk.operators.encode import category_codes, encode_categories, nominal
from brisk.operators.hazards import hazard_ratios
from brisk.operators.models import RULES, assemble, decision_tree, linear_svm, random_forest, tree_nodes
from brisk.operators.sampling import downsample_class, split_by_key, split_part
from brisk.sources.tables import load

log = logging.getLogger(__name__)

NUMERIC_FEATURES = ["satisfaction", "last_evaluation", "projects", "monthly_hours", "tenure"]
FLAG_FEATURES = ["accident", "promoted"]
TEXT_FEATURES = ["department", "salary"]
LABEL = "left_company"
# Stand-in rule: an employee this dissatisfied or worse is predicted to leave.
STAND_IN_SATISFACTION = 0.47
SPLIT_SEED = 70
DOWNSAMPLE_SEED = 20


def employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff rows, one per id (rows sharing an id are copies)."""
    return load(spark, data_dir, "staff").dropDuplicates(["id"])


def _stand_in(spark: SparkSession, data_dir: str) -> DataFrame:
    staff = employees(spark, data_dir)
    prediction = F.when(F.col("satisfaction") < STAND_IN_SATISFACTION, 1).otherwise(0)
    return staff.select(F.col(LABEL), prediction.alias("prediction"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees per (label, stand-in prediction)."""
    return evaluate.confusion_matrix(_stand_in(spark, data_dir), LABEL, "prediction")


def class_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees per (label, stand-in prediction was right)."""
    return evaluate.class_hit_counts(_stand_in(spark, data_dir), LABEL, "prediction")


def error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Misclassified employees, all employees and accuracy of the stand-in rule."""
    return evaluate.error_summary(_stand_in(spark, data_dir), LABEL, "prediction")


def detect_categorical_features(
    spark: SparkSession, data_dir: str, max_categories: int = 20
) -> DataFrame:
    """Distinct non-NULL values of each numeric feature, and whether that is
    few enough (``<= max_categories``) to treat the feature as a category."""
    features = NUMERIC_FEATURES + FLAG_FEATURES
    counts = load(spark, data_dir, "staff").agg(
        *[F.count_distinct(c).alias(c) for c in features]
    )
    rows = F.explode(
        F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("distinct_values")) for c in features])
    ).alias("r")
    return counts.select(rows).select(
        "r.feature",
        "r.distinct_values",
        (F.col("r.distinct_values") <= F.lit(max_categories)).alias("categorical"),
    )


def repeatable_split(
    spark: SparkSession, data_dir: str, weights: tuple[float, float] = (0.7, 0.3), seed: int = SPLIT_SEED
) -> DataFrame:
    """Each distinct id with its part, 'train' or 'test', fixed by seed and id."""
    ids = load(spark, data_dir, "staff").select("id").distinct()
    return ids.select("id", split_part(weights, ["train", "test"], seed, ["id"]).alias("part"))


def downsample_majority_class(
    spark: SparkSession, data_dir: str, keep: float = 0.2, seed: int = DOWNSAMPLE_SEED
) -> DataFrame:
    """All leavers and a seeded ``keep`` share of the ids that stayed."""
    return downsample_class(load(spark, data_dir, "staff"), LABEL, "id", 0, keep, seed)


def encode_staff_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department and salary replaced by byte-ordered codes, marked as
    unordered categories with their number of values."""
    coded, _ = encode_categories(load(spark, data_dir, "staff"), TEXT_FEATURES)
    return coded.select("id", "department_code", "salary_code")


def attrition_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees per stored department text (NULL included)."""
    return employees(spark, data_dir).groupBy("department").agg(F.count(F.lit(1)).alias("employees"))


def complete_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees without a NULL feature, which the models are fitted on."""
    return employees(spark, data_dir).dropna(subset=NUMERIC_FEATURES + FLAG_FEATURES + TEXT_FEATURES)


def prepared_staff(
    spark: SparkSession,
    data_dir: str,
    keep: float = 0.2,
    downsample_seed: int = DOWNSAMPLE_SEED,
    split_seed: int = SPLIT_SEED,
    rebalance_test: bool = True,
) -> tuple[DataFrame, DataFrame, dict[str, int]]:
    """Model input: one row per complete employee, text features coded as
    categories, flags marked as two-valued categories, leavers kept and a
    fifth of stayers, then a 70/30 split by id. With ``rebalance_test`` off,
    the split comes first and only the training part is rebalanced, so the
    test part keeps the natural class mix. Returns (train, test, arities)."""
    staff = complete_employees(spark, data_dir)
    coded, arities = encode_categories(staff, TEXT_FEATURES)
    # the assembler takes only doubles for categories
    sets = {c: (c, 2) for c in FLAG_FEATURES} | {c: (c + "_code", arities[c]) for c in TEXT_FEATURES}
    coded = coded.select("*", *[nominal(F.col(code).cast("double"), c + "_set", n) for c, (code, n) in sets.items()])
    cols = NUMERIC_FEATURES + [c + "_set" for c in sets]
    data = assemble(coded, cols, label=LABEL)
    if rebalance_test:
        data = downsample_class(data, LABEL, "id", 0, keep, downsample_seed)
        train, test = split_by_key(data, [0.7, 0.3], split_seed, ["id"])
    else:
        train, test = split_by_key(data, [0.7, 0.3], split_seed, ["id"])
        train = downsample_class(train, LABEL, "id", 0, keep, downsample_seed)
    return train, test, arities


def attrition_tree_model(spark: SparkSession, data_dir: str, max_depth: int = 9, max_bins: int = 5000):
    """Fit the Gini tree and score the test part; returns (model, predictions)."""
    train, test, _ = prepared_staff(spark, data_dir)
    train = train.persist()
    model = decision_tree(max_depth, max_bins).fit(train)
    train.unpersist()
    log.info("attrition tree:\n%s", model.toDebugString)
    return model, model.transform(test)


def attrition_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test employees per (label, prediction was right) for a depth-9 Gini tree."""
    _, scored = attrition_tree_model(spark, data_dir)
    return evaluate.class_hit_counts(scored, LABEL, "prediction").select(
        F.col("label").cast("int").alias("label"), "correct", "rows"
    )


def attrition_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nodes of the fitted attrition tree. Node n has the children 2n, for
    values up to the threshold or among the categories, and 2n + 1 for others."""
    model, _ = attrition_tree_model(spark, data_dir)
    names = NUMERIC_FEATURES + FLAG_FEATURES + TEXT_FEATURES
    values = {c: ["0", "1"] for c in FLAG_FEATURES}
    for c in TEXT_FEATURES:
        codes, _ = category_codes(complete_employees(spark, data_dir), c)
        values[c] = [r[c] for r in codes.orderBy("code").collect()]
    return spark.createDataFrame(tree_nodes(model, names, values), RULES)


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tree, a forest and a linear SVM fitted on one shared split; test rows
    per (model, label, prediction)."""
    train, test, _ = prepared_staff(spark, data_dir)
    train = train.persist()
    models = {
        "tree": decision_tree(15, 200),
        "forest": random_forest(20, 15, 200),
        "svm": linear_svm(200, 0.01),
    }
    scored = None
    for name, estimator in models.items():
        fitted = estimator.fit(train)
        counts = evaluate.confusion_matrix(fitted.transform(test), LABEL, "prediction").select(
            F.lit(name).alias("model"),
            F.col("label").cast("int").alias("label"),
            F.col("prediction").cast("int").alias("prediction"),
            "rows",
        )
        scored = counts if scored is None else scored.unionByName(counts)
    train.unpersist()
    return scored


def attrition_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each trait multiplies the risk of leaving, from the years until
    employees left and the years that others have stayed so far. Departments
    and salaries have a 0/1 feature per value, such as ``salary=low``."""
    staff = complete_employees(spark, data_dir)
    staff = staff.select("*", *[F.lower(F.trim(c)).alias(f"{c}_value") for c in TEXT_FEATURES])
    features = [c for c in NUMERIC_FEATURES if c != "tenure"] + FLAG_FEATURES
    columns = {c: F.col(c) for c in features}
    for c in TEXT_FEATURES:
        values = [r[0] for r in staff.select(f"{c}_value").distinct().orderBy(f"{c}_value").collect()]
        columns |= {f"{c}={v}": F.col(f"{c}_value") == v for v in values}
    coded = staff.select("tenure", LABEL, *[x.cast("double").alias(c) for c, x in columns.items()])
    ratios = hazard_ratios(coded, "tenure", LABEL, list(columns))
    return spark.createDataFrame(list(ratios.items()), "feature string, hazard_ratio double")


_STAND_IN = "(SELECT DISTINCT ON (id) * FROM staff)"
# DuckDB statements over a view named ``staff``.
CONFUSION_MATRIX_SQL = f"""
SELECT left_company AS label, CASE WHEN satisfaction < 0.47 THEN 1 ELSE 0 END AS prediction,
       count(*) AS rows FROM {_STAND_IN} GROUP BY 1, 2
"""
CLASS_HIT_COUNTS_SQL = f"""
SELECT left_company AS label,
       left_company = CASE WHEN satisfaction < 0.47 THEN 1 ELSE 0 END AS correct,
       count(*) AS rows FROM {_STAND_IN} GROUP BY 1, 2
"""
ERROR_SUMMARY_SQL = f"""
SELECT count(*) FILTER (WHERE left_company <> CASE WHEN satisfaction < 0.47 THEN 1 ELSE 0 END) AS errors,
       count(*) AS total,
       1 - count(*) FILTER (WHERE left_company <> CASE WHEN satisfaction < 0.47 THEN 1 ELSE 0 END)
           / count(*) AS accuracy
FROM {_STAND_IN}
"""
DETECT_CATEGORICAL_FEATURES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, count(DISTINCT {c}) AS distinct_values, "
    f"count(DISTINCT {c}) <= 20 AS categorical FROM staff"
    for c in NUMERIC_FEATURES + FLAG_FEATURES
)
REPEATABLE_SPLIT_SQL = f"""
SELECT id, CASE WHEN {unit_hash_sql(SPLIT_SEED, 'id')} < 0.7 THEN 'train' ELSE 'test' END AS part
FROM (SELECT DISTINCT id FROM staff)
"""
DOWNSAMPLE_MAJORITY_CLASS_SQL = f"""
SELECT * FROM staff WHERE left_company <> 0 OR {unit_hash_sql(DOWNSAMPLE_SEED, 'id')} < 0.2
"""
ENCODE_STAFF_CATEGORIES_SQL = """
WITH d AS (SELECT department, CAST(row_number() OVER (ORDER BY department) - 1 AS INTEGER) AS code
           FROM (SELECT DISTINCT department FROM staff WHERE department IS NOT NULL)),
     s AS (SELECT salary, CAST(row_number() OVER (ORDER BY salary) - 1 AS INTEGER) AS code
           FROM (SELECT DISTINCT salary FROM staff WHERE salary IS NOT NULL))
SELECT staff.id, d.code AS department_code, s.code AS salary_code
FROM staff LEFT JOIN d USING (department) LEFT JOIN s USING (salary)
"""
ATTRITION_DEPARTMENTS_SQL = f"""
SELECT department, count(*) AS employees FROM {_STAND_IN} GROUP BY department
"""
