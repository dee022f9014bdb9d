import pytest
from pyspark.sql import functions as F

from brisk.operators import cells
from brisk.plans import cells as plan
from tests.conftest import assert_matches_sql, assert_rows_equal, data_dir, duck

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize(
    "query,sql",
    [
        (plan.cell_put, plan.CELL_PUT_SQL),
        (plan.cell_families, plan.CELL_FAMILIES_SQL),
        (plan.cell_row_count, plan.CELL_ROW_COUNT_SQL),
        (plan.cell_get, plan.CELL_GET_SQL),
        (plan.cell_get_family, plan.CELL_GET_FAMILY_SQL),
    ],
)
def test_cell_queries_match_sql(spark, scale, query, sql):
    d = data_dir(scale)
    assert_matches_sql(query(spark, d), d, sql, ["player_cells"])


@pytest.mark.parametrize("scale", SCALES)
def test_bulk_load(spark, scale):
    d = data_dir(scale)
    out = plan.load_player_cells(spark, d)
    rows = out.drop("ts").collect()
    expected = duck(
        d,
        """
        SELECT CAST(account_id AS VARCHAR), f, '', v FROM (
          SELECT account_id, 'total_matches' f, CAST(total_matches AS VARCHAR) v FROM players
          UNION ALL SELECT account_id, 'total_wins', CAST(total_wins AS VARCHAR) FROM players
          UNION ALL SELECT account_id, 'trueskill_mu', CAST(trueskill_mu AS VARCHAR) FROM players
          UNION ALL SELECT account_id, 'trueskill_sigma', CAST(trueskill_sigma AS VARCHAR) FROM players
        ) WHERE v IS NOT NULL
        """,
        ["players"],
    )
    assert_rows_equal([tuple(r) for r in rows], expected)
    assert out.select("ts").distinct().count() == 1


def test_put_scenario(spark):
    schema = "row_key string, family string, qualifier string, ts long, seq long, value string"
    table = spark.createDataFrame([("1", "total_matches", "", 100, 1, "24")], schema)
    assert cells.get(table, ["1000000"]).count() == 0
    step1 = cells.put(table, spark.createDataFrame([("1000000", "total_matches", "", 200, 2, "0")], schema))
    assert cells.get(step1, ["1000000"]).count() == 1
    more = spark.createDataFrame(
        [("1000000", f, "", 300 + i, 3 + i, "0") for i, f in enumerate(["total_wins", "trueskill_mu", "trueskill_sigma"])],
        schema,
    )
    step2 = cells.put(step1, more)
    got = {r.family: r.ts for r in cells.get(step2, ["1000000", "1000000", "nope"]).collect()}
    assert got == {"total_matches": 200, "total_wins": 300, "trueskill_mu": 301, "trueskill_sigma": 302}
    assert cells.get(step2, ["1"]).collect()[0].ts == 100


def test_put_ties_and_older_writes(spark):
    schema = "row_key string, family string, qualifier string, ts long, seq long, value string"
    writes = spark.createDataFrame(
        [("k", "f", "", 10, 1, "a"), ("k", "f", "", 10, 2, "b"), ("k", "f", "", 5, 3, "c"),
         ("k", "f", "note", 1, 4, ""), ("k", "f", "", 10, 2, "b")],
        schema,
    )
    out = {(r.qualifier): (r.seq, r.value) for r in cells.current_cells(writes).collect()}
    assert out == {"": (2, "b"), "note": (4, "")}
    # applying the same writes again, in another order, changes nothing
    again = cells.put(cells.current_cells(writes), writes.orderBy(F.desc("seq")))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, cells.current_cells(writes).collect()))


def test_plain_double_text(spark):
    from brisk.functions.numbers import plain_double_text

    vals = [25.0, 24.81390562117305, 1e-5, 1.5e-7, 12345678.5, 1e22, -0.00012, 0.1 + 0.2, 3.0e7]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(plain_double_text("x")).collect()]
    assert got == [
        "25.0", "24.81390562117305", "0.00001", "0.00000015", "12345678.5",
        "10000000000000000000000.0", "-0.00012", "0.30000000000000004", "30000000.0",
    ]
    for text, v in zip(got, vals):
        assert float(text) == v


def test_written_table_prunes_by_key(spark, tmp_dir):
    d = data_dir("sf0.01")
    table = plan.cell_put(spark, d)
    cells.write_table(table, tmp_dir + "/cells", files=4)
    back = spark.read.parquet(tmp_dir + "/cells")
    got = cells.get(back, ["1", "1000000"])
    plan_text = got._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(row_key" in plan_text
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, plan.cell_get(spark, d).collect()))
