"""Player ratings as a wide-column cell table: bulk load, upsert of the write
log, family and row counts, and gets by key and family."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from brisk.operators import cells
from brisk.sources.tables import load

RATING_FAMILIES = ["total_matches", "total_wins", "trueskill_mu", "trueskill_sigma"]
# Row keys looked up by default: an existing account and one that is new.
DEFAULT_KEYS = ["1", "1000000"]
DEFAULT_FAMILIES = ["trueskill_mu"]


def load_player_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load players into cells keyed by account id, one family per rating
    column, with one load timestamp."""
    return cells.bulk_load(load(spark, data_dir, "players"), "account_id", RATING_FAMILIES)


def cell_put(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-version table after applying every logged write."""
    return cells.current_cells(load(spark, data_dir, "player_cells"))


def cell_families(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.families(load(spark, data_dir, "player_cells"))


def cell_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.row_count(load(spark, data_dir, "player_cells"))


def cell_get(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = tuple(DEFAULT_KEYS)
) -> DataFrame:
    """Current cells of ``keys``."""
    return cells.get(load(spark, data_dir, "player_cells"), list(keys))


def cell_get_family(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = tuple(DEFAULT_KEYS),
    families: Sequence[str] = tuple(DEFAULT_FAMILIES),
) -> DataFrame:
    """Current cells of ``keys`` restricted to ``families``."""
    return cells.get(load(spark, data_dir, "player_cells"), list(keys), list(families))


_LATEST = """
SELECT row_key, family, qualifier, ts, seq, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                               ORDER BY ts DESC, seq DESC) AS rn
  FROM player_cells {where}) WHERE rn = 1
"""

# DuckDB statements over a view named ``player_cells``.
CELL_PUT_SQL = _LATEST.format(where="")
CELL_FAMILIES_SQL = """
SELECT family, count(*) AS cells
FROM (SELECT DISTINCT family, row_key, qualifier FROM player_cells) GROUP BY family
"""
CELL_ROW_COUNT_SQL = "SELECT count(DISTINCT row_key) AS row_keys FROM player_cells"
CELL_GET_SQL = (
    "SELECT row_key, family, qualifier, ts, value FROM ("
    + _LATEST.format(where="WHERE row_key IN ('1', '1000000')")
    + ")"
)
CELL_GET_FAMILY_SQL = (
    "SELECT row_key, family, qualifier, ts, value FROM ("
    + _LATEST.format(where="WHERE row_key IN ('1', '1000000') AND family IN ('trueskill_mu')")
    + ")"
)
