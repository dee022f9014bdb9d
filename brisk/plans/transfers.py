"""Money-transfer reports over raw CSV-shaped rows (every field a string)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brisk.functions.money import MONEY, amount_after_prefix, strict_dollars
from brisk.operators.aggregate import bucket_histogram, pair_flow
from brisk.operators.cycles import timed_cycles
from brisk.sources.files import drop_header_rows
from brisk.sources.tables import load

RAW_COLUMNS = [
    "index", "id_from", "id_to", "username_from", "username_to",
    "gender_from", "gender_to", "date", "amount",
]
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def transfer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transfers without the header lines repeated inside the file."""
    return drop_header_rows(load(spark, data_dir, "transfers"), ["index"])


def gender_pair_flow(rows: DataFrame) -> DataFrame:
    """Transfers and mean amount per ``gender_from->gender_to``; rows with a
    NULL gender are left out."""
    pairs = rows.where(F.col("gender_from").isNotNull() & F.col("gender_to").isNotNull())
    pair = F.concat(F.col("gender_from"), F.lit("->"), F.col("gender_to")).alias("pair")
    return pair_flow(pairs.select(pair, amount_after_prefix("amount").alias("amount")), ["pair"], "amount")


def gender_pair_transfer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and exact mean amount per ordered sender-to-receiver gender pair."""
    return gender_pair_flow(transfer_rows(spark, data_dir))


def account_pair_transfer_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and exact mean amount per ordered (sending, receiving) account pair."""
    rows = transfer_rows(spark, data_dir).select(
        "id_from", "id_to", amount_after_prefix("amount").alias("amount")
    )
    return pair_flow(rows, ["id_from", "id_to"], "amount")


def transfer_amount_histogram(spark: SparkSession, data_dir: str, width: int = 10000) -> DataFrame:
    """Transfers per amount bucket ``width`` wide, labelled by the bucket's
    exclusive upper bound, ascending."""
    rows = transfer_rows(spark, data_dir).select(amount_after_prefix("amount").alias("amount"))
    return bucket_histogram(rows, "amount", width, count_name="transfers")


def parse_transfers(rows: DataFrame) -> DataFrame:
    """Distinct raw rows with their typed values and a rejection ``reason``
    (empty when the row is valid)."""
    def whole(c: str):
        return F.when(F.col(c).rlike(WHOLE_NUMBER), F.col(c).try_cast("bigint"))

    typed = rows.distinct().select(
        *RAW_COLUMNS,
        whole("index").alias("_index"),
        whole("id_from").alias("_id_from"),
        whole("id_to").alias("_id_to"),
        F.when(F.col("date").rlike(ISO_DATE), F.try_to_date("date", "yyyy-MM-dd")).alias("_date"),
        strict_dollars("amount").alias("_amount"),
    )
    problems = [
        F.when(F.col("_index").isNull(), F.lit("index is not a whole number")),
        F.when(F.col("_id_from").isNull(), F.lit("id_from is not a whole number")),
        F.when(F.col("_id_to").isNull(), F.lit("id_to is not a whole number")),
        F.when(F.col("_date").isNull(), F.lit("date is not a YYYY-MM-DD date")),
        F.when(F.col("_amount").isNull(), F.lit("amount is not $ and a plain number")),
    ]
    return typed.withColumn("reason", F.concat_ws("; ", *problems))


def typed_transfers(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason") == "").select(
        F.col("_index").alias("index"),
        F.col("_id_from").alias("id_from"),
        F.col("_id_to").alias("id_to"),
        "username_from", "username_to", "gender_from", "gender_to",
        F.col("_date").alias("date"),
        F.col("_amount").cast(MONEY).alias("amount"),
    )


def quarantined_transfers(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason") != "").select(*RAW_COLUMNS, "reason")


def load_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transfers: header lines dropped, exact repeats kept once, rows
    that fail to parse left out (see :func:`quarantined_transfers`)."""
    return typed_transfers(parse_transfers(transfer_rows(spark, data_dir)))


def transfer_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw rows that fail to parse, with the reasons."""
    return quarantined_transfers(parse_transfers(transfer_rows(spark, data_dir)))


def money_cycles(spark: SparkSession, data_dir: str, days: int = 365) -> DataFrame:
    """Money that came back to its sender within ``days``: chains of two to
    four successive transfers between different accounts. ``returned`` is the
    smallest amount, the most that can have gone all the way round."""
    rows = load_transfers(spark, data_dir).select(F.col("id_from").alias("src"), F.col("id_to").alias("dst"), "date", "index", "amount")
    path = timed_cycles(rows, days)
    return path.select(
        F.col("path.index").alias("transfers"),
        F.col("path.src").alias("accounts"),
        F.col("path")[0]["date"].alias("first_date"),
        F.element_at("path", -1)["date"].alias("last_date"),
        F.array_min("path.amount").alias("returned"),
    )


def account_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and month with transfers: the money received and sent, and
    the balance at the month's end, counted from 0."""
    transfers = load_transfers(spark, data_dir)
    nothing = F.lit(0).cast(MONEY)
    sides = F.array(
        F.struct(F.col("id_to").alias("account"), F.col("amount").alias("received"), nothing.alias("sent")),
        F.struct(F.col("id_from").alias("account"), nothing.alias("received"), F.col("amount").alias("sent")),
    )
    rows = transfers.select(F.trunc("date", "month").alias("month"), F.explode(sides).alias("s"))
    months = rows.groupBy("s.account", "month").agg(F.sum("s.received").alias("received"), F.sum("s.sent").alias("sent"))
    until = Window.partitionBy("account").orderBy("month")
    balance = F.sum(F.col("received") - F.col("sent")).over(until).cast("decimal(28,2)")
    return months.select("account", "month", "received", "sent", balance.alias("balance"))


_AMOUNT_SQL = (
    "CASE WHEN regexp_matches(substr(amount, 2), '^[0-9]+(\\.[0-9]+)?$') "
    "THEN TRY_CAST(substr(amount, 2) AS DECIMAL(18,2)) END"
)
_MEAN_SQL = (
    "CAST((2 * CAST(sum(amt) * 100 AS HUGEINT) + count(amt)) // (2 * count(amt)) / 100.0 "
    "AS DECIMAL(18,2))"
)

# DuckDB statements over a view named ``transfers``.
GENDER_PAIR_TRANSFER_REPORT_SQL = f"""
WITH t AS (
  SELECT gender_from || '->' || gender_to AS pair, {_AMOUNT_SQL} AS amt
  FROM transfers
  WHERE index IS DISTINCT FROM 'index' AND gender_from IS NOT NULL AND gender_to IS NOT NULL
)
SELECT pair, count(*) AS transfers,
       CASE WHEN count(amt) > 0 THEN {_MEAN_SQL} END AS mean_amount
FROM t GROUP BY pair
"""
ACCOUNT_PAIR_TRANSFER_FLOW_SQL = f"""
WITH t AS (
  SELECT id_from, id_to, {_AMOUNT_SQL} AS amt
  FROM transfers WHERE index IS DISTINCT FROM 'index'
)
SELECT id_from, id_to, count(*) AS transfers,
       CASE WHEN count(amt) > 0 THEN {_MEAN_SQL} END AS mean_amount
FROM t GROUP BY id_from, id_to
"""
TRANSFER_AMOUNT_HISTOGRAM_SQL = f"""
WITH t AS (SELECT {_AMOUNT_SQL} AS amt FROM transfers WHERE index IS DISTINCT FROM 'index')
SELECT CAST((floor(amt / 10000) + 1) * 10000 AS BIGINT) AS bucket, count(*) AS transfers
FROM t WHERE amt IS NOT NULL GROUP BY 1 ORDER BY 1
"""
LOAD_TRANSFERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM transfers WHERE index IS DISTINCT FROM 'index')
SELECT CAST(index AS BIGINT), CAST(id_from AS BIGINT), CAST(id_to AS BIGINT),
       username_from, username_to, gender_from, gender_to,
       CAST(try_strptime(date, '%Y-%m-%d') AS DATE),
       CAST(substr(amount, 2) AS DECIMAL(18,2))
FROM d
WHERE regexp_matches(index, '^[+-]?[0-9]+$') AND regexp_matches(id_from, '^[+-]?[0-9]+$')
  AND regexp_matches(id_to, '^[+-]?[0-9]+$')
  AND regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
  AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
  AND regexp_matches(amount, '^\\$[0-9]+(\\.[0-9]{1,2})?$')
"""
TRANSFER_QUARANTINE_SQL = """
WITH d AS (SELECT DISTINCT * FROM transfers WHERE index IS DISTINCT FROM 'index'),
c AS (
  SELECT *,
    concat_ws('; ',
      CASE WHEN NOT coalesce(regexp_matches(index, '^[+-]?[0-9]+$'), false) OR TRY_CAST(index AS BIGINT) IS NULL
           THEN 'index is not a whole number' END,
      CASE WHEN NOT coalesce(regexp_matches(id_from, '^[+-]?[0-9]+$'), false) OR TRY_CAST(id_from AS BIGINT) IS NULL
           THEN 'id_from is not a whole number' END,
      CASE WHEN NOT coalesce(regexp_matches(id_to, '^[+-]?[0-9]+$'), false) OR TRY_CAST(id_to AS BIGINT) IS NULL
           THEN 'id_to is not a whole number' END,
      CASE WHEN NOT coalesce(regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$'), false)
                OR try_strptime(date, '%Y-%m-%d') IS NULL THEN 'date is not a YYYY-MM-DD date' END,
      CASE WHEN NOT coalesce(regexp_matches(amount, '^\\$[0-9]+(\\.[0-9]{1,2})?$'), false)
           THEN 'amount is not $ and a plain number' END) AS reason
  FROM d)
SELECT * FROM c WHERE reason <> ''
"""
ACCOUNT_MONTHLY_STATEMENT_SQL = f"""
WITH t AS ({LOAD_TRANSFERS_SQL}),
     u AS (SELECT * FROM t AS t(idx, sender, receiver, uf, ut, gf, gt, day, amount)),
     s AS (SELECT receiver AS account, date_trunc('month', day) AS month, amount AS received, 0 AS sent FROM u
           UNION ALL SELECT sender, date_trunc('month', day), 0, amount FROM u),
     m AS (SELECT account, CAST(month AS DATE) AS month, sum(received) AS received, sum(sent) AS sent
           FROM s GROUP BY ALL)
SELECT *, sum(received - sent) OVER (PARTITION BY account ORDER BY month) AS balance FROM m
"""
