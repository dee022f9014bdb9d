"""Percentiles from summaries against the delays themselves."""

import os
from itertools import product

from brisk import jobs
from brisk.plans.delay_percentiles import SHARES, delay_percentiles
from tests.conftest import data_dir


def _check(rows, flights):
    groups = {}
    for f in flights:
        if f["arr_delay"] is None:
            continue
        for carrier, origin, month in product((True, False), repeat=3):
            key = (f["carrier"] if carrier else None, f["origin"] if origin else None, *((f["year"], f["month"]) if month else (None, None)))
            groups.setdefault(key, []).append(f["arr_delay"])
    assert {(r.carrier, r.origin, r.year, r.month): r.flights for r in rows} == {k: len(v) for k, v in groups.items()}
    for r in rows:
        delays = groups[r.carrier, r.origin, r.year, r.month]
        for name, share in SHARES.items():
            assert r[name] in delays
            assert sum(x <= r[name] for x in delays) >= (share - 0.01) * len(delays)
            assert sum(x < r[name] for x in delays) <= (share + 0.01) * len(delays)


def test_percentiles(spark):
    d = data_dir("sf0.01")
    _check(delay_percentiles(spark, d).collect(), spark.read.parquet(f"{d}/flights.parquet").collect())


def test_later_months_are_added(spark, tmp_dir):
    flights = spark.read.parquet(f"{data_dir('odd')}/flights.parquet")
    summaries = []
    for part, rows in (("old", flights.where("year = 2021")), ("new", flights.where("year <> 2021"))):
        rows.write.parquet(f"{tmp_dir}/{part}/flights.parquet")
        jobs.main(["delay_percentiles", "--input", f"{tmp_dir}/{part}", "--output", f"{tmp_dir}/{part}_out", *summaries], spark=spark)
        summaries = ["--table", os.path.join(tmp_dir, f"{part}_out", "summaries")]
    _check(spark.read.parquet(f"{tmp_dir}/new_out/report").collect(), flights.collect())
