"""Delay chains, money cycles and triangles against brute force."""

import datetime
import itertools
import random

import pytest

from brisk.operators import graph
from brisk.operators.cycles import timed_cycles
from brisk.plans import aircraft, follows, transfers
from brisk.sources.tables import SCHEMAS, load
from tests.conftest import data_dir


def _chains(rows, late=5):
    """Each late departure, walked back flight by flight."""
    days = {}
    for r in set(rows):
        if r["cancelled"] == 0 and r["tail_num"] is not None:
            days.setdefault((r["tail_num"], r["year"], r["month"], r["day_of_month"]), []).append(r)
    is_late, out = (lambda x: x is not None and x > late), []
    for flights in days.values():
        flights.sort(key=lambda r: [(r[c] is None, r[c] or 0 if c not in ("origin", "dest") else r[c]) for c in ORDER])
        for i, r in enumerate(flights):
            if not is_late(r["dep_delay"]):
                continue
            at = i
            while at and is_late(flights[at]["dep_delay"]) and is_late(flights[at - 1]["arr_delay"]):
                at -= 1
            gaps = sum(flights[k]["origin"] != flights[k - 1]["dest"] for k in range(at + 1, i + 1))
            s = flights[at]
            own = [r[c] for c in ("year", "month", "day_of_month", "tail_num", "crs_dep_time", "flight_num", "origin", "dep_delay")]
            out.append((*own, s["crs_dep_time"], s["flight_num"], s["origin"], i - at, gaps))
    return sorted(out)


ORDER = ["crs_dep_time", "flight_num", "dep_delay", "arr_delay", "origin", "dest"]


def test_delay_chains(spark, tmp_dir):
    """Made-up days of few aircraft, some flights without a tail number."""
    rng = random.Random(1)
    names = [c.split()[0] for c in SCHEMAS["flights"].split(", ")]
    rows = []
    for _ in range(900):
        row = dict.fromkeys(names)
        row |= {"year": 2021, "month": 1, "day_of_month": rng.randint(1, 9), "day_of_week": 1, "crs_dep_time": rng.randint(1, 40), "carrier": "AA"}
        row |= {"flight_num": rng.randint(1, 9), "tail_num": rng.choice(["N1", "N2", "N3", None]), "cancelled": int(rng.random() < 0.1), "diverted": 0}
        row |= {"origin": rng.choice("XYZ"), "dest": rng.choice("XYZ"), "dep_delay": rng.choice([None, 5, 6, 30, 30, 30]), "arr_delay": rng.choice([None, 5, 6, 40, 40])}
        rows.append(tuple(row.values()))
    spark.createDataFrame(rows + rows[:50], SCHEMAS["flights"]).write.parquet(f"{tmp_dir}/flights.parquet")
    found = aircraft.aircraft_delay_chains(spark, tmp_dir)
    expected = _chains(load(spark, tmp_dir, "flights").collect())
    assert sorted(map(tuple, found.collect())) == expected
    assert max(r[-2] for r in expected) > 3 and max(r[-1] for r in expected) > 1


def _cycles(edges, days):
    out = []
    for n in (2, 3, 4):
        grow = [[e] for e in edges if e[0] != e[1]]
        for _ in range(n - 1):
            grow = [
                [*p, e] for p in grow for e in edges
                if e[0] == p[-1][1] and e[2:4] > p[-1][2:4] and e[0] != e[1] and e[0] not in [x[0] for x in p] and (e[2] - p[0][2]).days <= days
            ]
        out += [tuple(e[3] for e in p) for p in grow if p[-1][1] == p[0][0]]
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2])
def test_timed_cycles(spark, seed):
    """Account 0 takes part in half of all transfers."""
    rng, start = random.Random(seed), datetime.date(2021, 1, 1)
    edges = []
    for i in range(130):
        a, b = rng.randint(0, 9), rng.randint(0, 9)
        if rng.random() < 0.5:
            a, b = rng.choice([(0, b), (a, 0)])
        edges.append((a, b, start + datetime.timedelta(rng.randint(0, 60)), i))
    df = spark.createDataFrame(edges, "src long, dst long, date date, index long")
    found = timed_cycles(df, 30).selectExpr("path.index AS i").collect()
    expected = _cycles(edges, 30)
    assert sorted(tuple(r.i) for r in found) == expected
    assert {len(c) for c in expected} == {2, 3, 4}


def test_money_cycles_keep_their_rules(spark):
    d = data_dir("sf0.01")
    rows = {r["index"]: r for r in transfers.load_transfers(spark, d).collect()}
    found = transfers.money_cycles(spark, d).collect()
    assert len({tuple(r.transfers) for r in found}) == len(found)
    for r in found:
        path = [rows[i] for i in r.transfers]
        assert [p["id_from"] for p in path] == r.accounts and len(set(r.accounts)) == len(path)
        assert [p["id_to"] for p in path] == [*r.accounts[1:], r.accounts[0]]
        assert (r.first_date, r.last_date, r.returned) == (path[0]["date"], path[-1]["date"], min(p["amount"] for p in path))


def test_triangles(spark):
    rng = random.Random(3)
    pairs = {tuple(sorted(rng.sample(range(40), 2))) for _ in range(150)} | {(0, i) for i in range(1, 40)}
    found = dict(map(tuple, graph.triangles(spark.createDataFrame(sorted(pairs), "a long, b long")).collect()))
    expected = {}
    for t in itertools.combinations(range(40), 3):
        if all(p in pairs for p in itertools.combinations(t, 2)):
            for v in t:
                expected[v] = expected.get(v, 0) + 1
    assert found == expected


def test_follow_clustering(spark):
    d = data_dir("odd")
    pairs = {tuple(r) for r in follows.follow_pairs(spark, d).collect()}
    near = {v: {a if b == v else b for a, b in pairs if v in (a, b)} - {v} for v in {x for p in pairs for x in p}}
    for r in follows.follow_clustering(spark, d).collect():
        own = near.pop(r.vertex_id)
        linked = sum(p in pairs for p in itertools.combinations(sorted(own), 2))
        assert (r.neighbours, r.triangles) == (len(own), linked)
        assert r.clustering == pytest.approx(linked / (len(own) * (len(own) - 1) / 2) if len(own) > 1 else 0)
    assert not near
