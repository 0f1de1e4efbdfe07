"""Emergency transfers against a comparison of all pairs of districts."""

from __future__ import annotations

import random
from datetime import date

import duckdb
import pytest

from stocksight import schemas
from stocksight.operators import transfers
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark


def by_distance(rows):
    """Equally near donors may be named in either's place, so only the distance is compared."""
    return [(*r[:3], r[3] is None, r[4]) for r in rows]


def test_places_all_over_the_sphere(spark):
    """Poles, the date line, clusters, lone islands, several positions and donors that have just enough."""
    draw = random.Random(3)
    month = date(2025, 12, 1)
    places, facts = [], []
    for i in range(260):
        name = f"D{i:03}"
        spot = (draw.uniform(-90, 90), draw.uniform(-180, 180)) if i % 3 else (12 + draw.random(), 179.5 + draw.random() % 0.5)
        places.append((name, None, None, *(spot if i % 17 else (None, 3.0))))
        if i % 11 == 0:
            places.append((name, None, None, draw.choice([-90.0, 90.0, 0.0]), draw.choice([-180.0, 180.0])))
        for product in ("P1", "P2", "P3")[: 1 + i % 3]:
            consumption = draw.choice([None, -5, 0, 7, 40, 400, 9000])
            facts.append((product, name, month, consumption, 0, 0, draw.choice([0, 0, 3, 20, 210, 5000]), 0, 0.0))
    facts += facts[:20]
    fact = spark.createDataFrame(facts, schemas.FACT)
    districts = spark.createDataFrame(places, schemas.DISTRICTS)
    con = duckdb.connect()
    con.register("consumption_monthly", fact.toArrow())
    con.register("districts", districts.toArrow())
    got = rows_of_spark(transfers.emergency_transfers(fact, districts))
    want = rows_of_duck(con, transfers.EMERGENCY_TRANSFERS_SQL)
    assert sum(r[3] is not None for r in got) > 50
    assert_same_rows(by_distance(got), by_distance(want), rel=1e-7)


def test_growing_tables_are_not_broadcast(spark, capsys):
    """A need has 27 rows in the search, so a small file of needs can fill the driver if it is broadcast."""
    needs = spark.createDataFrame([("P", "A", 5, 0.1, 0.1)], "product_id string, district_id string, needed_units long, lat double, lon double")
    donors = spark.createDataFrame([("P", "B", 9, 0.1, 0.2)], "product_id string, district_id string, margin long, lat double, lon double")
    best = transfers._nearest_within(needs, donors, 0.5)
    best.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert [r["best"]["donor"] for r in best.collect()] == ["B"]
