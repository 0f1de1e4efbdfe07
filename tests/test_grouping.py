"""Grouping by keys that seldom repeat happens after the shuffle, where memory doesn't follow the size of a file."""

from __future__ import annotations

import re
from datetime import date

from stocksight import schemas
from stocksight.operators import features, kpis, levels
from stocksight.operators.enrich import enrich


def _exchanges(capsys, frame) -> int:
    capsys.readouterr()
    frame.explain()
    return capsys.readouterr().out.count("Exchange hashpartitioning")


def test_series_are_shuffled_once(spark, capsys):
    fact = spark.createDataFrame([], schemas.FACT)
    assert _exchanges(capsys, features.series_features_by_district(fact)) == 1
    assert _exchanges(capsys, levels.demand_levels(fact)) == 1


def test_district_totals_shuffle_no_whole_rows(spark, capsys):
    day = date(2025, 1, 1)
    facts = [("a", "d", day, 1, 1, 1, 1, 0, 0.0), ("a", "d", day, 2, 1, 1, 1, 0, 0.0), (None, "d", day, 3, 1, 1, 1, 0, 0.0), ("b", "d", day, 4, 1, 1, 1, 0, 0.0)]
    # The district is listed twice under different names, and once more without one.
    places = [("d", "North", 1, 1.0, 1.0), ("d", "South", 1, 1.0, 1.0), ("d", None, 1, 1.0, 1.0)]
    inputs = {"consumption_monthly": facts, "products": [], "districts": places}
    totals = kpis.district_monthly(enrich(*[spark.createDataFrame(rows, schemas.INPUTS[t]) for t, rows in inputs.items()]))
    assert sorted((r["name"], r["total_consumption"], r["n_products"]) for r in totals.collect()) == [("North", 10, 2), ("South", 10, 2)]
    capsys.readouterr()
    kpis.district_monthly(spark.createDataFrame([], schemas.ENRICHED)).explain()
    plan = capsys.readouterr().out
    assert "REPARTITION_BY_COL" in plan
    assert not re.search(r"Exchange hashpartitioning\([^)]*product_id", plan)
