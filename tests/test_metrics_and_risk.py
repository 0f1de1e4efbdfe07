"""Row-level stock metrics and risk scores on edge rows with known answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from stocksight.functions import metrics, risk
from stocksight.functions.rounding import round_half_away, round_half_even

# (case, consumption, stock_beginning, orders_received, stock_end, stockout,
#  fill_rate, days_of_stock, risk_score, risk_level, recommended_order)
EDGE_ROWS = [
    ("healthy", 100, 150, 100, 150, 0, 1.0, 45.0, 0, "Low", 0),
    ("low cover", 100, 25, 100, 25, 0, 1.0, 7.5, 15, "Low", 0),
    ("one unit left", 120, 100, 21, 1, 0, 1.0, 0.2, 30, "Low", 0),
    ("exactly used up", 100, 40, 60, 0, 1, 1.0, 0.0, 60, "Medium", 200),
    ("60.5 rounds down", 80, 40, 39, 0, 1, 0.9875, 0.0, 60, "Medium", 160),
    ("61.5 rounds up", 80, 40, 37, 0, 1, 0.9625, 0.0, 62, "High", 160),
    ("half served", 100, 20, 30, 0, 1, 0.5, 0.0, 80, "High", 200),
    ("nothing served", 100, 0, 0, 0, 1, 0.0, 0.0, 100, "High", 200),
    ("no demand, no stock", 0, 0, 0, 0, 1, 1.0, None, 30, "Low", 0),
    ("no demand, some stock", 0, 10, 0, 10, 0, 1.0, None, 0, "Low", 0),
]

SCHEMA = "case string, consumption bigint, stock_beginning bigint, orders_received bigint, stock_end bigint, stockout int"


def _scored(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return (
        df.withColumn("fill_rate", metrics.fill_rate())
        .withColumn("days_of_stock", metrics.days_of_stock())
        .withColumn("risk_score", risk.risk_score())
        .withColumn("risk_level", risk.risk_level())
        .withColumn("recommended_order", risk.recommended_order())
    )


def test_edge_rows(spark):
    got = {r["case"]: r for r in _scored(spark, [row[:6] for row in EDGE_ROWS]).collect()}
    for case, *_, fill, days, score, level, order in EDGE_ROWS:
        r = got[case]
        assert math.isclose(r["fill_rate"], fill, abs_tol=1e-12), case
        assert (r["days_of_stock"] is None and days is None) or math.isclose(r["days_of_stock"], days), case
        assert (r["risk_score"], r["risk_level"], r["recommended_order"]) == (score, level, order), case


def test_nulls_and_negatives(spark):
    rows = [
        ("null stock input", 100, None, 10, 0, 1),
        ("negative demand", -5, 10, 0, 15, 0),
        ("null demand", None, 10, 0, 10, 0),
        ("null stockout", 100, 0, 0, 0, None),
    ]
    got = {r["case"]: r for r in _scored(spark, rows).collect()}
    assert got["null stock input"]["fill_rate"] is None
    assert got["null stock input"]["risk_score"] is None
    assert got["null stock input"]["risk_level"] is None
    assert got["null stock input"]["recommended_order"] == 0
    assert got["negative demand"]["fill_rate"] == 1.0
    assert got["negative demand"]["days_of_stock"] is None
    assert got["null demand"]["fill_rate"] == 1.0
    assert got["null stockout"]["risk_score"] is None


def test_stock_balance(spark):
    df = spark.createDataFrame(
        [(100, 40, 60, 5), (100, 200, 0, 5), (None, 1, 1, 5), (10, 5, 5, 5)],
        "consumption bigint, stock_beginning bigint, orders_received bigint, stock_end bigint",
    )
    got = df.select(metrics.expected_stock_end().alias("e"), metrics.expected_stockout().alias("o")).collect()
    assert [(r["e"], r["o"]) for r in got] == [(0, 1), (100, 0), (None, None), (0, 1)]


@pytest.mark.parametrize(
    "x,places,even,away",
    [(2.5, 0, 2.0, 3.0), (3.5, 0, 4.0, 4.0), (-2.5, 0, -2.0, -3.0), (0.25, 1, 0.2, 0.3), (0.125, 2, 0.12, 0.13)],
)
def test_rounding_rules(spark, x, places, even, away):
    r = spark.range(1).select(
        round_half_even(F.lit(x), places).alias("e"), round_half_away(F.lit(x), places).alias("a")
    ).first()
    assert math.isclose(r["e"], even) and math.isclose(r["a"], away)


def test_product_risk_score_is_unclipped_and_null_aware(spark):
    df = spark.createDataFrame(
        [(0.0, 12, 1.0), (1.0, 0, 20.0), (1.0, 0, None), (0.5, None, 2.0)],
        "avg_fill_rate double, total_stockouts bigint, avg_days_of_stock double",
    )
    got = [r[0] for r in df.select(risk.product_risk_score()).collect()]
    assert got == [40 + 120 + 28, 0, None, None]


def test_latest_month_forms_agree(spark):
    from stocksight.operators.enrich import latest_rows, latest_rows_by_join, previous_rows
    from stocksight.plans.common import Inputs
    from tests.compare import assert_same_rows, rows_of_spark
    from tests.conftest import scale_dir

    inp = Inputs(spark, scale_dir("odd"))
    a = rows_of_spark(latest_rows(inp.enriched, inp.fact))
    b = rows_of_spark(latest_rows_by_join(inp.enriched, inp.fact))
    assert len(a) > 0
    assert_same_rows(a, b)
    prev = previous_rows(inp.enriched, inp.fact).select("month").distinct().collect()
    latest = latest_rows(inp.enriched, inp.fact).select("month").first()["month"]
    assert len(prev) == 1 and (latest.year * 12 + latest.month) - (prev[0]["month"].year * 12 + prev[0]["month"].month) == 1
