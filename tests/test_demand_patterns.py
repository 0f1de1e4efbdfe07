"""Demand levels, rainfall lags and products out together, against exhaustive versions."""

from __future__ import annotations

import math
import random
from datetime import date
from itertools import combinations

import numpy as np
import pytest

from stocksight import schemas
from stocksight.operators import levels, shortages
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck_for, scale_dir


def month(i):
    return date(2020 + i // 12, 1 + i % 12, 1)


def fact_of(spark, rows):
    """Facts from (product, district, month number, consumption, stockout, rainfall)."""
    return spark.createDataFrame([(p, d, m and month(m - 1), c, 0, 0, 0, s, r) for p, d, m, c, s, r in rows], schemas.FACT)


def cut_costs(y, shortest):
    """Cost and starts of every possible segmentation."""
    n, v = len(y), np.mean(np.diff(y) ** 2) / 2
    inner = range(shortest, n - shortest + 1)
    for k in range(n // shortest):
        for cuts in combinations(inner, k):
            bounds = [0, *cuts, n]
            if all(b - a >= shortest for a, b in zip(bounds, bounds[1:])):
                parts = [y[a:b] for a, b in zip(bounds, bounds[1:])]
                yield sum(((p - p.mean()) ** 2).sum() for p in parts) + 2 * math.log(n) * v * len(parts), bounds[:-1]


@pytest.mark.parametrize("n", [3, 5, 9, 14])
def test_cuts_equal_exhaustive_search(n):
    draw = np.random.default_rng(n)
    series = np.cumsum(draw.integers(0, 2, (60, n)) * draw.integers(-40, 40, (60, n)), axis=1) + draw.integers(0, 9, (60, n))
    series[0] = 7
    for y, starts in zip(series.astype(float), levels.best_starts(series.astype(float), shortest=3)):
        every = list(cut_costs(y, 3))
        least = min(cost for cost, _ in every)
        ties = [s for cost, s in every if math.isclose(cost, least, rel_tol=1e-9, abs_tol=1e-9)]
        assert starts in ties and len(starts) == min(map(len, ties))


def test_levels_of_planted_series(spark):
    steady = [("steady", "D", i, 50, 0, None) for i in range(1, 31)]
    step = [("step", "D", i, (10 if i <= 14 else 100) + i % 2, 0, None) for i in range(1, 31) if i != 5]
    short = [("short", "D", i, 5, 0, None) for i in range(1, 12)]
    odd = [(None, "D", 1, 1, 0, None), ("steady", "D", None, 1, 0, None), ("steady", "D", 3, None, 0, None)]
    got = sorted(tuple(r) for r in levels.demand_levels(fact_of(spark, steady + step + short + odd)).collect())
    assert [r[:5] for r in got] == [
        ("steady", "D", month(0), month(29), 30),
        ("step", "D", month(0), month(13), 13),
        ("step", "D", month(14), month(29), 16),
    ]
    assert got[0][5:] == (50.0, None) and got[2][5] == 100.5 and got[2][6] == pytest.approx(100.5 - 136 / 13)


def groups_by_force(con, least_share):
    """Sets of products out together, by counting every subset of every basket."""
    n, = con.execute(
        "SELECT count(DISTINCT (district_id, month)) FROM consumption_monthly "
        "WHERE product_id IS NOT NULL AND district_id IS NOT NULL AND month IS NOT NULL"
    ).fetchone()
    found = con.execute(
        "SELECT list_sort(list(DISTINCT product_id)) FROM consumption_monthly WHERE stockout = 1 AND product_id IS NOT NULL "
        "AND district_id IS NOT NULL AND month IS NOT NULL GROUP BY district_id, month"
    ).fetchall()
    counts = {}
    for (basket,) in found:
        for size in range(1, len(basket) + 1):
            for group in combinations(basket, size):
                counts[group] = counts.get(group, 0) + 1
    return {
        g: (c, c / n / math.prod(counts[(p,)] / n for p in g))
        for g, c in counts.items()
        if len(g) > 1 and c >= 2 and c >= least_share * n - 1e-9
    }


@pytest.mark.parametrize(("scale", "share"), [("sf0.001", 0.0001), ("sf0.01", 0.0001), ("odd", 0.0001), ("sf0.001", 0.01)])
def test_groups_equal_counting_all_subsets(spark, scale, share):
    folder = scale_dir(scale)
    fact = spark.read.parquet(f"{folder}/consumption_monthly.parquet")
    got = {tuple(r.products): (r.n_places, r.lift) for r in shortages.products_out_together(fact, share).collect()}
    want = groups_by_force(duck_for(folder), share)
    assert got.keys() == want.keys()
    assert all(got[g][0] == want[g][0] and math.isclose(got[g][1], want[g][1], rel_tol=1e-9) for g in want)
