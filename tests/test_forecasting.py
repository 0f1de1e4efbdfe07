"""Features, holdout and boosted backtests on small series built here."""

from __future__ import annotations

import datetime as dt
import math
import tracemalloc

import numpy as np
import pytest

from stocksight.operators import features as feat
from stocksight.plans import forecasting
from tests.conftest import scale_dir

PM_SCHEMA = (
    "product_id string, product_name string, category string, criticality string, month date, "
    "total_consumption bigint, total_value bigint, avg_fill_rate double, stockout_rate double, "
    "n_districts_stockout bigint"
)


def _month(i: int) -> dt.date:
    return dt.date(2021 + i // 12, i % 12 + 1, 1)


def _series(spark, values, product="MED-000900", skip=()):
    rows = [
        (product, "Drug 1 mg tablet", "Antimalarial", "Vital", _month(i), v, v * 10, 1.0, 0.0, 0)
        for i, v in enumerate(values)
        if i not in skip
    ]
    return spark.createDataFrame(rows, PM_SCHEMA)


def test_ramp_series_features_and_split(spark):
    pm = _series(spark, [10 * (i + 1) for i in range(24)])
    rows = feat.product_feature_rows(pm)
    split = feat.holdout_split(rows, feat.PRODUCT_SERIES, feat.PRODUCT_ORDER).orderBy("month").collect()
    assert len(split) == 12
    assert [r["split"] for r in split] == ["train"] * 6 + ["test"] * 6
    first = split[0]
    assert (first["lag_1"], first["lag_12"]) == (120, 10)
    assert math.isclose(first["roll_mean_3"], 110) and math.isclose(first["roll_mean_6"], 95)
    assert math.isclose(first["roll_std_3"], 10) and math.isclose(first["roll_std_6"], 18.7083, rel_tol=1e-5)
    naive = feat.naive_backtest(feat.holdout_split(rows, feat.PRODUCT_SERIES, feat.PRODUCT_ORDER), feat.PRODUCT_SERIES, "total_consumption").first()
    assert naive["n_train"] == 6
    assert round(naive["mape_naive"], 3) == 0.047


def test_short_series_is_not_eligible(spark):
    rows = feat.product_feature_rows(_series(spark, [10 * (i + 1) for i in range(23)]))
    assert feat.holdout_split(rows, feat.PRODUCT_SERIES, feat.PRODUCT_ORDER).count() == 0


def test_missing_month_shifts_offsets_by_rows(spark):
    pm = _series(spark, [10 * (i + 1) for i in range(26)], skip={3})
    first = feat.product_feature_rows(pm).orderBy("month").first()
    # The 13th row present is month index 13; twelve rows back is index 0.
    assert first["month"] == _month(13)
    assert first["lag_12"] == 10 and first["lag_1"] == 130


def _brute_tree(X, r, depth, max_depth):
    """Recursive reference tree: the best split by variance reduction, ties to the lowest rank then feature."""
    node = {"value": float(np.mean(r))}
    if depth == max_depth or len(r) < 2 or np.var(r) <= np.finfo(float).eps:
        return node
    best = None
    for f in range(X.shape[1]):
        order = np.argsort(X[:, f], kind="stable")
        xs, rs = X[order, f], r[order]
        for j in range(len(rs) - 1):
            if not xs[j] < xs[j + 1]:
                continue
            left, right = rs[: j + 1], rs[j + 1 :]
            gain = left.sum() ** 2 / len(left) + right.sum() ** 2 / len(right)
            cand = (-gain, j, f)
            if best is None or cand < best[0]:
                thr = (xs[j] + xs[j + 1]) / 2
                best = (cand, f, thr)
    if best is None:
        return node
    _, f, thr = best
    go = X[:, f] <= thr
    node.update(f=f, thr=thr, left=_brute_tree(X[go], r[go], depth + 1, max_depth), right=_brute_tree(X[~go], r[~go], depth + 1, max_depth))
    return node


def _brute_predict(node, x):
    while "f" in node:
        node = node["left"] if x[node["f"]] <= node["thr"] else node["right"]
    return node["value"]


def _brute_boost(X, y, Xt, n_trees=20, depth=3, lr=0.1):
    fitted = np.full(len(y), y.mean())
    out = np.full(len(Xt), y.mean())
    for _ in range(n_trees):
        tree = _brute_tree(X, y - fitted, 0, depth)
        fitted = fitted + lr * np.array([_brute_predict(tree, x) for x in X])
        out = out + lr * np.array([_brute_predict(tree, x) for x in Xt])
    return out


def test_backtest_does_not_depend_on_partitioning(spark):
    data = scale_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(forecasting.forecast_by_district_backtest(spark, data).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = sorted(forecasting.forecast_by_district_backtest(spark, data).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b and len(a) > 0


def test_top20_backtest_and_summaries(spark):
    data = scale_dir("sf0.01")
    res = forecasting.forecast_demand_backtest(spark, data).collect()
    assert 0 < len(res) <= 20
    assert [r["mape_model"] for r in res] == sorted(r["mape_model"] for r in res)
    top = {r["product_id"] for r in forecasting.top_products_by_consumption(spark, data).collect()}
    assert {r["product_id"] for r in res} <= top
    summary = forecasting.forecast_summary(spark, data).first()
    assert summary["n_products"] == len(res)
    assert math.isclose(summary["mean_mape_model"], sum(r["mape_model"] for r in res) / len(res))
    head = forecasting.dashboard_forecast_headline(spark, data).first()
    assert math.isclose(head["error_reduction"], 1 - head["avg_mape_model"] / head["avg_mape_naive"])
    naive = {r["product_id"]: r["mape_naive"] for r in forecasting.naive_backtest(spark, data).collect()}
    for r in res:
        assert round(naive[r["product_id"]], 3) == pytest.approx(r["mape_naive"], abs=1e-9)


def _months(n: int) -> list[dt.date]:
    return [_month(i) for i in range(n)]
