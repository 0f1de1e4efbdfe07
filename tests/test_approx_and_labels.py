"""Approximate aggregates within their stated bounds, and display labels against Python formatting."""

from __future__ import annotations

import math

from stocksight.operators import approx
from stocksight.operators import kpis
from stocksight.plans import dashboard, marts
from stocksight.plans import quality as quality_jobs
from tests.compare import rows_of_duck
from tests.conftest import duck_for, scale_dir


def test_approx_distinct_products_within_bounds(spark):
    for scale in ("sf0.01", "odd"):
        data = scale_dir(scale)
        got = {(r[0], r[1]): (r[2], r[3]) for r in quality_jobs.approx_products_per_district_month(spark, data).collect()}
        exact = {(r[0], r[1]): (r[2], r[3]) for r in rows_of_duck(duck_for(data), approx.EXACT_PRODUCTS_PER_DISTRICT_MONTH_SQL)}
        assert got.keys() == exact.keys()
        for k, (n, est) in got.items():
            n_exact, d = exact[k]
            assert n == n_exact
            assert est == d if d < 10 else abs(est - d) <= 0.05 * d


def test_approx_quantiles_rank_within_one_percent(spark):
    data = scale_dir("sf0.01")
    got = {r["category"]: r for r in quality_jobs.approx_days_of_stock_quantiles(spark, data).collect()}
    con = duck_for(data)
    sql = approx.EXACT_DAYS_OF_STOCK_QUANTILES_SQL.replace(
        "SELECT category, count(*) AS n_values,\n       quantile_disc(days_of_stock, 0.5) AS p50, quantile_disc(days_of_stock, 0.9) AS p90",
        "SELECT category, list(days_of_stock ORDER BY days_of_stock) AS v",
    )
    values = dict(rows_of_duck(con, sql))
    assert got.keys() == values.keys()
    for cat, r in got.items():
        v = values[cat]
        n = len(v)
        assert r["n_values"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            lo = sum(1 for x in v if x < r[col])
            hi = sum(1 for x in v if x <= r[col])
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def _pct(x, signed=False):
    return format(x if x is not None else 0.0, "+.1%" if signed else ".1%")


def test_kpi_tile_labels_match_python_formatting(spark):
    for scale in ("sf0.01", "odd"):
        data = scale_dir(scale)
        inp = marts.Inputs(spark, data)
        k = kpis.global_kpis(inp.enriched, inp.fact).first()
        got = dashboard.kpi_tile_labels(spark, data).first()
        assert got["consumption"] == f"{k['total_consumption']:,.0f}"
        assert got["consumption_change"] == f"{_pct(k['consumption_mom_change'], True)} MoM"
        assert got["value"] == f"{k['total_value_fcfa'] / 1e6:,.1f}M"
        assert got["fill_rate"] == _pct(k["overall_fill_rate"])
        assert got["stockout_rate"] == _pct(k["overall_stockout_rate"])
        assert got["stockout_change"] == _pct(k["stockout_mom_change"], True)
        assert got["critical"] == str(k["critical_stockouts"])


def _fmt_number(x):
    return "nan" if x is None else f"{x:,.0f}"


def test_urgent_action_messages_match_python_formatting(spark):
    for scale in ("sf0.01", "odd"):
        data = scale_dir(scale)
        actions = marts.dashboard_urgent_actions(spark, data).collect()
        got = dashboard.urgent_action_messages(spark, data).collect()
        assert len(got) == len(actions)
        for a, m in zip(actions, got):
            days = "nan" if a["days_of_stock"] is None else f"{a['days_of_stock']:.0f}"
            want = (
                f"**{a['product_name']}** — {a['district_name']} | Stock: {_fmt_number(a['current_stock'])} | "
                f"Jours restants: {days} | Commander: **{_fmt_number(a['recommended_order'])} unités**"
            )
            assert (m["product_id"], m["district_id"], m["message"]) == (a["product_id"], a["district_id"], want)


def test_slice_parameters(spark):
    from stocksight.operators.slices import SliceSpec

    data = scale_dir("sf0.01")
    none = dashboard.dashboard_monthly_trend(spark, data, SliceSpec(districts=()))
    assert none.count() == 0
    names = [r["value"] for r in dashboard.dashboard_filter_options(spark, data).collect() if r["option_type"] == "district"][:2]
    one_month = dashboard.dashboard_monthly_trend(spark, data, SliceSpec(districts=tuple(names), start="2024-03-01")).collect()
    assert [r["month"].isoformat() for r in one_month] in (["2024-03-01"], [])
    shares = [r["value_share"] for r in dashboard.dashboard_category_breakdown(spark, data).collect()]
    assert math.isclose(sum(s for s in shares if s is not None), 1.0)
