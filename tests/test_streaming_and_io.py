"""Streams, sinks and the mart refresh: final results, resumption and idempotence.

Stream inputs are the report table split into several files here, so a
stream sees several micro-batches in submission order.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from stocksight.plans import marts, pipeline
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck_for, scale_dir

DATA = scale_dir("sf0.01")


def _split_reports(data_dir: str, parts: int) -> list[str]:
    """Write the report table as ``parts`` files in submission order; return their paths."""
    table = pq.read_table(os.path.join(data_dir, "stock_reports.parquet")).sort_by("report_id")
    folder = tempfile.mkdtemp(prefix="reports-split-")
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def _landing(paths: list[str]) -> str:
    folder = tempfile.mkdtemp(prefix="reports-landing-")
    for p in paths:
        os.link(p, os.path.join(folder, os.path.basename(p)))
    return folder


def test_write_by_month_round_trip(spark):
    out = tempfile.mkdtemp(prefix="bymonth-")
    got = pipeline.write_fact_by_month(spark, scale_dir("odd"), out)
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck_for(scale_dir("odd")), pipeline.FACT_ROWS_SQL))
    folders = os.listdir(f"{out}/consumption_monthly")
    assert any(f.startswith("month=2021-01-01") for f in folders)
    assert "month=__HIVE_DEFAULT_PARTITION__" in folders
    for f in folders:
        if not f.startswith("month="):
            continue
        for name in os.listdir(f"{out}/consumption_monthly/{f}"):
            if name.endswith(".parquet"):
                ids = pq.ParquetFile(f"{out}/consumption_monthly/{f}/{name}").read(columns=["district_id"]).column(0).to_pylist()
                present = [i for i in ids if i is not None]
                assert present == sorted(present)


def test_ingest_writes_raw_and_csv_and_profiles(spark):
    out = tempfile.mkdtemp(prefix="ingest-")
    got = rows_of_spark(pipeline.ingest_raw_sources(spark, scale_dir("odd"), out))
    assert_same_rows(got, rows_of_duck(duck_for(scale_dir("odd")), pipeline.INGEST_PROFILE_SQL))
    for t in pipeline.RAW_TABLES:
        assert os.path.exists(f"{out}/parquet/{t}/_SUCCESS")
        csvs = [n for n in os.listdir(f"{out}/csv/{t}") if n.endswith(".csv")]
        with open(f"{out}/csv/{t}/{csvs[0]}", encoding="utf-8") as fh:
            assert fh.readline().startswith("product_id" if t != "districts" else "district_id")
    # The CSV copy reads back to the same rows through the declared schema.
    from stocksight.sources.tables import read_csv

    back = read_csv(spark, f"{out}/csv/products", "products")
    assert_same_rows(rows_of_spark(back), rows_of_duck(duck_for(scale_dir("odd")), "SELECT * FROM products"))


def test_refresh_keeps_complete_and_rebuilds_partial_outputs(spark):
    out = tempfile.mkdtemp(prefix="refresh-")
    first = {r["mart"]: r["n_rows"] for r in pipeline.refresh_marts(spark, scale_dir("sf0.001"), out).collect()}
    assert list(first) == list(pipeline.schemas.MARTS)
    kept = os.path.getmtime(f"{out}/alerts/_SUCCESS")
    # Simulate a run stopped while writing district_monthly: its commit marker is missing.
    os.remove(f"{out}/district_monthly/_SUCCESS")
    again = {r["mart"]: r["n_rows"] for r in pipeline.refresh_marts(spark, scale_dir("sf0.001"), out, if_missing=True).collect()}
    assert again == first
    assert os.path.exists(f"{out}/district_monthly/_SUCCESS")
    assert os.path.getmtime(f"{out}/alerts/_SUCCESS") == kept
    inventory = {r["mart"]: (r["present"], r["n_rows"], r["n_columns"]) for r in pipeline.mart_inventory(spark, out).collect()}
    assert inventory["enriched"] == (True, first["enriched"], 25)


def test_load_marts_supplies_empty_tables_for_missing_outputs(spark):
    out = tempfile.mkdtemp(prefix="partial-marts-")
    inputs = marts.Inputs(spark, scale_dir("sf0.001"))
    marts.run_clean(inputs, out)
    inventory = {r["mart"]: (r["present"], r["n_rows"], r["n_columns"]) for r in pipeline.mart_inventory(spark, out).collect()}
    assert inventory["alerts"] == (False, 0, 10)
    assert inventory["forecast_results"] == (False, 0, 6)
    assert inventory["global_kpis"] == (False, 0, 10)
    assert inventory["enriched"][0] and inventory["enriched"][1] > 0
    loaded = pipeline.load_marts_from(spark, out)
    assert loaded["alerts"].schema == pipeline.schemas.ALERTS


def test_a_failing_step_fails_the_refresh(spark, monkeypatch):
    def broken(_e):
        raise RuntimeError("district aggregation failed")

    monkeypatch.setattr(pipeline.kpis, "district_monthly", broken)
    out = tempfile.mkdtemp(prefix="refresh-fail-")
    try:
        pipeline.refresh_marts(spark, scale_dir("sf0.001"), out)
    except RuntimeError as err:
        assert "district aggregation failed" in str(err)
    else:
        raise AssertionError("the refresh should have failed")
    assert not os.path.exists(f"{out}/district_monthly/_SUCCESS")
