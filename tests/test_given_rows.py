"""Results worked out by hand on a few made-up rows, and inputs that arrive as folders of files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stocksight import schemas
from stocksight.operators.slices import SliceSpec
from stocksight.plans import dashboard, pipeline
from stocksight.plans import reports as report_jobs
from stocksight.sources import sinks, tables

LAST, BEFORE = dt.date(2024, 2, 1), dt.date(2024, 1, 1)


@pytest.fixture(scope="module")
def folder(spark, scratch_dir):
    """Two known products and districts; a repeated district id, an unknown product and an older month."""
    path = f"{scratch_dir}/given"
    products = [("P1", "Alpha", "A", 10, 1, 1, "Vital"), ("P2", "Beta", "B", 5, 1, 1, "Essentiel")]
    districts = [("D1", "North", 100, 0.0, 0.0), ("D2", "South", 200, 0.0, 0.0), ("D2", "South", 200, 0.0, 0.0)]
    facts = [
        ("P1", "D1", LAST, 30, 10, 5, 0, 1, 0.0),
        ("P2", "D1", LAST, 60, 50, 40, 30, 0, 0.0),
        ("P1", "D2", LAST, 0, 0, 0, 0, 1, 0.0),
        ("P9", "D1", LAST, 7, 7, 0, 0, 1, 0.0),
        ("P1", "D1", BEFORE, 99, 99, 0, 0, 1, 0.0),
    ]
    for name, rows in (("products", products), ("districts", districts), ("consumption_monthly", facts)):
        spark.createDataFrame(rows, schemas.INPUTS[name]).repartition(2).write.parquet(f"{path}/{name}.parquet")
    return path


def test_latest_month_report(spark, folder):
    (row,) = report_jobs.sql_kpi_report(spark, folder).collect()
    assert (row["month"], row["n_products"], row["n_districts"]) == (LAST, 2, 2)
    assert (row["total_consumption"], row["total_value_fcfa"], row["critical_stockouts"]) == (90, 600, 2)
    assert (row["avg_fill_rate"], row["stockout_rate"]) == (0.833, 0.667)


def test_district_ranking_puts_the_worst_first(spark, folder):
    rows = [tuple(r) for r in report_jobs.sql_district_ranking(spark, folder).collect()]
    # The repeated district id counts its facts twice.
    assert rows == [("South", 200, 2, 2, 1.0, 2, 0), ("North", 100, 2, 1, 0.5, 1, 600)]


def test_products_at_risk(spark, folder):
    rows = [tuple(r) for r in report_jobs.sql_products_at_risk(spark, folder).collect()]
    assert rows == [("P1", "Alpha", "Vital", "A", 2, 0.0, 30)]


def test_slice_with_an_end_only(spark, folder):
    months = dashboard.dashboard_monthly_trend(spark, folder, SliceSpec(end=BEFORE)).collect()
    assert [r["month"] for r in months] == [BEFORE]


def test_older_file_without_a_column_keeps_the_others_values(spark, folder, scratch_dir):
    path = f"{scratch_dir}/mixed.parquet"
    fact = tables.read_input(spark, folder, "consumption_monthly")
    fact.where(F.col("month") == BEFORE).drop("stock_end").write.parquet(path)
    fact.where(F.col("month") == LAST).write.mode("append").parquet(path)
    assert tables.read_parquet(spark, path, "consumption_monthly").agg(F.sum("stock_end")).first()[0] == 30


def test_csv_keeps_line_breaks_and_quotes_and_drops_fractions(spark, scratch_dir):
    path = f"{scratch_dir}/names.csv"
    rows = [("P1", 'a "b"\nc', "A", "12.7"), ("P2", "d", "A", " 12.0")]
    sinks.write_csv(spark.createDataFrame(rows, "product_id string, product_name string, category string, unit_cost_fcfa string"), path)
    read = {r["product_id"]: r for r in tables.read_csv(spark, path, "products").collect()}
    assert (read["P1"]["product_name"], read["P1"]["unit_cost_fcfa"], read["P2"]["unit_cost_fcfa"]) == ('a "b"\nc', None, 12)


def test_loading_marts_from_a_folder_builds_nothing(spark, folder, scratch_dir):
    found = pipeline.load_marts(spark, folder, f"{scratch_dir}/no-marts").collect()
    assert len(found) == 7 and not any(r["present"] for r in found)
