"""Declared-schema reads: conforming CSV text and partial sources."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from stocksight import schemas
from stocksight.sources.tables import conform, read_csv, read_parquet


def test_csv_values_convert_or_become_null(spark):
    folder = tempfile.mkdtemp(prefix="csv-in-")
    # Made-up rows for the test: a clean one, one with text that does not
    # convert, one with an empty measure and one with a decimal-looking count.
    with open(os.path.join(folder, "fact.csv"), "w", encoding="utf-8") as fh:
        fh.write("product_id,district_id,month,consumption,stock_beginning,orders_received,stock_end,stockout,rainfall_mm\n")
        fh.write("MED-000001,DS-0000001,2024-01-01,10,5,5,0,1,12.5\n")
        fh.write("MED-000002,DS-0000001,not a date,ten,5,5,0,yes,wet\n")
        fh.write("MED-000003,DS-0000002,2024-02-01,,5,5,0,0,\n")
        fh.write("MED-000004 ,DS-0000002,2024-03-01,12.0,0,0,0,1,3\n")
    rows = {r["product_id"]: r for r in read_csv(spark, folder, "consumption_monthly").collect()}
    assert rows["MED-000001"]["month"] == dt.date(2024, 1, 1) and rows["MED-000001"]["consumption"] == 10
    bad = rows["MED-000002"]
    assert bad["month"] is None and bad["consumption"] is None and bad["stockout"] is None and bad["rainfall_mm"] is None
    assert rows["MED-000003"]["consumption"] is None
    # Ids are kept exactly as written, trailing blank included.
    assert rows["MED-000004 "]["consumption"] == 12


def test_omitted_measures_default_to_zero_and_others_to_null(spark):
    partial = spark.createDataFrame(
        [("MED-000001", "DS-0000001", dt.date(2024, 1, 1), 7, None)],
        "product_id string, district_id string, month date, consumption int, stock_end bigint",
    )
    out = conform(partial, "consumption_monthly")
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in schemas.FACT]
    r = out.first()
    assert r["consumption"] == 7
    assert (r["stock_beginning"], r["orders_received"], r["stockout"]) == (0, 0, 0)
    assert r["stock_end"] is None
    assert r["rainfall_mm"] is None


def test_boolean_stockout_and_narrow_types_conform(spark):
    src = spark.createDataFrame(
        [("P", "D", dt.date(2024, 1, 1), 1, 2, 3, 0, True, 1.5)],
        "product_id string, district_id string, month date, consumption int, stock_beginning int, "
        "orders_received int, stock_end int, stockout boolean, rainfall_mm float",
    )
    r = conform(src, "consumption_monthly").first()
    assert r["stockout"] == 1 and r["consumption"] == 1 and abs(r["rainfall_mm"] - 1.5) < 1e-9


def test_files_of_different_integer_widths(spark, tmp_path):
    """A 32-bit, a 64-bit and a fractional column read as one; a file without the column has NULLs."""
    month = "DATE '2025-01-01' AS month"
    for name, columns in {
        "a": f"'P' AS product_id, {month}, CAST(id AS INT) AS consumption",
        "b": f"'P' AS product_id, {month}, id + 10 AS consumption",
        "c": f"'P' AS product_id, {month}, CAST(id + 20.5 * (id % 2) AS DOUBLE) AS consumption",
        "d": f"'P' AS product_id, {month}",
    }.items():
        spark.range(2).selectExpr(*columns.split(", ")).coalesce(1).write.parquet(f"{tmp_path}/{name}")
    folder = tmp_path / "mixed"
    folder.mkdir()
    for part in tmp_path.glob("[a-d]/part-*.parquet"):
        os.link(part, folder / f"{part.parent.name}.parquet")
    got = read_parquet(spark, str(folder), "consumption_monthly")
    assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in schemas.FACT]
    values = [r["consumption"] for r in got.collect()]
    assert sorted(v for v in values if v is not None) == [0, 0, 1, 10, 11]
    assert values.count(None) == 3
    assert {r["orders_received"] for r in got.collect()} == {0}
