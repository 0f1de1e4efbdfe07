"""Estimates of months still being reported, against totals counted anew for every age."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from stocksight import schemas
from stocksight.operators import nowcast
from stocksight.plans import forecasting
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck_for, scale_dir


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_equals_sql(spark, scale):
    folder = scale_dir(scale)
    got = rows_of_spark(forecasting.nowcast_consumption(spark, folder))
    assert_same_rows(got, rows_of_duck(duck_for(folder), nowcast.NOWCAST_SQL), rel=1e-7)


def test_half_of_the_reports_come_a_month_late(spark):
    """Invented reports: each month, one district reports 100 at once and another 100 a month later."""
    rows, month = [], [date(2025, m, 1) for m in range(1, 13)] + [date(2026, m, 1) for m in range(1, 4)]
    for m in range(12):
        for district, late in (("D1", 1), ("D2", 2)):
            at = datetime(month[m + late].year, month[m + late].month, 1)
            # A submission at midnight counts from the month after.
            rows.append((len(rows), "P", district, month[m], 100, 0, 0, 0, 0, None, at, "api"))
    rows.append((99, "P", "D1", month[0], 7, 0, 0, 0, 0, None, datetime(2026, 1, 1), "api"))  # too late to count
    reports = spark.createDataFrame(rows, schemas.STOCK_REPORTS)
    got = {r.month: (r.reported, r.growth, r.estimate) for r in nowcast.nowcast_consumption(reports).collect()}
    assert got == {**{m: (200, 1.0, 200.0) for m in month[:10]}, month[10]: (100, 2.0, 200.0)}
    assert nowcast.nowcast_consumption(reports.limit(0)).count() == 0
