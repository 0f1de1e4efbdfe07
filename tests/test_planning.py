"""Order plans follow from their own forecasts, and backtests see only what was known."""

from __future__ import annotations

import math
from datetime import date

import pytest

from stocksight import schemas
from stocksight.operators import known
from stocksight.plans import forecasting
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck_for, scale_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backtest_as_known_matches_duckdb(spark, scale):
    folder = scale_dir(scale)
    got = rows_of_spark(forecasting.backtest_as_known(spark, folder))
    assert_same_rows(got, rows_of_duck(duck_for(folder), known.KNOWN_BACKTEST_SQL), rel=1e-7)


def demand(forecasts, days):
    return sum(f * min(max(days - 30 * k, 0), 30) / 30 for k, f in enumerate(forecasts))
