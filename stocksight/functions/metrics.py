"""Row-level stock metrics: the monthly stock balance, fill rate, days of stock and value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stocksight.functions.rounding import round_half_even


def expected_stock_end() -> Column:
    """Closing stock from the month's balance, floored at zero.

    NULL when any operand is NULL. Stock does not carry over between months.
    """
    balance = F.col("stock_beginning") + F.col("orders_received") - F.col("consumption")
    return F.when(balance.isNotNull(), F.greatest(F.lit(0).cast("long"), balance))


def expected_stockout(stock_end: Column | None = None) -> Column:
    """1 when the balanced closing stock is 0, else 0; NULL with a NULL balance."""
    se = expected_stock_end() if stock_end is None else stock_end
    return F.when(se.isNull(), F.lit(None)).when(se == 0, F.lit(1)).otherwise(F.lit(0)).cast("int")


def fill_rate() -> Column:
    """Share of demand served: ``min(1, (stock_beginning + orders_received) / consumption)``.

    1.0 when consumption is not positive (including NULL); NULL when there is
    demand but a stock input is missing. ``least`` skips NULLs, hence the guard.
    """
    supply = F.col("stock_beginning") + F.col("orders_received")
    c = F.col("consumption")
    return (
        F.when(c > 0, F.when(supply.isNotNull(), F.least(F.lit(1.0), supply / c)))
        .otherwise(F.lit(1.0))
        .cast("double")
    )


def raw_days_of_stock() -> Column:
    """Days the closing stock lasts at this month's daily demand, unrounded."""
    c = F.col("consumption")
    return F.when(c > 0, F.col("stock_end") / (c / F.lit(30.0))).cast("double")


def days_of_stock() -> Column:
    """Days of stock rounded half to even to one decimal; NULL without demand."""
    return round_half_even(raw_days_of_stock(), 1)


def consumption_value() -> Column:
    """Value of the month's consumption in FCFA."""
    return (F.col("consumption") * F.col("unit_cost_fcfa")).cast("long")
