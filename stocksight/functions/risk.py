"""Stockout risk scores, levels and reorder quantities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stocksight.functions.rounding import round_half_even

# Weights of the row-level risk score and its low-cover horizon in days.
FILL_WEIGHT = 40.0
STOCKOUT_WEIGHT = 30.0
COVER_DAYS = 15.0
COVER_WEIGHT = 2.0
# Risk levels are right-closed bins: Low up to 30, Medium 31-60, High 61-100.
LOW_MAX = 30
MEDIUM_MAX = 60
# Scores above this trigger a reorder of two months of demand minus stock.
REORDER_SCORE = 50
ALERT_SCORE = 30


def risk_score(
    fill: Column | None = None,
    stockout: Column | None = None,
    days: Column | None = None,
) -> Column:
    """Integer 0-100 risk of a product-district row.

    ``(1 - fill_rate) * 40 + stockout * 30 + (15 - days_of_stock) * 2``, the
    last term only below 15 days (a NULL days value adds nothing), clipped to
    0..100 and rounded half to even. NULL when fill rate or stockout is NULL.
    """
    fill = F.col("fill_rate") if fill is None else fill
    stockout = F.col("stockout") if stockout is None else stockout
    days = F.col("days_of_stock") if days is None else days
    cover = F.when(days < COVER_DAYS, (F.lit(COVER_DAYS) - days) * COVER_WEIGHT).otherwise(F.lit(0.0))
    raw = (F.lit(1.0) - fill) * FILL_WEIGHT + stockout.cast("double") * STOCKOUT_WEIGHT + cover
    clipped = F.least(F.greatest(raw, F.lit(0.0)), F.lit(100.0))
    return F.when(raw.isNotNull(), round_half_even(clipped, 0).cast("int"))


def risk_level(score: Column | None = None) -> Column:
    """'Low', 'Medium' or 'High' from the score; NULL with a NULL score."""
    s = F.col("risk_score") if score is None else score
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s <= LOW_MAX, F.lit("Low"))
        .when(s <= MEDIUM_MAX, F.lit("Medium"))
        .otherwise(F.lit("High"))
    )


def recommended_order(score: Column | None = None) -> Column:
    """Units to order: ``max(0, 2 * consumption - stock_end)`` above score 50, else 0."""
    s = F.col("risk_score") if score is None else score
    need = F.lit(2) * F.col("consumption") - F.col("stock_end")
    return (
        F.when(s > REORDER_SCORE, F.when(need.isNotNull(), F.greatest(F.lit(0).cast("long"), need)))
        .otherwise(F.lit(0))
        .cast("long")
    )


def product_risk_score() -> Column:
    """Aggregate risk of a product in a month, unclipped.

    ``(1 - avg_fill_rate) * 40 + total_stockouts * 10 + (15 - avg_days) * 2``
    with the last term only below 15 days; NULL when any operand is NULL.
    """
    d = F.col("avg_days_of_stock")
    cover = F.when(d < COVER_DAYS, (F.lit(COVER_DAYS) - d) * COVER_WEIGHT).when(d >= COVER_DAYS, F.lit(0.0))
    raw = (F.lit(1.0) - F.col("avg_fill_rate")) * FILL_WEIGHT + F.col("total_stockouts").cast("double") * 10.0 + cover
    return round_half_even(raw, 0).cast("long")
