"""Approximate aggregates: distinct counts by sketch and quantiles by summary.

Both are mergeable partial aggregates, so they shuffle one small sketch per
group and task rather than the values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksight.operators.enrich import latest_rows, with_enriched

# HLL sketch size: 2**14 buckets, about 0.8% standard error; small groups are
# held as exact coupon lists inside the sketch.
HLL_LG_K = 14
# Quantile summary accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_products_per_district_month(fact: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Rows and estimated distinct products per (district_id, month)."""
    rows = fact.filter(F.col("district_id").isNotNull() & F.col("month").isNotNull())
    return rows.groupBy("district_id", "month").agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("product_id", lg_k)).alias("approx_products"),
    )


def approx_days_of_stock_quantiles(e: DataFrame, fact: DataFrame | None = None, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of days of stock per category this month."""
    rows = latest_rows(e, fact).filter(F.col("category").isNotNull() & F.col("days_of_stock").isNotNull())
    q = F.percentile_approx("days_of_stock", [0.5, 0.9], accuracy)
    return (
        rows.groupBy("category")
        .agg(F.count("*").alias("n_values"), q.alias("_q"))
        .select("category", "n_values", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


# Exact counterparts, for checking the estimates.
EXACT_PRODUCTS_PER_DISTRICT_MONTH_SQL = """
SELECT district_id, month, count(*) AS n_rows, count(DISTINCT product_id) AS approx_products
FROM consumption_monthly WHERE district_id IS NOT NULL AND month IS NOT NULL
GROUP BY district_id, month"""

EXACT_DAYS_OF_STOCK_QUANTILES_SQL = with_enriched("""
SELECT category, count(*) AS n_values,
       quantile_disc(days_of_stock, 0.5) AS p50, quantile_disc(days_of_stock, 0.9) AS p90
FROM latest WHERE category IS NOT NULL AND days_of_stock IS NOT NULL GROUP BY category""")
