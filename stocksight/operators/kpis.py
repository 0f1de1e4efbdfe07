"""Monthly marts and headline KPIs.

All aggregations are algebraic (sums, means, counts) or exact distinct counts,
so Spark computes them partially on the map side before the shuffle; a
product that dominates the fact collapses to one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocksight.functions.rounding import round_half_even
from stocksight.operators.enrich import latest_month, latest_rows, with_enriched


def sum_or_zero(c: str | Column) -> Column:
    """Sum skipping NULLs; 0 when every value is NULL."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def _not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


DISTRICT_MONTH_KEY = ["district_id", "name", "pop", "lat", "lon", "month"]
PRODUCT_MONTH_KEY = ["product_id", "product_name", "category", "criticality", "month"]


def district_monthly(e: DataFrame) -> DataFrame:
    """Monthly totals per district; rows with a NULL key part (unknown districts) drop.

    ``e`` joins each fact row to every entry of its district, so all entries of a district have the same products.
    """
    rows = _not_null(e, DISTRICT_MONTH_KEY)
    totals = rows.groupBy(*DISTRICT_MONTH_KEY).agg(
        sum_or_zero("consumption").alias("total_consumption"),
        sum_or_zero("consumption_value").alias("total_value"),
        F.avg("fill_rate").alias("avg_fill_rate"),
        sum_or_zero("stockout").alias("stockout_count"),
        F.avg("stockout").alias("stockout_rate"),
    )
    # Products are counted apart, as a distinct count beside the totals would shuffle whole rows, twice.
    place = ["district_id", "month"]
    products = rows.select(*place, "product_id").repartition(*place).groupBy(*place).agg(F.count_distinct("product_id").alias("n_products"))
    return totals.join(products, place).select(*totals.columns, "n_products")


def product_monthly(e: DataFrame) -> DataFrame:
    """Monthly totals per product; rows with a NULL key part (unknown products) drop."""
    return (
        _not_null(e, PRODUCT_MONTH_KEY)
        .groupBy(*PRODUCT_MONTH_KEY)
        .agg(
            sum_or_zero("consumption").alias("total_consumption"),
            sum_or_zero("consumption_value").alias("total_value"),
            F.avg("fill_rate").alias("avg_fill_rate"),
            F.avg("stockout").alias("stockout_rate"),
            sum_or_zero("stockout").alias("n_districts_stockout"),
        )
    )


def global_kpis(e: DataFrame, fact: DataFrame | None = None) -> DataFrame:
    """Latest-month headline KPIs with month-over-month change, as one row.

    One pass over the two months involved: the latest month and the calendar
    month before it are selected by a scalar subquery, then conditional
    aggregates split them.
    """
    source = e if fact is None else fact
    latest = latest_month(source)
    prev = F.add_months(latest, -1)
    two = e.filter(F.col("month").isin(latest, prev))
    is_latest = F.col("month") == latest
    is_prev = F.col("month") == prev
    out = F.col("stockout") == 1
    row = two.agg(
        F.sum(F.when(is_latest, F.col("consumption"))).alias("_cons"),
        F.sum(F.when(is_latest, F.col("consumption_value"))).alias("_value"),
        F.avg(F.when(is_latest, F.col("fill_rate"))).alias("_fill"),
        F.avg(F.when(is_latest, F.col("stockout"))).alias("_so"),
        F.count_distinct(F.when(is_latest & out, F.col("product_id"))).alias("products_in_stockout"),
        F.count_distinct(F.when(is_latest & out, F.col("district_id"))).alias("districts_affected"),
        F.count_if(is_latest & out & (F.col("criticality") == "Vital")).alias("critical_stockouts"),
        F.count_if(is_prev).alias("_n_prev"),
        F.sum(F.when(is_prev, F.col("consumption"))).alias("_prev_cons"),
        F.avg(F.when(is_prev, F.col("stockout"))).alias("_prev_so"),
    )
    has_prev = F.col("_n_prev") > 0
    return row.select(
        F.date_format(latest, "yyyy-MM").alias("report_month"),
        F.coalesce(F.col("_cons"), F.lit(0)).cast("long").alias("total_consumption"),
        F.coalesce(F.col("_value"), F.lit(0)).cast("long").alias("total_value_fcfa"),
        round_half_even("_fill", 3).alias("overall_fill_rate"),
        round_half_even("_so", 3).alias("overall_stockout_rate"),
        F.col("products_in_stockout").cast("long"),
        F.col("districts_affected").cast("long"),
        F.col("critical_stockouts").cast("long"),
        F.when(has_prev, round_half_even(F.try_divide(F.col("_cons"), F.nullif("_prev_cons", F.lit(0))) - 1, 3))
        .cast("double")
        .alias("consumption_mom_change"),
        F.when(has_prev, round_half_even(F.col("_so") - F.col("_prev_so"), 3)).cast("double").alias("stockout_mom_change"),
    )


def category_kpis(e: DataFrame, fact: DataFrame | None = None) -> DataFrame:
    """Latest-month breakdown by category, highest value first."""
    rows = latest_rows(e, fact).filter(F.col("category").isNotNull())
    return (
        rows.groupBy("category")
        .agg(
            sum_or_zero("consumption").alias("total_consumption"),
            sum_or_zero("consumption_value").alias("total_value"),
            F.avg("fill_rate").alias("avg_fill_rate"),
            F.avg("stockout").alias("stockout_rate"),
            F.count_distinct("product_id").alias("n_products"),
        )
        .orderBy(F.desc("total_value"), "category")
    )


def category_monthly_trend(e: DataFrame) -> DataFrame:
    """Consumption, value and stockout rate per category and month."""
    return (
        _not_null(e, ["category", "month"])
        .groupBy("category", "month")
        .agg(
            sum_or_zero("consumption").alias("total_consumption"),
            sum_or_zero("consumption_value").alias("total_value"),
            F.avg("stockout").alias("stockout_rate"),
            F.count_distinct("product_id").alias("n_products"),
        )
        .orderBy("category", "month")
    )


def criticality_stockout_trend(e: DataFrame) -> DataFrame:
    """Stockout rows and rate per criticality class and month (NULL class kept)."""
    return (
        e.filter(F.col("month").isNotNull())
        .groupBy("criticality", "month")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("stockout") == 1).alias("stockout_rows"),
            F.avg("stockout").alias("stockout_rate"),
        )
        .orderBy(F.asc_nulls_first("criticality"), "month")
    )


DISTRICT_MONTHLY_SQL = with_enriched("""
SELECT district_id, name, pop, lat, lon, month,
       CAST(coalesce(sum(consumption), 0) AS BIGINT) AS total_consumption,
       CAST(coalesce(sum(consumption_value), 0) AS BIGINT) AS total_value,
       avg(fill_rate) AS avg_fill_rate,
       CAST(coalesce(sum(stockout), 0) AS BIGINT) AS stockout_count,
       avg(stockout) AS stockout_rate,
       count(DISTINCT product_id) AS n_products
FROM e
WHERE district_id IS NOT NULL AND name IS NOT NULL AND pop IS NOT NULL
  AND lat IS NOT NULL AND lon IS NOT NULL AND month IS NOT NULL
GROUP BY district_id, name, pop, lat, lon, month""")

PRODUCT_MONTHLY_SELECT = """
SELECT product_id, product_name, category, criticality, month,
       CAST(coalesce(sum(consumption), 0) AS BIGINT) AS total_consumption,
       CAST(coalesce(sum(consumption_value), 0) AS BIGINT) AS total_value,
       avg(fill_rate) AS avg_fill_rate,
       avg(stockout) AS stockout_rate,
       CAST(coalesce(sum(stockout), 0) AS BIGINT) AS n_districts_stockout
FROM e
WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL
  AND criticality IS NOT NULL AND month IS NOT NULL
GROUP BY product_id, product_name, category, criticality, month"""
PRODUCT_MONTHLY_SQL = with_enriched(PRODUCT_MONTHLY_SELECT)

GLOBAL_KPIS_SQL = with_enriched("""
, bounds AS (SELECT max(month) AS m, CAST(max(month) - INTERVAL 1 MONTH AS DATE) AS p FROM e),
agg AS (
  SELECT
    sum(consumption) FILTER (WHERE month = b.m) AS cons,
    sum(consumption_value) FILTER (WHERE month = b.m) AS val,
    avg(fill_rate) FILTER (WHERE month = b.m) AS fill,
    avg(stockout) FILTER (WHERE month = b.m) AS so,
    count(DISTINCT product_id) FILTER (WHERE month = b.m AND stockout = 1) AS pis,
    count(DISTINCT district_id) FILTER (WHERE month = b.m AND stockout = 1) AS da,
    count(*) FILTER (WHERE month = b.m AND stockout = 1 AND criticality = 'Vital') AS crit,
    count(*) FILTER (WHERE month = b.p) AS n_prev,
    sum(consumption) FILTER (WHERE month = b.p) AS prev_cons,
    avg(stockout) FILTER (WHERE month = b.p) AS prev_so
  FROM e, bounds b
)
SELECT strftime(b.m, '%Y-%m') AS report_month,
       CAST(coalesce(cons, 0) AS BIGINT) AS total_consumption,
       CAST(coalesce(val, 0) AS BIGINT) AS total_value_fcfa,
       round_even(fill * 1000, 0) / 1000 AS overall_fill_rate,
       round_even(so * 1000, 0) / 1000 AS overall_stockout_rate,
       pis AS products_in_stockout, da AS districts_affected, crit AS critical_stockouts,
       CASE WHEN n_prev > 0 AND prev_cons <> 0 THEN round_even((cons / prev_cons - 1) * 1000, 0) / 1000 END
         AS consumption_mom_change,
       CASE WHEN n_prev > 0 THEN round_even((so - prev_so) * 1000, 0) / 1000 END AS stockout_mom_change
FROM agg, bounds b""")

CATEGORY_KPIS_SQL = with_enriched("""
SELECT category,
       CAST(coalesce(sum(consumption), 0) AS BIGINT) AS total_consumption,
       CAST(coalesce(sum(consumption_value), 0) AS BIGINT) AS total_value,
       avg(fill_rate) AS avg_fill_rate, avg(stockout) AS stockout_rate,
       count(DISTINCT product_id) AS n_products
FROM latest WHERE category IS NOT NULL
GROUP BY category ORDER BY total_value DESC, category""")

CATEGORY_MONTHLY_TREND_SQL = with_enriched("""
SELECT category, month,
       CAST(coalesce(sum(consumption), 0) AS BIGINT) AS total_consumption,
       CAST(coalesce(sum(consumption_value), 0) AS BIGINT) AS total_value,
       avg(stockout) AS stockout_rate,
       count(DISTINCT product_id) AS n_products
FROM e WHERE category IS NOT NULL AND month IS NOT NULL
GROUP BY category, month ORDER BY category, month""")

CRITICALITY_STOCKOUT_TREND_SQL = with_enriched("""
SELECT criticality, month, count(*) AS n_rows,
       count(*) FILTER (WHERE stockout = 1) AS stockout_rows,
       avg(stockout) AS stockout_rate
FROM e WHERE month IS NOT NULL
GROUP BY criticality, month ORDER BY criticality NULLS FIRST, month""")
