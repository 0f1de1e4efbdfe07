"""Jobs of the stand-alone SQL reports and the alternative report set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocksight.operators import reports
from stocksight.plans.common import Inputs


def sql_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-month KPI report over facts of known products."""
    inp = Inputs(spark, data_dir)
    return reports.sql_kpi_report(inp.fact, inp.products)


def sql_district_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-month district ranking by stockout rate."""
    inp = Inputs(spark, data_dir)
    return reports.sql_district_ranking(inp.fact, inp.products, inp.districts)


def sql_yoy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trend with the level twelve months earlier."""
    inp = Inputs(spark, data_dir)
    return reports.yoy_trend(inp.fact, inp.products)


def sql_products_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-month products with stockouts, Vital first."""
    inp = Inputs(spark, data_dir)
    return reports.sql_products_at_risk(inp.fact, inp.products)


def r_district_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """District-month KPI table."""
    return reports.district_kpi(Inputs(spark, data_dir).enriched)


def r_product_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-month stockouts, days of stock, fill rate and consumption per product."""
    inp = Inputs(spark, data_dir)
    return reports.product_snapshot(inp.enriched, inp.fact)


def r_product_risk_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten riskiest products this month by aggregate score."""
    inp = Inputs(spark, data_dir)
    return reports.product_risk_report(inp.enriched, inp.fact, k)


def r_yearly_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumption by year and category."""
    return reports.yearly_by_category(Inputs(spark, data_dir).enriched)


def r_category_year_pivot(spark: SparkSession, data_dir: str, years: tuple[int, ...] = reports.DEFAULT_YEARS) -> DataFrame:
    """Consumption by category, one column per year."""
    return reports.category_year_pivot(Inputs(spark, data_dir).enriched, years)
