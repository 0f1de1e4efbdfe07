"""Jobs of the data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksight.operators import approx, quality, repairs, series
from stocksight.plans.common import Inputs
from stocksight.session import output_dir
from stocksight.sources.sinks import write_parquet


def _tables(inp: Inputs) -> dict[str, DataFrame]:
    return {"products": inp.products, "districts": inp.districts, "consumption_monthly": inp.fact}


def check_negative_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least consumption and negative rows of the joined facts."""
    return quality.check_negative_consumption(Inputs(spark, data_dir).joined)


def count_missing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL cells per column of the joined facts."""
    return quality.count_missing_cells(Inputs(spark, data_dir).joined)


def count_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows beyond the first per key."""
    return quality.count_duplicate_keys(Inputs(spark, data_dir).joined)


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three cleaning checks."""
    return quality.validation_report(Inputs(spark, data_dir).joined)


def check_column_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """NOT NULL, length and domain violations of the three inputs."""
    return quality.check_column_constraints(_tables(Inputs(spark, data_dir)))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and repeated primary keys of the three inputs."""
    return quality.check_primary_keys(_tables(Inputs(spark, data_dir)))


def find_orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts naming unknown products or districts."""
    inp = Inputs(spark, data_dir)
    return quality.find_orphan_facts(inp.fact, inp.products, inp.districts)


def stock_balance_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts disagreeing with the monthly stock balance."""
    return quality.stock_balance_mismatches(Inputs(spark, data_dir).fact)


def quality_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data quality per reporting district."""
    inp = Inputs(spark, data_dir)
    return quality.quality_by_district(inp.fact, inp.products)


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting completeness of each product-district series."""
    return series.series_gaps(Inputs(spark, data_dir).fact)


def load_fact_with_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the facts that meet the table's constraints, and apart from them the others with their reasons.

    Returns all rows with their verdict, as written.
    """
    inp = Inputs(spark, data_dir)
    out = out_dir.rstrip("/") if out_dir else output_dir(spark, "checked-fact")
    checked = quality.constraint_reasons(inp.fact, inp.products, inp.districts).persist()
    try:
        write_parquet(checked.filter("accepted").drop("accepted", "reasons"), f"{out}/consumption_monthly")
        write_parquet(checked.filter("NOT accepted").drop("accepted"), f"{out}/quarantine")
    finally:
        checked.unpersist()
    accepted = spark.read.schema(inp.fact.schema).parquet(f"{out}/consumption_monthly").withColumns(
        {"accepted": F.lit(True), "reasons": F.array().cast("array<string>")}
    )
    rejected = spark.read.schema(checked.drop("accepted").schema).parquet(f"{out}/quarantine")
    return accepted.unionByName(rejected.withColumn("accepted", F.lit(False)))


def repair_unknown_ids(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Match the fact's unknown ids to the master tables, and write the fact with those repaired that have one nearest id.

    Returns the matches, as written.
    """
    inp = Inputs(spark, data_dir)
    out = out_dir.rstrip("/") if out_dir else output_dir(spark, "repaired-fact")
    matches = repairs.match_unknown_ids(inp.fact, inp.products, inp.districts)
    write_parquet(matches, f"{out}/id_repairs")
    written = spark.read.schema(matches.schema).parquet(f"{out}/id_repairs")
    write_parquet(repairs.repaired_fact(inp.fact, written), f"{out}/consumption_monthly")
    return written


def stockout_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current and longest stockout runs per product-district series."""
    return series.stockout_streaks(Inputs(spark, data_dir).fact)


def district_yoy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly consumption per district with year-over-year growth."""
    return series.district_yoy_trend(Inputs(spark, data_dir).fact)


def report_delay_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late each district submits its stock reports."""
    return series.report_delay_by_district(Inputs(spark, data_dir).reports)


def approx_products_per_district_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct products per district and month."""
    return approx.approx_products_per_district_month(Inputs(spark, data_dir).fact)


def approx_days_of_stock_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of days of stock per category this month."""
    inp = Inputs(spark, data_dir)
    return approx.approx_days_of_stock_quantiles(inp.enriched, inp.fact)
