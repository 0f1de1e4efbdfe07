"""Jobs behind the report screens: slice options, slice views, KPI tiles and messages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksight import schemas
from stocksight.operators import alerts as alert_ops
from stocksight.operators import forecast, kpis, slices
from stocksight.plans.common import Inputs
from stocksight.plans.incremental import build_tables
from stocksight.session import output_dir
from stocksight.sources.sinks import kept, write_parquet
from stocksight.sources.versions import current_parts, read_parts


def dashboard_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """District names, categories and the month range offered, with defaults."""
    return slices.filter_options(Inputs(spark, data_dir).enriched)


def _slice(spark: SparkSession, data_dir: str, spec: slices.SliceSpec | None) -> DataFrame:
    return slices.slice_facts(Inputs(spark, data_dir).enriched, spec or slices.SliceSpec())


def dashboard_monthly_trend(spark: SparkSession, data_dir: str, spec: slices.SliceSpec | None = None) -> DataFrame:
    """Monthly consumption and stockout rate of a slice (default slice when none given)."""
    return slices.monthly_trend(_slice(spark, data_dir, spec))


def dashboard_district_stockout(spark: SparkSession, data_dir: str, spec: slices.SliceSpec | None = None) -> DataFrame:
    """Stockout rate per district name of a slice."""
    return slices.district_stockout_rate(_slice(spark, data_dir, spec))


def dashboard_category_breakdown(spark: SparkSession, data_dir: str, spec: slices.SliceSpec | None = None) -> DataFrame:
    """Consumption, value, stockout rate and value share per category of a slice."""
    return slices.category_breakdown(_slice(spark, data_dir, spec))


def kpi_tile_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline KPIs formatted for the overview tiles."""
    inp = Inputs(spark, data_dir)
    return slices.kpi_tile_labels(kpis.global_kpis(inp.enriched, inp.fact))


def urgent_action_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder messages for the ten most urgent actions."""
    inp = Inputs(spark, data_dir)
    return slices.urgent_action_messages(alert_ops.urgent_actions(alert_ops.alerts(inp.enriched, inp.fact)))


def dashboard_figures(tables: dict[str, DataFrame]) -> DataFrame:
    """report, item, measure and value of every figure in the default view, from the output tables by name."""
    view = kept(slices.slice_facts(tables["enriched"]), "dashboard-slice")
    everything = F.lit("all")
    reports = {
        "kpis": (tables["global_kpis"], F.col("report_month"), [c for c in tables["global_kpis"].columns if c != "report_month"]),
        "monthly_trend": (slices.monthly_trend(view), F.date_format("month", "yyyy-MM-dd"), ["consumption", "stockout_rate"]),
        "district_stockout": (slices.district_stockout_rate(view), F.col("name"), ["stockout_rate"]),
        "category_breakdown": (slices.category_breakdown(view), F.col("category"), ["total", "value", "stockout_rate", "value_share"]),
        "alerts": (alert_ops.alert_counts(tables["alerts"]), everything, ["high", "medium", "high_vital"]),
        "forecast": (forecast.forecast_summary(tables["forecast_results"]), everything, ["n_products", "mean_mape_naive"]),
    }
    figures = []
    for report, (rows, item, measures) in reports.items():
        pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
        figures.append(rows.select(F.lit(report).alias("report"), item.alias("item"), F.inline(pairs)))
    return reduce(DataFrame.unionByName, figures)


def publish_dashboard(spark: SparkSession, data_dir: str, marts_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write all figures of the default view, the urgent actions and the model's headline; return the figures.

    Everything comes from one version of the output tables in ``marts_dir``, so an update that
    runs at the same time doesn't mix into the figures. Without ``marts_dir``, the tables are built first.
    """
    if marts_dir is None:
        marts_dir = output_dir(spark, "versioned-marts")
        build_tables(Inputs(spark, data_dir), marts_dir)
    out = out_dir.rstrip("/") if out_dir else output_dir(spark, "dashboard")
    parts = current_parts(spark, marts_dir)[1]
    tables = {name: read_parts(spark, marts_dir, name, schema, parts) for name, schema in schemas.MARTS.items()}
    write_parquet(dashboard_figures(tables).coalesce(1), f"{out}/figures")
    write_parquet(alert_ops.urgent_actions(tables["alerts"]), f"{out}/urgent_actions")
    write_parquet(forecast.forecast_headline(tables["forecast_results"]), f"{out}/forecast_headline")
    return spark.read.schema(FIGURES).parquet(f"{out}/figures")


FIGURES = "report string, item string, measure string, value double"
