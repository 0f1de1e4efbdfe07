"""Jobs of the batch pipeline: enrichment, monthly marts, KPIs and alerts."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksight import schemas
from stocksight.operators import alerts as alert_ops
from stocksight.operators import kpis
from stocksight.operators import quality
from stocksight.operators.enrich import JOINED_COLUMNS
from stocksight.plans.common import Inputs
from stocksight.session import output_dir
from stocksight.sources.sinks import write_parquet

LOG = logging.getLogger(__name__)


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else output_dir(spark, name)


def _read_back(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.MARTS[name]).parquet(path)


def clean_and_enrich(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the enriched table, its validation findings and both monthly marts.

    The findings never stop the job or remove rows. Returns the enriched
    table as written.
    """
    inp = Inputs(spark, data_dir)
    out = _out(spark, out_dir, "clean")
    run_clean(inp, out)
    return _read_back(spark, f"{out}/enriched", "enriched")


def run_clean(inp: Inputs, out: str) -> DataFrame:
    """Write enriched, district_monthly and product_monthly under ``out``; report the findings.

    The validation findings (negative consumption, NULL cells, repeated keys)
    are written to ``out/validation_report`` and logged; they never stop the
    job or remove rows. They and the monthly marts are computed from the
    written enriched table: the join and derivation run once, the counts are
    exact even when tasks are retried, and a lost executor recomputes from
    storage rather than from the raw inputs.
    """
    spark = inp.spark
    write_parquet(inp.enriched, f"{out}/enriched")
    e = spark.read.schema(schemas.ENRICHED).parquet(f"{out}/enriched")
    # The enriched table keeps the 19 joined columns unchanged. The three
    # outputs read only it, so they run as concurrent Spark jobs.
    writes = [
        (quality.validation_report(e.select(*JOINED_COLUMNS)).coalesce(1), f"{out}/validation_report"),
        (kpis.district_monthly(e), f"{out}/district_monthly"),
        (kpis.product_monthly(e), f"{out}/product_monthly"),
    ]
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for done in [pool.submit(write_parquet, df, path) for df, path in writes]:
            done.result()
    findings = spark.read.parquet(f"{out}/validation_report")
    failed = [f"{r['check']}: {r['violations']}" for r in findings.filter("NOT passed").collect()]
    if failed:
        LOG.warning("validation findings: %s", "; ".join(failed))
    return findings


def district_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals per district."""
    return kpis.district_monthly(Inputs(spark, data_dir).enriched)


def product_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals per product."""
    return kpis.product_monthly(Inputs(spark, data_dir).enriched)


def category_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-month breakdown by category."""
    inp = Inputs(spark, data_dir)
    return kpis.category_kpis(inp.enriched, inp.fact)


def compute_kpi_marts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write global_kpis (one row) and category_kpis; return the global row."""
    inp = Inputs(spark, data_dir)
    out = _out(spark, out_dir, "kpis")
    write_kpi_marts(inp.enriched, inp.fact, out)
    return _read_back(spark, f"{out}/global_kpis", "global_kpis")


def write_kpi_marts(e: DataFrame, fact: DataFrame, out: str) -> None:
    """Write the one-row global KPIs and the category breakdown as two concurrent jobs."""
    writes = [(kpis.global_kpis(e, fact).coalesce(1), f"{out}/global_kpis"), (kpis.category_kpis(e, fact), f"{out}/category_kpis")]
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for done in [pool.submit(write_parquet, df, path) for df, path in writes]:
            done.result()


def category_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumption, value and stockout rate per category and month."""
    return kpis.category_monthly_trend(Inputs(spark, data_dir).enriched)


def criticality_stockout_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stockout rate per criticality class and month."""
    return kpis.criticality_stockout_trend(Inputs(spark, data_dir).enriched)


def generate_stockout_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the latest month, write the alerts table and return it, highest score first."""
    inp = Inputs(spark, data_dir)
    out = _out(spark, out_dir, "alerts")
    write_parquet(alert_ops.alerts(inp.enriched, inp.fact), f"{out}/alerts")
    return _read_back(spark, f"{out}/alerts", "alerts").orderBy(F.desc("risk_score"), "product_id", "district_id")


def current_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alerts of the latest month, without writing them."""
    inp = Inputs(spark, data_dir)
    return alert_ops.alerts(inp.enriched, inp.fact)


def latest_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score, level and reorder of every latest-month row, alerted or not."""
    inp = Inputs(spark, data_dir)
    return alert_ops.latest_risk_scores(inp.enriched, inp.fact)


def monthly_risk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per risk level in every month."""
    return alert_ops.monthly_risk_history(Inputs(spark, data_dir).enriched)


def evaluate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the alerts against the next month's stockouts, for every month."""
    return alert_ops.alert_accuracy(Inputs(spark, data_dir).fact)


def dashboard_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """High, Medium and High-and-Vital alert counts."""
    return alert_ops.alert_counts(current_alerts(spark, data_dir))


def dashboard_alerts_by_level(spark: SparkSession, data_dir: str, level: str = "All") -> DataFrame:
    """Current alerts of one level, or all of them."""
    return alert_ops.alerts_by_level(current_alerts(spark, data_dir), level)


def dashboard_urgent_actions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most urgent reorders on Vital products."""
    return alert_ops.urgent_actions(current_alerts(spark, data_dir), k)


def district_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert summary per district."""
    return alert_ops.district_alert_summary(current_alerts(spark, data_dir))


def replenishment_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommended reorder per product this month."""
    inp = Inputs(spark, data_dir)
    return alert_ops.replenishment_by_product(inp.enriched, inp.fact)
