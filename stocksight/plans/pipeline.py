"""Pipeline jobs: raw ingest, the month layout of the fact, and the full mart refresh.

A refresh writes the seven outputs into one folder. Each output is a Parquet
folder whose ``_SUCCESS`` marker, written when its job commits, tells a
complete output from one left partial by a stopped run. Later outputs read
the earlier ones back from storage, so a lost executor recomputes from the
written tables rather than from the raw inputs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksight import schemas
from stocksight.functions import metrics
from stocksight.operators import alerts as alert_ops
from stocksight.operators import forecast, kpis, quality
from stocksight.plans.common import Inputs
from stocksight.session import output_dir
from stocksight.sources.sinks import read_by_month, write_by_month, write_csv, write_parquet
from stocksight.sources.tables import read_parquet

RAW_TABLES = ("products", "districts", "consumption_monthly")


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else output_dir(spark, name)


def stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact row with closing stock and stockout recomputed from its own month's balance."""
    fact = Inputs(spark, data_dir).fact
    return fact.withColumns({"stock_end": metrics.expected_stock_end(), "stockout": metrics.expected_stockout()}).select(
        *schemas.FACT_COLUMNS
    )


def ingest_raw_sources(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the three inputs with declared schemas, write raw Parquet and CSV copies, return the profile."""
    inp = Inputs(spark, data_dir)
    out = _out(spark, out_dir, "raw")
    frames = {"products": inp.products, "districts": inp.districts, "consumption_monthly": inp.fact}
    _run_all([(write_parquet, df, f"{out}/parquet/{name}") for name, df in frames.items()])
    raw = {name: read_parquet(spark, f"{out}/parquet/{name}", name) for name in frames}
    _run_all([(write_csv, df, f"{out}/csv/{name}") for name, df in raw.items()])
    return quality.ingest_profile(raw["products"], raw["districts"], raw["consumption_monthly"])


def _run_all(calls: list[tuple]) -> None:
    """Run independent writes as concurrent Spark jobs; the first failure propagates."""
    with ThreadPoolExecutor(max_workers=max(len(calls), 1)) as pool:
        for done in [pool.submit(fn, *args) for fn, *args in calls]:
            done.result()


def write_fact_by_month(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the fact partitioned by month, ordered by district; return the table read back."""
    out = _out(spark, out_dir, "fact-by-month")
    write_by_month(Inputs(spark, data_dir).fact, f"{out}/consumption_monthly")
    return read_by_month(spark, f"{out}/consumption_monthly")


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds an output whose write job committed."""
    try:
        spark.read.text(f"{path}/_SUCCESS")
        return True
    except AnalysisException:
        return False


def refresh(inp: Inputs, out: str, if_missing: bool = False, concurrency: int = 4) -> list[tuple[str, str]]:
    """Build the seven outputs under ``out`` in dependency order.

    The enriched table is written first; the outputs built from it are then
    submitted as concurrent Spark jobs (the forecast follows product_monthly,
    which it reads). With ``if_missing``, an output that exists complete is
    kept as it is; an output without its commit marker is rebuilt. Any
    failure fails the refresh.
    """
    spark = inp.spark
    paths = {name: f"{out}/{name}" for name in schemas.MARTS}

    def build(name: str, make) -> None:
        if if_missing and is_complete(spark, paths[name]):
            return
        write_parquet(make(), paths[name])

    def read(name: str) -> DataFrame:
        return spark.read.schema(schemas.MARTS[name]).parquet(paths[name])

    def product_marts() -> None:
        build("product_monthly", lambda: kpis.product_monthly(read("enriched")))
        build(
            "forecast_results",
            lambda: forecast.product_backtest(read("product_monthly"), top_k=20)
            .orderBy("mape_model", "product_id")
            .coalesce(1),
        )

    build("enriched", lambda: inp.enriched)
    steps = [
        lambda: build("district_monthly", lambda: kpis.district_monthly(read("enriched"))),
        product_marts,
        lambda: build("global_kpis", lambda: kpis.global_kpis(read("enriched")).coalesce(1)),
        lambda: build("category_kpis", lambda: kpis.category_kpis(read("enriched"))),
        lambda: build("alerts", lambda: alert_ops.alerts(read("enriched"))),
    ]
    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        for done in [pool.submit(step) for step in steps]:
            done.result()
    return list(paths.items())


def mart_counts(spark: SparkSession, out: str) -> DataFrame:
    """(mart, n_rows, n_columns) of the outputs under ``out``, in refresh order."""
    parts = [
        spark.read.schema(schema)
        .parquet(f"{out}/{name}")
        .agg(F.count("*").alias("n_rows"))
        .select(F.lit(name).alias("mart"), "n_rows", F.lit(len(schema.fields)).alias("n_columns"))
        for name, schema in schemas.MARTS.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def refresh_marts(spark: SparkSession, data_dir: str, out_dir: str | None = None, if_missing: bool = False) -> DataFrame:
    """Write all seven outputs (keeping complete ones when ``if_missing``); return their counts."""
    out = _out(spark, out_dir, "marts")
    refresh(Inputs(spark, data_dir), out, if_missing)
    return mart_counts(spark, out)


def load_marts_from(spark: SparkSession, marts_dir: str) -> dict[str, DataFrame]:
    """The seven outputs with their declared schemas; a missing one is an empty typed table."""
    loaded = {}
    for name, schema in schemas.MARTS.items():
        path = f"{marts_dir.rstrip('/')}/{name}"
        loaded[name] = (
            spark.read.schema(schema).parquet(path) if is_complete(spark, path) else spark.createDataFrame([], schema)
        )
    return loaded


def mart_inventory(spark: SparkSession, marts_dir: str) -> DataFrame:
    """(mart, present, n_rows, n_columns) for each of the seven outputs."""
    parts = []
    for name, df in load_marts_from(spark, marts_dir).items():
        present = is_complete(spark, f"{marts_dir.rstrip('/')}/{name}")
        parts.append(
            df.agg(F.count("*").alias("n_rows")).select(
                F.lit(name).alias("mart"),
                F.lit(present).alias("present"),
                "n_rows",
                F.lit(len(schemas.MARTS[name].fields)).alias("n_columns"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def load_marts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the outputs in ``out_dir`` for reporting and list what was found; without a folder, build them first."""
    out = _out(spark, out_dir, "marts")
    if out_dir is None:
        refresh(Inputs(spark, data_dir), out)
    return mart_inventory(spark, out)


STOCK_LEDGER_SQL = """
SELECT product_id, district_id, month, consumption, stock_beginning, orders_received,
       CASE WHEN stock_beginning + orders_received - consumption IS NOT NULL
            THEN GREATEST(0, stock_beginning + orders_received - consumption) END AS stock_end,
       CAST(CASE WHEN stock_beginning + orders_received - consumption IS NULL THEN NULL
                 WHEN GREATEST(0, stock_beginning + orders_received - consumption) = 0 THEN 1 ELSE 0 END AS INTEGER)
         AS stockout,
       rainfall_mm
FROM consumption_monthly"""

FACT_ROWS_SQL = "SELECT * FROM consumption_monthly"

INGEST_PROFILE_SQL = """
SELECT (SELECT count(*) FROM products) AS n_products, (SELECT count(*) FROM districts) AS n_districts,
       count(*) AS n_facts, avg(stockout) AS stockout_mean, min(month) AS first_month, max(month) AS last_month
FROM consumption_monthly"""
