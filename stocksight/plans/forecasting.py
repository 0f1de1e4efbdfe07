"""Jobs of the demand forecasting backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocksight import schemas
from stocksight.operators import features as feat
from stocksight.operators import forecast, known, kpis, nowcast
from stocksight.plans.common import Inputs
from stocksight.session import output_dir
from stocksight.sources.sinks import write_parquet


def _pm(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.product_monthly(Inputs(spark, data_dir).enriched)


def top_products_by_consumption(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k products of largest all-time consumption."""
    return feat.top_products(_pm(spark, data_dir), k)


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag, rolling and calendar features of every product series."""
    return feat.forecast_features(_pm(spark, data_dir))


def _product_split(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = feat.product_feature_rows(_pm(spark, data_dir))
    return feat.holdout_split(rows, feat.PRODUCT_SERIES, feat.PRODUCT_ORDER)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test marks of every eligible product's feature rows."""
    return _product_split(spark, data_dir).select("product_id", "month", "split")


def naive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous-month forecast error on every eligible product's holdout."""
    return feat.naive_backtest(_product_split(spark, data_dir), feat.PRODUCT_SERIES, "total_consumption")


def forecast_demand_backtest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Backtest the 20 largest products; write forecast_results ordered by model error."""
    results = forecast.product_backtest(_pm(spark, data_dir), top_k=20)
    out = out_dir.rstrip("/") if out_dir else output_dir(spark, "forecast")
    write_parquet(results.orderBy("mape_model", "product_id").coalesce(1), f"{out}/forecast_results")
    return spark.read.schema(schemas.FORECAST_RESULTS).parquet(f"{out}/forecast_results").orderBy("mape_model", "product_id")


def forecast_all_products_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest every eligible product."""
    return forecast.product_backtest(_pm(spark, data_dir), top_k=None)


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the top-20 backtest."""
    return forecast.forecast_summary(forecast.product_backtest(_pm(spark, data_dir), top_k=20))


def dashboard_forecast_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline error reduction of the top-20 backtest."""
    return forecast.forecast_headline(forecast.product_backtest(_pm(spark, data_dir), top_k=20))


def forecast_next_month(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast every product's demand for the month after its last; write and return the table."""
    out = out_dir.rstrip("/") if out_dir else output_dir(spark, "next-month")
    forecasts = forecast.next_month_by_product(_pm(spark, data_dir))
    write_parquet(forecasts, f"{out}/next_month_forecasts")
    return spark.read.schema(forecasts.schema).parquet(f"{out}/next_month_forecasts")


def forecast_stockouts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Warn where stock covers at most seven days of forecast demand; write and return the table."""
    out = out_dir.rstrip("/") if out_dir else output_dir(spark, "stockout-warnings")
    warnings = forecast.stockout_warnings(Inputs(spark, data_dir).fact)
    write_parquet(warnings, f"{out}/stockout_warnings")
    return spark.read.schema(warnings.schema).parquet(f"{out}/stockout_warnings")


def series_features_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of every product-district series."""
    return feat.series_features_by_district(Inputs(spark, data_dir).fact)


def naive_backtest_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous-month forecast error per product-district series."""
    rows = feat.series_features_by_district(Inputs(spark, data_dir).fact)
    split = feat.holdout_split(rows, feat.PAIR_SERIES, feat.PAIR_ORDER)
    return feat.naive_backtest(split, feat.PAIR_SERIES, "y")


def forecast_by_district_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One boosted model per product-district series, all in parallel."""
    return forecast.district_backtest(Inputs(spark, data_dir).fact)



def backtest_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the previous-month forecast on figures as known at the time, against corrected ones."""
    return known.known_backtest(Inputs(spark, data_dir).reports)


def nowcast_consumption(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Estimate the final consumption of months whose reports are still coming in; write and return the estimates."""
    out = out_dir.rstrip("/") if out_dir else output_dir(spark, "nowcast")
    estimates = nowcast.nowcast_consumption(Inputs(spark, data_dir).reports)
    write_parquet(estimates, f"{out}/nowcast")
    return spark.read.schema(estimates.schema).parquet(f"{out}/nowcast")
