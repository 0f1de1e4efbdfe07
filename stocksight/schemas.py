"""Declared schemas of the inputs and of the seven output tables."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, DT = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PRODUCTS = _struct(
    ("product_id", S),
    ("product_name", S),
    ("category", S),
    ("unit_cost_fcfa", L),
    ("lead_time_days", I),
    ("shelf_life_months", I),
    ("criticality", S),
)

DISTRICTS = _struct(("district_id", S), ("name", S), ("pop", L), ("lat", D), ("lon", D))

FACT_MEASURES = ("consumption", "stock_beginning", "orders_received", "stock_end")

FACT = _struct(
    ("product_id", S),
    ("district_id", S),
    ("month", DT),
    ("consumption", L),
    ("stock_beginning", L),
    ("orders_received", L),
    ("stock_end", L),
    ("stockout", I),
    ("rainfall_mm", D),
)

FACT_COLUMNS = [f.name for f in FACT.fields]
FACT_KEY = ["product_id", "district_id", "month"]

STOCK_REPORTS = _struct(
    ("report_id", L),
    *[(f.name, f.dataType) for f in FACT.fields],
    ("submitted_at", T.TimestampNTZType()),
    ("source", S),
)

INPUTS = {
    "products": PRODUCTS,
    "districts": DISTRICTS,
    "consumption_monthly": FACT,
    "stock_reports": STOCK_REPORTS,
}

# Columns that default to 0 when a source omits them entirely; a NULL that is
# present stays NULL.
DEFAULT_ZERO = {"consumption_monthly": (*FACT_MEASURES, "stockout")}

ENRICHED = _struct(
    *[(f.name, f.dataType) for f in FACT.fields],
    *[(f.name, f.dataType) for f in PRODUCTS.fields[1:]],
    *[(f.name, f.dataType) for f in DISTRICTS.fields[1:]],
    ("year", I),
    ("month_num", I),
    ("quarter", I),
    ("fill_rate", D),
    ("days_of_stock", D),
    ("consumption_value", L),
)

DISTRICT_MONTHLY = _struct(
    ("district_id", S),
    ("name", S),
    ("pop", L),
    ("lat", D),
    ("lon", D),
    ("month", DT),
    ("total_consumption", L),
    ("total_value", L),
    ("avg_fill_rate", D),
    ("stockout_count", L),
    ("stockout_rate", D),
    ("n_products", L),
)

PRODUCT_MONTHLY = _struct(
    ("product_id", S),
    ("product_name", S),
    ("category", S),
    ("criticality", S),
    ("month", DT),
    ("total_consumption", L),
    ("total_value", L),
    ("avg_fill_rate", D),
    ("stockout_rate", D),
    ("n_districts_stockout", L),
)

GLOBAL_KPIS = _struct(
    ("report_month", S),
    ("total_consumption", L),
    ("total_value_fcfa", L),
    ("overall_fill_rate", D),
    ("overall_stockout_rate", D),
    ("products_in_stockout", L),
    ("districts_affected", L),
    ("critical_stockouts", L),
    ("consumption_mom_change", D),
    ("stockout_mom_change", D),
)

CATEGORY_KPIS = _struct(
    ("category", S),
    ("total_consumption", L),
    ("total_value", L),
    ("avg_fill_rate", D),
    ("stockout_rate", D),
    ("n_products", L),
)

FORECAST_RESULTS = _struct(
    ("product_id", S),
    ("product_name", S),
    ("mape_model", D),
    ("mape_naive", D),
    ("improvement", D),
    ("next_month_forecast", L),
)

ALERTS = _struct(
    ("product_id", S),
    ("product_name", S),
    ("district_id", S),
    ("district_name", S),
    ("criticality", S),
    ("current_stock", L),
    ("days_of_stock", D),
    ("risk_score", I),
    ("risk_level", S),
    ("recommended_order", L),
)

# The seven outputs, in the order a full refresh writes them.
MARTS = {
    "enriched": ENRICHED,
    "district_monthly": DISTRICT_MONTHLY,
    "product_monthly": PRODUCT_MONTHLY,
    "global_kpis": GLOBAL_KPIS,
    "category_kpis": CATEGORY_KPIS,
    "forecast_results": FORECAST_RESULTS,
    "alerts": ALERTS,
}
