"""Joining facts to their dimensions and deriving the enriched table.

The enriched table E holds every fact row joined to every product row of the
same id and every district row of the same id (left joins: unknown ids keep
the fact row with NULL attributes; a repeated dimension id repeats the fact
row). It adds calendar parts, fill rate, days of stock and value.

No broadcast hint is forced on the dimensions: Spark broadcasts a side when
its estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` (the
product master normally is), adaptive execution converts a shuffle join to a
broadcast when the real size turns out small, and otherwise a sort-merge join
runs with skewed partitions split (a single product may hold a large share of
the fact).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocksight import schemas
from stocksight.functions import metrics

PRODUCT_ATTRS = [f.name for f in schemas.PRODUCTS.fields[1:]]
DISTRICT_ATTRS = [f.name for f in schemas.DISTRICTS.fields[1:]]
JOINED_COLUMNS = [*schemas.FACT_COLUMNS, *PRODUCT_ATTRS, *DISTRICT_ATTRS]
ENRICHED_COLUMNS = [f.name for f in schemas.ENRICHED.fields]


def with_products(df: DataFrame, products: DataFrame) -> DataFrame:
    """Left equi-join on product_id; orphans stay with NULL product columns."""
    return df.join(products, on="product_id", how="left")


def with_districts(df: DataFrame, districts: DataFrame) -> DataFrame:
    """Left equi-join on district_id; orphans stay with NULL district columns."""
    return df.join(districts, on="district_id", how="left")


def joined(fact: DataFrame, products: DataFrame, districts: DataFrame) -> DataFrame:
    """The 19 columns of the fact with both dimensions, before any derivation."""
    return with_districts(with_products(fact, products), districts).select(*JOINED_COLUMNS)


def calendar_parts(df: DataFrame) -> DataFrame:
    """Add year, month_num and quarter of ``month``."""
    m = F.col("month")
    return df.withColumns(
        {
            "year": F.year(m).cast("int"),
            "month_num": F.month(m).cast("int"),
            "quarter": F.quarter(m).cast("int"),
        }
    )


def derive_metrics(df: DataFrame) -> DataFrame:
    """Add fill_rate, days_of_stock and consumption_value."""
    return df.withColumns(
        {
            "fill_rate": metrics.fill_rate(),
            "days_of_stock": metrics.days_of_stock(),
            "consumption_value": metrics.consumption_value(),
        }
    )


def enrich(fact: DataFrame, products: DataFrame, districts: DataFrame) -> DataFrame:
    """The 25-column enriched table E."""
    return derive_metrics(calendar_parts(joined(fact, products, districts))).select(*ENRICHED_COLUMNS)


def latest_month(df: DataFrame) -> Column:
    """The greatest non-NULL month of ``df`` as a scalar subquery."""
    return df.select(F.max("month")).scalar()


def latest_rows(e: DataFrame, months_from: DataFrame | None = None) -> DataFrame:
    """Rows of the greatest month overall (not each series' own last month).

    ``months_from`` is the frame whose greatest month counts, by default ``e``
    itself; passing the bare fact keeps the subquery a single-column scan.
    The predicate is on the fact's own column, so Catalyst filters the fact
    before any join.
    """
    source = e if months_from is None else months_from
    return e.filter(F.col("month") == latest_month(source))


def latest_rows_by_join(e: DataFrame, months_from: DataFrame | None = None) -> DataFrame:
    """Rows of the greatest month, as an equi-join with the one-row greatest month.

    The month side is a global aggregate, exactly one row, so broadcasting it
    is bounded; this form lets dynamic partition pruning skip other month
    folders of a month-partitioned fact.
    """
    source = e if months_from is None else months_from
    latest = source.agg(F.max("month").alias("_latest"))
    return e.join(F.broadcast(latest), F.col("month") == F.col("_latest"), "inner").drop("_latest")


def previous_rows(e: DataFrame, months_from: DataFrame | None = None) -> DataFrame:
    """Rows of the calendar month before the latest; may be empty."""
    source = e if months_from is None else months_from
    return e.filter(F.col("month") == F.add_months(latest_month(source), -1))


# DuckDB statement of E over views named like the inputs; the other
# DuckDB statements build on it.
ENRICHED_SQL = """
SELECT c.product_id, c.district_id, c.month, c.consumption, c.stock_beginning,
       c.orders_received, c.stock_end, c.stockout, c.rainfall_mm,
       p.product_name, p.category, p.unit_cost_fcfa, p.lead_time_days,
       p.shelf_life_months, p.criticality,
       d.name, d.pop, d.lat, d.lon,
       CAST(year(c.month) AS INTEGER) AS year,
       CAST(month(c.month) AS INTEGER) AS month_num,
       CAST(quarter(c.month) AS INTEGER) AS quarter,
       CASE WHEN c.consumption > 0 THEN
            CASE WHEN c.stock_beginning + c.orders_received IS NOT NULL THEN
                 LEAST(1.0::DOUBLE, (c.stock_beginning + c.orders_received)::DOUBLE / c.consumption)
            END
            ELSE 1.0::DOUBLE END AS fill_rate,
       CASE WHEN c.consumption > 0 THEN
            round_even(c.stock_end::DOUBLE / (c.consumption::DOUBLE / 30.0::DOUBLE) * 10.0, 0) / 10.0
       END AS days_of_stock,
       c.consumption * p.unit_cost_fcfa AS consumption_value
FROM consumption_monthly c
LEFT JOIN products p ON c.product_id = p.product_id
LEFT JOIN districts d ON c.district_id = d.district_id
"""

# The latest rows of E, for reports on the current month.
LATEST_SQL = f"""
SELECT * FROM ({ENRICHED_SQL}) e
WHERE e.month = (SELECT max(month) FROM consumption_monthly)
"""


def with_enriched(select_sql: str) -> str:
    """Prefix a statement over ``e`` (and ``latest``) with the E definitions."""
    return f"WITH e AS ({ENRICHED_SQL}), latest AS (SELECT * FROM e WHERE month = (SELECT max(month) FROM e))\n{select_sql}"
