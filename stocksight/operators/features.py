"""Forecast features, the holdout split and the naive backtest.

A series is one product's (or one product-district pair's) monthly rows in
order. Offsets count rows, not calendar months, so a missing month shifts
them. All feature windows share one partitioning and ordering, so Spark sorts
each series once; series hold at most a few dozen rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocksight.operators.spread import spread_by

LAGS = (1, 2, 3, 6, 12)
ROLLING = (3, 6)
FEATURES = [
    *[f"lag_{k}" for k in LAGS],
    *[f"roll_mean_{w}" for w in ROLLING],
    *[f"roll_std_{w}" for w in ROLLING],
    "month_num",
    "quarter",
]
TEST_ROWS = 6
MIN_FEATURE_ROWS = 12
# Floor of the denominator of an absolute percentage error.
APE_FLOOR = 2.220446049250313e-16

PRODUCT_SERIES = ["product_id"]
PRODUCT_ORDER = ["month", "product_name", "category", "criticality"]
PAIR_SERIES = ["product_id", "district_id"]
PAIR_ORDER = ["month"]


def add_series_features(df: DataFrame, series: list[str], order: list[str], value: str) -> DataFrame:
    """Lags, trailing means and sample deviations of ``value`` plus calendar parts.

    A trailing statistic over w rows is NULL until w earlier values exist.
    """
    w = Window.partitionBy(*series).orderBy(*order)
    cols: dict[str, Column] = {f"lag_{k}": F.lag(value, k).over(w) for k in LAGS}
    for width in ROLLING:
        frame = w.rowsBetween(-width, -1)
        full = F.count(value).over(frame) == width
        cols[f"roll_mean_{width}"] = F.when(full, F.avg(value).over(frame))
        cols[f"roll_std_{width}"] = F.when(full, F.stddev_samp(value).over(frame))
    cols["month_num"] = F.month("month").cast("int")
    cols["quarter"] = F.quarter("month").cast("int")
    return df.withColumns(cols)


def _complete(df: DataFrame, cols: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def product_feature_rows(pm: DataFrame) -> DataFrame:
    """Feature rows of every product series, keeping the series-order columns."""
    feats = add_series_features(pm, PRODUCT_SERIES, PRODUCT_ORDER, "total_consumption")
    return _complete(feats, [*pm.columns, *FEATURES])


def forecast_features(pm: DataFrame) -> DataFrame:
    """Feature rows of every product's monthly consumption series."""
    return product_feature_rows(pm).select("product_id", "month", "total_consumption", *FEATURES)


def pair_series(fact: DataFrame) -> DataFrame:
    """Monthly consumption y per (product_id, district_id); repeated rows add."""
    rows = _complete(fact, ["product_id", "district_id", "month", "consumption"])
    # Few keys repeat, so grouping before the shuffle would only fill memory. Windows over pairs reuse this shuffle.
    rows = spread_by(rows.select(*PAIR_SERIES, "month", "consumption"), PAIR_SERIES, fact)
    return rows.groupBy(*PAIR_SERIES, "month").agg(F.sum("consumption").cast("long").alias("y"))


def district_feature_rows(series_rows: DataFrame) -> DataFrame:
    """Feature rows of product-district series given their monthly values ``y``."""
    feats = add_series_features(series_rows, PAIR_SERIES, PAIR_ORDER, "y")
    return _complete(feats, FEATURES).select(*PAIR_SERIES, "month", "y", *FEATURES)


def series_features_by_district(fact: DataFrame) -> DataFrame:
    """Feature rows of every product-district consumption series."""
    return district_feature_rows(pair_series(fact))


def holdout_split(
    feats: DataFrame,
    series: list[str],
    order: list[str],
    n_test: int = TEST_ROWS,
    min_rows: int = MIN_FEATURE_ROWS,
) -> DataFrame:
    """Keep series with at least ``min_rows`` rows; mark their last ``n_test`` rows 'test'.

    Adds ``seq``, the row's position in its series (1 = first).
    """
    w = Window.partitionBy(*series).orderBy(*order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = feats.withColumn("seq", F.row_number().over(w)).withColumn("_n", F.count("*").over(whole))
    return (
        marked.filter(F.col("_n") >= min_rows)
        .withColumn("split", F.when(F.col("seq") > F.col("_n") - n_test, "test").otherwise("train"))
        .drop("_n")
    )


def with_next_month(series_rows: DataFrame, series: list[str], order: list[str], value: str) -> DataFrame:
    """Complete feature rows of every series, split 'train', and one row for the month after its last, split 'test'.

    The further row has the features that a row of that month would have; its
    ``value`` is 0. Series with fewer than ``MIN_FEATURE_ROWS`` feature rows are
    left out. Adds ``seq``, the row's position in its series.
    """
    w = Window.partitionBy(*series).orderBy(*order)
    whole = Window.partitionBy(*series)
    ends = series_rows.withColumn("_last", F.lead(F.lit(True)).over(w).isNull())
    both = ends.withColumn("_next", F.explode(F.when(F.col("_last"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))))
    rows = both.withColumn("month", F.when(F.col("_next"), F.add_months("month", 1)).otherwise(F.col("month")))
    feats = add_series_features(rows, series, ["_next", *order], value)
    complete = F.lit(True)
    for c in [*series_rows.columns, *FEATURES]:
        complete = complete & F.col(c).isNotNull()
    return (
        feats.withColumn("_complete", complete & ~F.col("_next"))
        .withColumn("_n", F.count_if("_complete").over(whole))
        .filter((F.col("_n") >= MIN_FEATURE_ROWS) & (F.col("_complete") | F.col("_next")))
        .withColumn("seq", F.row_number().over(Window.partitionBy(*series).orderBy("_next", *order)))
        .withColumn("split", F.when(F.col("_next"), "test").otherwise("train"))
        .withColumn(value, F.when(F.col("_next"), F.lit(0)).otherwise(F.col(value)).cast("long"))
        .drop("_last", "_next", "_complete", "_n")
    )


def restrict_to_top(pm: DataFrame, top: DataFrame) -> DataFrame:
    """Rows of the products listed in ``top`` (a k-row table, so broadcasting it is bounded)."""
    return pm.join(F.broadcast(top.select("product_id")), on="product_id", how="left_semi")


def ape(actual: Column, predicted: Column) -> Column:
    """Absolute percentage error with a floored denominator, as a fraction."""
    return F.abs(actual - predicted) / F.greatest(F.abs(actual), F.lit(APE_FLOOR))


def naive_backtest(split_rows: DataFrame, series: list[str], target: str) -> DataFrame:
    """Per series: training rows and the mean error of forecasting each test row by lag_1."""
    test = F.col("split") == "test"
    return split_rows.groupBy(*series).agg(
        F.count_if(~test).alias("n_train"),
        F.avg(F.when(test, ape(F.col(target).cast("double"), F.col("lag_1").cast("double")))).alias("mape_naive"),
    )


def top_products(pm: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products of largest all-time consumption, ties to the lower id; ranked 1..k."""
    totals = pm.groupBy("product_id").agg(F.sum("total_consumption").cast("long").alias("total_consumption"))
    top = totals.orderBy(F.desc("total_consumption"), "product_id").limit(k)
    # The ranking window runs over at most k rows.
    return top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("total_consumption"), "product_id")).cast("int")
    )


def _feature_sql(source: str, series: str, order: str, value: str) -> str:
    lags = ", ".join(f"lag({value}, {k}) OVER w AS lag_{k}" for k in LAGS)
    rolls = ", ".join(
        f"CASE WHEN count({value}) OVER w{n} = {n} THEN avg({value}) OVER w{n} END AS roll_mean_{n}, "
        f"CASE WHEN count({value}) OVER w{n} = {n} THEN stddev_samp({value}) OVER w{n} END AS roll_std_{n}"
        for n in ROLLING
    )
    frames = ", ".join(f"w{n} AS (w ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)" for n in ROLLING)
    return (
        f"SELECT *, {lags}, {rolls}, CAST(month(month) AS INTEGER) AS month_num, "
        f"CAST(quarter(month) AS INTEGER) AS quarter FROM {source} "
        f"WINDOW w AS (PARTITION BY {series} ORDER BY {order}), {frames}"
    )


_NOT_NULL_FEATURES = " AND ".join(f"{c} IS NOT NULL" for c in FEATURES)
_FEATURE_LIST = ", ".join(FEATURES)


def _product_features_sql(pm_sql: str) -> str:
    return f"""pm AS ({pm_sql}),
pf AS ({_feature_sql('pm', 'product_id', 'month, product_name, category, criticality', 'total_consumption')}),
feats AS (SELECT * FROM pf WHERE {_NOT_NULL_FEATURES} AND avg_fill_rate IS NOT NULL AND stockout_rate IS NOT NULL),
split AS (
  SELECT *, CASE WHEN seq > n - 6 THEN 'test' ELSE 'train' END AS split FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY month, product_name, category, criticality) AS seq,
           count(*) OVER (PARTITION BY product_id) AS n FROM feats) WHERE n >= 12)"""


_PAIR_FEATURES_SQL = f"""ps AS (
  SELECT product_id, district_id, month, CAST(sum(consumption) AS BIGINT) AS y FROM consumption_monthly
  WHERE product_id IS NOT NULL AND district_id IS NOT NULL AND month IS NOT NULL AND consumption IS NOT NULL
  GROUP BY product_id, district_id, month),
pf AS ({_feature_sql('ps', 'product_id, district_id', 'month', 'y')}),
feats AS (SELECT * FROM pf WHERE {_NOT_NULL_FEATURES}),
split AS (
  SELECT *, CASE WHEN seq > n - 6 THEN 'test' ELSE 'train' END AS split FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, district_id ORDER BY month) AS seq,
           count(*) OVER (PARTITION BY product_id, district_id) AS n FROM feats) WHERE n >= 12)"""


def _naive_sql(series: str, target: str) -> str:
    return (
        f"SELECT {series}, count(*) FILTER (WHERE split = 'train') AS n_train, "
        f"avg(CASE WHEN split = 'test' THEN abs({target} - lag_1) / greatest(abs({target}), 2.220446049250313e-16) END) "
        f"AS mape_naive FROM split GROUP BY {series}"
    )


def product_feature_statements(pm_sql: str, e_prefix: str) -> dict[str, str]:
    """DuckDB statements for the product feature jobs, given the product_monthly statement."""
    head = f"{e_prefix}, {_product_features_sql(pm_sql)}\n"
    return {
        "forecast_features": head + f"SELECT product_id, month, total_consumption, {_FEATURE_LIST} FROM feats",
        "holdout_split": head + "SELECT product_id, month, split FROM split",
        "naive_backtest": head + _naive_sql("product_id", "total_consumption"),
        "top_products_by_consumption": (
            f"{e_prefix}, pm AS ({pm_sql}), t AS (SELECT product_id, CAST(sum(total_consumption) AS BIGINT) AS total_consumption "
            "FROM pm GROUP BY product_id ORDER BY total_consumption DESC, product_id LIMIT 20)\n"
            "SELECT product_id, total_consumption, CAST(row_number() OVER (ORDER BY total_consumption DESC, product_id) "
            "AS INTEGER) AS rank FROM t"
        ),
    }


SERIES_FEATURES_BY_DISTRICT_SQL = (
    f"WITH {_PAIR_FEATURES_SQL}\nSELECT product_id, district_id, month, y, {_FEATURE_LIST} FROM feats"
)
NAIVE_BACKTEST_BY_DISTRICT_SQL = f"WITH {_PAIR_FEATURES_SQL}\n" + _naive_sql("product_id, district_id", "y")


def _product_statements() -> dict[str, str]:
    from stocksight.operators.enrich import with_enriched
    from stocksight.operators.kpis import PRODUCT_MONTHLY_SELECT

    return product_feature_statements(PRODUCT_MONTHLY_SELECT, with_enriched("").rstrip())


_PRODUCT_STATEMENTS = _product_statements()
FORECAST_FEATURES_SQL = _PRODUCT_STATEMENTS["forecast_features"]
HOLDOUT_SPLIT_SQL = _PRODUCT_STATEMENTS["holdout_split"]
NAIVE_BACKTEST_SQL = _PRODUCT_STATEMENTS["naive_backtest"]
TOP_PRODUCTS_SQL = _PRODUCT_STATEMENTS["top_products_by_consumption"]
