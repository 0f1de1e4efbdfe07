"""Report slices: the options offered to report users and the views of a slice.

A slice is the enriched rows whose district name and category are in chosen
lists and whose month lies in an inclusive range. The default slice is the
first five district names (by their smallest district id), all categories and
the whole month range. Its predicates are plain column filters, so they reach
the fact scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocksight.functions import labels
from stocksight.operators.enrich import with_enriched
from stocksight.operators.kpis import sum_or_zero

DEFAULT_DISTRICTS = 5


def default_district_names(e: DataFrame, n: int = DEFAULT_DISTRICTS) -> DataFrame:
    """The ``n`` district names whose least district id is smallest (ties by name).

    A top-n over one row per name: each task keeps its best ``n`` and only
    those are merged, so no task sees all names.
    """
    names = e.filter(F.col("name").isNotNull()).groupBy("name").agg(F.min("district_id").alias("first_id"))
    return names.orderBy(F.asc_nulls_last("first_id"), "name").limit(n)


def filter_options(e: DataFrame, n_default: int = DEFAULT_DISTRICTS) -> DataFrame:
    """Slice options with their defaults: district names, categories, first and last month.

    One scan of E feeds a grouping-sets aggregation (per name, per category,
    and overall); each kind of option is read from its grouping set, and the
    aggregated rows are shuffled once and reused by every branch.
    """
    sets = e.groupingSets([["name"], ["category"], []], "name", "category").agg(
        F.grouping_id().alias("_set"),
        F.min("district_id").alias("first_id"),
        F.min("month").alias("lo"),
        F.max("month").alias("hi"),
    )
    # grouping_id: 1 = per name, 2 = per category, 3 = overall.
    names = sets.filter((F.col("_set") == 1) & F.col("name").isNotNull()).select("name", "first_id")
    defaults = (
        names.orderBy(F.asc_nulls_last("first_id"), "name").limit(n_default).select("name", F.lit(True).alias("_default"))
    )
    district_rows = names.join(defaults, on="name", how="left").select(
        F.lit("district").alias("option_type"),
        F.col("name").alias("value"),
        F.coalesce(F.col("_default"), F.lit(False)).alias("is_default"),
    )
    category_rows = sets.filter((F.col("_set") == 2) & F.col("category").isNotNull()).select(
        F.lit("category").alias("option_type"), F.col("category").alias("value"), F.lit(True).alias("is_default")
    )
    month_rows = (
        sets.filter(F.col("_set") == 3)
        .select(
            F.inline(
                F.array(
                    F.struct(
                        F.lit("first_month").alias("option_type"),
                        F.date_format("lo", "yyyy-MM-dd").alias("value"),
                        F.lit(True).alias("is_default"),
                    ),
                    F.struct(
                        F.lit("last_month").alias("option_type"),
                        F.date_format("hi", "yyyy-MM-dd").alias("value"),
                        F.lit(True).alias("is_default"),
                    ),
                )
            )
        )
        .filter(F.col("value").isNotNull())
    )
    return district_rows.unionByName(category_rows).unionByName(month_rows)


@dataclass(frozen=True)
class SliceSpec:
    """A report slice. ``None`` means the default for that dimension; an empty list selects nothing.

    ``start`` without ``end`` is that one month; ``end`` without ``start`` is everything up to it.
    """

    districts: tuple[str, ...] | None = None
    categories: tuple[str, ...] | None = None
    start: date | str | None = None
    end: date | str | None = None


def slice_facts(e: DataFrame, spec: SliceSpec = SliceSpec()) -> DataFrame:
    """Enriched rows in the slice; NULL names, categories and months are never selected."""
    rows = e.filter(F.col("name").isNotNull() & F.col("category").isNotNull() & F.col("month").isNotNull())
    if spec.districts is None:
        # The five default names form a bounded (n-row) side of the semi-join.
        rows = rows.join(F.broadcast(default_district_names(e).select("name")), on="name", how="left_semi")
    else:
        rows = rows.filter(F.col("name").isin(*spec.districts) if spec.districts else F.lit(False))
    if spec.categories is not None:
        rows = rows.filter(F.col("category").isin(*spec.categories) if spec.categories else F.lit(False))
    if spec.start is not None:
        rows = rows.filter(F.col("month") >= F.lit(spec.start).cast("date"))
    end = spec.end if spec.end is not None else spec.start
    if end is not None:
        rows = rows.filter(F.col("month") <= F.lit(end).cast("date"))
    return rows


def monthly_trend(slice_df: DataFrame) -> DataFrame:
    """Consumption and stockout rate per month of a slice."""
    return (
        slice_df.groupBy("month")
        .agg(sum_or_zero("consumption").alias("consumption"), F.avg("stockout").alias("stockout_rate"))
        .orderBy("month")
    )


def district_stockout_rate(slice_df: DataFrame) -> DataFrame:
    """Mean stockout per district name (districts sharing a name merge), lowest first."""
    return (
        slice_df.groupBy("name")
        .agg(F.avg("stockout").alias("stockout_rate"))
        .orderBy(F.asc_nulls_last("stockout_rate"), "name")
    )


def category_breakdown(slice_df: DataFrame) -> DataFrame:
    """Consumption, value, stockout rate and value share per category, by value.

    The share divides by a total over the per-category rows, a table bounded by
    the number of categories.
    """
    per_cat = slice_df.groupBy("category").agg(
        sum_or_zero("consumption").alias("total"),
        sum_or_zero("consumption_value").alias("value"),
        F.avg("stockout").alias("stockout_rate"),
    )
    everything = Window.partitionBy()
    return per_cat.withColumn(
        "value_share", F.try_divide(F.col("value"), F.nullif(F.sum("value").over(everything), F.lit(0)))
    ).orderBy(F.desc("value"), "category")


def kpi_tile_labels(kpis_row: DataFrame) -> DataFrame:
    """The headline KPIs formatted as the overview tiles show them."""
    return kpis_row.select(
        labels.thousands(F.col("total_consumption"), 0).alias("consumption"),
        F.concat(labels.signed_percent(F.col("consumption_mom_change"), 1), F.lit(" MoM")).alias("consumption_change"),
        F.concat(labels.thousands(F.col("total_value_fcfa") / F.lit(1e6), 1), F.lit("M")).alias("value"),
        labels.percent(F.col("overall_fill_rate"), 1).alias("fill_rate"),
        labels.percent(F.col("overall_stockout_rate"), 1).alias("stockout_rate"),
        labels.signed_percent(F.col("stockout_mom_change"), 1).alias("stockout_change"),
        F.col("critical_stockouts").cast("string").alias("critical"),
    )


def urgent_action_messages(actions: DataFrame) -> DataFrame:
    """One reorder message per urgent action, in the same order."""
    message = F.concat(
        F.lit("**"),
        labels.text_or_none(F.col("product_name")),
        F.lit("** — "),
        labels.text_or_none(F.col("district_name")),
        F.lit(" | Stock: "),
        labels.number_or_nan(F.col("current_stock")),
        F.lit(" | Jours restants: "),
        labels.whole_number(F.col("days_of_stock")),
        F.lit(" | Commander: **"),
        labels.number_or_nan(F.col("recommended_order")),
        F.lit(" unités**"),
    )
    return actions.select("product_id", "district_id", message.alias("message"))


_DEFAULT_SLICE_SQL = with_enriched("""
, names AS (SELECT name, min(district_id) AS first_id FROM e WHERE name IS NOT NULL GROUP BY name
            ORDER BY first_id NULLS LAST, name LIMIT 5),
s AS (SELECT * FROM e WHERE name IN (SELECT name FROM names) AND category IS NOT NULL AND month IS NOT NULL)
""")

MONTHLY_TREND_SQL = (
    _DEFAULT_SLICE_SQL
    + """SELECT month, CAST(coalesce(sum(consumption), 0) AS BIGINT) AS consumption, avg(stockout) AS stockout_rate
FROM s GROUP BY month ORDER BY month"""
)

DISTRICT_STOCKOUT_SQL = (
    _DEFAULT_SLICE_SQL
    + """SELECT name, avg(stockout) AS stockout_rate FROM s GROUP BY name ORDER BY stockout_rate NULLS LAST, name"""
)

CATEGORY_BREAKDOWN_SQL = (
    _DEFAULT_SLICE_SQL
    + """, c AS (SELECT category, CAST(coalesce(sum(consumption), 0) AS BIGINT) AS total,
              CAST(coalesce(sum(consumption_value), 0) AS BIGINT) AS value, avg(stockout) AS stockout_rate
       FROM s GROUP BY category)
SELECT category, total, value, stockout_rate, value / NULLIF(sum(value) OVER (), 0) AS value_share
FROM c ORDER BY value DESC, category"""
)

FILTER_OPTIONS_SQL = with_enriched("""
, names AS (SELECT name, min(district_id) AS first_id FROM e WHERE name IS NOT NULL GROUP BY name),
top AS (SELECT name FROM names ORDER BY first_id NULLS LAST, name LIMIT 5)
SELECT 'district' AS option_type, name AS value, name IN (SELECT name FROM top) AS is_default FROM names
UNION ALL
SELECT DISTINCT 'category', category, true FROM e WHERE category IS NOT NULL
UNION ALL
SELECT 'first_month', strftime(min(month), '%Y-%m-%d'), true FROM e HAVING min(month) IS NOT NULL
UNION ALL
SELECT 'last_month', strftime(max(month), '%Y-%m-%d'), true FROM e HAVING max(month) IS NOT NULL""")
