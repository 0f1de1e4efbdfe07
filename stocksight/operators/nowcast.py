"""Final consumption of months whose stock reports are still coming in.

Totals of a month grow for a year and more, as districts report late or correct themselves. How much older
months grew from one age to the next tells how much a young month still has to grow.

Each submission is turned into what it adds to its month's total: its figure less the one it replaces. The
total at any age is then a sum of such additions, and one pass over the reports gives the totals at all ages.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocksight.operators.known import STAMP
from stocksight.operators.series import month_index
from stocksight.sources.sinks import kept

AS_OF = date(2026, 1, 1)
KEY = ["product_id", "district_id", "month"]


def additions(reports: DataFrame, as_of: date) -> DataFrame:
    """product_id, month, age and added: units that submissions of that age, in months, added to the product's total."""
    start = F.lit(as_of)
    came = reports.where(
        F.col("consumption").isNotNull() & (F.col("month") < start) & (F.col("submitted_at") < start.cast("timestamp_ntz"))
    )
    # A submission counts from the start of the next month on.
    age = month_index(F.to_date("submitted_at")) + 1 - month_index(F.col("month"))
    latest = came.groupBy(*KEY, F.greatest(age, F.lit(1)).alias("age")).agg(F.max(F.struct(*STAMP, "consumption")).alias("latest"))
    # An early submission can't be replaced by one that came before it, so the latest so far is a running maximum.
    order = Window.partitionBy(*KEY).orderBy("age")
    now = F.max("latest").over(order)["consumption"]
    before = F.max("latest").over(order.rowsBetween(Window.unboundedPreceding, -1))["consumption"]
    added = latest.select("product_id", "month", "age", (now - F.coalesce(before, F.lit(0))).alias("added"))
    return added.groupBy("product_id", "month", "age").agg(F.sum("added").cast("long").alias("added"))


def growth_by_age(added: DataFrame, months_old: Column) -> DataFrame:
    """months_old and growth: by how much months of that age will grow until they are as old as the oldest.

    The tables here hold at most one row for each month and age. NULL where no earlier month had reports at some age.
    """
    by_month = added.groupBy("month", "age").agg(F.sum("added").alias("added")).withColumn("months_old", months_old)
    # An addition of age k is part of the totals of age k and more, up to the age that its month has reached.
    ages = F.filter(F.sequence(F.greatest(F.col("age") - 1, F.lit(1)), F.col("months_old")), lambda a: a < F.col("months_old"))
    totals = by_month.withColumn("at", F.explode(ages)).groupBy("at").agg(
        F.sum(F.when(F.col("at") >= F.col("age"), F.col("added")).otherwise(0)).alias("total"), F.sum("added").alias("next_total")
    )
    every = by_month.agg(F.max("months_old").alias("oldest")).select(F.explode(F.sequence(F.lit(1), F.col("oldest"))).alias("at"), "oldest")
    step = F.when(F.col("at") == F.col("oldest"), 1.0).when(F.col("total") != 0, F.col("next_total") / F.col("total"))
    later = Window.orderBy(F.desc("at"))
    steps = every.join(totals, "at", "left").withColumn("step", step)
    whole = F.count_if(F.col("step").isNull()).over(later) == 0
    return steps.select(F.col("at").alias("months_old"), F.when(whole, F.product("step").over(later)).alias("growth"))


def nowcast_consumption(reports: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Per product and month before ``as_of`` (the first of a month): units reported by then, growth to come, and their product.

    Later submissions change nothing. Of several submissions of a product, district and month, the latest counts.
    """
    months_old = month_index(F.lit(as_of)) - month_index(F.col("month"))
    added = kept(additions(reports, as_of), "report-additions")
    reported = added.groupBy("product_id", "month").agg(F.sum("added").cast("long").alias("reported"))
    return (
        reported.withColumn("months_old", months_old)
        .join(growth_by_age(added, months_old), "months_old")
        .select("product_id", "month", "reported", "growth", (F.col("reported") * F.col("growth")).alias("estimate"))
    )


NOWCAST_SQL = f"""
WITH r AS (
  SELECT * FROM stock_reports
  WHERE consumption IS NOT NULL AND submitted_at < TIMESTAMP '{AS_OF}' AND month < DATE '{AS_OF}'),
months AS (SELECT DISTINCT month, datediff('month', month, DATE '{AS_OF}') AS age FROM r),
ages AS (SELECT unnest(generate_series(1, (SELECT max(age) FROM months))) AS a),
latest AS (
  SELECT product_id, district_id, r.month, a, arg_max(consumption, (submitted_at, report_id)) AS c
  FROM r JOIN months m ON m.month = r.month JOIN ages ON a <= m.age AND submitted_at < r.month + to_months(CAST(a AS INTEGER))
  GROUP BY ALL),
known AS (SELECT month, a, sum(c) AS k FROM latest GROUP BY ALL),
steps AS (
  SELECT ages.a, sum(n.k) / nullif(sum(k.k), 0) AS g
  FROM ages JOIN months m ON m.age > ages.a
  LEFT JOIN known k ON k.month = m.month AND k.a = ages.a LEFT JOIN known n ON n.month = m.month AND n.a = ages.a + 1
  GROUP BY ages.a),
growth AS (
  SELECT month, CASE WHEN count(s.a) = count(g) THEN coalesce(product(g), 1.0) END AS growth
  FROM months m LEFT JOIN steps s ON s.a >= m.age GROUP BY month)
SELECT l.product_id, l.month, CAST(sum(c) AS BIGINT) AS reported, any_value(growth) AS growth, sum(c) * any_value(growth) AS estimate
FROM latest l JOIN months m ON m.month = l.month AND l.a = m.age JOIN growth g ON g.month = l.month
GROUP BY l.product_id, l.month"""
