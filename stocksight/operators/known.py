"""Forecasts judged on figures as they were known at the time.

Reports arrive late and are corrected later, so a backtest on today's figures flatters a
forecast. Here, each forecast sees only the submissions that came before its month began.

A submission can be used from the first month that begins after it, but not before the month
after its own. Ordered by that date, the latest usable month and its latest
submission are a running maximum. One pass over a pair's submissions thus serves all
of its forecasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocksight.operators.features import PAIR_SERIES

STAMP = ["submitted_at", "report_id"]


def known_backtest(reports: DataFrame) -> DataFrame:
    """Per product: errors of the previous-month forecast on figures known at the time, and on final ones.

    A case is a month of a product-district with a final consumption other than 0 and a known earlier
    month. ``n_corrected`` counts the cases whose forecast was changed by later submissions.
    """
    counted = reports.where("consumption IS NOT NULL").select(*PAIR_SERIES, "month", *STAMP, "consumption")
    usable = F.add_months(F.trunc(F.to_date("submitted_at"), "month"), 1)
    latest = F.max(F.struct("month", *STAMP, "consumption"))
    events = (
        counted.withColumn("at", F.greatest(usable, F.add_months("month", 1)))
        .groupBy(*PAIR_SERIES, "at")
        .agg(latest.alias("known"))
        .select(*PAIR_SERIES, "at", "known", F.lit(None).cast("long").alias("y"))
    )
    finals = counted.groupBy(*PAIR_SERIES, "month").agg(F.max(F.struct(*STAMP, "consumption"))["consumption"].alias("y"))
    nothing = F.lit(None).cast(events.schema["known"].dataType)
    cases = finals.where("y != 0").select(*PAIR_SERIES, F.col("month").alias("at"), nothing.alias("known"), "y")
    # Submissions of a date come before the case of that month.
    order = Window.partitionBy(*PAIR_SERIES).orderBy("at", F.col("y").isNotNull())
    seen = events.unionByName(cases).withColumn("known", F.max("known").over(order))
    known = seen.where("y IS NOT NULL AND known IS NOT NULL").select(
        *PAIR_SERIES, "y", F.col("known.month").alias("month"), F.col("known.consumption").alias("forecast")
    )
    both = known.join(finals.withColumnRenamed("y", "corrected"), [*PAIR_SERIES, "month"])
    size = F.abs("y")
    return both.groupBy("product_id").agg(
        F.count("*").alias("n_cases"),
        F.count_if(F.col("forecast") != F.col("corrected")).alias("n_corrected"),
        F.avg(F.abs(F.col("y") - F.col("forecast")) / size).alias("mape_known"),
        F.avg(F.abs(F.col("y") - F.col("corrected")) / size).alias("mape_corrected"),
    )


KNOWN_BACKTEST_SQL = """
WITH r AS (SELECT * FROM stock_reports WHERE consumption IS NOT NULL),
finals AS (SELECT product_id, district_id, month, arg_max(consumption, (submitted_at, report_id)) AS y
           FROM r GROUP BY ALL),
cases AS (
  SELECT f.product_id, f.district_id, f.month, any_value(f.y) AS y,
         max((r.month, r.submitted_at, r.report_id, r.consumption)) AS k
  FROM finals f JOIN r ON r.product_id = f.product_id AND r.district_id = f.district_id
                      AND r.month < f.month AND r.submitted_at < CAST(f.month AS TIMESTAMP)
  WHERE f.y <> 0 GROUP BY ALL)
SELECT c.product_id, count(*) AS n_cases, count(*) FILTER (c.k[4] <> p.y) AS n_corrected,
       avg(abs(c.y - c.k[4]) / abs(c.y)) AS mape_known, avg(abs(c.y - p.y) / abs(c.y)) AS mape_corrected
FROM cases c JOIN finals p ON p.product_id = c.product_id AND p.district_id = c.district_id AND p.month = c.k[1]
GROUP BY c.product_id"""
