"""The current submission of every key, with state that ends with the key's deadline.

Districts may report a month until a limit after its start. Spark's state store holds the
latest submission so far of each key. Once the stream's clock, the latest submission time seen,
has passed the deadline, the watermark drops the state, so that memory follows the months
still open, not all months ever reported. The rows of expired keys stay in the table.

The watermark follows one event time, which is part of the state's key. For a report, that is
the start of its month. A second row for each report, a tick, has its submission time. Ticks
of a day share one state. A report from before its month must not set the clock forward, so
its event time is its submission day. Such reports have states of their own, which reading
the table joins with the rest of their key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocksight.session import output_dir
from stocksight.streaming.reports_stream import (
    KEY,
    LATEST_COLUMNS,
    LATEST_SCHEMA,
    MEASURES,
    STAMP,
    _run_to_end,
    _WINNERS_SQL,
    greatest_rows,
    read_log,
    report_source,
    run_stream,
)

LIMIT_DAYS = 365
# Submissions may be this much out of order. It also covers the distance of any time zone to UTC.
SLACK_DAYS = 1
TABLE_SCHEMA = T.StructType([*LATEST_SCHEMA.fields, T.StructField("event_day", T.DateType())])


def on_time(reports: DataFrame, limit_days: int = LIMIT_DAYS) -> DataFrame:
    """The reports submitted at most ``limit_days`` after midnight at the start of their month."""
    deadline = F.col("month").cast("timestamp_ntz") + F.expr(f"INTERVAL '{limit_days}' DAY")
    return reports.where(F.col("submitted_at") <= deadline)


def latest_with_expiry(reports: DataFrame, limit_days: int = LIMIT_DAYS) -> DataFrame:
    """Per changed key and event day of a stream: the latest on-time submission and their number."""
    submitted = F.to_date("submitted_at")
    report = F.struct(F.least("month", submitted).alias("event_day"), F.lit(False).alias("tick"))
    tick = F.struct(submitted.alias("event_day"), F.lit(True).alias("tick"))
    rows = on_time(reports, limit_days).withColumn("row", F.explode(F.array(report, tick)))
    rows = rows.select(
        F.col("row.event_day").cast("timestamp").alias("event_time"),
        *[F.when(~F.col("row.tick"), F.col(c)).alias(c) for c in KEY],
        *STAMP,
        *MEASURES,
        "row.tick",
    )
    latest = (
        rows.withWatermark("event_time", f"{limit_days + 2 * SLACK_DAYS} days")
        .groupBy("event_time", *KEY)
        .agg(F.max(F.struct(*STAMP, *MEASURES)).alias("w"), F.count("*").alias("n_submissions"), F.bool_and("tick").alias("tick"))
    )
    # Ticks are told by an aggregate, as Spark would move a test of the key ahead of the watermark.
    return latest.where("NOT tick").select(
        *KEY,
        *[F.col(f"w.{c}").alias(c) for c in MEASURES],
        "w.report_id",
        "w.submitted_at",
        "n_submissions",
        F.to_date("event_time").alias("event_day"),
    )


def read_on_time_reports(spark: SparkSession, table: str) -> DataFrame:
    """The current row of every key, with all its on-time submissions counted."""
    # One shuffle by key serves both steps.
    rows = read_log(spark, table, TABLE_SCHEMA).repartition(*KEY)
    parts = greatest_rows(rows, [*KEY, "event_day"], ["n_submissions"])
    latest = parts.groupBy(*KEY).agg(F.max(F.struct(*STAMP, *MEASURES)).alias("w"), F.sum("n_submissions").alias("n_submissions"))
    return latest.select(*KEY, "w.*", "n_submissions").select(*LATEST_COLUMNS)


def run_latest_with_expiry(reports: DataFrame, table: str, checkpoint: str, limit_days: int = LIMIT_DAYS):
    """Append the changed keys of every batch to ``table`` until the input ends; returns the finished query."""
    query = run_stream(latest_with_expiry(reports, limit_days), table, checkpoint, "update")
    _run_to_end(query)
    return query


def stream_latest_reports_with_lateness(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, limit_days: int = LIMIT_DAYS
) -> DataFrame:
    """Keep the latest on-time submission of every key as reports stream in; return the current table."""
    out = out_dir.rstrip("/") if out_dir else output_dir(spark, "on-time-reports")
    run_latest_with_expiry(report_source(spark, data_dir), f"{out}/latest_reports", f"{out}/_checkpoint", limit_days)
    return read_on_time_reports(spark, f"{out}/latest_reports")


ON_TIME_REPORTS_SQL = f"""
WITH stock_reports AS (
  SELECT * FROM stock_reports WHERE submitted_at <= CAST(month AS TIMESTAMP) + INTERVAL {LIMIT_DAYS} DAY)
SELECT product_id, district_id, month, consumption, stock_beginning, orders_received, stock_end, stockout,
       rainfall_mm, report_id, submitted_at, n_submissions FROM ({_WINNERS_SQL})"""
