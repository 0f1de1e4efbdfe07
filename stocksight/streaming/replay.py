"""Watermarked monthly totals over past reports, replayed in submission order.

A file stream may read a whole table as one micro-batch, in which no report can
arrive late. So the table is laid out once, as one folder of several files per
submission year, and the folders are streamed oldest first, one per micro-batch.
The watermarked aggregation then closes months and discards reports that come too
late, as it would have done at the time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksight.session import output_dir
from stocksight.sources.tables import read_input
from stocksight.streaming.reports_stream import (
    LATENESS,
    TOTALS_SCHEMA,
    greatest_rows,
    read_log,
    report_source,
    run_monthly_totals,
)

YEAR = "submission_year"
NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


def lay_out_by_year(spark: SparkSession, data_dir: str, landing: str) -> list[str]:
    """Write the reports partitioned by submission year, every task a file for each; returns the folders in time order.

    Reports without a submission time come first, as year 0.
    """
    reports = read_input(spark, data_dir, "stock_reports").withColumn(YEAR, F.coalesce(F.year("submitted_at"), F.lit(0)))
    reports.repartition(spark.sparkContext.defaultParallelism).write.partitionBy(YEAR).parquet(landing)
    years = spark.read.parquet(landing).select(YEAR).distinct().orderBy(YEAR).collect()
    return [f"{landing}/{YEAR}={r[YEAR]}" for r in years]


def replay_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals of the whole report table, without the reports that came after their month had closed."""
    root = output_dir(spark, "monthly-totals")
    table, checkpoint = f"{root}/monthly_totals", f"{root}/_checkpoint"
    # Each year resumes the same query. Empty batches in between would move the watermark on before the next year.
    # As patterns, the paths let a resumed query also read the folder of its last batch.
    before = spark.conf.get(NO_DATA_BATCHES)
    spark.conf.set(NO_DATA_BATCHES, "false")
    try:
        for folder in lay_out_by_year(spark, data_dir, f"{root}/landing"):
            run_monthly_totals(spark, report_source(spark, source_dir=f"{folder}*"), table, checkpoint, LATENESS)
    finally:
        spark.conf.set(NO_DATA_BATCHES, before)
    return greatest_rows(read_log(spark, table, TOTALS_SCHEMA), ["month"], ["n_reports"]).orderBy("month")
