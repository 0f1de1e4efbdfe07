"""Writers. Every write replaces older content at its path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocksight.session import output_dir


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """A CSV exchange copy with a header row; leading and trailing blanks are kept as data."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_by_month(fact: DataFrame, path: str) -> None:
    """Lay out the fact partitioned by month, rows ordered by district within a month.

    Month lookups then prune to one folder, and district lookups inside a month
    skip files and row groups through Parquet min/max statistics. A range
    shuffle on (month, district_id) spreads a large month over many writer
    tasks, each holding a contiguous run of districts, so no task receives a
    whole month and the files of a month cover disjoint district ranges.
    """
    (
        fact.repartitionByRange("month", "district_id")
        .sortWithinPartitions("month", "district_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("month")
        .parquet(path)
    )


def read_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Read a month-partitioned fact back with its declared column order."""
    from stocksight.schemas import FACT, FACT_COLUMNS

    df = spark.read.schema(FACT).parquet(path)
    return df.select(*FACT_COLUMNS)


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's shared folder and read back, so that steps after it restart from files."""
    path = output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
