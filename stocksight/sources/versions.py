"""Several tables that change together: folders of data, and a manifest that names the current ones.

Data is only ever added, in new folders. A version is the list of folders that make up
every table. It is written last, as one file, so readers see all changes of a version or
none, and what a stopped run left behind is never read. A table can be kept by month, so
that a version takes over the folders of the months it leaves alone.

One job at a time may write to a root. Folders of old versions stay until someone removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST = "version long, name string, build string, part string"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_MONTHS = 240


@dataclass(frozen=True)
class Part:
    """A folder of a table: all of it, or one month (``part`` is ``month=...``)."""

    name: str
    build: str
    part: str = ""


def current_parts(spark: SparkSession, root: str) -> tuple[int, list[Part]]:
    """Number and parts of the last version under ``root``; 0 and none if there is no version."""
    try:
        manifest = spark.read.schema(MANIFEST).parquet(f"{root}/manifest")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return 0, []
        raise
    # One row for each table or month, so the list stays short.
    rows = manifest.where(F.col("version") == manifest.select(F.max("version")).scalar()).collect()
    return (rows[0]["version"] if rows else 0), [Part(r["name"], r["build"], r["part"]) for r in rows]


def write_part(df: DataFrame, root: str, name: str, by_month: bool) -> list[Part]:
    """Write ``df`` to a new folder of the table ``name`` and return its parts; no reader sees them yet."""
    build = f"build=b{uuid.uuid4().hex[:12]}"
    path = f"{root}/{name}/{build}"
    if not by_month:
        df.write.parquet(path)
        return [Part(name, build)]
    df.write.partitionBy("month").parquet(path)
    months = df.sparkSession.read.schema(df.schema).parquet(path).select("month").distinct().collect()
    return [Part(name, build, f"month={r['month'] or '__HIVE_DEFAULT_PARTITION__'}") for r in months]


@contextmanager
def months_open(spark: SparkSession) -> Iterator[None]:
    """Let tasks that write by month keep a file open for each month, rather than sort (and spill) all their rows by month.

    Spark sorts the rest of a task's rows once it has more than ``OPEN_MONTHS`` months.
    """
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, str(max(int(before), OPEN_MONTHS)))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES, before)


def commit(spark: SparkSession, root: str, parts: list[Part]) -> None:
    """Make ``parts`` the next version."""
    version = current_parts(spark, root)[0] + 1
    rows = [(version, p.name, p.build, p.part) for p in parts]
    spark.createDataFrame(rows, MANIFEST).coalesce(1).write.mode("append").parquet(f"{root}/manifest")


def read_parts(spark: SparkSession, root: str, name: str, schema: T.StructType, parts: list[Part]) -> DataFrame:
    """The table ``name`` as ``parts`` has it, with the columns of ``schema``."""
    paths = [f"{root}/{name}/{p.build}/{p.part}".rstrip("/") for p in parts if p.name == name]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{root}/{name}").parquet(*paths).select(*schema.names)
