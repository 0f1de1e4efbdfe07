"""Reading the inputs with declared schemas.

Sources may carry other physical types (CSV text, 32-bit integers, booleans
for the stockout flag). ``conform`` maps any source frame onto the declared
schema: values that do not convert become NULL, an omitted measure column
defaults to 0, NULLs that are present stay NULL. Nothing is trimmed, dropped
or deduplicated.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocksight import schemas


def _convert(c: Column, source_type: T.DataType, target: T.DataType) -> Column:
    if source_type == target:
        return c
    if isinstance(source_type, T.BooleanType) and isinstance(target, (T.IntegerType, T.LongType)):
        return c.cast(target)
    if isinstance(source_type, T.StringType) and isinstance(target, (T.IntegerType, T.LongType)):
        # Text such as "12.0" or " 12" still converts to an integer; "12.7" does not.
        number = F.trim(c).try_cast("decimal(38,9)")
        return F.when(number == F.floor(number), number.try_cast(target))
    if isinstance(source_type, T.FractionalType) and isinstance(target, T.IntegralType):
        return F.when(c == F.floor(c), c.try_cast(target))
    return c.try_cast(target)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Project ``df`` onto the declared schema of ``table``."""
    schema = schemas.INPUTS[table]
    present = {f.name: f.dataType for f in df.schema.fields}
    zero = set(schemas.DEFAULT_ZERO.get(table, ()))
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(_convert(F.col(field.name), present[field.name], field.dataType).alias(field.name))
        elif field.name in zero:
            cols.append(F.lit(0).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def _files_by_schema(spark: SparkSession, path: str) -> list[DataFrame]:
    """The files of a folder as one frame for each schema among them."""
    files = spark.read.parquet(path).inputFiles()
    reader = spark.read.option("basePath", path)
    with ThreadPoolExecutor(max_workers=16) as pool:  # the driver reads one footer for each file
        found = list(pool.map(lambda f: reader.parquet(f).schema.json(), files))
    groups: dict[str, list[str]] = {}
    for file, schema in zip(files, found):
        groups.setdefault(schema, []).append(file)
    return [reader.parquet(*group) for group in groups.values()]


def read_parquet(spark: SparkSession, path: str, table: str | None = None) -> DataFrame:
    """Read a Parquet file or folder; conform it when ``table`` names a declared input.

    The columns are those of all files: one older file without a column leaves
    the others' values as they are. Files that hold a column of a declared input in different
    types, such as 32-bit and 64-bit integers, are conformed apart.
    """
    try:
        df = spark.read.option("mergeSchema", True).parquet(path)
    except (Py4JJavaError, PySparkException) as error:
        if table is None or "[CANNOT_MERGE_SCHEMAS]" not in str(error):
            raise
        parts = _files_by_schema(spark, path)
        # A column that only some files lack is unknown there, not zero.
        present = {c for part in parts for c in part.columns}
        filled = [p.withColumns({c: F.lit(None) for c in present - set(p.columns)}) for p in parts]
        return reduce(DataFrame.unionByName, [conform(p, table) for p in filled])
    return conform(df, table) if table else df


def read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a CSV with a header row as text, then conform it to ``table``."""
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return conform(df, table)


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One of the four inputs from a folder of ``<table>.parquet`` files."""
    return read_parquet(spark, table_path(data_dir, table), table)
