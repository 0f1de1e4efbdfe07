"""Global order without a global sort: range buckets, running totals, next rows.

Rows are cut into buckets of nearly equal size by approximate quantiles of a
numeric key. Work that needs the order then runs per bucket, and what crosses
a bucket's edge (a total, a first row) travels in a table with one row per
bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "range_bucket"
BUCKETS_PER_PARTITION = 4


def bucketed(df: DataFrame, key: str) -> DataFrame:
    """Add ``range_bucket``, which never decreases as ``key`` grows; NULL keys come first.

    There are four buckets for each shuffle partition, so their number follows
    the size of the job and hashing them spreads the rows evenly.
    """
    count = BUCKETS_PER_PARTITION * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranks = [i / count for i in range(1, count)]
    cuts = sorted(set(df.approxQuantile(key, ranks, 0.25 / count)))
    if not cuts:
        return df.withColumn(BUCKET, F.lit(0))
    splits = [float("-inf"), *cuts, float("inf")]
    cut = Bucketizer(splits=splits, inputCol="bucket_key", outputCol="bucket_number", handleInvalid="keep").transform(
        df.withColumn("bucket_key", F.col(key).cast("double"))
    )
    number = F.when(F.col(key).isNull(), -1).otherwise(F.col("bucket_number").cast("int"))
    return cut.withColumn(BUCKET, number).drop("bucket_key", "bucket_number")


def running_total(df: DataFrame, value: str, order: Sequence[str], name: str, within: str | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows before this one.

    Rows are ordered by the columns ``order``, the first of which is numeric;
    with ``within``, each of its values has a total of its own. ``df`` is read
    three times, so pass a stored table.
    """
    groups = [within] if within else []
    cut = bucketed(df, order[0])
    before = Window.partitionBy(*groups).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    sums = cut.groupBy(*groups, BUCKET).agg(F.sum(value).alias("bucket_sum"))
    bases = sums.select(
        F.col(BUCKET).alias("base_bucket"),
        *[F.col(g).alias(f"base_{g}") for g in groups],
        F.coalesce(F.sum("bucket_sum").over(before), F.lit(0)).alias("bucket_base"),
    )
    matches = F.col(BUCKET) == F.col("base_bucket")
    for g in groups:
        matches = matches & F.col(g).eqNullSafe(F.col(f"base_{g}"))
    inside = Window.partitionBy(*groups, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        cut.withColumn(name, F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(bases, matches)
        .withColumn(name, (F.col(name) + F.col("bucket_base")).cast("long"))
        .drop(BUCKET, "bucket_base", "base_bucket", *[f"base_{g}" for g in groups])
    )
