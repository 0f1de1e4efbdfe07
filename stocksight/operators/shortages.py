"""Products that run out together.

The products out of stock in one district and month form a basket, and groups that fill many
baskets are found by Spark's parallel FP-growth. It deals each basket's products out to
the tasks that count their groups, so neither a large basket nor a common product
stays with one task.
"""

from __future__ import annotations

from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksight.sources.sinks import kept

LEAST_SHARE = 0.0001
PLACE = ["district_id", "month"]


def baskets(fact: DataFrame) -> DataFrame:
    """district_id, month and ``items``: the products out of stock there, each once; empty where none is."""
    rows = fact.where("product_id IS NOT NULL AND district_id IS NOT NULL AND month IS NOT NULL")
    return rows.groupBy(*PLACE).agg(F.collect_set(F.when(F.col("stockout") == 1, F.col("product_id"))).alias("items"))


def products_out_together(fact: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Every set of two or more products that are all out in at least ``least_share`` of the places, and in two at least.

    A place is a district in a month. Returns products (sorted), n_places and lift: how many times more
    often the products run out together than they would by chance.
    """
    places = kept(baskets(fact), "stockout-baskets")
    n = places.count()
    # Half a place below the least count, so that rounding can't shift the limit.
    least = max(2, ceil(round(least_share * n, 6)))
    share = (least - 0.5) / max(n, least)
    model = FPGrowth(itemsCol="items", minSupport=share).fit(places)
    groups = kept(model.freqItemsets.select(F.array_sort("items").alias("products"), F.col("freq").alias("n_places")), "stockout-groups")
    alone = groups.where("size(products) = 1").select(F.col("products")[0].alias("product"), F.col("n_places").alias("n_alone"))
    members = groups.where("size(products) > 1").withColumn("product", F.explode("products"))
    chance = F.product(F.col("n_alone") / n)
    return (
        members.join(alone, "product")
        .groupBy("products", "n_places")
        .agg(chance.alias("chance"))
        .select("products", "n_places", (F.col("n_places") / n / F.col("chance")).alias("lift"))
    )
