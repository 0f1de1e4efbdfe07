"""Emergency transfers: who can give a district the units it is short of.

The donor wanted is the nearest district that can spare enough of the product. Districts
are points on a sphere in space, dealt into cubes. A district in need looks at the cubes
around its own. If the nearest donor there is closer than the edge of a cube, no other
can be nearer. Districts without such a donor go on with cubes four times as wide, until
two cubes span the sphere.

Donors of a cube are also parted by how much they can spare. A summary of the cubes shows
which parts hold enough, so districts that can't help are not compared, even when every
district stocks the product.

Needs, donors and cubes grow with the fact, and a need has 27 rows once its cubes are listed.
Spark judges their size by the small files that they come from and would broadcast them through
the driver, so their joins are sort-merge joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocksight.operators.enrich import latest_rows
from stocksight.sources.sinks import kept

EARTH_KM = 6371.0
# Edges of the cubes, in radii; the first is about 50 km.
EDGES = (1 / 128, 1 / 32, 1 / 8, 1 / 2, 2.0)
PAIR = ["product_id", "district_id"]


def stock_margins(fact: DataFrame) -> DataFrame:
    """product_id, district_id and margin: this month's closing stock minus demand of 15 days.

    Repeated rows of a pair count with their least margin. Pairs with an unknown margin are left out.
    """
    rows = latest_rows(fact).where("product_id IS NOT NULL AND district_id IS NOT NULL")
    demand = F.greatest("consumption", F.lit(0))
    margin = F.when(F.col("consumption").isNotNull(), F.col("stock_end") - F.ceil(demand / 2))
    pairs = rows.groupBy(*PAIR).agg(F.min(margin).cast("long").alias("margin"), F.count_if(margin.isNull()).alias("unknown"))
    return pairs.where("unknown = 0").drop("unknown")


def positions(districts: DataFrame) -> DataFrame:
    """district_id, and lat and lon in radians; a district can have several positions."""
    known = districts.where("lat IS NOT NULL AND lon IS NOT NULL")
    return known.select("district_id", F.radians("lat").alias("lat"), F.radians("lon").alias("lon")).distinct()


def great_circle_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Distance on the sphere between two points given in radians."""
    a = F.pow(F.sin((other_lat - lat) / 2), 2) + F.cos(lat) * F.cos(other_lat) * F.pow(F.sin((other_lon - lon) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _cube(edge: float) -> list[Column]:
    """The cube that holds the point on the sphere at lat and lon."""
    x, y, z = F.cos("lat") * F.cos("lon"), F.cos("lat") * F.sin("lon"), F.sin("lat")
    return [F.floor(c / edge).cast("int").alias(n) for c, n in ((x, "x"), (y, "y"), (z, "z"))]


def _nearest_within(needs: DataFrame, donors: DataFrame, edge: float) -> DataFrame:
    """Per need, ``best``: distance and district of the nearest donor in the cubes around it."""
    part = F.floor(F.log2("margin")).cast("int").alias("part")
    placed = donors.select("*", *_cube(edge), part)
    cubes = ["product_id", "x", "y", "z"]
    summary = placed.groupBy(*cubes, "part").agg(F.max("margin").alias("most"))
    around = needs.select("*", *_cube(edge))
    for axis in ("x", "y", "z"):
        around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + F.lit(k) for k in (-1, 0, 1)])))
    able = around.join(summary.hint("merge"), cubes).where("most >= needed_units")
    giving = placed.select(
        *cubes, "part", "margin", F.col("district_id").alias("donor"), F.col("lat").alias("donor_lat"), F.col("lon").alias("donor_lon")
    )
    met = able.join(giving.hint("merge"), [*cubes, "part"]).where("margin >= needed_units AND donor != district_id")
    km = great_circle_km(F.col("lat"), F.col("lon"), F.col("donor_lat"), F.col("donor_lon"))
    return met.groupBy(*PAIR).agg(F.min(F.struct(km.alias("km"), "donor")).alias("best"))


def emergency_transfers(fact: DataFrame, districts: DataFrame) -> DataFrame:
    """For every product-district short of stock, the nearest district that can spare the units now.

    Returns product_id, district_id, needed_units, donor_district_id and distance_km. The last two
    are NULL where nobody can help or the district's position is unknown. Each need is judged alone,
    so one donor may be named several times.
    """
    margins = kept(stock_margins(fact), "stock-margins")
    needs = margins.where("margin < 0").select(*PAIR, (-F.col("margin")).alias("needed_units"))
    where = kept(positions(districts), "positions")
    donors = margins.where("margin > 0").join(where, "district_id")
    # No search can help where even the product's largest margin is too small.
    most = donors.groupBy("product_id").agg(F.max("margin").alias("most"))
    open_needs = kept(
        needs.join(most, "product_id").where("most >= needed_units").drop("most").join(where, "district_id"), "open-needs"
    )
    found = []
    for edge in EDGES:
        best = kept(_nearest_within(open_needs, donors, edge), "nearest-donors")
        # The straight line between two places is shorter than an edge only if they lie in neighbouring cubes.
        straight = 2 * F.sin(F.col("best.km") / (2 * EARTH_KM))
        sure = best if edge == EDGES[-1] else best.where(straight < edge * (1 - 1e-9))
        found.append(sure)
        if edge != EDGES[-1]:
            open_needs = kept(open_needs.join(sure.hint("merge"), PAIR, "left_anti"), "open-needs")
            if open_needs.isEmpty():
                break
    donors_found = reduce(DataFrame.unionByName, found)
    return needs.join(donors_found.hint("merge"), PAIR, "left").select(
        *PAIR, "needed_units", F.col("best.donor").alias("donor_district_id"), F.col("best.km").alias("distance_km")
    )


EMERGENCY_TRANSFERS_SQL = f"""
WITH rows AS (
  SELECT product_id, district_id, stock_end - (greatest(consumption, 0) + 1) // 2 AS margin, consumption
  FROM consumption_monthly
  WHERE month = (SELECT max(month) FROM consumption_monthly) AND product_id IS NOT NULL AND district_id IS NOT NULL),
margins AS (
  SELECT product_id, district_id, min(margin) AS margin FROM rows
  GROUP BY ALL HAVING count(*) = count(CASE WHEN consumption IS NOT NULL THEN margin END)),
places AS (SELECT DISTINCT district_id, radians(lat) AS lat, radians(lon) AS lon FROM districts
           WHERE lat IS NOT NULL AND lon IS NOT NULL),
pairs AS (
  SELECT n.product_id, n.district_id, g.district_id AS donor,
         2 * {EARTH_KM} * asin(least(1.0, sqrt(pow(sin((b.lat - a.lat) / 2), 2)
             + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) AS km
  FROM margins n JOIN margins g ON n.product_id = g.product_id AND n.district_id <> g.district_id AND g.margin >= -n.margin
  JOIN places a ON a.district_id = n.district_id JOIN places b ON b.district_id = g.district_id
  WHERE n.margin < 0),
best AS (SELECT product_id, district_id, min((km, donor)) AS best FROM pairs GROUP BY ALL)
SELECT product_id, district_id, -margin AS needed_units, best[2] AS donor_district_id, best[1] AS distance_km
FROM margins LEFT JOIN best USING (product_id, district_id) WHERE margin < 0"""
