"""Lasting changes of demand: each series cut into spans of steady level.

The cut wanted is the cheapest of all possible ones: squared distances from the level of each
span, plus a fee for every span that grows with the series' own noise. Dynamic programming finds it
exactly: the best cut up to a month extends the best cut up to some earlier month.
Spark gathers each series into one row, at most one value a month; inside a task, all series of
equal length are solved together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocksight.operators.features import PAIR_SERIES, pair_series

SEASON = 12
TIE = 1e-12  # costs closer than this share of a series' whole variation are equal


def best_starts(values: np.ndarray, shortest: int = SEASON) -> list[list[int]]:
    """First positions of the spans of each row of ``values``, in its cheapest segmentation.

    Every span has at least ``shortest`` values. Of equally cheap segmentations, one with the fewest spans is taken.
    """
    rows, n = values.shape
    noise = np.mean(np.diff(values, axis=1) ** 2, axis=1) / 2 if n > 1 else np.zeros(rows)
    fee = 2 * np.log(n) * noise
    centred = values - values.mean(axis=1, keepdims=True)
    sums, squares = np.zeros((rows, n + 1)), np.zeros((rows, n + 1))
    np.cumsum(centred, axis=1, out=sums[:, 1:])
    np.cumsum(centred**2, axis=1, out=squares[:, 1:])
    tie = TIE * (squares[:, -1] + fee)
    cost, spans = np.full((rows, n + 1), np.inf), np.zeros((rows, n + 1), int)
    cost[:, 0] = 0
    came = np.zeros((rows, n + 1), int)
    every = np.arange(rows)
    for end in range(shortest, n + 1):
        starts = np.array([0, *range(shortest, end - shortest + 1)])
        total = sums[:, end, None] - sums[:, starts]
        spread = squares[:, end, None] - squares[:, starts] - total**2 / (end - starts)
        costs = cost[:, starts] + np.maximum(spread, 0) + fee[:, None]
        near = costs <= costs.min(axis=1, keepdims=True) + tie[:, None]
        pick = np.where(near, spans[:, starts], n).argmin(axis=1)
        cost[:, end], came[:, end] = costs[every, pick], starts[pick]
        spans[:, end] = spans[every, starts[pick]] + 1
    found = []
    for row in came.tolist():
        cuts, end = [], n
        while end:
            end = row[end]
            cuts.append(end)
        found.append(cuts[::-1])
    return found


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def span_starts(series: pa.Array) -> pa.Array:
    """``best_starts`` of every array in the column."""
    lengths = series.value_lengths().to_numpy()
    found: list[list[int]] = [[]] * len(series)
    for n in np.unique(lengths):
        at = np.flatnonzero(lengths == n)
        values = series.take(pa.array(at)).flatten().to_numpy().reshape(len(at), n)
        for k, cuts in zip(at, best_starts(values)):
            found[k] = cuts
    return pa.array(found, pa.list_(pa.int32()))


def demand_levels(fact: DataFrame) -> DataFrame:
    """One row for each span of steady demand of a product in a district.

    Returns product_id, district_id, first_month, last_month, n_months, level (mean monthly consumption) and change
    (from the span before; NULL for the first). Series under twelve months are left out; missing months are ignored.
    """
    gathered = pair_series(fact).groupBy(*PAIR_SERIES).agg(F.array_sort(F.collect_list(F.struct("month", "y"))).alias("rows"))
    long_enough = gathered.where(F.size("rows") >= SEASON)
    cut = long_enough.withColumn("starts", span_starts(F.transform("rows", lambda r: r["y"].cast("double"))))
    ends = F.concat(F.slice("starts", 2, F.size("starts")), F.array(F.size("rows")))
    spans = F.zip_with("starts", ends, lambda a, b: F.slice("rows", a + 1, b - a))
    levels = F.transform(
        spans,
        lambda s: F.struct(
            F.element_at(s, 1)["month"].alias("first_month"),
            F.element_at(s, -1)["month"].alias("last_month"),
            F.size(s).cast("long").alias("n_months"),
            (F.aggregate(s, F.lit(0.0), lambda total, r: total + r["y"]) / F.size(s)).alias("level"),
        ),
    )
    # Every series has a span. The outer form adds no filter, which would run the search twice.
    each = cut.select(*PAIR_SERIES, levels.alias("levels")).select(*PAIR_SERIES, "levels", F.posexplode_outer("levels").alias("at", "span"))
    before = F.when(F.col("at") > 0, F.get("levels", F.col("at") - 1)["level"])
    return each.select(*PAIR_SERIES, "span.*", (F.col("span.level") - before).alias("change"))
