"""Repair of unknown ids against a comparison with every master id."""

from __future__ import annotations

import random

import pytest

from stocksight import schemas
from stocksight.operators import repairs
from stocksight.plans import quality
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck_for, scale_dir


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_equals_all_pairs_on_the_test_tables(spark, scale):
    folder = scale_dir(scale)
    got = rows_of_spark(quality.repair_unknown_ids(spark, folder))
    assert_same_rows(got, rows_of_duck(duck_for(folder), repairs.ID_REPAIRS_SQL))


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text.strip(" \t"))


def test_invented_ids(spark):
    """Ids with accents, characters outside the base plane, blanks, no characters at all and very many."""
    draw = random.Random(5)
    alphabet = "ABab1É😀 \t"
    drawn = ["".join(draw.choice(alphabet) for _ in range(draw.randint(0, 7))) for _ in range(160)]
    masters, named = [*drawn[:60], "MED-1", "med-1"], [*drawn[60:], *drawn[:5], "Med-1", "MED-12", "x" * 5000, None]
    fact = spark.createDataFrame([(p, "D1", None, k, 0, 0, 0, 0, None) for k, p in enumerate(named + named[:9])], schemas.FACT)
    products = spark.createDataFrame([(p, *[None] * 6) for p in masters * 2], schemas.PRODUCTS)
    districts = spark.createDataFrame([("D1", *[None] * 4)], schemas.DISTRICTS)
    matches = repairs.match_unknown_ids(fact, products, districts)
    want = []
    for name in {n for n in named if n is not None} - set(masters):
        near = [(edits(plain(name), plain(m)), m) for m in set(masters)] if len(name) < 100 else [(9, "")]
        least = min(near)[0]
        best = [m for d, m in near if d == least] if least <= 2 else []
        n_rows = (named + named[:9]).count(name)
        want.append(("product", name, n_rows, least if best else None, len(best), best[0] if len(best) == 1 else None))
    got = rows_of_spark(matches)
    assert_same_rows(got, want)
    assert {r[3] for r in got} == {None, 0, 1, 2}

    fixed = {name: repaired for _, name, _, _, _, repaired in want if repaired is not None}
    repaired = repairs.repaired_fact(fact, matches)
    ids = {r.consumption: r.product_id for r in repaired.collect()}
    assert repaired.columns == fact.columns
    assert ids == {k: fixed.get(p, p) for k, p in enumerate(named + named[:9])}
    assert not [r for r in repairs.match_unknown_ids(repaired, products, districts).collect() if r.repaired_id is not None]
