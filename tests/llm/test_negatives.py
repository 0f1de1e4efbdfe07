"""Hard negatives against the scores of all pairs. All vectors are made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stocksight.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, score string"


def plain_mining(rows, every):
    """The rows expected, from all inner products."""
    clean = {}
    for vec_id, vector, label in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            whole = [math.floor(float(np.float32(x)) * 256) for x in vector]
            clean[vec_id] = min(clean.get(vec_id, (label, whole)), (label, whole))
    out = []
    for anchor, (label, vector) in clean.items():
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, lab) for i, (lab, v) in clean.items() if i != anchor)
        for less, positive, _ in [s for s in scored if s[2] == label][:5]:
            fit = [(-s, i) for s, i, lab in scored if lab != label and 30 * -less <= 100 * -s <= 90 * -less][:10]
            out += [(anchor, positive, k, i, -less, s) for k, (s, i) in enumerate(fit, 1)]
    return sorted(out)


def some_rows():
    draw = np.random.default_rng(2)
    centres = draw.normal(0, 0.3, (6, 12))
    rows = [(i, (centres[i % 6] + draw.normal(0, 0.25, 12)).astype(np.float32).tolist(), int(i % 6)) for i in range(300)]
    same = rows[10][1]
    rows += [(i, same, i % 3) for i in range(300, 340)]  # ties
    rows += [(400, None, 1), (401, same, None), (402, [None] * 12, 1), (403, [math.nan] * 12, 1), (404, [math.inf] * 12, 1)]
    rows += [(405, [0.0] * 12, 1), (410, [], 2), (420, same[:5], 0), (20, same, 0), (20, rows[20][1], 2)]
    return rows


@pytest.mark.parametrize("size", [40, 8192])
def test_equals_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", size)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", size // 4)
    monkeypatch.setattr(negatives, "COLUMNS_AT_ONCE", 2 if size == 40 else 8)
    rows = some_rows()
    given = spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA)
    got = negatives.mine_hard_negatives(given, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == plain_mining(rows, 10)
    assert negatives.mine_hard_negatives(given.limit(0), F.col("vec_id") % 10 == 0).collect() == []


def test_scan_drops_rows_before_it_has_read_all_columns():
    import pyarrow as pa

    draw = np.random.default_rng(4)
    vectors = np.sort(np.abs(draw.normal(0, 60, (500, 64))).astype(np.int64), axis=0)
    block = negatives.Block(pa.table({"vec_id": range(500), "label": [0] * 500, "vector": vectors.tolist()}))
    left = []

    def narrow(low, high):
        stay = high >= negatives.kth_greatest(low, 5)
        left.append(int(stay.sum()))
        return stay

    anchor = (1000 / np.arange(1, 65) ** 2).astype(np.int64)
    places, scores = block.vertical_scan(anchor, np.ones(500, bool), narrow)
    assert left[0] < 100
    best = block.best(places, scores, 5)
    assert places[best].tolist() == np.argsort(-(vectors @ anchor), kind="stable")[:5].tolist()
