"""Mining hard negatives by vertical scans of vectors.

Vectors are dealt into blocks that hold one column for each dimension. For an anchor, a
scan reads the columns in descending order of the anchor's own components, a few at a
time. The greatest and least components of each unread column bound what it can still add
to a score. Rows whose bounds rule them out leave the bitmap of candidates, until the
scores of the rest are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from stocksight.llm.tables import stored

BLOCK_ROWS = 8_192
BLOCK_ANCHORS = 512
COLUMNS_AT_ONCE = 8


def usable_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id, label and ``vector``: the components times ``scale``, rounded down.

    Rows with a NULL vec_id or label, or a NULL vector or component, or one that isn't finite,
    are left out. Of rows that share a vec_id, the one with the least label and vector stays.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    whole = rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(finite)
    found = whole.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), vector.alias("vector"))
    return found.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")


class Block:
    """Rows with their components by column; a shorter vector counts as if it went on with zeros."""

    def __init__(self, table: pa.Table):
        table = table.combine_chunks()
        self.ids = table["vec_id"].to_numpy()
        self.labels = table["label"].to_numpy()
        vectors = table["vector"].combine_chunks()
        sizes = np.diff(vectors.offsets.to_numpy())
        flat = vectors.flatten().to_numpy()
        rows = np.repeat(np.arange(len(sizes)), sizes)
        places = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.columns = np.zeros((int(sizes.max(initial=0)), len(sizes)), np.int64)
        self.columns[places, rows] = flat
        self.least = self.columns.min(axis=1, initial=0) if len(sizes) else np.zeros(0, np.int64)
        self.greatest = self.columns.max(axis=1, initial=0) if len(sizes) else np.zeros(0, np.int64)

    def vertical_scan(self, anchor: np.ndarray, candidates: np.ndarray, narrow) -> tuple[np.ndarray, np.ndarray]:
        """Places and exact scores of the candidates that ``narrow`` leaves.

        ``narrow(low, high)`` gets the bounds of all remaining candidates' scores and returns which stay.
        """
        anchor = anchor[: len(self.columns)]
        order = np.argsort(-np.abs(anchor), kind="stable")
        order = order[anchor[order] != 0]
        weights = anchor[order]
        ends = weights * self.least[order], weights * self.greatest[order]
        # What the columns from the k-th on can add at least and at most.
        low = np.append(np.cumsum(np.minimum(*ends)[::-1])[::-1], 0)
        high = np.append(np.cumsum(np.maximum(*ends)[::-1])[::-1], 0)
        places = np.flatnonzero(candidates)
        scores = np.zeros(len(places), np.int64)
        for k in range(0, len(order), COLUMNS_AT_ONCE):
            read = order[k : k + COLUMNS_AT_ONCE]
            scores = scores + weights[k : k + COLUMNS_AT_ONCE] @ self.columns[read[:, None], places]
            after = min(k + COLUMNS_AT_ONCE, len(order))
            stay = narrow(scores + low[after], scores + high[after])
            places, scores = places[stay], scores[stay]
        return places, scores

    def best(self, places: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
        """Which ``count`` of the rows come first: higher scores, then smaller ids."""
        return np.lexsort((self.ids[places], -scores))[:count]


def kth_greatest(values: np.ndarray, k: int) -> int:
    """The ``k``-th greatest value, or the least number if there are fewer."""
    return int(np.partition(values, len(values) - k)[len(values) - k]) if len(values) >= k else np.iinfo(np.int64).min


def _positives(block: Block, anchor: dict, count: int) -> list[tuple]:
    """The anchor's best rows of its own label in a block."""
    vector = np.array(anchor["vector"], np.int64)
    same = (block.labels == anchor["label"]) & (block.ids != anchor["vec_id"])
    places, scores = block.vertical_scan(vector, same, lambda low, high: high >= kth_greatest(low, count))
    best = block.best(places, scores, count)
    return [(anchor["vec_id"], int(block.ids[places[i]]), int(scores[i])) for i in best]


def _negatives(block: Block, anchor: dict, count: int, least: int, most: int) -> list[tuple]:
    """For each positive, the best rows of other labels in a block whose scores lie in its window."""
    vector = np.array(anchor["vector"], np.int64)
    # Per cent bounds of a positive's score, as whole numbers.
    windows = {(-(-least * s // 100), most * s // 100) for s in (p["score"] for p in anchor["positives"])}
    windows = {(a, b) for a, b in windows if a <= b}
    if not windows:
        return []

    def narrow(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        stay = np.zeros(len(low), bool)
        for a, b in windows:
            sure = low[(low >= a) & (high <= b)]
            stay |= (high >= max(a, kth_greatest(sure, count))) & (low <= b)
        return stay

    places, scores = block.vertical_scan(vector, block.labels != anchor["label"], narrow)
    out = []
    for p in anchor["positives"]:
        inside = np.flatnonzero((100 * scores >= least * p["score"]) & (100 * scores <= most * p["score"]))
        for i in inside[block.best(places[inside], scores[inside], count)]:
            out.append((anchor["vec_id"], p["vec_id"], p["score"], int(block.ids[places[i]]), int(scores[i])))
    return out


def _scan_blocks(vectors: DataFrame, anchors: DataFrame, search, names: list[str]) -> DataFrame:
    """``search(block, anchor)`` for every anchor in every block of vectors, as rows of longs.

    Blocks of anchors meet blocks of vectors, so that a task holds one of each, whatever the size of either.
    """
    row_blocks = -(-vectors.count() // BLOCK_ROWS)
    anchor_blocks = -(-anchors.count() // BLOCK_ANCHORS)

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, copies: int) -> DataFrame:
        # Numbers of rows, not their values, decide the block, so equal rows spread too.
        number = (F.monotonically_increasing_id() % max(1, blocks)).cast("int")
        return rows.withColumn(own, number).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(max(1, copies) - 1))))

    def meet(rows: pa.Table, chosen: pa.Table) -> pa.Table:
        block = Block(rows)
        found = [row for anchor in chosen.to_pylist() for row in search(block, anchor)] if len(rows) else []
        return pa.table([pa.array(c, pa.int64()) for c in list(zip(*found)) or [()] * len(names)], names)

    left = dealt(vectors, "row_block", row_blocks, "anchor_block", anchor_blocks).groupBy("row_block", "anchor_block")
    right = dealt(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks).groupBy("row_block", "anchor_block")
    return left.cogroup(right).applyInArrow(meet, ", ".join(f"{n} long" for n in names))


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``rows`` has vec_id, label and embedding; ``is_anchor`` is a condition on vec_id. A score
    is the inner product with the anchor, in whole numbers. An anchor's positives are the first
    ``positives`` other rows of its label, by descending score and then vec_id. For each, the first
    ``negatives`` rows of other labels are returned whose scores lie between the two percentages of
    the positive's. A positive with a negative score has no such rows.

    See ``usable_vectors`` for rows that are left out. Other columns are ignored; an empty table gives
    an empty one.
    """
    vectors = stored(usable_vectors(rows), "vectors")
    anchors = vectors.where(is_anchor)
    near = _scan_blocks(vectors, anchors, lambda b, a: _positives(b, a, positives), ["anchor_id", "vec_id", "score"])
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    first = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    chosen = first.groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    judged = stored(anchors.join(chosen, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "anchors")

    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    found = _scan_blocks(vectors, judged, lambda b, a: _negatives(b, a, negatives, least_percent, most_percent), names)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
