"""Near-duplicate documents by circulant MinHash.

A document is the set of its word shingles. Its signature needs two
permutations only: the first scrambles the shingles, the second is shifted by
one place for each coordinate. Documents that agree in a band of coordinates
are candidates, and candidates are linked if their full sets are alike enough.

Copies with equal sets are one class from the start. In a band's bucket, every
class is compared with one centre instead of with every other class. Only a
bucket that this leaves in several components is searched in full, in blocks of
bounded size that report no more links than join their components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksight.llm.components import components
from stocksight.llm.hashing import mixed, stretch_hashes
from stocksight.llm.tables import read_documents, stored

# A pair with a similarity of 0.8 misses all bands once in 14,000 times, one of 0.85 once in a million.
BANDS, ROWS = 24, 5
SHIFTS = np.arange(BANDS * ROWS, dtype=np.uint32)[:, None]
BLOCK = 256
CHUNK = 2048  # shingles whose coordinates are computed at once
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted distinct hashes of ``words`` words in a row; a shorter text is one shingle, an empty one has none.

    Words are separated by blanks and line breaks, and A-Z count as a-z.
    """
    data = np.frombuffer(text.encode("utf-8", "replace").translate(LOWER), np.uint8)
    inside = np.concatenate([[False], ~IS_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    if not len(edges):
        return np.zeros(0, np.uint64)
    hashes = stretch_hashes(data, edges[::2], edges[1::2])
    starts = np.arange(max(1, len(hashes) - words + 1))
    return np.unique(stretch_hashes(hashes, starts, np.minimum(starts + words, len(hashes))))


def scrambled(values: np.ndarray) -> np.ndarray:
    """A permutation of the 32-bit numbers."""
    values = (values ^ (values >> np.uint32(16))) * np.uint32(0x7FEB352D)
    values = (values ^ (values >> np.uint32(15))) * np.uint32(0x846CA68B)
    return values ^ (values >> np.uint32(16))


def signature(hashes: np.ndarray) -> np.ndarray:
    """Minimum of the shifted second permutation over the scrambled shingles, for each shift."""
    first = scrambled((hashes >> np.uint64(32)).astype(np.uint32))
    minima = np.full(len(SHIFTS), 2**32 - 1, np.uint32)
    for k in range(0, len(first), CHUNK):
        minima = np.minimum(minima, scrambled(first[k : k + CHUNK] + SHIFTS).min(axis=1))
    return minima


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band, different between bands."""
    rows = signature(hashes).reshape(BANDS, ROWS).astype(np.uint64)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in rows.T:
        keys = mixed(keys * np.uint64(31) + column)
    return keys


def _described(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets) and band keys of every row."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t.as_py() or "", words) for t in batch["text"]]
            # Two sums of differently mixed hashes stand for the whole set.
            keys = [
                np.array([mixed(s).sum(), mixed(s * np.uint64(3)).sum()], np.uint64).tobytes() if len(s) else None
                for s in sets
            ]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "set_key": pa.array(keys, pa.binary()),
                    "bands": pa.array([band_keys(s).view(np.int64) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                }
            )

    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n_shingles long, set_key binary, bands array<long>"
    )


def _sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """node and its full shingle set, for the documents in ``ids`` (node)."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t.as_py() or "", words).view(np.int64) for t in batch["text"]]
            yield pa.RecordBatch.from_pydict({"node": batch["doc_id"], "shingles": pa.array(sets, pa.list_(pa.int64()))})

    chosen = docs.select("doc_id", "text").join(ids, F.col("doc_id") == F.col("node"), "left_semi")
    return chosen.mapInArrow(collect, "node long, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets share at least ``percent`` per cent of their union."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .select("a", "b", (F.size("set_a") + F.size("set_b")).alias("total"), shared.alias("shared"))
        .where(100 * F.col("shared") >= percent * (F.col("total") - F.col("shared")))
        .select("a", "b")
    )


def joining_pairs(sets: list[np.ndarray], labels: list[int], percent: int) -> Iterator[tuple[int, int]]:
    """Places of alike sets that connect different labels, just enough to join them."""
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = counts[column] > 1  # what only one set has adds to no intersection
    owner, column = owner[common], np.unique(column[common], return_inverse=True)[1]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for k in range(0, int(column.max(initial=-1)) + 1, CHUNK):
        part = (column >= k) & (column < k + CHUNK)
        has = np.zeros((len(sets), CHUNK), np.float32)
        has[owner[part], column[part] - k] = 1
        shared += has @ has.T
    alike = np.triu(100 * shared >= percent * (sizes[:, None] + sizes - shared), 1)
    root = {label: label for label in labels}

    def find(label: int) -> int:
        while root[label] != label:
            root[label] = label = root[root[label]]
        return label

    for i, j in np.argwhere(alike).tolist():
        left, right = find(labels[i]), find(labels[j])
        if left != right:
            root[left] = right
            yield i, j


def _compare_blocks(open_members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between different components of the same bucket, from (bucket, node, component).

    A bucket is dealt into blocks of about BLOCK nodes, and every two blocks
    meet in one group, so no group grows with its bucket.
    """
    sizes = stored(open_members.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "blocks")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = open_members.join(sizes, "bucket").withColumn("own", own)
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    key = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("key")
    groups = met.select(key, "node", "component").join(sets, "node").repartition("key").sortWithinPartitions("key")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[tuple[int, int, np.ndarray]] = []
        last = None
        for batch in batches:
            columns = (batch["key"].to_pylist(), batch["node"].to_pylist(), batch["component"].to_pylist())
            for key, node, label, found in zip(*columns, batch["shingles"]):
                if key != last and group:
                    yield linked(group)
                    group = []
                last = key
                group.append((node, label, found.values.to_numpy()))
        if group:
            yield linked(group)

    def linked(group: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
        nodes, labels, found = zip(*group)
        pairs = list(joining_pairs(list(found), list(labels), percent)) if len(set(labels)) > 1 else []
        ends = [sorted((nodes[i], nodes[j])) for i, j in pairs]
        return pa.RecordBatch.from_pydict({c: pa.array([e[k] for e in ends], pa.int64()) for k, c in enumerate("ab")})

    return groups.select("key", "node", "component", "shingles").mapInArrow(compare, "a long, b long")


def _link(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components of the nodes that share buckets (bucket, node): node, component."""
    centres = stored(members.groupBy("bucket").agg(F.min("node").alias("a")), "centres")
    pairs = members.join(centres, "bucket").where(F.col("a") != F.col("node")).select("a", F.col("node").alias("b"))
    links = stored(_confirmed(pairs.distinct(), sets, percent), "links")
    labels = components(links)

    # Links that the centres missed matter only where a bucket still lies in several components.
    named = members.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = stored(named.select("bucket", "node", "component"), "bucket-members")
    spread = named.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    several = stored(spread.where(F.col("low") != F.col("high")).select("bucket"), "open-buckets")
    missed = _compare_blocks(stored(named.join(several, "bucket"), "bucket-members"), sets, percent)
    return components(links.union(stored(missed, "links")))


def group_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row.

    Two documents are linked if their sets of ``words``-word shingles share at
    least ``percent`` per cent of their union; a component is what links
    connect, and its smallest doc_id names and represents it. Texts that are
    NULL or have no word are linked with nothing. Repeated rows fall into one
    component; a NULL doc_id is linked with nothing. Other columns are ignored.
    """
    described = stored(_described(docs, words), "shingle-sets")
    usable = described.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    classes = stored(usable.groupBy("set_key").agg(F.min("doc_id").alias("node")), "set-classes")
    firsts = usable.join(classes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    buckets = firsts.select(F.col("doc_id").alias("node"), F.explode("bands").alias("bucket")).distinct()
    shared = stored(buckets.groupBy("bucket").agg(F.count("*").alias("n")).where(F.col("n") > 1).select("bucket"), "buckets")
    members = stored(buckets.join(shared, "bucket"), "bucket-members")
    sets = stored(_sets(docs, members.select("node").distinct(), words), "candidate-sets")
    labels = _link(members, sets, percent)

    grouped = described.join(classes, "set_key", "left")
    grouped = grouped.join(labels, "node", "left")
    component = F.coalesce("component", "node", "doc_id")
    return grouped.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def group_corpus_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the whole corpus by three-word shingles with a similarity of at least 85 per cent."""
    return group_near_duplicates(read_documents(spark, data_dir), words=3, percent=85)
