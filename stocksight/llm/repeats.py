"""Removing passages that repeat anywhere in the corpus, byte for byte.

A passage of ``length`` bytes always picks the same anchor: the stretch of a few
bytes in it whose hash is smallest. Passages can only be equal if their anchors
are, so texts are compared within the groups of one anchor. Neighbouring starts
with one anchor form a segment. Segments are sorted in suffix arrays, and equal
passages show as long common prefixes of neighbours.

An anchor with too many different segments for one array has them halved by the
distance to the anchor. Each half is keyed by the bytes that all passages at these
distances share, until every group is small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocksight.llm.hashing import mixed, stretch_hashes
from stocksight.llm.suffixes import common_prefixes, suffix_array
from stocksight.llm.tables import read_documents, stored

ANCHOR = 32  # bytes
STRETCH = 1 << 23  # starts handled at once in a long text
PLACE_BITS = np.uint64(2**24 - 1)
GROUP_SEGMENTS = 300
BLOCK_BYTES = 100_000


def segments(data: np.ndarray, length: int, anchor: int = ANCHOR) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first start, number of starts and distance to the anchor of a text's segments."""
    n = len(data) - anchor + 1
    starts = np.arange(n)
    hashes = stretch_hashes(data, starts, starts + anchor)
    # The place in the low bits makes the leftmost of equal hashes the smallest.
    least = (hashes & ~PLACE_BITS) | starts.astype(np.uint64)
    width, span = length - anchor + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: span - width], least[width - span :])
    anchors = (least & PLACE_BITS).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    places = anchors[first]
    return hashes[places], first, np.diff(np.append(first, len(anchors))), places - first


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows with ``row``, a hash of doc_id and text that tells rows apart (equal rows share it)."""
    return docs.withColumn("row", F.xxhash64("doc_id", "text"))


SEGMENT = "anchor long, content long, row long, start long, width long, back long"


def _all_segments(docs: DataFrame, length: int) -> DataFrame:
    """anchor, content (hash of all bytes of the segment), row, start, width, back (distance to the anchor)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch["row"].to_pylist(), batch["text"]):
                data = np.frombuffer(text.as_buffer() or b"", np.uint8)
                for base in range(0, len(data) - length + 1, STRETCH):
                    part = data[base : base + STRETCH + length - 1]
                    anchors, starts, widths, backs = segments(part, length)
                    content = stretch_hashes(part, starts, starts + widths + length - 1)
                    yield pa.RecordBatch.from_pydict(
                        {
                            "anchor": anchors.view(np.int64),
                            "content": content.view(np.int64),
                            "row": np.full(len(starts), row, np.int64),
                            "start": starts + base,
                            "width": widths,
                            "back": backs,
                        }
                    )

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for found in find(batches):
            held.append(found)
            count += found.num_rows
            if count > 50_000:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, count = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    return docs.select("row", "text").mapInArrow(gathered, SEGMENT)


def _texts(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of the wanted segments (anchor, content, row, start, width)."""
    by_row = wanted.groupBy(F.col("row").alias("at_row")).agg(
        F.collect_list(F.struct("anchor", "content", "start", "width", "back")).alias("parts")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, parts in zip(batch["text"], batch["parts"].to_pylist()):
                data = text.as_buffer().to_pybytes()
                found = [
                    {
                        "key": p["anchor"],
                        "content": p["content"],
                        "at": 0,
                        "width": p["width"],
                        "back": p["back"],
                        "data": data[p["start"] : p["start"] + p["width"] + length - 1],
                    }
                    for p in parts
                ]
                yield pa.RecordBatch.from_pylist(found, schema=PART_SCHEMA)

    once = docs.select("row", "text").join(by_row, F.col("row") == F.col("at_row"))
    return once.select("text", "parts").mapInArrow(cut, PART).dropDuplicates(["content", "at", "width"])


PART = "key long, content long, at long, width long, back long, data binary"
PART_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("key", "content", "at", "width", "back")] + [("data", pa.binary())]
)
FOUND = "content long, at long, width long"


def _halved(parts: DataFrame, length: int, span: int) -> DataFrame:
    """Parts cut so that the distances to the anchor of each lie in one range of ``span``.

    The new key hashes the range and the bytes that passages at all its distances share.
    """

    def halve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for p in batch.to_pylist():
                codes, back, width = np.frombuffer(p["data"], np.uint8), p["back"], p["width"]
                for k in range((back - width + 1) // span, back // span + 1):
                    near, far = back - k * span, back - (k + 1) * span + 1  # starts at the range's two ends
                    a, b = max(0, far), min(width, near + 1)
                    shared = stretch_hashes(codes, np.array([near]), np.array([far + length]))
                    rows.append(
                        {
                            "key": int(mixed(shared + np.uint64(k * 2 * length + span)).view(np.int64)[0]),
                            "content": p["content"],
                            "at": p["at"] + a,
                            "width": b - a,
                            "back": back - a,
                            "data": p["data"][a : b + length - 1],
                        }
                    )
            yield pa.RecordBatch.from_pylist(rows, schema=PART_SCHEMA)

    return parts.mapInArrow(halve, PART)


def _small_groups(parts: DataFrame, length: int) -> tuple[DataFrame, DataFrame | None]:
    """Parts whose groups fit in a suffix array, and what halving already showed to repeat."""
    small, repeated = None, None
    span = 1 << (length - 1).bit_length()
    while True:
        large = stored(
            parts.groupBy("key").count().where(F.col("count") > GROUP_SEGMENTS).select("key"), "large-groups"
        )
        rest = parts.join(large, "key", "left_anti")
        small = rest if small is None else small.union(rest)
        if large.isEmpty():
            return small, repeated
        span //= 2
        halves = stored(_halved(parts.join(large, "key", "left_semi"), length, span), "halved-segments")
        # Equal halves repeat each other; one of them stays to be compared with the rest.
        same = ["key", "width", F.xxhash64("data").alias("bytes")]
        equal = stored(
            halves.groupBy(*same).agg(F.count("*").alias("n"), F.min(F.struct("content", "at")).alias("one")), "equal-segments"
        )
        marked = halves.withColumn("bytes", F.xxhash64("data")).join(equal, ["key", "width", "bytes"])
        found = marked.where(F.col("n") > 1).select("content", "at", "width")
        repeated = found if repeated is None else repeated.union(found)
        parts = stored(
            marked.where(F.struct("content", "at") == F.col("one")).select("key", "content", "at", "width", "back", "data"),
            "segments",
        )


def repeated_starts(parts: list[dict], length: int) -> Iterator[tuple[int, int, int]]:
    """content, first start and number of starts of passages that occur more than once among the parts."""
    data = b"".join(p["data"] for p in parts)
    sizes = np.array([len(p["data"]) for p in parts])
    bases = np.cumsum(sizes) - sizes
    owned = np.zeros(len(data), bool)
    for p, base in zip(parts, bases.tolist()):
        owned[base : base + p["width"]] = True
    order = suffix_array(data, length)
    order = order[owned[order]]
    alike = common_prefixes(data, order, length) >= length
    alike |= np.append(alike[1:], False)
    marks = np.zeros(len(data) + 1, bool)
    marks[order[alike]] = True
    edges = np.flatnonzero(np.diff(np.concatenate([[False], marks]).astype(np.int8)))
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        k = int(np.searchsorted(bases, a, side="right")) - 1
        yield parts[k]["content"], parts[k]["at"] + a - int(bases[k]), b - a


def _sorted_blocks(parts: DataFrame, length: int) -> DataFrame:
    """Repeated starts of every group, by suffix arrays over blocks of whole groups."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, group, size = [], [], 0
        for batch in batches:
            for p in batch.to_pylist():
                if group and group[0]["key"] != p["key"]:
                    # Passages of one segment differ in their distance to the anchor: alone, it repeats nothing.
                    if len(group) > 1:
                        block += group
                        size += sum(len(g["data"]) for g in group)
                    group = []
                    if size > BLOCK_BYTES:
                        yield found(block)
                        block, size = [], 0
                group.append(p)
        yield found(block + group if len(group) > 1 else block)

    def found(block: list[dict]) -> pa.RecordBatch:
        rows = list(repeated_starts(block, length)) if block else []
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["content", "at", "width"])

    return parts.repartition("key").sortWithinPartitions("key").mapInArrow(search, FOUND)


def repeated_passages(docs: DataFrame, length: int) -> DataFrame:
    """row and ``spans``: array of (start, end) bytes covered by passages that also start elsewhere."""
    every = stored(_all_segments(docs, length), "segments")
    anchors = stored(every.groupBy("anchor").count().where(F.col("count") > 1).select("anchor"), "anchors")
    shared = stored(every.join(anchors, "anchor"), "shared-segments")
    kinds = stored(
        shared.groupBy("anchor", "content", "width").agg(
            F.count("*").alias("n"), F.min(F.struct("row", "start", "back")).alias("one")
        ),
        "segment-kinds",
    )
    # Equal segments take one place among the suffixes; groups of one kind need no sorting.
    several = stored(kinds.groupBy("anchor").count().where(F.col("count") > 1).select("anchor"), "mixed-anchors")
    wanted = kinds.join(several, "anchor").select("anchor", "content", "one.row", "one.start", "width", "one.back")
    parts, halved = _small_groups(stored(_texts(docs, wanted, length), "segment-texts"), length)
    found = _sorted_blocks(parts, length)
    for more in (halved, kinds.where(F.col("n") > 1).select("content", F.lit(0).cast("long").alias("at"), "width")):
        if more is not None:
            found = found.union(more)
    runs = stored(found.select("content", "at", F.col("width").alias("run")), "repeated-starts")
    begin = F.col("start") + F.col("at")
    return (
        shared.join(runs, "content")
        .select("row", F.struct(begin.alias("start"), (begin + F.col("run") + length - 1).alias("end")).alias("span"))
        .groupBy("row")
        .agg(F.collect_set("span").alias("spans"))
    )


KEPT = (
    T.StructType()
    .add("kept", T.BinaryType())
    .add("n_bytes", T.LongType())
    .add("n_removed", T.LongType())
    .add("n_spans", T.LongType())
)
KEPT_ARROW = pa.struct(
    [("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]
)


@F.arrow_udf(T.StringType())
def valid_text(data: pa.Array) -> pa.Array:
    """Bytes as text, without characters that a cut has halved."""
    return pa.array([d.as_py().decode("utf-8", "ignore") for d in data], pa.string())


def remove_repeats(docs: DataFrame, length: int = 400, details: str | None = None) -> DataFrame:
    """Every row of ``docs`` with repeated passages cut out of ``text``.

    A byte goes if it lies in a string of ``length`` bytes that also starts at
    another place of the corpus, the same document included. ``text`` leaves out
    halves of characters at the cuts. A NULL text stays NULL and counts as empty.
    Equal rows repeat each other. Other columns are kept as they are, whatever
    their names. ``details`` names one more column, with the exact bytes that are left
    (``kept``), ``n_bytes`` (of the input), ``n_removed`` and ``n_spans``.
    """
    keyed = _keyed(docs.select("doc_id", "text", F.struct("*").alias("given")))
    spans = repeated_passages(keyed.select("row", "text"), length)

    @F.arrow_udf(KEPT)
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts, spans.to_pylist()):
            data = b"" if text.as_py() is None else text.as_buffer().to_pybytes()
            left, at, removed, runs = [], 0, 0, 0
            for s in sorted(found or (), key=lambda s: s["start"]):
                if s["start"] > at or not runs:
                    left.append(data[at : s["start"]])
                    runs += 1
                    at = s["start"]
                removed += max(0, s["end"] - at)
                at = max(at, s["end"])
            rows.append({"kept": b"".join([*left, data[at:]]), "n_bytes": len(data), "n_removed": removed, "n_spans": runs})
        return pa.array(rows, KEPT_ARROW)

    joined = keyed.join(spans.withColumnRenamed("row", "span_row"), F.col("row") == F.col("span_row"), "left")
    done = joined.select("given", F.col("text").isNull().alias("no_text"), cut("text", "spans").alias("cut"))
    text = F.when(~F.col("no_text"), valid_text(F.col("cut.kept")))
    columns = [(text if c == "text" else F.col("given").getField(c)).alias(c) for c in docs.columns]
    return done.select(*columns, *([F.col("cut").alias(details)] if details else []))


def remove_corpus_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 400 bytes from the whole corpus and return what is left, as digests."""
    cut = remove_repeats(read_documents(spark, data_dir).select("doc_id", "text"), details="cut")
    return cut.select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))
