"""Removing later copies of repeated phrases, found by Aho-Corasick automata.

A phrase is a window of consecutive words. Equal windows pick the same anchor, the
few words in them whose hash is smallest, so only texts around anchors that recur
are looked at further. Distinct texts around an anchor go to the shard of that anchor,
where the windows that recur are confirmed and compiled into an automaton. Then every
text around the shard's anchors streams through it, and each occurrence is compared
with the phrase's first place.

In an automaton, each word is one letter out of 64. That keeps it small. A match is
confirmed by a hash of the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocksight.llm.hashing import stretch_hashes
from stocksight.llm.repeats import segments
from stocksight.llm.tables import read_documents, stored

ANCHOR = 5  # words
STRETCH = 1 << 22  # starts handled at once in a long text
SHARD_TEXTS = 10_000
SHARE_TEXTS = 100_000
IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
CHECK = np.dtype("<u4")
LETTERS = 48  # code of the first of 64 letters

Place = tuple[int, int, int]


def word_edges(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last byte (exclusive) of every word of a UTF-8 text; blanks and line breaks part words."""
    inside = np.concatenate([[False], ~IS_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: pa.Scalar) -> np.ndarray:
    data = np.frombuffer(text.as_buffer() or b"", np.uint8)
    return stretch_hashes(data, *word_edges(data))


def _rows(docs: DataFrame) -> DataFrame:
    """doc, row and text: NULL doc_ids come first, and ``row`` tells rows of one doc_id apart by their text."""
    first = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    return docs.select("doc_id", first.alias("doc"), F.xxhash64("doc_id", "text").alias("row"), "text")


def _anchored(rows: DataFrame, words: int) -> DataFrame:
    """anchor, kind (one of 64 bits, by a hash of all words), row, start and width of every stretch."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts: list[list[np.ndarray]] = []
            for row, text in zip(batch["row"].to_pylist(), batch["text"]):
                hashes = word_hashes(text)
                for base in range(0, len(hashes) - words + 1, STRETCH):
                    part = hashes[base : base + STRETCH + words - 1]
                    anchors, starts, widths, _ = segments(part, words, ANCHOR)
                    content = stretch_hashes(part, starts, starts + widths + words - 1)
                    kinds = np.uint64(1) << (content & np.uint64(63))
                    parts.append([anchors, kinds, np.full(len(starts), row), starts + base, widths])
            if parts:
                columns = [np.concatenate(c).astype(np.uint64).view(np.int64) for c in zip(*parts)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], STRETCH_NAMES)

    return rows.select("row", "text").mapInArrow(find, ", ".join(f"{c} long" for c in STRETCH_NAMES))


STRETCH_NAMES = ["anchor", "kind", "row", "start", "width"]


def _recurring(stretches: DataFrame, crowd: int) -> DataFrame:
    """anchor, row, start, width and ``crowded`` of the stretches whose anchor stands at more than one place.

    Stretches are by far the most rows of the job, so they are shuffled only once.
    """
    alike = Window.partitionBy("anchor")
    differ = [F.min(c).over(alike) != F.max(c).over(alike) for c in ("row", "start")]
    crowded = F.bit_count(F.bit_or("kind").over(alike)) > crowd
    marked = stretches.withColumns({"recurs": differ[0] | differ[1], "crowded": crowded})
    return marked.where("recurs").drop("recurs", "kind")


def _lettered(rows: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """key, doc, row, start, letters and checks of the wanted stretches.

    ``letters`` has one letter for each word, ``checks`` a hash of each window. A
    stretch of a ``crowded`` anchor is cut into its windows, each with a key of its own.
    """
    by_row = wanted.groupBy(F.col("row").alias("at_row")).agg(
        F.collect_set(F.struct("anchor", "start", "width", "crowded")).alias("parts")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            flat = batch["parts"].flatten()
            parts = list(zip(*(flat.field(k).to_pylist() for k in range(4))))
            bounds = batch["parts"].offsets.to_numpy().tolist()
            bounds = [b - bounds[0] for b in bounds]
            docs = zip(batch["doc"].to_pylist(), batch["row"].to_pylist(), batch["text"], bounds, bounds[1:])
            for doc, row, text, begin, end in docs:
                hashes = word_hashes(text)
                letters = ((hashes >> np.uint64(58)).astype(np.uint8) + LETTERS).tobytes()
                starts = np.arange(len(hashes) - words + 1)
                windows = stretch_hashes(hashes, starts, starts + words)
                checks = windows.astype(CHECK).tobytes()
                keys = windows.view(np.int64)
                for anchor, a, width, crowded in parts[begin:end]:
                    b = a + width
                    for i, j, key in [(k, k + 1, int(keys[k])) for k in range(a, b)] if crowded else ((a, b, anchor),):
                        found.append((key, doc, row, i, letters[i : j + words - 1], checks[4 * i : 4 * j]))
            columns = list(zip(*found)) or [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, TEXT_TYPES)], TEXT_NAMES)

    chosen = rows.join(by_row, F.col("row") == F.col("at_row")).select("doc", "row", "text", "parts")
    return chosen.mapInArrow(cut, "key long, doc long, row long, start long, letters binary, checks binary")


TEXT_NAMES = ["key", "doc", "row", "start", "letters", "checks"]
TEXT_TYPES = [pa.int64()] * 4 + [pa.binary()] * 2


class PhraseBook:
    """The phrases of a shard, with the first place of each.

    Texts of one key are added one after the other. A text that is the only one of its
    key is a phrase as a whole. Of several, the windows that recur are the phrases.
    """

    def __init__(self, words: int):
        self.words = words
        self.phrases: dict[str, dict[bytes, Place]] = {}
        self.key: int | None = None
        self.texts: list[tuple[str, bytes, Place, bool]] = []
        self.automaton: ahocorasick.Automaton | None = None

    def add(self, key: int, letters: str, checks: bytes, place: Place, repeated: bool) -> None:
        """Note a distinct text, which first stands at ``place`` and may be ``repeated`` elsewhere."""
        if key != self.key:
            self._confirm()
            self.key = key
        self.texts.append((letters, checks, place, repeated))

    def _confirm(self) -> None:
        """Make phrases of what recurs among the texts of the last key."""
        seen: dict[tuple[str, bytes], tuple[Place, bool]] = {}
        if len(self.texts) == 1:
            letters, checks, place, repeated = self.texts[0]
            seen[letters, checks] = place, repeated
        else:
            for letters, checks, (doc, row, start), repeated in self.texts:
                for i in range(len(checks) // CHECK.itemsize):
                    window = letters[i : i + self.words], checks[4 * i : 4 * i + 4]
                    here = (doc, row, start + i)
                    before = seen.get(window)
                    seen[window] = (min(before[0], here), True) if before else (here, repeated)
        for (letters, checks), (place, repeated) in seen.items():
            if repeated:
                places = self.phrases.setdefault(letters, {})
                places[checks] = min(place, places.get(checks, place))
        self.texts = []

    def compile(self) -> None:
        self._confirm()
        self.automaton = ahocorasick.Automaton()
        for letters, places in self.phrases.items():
            self.automaton.add_word(letters, (len(letters), places))
        self.automaton.make_automaton()

    def later_copies(self, letters: str, checks: bytes, place: Place) -> list[list[int]]:
        """(start, run) of the windows in a text at ``place`` that also start earlier."""
        if not self.automaton:
            return []
        doc, row, start = place
        out: list[list[int]] = []
        for end, (size, places) in self.automaton.iter(letters):
            i, run = end - size + 1, size - self.words + 1
            first = places.get(checks[4 * i : 4 * (i + run)])
            if first is None or first == (doc, row, start + i):
                continue
            if out and out[-1][0] + out[-1][1] == start + i:
                out[-1][1] += run
            else:
                out.append([start + i, run])
        return out


def _located(texts: DataFrame, words: int) -> DataFrame:
    """row, start and run: windows of the texts that also start earlier."""
    place = F.struct("doc", "row", "start")
    kinds = texts.groupBy("key", "letters", "checks").agg(F.min(place).alias("first"), (F.min(place) != F.max(place)).alias("repeated"))
    shards = max(1, texts.count() // SHARD_TEXTS)
    shard = F.pmod(F.xxhash64("key"), F.lit(shards))
    shares = stored(
        texts.groupBy(shard.alias("shard")).agg(F.ceil(F.count("*") / SHARE_TEXTS).cast("int").alias("shares")), "shares"
    )
    book = kinds.select(
        shard.alias("shard"), F.lit(0).alias("is_text"), "first.doc", "first.row", "first.start", "letters", "checks", "repeated", "key"
    )
    book = book.join(shares, "shard").withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
    stream = texts.select(
        shard.alias("shard"), F.lit(1).alias("is_text"), "doc", "row", "start", "letters", "checks", F.lit(False).alias("repeated"), F.lit(0).cast("long").alias("key")
    )
    stream = stream.join(shares, "shard").withColumn("share", F.pmod(F.xxhash64("row", "start"), "shares").cast("int"))
    order = ["shard", "share", "is_text"]
    dealt = book.unionByName(stream).drop("shares").repartition("shard", "share").sortWithinPartitions(*order, "key")

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, book = None, PhraseBook(words)
        names = [*order, "doc", "row", "start", "letters", "checks", "repeated", "key"]
        for batch in batches:
            found = []
            for shard, share, is_text, doc, row, start, letters, checks, repeated, key in zip(*(batch[c].to_pylist() for c in names)):
                if (shard, share) != at:
                    at, book = (shard, share), PhraseBook(words)
                if not is_text:
                    book.add(key, letters.decode(), checks, (doc, row, start), repeated)
                    continue
                if book.automaton is None:
                    book.compile()
                found += [(row, first, run) for first, run in book.later_copies(letters.decode(), checks, (doc, row, start))]
            columns = list(zip(*found)) or [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["row", "start", "run"])

    return dealt.mapInArrow(locate, "row long, start long, run long")


def remove_later_copies(docs: DataFrame, words: int = 20, crowd: int = 62) -> DataFrame:
    """doc_id, n_words, n_removed and ``text`` (the words left, joined by one space) for every row.

    A word goes if it lies in a window of ``words`` words that also starts earlier: in a
    document of smaller doc_id, or further up in the same one. So the first copy of a
    passage stays. A NULL text counts as empty. NULL doc_ids come first. Rows with the same
    doc_id are separate documents if their texts differ; if not, they are one document and
    each gets its result. An empty table gives an empty one. Other columns are ignored.

    The texts around one anchor are spread over several shards if their hashes have set more than
    ``crowd`` of 64 bits, which takes some 200 different texts. This doesn't change the result.
    """
    rows = _rows(docs)
    wanted = _recurring(_anchored(rows, words), crowd)
    found = _located(stored(_lettered(rows, wanted, words), "lettered-texts", "zstd"), words)
    cuts = found.groupBy(F.col("row").alias("cut_row")).agg(F.collect_set(F.struct("start", "run")).alias("cuts"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, texts = [], [], []
            for text, cuts in zip(batch["text"], batch["cuts"].to_pylist()):
                data = text.as_buffer()
                begins, ends = word_edges(np.frombuffer(data or b"", np.uint8))
                left = np.ones(len(begins), bool)
                for c in cuts or ():
                    left[c["start"] : c["start"] + c["run"] + words - 1] = False
                raw = data.to_pybytes() if data else b""
                texts.append(b" ".join([raw[a:b] for a, b in zip(begins[left].tolist(), ends[left].tolist())]))
                counts.append(len(left))
                removed.append(int((~left).sum()))
            columns = [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "text"])

    joined = rows.join(cuts, F.col("row") == F.col("cut_row"), "left").select(F.col("doc_id").cast("long"), "text", "cuts")
    return joined.mapInArrow(keep, "doc_id long, n_words long, n_removed long, text string")


def remove_corpus_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove later copies of 20-word phrases from the whole corpus and return what is left, as digests."""
    return remove_later_copies(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
