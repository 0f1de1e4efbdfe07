"""Grouping spelling variants of the words of a corpus.

Words one edit apart are found by scanning sorted lists. The scan keeps one row of the
edit matrix for each letter of the current word, and the next word reuses the rows of
the prefix that both share. Only three cells of a row can hold a distance of at
most one. Once all three exceed it, every following word with that prefix is skipped.

A list that is too long for one scan is split. One edit leaves either the first or the second half
of a word as it is, so words with an equal half go to a list of their own, in which only the other
half is compared. Halves are halved again until every list is short.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksight.llm.tables import stored

LETTER_RUN = r"[A-Za-z\x{C0}-\x{FF}]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LIST_WORDS = 250  # more than there are letters, so that splitting always ends


def letter_runs(docs: DataFrame) -> DataFrame:
    """doc_id and word of every run of letters in the texts, A-Z in lower case."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTER_RUN), F.lit(0))).alias("word"))
    return runs.withColumn("word", F.translate("word", UPPER, LOWER))


def count_words(runs: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """word and n (its rows in ``runs``) of the words that are long and frequent enough."""
    long = runs.where(F.length("word") >= least_length)
    return long.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def near_places(words: list[str]) -> Iterator[tuple[int, int]]:
    """Places (i, j) with i < j of words of a sorted list that are exactly one edit apart."""
    count = len(words)
    shared = [0] * (count + 1)  # shared[j]: length of the prefix that words j - 1 and j have in common
    for j in range(1, count):
        a, b = words[j - 1], words[j]
        k = 0
        while k < len(a) and k < len(b) and a[k] == b[k]:
            k += 1
        shared[j] = k
    for i, word in enumerate(words):
        size = len(word)
        # rows[d]: edits between the first d letters of the other word and the first d - 1, d and d + 1 of this one.
        rows = [(2, 0, 1)]
        j = i + 1
        while j < count:
            other = words[j]
            depth = len(rows) - 1
            low, same, high = rows[-1]
            while depth < len(other):
                letter = other[depth]
                depth += 1
                # The cell on the left stands for this word's prefix that is one letter shorter.
                left = min(same + 1, low + (0 < depth - 1 <= size and word[depth - 2] != letter)) if depth > 1 else 1
                middle = min(high + 1, left + 1, same + (depth > size or word[depth - 1] != letter))
                right = min(middle + 1, high + (depth >= size or word[depth] != letter))
                low, same, high = left, middle, right
                rows.append((low, same, high))
                if low > 1 and same > 1 and high > 1:
                    break
            else:
                cell = size - len(other) + 1
                if 0 <= cell <= 2 and rows[-1][cell] == 1:
                    yield i, j
            dead = len(rows) - 1 if low > 1 and same > 1 and high > 1 else count + len(other) + 1
            j += 1
            while j < count and shared[j] >= dead:
                j += 1
            reach = min(shared[j], len(rows) - 1) if j < count else 0
            del rows[reach + 1 :]


def _split(lists: DataFrame) -> DataFrame:
    """Cut every (key, core, word) at half of its core: one row for each half that a near word may share."""
    size = F.length("core")
    # The longer of two near words sets where both are cut, and a word may be the shorter one.
    cuts = F.array_distinct(F.array(F.floor(size / 2).cast("int"), F.floor((size + 1) / 2).cast("int")))
    cut = lists.withColumn("cut", F.explode(cuts))
    cut = cut.withColumn("front", F.explode(F.array(F.lit(True), F.lit(False))))
    half = F.when(F.col("front"), F.substring("core", F.lit(1), F.col("cut"))).otherwise(F.right("core", F.col("cut")))
    rest = F.when(F.col("front"), F.substring("core", F.col("cut") + 1, size)).otherwise(
        F.substring("core", F.lit(1), size - F.col("cut"))
    )
    return cut.select(F.md5(F.concat_ws("/", "key", "cut", "front", half)).alias("key"), rest.alias("core"), "word")


def near_pairs(words: DataFrame) -> DataFrame:
    """a and b: every two distinct words exactly one inserted, deleted or replaced letter apart, once."""
    lists = _split(words.select(F.lit("").alias("key"), F.col("word").alias("core"), "word"))
    short = None
    while True:
        lists = stored(lists, "word-lists")
        sizes = lists.groupBy("key").count()
        large = stored(sizes.where(F.col("count") > LIST_WORDS).select("key"), "long-lists")
        # A list of one word has no pairs.
        several = sizes.where((F.col("count") > 1) & (F.col("count") <= LIST_WORDS)).select("key")
        ready = lists.join(several, "key", "left_semi")
        short = ready if short is None else short.unionByName(ready)
        if large.isEmpty():
            break
        lists = _split(lists.join(large, "key", "left_semi"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[tuple[str, str]] = []
        last = None
        for batch in batches:
            found = []
            for key, core, word in zip(*(batch[c].to_pylist() for c in ("key", "core", "word"))):
                if key != last:
                    found += pairs(group)
                    last, group = key, []
                group.append((core, word))
            yield table(found)
        yield table(pairs(group))

    def pairs(group: list[tuple[str, str]]) -> list[tuple[str, str]]:
        group.sort()
        return [(group[i][1], group[j][1]) for i, j in near_places([core for core, _ in group])]

    def table(found: list[tuple[str, str]]) -> pa.RecordBatch:
        ends = [sorted(p) for p in found]
        return pa.RecordBatch.from_arrays([pa.array([e[k] for e in ends], pa.string()) for k in (0, 1)], ["a", "b"])

    sorted_lists = short.repartition("key").sortWithinPartitions("key")
    return sorted_lists.mapInArrow(scan, "a string, b string").distinct()


def group_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """word, n, n_near, form, form_n and root of every row of ``words`` (word, n).

    ``n_near`` counts the words exactly one inserted, deleted or replaced letter away. ``form`` is
    the most frequent of them (of equally frequent ones the smallest) if it is at least ``ratio``
    times as frequent as the word, else NULL. ``root`` is where following forms ends, the word
    itself if it has none. ``ratio`` must exceed 1, so that chains end. Words are distinct and not NULL.
    """
    words = stored(words.select("word", "n"), "words")
    pairs = stored(near_pairs(words), "near-words")
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("other")).union(pairs.select("b", "a"))
    counts = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    # The most frequent word is the least by negative count, and ties fall to the smallest.
    best = both.join(counts, "other").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best")
    )
    follows = -F.col("best.less") >= ratio * F.col("n")
    forms = stored(
        words.join(best, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(follows, F.col("best.other")).alias("form"),
            F.when(follows, -F.col("best.less")).alias("form_n"),
        ),
        "forms",
    )
    return forms.join(_roots(forms), "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(forms: DataFrame) -> DataFrame:
    """word and root of the words that have a form; each step doubles how far a word has followed."""
    steps = stored(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        moved = stored(steps.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"), "onward"), "roots")
        steps = moved.select("word", "root")
        if moved.where("onward IS NOT NULL").isEmpty():
            return steps


def find_variants(docs: DataFrame) -> DataFrame:
    """The spelling variants among the words of a corpus.

    NULL and empty texts have no words, repeated rows count each time, and an empty
    table gives an empty one. Columns other than doc_id and text are ignored.
    """
    return group_variants(count_words(letter_runs(docs)))
