"""Quality rules whose limits adapt to each language and source.

Every document gets a few measures of its words and lines. Quantile sketches
of these measures, one for each language and source, say what is usual there;
a document far outside the usual range is rejected. Sketches merge, so small
sources borrow the range of their language, and small languages that of the
whole corpus. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksight.llm.tables import read_documents, stored

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

# Measure: the least distance above the median that counts as unusual. It keeps
# a group whose documents are all alike from rejecting every small difference.
MEASURES = {
    "symbols_per_word": 0.2,
    "dup_line_share": 0.45,
    "repeat_word_share": 0.35,
    "chars_per_word": 3.0,
}


def _repeat_words(hashes: Column) -> Column:
    """Sorted (window hash, position) pairs of all three-word windows."""
    count = F.greatest(F.size(hashes) - 2, F.lit(0))
    windows = F.arrays_zip(
        F.slice(hashes, F.lit(1), count).alias("a"),
        F.slice(hashes, F.lit(2), count).alias("b"),
        F.slice(hashes, F.lit(3), count).alias("c"),
    )
    return F.sort_array(
        F.transform(windows, lambda w, i: F.struct(F.xxhash64(w["a"], w["b"], w["c"]).alias("h"), i.alias("i")))
    )


def _covered(windows: Column) -> Column:
    """Words inside windows whose hash has an equal neighbour in ``windows``."""
    none = F.array(F.lit(None).cast("struct<h:bigint,i:int>"))
    beside = F.arrays_zip(
        windows.alias("now"),
        F.slice(F.concat(none, windows), F.lit(1), F.size(windows)).alias("before"),
        F.slice(F.concat(windows, none), F.lit(2), F.size(windows)).alias("after"),
    )
    found = F.filter(
        beside,
        lambda z: F.coalesce(z["now"]["h"] == z["before"]["h"], F.lit(False))
        | F.coalesce(z["now"]["h"] == z["after"]["h"], F.lit(False)),
    )
    starts = F.sort_array(F.transform(found, lambda z: z["now"]["i"]))
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda s, i: F.struct((i + 3).alias("end"), (s["n"] + i + 3 - F.greatest(s["end"], i)).alias("n")),
        lambda s: s["n"],
    )


def measure(docs: DataFrame) -> DataFrame:
    """Word and line counts of each document, with ``base_failed``.

    Words are runs without space, tab, line or page breaks. A NULL text counts
    as empty. ``base_failed`` marks fewer than 50 words, or more than half of
    the words in three-word windows that the text repeats.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(
        "doc_id",
        "lang",
        "source",
        F.transform(words, lambda w: F.xxhash64(w)).alias("hashes"),
        F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.transform(lines, lambda line: F.xxhash64(line)).alias("lines"),
    )
    windowed = counted.select(
        "doc_id",
        "lang",
        "source",
        F.size("hashes").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeat_words(F.col("hashes")).alias("windows"),
    )
    n_words, n_repeat = F.col("n_words"), F.col("n_repeat_words")
    return (
        windowed.withColumn("n_repeat_words", _covered(F.col("windows")).cast("long"))
        .drop("windows")
        .withColumn("base_failed", (n_words < 50) | (100 * n_repeat > 50 * n_words))
    )


def _shares(measured: DataFrame) -> DataFrame:
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return measured.withColumns(
        {
            "symbols_per_word": F.col("n_symbols") / words,
            "dup_line_share": F.col("n_dup_lines") / lines,
            "repeat_word_share": F.col("n_repeat_words") / words,
            "chars_per_word": F.col("word_chars") / words,
        }
    )


def _limits(sketches: DataFrame, spread: float) -> DataFrame:
    """Replace each sketch by its upper limit: median plus ``spread`` times the upper quartile's distance."""
    out = sketches
    for name, least in MEASURES.items():
        quantile = lambda q, c=name: F.kll_sketch_get_quantile_double(F.col(c), F.lit(q))
        out = out.withColumn(
            f"limit_{name}", quantile(0.5) + F.greatest(spread * (quantile(0.75) - quantile(0.5)), F.lit(least))
        )
    return out.drop(*MEASURES)


def adaptive_limits(measured: DataFrame, spread: float = 8.0, least_docs: int = 100) -> DataFrame:
    """Upper limit of each measure for every language and source.

    A group with fewer than ``least_docs`` documents that pass the base rules
    takes the limits of its language, or else those of the whole corpus. NULL
    languages and sources are groups of their own.
    """
    sound = _shares(measured).where(~F.col("base_failed"))
    groups = measured.select("lang", "source").distinct()
    by_source = stored(
        sound.groupBy("lang", "source").agg(
            F.count("*").alias("n"), *[F.kll_sketch_agg_double(F.col(m)).alias(m) for m in MEASURES]
        ),
        "quality-sketches",
    )
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(F.col(m)).alias(m) for m in MEASURES]]
    by_lang = by_source.groupBy("lang").agg(*merged)
    overall = by_source.groupBy().agg(*merged).where(F.col("n") > 0)
    levels = []
    for k, sketches in enumerate((by_source, by_lang, overall)):
        limits = _limits(sketches.where(F.col("n") >= (least_docs if k < 2 else 1)), spread)
        levels.append(limits.select(*[F.col(c).alias(f"{c}_{k}") for c in limits.columns if c != "n"]))
    source, lang, whole = levels
    out = (
        groups.join(source, F.col("lang").eqNullSafe(F.col("lang_0")) & F.col("source").eqNullSafe(F.col("source_0")), "left")
        .join(lang, F.col("lang").eqNullSafe(F.col("lang_1")), "left")
        .join(F.broadcast(whole), F.lit(True), "left")
    )
    return out.select(
        F.col("lang").alias("limit_lang"),
        F.col("source").alias("limit_source"),
        *[F.coalesce(*[F.col(f"limit_{m}_{k}") for k in range(3)]).alias(f"limit_{m}") for m in MEASURES],
    )


def apply_quality_rules(docs: DataFrame, spread: float = 8.0, least_docs: int = 100) -> DataFrame:
    """One row for each document with its measures, ``base_failed`` and ``kept``.

    ``docs`` needs doc_id, text, lang and source; other columns are ignored and
    repeated rows are judged each on their own. A document is kept if it passes
    the base rules and no measure exceeds the limit of its language and source.
    An empty table gives an empty result.
    """
    measured = stored(measure(docs), "quality-measures")
    limits = adaptive_limits(measured, spread, least_docs)
    within = F.lit(True)
    for name in MEASURES:
        within = within & F.coalesce(F.col(name) <= F.col(f"limit_{name}"), F.lit(True))
    joined = _shares(measured).join(
        limits, F.col("lang").eqNullSafe(F.col("limit_lang")) & F.col("source").eqNullSafe(F.col("limit_source")), "left"
    )
    return joined.withColumn("kept", ~F.col("base_failed") & within).select(*measured.columns, "kept")


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the whole corpus by the adaptive quality rules."""
    return apply_quality_rules(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
