"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed into phrases, each the shortest string not yet seen as one.
Texts that compress well together share phrases. The set of phrases is hashed
and reduced to minimum-hash values, so the share of equal values estimates how
much two documents' dictionaries have in common.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stocksight.llm.hashing import stretch_hashes
from stocksight.llm.ordering import BUCKET, bucketed
from stocksight.llm.tables import read_documents

VALUES = 64
HEX_DIGITS = 4  # kept of each minimum
PHRASES = 4096  # hashed at once
# Multiplying by an odd number permutes the 64-bit hashes.
FACTORS = np.random.default_rng(20).integers(0, 2**63, (VALUES, 1), np.uint64) * np.uint64(2) + np.uint64(1)


def phrase_ends(text: str) -> list[int]:
    """End of each phrase; what remains at the end of the text is a phrase too."""
    seen: set[str] = set()
    ends, phrase = [], ""
    for i, char in enumerate(text, 1):
        phrase += char
        if phrase not in seen:
            seen.add(phrase)
            ends.append(i)
            phrase = ""
    return ends + [len(text)] if phrase else ends


def phrase_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each phrase."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.array(phrase_ends(text), np.int64)
    return stretch_hashes(codes, np.concatenate([[0], ends[:-1]]), ends)


def fingerprint(text: str) -> str:
    """64 minima of four hexadecimal digits each; an empty text has an empty fingerprint."""
    if not text:
        return ""
    hashes = np.unique(phrase_hashes(text))
    minima = np.full(VALUES, np.iinfo(np.uint64).max)
    for k in range(0, len(hashes), PHRASES):
        minima = np.minimum(minima, (hashes[k : k + PHRASES] * FACTORS).min(axis=1))
    return (minima & np.uint64(0xFFFF)).astype(">u2").tobytes().hex()


@F.arrow_udf(StringType())
def lz_fingerprint(texts: pa.Array) -> pa.Array:
    """Fingerprint of every text; NULL counts as empty."""
    return pa.array([fingerprint(t.as_py() or "") for t in texts], pa.string())


def likeness(left: Column, right: Column) -> Column:
    """Share of equal minima, 0 to 1: two empty texts are alike, an empty and another text are not."""
    same = sum(
        (F.substring(left, k * HEX_DIGITS + 1, HEX_DIGITS) == F.substring(right, k * HEX_DIGITS + 1, HEX_DIGITS)).cast("int")
        for k in range(VALUES)
    )
    return F.when(left == right, 1.0).when((left == "") | (right == ""), 0.0).otherwise(same / VALUES)


def with_next_text(docs: DataFrame) -> DataFrame:
    """doc_id, text, ``next_text`` by ascending doc_id (after the last, the first), and the row's bucket.

    The first document of each bucket is copied behind the last one of the
    bucket before it, marked by ``copied``.
    """
    rows = bucketed(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "doc_id")
    heads = rows.groupBy(BUCKET).agg(F.min("doc_id").alias("head_id"))
    around = Window.orderBy(BUCKET)
    everything = around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # One row for each bucket; their number depends on the shuffle width alone.
    heads = heads.select(
        F.col(BUCKET).alias("head_bucket"),
        "head_id",
        F.coalesce(F.lag(BUCKET).over(around), F.last(BUCKET).over(everything)).alias("before_bucket"),
    )
    first = rows.join(
        F.broadcast(heads), (F.col(BUCKET) == F.col("head_bucket")) & F.col("doc_id").eqNullSafe(F.col("head_id"))
    )
    copies = first.select("doc_id", "text", F.col("before_bucket").alias(BUCKET), F.lit(True).alias("copied"))
    everyone = rows.select("doc_id", "text", BUCKET, F.lit(False).alias("copied")).unionByName(copies)
    order = Window.partitionBy(BUCKET).orderBy("copied", "doc_id")
    return everyone.withColumn("next_text", F.lead("text").over(order))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """doc_id and ``fingerprint`` of every row; other columns are ignored."""
    return docs.select("doc_id", lz_fingerprint(F.col("text")).alias("fingerprint"))


def compare_with_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document, a copy whose second half comes from the next document, and compare.

    Shows how likeness falls from an edited copy to an unrelated neighbour.
    """
    rows = with_next_text(read_documents(spark, data_dir))
    length, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - half), F.substring("next_text", F.lit(1), half))
    marked = rows.select(
        "doc_id",
        BUCKET,
        "copied",
        length.cast("long").alias("n_chars"),
        F.sha2(edited, 256).alias("edited_sha256"),
        lz_fingerprint(F.col("text")).alias("fingerprint"),
        lz_fingerprint(edited).alias("edited_fingerprint"),
    )
    order = Window.partitionBy(BUCKET).orderBy("copied", "doc_id")
    following = marked.withColumn("next_fingerprint", F.lead("fingerprint").over(order)).where(~F.col("copied"))
    return following.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
