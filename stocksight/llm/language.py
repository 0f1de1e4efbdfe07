"""Language identification with error-correcting output codes.

Each language has a codeword. One binary classifier for each bit reads the
byte n-grams of a text and says whether its language has that bit set. The
language whose codeword fits all answers best wins, sure answers of accurate
classifiers counting most. A narrow win is flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocksight.llm.tables import read_documents

FEATURES = 4096
PREDICTION = T.StructType().add("lang", T.StringType()).add("score", T.DoubleType()).add("ambiguous", T.BooleanType())
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
# Letters in lower case, everything else of ASCII as a space.
FOLD = bytes(ord(chr(b).lower()) if chr(b).isalpha() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))


def codewords(count: int, seed: int = 5) -> np.ndarray:
    """One row of -1 and 1 for each of ``count`` languages.

    Up to five languages take every distinct split in two; more take the
    random code, out of 200, whose closest rows differ most.
    """
    if count <= 5:
        splits = np.arange(1, max(2, 2 ** (count - 1)))
        bits = (splits[None, :] >> np.arange(count)[:, None]) & 1
        return np.where(bits == 1, 1, -1)
    draw, width = np.random.default_rng(seed), 10 * count.bit_length()
    codes = [draw.choice([-1, 1], (count, width)) for _ in range(200)]
    return max(codes, key=lambda c: -np.max(c @ c.T - 2 * width * np.eye(count)))


def features(text: str) -> np.ndarray:
    """Hashed counts of one to three bytes in a row, dampened and scaled to length 1."""
    data = np.frombuffer(b" " + text.encode("utf-8", "replace").translate(FOLD) + b" ", np.uint8).astype(np.uint32)
    data = data[np.concatenate([[True], (data[1:] != 32) | (data[:-1] != 32)])]  # runs of spaces count once
    pairs = data[:-1] << 8 | data[1:]
    triples = pairs[:-1] << 8 | data[2:]
    counts = np.zeros(FEATURES)
    for grams, salt in ((data, 1), (pairs, 2), (triples, 3)):
        hashed = (grams + np.uint32(salt << 24)) * np.uint32(2654435761)
        counts += np.bincount(hashed >> np.uint32(20), minlength=FEATURES)
    damped = np.sqrt(counts)
    return (damped / np.linalg.norm(damped)).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # language x bit
    weights: np.ndarray  # feature x bit
    bias: np.ndarray
    trust: np.ndarray  # weight of each bit's loss

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, bool]]:
        """Language, score from 0 to 1, and whether the two best lie close, for each text."""
        out = []
        for text in texts:
            if not text or not LETTER.search(text):
                out.append((UNKNOWN, 0.0, True))
                continue
            margins = features(text) @ self.weights + self.bias
            losses = np.logaddexp(0, -self.codes * margins) @ self.trust
            fit = np.exp(losses.min() - losses)
            chances = np.sort(fit / fit.sum())
            close = len(chances) > 1 and chances[-1] < 2 * chances[-2]
            out.append((self.languages[int(np.argmin(losses))], float(chances[-1]), bool(close)))
        return out


def train(texts: list[str], languages: list[str], steps: int = 300, rate: float = 20.0) -> LanguageModel:
    """Fit one logistic classifier for each bit by gradient descent."""
    names = sorted(set(languages))
    codes = codewords(len(names))
    inputs = np.stack([features(t) for t in texts])
    place = {name: i for i, name in enumerate(names)}
    labels = np.array([place[x] for x in languages])
    wanted = codes[labels].astype(np.float32)
    # Rare languages weigh as much as common ones.
    share = (1 / np.bincount(labels)[labels] / len(names)).astype(np.float32)[:, None]
    weights, bias = np.zeros((FEATURES, codes.shape[1]), np.float32), np.zeros(codes.shape[1], np.float32)
    for _ in range(steps):
        pull = share * wanted / (1 + np.exp(np.clip(wanted * (inputs @ weights + bias), -30, 30)))
        weights += rate * (inputs.T @ pull - 1e-5 * weights)
        bias += pull.sum(axis=0)
    right = (share * (wanted * (inputs @ weights + bias) > 0)).sum(axis=0)
    return LanguageModel(names, codes, weights, bias, np.clip(2 * right - 1, 0.01, 1))


def training_sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """Up to ``per_language`` texts of each language: those whose doc_id has the smallest hashes.

    Only hashes in a range that holds about twice as many documents are ranked,
    so the rows to rank do not grow with the corpus. The table of counts has one
    row for each language, as the model does.
    """
    named = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    share = F.lit(2.0 * per_language) / F.col("documents")
    near = (
        named.select("doc_id", "lang")
        .join(F.broadcast(named.groupBy("lang").agg(F.count("*").alias("documents"))), "lang")
        .where(F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5 <= share)
    )
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
    return named.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id").select("text", "lang")


def fit_languages(labelled: DataFrame, per_language: int = 500) -> LanguageModel | None:
    """Train on a bounded sample of text and lang; None if no row has a text with letters and a language."""
    rows = [r for r in training_sample(labelled, per_language).collect() if LETTER.search(r["text"])]
    return train([r["text"] for r in rows], [r["lang"] for r in rows]) if rows else None


def predict_language(text: Column, model: LanguageModel | None) -> Column:
    """Struct of lang, score and ambiguous; ``und`` for a text that is NULL or has no letter."""

    @F.arrow_udf(PREDICTION)
    def predict(texts: pa.Array) -> pa.Array:
        values = (t.as_py() for t in texts)
        found = [p for t in values for p in (model.predict([t]) if model else [(UNKNOWN, 0.0, True)])]
        columns = list(zip(*found)) or [(), (), ()]
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.float64(), pa.bool_()))], ["lang", "score", "ambiguous"]
        )

    return predict(text)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document; a fifth of them is held out of training."""
    docs = read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predict_language(F.col("text"), model).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"), "found.ambiguous"
    )
