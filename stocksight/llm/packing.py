"""Packing documents into training sequences with a steady mixture of sources.

Every source has a queue of tokens, document after document. In each round a
source earns credit in proportion to its share of the mixture and sends as many
tokens; a document is cut where the credit ends and goes on in the next round.
Only fractions of a token are carried over. Since credit grows evenly, the round
that sends a token follows from its place in the queue: no task needs to replay
the earlier rounds, and places carry across partitions as running totals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksight.llm.idfiles import pack, unpack
from stocksight.llm.ordering import running_total
from stocksight.llm.tables import read_documents, stored
from stocksight.llm.tokens import ID, id_batches, tokenizer_file

BITS = 16
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, source string"


def _packed_ids(docs: DataFrame, vocabulary_file: str, end_id: int) -> DataFrame:
    """doc_id, source, n_tokens and the packed ids of each document, with its end id."""
    encode = id_batches(vocabulary_file)

    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = ID.type(end_id).tobytes()
        for batch, encoded in encode(batches):
            ids = [np.frombuffer(x.as_py() + end, ID) for x in encoded]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch["doc_id"],
                    "source": batch["source"],
                    "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
                    "packed": pa.array([pack(x, BITS) for x in ids], pa.binary()),
                }
            )

    return docs.select("doc_id", "source", "text").mapInArrow(
        shrink, "doc_id long, source string, n_tokens long, packed binary"
    )


def schedule(sizes: DataFrame, round_tokens: int, mixture: dict[str, float] | None = None) -> DataFrame:
    """Cut the documents row_id, source, n_tokens into the parts that each round sends.

    Returns row_id, source, round, ``first`` (tokens of the document before the
    part), ``length`` and ``position`` (tokens sent before). ``mixture`` gives each
    source's share of a round. Without it, shares are those of the corpus, so all
    queues end together. Sources that it leaves out share a round as one more part
    of the mean size. A source that runs dry leaves its credit unused, and the
    others go on.
    """
    totals = sizes.groupBy("source").agg(F.sum("n_tokens").alias("share"))
    if mixture:
        rest = sum(mixture.values()) / len(mixture)
        named = F.create_map(*[F.lit(x) for pair in mixture.items() for x in pair])
        totals = totals.withColumn("share", F.coalesce(named[F.coalesce("source", F.lit(""))], F.lit(rest)).cast("double"))
    quanta = totals.crossJoin(F.broadcast(totals.agg(F.sum("share").alias("all_shares")))).select(
        F.col("source").alias("quantum_source"), (F.col("share") / F.col("all_shares") * round_tokens).alias("quantum")
    )
    queued = running_total(sizes, "n_tokens", ["row_id"], "queued", within="source")
    # Slice k of a queue starts at token k * step. It is what one round sends, or a single token if rounds send less.
    step, k = F.greatest("quantum", F.lit(1.0)), F.col("slice")
    start, end = F.col("queued"), F.col("queued") + F.col("n_tokens")
    slices = F.sequence(F.greatest(F.floor((start - 1) / step), F.lit(0)), F.floor(end / step))
    parts = (
        queued.join(quanta, F.col("source").eqNullSafe(F.col("quantum_source")))
        .withColumn("slice", F.explode(slices))
        .withColumn("first", F.greatest(start, F.ceil(k * step)) - start)
        .withColumn("length", F.least(end, F.ceil((k + 1) * step)) - start - F.col("first"))
        .where("length > 0")
        .select("row_id", "source", F.floor(k * (step / F.col("quantum"))).alias("round"), "first", "length")
    )
    return running_total(stored(parts, "packing-rounds"), "length", ["round", "source", "row_id"], "position")


def pack_documents(
    docs: DataFrame,
    vocabulary_file: str,
    end_id: int = 0,
    sequence_tokens: int = 1024,
    round_sequences: int = 64,
    mixture: dict[str, float] | None = None,
) -> DataFrame:
    """Pieces of documents with their place in the sequences.

    Returns doc_id, start, length, ids (binary), doc_tokens, sequence_id, offset
    and source. Pieces follow each other without gaps, so only the last sequence
    can be short. Documents are cut where a sequence is full, and where their
    source has filled its share of ``round_sequences`` sequences. A NULL text
    counts as empty and still has its end id; NULL sources are a source of their
    own; repeated rows are all packed. Token ids must be below 65,536.
    """
    encoded = stored(
        _packed_ids(docs, vocabulary_file, end_id).withColumn("row_id", F.monotonically_increasing_id()), "packing-ids"
    )
    planned = schedule(encoded.select("row_id", "source", "n_tokens"), round_sequences * sequence_tokens, mixture)
    parts = planned.groupBy("row_id").agg(F.collect_list(F.struct("first", "length", "position")).alias("parts"))
    placed = encoded.join(parts, "row_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                n = row["n_tokens"]
                ids = unpack(row["packed"], BITS, n).tobytes()
                for part in row["parts"]:
                    a, position, end = part["first"], part["position"], part["position"] + part["length"]
                    while position < end:
                        sequence, offset = divmod(position, sequence_tokens)
                        size = min(sequence_tokens - offset, end - position)
                        piece = ids[4 * a : 4 * (a + size)]
                        rows.append((row["doc_id"], a, size, piece, n, sequence, offset, row["source"]))
                        a, position = a + size, position + size
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), PIECE_TYPES)], PIECE_NAMES)

    return placed.select("doc_id", "source", "n_tokens", "packed", "parts").mapInArrow(cut, PIECES)


PIECE_NAMES = [part.split()[0] for part in PIECES.split(", ")]
PIECE_TYPES = [{"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}[p.split()[1]] for p in PIECES.split(", ")]


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the whole corpus into sequences of 1024 tokens, in the mixture of its sources."""
    pieces = pack_documents(read_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )
