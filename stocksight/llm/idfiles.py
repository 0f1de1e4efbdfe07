"""Token ids in bit-packed files.

A file row is a block of whole documents: their ids, each in the fewest bits
that hold the vocabulary, with the documents' ids and lengths beside them. All
blocks together hold the corpus in ascending doc_id order. Files are written by
Spark's Parquet writer, so a lost task leaves no half-written block, and a
block unpacks as one NumPy array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksight.llm.ordering import running_total
from stocksight.llm.tables import read_documents
from stocksight.llm.tokens import ID, id_batches, tokenizer_file
from stocksight.session import output_dir

BLOCK_IDS = 65_536
BLOCKS = "first_doc long, block long, bits int, n_ids long, doc_ids array<long>, lengths array<int>, packed binary"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Write each id in ``bits`` bits, the highest first."""
    octets = ids.astype(">u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return octets[:, 4 - bits // 8 :].tobytes()
    spread = np.unpackbits(octets, axis=1)
    return np.packbits(spread[:, 32 - bits :]).tobytes()


def unpack(packed: bytes, bits: int, count: int, start: int = 0) -> np.ndarray:
    """``count`` ids from the ``start``-th on, reading only the bytes that hold them."""
    first, last = start * bits, (start + count) * bits
    part = np.frombuffer(packed, np.uint8)[first // 8 : -(-last // 8)]
    if bits % 8 == 0:
        octets = np.zeros((count, 4), np.uint8)
        octets[:, 4 - bits // 8 :] = part.reshape(count, -1) if count else 0
        return octets.view(">u4").ravel().astype(ID)
    spread = np.zeros((count, 32), np.uint8)
    spread[:, 32 - bits :] = np.unpackbits(part)[first % 8 : first % 8 + count * bits].reshape(count, bits)
    return np.packbits(spread, axis=1).view(">u4").ravel().astype(ID)


def write_token_ids(docs: DataFrame, path: str, vocabulary_file: str, vocabulary_size: int, end_id: int | None) -> None:
    """Encode ``text`` and write the ids, followed by ``end_id`` for each document, in doc_id order.

    NULL texts count as empty and NULL doc_ids come first; repeated rows are
    all written. Columns other than doc_id and text are ignored.
    """
    bits = max(1, (vocabulary_size - 1).bit_length())
    tail = b"" if end_id is None else ID.type(end_id).tobytes()
    encode = id_batches(vocabulary_file)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, parts, size, block = [], [], 0, 0
        for batch, encoded in encode(batches):
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
                if parts and size + len(ids.as_buffer()) > BLOCK_IDS * ID.itemsize:
                    yield packed(doc_ids, parts, block)
                    doc_ids, parts, size, block = [], [], 0, block + 1
                doc_ids.append(doc_id)
                parts.append(ids.as_py() + tail)
                size += len(parts[-1])
        if parts:
            yield packed(doc_ids, parts, block)

    def packed(doc_ids: list, parts: list[bytes], block: int) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(parts), ID)
        row = {
            "first_doc": doc_ids[0],
            "block": block,
            "bits": bits,
            "n_ids": len(ids),
            "doc_ids": doc_ids,
            "lengths": [len(p) // ID.itemsize for p in parts],
            "packed": pack(ids, bits),
        }
        return pa.RecordBatch.from_pylist([row], schema=BLOCK_SCHEMA)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCKS).write.parquet(path)


BLOCK_SCHEMA = pa.schema(
    [
        ("first_doc", pa.int64()),
        ("block", pa.int64()),
        ("bits", pa.int32()),
        ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int32())),
        ("packed", pa.binary()),
    ]
)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, ``start`` (ids of all documents before it) and ``ids`` as binary, from written files."""
    blocks = spark.read.schema(BLOCKS).parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["packed"], row["bits"], row["n_ids"]).tobytes()
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "start": pa.array(starts + row["start"], pa.int64()),
                        "ids": pa.array([ids[a * 4 : b * 4] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()),
                    }
                )

    starts = running_total(blocks.select("first_doc", "block", "n_ids"), "n_ids", ["first_doc", "block"], "start")
    keyed = starts.select(F.col("first_doc").alias("at_doc"), F.col("block").alias("at_block"), "start")
    placed = blocks.join(keyed, F.col("first_doc").eqNullSafe(F.col("at_doc")) & (F.col("block") == F.col("at_block")))
    return placed.select("bits", "n_ids", "doc_ids", "lengths", "packed", "start").mapInArrow(
        documents, "doc_id long, start long, ids binary"
    )


def write_and_read_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as packed ids with an end id after each document, and check what the files hold."""
    path = output_dir(spark, "token-ids")
    write_token_ids(
        read_documents(spark, data_dir), path, tokenizer_file("byte_bpe_50k.json"), vocabulary_size=50_257, end_id=2
    )
    return read_token_ids(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / ID.itemsize).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
