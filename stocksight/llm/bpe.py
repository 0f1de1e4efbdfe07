"""Byte-level BPE with segment trees.

Each piece of a text keeps a segment tree over its byte positions. A leaf holds
the rank of the pair that starts there; the root holds the leftmost pair of
lowest rank. A merge changes three leaves, those of the merged pair and of its
live neighbours, and their paths to the root. The trees of all pieces of a
similar length are updated together, as rows of one array.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksight.llm.tables import read_documents
from stocksight.llm.tokens import ID, TextEncoder, ragged, slices, tokenizer_file

# How a text is cut into pieces before bytes are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.int64(1) << 60
ROWS = 20_000


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file (base64 token and rank on each line), by rank."""
    pairs = [line.split() for line in Path(path).read_bytes().splitlines() if line]
    tokens = [b""] * (1 + max(int(rank) for _, rank in pairs))
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class BytePairCodec:
    """Encodes texts by ``tokens`` (the token of each rank) and decodes their ids."""

    def __init__(self, tokens: tuple[bytes, ...], pattern: str = SPLIT_PATTERN):
        self.ranks = {t: i for i, t in enumerate(tokens) if t}
        self.find = regex.compile(pattern).findall
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)])
        self.width = len(tokens)
        pairs = {
            self.ranks[t[:k]] * self.width + self.ranks[t[k:]]: i
            for t, i in self.ranks.items()
            for k in range(1, len(t))
            if t[:k] in self.ranks and t[k:] in self.ranks
        }
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_sizes = np.array([len(t) for t in tokens], np.int64)
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.encode = TextEncoder(self.encode_texts, self.encode_texts)

    def encode_texts(self, texts: list[str]) -> list[bytes]:
        """Ids of each string, as bytes."""
        pieces = [[p.encode() for p in self.find(t)] for t in texts]
        ids = self._encode_pieces(list({p for ps in pieces for p in ps}))
        return [b"".join([ids[p] for p in ps]) for ps in pieces]

    def _encode_pieces(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """A piece that is a token is its own id; the others are merged, those of a size class together."""
        out, classes = {}, {}
        for p in pieces:
            if p in self.ranks:
                out[p] = ID.type(self.ranks[p]).tobytes()
            else:
                classes.setdefault((len(p) - 1).bit_length(), []).append(p)
        for bits, group in classes.items():
            rows = max(1, (ROWS * 8) >> bits)
            for k in range(0, len(group), rows):
                part = group[k : k + rows]
                out.update(zip(part, self._merge(part, 1 << bits)))
        return out

    def _pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that two tokens make, or NONE; a negative id stands for no token."""
        keys = left * self.width + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        hit = (self.pair_keys[at] == keys) & (right >= 0) if len(self.pair_keys) else np.zeros(len(keys), bool)
        return np.where(hit, self.pair_ranks[at], NONE) if hit.any() else np.full(len(keys), NONE)

    def _merge(self, pieces: list[bytes], size: int) -> list[bytes]:
        """Merge pieces of up to ``size`` (a power of two) bytes, all in step."""
        n = len(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, n)
        inside = np.arange(size) < lengths[:, None]
        # Column ``size`` is the place after the last byte: no token.
        ids = np.full((n, size + 1), -1, np.int64)
        ids[:, :size][inside] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.where(np.arange(1, size + 1) < lengths[:, None], np.arange(1, size + 1), size)
        before = np.tile(np.arange(-1, size), (n, 1))

        # A leaf is rank * size + position, so that equal ranks order by position.
        tree = np.full((n, 2 * size), NONE)
        ranks = self._pair_rank(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(n, size)
        tree[:, size:] = np.where(ranks < NONE, ranks * size + np.arange(size), NONE)
        width = size
        while width > 1:
            width //= 2
            tree[:, width : 2 * width] = np.minimum(tree[:, 2 * width : 4 * width : 2], tree[:, 2 * width + 1 : 4 * width : 2])

        rows = np.flatnonzero(tree[:, 1] < NONE)
        while len(rows):
            rank, at = np.divmod(tree[rows, 1], size)
            gone = after[rows, at]
            following = after[rows, gone]
            previous = before[rows, at]
            ids[rows, at], ids[rows, gone] = rank, -1
            after[rows, at] = following
            before[rows, following] = at
            tree[rows, size + gone] = NONE
            new = self._pair_rank(rank, ids[rows, following])
            tree[rows, size + at] = np.where(new < NONE, new * size + at, NONE)
            has = previous >= 0
            new = self._pair_rank(ids[rows[has], previous[has]], rank[has])
            tree[rows[has], size + previous[has]] = np.where(new < NONE, new * size + previous[has], NONE)
            for r, leaf in ((rows, gone), (rows, at), (rows[has], previous[has])):
                node = size + leaf
                for _ in range(size.bit_length() - 1):
                    node >>= 1
                    tree[r, node] = np.minimum(tree[r, 2 * node], tree[r, 2 * node + 1])
            rows = rows[tree[rows, 1] < NONE]

        live = ids[:, :size] >= 0
        flat = ids[:, :size][live].astype(ID).tobytes()
        ends = (np.cumsum(live.sum(axis=1)) * ID.itemsize).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes of each document's ids."""
        out = []
        for part in slices(ids.cast(pa.binary())):
            flat = np.frombuffer(b"".join(part.to_pylist()), ID)
            sizes = self.token_sizes[flat]
            data = self.token_bytes[ragged(self.token_starts[flat], sizes)].tobytes()
            counts = np.cumsum(pc.binary_length(part).to_numpy() // ID.itemsize)
            ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], counts])]
            out.append(
                pa.Array.from_buffers(
                    pa.binary(), len(part), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)]
                )
            )
        return pa.concat_arrays(out) if out else pa.array([], pa.binary())


@lru_cache(maxsize=2)
def codec(tokens: tuple[bytes, ...]) -> BytePairCodec:
    """The codec of a vocabulary, kept while the worker lives."""
    return BytePairCodec(tokens)


def bpe_encode(text: Column, rank_file: str) -> Column:
    """Ids of a text by the ranks of a file, as binary; NULL counts as empty."""
    tokens = tuple(read_ranks(rank_file))

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return codec(tokens).encode(texts)

    return encode(text)


def bpe_decode(ids: Column, rank_file: str) -> Column:
    """The bytes that ids stand for; ``ids`` is never NULL."""
    tokens = tuple(read_ranks(rank_file))

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return codec(tokens).decode(ids)

    return decode(ids)


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """doc_id and ``ids`` of every row; repeated rows each get theirs."""
    return docs.select("doc_id", bpe_encode(F.col("text"), rank_file).alias("ids"))


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the whole corpus with the multilingual ranks, decode it, and return digests of both."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = encode_documents(read_documents(spark, data_dir), ranks)
    return encoded.withColumn("decoded", bpe_decode(F.col("ids"), ranks)).select(
        "doc_id",
        (F.octet_length("ids") / ID.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
