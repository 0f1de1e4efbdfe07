"""Token ids of whole texts, computed through a memo of their words.

A byte-level tokenizer first cuts a text into pieces that never join across a
space before a word, then merges bytes inside each piece. Texts repeat their
words, so each distinct word is encoded once and its ids are copied to every
place where it stands. The result equals encoding the whole text.

Ids travel as binary columns of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ID = np.dtype("<u4")
MEMO_WORDS = 500_000
MEMO_LENGTH = 60
IDLE_WORDS = 100_000  # about 20 MB
SLICE_BYTES = 4 << 20

# A space that is followed by another blank or by the end belongs to a run of
# blanks; such texts are encoded as they stand.
BLANK_RUN = r" ([\s\x0b\x1c-\x1f\x{85}\pZ]|$)"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of every (start, length) run, one run after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut an array of texts into runs of about ``limit`` bytes, to bound memory."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


Encode = Callable[[list[str]], list[bytes]]


class TextEncoder:
    """Encodes arrays of texts.

    ``encode_texts`` gives the ids of each string of a list, as bytes;
    ``encode_words`` does so for strings that start with their only space.
    """

    def __init__(self, encode_texts: Encode, encode_words: Encode, memo_words: int = MEMO_WORDS):
        self.encode_texts = encode_texts
        self.encode_words = encode_words
        self.memo_words = memo_words
        self.memo: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Ids of each text as binary; NULL counts as empty."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        parts = [self._encode(part) for part in slices(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())

    def _encode(self, texts: pa.Array) -> pa.Array:
        runs = pc.match_substring_regex(texts, BLANK_RUN)
        pieces = pc.split_pattern(pc.if_else(runs, "", texts), " ")
        places = pieces.offsets.to_numpy().astype(np.int64)
        words = pieces.values.dictionary_encode()
        codes = words.indices.to_numpy().astype(np.int64)
        distinct = words.dictionary.to_pylist()  # has "" only if a text is empty, and then as a head
        first = places[:-1]
        whole = dict(zip(np.flatnonzero(runs.to_numpy(zero_copy_only=False)), texts.filter(runs).to_pylist()))
        heads = [whole.get(i, distinct[c]) for i, c in enumerate(codes[first])]
        codes[first] = np.arange(len(distinct), len(distinct) + len(heads))

        found = self._lookup([w and f" {w}" for w in distinct]) + self.encode_texts(heads)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // ID.itemsize
        starts = np.cumsum(sizes) - sizes
        lengths = sizes[codes]
        ids = np.frombuffer(b"".join(found), ID)[ragged(starts[codes], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])[places] * ID.itemsize
        return pa.Array.from_buffers(
            pa.binary(), len(texts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids.tobytes())]
        )

    def forget(self) -> None:
        """Keep only the first words met, which are mostly the common ones."""
        self.memo = dict(islice(self.memo.items(), IDLE_WORDS))

    def _lookup(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words, from the memo where it has them."""
        if len(self.memo) > self.memo_words:
            self.forget()
        out = [self.memo.get(w) for w in words]
        places = [i for i, ids in enumerate(out) if ids is None]
        new = [words[i] for i in places]
        for i, w, ids in zip(places, new, self.encode_words(new)):
            out[i] = ids
            if len(w) <= MEMO_LENGTH:
                self.memo[w] = ids
        return out


@lru_cache(maxsize=2)
def library_encoder(vocabulary: str) -> TextEncoder:
    """Encoder of the ``tokenizers`` library for the text of its JSON file, kept while the worker lives."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True

    # Each character of a byte-level token stands for one byte.
    sizes = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, i in tokenizer.get_vocab().items():
        sizes[i] = len(token)

    def encode_texts(texts: list[str]) -> list[bytes]:
        done = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(d.ids, ID).tobytes() for d in done]

    def encode_words(words: list[str]) -> list[bytes]:
        """Encode words as one text and cut its ids where the words end."""
        out: list[bytes] = []
        for k in range(0, len(words), 5000):
            part = words[k : k + 5000]
            ids = encode_texts(["".join(part)])[0]
            token_ends = np.cumsum(sizes[np.frombuffer(ids, ID)])
            word_ends = np.cumsum([len(w.encode()) for w in part])
            ends = (np.searchsorted(token_ends, word_ends, side="right") * ID.itemsize).tolist()
            out += [ids[a:b] for a, b in zip([0, *ends], ends)]
        return out

    return TextEncoder(encode_texts, encode_words, memo_words=MEMO_WORDS // 2)


def id_batches(vocabulary_file: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[pa.RecordBatch, pa.Array]]]:
    """A function that pairs each batch of a task with the ids of its ``text``, without special tokens.

    The vocabulary is read once, where the job is planned, and travels with it.
    Between tasks, a worker keeps part of its memo.
    """
    vocabulary = Path(vocabulary_file).read_text(encoding="utf-8")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
        encoder = library_encoder(vocabulary)
        try:
            for batch in batches:
                yield batch, encoder(batch["text"])
        finally:
            encoder.forget()
            pa.default_memory_pool().release_unused()

    return encode
