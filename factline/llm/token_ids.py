"""Token ids of whole texts, computed once per distinct chunk of text and task."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

CHUNK_START = re.compile(r" (?=\S)")
"""A space before a word. Split patterns of byte-level vocabularies never match across it, and
vocabularies that drop white space don't either, so the chunks between can be encoded apart."""

MAX_CHUNKS = 800_000
"""Distinct chunks remembered by a worker before it starts anew; bounds its memory."""

SLICE_CHARS = 4_000_000
"""Text encoded in one step, but for longer single texts."""


class ChunkIds(dict):
    """Numbers distinct chunks of text and keeps their token ids in flat arrays.

    ``encode`` turns a list of strings into a list of id sequences. A string key
    stands for a chunk with a space before it, a one-tuple for the start of a text.
    """

    def __init__(self, encode: Callable[[list[str]], list]):
        super().__init__()
        self.encode = encode
        self._reset()

    def _reset(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.ids, self.starts, self.lengths = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def __missing__(self, key) -> int:
        self.new.append(key[0] if isinstance(key, tuple) else f" {key}")
        number = self[key] = len(self)
        return number

    def _add_new(self) -> None:
        if self.new:
            found = self.encode(self.new)
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32, int(lengths.sum()))])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.new = []

    def of_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` in a row, and the number of ids of each."""
        if len(self) > MAX_CHUNKS:
            self._reset()
        codes = []
        for text in texts:
            first, *rest = CHUNK_START.split(text)
            codes.append(np.fromiter(map(self.__getitem__, [(first,), *rest]), np.int64, len(rest) + 1))
        self._add_new()
        sizes = np.array([self.lengths[c].sum() for c in codes], np.int64)
        code = np.concatenate(codes) if codes else np.empty(0, np.int64)
        lengths = self.lengths[code]
        shift = np.repeat(self.starts[code] - np.cumsum(lengths) + lengths, lengths)
        return self.ids[shift + np.arange(len(shift))], sizes


def slices(texts: pa.Array) -> Iterator[list[str]]:
    """The texts as lists of about ``SLICE_CHARS`` characters; NULL as empty."""
    part, size = [], 0
    for text in texts:
        part.append(text.as_py() or "")
        size += len(part[-1])
        if size >= SLICE_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


def id_lists(chunks: ChunkIds, texts: pa.Array, end_id: int | None = None) -> pa.Array:
    """A list of int32 ids per text, each followed by ``end_id`` where one is given."""
    flat, counts = [np.empty(0, np.int32)], [np.empty(0, np.int64)]
    for part in slices(texts):
        ids, sizes = chunks.of_texts(part)
        if end_id is not None:
            ids, sizes = np.insert(ids, np.cumsum(sizes), end_id), sizes + 1
        flat.append(ids)
        counts.append(sizes)
    offsets = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(flat), pa.int32()))


@lru_cache(maxsize=4)
def _tokenizer_chunks(path: str) -> ChunkIds:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    few = 8192  # an encoding takes far more memory than its ids
    return ChunkIds(lambda chunks: [e.ids for i in range(0, len(chunks), few) for e in tokenizer.encode_batch_fast(chunks[i : i + few], add_special_tokens=False)])


def token_ids(text: Column, vocabulary: str, end_id: int | None = None) -> Column:
    """array<int>: the ids of a text by the tokenizer file ``vocabulary``, which every node can read.

    Special tokens are neither added nor recognised; NULL counts as empty.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return id_lists(_tokenizer_chunks(vocabulary), texts, end_id)

    return encode(text)


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """Unsigned CRC-32 of a list of ids as little-endian unsigned 32-bit integers."""
    flat = ids.values.to_numpy(zero_copy_only=False).astype("<u4")
    at = ids.offsets.to_numpy()
    return pa.array([zlib.crc32(flat[a:b]) for a, b in zip(at[:-1], at[1:])], pa.int64())
