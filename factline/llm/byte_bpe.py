"""Byte-level BPE by dynamic programming over prefixes, with exact appends and edits.

Every prefix of a byte string has one valid encoding, and that encoding is the one
of a shorter prefix plus one last token. Storing the last token of each prefix thus
stores all encodings at once: reading the table backwards gives the ids of any prefix,
appended bytes only add entries, and after an edit the table is computed anew only
until it agrees with the old one for the length of the longest token.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factline.llm.token_ids import ChunkIds, id_lists

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""The split pattern that belongs to the rank files."""

RANKS = "byte_bpe_multi_50k.tiktoken"


class Vocabulary:
    """Tokens by rank, and the test whether two tokens can stand side by side."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=1)
        self.apart = lru_cache(maxsize=1 << 19)(self._apart)

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def merged(self, data: bytes) -> list[int]:
        """The ids of a few bytes by the definition: join the pair of lowest rank until none is left."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, len(self.ranks) + 256), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if parts[at] + parts[at + 1] not in self.ranks:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def _apart(self, left: int | None, right: int) -> bool:
        """Whether ``right`` may follow ``left``, or start a text where ``left`` is None."""
        before = [] if left is None else [left]
        return self.merged(b"".join(self.tokens[t] for t in (*before, right))) == [*before, right]


class PrefixTable:
    """``last[i]``: the last token of the valid encoding of the first i bytes of ``data``."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [None]
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes: the entries so far stay, each new one is found from those before it.

        The only token that may end at a byte and follow the encoding of what is before it is the entry.
        """
        self.data += more
        data, last, longest = self.data, self.last, self.vocabulary.longest
        rank, apart = self.vocabulary.ranks.get, self.vocabulary.apart
        for end in range(len(last), len(data) + 1):
            for start in range(end - longest if end > longest else 0, end):
                token = rank(data[start:end])
                if token is not None and apart(last[start], token):
                    last.append(token)
                    break
            else:
                raise ValueError("the vocabulary lacks a single byte")

    def move_to(self, data: bytes) -> None:
        """Make this the table of ``data``, keeping the entries of the prefix it shares with the bytes so far."""
        shared = next((i for i, (a, b) in enumerate(zip(self.data, data)) if a != b), min(len(self.data), len(data)))
        self.data = self.data[:shared]
        del self.last[shared + 1 :]
        self.append(data[shared:])

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Put ``new`` in place of bytes start to stop; the number of entries computed anew."""
        old, tail, longest = self.last, self.data[stop:], self.vocabulary.longest
        self.data, self.last = self.data[:start], old[: start + 1]
        self.append(new)
        for done in range(0, len(tail), longest):
            self.append(tail[done : done + longest])
            if self.last[-longest:] == old[stop + done + 1 : stop + done + longest + 1]:  # from here on both agree
                self.last += old[stop + done + longest + 1 :]
                self.data += tail[done + longest :]
                return len(new) + done + longest
        return len(new) + len(tail)

    def ids(self, end: int | None = None) -> list[int]:
        """The ids of the first ``end`` bytes; of all by default."""
        end, found = len(self.data) if end is None else end, []
        while end:
            found.append(self.last[end])
            end -= len(self.vocabulary.tokens[found[-1]])
        return found[::-1]


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> Vocabulary:
    return Vocabulary.from_file(path)


def encode_pieces(vocabulary: Vocabulary, pieces: set[str]) -> dict[str, list[int]]:
    """The ids of each piece, in sorted order, so that neighbours share the table of their common prefix."""
    found, table = {}, PrefixTable(vocabulary)
    for piece in sorted(pieces):
        data = piece.encode("utf-8")
        if (whole := vocabulary.ranks.get(data)) is not None:
            found[piece] = [whole]
        else:
            table.move_to(data)
            found[piece] = table.ids()
    return found


@lru_cache(maxsize=2)
def _chunks(path: str) -> ChunkIds:
    vocabulary, split = _vocabulary(path), regex.compile(SPLIT_PATTERN)

    def ids(chunks: list[str]) -> list[list[int]]:
        pieces = [split.findall(chunk) for chunk in chunks]
        found = encode_pieces(vocabulary, {p for own in pieces for p in own})
        return [[i for p in own for i in found[p]] for own in pieces]

    return ChunkIds(ids)


def encode(text: Column, ranks: str) -> Column:
    """array<int>: the ids of a whole text by the rank file ``ranks``; NULL and empty texts have none.

    Each match of the split pattern is encoded by itself, a match that is a token as that token.
    """

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return id_lists(_chunks(ranks), texts)

    return ids(text)


def decode(ids: Column, ranks: str) -> Column:
    """binary: the bytes that the ids stand for."""

    @F.arrow_udf("binary")
    def data(lists: pa.Array) -> pa.Array:
        token = _vocabulary(ranks).tokens.__getitem__
        flat, at = lists.values.to_numpy(zero_copy_only=False), np.asarray(lists.offsets)
        return pa.array([b"".join(map(token, flat[a:b].tolist())) for a, b in zip(at[:-1], at[1:])], pa.binary())

    return data(ids)


def document_encodings(spark: SparkSession, folder: str, vocabulary_folder: str | None = None) -> DataFrame:
    """Every document's token count and the digests of its ids and of the text decoded from them."""
    ranks = os.path.join(vocabulary_folder or os.environ["TOKENIZER_DIR"], RANKS)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs.select("doc_id", encode(F.col("text"), ranks).alias("ids")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )
