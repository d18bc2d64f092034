"""Byte-level BPE encoding by prefix dynamic programming, and decoding.

A sequence of tokens is the encoding of its bytes exactly when every two neighbours are the encoding of theirs.  So each
prefix of a piece of text has one valid last token, and a table of these last tokens holds the encodings of all
prefixes.  The table grows by appending bytes; after an edit only the part behind the edit is filled again.

Texts are first cut into pieces by the vocabulary's split pattern; no token crosses a piece.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, functions as F

from .words import pieces

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _parse(lines: bytes) -> dict[bytes, int]:
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines()) if a}


def _by_rank(ranks: dict[bytes, int]) -> list[bytes]:
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def read_tokens(lines: bytes) -> list[bytes]:
    """The tokens of a rank file in the order of their ranks."""
    return _by_rank(_parse(lines))


class Vocabulary:
    """Tokens and their ranks; answers which tokens may stand side by side."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = _by_rank(ranks)
        self.starts = {t[:i] for t in ranks for i in range(1, len(t) + 1)}
        self.longest = max(map(len, ranks), default=1)
        self.known_pairs: dict[int, bool] = {}  # by both tokens in one number
        self._edges: dict[tuple[int, int], list[tuple[int, bytes]]] = {}

    @classmethod
    def parse(cls, lines: bytes) -> Vocabulary:
        """Lines of a base64 token and its rank."""
        return cls(_parse(lines))

    def merges(self, piece: bytes) -> Iterator[tuple[int, list[bytes]]]:
        """The parts of ``piece`` at first and after each merge, lowest rank first, with that rank; slow, for short pieces."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        yield -1, parts
        while len(parts) > 1:
            rank, i = min((self.ranks.get(parts[i] + parts[i + 1], len(self.tokens)), i) for i in range(len(parts) - 1))
            if rank == len(self.tokens):
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            yield rank, parts

    def merge(self, piece: bytes) -> list[int]:
        """The encoding by merging neighbours."""
        *_, (_, parts) = self.merges(piece)
        return [self.ranks[p] for p in parts]

    def edge(self, token: int, side: int) -> list[tuple[int, bytes]]:
        """What stands at one end of the token (side 0 or -1) while it is merged, each with the rank that made it."""
        if (token, side) not in self._edges:
            found: list[tuple[int, bytes]] = []
            for rank, parts in self.merges(self.tokens[token]):
                if not found or len(parts[side]) > len(found[-1][1]):
                    found.append((rank, parts[side]))
            self._edges[token, side] = found
        return self._edges[token, side]

    def fits(self, left: int, right: int) -> bool:
        """Whether the two tokens are the encoding of their joined bytes."""
        known = self.known_pairs.get(left << 32 | right)
        if known is None:
            if len(self.known_pairs) > 400_000:
                self.known_pairs.clear()
            known = self.known_pairs[left << 32 | right] = self._stay_apart(self.edge(left, -1), self.edge(right, 0))
        return known

    def _stay_apart(self, left: list[tuple[int, bytes]], right: list[tuple[int, bytes]]) -> bool:
        """Whether no merge joins what meets between two tokens before both are whole, or after.

        Merges happen in the order of their ranks, as a token ranks behind its parts; of equal ranks the left one is first.
        """
        never, i, j = len(self.tokens), 0, 0
        while True:
            across = self.ranks.get(left[i][1] + right[j][1], never)
            next_left = left[i + 1][0] if i + 1 < len(left) else never
            next_right = right[j + 1][0] if j + 1 < len(right) else never
            if across < next_left and across <= next_right:
                return False
            if next_left == next_right == never:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1


class PrefixTable:
    """The valid last token of every prefix of ``data``."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; what is known of earlier prefixes stays."""
        v, old = self.vocabulary, len(self.data)
        self.data += more
        data, last, n = self.data, self.last, len(self.data)
        rank_of, starts, fits_of, fits = v.ranks.get, v.starts, v.known_pairs.get, v.fits
        last.extend([-1] * len(more))
        for i in range(max(0, old - v.longest + 1), n):
            left = last[i]
            for end in range(i + 1, n + 1):
                part = data[i:end]
                if part not in starts:
                    break
                if last[end] < 0 and (rank := rank_of(part)) is not None:
                    known = fits_of(left << 32 | rank) if i else True
                    if known or known is None and fits(left, rank):
                        last[end] = rank

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put ``new`` in the place of ``data[start:end]``; prefixes up to ``start`` keep their tokens."""
        rest = self.data[end:]
        self.data, self.last = self.data[:start], self.last[: start + 1]
        self.append(new + rest)

    def tokens(self, end: int | None = None) -> list[int]:
        """The encoding of the whole, or of the first ``end`` bytes."""
        at, out = len(self.data) if end is None else end, []
        while at:
            out.append(self.last[at])
            at -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


class Encoder:
    """Encodes texts; pieces seen before are looked up, of which it keeps the last ``keep`` bytes to twice as many."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN, keep: int = 24 << 20):
        self.vocabulary, self.split, self.keep, self.held = vocabulary, regex.compile(pattern).findall, keep, 0
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def piece(self, piece: str) -> bytes:
        packed = self.older.get(piece) or self._encode_piece(piece)
        size = 4 * len(piece) + len(packed) + 200  # with what Python needs for both
        if self.held + size > self.keep:
            self.older, self.known, self.held = self.known, {}, 0
        if size <= self.keep:
            self.known[piece] = packed
            self.held += size
        return packed

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.vocabulary.ranks.get(data)
        ids = [whole] if whole is not None else PrefixTable(self.vocabulary, data).tokens()
        return array("i", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids as packed 32-bit integers."""
        known = self.known
        return b"".join([known.get(p) or self.piece(p) for p in self.split(text)])


@lru_cache(maxsize=1)
def _encoder(ranks: bytes, pattern: str) -> Encoder:
    """One for all tasks of a worker process, so that they share what is known."""
    return Encoder(Vocabulary.parse(ranks), pattern)


def read_ranks(path: str, limit: int = 64 << 20) -> bytes:
    """A rank file of at most ``limit`` bytes."""
    if os.path.getsize(path) > limit:
        raise ValueError(f"{path} is larger than {limit} bytes")
    with open(path, "rb") as file:
        return file.read()


def _joined(ids: pa.ListArray, tokens: pa.BinaryArray) -> pa.BinaryArray:
    """The bytes that each row's ids stand for."""
    ends = np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()], dtype=np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), tokens.take(ids.flatten())), b"")


def encode_texts(docs: DataFrame, ranks: bytes, doc_id: str = "doc_id", text: str = "text", pattern: str = SPLIT_PATTERN, decode: bool = False) -> DataFrame:
    """doc_id and ids (array of token ids) of every row; null and empty texts have none.  Other columns are not read.

    With ``decode``, ``decoded`` has the bytes that the ids stand for, as ``decode_ids`` gives them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches):
        encoder = _encoder(shared.value, pattern)
        tokens = pa.array(encoder.vocabulary.tokens, pa.binary()) if decode else None
        for b in pieces(batches, "text"):
            packed = [encoder.encode(t or "") for t in b.column("text").to_pylist()]
            offsets = np.cumsum([0] + [len(p) // 4 for p in packed], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), np.int32)))
            found = {"doc_id": b.column("doc_id"), "ids": ids} | ({"decoded": _joined(ids, tokens)} if decode else {})
            yield pa.RecordBatch.from_arrays(list(found.values()), list(found))

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(encode, f"doc_id {kind}, ids array<int>" + ", decoded binary" * decode)


def decode_ids(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``decoded``, the bytes that the ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches):
        tokens = pa.array(read_tokens(shared.value), pa.binary())
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("ids"), _joined(b.column("ids"), tokens)], ["doc_id", "ids", "decoded"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids array<int>, decoded binary")


def default_ranks(name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> bytes:
    """The rank file ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
