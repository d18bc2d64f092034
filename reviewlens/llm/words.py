"""Words of many texts at once: positions, hashes and hashes of word sequences, as NumPy arrays.

Texts are UTF-8 bytes.  Words are maximal runs of anything but the six ASCII white-space characters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_GRAM = 0xD6E8FEB86659FD93
_SPAN = 1 << 20


class Words(NamedTuple):
    """``data[starts[i]:ends[i]]`` is word i; the words of text t are ``first[t]`` up to ``first[t + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def find_words(texts: list[bytes]) -> Words:
    """The words of all ``texts``; a text without words has an empty range."""
    data = b"\n".join(texts) + b"\n"
    space = _SPACE[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[0::2], edges[1::2]
    offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    p = np.full(n, base, np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


_POWERS, _BACK = _powers(_BASE, _SPAN + 1), _powers(_INVERSE, _SPAN + 1)


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    out = np.empty(len(words.starts), np.uint64)
    data, i = np.frombuffer(words.data, np.uint8), 0
    while i < len(out):
        low = words.starts[i]
        j = max(i + 1, int(np.searchsorted(words.ends, low + _SPAN, "right")))
        size = int(words.ends[j - 1] - low)
        powers, back = (_POWERS, _BACK) if size <= _SPAN else (_powers(_BASE, size + 1), _powers(_INVERSE, size + 1))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum((data[low : low + size].astype(np.uint64) + np.uint64(1)) * powers[:size], out=sums[1:])
        s = words.starts[i:j] - low
        out[i:j] = (sums[words.ends[i:j] - low] - sums[s]) * back[s]
        i = j
    return mix(out)


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of every ``n`` consecutive entries; empty when there are fewer."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total, done, part, size = np.zeros(count, np.uint64), 0, hashes, 1
    while n:
        if n & 1:
            total = total * np.uint64(pow(_GRAM, size, 1 << 64)) + part[done : done + count]
            done += size
        n >>= 1
        if n:
            part = part[:-size] * np.uint64(pow(_GRAM, size, 1 << 64)) + part[size:]
            size *= 2
    return mix(total)


def as_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """A text column's values in UTF-8; null becomes empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def pieces(batches: Iterable[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices with up to ``limit`` bytes of text in ``column``, or one row where it is longer."""
    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch.column(batch.schema.get_field_index(column)).cast(pa.binary())
        sizes = np.cumsum([0 if x is None else x for x in pa.compute.binary_length(text).to_pylist()])
        i = 0
        while i < len(sizes):
            before = int(sizes[i - 1]) if i else 0
            j = max(i + 1, int(np.searchsorted(sizes, before + limit, "right")))
            yield batch.slice(i, j - i)
            i = j
