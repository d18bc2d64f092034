"""Remove passages that occur more than once in the corpus, by super-k-mer partitioning.

A window is ``window`` consecutive words.  Its minimiser is the smallest hash among its runs of a few words.  Neighbouring
windows mostly share their minimiser; they travel as one packed string of words to the minimiser's bucket.  Equal
windows have equal minimisers, so each bucket sees all occurrences of its windows.  It sorts them by hash, compares
the words of those with equal hashes, and answers which windows occur more than once.

A minimiser may belong to a passage of very many documents.  Equal strings of one block are sent once.  Windows of
minimisers that hold more than a set share of all are sent one by one, by their own hashes, which spreads them.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .blocks import ask, bucket_count, bucket_of, expand, finish, pack, squash, unpack
from .words import Words, as_bytes, find_words, gram_hashes, mix, word_hashes

_GRAM = 4


def sliding_minimum(values: np.ndarray, n: int) -> np.ndarray:
    """The smallest of every ``n`` consecutive values."""
    least, size = values, 1
    while 2 * size <= n:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    return np.minimum(least[: len(least) - (n - size)], least[n - size :]) if size < n else least


class _Windows:
    """All windows of some texts, each inside one text."""

    def __init__(self, texts: list[bytes], window: int):
        self.window = window
        self.words: Words = find_words([b" ".join(t.split()) for t in texts])
        self.hashes = word_hashes(self.words)
        last = np.repeat(self.words.first[1:], np.diff(self.words.first))  # the end of each word's text
        starts = np.arange(max(0, len(last) - window + 1))
        self.starts = starts[starts + window <= last[: len(starts)]]

    def minimisers(self) -> np.ndarray:
        gram = min(_GRAM, self.window)
        if not len(self.starts):
            return np.empty(0, np.uint64)
        return sliding_minimum(gram_hashes(self.hashes, gram), self.window - gram + 1)[self.starts]

    def string(self, first: int, last: int) -> bytes:
        """The words from window ``first`` to the end of window ``last``."""
        return self.words.data[self.words.starts[first] : self.words.ends[last + self.window - 1]]


class _SuperKmers:
    """Runs of windows that travel together, and the distinct strings for each bucket in a fixed order."""

    def __init__(self, table: pa.Table, window: int, buckets: int, common: np.ndarray):
        self.windows = _Windows(as_bytes(table.column("text")), window)
        starts, least = self.windows.starts, self.windows.minimisers()
        alone = np.isin(least, common)
        begins = np.flatnonzero(np.r_[True, (np.diff(starts) != 1) | (least[1:] != least[:-1]) | alone[1:]])[: len(starts)]
        self.begins, self.ends = begins, np.r_[begins[1:], len(starts)][: len(begins)]
        key = mix(least[begins])  # minimisers are small numbers; their buckets should not be
        if alone.any():
            key = np.where(alone[begins], gram_hashes(self.windows.hashes, window)[starts[begins]], key)
        self.messages: dict[int, dict[bytes, list[int]]] = {}
        for run, (bucket, first, last) in enumerate(zip(bucket_of(key, buckets).tolist(), starts[begins].tolist(), starts[self.ends - 1].tolist(), strict=True)):
            self.messages.setdefault(bucket, {}).setdefault(self.windows.string(first, last), []).append(run)


def _common(blocks: DataFrame, window: int, share: float) -> np.ndarray:
    """All minimisers of more than ``share`` of the windows, and a few of more than half of it.

    A minimiser above the share is above half of it in blocks that hold half of it at least, so blocks report only
    those, and at most 2 / share are left in the end.
    """

    def report(batches):
        for b in batches:
            for data in b.column("data"):
                least = _Windows(as_bytes(unpack(data.as_py()).column("text")), window).minimisers()
                kinds, counts = np.unique(least, return_counts=True)
                often = counts > share / 2 * len(least)
                n = int(often.sum())
                yield pa.RecordBatch.from_arrays([pa.array(kinds[often].view(np.int64)), pa.array(counts[often]), pa.array([0] * n, pa.int64())], ["minimiser", "n", "total"])
                yield pa.RecordBatch.from_arrays([pa.array([0]), pa.array([0]), pa.array([len(least)])], ["minimiser", "n", "total"])

    found = blocks.select("data").mapInArrow(report, "minimiser long, n long, total long").groupBy("minimiser").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    rows = found.orderBy(F.desc("total"), F.desc("n")).limit(int(2 / share) + 1).collect()  # the first has the total
    rows = [r for r in rows if r.n > rows[0].total * share / 2]
    return np.array([r.minimiser for r in rows], np.int64).view(np.uint64)


def _question(window: int, buckets: int, common: np.ndarray):
    def question(table: pa.Table):
        for bucket, strings in _SuperKmers(table, window, buckets, common).messages.items():
            again = np.array([len(runs) > 1 for runs in strings.values()])
            yield bucket, squash(len(strings).to_bytes(8, "little") + again.tobytes() + b"\n".join(strings))

    return question


def _answer(window: int):
    def answer(messages: list[bytes]) -> tuple[list[bytes], list[int]]:
        """For each message, whether each window of its strings, in order, occurs more than once."""
        times: dict[bytes, int] = {}
        sent = []
        for m in map(expand, messages):
            n = int.from_bytes(m[:8], "little")
            strings = m[8 + n :].split(b"\n")
            sent.append(strings)
            for s, again in zip(strings, m[8 : 8 + n], strict=True):
                times[s] = times.get(s, 0) + 1 + again
        windows = _Windows(list(times), window)
        counts = np.diff(windows.words.first) - window + 1
        repeated = np.repeat(np.array(list(times.values())) > 1, counts)
        hashes = gram_hashes(windows.hashes, window)[windows.starts]
        order = np.argsort(hashes)
        same = np.r_[False, hashes[order][1:] == hashes[order][:-1], False]
        for i, j in zip(np.flatnonzero(~same[:-1] & same[1:]).tolist(), np.flatnonzero(same[:-1] & ~same[1:]).tolist(), strict=True):
            group = order[i : j + 1]
            texts = [windows.string(s, s) for s in windows.starts[group].tolist()]
            seen = Counter(texts)
            repeated[group] |= np.array([seen[t] > 1 for t in texts])
        ends = np.cumsum(counts)
        flags = {s: repeated[e - c : e] for s, e, c in zip(times, ends.tolist(), counts.tolist(), strict=True)}
        return [squash(np.packbits(np.concatenate([flags[s] for s in strings])).tobytes()) for strings in sent], []

    return answer


def _result(window: int, buckets: int, common: np.ndarray):
    def result(table: pa.Table, answers: dict[int, bytes]):
        kmers = _SuperKmers(table, window, buckets, common)
        words, starts = kmers.windows.words, kmers.windows.starts
        repeated = np.zeros(len(starts), bool)
        for bucket, strings in kmers.messages.items():
            flags, at = np.unpackbits(np.frombuffer(expand(answers[bucket]), np.uint8)).view(bool), 0
            for runs in strings.values():
                size = int(kmers.ends[runs[0]] - kmers.begins[runs[0]])
                for run in runs:
                    repeated[kmers.begins[run] : kmers.ends[run]] = flags[at : at + size] if len(runs) == 1 else True
                at += size
        change = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(change, starts[repeated], 1)
        np.add.at(change, starts[repeated] + window, -1)
        gone = np.cumsum(change)[:-1] > 0
        removed = np.r_[0, np.cumsum(gone)]
        edges = np.flatnonzero(np.diff(np.r_[True, gone, True]))  # kept words lie between an even edge and the next
        kept = []
        for i, j in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            inside = edges[np.searchsorted(edges, i, "right") : np.searchsorted(edges, j)].tolist()
            cuts = [i, *inside, j] if i < j else []
            parts = [words.data[words.starts[a] : words.ends[b - 1]] for a, b in zip(cuts, cuts[1:], strict=False) if not gone[a]]
            kept.append(b" ".join(parts))
        out = pa.table([table.column("doc_id"), pa.array(np.diff(words.first)), pa.array(np.diff(removed[words.first])), pa.array(kept, pa.binary())], ["doc_id", "n_words", "n_removed", "kept"])
        yield from out.combine_chunks().to_batches()

    return result


def remove_repeated(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 35, share: float = 1 / 512, bucket_size: int = 4 << 20) -> DataFrame:
    """Per row: doc_id, n_words, n_removed, and kept, the words left, joined by single spaces.

    Every word inside a window that occurs anywhere else is removed, at its first occurrence too.  Repeated rows repeat
    their windows.  Null and empty texts, and texts shorter than a window, lose nothing.  Other columns are not read.
    """
    blocks = pack(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")))
    buckets = bucket_count(blocks, bucket_size)
    common = _common(blocks, window, share)
    answers = ask(blocks, _question(window, buckets, common), _answer(window))
    kind = docs.schema[doc_id].dataType.simpleString()
    return finish(blocks, answers, _result(window, buckets, common), f"doc_id {kind}, n_words long, n_removed long, kept binary")
