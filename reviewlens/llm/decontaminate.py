"""Find passages of benchmark items in documents with a Wu-Manber search over words.

A benchmark item is cut into windows of ``window`` consecutive words (a shorter item is one window).  Windows of one
length share a search table: the last two words of the current position give a shift that skips positions where no
window can end; where the shift is zero, those two words select a bucket of windows, the first word narrows it, and a
direct comparison confirms the occurrence.

The tables are broadcast.  Items are taken in parts of at most ``part_bytes`` of text, one pass over the documents for
each part, so the size of a broadcast is bounded however large the benchmark is.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ..plans.common import cut_lineage
from .words import as_bytes, pieces

_NOT_WORD = bytes(x for x in range(128) if not (48 <= x <= 57 or 97 <= x <= 122))
_TO_SPACE = bytes.maketrans(_NOT_WORD, b" " * len(_NOT_WORD))
_FOUND = "doc_id long, text binary, n_words long, hits array<long>, items array<string>"


def search_words(text: bytes) -> list[bytes]:
    """Lower-case words of digits, letters and anything outside ASCII."""
    return text.lower().translate(_TO_SPACE).split()


class WindowSearch:
    """Wu-Manber tables for windows of one length."""

    def __init__(self, size: int):
        self.size = size
        self.block = min(2, size)
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[bytes, list[tuple[list[bytes], set[str]]]]] = defaultdict(lambda: defaultdict(list))

    def add(self, window: list[bytes], items: set[str]) -> None:
        for end in range(self.block, self.size + 1):
            key = tuple(window[end - self.block : end])
            self.shifts[key] = min(self.size - end, self.shifts.get(key, self.size))
        self.buckets[tuple(window[-self.block :])][window[0]].append((window, items))

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, int, set[str]]]:
        """First word, end and items of every occurrence."""
        size, block, shifts = self.size, self.block, self.shifts
        most, end, n = size - block + 1, size, len(words)
        while end <= n:
            key = (words[end - 2], words[end - 1]) if block == 2 else (words[end - 1],)
            shift = shifts.get(key, most)
            if shift:
                end += shift
                continue
            start = end - size
            for window, items in self.buckets[key].get(words[start], ()):
                if words[start:end] == window:
                    yield start, end, items
            end += 1


def build_searches(items: Iterable[tuple[str, bytes]], window: int) -> list[WindowSearch]:
    """One search per window length that the items have."""
    owners: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
    for item_id, text in items:
        words = search_words(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            owners[tuple(words[i : i + size])].add(item_id)
    searches: dict[int, WindowSearch] = {}
    for words, ids in owners.items():
        searches.setdefault(len(words), WindowSearch(len(words))).add(list(words), ids)
    return list(searches.values())


def search_text(searches: list[WindowSearch], text: bytes) -> tuple[int, list[tuple[int, int]], set[str]]:
    """Number of words, merged word ranges inside occurrences, and items with occurring windows."""
    words = search_words(text)
    ranges, items = [], set()
    for search in searches:
        for start, end, ids in search.occurrences(words):
            ranges.append((start, end))
            items |= ids
    return len(words), merge_ranges(ranges), items


def merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _parts(benchmark: DataFrame, item_id: str, text: str, part_bytes: int) -> Iterator[tuple[bool, list[tuple[str, bytes]]]]:
    """The items in parts of about ``part_bytes``, one at a time, and whether a part is the last."""
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("i"), F.col(text).cast("binary").alias("t")).where("t is not null")
    size = items.agg(F.sum(F.length("t") + 16)).first()[0] or 0
    n = max(1, math.ceil(size / part_bytes))
    for part in range(n):
        yield part == n - 1, [(r.i, bytes(r.t)) for r in items.where(F.pmod(F.xxhash64("i", "t"), F.lit(n)) == part).collect()]


class _Shared:
    """Search tables of a part, sent as text and built once per task."""

    def __init__(self, spark, items: list[tuple[str, bytes]], window: int):
        self.items, self.window = spark.sparkContext.broadcast(items), window

    def build(self) -> list[WindowSearch]:
        return build_searches(self.items.value, self.window)


def find_passages(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = 10, part_bytes: int = 32 << 20
) -> DataFrame:
    """Per document row: doc_id, n_words, hits (start and end of each range of words inside occurrences, flat), items.

    A null or empty text has no words.  A null item text is no item; a null item id is written as an empty string.
    Repeated items count once by id.  Repeated documents are searched one by one.  Other columns are not read.
    """
    found = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"), F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<long>").alias("hits"), F.array().cast("array<string>").alias("items"),
    )
    spark, first = docs.sparkSession, True
    for last, items in _parts(benchmark, item_id, item_text, part_bytes):
        if not first:
            found = cut_lineage(spark, found)
        first, shared = False, _Shared(spark, items, window)

        def search(batches, shared=shared, last=last):
            searches = shared.build()
            for batch in pieces(batches, "text"):
                texts, hits, names, counts = as_bytes(batch.column("text")), [], [], []
                for t, old, known in zip(texts, batch.column("hits").to_pylist(), batch.column("items").to_pylist(), strict=True):
                    n, ranges, ids = search_text(searches, t)
                    both = merge_ranges(ranges + list(zip(old[::2], old[1::2], strict=True))) if old else ranges
                    counts.append(n)
                    hits.append([x for r in both for x in r])
                    names.append(sorted(ids.union(known)))
                left = pa.nulls(len(texts), pa.binary()) if last else batch.column("text")  # only a further pass needs it
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), left, pa.array(counts, pa.int64()), pa.array(hits, pa.list_(pa.int64())), pa.array(names, pa.list_(pa.string()))],
                    ["doc_id", "text", "n_words", "hits", "items"],
                )

        found = found.mapInArrow(search, _FOUND.replace("doc_id long", f"doc_id {found.schema['doc_id'].dataType.simpleString()}"))
    return found.drop("text")


def words_hit(hits: Column) -> Column:
    """Number of words in the flat ranges of ``find_passages``."""
    return F.aggregate(F.transform(hits, lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)), F.lit(0).cast("long"), lambda a, x: a + x)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = 10, part_bytes: int = 32 << 20) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text holds no window of any benchmark item."""
    for _, items in _parts(benchmark, item_id, item_text, part_bytes):
        shared = _Shared(docs.sparkSession, items, window)

        def clean(batches, shared=shared):
            searches = shared.build()
            for batch in pieces(batches, text):
                texts = as_bytes(batch.column(batch.schema.get_field_index(text)))
                yield batch.filter(pa.array([not any(next(s.occurrences(w), None) for s in searches) for w in map(search_words, texts)], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
