"""Exact duplicates by Patricia tries: equal texts meet in one trie, whose terminal node keeps the owner.

Texts are compared after replacing every run of ASCII white space by one space.  Copies within a stretch of the input
are combined first, so a text that fills a third of all rows leaves one row per stretch.  The rest is dealt by length
and content hash, and every partition inserts the full byte strings into a compressed radix trie.  A terminal node
holds the row with the smallest identifier and the number of rows.  When a trie outgrows its memory budget, its
largest subtree moves to a file of the task, and later strings of that subtree follow it, as do files that parts of it
moved to before; such files are read back at the end, one subtree after the other, and removed.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Callable, Iterator
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from .words import as_bytes, pieces

_TO_SPACE = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")


def squeeze(text: bytes) -> bytes:
    """Every run of ASCII white space as one space."""
    text = text.translate(_TO_SPACE)
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text


def _shared_prefix(a: bytes, b: bytes, at: int) -> int:
    """Length of the common start of ``a`` and ``b[at:]``, by halving."""
    low, high = 0, min(len(a), len(b) - at)
    while low < high:
        mid = (low + high + 1) // 2
        if a[low:mid] == b[at + low : at + mid]:
            low = mid
        else:
            high = mid - 1
    return low


class _Node:
    __slots__ = ("children", "files", "label", "value")

    def __init__(self, label: bytes, value: Any = None):
        self.label, self.value = label, value
        self.children: dict[int, _Node] = {}
        #: Where the strings below went, each file with what its strings lack at the start; the first takes new ones.
        self.files: list[tuple[bytes, Any]] = []


class PatriciaTrie:
    """Byte strings with values; equal strings merge their values with ``merge``.

    ``budget`` bounds the bytes in memory, apart from a single string that is longer: those of the labels, and
    ``overhead`` for each node and its value.
    """

    def __init__(self, merge: Callable[[Any, Any], Any], budget: int = 128 << 20, overhead: int = 700):
        self.root, self.merge, self.budget, self.overhead, self.size = _Node(b""), merge, budget, overhead, 0

    def insert(self, key: bytes, value: Any) -> None:
        node, at = self.root, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                node.children[key[at]] = _Node(key[at:], value)
                self.size += len(key) - at + self.overhead
                if self.size > self.budget:
                    self._spill()
                return
            if not key.startswith(child.label, at):
                same = _shared_prefix(child.label, key, at)
                upper = _Node(child.label[:same])
                child.label = child.label[same:]
                upper.children[child.label[0]] = child
                node.children[key[at]] = child = upper
                self.size += self.overhead
            at += len(child.label)
            node = child
            if node.files:
                pickle.dump((key[at:], value), node.files[0][1])
                return
        node.value = value if node.value is None else self.merge(node.value, value)

    def _spill(self) -> None:
        """Move the largest subtree below the first branch to a file."""
        top = self.root
        while len(top.children) == 1 and not next(iter(top.children.values())).files:
            top = next(iter(top.children.values()))
        held = [(self._bytes(c), k) for k, c in top.children.items() if not c.files]
        if not held or len(top.children) < 2:
            return
        _, key = max(held)
        node = top.children[key]
        files = [(b"", tempfile.TemporaryFile())]
        for rest, n in self._walk(node):
            if n.value is not None:
                pickle.dump((rest, n.value), files[0][1])
            files += [(rest + lacking, file) for lacking, file in n.files]
        self.size -= self._bytes(node) - len(node.label)
        node.children, node.value, node.files = {}, None, files

    def _bytes(self, node: _Node) -> int:
        total, stack = 0, [node]
        while stack:
            n = stack.pop()
            total += len(n.label) + self.overhead
            stack.extend(n.children.values())
        return total

    def _walk(self, node: _Node) -> Iterator[tuple[bytes, _Node]]:
        """Every node from ``node`` down, with the labels on the way to it."""
        stack = [(node, b"")]
        while stack:
            n, p = stack.pop()
            yield p, n
            stack.extend((c, p + c.label) for c in n.children.values())

    def values(self) -> Iterator[Any]:
        """The merged value of every distinct string; the trie is used up."""
        stack, spilled = [self.root], []
        while stack:
            node = stack.pop()
            if node.value is not None:
                yield node.value
            stack.extend(node.children.values())
            node.children = {}
            if node.files:
                spilled.append(node.files)
        self.root = node = _Node(b"")  # parts may spill again, so only one trie is in memory at a time
        for files in spilled:
            part = PatriciaTrie(self.merge, self.budget, self.overhead)
            for lacking, file in files:
                file.seek(0)
                while True:
                    try:
                        rest, value = pickle.load(file)
                    except EOFError:
                        break
                    part.insert(lacking + rest, value)
                file.close()
            yield from part.values()


def _smaller(a: tuple, b: tuple) -> tuple:
    """Of two (identifier, row, count): the one with the smaller identifier, null last, with both counts."""
    first = a if b[0] is None or (a[0] is not None and a[0] <= b[0]) else b
    return first[0], first[1], a[2] + b[2]


def _digest(text: bytes) -> str:
    return hashlib.sha256(text).hexdigest()


def text_digests(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and text_sha256 (of the squeezed text, null as empty) of every row."""
    kind = docs.schema[doc_id].dataType.simpleString()

    def digest(batches):
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array([_digest(squeeze(t)) for t in as_bytes(b.column("text"))], pa.string())], ["doc_id", "text_sha256"])

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(digest, f"doc_id {kind}, text_sha256 string")


def text_owners(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", budget: int = 128 << 20, stretch: int = 4 << 20) -> DataFrame:
    """One row per distinct text: text_sha256, keep_id (smallest identifier, null only if all are), group_size.

    ``stretch`` is the text, in bytes, within which copies are combined before the shuffle.
    """
    kind = docs.schema[doc_id].dataType
    slim = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text"))
    dealt = T.StructType([T.StructField("length", T.LongType()), T.StructField("text_sha256", T.StringType()), T.StructField("id", kind), T.StructField("copies", T.LongType()), T.StructField("text", T.BinaryType())])

    def combine(batches):
        for b in pieces(batches, "text", stretch):
            seen: dict[bytes, tuple] = {}
            for t, k in zip(as_bytes(b.column("text")), b.column("id").to_pylist(), strict=True):
                plain = squeeze(t)
                seen[plain] = _smaller(seen[plain], (k, None, 1)) if plain in seen else (k, None, 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(len, seen), pa.int64()), pa.array(map(_digest, seen), pa.string()), pa.array([v[0] for v in seen.values()], b.schema.field("id").type), pa.array([v[2] for v in seen.values()], pa.int64()), pa.array(seen, pa.binary())],
                [f.name for f in dealt],
            )

    out = T.StructType([T.StructField("text_sha256", T.StringType()), T.StructField("keep_id", kind), T.StructField("group_size", T.LongType())])

    def own(batches):
        trie, id_type = PatriciaTrie(_smaller, budget), None
        for b in pieces(batches, "text", stretch):
            id_type = b.schema.field("id").type
            for t, digest, k, n in zip(as_bytes(b.column("text")), *(b.column(c).to_pylist() for c in ("text_sha256", "id", "copies")), strict=True):
                trie.insert(t, (k, digest, n))
        values = trie.values()
        while held := list(islice(values, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array([x[1] for x in held], pa.string()), pa.array([x[0] for x in held], id_type), pa.array([x[2] for x in held], pa.int64())], [f.name for f in out])

    return slim.mapInArrow(combine, dealt).repartition("length", "text_sha256").mapInArrow(own, out)


def find_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document row: doc_id, keep_id, group_size, kept, text_sha256.

    Exactly one row of each group of equal texts is kept, also when rows repeat with their identifier.  A null text
    counts as empty; a null identifier comes after all others.  Other columns are not read.
    """
    owners = text_owners(docs, doc_id, text).withColumnRenamed("text_sha256", "owner_sha256")
    rows = text_digests(docs, doc_id, text).groupBy("doc_id", "text_sha256").agg(F.count("*").alias("copies"))
    joined = rows.join(owners, F.col("text_sha256") == F.col("owner_sha256"))
    each = joined.select("doc_id", "keep_id", "group_size", "text_sha256", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
    return each.select("doc_id", "keep_id", "group_size", (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of equal texts, with all its columns unchanged.

    That with the smallest identifier stays, null last, and any one of those that repeat it with the same text.  The
    tries decide this from texts and identifiers alone; the rows are then found by digest and identifier.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]
    id_name, text_name = (names[docs.columns.index(c)] for c in (doc_id, text))

    def key(digest: Column | str, owner: Column | str) -> Column:
        # one value for both, so that a text which many identifiers share is spread by them
        return F.concat(digest, F.coalesce(F.concat(F.lit("="), F.col(owner).cast("string")), F.lit("")))

    def mark(batches):
        for b in pieces(batches, text_name):
            digests, first = [_digest(squeeze(t)) for t in as_bytes(b.column(names.index(text_name)))], {}
            for i, same in enumerate(zip(digests, b.column(names.index(id_name)).to_pylist(), strict=True)):
                first.setdefault(same, i)
            rows = pa.array(first.values(), pa.int64())
            yield pa.RecordBatch.from_arrays([*b.take(rows).columns, pa.array(digests, pa.string()).take(rows)], [*names, "text_sha256"])

    renamed = docs.toDF(*names)
    marked = renamed.mapInArrow(mark, T.StructType([*renamed.schema.fields, T.StructField("text_sha256", T.StringType())]))
    owners = text_owners(docs, doc_id, text).select(key("text_sha256", "keep_id").alias("owner"))
    kept = marked.withColumn("owner", key("text_sha256", id_name)).join(owners, "owner", "left_semi").dropDuplicates(["owner"])
    return kept.select(*[F.col(n).alias(c) for n, c in zip(names, docs.columns, strict=True)])
