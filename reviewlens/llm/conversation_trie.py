"""Prefix tree of conversations: which openings they share, and what storing each shared turn once would save.

A conversation is a sequence of turns, each turn a digest of its role and text with its number of words.  All sequences
are sorted and cut into ranges of similar size, so an opening that a third of all conversations share is spread over
many tasks.  Every range builds a z-fast trie: a compacted node is stored under its handle, the prefix whose length is
the two-fattest number on its edge, and the exit node of a conversation is found by fat binary search over its prefix
hashes.  Edges are then expanded to one row per turn.  Only the prefixes that neighbouring ranges share have to be
merged, and all their figures are sums, smallest values or streams in order, so no task holds a whole group.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ..plans.common import cut_lineage

_TURN = 20  # bytes of a turn: 16 of its digest, 4 of its word count
_ROOT = bytes(16)
_NODE = pa.schema(
    [("range", pa.int32()), ("node", pa.binary()), ("parent", pa.binary()), ("open", pa.bool_()), ("depth", pa.int64()), ("conv_id", pa.int64()), ("parent_conv_id", pa.int64())]
    + [(name, pa.int64()) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    + [("ends", pa.binary()), ("ends_sha256", pa.string())]
)
_SPARK_NODE = (
    "range int, node binary, parent binary, open boolean, depth long, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends binary, ends_sha256 string"
)


def two_fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the largest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


def _prefixes(turns: bytes, known: list[bytes] | None = None) -> list[bytes]:
    """The hash of every prefix, from none of the turns to all; ``known`` holds the first of them."""
    out = known or [_ROOT]
    for i in range(_TURN * (len(out) - 1), len(turns), _TURN):
        out.append(hashlib.sha256(out[-1] + turns[i : i + _TURN]).digest()[:16])
    return out


def shared_turns(a: bytes, b: bytes, low: int = 0) -> int:
    """How many turns two conversations have in common at the start, by halving; the first ``low`` are known to agree."""
    high = min(len(a), len(b)) // _TURN
    while low < high:
        mid = (low + high + 1) // 2
        if a[low * _TURN : mid * _TURN] == b[low * _TURN : mid * _TURN]:
            low = mid
        else:
            high = mid - 1
    return low


class _Node:
    __slots__ = ("children", "ends", "extent", "top")

    def __init__(self, extent: bytes, top: int):
        #: The turns from the root to the lower end of the edge, and the depth at which the edge starts.
        self.extent, self.top = extent, top
        self.children: dict[bytes, _Node] = {}
        self.ends: list[int] = []  # identifiers of the conversations that end here

    @property
    def depth(self) -> int:
        return len(self.extent) // _TURN


class ZFastTrie:
    """Conversations as a compacted trie whose nodes are found by hashed handles."""

    def __init__(self):
        self.root = _Node(b"", -1)
        self.handles: dict[bytes, _Node] = {}

    def exit_node(self, turns: bytes, hashes: list[bytes]) -> tuple[_Node, int]:
        """The deepest node that ``turns`` reaches or leaves on its edge, and how many turns lie on the way."""
        node, low, high = self.root, 0, len(hashes) - 1
        while low < high:
            fat = two_fattest(low, high)
            found = self.handles.get(hashes[fat])
            if found is None:
                high = fat - 1
                continue
            node = found
            low = shared_turns(turns, found.extent, fat)
            if low < found.depth:
                return found, low
        child = node.children.get(turns[low * _TURN : (low + 1) * _TURN])
        return (child, shared_turns(turns, child.extent, low)) if child else (node, low)

    def _store(self, node: _Node, hashes: list[bytes]) -> None:
        self.handles[hashes[two_fattest(node.top, node.depth)]] = node

    def insert(self, turns: bytes, member: int, hashes: list[bytes]) -> None:
        """Add a conversation by its turns and their prefix hashes."""
        node, depth = self.exit_node(turns, hashes)
        if depth < node.depth:  # it leaves on the edge, whose lower part becomes a node of its own
            lower = _Node(node.extent, depth)
            lower.children, lower.ends = node.children, node.ends
            node.extent, node.ends = turns[: depth * _TURN], []
            node.children = {lower.extent[depth * _TURN : (depth + 1) * _TURN]: lower}
            self._store(lower, _prefixes(lower.extent, hashes[: depth + 1]))
            self._store(node, hashes)
        if depth < len(hashes) - 1:
            leaf = _Node(turns, depth)
            node.children[turns[depth * _TURN : (depth + 1) * _TURN]] = leaf
            self._store(leaf, hashes)
            node = leaf
        node.ends.append(member)

    def top_down(self) -> list[_Node]:
        """Every node, each before its children."""
        out = [self.root]
        for node in out:
            out.extend(node.children.values())
        return out


def _ids(members: list[int]) -> bytes:
    return b",".join(b"%d" % m for m in sorted(members))


def _expand(trie: ZFastTrie, number: int, first: bytes, last: bytes, before: int, after: int, goes_on: bool) -> Iterator[list]:
    """One row per prefix in the trie of a range.

    The first ``before`` turns of the range's first conversation also occur in the range before it, which counts them;
    the first ``after`` turns of the last one also occur in the next.  ``goes_on``: the next range starts with the
    last conversation or a longer one, so its end is no leaf here.
    """
    totals, nodes, hashes = {}, trie.top_down(), {id(trie.root): [_ROOT]}
    for node in nodes:
        for child in node.children.values():
            hashes[id(child)] = _prefixes(child.extent, hashes[id(node)][:])
    rows = []
    for node in reversed(nodes):
        below = [totals.pop(id(c)) for c in node.children.values()]
        n = len(node.ends) + sum(t[0] for t in below)
        smallest = min([*node.ends, *(t[1] for t in below)], default=None)
        leaves = sum(t[2] for t in below) if below else int(not (goes_on and node.extent == last))
        saved, children = sum(t[3] for t in below), sum(t[4] for t in below)
        on_first, on_last = shared_turns(node.extent, first), shared_turns(node.extent, last)
        own = hashes.pop(id(node))
        for depth in range(node.depth, max(node.top, -1), -1):
            counted = depth <= min(before, on_first)  # by an earlier range
            opened = counted or depth <= min(after, on_last)
            words = int.from_bytes(node.extent[depth * _TURN - 4 : depth * _TURN], "big") if depth else 0
            saved += (n - (not counted)) * words
            ends = node.ends if depth == node.depth else []
            rows.append([number, own[depth], own[depth - 1] if depth else None, opened, depth, smallest, None, n, children, leaves, saved, ends])
            children = int(not counted)
        totals[id(node)] = (n, smallest, leaves, saved, children)
    inner = {r[1]: r[5] for r in rows if not r[3]}
    for r in rows:
        r[6] = inner.get(r[2])
        ids = _ids(r.pop())
        yield [*r, ids if r[3] else None, None if r[3] else hashlib.sha256(ids).hexdigest()]


def _batches(rows: Iterator[list], size: int = 20_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), _NODE)], schema=_NODE)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), _NODE)], schema=_NODE)


def _grow(batches):
    """The rows of one range, which arrives sorted by turns and identifier."""
    trie, last, hashes, about = ZFastTrie(), None, [_ROOT], None
    for b in batches:
        for turns, member, *rest in zip(*(b.column(c).to_pylist() for c in ("turns", "conv_id", "range", "before", "after", "goes_on"))):
            if about is None:
                about, first, last = rest, turns, b""
            hashes = _prefixes(turns, hashes[: shared_turns(turns, last) + 1])
            trie.insert(turns, member, hashes)
            last = turns
    if about:
        number, before, after, goes_on = about
        yield from _batches(_expand(trie, number, first, last, before, after, goes_on))


def _borders(batches):
    """What each range shares with its neighbours, from the first and last conversation of all ranges in order."""
    names, previous, held = ["range", "before", "after", "goes_on"], None, None
    for b in batches:
        for number, first, last in zip(*(b.column(c).to_pylist() for c in ("range", "first", "last"))):
            common = -1 if previous is None else shared_turns(previous, first)
            if held:
                yield pa.RecordBatch.from_pydict(dict(zip(names, ([held[0]], [held[1]], [common], [first.startswith(previous)]))), _BORDER)
            held, previous = (number, common), last
    if held:
        yield pa.RecordBatch.from_pydict(dict(zip(names, ([held[0]], [held[1]], [-1], [False]))), _BORDER)


_BORDER = pa.schema([("range", pa.int32()), ("before", pa.int32()), ("after", pa.int32()), ("goes_on", pa.bool_())])


def _merge(batches):
    """One row per prefix that several ranges share, from their rows in order."""

    def merged():
        node, digest, written = None, None, False
        for b in batches:
            for row in zip(*(c.to_pylist() for c in b.columns)):
                if node is None or row[1] != node[1]:
                    if node:
                        yield [*node[:11], None, digest.hexdigest()]
                    node, digest, written = list(row), hashlib.sha256(), False
                else:
                    node[5] = min(node[5], row[5])
                    for i in range(7, 11):
                        node[i] += row[i]
                if row[11]:
                    digest.update(b"," + row[11] if written else row[11])
                    written = True
        if node:
            yield [*node[:11], None, digest.hexdigest()]

    return _batches(merged())


def turn_keys(turns: Column) -> Column:
    """An array of (role, text) turns as bytes: of each turn 16 bytes of a SHA-256 digest and its number of words."""

    def key(turn: Column) -> Column:
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
        return F.concat(F.substring(F.sha2(F.concat_ws(":", F.length(role), role, text), 256), 1, 32), F.lpad(F.hex(words), 8, "0"))

    return F.unhex(F.coalesce(F.array_join(F.transform(turns, key), ""), F.lit("")))


def prefix_nodes(conversations: DataFrame, conv_id: str = "conv_id", turns: str = "turns", size: int = 8 << 20) -> DataFrame:
    """Every distinct opening of the conversations, one row each, from the empty one (depth 0) on.

    ``conversations`` has an integer identifier and an array of turns with role and text per row; null arrays count as
    empty, null roles and texts too, rows without identifier are left out, other columns are not read.  Rows that repeat
    an identifier are members of their own.  An empty table has no openings.  Columns: conv_id (smallest member), depth,
    parent_conv_id (that of the opening one turn shorter), n_convs (members), n_children (openings one turn longer),
    n_leaves (openings below or equal that no conversation continues), saved_tokens (words that are not stored again if
    each opening below or equal is stored once), ends_sha256 (digest of the identifiers of members that end here).
    ``size`` is about how many bytes of turn digests a range holds.
    """
    spark = conversations.sparkSession
    keyed = conversations.where(F.col(conv_id).isNotNull()).select(F.col(conv_id).cast("long").alias("conv_id"), turn_keys(F.col(turns)).alias("turns"))
    keyed = cut_lineage(spark, keyed)
    held = keyed.agg(F.sum(F.octet_length("turns") + 100)).first()[0] or 0
    ranges = keyed.repartitionByRange(max(1, math.ceil(held / size)), "turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    ranges = cut_lineage(spark, ranges.withColumn("range", F.spark_partition_id()))
    edges = ranges.groupBy("range").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    # a few numbers per range
    borders = edges.repartition(1).sortWithinPartitions("range").mapInArrow(_borders, "range int, before int, after int, goes_on boolean")
    nodes = cut_lineage(spark, ranges.join(F.broadcast(borders), "range").mapInArrow(_grow, _SPARK_NODE))
    shared = nodes.where("open")
    merged = cut_lineage(spark, shared.repartition("node").sortWithinPartitions("node", "range").mapInArrow(_merge, _SPARK_NODE))
    owners = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("owner"))
    # an opening with very many continuations is looked up once per range, and joined range by range
    above = shared.select("range", F.col("node").alias("parent")).join(owners, "parent")
    inner = nodes.where("not open").join(above, ["range", "parent"], "left")
    result = inner.unionByName(merged.join(owners, "parent", "left"))
    return result.select("conv_id", "depth", F.coalesce("parent_conv_id", "owner").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
