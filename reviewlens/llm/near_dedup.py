"""Near-duplicate documents by b-bit MinHash, with every link confirmed on the full sets.

A document's set has its distinct shingles of a few words.  Documents with equal sets form a class, and classes are
compared by 160 minima of hashed shingles.  Five minima make a band; classes that share a band are candidates.  Two
low bits of each minimum are packed into a signature, and the bits that differ between two signatures, corrected for
chance agreement, estimate the similarity.  Only candidates whose estimate leaves a link possible are confirmed.

Many classes may share a band.  To link them without comparing all with all, each is first compared with one centre,
chosen anew in every round, and connected classes count as one.  What is then still apart within a band is compared by
signatures of 1,024 minima, the smaller components with the rest.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ..plans.common import cut_lineage
from .blocks import expand, squash
from .words import as_bytes, find_words, gram_hashes, mix, pieces, word_hashes

_BANDS, _ROWS = 32, 5
_MINIMA = _BANDS * _ROWS
_LONG = 1024
_PACKED = 1 << 19  # bytes of compressed text that a worker expands at once
_SEEDS = mix(np.arange(1, 2 * _LONG + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: list[bytes], shingle: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text with fewer words has one shingle, one without has none."""
    words = find_words([t.lower() for t in texts])
    hashes = word_hashes(words)
    grams = gram_hashes(hashes, shingle)
    sets = []
    for i, j in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        short = i < j < i + shingle
        sets.append(mix(gram_hashes(hashes[i:j], j - i) + np.uint64(j - i)) if short else np.unique(grams[i : max(i, j - shingle + 1)]))
    return sets


def set_digest(values: np.ndarray) -> bytes | None:
    """Names a set; None for the empty one."""
    return hashlib.blake2b(values.tobytes(), digest_size=16).digest() if len(values) else None


def minima(sets: list[np.ndarray], count: int = _MINIMA) -> np.ndarray:
    """A row of ``count`` minima for each set; the sets are not empty."""
    values, starts = np.concatenate(sets), np.cumsum([0] + [len(s) for s in sets])[:-1]
    return np.stack([np.minimum.reduceat((values ^ a) * b, starts) for a, b in _SEEDS[: 2 * count].reshape(-1, 2)], axis=1)


def band_keys(least: np.ndarray) -> np.ndarray:
    """One hash for each band of each row of minima."""
    keys = np.zeros((len(least), _BANDS), np.uint64) + np.arange(_BANDS, dtype=np.uint64)
    for row in range(_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + least[:, row::_ROWS])
    return keys


def signatures(least: np.ndarray) -> np.ndarray:
    """Two bits of each minimum: all first bits, then all second bits, as 64-bit numbers."""
    rows, count = least.shape
    bits = np.zeros((rows, 2, -(-count // 64) * 64), np.uint8)
    for plane in (0, 1):
        bits[:, plane, :count] = (least >> np.uint64(20 + plane)) & np.uint64(1)
    return np.packbits(bits, axis=2).reshape(rows, -1).view(np.int64)


def differing(a: Column, b: Column, count: int = _MINIMA) -> Column:
    """How many of ``count`` minima differ in their kept bits."""
    longs = -(-count // 64)
    parts = [F.bit_count(a[i].bitwiseXOR(b[i]).bitwiseOR(a[i + longs].bitwiseXOR(b[i + longs]))) for i in range(longs)]
    return reduce(lambda x, y: x + y, parts)


def most_differing(similarity: float, count: int = _MINIMA) -> int:
    """More differing minima than this rule the similarity out: five standard deviations above what it leads to.

    Minima that differ agree in two bits in a quarter of all cases.
    """
    apart = (1 - similarity) * 3 / 4
    return math.ceil(count * apart + 5 * math.sqrt(count * apart * (1 - apart)))


def _possible(a: str, b: str, percent: int, count: int = _MINIMA) -> Column:
    """Whether the sizes (n) and signatures of two structs allow a link."""
    n = F.col(f"{a}.n"), F.col(f"{b}.n")
    sizes = F.least(*n) * 100 >= F.greatest(*n) * percent
    return sizes & (differing(F.col(f"{a}.signature"), F.col(f"{b}.signature"), count) <= most_differing(percent / 100, count))


def _sketch(docs: DataFrame, doc_id: str, text: str, shingle: int) -> DataFrame:
    """doc_id, n (size of the set), set_id, signature and bands of every row; the last three are null for empty sets."""

    def sketch(batches):
        for b in pieces(batches, "text"):
            sets = shingle_sets(as_bytes(b.column("text")), shingle)
            full = [s for s in sets if len(s)]
            least = minima(full) if full else np.empty((0, _MINIMA), np.uint64)
            own, keys = iter(signatures(least).tolist() if full else ()), iter(band_keys(least).view(np.int64).tolist())
            yield pa.RecordBatch.from_arrays(
                [
                    b.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([set_digest(s) for s in sets], pa.binary()),
                    pa.array([next(own) if len(s) else None for s in sets], pa.list_(pa.int64())), pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ],
                ["doc_id", "n", "set_id", "signature", "bands"],
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(sketch, f"doc_id {kind}, n long, set_id binary, signature array<long>, bands array<long>")


def _set_texts(docs: DataFrame, text: str, shingle: int) -> DataFrame:
    """set_id and compressed text of every row that has words."""

    def packed(batches):
        for b in pieces(batches, "text"):
            texts = as_bytes(b.column("text"))
            found = {d: t for t, s in zip(texts, shingle_sets(texts, shingle), strict=True) if (d := set_digest(s))}
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(map(squash, found.values()), pa.binary())], ["set_id", "packed"])

    return docs.select(F.col(text).alias("text")).mapInArrow(packed, "set_id binary, packed binary")


def _confirm(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets share enough."""

    def confirm(batches: Iterator[pa.RecordBatch]):
        for part in pieces(pieces(batches, "text_a", _PACKED), "text_b", _PACKED):
            sides = [shingle_sets([expand(x) for x in part.column(c).to_pylist()], shingle) for c in ("text_a", "text_b")]
            same = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sides, strict=True)]
            keep = [100 * n >= percent * (len(x) + len(y) - n) for n, x, y in zip(same, *sides, strict=True)]
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda s: texts.select(F.col("set_id").alias(s), F.col("packed").alias(f"text_{s}"))
    return pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b").mapInArrow(confirm, "a binary, b binary")


def connect(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (set_id, label) with one label, the smallest, for all that ``links`` (a, b) connect.

    Each step moves every label to its smallest neighbour.  Labels are hashes, so the steps needed grow as the logarithm
    of their number.
    """
    spark = labels.sparkSession
    name = lambda c: labels.select(F.col("set_id").alias(c), F.col("label").alias(f"label_{c}"))
    edges = cut_lineage(spark, links.join(name("a"), "a").join(name("b"), "b").select(F.col("label_a").alias("a"), F.col("label_b").alias("b")).where("a != b").distinct())
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        moves = cut_lineage(spark, both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to")).where("a != to"))
        labels = cut_lineage(spark, labels.join(moves, labels["label"] == moves["a"], "left").select("set_id", F.coalesce("to", "label").alias("label")))
        for end in ("a", "b"):
            edges = edges.join(moves.withColumnRenamed("a", "from"), F.col(end) == F.col("from"), "left").withColumn(end, F.coalesce("to", end)).select("a", "b")
        edges = cut_lineage(spark, edges.where("a != b").distinct())
    return labels


def _long_signatures(texts: DataFrame, shingle: int) -> DataFrame:
    """set_id and sketch (n and a signature of many minima) of every packed text."""

    def sketch(batches: Iterator[pa.RecordBatch]):
        for part in pieces(batches, "packed", _PACKED):
            sets = shingle_sets([expand(x) for x in part.column("packed").to_pylist()], shingle)
            yield pa.RecordBatch.from_arrays([part.column("set_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(signatures(minima(sets, _LONG)).tolist(), pa.list_(pa.int64()))], ["set_id", "n", "signature"])

    return texts.mapInArrow(sketch, "set_id binary, n long, signature array<long>").select("set_id", F.struct("n", "signature").alias("sketch"))


def _components(docs: DataFrame, sketches: DataFrame, text: str, shingle: int, percent: int, rounds: int) -> DataFrame:
    """set_id and label of the classes that share a band with another."""
    spark = docs.sparkSession
    classes = sketches.where("set_id is not null").groupBy("set_id").agg(F.first("n").alias("n"), F.first("signature").alias("signature"), F.first("bands").alias("bands"))
    banded = classes.select("set_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("others")).where("others > 1")
    members = cut_lineage(spark, banded.join(shared, "band"))
    sets = members.groupBy("set_id").agg(F.sum("others").alias("others"))
    known = cut_lineage(spark, classes.join(sets, "set_id").select("set_id", "others", "bands", F.struct("n", "signature").alias("sketch")))
    texts = cut_lineage(spark, _set_texts(docs, text, shingle).join(known, "set_id", "left_semi").groupBy("set_id").agg(F.first("packed").alias("packed")))
    labels = known.select("set_id", F.col("set_id").alias("label"))

    for turn in range(rounds):
        rows = members.select("band", "set_id").join(known.drop("bands"), "set_id").join(labels, "set_id")
        # the first centre is the class that shares most bands, in later rounds each band has its own
        order = F.xxhash64("set_id", "band", F.lit(turn)) if turn else F.col("others")
        centre = F.max_by(F.struct("set_id", "label", "sketch"), F.struct(order, "set_id")).alias("centre")
        centres = rows.groupBy(F.col("band").alias("at")).agg(centre, F.min("label").alias("low"), F.max("label").alias("high")).where("low != high").select("at", "centre.label", F.col("centre.set_id").alias("a"), F.col("centre.sketch").alias("middle"))
        pairs = rows.join(centres, (rows["band"] == F.col("at")) & (rows["label"] != centres["label"]) & _possible("sketch", "middle", percent))
        nearest = pairs.groupBy(F.col("set_id").alias("b")).agg(F.min_by("a", differing(F.col("sketch.signature"), F.col("middle.signature"))).alias("a"))
        labels = connect(labels, _confirm(nearest, texts, shingle, percent))

    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    rows = cut_lineage(spark, members.select("band", "set_id").join(labels.join(sizes, "label").select("set_id", F.struct("size", "label").alias("part")), "set_id"))
    largest = rows.groupBy("band").agg(F.max("part").alias("largest"), F.min("part").alias("least")).where("least != largest").select("band", "largest")
    rows = rows.join(largest, "band")
    longer = _long_signatures(texts.join(rows, "set_id", "left_semi"), shingle)
    rows = cut_lineage(spark, rows.join(longer.join(known.select("set_id", "bands"), "set_id"), "set_id"))
    apart = rows.where("part != largest").select(F.col("band").alias("at"), F.col("set_id").alias("a"), F.col("part").alias("own"), F.col("sketch").alias("middle"), F.col("bands").alias("keys"))
    # a pair that shares several bands is compared in the first of them only
    first = F.coalesce(*[F.when(F.col("keys")[i] == F.col("bands")[i], F.col("keys")[i]) for i in range(_BANDS)]) == F.col("at")
    # of two components that are both apart from the largest, one order is enough
    rest = apart.join(rows, (F.col("at") == F.col("band")) & (F.col("own") < F.col("part")) & first & _possible("middle", "sketch", percent, _LONG))
    return connect(labels, _confirm(rest.select("a", F.col("set_id").alias("b")), texts, shingle, percent))


def _grouped(docs: DataFrame, doc_id: str, text: str, shingle: int, percent: int, rounds: int) -> DataFrame:
    """doc_id, n, set_id and keeper (doc_id and set_id of the row that stays) of every row."""
    sketches = cut_lineage(docs.sparkSession, _sketch(docs, doc_id, text, shingle))
    labels = _components(docs, sketches, text, shingle, percent, rounds)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "set_id"))
    classes = sketches.where("set_id is not null").groupBy("set_id").agg(first.alias("first")).join(labels, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    keepers = classes.groupBy("label").agg(F.min("first").alias("keeper"))
    named = classes.select("set_id", "label").join(keepers, "label").select(F.col("set_id").alias("of"), "keeper")
    return sketches.select("doc_id", "n", "set_id").join(named, F.col("set_id") == F.col("of"), "left").drop("of")


def find_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80, rounds: int = 2) -> DataFrame:
    """Per row: doc_id, n_shingles, component_id (smallest doc_id that links lead to), kept (whether that is its own).

    Sets are linked when their intersection has at least ``percent`` of their union.  Null and empty texts are linked
    with nothing, not with each other either.  A null identifier comes after all others.  Other columns are not read.
    """
    rows = _grouped(docs, doc_id, text, shingle, percent, rounds)
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("keeper.doc_id"))
    return rows.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80, rounds: int = 2) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that stay when each group of near-duplicates keeps one.

    Rows without words stay.  Rows that repeat both identifier and set with the one that stays, stay too.
    """
    keepers = _grouped(docs, doc_id, text, shingle, percent, rounds).where("set_id is not null").select("keeper.doc_id", F.col("keeper.set_id").alias("set_id")).distinct()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def name(batches):
        for b in pieces(batches, "text"):
            sets = shingle_sets(as_bytes(b.column("text")), shingle)
            yield pa.RecordBatch.from_arrays([b.column("row"), b.column("doc_id"), pa.array([set_digest(s) for s in sets], pa.binary())], ["row", "own", "set"])

    named = rows.mapInArrow(name, f"row {rows.schema['row'].dataType.simpleString()}, own {rows.schema['doc_id'].dataType.simpleString()}, `set` binary")
    kept = named.join(keepers, F.col("own").eqNullSafe(F.col("doc_id")) & (F.col("set") == F.col("set_id")), "left").where("set is null or set_id is not null")
    return kept.select("row.*")
