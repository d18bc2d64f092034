"""Exact-size seeded sampling and stratified splitting, independent of partitioning.

Each row gets a 64-bit hash of (purpose, seed, key); a sample of ``n`` rows is
the ``n`` rows with the smallest (hash, key).  Spark's ``sample``/``sampleBy``
give inexact sizes that depend on partitioning, so they are not used.

The cut-off row is found without sorting the table: rows are counted per
group and per 12-bit hash prefix (at most 4,096 counts per group reach the
driver), the prefix holding the cut-off is refined with the next 12 bits,
and the rows that share all 24 bits, one in 16 million, are ranked exactly.
The quotas, the counts and the cut-offs are all bounded by the number of
groups, never by the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_BITS = 12
_LEVELS = 2


def seeded_hash(key: str, seed: int, purpose: str):
    """A 64-bit hash of the key, seeded by a number and a purpose string."""
    return F.xxhash64(F.lit(purpose), F.lit(int(seed)), F.col(key))


def _level_bucket(h, level: int):
    shift = 64 - _BITS * (level + 1)
    top = F.shiftright(h, shift)
    return top if level == 0 else top.bitwiseAND(F.lit((1 << _BITS) - 1))


def cutoffs(df: DataFrame, group: str, key: str, h: str, quotas: Mapping) -> dict:
    """For each group with a positive quota, the (hash, key) of its last selected row.

    Rows of a group with (hash, key) <= its cut-off number exactly its quota.
    """
    pending = {g: int(q) for g, q in quotas.items() if q and q > 0}
    if not pending:
        return {}
    pick = lambda values: F.create_map(*[x for g, v in values.items() for x in (F.lit(g), F.lit(v))])[F.col(group)]
    scope = df.where(F.col(group).isin(list(pending)))
    for level in range(_LEVELS):
        bucket = _level_bucket(F.col(h), level)
        by_group: dict = {}
        for g, b, n in scope.groupBy(group, bucket.alias("_b")).count().collect():
            by_group.setdefault(g, []).append((b, n))
        chosen = {}
        for g, quota in pending.items():
            before = 0
            for b, n in sorted(by_group.get(g, [])):
                if before + n >= quota:
                    chosen[g] = b
                    break
                before += n
            else:
                raise ValueError(f"group {g!r} has fewer rows than its quota")
            # rows in earlier buckets are all selected; only the chosen bucket is refined
            pending[g] = quota - before
        scope = scope.where(bucket == pick(chosen))
    w = Window.partitionBy(group).orderBy(F.col(h), F.col(key))
    ranked = scope.select(group, key, h, F.row_number().over(w).alias("_rn")).where(F.col("_rn") == pick(pending))
    return {r[0]: (r[2], r[1]) for r in ranked.collect()}


def within_cutoffs(group: str, key: str, h: str, cuts: Mapping):
    """True for rows at or before their group's cut-off in (hash, key) order."""
    if not cuts:
        return F.lit(False)
    cut_h = F.create_map(*[x for g, (hv, _) in cuts.items() for x in (F.lit(g), F.lit(hv))])
    cut_k = F.create_map(*[x for g, (_, kv) in cuts.items() for x in (F.lit(g), F.lit(kv))])
    ch, ck = cut_h[F.col(group)], cut_k[F.col(group)]
    return F.coalesce(ch.isNotNull() & ((F.col(h) < ch) | ((F.col(h) == ch) & (F.col(key) <= ck))), F.lit(False))


def sample_exact(df: DataFrame, key: str, n: int = 50000, seed: int = 42, purpose: str = "sample") -> DataFrame:
    """Exactly ``min(n, rows)`` rows, uniform without replacement, fixed by ``seed``."""
    hashed = df.withColumn("_h", seeded_hash(key, seed, purpose)).withColumn("_g", F.lit(0))
    total = df.count()
    if total <= n:
        return df
    cuts = cutoffs(hashed, "_g", key, "_h", {0: n})
    return hashed.where(within_cutoffs("_g", key, "_h", cuts)).drop("_h", "_g")


def split_quotas(class_counts: Mapping[str, int], test_fraction: float = 0.2) -> dict[str, tuple[int, int]]:
    """Train and test seats per class for a stratified split of ``sum(class_counts)`` rows.

    Test gets ``ceil(test_fraction * m)`` rows.  Train seats are the floors of
    each class's share, the remaining seats going to the largest fractional
    remainders, ties to the alphabetically first class; a class's test seats
    are its remaining rows.  A class with a single row cannot be stratified.
    """
    m = sum(class_counts.values())
    if m == 0:
        return {}
    single = sorted(c for c, k in class_counts.items() if k == 1)
    if single:
        raise ValueError(f"class {single[0]!r} has a single row; a stratified split needs at least two")
    t = math.ceil(test_fraction * m)
    train_total = m - t
    seats = {c: train_total * k // m for c, k in class_counts.items()}
    left = train_total - sum(seats.values())
    order = sorted(class_counts, key=lambda c: (-(train_total * class_counts[c] % m), c))
    for c in order[:left]:
        seats[c] += 1
    return {c: (seats[c], class_counts[c] - seats[c]) for c in class_counts}


def stratified_split(
    df: DataFrame, key: str, label: str, test_fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add ``split`` (train or test) keeping class shares; test rows are a seeded uniform choice per class."""
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    quotas = split_quotas(counts, test_fraction)
    hashed = df.withColumn("_h", seeded_hash(key, seed, "split"))
    cuts = cutoffs(hashed, label, key, "_h", {c: q[1] for c, q in quotas.items()})
    is_test = within_cutoffs(label, key, "_h", cuts)
    return hashed.withColumn("split", F.when(is_test, F.lit("test")).otherwise(F.lit("train"))).drop("_h")
