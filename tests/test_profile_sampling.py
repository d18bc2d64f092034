"""Corpus profile statistics and exact seeded sampling and splitting."""

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import sampling
from reviewlens.plans import ingest


def _texts(spark, lengths):
    return spark.createDataFrame(
        [(i, "x" * n, "positive" if i % 2 else "negative", "general") for i, n in enumerate(lengths)],
        "review_id BIGINT, text STRING, sentiment STRING, aspect STRING",
    )


def test_split_quotas_of_equal_remainders():
    q = sampling.split_quotas({"negative": 2, "neutral": 5, "positive": 29})
    assert {c: train for c, (train, _) in q.items()} == {"negative": 2, "neutral": 4, "positive": 22}


def test_split_quotas():
    q = sampling.split_quotas({"a": 60, "b": 25, "c": 15})
    assert {c: t for c, (_, t) in q.items()} == {"a": 12, "b": 5, "c": 3}
    with pytest.raises(ValueError):
        sampling.split_quotas({"a": 10, "b": 1})


def test_sample_is_exact_and_partition_independent(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "review_id")
    a = {r[0] for r in sampling.sample_exact(df.repartition(1), "review_id", 777, 42).collect()}
    b = {r[0] for r in sampling.sample_exact(df.repartition(7), "review_id", 777, 42).collect()}
    c = {r[0] for r in sampling.sample_exact(df, "review_id", 777, 7).collect()}
    assert len(a) == 777 and a == b and a != c


def test_cutoffs_are_the_rows_that_a_full_ranking_gives(spark):
    df = spark.range(0, 20000).select(F.col("id").alias("k"), (F.col("id") % 3).alias("g"))
    hashed = df.withColumn("h", sampling.seeded_hash("k", 42, "t"))
    quotas = {0: 1234, 1: 10, 2: 6000}
    found = sampling.cutoffs(hashed, "g", "k", "h", quotas)
    rows = sorted((r.g, r.h, r.k) for r in hashed.collect())
    assert found == {g: [(h, k) for other, h, k in rows if other == g][n - 1] for g, n in quotas.items()}
    sel = hashed.where(sampling.within_cutoffs("g", "k", "h", found)).groupBy("g").count().collect()
    assert {r[0]: r[1] for r in sel} == quotas


def test_training_split_sizes(spark, sf0001):
    split = ingest.training_split(spark, sf0001)
    rows = split.collect()
    m = len(rows)
    test = [r for r in rows if r["split"] == "test"]
    assert len(test) == -(-m * 2 // 10)
    assert len({r["review_id"] for r in rows}) == m
    counts = {r[0]: r[1] for r in ingest.stage_row_counts(spark, sf0001).collect()}
    assert counts["train"] + counts["test"] == min(50000, counts["eligible"])
