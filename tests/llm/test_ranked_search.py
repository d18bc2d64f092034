"""Ranked search against a plain version and its SQL, on made-up rows with ties, repeats and odd values."""

import math
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from reviewlens.llm import queries, ranked_search

_RANDOM = random.Random(3)
WORDS = ["the", "of", "Éa", "x9", *("".join(_RANDOM.choices("abcdeé", k=_RANDOM.randint(1, 4))) for _ in range(60))]


def _text(n):
    return "".join(w + _RANDOM.choice([" ", ", ", "\n", "--"]) for w in _RANDOM.choices(WORDS, weights=[1 / (i + 1) for i in range(len(WORDS))], k=n))


TEXTS = [None, "", "!!", *(_text(_RANDOM.randint(1, 60)) for _ in range(120)), _text(30_000)]
DOCS = [(i, t) for i, t in enumerate(TEXTS)] + [(i, TEXTS[i - 100]) for i in range(200, 215)] + [(None, "the x9")]
ASKED = [(1, _text(8)), (2, "the THE the"), (3, "unheard-of"), (4, None), (5, ""), (6, "zzz"), (7, _text(40)), (7, "x9"), (2, "the THE the")]


def _terms(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", lower)


def _ranked(docs, asked, k):
    found = [(i, Counter(_terms(t))) for i, t in docs]
    n_docs, length = sum(bool(c) for _, c in found), sum(c.total() for _, c in found)
    df = Counter(t for _, c in found for t in c)
    out = []
    for item, text in set(asked):
        scores = []
        for i, c in found:
            m = 25 + 75 * c.total() * n_docs // length
            parts = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in _terms(text) if c[t]]
            scores.append((-sum(parts), i is None, i or 0))
        out += [(item, rank + 1, None if null else i, -s) for rank, (s, null, i) in enumerate(sorted(scores)[:k]) if s]
    return sorted(out, key=str)


@pytest.mark.parametrize("sizes", [{}, {"part": 150, "stretch": 400}])
def test_ranks_like_a_full_scan(spark, sizes):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in DOCS], "doc_id long, text string, score int, item_id string").repartition(3)
    asked = spark.createDataFrame([(i, t, 0) for i, t in ASKED], "item_id long, text string, rank int")
    got = ranked_search.best_documents(docs, asked, k=5, **sizes)
    assert sorted((tuple(r) for r in got.collect()), key=str) == _ranked(DOCS, ASKED, 5)


def test_fewer_accumulators_than_matching_documents():
    texts = [b"rare common"] + [b"common other"] * 500
    asked = ranked_search.read_queries([b"rare common"])
    index = ranked_search.Stretch(texts, asked.terms)
    index.weigh(ranked_search.Statistics(501, 1002, np.array([1, 501])))
    found, scores = index.search(asked.queries[0], np.array([5000, 1]), 1, 1)
    assert found.tolist() == [0] and scores[0] == 5001 * index.gains[0]


def test_empty_tables(spark):
    docs, asked = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.best_documents(docs, asked).count() == 0
    assert ranked_search.best_documents(asked.selectExpr("item_id as doc_id", "text"), asked.limit(0)).count() == 0


def test_query_equals_its_sql(spark, sf0001):
    con = duckdb.connect()
    for table in ("documents", "benchmark"):
        con.sql(f"create view {table} as select * from '{sf0001}/{table}.parquet'")
    got = queries.best_documents(spark, sf0001)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(con.sql(ranked_search.BEST_DOCUMENTS_SQL).fetchall())
