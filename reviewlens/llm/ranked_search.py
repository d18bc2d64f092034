"""Ranked lexical search: the best documents for many queries, term by term with a limited number of accumulators.

Documents are indexed in stretches of a few megabytes.  For every query a stretch reads its terms rarest first.  A
document gets an accumulator when one of its terms is read; once the terms left cannot lift a new document to the kth
best score so far, no more are created, and those that exist are brought up to date exactly.  Each task keeps its best
documents per query, which sets the bar for its next stretches; the best of all tasks are merged at the end.

All scores are integers, so every order of work gives the same result.  With N documents that have terms, L terms in
all of them, n in this one, df documents with the term and tf occurrences here: weight w = floor(1000 * ln((2N + 2) /
(2df + 1))), length m = 25 + (75 * n * N) div L, and the term adds w * ((10^9 * tf) div (1000 * tf + 8 * m)).
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import repeat
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from ..plans.common import cut_lineage
from .words import as_bytes, pieces

#: A-Z in lower case; ASCII characters other than letters and digits part terms, all others belong to them.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8, in order."""
    return text.translate(_FOLD).split()


class Queries(NamedTuple):
    """``terms`` numbers the distinct terms; ``queries`` has (term, occurrences) pairs of each query."""

    terms: dict[bytes, int]
    queries: list[list[tuple[int, int]]]


class Statistics(NamedTuple):
    """Documents with terms, terms in all of them, and the number of documents that hold each query term."""

    docs: int
    length: int
    frequency: np.ndarray


def read_queries(texts: list[bytes]) -> Queries:
    known: dict[bytes, int] = {}
    return Queries(known, [[(known.setdefault(t, len(known)), n) for t, n in Counter(terms(text)).items()] for text in texts])


class Stretch:
    """An inverted index of some documents, for the terms that queries have."""

    def __init__(self, texts: list[bytes], known: dict[bytes, int]):
        parts, lengths = [], []
        for text in texts:
            found = terms(text)
            lengths.append(len(found))
            parts.append(np.fromiter(map(known.get, found, repeat(-1)), np.int64, len(found)))
        self.lengths = np.array(lengths, np.int64)
        ids, docs = np.concatenate(parts or [np.empty(0, np.int64)]), np.repeat(np.arange(len(texts)), self.lengths)
        keys, self.counts = np.unique((ids * max(1, len(texts)) + docs)[ids >= 0], return_counts=True)
        self.terms, self.docs = np.divmod(keys, max(1, len(texts)))
        self.starts = np.searchsorted(self.terms, np.arange(len(known) + 1))

    def weigh(self, statistics: Statistics) -> None:
        """What each posting adds per unit of its term's weight, and the most that any posting of a term adds."""
        m = 25 + 75 * self.lengths * statistics.docs // max(1, statistics.length)
        self.gains = 1_000_000_000 * self.counts // (1000 * self.counts + 8 * m[self.docs])
        self.highest = np.zeros(len(self.starts) - 1, np.int64)
        np.maximum.at(self.highest, self.terms, self.gains)

    def search(self, query: list[tuple[int, int]], weights: np.ndarray, k: int, bar: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and exact scores, among them all that can be of the ``k`` best and reach ``bar``.

        ``query`` lists its terms rarest first.
        """
        docs, scores, creating = np.empty(0, np.int64), np.empty(0, np.int64), True
        left = sum(int(self.highest[t] * weights[t]) * n for t, n in query)
        for term, n in query:
            low, high = self.starts[term], self.starts[term + 1]
            if creating and left < max(bar, int(np.partition(scores, -k)[-k]) if len(scores) >= k else 1):
                creating = False
            left -= int(self.highest[term] * weights[term]) * n
            if low == high:
                continue
            found, gained = self.docs[low:high], self.gains[low:high] * (weights[term] * n)
            if creating:
                at = np.searchsorted(docs, found)
                old = np.zeros(len(found), bool) if not len(docs) else docs[np.minimum(at, len(docs) - 1)] == found
                scores[at[old]] += gained[old]
                docs, scores = np.insert(docs, at[~old], found[~old]), np.insert(scores, at[~old], gained[~old])
            elif len(docs):
                at = np.minimum(np.searchsorted(found, docs), len(found) - 1)
                same = found[at] == docs
                scores[same] += gained[at[same]]
        return docs, scores


def _better(row: tuple[int, Any]) -> tuple:
    """Sort key of (score, identifier): highest first, then smallest identifier, null last."""
    return -row[0], row[1] is None, row[1] if row[1] is not None else 0


def count_terms(docs: DataFrame, queries: Queries, stretch: int = 16 << 20) -> Statistics:
    """Statistics over all ``docs`` (column text)."""
    shared = docs.sparkSession.sparkContext.broadcast(queries.terms)

    def count(batches):
        known = shared.value
        frequency, total = np.zeros(len(known), np.int64), np.zeros(2, np.int64)
        for b in pieces(batches, "text", stretch):
            part = Stretch(as_bytes(b.column("text")), known)
            frequency += np.diff(part.starts)
            total += (np.count_nonzero(part.lengths), part.lengths.sum())
        seen = np.flatnonzero(frequency)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(([-2, -1], seen))), pa.array(np.concatenate((total, frequency[seen])))], ["term", "n"])

    # one number per query term reaches the driver
    rows = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    found, frequency = {r.term: r.n for r in rows}, np.zeros(len(queries.terms), np.int64)
    for term, n in found.items():
        if term >= 0:
            frequency[term] = n
    return Statistics(found.get(-2, 0), found.get(-1, 0), frequency)


def _best_of(found: DataFrame, k: int, *groups: str) -> DataFrame:
    order = Window.partitionBy("query", *groups).orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_part(docs: DataFrame, texts: list[bytes], k: int, stretch: int) -> DataFrame:
    """query (position in ``texts``), doc_id, score and rank."""
    queries = read_queries(texts)
    statistics = count_terms(docs, queries, stretch)
    weights = np.array([math.floor(1000 * math.log((2 * statistics.docs + 2) / (2 * n + 1))) for n in statistics.frequency.tolist()], np.int64)
    rarest_first = [sorted((t for t in q if weights[t[0]] and statistics.frequency[t[0]]), key=lambda t: (statistics.frequency[t[0]], t)) for q in queries.queries]
    shared = docs.sparkSession.sparkContext.broadcast((queries.terms, rarest_first, weights, statistics))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def search(batches):
        known, lists, weights, statistics = shared.value
        best: list[list[tuple[int, Any]]] = [[] for _ in lists]
        kind = pa.int64()
        for b in pieces(batches, "text", stretch):
            ids, kind = b.column("doc_id"), b.schema.field("doc_id").type
            index = Stretch(as_bytes(b.column("text")), known)
            index.weigh(statistics)
            for q, query in enumerate(lists):
                bar = best[q][-1][0] if len(best[q]) == k else 1
                found, scores = index.search(query, weights, k, bar)
                if len(scores) > k:
                    bar = max(bar, int(np.partition(scores, -k)[-k]))
                high = scores >= bar
                if high.any():
                    best[q] = sorted([*best[q], *zip(scores[high].tolist(), ids.take(pa.array(found[high])).to_pylist())], key=_better)[:k]
        rows = [(q, i, s) for q, own in enumerate(best) for s, i in own]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], kind), pa.array([r[2] for r in rows], pa.int64())], ["query", "doc_id", "score"])

    found = docs.mapInArrow(search, f"query long, doc_id {kind}, score long")
    # every task sends k rows per query; these meet in groups first, so that no task gets those of all tasks
    return _best_of(_best_of(found.withColumn("group", F.spark_partition_id() % 256), k, "group"), k)


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", query: str = "text", part: int = 4 << 20, stretch: int = 16 << 20) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the ``k`` best documents for every row of ``queries``.

    Equal scores go by identifier, null last.  Only scores above 0 count, so a query has fewer rows when fewer documents
    share a term with it, and none without terms, as with a null text.  Null documents have no terms.  Documents that
    repeat with their identifier are ranked each; rows of ``queries`` that are equal count once, and each text of an
    identifier with several texts is a query of its own.  Queries are taken in parts of about ``part`` bytes, one
    after the other, each with its own pass over all documents; other columns are not read.
    """
    spark = docs.sparkSession
    slim = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    asked = queries.select(F.col(item_id).alias("item_id"), F.col(query).cast("binary").alias("text")).where(F.octet_length("text") > 0).distinct()
    held = asked.agg(F.sum(F.octet_length("text") + 100)).first()[0] or 0
    parts, result = max(1, math.ceil(held / part)), None
    for number in range(parts):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == number).collect()
        found = _search_part(slim, [bytes(r.text) for r in rows], k, stretch)
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"query long, item_id {queries.schema[item_id].dataType.simpleString()}")
        # names has as many rows as the part has queries
        found = cut_lineage(spark, found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
        result = found if result is None else result.unionByName(found)
    return result


#: The same ranking in SQL (DuckDB dialect) over ``documents`` and ``benchmark``.
BEST_DOCUMENTS_SQL = r"""
WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents),
asked AS (
  SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
lengths AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
totals AS (SELECT count(*) AS docs, CAST(sum(n) AS BIGINT) AS length FROM lengths),
postings AS (SELECT doc_id, term, count(*) AS tf FROM words WHERE term IN (SELECT term FROM asked) GROUP BY doc_id, term),
weights AS (
  SELECT term, CAST(floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
  FROM postings, totals GROUP BY term),
scores AS (
  SELECT a.item_id, p.doc_id,
         CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * docs) // length)))) AS BIGINT) AS score
  FROM asked a JOIN weights USING (term) JOIN postings p USING (term) JOIN lengths USING (doc_id), totals
  GROUP BY a.item_id, p.doc_id)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) <= 10
"""
