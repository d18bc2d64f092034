"""Score texts with a smoothed n-gram model, as a weighted automaton with failure arcs.

A state is the word before.  It has an arc for every word that follows it somewhere in the training texts, and a
failure arc that leads, at a cost, to the state without a context, where every word has an arc.  A text is scored in one
pass from left to right that carries the state and adds up logarithms.

Words and pairs of words are counted over the whole corpus.  Each block of texts learns the counts of its own words and
pairs only, and builds from them the part of the automaton that its texts can reach.

With c for counts, a pair has the probability (c(pair) + k * p(word)) / (c(context) + k), and a word alone
(c(word) + a) / (N + a * (V + 1)) for N training tokens of V kinds, so that unknown words have some.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ..plans.common import cut_lineage
from .blocks import ask, bucket_count, bucket_of, expand, finish, pack, pack_sorted, squash, unpack_sorted
from .words import as_bytes, find_words, mix, word_hashes

_END, _START = np.uint64(0x656E64), np.uint64(0x7374617274)
_PAIR = np.uint64(0xA24BAED4963EE407)


class _Tokens:
    """The tokens of a block: words in lower case and an end for each text."""

    def __init__(self, table: pa.Table):
        words = find_words([t.lower() for t in as_bytes(table.column("text"))])
        sizes = np.diff(words.first)
        self.ends = np.cumsum(sizes + 1)
        self.firsts = self.ends - sizes - 1
        tokens = np.full(int(self.ends[-1]), _END, np.uint64)
        tokens[np.arange(len(words.starts)) + np.repeat(np.arange(len(sizes)), sizes)] = word_hashes(words)
        self.kinds, self.codes = np.unique(np.append(tokens, [_START, _END]), return_inverse=True)
        self.start, self.end = int(self.codes[-2]), int(self.codes[-1])
        self.codes = self.codes[:-2]
        before = np.roll(self.codes, 1)
        before[self.firsts] = self.start
        self.pairs, self.pair_codes = np.unique(before * len(self.kinds) + self.codes, return_inverse=True)
        keys = mix(self.kinds[self.pairs // len(self.kinds)] * _PAIR + self.kinds[self.pairs % len(self.kinds)])
        self.order = np.argsort(keys)
        self.pair_keys = keys[self.order]
        self.train = np.repeat(table.column("train").to_numpy(), sizes + 1)


def _cuts(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's part of the sorted keys begins, and the end of the last."""
    return np.searchsorted(bucket_of(keys, buckets), np.arange(buckets + 1))


def _question(buckets: int):
    def question(table: pa.Table):
        t = _Tokens(table)
        words = np.bincount(t.codes, t.train, len(t.kinds)).astype(np.uint32)
        pairs = np.bincount(t.pair_codes, t.train, len(t.pairs)).astype(np.uint32)[t.order]
        a, b = _cuts(t.kinds, buckets), _cuts(t.pair_keys, buckets)
        for k in range(buckets):
            i, j, m, n = a[k], a[k + 1], b[k], b[k + 1]
            if j > i or n > m:
                yield k, squash(b"".join([np.uint64(j - i).tobytes(), pack_sorted(t.kinds[i:j]), words[i:j].tobytes(), pack_sorted(t.pair_keys[m:n]), pairs[m:n].tobytes()]))

    return question


def _sum(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[list[np.ndarray], np.ndarray]:
    """The total of each key, given for the keys of every part, and all totals."""
    keys, where = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    totals = np.bincount(where, np.concatenate([c for _, c in parts]), len(keys)).astype(np.uint64)
    return np.split(totals[where], np.cumsum([len(k) for k, _ in parts])[:-1]), totals


def _answer(messages: list[bytes]) -> tuple[list[bytes], list[int]]:
    words, pairs = [], []
    for m in map(expand, messages):
        n = int(np.frombuffer(m, np.uint64, 1)[0])
        at = 8 + 12 * n
        words.append((unpack_sorted(m[8 : 8 + 8 * n]), np.frombuffer(m[8 + 8 * n : at], np.uint32)))
        more = (len(m) - at) // 12
        pairs.append((unpack_sorted(m[at : at + 8 * more]), np.frombuffer(m[at + 8 * more :], np.uint32)))
    (word_totals, all_words), (pair_totals, _) = _sum(words), _sum(pairs)
    return [squash(a.tobytes() + b.tobytes()) for a, b in zip(word_totals, pair_totals, strict=True)], [int((all_words > 0).sum()), int(all_words.sum())]


class BackoffAutomaton:
    """States and arcs for the words and pairs of a block, by their codes there."""

    def __init__(self, kinds: int, start: int, alone: np.ndarray, pairs: np.ndarray, pair_weights: np.ndarray, failure: np.ndarray):
        self.kinds, self.start = kinds, start
        self.alone, self.failure = alone.tolist(), failure.tolist()
        self.arcs = dict(zip(pairs.tolist(), pair_weights.tolist(), strict=True))

    def score(self, tokens: list[int]) -> float:
        """Sum of the weights on the way through ``tokens``."""
        total, state, arc, kinds, alone, failure = 0.0, self.start, self.arcs.get, self.kinds, self.alone, self.failure
        for token in tokens:
            weight = arc(state * kinds + token)
            total += failure[state] + alone[token] if weight is None else weight
            state = token
        return total


def _result(buckets: int, n_tokens: int, n_kinds: int, add: float, strength: float):
    def result(table: pa.Table, answers: dict[int, bytes]):
        t = _Tokens(table)
        a, b = _cuts(t.kinds, buckets), _cuts(t.pair_keys, buckets)
        words, pairs = np.zeros(len(t.kinds)), np.zeros(len(t.pairs))
        for k, data in answers.items():
            totals = np.frombuffer(expand(data), np.uint64)
            words[a[k] : a[k + 1]] = totals[: a[k + 1] - a[k]]
            pairs[t.order[b[k] : b[k + 1]]] = totals[a[k + 1] - a[k] :]
        alone = (words + add) / (n_tokens + add * (n_kinds + 1))
        before, after, seen = t.pairs // len(t.kinds), t.pairs % len(t.kinds), pairs > 0
        context = words.copy()
        context[t.start] = words[t.end]
        automaton = BackoffAutomaton(
            len(t.kinds), t.start, np.log10(alone), t.pairs[seen], np.log10((pairs[seen] + strength * alone[after[seen]]) / (context[before[seen]] + strength)), np.log10(strength / (context + strength))
        )
        codes = t.codes.tolist()
        scores = [automaton.score(codes[i:j]) for i, j in zip(t.firsts.tolist(), t.ends.tolist(), strict=True)]
        base, known = np.log10(alone)[t.codes], (words > 0)[t.codes].astype(np.int64)
        columns = [t.ends - t.firsts, np.add.reduceat(known, t.firsts), np.add.reduceat(base, t.firsts), np.array(scores)]
        out = pa.table([table.column("doc_id"), *map(pa.array, columns)], ["doc_id", "n_tokens", "n_known", "base_score", "score"])
        yield from out.combine_chunks().to_batches()

    return result


def score_texts(docs: DataFrame, train: Column, doc_id: str = "doc_id", text: str = "text", add: float = 0.1, strength: float = 5.0, bucket_size: int = 16 << 20) -> DataFrame:
    """Per row: doc_id, n_tokens, n_known (tokens that training texts have), train_tokens, base_score, score.

    The model learns from the rows where ``train`` is true; base_score is the score without contexts.  A null or empty
    text has one token, its end.  Repeated rows count and are scored each.  Without training texts all words are
    unknown.  Words are told apart by 64-bit hashes.  Other columns are not read.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    blocks = pack(rows)
    buckets = bucket_count(blocks, bucket_size)
    answers = cut_lineage(docs.sparkSession, ask(blocks, _question(buckets), _answer))
    kinds, tokens = answers.agg(F.coalesce(F.sum(F.col("known")[0]), F.lit(0)), F.coalesce(F.sum(F.col("known")[1]), F.lit(0))).first()
    kind = docs.schema[doc_id].dataType.simpleString()
    scored = finish(blocks, answers, _result(buckets, tokens, kinds, add, strength), f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long"))
