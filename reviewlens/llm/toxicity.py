"""Score toxicity on restored text: undo disguises with a character language model, then weigh what is written.

Words can be disguised by look-alike characters (1d10t), masks (id*ot), stretched letters (idiooot) and spacing
(i d i o t).  Such places are found by their characters, and each becomes a lattice of what every character can stand
for.  A Viterbi search takes the reading that is likeliest under a character language model of all documents and the
costs of the disguises.  The restored text is scored by its letter sequences: those that occur once, twice, four or
eight times in a text clearly more often when it is labelled toxic count as evidence.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ..plans.common import cut_lineage
from .quality import held_out
from .words import as_bytes, pieces

#: What a look-alike character can stand for.
LOOK_ALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "bg", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
_MASK, _GAP, _OTHER, _DIGIT, _SYMBOLS = ord("*"), 0, 27, 28, 29  # 0 between words, 1 to 26 for a to z, 27 for other letters
_LONGEST = 32  # bytes of a word that may be disguised; longer runs are keys, digests or addresses

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_SYMBOL = np.array([c - 96 if 97 <= c <= 122 else _OTHER if c >= 128 else _DIGIT if 48 <= c <= 57 else _GAP for c in range(256)], np.int64)
_LETTER = (_SYMBOL > 0) & (np.arange(256) > 57)
_DISGUISE = np.array([chr(c) in LOOK_ALIKES or c == _MASK for c in range(256)])
_PLAIN = bytes(c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

_IMPOSSIBLE = -1e9


def _channel() -> np.ndarray:
    """For every byte the log probability that a symbol is written as it."""
    out = np.full((256, _SYMBOLS), _IMPOSSIBLE)
    out[np.arange(256), _SYMBOL] = 0.0
    for char, letters in LOOK_ALIKES.items():
        for letter in letters:
            out[ord(char), ord(letter) - 96] = -1.0
    out[_MASK, 1:27] = -2.5
    out[_MASK, _GAP] = -4.0
    return out


_WRITTEN = _channel()


def count_letters(docs: DataFrame) -> np.ndarray:
    """How often each three symbols follow each other in all of ``docs`` (column text)."""

    def count(batches):
        total = np.zeros(_SYMBOLS**3, np.int64)
        for b in pieces(batches, "text"):
            s = _SYMBOL[np.frombuffer(b"  " + b"  ".join(as_bytes(b.column("text"))).translate(_LOWER) + b"  ", np.uint8)]
            total += np.bincount((s[:-2] * _SYMBOLS + s[1:-1]) * _SYMBOLS + s[2:], minlength=_SYMBOLS**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["gram", "n"])

    counts = np.zeros(_SYMBOLS**3)
    for r in docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect():
        counts[r.gram] = r.n
    return counts.reshape(_SYMBOLS, _SYMBOLS, _SYMBOLS)


def letter_model(counts: np.ndarray) -> np.ndarray:
    """Log probability of a symbol after two others, mixed with shorter contexts where these are rare."""
    one = (counts.sum((0, 1)) + 1) / (counts.sum() + _SYMBOLS)
    two = (counts.sum(0) + 5 * one) / (counts.sum((0, 2))[:, None] + 5)
    return np.log((counts + 5 * two) / (counts.sum(2)[:, :, None] + 5))


class Restorer:
    """Reads disguised words in lower-case text; what it has read is remembered, up to a number of places."""

    def __init__(self, language: np.ndarray, remembered: int = 100_000):
        self.language, self.remembered = language, remembered
        self.known: dict[bytes, bytes] = {}

    def read(self, place: bytes, spaced: bool = False) -> bytes:
        """The likeliest reading; with ``spaced``, every second byte is a gap that may be one or not."""
        steps: list[tuple[int, np.ndarray, bool]] = []  # a byte, what each symbol costs there, and whether it may be left out
        gap = np.full(_SYMBOLS, _IMPOSSIBLE)
        gap[_GAP] = 0.0
        run = 0
        for i, c in enumerate(place):
            if spaced and i % 2:
                steps.append((c, gap - 1.5, True))
                continue
            run = run + 1 if i and not spaced and place[i - 1] == c != _MASK else 0
            if run < 2:
                steps.append((c, _WRITTEN[c], False))
            elif run == 2:  # a character written three times or more stands for one or two
                steps[-1] = (c, _WRITTEN[c], True)
        steps.append((32, gap, False))
        score = np.full((_SYMBOLS, _SYMBOLS), _IMPOSSIBLE)
        score[_GAP, _GAP] = 0.0
        back = []
        for _, written, optional in steps:
            paths = score[:, :, None] + self.language
            before = paths.argmax(0)
            new = np.take_along_axis(paths, before[None], 0)[0] + written
            skipped = optional & (score > new)
            score = np.where(skipped, score, new)
            back.append((before, skipped))
        a, b = np.unravel_index(score.argmax(), score.shape)
        out = []
        for (c, _, _), (before, skipped) in zip(reversed(steps), reversed(back), strict=True):
            if not skipped[a, b]:
                out.append(32 if b == _GAP else 96 + b if b < _OTHER else c)
                a, b = before[a, b], a
        return bytes(reversed(out[1:]))

    def restore(self, text: bytes) -> bytes:
        """``text`` in lower case with every disguised place as it reads; all else stays."""
        text = text.translate(_LOWER)
        places = _disguised(text)
        if not places:
            return text
        out, at = [], 0
        for start, end, spaced in places:
            place = text[start:end]
            reading = self.known.get(place)
            if reading is None:
                reading = self.read(place, spaced)
                if len(place) <= _LONGEST and len(self.known) < self.remembered:
                    self.known[place] = reading
            out += [text[at:start], reading]
            at = end
        return b"".join([*out, text[at:]])


def _disguised(text: bytes) -> list[tuple[int, int, bool]]:
    """Start, end and kind of every place that may be disguised: words with a look-alike before a letter or a letter
    three times in a row, and (kind true) three or more single letters with one character between each."""
    a = np.frombuffer(text, np.uint8)
    letter, disguise = _LETTER[a], _DISGUISE[a]
    if len(a) < 3:
        return []
    edges = np.flatnonzero(np.diff(np.concatenate(([0], (letter | disguise).view(np.int8), [0]))))
    starts, ends = edges[0::2], edges[1::2]
    mark = np.zeros(len(a) + 1, np.int64)
    mark[1:-1] = disguise[:-1] & letter[1:]
    mark[1:-2] |= letter[:-2] & (a[:-2] == a[1:-1]) & (a[1:-1] == a[2:]) & (a[:-2] < 128)
    total = np.cumsum(mark)
    words = np.flatnonzero((total[ends] > total[starts]) & (ends - starts <= _LONGEST) & (ends - starts > 2))
    places = [(int(starts[i]), int(ends[i]), False) for i in words]
    single = (ends - starts == 1) & letter[starts] & (a[starts] < 128)
    near = np.concatenate(([False], single[:-1] & single[1:] & (starts[1:] - ends[:-1] == 1), [False]))
    turns = np.flatnonzero(np.diff(near.view(np.int8)))
    places += [(int(starts[i]), int(ends[j]), True) for i, j in zip(turns[0::2], turns[1::2]) if j - i >= 2]
    return sorted(places)


_SLOTS, _TIMES, _LENGTHS = 1 << 20, (1, 2, 4, 8), (5, 8)


def _sequences(text: bytes, known: np.ndarray | None = None) -> np.ndarray:
    """Numbers for the letter sequences of each length within words and their edges, one for each number of times
    that they are reached; ``known`` marks those that count."""
    a = np.frombuffer(b" " + b" ".join(text.translate(_PLAIN).split()) + b" ", np.uint8)
    found = []
    for n in _LENGTHS:
        size = len(a) - n + 1
        if size <= 0:
            continue
        h, inner = np.full(size, n, np.uint64), np.ones(size, bool)
        for i in range(n):
            part = a[i : size + i]
            h = h * np.uint64(0x9E3779B97F4A7C15) + part
            if 0 < i < n - 1:
                inner &= part != 32
        h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(44)
        found.append(h[inner].astype(np.int64))
    slots = np.concatenate(found or [np.empty(0, np.int64)])
    if known is not None:
        slots = slots[known[slots]]
    slots, times = np.unique(slots, return_counts=True)
    return np.concatenate([slots[times >= t] + i * _SLOTS for i, t in enumerate(_TIMES)])


class ToxicityModel(NamedTuple):
    """``keys`` are the sequences that tell, with the toxic and other texts that have them; ``texts`` counts both kinds."""

    language: np.ndarray
    keys: np.ndarray
    toxic: np.ndarray
    other: np.ndarray
    texts: tuple[int, int]
    weights: tuple[float, ...]


def evidence(toxic: np.ndarray, other: np.ndarray, texts: tuple[int, int]) -> np.ndarray:
    """How much likelier a sequence is in toxic texts, in log units, less two standard errors; 0 if not clearly."""
    ratio = np.log((toxic + 0.5) / (texts[1] + 1)) - np.log((other + 0.5) / (texts[0] + 1))
    return np.maximum(0, ratio - 2 * np.sqrt(1 / (toxic + 0.5) + 1 / (other + 0.5)))


class Scorer:
    """Scores texts with a model."""

    def __init__(self, model: ToxicityModel):
        self.model, self.restorer = model, Restorer(model.language)
        self.known = np.zeros(_SLOTS, bool)
        self.known[model.keys % _SLOTS] = True

    def features(self, text: bytes, label: int | None = None) -> tuple[float, ...]:
        """A constant, the strongest evidence, the twelve strongest and all; ``label`` is that of a text that the
        model has counted, which is then left out."""
        m = self.model
        found = _sequences(self.restorer.restore(text), self.known)
        at = np.minimum(np.searchsorted(m.keys, found), len(m.keys) - 1) if len(m.keys) else found[:0]
        at = at[m.keys[at] == found] if len(at) else at
        own = np.sort(evidence(m.toxic[at] - (label == 1), m.other[at] - (label == 0), m.texts))[::-1]
        return (1.0, float(own[:1].sum()), float(own[:12].sum()) / 4, float(np.log1p(own.sum())))

    def scores(self, texts: list[bytes]) -> np.ndarray:
        x = np.array([self.features(t) for t in texts]).reshape(-1, 4)
        return 1 / (1 + np.exp(-np.clip(x @ np.array(self.model.weights), -40, 40)))


def _fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a small penalty."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -40, 40)))
        slope = x.T @ (weight * (y - p)) - 1e-2 * w
        w = w + np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(w)), slope)
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", sample: int = 3000) -> ToxicityModel:
    """Learn from up to ``sample`` labelled texts of each kind that are not held out, those with the smallest hashes.

    The language model counts the letters of all documents.  Labels other than 0 and 1, and labels of absent or empty
    texts, don't count.  Without texts of both kinds every score is the share of toxic labels, or one half without any.
    """
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text"))
    language = letter_model(count_letters(texts))
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).where("id is not null and label in (0, 1)").where(~held_out(F.col("id")))
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    chosen = [known.where(F.col("label") == kind).distinct().orderBy(F.xxhash64("id"), "id").limit(sample) for kind in (0, 1)]
    # at most twice as many rows as the sample has of each kind
    drawn = texts.where(F.octet_length("text") > 0).join(F.broadcast(chosen[0].union(chosen[1])), "id")
    drawn = cut_lineage(docs.sparkSession, drawn.select("label", "text").repartition(8))
    kinds = {r.label: r["count"] for r in drawn.groupBy("label").count().collect()}
    sizes = (kinds.get(0, 0), kinds.get(1, 0))
    share = (counts.get(1, 0) + 0.5) / (sum(counts.values()) + 1)
    none = np.empty(0, np.int64)
    if not all(sizes):
        return ToxicityModel(language, none, none, none, sizes, (float(np.log(share / (1 - share))), 0.0, 0.0, 0.0))

    def count(batches):
        restorer, totals = Restorer(language), (Counter(), Counter())
        for b in pieces(batches, "text"):
            for kind, t in zip(b.column("label").to_pylist(), as_bytes(b.column("text")), strict=True):
                totals[kind].update(_sequences(restorer.restore(t)).tolist())
        keys = np.array(sorted(set(totals[0]) | set(totals[1])), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys), *(pa.array([own[k] for k in keys.tolist()], pa.int64()) for own in totals)], ["key", "other", "toxic"])

    totals = drawn.mapInArrow(count, "key long, other long, toxic long").groupBy("key").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
    # only what can tell texts apart reaches the driver: more frequent in toxic texts, and in two of them at least
    telling = totals.where((F.col("toxic") >= 2) & (F.col("toxic") / sizes[1] > F.col("other") / sizes[0])).orderBy("key").toArrow()
    keys, other, toxic = (telling.column(c).to_numpy() for c in ("key", "other", "toxic"))
    strong = evidence(toxic, np.maximum(0, other - 1), sizes) > 0
    model = ToxicityModel(language, keys[strong], toxic[strong], other[strong], sizes, (0.0,) * 4)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def describe(batches):
        scorer = Scorer(shared.value)
        for b in pieces(batches, "text"):
            own = b.column("label").to_pylist()
            yield pa.RecordBatch.from_arrays([b.column("label"), pa.array([scorer.features(t, k) for t, k in zip(as_bytes(b.column("text")), own, strict=True)], pa.list_(pa.float64()))], ["label", "x"])

    rows = drawn.mapInArrow(describe, "label int, x array<double>").collect()
    x, y = np.array([r.x for r in rows]), np.array([r.label for r in rows])
    weight = np.array([counts[k] / sizes[k] for k in y.tolist()]) * len(y) / sum(counts.values())
    return model._replace(weights=tuple(map(float, _fit_curve(x, y, weight))))


def score_toxicity(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and score (0 to 1, higher: more likely toxic) of every row; null and empty texts hold no evidence."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        scorer = Scorer(shared.value)
        for b in pieces(batches, "text"):
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(scorer.scores(as_bytes(b.column("text"))))], ["doc_id", "score"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(score, f"doc_id {kind}, score double")
