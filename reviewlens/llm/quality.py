"""Score text quality by compression with dictionaries built from good and from bad text.

Text compresses better with a dictionary of its own kind.  Each text is cut into blocks that are compressed with both
dictionaries; the difference of the sizes, by compressed size and by length, and the compressed share of the length
go through a logistic curve fitted on labelled texts that are not in the dictionaries.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, functions as F

from .words import as_bytes, pieces

_BLOCK, _LEVEL = 1024, 3


class QualityModel(NamedTuple):
    """Dictionaries of bad and good text (empty without labelled texts of both kinds) and the weights of the curve."""

    dictionaries: tuple[bytes, bytes]
    weights: tuple[float, ...]


def _blocks(text: bytes) -> list[bytes]:
    return [text[i : i + _BLOCK] for i in range(0, len(text), _BLOCK)]


def _dictionary(texts: list[bytes], size: int) -> bytes:
    blocks = [b for t in texts for b in _blocks(t)]
    try:
        return zstandard.train_dictionary(min(size, sum(map(len, blocks)) // 8), blocks).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too little text to train on: the text itself is the dictionary
        return b"".join(blocks)[-size:]


class Scorer:
    """Scores texts with a model."""

    def __init__(self, model: QualityModel):
        self.weights = np.array(model.weights)
        self.compressors = []
        for data in model.dictionaries if all(model.dictionaries) else ():
            shared = zstandard.ZstdCompressionDict(data)
            shared.precompute_compress(level=_LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(level=_LEVEL, dict_data=shared, write_content_size=False, write_dict_id=False).compress)

    def features(self, text: bytes) -> tuple[float, ...]:
        """A constant, the difference of the compressed sizes in two measures, and the compressed share in two."""
        if not self.compressors or not text:
            return (1.0, 0.0, 0.0, 0.0, 0.0)
        bad, good = self.compressors
        a = b = 0
        for block in _blocks(text):
            a += len(bad(block))
            b += len(good(block))
        share = min(a, b) / len(text)
        return (1.0, 10 * (a - b) / max(a, b), 10 * (a - b) / len(text), share, share * share)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        x = np.array([self.features(t) for t in texts]).reshape(-1, 5)
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -40, 40)))


def _fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton's method, with a small penalty."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -40, 40)))
        slope = x.T @ (weight * (y - p)) - 1e-2 * w
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(w))
        w = w + np.linalg.solve(bend, slope)
    return w


def held_out(doc_id: Column, part: int = 5) -> Column:
    """Whether a document is kept from learning: its identifier's CRC-32, as text, is a multiple of ``part``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % part == 0, F.lit(False))


def _excerpt(text: Column, longest: int) -> Column:
    """A binary text of up to ``longest`` bytes as it is, a longer one as blocks spread evenly over the whole of it."""
    n = max(2, longest // _BLOCK)
    size = F.octet_length(text)
    starts = [F.floor((size - _BLOCK) * F.lit(i / (n - 1))).cast("int") + 1 for i in range(n)]
    return F.when(size <= n * _BLOCK, text).otherwise(F.concat(*[F.substring(text, start, F.lit(_BLOCK)) for start in starts]))


def fit_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality", sample: int = 1500, longest: int = 32 << 10, dictionary: int = 110_000) -> QualityModel:
    """Learn from up to ``sample`` labelled texts of each kind that are not held out.

    The sample is the rows with the smallest hashes; of a text over ``longest`` bytes, blocks from all its parts are
    used.  One half of each kind makes the dictionaries, the other the curve, where each kind weighs as much as it has
    labels.  Without two texts of each kind every score is the share of good labels, or one half without any.
    """
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).where("id is not null and label in (0, 1)").where(~held_out(F.col("id")))
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    share = (counts.get(1, 0) + 0.5) / (sum(counts.values()) + 1)
    constant = QualityModel((b"", b""), (float(np.log(share / (1 - share))), 0.0, 0.0, 0.0, 0.0))
    if len(counts) < 2:
        return constant
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text")).where(F.octet_length("text") > 0)
    chosen = None
    for kind in (0, 1):
        part = known.where(F.col("label") == kind).distinct().join(texts.select("id").distinct(), "id", "left_semi").orderBy(F.xxhash64("id"), "id").limit(sample)
        chosen = part if chosen is None else chosen.union(part)
    drawn = texts.join(F.broadcast(chosen), "id").select("id", "label", _excerpt(F.col("text"), longest).alias("text"))
    rows = [(r.label, bytes(r.text)) for r in drawn.orderBy(F.xxhash64("id"), "text").limit(2 * sample).collect()]
    kinds = [[t for k, t in rows if k == kind] for kind in (0, 1)]
    if min(map(len, kinds)) < 2:
        return constant
    dictionaries = tuple(_dictionary(own[::2], dictionary) for own in kinds)
    scorer = Scorer(QualityModel(dictionaries, (0.0,) * 5))
    rest = [(k, t) for k, own in enumerate(kinds) for t in own[1::2]]
    x, y = np.array([scorer.features(t) for _, t in rest]), np.array([k for k, _ in rest])
    weight = np.array([counts[k] / len(kinds[k][1::2]) for k in y.tolist()]) * len(y) / sum(counts.values())
    return QualityModel(dictionaries, tuple(map(float, _fit_curve(x, y, weight))))


def score_quality(docs: DataFrame, model: QualityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and score (0 to 1, higher: better) of every row; null and empty texts get the curve's value at zero."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        scorer = Scorer(shared.value)
        for b in pieces(batches, "text"):
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(scorer.scores(as_bytes(b.column("text"))))], ["doc_id", "score"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(score, f"doc_id {kind}, score double")


def keep_good(docs: DataFrame, model: QualityModel, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """The rows whose score reaches ``threshold``, all columns unchanged; all rows if the model can't tell texts apart."""
    if not all(model.dictionaries):
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches):
        scorer = Scorer(shared.value)
        for b in pieces(batches, text):
            yield b.filter(pa.array(scorer.scores(as_bytes(b.column(b.schema.get_field_index(text)))) >= threshold))

    return docs.mapInArrow(keep, docs.schema)
