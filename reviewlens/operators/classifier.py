"""The weighted TF-IDF logistic-regression sentiment classifier, and scoring with it.

Training fits the vocabulary on the train rows, scales term counts by
``ln((1 + N) / (1 + df)) + 1`` (MLlib's IDF lacks the ``+ 1``), normalises
rows to unit length and fits a multinomial logistic regression whose
objective is ``C * sum(w_i * log_loss_i) + ||coef||^2 / 2`` with free
intercepts (see ``logistic``).  The fitted stages are one ``PipelineModel``, so
scoring runs entirely in the JVM.
"""

from __future__ import annotations

import json
import math
import warnings
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    NGram,
    Normalizer,
    RegexTokenizer,
    SQLTransformer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scoring import decode_label, is_low_confidence, round_confidence, top_class
from ..functions.text import SENTIMENT_INDEX_ORDER
from .features import TOKEN_PATTERN, balanced_class_weights, fit_vocabulary, term_counts
from .logistic import fit_logistic


@dataclass
class LinearTextModel:
    pipeline: PipelineModel
    labels: list[str]
    iterations: int
    objective_history: list[float]

    def save(self, path: str) -> None:
        self.pipeline.write().overwrite().save(f"{path}/pipeline")
        spark = SparkSession.getActiveSession()
        meta = json.dumps({"labels": self.labels, "iterations": self.iterations})
        spark.createDataFrame([(meta,)], "meta STRING").coalesce(1).write.mode("overwrite").text(f"{path}/labels")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "LinearTextModel":
        pipeline = PipelineModel.load(f"{path}/pipeline")
        meta = json.loads(spark.read.text(f"{path}/labels").first()[0])
        return LinearTextModel(pipeline, list(meta["labels"]), int(meta["iterations"]), [])


def feature_stages(vocabulary: Sequence[str], idf: Sequence[float], text_col: str = "text"):
    """Tokenise, count over a fixed vocabulary, scale by IDF and L2-normalise."""
    return [
        RegexTokenizer(inputCol=text_col, outputCol="_tokens", pattern=TOKEN_PATTERN, gaps=False, toLowercase=True),
        NGram(n=2, inputCol="_tokens", outputCol="_bigrams"),
        SQLTransformer(statement="SELECT *, concat(_tokens, _bigrams) AS _terms FROM __THIS__"),
        CountVectorizerModel.from_vocabulary(list(vocabulary), inputCol="_terms", outputCol="_tf"),
        ElementwiseProduct(scalingVec=Vectors.dense(list(idf)), inputCol="_tf", outputCol="_tfidf"),
        Normalizer(p=2.0, inputCol="_tfidf", outputCol="features"),
    ]


def fit_linear_classifier(
    train: DataFrame,
    text_col: str = "text",
    label_col: str = "sentiment",
    vocab_size: int = 50000,
    C: float = 1.0,
    max_iter: int = 1000,
    tol: float = 1e-4,
    labels: Sequence[str] = SENTIMENT_INDEX_ORDER,
) -> LinearTextModel:
    """Fit the classifier on train rows with balanced class weights."""
    n_docs = train.count()
    vocab = fit_vocabulary(term_counts(train.select("review_id", text_col), "review_id", text_col), vocab_size)
    rows = vocab.orderBy("term_index").select("term", "doc_freq").collect()
    terms = [r[0] for r in rows]
    idf = [math.log((1.0 + n_docs) / (1.0 + r[1])) + 1.0 for r in rows]
    seen = sorted(r[0] for r in train.select(label_col).distinct().collect())
    unknown = [s for s in seen if s not in labels]
    if unknown:
        raise ValueError(f"labels outside the label list: {unknown}")
    index = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(lab), F.lit(float(i)))])
    weights = balanced_class_weights(train, label_col).select(label_col, "weight")
    # one weight per class: the table is as small as the label list
    prepared = train.join(F.broadcast(weights), label_col).withColumn("label", index[F.col(label_col)])
    features = Pipeline(stages=feature_stages(terms, idf, text_col)).fit(prepared)
    rows = features.transform(prepared).select("features", "label", "weight")
    fitted, objective = fit_logistic(rows, len(terms), len(labels), C, max_iter, tol)
    iterations = len(objective) - 1
    if iterations >= max_iter:
        warnings.warn(f"logistic regression stopped at its iteration cap ({max_iter}) before converging")
    pipeline = PipelineModel(stages=[*features.stages, fitted])
    return LinearTextModel(pipeline, list(labels), iterations, objective)


def score_texts(model: LinearTextModel, df: DataFrame, text_col: str = "text", threshold: float = 0.6) -> DataFrame:
    """Append ``predicted``, unrounded ``score``, rounded ``confidence`` and ``low_confidence``.

    The label is the first index of the highest probability, decoded through
    the saved label list.
    """
    scored = model.pipeline.transform(df)
    probs = vector_to_array("probability")
    idx, best = top_class(probs)
    keep = [c for c in df.columns]
    return scored.select(
        *keep,
        decode_label(idx, model.labels).alias("predicted"),
        best.alias("score"),
    ).select(
        *keep,
        "predicted",
        "score",
        round_confidence("score").alias("confidence"),
        is_low_confidence("score", threshold).alias("low_confidence"),
    )
