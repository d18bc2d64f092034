"""Text-feature jobs over the clean corpus: term counts, the vocabulary and TF-IDF weights."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ..operators import features as feat
from .common import clean_corpus, cut_lineage


def review_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram and bigram counts per clean review."""
    return feat.row_term_counts(clean_corpus(spark, data_dir))


def ngram_vocabulary(spark: SparkSession, data_dir: str, size: int = 50000) -> DataFrame:
    """The ``size`` most frequent terms with their index and document frequency."""
    return feat.fit_vocabulary(feat.row_term_counts(clean_corpus(spark, data_dir)), size)


def review_tfidf(spark: SparkSession, data_dir: str, size: int = 50000) -> DataFrame:
    """Long-form TF-IDF weights of every clean review over the fitted vocabulary.

    The clean corpus is written once; its term counts are kept in memory
    (spilling to disk) and feed both the vocabulary and the weights.
    """
    clean = cut_lineage(spark, clean_corpus(spark, data_dir))
    counts = feat.term_counts(clean).persist(StorageLevel.MEMORY_AND_DISK)
    vocabulary = feat.fit_vocabulary(counts, size)
    return feat.tfidf_long(counts, vocabulary, clean.count())
