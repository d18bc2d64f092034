"""Text features: word n-grams, the fitted vocabulary, TF-IDF weights and class weights.

Tokens are maximal runs of two or more Unicode letters, numbers or
underscores in the lower-cased text; terms are the tokens plus the
space-joined pairs of adjacent tokens.  Everything is a native array
expression, so tokenising stays in generated code.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import shared_root

TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def word_tokens(text: Column | str) -> Column:
    """Lower-cased word tokens of two or more word characters, in order."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(c), F.lit(TOKEN_PATTERN), 0)


def ngrams_of(tokens: Column | str) -> Column:
    """Unigrams followed by space-joined bigrams of adjacent tokens."""
    t = F.col(tokens) if isinstance(tokens, str) else tokens
    pairs = F.greatest(F.size(t) - 1, F.lit(0))
    bigrams = F.zip_with(F.slice(t, 1, pairs), F.slice(t, 2, pairs), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.when(F.size(t) > 1, F.concat(t, bigrams)).otherwise(t)


def word_ngrams(text: Column | str) -> Column:
    """Unigrams followed by space-joined bigrams of the text's word tokens."""
    return ngrams_of(word_tokens(text))


def _counted_terms(tokens: DataFrame, key: str) -> DataFrame:
    """``(key, term, count)`` from rows of ``key`` and ``_tokens``, an array of token arrays.

    Terms are sorted and counted within their row, so exploded terms are neither shuffled nor hashed.  Each projection
    computes once what the next one reads several times.
    """
    last = F.size("_terms") - 1
    starts = F.filter(F.sequence(F.lit(0), last), lambda i: (i == 0) | (F.get("_terms", i) != F.get("_terms", i - 1)))
    ends = F.concat(F.slice("_starts", 2, F.size("_starts")), F.array(F.size("_terms")))
    counted = F.zip_with("_starts", ends, lambda a, b: F.struct(F.get("_terms", a).alias("term"), (b - a).cast("bigint").alias("count")))
    return (
        tokens.select(key, F.sort_array(F.flatten(F.transform("_tokens", ngrams_of))).alias("_terms"))
        .where(F.size("_terms") > 0)
        .select(key, "_terms", starts.alias("_starts"))
        .select(key, F.inline(counted))
    )


def term_counts(reviews: DataFrame, key: str = "review_id", text: str = "text") -> DataFrame:
    """``(key, term, count)`` for every review and distinct term in it; a review may have several rows.

    Only texts are shuffled, once, by review, and a later per-review window reuses the partitioning.
    """
    texts = reviews.groupBy(key).agg(F.collect_list(text).alias("_texts"))
    return _counted_terms(texts.select(key, F.transform("_texts", word_tokens).alias("_tokens")), key)


def row_term_counts(reviews: DataFrame, key: str = "review_id", text: str = "text") -> DataFrame:
    """``term_counts`` for reviews of one row each, such as the clean corpus: nothing is shuffled or sorted by review."""
    texts = reviews.where(F.col(text).isNotNull())
    return _counted_terms(texts.select(key, F.array(word_tokens(text)).alias("_tokens")), key)


def fit_vocabulary(counts: DataFrame, size: int = 50000, min_df: int = 1) -> DataFrame:
    """Top ``size`` terms by total count (ties by term), indexed by term order, with document frequency.

    The term totals are a partially aggregated group-by, so a term found in
    every review is combined map-side; only the top ``size`` rows are ever
    gathered, which is the vocabulary's own bound.
    """
    totals = counts.groupBy("term").agg(
        F.sum("count").alias("total_count"), F.count(F.lit(1)).alias("doc_freq")
    )
    if min_df > 1:
        totals = totals.where(F.col("doc_freq") >= min_df)
    # the totals feed a small histogram and then the selection: keep them rather than recount, and release them once
    # the (at most ``size`` rows) vocabulary is written; a cached one would be counted anew after their release
    totals = totals.persist(StorageLevel.MEMORY_AND_DISK)
    shared_root(counts.sparkSession)
    kept = top_terms(totals, size).checkpoint()
    totals.unpersist()
    w = Window.orderBy("term")
    return kept.select(
        "term",
        (F.row_number().over(w) - 1).cast("int").alias("term_index"),
        "total_count",
        "doc_freq",
    )


def top_terms(totals: DataFrame, size: int) -> DataFrame:
    """The ``size`` terms with the highest ``total_count``, ties by term.

    One small aggregate counts terms per total; it gives the count at the cut
    (the driver sees one row per distinct total).  Terms above it are kept
    outright; only the terms tied at the cut are ordered, and only as many as
    are needed, so no task ever merges a full top-``size`` from every
    partition of a large term table.
    """
    levels = sorted(
        ((r[0], r[1]) for r in totals.groupBy("total_count").count().collect()), key=lambda x: -x[0]
    )
    above, cut = 0, None
    for value, n in levels:
        if above + n >= size:
            cut = value
            break
        above += n
    if cut is None:
        return totals
    need = size - above
    ties = totals.where(F.col("total_count") == cut).orderBy("term").limit(need)
    return totals.where(F.col("total_count") > cut).unionByName(ties)


def tfidf_long(counts: DataFrame, vocabulary: DataFrame, n_docs: int, key: str = "review_id") -> DataFrame:
    """L2-normalised ``count * (ln((1 + N) / (1 + df)) + 1)`` per review and vocabulary term.

    The vocabulary is at most its fitted size, so it is broadcast; the norm
    is a window over one review's terms on the partitioning ``term_counts``
    already has.
    """
    idf = F.log((F.lit(1.0) + F.lit(float(n_docs))) / (F.lit(1.0) + F.col("doc_freq"))) + F.lit(1.0)
    raw = counts.join(F.broadcast(vocabulary.select("term", "doc_freq")), "term").select(
        key, "term", (F.col("count") * idf).alias("raw")
    )
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(key)))
    return raw.select(key, "term", (F.col("raw") / norm).alias("weight")).where(F.col("weight") != 0)


def balanced_class_weights(train: DataFrame, label: str) -> DataFrame:
    """``rows / (classes * class_rows)`` per class present in ``train``."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    totals = counts.agg(F.sum("count").alias("_rows"), F.count(F.lit(1)).alias("_classes"))
    return counts.crossJoin(totals).select(
        label, "count", (F.col("_rows") / (F.col("_classes") * F.col("count"))).cast("double").alias("weight")
    )
