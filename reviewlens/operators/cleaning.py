"""Cleaning of parsed review records into the clean review table.

Rules, in order: keep lines that are one JSON object; drop records whose
``reviewText`` is not a string or whose ``overall`` is missing or null; drop
texts of ``min_length`` code points or fewer (untrimmed); deduplicate on the
exact raw text keeping the smallest ``line_id``; read the rating as a number,
dropping the record when it is not one, truncated toward zero; then label
sentiment and aspect and trim the text.

Deduplication is one hash aggregate keyed by the text: ``min``/``min_by`` are
combined map-side, so a text repeated on a third of all rows still leaves a
single partial row per input partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import (
    DEFAULT_ASPECT,
    DEFAULT_ASPECTS,
    code_points,
    keyword_aspect,
    rating_sentiment,
    strip_text,
    truncate_rating,
)

CLEAN_COLUMNS = ("review_id", "overall", "sentiment", "aspect", "text")

# First failing rule of a rejected line, in the order the rules apply.
REJECT_REASONS = (
    "not_json",
    "not_object",
    "no_text",
    "no_rating",
    "too_short",
    "duplicate",
    "bad_rating",
)


def early_reject_reason(records: DataFrame, min_length: int = 20):
    """Reason a parsed line fails before deduplication, or null when it reaches it."""
    return (
        F.when(F.col("json_status") != "ok", F.col("json_status"))
        .when(~F.col("text_is_string"), F.lit("no_text"))
        .when(~F.col("overall_present"), F.lit("no_rating"))
        .when(code_points("review_text") <= min_length, F.lit("too_short"))
    )


def dedup_candidates(documents: DataFrame, min_length: int = 20) -> DataFrame:
    """Records that reach deduplication: a string text longer than ``min_length`` and a rating present."""
    return documents.where(early_reject_reason(documents, min_length).isNull()).select(
        "line_id", "review_text", "overall"
    )


def dedup_reviews(candidates: DataFrame, key: str = "review_text", order_by: str = "line_id") -> DataFrame:
    """One row per distinct ``key``: the first row's ``order_by`` value and rating."""
    return candidates.groupBy(key).agg(
        F.min(order_by).alias(order_by),
        F.min_by("overall", order_by).alias("overall"),
    )


def label_reviews(
    winners: DataFrame,
    lexicon: Sequence[tuple[str, Sequence[str]]] = DEFAULT_ASPECTS,
    default_aspect: str = DEFAULT_ASPECT,
) -> DataFrame:
    """Rate, label and trim deduplicated records; records without a readable rating are dropped."""
    rating = truncate_rating("overall")
    return (
        winners.withColumn("rating", rating)
        .where(F.col("rating").isNotNull())
        .select(
            F.col("line_id").alias("review_id"),
            F.col("rating").alias("overall"),
            rating_sentiment("rating").alias("sentiment"),
            keyword_aspect("review_text", lexicon, default_aspect).alias("aspect"),
            strip_text("review_text").alias("text"),
        )
    )


def clean_reviews(
    documents: DataFrame,
    min_length: int = 20,
    lexicon: Sequence[tuple[str, Sequence[str]]] = DEFAULT_ASPECTS,
    default_aspect: str = DEFAULT_ASPECT,
) -> DataFrame:
    """The clean review table from parsed documents (see ``sources.review_json``)."""
    winners = dedup_reviews(dedup_candidates(documents, min_length))
    return label_reviews(winners, lexicon, default_aspect)


def reject_reasons(documents: DataFrame, min_length: int = 20) -> DataFrame:
    """Every line that yields no clean review, with the first rule it fails.

    Duplicates are found with an anti-join on the unique ``line_id`` against
    the winners rather than a window over the text, so a hot text never lands
    in a single task.
    """
    early = documents.select("line_id", early_reject_reason(documents, min_length).alias("reason")).where(
        F.col("reason").isNotNull()
    )
    candidates = dedup_candidates(documents, min_length)
    winners = dedup_reviews(candidates)
    duplicates = candidates.join(winners.select("line_id"), "line_id", "left_anti").select(
        "line_id", F.lit("duplicate").alias("reason")
    )
    bad = winners.where(truncate_rating("overall").isNull()).select(
        "line_id", F.lit("bad_rating").alias("reason")
    )
    return early.unionByName(duplicates).unionByName(bad)


def conflicting_duplicates(documents: DataFrame, min_length: int = 20) -> DataFrame:
    """Texts that reach deduplication more than once, the surviving copy and rating agreement."""
    candidates = dedup_candidates(documents, min_length)
    return (
        candidates.groupBy("review_text")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("line_id").alias("first_line_id"),
            F.min_by("overall", "line_id").alias("winning_overall"),
            F.count_distinct("overall").alias("distinct_ratings"),
        )
        .where(F.col("copies") > 1)
        .withColumn("conflicting", F.col("distinct_ratings") > 1)
        .select("review_text", "copies", "first_line_id", "winning_overall", "distinct_ratings", "conflicting")
    )


def clean_rating_counts(clean: DataFrame) -> DataFrame:
    """Clean reviews per integer rating, with the rating's sentiment."""
    return clean.groupBy("overall").agg(F.count(F.lit(1)).alias("reviews")).select(
        "overall", "reviews", rating_sentiment("overall").alias("sentiment")
    )


def aspect_sentiment_counts(
    df: DataFrame,
    aspect_col: str = "aspect",
    label_col: str = "sentiment",
    aspects: Sequence[str] = ("price", "quality", "delivery", "service", "general"),
    labels: Sequence[str] = ("positive", "neutral", "negative"),
) -> DataFrame:
    """Aspects by labels, zero-filled: one row per listed aspect, one column per listed label.

    One global aggregate of conditional counts (combined map-side, so only
    one small row per partition is exchanged), then unpivoted into the fixed
    aspect order; absent combinations are 0 and unlisted values are ignored.
    """
    a, lab = F.col(aspect_col), F.col(label_col)
    counts = df.agg(
        *[
            F.count_if((a == asp) & (lab == lb)).alias(f"_{i}_{j}")
            for i, asp in enumerate(aspects)
            for j, lb in enumerate(labels)
        ]
    )
    rows = [
        F.struct(F.lit(asp).alias("aspect"), *[F.col(f"_{i}_{j}").cast("bigint").alias(lb) for j, lb in enumerate(labels)])
        for i, asp in enumerate(aspects)
    ]
    return counts.select(F.inline(F.array(*rows)))
