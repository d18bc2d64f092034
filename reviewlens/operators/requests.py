"""Scoring requests: validation, retry de-duplication and length drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scoring import length_drift
from ..functions.text import DEFAULT_ASPECT, code_points, is_blank


def validate_requests(requests: DataFrame, default_aspect: str = DEFAULT_ASPECT) -> DataFrame:
    """One row per request id: default aspect, acceptance and the reason for rejection.

    Retried deliveries repeat the whole row, so the copies of a request are
    its equal rows; they are combined by hash before the shuffle.
    """
    once = requests.select("request_id", "received_at", "review_text", "aspect").distinct()
    reason = F.when(F.col("review_text").isNull(), F.lit("missing_text")).when(
        is_blank("review_text"), F.lit("blank_text")
    )
    return once.select(
        "request_id",
        "received_at",
        "review_text",
        F.coalesce(F.col("aspect"), F.lit(default_aspect)).alias("aspect"),
        reason.isNull().alias("accepted"),
        reason.alias("reject_reason"),
    )


def request_length_drift(accepted: DataFrame, profile: DataFrame) -> DataFrame:
    """Code-point length of each accepted request and its drift from the corpus mean, to 4 decimals."""
    mean = profile.select(F.col("text_length_mean").alias("_mean"))
    return accepted.crossJoin(F.broadcast(mean)).select(
        "request_id",
        code_points("review_text").cast("int").alias("text_length"),
        length_drift(code_points("review_text"), "_mean", 4).alias("drift"),
    )
