"""The prediction log: append-only, partitioned by UTC date, readable as a batch or a stream.

Rows that scoring jobs add are stored beside the landed log, and everything that reports on the log reads both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scoring import utc_date
from ..functions.text import code_points

LOG_COLUMNS = ("id", "review_text", "predicted", "confidence", "aspect", "ground_truth", "timestamp", "text_length")


def log_fields(text_col: str = "text", max_chars: int = 500) -> list:
    """Prediction-log fields of scored requests besides label and aspect: id from the request, the
    first ``max_chars`` code points of the text, a null ground truth, the request time (or now) and
    the full text length."""
    return [
        F.col("request_id").alias("id"),
        F.substring(text_col, 1, max_chars).alias("review_text"),
        F.lit(None).cast("string").alias("ground_truth"),
        F.coalesce(F.col("received_at"), F.current_timestamp()).alias("timestamp"),
        code_points(text_col).cast("int").alias("text_length"),
    ]


def prediction_log_rows(scored: DataFrame, text_col: str = "text", max_chars: int = 500) -> DataFrame:
    """Log rows for scored requests; the logged confidence is the unrounded score."""
    return scored.select(
        *log_fields(text_col, max_chars), "predicted", F.col("score").alias("confidence"), "aspect"
    ).select(*LOG_COLUMNS)


def append_predictions(rows: DataFrame, path: str) -> None:
    """Append log rows to the date-partitioned log at ``path``, in few files per date."""
    dated = rows.select(*LOG_COLUMNS).withColumn("log_date", utc_date("timestamp")).hint("rebalance", F.col("log_date"))
    dated.write.mode("append").partitionBy("log_date").parquet(path)


def append_new_predictions(rows: DataFrame, path: str, logged: DataFrame) -> None:
    """Append the rows whose id is not in ``logged`` yet, so a repeated or restarted job adds nothing twice.

    Only ids are compared; a job that failed half-way leaves whole rows, and its next run adds the others.
    """
    append_predictions(rows.join(logged.select("id"), "id", "left_anti"), path)


def scan_predictions(spark: SparkSession, path: str) -> DataFrame:
    """The log as the dashboard lists it: id, text, label, unrounded confidence, aspect, time."""
    return spark.read.parquet(path).select(
        "id", F.col("review_text").alias("text"), "predicted", "confidence", "aspect", "timestamp"
    )
