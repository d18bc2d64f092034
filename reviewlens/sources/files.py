"""Writers and readers of the job outputs: clean tables, CSV exports, the profile and run logs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.profile import PROFILE_SCHEMA

CLEAN_SCHEMA = "review_id BIGINT, overall INT, sentiment STRING, aspect STRING, text STRING"
CSV_COLUMNS = ("overall", "sentiment", "aspect", "text", "review_id")
CSV_SCHEMA = "overall INT, sentiment STRING, aspect STRING, text STRING, review_id BIGINT"

# Options that make free text survive a CSV round trip: RFC 4180 quoting with
# doubled quotes, no white-space trimming, records that may span lines, and a
# NUL null marker so that empty strings stay empty strings (the review tables
# hold no nulls; a null would read back empty).
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "nullValue": "\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "nullValue": "\u0000",
    "encoding": "UTF-8",
}


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Replace the Parquet table at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def write_reviews_csv(df: DataFrame, path: str, columns=CSV_COLUMNS) -> None:
    """Replace a headered CSV export of review rows (no index column)."""
    df.select(*columns).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_reviews_csv(spark: SparkSession, path: str, schema: str = CSV_SCHEMA) -> DataFrame:
    """Read a headered CSV export with a declared schema."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def write_profile(profile: DataFrame, path: str) -> None:
    """Store the one-row profile as a single JSON document."""
    profile.coalesce(1).write.mode("overwrite").json(path)


def read_profile(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored profile with its maps declared (inference would give structs)."""
    return spark.read.schema(PROFILE_SCHEMA).json(path)


def append_run_log(spark: SparkSession, path: str, job: str, counts: Mapping[str, int]) -> None:
    """Append ``(job, stage, rows, recorded_at)`` rows to the run log table."""
    rows = [(job, stage, int(n)) for stage, n in counts.items()]
    spark.createDataFrame(rows, "job STRING, stage STRING, rows BIGINT").withColumn(
        "recorded_at", F.current_timestamp()
    ).write.mode("append").parquet(path)
