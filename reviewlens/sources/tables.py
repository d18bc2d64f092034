"""Readers for the landed tables.

Every table is one Parquet file or folder named after the table inside a data
folder.  Readers only name columns; Catalyst prunes the rest at the scan and
pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "review_lines",
    "review_archives",
    "score_requests",
    "prediction_log",
    "service_log",
    "http_access",
    "model_versions",
    "run_metrics",
    "wordpiece_vocab",
    "embeddings",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed table by name from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over the cluster before expensive per-row work when the scan yields few splits.

    A small table landed as one file with one row group is scanned by one
    task; parsing or tokenising it would then run on one core.  Large inputs
    already have at least as many splits as cores and are left as they are,
    so this adds no shuffle at scale.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
