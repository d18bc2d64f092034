"""Shared steps of the named jobs: reading inputs and materialising intermediates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import clean_reviews
from ..session import shared_root, work_path
from ..sources.files import write_table
from ..sources.prediction_log import LOG_COLUMNS
from ..sources.review_json import parse_review_documents
from ..sources.tables import read_table, spread, table_path


def review_documents(spark: SparkSession, data_dir: str, wanted: DataFrame | None = None) -> DataFrame:
    """Raw review lines with JSON status and typed fields; only those whose id is a review_id of ``wanted``, if given."""
    lines = spread(read_table(spark, data_dir, "review_lines").select("line_id", "line"))
    if wanted is not None:
        lines = lines.join(wanted.select(F.col("review_id").alias("line_id")), "line_id", "left_semi")
    return parse_review_documents(lines)


def derive_clean_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean review table derived from the raw lines (lazy; nothing is written)."""
    return clean_reviews(review_documents(spark, data_dir))


def clean_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean review table: the one stored by the ingest job when it is newer than the raw lines,
    else derived from the raw lines.  Both give the same rows; the stored one skips parsing."""
    stored = work_path(spark, data_dir, "clean_reviews")
    if is_fresh(spark, stored, [table_path(data_dir, "review_lines")]):
        return spark.read.parquet(stored).select("review_id", "overall", "sentiment", "aspect", "text")
    return derive_clean_corpus(spark, data_dir)


def texts_of(spark: SparkSession, data_dir: str, wanted: DataFrame) -> DataFrame:
    """review_id and text of the clean reviews in ``wanted``.

    A clean review has the id of its line, so without a stored clean table only the lines wanted are parsed again.
    """
    stored = work_path(spark, data_dir, "clean_reviews")
    if is_fresh(spark, stored, [table_path(data_dir, "review_lines")]):
        return spark.read.parquet(stored).select("review_id", "text").join(wanted, "review_id", "left_semi")
    return clean_reviews(review_documents(spark, data_dir, wanted)).select("review_id", "text")


def added_predictions_path(spark: SparkSession, data_dir: str) -> str:
    """Where scoring jobs append their rows to the prediction log."""
    return work_path(spark, data_dir, "prediction_log")


def prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole prediction log: the landed rows and those that scoring jobs have added."""
    landed = read_table(spark, data_dir, "prediction_log").select(*LOG_COLUMNS)
    path = added_predictions_path(spark, data_dir)
    if not path_exists(spark, path):
        return landed
    added = spark.read.schema(landed.schema).parquet(path)
    return landed.unionByName(added.select(*LOG_COLUMNS))


def cut_lineage(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write ``df`` once to the cluster's checkpoint folder and continue from the written copy.

    Later passes read the checkpoint instead of recomputing the plan, a lost
    executor cannot force a recomputation from the raw input, and every call
    gets its own folder, so a later call never invalidates an earlier result.
    """
    shared_root(spark)
    return df.checkpoint(eager=True)


def materialize(spark: SparkSession, df: DataFrame, data_dir: str, name: str, partition_by: str | None = None) -> DataFrame:
    """Replace the named output ``name`` in the shared work folder with ``df`` and read it back.

    Used for outputs a job must keep (and replace on its next run); the
    returned frame reads the written Parquet.
    """
    path = work_path(spark, data_dir, name)
    write_table(df, path, partition_by)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _latest_change(spark: SparkSession, path: str) -> int | None:
    """Latest modification time (ms) of a file, or of any file under a folder; None when absent."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    status = fs.getFileStatus(hpath)
    if not status.isDirectory():
        return status.getModificationTime()
    latest = status.getModificationTime()
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        latest = max(latest, files.next().getModificationTime())
    return latest


def is_fresh(spark: SparkSession, output: str, inputs: list[str]) -> bool:
    """Whether ``output`` was completely written after every input last changed."""
    done = _latest_change(spark, output + "/_SUCCESS")
    if done is None:
        return False
    changes = [_latest_change(spark, p) for p in inputs]
    return all(c is not None and c <= done for c in changes)
