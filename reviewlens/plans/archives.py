"""Jobs over newly landed ZIP archives: extract their lines, and take their reviews into the corpus.

Reviews from archives are stored beside those of the landed lines, so reports on the landed lines give the same answer
before and after; ``whole_corpus`` reads both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, profile
from ..operators.logs import ranked_in_order
from ..session import work_path
from ..sources.archives import read_archives
from ..sources.files import write_profile, write_table
from ..sources.review_json import parse_review_documents
from ..sources.tables import read_table, table_path
from .common import clean_corpus, cut_lineage, is_fresh, path_exists, review_documents

LINE_COLUMNS = ["line_id", "archive_id", "archive", "member_no", "member", "line_no", "line", "landed_at"]
# Room for the lines of one archive between the first line ids of two archives.
_IDS_PER_ARCHIVE = 1 << 32


def _landed(spark: SparkSession, data_dir: str) -> str:
    """A folder of landed tables in its own right: ``review_ingest`` reads the extracted lines there."""
    return work_path(spark, data_dir, "extracted_archives")


def scan_review_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the landed archives as a raw review line, numbered after those of ``review_lines``.

    An archive's lines start at a multiple of a fixed distance, so their ids follow from their position without
    counting those of other archives.  The lines are written as a ``review_lines`` table; archives and members that
    can't be read are written to ``unreadable_archives`` with the reason.
    """
    archives = read_table(spark, data_dir, "review_archives").select("archive_id", "archive", "landed_at", "content")
    order = ranked_in_order(archives.select("archive_id"), ("archive_id",))
    last = read_table(spark, data_dir, "review_lines").agg(F.max("line_id")).first()[0] or 0
    read = cut_lineage(spark, read_archives(archives.join(order, "archive_id")))
    failed = read.where(F.col("error").isNotNull()).select("archive_id", "archive", "member_no", "member", "error")
    write_table(failed, table_path(_landed(spark, data_dir), "unreadable_archives"))
    line_id = F.lit(last) + (F.col("rank") - 1) * F.lit(_IDS_PER_ARCHIVE) + F.col("position") + 1
    lines = read.where(F.col("error").isNull()).withColumn("line_id", line_id)
    write_table(lines.select(*LINE_COLUMNS), table_path(_landed(spark, data_dir), "review_lines"))
    return read_table(spark, _landed(spark, data_dir), "review_lines").select(*LINE_COLUMNS)


def _text_digest(text: str = "review_text"):
    return F.sha2(F.col(text), 256).alias("text_sha256")


def known_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all texts that reached deduplication from the landed lines; kept until these change."""
    path = work_path(spark, data_dir, "known_texts")
    if not is_fresh(spark, path, [table_path(data_dir, "review_lines")]):
        candidates = cleaning.dedup_candidates(review_documents(spark, data_dir))
        write_table(candidates.select(_text_digest()).distinct(), path)
    return spark.read.parquet(path)


def whole_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean reviews of the landed lines and of the archives taken in so far."""
    clean = clean_corpus(spark, data_dir).select(*cleaning.CLEAN_COLUMNS)
    path = work_path(spark, data_dir, "archive_reviews")
    return clean.unionByName(spark.read.parquet(path)) if path_exists(spark, path) else clean


def ingest_new_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the archives' reviews to the corpus, renew its profile and report what each archive contributed.

    New texts are compared with digests of the known ones, so the corpus isn't built again.  A text that the landed
    lines or an earlier archive have is a duplicate.  A second run finds the same and changes nothing.
    """
    lines = scan_review_archives(spark, data_dir)
    docs = cut_lineage(spark, parse_review_documents(lines.select("line_id", "line")))
    candidates = cleaning.dedup_candidates(docs)
    first = cleaning.dedup_reviews(candidates).withColumn("text_sha256", _text_digest())
    first = cut_lineage(spark, first.join(known_texts(spark, data_dir), "text_sha256", "left_anti"))
    write_table(cleaning.label_reviews(first), work_path(spark, data_dir, "archive_reviews"))
    added = spark.read.parquet(work_path(spark, data_dir, "archive_reviews"))
    write_profile(profile.corpus_profile(whole_corpus(spark, data_dir)), work_path(spark, data_dir, "whole_corpus_profile"))

    status = (
        lines.select("line_id", "archive_id")
        .join(candidates.select("line_id", F.lit(True).alias("compared")), "line_id", "left")
        .join(first.select("line_id", F.lit(True).alias("new")), "line_id", "left")
        .join(added.select(F.col("review_id").alias("line_id"), F.lit(True).alias("added")), "line_id", "left")
    )
    counts = status.groupBy("archive_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("added").alias("added"),
        F.count_if(F.col("compared") & F.col("new").isNull()).alias("duplicates"),
    )
    unreadable = read_table(spark, _landed(spark, data_dir), "unreadable_archives").where(F.col("member_no").isNull())
    archives = read_table(spark, data_dir, "review_archives").select("archive_id", "archive")
    number = lambda c: F.coalesce(F.col(c), F.lit(0)).alias(c)
    return (
        archives.join(counts, "archive_id", "left")
        .join(unreadable.select("archive_id", F.lit(False).alias("readable")), "archive_id", "left")
        .select("archive_id", "archive", F.coalesce("readable", F.lit(True)).alias("readable"), number("lines"), number("added"), number("duplicates"))
        .withColumn("rejected", F.col("lines") - F.col("added") - F.col("duplicates"))
    )
