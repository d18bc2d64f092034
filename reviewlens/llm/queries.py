"""The text operators applied to whole tables, each result with digests that make it easy to compare."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import shared_root
from ..sources.tables import read_table
from . import byte_bpe, decontaminate, exact_dedup, language_model, near_dedup, personal_data, quality, ranked_search, repeated_passages, secrets, toxicity, warc


def joined_digest(strings: Column, by: str = ",") -> Column:
    """Lower-case SHA-256 of the strings joined."""
    return F.sha2(F.array_join(strings, by), 256)


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of every span."""
    return F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages in WARC files in the shared folder, and read the records back."""
    path = f"{shared_root(spark)}/archive-{uuid.uuid4().hex}"
    warc.write_archive(read_table(spark, sf_dir, "pages"), path)
    records = warc.restore_records(warc.read_archive(spark, path))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document inside passages of ten words that benchmark items also have, and the items."""
    found = decontaminate.find_passages(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    n_hit = decontaminate.words_hit(F.col("hits"))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), joined_digest(F.col("items")).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of each document, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents")
    scored = quality.score_quality(docs, quality.fit_quality(docs, read_table(spark, sf_dir, "labels")))
    return scored.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document the one that stays of its group of equal texts."""
    return exact_dedup.find_duplicates(read_table(spark, sf_dir, "documents"))


def repeated_passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document without the passages of 35 words or more that occur more than once."""
    left = repeated_passages.remove_repeated(read_table(spark, sf_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in each document, counted by fixed pattern, with the places of all."""
    found = secrets.find_secrets(read_table(spark, sf_dir, "documents"))
    fixed = F.filter("spans", lambda s: s["kind"] != "literal")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), joined_digest(span_text(fixed)).alias("base_sha256"), F.array_join(span_text(F.col("spans")), ",").alias("spans"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document the smallest one that it is linked with by shared shingles of four words."""
    return near_dedup.find_near_duplicates(read_table(spark, sf_dir, "documents"), shingle=4)


def language_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of each document under a model of nine tenths of them, with and without contexts."""
    held_out = quality.held_out(F.col("doc_id"), 10)
    scored = language_model.score_texts(read_table(spark, sf_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's number of byte-level BPE tokens, with digests of the ids and of the text they decode to."""
    decoded = byte_bpe.encode_texts(read_table(spark, sf_dir, "documents"), byte_bpe.default_ranks(), decode=True)
    ids = F.transform("ids", lambda x: x.cast("string"))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), joined_digest(ids, " ").alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def personal_data_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in each document, counted by fixed pattern, with the places of all."""
    found = personal_data.find_personal_data(read_table(spark, sf_dir, "documents"))
    name = lambda kind: F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))
    named = {kind: name(kind) for kind in personal_data.KINDS}
    fixed = F.concat(*[named[k] for k in personal_data.KINDS[:-1]])
    counts = [F.size(k).cast("long").alias(f"n_{k}") for k in personal_data.KINDS[:-1]]
    return found.select("doc_id", *counts, joined_digest(fixed).alias("base_sha256"), F.array_join(F.concat(fixed, named["other"]), ",").alias("spans"))


def best_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.best_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of each document, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels")))
    return scored.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
