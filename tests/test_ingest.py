"""Ingest rules: JSON line parsing, filters, deduplication, rating and labelling."""

import duckdb
import pytest

import brute
from reviewlens.functions.text import keyword_aspect, rating_sentiment, strip_text, truncate_rating
from reviewlens.operators.cleaning import clean_reviews, conflicting_duplicates, reject_reasons
from reviewlens.plans import ingest
from reviewlens.sources.review_json import parse_review_documents


def _lines(spark, rows):
    return spark.createDataFrame(list(enumerate(rows, start=1)), "line_id BIGINT, line STRING")


def _table_lines(path):
    rows = duckdb.connect().execute(f"SELECT line_id, line FROM '{path}/review_lines.parquet'").fetchall()
    return [(a, b) for a, b in rows if a is not None and b is not None]


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_clean_and_rejects_match_single_process_rules(spark, data_root, which):
    path = f"{data_root}/{which}"
    expected_clean, expected_reasons = brute.classify(_table_lines(path))
    docs = parse_review_documents(spark.read.parquet(f"{path}/review_lines.parquet").where("line IS NOT NULL"))
    got = {r[0]: tuple(r) for r in clean_reviews(docs).collect()}
    reasons = {r[0]: r[1] for r in reject_reasons(docs).collect()}
    assert got == expected_clean
    assert reasons == expected_reasons
    assert not set(got) & set(reasons)


def test_line_shapes(spark):
    # made-up raw lines covering undecodable and non-object shapes
    rows = [
        '{"reviewText": "a perfectly fine review text", "overall": 5}',
        '{"reviewText": "a perfectly fine review text 2", "overall": 4} junk',
        '{"reviewText": "a perfectly fine review text 3", "overall": 4}{"x": 1}',
        '{"reviewText": "a perfectly fine review text 4", "overall": 4}]',
        "{'reviewText': 'single quoted json is not json at all', 'overall': 4}",
        "",
        "   ",
        "[1, 2]",
        '"just a string"',
        "null",
        "{}",
        ' \t{"reviewText": "outer white space is allowed here", "overall": "4.0"}\r\n',
        '{"reviewText": 12345678901234567890123, "overall": 3}',
        '{"reviewText": "escaped caf\\u00e9 text that is long", "overall": 2}',
    ]
    docs = parse_review_documents(_lines(spark, rows))
    status = {r[0]: r[1] for r in docs.select("line_id", "json_status").collect()}
    assert status[1] == "ok"
    assert [status[i] for i in (2, 3, 4, 5, 6, 7)] == ["not_json"] * 6
    assert [status[i] for i in (8, 9, 10)] == ["not_object"] * 3
    assert status[11] == "ok" and status[12] == "ok"
    reasons = {r[0]: r[1] for r in reject_reasons(docs).collect()}
    assert reasons[11] == "no_text" and reasons[13] == "no_text"
    clean = {r[0]: r for r in clean_reviews(docs).collect()}
    assert clean[14]["text"] == "escaped café text that is long"
    assert clean[12]["overall"] == 4


def test_rules_on_edge_rows(spark):
    rows = [
        '{"reviewText": "12345678901234567890", "overall": 5}',  # 20 code points: dropped
        '{"reviewText": "1234567890123456789\\ud83d\\ude00x", "overall": 5}',  # 21 with an emoji: kept
        '{"reviewText": "same text appears twice here", "overall": 1}',
        '{"reviewText": "same text appears twice here", "overall": 5}',
        '{"reviewText": "same text appears twice here ", "overall": 3}',
        '{"reviewText": "                     ", "overall": 4}',
        '{"reviewText": "a rating that is not a number", "overall": "five"}',
        '{"reviewText": "a rating that is not a number", "overall": 2}',
        '{"reviewText": "null summary is fine for this one", "overall": 3.9, "summary": null}',
        '{"reviewText": null, "overall": 3}',
        '{"reviewText": "no rating at all in this record"}',
    ]
    docs = parse_review_documents(_lines(spark, rows))
    clean = {r["review_id"]: r for r in clean_reviews(docs).collect()}
    reasons = {r[0]: r[1] for r in reject_reasons(docs).collect()}
    assert reasons[1] == "too_short" and 2 in clean
    assert clean[3]["overall"] == 1 and reasons[4] == "duplicate"
    assert clean[5]["text"] == clean[3]["text"]
    assert clean[6]["text"] == "" and clean[6]["sentiment"] == "positive"
    assert reasons[7] == "bad_rating" and reasons[8] == "duplicate"
    assert clean[9]["overall"] == 3 and clean[9]["sentiment"] == "neutral"
    assert reasons[10] == "no_text" and reasons[11] == "no_rating"
    dups = {r["review_text"]: r for r in conflicting_duplicates(docs).collect()}
    d = dups["same text appears twice here"]
    assert (d["copies"], d["first_line_id"], d["winning_overall"], d["conflicting"]) == (2, 3, 1.0, True)
    assert dups["a rating that is not a number"]["distinct_ratings"] == 1


def test_rating_sentiment_and_truncation(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 2.9, 3.0, 3.9, 4.0, 7.0, -0.5]], "v DOUBLE")
    got = [r[0] for r in df.select(rating_sentiment(truncate_rating("v"))).collect()]
    assert got == ["negative", "negative", "neutral", "neutral", "positive", "positive", "negative"]


def test_keyword_aspect_priority(spark):
    df = spark.createDataFrame([("COST",), ("faceplate",), ("support and price",), ("nice",), ("Latest",)], "t STRING")
    assert [r[0] for r in df.select(keyword_aspect("t")).collect()] == ["price", "delivery", "price", "general", "delivery"]


def test_strip_matches_python(spark):
    texts = ["\t\n  padded 　\r", "\x1c\x1dsep\x1e\x1f", "​zero width stays​", "   "]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    assert [r[0] for r in df.select(strip_text("t")).collect()] == [t.strip() for t in texts]


def test_review_ingest_writes_table_profile_and_counts(spark, sf0001):
    out = ingest.review_ingest(spark, sf0001)
    assert out.columns == ["review_id", "overall", "sentiment", "aspect", "text"]
    prof = ingest.stored_profile(spark, sf0001).first()
    assert prof["n_samples"] == out.count()
    assert abs(sum(prof["sentiment_dist"].values()) - 1) < 1e-9


def test_reject_law_covers_every_line(spark, sf0001):
    clean_ids = {r[0] for r in ingest.review_ingest(spark, sf0001).select("review_id").collect()}
    reject_ids = [r[0] for r in ingest.reject_review_lines(spark, sf0001).select("line_id").collect()]
    all_ids = {r[0] for r in spark.read.parquet(f"{sf0001}/review_lines.parquet").select("line_id").collect()}
    assert len(reject_ids) == len(set(reject_ids))
    assert not clean_ids & set(reject_ids)
    assert clean_ids | set(reject_ids) == all_ids


def test_parse_review_lines_types(spark):
    rows = [
        '{"reviewText": "x", "overall": " 4 ", "vote": "1,234", "verified": true, "unixReviewTime": 86400, '
        '"reviewerID": "A1", "reviewerName": "n", "asin": "B1", "summary": "s"}',
        '{"reviewText": 5, "overall": "4 stars", "vote": "12,34", "verified": "yes", "unixReviewTime": "86400"}',
    ]
    docs = parse_review_documents(_lines(spark, rows)).orderBy("line_id").collect()
    a, b = docs
    assert (a["overall"], a["vote"], a["verified"], a["reviewer_id"]) == (4.0, 1234, True, "A1")
    assert str(a["review_time"]) == "1970-01-02 00:00:00"
    assert (b["review_text"], b["overall"], b["vote"], b["verified"], b["review_time"]) == (None,) * 5


def test_export_csv_round_trip(spark, sf0001):
    from reviewlens.plans.common import clean_corpus

    back = ingest.export_clean_csv(spark, sf0001)

    clean = clean_corpus(spark, sf0001).select(*back.columns)
    assert back.exceptAll(clean).count() == 0 and clean.exceptAll(back).count() == 0


def test_csv_round_trip_of_awkward_text(spark, scratch):
    from reviewlens.sources.files import read_reviews_csv, write_reviews_csv

    texts = ['comma, "quote" and \\backslash', "line\nbreak\r\nand tab\t", "  lead and trail  ", "", "ünï 中文 😀"]
    df = spark.createDataFrame(
        [(i, 5, "positive", "general", t) for i, t in enumerate(texts)],
        "review_id BIGINT, overall INT, sentiment STRING, aspect STRING, text STRING",
    )
    write_reviews_csv(df, scratch + "/csv")
    back = read_reviews_csv(spark, scratch + "/csv").select(*df.columns)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_stored_clean_table_is_reused_only_while_fresh(spark, sf0001, tmp_path):
    import os
    import shutil
    import time

    from reviewlens.plans.common import clean_corpus

    data = tmp_path / "tables"
    data.mkdir()
    shutil.copy(f"{sf0001}/review_lines.parquet", data / "review_lines.parquet")
    ingest.review_ingest(spark, str(data))
    files = clean_corpus(spark, str(data)).inputFiles()
    assert files and all("clean_reviews" in f for f in files)
    later = time.time() + 60
    os.utime(data / "review_lines.parquet", (later, later))
    files = clean_corpus(spark, str(data)).inputFiles()
    assert files and all("review_lines" in f for f in files)


def test_texts_of_wanted_reviews_equal_those_of_the_clean_corpus(spark, sf0001, isolated_dir):
    from reviewlens.plans.common import clean_corpus, texts_of

    data = isolated_dir(sf0001)
    clean = clean_corpus(spark, data).select("review_id", "text")
    wanted = clean.where("review_id % 7 = 0")
    got = texts_of(spark, data, wanted.select("review_id"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, wanted.collect())) != []
