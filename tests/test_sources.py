"""Archive scanning, service-log parsing and subword encoding."""

import zipfile
from reviewlens.sources.archives import number_lines, scan_zip_lines
from reviewlens.sources.service_log import service_log_events


def test_zip_members_in_archive_order(spark, scratch):
    # made-up archive: a folder entry, a .json member and a .txt member
    path = f"{scratch}/reviews_001.zip"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("electronics/", "")
        z.writestr("electronics/a.json", '{"reviewText": "first"}\n{"reviewText": "second"}\n')
        z.writestr("electronics/b.txt", "not json\n\n{\"reviewText\": \"last\"}")
    with open(f"{scratch}/reviews_002.zip", "wb") as damaged:
        damaged.write(b"PK made up, cut short")
    read = scan_zip_lines(spark, scratch + "/*.zip")
    assert [(r.archive, r.member_no) for r in read.where("error is not null").collect()] == [("reviews_002.zip", None)]
    lines = number_lines(read.where("error is null")).orderBy("line_id").collect()
    assert [(r.member_no, r.line_no, r.line) for r in lines] == [
        (2, 1, '{"reviewText": "first"}'),
        (2, 2, '{"reviewText": "second"}'),
        (3, 1, "not json"),
        (3, 2, ""),
        (3, 3, '{"reviewText": "last"}'),
    ]
    assert [r.line_id for r in lines] == [1, 2, 3, 4, 5]


def test_service_log_lines(spark):
    # made-up service log lines: a prediction, an error, plain text and a cut-short line
    rows = [
        ("api-0/app.log", 1, '{"time":"2026-10-01 00:17:32,981","level":"INFO","msg":"{"event": "predict", "label": "positive", "confidence": 0.951, "latency_ms": 18.6}"}'),
        ("api-0/app.log", 2, '{"time":"2026-10-01 02:16:25,321","level":"ERROR","msg":"{"event": "predict_error", "error": "tokenizer timeout"}"}'),
        ("api-0/app.log", 3, '{"time":"2026-10-01 02:16:26,000","level":"WARNING","msg":"Falling back to the "linear" model"}'),
        ("api-0/app.log", 4, '{"time":"2026-10-01 02:16:26,000","level":"INFO","msg":"{"event": "pre'),
    ]
    df = spark.createDataFrame(rows, "log_file STRING, line_no BIGINT, line STRING")
    out = {r.line_no: r for r in service_log_events(df).collect()}
    assert out[1].event == "predict" and out[1].latency_ms == 18.6 and out[1].confidence == 0.951
    assert str(out[1].time) == "2026-10-01 00:17:32.981000"
    assert out[2].error == "tokenizer timeout" and out[2].label is None
    assert out[3].well_formed and out[3].event is None and out[3].message == 'Falling back to the "linear" model'
    assert not out[4].well_formed and out[4].time is None and out[4].message is None


def test_prediction_event_round_trip(spark):
    from pyspark.sql import functions as F

    from reviewlens.functions.scoring import prediction_event_json

    df = spark.createDataFrame([("positive", 0.95123, 18.64)], "label STRING, conf DOUBLE, ms DOUBLE")
    event = df.select(prediction_event_json(F.col("label"), F.col("conf"), F.col("ms")).alias("m")).first()["m"]
    line = '{"time":"2026-10-01 00:00:00,000","level":"INFO","msg":"' + event + '"}'
    logs = spark.createDataFrame([("h/app.log", 1, line)], "log_file STRING, line_no BIGINT, line STRING")
    parsed = service_log_events(logs).first()
    assert (parsed.event, parsed.label, parsed.confidence, parsed.latency_ms) == ("predict", "positive", 0.951, 18.6)


def test_prediction_log_append_and_scan(spark, scratch):
    from datetime import datetime

    from reviewlens.sources.prediction_log import append_predictions, prediction_log_rows, scan_predictions

    # made-up scored requests; one arrives without a time and is stamped on write
    scored = spark.createDataFrame(
        [
            (7, datetime(2026, 10, 1, 23, 59, 59), "x" * 600, "positive", 0.91234, "general"),
            (8, None, "short text", "neutral", 0.5, "price"),
        ],
        "request_id BIGINT, received_at TIMESTAMP, text STRING, predicted STRING, score DOUBLE, aspect STRING",
    )
    append_predictions(prediction_log_rows(scored), scratch + "/log")
    append_predictions(prediction_log_rows(scored.limit(0)), scratch + "/log")
    rows = {r.id: r for r in spark.read.parquet(scratch + "/log").collect()}
    assert len(rows[7].review_text) == 500 and rows[7].text_length == 600 and rows[7].confidence == 0.91234
    assert str(rows[7].log_date) == "2026-10-01" and rows[7].ground_truth is None
    assert rows[8].timestamp is not None
    listed = scan_predictions(spark, scratch + "/log")
    assert listed.columns == ["id", "text", "predicted", "confidence", "aspect", "timestamp"] and listed.count() == 2


def test_line_end_is_no_part_of_a_number(spark):
    from reviewlens.functions.text import decimal_from_text

    rows = spark.createDataFrame([("4",), (" 4.5 ",), ("4\n",)], "s STRING").select(decimal_from_text("s")).collect()
    assert [r[0] for r in rows] == [4.0, 4.5, None]


def test_last_value_of_a_repeated_key_counts(spark):
    from reviewlens.sources.review_json import parse_review_lines

    # made up for this test
    lines = [(1, '{"reviewText": "first", "overall": 2, "reviewText": "second"}'), (2, '{"overall": 1} {"overall": 2}')]
    rows = parse_review_lines(spark.createDataFrame(lines, "line_id long, line string")).collect()
    assert [(r.line_id, r.review_text, r.overall) for r in rows] == [(1, "second", 2.0)]


def test_parsed_reviews_keep_the_size_of_their_lines_and_are_parsed_once(spark, scratch):
    """Spark broadcasts what it takes for small, so a corpus must not look like a hundredth of its lines."""
    from pyspark.sql import functions as F

    from reviewlens.operators.cleaning import clean_reviews
    from reviewlens.sources.review_json import parse_review_documents

    line = F.concat(F.lit('{"overall": 4, "reviewText": "A made-up review with the number '), "id", F.lit('"}'))
    spark.range(2000).select(F.col("id").alias("line_id"), line.alias("line")).write.parquet(f"{scratch}/lines")
    lines = spark.read.parquet(f"{scratch}/lines")
    clean = clean_reviews(parse_review_documents(lines)).select("review_id", "text")
    size = lambda df: int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    assert size(lines) / 3 < size(clean) < size(lines) * 3
    parses = clean._jdf.queryExecution().optimizedPlan().toString().count("parseJson")
    assert parses == 2  # as an array, and as a member if the line has a "]"
    assert clean.count() == 2000
