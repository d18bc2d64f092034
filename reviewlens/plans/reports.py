"""Report jobs over the prediction log, the service log, the access log and scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluation, logs
from ..operators import requests as req
from ..session import ensure_utc, work_path
from ..sources import service_log as svc
from ..sources.files import write_table
from ..sources.tables import read_table, spread
from .common import prediction_log
from .ingest import CLEAN_MEAN_LENGTH_SQL, stored_profile

LOG_COLUMNS = ["id", "review_text", "predicted", "confidence", "aspect", "ground_truth", "timestamp", "text_length"]


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return prediction_log(spark, data_dir)


def recent_predictions(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Newest log rows first (ties by higher id), at most ``limit`` (negative: all)."""
    return logs.recent_predictions(_log(spark, data_dir), limit)


def recent_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's latest-20 panel: preview, label, percentage, aspect, time of day."""
    return logs.recent_preview(_log(spark, data_dir))


def sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the three sentiments over the newest 200 rows, zero-filled."""
    return logs.sentiment_counts(_log(spark, data_dir))


def aspect_sentiment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five known aspects by three sentiments over the newest 200 rows, zero-filled."""
    return logs.aspect_sentiment_matrix(_log(spark, data_dir))


def prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rows per exact (label, aspect) pair."""
    return logs.prediction_counts(_log(spark, data_dir))


def low_confidence_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with confidence strictly below 0.6, and all rows."""
    return logs.low_confidence_count(_log(spark, data_dir))


def confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative confidence histogram in the monitor's bucket layout."""
    return logs.confidence_histogram(_log(spark, data_dir))


def daily_prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, low-confidence rows and mean confidence per UTC day and label."""
    return logs.daily_prediction_counts(_log(spark, data_dir))


def daily_length_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and largest length drift per UTC day against the stored corpus profile."""
    return logs.daily_length_drift(_log(spark, data_dir), stored_profile(spark, data_dir))


def low_confidence_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the manual-review queue of rows below 0.6 confidence and return it."""
    path = work_path(spark, data_dir, "review_queue")
    write_table(logs.low_confidence_queue(_log(spark, data_dir)), path)
    return spark.read.parquet(path)


def write_prediction_log_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the log partitioned by UTC date; ids already stored are skipped, so reruns add nothing.

    Only partitions of the incoming dates are read to find stored ids (the
    number of dates is small), so the anti-join never scans the whole history.
    """
    from .common import path_exists

    log = logs.with_log_date(_log(spark, data_dir).select(*LOG_COLUMNS))
    path = work_path(spark, data_dir, "prediction_log_by_date")
    incoming = log
    if path_exists(spark, path):
        dates = [r[0] for r in log.select("log_date").distinct().collect()]
        stored_ids = spark.read.parquet(path).where(F.col("log_date").isin(dates)).select("log_date", "id")
        incoming = log.join(stored_ids, ["log_date", "id"], "left_anti")
    # few files per date: small dates share a task, and a large one is split
    incoming.hint("rebalance", F.col("log_date")).write.mode("append").partitionBy("log_date").parquet(path)
    return spark.read.parquet(path).select(*LOG_COLUMNS, "log_date")


def log_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per observed (ground truth, prediction) pair among labelled rows."""
    labelled = _log(spark, data_dir).where(F.col("ground_truth").isNotNull())
    return evaluation.confusion_counts(labelled, "ground_truth", "predicted")


def log_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per label among labelled rows."""
    labelled = _log(spark, data_dir).where(F.col("ground_truth").isNotNull())
    return evaluation.report_rows(evaluation.classification_report(labelled, "ground_truth", "predicted"))


def log_macro_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows, accuracy, macro-F1 and support-weighted F1."""
    labelled = _log(spark, data_dir).where(F.col("ground_truth").isNotNull())
    return evaluation.overall_scores(labelled, "ground_truth", "predicted")


def daily_labelled_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and macro-F1 per UTC day over labelled rows."""
    from ..functions.scoring import utc_date

    labelled = (
        _log(spark, data_dir)
        .where(F.col("ground_truth").isNotNull())
        .withColumn("log_date", utc_date("timestamp"))
    )
    report = evaluation.classification_report(labelled, "ground_truth", "predicted", by=["log_date"])
    return evaluation.headline_scores(report, by=["log_date"]).select(
        "log_date", F.col("labelled").cast("bigint"), "accuracy", "macro_f1"
    )


def service_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed envelope and event fields of every service log line; malformed lines stay visible."""
    ensure_utc(spark)
    return svc.service_log_events(spread(read_table(spark, data_dir, "service_log")))


def _predict_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return service_log_events(spark, data_dir).where(F.col("event") == "predict")


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative histogram of prediction latency in seconds."""
    events = _predict_events(spark, data_dir).where(F.col("latency_ms").isNotNull())
    return logs.cumulative_histogram(events, F.col("latency_ms") / F.lit(1000.0), logs.LATENCY_BOUNDS)


def approx_latency_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Sketch-based latency percentiles per host and over all hosts (rank error well under 1%).

    One pass with grouping sets: per host and the grand total.
    """
    events = _predict_events(spark, data_dir).where(F.col("latency_ms").isNotNull())
    hosts = events.withColumn("host", F.substring_index("log_file", "/", 1))
    q = F.percentile_approx("latency_ms", [0.5, 0.9, 0.95, 0.99], accuracy)
    out = hosts.rollup("host").agg(F.count(F.lit(1)).alias("events"), q.alias("q"), F.grouping("host").alias("_total"))
    return out.select(
        F.when(F.col("_total") == 1, F.lit("all")).otherwise(F.col("host")).alias("host"),
        "events",
        *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p95", "p99"])],
    )


def predict_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures per exact error text: count, distinct log files, first and last time."""
    errors = service_log_events(spark, data_dir).where(F.col("event") == "predict_error")
    return errors.groupBy("error").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("log_file").alias("hosts"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def request_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, durations and sizes per handler, method and status class."""
    return svc.request_metrics(read_table(spark, data_dir, "http_access"))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request id with the defaulted aspect and acceptance; rejects are quarantined."""
    ensure_utc(spark)
    checked = req.validate_requests(read_table(spark, data_dir, "score_requests"))
    path = work_path(spark, data_dir, "validated_requests")
    write_table(checked, path)
    stored = spark.read.parquet(path)
    write_table(stored.where(~F.col("accepted")), work_path(spark, data_dir, "quarantine", "score_requests"))
    return stored


def request_length_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and drift of each accepted request against the stored corpus profile."""
    checked = req.validate_requests(read_table(spark, data_dir, "score_requests"))
    return req.request_length_drift(checked.where(F.col("accepted")), stored_profile(spark, data_dir))


# Reference SQL (DuckDB dialect, one view per table) stating what each report returns.

PREDICTION_COUNTS_SQL = """
SELECT predicted, aspect, count(*) AS predictions
FROM prediction_log GROUP BY predicted, aspect
"""

LOW_CONFIDENCE_COUNT_SQL = """
SELECT count(*) FILTER (WHERE confidence < 0.6) AS low_confidence, count(*) AS predictions
FROM prediction_log
"""

CONFIDENCE_HISTOGRAM_SQL = """
WITH b(le, bound, pos) AS (VALUES ('0.5', 0.5, 1), ('0.6', 0.6, 2), ('0.7', 0.7, 3), ('0.8', 0.8, 4),
                                  ('0.9', 0.9, 5), ('1.0', 1.0, 6), ('+Inf', 'Infinity'::DOUBLE, 7))
SELECT b.le,
       (SELECT count(*) FROM prediction_log p WHERE p.confidence <= b.bound) AS cumulative_count,
       (SELECT coalesce(sum(confidence), 0) FROM prediction_log) AS total_sum,
       (SELECT count(*) FROM prediction_log) AS total_count
FROM b ORDER BY pos
"""

LOG_CONFUSION_MATRIX_SQL = """
SELECT ground_truth, predicted, count(*) AS rows
FROM prediction_log WHERE ground_truth IS NOT NULL GROUP BY ground_truth, predicted
"""

LOG_CLASSIFICATION_REPORT_SQL = """
WITH l AS (SELECT * FROM prediction_log WHERE ground_truth IS NOT NULL),
labels AS (SELECT ground_truth AS label FROM l UNION SELECT predicted FROM l),
s AS (
  SELECT label,
         (SELECT count(*) FROM l WHERE ground_truth = label AND predicted = label)::DOUBLE AS tp,
         (SELECT count(*) FROM l WHERE predicted = label)::DOUBLE AS pred_rows,
         (SELECT count(*) FROM l WHERE ground_truth = label) AS support
  FROM labels),
p AS (
  SELECT label, support,
         CASE WHEN pred_rows > 0 THEN tp / pred_rows ELSE 0 END AS precision,
         CASE WHEN support > 0 THEN tp / support ELSE 0 END AS recall
  FROM s)
SELECT label, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1,
       support
FROM p
"""

LOG_MACRO_F1_SQL = (
    "WITH r AS ("
    + LOG_CLASSIFICATION_REPORT_SQL
    + """)
SELECT (SELECT count(*) FROM prediction_log WHERE ground_truth IS NOT NULL) AS labelled,
       (SELECT count(*) FILTER (WHERE predicted = ground_truth)::DOUBLE / nullif(count(*), 0)
          FROM prediction_log WHERE ground_truth IS NOT NULL) AS accuracy,
       (SELECT avg(f1) FROM r) AS macro_f1,
       (SELECT sum(f1 * support) / nullif(sum(support), 0) FROM r) AS weighted_f1
"""
)

DAILY_PREDICTION_COUNTS_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS log_date, predicted,
       count(*) AS predictions, count(*) FILTER (WHERE confidence < 0.6) AS low_confidence,
       avg(confidence) AS mean_confidence
FROM prediction_log GROUP BY 1, 2
"""

LOW_CONFIDENCE_QUEUE_SQL = """
SELECT id, review_text, predicted, confidence, aspect, timezone('UTC', "timestamp") AS "timestamp"
FROM prediction_log WHERE confidence < 0.6
"""

SENTIMENT_COUNTS_SQL = """
WITH recent AS (SELECT * FROM prediction_log ORDER BY "timestamp" DESC, id DESC LIMIT 200),
s(sentiment, pos) AS (VALUES ('positive', 1), ('neutral', 2), ('negative', 3))
SELECT s.sentiment, (SELECT count(*) FROM recent r WHERE r.predicted = s.sentiment) AS predictions
FROM s ORDER BY pos
"""

ASPECT_SENTIMENT_MATRIX_SQL = """
WITH recent AS (SELECT * FROM prediction_log ORDER BY "timestamp" DESC, id DESC LIMIT 200),
a(aspect, pos) AS (VALUES ('price', 1), ('quality', 2), ('delivery', 3), ('service', 4), ('general', 5))
SELECT a.aspect,
       (SELECT count(*) FROM recent r WHERE r.aspect = a.aspect AND r.predicted = 'positive') AS positive,
       (SELECT count(*) FROM recent r WHERE r.aspect = a.aspect AND r.predicted = 'neutral') AS neutral,
       (SELECT count(*) FROM recent r WHERE r.aspect = a.aspect AND r.predicted = 'negative') AS negative
FROM a ORDER BY pos
"""

RECENT_PREDICTIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, id DESC) AS INTEGER) AS rank,
       id, review_text AS text, predicted, confidence, aspect,
       regexp_replace(strftime(timezone('UTC', "timestamp"), '%Y-%m-%d %H:%M:%S.%f'), '\\.000000$', '') AS ts_text
FROM prediction_log ORDER BY "timestamp" DESC, id DESC LIMIT 100
"""

REQUEST_METRICS_SQL = """
SELECT CASE WHEN split_part(path, '?', 1) IN ('/predict', '/reviews', '/health', '/ready', '/pipeline-status', '/metrics')
            THEN split_part(path, '?', 1) ELSE 'none' END AS handler,
       method,
       substr(CAST(status AS VARCHAR), 1, 1) || 'xx' AS status_class,
       count(*) AS requests, sum(duration_s) AS duration_sum, max(duration_s) AS duration_max,
       CAST(sum(response_bytes) AS BIGINT) AS response_bytes,
       CAST(coalesce(sum(request_bytes), 0) AS BIGINT) AS request_bytes
FROM http_access GROUP BY 1, 2, 3
"""

# Unicode white space as a regular-expression character class (code points listed in functions.text).
_WS_CLASS = "[\t\n\x0b\x0c\r \x85\xa0  -     　]"

VALIDATE_REQUESTS_SQL = f"""
SELECT request_id, timezone('UTC', received_at) AS received_at, review_text, coalesce(aspect, 'general') AS aspect,
       NOT (review_text IS NULL OR regexp_full_match(review_text, '{_WS_CLASS}*')) AS accepted,
       CASE WHEN review_text IS NULL THEN 'missing_text'
            WHEN regexp_full_match(review_text, '{_WS_CLASS}*') THEN 'blank_text' END AS reject_reason
FROM (SELECT DISTINCT request_id, received_at, review_text, aspect FROM score_requests)
"""

_SERVICE_LINE = r'^\{"time":"([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3})","level":"([^"]*)","msg":"(.*)"\}$'

SERVICE_LOG_EVENTS_SQL = f"""
WITH env AS (
  SELECT log_file, line_no, regexp_full_match(line, '(?s){_SERVICE_LINE}') AS well_formed,
         regexp_extract(line, '(?s){_SERVICE_LINE}', 1) AS t, regexp_extract(line, '(?s){_SERVICE_LINE}', 2) AS lvl,
         regexp_extract(line, '(?s){_SERVICE_LINE}', 3) AS msg
  FROM service_log),
p AS (
  SELECT *, CASE WHEN well_formed THEN msg END AS message,
         coalesce(CASE WHEN well_formed AND json_valid(msg) THEN json_type(msg) = 'OBJECT' END, false) AS is_obj
  FROM env),
j AS (
  SELECT *, CASE WHEN is_obj THEN msg::JSON END AS doc FROM p),
e AS (
  SELECT *, CASE WHEN json_type(doc, '$.event') = 'VARCHAR'
                  AND json_extract_string(doc, '$.event') IN ('predict', 'predict_error')
                 THEN json_extract_string(doc, '$.event') END AS event FROM j)
SELECT log_file, line_no, well_formed,
       CASE WHEN well_formed THEN strptime(t, '%Y-%m-%d %H:%M:%S,%g')::TIMESTAMP END AS time,
       CASE WHEN well_formed THEN lvl END AS level, message, event,
       CASE WHEN event = 'predict' AND json_type(doc, '$.label') = 'VARCHAR'
            THEN json_extract_string(doc, '$.label') END AS label,
       CASE WHEN event = 'predict' AND json_type(doc, '$.confidence') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(json_extract_string(doc, '$.confidence') AS DOUBLE) END AS confidence,
       CASE WHEN event = 'predict' AND json_type(doc, '$.latency_ms') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(json_extract_string(doc, '$.latency_ms') AS DOUBLE) END AS latency_ms,
       CASE WHEN event = 'predict_error' AND json_type(doc, '$.error') = 'VARCHAR'
            THEN json_extract_string(doc, '$.error') END AS error
FROM e
"""

PREDICT_ERROR_SUMMARY_SQL = (
    "WITH ev AS ("
    + SERVICE_LOG_EVENTS_SQL
    + """)
SELECT error, count(*) AS events, count(DISTINCT log_file) AS hosts, min(time) AS first_time, max(time) AS last_time
FROM ev WHERE event = 'predict_error' GROUP BY error
"""
)

LATENCY_HISTOGRAM_SQL = (
    "WITH ev AS ("
    + SERVICE_LOG_EVENTS_SQL
    + """), lat AS (SELECT latency_ms / 1000.0 AS s FROM ev WHERE event = 'predict' AND latency_ms IS NOT NULL),
b(le, bound, pos) AS (VALUES ('0.005', 0.005, 1), ('0.01', 0.01, 2), ('0.025', 0.025, 3), ('0.05', 0.05, 4),
  ('0.075', 0.075, 5), ('0.1', 0.1, 6), ('0.25', 0.25, 7), ('0.5', 0.5, 8), ('0.75', 0.75, 9), ('1', 1.0, 10),
  ('2.5', 2.5, 11), ('5', 5.0, 12), ('7.5', 7.5, 13), ('10', 10.0, 14), ('+Inf', 'Infinity'::DOUBLE, 15))
SELECT b.le, (SELECT count(*) FROM lat WHERE s <= b.bound) AS cumulative_count,
       (SELECT coalesce(sum(s), 0) FROM lat) AS total_sum, (SELECT count(*) FROM lat) AS total_count
FROM b ORDER BY pos
"""
)

REQUEST_LENGTH_DRIFT_SQL = (
    "WITH m AS ("
    + CLEAN_MEAN_LENGTH_SQL
    + "), r AS ("
    + VALIDATE_REQUESTS_SQL
    + """)
SELECT request_id, CAST(length(review_text) AS INTEGER) AS text_length,
       round(abs(length(review_text) - m.mean) / m.mean, 4) AS drift
FROM r, m WHERE accepted
"""
)

DAILY_LENGTH_DRIFT_SQL = (
    "WITH m AS ("
    + CLEAN_MEAN_LENGTH_SQL
    + """)
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS log_date, count(*) AS rows,
       avg(abs(text_length - m.mean) / m.mean) AS mean_drift, max(abs(text_length - m.mean) / m.mean) AS max_drift
FROM prediction_log, m GROUP BY 1
"""
)

DAILY_LABELLED_ACCURACY_SQL = """
WITH l AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS log_date, ground_truth AS t, predicted AS p
           FROM prediction_log WHERE ground_truth IS NOT NULL),
labels AS (SELECT log_date, t AS label FROM l UNION SELECT log_date, p FROM l),
s AS (
  SELECT b.log_date, b.label,
         count(*) FILTER (WHERE l.t = b.label AND l.p = b.label)::DOUBLE AS tp,
         count(*) FILTER (WHERE l.p = b.label)::DOUBLE AS pred_rows,
         count(*) FILTER (WHERE l.t = b.label)::DOUBLE AS support
  FROM labels b JOIN l ON l.log_date = b.log_date GROUP BY b.log_date, b.label),
f AS (
  SELECT log_date,
         CASE WHEN pred_rows > 0 THEN tp / pred_rows ELSE 0 END AS pr,
         CASE WHEN support > 0 THEN tp / support ELSE 0 END AS rc
  FROM s)
SELECT a.log_date, a.labelled, a.accuracy, m.macro_f1
FROM (SELECT log_date, count(*) AS labelled, count(*) FILTER (WHERE t = p)::DOUBLE / count(*) AS accuracy
      FROM l GROUP BY log_date) a
JOIN (SELECT log_date, avg(CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0 END) AS macro_f1
      FROM f GROUP BY log_date) m ON a.log_date = m.log_date
"""

MONITOR_SERIES_SQL = """
SELECT time_bucket(INTERVAL 15 SECOND, timezone('UTC', "timestamp")) AS window_start,
       time_bucket(INTERVAL 15 SECOND, timezone('UTC', "timestamp")) + INTERVAL 15 SECOND AS window_end,
       count(*) AS predictions, count(*) FILTER (WHERE confidence < 0.6) AS low_confidence,
       sum(confidence) AS confidence_sum
FROM prediction_log GROUP BY 1, 2
"""

STREAM_MONITOR_TOTALS_SQL = """
SELECT predicted, aspect, count(*) AS predictions, count(*) FILTER (WHERE confidence < 0.6) AS low_confidence,
       sum(confidence) AS confidence_sum
FROM prediction_log GROUP BY predicted, aspect
"""

STREAM_HTTP_STATUS_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 MINUTE, timezone('UTC', ts)) AS window_start,
       substr(CAST(status AS VARCHAR), 1, 1) || 'xx' AS status_class,
       count(*) AS requests, sum(duration_s) AS duration_sum
FROM http_access GROUP BY 1, 2
"""

STREAM_DRIFT_GAUGE_SQL = (
    "WITH m AS ("
    + CLEAN_MEAN_LENGTH_SQL
    + """)
SELECT id, timezone('UTC', "timestamp") AS "timestamp", round(abs(text_length - m.mean) / m.mean, 4) AS drift
FROM (SELECT * FROM prediction_log ORDER BY "timestamp" DESC, id DESC LIMIT 1), m
"""
)

WRITE_PREDICTION_LOG_BY_DATE_SQL = """
SELECT id, review_text, predicted, confidence, aspect, ground_truth, timezone('UTC', "timestamp") AS "timestamp",
       text_length, CAST(timezone('UTC', "timestamp") AS DATE) AS log_date
FROM prediction_log
"""

RECENT_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, id DESC) AS INTEGER) AS rank,
       id, substr(review_text, 1, 60) || '...' AS preview, predicted AS label,
       printf('%.1f%%', confidence * 100) AS percent, aspect,
       strftime(timezone('UTC', "timestamp"), '%H:%M:%S') AS time_of_day
FROM prediction_log ORDER BY "timestamp" DESC, id DESC LIMIT 20
"""
