"""Parsing of the scoring service's raw log lines and its HTTP access log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scoring import error_event_json, prediction_event_json, status_class, utc

# {"time":"YYYY-MM-DD HH:MM:SS,mmm","level":"LEVEL","msg":"MESSAGE"} with MESSAGE verbatim
LINE_PATTERN = r'(?s)^\{"time":"([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3})","level":"([^"]*)","msg":"(.*)"\}\z'

_NUMBER = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"

# Handlers the service serves; any other path is reported as none.
KNOWN_HANDLERS = ("/predict", "/reviews", "/health", "/ready", "/pipeline-status", "/metrics")


def _json_object(text):
    """The text as a variant when it is exactly one JSON object, else null.

    Parsed wrapped as ``[text]``, and also as ``{"k": text}`` when it holds a
    "]": trailing content after the first value can close at most one of them.
    """
    as_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    as_member = F.when(text.contains("]"), F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}"))))
    first = F.variant_get(as_array, "$[0]", "variant")
    ok = (
        first.isNotNull()
        & F.variant_get(as_array, "$[1]", "variant").isNull()
        & (as_member.isNotNull() | ~text.contains("]"))
        & text.rlike(r"^[ \t\n\r]*\{")
    )
    return F.when(ok, first)


def _string(v):
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def _number(v):
    return F.when(F.schema_of_variant(v).rlike(_NUMBER), F.try_variant_get(v, "$", "double"))


def service_log_events(log: DataFrame) -> DataFrame:
    """One row per log line with its envelope fields and, for prediction events, their values."""
    env = log.select(
        "log_file",
        "line_no",
        F.coalesce(F.col("line").rlike(LINE_PATTERN), F.lit(False)).alias("well_formed"),
        F.regexp_extract("line", LINE_PATTERN, 1).alias("_time"),
        F.regexp_extract("line", LINE_PATTERN, 2).alias("_level"),
        F.regexp_extract("line", LINE_PATTERN, 3).alias("_msg"),
    )
    env = env.select(
        "log_file",
        "line_no",
        "well_formed",
        F.when(F.col("well_formed"), F.try_to_timestamp("_time", F.lit("yyyy-MM-dd HH:mm:ss,SSS"))).alias("time"),
        F.when(F.col("well_formed"), F.col("_level")).alias("level"),
        F.when(F.col("well_formed"), F.col("_msg")).alias("message"),
    )
    # parse each message once; the typed fields come from a one-row generator above it
    parsed = env.withColumn("_doc", _json_object(F.col("message")))
    doc = F.col("_doc")
    event = _string(F.variant_get(doc, "$.event", "variant"))
    ev = F.when(event.isin("predict", "predict_error"), event)
    fields = F.struct(
        ev.alias("event"),
        F.when(ev == "predict", _string(F.variant_get(doc, "$.label", "variant"))).alias("label"),
        F.when(ev == "predict", _number(F.variant_get(doc, "$.confidence", "variant"))).alias("confidence"),
        F.when(ev == "predict", _number(F.variant_get(doc, "$.latency_ms", "variant"))).alias("latency_ms"),
        F.when(ev == "predict_error", _string(F.variant_get(doc, "$.error", "variant"))).alias("error"),
    )
    return parsed.select(
        "log_file", "line_no", "well_formed", "time", "level", "message", F.inline(F.array(fields))
    )


def scoring_events(scored: DataFrame) -> DataFrame:
    """Level and message of the event that the service logs for each scored request.

    ``scored`` has request_id, predicted, score and latency_ms.  A scorer that can fail for a single request says why
    in a column ``error``, null for the others; a missing score or one that is not a number is a failure as well.
    """
    reported = F.col("error") if "error" in scored.columns else F.lit(None).cast("string")
    no_score = F.col("predicted").isNull() | F.col("score").isNull() | F.isnan("score")
    error = F.coalesce(reported, F.when(no_score, F.lit("the model gave no score")))
    return scored.select(
        "request_id",
        F.when(error.isNull(), F.lit("INFO")).otherwise(F.lit("ERROR")).alias("level"),
        F.when(error.isNull(), prediction_event_json(F.col("predicted"), F.col("score"), F.col("latency_ms")))
        .otherwise(error_event_json(error))
        .alias("message"),
    )


def event_lines(events: DataFrame, log_name: str) -> DataFrame:
    """Events as raw log lines, numbered within one file per partition; other columns stay."""
    time = F.date_format(utc(F.current_timestamp()), "yyyy-MM-dd HH:mm:ss,SSS")
    line = F.concat(F.lit('{"time":"'), time, F.lit('","level":"'), "level", F.lit('","msg":"'), "message", F.lit('"}'))
    # the generated id holds the partition above its lower 33 bits, which count the partition's rows
    numbered = events.withColumn("_id", F.monotonically_increasing_id())
    return numbered.select(
        *[c for c in events.columns if c not in ("level", "message")],
        F.format_string(f"{log_name}-%05d.log", F.shiftright("_id", 33)).alias("log_file"),
        (F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + 1).alias("line_no"),
        line.alias("line"),
    )


def handler_of(path):
    """The path without its query string when it is a known handler, else ``none``."""
    bare = F.substring_index(path, "?", 1)
    return F.when(bare.isin(list(KNOWN_HANDLERS)), bare).otherwise(F.lit("none"))


def request_metrics(access: DataFrame) -> DataFrame:
    return access.groupBy(
        handler_of(F.col("path")).alias("handler"), "method", status_class("status").alias("status_class")
    ).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("duration_s").alias("duration_sum"),
        F.max("duration_s").alias("duration_max"),
        F.sum("response_bytes").cast("bigint").alias("response_bytes"),
        F.coalesce(F.sum("request_bytes"), F.lit(0)).cast("bigint").alias("request_bytes"),
    )
