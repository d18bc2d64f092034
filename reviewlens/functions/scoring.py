"""Column expressions for scoring results, monitors and the dashboard."""

from __future__ import annotations

from collections.abc import Sequence
from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

LOW_CONFIDENCE = 0.6


def utc(ts: Column | str) -> Column:
    """The instant shifted so that session-zone rendering shows its UTC wall clock."""
    return F.to_utc_timestamp(col_of(ts), F.current_timezone())


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.to_date(utc(ts))


def ts_text(ts: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS.ffffff`` in UTC, without the fraction when it is zero."""
    full = F.date_format(utc(ts), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.regexp_replace(full, r"\.000000$", "")


def time_of_day(ts: Column | str) -> Column:
    """UTC time of day as ``HH:MM:SS`` on a 24-hour clock."""
    return F.date_format(utc(ts), "HH:mm:ss")


def is_low_confidence(conf: Column | str, threshold: float = LOW_CONFIDENCE) -> Column:
    """Strictly below the threshold, on the unrounded confidence."""
    return col_of(conf) < F.lit(threshold)


def length_drift(length: Column | str, mean: Column | str, digits: int | None = 4) -> Column:
    """Relative length difference ``|length - mean| / mean`` (null when mean is 0)."""
    d = F.try_divide(F.abs(col_of(length).cast("double") - col_of(mean)), col_of(mean))
    return d if digits is None else F.round(d, digits)


def status_class(status: Column | str) -> Column:
    """First digit of an HTTP status followed by ``xx``."""
    return F.concat(F.substring(col_of(status).cast("string"), 1, 1), F.lit("xx"))


def top_class(scores: Column | str) -> tuple[Column, Column]:
    """Index of the first maximum of a score array, and that score."""
    s = col_of(scores)
    best = F.array_max(s)
    return (F.array_position(s, best) - 1).cast("int"), best


def decode_label(pred: Column | str, labels: Sequence[str]) -> Column:
    """An index or ``LABEL_<n>`` becomes the class name; other strings pass through."""
    p = col_of(pred).cast("string")
    names = F.array(*[F.lit(x) for x in labels])
    idx = F.when(p.rlike(r"^[0-9]+$"), p.try_cast("int")).when(
        p.rlike(r"^LABEL_[0-9]+$"), F.substring_index(p, "_", -1).try_cast("int")
    )
    return F.coalesce(F.get(names, idx), p)


def round_confidence(conf: Column | str, digits: int = 3) -> Column:
    """Confidence rounded for results (thresholds are applied before rounding)."""
    return F.round(col_of(conf), digits)


def _percent_formatter():
    def format_percent(conf):
        from decimal import ROUND_HALF_UP, Decimal

        import pandas as pd

        def one(v):
            if v is None or pd.isna(v):
                return None
            return str(Decimal(float(v) * 100).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)) + "%"

        return conf.map(one)

    return format_percent


def percent_text(conf: Column | str) -> Column:
    """``confidence * 100`` to one decimal with exact halves rounded up, then ``%``.

    Rounding looks at the exact binary value of the product, as a browser's
    ``toFixed`` does; Spark's decimal casts would round its shortest decimal
    form instead.  Used only on the handful of rows a dashboard panel shows.
    """
    return F.pandas_udf(_percent_formatter(), "string")(col_of(conf))


def prediction_event_json(label: Column, conf: Column, latency_ms: Column) -> Column:
    """The service's prediction event as JSON: label, confidence to 3 and latency to 1 decimal."""
    return F.to_json(
        F.struct(
            F.lit("predict").alias("event"),
            label.alias("label"),
            F.round(conf, 3).alias("confidence"),
            F.round(latency_ms, 1).alias("latency_ms"),
        )
    )


def error_event_json(error: Column) -> Column:
    """The service's event for a request that could not be scored, with the failure's text."""
    return F.to_json(F.struct(F.lit("predict_error").alias("event"), error.alias("error")))
