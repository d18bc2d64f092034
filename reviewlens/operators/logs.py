"""Reports over the prediction log: dashboard panels, monitor counters and daily trends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.scoring import (
    is_low_confidence,
    length_drift,
    percent_text,
    time_of_day,
    ts_text,
    utc_date,
)
from ..functions.text import DASHBOARD_ASPECTS, SENTIMENTS
from .cleaning import aspect_sentiment_counts

def newest_first():
    """Log order for the dashboard: newest timestamp first, ties by higher id."""
    return (F.desc("timestamp"), F.desc("id"))
# rows above which a full ranking switches from a single window to a range-partitioned rank
_SMALL_RANK = 1_000_000

CONFIDENCE_BOUNDS = ("0.5", "0.6", "0.7", "0.8", "0.9", "1.0")
LATENCY_BOUNDS = ("0.005", "0.01", "0.025", "0.05", "0.075", "0.1", "0.25", "0.5", "0.75", "1", "2.5", "5", "7.5", "10")


def ranked_in_order(df: DataFrame, order, partitions: int | None = None) -> DataFrame:
    """All rows with ``rank`` (1, 2, ...) in the given order, without a single-task window.

    Rows are range-partitioned on the order and sorted inside each
    partition; ``monotonically_increasing_id`` then carries the partition
    number in its upper bits and the position inside the partition in its
    lower 33 bits.  The sizes of earlier partitions (one count per partition
    reaches the driver) turn positions into global ranks.
    """
    parts = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    ordered = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    numbered = ordered.withColumn("_mid", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright("_mid", 33).cast("int").alias("_part"),
        F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)).alias("_local"),
    ).drop("_mid").persist()
    sizes = sorted((r[0], r[1]) for r in numbered.groupBy("_part").count().collect())
    offsets, acc = [], 0
    for part, size in sizes:
        offsets.append((part, acc))
        acc += size
    if not offsets:
        return numbered.withColumn("rank", F.lit(None).cast("bigint")).drop("_part", "_local")
    offset_map = F.create_map(*[x for p, o in offsets for x in (F.lit(p), F.lit(o))])
    rank = F.col("_local") + 1 + offset_map[F.col("_part")]
    return numbered.withColumn("rank", rank.cast("bigint")).drop("_part", "_local")


def newest(log: DataFrame, limit: int = 100) -> DataFrame:
    """The first ``limit`` rows newest first (ties by higher id) with ``rank``; a negative limit keeps all."""
    if limit is not None and 0 <= limit <= _SMALL_RANK:
        top = log.orderBy(*newest_first()).limit(limit)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*newest_first())).cast("int"))
    return ranked_in_order(log, newest_first()).withColumn("rank", F.col("rank").cast("int"))


def recent_predictions(log: DataFrame, limit: int = 100) -> DataFrame:
    return newest(log, limit).select(
        "rank",
        "id",
        F.col("review_text").alias("text"),
        "predicted",
        "confidence",
        "aspect",
        ts_text("timestamp").alias("ts_text"),
    )


def recent_preview(log: DataFrame, n: int = 20, chars: int = 60) -> DataFrame:
    return newest(log, n).select(
        "rank",
        "id",
        F.concat(F.substring("review_text", 1, chars), F.lit("...")).alias("preview"),
        F.col("predicted").alias("label"),
        percent_text("confidence").alias("percent"),
        "aspect",
        time_of_day("timestamp").alias("time_of_day"),
    )


def sentiment_counts(log: DataFrame, last_n: int = 200, labels: Sequence[str] = SENTIMENTS) -> DataFrame:
    """Exact-label counts over the newest ``last_n`` rows, one row per label, zero-filled."""
    recent = log.orderBy(*newest_first()).limit(last_n)
    counts = recent.agg(*[F.count_if(F.col("predicted") == lab).alias(lab) for lab in labels])
    return counts.select(
        F.inline(
            F.array(*[F.struct(F.lit(lab).alias("sentiment"), F.col(lab).cast("bigint").alias("predictions")) for lab in labels])
        )
    )


def aspect_sentiment_matrix(log: DataFrame, last_n: int = 200) -> DataFrame:
    recent = log.orderBy(*newest_first()).limit(last_n)
    return aspect_sentiment_counts(recent, "aspect", "predicted", DASHBOARD_ASPECTS, SENTIMENTS)


def prediction_counts(log: DataFrame) -> DataFrame:
    return log.groupBy("predicted", "aspect").agg(F.count(F.lit(1)).alias("predictions"))


def low_confidence_count(log: DataFrame, threshold: float = 0.6) -> DataFrame:
    return log.agg(
        F.count_if(is_low_confidence("confidence", threshold)).alias("low_confidence"),
        F.count(F.lit(1)).alias("predictions"),
    )


def cumulative_histogram(df: DataFrame, value, bounds: Sequence[str]) -> DataFrame:
    """Inclusive cumulative counts per bound plus ``+Inf``, with total sum and count on every row.

    One pass: a conditional count per bound in a single aggregate, then the
    one-row result is unpivoted.
    """
    aggs = [F.count_if(value <= F.lit(float(b))).alias(f"_b{i}") for i, b in enumerate(bounds)]
    one = df.agg(*aggs, F.count(F.lit(1)).alias("_inf"), F.sum(value).alias("total_sum"))
    rows = [F.struct(F.lit(b).alias("le"), F.col(f"_b{i}").alias("cumulative_count")) for i, b in enumerate(bounds)]
    rows.append(F.struct(F.lit("+Inf").alias("le"), F.col("_inf").alias("cumulative_count")))
    return one.select(F.inline(F.array(*rows)), F.coalesce("total_sum", F.lit(0.0)).alias("total_sum"), F.col("_inf").alias("total_count")).select(
        "le", F.col("cumulative_count").cast("bigint"), "total_sum", F.col("total_count").cast("bigint")
    )


def confidence_histogram(log: DataFrame) -> DataFrame:
    return cumulative_histogram(log, F.col("confidence"), CONFIDENCE_BOUNDS)


def daily_prediction_counts(log: DataFrame) -> DataFrame:
    return log.groupBy(utc_date("timestamp").alias("log_date"), "predicted").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.count_if(is_low_confidence("confidence")).alias("low_confidence"),
        F.avg("confidence").alias("mean_confidence"),
    )


def daily_length_drift(log: DataFrame, profile: DataFrame) -> DataFrame:
    """Mean and largest unrounded length drift per UTC day against a one-row profile."""
    mean = profile.select(F.col("text_length_mean").alias("_mean"))
    drift = length_drift("text_length", "_mean", digits=None)
    return (
        log.crossJoin(F.broadcast(mean))
        .groupBy(utc_date("timestamp").alias("log_date"))
        .agg(F.count(F.lit(1)).alias("rows"), F.avg(drift).alias("mean_drift"), F.max(drift).alias("max_drift"))
    )


def low_confidence_queue(log: DataFrame, threshold: float = 0.6) -> DataFrame:
    return log.where(is_low_confidence("confidence", threshold)).select(
        "id", "review_text", "predicted", "confidence", "aspect", "timestamp"
    )


def monitor_series(log: DataFrame, every: str = "15 seconds") -> DataFrame:
    """Counts, low-confidence counts and confidence sums per tumbling window (empty windows absent)."""
    return (
        log.groupBy(F.window("timestamp", every).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("predictions"),
            F.count_if(is_low_confidence("confidence")).alias("low_confidence"),
            F.sum("confidence").alias("confidence_sum"),
        )
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "predictions",
            "low_confidence",
            "confidence_sum",
        )
    )


def with_log_date(log: DataFrame) -> DataFrame:
    return log.withColumn("log_date", utc_date("timestamp"))

