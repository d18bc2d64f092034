"""Model registry and run-metric tables: latest versions, current metrics, scoring and promotion.

The registry and run metrics are small, fixed-size tables, but every step is
still a grouped aggregate or an equi-join, so nothing is looped over on the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Metric keys that hold a run's macro-F1, in the order they are tried.
SCORE_KEYS = ("test_macro_f1", "macro_f1", "macro_f1_score")


def latest_model_versions(versions: DataFrame) -> DataFrame:
    """Highest version per (name, stage), with its run and creation time."""
    best = versions.groupBy("name", "stage").agg(
        F.max_by(F.struct("version", "run_id", "created_at"), "version").alias("v")
    )
    return best.select("name", "stage", "v.version", "v.run_id", "v.created_at")


def run_metric_latest(metrics: DataFrame) -> DataFrame:
    """Current entry per (run, key): greatest step, then latest time; NaN kept."""
    latest = metrics.groupBy("run_id", "key").agg(
        F.max_by(F.struct("value", "step", "ts"), F.struct("step", "ts")).alias("m")
    )
    return latest.select("run_id", "key", "m.value", "m.step", "m.ts")


def run_scores(metrics: DataFrame, keys: Sequence[str] = SCORE_KEYS) -> DataFrame:
    """Per run, the current value of the first key in ``keys`` that has a non-NaN value."""
    priority = F.create_map(*[x for i, k in enumerate(keys) for x in (F.lit(k), F.lit(i))])
    current = run_metric_latest(metrics.where(F.col("key").isin(list(keys))))
    usable = current.where(~F.isnan("value") & F.col("value").isNotNull())
    return usable.groupBy("run_id").agg(
        F.min_by(F.struct(F.col("value").alias("score"), F.col("key").alias("score_key")), priority[F.col("key")]).alias("s")
    ).select("run_id", "s.score", "s.score_key")


def score_model_versions(versions: DataFrame, metrics: DataFrame, keys: Sequence[str] = SCORE_KEYS) -> DataFrame:
    """Every version with its run's macro-F1 (0 and a null key when the run has none)."""
    scores = run_scores(metrics, keys)
    return versions.join(scores, "run_id", "left").select(
        "name",
        "version",
        "run_id",
        "stage",
        F.coalesce("score", F.lit(0.0)).alias("score"),
        "score_key",
    )


def promote_best(versions: DataFrame, metrics: DataFrame, keys: Sequence[str] = SCORE_KEYS, candidates: DataFrame | None = None) -> DataFrame:
    """The registry after promoting, per name, the best-scoring candidate to Production.

    ``candidates`` (name, version) are by default the latest version of each name and stage.
    """
    if candidates is None:
        candidates = latest_model_versions(versions).select("name", "version")
    scored = score_model_versions(versions, metrics, keys).join(candidates, ["name", "version"], "left_semi")
    winners = scored.groupBy("name").agg(
        F.max_by("version", F.struct("score", "version")).alias("version")
    ).withColumn("promoted", F.lit(True))
    out = versions.join(winners, ["name", "version"], "left")
    promoted = F.coalesce("promoted", F.lit(False))
    return out.select(
        "name",
        "version",
        "run_id",
        F.when(promoted, F.lit("Production")).otherwise(F.col("stage")).alias("stage"),
        "created_at",
        "flavor",
        promoted.alias("promoted"),
    )


def best_epoch_per_run(metrics: DataFrame, key: str = "eval_macro_f1") -> DataFrame:
    """Epoch count, best epoch (earliest on ties) and its value per run, NaN epochs dropped."""
    per_epoch = (
        metrics.where(F.col("key") == key)
        .groupBy("run_id", F.col("step").alias("epoch"))
        .agg(F.max_by("value", "ts").alias("value"))
        .where(~F.isnan("value") & F.col("value").isNotNull())
    )
    return per_epoch.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("epochs"),
        F.max_by(F.struct("epoch", "value"), F.struct("value", -F.col("epoch"))).alias("b"),
    ).select("run_id", "epochs", F.col("b.epoch").alias("best_epoch"), F.col("b.value").alias("best_macro_f1"))


def training_loss_curve(metrics: DataFrame, key: str = "train_loss") -> DataFrame:
    """One loss per (run, step): the latest entry's value, NaN kept."""
    return (
        metrics.where(F.col("key") == key)
        .groupBy("run_id", "step")
        .agg(F.max_by("value", "ts").alias("loss"))
    )
