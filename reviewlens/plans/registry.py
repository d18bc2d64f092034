"""Registry jobs: latest versions, current run metrics, version scores and promotion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import registry as reg
from ..session import work_path
from ..sources.files import write_table
from ..sources.tables import read_table
from .common import cut_lineage, path_exists


def latest_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest version of each model in each stage."""
    return reg.latest_model_versions(read_table(spark, data_dir, "model_versions"))


def run_metric_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current value of every metric of every run."""
    return reg.run_metric_latest(read_table(spark, data_dir, "run_metrics"))


def score_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered version scored by its run's macro-F1."""
    return reg.score_model_versions(
        read_table(spark, data_dir, "model_versions"), read_table(spark, data_dir, "run_metrics")
    )


def registry_table(spark: SparkSession, data_dir: str, table: str, keys: list[str]) -> DataFrame:
    """A landed registry table and the rows that training jobs have added to the stored one."""
    landed = read_table(spark, data_dir, table)
    path = work_path(spark, data_dir, "registry", table)
    if not path_exists(spark, path):
        return landed
    return landed.unionByName(spark.read.parquet(path).join(landed, keys, "left_anti").select(*landed.columns))


def latest_versions_of(spark: SparkSession, data_dir: str, name: str) -> list[int]:
    """The versions of one model that are the latest of their stage."""
    versions = registry_table(spark, data_dir, "model_versions", ["name", "version"]).where(F.col("name") == name)
    return [r.version for r in reg.latest_model_versions(versions).select("version").collect()]


def promote_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote each model's best latest-per-stage version to Production and store the registry.

    The registry is rewritten whole, merged on (name, version): it is a
    small, fixed-size table, and the new state is staged first so the table
    is never read and overwritten in one step.  Promotions are appended to a
    log, one row per name; versions promoted earlier stay in Production.
    Versions that training jobs registered compete with the landed ones and
    stay in the registry.
    """
    return promote_candidates(spark, data_dir)


def promote_candidates(spark: SparkSession, data_dir: str, candidates: DataFrame | None = None) -> DataFrame:
    """Promote the best of ``candidates`` (see ``promote_best``) per name, store the registry and return it."""
    promoted = reg.promote_best(
        registry_table(spark, data_dir, "model_versions", ["name", "version"]),
        registry_table(spark, data_dir, "run_metrics", ["run_id"]),
        candidates=candidates,
    )
    log = work_path(spark, data_dir, "registry", "promotions")
    if path_exists(spark, log):
        earlier = spark.read.parquet(log).select("name", "version").distinct().withColumn("_earlier", F.lit(True))
        stage = F.when(F.col("_earlier"), F.lit("Production")).otherwise(F.col("stage"))
        promoted = promoted.join(earlier, ["name", "version"], "left").select(
            *[stage.alias(c) if c == "stage" else F.col(c) for c in promoted.columns]
        )
    staged = cut_lineage(spark, promoted)
    write_table(staged.drop("promoted"), work_path(spark, data_dir, "registry", "model_versions"))
    staged.where(F.col("promoted")).select("name", "version", F.current_timestamp().alias("promoted_at")).write.mode(
        "append"
    ).parquet(log)
    return staged


def best_epoch_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best evaluation epoch per transformer run by held-out macro-F1."""
    return reg.best_epoch_per_run(read_table(spark, data_dir, "run_metrics"))


def training_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training loss per run and step, from the latest entry of each step."""
    return reg.training_loss_curve(read_table(spark, data_dir, "run_metrics"))


# Reference SQL (DuckDB dialect) for the registry reports whose answer is unique.

LATEST_MODEL_VERSIONS_SQL = """
SELECT name, stage, version, run_id, timezone('UTC', created_at) AS created_at
FROM (SELECT *, row_number() OVER (PARTITION BY name, stage ORDER BY version DESC) AS rn FROM model_versions)
WHERE rn = 1
"""

RUN_METRIC_LATEST_SQL = """
SELECT run_id, key, value, step, timezone('UTC', ts) AS ts
FROM (SELECT *, row_number() OVER (PARTITION BY run_id, key ORDER BY step DESC, ts DESC) AS rn FROM run_metrics)
WHERE rn = 1
"""

TRAINING_LOSS_CURVE_SQL = """
SELECT run_id, step, value AS loss
FROM (SELECT *, row_number() OVER (PARTITION BY run_id, step ORDER BY ts DESC) AS rn
      FROM run_metrics WHERE key = 'train_loss')
WHERE rn = 1
"""

BEST_EPOCH_PER_RUN_SQL = """
WITH e AS (
  SELECT run_id, step AS epoch, value
  FROM (SELECT *, row_number() OVER (PARTITION BY run_id, step ORDER BY ts DESC) AS rn
        FROM run_metrics WHERE key = 'eval_macro_f1')
  WHERE rn = 1 AND NOT isnan(value)),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY value DESC, epoch ASC) AS rk,
             count(*) OVER (PARTITION BY run_id) AS epochs FROM e)
SELECT run_id, epochs, epoch AS best_epoch, value AS best_macro_f1 FROM r WHERE rk = 1
"""

SCORE_MODEL_VERSIONS_SQL = (
    "WITH cur AS ("
    + RUN_METRIC_LATEST_SQL
    + """),
s AS (
  SELECT run_id, value AS score, key AS score_key,
         row_number() OVER (PARTITION BY run_id ORDER BY
           CASE key WHEN 'test_macro_f1' THEN 0 WHEN 'macro_f1' THEN 1 ELSE 2 END) AS rn
  FROM cur WHERE key IN ('test_macro_f1', 'macro_f1', 'macro_f1_score') AND NOT isnan(value))
SELECT v.name, v.version, v.run_id, v.stage, coalesce(s.score, 0.0) AS score, s.score_key
FROM model_versions v LEFT JOIN s ON v.run_id = s.run_id AND s.rn = 1
"""
)

PROMOTE_BEST_MODEL_SQL = (
    "WITH scored AS ("
    + SCORE_MODEL_VERSIONS_SQL
    + "), latest AS ("
    + LATEST_MODEL_VERSIONS_SQL
    + """),
cand AS (SELECT s.name, s.version, s.score FROM scored s JOIN latest l ON s.name = l.name AND s.version = l.version),
win AS (SELECT name, version FROM (
          SELECT name, version, row_number() OVER (PARTITION BY name ORDER BY score DESC, version DESC) AS rn FROM cand)
        WHERE rn = 1)
SELECT v.name, v.version, v.run_id,
       CASE WHEN w.version IS NOT NULL THEN 'Production' ELSE v.stage END AS stage,
       timezone('UTC', v.created_at) AS created_at, v.flavor, w.version IS NOT NULL AS promoted
FROM model_versions v LEFT JOIN win w ON v.name = w.name AND v.version = w.version
"""
)
