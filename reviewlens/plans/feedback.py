"""Jobs that learn from the predictions people have labelled: calibrated confidences and retraining."""

from __future__ import annotations

import uuid

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import SENTIMENTS, strip_text
from ..operators import evaluation
from ..operators.classifier import fit_linear_classifier, score_texts
from ..operators.logs import newest_first, ranked_in_order
from ..session import work_path
from . import models
from .common import cut_lineage, prediction_log
from .ingest import stored_training_split


def fit_calibration(log: DataFrame):
    """The non-decreasing function of confidence closest to how often labelled predictions are right; None without labels.

    Equal confidences are combined first.  What reaches the driver is the steps of the function, not the labelled rows.
    """
    right = (F.col("predicted") == F.col("ground_truth")).cast("double")
    points = log.where(F.col("ground_truth").isNotNull()).groupBy("confidence").agg(
        F.avg(right).alias("right"), F.count(F.lit(1)).cast("double").alias("rows")
    )
    points = points.persist()
    try:
        if points.isEmpty():
            return None
        steps = IsotonicRegression(featuresCol="confidence", labelCol="right", weightCol="rows", predictionCol="calibrated")
        return steps.fit(points)
    finally:
        points.unpersist()


def calibrate(log: DataFrame, calibration) -> DataFrame:
    """id, predicted and confidence of logged predictions with the calibrated confidence, null without a calibration."""
    rows = log.select("id", "predicted", "confidence")
    if calibration is None:
        return rows.withColumn("calibrated", F.lit(None).cast("double"))
    return calibration.transform(rows)


def calibrate_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged prediction with a confidence that tells how often such predictions are right; stores the calibration."""
    log = prediction_log(spark, data_dir)
    calibration = fit_calibration(log)
    if calibration is not None:
        calibration.write().overwrite().save(work_path(spark, data_dir, "models", "confidence_calibration"))
    return calibrate(log, calibration)


def feedback_split(log: DataFrame, test_share: int = 5) -> tuple[DataFrame, DataFrame]:
    """Labelled predictions as (feedback, test) rows of review_id, text and sentiment; the newest 1/``test_share`` are the test."""
    labelled = log.where(F.col("ground_truth").isin(*SENTIMENTS))
    tested = -(-labelled.count() // test_share)
    ranked = ranked_in_order(labelled, newest_first())
    rows = ranked.select(
        F.concat(F.lit("log-"), F.col("id")).alias("review_id"),
        F.col("review_text").alias("text"),
        F.col("ground_truth").alias("sentiment"),
        (F.col("rank") <= tested).alias("tested"),
    )
    return rows.where(~F.col("tested")).drop("tested"), rows.where("tested").drop("tested")


def retrain_with_feedback(
    spark: SparkSession, data_dir: str, vocab_size: int = 50000, C: float = 1.0, max_iter: int = 1000
) -> DataFrame:
    """Train the linear classifier without and with the labelled predictions, and compare both on the newest of these.

    Texts of the test rows are left out of both training sets.  Both models are saved and their runs logged; the one
    trained with feedback is registered as a new version.
    """
    feedback, test = (cut_lineage(spark, part) for part in feedback_split(prediction_log(spark, data_dir)))
    seen = test.select(strip_text("text").alias("_text")).distinct()

    def unseen(rows: DataFrame) -> DataFrame:
        return rows.join(seen, strip_text(rows["text"]) == seen["_text"], "left_anti")

    split = stored_training_split(spark, data_dir).where(F.col("split") == "train")
    corpus = unseen(split.select(F.col("review_id").cast("string").alias("review_id"), "text", "sentiment"))
    feedback = unseen(feedback)
    sets = [("corpus", corpus, 0, None), ("corpus_and_feedback", corpus.unionByName(feedback), feedback.count(), models.LINEAR_MODEL_NAME)]
    tested = test.count()
    results = []
    for training_data, train, feedback_rows, name in sets:
        model = fit_linear_classifier(train, vocab_size=vocab_size, C=C, max_iter=max_iter)
        run_id = uuid.uuid4().hex
        model.save(models.linear_model_path(spark, data_dir, run_id))
        scored = cut_lineage(spark, score_texts(model, test).select("sentiment", "predicted"))
        params = {"C": C, "max_iter": max_iter, "vocab_size": vocab_size, "iterations": model.iterations, "feedback_rows": feedback_rows}
        report = evaluation.report_rows(evaluation.classification_report(scored, "sentiment", "predicted")).collect()
        models.register_run(spark, data_dir, run_id, params, report, name)
        quality = evaluation.overall_scores(scored, "sentiment", "predicted").first()
        results.append((training_data, feedback_rows, tested, quality["accuracy"], quality["macro_f1"]))
    return spark.createDataFrame(
        results, "training_data STRING, feedback_rows BIGINT, test_rows BIGINT, accuracy DOUBLE, macro_f1 DOUBLE"
    )
