"""Model jobs: train and evaluate the linear classifier, score requests and reviews, subword encoding."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scoring import length_drift
from ..functions.text import SENTIMENT_INDEX_ORDER, code_points
from ..operators import evaluation, neural
from ..operators import requests as req
from ..operators.classifier import LinearTextModel, fit_linear_classifier, score_texts
from ..session import ensure_utc, work_path
from ..sources.files import write_table
from ..sources.prediction_log import append_new_predictions, prediction_log_rows
from ..sources.service_log import LINE_PATTERN, event_lines, scoring_events
from ..sources.tables import read_table
from .common import added_predictions_path, clean_corpus, materialize, path_exists, prediction_log
from .ingest import stored_profile, stored_training_split, training_split
from .registry import registry_table

LINEAR_MODEL_NAME = "review-sentiment-linear"
REPORT_COLUMNS = ["label", "precision", "recall", "f1", "support"]


def _registry_path(spark, data_dir, table):
    return work_path(spark, data_dir, "registry", table)


def linear_model_path(spark, data_dir, run_id=None):
    return work_path(spark, data_dir, "models", "linear", run_id or "current")


def _report(scored: DataFrame) -> DataFrame:
    report = evaluation.classification_report(scored, "sentiment", "predicted")
    return report.select(*REPORT_COLUMNS)


def log_run(spark: SparkSession, data_dir: str, run_id: str, metrics: list[tuple[str, float, int]]) -> None:
    """Append (key, value, step) entries of a run to the run metrics."""
    rows = [(run_id, k, float(v), int(step)) for k, v, step in metrics]
    spark.createDataFrame(rows, "run_id STRING, key STRING, value DOUBLE, step BIGINT").withColumn(
        "ts", F.current_timestamp()
    ).write.mode("append").parquet(_registry_path(spark, data_dir, "run_metrics"))


def register_versions(spark: SparkSession, data_dir: str, name: str, runs: list[tuple[str, str]]) -> list[int]:
    """Register the (run_id, flavor) pairs as the next versions of a model, in one write; returns their numbers."""
    versions_path = _registry_path(spark, data_dir, "model_versions")
    versions = registry_table(spark, data_dir, "model_versions", ["name", "version"])
    latest = versions.where(F.col("name") == name).agg(F.max("version")).first()[0] or 0
    rows = [(name, latest + i, run_id, "None", flavor) for i, (run_id, flavor) in enumerate(runs, start=1)]
    spark.createDataFrame(rows, "name STRING, version INT, run_id STRING, stage STRING, flavor STRING").withColumn(
        "created_at", F.current_timestamp()
    ).select("name", "version", "run_id", "stage", "created_at", "flavor").coalesce(1).write.mode("append").parquet(versions_path)
    return [r[1] for r in rows]


def register_run(spark: SparkSession, data_dir: str, run_id: str, params: dict, report_rows: list, name: str | None = LINEAR_MODEL_NAME) -> None:
    """Log a linear model's parameters and test metrics, and register it as a new version of ``name``, if any."""
    metrics = [(f"param_{k}", v, 0) for k, v in params.items()]
    for r in report_rows:
        metrics += [(f"{key}_{r['label']}", r[value], 0) for key, value in (("f1_score", "f1"), ("precision", "precision"), ("recall", "recall"))]
    f1s = [r["f1"] for r in report_rows]
    metrics.append(("macro_f1_score", sum(f1s) / len(f1s) if f1s else float("nan"), 0))
    log_run(spark, data_dir, run_id, metrics)
    if name:
        register_versions(spark, data_dir, name, [(run_id, "linear")])


def train_linear(
    spark: SparkSession,
    data_dir: str,
    vocab_size: int = 50000,
    C: float = 1.0,
    max_iter: int = 1000,
    name: str | None = LINEAR_MODEL_NAME,
) -> tuple[str, list[dict]]:
    """Fit the weighted TF-IDF logistic regression on the train split; returns its run and per-class test quality.

    Saves the model with its label list, logs parameters and metrics to the
    run metrics, registers a new version of ``name``, if any, and warns if
    the fit hit its cap.
    """
    split = training_split(spark, data_dir)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    test_labels = {r[0] for r in test.select("sentiment").distinct().collect()}
    train_labels = {r[0] for r in train.select("sentiment").distinct().collect()}
    if test_labels - train_labels:
        raise ValueError(f"test labels unseen in training: {sorted(test_labels - train_labels)}")
    model = fit_linear_classifier(train, vocab_size=vocab_size, C=C, max_iter=max_iter)
    run_id = uuid.uuid4().hex
    model.save(linear_model_path(spark, data_dir, run_id))
    model.save(linear_model_path(spark, data_dir))
    rows = [r.asDict() for r in _report(score_texts(model, test)).orderBy("label").collect()]
    register_run(
        spark,
        data_dir,
        run_id,
        {"C": C, "max_iter": max_iter, "vocab_size": vocab_size, "iterations": model.iterations},
        rows,
        name,
    )
    return run_id, rows


def train_linear_classifier(
    spark: SparkSession, data_dir: str, vocab_size: int = 50000, C: float = 1.0, max_iter: int = 1000
) -> DataFrame:
    """Train and register the linear classifier and report its quality per class on the test split."""
    _, rows = train_linear(spark, data_dir, vocab_size, C, max_iter)
    return spark.createDataFrame(rows, "label STRING, precision DOUBLE, recall DOUBLE, f1 DOUBLE, support BIGINT")


def saved_linear_run(spark: SparkSession, data_dir: str, run_id: str) -> DataFrame:
    """The stored test rows scored by the linear model of a run."""
    model = LinearTextModel.load(spark, linear_model_path(spark, data_dir, run_id))
    return score_texts(model, stored_training_split(spark, data_dir).where(F.col("split") == "test"))


def saved_linear_model(spark: SparkSession, data_dir: str) -> LinearTextModel:
    """The current saved linear model, trained first when none is stored."""
    path = linear_model_path(spark, data_dir)
    if not path_exists(spark, path + "/labels"):
        train_linear_classifier(spark, data_dir)
    return LinearTextModel.load(spark, path)


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the saved linear model and re-evaluate it on the stored test split."""
    model = saved_linear_model(spark, data_dir)
    test = stored_training_split(spark, data_dir).where(F.col("split") == "test")
    return _report(score_texts(model, test))


def choose_scorer(spark: SparkSession, data_dir: str):
    """The model to score with and the name recorded in ``model_used``.

    The version of the linear model that was promoted last is used, recorded
    as ``name/version``.  Without one, or when its files are missing, it is
    the saved linear model, trained first when none is stored, recorded as
    ``linear``.
    """
    log = work_path(spark, data_dir, "registry", "promotions")
    if path_exists(spark, log):
        versions = registry_table(spark, data_dir, "model_versions", ["name", "version"]).select("name", "version", "run_id")
        promoted = spark.read.parquet(log).where(F.col("name") == LINEAR_MODEL_NAME).join(versions, ["name", "version"])
        champion = promoted.orderBy(F.desc("promoted_at")).first()
        path = champion and champion["run_id"] and linear_model_path(spark, data_dir, champion["run_id"])
        if path and path_exists(spark, path + "/labels"):
            return LinearTextModel.load(spark, path), f"{LINEAR_MODEL_NAME}/{champion['version']}"
    return saved_linear_model(spark, data_dir), "linear"


def score_accepted(model: LinearTextModel, model_used: str, accepted: DataFrame, profile: DataFrame) -> DataFrame:
    """Score accepted requests: label, rounded confidence, flag, model used and length drift."""
    mean = profile.select(F.col("text_length_mean").alias("_mean"))
    scored = score_texts(model, accepted.withColumnRenamed("review_text", "text"))
    return scored.crossJoin(F.broadcast(mean)).select(
        "request_id",
        "predicted",
        "confidence",
        "aspect",
        "low_confidence",
        F.lit(model_used).alias("model_used"),
        length_drift(code_points("text"), "_mean", 4).alias("drift"),
    )


def log_scored_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the accepted requests, append those not logged yet to the prediction log and return the whole log.

    Logged rows hold the unrounded confidence and the time they are written.
    An id that the log has is left alone, so running the job again adds nothing.
    """
    ensure_utc(spark)
    checked = req.validate_requests(read_table(spark, data_dir, "score_requests")).where(F.col("accepted"))
    model, _ = choose_scorer(spark, data_dir)
    log = prediction_log(spark, data_dir)
    new = checked.join(log.select(F.col("id").alias("request_id")), "request_id", "left_anti")
    scored = score_texts(model, new.withColumnRenamed("review_text", "text").withColumn("received_at", F.current_timestamp()))
    append_new_predictions(prediction_log_rows(scored), added_predictions_path(spark, data_dir), log)
    return prediction_log(spark, data_dir)


def timed_scores(model: LinearTextModel, accepted: DataFrame) -> DataFrame:
    """Accepted requests with their scores and ``latency_ms``, the time from taking up a request to having its score.

    Both clock readings of a row are taken by the task that scores it; the second one asks for the score first.
    """
    clock = F.expr("CAST(reflect('java.lang.System', 'nanoTime') AS BIGINT)")
    scored = score_texts(model, accepted.withColumnRenamed("review_text", "text").withColumn("_start", clock))
    end = F.when(F.col("score").isNotNull(), clock)
    return scored.withColumn("_end", end).withColumn("latency_ms", (F.col("_end") - F.col("_start")) / 1e6)


def log_scoring_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the accepted requests and write an event for each as a line of the service log.

    A request that can't be scored gives an error event, and the others are scored all the same.  The lines replace
    those of an earlier run; level and message are returned as they were written.
    """
    ensure_utc(spark)
    checked = req.validate_requests(read_table(spark, data_dir, "score_requests"))
    model, _ = choose_scorer(spark, data_dir)
    events = scoring_events(timed_scores(model, checked.where(F.col("accepted"))))
    lines = materialize(spark, event_lines(events, "batch/scoring"), data_dir, "scoring_events")
    return lines.select(
        "request_id", *[F.regexp_extract("line", LINE_PATTERN, i).alias(name) for i, name in ((2, "level"), (3, "message"))]
    )


def batch_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate scoring requests and score every accepted request id once."""
    ensure_utc(spark)
    checked = req.validate_requests(read_table(spark, data_dir, "score_requests"))
    model, used = choose_scorer(spark, data_dir)
    return score_accepted(model, used, checked.where(F.col("accepted")), stored_profile(spark, data_dir))


def score_clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champion-model predictions for every clean review, with agreement against the star rating."""
    model, used = choose_scorer(spark, data_dir)
    clean = clean_corpus(spark, data_dir)
    scored = score_texts(model, clean.select("review_id", "text", F.col("sentiment").alias("rating_sentiment")))
    out = scored.select(
        "review_id",
        "predicted",
        "confidence",
        "low_confidence",
        F.lit(used).alias("model_used"),
        "rating_sentiment",
        (F.col("predicted") == F.col("rating_sentiment")).alias("agrees"),
    )
    path = work_path(spark, data_dir, "scored_reviews")
    write_table(out, path)
    return spark.read.parquet(path)


def subword_vocabulary(spark: SparkSession, data_dir: str) -> dict:
    # the subword vocabulary is a bounded lookup table (tens of thousands of tokens at most)
    return {r[0]: int(r[1]) for r in read_table(spark, data_dir, "wordpiece_vocab").select("token", "token_id").collect()}


def wordpiece_encode_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subword ids and attention masks of every clean review, padded to the longest row."""
    clean = clean_corpus(spark, data_dir)
    index = F.create_map(*[x for i, lab in enumerate(SENTIMENT_INDEX_ORDER) for x in (F.lit(lab), F.lit(i))])
    encoded = neural.encode_subwords(
        clean.select("review_id", "text", index[F.col("sentiment")].alias("label")), subword_vocabulary(spark, data_dir)
    )
    return encoded.select("review_id", "input_ids", "attention_mask", "label")


def train_embedding_head(spark: SparkSession, data_dir: str, seed: int = 42, max_iter: int = 200) -> DataFrame:
    """Train a two-layer perceptron head on frozen encoder vectors; report per-class held-out quality.

    Rows are split 80/20 per class with the seeded stratified split; the head
    has one hidden layer as wide as the input and a softmax output.
    """
    from pyspark.ml.classification import MultilayerPerceptronClassifier
    from pyspark.ml.functions import array_to_vector

    from ..operators.sampling import stratified_split

    vectors = read_table(spark, data_dir, "embeddings").where(F.col("embedding").isNotNull() & F.col("label").isNotNull())
    dims = vectors.agg(F.max(F.size("embedding")).alias("d"), F.max("label").alias("k")).first()
    d, k = int(dims["d"]), int(dims["k"]) + 1
    other = vectors.where(F.size("embedding") != d).count()
    if other:
        raise ValueError(f"{other} vectors have fewer than {d} dimensions")
    data = vectors.select(
        "vec_id", array_to_vector("embedding").alias("features"), F.col("label").cast("double").alias("label")
    )
    split = stratified_split(data, "vec_id", "label", 0.2, seed).persist()
    head = MultilayerPerceptronClassifier(layers=[d, d, k], maxIter=max_iter, seed=seed, blockSize=128)
    model = head.fit(split.where(F.col("split") == "train"))
    model.write().overwrite().save(work_path(spark, data_dir, "models", "embedding_head"))
    scored = model.transform(split.where(F.col("split") == "test")).select(
        F.col("label").cast("int").cast("string").alias("truth"),
        F.col("prediction").cast("int").cast("string").alias("predicted"),
    )
    report = evaluation.classification_report(scored, "truth", "predicted").select(*REPORT_COLUMNS)
    return report
