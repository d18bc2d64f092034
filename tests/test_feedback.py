"""Jobs that use labelled predictions, scoring events, and the words of complaints."""

import json
import random

import pytest
from pyspark.sql import functions as F

from reviewlens.plans import feedback, models, products
from reviewlens.sources import service_log
from reviewlens.sources.prediction_log import LOG_COLUMNS

LABELLED = "id long, predicted string, confidence double, ground_truth string"


def isotonic(points):
    """Least-squares non-decreasing fit of (x, y) pairs by its min-max formula, as {x: value}."""
    xs = sorted({x for x, _ in points})
    groups = [[y for x, y in points if x == want] for want in xs]

    def mean(i, k):
        ys = [y for g in groups[i : k + 1] for y in g]
        return sum(ys) / len(ys)

    n = len(xs)
    return {xs[j]: max(min(mean(i, k) for k in range(j, n)) for i in range(j + 1)) for j in range(n)}


def test_calibration_matches_min_max_formula(spark):
    rng = random.Random(5)
    rows = []
    for i in range(120):  # made-up predictions; confidences repeat
        conf = rng.randint(34, 100) / 100
        truth = None if i % 4 == 0 else "positive" if rng.random() < conf else "neutral"
        rows.append((i, "positive", conf, truth))
    log = spark.createDataFrame(rows, LABELLED)
    got = {r.id: r for r in feedback.calibrate(log, feedback.fit_calibration(log)).collect()}
    points = [(c, float(t == "positive")) for _, _, c, t in rows if t]
    want = isotonic(points)
    assert len(got) == len(rows)
    for i, _, conf, truth in rows:
        assert got[i].confidence == conf
        if conf in want:
            assert got[i].calibrated == pytest.approx(want[conf])
    labelled = [got[i].calibrated for i, _, _, t in rows if t]
    assert sum(labelled) / len(labelled) == pytest.approx(sum(y for _, y in points) / len(points))


def test_calibration_between_and_beyond_labelled_confidences(spark):
    rows = [(1, "a", 0.5, "a"), (2, "a", 0.6, "b"), (3, "a", 0.7, "a"), (4, "a", 0.65, None), (5, "a", 0.4, None), (6, "a", 1.0, None)]
    log = spark.createDataFrame(rows, LABELLED)
    got = {r.id: r.calibrated for r in feedback.calibrate(log, feedback.fit_calibration(log)).collect()}
    assert got == pytest.approx({1: 0.5, 2: 0.5, 3: 1.0, 4: 0.75, 5: 0.5, 6: 1.0})
    bare = log.where("ground_truth IS NULL")
    assert {r.calibrated for r in feedback.calibrate(bare, feedback.fit_calibration(bare)).collect()} == {None}


def test_newest_fifth_of_the_labels_is_the_test(spark, sf0001):
    log = spark.read.parquet(f"{sf0001}/prediction_log.parquet").select(*LOG_COLUMNS)
    train, test = feedback.feedback_split(log)
    labelled = sorted((r.timestamp, r.id) for r in log.where("ground_truth IS NOT NULL").collect())
    newest = labelled[len(labelled) - -(-len(labelled) // 5) :]
    assert {r.review_id for r in test.collect()} == {f"log-{i}" for _, i in newest}
    assert train.count() == len(labelled) - len(newest)
    assert [part.count() for part in feedback.feedback_split(log.limit(0))] == [0, 0]


def test_retraining_with_feedback_reports_both_classifiers(spark, sf0001, isolated_dir):
    from reviewlens.plans.registry import registry_table

    data = isolated_dir(sf0001)
    rows = {r.training_data: r for r in feedback.retrain_with_feedback(spark, data, vocab_size=300, max_iter=20).collect()}
    assert set(rows) == {"corpus", "corpus_and_feedback"}
    assert rows["corpus"].feedback_rows == 0 < rows["corpus_and_feedback"].feedback_rows
    assert rows["corpus"].test_rows == rows["corpus_and_feedback"].test_rows > 0
    assert all(0 <= r.accuracy <= 1 and 0 <= r.macro_f1 <= 1 for r in rows.values())
    versions = registry_table(spark, data, "model_versions", ["name", "version"]).where(F.col("name") == models.LINEAR_MODEL_NAME)
    landed = spark.read.parquet(f"{data}/model_versions.parquet").where(F.col("name") == models.LINEAR_MODEL_NAME)
    assert versions.count() == landed.count() + 1


def test_a_failing_request_gives_an_error_event(spark):
    error = 'made-up "failure"\nin line 2: größer }'
    rows = [(1, "positive", 0.91234, 1.26, None), (2, None, None, None, error), (3, "neutral", float("nan"), 2.0, None)]
    scored = spark.createDataFrame(rows, "request_id long, predicted string, score double, latency_ms double, error string")
    lines = service_log.event_lines(service_log.scoring_events(scored), "made-up")
    assert lines.select("log_file", "line_no").distinct().count() == 3
    read = service_log.service_log_events(lines)
    got = {r.request_id: r for r in lines.join(read, ["log_file", "line_no"]).collect()}
    assert all(r.well_formed and r.time is not None for r in got.values())
    assert (got[1].level, got[1].event, got[1].label, got[1].confidence, got[1].latency_ms) == ("INFO", "predict", "positive", 0.912, 1.3)
    assert (got[2].level, got[2].event, got[2].error, got[2].label) == ("ERROR", "predict_error", error, None)
    assert (got[3].level, got[3].event) == ("ERROR", "predict_error")


def test_scoring_events_agree_with_batch_scores(spark, sf0001, isolated_dir):
    data = isolated_dir(sf0001)
    models.train_linear_classifier(spark, data, vocab_size=300, max_iter=20)
    want = {r.request_id: (r.predicted, r.confidence) for r in models.batch_score_requests(spark, data).collect()}
    events = {r.request_id: (r.level, json.loads(r.message)) for r in models.log_scoring_events(spark, data).collect()}
    assert {i: (e["label"], e["confidence"]) for i, (_, e) in events.items()} == want
    assert {(level, e["event"]) for level, e in events.values()} == {("INFO", "predict")}
    times = [e["latency_ms"] for _, e in events.values()]
    assert min(times) >= 0 and max(times) > 0


def test_complaint_terms_by_hand(spark):
    # made-up reviews: "hinge" in 3 of 4 negative reviews and 1 of 6 others, "fine" only in others
    texts = [("negative", "hinge hinge")] * 3 + [("negative", "")] + [("positive", "hinge")] + [("neutral", "fine")] * 5
    rows = [("A", s, t) for s, t in texts] + [("only good", "positive", "hinge")]
    got = {r.term: r for r in products.complaint_terms(spark.createDataFrame(rows, "asin string, sentiment string, text string")).collect()}
    assert (got["hinge"].negative, got["hinge"].other, got["hinge"].score) == (3, 1, 3.554818)
    assert set(got) == {"hinge", "hinge hinge"} and {r.asin for r in got.values()} == {"A"}
    assert sorted(r["rank"] for r in got.values()) == [1, 2]
