"""Model jobs without reference SQL: held-out quality laws, shapes and coverage."""

import pytest
from pyspark.sql import functions as F

from reviewlens.plans import ingest, models
from reviewlens.plans.common import clean_corpus


def test_linear_classifier_beats_majority_baseline(spark, sf001, isolated_dir):
    data = isolated_dir(sf001)
    report = models.train_linear_classifier(spark, data, vocab_size=2000).collect()
    support = {r.label: r.support for r in report}
    assert set(support) == {"negative", "neutral", "positive"}
    majority = max(support, key=support.get)
    total = sum(support.values())
    baseline = (2 * support[majority] / (support[majority] + total)) / len(support)
    assert sum(r.f1 for r in report) / len(report) >= baseline
    test_rows = ingest.stored_training_split(spark, data).where("split = 'test'").count()
    assert total == test_rows


def test_scored_corpus_and_requests_cover_every_row(spark, sf0001, isolated_dir):
    data = isolated_dir(sf0001)
    scored = models.score_clean_reviews(spark, data)
    clean = clean_corpus(spark, data)
    assert scored.count() == clean.count() == scored.select("review_id").distinct().count()
    assert scored.where(F.col("agrees") != (F.col("predicted") == F.col("rating_sentiment"))).count() == 0
    assert scored.where((F.col("confidence") < 1 / 3 - 1e-3) | (F.col("confidence") > 1)).count() == 0
    requests = models.batch_score_requests(spark, data)
    from reviewlens.functions.text import is_blank

    accepted = spark.read.parquet(f"{sf0001}/score_requests.parquet").where(
        F.col("review_text").isNotNull() & ~is_blank("review_text")
    )
    assert requests.count() == accepted.select("request_id").distinct().count()


def test_embedding_head_report(spark, sf0001):
    report = models.train_embedding_head(spark, sf0001, max_iter=20).collect()
    vectors = spark.read.parquet(f"{sf0001}/embeddings.parquet")
    classes = vectors.select("label").distinct().count()
    assert len({r.label for r in report}) >= classes - 1
    assert sum(r.support for r in report) == pytest.approx(0.2 * vectors.count(), abs=classes)


def test_sample_of_real_table(spark, sf0001):
    a = ingest.sample_clean_reviews(spark, sf0001, n=50)
    b = ingest.sample_clean_reviews(spark, sf0001, n=50)
    rows = a.collect()
    assert len(rows) == 50 and sorted(map(tuple, rows)) == sorted(map(tuple, b.collect()))
    assert a.exceptAll(clean_corpus(spark, sf0001)).count() == 0


def test_promotion_keeps_registered_versions(spark, sf0001, isolated_dir):
    from reviewlens.plans import models, registry
    from reviewlens.session import work_path

    data = isolated_dir(sf0001)
    models.register_run(spark, data, "made-up-run", {}, [{"label": "positive", "f1": 1.0, "precision": 0.9, "recall": 0.9}])
    landed = spark.read.parquet(f"{data}/model_versions.parquet").count()
    for _ in range(2):
        assert registry.promote_best_model(spark, data).count() == landed + 1
        stored = spark.read.parquet(work_path(spark, data, "registry", "model_versions"))
        assert [r.stage for r in stored.where("run_id = 'made-up-run'").collect()] == ["Production"]


def test_scoring_uses_the_promoted_model_while_its_files_exist(spark, sf0001, isolated_dir):
    from reviewlens.plans import registry
    from reviewlens.session import work_path

    data = isolated_dir(sf0001)
    models.train_linear_classifier(spark, data, vocab_size=200, max_iter=5)
    assert models.choose_scorer(spark, data)[1] == "linear"
    trained = spark.read.parquet(work_path(spark, data, "registry", "model_versions")).first()
    # made-up scores, the second for a run that saved no files
    for run_id, used in ((trained.run_id, f"{trained.name}/{trained.version + 1}"), ("made-up-run", "linear")):
        models.register_run(spark, data, run_id, {}, [{"label": "positive", "f1": 1.0, "precision": 0.9, "recall": 0.9}])
        registry.promote_best_model(spark, data)
        assert models.choose_scorer(spark, data)[1] == used


def test_earlier_promotions_stay(spark, sf0001, isolated_dir):
    from reviewlens.plans import registry

    data = isolated_dir(sf0001)
    perfect = [{"label": "positive", "f1": 1.0, "precision": 1.0, "recall": 1.0}]
    won = []
    for run in ("made-up-run-1", "made-up-run-2"):
        models.register_run(spark, data, run, {}, perfect)
        rows = registry.promote_best_model(spark, data).where(F.col("name") == models.LINEAR_MODEL_NAME).collect()
        won += [r.version for r in rows if r.promoted]
        assert [r.run_id for r in rows if r.promoted] == [run]
        assert set(won) <= {r.version for r in rows if r.stage == "Production"}
    assert len(set(won)) == 2


def test_scored_requests_join_the_log_once(spark, sf0001, isolated_dir):
    from reviewlens.plans import reports

    data = isolated_dir(sf0001)
    landed = spark.read.parquet(f"{sf0001}/prediction_log.parquet")
    low = reports.low_confidence_count(spark, data).first()[0]
    log = models.log_scored_requests(spark, data)
    want = {r.request_id: r for r in models.batch_score_requests(spark, data).collect()}
    added = {r.id: r for r in log.join(landed, "id", "left_anti").collect()}
    assert log.exceptAll(landed.select(log.columns)).count() == len(added) == len(want) and added.keys() == want.keys()
    assert all(round(r.confidence, 3) == pytest.approx(want[i].confidence, abs=1.1e-3) and r.predicted == want[i].predicted for i, r in added.items())
    assert all(len(r.review_text) == min(500, r.text_length) and r.ground_truth is None for r in added.values())
    assert models.log_scored_requests(spark, data).count() == log.count()
    # reports read the added rows, with their unrounded confidence
    assert reports.low_confidence_count(spark, data).first()[0] == low + sum(r.confidence < 0.6 for r in added.values())
