"""Log, access-log and registry reports compared with their reference SQL run in DuckDB."""

import math

import duckdb
from pyspark.sql import functions as F
import pytest

from reviewlens.plans import features, ingest, oracles, products, registry, reports

TABLES = ("review_lines", "prediction_log", "http_access", "model_versions", "run_metrics", "score_requests", "service_log")

QUERIES = {
    "review_ingest": ingest.review_ingest,
    "export_clean_csv": ingest.export_clean_csv,
    "corpus_aspect_sentiment": ingest.corpus_aspect_sentiment,
    "clean_rating_counts": ingest.clean_rating_counts,
    "prediction_counts": reports.prediction_counts,
    "low_confidence_count": reports.low_confidence_count,
    "confidence_histogram": reports.confidence_histogram,
    "log_confusion_matrix": reports.log_confusion_matrix,
    "log_classification_report": reports.log_classification_report,
    "log_macro_f1": reports.log_macro_f1,
    "daily_prediction_counts": reports.daily_prediction_counts,
    "low_confidence_queue": reports.low_confidence_queue,
    "sentiment_counts": reports.sentiment_counts,
    "aspect_sentiment_matrix": reports.aspect_sentiment_matrix,
    "recent_predictions": reports.recent_predictions,
    "request_metrics": reports.request_metrics,
    "latest_model_versions": registry.latest_model_versions,
    "run_metric_latest": registry.run_metric_latest,
    "training_loss_curve": registry.training_loss_curve,
    "best_epoch_per_run": registry.best_epoch_per_run,
    "score_model_versions": registry.score_model_versions,
    "promote_best_model": registry.promote_best_model,
    "validate_requests": reports.validate_requests,
    "service_log_events": reports.service_log_events,
    "predict_error_summary": reports.predict_error_summary,
    "latency_histogram": reports.latency_histogram,
    "stage_row_counts": ingest.stage_row_counts,
    "request_length_drift": reports.request_length_drift,
    "daily_length_drift": reports.daily_length_drift,
    "aspect_sentiment_daily": products.aspect_sentiment_daily,
    "product_sentiment_summary": products.product_sentiment_summary,
    "conflicting_duplicates": ingest.conflicting_duplicates,
    "reject_review_lines": ingest.reject_review_lines,
    "review_term_counts": features.review_term_counts,
    "ngram_vocabulary": features.ngram_vocabulary,
    "daily_labelled_accuracy": reports.daily_labelled_accuracy,
    "write_prediction_log_by_date": reports.write_prediction_log_by_date,
    "parse_review_lines": ingest.parse_review_lines,
    "review_tfidf": features.review_tfidf,
    "recent_preview": reports.recent_preview,
    "corpus_profile": ingest.corpus_profile,
    "late_review_report": products.late_review_report,
    "product_aspect_trend": products.product_aspect_trend,
    "product_complaint_terms": products.product_complaint_terms,
    "daily_distribution_drift": products.daily_distribution_drift,
}


def _norm(v):
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _duck(path, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}/{t}.parquet'")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, name, which):
    path = f"{data_root}/{which}"
    got = sorted(tuple(_norm(v) for v in r) for r in QUERIES[name](spark, path).collect())
    want = sorted(tuple(_norm(v) for v in r) for r in _duck(path, oracles.ORACLES[name]))
    assert got == want


def test_truth_example_scores(spark):
    from reviewlens.operators.evaluation import classification_report, overall_scores

    df = spark.createDataFrame(list(zip("001222", "022220")), "t STRING, p STRING")
    f1 = {r["label"]: r["f1"] for r in classification_report(df, "t", "p").collect()}
    assert f1["0"] == pytest.approx(0.5) and f1["1"] == 0 and f1["2"] == pytest.approx(0.571429, abs=1e-6)
    assert overall_scores(df, "t", "p").first()["macro_f1"] == pytest.approx(0.357143, abs=1e-6)
    empty = overall_scores(df.limit(0), "t", "p").first()
    assert empty["labelled"] == 0 and empty["macro_f1"] is None and empty["accuracy"] is None


def test_product_summary_matches_single_process_rules(spark, data_root):
    import json

    import brute
    from reviewlens.plans import products

    path = f"{data_root}/sf0.01"
    lines = duckdb.connect().execute(f"SELECT line_id, line FROM '{path}/review_lines.parquet'").fetchall()
    clean, _ = brute.classify([(a, b) for a, b in lines if b is not None])
    by_line = dict(lines)
    want = {}
    for rid, (_, rating, sentiment, _, _) in clean.items():
        doc = json.loads(by_line[rid])
        asin = doc.get("asin") if isinstance(doc.get("asin"), str) else None
        w = want.setdefault(asin, {"n": 0, "sum": 0, "positive": 0, "neutral": 0, "negative": 0})
        w["n"] += 1
        w["sum"] += rating
        w[sentiment] += 1
    got = {r.asin: r for r in products.product_sentiment_summary(spark, path).collect()}
    assert got.keys() == want.keys()
    for asin, w in want.items():
        r = got[asin]
        assert (r.reviews, r.positive, r.neutral, r.negative) == (w["n"], w["positive"], w["neutral"], w["negative"])
        assert r.mean_rating == pytest.approx(w["sum"] / w["n"])


def test_aspect_sentiment_daily_totals(spark, data_root):
    from reviewlens.plans import products

    path = f"{data_root}/sf0.01"
    daily = products.aspect_sentiment_daily(spark, path)
    total = daily.agg(*[F.sum(c) for c in ("positive", "neutral", "negative")]).first()
    want = _duck(
        path,
        "SELECT count(*) FILTER (WHERE predicted='positive'), count(*) FILTER (WHERE predicted='neutral'), "
        "count(*) FILTER (WHERE predicted='negative') FROM prediction_log "
        "WHERE aspect IN ('price','quality','delivery','service','general')",
    )[0]
    assert tuple(total) == want
    assert daily.count() == 5 * daily.select("log_date").distinct().count()


def test_full_ranking_matches_window(spark, sf001):
    from pyspark.sql.window import Window

    from reviewlens.operators import logs

    log = spark.read.parquet(f"{sf001}/prediction_log.parquet")
    got = {r.id: r["rank"] for r in logs.ranked_in_order(log, logs.newest_first(), partitions=5).collect()}
    want = {r.id: r.rk for r in log.select("id", F.row_number().over(Window.orderBy(*logs.newest_first())).alias("rk")).collect()}
    assert got == want
    assert reports.recent_predictions(spark, sf001, limit=-1).count() == log.count()
