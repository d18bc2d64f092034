"""Index of the reference SQL that states what a query returns, by query name."""

from . import ingest, products, registry, reports

ORACLES = {
    "review_ingest": ingest.CLEAN_REVIEWS_SQL,
    "export_clean_csv": ingest.CLEAN_REVIEWS_SQL,
    "corpus_aspect_sentiment": ingest.CORPUS_ASPECT_SENTIMENT_SQL,
    "clean_rating_counts": ingest.CLEAN_RATING_COUNTS_SQL,
    "prediction_counts": reports.PREDICTION_COUNTS_SQL,
    "low_confidence_count": reports.LOW_CONFIDENCE_COUNT_SQL,
    "confidence_histogram": reports.CONFIDENCE_HISTOGRAM_SQL,
    "log_confusion_matrix": reports.LOG_CONFUSION_MATRIX_SQL,
    "log_classification_report": reports.LOG_CLASSIFICATION_REPORT_SQL,
    "log_macro_f1": reports.LOG_MACRO_F1_SQL,
    "daily_prediction_counts": reports.DAILY_PREDICTION_COUNTS_SQL,
    "low_confidence_queue": reports.LOW_CONFIDENCE_QUEUE_SQL,
    "sentiment_counts": reports.SENTIMENT_COUNTS_SQL,
    "aspect_sentiment_matrix": reports.ASPECT_SENTIMENT_MATRIX_SQL,
    "recent_predictions": reports.RECENT_PREDICTIONS_SQL,
    "request_metrics": reports.REQUEST_METRICS_SQL,
    "latest_model_versions": registry.LATEST_MODEL_VERSIONS_SQL,
    "run_metric_latest": registry.RUN_METRIC_LATEST_SQL,
    "training_loss_curve": registry.TRAINING_LOSS_CURVE_SQL,
    "best_epoch_per_run": registry.BEST_EPOCH_PER_RUN_SQL,
    "score_model_versions": registry.SCORE_MODEL_VERSIONS_SQL,
    "promote_best_model": registry.PROMOTE_BEST_MODEL_SQL,
    "validate_requests": reports.VALIDATE_REQUESTS_SQL,
    "service_log_events": reports.SERVICE_LOG_EVENTS_SQL,
    "predict_error_summary": reports.PREDICT_ERROR_SUMMARY_SQL,
    "latency_histogram": reports.LATENCY_HISTOGRAM_SQL,
    "stage_row_counts": ingest.STAGE_ROW_COUNTS_SQL,
    "request_length_drift": reports.REQUEST_LENGTH_DRIFT_SQL,
    "daily_length_drift": reports.DAILY_LENGTH_DRIFT_SQL,
    "aspect_sentiment_daily": products.ASPECT_SENTIMENT_DAILY_SQL,
    "product_sentiment_summary": products.PRODUCT_SENTIMENT_SUMMARY_SQL,
    "conflicting_duplicates": ingest.CONFLICTING_DUPLICATES_SQL,
    "reject_review_lines": ingest.REJECT_REVIEW_LINES_SQL,
    "review_term_counts": ingest.REVIEW_TERM_COUNTS_SQL,
    "ngram_vocabulary": ingest.NGRAM_VOCABULARY_SQL,
    "daily_labelled_accuracy": reports.DAILY_LABELLED_ACCURACY_SQL,
    "write_prediction_log_by_date": reports.WRITE_PREDICTION_LOG_BY_DATE_SQL,
    "parse_review_lines": ingest.PARSE_REVIEW_LINES_SQL,
    "review_tfidf": ingest.REVIEW_TFIDF_SQL,
    "recent_preview": reports.RECENT_PREVIEW_SQL,
    "corpus_profile": ingest.CORPUS_PROFILE_SQL,
    "late_review_report": products.LATE_REVIEW_REPORT_SQL,
    "product_aspect_trend": products.PRODUCT_ASPECT_TREND_SQL,
    "product_complaint_terms": products.PRODUCT_COMPLAINT_TERMS_SQL,
    "daily_distribution_drift": products.DAILY_DISTRIBUTION_DRIFT_SQL,
}
