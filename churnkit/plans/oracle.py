"""Reference SQL for DuckDB, by job name, gathered from the job modules.

Each statement reads the project's tables as views under their own names and
states what the job of the same name returns.
"""

from churnkit.plans import (drift_jobs, evaluation, explain_jobs, model_health, monitoring_jobs, search_log,
                            service_health, training_table)

REFERENCE_SQL = {
    "load_training_table": training_table.TRAINING_ROWS_SQL,
    "validate_snapshots": training_table.VALIDATE_SNAPSHOTS_SQL,
    "snapshot_rule_violations": training_table.SNAPSHOT_RULE_VIOLATIONS_SQL,
    "derive_features": training_table.DERIVE_FEATURES_SQL,
    "class_balance": training_table.CLASS_BALANCE_SQL,
    "feature_means": training_table.FEATURE_MEANS_SQL,
    "describe_features": training_table.DESCRIBE_FEATURES_SQL,
    "standard_scale": training_table.STANDARD_SCALE_SQL,
    "confusion_matrix": evaluation.CONFUSION_MATRIX_SQL,
    "classification_metrics": evaluation.CLASSIFICATION_METRICS_SQL,
    "probability_metrics": evaluation.PROBABILITY_METRICS_SQL,
    "roc_auc": evaluation.ROC_AUC_SQL,
    "average_precision": evaluation.AVERAGE_PRECISION_SQL,
    "evaluation_report": evaluation.EVALUATION_REPORT_SQL,
    "risk_tier_outcomes": evaluation.RISK_TIER_OUTCOMES_SQL,
    "overfit_gap": evaluation.OVERFIT_GAP_SQL,
    "promote_version": evaluation.PROMOTE_VERSION_SQL,
    "probability_histogram": evaluation.PROBABILITY_HISTOGRAM_SQL,
    "classification_report": evaluation.CLASSIFICATION_REPORT_SQL,
    "roc_curve": evaluation.ROC_CURVE_SQL,
    "pr_curve": evaluation.PR_CURVE_SQL,
    "cv_results_summary": search_log.CV_RESULTS_SQL,
    "best_candidate": search_log.BEST_CANDIDATE_SQL,
    "search_run_summary": search_log.SEARCH_RUN_SUMMARY_SQL,
    "churn_probability_calibration": model_health.CALIBRATION_SQL,
    "segment_performance": model_health.SEGMENT_PERFORMANCE_SQL,
    "request_latency_by_version": service_health.REQUEST_LATENCY_SQL,
    "model_outages": service_health.MODEL_OUTAGES_SQL,
    "leave_one_out_contributions": explain_jobs.LEAVE_ONE_OUT_SQL,
    "top_contributions": explain_jobs.TOP_CONTRIBUTIONS_SQL,
    "drift_test_choice": drift_jobs.DRIFT_TEST_CHOICE_SQL,
    "jensen_shannon_drift": drift_jobs.JENSEN_SHANNON_DRIFT_SQL,
    "wasserstein_drift": drift_jobs.WASSERSTEIN_DRIFT_SQL,
    "ks_drift": drift_jobs.KS_DRIFT_SQL,
    "request_counts": monitoring_jobs.REQUEST_COUNTS_SQL,
    "request_feature_histograms": monitoring_jobs.REQUEST_FEATURE_HISTOGRAMS_SQL,
    "model_latency_quantiles": monitoring_jobs.MODEL_LATENCY_QUANTILES_SQL,
    "windowed_feature_histograms": monitoring_jobs.WINDOWED_FEATURE_HISTOGRAMS_SQL,
    "endpoint_latency_p95": monitoring_jobs.ENDPOINT_LATENCY_P95_SQL,
    "request_category_counts": monitoring_jobs.REQUEST_CATEGORY_COUNTS_SQL,
    "prediction_counts": monitoring_jobs.PREDICTION_COUNTS_SQL,
    "probability_summary": monitoring_jobs.PROBABILITY_SUMMARY_SQL,
    "cumulative_churn_rate": monitoring_jobs.CUMULATIVE_CHURN_RATE_SQL,
    "http_latency_histogram": monitoring_jobs.HTTP_LATENCY_HISTOGRAM_SQL,
    "model_latency_histogram": monitoring_jobs.MODEL_LATENCY_HISTOGRAM_SQL,
    "request_rate": monitoring_jobs.REQUEST_RATE_SQL,
    "status_rate": monitoring_jobs.STATUS_RATE_SQL,
    "error_rate": monitoring_jobs.ERROR_RATE_SQL,
    "windowed_churn_rate": monitoring_jobs.WINDOWED_CHURN_RATE_SQL,
    "windowed_mean_probability": monitoring_jobs.WINDOWED_MEAN_PROBABILITY_SQL,
}
