"""Column names and table schemas for the exam, model and service data."""

# Exam columns, in the order they appear in the raw files.
FEATURES = (
    "age",
    "sex",
    "cp",
    "trestbps",
    "chol",
    "fbs",
    "restecg",
    "thalach",
    "exang",
    "oldpeak",
    "slope",
    "ca",
    "thal",
)
TARGET = "target"
RAW_COLUMNS = (*FEATURES, TARGET)

# Continuous features are numeric measurements; categorical features hold category codes.
CONTINUOUS_FEATURES = ("age", "trestbps", "chol", "thalach", "oldpeak")
CATEGORICAL_FEATURES = tuple(
    name for name in FEATURES if name not in CONTINUOUS_FEATURES
)
KEY_CONTINUOUS_FEATURES = ("age", "trestbps", "chol", "thalach")

# Documented levels of the categorical features that are one-hot encoded in the cleaned table.
DOCUMENTED_LEVELS = {
    "cp": (1, 2, 3, 4),
    "restecg": (0, 1, 2),
    "slope": (1, 2, 3),
    "thal": (3, 6, 7),
}

_FEATURE_FIELDS = ", ".join(f"{name} DOUBLE" for name in FEATURES)

TABLE_SCHEMAS = {
    "exams": f"exam_id BIGINT, site_id BIGINT, referral STRING, {_FEATURE_FIELDS}, target INT",
    "new_exams": f"record_id BIGINT, site_id BIGINT, referral STRING, {_FEATURE_FIELDS}",
    "exam_lines": "file_id BIGINT, fetched_at TIMESTAMP_NTZ, line_no BIGINT, line STRING",
    "saved_models": """
        model_id BIGINT, saved_at TIMESTAMP_NTZ, intercept DOUBLE,
        measure_terms ARRAY<STRUCT<
            feature: STRING, fill: DOUBLE, mean: DOUBLE, std: DOUBLE, weight: DOUBLE>>,
        code_terms ARRAY<STRUCT<
            feature: STRING, fill: DOUBLE, levels: ARRAY<STRUCT<code: DOUBLE, weight: DOUBLE>>>>
    """,
    "model_runs": """
        run_id BIGINT, session_id BIGINT, model_name STRING, started_at TIMESTAMP_NTZ,
        n_trees INT, max_depth INT, min_split INT, min_leaf INT, artifacts ARRAY<STRING>
    """,
    "run_scores": "run_id BIGINT, exam_id BIGINT, fold INT, target INT, score DOUBLE",
    "predict_requests": "request_id BIGINT, ts TIMESTAMP_NTZ, site_id BIGINT, payload STRING",
    "request_events": """
        event_id BIGINT, ts TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, instance_id BIGINT,
        http_method STRING, endpoint STRING, http_status INT, latency_s DOUBLE
    """,
    "service_logs": "log_id BIGINT, line_no BIGINT, instance_id BIGINT, line STRING",
    "metric_samples": """
        instance_id BIGINT, scraped_at TIMESTAMP_NTZ, metric STRING, http_method STRING,
        endpoint STRING, http_status STRING, le STRING, reading DOUBLE
    """,
}
