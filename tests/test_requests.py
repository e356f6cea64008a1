"""Tests for JSON request handling, using Python's JSON parser as the reference."""

import json
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from riskloom.operators.frames import create_small_df
from riskloom.operators.requests import parse_records, validate_payloads
from riskloom.plans.predict import predict_records, validate_stored_requests
from riskloom.queries import cleaning_sql, serving, streams
from riskloom.schema import FEATURES
from riskloom.sources.json_files import read_record_files
from tests import awkward_tables, by_hand
from tests.support import read_pandas, collect_sorted_rows, run_sql

STATUS_CODES = {
    "accepted": 200,
    "missing_field": 400,
    "not_object": 422,
    "bad_value": 500,
}


@pytest.fixture
def requests(data_dir):
    table = run_sql(
        "SELECT DISTINCT * FROM predict_requests ORDER BY request_id", data_dir
    )
    return table.to_pylist()


@pytest.fixture
def models(data_dir):
    return list(
        read_pandas(data_dir, "saved_models").sort_values("model_id").itertuples()
    )


def get_expected_prediction(model, record):
    probability = by_hand.saved_model_probability(model, record)
    return int(probability > 0.5), round(max(probability, 1 - probability), 4)


def test_records_are_parsed_by_field_name(spark, data_dir, requests):
    expected = [
        (request["request_id"], *record)
        for request in requests
        for record in by_hand.records(request["payload"])
    ]
    assert collect_sorted_rows(serving.json_records_scan(spark, data_dir)) == expected


def test_reads_json_files_and_scores_in_memory_records(
    spark, data_dir, models, tmp_path
):
    # Synthetic exams: one with unseen categories, one high-risk, one with most fields missing.
    unseen = awkward_tables.RECORD | {"slope": 44, "thal": 55}
    high_risk = awkward_tables.RECORD | {
        "cp": 4,
        "ca": 3,
        "thal": 7,
        "oldpeak": 5,
        "exang": True,
    }
    records = [unseen, high_risk, {"age": "70", "remark": "new"}]
    (tmp_path / "exams.json").write_text(
        f"{json.dumps(records)}\n\n{json.dumps(unseen)}\n"
    )
    features = [row[1:] for row in by_hand.records(json.dumps(records))]
    actual = read_record_files(spark, str(tmp_path)).select(*FEATURES).collect()
    assert list(map(tuple, actual)) == [*features, features[0]]

    models_path = f"{data_dir}/saved_models.parquet"
    expected = [
        get_expected_prediction(models[-1], dict(zip(FEATURES, row)))[0]
        for row in features
    ]
    assert predict_records(spark, models_path, records) == expected
    assert predict_records(spark, models_path, unseen) == expected[:1]


def test_validation_reports_first_error(spark, data_dir, requests):
    expected = [
        (row["request_id"], *by_hand.validate(row["payload"])[:2]) for row in requests
    ]
    assert {outcome for _, outcome, _ in expected} == set(STATUS_CODES)
    assert collect_sorted_rows(serving.validate_requests(spark, data_dir)) == expected


def test_fuzzed_payloads_match_reference_parser(spark):
    # Fuzz synthetic requests by applying a few random mutations to each.
    rng = random.Random(0)
    fragments = [
        *'{}[]",:\\ \t\n0-+.e',
        "",
        "",
        "null",
        "true",
        "[01]",
        "[1,]",
        '{"a":x}',
        "\\u00",
    ]
    payloads = []
    for payload in rng.choices(
        [text for text in awkward_tables.payloads() if text], k=30_000
    ):
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(payload) + 1)
            payload = (
                payload[:offset]
                + rng.choice(fragments)
                + payload[offset + rng.randrange(4) :]
            )
        payloads.append(payload)
    df = create_small_df(spark, enumerate(payloads), "request_id INT, payload STRING")

    actual = collect_sorted_rows(
        validate_payloads(df).select("request_id", "outcome", "field")
    )
    mismatches = [
        text
        for text, row in zip(payloads, actual)
        if row[1:] != by_hand.validate(text)[:2]
    ]
    assert not mismatches, mismatches[:5]
    expected = [
        (i, *row) for i, text in enumerate(payloads) for row in by_hand.records(text)
    ]
    assert set(collect_sorted_rows(parse_records(df, ["request_id"]))) == set(expected)


def test_accepted_and_rejected_requests_are_written_separately(
    spark, data_dir, requests, tmp_path
):
    validate_stored_requests(
        spark, f"{data_dir}/predict_requests.parquet", str(tmp_path)
    )
    validated = [(row, *by_hand.validate(row["payload"])) for row in requests]
    accepted_df = spark.read.parquet(f"{tmp_path}/accepted").select(
        "request_id", *FEATURES
    )
    assert collect_sorted_rows(accepted_df) == [
        (row["request_id"], *record.values())
        for row, _, _, record in validated
        if record
    ]
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected")
    assert collect_sorted_rows(
        rejected_df.select("request_id", "payload", "outcome", "field")
    ) == [
        (row["request_id"], row["payload"], *error)
        for row, *error, record in validated
        if not record
    ]


def test_each_request_gets_exactly_one_response(spark, data_dir, requests, models):
    expected = []
    for request in requests:
        outcome, field, record = by_hand.validate(request["payload"])
        detail = f"Missing field: {field}" if outcome == "missing_field" else None
        prediction = (
            get_expected_prediction(models[-1], record) if record else (None, None)
        )
        expected.append(
            (request["request_id"], STATUS_CODES[outcome], detail, *prediction)
        )
    assert (
        collect_sorted_rows(streams.serve_requests_stream(spark, data_dir)) == expected
    )
    assert collect_sorted_rows(serving.answer_requests(spark, data_dir)) == expected


def test_outcomes_are_counted_per_site(spark, data_dir, requests):
    timestamps = defaultdict(list)
    for request in requests:
        timestamps[request["site_id"], by_hand.validate(request["payload"])[0]].append(
            request["ts"]
        )
    expected = {
        (*key, len(times), min(times), max(times)) for key, times in timestamps.items()
    }
    assert (
        set(collect_sorted_rows(streams.rejection_counts_stream(spark, data_dir)))
        == expected
    )


def test_replay_compares_each_model_with_latest(spark, data_dir, requests, models):
    records = [
        record for row in requests if (record := by_hand.validate(row["payload"])[2])
    ]
    outputs = [
        np.array([get_expected_prediction(model, record) for record in records]).T
        for model in models
    ]
    expected = [
        (
            model.model_id,
            len(records),
            predictions.sum(),
            (predictions != outputs[-1][0]).sum(),
            confidences.mean(),
        )
        for model, (predictions, confidences) in zip(models, outputs)
    ]
    np.testing.assert_allclose(
        collect_sorted_rows(serving.replay_requests(spark, data_dir)), expected
    )


def test_newly_trained_model_serves_streaming_requests(spark, data_dir, requests):
    validated = [by_hand.validate(row["payload"]) for row in requests]
    records = pd.DataFrame(
        [record for _, _, record in validated if record], dtype=float
    )
    probabilities = by_hand.logistic_scores(
        run_sql(cleaning_sql.TYPED_EXAMS, data_dir).to_pandas(), records
    )

    responses = (
        streams.train_then_serve_stream(spark, data_dir)
        .toPandas()
        .sort_values("request_id")
    )
    assert responses.status.tolist() == [
        STATUS_CODES[outcome] for outcome, _, _ in validated
    ]
    accepted = responses[responses.status == 200]
    np.testing.assert_allclose(
        accepted.confidence, np.maximum(probabilities, 1 - probabilities), atol=6e-5
    )
    assert accepted.prediction.tolist() == (probabilities > 0.5).tolist()
    assert (
        responses.drop(accepted.index)[["prediction", "confidence"]]
        .isna()
        .all(axis=None)
    )
