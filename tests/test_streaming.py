"""Streaming jobs match batch results across micro-batches, reordering, duplicates and restarts."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from riskloom.operators.monitoring import histogram_rows
from riskloom.queries import monitoring_sql, streams, streams_sql
from riskloom.queries.cleaning import restore_exam_files
from riskloom.streaming import exams, monitoring, serving, stored_tables
from riskloom.streaming.runner import Pace
from tests.support import assert_same_rows, run_sql

ONE_FILE_PER_TRIGGER = Pace(max_files=1)


class FileStreamFeeder:
    """Writes a table to a streaming source directory as three Parquet files of shuffled rows."""

    def __init__(self, tmp_path, data_dir, table_name, overlap=0.3):
        self.inbox = tmp_path / "inbox"
        self.output = str(tmp_path / "output")
        self.inbox.mkdir()
        table = pq.read_table(f"{data_dir}/{table_name}.parquet")
        shuffled_indices = np.random.default_rng(3).permutation(table.num_rows)
        first, *rest = np.array_split(shuffled_indices, 3)
        duplicates = first[: int(overlap * len(first))]
        self.pieces = [
            table.take(first),
            *[table.take(np.append(chunk, duplicates)) for chunk in rest],
        ]

    def deliver(self, *file_indices):
        for index in file_indices:
            pq.write_table(self.pieces[index], self.inbox / f"piece-{index}.parquet")

    def run(self, job):
        return job(str(self.inbox), self.output, ONE_FILE_PER_TRIGGER)

    def run_with_a_stop(self, job):
        self.deliver(0)
        self.run(job)
        self.deliver(1, 2)
        self.run(job)
        return self.run(job)


def assert_matches_sql(actual_df, sql, data_dir):
    expected = run_sql(sql, data_dir)
    assert_same_rows(actual_df.select(*expected.column_names), expected)


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (monitoring.count_requests, "request_events", monitoring_sql.REQUEST_COUNTS),
        (
            monitoring.track_request_rates,
            "request_events",
            monitoring_sql.REQUEST_RATES,
        ),
        (monitoring.ingest_logs, "service_logs", monitoring_sql.LOGGED_EVENTS),
    ],
    ids=["counts", "rates", "logs"],
)
def test_monitoring_tables(spark, awkward_dir, tmp_path, job, table, sql):
    feeder = FileStreamFeeder(tmp_path, awkward_dir, table)
    assert_matches_sql(
        feeder.run_with_a_stop(lambda *args: job(spark, *args)), sql, awkward_dir
    )


def test_latency_histogram(spark, awkward_dir, tmp_path):
    feeder = FileStreamFeeder(tmp_path, awkward_dir, "request_events")
    buckets = feeder.run_with_a_stop(
        lambda *args: monitoring.track_latencies(spark, *args)
    )
    assert_matches_sql(
        histogram_rows(buckets), monitoring_sql.LATENCY_HISTOGRAMS, awkward_dir
    )


def test_dedup_state_expiry_does_not_drop_late_events(spark, awkward_dir, tmp_path):
    ttl_config = Pace(max_files=1, forget_after="1 hour")
    counts = FileStreamFeeder(tmp_path, awkward_dir, "request_events").run_with_a_stop(
        lambda input_dir, output_dir, _: monitoring.count_requests(
            spark, input_dir, output_dir, ttl_config
        )
    )
    assert_matches_sql(counts, monitoring_sql.REQUEST_COUNTS, awkward_dir)


def test_exam_profile(spark, awkward_dir, tmp_path):
    feeder = FileStreamFeeder(tmp_path, awkward_dir, "exams", overlap=0)
    profile = feeder.run_with_a_stop(lambda *args: exams.profile_exams(spark, *args))
    assert_matches_sql(profile, streams_sql.CLASS_PROFILES, awkward_dir)


@pytest.mark.parametrize("failing_batch", [0, 1])
@pytest.mark.parametrize("written", ["nothing", "some", "all"])
def test_dashboard_recovers_from_crash_during_batch_write(
    spark, awkward_dir, tmp_path, monkeypatch, failing_batch, written
):
    feeder = FileStreamFeeder(tmp_path, awkward_dir, "request_events")
    replace_partitions = stored_tables.replace_partitions

    def run_dashboard(*args):
        return monitoring.run_dashboard(spark, *args)

    def write_then_fail(df, *args):
        predicate = {
            "nothing": "false",
            "some": "endpoint = '/predict'",
            "all": "true",
        }[written]
        replace_partitions(df.filter(predicate), *args)
        raise OSError("The machine went down")

    if failing_batch:
        feeder.deliver(0)
        feeder.run(run_dashboard)
    feeder.deliver(failing_batch)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(stored_tables, "replace_partitions", write_then_fail)
        feeder.run(run_dashboard)

    feeder.deliver(*range(failing_batch + 1, 3))
    assert_matches_sql(
        feeder.run(run_dashboard), monitoring_sql.LATENCY_PANEL, awkward_dir
    )
    rates = spark.read.parquet(f"{feeder.output}/request_rates")
    assert_matches_sql(rates, monitoring_sql.REQUEST_RATES, awkward_dir)


def test_late_event_rewrites_only_its_hourly_partition(spark, sample_dir, tmp_path):
    feeder = FileStreamFeeder(tmp_path, sample_dir, "request_events")
    events = run_sql("SELECT DISTINCT * FROM request_events ORDER BY ts", sample_dir)
    feeder.pieces = [events[1:], events[1:9], events[:1]]

    def ingest_and_list_files(file_index):
        feeder.deliver(file_index)
        feeder.run(lambda *args: monitoring.track_request_rates(spark, *args))
        return set(tmp_path.glob("output/request_rates/*/*.parquet"))

    initial_files = ingest_and_list_files(0)
    assert len({path.parent for path in initial_files}) > 2
    assert ingest_and_list_files(1) == initial_files
    assert len({path.parent for path in ingest_and_list_files(2) ^ initial_files}) == 1


def test_running_totals_preserve_existing_files_and_recover_from_compaction_crash(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_tables, "_BATCHES_PER_COMPACTION", 2)
    feeder = FileStreamFeeder(tmp_path, awkward_dir, "request_events")
    write_batch = stored_tables._write_batch
    feeder.pieces = [
        half for chunk in feeder.pieces for half in (chunk[:20], chunk[20:])
    ]

    def ingest_and_count(*file_indices):
        feeder.deliver(*file_indices)
        return feeder.run(lambda *args: monitoring.count_requests(spark, *args))

    def write_then_fail(*args):
        write_batch(*args)
        raise OSError("The machine went down")

    initial_files = set(ingest_and_count(0).inputFiles())
    assert initial_files < set(ingest_and_count(1).inputFiles())
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(stored_tables, "_write_batch", write_then_fail)
        ingest_and_count(2)
    assert_matches_sql(
        ingest_and_count(3, 4, 5), monitoring_sql.REQUEST_COUNTS, awkward_dir
    )
    assert len(list(tmp_path.glob("output/request_counts/*/batch=*"))) == 4


def test_events_read_from_logs_feed_the_dashboard(spark, awkward_dir, tmp_path):
    monitoring.ingest_logs(
        spark, f"{awkward_dir}/service_logs.parquet", f"{tmp_path}/logs"
    )
    panel = monitoring.run_dashboard(
        spark, f"{tmp_path}/logs/events", f"{tmp_path}/dashboard"
    )
    assert_matches_sql(panel, monitoring_sql.LOGGED_DASHBOARD, awkward_dir)


def test_empty_input_directory_returns_empty_table(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for job in (monitoring.run_dashboard, monitoring.ingest_logs, exams.profile_exams):
        assert job(spark, f"{tmp_path}/inbox", f"{tmp_path}/{job.__name__}").isEmpty()


def test_serving_responses_and_rejection_counts(spark, awkward_dir, tmp_path):
    feeder = FileStreamFeeder(tmp_path, awkward_dir, "predict_requests")
    models_path = f"{awkward_dir}/saved_models.parquet"
    responses = feeder.run_with_a_stop(
        lambda *args: serving.serve_requests(spark, models_path, *args)
    )
    assert_same_rows(
        responses, streams.serve_requests_stream(spark, awkward_dir).toArrow()
    )
    counts = serving.count_rejections(
        spark, str(feeder.inbox), f"{tmp_path}/outcomes", ONE_FILE_PER_TRIGGER
    )
    assert_same_rows(
        counts, streams.rejection_counts_stream(spark, awkward_dir).toArrow()
    )


def test_restarted_service_does_not_retrain(spark, sample_dir, tmp_path):
    feeder = FileStreamFeeder(tmp_path, sample_dir, "predict_requests")
    exam_dirs = iter([restore_exam_files(spark, sample_dir), "/absent", "/absent"])
    responses = feeder.run_with_a_stop(
        lambda *args: serving.train_then_serve(spark, next(exam_dirs), *args)
    )
    assert_matches_sql(
        responses, "SELECT DISTINCT request_id FROM predict_requests", sample_dir
    )
