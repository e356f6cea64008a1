"""Tests for job reruns on the same directories, the CLI and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from riskloom import cli
from riskloom.plans.backfill import backfill_dashboard
from riskloom.queries import monitoring_sql
from riskloom.session import run_concurrently
from riskloom.sources import scratch
from riskloom.sources.tables import exists
from tests.support import assert_same_rows, run_sql


def test_backfill_upserts_windows_and_preserves_other_history(
    spark, sample_dir, tmp_path
):
    updated_logs_dir = tmp_path / "later"
    updated_logs_dir.mkdir()
    updates_sql = """SELECT * REPLACE (replace(line, '-> 200', '-> 503') AS line)
                 FROM service_logs WHERE line LIKE '%/health%'"""
    pq.write_table(
        run_sql(updates_sql, sample_dir), updated_logs_dir / "service_logs.parquet"
    )

    expected = {}
    for logs_dir in (sample_dir, updated_logs_dir, updated_logs_dir):
        history_df = backfill_dashboard(
            spark, f"{logs_dir}/service_logs.parquet", f"{tmp_path}/out"
        )
        windows = run_sql(monitoring_sql.LOGGED_DASHBOARD, logs_dir)
        expected |= {
            (row["window_end"], row["endpoint"]): row for row in windows.to_pylist()
        }
        assert_same_rows(
            history_df, windows.from_pylist(list(expected.values()), windows.schema)
        )
    assert 0 < windows.num_rows < len(expected)


@pytest.mark.parametrize("job", cli.JOBS)
def test_job_help_lists_options(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert "-dir" in capsys.readouterr().out


def test_cli_runs_jobs_and_cleans_up_only_its_own_scratch_dir(
    spark, sample_dir, tmp_path, monkeypatch, capsys
):
    unrelated_df = scratch.materialize(spark.range(3))
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    monkeypatch.setattr(scratch, "_OWN_FOLDER", "command-line")
    input_args = ["--input-path", f"{sample_dir}/predict_requests.parquet"]
    cli.main(["validate", *input_args, "--output-dir", f"{tmp_path}/checked"])
    cli.main(
        [
            "count-rejections",
            *input_args,
            "--output-dir",
            f"{tmp_path}/live",
            "--max-files=1",
        ]
    )

    assert "missing_field" in capsys.readouterr().out
    assert (tmp_path / "checked/accepted").exists() and (
        tmp_path / "live/outcomes"
    ).exists()
    assert not Path(spark.conf.get(scratch.CHECKPOINT_DIR), "command-line").exists()
    assert unrelated_df.count() == 3


def test_frees_scratch_deletes_intermediates_and_keeps_input_and_result(spark):
    input_df = scratch.materialize(spark.range(3))
    intermediate_dfs = []

    @scratch.frees_scratch
    def duplicate_rows(df):
        intermediate_dfs.extend(
            run_concurrently(spark, lambda: scratch.materialize(df))
        )
        return intermediate_dfs[0].union(df)

    assert (duplicate_rows(input_df).count(), input_df.count()) == (6, 3)
    assert not any(exists(spark, file) for file in intermediate_dfs[0].inputFiles())


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    shared_conf = {scratch.CHECKPOINT_DIR: "hdfs:///shared/"}
    assert scratch.new_scratch_path(make_cluster_session(shared_conf), "x").startswith(
        "hdfs:///shared/riskloom-"
    )
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_DIR):
        scratch.new_scratch_path(make_cluster_session({}), "x")
