"""Tests for prefix sums, connected components and shared files."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from riskloom.llm.components import EDGE_SCHEMA, connected_components, merge
from riskloom.llm.prefix_sums import with_prefix_sum
from riskloom.llm.shared_files import create_file
from riskloom.operators.frames import create_small_df
from tests.support import simulate_cluster_planning, limit_rows_per_task


def test_prefix_sum_splits_skewed_group_across_partitions(spark):
    df = spark.range(2000).selectExpr(
        "id", "if(id % 5 = 0, id % 3, NULL) AS team", "id % 7 AS w"
    )
    prefix_sums = with_prefix_sum(df, "before", col("w"), col("team"), ["id"])
    actual = sorted(prefix_sums.withColumn("task", spark_partition_id()).collect())
    running_totals = Counter()
    for row in actual:
        assert row.before == running_totals[row.team]
        running_totals[row.team] += row.w
    assert len(actual) == 2000
    assert max(Counter(row.task for row in actual).values()) < 500


def test_merge_labels_nodes_with_min_id_in_component():
    labels = merge(np.arange(7), np.array([6, 5, 4, 2]), np.array([5, 1, 6, 2]))
    assert labels.tolist() == [0, 1, 2, 3, 1, 1, 1]


def test_connected_components_of_chain_and_star_spanning_partitions(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, node) for node in range(300, 700)],
        (-3, 900),
    ]
    edges_df = create_small_df(
        spark, [(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA
    )
    with simulate_cluster_planning(spark), limit_rows_per_task(spark, 60):
        actual = connected_components(edges_df).collect()
    expected = (
        [(n, 0) for n in range(1, 100)]
        + [(n, 300) for n in range(301, 700)]
        + [(900, -3)]
    )
    assert sorted(actual) == expected


def test_create_file_is_atomic_under_concurrent_or_failed_attempts(tmp_path):
    uri = f"file:{tmp_path}/part"
    with create_file(uri) as slow_writer:
        slow_writer.write(b"who")
        with create_file(uri) as retry_writer:
            retry_writer.write(b"whole")
        assert (tmp_path / "part").read_bytes() == b"whole"
        slow_writer.write(b"le")
    with pytest.raises(OSError, match="lost"), create_file(uri) as failing_writer:
        failing_writer.write(b"wh")
        raise OSError("The input was lost")
    assert {file.name: file.read_bytes() for file in tmp_path.iterdir()} == {
        "part": b"whole"
    }
