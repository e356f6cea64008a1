"""Connected components, computed in memory within a task or distributed over an edge DataFrame."""

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from riskloom.operators.joins import salted_lookup_join
from riskloom.session import rows_per_task
from riskloom.sources.scratch import materialize

EDGE_SCHEMA = "high LONG, low LONG"

_BATCHES_PER_MERGE = 100


def merge(labels: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union each pair of nodes and label every node with the smallest node in its component."""
    labels = labels.copy()
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Reduce (``high``, ``low``) edges to edges that point to each component's smallest id.

    Every other id in a component appears as ``high`` exactly once. Each iteration merges edges
    within partitions and applies the large-star and small-star steps of Kiveris et al. (2014), so
    a component of n nodes takes O(log^2 n) iterations at worst. No step collects a node's adjacency
    list, which could span most of the table.
    """
    edges_df = _merge_within_partitions(edges_df)
    while not _is_star_forest(edges_df):
        contracted_df = _small_star(materialize(_large_star(edges_df))).distinct()
        edges_df = _merge_within_partitions(contracted_df.hint("rebalance", "low"))
    return edges_df


def with_component(
    df: DataFrame, components_df: DataFrame, node_col: str, salt_col: str
) -> DataFrame:
    """Add ``component`` by looking up ``node_col`` in the :func:`connected_components` output."""
    labels_df = components_df.select(
        F.col("high").alias(node_col), F.col("low").alias("component")
    )
    joined_df = salted_lookup_join(df, labels_df, [node_col], salt_col)
    return joined_df.withColumn("component", coalesce("component", node_col))


def _merge_within_partitions(edges_df: DataFrame) -> DataFrame:
    """Merge edges locally, filling tasks to their row limit to reduce the number of iterations."""

    def to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_MERGE):
            endpoints = np.stack(
                [col.to_numpy() for col in pa.Table.from_batches(chunk).columns]
            )
            ids, node_indices = np.unique(endpoints, return_inverse=True)
            root_ids = ids[merge(np.arange(len(ids)), *node_indices.reshape(2, -1))]
            yield pa.record_batch({"high": ids, "low": root_ids}).filter(
                ids != root_ids
            )

    materialized_df = materialize(edges_df.select("high", "low"))
    n_partitions = max(
        1, math.ceil(materialized_df.count() / rows_per_task(edges_df.sparkSession))
    )
    return materialize(
        materialized_df.coalesce(n_partitions).mapInArrow(to_stars, EDGE_SCHEMA)
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    endpoints_df = edges_df.unpivot([], ["high", "low"], "side", "node")
    nodes_df = endpoints_df.groupBy("node").agg(
        expr("count_if(side = 'high') > 0 AND count(*) > 1 AS busy")
    )
    return nodes_df.filter("busy").isEmpty()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbour_df = edges_df.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    return salted_lookup_join(edges_df, min_neighbour_df, ["low"], "high").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbour_df = edges_df.groupBy("high").agg(F.min("low").alias("least"))
    return salted_lookup_join(edges_df, min_neighbour_df, ["high"], "low").selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    )
