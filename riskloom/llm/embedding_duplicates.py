"""Exact near-duplicate detection for embeddings using dual-tree traversal of cover trees.

The upper levels of each label's tree are stored as DataFrames. Cells too large for one task are
split around sampled centres, level by level, and a cell pair is pruned as soon as its centres and
covering radii rule out a match. Each final cell becomes a :class:`CoverTree`, and each remaining
cell pair is traversed by one task. Tasks return neighbour counts and spanning edges instead of all
matching pairs, so their output for a dense cluster has no more rows than it has vectors.

The result is exact for any input. Pruning depends on the intrinsic dimension of the vectors: if
they are spread evenly over many dimensions, every cell pair within a label must be traversed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_min,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    forall,
    lit,
    min_by,
    pmod,
    sha2,
    size,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from riskloom.functions.columns import let
from riskloom.llm.batches import sizes_to_offsets
from riskloom.llm.components import connected_components, merge, with_component
from riskloom.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    chord_distance,
    find_close_node_pairs,
)
from riskloom.operators.joins import salted_lookup_join
from riskloom.session import shuffle_partitions
from riskloom.sources.scratch import frees_scratch, materialize

COSINE_THRESHOLD = 0.93

_MAX_CHILDREN = 16


@frees_scratch
def embedding_duplicates(
    vectors: DataFrame, threshold: float = COSINE_THRESHOLD, cell_rows: int = 4096
) -> DataFrame:
    """Link rows with the same ``label`` and an ``embedding`` cosine similarity >= ``threshold``.

    Returns each ``vec_id`` with ``n_links`` (the number of other rows it matches), ``component_id``
    (the smallest id in its connected component) and ``kept`` (whether it is that id). Similarity is
    computed in double precision. ``cell_rows`` bounds task memory and doesn't affect the result.

    A row has no links if its id or label is null, or if its vector is null, empty, zero or has a
    null or non-finite element. Vectors of different dimensions are not compared. Identical vectors
    with different ids are linked. Rows are deduplicated by id, keeping the greatest label and
    vector. Other columns are ignored.
    """
    max_row = F.max(struct("label", "embedding")).alias("row")
    rows = vectors.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(max_row)
    rows = rows.select(
        "vec_id", "row.label", _l2_normalize(col("row.embedding")).alias("unit")
    )
    is_valid = expr("vec_id IS NOT NULL AND label IS NOT NULL AND unit IS NOT NULL")
    digest = unhex(sha2(to_json(struct("label", "unit")), 256))
    rows = materialize(rows.withColumn("digest", when(is_valid, digest)))

    by_digest = rows.dropna().groupBy("digest")
    points = materialize(
        by_digest.agg(
            F.min("vec_id").alias("point"),
            count("*").alias("copies"),
            *[first(name).alias(name) for name in ("label", "unit")],
        )
    )
    matches = materialize(
        _traverse_cell_pairs(
            *_partition_into_cells(points, threshold, cell_rows), threshold
        )
    )
    edges = matches.filter("point > smallest").selectExpr(
        "point AS high", "smallest AS low"
    )
    link_counts = matches.groupBy("point").agg(
        (F.sum("neighbours") - 1).alias("n_links")
    )
    components = connected_components(edges)
    point_components = with_component(
        points.select("digest", "point"), components, "point", "digest"
    )
    digest_lookup = point_components.join(link_counts, "point")
    return salted_lookup_join(
        rows.select("vec_id", "digest"), digest_lookup, ["digest"], "vec_id"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component, vec_id) AS component_id",
        "coalesce(component = vec_id, true) AS kept",
    )


def _l2_normalize(embedding: Column) -> Column:
    """Return the unit vector, or null if it is undefined. Rescales first to avoid overflow."""
    values = embedding.cast("array<double>")
    max_abs = array_max(transform(values, lambda x: F.abs(x)))
    is_finite = forall(values, lambda x: F.abs(x) < float("inf"))

    def divide(vector: Column, divisor: Column) -> Column:
        return let(divisor, lambda scalar: transform(vector, lambda x: x / scalar))

    unit_vector = let(
        divide(values, max_abs), lambda scaled: divide(scaled, _l2_norm(scaled))
    )
    return when(is_finite & (max_abs > 0), unit_vector)


def _l2_norm(vector: Column) -> Column:
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def _euclidean_distance(left: Column, right: Column) -> Column:
    return _l2_norm(zip_with(left, right, lambda x, y: x - y))


def _partition_into_cells(
    points: DataFrame, threshold: float, cell_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the points with their ``cell`` (the id of its centre) and the candidate cell pairs."""
    with_dimensions = points.withColumn("dimensions", size("unit"))
    cells = with_dimensions.groupBy("label", "dimensions")
    cells = materialize(
        cells.agg(F.min("point").alias("cell"), count("*").alias("size"))
    )
    points = salted_lookup_join(
        with_dimensions, cells, ["label", "dimensions"], "point"
    )
    points = materialize(
        points.selectExpr("point", "copies", "unit", "cell", "2D AS distance")
    )
    pairs = cells.selectExpr("cell AS one", "cell AS other")
    level = 0

    while not (oversized := cells.filter(col("size") > cell_rows)).isEmpty():
        child_counts = oversized.select(
            "cell", ceil(2 * col("size") / cell_rows).alias("children")
        )
        points = materialize(_split_cells(points, child_counts, level))
        level = level + 1
        cells = materialize(
            points.groupBy("parent", "cell").agg(
                count("*").alias("size"),
                F.max("distance").alias("radius"),
                expr("first(unit) FILTER (WHERE point = cell) AS centre"),
            )
        )
        pairs = materialize(
            _child_pairs(pairs, cells, float(chord_distance(threshold)))
        )
    return points, pairs


def _split_cells(points: DataFrame, child_counts: DataFrame, level: int) -> DataFrame:
    """Sample centres from each oversized cell and assign its points to the nearest centre."""
    sample_hash = xxhash64("point", lit(level))
    point = col("point")
    sampled_centres = sort_array(collect_list(struct("slot", "centre"))).centre
    centres = (
        points.groupBy("cell", pmod(sample_hash, lit(_MAX_CHILDREN)).alias("slot"))
        .agg(min_by(struct("point", "unit"), sample_hash).alias("centre"))
        .join(child_counts, "cell")
        .groupBy("cell")
        .agg(
            F.slice(sampled_centres, 1, F.min("children").cast("int")).alias("centres")
        )
    )

    def sort_key(centre: Column) -> Column:
        """Order by distance. A centre stays in its own cell; other ties are spread by hash."""
        return struct(
            _euclidean_distance(col("unit"), centre.unit).alias("distance"),
            (centre.point != point).alias("is_other"),
            xxhash64(centre.point, point).alias("lot"),
            centre.point.alias("cell"),
        )

    with_centres = salted_lookup_join(points, centres, ["cell"], "point")
    return with_centres.withColumn(
        "nearest", array_min(transform("centres", sort_key))
    ).selectExpr(
        "point",
        "copies",
        "unit",
        "cell AS parent",
        "coalesce(nearest.cell, cell) AS cell",
        "coalesce(nearest.distance, distance) AS distance",
    )


def _child_pairs(pairs: DataFrame, cells: DataFrame, max_distance: float) -> DataFrame:
    """Expand cell pairs into the child pairs that may have points within ``max_distance``."""
    for side in ("one", "other"):
        children = cells.selectExpr(f"parent AS {side}", f"struct(*) AS {side}_child")
        pairs = pairs.join(children, side)
    left = col("one_child")
    right = col("other_child")
    is_canonical_pair = (col("one") != col("other")) | (left.cell <= right.cell)
    is_in_range = (
        _euclidean_distance(left.centre, right.centre)
        <= max_distance + left.radius + right.radius + DISTANCE_TOLERANCE
    )
    return pairs.filter(is_canonical_pair & is_in_range).select(
        left.cell.alias("one"), right.cell.alias("other")
    )


def _traverse_cell_pairs(
    points: DataFrame, pairs: DataFrame, threshold: float
) -> DataFrame:
    """Return each matched point's neighbour count and ``smallest`` connected id, per cell pair."""

    def build_tree(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("point")
        unit_vectors = (
            cell["unit"].combine_chunks().flatten().to_numpy().reshape(len(cell), -1)
        )
        tree = CoverTree.build(
            unit_vectors, cell["point"].to_numpy(), cell["copies"].to_numpy()
        )
        return pa.table({"cell": cell["cell"][:1], "tree": [tree.to_bytes()]})

    def traverse_pair(pair: pa.Table) -> pa.Table:
        return _traverse_tree_pair(
            [CoverTree.from_bytes(tree) for tree in pair["tree"].to_pylist()], threshold
        )

    num_partitions = shuffle_partitions(points.sparkSession)
    by_cell = points.select("cell", "point", "copies", "unit").repartition(
        num_partitions, "cell"
    )
    trees = by_cell.groupBy("cell").applyInArrow(build_tree, "cell LONG, tree BINARY")
    return (
        pairs.withColumn("cell", explode(array_distinct(array("one", "other"))))
        .join(trees, "cell")
        .repartition(num_partitions, "one", "other")
        .groupBy("one", "other")
        .applyInArrow(traverse_pair, "point LONG, neighbours LONG, smallest LONG")
    )


def _traverse_tree_pair(trees: list[CoverTree], threshold: float) -> pa.Table:
    """Traverse two trees, or one against itself, in which case a point is its own neighbour."""
    left, right = trees[0], trees[-1]
    ids = np.concatenate([tree.ids for tree in trees])
    copy_offsets = sizes_to_offsets(np.concatenate([tree.copies for tree in trees]))
    right_offset = len(ids) - len(right.ids)
    labels = np.arange(len(ids))
    # Difference arrays: update a node's whole range of points by marking only its start and end.
    neighbour_deltas, chain_deltas = np.zeros((2, len(ids) + 1), np.int64)

    def record_matches(
        starts: np.ndarray, stops: np.ndarray, matched_ranges: tuple
    ) -> None:
        match_counts = copy_offsets[matched_ranges[1]] - copy_offsets[matched_ranges[0]]
        np.add.at(neighbour_deltas, starts, match_counts)
        np.add.at(neighbour_deltas, stops, -match_counts)
        np.add.at(chain_deltas, starts, 1)
        np.add.at(chain_deltas, stops - 1, -1)

    for left_nodes, right_nodes in find_close_node_pairs(left, right, threshold):
        left_ranges = left.starts[left_nodes], left.stops[left_nodes]
        right_ranges = (
            right.starts[right_nodes] + right_offset,
            right.stops[right_nodes] + right_offset,
        )
        record_matches(*left_ranges, right_ranges)
        if right is not left:
            record_matches(*right_ranges, left_ranges)
        labels = merge(labels, left_ranges[0], right_ranges[0])

    linked_to_next = np.flatnonzero(np.cumsum(chain_deltas))
    labels = merge(labels, linked_to_next, linked_to_next + 1)
    min_ids = ids.copy()
    np.minimum.at(min_ids, labels, ids)
    neighbour_counts = np.cumsum(neighbour_deltas)[:-1]
    result = pa.table(
        {"point": ids, "neighbours": neighbour_counts, "smallest": min_ids[labels]}
    )
    return result.filter(neighbour_counts > 0)
