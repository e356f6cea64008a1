import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from riskloom.llm import queries
from riskloom.llm.cover_tree import CoverTree, find_close_node_pairs
from riskloom.llm.embedding_duplicates import embedding_duplicates
from riskloom.llm.queries_sql import EMBEDDING_COMPONENTS
from riskloom.operators.frames import create_small_df
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

SCHEMA = "vec_id LONG, embedding ARRAY<FLOAT>, label INT"


def make_clustered_vectors(seed: int, count: int, dimensions: int) -> np.ndarray:
    """Generate clustered unit vectors, ranging from far apart to equal within rounding error."""
    rng = np.random.default_rng(seed)
    centres = np.random.default_rng(0).normal(size=(6, dimensions))[
        rng.integers(6, size=count)
    ]
    noise_scales = rng.choice([1e-12, 0.01, 0.25, 1.0], size=(count, 1))
    points = centres + noise_scales * rng.normal(size=centres.shape)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def build_cover_tree(points: np.ndarray) -> CoverTree:
    return CoverTree.build(points, np.arange(len(points)), np.ones(len(points), int))


def test_cover_tree_satisfies_nesting_separation_and_covering_invariants():
    tree = CoverTree.from_bytes(
        build_cover_tree(make_clustered_vectors(1, 400, 5)).to_bytes()
    )
    for node in np.flatnonzero(tree.radii > 1e-5):
        children = tree.children(node)
        level_radius = 2.0 ** (math.ceil(math.log2(tree.radii[node])) - 1)
        centres = tree.centres(children)
        distances = np.linalg.norm(centres[:, None] - centres, axis=2) + 9 * np.eye(
            len(centres)
        )
        node_points = tree.points[tree.starts[node] : tree.stops[node]]
        assert tree.starts[children[0]] == tree.starts[node]
        assert distances.min() > level_radius >= tree.radii[children].max()
        assert np.linalg.norm(
            node_points - node_points[0], axis=1
        ).max() == pytest.approx(tree.radii[node])


@pytest.mark.parametrize("dimensions", [2, 8, 64])
@pytest.mark.parametrize("threshold", [0.3, 0.93, 0.9999])
def test_traversal_covers_each_close_pair_once(dimensions, threshold):
    left, right = (
        build_cover_tree(make_clustered_vectors(seed, 500, dimensions))
        for seed in (1, 2)
    )
    coverage = np.zeros((500, 500), int)
    num_node_pairs = 0
    for left_nodes, right_nodes in find_close_node_pairs(left, right, threshold):
        num_node_pairs += len(left_nodes)
        for left_node, right_node in zip(left_nodes, right_nodes):
            rows = slice(left.starts[left_node], left.stops[left_node])
            coverage[rows, right.starts[right_node] : right.stops[right_node]] += 1
    assert (coverage == (left.points @ right.points.T >= threshold)).all()
    assert num_node_pairs < coverage.sum()


def test_sample_embeddings_match_sql_reference(spark, sample_dir):
    actual = queries.embedding_components(spark, sample_dir)
    assert_same_rows(actual, run_sql(EMBEDDING_COMPONENTS, sample_dir))


def test_label_groups_far_exceeding_cell_size_match_sql_reference(spark, tmp_path):
    arc = [[math.cos(step / 3), math.sin(step / 3)] for step in range(12)]
    vectors = [
        *(3 * make_clustered_vectors(3, 500, 6)).tolist(),
        *arc,
        *[[1.0] * 6] * 40,
    ]
    vectors += [
        None,
        [],
        [0.0] * 6,
        [1.0] * 5 + [None],
        [1.0] * 5 + [math.nan],
        [math.inf] * 6,
    ]
    ids = np.random.default_rng(0).permutation(len(vectors)).tolist()
    labels = [
        None if n % 50 == 49 else int(n % 7 == 0 and n < 500)
        for n in range(len(vectors))
    ]
    embeddings = create_small_df(spark, zip(ids, vectors, labels), SCHEMA)
    pq.write_table(pa.table(embeddings.toArrow()), tmp_path / "embeddings.parquet")
    actual = embedding_duplicates(embeddings, cell_rows=60)
    assert_same_rows(actual, run_sql(EMBEDDING_COMPONENTS, tmp_path))


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [(1, [1.0, 0.0], 0)] * 2 + [
        (2, [2.0, 0.0], 0),
        (None, [1.0, 0.0], 0),
        (3, None, None),
    ]
    extra_columns = dict.fromkeys(
        ["unit", "digest", "row", "point", "kept", "n_links"], lit("extra")
    )
    actual = embedding_duplicates(
        create_small_df(spark, rows, SCHEMA).withColumns(extra_columns)
    )
    expected = [
        (None, 0, None, True),
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]
    assert collect_sorted_rows(actual) == expected


def test_empty_input(spark):
    assert embedding_duplicates(create_small_df(spark, [], SCHEMA)).count() == 0
