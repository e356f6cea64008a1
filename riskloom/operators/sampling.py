"""Stratified splits and folds with exact sizes, deterministic regardless of partitioning.

Rows are ordered by a hash of their key. Two narrow scans find the hash thresholds that split each
class, and rows are then assigned by comparison with these constants, so the full rows are never
shuffled. Keys must be unique, and the ``label`` column must be 0 or 1.
"""

import math
import zlib
from bisect import bisect_left
from collections.abc import Callable
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr, lit, shiftright, when

from riskloom.functions.sql_text import quoted
from riskloom.operators.ordering import Ordering

SEED = 42
TEST_SHARE = 0.2
FOLDS = 5

# Each class's hashes are first counted in equal-width buckets.
_BUCKET_BITS = 10
_NUM_BUCKETS = 1 << _BUCKET_BITS

# Maps the negative and positive row counts to the split sizes for each class.
_SplitSizes = Callable[[int, int], list[list[int]]]


def stratified_split(
    rows: DataFrame, key: str, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``split``: 'test' for ``test_share`` of the rows, rounded up, and 'train' for the rest.

    Test rows are allocated between classes using the largest remainder method.
    """
    if not 0 < test_share < 1:
        raise ValueError("The test share must lie between 0 and 1")

    def get_split_sizes(negatives: int, positives: int) -> list[list[int]]:
        total = negatives + positives
        test_size = math.ceil(total * Fraction(str(test_share)))
        test_positives = math.ceil(
            Fraction(test_size * positives, max(total, 1)) - Fraction(1, 2)
        )
        test_negatives = test_size - test_positives
        return [
            [test_negatives, negatives - test_negatives],
            [test_positives, positives - test_positives],
        ]

    split_index = _assign_splits(rows, key, f"split {seed}", get_split_sizes)
    return rows.withColumn("split", when(split_index == 0, "test").otherwise("train"))


def stratified_folds(
    rows: DataFrame, key: str, folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a 1-based ``fold``. Fold sizes differ by at most one, per class and overall."""
    if folds < 2:
        raise ValueError("There must be at least two folds")

    def allocate_round_robin(count: int, start: int) -> list[int]:
        return [
            count // folds + ((fold - start) % folds < count % folds)
            for fold in range(folds)
        ]

    def get_fold_sizes(negatives: int, positives: int) -> list[list[int]]:
        return [
            allocate_round_robin(negatives, 0),
            allocate_round_robin(positives, negatives % folds),
        ]

    return rows.withColumn(
        "fold", _assign_splits(rows, key, f"folds {seed}", get_fold_sizes) + 1
    )


def _assign_splits(
    rows: DataFrame, key: str, salt: str, get_split_sizes: _SplitSizes
) -> Column:
    """Return each row's 0-based split index, matching the requested per-class sizes exactly."""
    key_hash = expr(f"xxhash64({zlib.crc32(salt.encode())}L, {quoted(key)})")
    row_key = col(quoted(key))
    label = col("label")
    hash_bucket = shiftright(key_hash, 64 - _BUCKET_BITS) + _NUM_BUCKETS // 2
    hashed_df = rows.select(
        (label * _NUM_BUCKETS + hash_bucket).cast("int"), key_hash, row_key
    )
    hashed_df = hashed_df.toDF("slice", "draw", "key")

    # Rows are ranked by label, hash and key; ``offsets[b]`` rows precede bucket ``b``.
    bucket_counts = dict(hashed_df.groupBy("slice").count().collect())
    offsets = list(
        accumulate(
            (bucket_counts.get(bucket, 0) for bucket in range(2 * _NUM_BUCKETS)),
            initial=0,
        )
    )
    negatives = offsets[_NUM_BUCKETS]
    split_sizes = get_split_sizes(negatives, offsets[-1] - negatives)
    end_ranks = [
        {
            split: class_offset + end
            for split, end in enumerate(accumulate(sizes[:-1]))
            if end
        }
        for class_offset, sizes in zip((0, negatives), split_sizes)
    ]
    boundary_rows = _get_rows_at_ranks(
        hashed_df, offsets, {rank for ranks in end_ranks for rank in ranks.values()}
    )

    def build_split_expr(class_label: int) -> Column:
        split_expr = lit(len(split_sizes[class_label]) - 1)
        for split, rank in reversed(end_ranks[class_label].items()):
            boundary = boundary_rows[rank]
            max_hash = when(row_key > boundary.key, boundary.draw - 1).otherwise(
                boundary.draw
            )
            split_expr = when(key_hash <= max_hash, split).otherwise(split_expr)
        return split_expr

    return when(label == 0, build_split_expr(0)).otherwise(build_split_expr(1))


def _get_rows_at_ranks(
    hashed_df: DataFrame, offsets: list[int], ranks: set[int]
) -> dict[int, Row]:
    """Return the row at each 1-based global rank, sorting only the buckets that contain them."""
    if not ranks:
        return {}
    bucket_by_rank = {rank: bisect_left(offsets, rank) - 1 for rank in ranks}
    candidates_df = hashed_df.filter(
        col("slice").isin(*bucket_by_rank.values())
    ).withColumn("rank", lit(1))
    num_rows = sum(
        offsets[bucket + 1] - offsets[bucket] for bucket in set(bucket_by_rank.values())
    )
    predicates = [
        f"(slice = {bucket} AND rank_upto = {rank - offsets[bucket]})"
        for rank, bucket in bucket_by_rank.items()
    ]
    ordering = Ordering.plan(candidates_df, ["slice"], ["draw", "key"], size=num_rows)
    matched_rows = (
        ordering.running_totals(candidates_df, ["rank"])
        .filter(" OR ".join(predicates))
        .collect()
    )
    return {offsets[row.slice] + row.rank_upto: row for row in matched_rows}
