"""Distributed prefix sums that avoid a global sort using range partitions and per-range totals."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_first,
    col,
    lit,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from riskloom.functions.columns import constant_array, private_name
from riskloom.operators.joins import draw
from riskloom.session import shuffle_partitions

_SAMPLES_PER_RANGE = 32


@dataclass(frozen=True)
class Ranges:
    """Range partitions of a column with roughly equal row counts. Nulls sort first.

    Ties are broken by ``lot``, a 64-bit hash of the row's other values, so a skewed value can span
    as many ranges as it needs.

    Unlike with ``repartitionByRange``, the boundaries (``cuts``) are constants, so every job and
    every task retry assigns a row to the same range.
    """

    column: str
    column_type: str
    cuts: Sequence[dict]

    @classmethod
    def of(cls, df: DataFrame, column: str, num_ranges: int | None = None) -> "Ranges":
        """Split the column into up to ``num_ranges`` ranges (default: shuffle partition count)."""
        num_ranges = num_ranges or shuffle_partitions(df.sparkSession)
        sample = draw(df.select(column), num_ranges * _SAMPLES_PER_RANGE).collect()
        value_counts = Counter(row[0] for row in sample)
        # Tiebreaker hashes are uniform, so a value's rows can be split evenly without reading them.
        split_points = [
            {"value": value, "lot": i * 2**64 // value_counts[value] - 2**63}
            for value in sorted(
                value_counts, key=lambda value: (value is not None, value)
            )
            for i in range(value_counts[value])
        ]
        boundary_indices = {
            len(split_points) * step // num_ranges
            for step in range(1, num_ranges)
            if split_points
        }
        boundaries = [split_points[index] for index in sorted(boundary_indices)]
        return cls(column, df.schema[column].dataType.simpleString(), boundaries)

    @property
    def count(self) -> int:
        """The number of ranges."""
        return len(self.cuts) + 1

    def number(self, tiebreaker_col: str) -> Column:
        """Return a row's zero-based range id, by binary search on its value and tiebreaker."""
        sort_key = struct(
            col(self.column).alias("value"), col(tiebreaker_col).alias("lot")
        )
        boundaries = constant_array(
            self.cuts, f"STRUCT<value {self.column_type}, lot LONG>"
        )
        steps = [1 << bit for bit in reversed(range(len(self.cuts).bit_length()))]

        def advance(index: Column, step: Column) -> Column:
            next_index = index + step
            return when(
                sort_key >= try_element_at(boundaries, next_index), next_index
            ).otherwise(index)

        return aggregate(constant_array(steps, "INT"), lit(0), advance)

    def offsets(
        self, df: DataFrame, range_id: Column, *weights: Column
    ) -> list[list[int]]:
        """Return each weight's cumulative sum before each range, followed by its grand total."""
        totals = df.groupBy(range_id).agg(array(*map(F.sum, weights)))
        totals_by_range = dict(totals.collect())
        ordered_totals = [
            totals_by_range.get(index, [0] * len(weights))
            for index in range(self.count)
        ]
        return [list(accumulate(sums, initial=0)) for sums in zip(*ordered_totals)]


def exclusive_prefix_sum(weight: Column, window: WindowSpec) -> Column:
    """Sum ``weight`` over the preceding rows of the window, excluding the current row."""
    return F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, 0)) - weight


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    weight: Column,
    group_key: Column,
    order_by: Sequence[str],
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``weight`` within each group.

    Rows are sorted by the first ``order_by`` column, with ties broken by a hash of all of them.

    Each task processes one range of that order across all groups, so large groups cause no skew.
    An offset row is prepended to each group in each range, carrying the group's total from earlier
    ranges. ``df`` should be materialized: it is shuffled once, but its keys are read again.
    """
    ranges = Ranges.of(df, order_by[0])
    group_col, tiebreaker_col, range_col, is_data_col = map(
        private_name, ("group", "lot", "range", "is_row")
    )
    keyed_df = df.withColumn(tiebreaker_col, xxhash64(*order_by)).withColumns(
        {
            group_col: group_key,
            range_col: ranges.number(tiebreaker_col),
            is_data_col: lit(True),
            output_col: weight.cast("long"),
        }
    )
    across_ranges = Window.partitionBy(group_col).orderBy(range_col)
    within_range = Window.partitionBy(range_col, group_col).orderBy(
        asc_nulls_first(is_data_col), order_by[0], tiebreaker_col
    )
    totals = keyed_df.groupBy(group_col, range_col).agg(
        F.sum(output_col).alias(output_col)
    )
    offset_rows = totals.withColumn(
        output_col, exclusive_prefix_sum(col(output_col), across_ranges)
    )
    return (
        keyed_df.unionByName(offset_rows, allowMissingColumns=True)
        .repartitionById(ranges.count, range_col)
        .withColumn(output_col, exclusive_prefix_sum(col(output_col), within_range))
        .filter(col(is_data_col))
        .drop(group_col, tiebreaker_col, range_col, is_data_col)
    )
