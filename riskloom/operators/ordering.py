"""Running totals over sorted groups of any size.

A regular window function processes an entire group in one task. This module range-partitions large
inputs by the sort column, applies the window within each range, and adds one offset row per range
with the values needed from other ranges. Range boundaries affect only partitioning, never results.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    coalesce,
    col,
    desc,
    first,
    isnull,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    try_element_at,
    when,
)

from riskloom.session import rows_per_task

# Ranges are hash-partitioned across tasks, so several small ones per task balance better than one.
_RANGES_PER_TASK = 4
_MAX_RANGES = 16384
_SAMPLES_PER_RANGE = 20

_RANGE_COLUMN = "_range"
_START_FLAG_COLUMN = "_opens"
_UNBOUNDED_FOLLOWING = Window.unboundedFollowing


@dataclass(frozen=True)
class Ordering:
    """A per-group sort order, range-partitioned on the first ``order`` column.

    Use :meth:`plan` unless the groups are known to be small.
    """

    groups: Sequence[str]
    order: Sequence[str]
    descending: bool = False
    cuts: Sequence = ()

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        group_keys: Sequence[str],
        sort_keys: Sequence[str],
        descending: bool = False,
        size: int | None = None,
    ) -> "Ordering":
        """Choose boundaries that keep each range of ``df`` well below the target rows per task.

        The plan also applies to any aggregate or subset of ``df``. Pass ``size`` to skip counting.
        """
        size = df.count() if size is None else size
        num_tasks = size / rows_per_task(df.sparkSession)
        if num_tasks <= 1:
            return cls(group_keys, sort_keys, descending)
        num_ranges = min(math.ceil(num_tasks * _RANGES_PER_TASK), _MAX_RANGES)
        fraction = min(1.0, num_ranges * _SAMPLES_PER_RANGE / size)
        sample_df = df.select(sort_keys[0]).sample(fraction, seed=0).dropna()
        values = sorted(row[0] for row in sample_df.collect())
        step = max(1, len(values) // num_ranges)
        return cls(group_keys, sort_keys, descending, sorted(set(values[step::step])))

    def running_totals(
        self, df: DataFrame, weights: Sequence[str], look_ahead: bool = False
    ) -> DataFrame:
        """Add ``<weight>_upto`` (inclusive running sum) and ``<weight>_total`` (group total).

        ``look_ahead`` also adds ``<weight>_next``: the next row's weight, null at the group's end.
        """
        sort_exprs = [self._sorted(name) for name in self.order]
        if not self.cuts:
            window = Window.partitionBy(*self.groups).orderBy(*sort_exprs)
            new_columns = {
                f"{name}_upto": F.sum(name).over(_cumulative_window(window, 0))
                for name in weights
            }
            new_columns |= {
                f"{name}_total": F.sum(name).over(
                    _cumulative_window(window, _UNBOUNDED_FOLLOWING)
                )
                for name in weights
            }
            if look_ahead:
                new_columns |= {
                    f"{name}_next": lead(name).over(window) for name in weights
                }
            return df.withColumns(new_columns)

        ranged_df = df.withColumn(_RANGE_COLUMN, self._range_number())
        window = Window.partitionBy(*self.groups, _RANGE_COLUMN).orderBy(
            desc(_START_FLAG_COLUMN), *sort_exprs
        )
        running_window = _cumulative_window(window, 0)
        new_columns = {
            f"{name}_upto": F.sum(name).over(running_window) for name in weights
        }
        new_columns |= {
            f"{name}_total": first(f"{name}_total").over(running_window)
            for name in weights
        }
        for name in weights if look_ahead else ():
            first_in_next_range = first(f"{name}_next").over(running_window)
            new_columns[f"{name}_next"] = coalesce(
                lead(name).over(window), first_in_next_range
            )
        offsets_df = self._openings(ranged_df, weights, look_ahead)
        return (
            ranged_df.unionByName(offsets_df, allowMissingColumns=True)
            .withColumns(new_columns)
            .filter(isnull(_START_FLAG_COLUMN))
            .drop(_RANGE_COLUMN, _START_FLAG_COLUMN)
        )

    def _openings(
        self, ranged_df: DataFrame, weights: Sequence[str], look_ahead: bool
    ) -> DataFrame:
        """Build one offset row per range holding the total weight of all preceding ranges."""
        group_window = Window.partitionBy(*self.groups).orderBy(
            self._sorted(_RANGE_COLUMN)
        )
        first_by = max_by if self.descending else min_by
        sort_key = struct(*self.order) if len(self.order) > 1 else self.order[0]
        agg_exprs = [lit(True).alias(_START_FLAG_COLUMN)]
        for name in weights:
            range_sum = F.sum(ranged_df[name])
            agg_exprs.append(
                F.sum(range_sum).over(_cumulative_window(group_window, -1)).alias(name)
            )
            agg_exprs.append(
                F.sum(range_sum)
                .over(_cumulative_window(group_window, _UNBOUNDED_FOLLOWING))
                .alias(f"{name}_total")
            )
            if look_ahead:
                first_weight = first_by(ranged_df[name], sort_key)
                agg_exprs.append(
                    lead(first_weight).over(group_window).alias(f"{name}_next")
                )
        return ranged_df.groupBy(*self.groups, _RANGE_COLUMN).agg(*agg_exprs)

    def _sorted(self, name: str) -> Column:
        return desc(name) if self.descending else asc(name)

    def _range_number(self) -> Column:
        """Count the range boundaries at or below the row's value using binary search."""
        value = col(self.order[0])
        boundaries = lit(list(self.cuts))
        steps = [1 << bit for bit in reversed(range(len(self.cuts).bit_length()))]

        def advance(acc: Column, step: Column) -> Column:
            candidate = acc + step
            return when(
                value >= try_element_at(boundaries, candidate), candidate
            ).otherwise(acc)

        return aggregate(lit(steps), lit(0), advance)


def _cumulative_window(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
