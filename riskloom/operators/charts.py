"""Chart data for histograms, density curves and scatter plots.

Charts are computed from a :class:`Distribution` of columns, overall or by binary label. Its summary
has one or two rows per column, so it is small enough to broadcast.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, explode, expr

from riskloom.functions.numbers import TOLERANCE
from riskloom.functions.sql_text import literal, quoted
from riskloom.operators.distributions import Distribution
from riskloom.operators.frames import missing_as_null, repeat_rows, snap_zeros
from riskloom.sources.scratch import materialize

CURVE_POINTS = 200
PAIR_BINS = 32

# The larger of the bin counts from Sturges' rule and the Freedman-Diaconis rule.
_RAW_BIN_COUNT_SQL = f"""(greatest(
    log2(n) + 1, try_divide(max_value - min_value, 2 * iqr * pow(n, -1D / 3))) - {TOLERANCE})"""

# The bin count is a double because one extreme outlier can overflow any integer type.
_BIN_COUNT_SQL = f"greatest(double(ceil({_RAW_BIN_COUNT_SQL})), {_RAW_BIN_COUNT_SQL})"

# Scott's rule.
_BANDWIDTH_SQL = "std * pow(n, -0.2D)"

# Beyond this many bandwidths, the Gaussian kernel is below 1e-31 of its peak.
_KERNEL_CUTOFF = 12


def histograms(distribution: Distribution) -> DataFrame:
    """Compute equal-width bins per column, empty ones included; constant columns get a unit bin."""
    bin_specs = materialize(
        distribution.summary()
        .filter("n > 0")
        .selectExpr(
            "*", "n_distinct = 1 AS flat", f"int(IF(flat, 1, {_BIN_COUNT_SQL})) AS bins"
        )
        .selectExpr(
            "feature",
            "bins",
            "IF(flat, min_value - 0.5D, min_value) AS start",
            "IF(flat, 1D, (max_value - min_value) / bins) AS width",
        )
    )
    binned_counts = (
        distribution.counts.filter("value IS NOT NULL")
        .join(broadcast(bin_specs), "feature")
        .withColumn(
            "bin", expr(f"least(int((value - start) / width + {TOLERANCE}), bins - 1)")
        )
    )
    zero_counts = repeat_rows(bin_specs, "bins", "bin").selectExpr("*", "0L AS copies")
    return (
        binned_counts.drop("value")
        .unionByName(zero_counts)
        .groupBy("feature", "bin", "start", "width")
        .agg(F.sum("copies").alias("n_values"))
        .selectExpr(
            "feature",
            "bin",
            "start + bin * width AS left_edge",
            "start + (bin + 1) * width AS right_edge",
            "n_values",
        )
        .transform(snap_zeros)
    )


def density_curves(distribution: Distribution) -> DataFrame:
    """Compute a Gaussian KDE over each column's range; ``curve_count`` uses the histogram scale."""
    curve_specs = (
        distribution.summary()
        .filter("n_distinct > 1")
        .selectExpr(
            "feature",
            f"{_BANDWIDTH_SQL} AS bandwidth",
            "min_value AS start",
            "max_value - min_value AS span",
            "n",
            f"{_BIN_COUNT_SQL} AS bins",
        )
    )
    return snap_zeros(
        _kernel_sums(distribution, curve_specs).selectExpr(
            "feature",
            "point_no",
            "x",
            "mass / n AS density",
            "mass * span / bins AS curve_count",
        )
    )


def class_density_curves(distribution: Distribution) -> DataFrame:
    """Compute a KDE per column and class, scaled by the class proportion.

    Each curve extends three bandwidths beyond the observed range.
    """
    curve_specs = (
        distribution.summary()
        .withColumn("all_classes", F.sum("n").over(Window.partitionBy("feature")))
        .filter("n_distinct > 1")
        .withColumn("bandwidth", expr(_BANDWIDTH_SQL))
        .selectExpr(
            *distribution.groups,
            "bandwidth",
            "min_value - 3 * bandwidth AS start",
            "max_value - min_value + 6 * bandwidth AS span",
            "all_classes",
        )
    )
    return snap_zeros(
        _kernel_sums(distribution, curve_specs).selectExpr(
            *reversed(distribution.groups),
            "point_no",
            "x",
            "mass / all_classes AS density",
        )
    )


def pair_distribution(
    df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Compute a 2D histogram per class and column pair, to avoid plotting a point for every row."""
    df = missing_as_null(df.select(*map(quoted, [label_col, *columns])))
    ranges = df.selectExpr(
        *[f"struct(min({name}), max({name}))" for name in map(quoted, columns)]
    ).first()
    bin_exprs = {
        name: expr(_pair_bin_sql(name, *bounds))
        for name, bounds in zip(columns, ranges)
    }
    pairs = [
        f"{literal(x)}, {literal(y)}, {quoted(x)}, {quoted(y)}"
        for x, y in combinations(columns, 2)
    ]
    stack_sql = f"stack({len(pairs)}, {', '.join(pairs)}) AS (feature_x, feature_y, bin_x, bin_y)"
    return (
        df.withColumns(bin_exprs)
        .selectExpr(quoted(label_col), stack_sql)
        .filter("bin_x IS NOT NULL AND bin_y IS NOT NULL")
        .groupBy("feature_x", "feature_y", quoted(label_col), "bin_x", "bin_y")
        .agg(count("*").alias("n"))
    )


def _pair_bin_sql(name: str, low: float | None, high: float | None) -> str:
    if low == high:
        return f"nvl2({quoted(name)}, 0, NULL)"
    position_sql = (
        f"{PAIR_BINS} * ({quoted(name)} - {literal(low)}) / {literal(high - low)}"
    )
    return f"nvl2({quoted(name)}, least(int({position_sql} + {TOLERANCE}), {PAIR_BINS - 1}), NULL)"


def _kernel_sums(distribution: Distribution, curve_specs: DataFrame) -> DataFrame:
    """Expand each curve spec into grid points with ``point_no``, ``x`` and summed kernel ``mass``.

    The grid runs from ``start`` to ``start + span``. Each distinct value contributes only to
    points within the kernel cutoff.
    """
    last_index = CURVE_POINTS - 1
    x_sql = f"start + point_no * span / {last_index}"
    cutoff_sql = f"{_KERNEL_CUTOFF} * bandwidth"
    nearby_points_sql = f"""sequence(int(greatest(0, floor((value - {cutoff_sql} - start) / span * {last_index}))),
                          int(least({last_index}, ceil((value + {cutoff_sql} - start) / span * {last_index}))))"""
    kernel_sql = f"exp(-0.5D * pow(({x_sql} - value) / bandwidth, 2)) / (bandwidth * sqrt(2 * pi()))"
    curve_specs = materialize(curve_specs)
    contributions = (
        distribution.counts.filter("value IS NOT NULL")
        .join(broadcast(curve_specs), list(distribution.groups))
        .withColumn("point_no", explode(expr(nearby_points_sql)))
        .selectExpr(*curve_specs.columns, "point_no", f"copies * {kernel_sql} AS mass")
    )
    grid_points = curve_specs.selectExpr(
        "*", f"explode(sequence(0, {last_index})) AS point_no", "0D AS mass"
    )
    return (
        contributions.unionByName(grid_points)
        .groupBy(*curve_specs.columns, "point_no")
        .agg(F.sum("mass").alias("mass"))
        .withColumn("x", expr(x_sql))
    )
