"""Cumulative latency histograms, stored as one column per bucket."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from riskloom.functions.sql_text import quoted

# Bucket upper bounds in seconds, formatted as in a sample's ``le`` label.
BUCKET_BOUNDS = (
    "0.005",
    "0.01",
    "0.025",
    "0.05",
    "0.075",
    "0.1",
    "0.25",
    "0.5",
    "0.75",
    "1.0",
    "2.5",
    "5.0",
    "7.5",
    "10.0",
    "+Inf",
)
BUCKET_COLUMNS = {
    bound: "le_" + bound.strip("+").lower().replace(".", "_") for bound in BUCKET_BOUNDS
}
TOTAL_COUNT_COLUMN = BUCKET_COLUMNS["+Inf"]


def bucket_counts(latency_col: str) -> list[Column]:
    """Return aggregate expressions that count the latencies at or below each bucket bound."""
    return [
        expr(f"count_if({quoted(latency_col)} <= double('{bound}')) AS {bucket_col}")
        for bound, bucket_col in BUCKET_COLUMNS.items()
    ]


def bucket_percentile(percentile: int, slack: float = 0.0) -> Column:
    """Estimate a percentile by linear interpolation in the first bucket that reaches its rank.

    Returns the highest finite bound for the ``+Inf`` bucket and null for an empty histogram.
    Integer counts are compared exactly; ``slack`` is the relative tolerance for buckets of rates.
    """
    scaled_rank = f"{percentile} * {TOTAL_COUNT_COLUMN}"
    threshold = f"{scaled_rank} * {1 - slack!r}D" if slack else scaled_rank
    branches, lower, prev_count = [], "0", "0"
    for upper in BUCKET_BOUNDS[:-1]:
        count = BUCKET_COLUMNS[upper]
        fraction = f"({scaled_rank} / 100 - {prev_count}) / ({count} - {prev_count})"
        branches.append(
            f"WHEN 100 * {count} >= {threshold} THEN {lower}D + ({upper}D - {lower}D) * {fraction}"
        )
        lower, prev_count = upper, count
    return expr(
        f"CASE WHEN {TOTAL_COUNT_COLUMN} <= 0 THEN NULL {' '.join(branches)} ELSE {lower}D END"
    )
