"""Parse requests, predictions and failures from the scoring service's text logs.

A regex checks each line's format, and fields are then extracted by splitting on delimiters,
which is much cheaper than re-running the regex for each field.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    isnull,
    regexp_extract,
    when,
)

from riskloom.functions.times import hour_start
from riskloom.session import rows_per_task

# Service log line formats. A request path is a slash followed by any characters.
_TIMESTAMP_PATTERN = (
    r"(?s)\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}"
)
_DECIMAL_PATTERN = r"[0-9]+\.[0-9]{4}"
_COMPLETED_PATTERN = rf"INFO Completed [A-Z]+ /.* -> [0-9]{{3}} in {_DECIMAL_PATTERN}s"
_FAILED_PATTERN = r"ERROR Request failed: [A-Z]+ /.*"
_PREDICTION_PATTERN = (
    rf"INFO Prediction completed: [01] \(confidence={_DECIMAL_PATTERN}\)"
)
_ERROR_TYPE_PATTERN = r"\A([A-Za-z][A-Za-z0-9._]*+)(?:: |\z)"

LINE_KEY = ("log_id", "line_no")


def request_events(lines: DataFrame) -> DataFrame:
    """Return one event per completed or failed request line, for batch or streaming input.

    Failed requests are logged without a status or latency and are assigned status 500.
    """
    is_failed = "substr(line, 25, 5) = 'ERROR'"
    status_suffix = "substring_index(line, ' -> ', -1)"
    path_with_suffix = "substr(line, instr(line, '/'))"
    path = f"left({path_with_suffix}, length({path_with_suffix}) - length({status_suffix}) - 4)"
    return _filter_log_lines(
        lines, f"(?:{_COMPLETED_PATTERN}|{_FAILED_PATTERN})"
    ).selectExpr(
        *LINE_KEY,
        "instance_id",
        "ts",
        "substring_index(substring_index(line, ' /', 1), ' ', -1) AS http_method",
        f"IF({is_failed}, {path_with_suffix}, {path}) AS endpoint",
        f"IF({is_failed}, 500, int(left({status_suffix}, 3))) AS http_status",
        f"IF({is_failed}, NULL, double(btrim(substring_index(line, ' ', -1), 's'))) AS latency_s",
    )


def prediction_mix(lines: DataFrame) -> DataFrame:
    """Aggregate prediction counts, positive share and confidence by instance and hour."""
    return (
        _filter_log_lines(lines.filter(col("line").endswith(")")), _PREDICTION_PATTERN)
        .select(
            *LINE_KEY,
            "instance_id",
            hour_start("ts").alias("hour_start"),
            expr("contains(line, ': 1 (') AS positive"),
            expr("double(btrim(substring_index(line, '=', -1), ')')) AS confidence"),
        )
        .distinct()
        .groupBy("instance_id", "hour_start")
        .agg(
            count("*").alias("predictions"),
            count_if("positive").alias("positives"),
            expr("count_if(positive) / count(*) AS positive_share"),
            avg("confidence").alias("mean_confidence"),
            F.min("confidence").alias("min_confidence"),
        )
    )


def failure_causes(lines: DataFrame) -> DataFrame:
    """Return each failed request with its traceback length and the traceback's last error type.

    A log entry runs from a line that starts with a digit up to the next such line.
    Logs are split into blocks of lines so that no log has to fit in a single task. Each block is
    aggregated into partial entries, and only those at block boundaries are merged across blocks.
    """
    failed_at = when(_matches_log_pattern(_FAILED_PATTERN), _parse_log_timestamp())
    error_type = regexp_extract("line", _ERROR_TYPE_PATTERN, 1)
    parsed_lines = lines.select(
        *LINE_KEY,
        expr(f"line_no DIV {rows_per_task(lines.sparkSession)} AS block"),
        expr("left(line, 1) BETWEEN '0' AND '9' AS opens"),
        failed_at.alias("ts"),
        when(failed_at.isNotNull(), expr("substr(line, instr(line, '/'))")).alias(
            "endpoint"
        ),
        error_type.alias("error_type"),
    ).distinct()

    block_window = Window.partitionBy("log_id", "block")
    running_block_window = block_window.orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, 0
    )
    partial_entries = (
        parsed_lines.withColumn(
            "entry", F.max(expr("IF(opens, line_no, NULL)")).over(running_block_window)
        )
        .groupBy("log_id", "block", "entry")
        .agg(
            F.max("ts").alias("ts"),
            F.max("endpoint").alias("endpoint"),
            expr("count_if(NOT opens) AS trace_lines"),
            expr(
                "max(IF(error_type = '', NULL, struct(line_no, error_type))) AS last_error"
            ),
        )
        .withColumn(
            "at_edge",
            isnull("entry") | (col("entry") == F.max("entry").over(block_window)),
        )
        .filter("at_edge OR ts IS NOT NULL")
    )

    merge_window = Window.partitionBy("log_id", expr("IF(at_edge, NULL, block)"))
    running_merge_window = merge_window.orderBy("block", "entry").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        partial_entries.withColumn("line_no", F.max("entry").over(running_merge_window))
        .groupBy(*LINE_KEY)
        .agg(
            F.max("ts").alias("ts"),
            F.max("endpoint").alias("endpoint"),
            F.sum("trace_lines").alias("trace_lines"),
            F.max("last_error")["error_type"].alias("error_type"),
        )
        .filter("ts IS NOT NULL")
    )


def _matches_log_pattern(message_pattern: str) -> Column:
    return col("line").rlike(rf"{_TIMESTAMP_PATTERN} {message_pattern}\z")


def _parse_log_timestamp() -> Column:
    """Parse the line's leading timestamp, returning null for an invalid date or time."""
    return expr("try_cast(replace(left(line, 23), ',', '.') AS TIMESTAMP_NTZ)")


def _filter_log_lines(lines: DataFrame, message_pattern: str) -> DataFrame:
    return (
        lines.filter(_matches_log_pattern(message_pattern))
        .withColumn("ts", _parse_log_timestamp())
        .filter("ts IS NOT NULL")
    )
