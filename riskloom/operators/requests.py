"""Parse, validate and respond to JSON scoring requests in batch or streaming mode."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, exists, expr, isnull, posexplode, when

from riskloom.functions import strict_json
from riskloom.functions.sql_text import literal, quoted
from riskloom.operators.frames import with_column_once
from riskloom.schema import FEATURES

# Validation outcomes and their HTTP status codes.
ACCEPTED = "accepted"
MISSING_FIELD = "missing_field"
NOT_OBJECT = "not_object"
BAD_VALUE = "bad_value"
HTTP_STATUS_CODES = {ACCEPTED: 200, MISSING_FIELD: 400, NOT_OBJECT: 422, BAD_VALUE: 500}


def parse_records(
    requests_df: DataFrame,
    passthrough_columns: Sequence[str],
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Parse each ``payload``, a JSON object or an array of objects, into one row per record.

    ``item_no`` is the record's 1-based array position. Missing and invalid values become null.
    """
    prefixed_payload = strict_json.prefix_strings("payload")
    is_array = col("payload").rlike(r"\A\s*+\[")
    members = when(is_array, strict_json.array_members(prefixed_payload)).otherwise(
        array(prefixed_payload)
    )
    values = strict_json.object_values(col("member"), features)
    return (
        requests_df.select(
            *passthrough_columns,
            is_array.alias("listed"),
            posexplode(members).alias("at", "member"),
        )
        .filter("NOT listed OR startswith(member, '{')")
        .transform(with_column_once, "_values", values)
        .filter("_values IS NOT NULL")
        .withColumn("_numbers", strict_json.as_numbers("_values"))
        .selectExpr(
            *passthrough_columns, "at + 1 AS item_no", *_feature_columns(features)
        )
    )


def validate_payloads(
    requests_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Validate each ``payload``, adding its ``outcome``, first failing ``field`` and features.

    A payload is accepted if it is a single JSON object with every feature set to null, a boolean,
    a number or a numeric string. Extra keys are ignored, and ranges aren't checked. Only payloads
    with a null feature are parsed again, to distinguish an explicit null from a missing key.
    """
    names_sql = f"array({', '.join(map(literal, features))})"
    first_missing = f"get(array_except({names_sql}, json_object_keys(payload)), 0)"
    invalid_fields = f"filter({names_sql}, (name, at) -> _values[at] IS NOT NULL AND _numbers[at] IS NULL)"
    errors = when(
        exists("_numbers", isnull),
        expr(
            f"struct({first_missing} AS absent, get({invalid_fields}, 0) AS unusable)"
        ),
    )
    values = strict_json.object_values(strict_json.prefix_strings("payload"), features)
    return (
        with_column_once(requests_df, "_values", values)
        .transform(with_column_once, "_numbers", strict_json.as_numbers("_values"))
        .transform(with_column_once, "_faults", errors)
        .selectExpr(
            *map(quoted, requests_df.columns),
            f"""CASE WHEN _values IS NULL THEN '{NOT_OBJECT}'
                     WHEN _faults.absent IS NOT NULL THEN '{MISSING_FIELD}'
                     WHEN _faults.unusable IS NOT NULL THEN '{BAD_VALUE}'
                     ELSE '{ACCEPTED}' END AS outcome""",
            "nvl2(_values, coalesce(_faults.absent, _faults.unusable), NULL) AS field",
            *_feature_columns(features),
        )
    )


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the requests that passed validation and can be scored."""
    return validated_df.filter(col("outcome") == ACCEPTED).drop("outcome", "field")


def build_responses(
    requests_df: DataFrame, score_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Build a response per request with an HTTP status and any error detail or prediction.

    ``score_fn`` adds ``prediction`` and ``confidence`` to a DataFrame of features.
    """
    status_cases = " ".join(
        f"WHEN '{outcome}' THEN {status}"
        for outcome, status in HTTP_STATUS_CODES.items()
    )
    return score_fn(validate_payloads(requests_df)).selectExpr(
        "request_id",
        f"CASE outcome {status_cases} END AS status",
        f"IF(outcome = '{MISSING_FIELD}', 'Missing field: ' || field, NULL) AS detail",
        f"IF(outcome = '{ACCEPTED}', prediction, NULL) AS prediction",
        f"IF(outcome = '{ACCEPTED}', confidence, NULL) AS confidence",
    )


def _feature_columns(features: Sequence[str]) -> list[str]:
    return [
        f"_numbers[{index}] AS {quoted(name)}" for index, name in enumerate(features)
    ]
