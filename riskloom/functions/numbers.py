"""Expressions for missing values, numeric parsing, labels and predictions."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.sql_text import quoted

# Absolute tolerance for floating-point rounding error.
TOLERANCE = 1e-9

# A decimal number with optional sign, exponent and surrounding spaces. The quantifiers are
# possessive so that a long run of digits is matched in linear time.
NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def finite_sql(expr: str) -> str:
    """Build a SQL expression that replaces NaN and infinite values with null."""
    return f"IF(abs({expr}) < double('inf'), {expr}, NULL)"


def finite(name: str) -> Column:
    """Cast the column to double, replacing NaN and infinite values with null."""
    return F.expr(finite_sql(f"double({quoted(name)})"))


def parse_number_sql(expr: str) -> str:
    """Build a SQL expression that parses a string as a double, or returns null if it is invalid.

    A plain cast would also accept ``1d``, ``NaN`` and hexadecimal notation. Overflow produces
    infinity, which callers treat as missing.
    """
    return f"IF({expr} RLIKE r'{NUMBER_PATTERN}', try_cast({expr} AS DOUBLE), NULL)"


def snap_to_zero(name: str) -> Column:
    """Replace values within ``TOLERANCE`` of zero with zero."""
    return F.expr(f"IF(abs({quoted(name)}) <= {TOLERANCE}, 0D, {quoted(name)})")


def binary_label(grade_col: str) -> Column:
    """Return 1 for a positive grade and 0 otherwise, including when the grade is missing."""
    return F.expr(f"IF(nanvl(double({quoted(grade_col)}), 0D) > 0, 1, 0)")


def predicted_class(prob_col: str) -> Column:
    """Return 1 if the class 1 probability exceeds 0.5, or 0 if it is at most 0.5."""
    return F.expr(f"int({quoted(prob_col)} > 0.5D)")


def confidence(prob_col: str) -> Column:
    """Return the predicted class probability, rounded half to even to four decimal places."""
    return F.expr(f"bround(greatest({quoted(prob_col)}, 1 - {quoted(prob_col)}), 4)")


def indicator_name(column: str, level: float | str | bool) -> str:
    """Return a level's one-hot column name, with numbers in shortest decimal form: cp_2, cp_2.5."""
    if isinstance(level, (str, bool)):
        return f"{column}_{level}"
    return f"{column}_{np.format_float_positional(float(level) + 0.0, trim='-')}"
