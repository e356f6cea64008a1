"""Helpers for temporary column names, array literals, row hashes and local bindings."""

import json
import re
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, from_json, lit, transform, xxhash64

from riskloom.functions.sql_text import quoted


def private_name(purpose: str) -> str:
    """Generate a temporary column name with a random suffix to avoid collisions."""
    return f"_{purpose}_{uuid.uuid4().int % 10**12}"


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal without making a JVM call per element."""
    return from_json(lit(json.dumps(list(values))), f"ARRAY<{element_type}>")


def row_hash(df: DataFrame) -> Column:
    """Return a 64-bit hash of all columns except those with unhashable map or variant types."""
    hashable_cols = [
        name for name, dtype in df.dtypes if not re.search(r"map<|\bvariant\b", dtype)
    ]
    return xxhash64(*map(quoted, hashable_cols))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is referenced many times."""
    return transform(array(value), lambda x: body(x))[0]
