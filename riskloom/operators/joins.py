"""Null-safe joins and salted joins for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)

from riskloom.functions.columns import constant_array, private_name
from riskloom.session import shuffle_partitions

_SAMPLES_PER_TASK = 32
_SAMPLES_PER_SALT = 8


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``join_keys`` with null-safe equality, preserving the column order of ``left_df``."""
    key_aliases = {key: private_name("key") for key in join_keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left_df.join(right_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def draw(df: DataFrame, sample_size: int) -> DataFrame:
    """Sample about ``sample_size`` rows to plan partitioning. Results must not depend on them."""
    return df.sample(min(1.0, sample_size / max(1, df.count())), seed=0)


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "left",
) -> DataFrame:
    """Join ``lookup_df``, which has one row per key, to ``df`` with null-safe equality.

    Rows with a hot key are salted by their ``salt_by`` column into buckets of about a quarter of
    a partition, and the matching lookup row is replicated for each salt. Hot keys are detected by
    sampling, so ``df`` should be materialized or otherwise cheap to rescan.
    """
    key_hash = xxhash64(
        *[col(name).try_cast(df.schema[name].dataType) for name in join_keys]
    )
    num_partitions = shuffle_partitions(df.sparkSession)
    sample_df = draw(
        df.select(key_hash.alias("key")), _SAMPLES_PER_TASK * num_partitions
    )
    hot_keys_df = (
        sample_df.groupBy("key").count().filter(col("count") >= 2 * _SAMPLES_PER_SALT)
    )
    salt_counts = {
        hash_value: count // _SAMPLES_PER_SALT
        for hash_value, count in hot_keys_df.collect()
    }
    if not salt_counts:
        return join_null_safe(df, lookup_df, join_keys, how)
    salt_col = private_name("salt")
    num_salts = _salt_count(key_hash, salt_counts)
    salted_df = df.withColumn(salt_col, pmod(F.hash(salt_by), num_salts))
    replicated_df = lookup_df.withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    return join_null_safe(salted_df, replicated_df, [*join_keys, salt_col], how).drop(
        salt_col
    )


def _salt_count(key_hash: Column, salt_counts: dict[int, int]) -> Column:
    salt_map = map_from_arrays(
        constant_array(salt_counts, "LONG"), constant_array(salt_counts.values(), "INT")
    )
    return when(key_hash.isin(*salt_counts), salt_map[key_hash]).otherwise(1)
