"""Tests for joins on skewed keys."""

from collections import Counter

from pyspark.sql.functions import spark_partition_id

from riskloom.operators.frames import create_small_df
from riskloom.operators.joins import salted_lookup_join
from tests.support import simulate_cluster_planning


def test_salted_lookup_join_distributes_hot_key_and_is_null_safe(spark):
    skewed_df = spark.range(4000).selectExpr(
        "id", "if(id % 4 = 0, id % 400, NULL) AS key"
    )
    lookup_df = create_small_df(
        spark, [(None, "hot"), (4, "four"), (5, "unused")], "key INT, name STRING"
    )
    with simulate_cluster_planning(spark):
        joined_df = salted_lookup_join(skewed_df, lookup_df, ["key"], "id").withColumn(
            "task", spark_partition_id()
        )
        actual = joined_df.collect()
    assert sorted(row.id for row in actual) == list(range(4000))
    assert all(row.name == {None: "hot", 4: "four"}.get(row.key) for row in actual)
    assert max(Counter(row.task for row in actual).values()) < 1500
