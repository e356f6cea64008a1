"""Split documents into contiguous, size-balanced shards using global prefix sums of byte sizes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    octet_length,
    row_number,
    xxhash64,
)

from riskloom.functions.columns import constant_array, private_name
from riskloom.llm.batches import text_or_empty
from riskloom.llm.prefix_sums import Ranges, exclusive_prefix_sum
from riskloom.sources.scratch import materialize


def assign_shards(docs: DataFrame, num_shards: int) -> DataFrame:
    """Add each document's ``size``, 0-based ``shard`` and gapless 0-based ``slot`` in that shard.

    The size is the text's UTF-8 bytes plus one for a separator, so a null or empty text has size
    1. Documents are ordered by ``doc_id``, the total byte range is split evenly, and each document
    is assigned to the shard containing its midpoint. A shard therefore deviates from its target
    size by at most the largest document, and is empty only if a document exceeds the target size.

    Null ids sort first. Duplicate rows and ids each get their own slot, ordered by text hash.
    Other columns are preserved, but the three new columns overwrite any with the same name.

    Only sizes are shuffled to find the shard boundaries. The documents are shuffled once, by id
    range, so parallelism does not depend on the shard count. Skewed ids span several ranges.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    salt_col, range_col, rank_col = map(private_name, ("lot", "range", "rank"))
    text = text_or_empty()
    sized_docs = docs.withColumns(
        {"size": octet_length(text).cast("long") + 1, salt_col: xxhash64(text)}
    )
    sizes_df = materialize(sized_docs.select("doc_id", salt_col, "size"))
    ranges = Ranges.of(sizes_df, "doc_id")
    byte_offsets, row_offsets = ranges.offsets(
        sizes_df, ranges.number(salt_col), col("size"), lit(1)
    )

    def add_shard_and_rank(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(range_col).orderBy("doc_id", salt_col, "size")
        size = col("size")
        start = constant_array(byte_offsets, "LONG")[
            col(range_col)
        ] + exclusive_prefix_sum(size, window)
        global_rank = (
            constant_array(row_offsets, "LONG")[col(range_col)]
            + row_number().over(window)
            - 1
        )
        twice_midpoint = (2 * start + size).cast("decimal(20, 0)")
        shard = call_function(
            "div", twice_midpoint * num_shards, lit(2 * max(1, byte_offsets[-1]))
        )
        partitioned_df = df.withColumn(
            range_col, ranges.number(salt_col)
        ).repartitionById(ranges.count, range_col)
        return partitioned_df.withColumns(
            {"shard": shard.cast("int"), rank_col: global_rank}
        )

    min_rank_by_shard = dict(
        add_shard_and_rank(sizes_df).groupBy("shard").min(rank_col).collect()
    )
    first_ranks = constant_array(
        [min_rank_by_shard.get(shard) for shard in range(num_shards)], "LONG"
    )
    slot = col(rank_col) - first_ranks[col("shard")]
    return (
        add_shard_and_rank(sized_docs)
        .withColumn("slot", slot)
        .drop(salt_col, range_col, rank_col)
    )


def write_shards(docs: DataFrame, output_dir: str, num_shards: int) -> DataFrame:
    """Write the result of :func:`assign_shards` to a new directory and read it back.

    Each shard is a Parquet partition ``shard=N``. Reading its files in name order gives its
    documents in slot order.
    """
    sharded_df = assign_shards(docs, num_shards)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)
