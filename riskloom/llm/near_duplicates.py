"""Near-duplicate detection using ProbMinHash sketches, LSH banding and exact verification.

Two documents share an edge if their sketches match in a whole band and their exact similarity meets
the threshold. A bucket (the documents that share a band) can hold much of a corpus, so its pairs
are never materialized:

1. Exact duplicates are collapsed into one representative document.
2. Each bucket's members are compared with its leader, the member with the smallest id. This
   connects most groups in linear time.
3. If a bucket still spans several groups, every member outside its largest group is compared with
   all members, in tiles of bounded size. No edge is lost, regardless of bucket size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    octet_length,
    row_number,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from riskloom.functions.columns import private_name, row_hash
from riskloom.functions.sql_text import quoted
from riskloom.llm.batches import (
    to_binary_array,
    select_id_and_text,
    slice_batches,
    text_or_empty,
)
from riskloom.llm.components import EDGE_SCHEMA, connected_components, with_component
from riskloom.llm.probminhash import (
    REGISTER_TYPE,
    Shingles,
    group_similar,
    min_matching_registers,
    compute_sketches,
)
from riskloom.operators.joins import salted_lookup_join
from riskloom.session import shuffle_partitions
from riskloom.sources.scratch import frees_scratch, materialize

_SLICE_BYTES = 1 << 18

# Allowed registers per band. With fewer, dissimilar texts would collide in buckets by chance.
_BAND_SIZES = range(3, 9)
_MIN_THRESHOLD = 0.3

# Fixed per-document overhead added to the text size, which bounds the number of pairs in a tile.
_DOCUMENT_BYTES = 8192

# A few probe documents are cheap to replicate, so the rest of their pool uses small blocks.
_NON_PROBE_TO_PROBE_RATIO = 32


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair of similarity ``s`` shares no band with probability ``(1 - s ** band_size) ** bands``:
    by default three in a million at the threshold. ``block_bytes`` is the amount of text on each
    side of a tile. It bounds task memory without affecting recall.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5
    block_bytes: int = 1 << 22

    @classmethod
    def at(cls, threshold: float, shingle_words: int = 5) -> "Similarity":
        """Choose bands whose false negative rate at ``threshold`` is no worse than the default's.

        Uses the longest band in which a pair at the threshold collides at least as often as it
        does with the default settings.
        """
        if not _MIN_THRESHOLD <= threshold <= 1:
            raise ValueError(f"The threshold must be from {_MIN_THRESHOLD} to 1")
        if shingle_words < 1:
            raise ValueError("A shingle must have at least one word")
        default_match_prob = cls.threshold**cls.band_size
        band_size = max(
            (n for n in _BAND_SIZES if threshold**n >= default_match_prob),
            default=_BAND_SIZES[0],
        )
        mismatch_prob = 1 - threshold**band_size
        bands = (
            math.ceil(cls.bands * math.log(1 - default_match_prob, mismatch_prob))
            if mismatch_prob
            else 1
        )
        return cls(threshold, shingle_words, bands, band_size)

    @property
    def registers(self) -> int:
        """The number of registers in a sketch."""
        return self.bands * self.band_size


def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``group_id`` and a ``kept`` flag, set once per group.

    A group is a connected component, identified by its smallest document id. Shingles ignore case
    and whitespace. A text shorter than one shingle matches only texts with the same words, so null,
    empty and blank texts form one group. Rows that share an id count as one document, represented
    by the text with the smallest digest. Rows with a null id are dropped.
    """
    return _assign_groups(docs, similarity).select("doc_id", "group_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row, with all its columns, per group of :func:`near_duplicate_groups`.

    Ties on id and text are broken by a hash of the other columns, so the result is deterministic.
    """
    digest_col = private_name("digest")
    row_number_col = private_name("turn")
    representatives = (
        _assign_groups(docs, similarity)
        .filter("kept")
        .withColumnRenamed("digest", digest_col)
    )
    join_keys = ["doc_id", digest_col]
    deduped = docs.withColumn(digest_col, _text_digest()).join(
        representatives.hint("shuffle_hash"), join_keys, "semi"
    )
    dedup_window = Window.partitionBy(join_keys).orderBy(row_hash(docs.drop("text")))
    deduped = deduped.withColumn(
        row_number_col, row_number().over(dedup_window)
    ).filter(col(row_number_col) == 1)
    return deduped.select(*map(quoted, docs.columns))


@frees_scratch
def _assign_groups(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign each document to a group, including the ``digest`` of its representative text."""
    texts = (
        select_id_and_text(docs)
        .dropna(subset="doc_id")
        .withColumn("digest", _text_digest())
    )
    sketches = materialize(_compute_sketches(texts, similarity))
    doc_digests = materialize(
        sketches.groupBy("doc_id").agg(F.min("digest").alias("digest"))
    )
    representatives = doc_digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    unique_docs = materialize(
        sketches.join(representatives, ["doc_id", "digest"], "semi")
    )

    members = materialize(_find_candidate_buckets(unique_docs, similarity))
    candidates = unique_docs.join(members.select("doc_id").distinct(), "doc_id", "semi")
    # Use a hash join built on the narrow side to avoid sorting the texts.
    candidate_texts = texts.join(
        candidates.hint("shuffle_hash"), ["doc_id", "digest"], "semi"
    )
    candidate_texts = materialize(
        candidate_texts.dropDuplicates(["doc_id", "digest"]).drop("digest")
    )

    components = connected_components(
        _verify_candidates(_build_leader_pools(members), candidate_texts, similarity)
    )
    cross_group = materialize(
        _find_cross_group_buckets(members, components, similarity)
    )
    if not cross_group.isEmpty():
        edges = _verify_candidates(
            _build_cross_group_pools(cross_group, unique_docs, similarity),
            candidate_texts,
            similarity,
        )
        components = connected_components(components.union(edges))

    digest_groups = with_component(
        unique_docs.select("digest", "doc_id"), components, "doc_id", "digest"
    )
    return salted_lookup_join(
        doc_digests, digest_groups.drop("doc_id"), ["digest"], "doc_id"
    ).selectExpr(
        *doc_digests.columns, "component AS group_id", "doc_id = component AS kept"
    )


def _text_digest() -> Column:
    return substring(unhex(sha2(text_or_empty(), 256)), 1, 16)


def _compute_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            shingles = Shingles.of(batch["text"], similarity.shingle_words)
            offsets = np.arange(len(batch) + 1) * similarity.registers
            sketches = to_binary_array(
                compute_sketches(shingles, similarity.registers).ravel(), offsets
            )
            yield batch.drop_columns("text").append_column("sketch", sketches)

    sized_texts = texts.withColumn(
        "load", octet_length("text").cast("long") + _DOCUMENT_BYTES
    )
    return sized_texts.mapInArrow(
        sketch_batches, "doc_id LONG, digest BINARY, load LONG, sketch BINARY"
    )


def _band_hashes(num_bands: int, band_size: int) -> Column:
    """Hash each band of the sketch together with its index."""
    band_bytes = band_size * REGISTER_TYPE.itemsize
    return transform(
        sequence(lit(0), lit(num_bands - 1)),
        lambda band: xxhash64(
            band, substring("sketch", band * band_bytes + 1, band_bytes)
        ),
    )


def _find_candidate_buckets(
    unique_docs: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the members of each non-singleton ``bucket``, with its smallest id as ``leader``."""
    bucket = explode(_band_hashes(similarity.bands, similarity.band_size))
    members = unique_docs.select(bucket.alias("bucket"), "doc_id", "load")
    id_bounds = F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    shared_buckets = (
        members.groupBy("bucket").agg(*id_bounds).filter("leader < last").drop("last")
    )
    return salted_lookup_join(members, shared_buckets, ["bucket"], "doc_id", "inner")


def _build_leader_pools(members: DataFrame) -> DataFrame:
    """Build one pool per leader, comparing the members of all its buckets with the leader only."""
    pools = members.selectExpr(
        "leader AS pool", "doc_id", "load", "doc_id = leader AS probes"
    )
    return materialize(pools.distinct())


def _find_cross_group_buckets(
    members: DataFrame, components: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the non-leaders of multi-group buckets, with the largest group's id as ``pool``."""
    group_sizes = components.groupBy("low").agg(count("*").alias("size"))
    roots = group_sizes.selectExpr("*", "low AS high")
    doc_groups = salted_lookup_join(
        components, group_sizes, ["low"], "high"
    ).unionByName(roots)
    non_leaders = materialize(
        members.filter("doc_id != leader")
        .join(doc_groups.withColumnRenamed("high", "doc_id"), "doc_id", "left")
        .selectExpr(
            "bucket", "doc_id", "load", "size", "coalesce(low, doc_id) AS component"
        )
    )
    buckets = non_leaders.groupBy("bucket").agg(
        F.max(struct("size", "component")).component.alias("pool"),
        (F.min("component") < F.max("component")).alias("is_mixed"),
        (F.sum("load") > similarity.block_bytes).alias("is_crowded"),
    )
    return salted_lookup_join(
        non_leaders, buckets.filter("is_mixed"), ["bucket"], "doc_id", "inner"
    )


def _build_cross_group_pools(
    cross_group: DataFrame, unique_docs: DataFrame, similarity: Similarity
) -> DataFrame:
    """Build one pool per largest group, skipping comparisons within that group."""
    oversized = cross_group.filter("is_crowded")
    if not oversized.isEmpty():
        oversized = oversized.join(
            _filter_cross_group_candidates(oversized, unique_docs, similarity),
            "doc_id",
            "semi",
        )
    pools = cross_group.filter("NOT is_crowded").unionByName(oversized)
    pools = pools.selectExpr("pool", "doc_id", "load", "component != pool AS probes")
    return materialize(pools.distinct())


def _filter_cross_group_candidates(
    oversized: DataFrame, unique_docs: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep the documents that share enough registers with other groups to possibly match one.

    Common boilerplate fills buckets with otherwise dissimilar texts. Their remaining registers
    occur in no other group, so this prunes them without any pairwise comparison.
    """
    sketches = unique_docs.join(
        oversized.select("doc_id", "component").distinct(), "doc_id"
    )
    register = explode(_band_hashes(similarity.registers, 1)).alias("register")
    registers = materialize(sketches).select(register, "doc_id", "component")
    spans_groups = (F.min("component") < F.max("component")).alias("spans_groups")
    shared_registers = (
        registers.groupBy("register").agg(spans_groups).filter("spans_groups")
    )
    counts = (
        salted_lookup_join(registers, shared_registers, ["register"], "doc_id", "semi")
        .groupBy("doc_id")
        .count()
    )
    min_matches = min_matching_registers(similarity.threshold, similarity.registers)
    return counts.filter(col("count") >= min_matches)


def _verify_candidates(
    pools: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return edges connecting each probe document to all similar documents in its ``pool``.

    Each pool is hash-partitioned into blocks, with probe blocks numbered first. A tile is a pair of
    blocks, at least one of them a probe block, and emits at most one edge per document.
    """

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        ids, is_left, is_right = (
            tile[name].to_numpy() for name in ("doc_id", "is_left", "is_right")
        )
        shingles = Shingles.of(tile["text"].combine_chunks(), similarity.shingle_words)
        root_ids = ids[group_similar(shingles, is_left, is_right, similarity.threshold)]
        return pa.table({"high": ids, "low": root_ids}).filter(ids != root_ids)

    probe_bytes = expr("sum(if(probes, load, 0))")
    non_probe_bytes = expr("sum(if(probes, 0, load))")
    non_probe_block_bytes = least(
        _NON_PROBE_TO_PROBE_RATIO * probe_bytes + 1, lit(similarity.block_bytes)
    )
    block_counts = pools.groupBy("pool").agg(
        ceil(probe_bytes / similarity.block_bytes).alias("probing"),
        ceil(non_probe_bytes / non_probe_block_bytes).alias("resting"),
    )
    doc_blocks = salted_lookup_join(
        pools, block_counts.filter("probing > 0"), ["pool"], "doc_id", "inner"
    ).selectExpr(
        "pool",
        "doc_id",
        "if(probes, pmod(hash(doc_id), probing), probing + pmod(hash(doc_id), resting)) AS block",
        "if(probes, probing + resting, probing) AS partners",
    )
    return (
        doc_blocks.join(texts, "doc_id")
        .withColumn("partner", expr("explode(sequence(0, partners - 1))"))
        .selectExpr(
            "struct(pool, least(block, partner), greatest(block, partner)) AS tile",
            "block <= partner AS is_left",
            "block >= partner AS is_right",
            "doc_id",
            "text",
        )
        .repartition(shuffle_partitions(pools.sparkSession), "tile")
        .groupBy("tile")
        .applyInArrow(find_tile_edges, EDGE_SCHEMA)
    )
