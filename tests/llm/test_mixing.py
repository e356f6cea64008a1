from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

from riskloom.llm import mixing, queries
from riskloom.operators.frames import create_small_df
from tests.llm.corpus import SKEWED_ID_ROWS, EDGE_CASE_ROWS, read_rows, split_words
from tests.support import assert_scalable_plan, get_physical_plan, collect_sorted_rows


def reference_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sources)
    }
    capped = {}
    while True:
        remaining = 1.5 * sizes.total() - sum(capped.values())
        targets = {
            s: remaining * w / sum(uncapped_weights.values())
            for s, w in uncapped_weights.items()
        }
        over_cap = [
            source for source, target in targets.items() if target > 2 * sizes[source]
        ]
        if not over_cap:
            return capped | targets
        for source in over_cap:
            capped[source] = 2 * sizes[source]
            del uncapped_weights[source]


def assert_meets_targets(plan, rows):
    expected = Counter((row[0], row[3], len(split_words(row[1]))) for row in rows)
    sizes = Counter()
    assert Counter((row.doc_id, row.source, row.size) for row in plan) == expected
    for _, source, size in expected.elements():
        sizes[source] += size
    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in plan if row.source == source]
        assert all(r.target == pytest.approx(target) for r in source_rows)
        assert all(
            r.source_size == sizes[source] and r.taken <= 2 * r.size
            for r in source_rows
        )
        assert (
            abs(sum(r.taken for r in source_rows) - target)
            <= max(r.size for r in source_rows) / 2 + 1e-6
        )
        assert (
            max(r.copies for r in source_rows) - min(r.copies for r in source_rows) <= 1
        )


def test_mix_meets_source_targets_regardless_of_partitioning(spark, sample_dir):
    plan = queries.source_mix(spark, sample_dir)
    assert_scalable_plan(plan)
    assert_meets_targets(plan.collect(), read_rows(sample_dir))
    repartitioned = queries.read_corpus_table(spark, sample_dir).repartition(5)
    assert collect_sorted_rows(
        queries.plan_training_mix(repartitioned).documents()
    ) == collect_sorted_rows(plan)


def test_edge_case_rows_are_replicated_as_planned(odd_docs):
    mix = queries.plan_training_mix(odd_docs)
    plan = mix.documents().collect()
    mixed = mix.apply(odd_docs)
    assert_meets_targets(plan, EDGE_CASE_ROWS)
    copies = {(row.doc_id, row.source, row.size): row.copies for row in plan}
    assert "hashpartitioning" not in get_physical_plan(mixed)
    assert mixed.columns == odd_docs.columns
    expected = Counter(
        row
        for row in EDGE_CASE_ROWS
        for _ in range(copies[row[0], row[3], len(split_words(row[1]))])
    )
    assert Counter(row[:4] for row in mixed.collect()) == expected


def test_takes_full_epoch_then_samples_remainder_by_quality(spark):
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "if(id < 6000, 'a', 'unlisted') AS source"
    )
    weights = create_small_df(
        spark, [("a", 1.0), ("absent", 5.0)], "source STRING, weight DOUBLE"
    )
    quality = expr("array(1D, 4D, NULL)[doc_id % 3]")
    mix = mixing.plan_mix(docs, weights, 7000 / 9000, quality=quality, size=lit(1))
    plan = mix.documents().collect()
    assert {row.copies for row in plan if row.source == "unlisted"} == {0}
    assert {row.copies for row in plan if row.source == "a"} == {1, 2}
    upsampled = Counter(row.doc_id % 3 for row in plan if row.copies == 2)
    assert (upsampled.total(), upsampled[2]) == (1000, 0)
    # A sampling key with 4x the rate misses the cutoff with probability p**4 instead of p.
    assert 1 - upsampled[1] / 2000 == pytest.approx(
        (1 - upsampled[0] / 2000) ** 4, abs=0.06
    )


def test_texts_with_same_id_are_sampled_individually(frequent_id_docs):
    mix = queries.plan_training_mix(frequent_id_docs)
    plan = mix.documents().collect()
    assert_meets_targets(plan, SKEWED_ID_ROWS)
    assert {row.copies for row in plan if row.doc_id is None} == {1, 2}
    assert mix.apply(frequent_id_docs).count() == sum(row.copies for row in plan)


def test_duplicate_rows_are_sampled_together(spark):
    docs = spark.range(6).selectExpr(
        "id % 2 AS doc_id", "'a' AS source", "'word' AS text"
    )
    mixed = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, (1.0,)), budget=0.4
    ).apply(docs)
    assert list(Counter(mixed.collect()).values()) == [3]


def test_empty_input(no_docs):
    assert queries.plan_training_mix(no_docs).apply(no_docs).count() == 0
