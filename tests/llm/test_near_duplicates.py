import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm import queries
from riskloom.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_groups,
)
from riskloom.llm.probminhash import (
    Shingles,
    group_similar,
    probability_jaccard,
    compute_sketches,
)
from tests.llm.corpus import documents, random_text, read_rows, split_words


def reference_shingles(text, width=5) -> Counter:
    words = split_words((text or "").lower())
    return Counter(zip(*(words[offset:] for offset in range(width)))) or Counter(
        [tuple(words)]
    )


def reference_similarity(x: Counter, y: Counter) -> Fraction:
    if x.keys().isdisjoint(y):
        return Fraction(0)
    weights = Counter((x[shingle], y[shingle]) for shingle in x | y).items()
    return sum(
        count
        / sum(n * max(Fraction(xj, xi), Fraction(yj, yi)) for (xj, yj), n in weights)
        for (xi, yi), count in weights
        if xi and yi
    )


def reference_groups(rows, width=5) -> list[tuple]:
    shingles = {row[0]: reference_shingles(row[1], width) for row in rows}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        if right_id not in groups[left_id]:
            if reference_similarity(shingles[left_id], shingles[right_id]) >= Fraction(
                4, 5
            ):
                merged = groups[left_id] | groups[right_id]
                groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, min(group), doc_id == min(group)) for doc_id, group in groups.items()
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


@given(
    st.lists(st.lists(st.sampled_from("abcde"), max_size=14).map(" ".join), min_size=2)
)
def test_similarity_and_grouping_match_reference(texts):
    shingles = Shingles.of(pa.array(texts), 1)
    all_docs_mask = np.ones(len(texts), bool)
    expected = reference_similarity(
        *(reference_shingles(text, 1) for text in texts[:2])
    )
    assert probability_jaccard(shingles[0], shingles[1]) == pytest.approx(
        float(expected)
    )
    groups = [group for _, group, _ in reference_groups(list(enumerate(texts)), 1)]
    assert group_similar(shingles, all_docs_mask, all_docs_mask, 0.8).tolist() == groups


@pytest.mark.parametrize(
    "texts",
    [
        ("a " * 9 + "b", "a " + "b " * 9),
        ("a b c", "a a b b c c"),
        (random_text(0, 300), random_text(0, 200) + " refrain" * 40),
        (random_text(1, 60_000), random_text(1, 30_000)),
    ],
    ids=["opposite weights", "scaled weights", "a refrain", "long texts"],
)
def test_sketch_match_rate_estimates_probability_jaccard(texts):
    shingles = Shingles.of(pa.array(texts), 1)
    left_sketch, right_sketch = compute_sketches(shingles, 4096)
    exact_similarity = probability_jaccard(shingles[0], shingles[1])
    assert np.mean(left_sketch == right_sketch) == pytest.approx(
        exact_similarity, abs=0.025
    )
    assert (
        compute_sketches(Shingles.of(pa.array(texts[1:]), 1), 4096) == right_sketch
    ).all()


@given(st.floats(0.3, 1))
def test_lsh_bands_meet_default_false_negative_rate_at_any_threshold(threshold):
    config = Similarity.at(threshold)
    assert (1 - threshold**config.band_size) ** config.bands < 3.1e-6
    assert Similarity.at(0.8) == Similarity()


def test_sample_documents_match_reference(spark, sample_dir):
    actual = queries.near_duplicate_documents(spark, sample_dir).collect()
    assert sorted(actual) == reference_groups(read_rows(sample_dir))


def test_groups_match_reference_when_buckets_span_many_tiles(spark):
    chain_words = random_text(1, 400).split()
    shared_prefix = random_text(2, 80)
    boundary_words = random_text(3, 104).split()
    texts = [
        apply_random_edits(random_text(0, 100), seed, seed % 4) for seed in range(80)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        f"{shared_prefix} {random_text(100 + seed, 10 + seed)}" for seed in range(60)
    ]
    texts += [apply_random_edits(text, 0, 1) for text in texts[-10:]]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:84]),
        " ".join(boundary_words[21:]),
        "A  B",
        "a b",
        "a c",
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    actual = near_duplicate_groups(
        documents(spark, rows), Similarity(block_bytes=60_000)
    )
    assert sorted(actual.collect()) == reference_groups(rows)


def test_deduplicates_edge_case_rows_to_one_per_group(odd_docs):
    deduplicated = drop_near_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    assert sorted(row.doc_id for row in deduplicated.collect()) == [
        -(2**63),
        1,
        4,
        6,
        7,
        8,
        2**63 - 1,
    ]


def test_tie_breaking_is_independent_of_input_order(spark):
    rows = [(1, "same", "en", f"source {n}") for n in range(9)] + [
        (2, "other", "en", "web")
    ]
    forward, backward = (
        drop_near_duplicates(documents(spark, rows[::step])) for step in (1, -1)
    )
    assert sorted(forward.collect()) == sorted(backward.collect())
    assert forward.count() == 2


def test_empty_input(no_docs):
    assert drop_near_duplicates(no_docs).count() == 0
