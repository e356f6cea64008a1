import random
from collections import Counter

from riskloom.llm import queries
from riskloom.llm.repetition import LIMITS, apply_repetition_rules
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    read_rows,
    split_words,
)
from tests.support import get_physical_plan


def reference_rule_results(doc_id, text) -> tuple:
    words = split_words(text)
    num_chars = sum(map(len, words))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    duplicate_lines = [line for i, line in enumerate(lines) if line in lines[:i]]
    ratios = [len(duplicate_lines) / max(len(lines), 1)]
    ratios.append(
        sum(map(len, split_words(" ".join(duplicate_lines)))) / max(num_chars, 1)
    )
    covered = {}
    for n in range(2, 11):
        ngrams = list(zip(*(words[offset:] for offset in range(n))))
        counts = Counter(ngrams).most_common(1 if n <= 4 else None)
        repeated = {ngram for ngram, count in counts if count > 1}
        covered[n] = {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram in repeated
            for k in range(n)
        }
        ratios.append(sum(len(words[i]) for i in covered[n]) / max(num_chars, 1))
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * len(covered[8]) > 30 * len(words)
    exceeded = [name for name, ratio in zip(LIMITS, ratios) if ratio > LIMITS[name]]
    counts = len(words), num_chars, num_symbols, len(duplicate_lines), len(covered[8])
    return doc_id, *counts, failed, not failed and not exceeded, exceeded, *ratios


def assert_matches_reference(actual, rows):
    expected = [reference_rule_results(row[0], row[1]) for row in rows]
    assert sorted(map(tuple, actual.collect()), key=repr) == sorted(expected, key=repr)


def test_sample_documents_match_reference(spark, sample_dir):
    assert_matches_reference(
        queries.repetition_coverage(spark, sample_dir), read_rows(sample_dir)
    )


def test_edge_case_rows_match_reference_without_shuffle(odd_docs):
    assert "Exchange" not in get_physical_plan(apply_repetition_rules(odd_docs))
    assert_matches_reference(apply_repetition_rules(odd_docs), EDGE_CASE_ROWS)


def test_overlapping_ngrams_match_reference(spark):
    rng, fragments = random.Random(1), [
        "a ",
        "a ",
        "a ",
        "bé ",
        "#😀\n",
        "\n",
        " \r",
        "a\t",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(70)))) for n in range(400)
    ]
    assert_matches_reference(apply_repetition_rules(documents(spark, rows)), rows)


def test_filtering_at_threshold_boundaries(spark):
    passage = random_text(0, 15)
    texts = [
        random_text(1, 19),
        random_text(1, 20),
        *[f"{passage} {random_text(2, n)} {passage}" for n in (69, 70)],
    ]
    actual = apply_repetition_rules(documents(spark, list(enumerate(texts))), limits={})
    assert [row.kept for row in sorted(actual.collect())] == [False, True, False, True]


def test_empty_input(no_docs):
    assert apply_repetition_rules(no_docs).count() == 0
