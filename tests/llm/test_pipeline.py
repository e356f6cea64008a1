from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from riskloom.llm.queries import read_corpus_table
from riskloom.sources.scratch import materialize
from tests.llm.corpus import read_rows, token_ids, split_words
from tests.llm.test_near_duplicates import reference_groups
from tests.llm.test_packing import assert_gapless
from tests.llm.test_pii import reference_verified_spans


def stage_results(spark, docs, data_dir) -> list[list]:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        input_columns = docs.columns
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.columns == input_columns or stage is corpus_pipeline.pack_sequences
        results.append(docs.collect())
    return results


def assert_tokens_preserved(chunks, docs):
    assert_gapless(chunks, 2048)
    packed = Counter(
        (c.doc_id, id_) for c in chunks for id_ in np.frombuffer(c.ids, "<u4")
    )
    assert packed == Counter(
        (doc.doc_id, id_) for doc in docs for id_ in token_ids(doc.text)
    )


def test_each_stage_transforms_previous_stage_output(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir)
    filtered, deduplicated, redacted, mixed, chunks = stage_results(
        spark, docs, sample_dir
    )
    assert len(filtered) >= 0.98 * len(read_rows(sample_dir))
    expected_ids = [
        doc_id for doc_id, _, is_kept in reference_groups(filtered) if is_kept
    ]
    assert sorted(doc.doc_id for doc in deduplicated) == expected_ids
    assert len(redacted) == len(deduplicated) < len(filtered)
    assert any(reference_verified_spans(doc.text) for doc in deduplicated)
    assert not any(reference_verified_spans(doc.text) for doc in redacted)
    assert all(doc.n_chars == len(doc.text) for doc in redacted)
    assert set(mixed) <= set(redacted)
    words_before, words_after = (
        sum(len(split_words(doc.text)) for doc in rows) for rows in (redacted, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.03)
    assert_tokens_preserved(chunks, mixed)


def test_all_stages_handle_edge_case_rows(spark, odd_docs, sample_dir):
    *_, redacted, mixed, chunks = stage_results(spark, odd_docs, sample_dir)
    assert sorted(doc.doc_id for doc in redacted) == [4, 6, 8, 2**63 - 1]
    assert_tokens_preserved(chunks, mixed)


def test_empty_input_produces_no_chunks(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
