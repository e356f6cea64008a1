import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from riskloom.llm import packing, queries, tokens
from tests.llm.corpus import SKEWED_ID_ROWS, EDGE_CASE_ROWS, read_rows, token_ids
from tests.support import assert_scalable_plan


def assert_gapless(chunks, capacity) -> int:
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1]))
        assert sum(lengths) <= capacity
    return len(sequences)


def reference_chunks(rows, capacity):
    for doc_id, text, *_ in rows:
        ids = np.array(token_ids(text), "<u4")
        for start in range(0, len(ids), capacity):
            yield doc_id, start, len(ids), ids[start : start + capacity].tobytes()


@pytest.mark.parametrize("file", [tokens.DEFAULT_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_ids_match_full_text_encoding_despite_cache_eviction(file, monkeypatch):
    monkeypatch.setattr(tokens, "_SLICE_BYTES", 20_000)
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 100)
    rng = random.Random(0)
    fragments = [
        *" \t\n\r\x0b\x0c\x1c\x85\xa0\u2003\u0301aZΣİß7.'😀中",
        "'s",
        "<|endoftext|>",
        " ",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)
    ] + [""] * 80
    vocabulary = tokens.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], file))
    actual = [
        ids[start:stop].tolist()
        for _, ids, bounds in vocabulary.encode([pa.record_batch({"text": texts})])
        for start, stop in pairwise(bounds)
    ]
    assert actual == [token_ids(text, file) for text in texts]


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 40)))
def test_histogram_packing_matches_worst_fit_decreasing(histogram):
    loads = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if loads and min(loads) + length <= 32:
            loads[loads.index(min(loads))] += length
        else:
            loads.append(length)
    patterns = packing.pack_histogram(histogram, 32)
    assert sorted(p.tokens for p in patterns for _ in range(p.packs)) == sorted(loads)
    packed_counts = Counter(
        n for p in patterns for n, repeats in p.runs for _ in range(repeats * p.packs)
    )
    assert packed_counts == histogram
    assert len(patterns) <= 3 * len(histogram)


def test_histogram_packing_scales_to_large_counts():
    patterns = packing.pack_histogram(
        {length: 10**12 // length for length in range(1, 513)}, 512
    )
    assert sum(p.tokens * p.packs for p in patterns) > 0.999 * 512 * sum(
        p.packs for p in patterns
    )


def test_sample_documents_are_packed_with_little_padding(spark, sample_dir):
    packed = queries.packed_pieces(spark, sample_dir)
    assert_scalable_plan(packed)
    chunks = packed.collect()
    expected = reference_chunks(read_rows(sample_dir), 2048)
    actual = sorted(
        (c.doc_id, c.start, c.doc_tokens, c.length, c.ids_crc32) for c in chunks
    )
    assert actual == sorted(
        (*metadata, len(ids) // 4, zlib.crc32(ids)) for *metadata, ids in expected
    )
    assert sum(chunk.length for chunk in chunks) > 0.97 * 2048 * assert_gapless(
        chunks, 2048
    )


def test_edge_case_tokens_are_stored_at_their_chunk_offsets(odd_docs, vocabulary):
    packed = packing.pack_documents(odd_docs, vocabulary, capacity=64)
    chunks = packed.collect()
    sequences = {
        row.sequence_id: row for row in packing.build_sequences(packed, 64, 9).collect()
    }
    assert len(sequences) == assert_gapless(chunks, 64)
    stored_ids = [
        sequences[c.sequence_id].ids[4 * c.offset : 4 * (c.offset + c.length)]
        for c in chunks
    ]
    assert Counter(
        (c.doc_id, c.start, c.doc_tokens, bytes(ids))
        for c, ids in zip(chunks, stored_ids)
    ) == Counter(reference_chunks(EDGE_CASE_ROWS, 64))
    for row in sequences.values():
        num_tokens = sum(row.lengths)
        assert np.frombuffer(row.ids, "<u4")[num_tokens:].tolist() == [9] * (
            64 - num_tokens
        )


def test_packing_with_skewed_ids_is_balanced_and_deterministic(
    frequent_id_docs, vocabulary
):
    packed = packing.pack_documents(frequent_id_docs, vocabulary, capacity=64)
    chunks = packed.withColumn("task", spark_partition_id()).collect()
    assert_gapless(chunks, 64)
    assert len(chunks) == len(list(reference_chunks(SKEWED_ID_ROWS, 64)))
    assert max(Counter(chunk.task for chunk in chunks).values()) < len(chunks) / 4
    repacked = packing.pack_documents(
        frequent_id_docs.repartition(5), vocabulary, capacity=64
    )
    assert {chunk[:-1] for chunk in chunks} == set(map(tuple, repacked.collect()))


def test_empty_input(no_docs, vocabulary):
    assert (
        packing.build_sequences(packing.pack_documents(no_docs, vocabulary)).count()
        == 0
    )
