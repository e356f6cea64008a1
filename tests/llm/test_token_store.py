import zlib
from collections import Counter
from dataclasses import replace
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from pyspark.errors import PythonException

from riskloom.llm import queries
from riskloom.llm.token_store import read_token_store, write_token_store
from tests.llm.corpus import (
    SKEWED_ID_ROWS,
    EDGE_CASE_ROWS,
    documents,
    random_text,
    read_rows,
    token_ids,
)

SHORT_ROWS = [(n * 37 % 1000, random_text(n, 12)) for n in range(1000)]


@pytest.fixture
def store(spark, vocabulary, tmp_path):
    write_token_store(documents(spark, SHORT_ROWS), str(tmp_path), vocabulary, files=3)
    return tmp_path


def test_sample_documents_round_trip_in_order(spark, sample_dir):
    expected, offset = [], 0
    for doc_id, text, *_ in sorted(read_rows(sample_dir)):
        ids = np.array(token_ids(text), "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert (
        sorted(r[:4] for r in queries.stored_token_ids(spark, sample_dir).collect())
        == expected
    )


def test_writes_standard_zstd_frames_with_dictionary_compression(spark, store):
    arrays = [
        np.array(token_ids(text), "<u2").tobytes() for _, text in sorted(SHORT_ROWS)
    ]
    frames = b"".join(file.read_bytes() for file in sorted(store.glob("tokens-*.zst")))
    dictionary = zstandard.ZstdCompressionDict((store / "dictionary").read_bytes())
    reader = zstandard.ZstdDecompressor(dictionary).stream_reader(
        frames, read_across_frames=True
    )
    assert reader.read() == b"".join(arrays)
    baseline_compressor = zstandard.ZstdCompressor(write_checksum=True)
    assert len(frames) < 0.95 * sum(
        len(baseline_compressor.compress(array)) for array in arrays
    )

    (row,) = read_token_store(spark, str(store), "doc_id = 37").collect()
    assert np.frombuffer(row.ids, "<u4").tolist() == token_ids(random_text(1, 12))


def test_rejects_overwrite_and_detects_corruption(spark, store, no_docs, vocabulary):
    with pytest.raises(FileExistsError):
        write_token_store(no_docs, str(store), vocabulary)
    # Deliberately corrupt the files.
    frames_path = store / "tokens-000000.zst"
    frames_path.write_bytes(frames_path.read_bytes()[:-2] + b"??")
    with pytest.raises(PythonException, match="checksum"):
        read_token_store(spark, str(store)).collect()
    (store / "dictionary").write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="dictionary"):
        read_token_store(spark, str(store))


def test_edge_case_rows_round_trip_with_32_bit_token_ids(
    spark, odd_docs, vocabulary, tmp_path
):
    store_dir = str(tmp_path / "a folder")
    write_token_store(odd_docs, store_dir, replace(vocabulary, end_id=70_000))
    actual = sorted(
        read_token_store(spark, store_dir).collect(), key=lambda row: row.start
    )
    assert Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4")) for row in actual
    ) == Counter((row[0], *token_ids(row[1])[:-1], 70_000) for row in EDGE_CASE_ROWS)
    non_null_ids = sorted(row[0] for row in EDGE_CASE_ROWS if row[0] is not None)
    assert [row.doc_id for row in actual] == [None, None, *non_null_ids]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]


def test_skewed_doc_ids_are_split_across_files(
    spark, frequent_id_docs, vocabulary, tmp_path
):
    index = write_token_store(frequent_id_docs, str(tmp_path), vocabulary).collect()
    assert max(Counter(row.file_no for row in index).values()) < len(index) / 4
    actual = sorted(
        read_token_store(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    non_null_ids = sorted(row[0] for row in SKEWED_ID_ROWS if row[0] is not None)
    assert [row.doc_id for row in actual] == [None] * 400 + non_null_ids
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]


def test_empty_input_writes_empty_store(spark, no_docs, vocabulary, tmp_path):
    write_token_store(no_docs, str(tmp_path), vocabulary)
    assert read_token_store(spark, str(tmp_path)).count() == 0
