"""Command-line jobs that read an input path, apply a corpus operator and write the result.

Inputs are Parquet tables unless noted otherwise. Each job writes to a new directory, fails rather
than overwrite existing output, and returns the written rows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm import (
    archives,
    language,
    mixing,
    packing,
    pii,
    repetition,
    sharding,
    token_store,
)
from riskloom.llm.embedding_duplicates import COSINE_THRESHOLD, embedding_duplicates
from riskloom.llm.language_model import LanguageModel
from riskloom.llm.near_duplicates import Similarity, drop_near_duplicates
from riskloom.llm.shared_files import create_output_dir
from riskloom.llm.tokens import END_ID, Vocabulary
from riskloom.sources.sinks import append_parquet
from riskloom.sources.tables import repartition_small_scan


def keep_languages(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    labelled_path: str | None = None,
    languages: str | None = None,
    min_confidence: float = language.FusionConfig.min_confidence,
) -> DataFrame:
    """Filter documents to the requested languages.

    ``languages`` is a comma-separated list such as ``en,de`` and defaults to all trained languages.
    The model is trained on the ``lang`` labels in ``labelled_path``, which defaults to the input.
    """
    create_output_dir(spark, output_dir)
    model = LanguageModel.train(spark.read.parquet(labelled_path or input_path))
    accepted = languages.split(",") if languages else model.languages[:-1]
    if not accepted or not set(accepted) <= set(model.languages):
        raise ValueError(
            f"There are labelled documents only for {list(model.languages[:-1])}"
        )
    config = language.FusionConfig(min_confidence=min_confidence, accepted=accepted)
    filtered_docs = language.filter_by_language(_read(spark, input_path), model, config)
    return append_parquet(filtered_docs, output_dir)


def measure_repetition(
    spark: SparkSession, input_path: str, output_dir: str
) -> DataFrame:
    """Report each document's repetition metrics and the quality rules it violates."""
    create_output_dir(spark, output_dir)
    return append_parquet(
        repetition.apply_repetition_rules(_read(spark, input_path)), output_dir
    )


def deduplicate(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    threshold: float = Similarity.threshold,
    shingle_words: int = Similarity.shingle_words,
) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping the smallest id in each group."""
    create_output_dir(spark, output_dir)
    similarity = Similarity.at(threshold, shingle_words)
    return append_parquet(
        drop_near_duplicates(_read(spark, input_path), similarity), output_dir
    )


def link_vectors(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    threshold: float = COSINE_THRESHOLD,
) -> DataFrame:
    """Cluster rows of ``vec_id``, ``label`` and ``embedding`` by a cosine similarity threshold."""
    create_output_dir(spark, output_dir)
    components = embedding_duplicates(spark.read.parquet(input_path), threshold)
    return append_parquet(components, output_dir)


def redact(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    examples_path: str | None = None,
) -> DataFrame:
    """Replace PII in each document with placeholders such as ``[EMAIL]``.

    The model is trained on the ``text`` and labelled ``spans`` in ``examples_path``, or on
    synthetic examples if no path is given. Only ``text`` is modified.
    """
    create_output_dir(spark, output_dir)
    examples = (
        spark.read.parquet(examples_path)
        if examples_path
        else pii.made_up_examples(spark)
    )
    redacted_docs = pii.redact(
        spark.read.parquet(input_path), pii.SpanModel.train(examples)
    )
    return append_parquet(redacted_docs, output_dir)


def mix(
    spark: SparkSession,
    input_path: str,
    weights_path: str,
    output_dir: str,
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Repeat and sample documents so that each source has its target share of words.

    ``weights_path`` is a CSV file with the header ``source,weight``; unlisted sources are excluded.
    The output has ``budget`` times the input's word count, subject to the ``max_epochs`` cap.
    """
    create_output_dir(spark, output_dir)
    docs = spark.read.parquet(input_path)
    strict_reader = spark.read.options(
        header=True, enforceSchema=False, mode="FAILFAST"
    )
    weights = strict_reader.csv(weights_path, "source STRING, weight DOUBLE")
    plan = mixing.plan_mix(docs, weights, budget, max_epochs, seed=seed)
    return append_parquet(plan.apply(docs), output_dir)


def pack(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
    pad_id: int = 0,
    length: int = packing.SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize documents and pack them into padded, fixed-length sequences, one per row."""
    create_output_dir(spark, output_dir)
    vocabulary = Vocabulary.load(tokenizer_path, end_id)
    packed_docs = packing.pack_documents(_read(spark, input_path), vocabulary, length)
    return append_parquet(
        packing.build_sequences(packed_docs, length, pad_id), output_dir
    )


def shard(
    spark: SparkSession, input_path: str, output_dir: str, shards: int = 8
) -> DataFrame:
    """Split documents, ordered by id, into shards of equal byte size."""
    return sharding.write_shards(spark.read.parquet(input_path), output_dir, shards)


def store_tokens(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Write token ids to a compressed store that supports random access."""
    vocabulary = Vocabulary.load(tokenizer_path, end_id)
    return token_store.write_token_store(
        _read(spark, input_path), output_dir, vocabulary
    )


def _read(spark: SparkSession, path: str) -> DataFrame:
    return repartition_small_scan(spark.read.parquet(path))


JOBS: dict[str, Callable] = {
    "convert-archives": archives.convert_archives,
    "keep-languages": keep_languages,
    "measure-repetition": measure_repetition,
    "deduplicate": deduplicate,
    "link-vectors": link_vectors,
    "redact": redact,
    "mix": mix,
    "pack": pack,
    "shard": shard,
    "store-tokens": store_tokens,
}
