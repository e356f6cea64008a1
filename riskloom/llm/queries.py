"""Queries that run the corpus operators with production settings on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from riskloom.llm import (
    language,
    mixing,
    packing,
    pii,
    repetition,
    sharding,
    token_store,
)
from riskloom.llm.batches import text_or_empty
from riskloom.llm.embedding_duplicates import embedding_duplicates
from riskloom.llm.language_model import LanguageModel
from riskloom.llm.near_duplicates import near_duplicate_groups
from riskloom.llm.tokens import Vocabulary
from riskloom.sources.scratch import new_scratch_path
from riskloom.sources.tables import repartition_small_scan, table_path

NUM_SHARDS = 8

# Training mix: weights cycled over the sources, budget relative to corpus size, and maximum epochs.
MIX_WEIGHTS = (3.0, 1.0, 2.0)
MIX_BUDGET = 1.5
MIX_EPOCHS = 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``embeddings`` table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def plan_training_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan the production training mix for the given documents."""
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, MIX_WEIGHTS), MIX_BUDGET, MIX_EPOCHS
    )


def train_pii_model(spark: SparkSession) -> pii.SpanModel:
    """Train the production PII model on synthetic examples, as the corpus has no labelled spans."""
    return pii.SpanModel.train(pii.made_up_examples(spark))


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and page. Each row has a ``doc_id`` or ``page_id``."""
    docs = read_corpus_table(spark, data_dir)
    page_evidence = language.extract_page_evidence(
        repartition_small_scan(read_corpus_table(spark, data_dir, "pages"))
    )
    evidence = language.extract_document_evidence(
        repartition_small_scan(docs)
    ).unionByName(page_evidence, allowMissingColumns=True)
    return language.identify_languages(
        evidence, ["doc_id", "page_id"], LanguageModel.train(docs)
    )


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to eight shards balanced by bytes, and return the shard assignments."""
    docs = read_corpus_table(spark, data_dir)
    return sharding.write_shards(
        docs, new_scratch_path(spark, "shards"), NUM_SHARDS
    ).select(
        "doc_id",
        "size",
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the verified spans."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_verified(kind: str) -> Column:
        return (
            size(F.filter(verified, lambda s: s.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    spans_df = pii.find_personal_data(
        read_corpus_table(spark, data_dir), train_pii_model(spark)
    )
    verified = F.filter("spans", lambda span: span.verified)
    return spans_df.select(
        "doc_id",
        *map(count_verified, ("email", "ip", "card", "phone")),
        sha2(format_spans(verified), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences, and return their positions and checksums."""
    pieces = packing.split_into_pieces(
        repartition_small_scan(read_corpus_table(spark, data_dir)), Vocabulary.load()
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packing.assign_pieces_to_sequences(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def repetition_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the repetition rules."""
    return repetition.apply_repetition_rules(
        repartition_small_scan(read_corpus_table(spark, data_dir))
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links and connected components among same-label vectors at cosine similarity >= 0.93."""
    return embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to a token store, read them back, and return a checksum for each."""
    docs = repartition_small_scan(read_corpus_table(spark, data_dir))
    store_dir = new_scratch_path(spark, "tokens")
    token_store.write_token_store(docs, store_dir, Vocabulary.load())
    return token_store.read_token_store(spark, store_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"), "frame_bytes"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    return plan_training_mix(read_corpus_table(spark, data_dir)).documents()


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a similarity threshold of 0.8."""
    return near_duplicate_groups(
        repartition_small_scan(read_corpus_table(spark, data_dir))
    )
