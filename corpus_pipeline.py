"""Pipeline that turns raw documents into packed training tokens.

Each stage consumes the output of the previous one. All stages except the last preserve the
``documents`` schema, and each result is materialized as Parquet before the next stage reads it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from riskloom.llm import language, near_duplicates, packing, pii, queries
from riskloom.llm.language_model import LanguageModel
from riskloom.llm.tokens import Vocabulary
from riskloom.sources.scratch import frees_scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus languages, including null and empty texts.

    The language model is trained on the labelled documents in ``sf_dir``. A row's own ``lang``
    value is not used to classify it and may be null.
    """
    model = LanguageModel.train(queries.read_corpus_table(spark, sf_dir))
    return language.filter_by_language(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Drop rows with a null id."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``, preserving all rows and nulls."""
    redacted_df = pii.redact(docs, queries.train_pii_model(spark))
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the training mix, emitting each row zero, one or two times with its original id.

    Null is treated as its own source. Texts with no words do not count toward a source's size.
    """
    return queries.plan_training_mix(docs).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row, including duplicates, into chunks with token ``ids`` and positions.

    A null or empty text produces only the end-of-text token. ``packing.build_sequences`` assembles
    the chunks into one padded row per sequence.
    """
    return packing.pack_documents(docs, Vocabulary.load()).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage's output is written to Parquet and read back, then its scratch tables are deleted.
    """
    docs = queries.read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = frees_scratch(stage)(spark, docs, sf_dir)
    return docs
