"""Language identification that combines evidence from text, markup and URL.

By Bayes' rule, the posterior of a language is proportional to the product of three factors:

* the likelihood of the text, from a :class:`LanguageModel`;
* the likelihood ratio of the language declared in the markup;
* the host prior, smoothed hierarchically: host towards domain, domain towards suffix (such as
  ``de``), and suffix towards the corpus.

Ratios and priors are estimated without labels. Each text casts a soft vote (its normalized
likelihoods), and votes are summed by declared language, suffix, domain and host over the whole
input. Scoring is leave-one-out: a text's own vote is subtracted to avoid double counting.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    create_map,
    exp,
    explode,
    expr,
    greatest,
    lit,
    lower,
    map_from_entries,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from riskloom.functions.columns import constant_array, let, private_name
from riskloom.llm.batches import slice_batches, text_or_empty
from riskloom.llm.language_model import SLICE_BYTES, UNDETERMINED, LanguageModel
from riskloom.operators.joins import join_null_safe, salted_lookup_join
from riskloom.sources.scratch import materialize

_NON_TEXT_PATTERN = r"(?is)<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
_DECLARED_LANGUAGE_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+?)\.?(?:[/?#:\s]|$)"
)

# A suffix is the host's top-level domain, or a country-code second-level domain such as co.uk.
_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][a-z0-9-]*)$"

_HOST_HIERARCHY = ("suffix", "domain", "host")


@dataclass(frozen=True)
class FusionConfig:
    """Settings for weighting evidence and filtering texts.

    ``smoothing`` is the pseudo-count a group inherits from its parent level. ``trust`` is the
    prior probability that a declared language was set deliberately. A text is kept if its language
    is in ``accepted`` (by default, all trained languages) and has a posterior of at least
    ``min_confidence``.
    """

    smoothing: float = 8.0
    trust: float = 0.9
    min_confidence: float = 0.5
    accepted: Collection[str] | None = None


def extract_page_evidence(pages: DataFrame) -> DataFrame:
    """Extract the visible ``html`` text, declared language and host for each ``page_id``."""
    declared = coalesce(
        *[_extract("html", pattern) for pattern in _DECLARED_LANGUAGE_PATTERNS]
    )
    return pages.select(
        "page_id",
        regexp_replace("html", _NON_TEXT_PATTERN, " ").alias("text"),
        lower(declared).alias("declared"),
        lower(_extract("url", _HOST_PATTERN)).alias("host"),
    )


def extract_document_evidence(docs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with its text, a null declared language and ``source`` as the host."""
    return docs.selectExpr(
        "doc_id", "text", "string(NULL) AS declared", "string(source) AS host"
    )


def identify_languages(
    evidence: DataFrame,
    keys: Collection[str],
    model: LanguageModel,
    config: FusionConfig = FusionConfig(),
) -> DataFrame:
    """Predict each row's ``language`` from its ``text``, ``declared`` and ``host`` columns.

    Also returns the ``keys``, the posterior ``confidence``, a ``kept`` flag, and ``text_language``,
    the prediction from the full text alone. A null declared language or host adds no evidence.
    Texts without letters, including null and empty ones, are undetermined and not kept. Ties are
    broken alphabetically. Duplicate rows each cast a vote and each produce an output row.
    """
    key_struct = struct(*keys).alias("own")
    scored = materialize(
        _score_texts(evidence.select(key_struct, "declared", "host", "text"), model)
    )
    num_languages = len(model.languages)
    votes = _normalize_array(transform("scores", lambda score: exp(score)))
    scored = scored.withColumn(
        "vote", _scale_array(votes, (col("trigrams") > 0).cast("double"))
    )
    vote_totals = materialize(
        scored.groupBy("declared", "host").agg(_elementwise_sum("vote", num_languages))
    )

    corpus_votes = (
        np.array(
            [
                total or 0.0
                for total in vote_totals.agg(
                    _elementwise_sum("vote", num_languages)
                ).first()[0]
            ]
        )
        + 1
    )
    corpus_prior = constant_array(corpus_votes / corpus_votes.sum(), "DOUBLE")
    enriched = salted_lookup_join(
        scored, _group_votes(vote_totals, num_languages), ["declared", "host"], "own"
    )
    enriched = enriched.withColumn("posterior", _posterior(corpus_prior, model, config))

    def argmax_language(column: str) -> Column:
        index = array_position(column, array_max(column)) - 1
        language_code = constant_array(model.languages, "STRING")[index]
        return when(col("trigrams") > 0, language_code).otherwise(UNDETERMINED)

    accepted = model.languages[:-1] if config.accepted is None else config.accepted
    language = argmax_language("posterior")
    confidence = array_max("posterior")
    return enriched.select(
        "own.*",
        language.alias("language"),
        confidence.alias("confidence"),
        (language.isin(list(accepted)) & (confidence >= config.min_confidence)).alias(
            "kept"
        ),
        argmax_language("scores").alias("text_language"),
    )


def filter_by_language(
    docs: DataFrame, model: LanguageModel, config: FusionConfig = FusionConfig()
) -> DataFrame:
    """Filter ``docs`` to the rows that :func:`identify_languages` keeps, preserving all columns.

    Rows with the same id, source and text are kept or dropped together.
    """
    hash_col = private_name("content")
    hashed_docs = docs.withColumn(hash_col, xxhash64("source", "text"))
    evidence = extract_document_evidence(docs).withColumn(
        hash_col, xxhash64("host", "text")
    )
    predictions = identify_languages(evidence, ["doc_id", hash_col], model, config)
    rejected = materialize(
        predictions.filter("NOT kept").select("doc_id", hash_col).distinct()
    )
    return join_null_safe(hashed_docs, rejected, ["doc_id", hash_col], "anti").drop(
        hash_col
    )


def _score_texts(evidence: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text`` with its log-likelihood ``scores`` and its number of ``trigrams``."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SLICE_BYTES):
            scores, trigram_counts = model.log_likelihoods(batch["text"])
            offsets = pa.array(np.arange(len(batch) + 1) * scores.shape[1], pa.int32())
            yield (
                batch.drop_columns("text")
                .append_column(
                    "scores", pa.ListArray.from_arrays(offsets, scores.ravel())
                )
                .append_column("trigrams", pa.array(trigram_counts))
            )

    score_columns = {
        "scores": expr("array(double(NULL))"),
        "trigrams": expr("bigint(NULL)"),
    }
    schema = evidence.drop("text").withColumns(score_columns).schema
    return evidence.withColumn("text", text_or_empty()).mapInArrow(
        score_batches, schema
    )


def _group_votes(vote_totals: DataFrame, num_languages: int) -> DataFrame:
    """Build ``group_votes``, a map from level to vote totals, per declared language and host."""
    groups = create_map(
        *(lit("declared"), col("declared")),
        *(lit("suffix"), _extract("host", rf"\.({_SUFFIX_PATTERN})")),
        *(lit("domain"), _extract("host", rf"(?:^|\.)([^.]++\.{_SUFFIX_PATTERN})")),
        *(lit("host"), col("host")),
    )
    members = vote_totals.select("*", explode(groups).alias("level", "name")).dropna(
        subset="name"
    )
    group_totals = members.groupBy("level", "name").agg(
        _elementwise_sum("vote", num_languages)
    )
    return (
        salted_lookup_join(
            members.drop("vote"), group_totals, ["level", "name"], "host"
        )
        .groupBy("declared", "host")
        .agg(
            map_from_entries(collect_list(struct("level", "vote"))).alias("group_votes")
        )
    )


def _posterior(
    corpus_prior: Column, model: LanguageModel, config: FusionConfig
) -> Column:
    def smooth_votes(level: str, parent_prior: Column) -> Column:
        """Return the group's leave-one-out vote distribution, smoothed towards ``parent_prior``."""
        votes = coalesce(col("group_votes")[level], col("vote"))
        other_votes = zip_with(
            votes, "vote", lambda total, own: greatest(total - own, lit(0.0))
        )
        return _normalize_array(
            zip_with(other_votes, parent_prior, lambda n, p: n + config.smoothing * p)
        )

    prior = corpus_prior
    for level in _HOST_HIERARCHY:
        prior = smooth_votes(level, prior)

    declared = col("declared")
    declared_label = when(declared.isin(*model.languages), declared).otherwise(
        UNDETERMINED
    )
    trust = when(declared.isNull(), 0.0).otherwise(config.trust)
    declared_prior = zip_with(
        constant_array(model.languages, "STRING"),
        corpus_prior,
        lambda language, p: trust * (language == declared_label).cast("double")
        + (1 - trust) * p,
    )
    likelihood_ratio = zip_with(
        smooth_votes("declared", declared_prior),
        corpus_prior,
        lambda conditional, p: conditional / p,
    )
    context_weights = zip_with(prior, likelihood_ratio, lambda x, y: x * y)
    return _normalize_array(
        zip_with(context_weights, "scores", lambda weight, score: weight * exp(score))
    )


def _extract(column: str, pattern: str) -> Column:
    return nullif(regexp_extract(column, pattern, 1), lit(""))


def _elementwise_sum(column: str, length: int) -> Column:
    return F.array(*[F.sum(col(column)[i]) for i in range(length)]).alias(column)


def _scale_array(values: Column, factor: Column) -> Column:
    return let(factor, lambda scalar: transform(values, lambda value: value * scalar))


def _normalize_array(values: Column) -> Column:
    def divide_by_sum(array: Column) -> Column:
        return _scale_array(
            array, 1 / aggregate(array, lit(0.0), lambda acc, x: acc + x)
        )

    return let(values, divide_by_sum)
