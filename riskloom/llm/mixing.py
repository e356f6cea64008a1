"""Mix sources to target weights using full epochs followed by a quality-weighted sample.

Sampling follows Efraimidis and Spirakis (2006). Each document gets an exponential key whose rate
is its quality, so selecting documents by ascending key is weighted sampling without replacement.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    regexp_count,
    replace,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from riskloom.functions.columns import constant_array, private_name
from riskloom.llm.batches import text_or_empty
from riskloom.llm.prefix_sums import with_prefix_sum
from riskloom.operators.joins import join_null_safe, salted_lookup_join
from riskloom.sources.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NOISE_PATTERN = r"[#*$%&|<>!]+"

# Quality is clamped to within this factor of 1 so that every sampling key is finite and positive.
_QUALITY_RANGE = 1e12


def plain_word_ratio() -> Column:
    """Return a heuristic quality score, from 1 for prose to 0.05 for symbols in every word."""
    num_spaces = octet_length(text_or_empty()) - octet_length(
        replace(text_or_empty(), lit(" "))
    )
    return greatest(
        1 - regexp_count(text_or_empty(), lit(_NOISE_PATTERN)) / (num_spaces + 1),
        lit(0.05),
    )


def assign_cyclic_weights(
    docs: DataFrame, weight_cycle: tuple[float, ...]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = materialize(docs.select("source").distinct())
    non_null_sources = sources.dropna()
    ranked = with_prefix_sum(
        non_null_sources, "rank", lit(1), isnull("source"), ["source"]
    )
    null_source = sources.filter(isnull("source")).withColumn(
        "rank", lit(non_null_sources.count())
    )
    weight = constant_array(weight_cycle, "DOUBLE")[col("rank") % len(weight_cycle)]
    return ranked.unionByName(null_source).select("source", weight.alias("weight"))


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan that sets the number of copies of each document; see :func:`plan_mix`.

    ``sources`` has one row per source with its full ``epochs`` and its sampling cutoff,
    ``last_key``. Applying the plan joins to that table instead of a per-document one, so texts are
    not shuffled as long as ``sources`` is small enough to broadcast.
    """

    sources: DataFrame
    measured: DataFrame
    key: Column

    def documents(self) -> DataFrame:
        """Return each planned row's ``size``, its ``copies``, and their product, ``taken``."""
        copies = _copy_count(col("key"), col("rule"))
        return salted_lookup_join(
            self.measured, self.sources, ["source"], "key"
        ).select(
            *("doc_id", "size", "source_size", "target"),
            (copies * col("size")).alias("taken"),
            *("source", "quality"),
            copies.alias("copies"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Repeat each row of the planned documents, unchanged, according to its copy count."""
        key_col, rule_col, epoch_col = map(private_name, ("key", "rule", "epoch"))
        rules = self.sources.select("source", col("rule").alias(rule_col))
        with_rules = salted_lookup_join(
            docs.withColumn(key_col, self.key), rules, ["source"], key_col
        )
        epochs = explode(array_repeat(lit(0), _copy_count(col(key_col), col(rule_col))))
        return with_rules.withColumn(epoch_col, epochs).drop(
            key_col, rule_col, epoch_col
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 2,
    quality: Column | None = None,
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Compute how many copies of each document to include in the mix.

    ``budget`` times the corpus size is allocated to sources in proportion to ``weights``, a table
    of ``source`` and ``weight``. Each ``target`` is capped at ``max_epochs`` times ``source_size``,
    and the excess is redistributed to other sources. A source is repeated for as many full epochs
    as fit its target, and the remainder is sampled by ``quality``, to within half a document.
    ``size`` defaults to the word count. The result is deterministic regardless of partitioning.

    Each row is a document. Rows with the same id, source, text and quality share a sampling key and
    are selected or dropped together. Null ids and sources are ordinary values, and a null text has
    size 0. Sources without a positive weight are excluded, and rows without a positive quality are
    sampled last.
    """
    size = regexp_count(text_or_empty(), lit(_WORD_PATTERN)) if size is None else size
    quality = (plain_word_ratio() if quality is None else quality).cast("double")
    identity_cols = [
        name for name in ("doc_id", "source", "text") if name in docs.columns
    ]
    key = _exponential_key(xxhash64(lit(seed), *identity_cols), quality)
    size = coalesce(size.cast("long"), lit(0)).alias("size")
    doc_stats = docs.select(
        "doc_id", "source", size, quality.alias("quality"), key.alias("key")
    )
    doc_stats = materialize(doc_stats)

    targets = compute_source_targets(doc_stats, weights, budget, max_epochs)
    with_targets = materialize(
        salted_lookup_join(doc_stats, targets, ["source"], "key").drop(
            "doc_id", "quality"
        )
    )
    with_offsets = with_prefix_sum(
        with_targets, "before", col("size"), col("source"), ["key", "size"]
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast("int")
    remainder = col("target") - epochs * col("source_size")
    last_key = F.max(when(col("before") + col("size") / 2 < remainder, col("key")))
    rule = struct(epochs.alias("epochs"), last_key.alias("last_key"))
    sources = with_offsets.groupBy("source", "source_size", "target").agg(
        rule.alias("rule")
    )
    return MixPlan(materialize(sources), doc_stats, key)


def compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    Uses water-filling: all uncapped sources get the same allocation per unit of weight. That level
    rises as the excess from newly capped sources is redistributed, until no more reach their cap.
    """
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.max(col("weight").cast("double")).alias("weight")
    )
    sources = materialize(
        join_null_safe(source_sizes, source_weights, ["source"], "left")
    )
    weight = greatest(nanvl("weight", lit(0.0)), lit(0.0))
    cap = col("source_size") * float(max_epochs)

    level = 0.0
    while True:
        is_capped = weight * level >= cap
        remaining_budget = budget * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            break
        level = next_level
    return sources.select(
        "source", "source_size", least(weight * level, cap).alias("target")
    )


def _exponential_key(row_hash: Column, quality: Column) -> Column:
    bits = shiftrightunsigned(row_hash, 12)
    positive_quality = greatest(nanvl(quality, lit(0.0)), lit(1 / _QUALITY_RANGE))
    return -log((bits + 0.5) / 2.0**52) / least(positive_quality, lit(_QUALITY_RANGE))


def _copy_count(key: Column, rule: Column) -> Column:
    return rule.epochs + when(key <= rule.last_key, 1).otherwise(0)
