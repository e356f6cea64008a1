"""Detect and redact PII spans. Both are projections: no text is shuffled or leaves the JVM."""

import codecs

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    get,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
)

from riskloom.functions.columns import let
from riskloom.llm.batches import text_or_empty
from riskloom.llm.pii.candidates import KINDS, find_candidates, prefix_scan
from riskloom.llm.pii.features import features
from riskloom.llm.pii.model import SpanModel


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return each row's ``doc_id`` and the PII ``spans`` detected in its full text.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and is ``verified``
    if it passed strict validation for its kind. Spans are sorted by kind, in ``KINDS`` order, then
    by position. They are deduplicated but may overlap. A null or empty text has no spans, and
    duplicate input rows are preserved.
    """
    return docs.select("doc_id", _select_spans(text_or_empty(), model).alias("spans"))


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``, leaving the rest unchanged.

    Overlapping spans are merged into one placeholder, named after the first. Null text stays null.
    """
    text = col("text")

    def apply_redactions(spans: Column) -> Column:
        return when(size(spans) > 0, _redact_spans(text, spans)).otherwise(text)

    return docs.withColumn(
        "text", let(_select_spans(text_or_empty(), model), apply_redactions)
    )


def _select_spans(text: Column, model: SpanModel) -> Column:
    def is_selected(candidate: Column) -> Column:
        return candidate.verified | (
            model.score(features(candidate)) >= model.threshold(candidate.kind)
        )

    def with_sort_key(candidate: Column) -> Column:
        kind_rank = array_position(lit(list(KINDS)), candidate.kind)
        fields = [
            candidate[name].alias(name) for name in ("kind", "start", "end", "verified")
        ]
        return struct(
            struct(kind_rank, *fields[1:3]).alias("place"),
            struct(*fields).alias("span"),
        )

    def deduplicate_keep_last(spans: Column) -> Column:
        return F.filter(
            spans,
            lambda span, index: ~span.place.eqNullSafe(get(spans, index + 1).place),
        )

    sorted_spans = sort_array(
        transform(F.filter(find_candidates(text), is_selected), with_sort_key)
    )
    return let(sorted_spans, deduplicate_keep_last).span


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, slicing the text as UTF-32 for constant-time indexing."""

    def build_redacted_text(
        utf32: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            slice_bytes = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(codecs.BOM_UTF32_BE), slice_bytes), "UTF-32")

        def redact_segment(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(max_ends, index - 1), lit(0))
            placeholder = concat(lit("["), upper(span.kind), lit("]"))
            return when(
                span.start >= prev_end,
                concat(slice_text(prev_end, span.start), placeholder),
            )

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(sorted_spans, redact_segment), ""), suffix)

    def redact_sorted_spans(sorted_spans: Column) -> Column:
        utf32 = encode(text, "UTF-32")
        max_ends = prefix_scan(sorted_spans.end, greatest)
        bindings = struct(utf32.alias("wide"), max_ends.alias("reached"))
        return let(
            bindings,
            lambda bound: build_redacted_text(bound.wide, sorted_spans, bound.reached),
        )

    def to_sort_key(span: Column) -> Column:
        fields = [span[name].alias(name) for name in ("start", "end", "kind")]
        return struct(fields[0], -span.end, ~span.verified, *fields[1:])

    return let(sort_array(transform(spans, to_sort_key)), redact_sorted_spans)
