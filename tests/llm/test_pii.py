"""All addresses, numbers and credentials in these tests are synthetic."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import monotonically_increasing_id

from riskloom.llm import pii, queries
from riskloom.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_rows
from tests.support import get_physical_plan

# Reference versions of the strict regexes, without the performance optimizations.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def model(spark):
    return queries.train_pii_model(spark)


def reference_verified_spans(text) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 13 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    candidates = [
        (kind, m) for kind in PATTERNS for m in re.finditer(PATTERNS[kind], text or "")
    ]
    return [
        (kind, *match.span()) for kind, match in candidates if is_valid(kind, match[0])
    ]


def redact_texts(spark, model, texts) -> list[str]:
    docs = documents(spark, list(enumerate(texts)))
    return [row.text for row in sorted(pii.redact(docs, model).collect())]


def test_sample_documents_match_reference(spark, sample_dir):
    texts = {row[0]: row[1] for row in read_rows(sample_dir)}
    spans = queries.personal_data_spans(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(spans))
    actual = spans.collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    for row in actual:
        expected = reference_verified_spans(texts[row.doc_id])
        serialized = [":".join(map(str, span)) for span in expected]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in expected) for kind in PATTERNS
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert set(serialized) <= set(row.spans.split(","))
        assert row.spans == "" or expected or "token" in texts[row.doc_id].lower()


def test_verified_spans_and_redaction_on_random_text(spark, model):
    rng = random.Random(0)
    fragments = [*"..@+- ()0179a😀\ufeff", "255.", "256.", "00."]
    fragments += ["a.b", "x@y.z", "4111 1111 ", "+1 555"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    docs = documents(spark, list(enumerate(texts)))
    actual = sorted(pii.find_personal_data(docs, model).collect())
    assert {span.kind for row in actual for span in row.spans if span.verified} == set(
        PATTERNS
    )
    for text, row, redacted in zip(
        texts, actual, redact_texts(spark, model, texts), strict=True
    ):
        assert [
            span[:3] for span in row.spans if span.verified
        ] == reference_verified_spans(text)
        assert len({span[:3] for span in row.spans}) == len(row.spans)
        pii_offsets = {i for span in row.spans for i in range(span.start, span.end)}
        non_pii_text = "".join(
            char for i, char in enumerate(text) if i not in pii_offsets
        )
        assert re.sub(r"\[[A-Z]+\]", "", redacted) == non_pii_text


def test_precision_and_recall_on_unseen_examples(spark, model):
    examples = pii.made_up_examples(spark, 2000, seed=1)
    examples = materialize(examples.withColumn("doc_id", monotonically_increasing_id()))
    expected, predicted = (
        {(row.doc_id, *span[:3]) for row in df.collect() for span in row.spans}
        for df in (examples, pii.find_personal_data(examples, model))
    )
    assert len(expected & predicted) >= 0.97 * len(expected)
    assert len(expected & predicted) >= 0.95 * len(predicted)


@pytest.mark.parametrize(
    ("miss_cost", "expected"), [(1, "see 2025550143"), (9, "see [PHONE]")]
)
def test_thresholds_depend_on_false_negative_cost(spark, miss_cost, expected):
    ambiguous_examples = spark.range(800).selectExpr(
        "format_string('see 2025550%03d', id) AS text",
        "if(id % 4 = 0, array(struct('phone' AS kind, 4 AS start, 14 AS end)), NULL) AS spans",
    )
    model = pii.SpanModel.train(ambiguous_examples, miss_cost, trees=1, depth=1)
    assert redact_texts(spark, model, ["see 2025550143"]) == [expected]


def test_redaction_uses_format_and_context(spark, model):
    digest = "3f786850e387550fdab836ed7e6dc881de23001b"
    cases = {
        "Please call 2025550143 today": "Please call [PHONE] today",
        "Invoice 2025550143 is due": None,
        "reach us on (202) 555-0143.": "reach us on [PHONE].",
        f'api token = "{digest}"': 'api token = "[SECRET]"',
        f"fixed in commit {digest}": None,
        "I am jo [at] mail [dot] example, hi": "I am [EMAIL], hi",
        "SSN: 000-12-3456": "SSN: [SSN]",
        "seen at 2001:db8::8a2e today": "seen at [IP] today",
        "😀 +1 (202) 555-0143 and 192.0.2.7": "😀 [PHONE] and [IP]",
        "On 2024-05-17 at 10:45:12, version 2.0 sold 1 250 000 copies": None,
    }
    assert redact_texts(spark, model, cases) == [
        redacted or text for text, redacted in cases.items()
    ]


def test_long_runs_and_many_spans_avoid_stack_overflow_and_quadratic_time(spark, model):
    non_pii_texts = ["1 " * 100_000, "a" * 200_000 + "@", "+1" + "(" * 200_000]
    texts = [*non_pii_texts, "a@b" + ".c" * 100_000, "é jo@mail.example " * 20_000]
    assert redact_texts(spark, model, texts) == [
        *non_pii_texts,
        "[EMAIL]",
        "é [EMAIL] " * 20_000,
    ]


def test_redaction_changes_only_pii_in_edge_case_rows(odd_docs, model):
    redacted = pii.redact(odd_docs, model)
    assert redacted.columns == odd_docs.columns
    assert Counter(row[:2] for row in redacted.collect()) == Counter(
        (row[0], row[1] and row[1].replace("jo@mail.example", "[EMAIL]"))
        for row in EDGE_CASE_ROWS
    )


def test_empty_input(no_docs, model):
    assert pii.find_personal_data(no_docs, model).collect() == []
