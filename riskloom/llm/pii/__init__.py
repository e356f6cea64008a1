"""PII detection and redaction, implemented entirely in Spark SQL.

High-recall regexes generate overlapping candidate spans, gradient-boosted trees score each from its
format and context, and a calibrated threshold per kind decides which to select. Spans that pass
strict validation, such as a card number's check digit, are selected regardless of score.
"""

from riskloom.llm.pii.detection import find_personal_data, redact
from riskloom.llm.pii.examples import made_up_examples
from riskloom.llm.pii.model import SpanModel

__all__ = ["SpanModel", "find_personal_data", "made_up_examples", "redact"]
