"""Prepare text corpora for training language models.

Document operators read ``doc_id`` (an integer) and ``text``. A *word* is a sequence of characters
delimited by ASCII whitespace. Unless documented otherwise, null text is treated as an empty string,
empty input produces empty output, and other columns are ignored regardless of their names.

Reused results are materialized under ``spark.checkpoint.dir``, so losing an executor only requires
retrying its running tasks. Nothing else in the library depends on this package.
"""
