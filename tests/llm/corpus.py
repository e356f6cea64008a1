"""Small test corpora. All texts, including the PII in them, are synthetic."""

import os
import random
import re
from functools import cache

import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from riskloom.llm.tokens import DEFAULT_TOKENIZER_FILE
from riskloom.operators.frames import create_small_df

SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"

# Names that collide with the operators' internal columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "size",
        "shard",
        "slot",
        "key",
        "copies",
        "quality",
        "weight",
        "digest",
        "kept",
        "language",
    ),
    *(
        "spans",
        "start",
        "length",
        "offset",
        "host",
        "x",
        "row",
        "count",
        "a.b",
        "odd name",
    ),
)


def random_text(seed: int, num_words: int) -> str:
    """Generate a random word sequence that is unlikely to overlap with that of another seed."""
    rng = random.Random(seed)
    syllables = "th he in er an re on at en nd ti es or ing".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", None, "web"),
    (3, " \t\r\n\x0b\x0c ", "en", None),
    (4, random_text(4, 60), "en", "web"),
    (4, random_text(4, 60), "en", "web"),
    (5, random_text(4, 60), "en", "books"),
    (6, random_text(6, 30), "en", "books"),
    (6, random_text(7, 45), "en", "books"),
    (None, random_text(8, 25), None, "Wiki"),
    (None, None, None, None),
    (
        -(2**63),
        "naïve 😀 Ünï\u00a0code e\u0301 ΟΔΟΣ \x1c <|endoftext|> it's 12\0",
        "fr",
        "é",
    ),
    (2**63 - 1, random_text(9, 40_000), "en", "web"),
    (7, "x" * 30_000, "en", ""),
    (8, f"{random_text(10, 30)} jo@mail.example {random_text(11, 30)}", "en", "web"),
]

# Distinct texts with skewed ids: a third are null and another third share a single id.
SKEWED_ID_ROWS = [
    ((None, 600, n)[n % 3], random_text(n, 5 + n % 7), "en", "web") for n in range(1200)
]


def documents(spark, rows):
    """Build a multi-partition (doc_id, text, lang, source) DataFrame with conflicting columns."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS}
    return (
        create_small_df(spark, full_rows, SCHEMA).coalesce(3).withColumns(extra_columns)
    )


def read_rows(data_dir, table_name: str = "documents") -> list[tuple]:
    """Read a Parquet table as tuples, without Spark."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def _tokenizer(file: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))


def token_ids(text: str | None, file: str = DEFAULT_TOKENIZER_FILE) -> list[int]:
    """Return a document's expected token ids by calling the tokenizer directly."""
    return [*_tokenizer(file).encode(text or "", add_special_tokens=False).ids, 1]
