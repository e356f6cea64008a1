"""Synthetic training examples for when no labelled data is available. All values are random."""

from collections.abc import Iterator
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    inline,
    lit,
    map_from_arrays,
    pmod,
    replace,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from riskloom.functions.columns import constant_array, let
from riskloom.llm.pii.candidates import extract_digits, luhn_remainder
from riskloom.llm.pii.features import CUES, NON_PII_CUES

_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_WORDS = "the and was for our new see then und der mit nicht les des une pour los que con".split()

# Possible values for each template placeholder. A trailing ``!`` is the Luhn check digit.
_TEMPLATE_PLACEHOLDERS = {
    "#": list("0123456789"),
    "%": list("0123456789abcdef"),
    "*": list(_LETTERS + _LETTERS.upper() + "0123456789"),
    "~": [str(number) for number in range(256)],
    "&": _WORDS,
}

# Templates that are PII in any context.
_PII_TEMPLATES = {
    "email": (
        *(
            "&.##@&.example",
            "&@&.&.example",
            "& [at] & [dot] example",
            "&(at)&.example",
        ),
        *("&# AT & DOT example", "&.& @ &.example"),
    ),
    "ip": (
        "~.~.~.~",
        "%%%%:%%%%:%%%%:%%%:%%%%:%%:%%%%:%%%%",
        "2001:db8::%%%%",
        "fe80::%%%:%%%%",
    ),
    "card": tuple(
        sep.join(["####", "####", "####", "###!"]) for sep in ("", " ", "-", ".")
    ),
    "phone": (
        *("+# (###) ###-####", "+## ## #### ####", "(###) ###-####", "(0##) #### ####"),
        *("0# ## ## ## ##", "0##/### ####"),
    ),
    "secret": ("sk_#" + "*" * 24, "#" + "*" * 39),
}

# Templates that are PII unless they follow a non-PII cue.
_LIKELY_PII_TEMPLATES = {
    "phone": ("###-###-####", "###.###.####"),
    "ssn": ("###-##-####",),
}

# Templates that are PII only after a cue for their kind.
_POSSIBLE_PII_TEMPLATES = {
    "card": ("#### #### #### ####", "################"),
    "phone": ("##########", "0##########", "### ### ####", "### ### ###"),
    "ssn": ("#########", "### ## ####"),
    "secret": ("%" * 32, "%" * 40, "%" * 64, "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%"),
}

# Templates that are never PII: dates, times, amounts, ISBNs, versions, MAC addresses and slugs.
_NON_PII_TEMPLATES = (
    *(
        "20##-0#-1#",
        "1#:##:##",
        "##",
        "####",
        "## ###",
        "# ### ### ###",
        "978-#-####-####-#",
    ),
    *(
        "+#.##",
        "+## (##.#)",
        "#.#.#.9###",
        "%%:%%:%%:%%:%%:%%",
        "&-&-&-&-&-&-20##",
        "#" * 24,
    ),
    *("&_&_&_&_&_v#", "## ## ## ##", "19##-20##"),
)

_CUE_SEPARATORS = (" ", ": ", " = ", '="', ' = "', " is ", " no. ", " number: ")
_SUFFIXES = ("", " ", " ", ". ", ", ", ".\n", '" ', "!! ", " | ", ") ")


def made_up_examples(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate short examples with one value each, as ``text`` and its labelled PII ``spans``.

    The same template appears after different cues, so a model must also learn from context.
    """

    def random_choice(choices: Column, *salts: Column | str) -> Column:
        hash_value = xxhash64(lit(seed), "id", *map(lit, salts))
        return choices[pmod(hash_value, size(choices))]

    def fill_template(template: Column, salt: str) -> Column:
        choices = constant_array(_TEMPLATE_PLACEHOLDERS.values(), "ARRAY<STRING>")
        placeholders = map_from_arrays(
            constant_array(_TEMPLATE_PLACEHOLDERS, "STRING"), choices
        )
        substituted = transform(
            split(template, ""),
            lambda char, index: coalesce(
                random_choice(placeholders[char], salt, index), char
            ),
        )
        return array_join(substituted, "")

    cases = constant_array(
        _generate_cases(), "STRUCT<kind STRING, form STRING, cues ARRAY<STRING>>"
    )
    leading_words = fill_template(lit("& & "), "opening")
    trailing_words = fill_template(lit("& &"), "closing")
    separator = random_choice(lit(list(_CUE_SEPARATORS)), "lead")
    suffix = random_choice(lit(list(_SUFFIXES)), "ending")
    sampled_cases = spark.range(count, numPartitions=1).select(
        "id", inline(array(random_choice(cases, "case")))
    )
    parts = sampled_cases.select(
        "kind",
        concat(leading_words, random_choice(col("cues"), "cue"), separator).alias(
            "before"
        ),
        let(fill_template(col("form"), "value"), _with_check_digit).alias("value"),
        when(suffix != "", concat(suffix, trailing_words)).alias("after"),
    )
    span_sql = (
        "struct(kind, length(before) AS start, length(before) + length(value) AS end)"
    )
    return parts.selectExpr(
        "concat_ws('', before, value, after) AS text",
        f"filter(array({span_sql}), span -> span.kind IS NOT NULL) AS spans",
    )


def _generate_cases() -> Iterator[dict]:
    """Yield each combination of template and cue set, labelled with its PII kind or ``None``."""
    for template, cues in product(_NON_PII_TEMPLATES, (_WORDS, NON_PII_CUES)):
        yield {"kind": None, "form": template, "cues": cues}
    for template_group in (
        _PII_TEMPLATES,
        _LIKELY_PII_TEMPLATES,
        _POSSIBLE_PII_TEMPLATES,
    ):
        for kind, templates in template_group.items():
            for template in templates:
                yield {"kind": kind, "form": template, "cues": CUES[kind]}
                yield {
                    "kind": None if template_group is _POSSIBLE_PII_TEMPLATES else kind,
                    "form": template,
                    "cues": _WORDS,
                }
                is_always_pii = template_group is _PII_TEMPLATES
                yield {
                    "kind": kind if is_always_pii else None,
                    "form": template,
                    "cues": NON_PII_CUES,
                }


def _with_check_digit(value: Column) -> Column:
    digit = pmod(-luhn_remainder(concat(extract_digits(value), lit("0"))), lit(10))
    return replace(value, lit("!"), digit.cast("string"))
