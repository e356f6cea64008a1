"""Model features for a candidate span: its format and the surrounding words and characters."""

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, length, lit, regexp_count, when

from riskloom.llm.pii.candidates import KINDS, extract_digits, luhn_remainder

# Context keywords that indicate each kind of PII, in English, German, French and Spanish.
CUES = {
    "email": ("email", "mail", "contact", "write to", "kontakt", "courriel", "correo"),
    "ip": ("ip", "address", "host", "client", "login from", "adresse"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social security", "taxpayer"),
    "secret": ("token", "secret", "key", "password", "bearer", "passwort", "clave"),
}

# Context keywords that indicate a non-PII number or code.
NON_PII_CUES = (
    *(
        "order",
        "invoice",
        "sku",
        "isbn",
        "part",
        "serial",
        "tracking",
        "total",
        "version",
        "build",
    ),
    *(
        "commit",
        "checksum",
        "digest",
        "bestellung",
        "rechnung",
        "commande",
        "facture",
        "pedido",
    ),
)


def features(candidate: Column) -> Column:
    """Return a candidate's feature vector as an array of doubles."""
    kind, value, before, after = (
        candidate[name] for name in ("kind", "value", "before", "after")
    )
    digits = extract_digits(value)
    format_features = [
        *[kind == name for name in KINDS],
        candidate.verified,
        length(value),
        length(digits),
        regexp_count(value, lit("[A-Za-z]")) / length(value),
        *[
            regexp_count(value, lit(pattern))
            for pattern in (" ", "-", r"\.", ":", r"[\[({+]")
        ],
        value.rlike("[A-Z]") & value.rlike("[a-z]"),
        value.rlike("::|[0-9A-Fa-f]{3}:"),
        value.startswith("0"),
        (length(digits) <= 19) & (luhn_remainder(digits) == 0),
    ]
    context_features = [
        coalesce(
            *[when(kind == name, _follows_cue(before, CUES[name])) for name in KINDS]
        ),
        _follows_cue(before, NON_PII_CUES),
        before.rlike(r"""[=:] ?["']?\z"""),
        before.rlike(r"(?:\w[./-]?|\+)\z") | after.rlike(r"^[./-]?\w"),
        before.rlike(r"[0-9)] \z") | after.rlike(r"^ [0-9]"),
    ]
    return array(
        *[feature.cast("double") for feature in (*format_features, *context_features)]
    )


def _follows_cue(before: Column, cues: tuple[str, ...]) -> Column:
    """Check whether a cue is one of the last two words before the candidate."""
    return before.rlike(
        rf"(?iu)(?<!\p{{L}})(?:{'|'.join(cues)})(?:[\W_]+\p{{L}}+)?\W*\z"
    )
