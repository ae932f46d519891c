"""Parse reputation service responses (``status``, ``body``, ``error``) into verdicts.

A verdict is true for a suspect domain, false for a clean one and null if the lookup failed.
"""

from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_WHITESPACE_PATTERN = r"[ \t\r\n]*"
_END_SENTINEL = "end of body"


class Rules(StrEnum):
    """Selects corrected or legacy enrichment behaviour.

    ``AS_IS`` reproduces two bugs in the legacy service for parity testing during migration: an
    HTTP error is cached as a suspect verdict, and a fetched verdict is not applied to the activity
    that triggered the lookup.
    """

    CORRECTED = "corrected"
    AS_IS = "as_is"


def answered() -> Column:
    """Return true if the request completed and returned any HTTP status."""
    return F.expr("error IS NULL AND status IS NOT NULL")


def parse_reply_verdict(rules: Rules = Rules.CORRECTED) -> Column:
    """Parse the verdict from a response according to ``rules``."""
    is_success = F.expr("status BETWEEN 200 AND 299")
    body = F.col("body")
    if rules == Rules.AS_IS:
        return F.when(
            answered(), ~F.coalesce(is_success & body.startswith("{}"), F.lit(False))
        )
    is_empty_object = body.rlike(
        rf"\A{_WHITESPACE_PATTERN}\{{{_WHITESPACE_PATTERN}\}}{_WHITESPACE_PATTERN}\z"
    )
    return F.when(
        answered() & is_success,
        F.when(is_empty_object, False).when(_is_json_object(body), True),
    )


def outcome(verdict: Column) -> Column:
    """Map a verdict to its label: ``suspect``, ``clean`` or ``failed``."""
    return F.when(verdict, "suspect").when(~verdict, "clean").otherwise("failed")


def extract_threat_types(body: Column | str) -> Column:
    """Extract distinct ``threatType`` strings from ``matches``, defaulting to ``["UNKNOWN"]``."""
    matches = F.from_json(body, "matches array<variant>")["matches"]
    variants = F.transform(
        matches, lambda m: F.try_variant_get(m, "$.threatType", "variant")
    )
    string_variants = F.filter(
        variants, lambda variant: F.schema_of_variant(variant) == "STRING"
    )
    threat_types = F.array_distinct(string_variants.cast("array<string>"))
    return F.when(F.size(threat_types) > 0, threat_types).otherwise(
        F.array(F.lit("UNKNOWN"))
    )


def _is_json_object(text: Column) -> Column:
    # The parser stops at the closing brace, so append a sentinel to detect trailing content.
    json_array = F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    trailing = F.slice(
        F.from_json(json_array, "array<string>", _STRICT_JSON_OPTIONS), 2, 2
    )
    return text.rlike(rf"\A{_WHITESPACE_PATTERN}\{{") & (
        trailing == F.array(F.lit(_END_SENTINEL))
    )
