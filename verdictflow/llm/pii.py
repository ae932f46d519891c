"""Format-preserving PII pseudonymization using only built-in column expressions.

Each detected value that passes validation is encoded as an array of symbols, each with its own
radix. A keyed Feistel network encrypts the array, and the result is rendered in the original
format. Pseudonyms therefore preserve validity and length, are deterministic across documents,
never collide, and can be reversed with just the key.

The cipher is a plain alternating Feistel network over SHA-256, not a certified mode such as FF1.
A secret derived from the key is embedded in the query plan, so treat plans and event logs as
being as sensitive as the key itself.
"""

import hashlib
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdictflow.llm.frames import let

_FEISTEL_ROUNDS = 10
# Dates are encoded as a two-symbol day offset from this epoch, covering dates up to 1 May 2100.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (270, 271)
# Minimum IPv4 octet value and number of possible values, for 1-, 2- and 3-digit octets.
_LEAST_OCTET = (0, 10, 100)
_OCTETS = (10, 90, 156)
# Country codes by IBAN length, from the ISO 13616 registry.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}

# Patterns match encrypted characters by class only, so a pseudonym matches where its original did.
_NUMBER_START = r"(?<![A-Za-z0-9])(?<!\d[.-])"
_NUMBER_END = r"(?:(?![A-Za-z0-9]|[.-]\d)|(?=T\d\d:))"
_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"


@dataclass(frozen=True)
class PiiFormat:
    """A text format for one kind of PII. Each callable receives the raw matched value."""

    kind: str
    pattern: str
    valid: Callable[[Column], Column]
    symbols: Callable[[Column], Column]
    radices: Callable[[Column], Column]
    render: Callable[[Column, Column], Column]
    """Builds the pseudonym from the original value and the encrypted symbols."""


def _add_number_boundaries(pattern: str) -> str:
    return f"{_NUMBER_START}(?:{pattern}){_NUMBER_END}"


def _all(value: Column, pattern: str) -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0)


def _extract_digits(value: Column) -> Column:
    return _all(value, r"\d").cast("array<long>")


def _extract_digit_groups(value: Column) -> Column:
    return _all(value, r"\d+").cast("array<long>")


def _replace_all(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``replacements``."""
    segments = F.zip_with(
        F.split(text, pattern), replacements, lambda a, b: F.concat_ws("", a, b)
    )
    return F.array_join(segments, "")


def _replace_digits(value: Column, digits: Column) -> Column:
    return _replace_all(value, r"\d", digits.cast("array<string>"))


def _digit_format(
    kind: str,
    pattern: str,
    valid: Callable[[Column], Column],
    leading: Callable[[Column], Column],
    trailing: int = 0,
    mend: Callable[[Column], Column] = lambda value: value,
) -> PiiFormat:
    """Build a format that encrypts all but the ``leading`` and ``trailing`` digits.

    ``mend`` recomputes the check digits after encryption.
    """

    def to_symbols(value: Column) -> Column:
        digits = _extract_digits(value)
        return F.slice(
            digits, leading(value) + 1, F.size(digits) - leading(value) - trailing
        )

    def render(value: Column, symbols: Column) -> Column:
        prefix = F.slice(_extract_digits(value), 1, leading(value))
        suffix = F.array_repeat(F.lit(0).cast("long"), trailing)
        return let(_replace_digits(value, F.concat(prefix, symbols, suffix)), mend)

    def get_radices(value: Column) -> Column:
        return F.array_repeat(F.lit(10), F.size(to_symbols(value)))

    return PiiFormat(
        kind, _add_number_boundaries(pattern), valid, to_symbols, get_radices, render
    )


def _card_format() -> PiiFormat:
    """Build the format for Luhn-valid card numbers, preserving the first (network) digit."""

    def luhn_checksum(value: Column) -> Column:
        weighted = F.transform(
            F.reverse(_extract_digits(value)),
            lambda digit, i: F.when(
                (i % 2 == 1) & (digit < 9), digit * 2 % 9
            ).otherwise(digit),
        )
        return F.aggregate(weighted, F.lit(0).cast("long"), lambda acc, x: acc + x) % 10

    return _digit_format(
        "card",
        r"\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        valid=lambda value: value.rlike("^[2-6]") & (luhn_checksum(value) == 0),
        leading=lambda _: F.lit(1),
        trailing=1,
        mend=lambda value: F.overlay(
            value, F.pmod(-luhn_checksum(value), 10).cast("string"), F.length(value)
        ),
    )


def _iban_format() -> PiiFormat:
    """Build the format for mod-97-valid IBANs, preserving the country code and other letters.

    A space-separated IBAN can only be distinguished from the following word by its country-specific
    length. For unlisted countries, the end is inferred from where the digits stop.
    """

    def build_grouped_pattern(length: int, countries: str) -> str:
        n_groups, remainder = divmod(length - 4, 4)
        suffix = rf" [A-Z\d]{{{remainder}}}" if remainder else ""
        return rf"(?:{'|'.join(countries.split())})\d\d(?: [A-Z\d]{{4}}){{{n_groups}}}{suffix}"

    def mod97_checksum(value: Column) -> Column:
        rotated = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))
        numbers = F.transform(
            _all(rotated, r"\w"), lambda c: F.conv(c, 36, 10).cast("int")
        )
        return F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
        )

    def set_check_digits(value: Column) -> Column:
        check_digits = 98 - mod97_checksum(F.overlay(value, F.lit("00"), 3))
        return F.overlay(value, F.format_string("%02d", check_digits), 3)

    known_patterns = "|".join(
        build_grouped_pattern(*entry) for entry in _IBAN_COUNTRIES_BY_LENGTH.items()
    )
    fallback_pattern = r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2}(?: [A-Z\d]{3}\d){0,5}(?: \d{1,3})?)"
    return _digit_format(
        "iban",
        rf"(?=[A-Z]{{2}}\d)(?:{known_patterns}|{fallback_pattern})",
        valid=lambda value: set_check_digits(value) == value,
        leading=lambda _: F.lit(2),
        mend=set_check_digits,
    )


def _phone_format() -> PiiFormat:
    """Build the North American and international phone format, preserving the country code."""
    north_american = r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
    return _digit_format(
        "phone",
        north_american + r"|\+1(?:[ .-]?\d){10}|\+[2-9](?:[ .-]?\d){7,14}",
        valid=lambda _: F.lit(True),
        leading=lambda value: F.when(value.startswith("+1"), 1)
        .when(value.startswith("+"), 3)
        .otherwise(0),
    )


def _ssn_format() -> PiiFormat:
    """Build the format for US SSNs with a valid area (001-899, except 666), group and serial."""

    def to_symbols(value: Column) -> Column:
        area, group, serial = (_extract_digit_groups(value)[i] for i in range(3))
        return F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def render(_: Column, symbols: Column) -> Column:
        area, group, serial = (symbols[i] + 1 for i in range(3))
        return F.format_string(
            "%03d-%02d-%04d", area + (area >= 666).cast("int"), group, serial
        )

    return PiiFormat(
        "ssn",
        _add_number_boundaries(r"\d{3}-\d\d-\d{4}"),
        valid=lambda value: ~value.rlike("^(000|666|9)|-00-|-0000"),
        symbols=to_symbols,
        radices=lambda _: F.lit([898, 99, 9999]),
        render=render,
    )


def _ipv4_format() -> PiiFormat:
    """Build the format for IPv4 addresses, preserving the number of digits in each octet."""

    def lookup_by_length(value: Column, table: Sequence[int]) -> Column:
        return F.transform(
            _all(value, r"\d+"), lambda x: F.lit(list(table))[F.length(x) - 1]
        )

    def render(value: Column, symbols: Column) -> Column:
        octets = F.zip_with(
            symbols, lookup_by_length(value, _LEAST_OCTET), lambda a, b: a + b
        )
        return F.array_join(octets.cast("array<string>"), ".")

    return PiiFormat(
        "ip",
        _add_number_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"),
        valid=lambda value: (F.array_max(_extract_digit_groups(value)) <= 255)
        & ~value.rlike(r"\b0\d"),
        symbols=lambda value: F.zip_with(
            _extract_digit_groups(value),
            lookup_by_length(value, _LEAST_OCTET),
            lambda a, b: a - b,
        ),
        radices=lambda value: lookup_by_length(value, _OCTETS),
        render=render,
    )


def _date_format(
    pattern: str, template: str, ymd_indices: tuple[int, int, int]
) -> PiiFormat:
    """Build a format for valid calendar dates.

    ``ymd_indices`` gives the positions of the year, month and day. A date maps to the same
    pseudonymized date in every format.
    """
    high_radix, low_radix = _DAY_RADICES
    epoch = F.lit(_FIRST_DAY).cast("date")

    def to_days(value: Column) -> Column:
        iso_date = F.format_string(
            "%04d-%02d-%02d", *(_extract_digit_groups(value)[i] for i in ymd_indices)
        )
        return F.datediff(iso_date.try_cast("date"), epoch).cast("long")

    def render(_: Column, symbols: Column) -> Column:
        date = F.date_add(epoch, (symbols[0] * low_radix + symbols[1]).cast("int"))
        return F.format_string(template, F.year(date), F.month(date), F.day(date))

    return PiiFormat(
        "date",
        _add_number_boundaries(pattern),
        valid=lambda value: to_days(value).between(0, high_radix * low_radix - 1),
        symbols=lambda value: F.array(
            F.floor(to_days(value) / low_radix), to_days(value) % low_radix
        ),
        radices=lambda _: F.lit([high_radix, low_radix]),
        render=render,
    )


def _email_format() -> PiiFormat:
    """Build the email format, which encrypts local-part alphanumerics and keeps case and domain."""
    local_char_pattern = "[A-Za-z0-9](?=.*@)"

    def get_alphabet(char: Column) -> Column:
        return (
            F.when(char <= "9", string.digits)
            .when(char <= "Z", string.ascii_uppercase)
            .otherwise(string.ascii_lowercase)
        )

    def map_local_chars(value: Column, func: Callable[[Column], Column]) -> Column:
        return F.transform(_all(value, local_char_pattern), lambda char: func(char))

    def render(value: Column, symbols: Column) -> Column:
        new_chars = F.zip_with(
            _all(value, local_char_pattern),
            symbols,
            lambda char, symbol: F.substr(
                get_alphabet(char), symbol.cast("int") + 1, F.lit(1)
            ),
        )
        return _replace_all(value, local_char_pattern, new_chars)

    return PiiFormat(
        "email",
        rf"(?<!{_EMAIL_LOCAL_CHARS}){_EMAIL_LOCAL_CHARS}{{1,64}}+@(?:[A-Za-z0-9-]{{1,63}}\.){{1,8}}[A-Za-z]{{2,63}}",
        valid=lambda value: value.rlike(local_char_pattern),
        symbols=lambda value: map_local_chars(
            value, lambda c: F.instr(get_alphabet(c), c) - 1
        ),
        radices=lambda value: map_local_chars(
            value, lambda c: F.length(get_alphabet(c))
        ),
        render=render,
    )


def get_pii_formats() -> list[PiiFormat]:
    """Return the supported PII formats in order of match precedence."""
    return [
        _email_format(),
        _iban_format(),
        _card_format(),
        _ssn_format(),
        _phone_format(),
        _ipv4_format(),
        _date_format(r"\d{4}-\d\d-\d\d", "%1$04d-%2$02d-%3$02d", (0, 1, 2)),
        _date_format(r"\d\d\.\d\d\.\d{4}", "%3$02d.%2$02d.%1$04d", (2, 1, 0)),
        _date_format(r"\d\d/\d\d/\d{4}", "%2$02d/%3$02d/%1$04d", (2, 0, 1)),
    ]


def pseudonymize(
    docs: DataFrame, key: str, kinds: Sequence[str] | None = None, into: str = "pii"
) -> DataFrame:
    """Add a struct column ``into`` with the pseudonymized ``text`` and a ``replaced`` array.

    ``replaced`` holds the kind and new value of each replacement. ``kinds`` selects from card,
    date, email, iban, ip, phone and ssn, and defaults to all. Values that fail validation (a wrong
    check digit, 30 February) and all other text are left unchanged, and all offsets are preserved.
    As with any permutation, a value may map to itself by chance. A grouped card number is not
    detected if it directly follows another four-digit group.

    Null and empty texts pass through with no replacements. Each row is processed in full and
    independently, in time linear in its length and without a shuffle.
    """
    return docs.withColumn(into, _rewrite_pii(F.col("text"), key, kinds, direction=1))


def restore(
    docs: DataFrame, key: str, kinds: Sequence[str] | None = None, into: str = "pii"
) -> DataFrame:
    """Reverse :func:`pseudonymize` given the same key and kinds. The output schema is the same."""
    return docs.withColumn(into, _rewrite_pii(F.col("text"), key, kinds, direction=-1))


def _rewrite_pii(
    text: Column, key: str, kinds: Sequence[str] | None, direction: int
) -> Column:
    formats = [fmt for fmt in get_pii_formats() if kinds is None or fmt.kind in kinds]
    if not key:
        raise ValueError("the key must not be empty")
    if not formats or set(kinds or ()) - {fmt.kind for fmt in formats}:
        raise ValueError(
            f"choose kinds among {sorted({fmt.kind for fmt in get_pii_formats()})}"
        )
    secret = hashlib.sha256(key.encode()).hexdigest()
    pattern = "|".join(fmt.pattern for fmt in formats)
    text = text.cast("string")

    def build_result(replacements: Column) -> Column:
        rewritten = _replace_all(text, pattern, replacements["value"])
        return F.struct(
            F.when(F.size(replacements) > 0, rewritten).otherwise(text).alias("text"),
            F.filter(replacements, lambda x: x["kind"].isNotNull()).alias("replaced"),
        )

    # Every format contains a digit or an @, and this prefilter is far cheaper than the full regex.
    candidates = F.when(text.rlike("[0-9@]"), _all(text, pattern)).otherwise(F.array())
    return let(
        F.transform(
            candidates, lambda x: _transform_value(x, formats, secret, direction)
        ),
        build_result,
    )


def _transform_value(
    value: Column, formats: Sequence[PiiFormat], secret: str, direction: int
) -> Column:
    """Return a (kind, new value) struct, or (null, original value) if validation fails."""

    def try_format(fmt: PiiFormat) -> Column:
        input_symbols = fmt.symbols(value).cast("array<long>")
        output_symbols = let(
            fmt.radices(value),
            lambda radices: _apply_feistel(
                input_symbols, radices, f"{secret}|{fmt.kind}", direction
            ),
        )
        new_value = let(output_symbols, lambda symbols: fmt.render(value, symbols))
        replacement = F.struct(F.lit(fmt.kind).alias("kind"), new_value.alias("value"))
        return F.when(
            value.rlike(f"^(?:{fmt.pattern})$"), F.when(fmt.valid(value), replacement)
        )

    unchanged = F.struct(F.lit(None).cast("string").alias("kind"), value.alias("value"))
    return F.coalesce(*map(try_format, formats), unchanged)


def _apply_feistel(
    symbols: Column, radices: Column, secret: str, direction: int
) -> Column:
    """Encrypt (``direction=1``) or decrypt (``direction=-1``) symbols with a Feistel network.

    Rounds alternate between even and odd indices, shifting one half by a keyed hash of the other.
    """

    def apply_round(state: Column, round_number: Column) -> Column:
        def is_fixed(index: Column) -> Column:
            return (index + round_number) % 2 == 0

        def shift_symbol(seed: Column, symbol: Column, index: Column) -> Column:
            digest = F.sha2(F.concat_ws("|", seed, index.cast("string")), 256)
            shift = F.conv(F.left(digest, F.lit(15)), 16, 10).cast("long")
            return F.when(is_fixed(index), symbol).otherwise(
                F.pmod(symbol + direction * shift, radices[index])
            )

        fixed_half = F.filter(state, lambda _, i: is_fixed(i))
        hash_inputs = F.concat(F.array(round_number), radices, fixed_half).cast(
            "array<string>"
        )
        return let(
            F.sha2(F.concat_ws("|", F.lit(secret), hash_inputs), 256),
            lambda seed: F.transform(
                state, lambda symbol, i: shift_symbol(seed, symbol, i)
            ),
        )

    first_round, last_round = (1, _FEISTEL_ROUNDS)[::direction]
    return F.aggregate(
        F.sequence(F.lit(first_round), F.lit(last_round)), symbols, apply_round
    )
