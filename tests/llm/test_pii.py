"""Tests that pseudonyms are format-preserving, valid, consistent and reversible with the key.

All numbers, addresses and keys here are synthetic or published examples.
"""

import re
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, collect_results
from verdictflow.llm.pii import pseudonymize, restore

KEY = "made up for the test"
VALID_VALUES = {
    "card": [
        "4111111111111111",
        "4111-1111-1111-1111",
        "3782 822463 10005",
        "4222222222222",
    ],
    "iban": [
        "DE89370400440532013000",
        "DE89 3704 0044 0532 0130 00",
        "GB82 WEST 1234 5698 7654 32",
    ],
    "phone": ["+1 (017) 555-7713", "017-555-7713", "+44 20 7946 0958", "+10175557713"],
    "date": ["2024-02-29", "29.02.2024", "02/29/2024", "1900-01-01", "2100-05-01"],
    "ssn": ["123-45-6789", "667-01-0001", "899-99-9999"],
    "ip": ["192.0.2.17", "10.255.0.99"],
    "email": [
        "jo.81@mail.example.com",
        "JO.81@mail.example.com",
        "4111111111111111@example.org",
    ],
}
INVALID_VALUES = """4111111111111112 9111111111111110 DE88370400440532013000 2023-02-29 1899-12-31
    666-45-6789 123-00-6789 256.1.1.1 01.2.3.4 1.2.3.4.5 x4111111111111111 555-7713 jo@localhost
    13/13/2020 0.4111111111111111 ..@example.com"""


def digits(value):
    return re.sub(r"\D", "", value)


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


def apply_pii_operator(spark, texts, operator=pseudonymize, key=KEY, **options):
    return collect_results(operator(documents(spark, texts), key, **options), "pii")


@pytest.fixture(scope="module")
def pseudonyms(spark):
    cases = [(kind, value) for kind, values in VALID_VALUES.items() for value in values]
    results = apply_pii_operator(
        spark, [f"é {value}, ({value})." for _, value in cases]
    )
    by_kind = {kind: [] for kind in VALID_VALUES}
    for (kind, value), row in zip(cases, results):
        pseudonym = row.replaced[0].value
        assert row == (f"é {pseudonym}, ({pseudonym}).", [(kind, pseudonym)] * 2)
        assert pseudonym != value and shape(pseudonym) == shape(value)
        by_kind[kind].append(pseudonym)
    return by_kind


def test_pseudonyms_pass_checksum_and_format_validation(pseudonyms):
    for card in pseudonyms["card"]:
        weighted = (
            int(digit) << position % 2
            for position, digit in enumerate(digits(card)[::-1])
        )
        assert sum(sum(divmod(number, 10)) for number in weighted) % 10 == 0
    for iban in (value.replace(" ", "") for value in pseudonyms["iban"]):
        assert (
            int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4]))
            % 97
            == 1
        )
    assert all(IPv4Address(address) for address in pseudonyms["ip"])


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    for kind in ("card", "iban"):
        assert digits(pseudonyms[kind][0]) == digits(pseudonyms[kind][1])
    international, national, _, compact = map(digits, pseudonyms["phone"])
    assert international == compact == "1" + national
    assert pseudonyms["email"][0] == pseudonyms["email"][1].lower()
    date_formats = ("%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y")
    assert len(set(map(datetime.strptime, pseudonyms["date"], date_formats))) == 1


def test_spaced_iban_match_ends_at_country_specific_length(spark):
    ibans = [
        "BE68 5390 0754 7034",
        "ES91 2100 0418 4502 0005 1332",
        "NO93 8601 1117 947",
        "FR14 2004 1010 0505 0001 3M02 606",
        "MT84 MALT 0110 0001 2345 MTLC AST0 01S",
    ]
    cases = [
        (iban, suffix) for iban in ibans for suffix in ("", " 12", " 2024", " BANK")
    ]
    texts = [iban + suffix for iban, suffix in cases]
    results = apply_pii_operator(spark, texts)
    for (iban, suffix), row in zip(cases, results):
        ((kind, pseudonym),) = row.replaced
        assert (kind, shape(pseudonym), row.text) == (
            "iban",
            shape(iban),
            pseudonym + suffix,
        )
        assert pseudonym != iban
    assert [
        row.text
        for row in apply_pii_operator(spark, [row.text for row in results], restore)
    ] == texts


def test_pseudonymization_permutes_entire_value_space(spark):
    addresses = [".".join(f"{number:04d}") for number in range(10_000)]
    (result,) = apply_pii_operator(spark, [" ".join(addresses)], kinds=["ip"])
    assert sorted(result.text.split()) == addresses
    assert (
        sum(
            original == pseudonym
            for original, pseudonym in zip(addresses, result.text.split())
        )
        < 10
    )


def test_restore_requires_correct_key(spark):
    days = (date(1900, 1, 1) + timedelta(offset) for offset in range(0, 73_000, 173))
    texts = [
        *map("; ".join, VALID_VALUES.values()),
        " ".join(f"{day}T10:00" for day in days),
        INVALID_VALUES,
    ]
    texts.append(
        " ".join(f"{area:03d}-{area % 100:02d}-1234" for area in range(0, 1_000, 3))
    )
    pseudonymized_texts = [row.text for row in apply_pii_operator(spark, texts)]
    assert [
        row.text for row in apply_pii_operator(spark, pseudonymized_texts, restore)
    ] == texts
    assert (
        apply_pii_operator(spark, pseudonymized_texts[:1], restore, "another key")[
            0
        ].text
        != texts[0]
    )


def test_invalid_values_and_non_pii_text_are_unchanged(spark):
    texts = [*EDGE_CASE_TEXTS, INVALID_VALUES, "1" * 200_000, "a." * 100_000 + "@"]
    assert apply_pii_operator(spark, texts) == [(text, []) for text in texts]


@pytest.mark.parametrize(
    "options", [{"key": ""}, {"kinds": ["card", "shoe size"]}, {"kinds": []}]
)
def test_rejects_invalid_arguments(spark, options):
    with pytest.raises(ValueError):
        apply_pii_operator(spark, [], **options)
