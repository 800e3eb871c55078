"""Pseudonymization preserves formats and referential integrity. The secret and PII are synthetic."""

import math
import re
from datetime import date, datetime, timedelta
from hashlib import blake2b
from ipaddress import IPv4Address
from itertools import product
from random import Random
from string import ascii_lowercase

import pytest

from pitchframe.llm import queries
from pitchframe.llm.feistel import KeyedPermutation
from pitchframe.llm.pseudonyms import pseudonymize, depseudonymize
from pitchframe.llm.storage import load
from tests.comparing import get_physical_plan, values
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)

SECRET = "a made-up secret"
VALID_IDENTIFIERS = {
    "card": ("4111111111111111", "5500-0000-0000-0004", "3782 822463 10005"),
    "iban": (
        "GB82WEST12345698765432",
        "DE89 3704 0044 0532 0130 00",
        "BE68 5390 0754 7034",
    ),
    "ssn": ("123-45-6789",),
    "phone": (
        *("+1 (012) 555-0123", "212-555-0199", "212 555 0199"),
        *("+12125550100", "+44 20 7946 0958"),
    ),
    "ip_address": ("192.0.2.17",),
    "date": (
        "2024-02-29",
        "31.12.1999",
        "7/4/1976",
        "25/12/1990",
        "3 May 2001",
        "March 13, 1988",
    ),
    "email": ("Jo.Doe42@mail.example.com",),
}
INVALID_IDENTIFIERS = (
    *(
        "4111111111111112",
        "0000000000000000",
        "GB83WEST12345698765432",
        "666-45-6789",
        "555-0123",
    ),
    *(
        "256.1.1.1",
        "1.2.3.4.5",
        "01.2.3.4",
        "2023-02-29",
        "1850-01-01",
        "x4111111111111111",
    ),
    *("0.4111111111111111", "version 2.0", "user@localhost", "+3 degrees"),
)


def pseudonymize_texts(spark, texts, secret=SECRET, **options):
    return pseudonymize(make_documents_df(spark, enumerate(texts)), secret, **options)


def shape(text):
    return re.sub("[0-9]", "0", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", text)))


def passes_luhn(number):
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(2 * digit - 9 * (digit > 4) for digit in digits[1::2])
    ) % 10 == 0


@pytest.mark.parametrize("size", [2, 3, 10, 101, 1000])
def test_permutation_has_no_fixed_points_and_is_invertible(size):
    forward = KeyedPermutation.from_secret(SECRET)
    inverse = KeyedPermutation.from_secret(SECRET, step=-1)
    outputs = [forward.number(value, size, "test") for value in range(size)]
    assert all(
        0 <= output < size and output != value for value, output in enumerate(outputs)
    )
    assert [inverse.number(output, size, "test") for output in outputs] == list(
        range(size)
    )


def reference_pseudonyms(domain, tweak):
    """Encrypt every value in a small domain and map each to its successor in ciphertext order."""
    key = blake2b(SECRET.encode(), digest_size=32).digest()
    size = len(domain)
    modulus = math.ceil(math.sqrt(size))

    def encrypt(value):
        left, right = divmod(value, modulus)
        for round_index in range(10):
            mask = blake2b(
                f"{size}:{len(tweak)}:{tweak}{round_index}:{right}".encode(), key=key
            )
            left, right = right, (left + int(mask.hexdigest(), 16)) % modulus
        return value if (value := left * modulus + right) < size else encrypt(value)

    cycle = [domain[value] for value in sorted(range(size), key=encrypt)]
    return dict(zip(cycle, cycle[1:] + cycle[:1]))


def test_pseudonyms_match_reference_lookup_table(spark):
    days = [str(date(1900, 1, 1) + timedelta(days)) for days in range(73_049)]
    addresses = list(map(".".join, product("0123456789", repeat=4)))
    emails = [
        f"{letter}{digit}@x.org" for letter in ascii_lowercase for digit in range(10)
    ]
    expected = {}
    for domain, tweak in ((days, "date"), (addresses, "ip"), (emails, "email x.org")):
        expected |= Random(1).sample(
            sorted(reference_pseudonyms(domain, tweak).items()), 260
        )
    assert values(pseudonymize_texts(spark, expected), "text", by="doc_id") == list(
        expected.values()
    )


def test_non_ascii_emails_preserve_character_classes_and_round_trip(spark):
    local_parts = ("josé", "JOSÉ", "Émile.Straße", "jose\u0301", "Ольга", "ΟΔΟΣ", "İÿǅ")
    texts = [f"— {local_part}@bücher.example —" for local_part in local_parts]
    result_df = pseudonymize_texts(spark, texts)
    pseudonyms = [
        text[2:].partition("@")[0] for text in values(result_df, "text", by="doc_id")
    ]
    for local_part, pseudonym in zip(local_parts, pseudonyms):
        assert pseudonym != local_part
        for predicate in (str.isascii, str.isupper, str.isalpha):
            assert list(map(predicate, pseudonym)) == list(map(predicate, local_part))
    assert pseudonyms[0].upper() == pseudonyms[1]
    assert values(depseudonymize(result_df, SECRET), "text", by="doc_id") == texts


def test_valid_identifiers_get_valid_pseudonyms_and_round_trip(spark):
    kind_by_value = {
        value: kind
        for kind, examples in VALID_IDENTIFIERS.items()
        for value in examples
    }
    texts = [f"Voilà: {value}." for value in kind_by_value]
    result_df = pseudonymize_texts(spark, texts)
    pseudonyms = {}
    for value, (text, spans) in zip(
        kind_by_value, values(result_df, "text", "pii_spans", by="doc_id")
    ):
        assert spans == [(kind_by_value[value], 7, len(value))]
        pseudonyms[value] = pseudonym = text[7:-1]
        assert (
            text == f"Voilà: {pseudonym}."
            and pseudonym != value
            and shape(pseudonym) == shape(value)
        )
    assert all(passes_luhn(pseudonyms[card]) for card in VALID_IDENTIFIERS["card"])
    iban = pseudonyms[VALID_IDENTIFIERS["iban"][0]]
    assert (
        int("".join(str(int(symbol, 36)) for symbol in iban[4:] + iban[:4])) % 97 == 1
    )
    assert IPv4Address(pseudonyms["192.0.2.17"])
    assert datetime.strptime(pseudonyms["31.12.1999"], "%d.%m.%Y")
    assert values(depseudonymize(result_df, SECRET), "text", by="doc_id") == texts


def test_pseudonyms_are_consistent_across_formats(spark):
    cards = ("4111111111111111", "4111 1111 1111 1111")
    phones = ("+1 212 555 0199", "(212) 555-0199")
    texts = [*cards, *phones, "2001-02-03T10:00", "03.02.2001"]
    actual = values(pseudonymize_texts(spark, texts), "text", by="doc_id")
    digits = [re.sub(r"\D", "", text) for text in actual]
    assert digits[0] == digits[1] and digits[2] == "1" + digits[3]
    assert actual[4] == datetime.strptime(actual[5], "%d.%m.%Y").strftime(
        "%Y-%m-%dT10:00"
    )
    with_other_secret = values(
        pseudonymize_texts(spark, texts, "another secret"), "text", by="doc_id"
    )
    assert not set(with_other_secret) & set(actual)


def test_detects_adjacent_identifiers(spark):
    rng = Random(6)
    examples = [identifiers[0] for identifiers in VALID_IDENTIFIERS.values()]
    samples = [rng.choices(examples, k=4) for _ in range(200)]
    result_df = pseudonymize_texts(
        spark, [rng.choice(" \n,").join(row) for row in samples]
    )
    lengths = [
        [span.length for span in spans]
        for spans in values(result_df, "pii_spans", by="doc_id")
    ]
    assert lengths == [list(map(len, row)) for row in samples]


def test_text_without_pii_is_unchanged(spark):
    texts = [*EDGE_CASE_TEXTS, *INVALID_IDENTIFIERS, *INVALID_IDENTIFIERS]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts]), "pii_spans", "spans"
    )
    assert pseudonymize(docs_df.coalesce(1), SECRET).collect() == [
        (None, text, [], "in the way") for text in texts
    ]
    assert pseudonymize(docs_df.limit(0), SECRET).collect() == []


def test_replaces_only_selected_kinds_even_at_end_of_long_text(spark):
    text = f"2024-02-29 {EDGE_CASE_TEXTS[-1]} 192.0.2.17"
    row = pseudonymize_texts(spark, [text], kinds=["ip_address"]).first()
    assert row.pii_spans == [("ip_address", len(text) - 10, 10)]
    assert row.text[:-10] == text[:-10]


def test_job_replaces_all_valid_identifiers(spark, medium_dir):
    result_df = queries.pseudonymized_documents(spark, medium_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    pattern = (
        r"\+1 \(\d{3}\) \d{3}-\d{4}|[\w.]+@[\w.]+\w|\b\d+\.\d+\.\d+\.\d+\b|\b\d{16}\b"
    )
    originals = values(load(spark, medium_dir, "documents"), "text", by="doc_id")
    actual = values(result_df, "text", "n_replaced", by="doc_id")
    for original, (text, n_replaced) in zip(originals, actual, strict=True):
        candidates = re.findall(pattern, original)
        pii_values = [
            value for value in candidates if not value.isdigit() or passes_luhn(value)
        ]
        assert n_replaced == len(pii_values)
        assert not any(value in text for value in pii_values)
        assert re.sub(pattern, "", text) == re.sub(pattern, "", original)
