"""Detection, validation and format-preserving pseudonymization of personal identifiers and dates.

Every ``permute`` function maps the valid values of its format one-to-one onto valid values with
the same length and punctuation, and returns ``None`` for a value that fails validation.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from datetime import date, timedelta
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pitchframe.llm.feistel import KeyedPermutation

FIRST_DATE = date(1900, 1, 1)
LAST_DATE = date(2099, 12, 31)

_MONTHS = (
    *("January", "February", "March", "April", "May", "June"),
    *("July", "August", "September", "October", "November", "December"),
)
_MONTH_NUMBERS = {
    name: n for n, month in enumerate(_MONTHS, 1) for name in (month, month[:3])
}
_MONTH_PATTERN = "|".join(_MONTH_NUMBERS)
# Valid ranges for the parts of a US Social Security number: area, group and serial.
_SSN_PART_RANGES = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
# Valid IPv4 octet values, keyed by digit count.
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Country calling codes are 1, 7, one of these two-digit codes, or otherwise three digits.
_CALLING_CODE = re.compile(
    r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"
)

# Code point ranges for non-ASCII letters in email addresses: Latin, Greek and Cyrillic.
_SCRIPT_RANGES = ((0x00C0, 0x024F), (0x0386, 0x03CE), (0x0400, 0x045F))
_SCRIPT_LETTERS = [
    "".join(filter(str.isalpha, map(chr, range(low, high + 1))))
    for low, high in _SCRIPT_RANGES
]
_EMAIL_CHARS = rf"A-Za-z0-9{''.join(_SCRIPT_LETTERS)}\u0300-\u036f"
_LOCAL_PART_PATTERN = rf"[{_EMAIL_CHARS}][{_EMAIL_CHARS}_.%+-]{{0,63}}+"


class IdentifierFormat(NamedTuple):
    """An identifier format and its pseudonymizer. ``pattern`` must have no capturing groups."""

    kind: str
    pattern: str
    permute: Callable[[str, KeyedPermutation], str | None]


def _extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def _replace_matches(value: str, pattern: str, replacements: Iterable[str]) -> str:
    """Replace each match of ``pattern`` in ``value`` with the next item from ``replacements``."""
    remaining = iter(replacements)
    return re.sub(pattern, lambda _: next(remaining), value)


def luhn_check_digit(payload: str) -> str:
    """Compute the Luhn check digit to append to a partial card number."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in payload[::-2])
    return str(-(doubled_sum + sum(map(int, payload[-2::-2]))) % 10)


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two check digits that follow the country code in an IBAN."""
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{98 - number % 97:02d}"


def _pseudonymize_card(value: str, permutation: KeyedPermutation) -> str | None:
    """Permute a card number, keeping the first (network) digit and recomputing the check digit."""
    number = _extract_digits(value)
    if number[0] == "0" or luhn_check_digit(number[:-1]) != number[-1]:
        return None
    permuted = permutation.symbols(
        number[1:-1], [digits] * (len(number) - 2), f"card {number[0]}"
    )
    payload = number[0] + "".join(permuted)
    return _replace_matches(value, r"\d", payload + luhn_check_digit(payload))


def _pseudonymize_iban(value: str, permutation: KeyedPermutation) -> str | None:
    """Permute an IBAN, keeping its country and letter/digit layout and recomputing check digits."""
    compact = value.replace(" ", "")
    country, check_digits, account = compact[:2], compact[2:4], compact[4:]
    if len(account) < 11 or iban_check_digits(country, account) != check_digits:
        return None
    alphabets = [digits if char.isdigit() else ascii_uppercase for char in account]
    account = "".join(permutation.symbols(account, alphabets, f"iban {country}"))
    return _replace_matches(
        value, r"\w", country + iban_check_digits(country, account) + account
    )


def _pseudonymize_ssn(value: str, permutation: KeyedPermutation) -> str | None:
    parts = [int(part) for part in value.split("-")]
    if not all(part in allowed for part, allowed in zip(parts, _SSN_PART_RANGES)):
        return None
    return "{:03d}-{:02d}-{:04d}".format(
        *permutation.symbols(parts, _SSN_PART_RANGES, "ssn")
    )


def _pseudonymize_phone(value: str, permutation: KeyedPermutation) -> str | None:
    """Permute a phone number, keeping the calling code (assumed North American if absent)."""
    number = _extract_digits(value)
    if not 8 <= len(number) <= 15:
        return None
    code = _CALLING_CODE.match(number)[0] if value.startswith("+") else number[:-10]
    national = number[len(code) :]
    permuted = permutation.symbols(
        national, [digits] * len(national), f"phone {code or 1}"
    )
    return _replace_matches(value, r"\d", [*code, *permuted])


def _pseudonymize_ip_address(value: str, permutation: KeyedPermutation) -> str | None:
    """Permute an IPv4 address, keeping the number of digits in each octet."""
    octets = [int(octet) for octet in value.split(".")]
    alphabets = [_OCTET_RANGES[len(octet)] for octet in value.split(".")]
    if not all(octet in alphabet for octet, alphabet in zip(octets, alphabets)):
        return None
    return ".".join(map(str, permutation.symbols(octets, alphabets, "ip")))


def _pseudonymize_date(value: str, permutation: KeyedPermutation) -> str | None:
    """Permute a date among those that can be formatted with the same field order and widths.

    With zero-padded fields every date qualifies, so such dates map consistently across formats.
    """
    fields = re.findall(r"\w+", value)
    order = _infer_date_field_order(value)
    date_parts = {
        part: _MONTH_NUMBERS.get(text) or int(text) for part, text in zip(order, fields)
    }
    try:
        candidate = date(**date_parts)
    except ValueError:
        return None
    while FIRST_DATE <= candidate <= LAST_DATE:
        offset_and_size = (candidate - FIRST_DATE).days, (
            LAST_DATE - FIRST_DATE
        ).days + 1
        candidate = FIRST_DATE + timedelta(permutation.number(*offset_and_size, "date"))
        new_fields = [
            _format_date_field(text, getattr(candidate, part))
            for part, text in zip(order, fields)
        ]
        permuted = _replace_matches(value, r"\w+", new_fields)
        if (
            list(map(len, new_fields)) == list(map(len, fields))
            and _infer_date_field_order(permuted) == order
        ):
            return permuted
    return None


def _infer_date_field_order(value: str) -> tuple[str, str, str]:
    """Infer the field order. Slash-separated dates are month-first unless that field exceeds 12."""
    first = re.match(r"\w+", value)[0]
    if first.isalpha() or ("/" in value and len(first) <= 2 and int(first) <= 12):
        return "month", "day", "year"
    return ("year", "month", "day") if len(first) == 4 else ("day", "month", "year")


def _format_date_field(field: str, number: int) -> str:
    if field.isdigit():
        return str(number).zfill(len(field))
    return _MONTHS[number - 1][:3] if len(field) == 3 else _MONTHS[number - 1]


def _lowercase_letters(letters: str) -> str:
    """Return the lowercase letters with a one-to-one case mapping, so permuting preserves case."""
    uppercase = {
        char for char in letters if char.isupper() and char.lower().upper() == char
    }
    return "".join(
        char
        for char in letters
        if char.upper() in uppercase and char == char.upper().lower()
    )


_ALPHABET_BY_CHAR = {
    char: alphabet
    for alphabet in (digits, ascii_lowercase, *map(_lowercase_letters, _SCRIPT_LETTERS))
    for char in alphabet + alphabet.upper()
}


def _pseudonymize_email(value: str, permutation: KeyedPermutation) -> str | None:
    """Permute an email's local part, keeping the domain and each character's case and script.

    The mapping is case-insensitive. Punctuation, combining accents and letters with no uppercase
    form are left unchanged.
    """
    local_part, domain = value.split("@")
    indices = [i for i, char in enumerate(local_part) if char in _ALPHABET_BY_CHAR]
    if not indices:
        return None
    chars = list(local_part)
    symbols = [local_part[i].lower() for i in indices]
    alphabets = [_ALPHABET_BY_CHAR[symbol] for symbol in symbols]
    permuted = permutation.symbols(symbols, alphabets, f"email {domain.lower()}")
    for i, new_char in zip(indices, permuted):
        chars[i] = new_char.upper() if local_part[i].isupper() else new_char
    return f"{''.join(chars)}@{domain}"


# If several formats match at the same position, the first one that passes validation is used.
IDENTIFIER_FORMATS = (
    IdentifierFormat(
        "email",
        rf"{_LOCAL_PART_PATTERN}@(?:[{_EMAIL_CHARS}-]{{1,63}}\.)+[A-Za-z]{{2,63}}",
        _pseudonymize_email,
    ),
    IdentifierFormat("iban", r"[A-Z]{2}\d\d[A-Z0-9]{11,30}", _pseudonymize_iban),
    IdentifierFormat(
        "iban", r"[A-Z]{2}\d\d(?: [A-Z0-9]{4}){2,7} [A-Z0-9]{1,3}", _pseudonymize_iban
    ),
    IdentifierFormat("iban", r"[A-Z]{2}\d\d(?: [A-Z0-9]{4}){3,7}", _pseudonymize_iban),
    IdentifierFormat(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymize_card,
    ),
    IdentifierFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    IdentifierFormat(
        "phone",
        r"(?:\+1[ .-]?|1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        _pseudonymize_phone,
    ),
    IdentifierFormat(
        "phone", r"\+1[ .-]?\d{3}[ .-]?\d{3}[ .-]?\d{4}", _pseudonymize_phone
    ),
    IdentifierFormat(
        "phone", r"\+[2-9](?:[ .-]?\(?\d\)?){6,13}[ .-]?\d", _pseudonymize_phone
    ),
    IdentifierFormat(
        "ip_address", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ip_address
    ),
    IdentifierFormat("date", r"\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d", _pseudonymize_date),
    IdentifierFormat(
        "date", r"\d\d?\.\d\d?\.\d{4}|\d\d?/\d\d?/\d{4}", _pseudonymize_date
    ),
    IdentifierFormat(
        "date",
        rf"\d\d? (?:{_MONTH_PATTERN}) \d{{4}}|(?:{_MONTH_PATTERN}) \d\d?, \d{{4}}",
        _pseudonymize_date,
    ),
)
IDENTIFIER_KINDS = tuple(dict.fromkeys(entry.kind for entry in IDENTIFIER_FORMATS))
