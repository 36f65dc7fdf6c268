"""Replacing personal data in texts with pseudonyms of the same format.

A value is first validated, by its checksum, ranges or the calendar, and then permuted under a
secret key among the valid values of its format. Equal values get equal pseudonyms in every
document and every run, with no table of values anywhere. The whole operator is one projection in
the JVM: it shuffles nothing.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_repeat,
    array_sort,
    char,
    coalesce,
    col,
    concat,
    concat_ws,
    date_add,
    date_format,
    datediff,
    floor,
    format_string,
    length,
    lit,
    lpad,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    reverse,
    size,
    split,
    struct,
    substr,
    substring,
    to_date,
    transform,
    try_to_timestamp,
    when,
    zip_with,
)

from skyledger.llm.feistel import let, permute

# Takes digits and their radices, and returns other digits.
Cipher = Callable[[Column, Column], Column]

# The 73,049 days of the years 1900 to 2099, as a number of two digits.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)
_YEAR_PATTERN = r"(?:19|20)\d\d"
_MONTH_PATTERN = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# Lowest value and number of values of an octet that is written with one, two and three digits.
_OCTET_OFFSETS = [0, 10, 100]
_OCTET_RADICES = [10, 90, 156]


@dataclass(frozen=True)
class PiiFormat:
    """One way to write a kind of value. ``replace`` gives null for a match that is not valid."""

    kind: str
    pattern: str
    replace: Callable[[Column, Cipher], Column]


def _matches(value: Column, pattern: str) -> Column:
    return regexp_extract_all(value, lit(pattern), 0)


def _replace_matches(value: Column, pattern: str, replacements: Column) -> Column:
    """Put the replacements, in order, in place of the pattern's matches."""
    pieces = zip_with(
        split(value, pattern),
        replacements.cast("array<string>"),
        lambda between, replacement: concat_ws("", between, replacement),
    )
    return array_join(pieces, "")


def _extract_digits(value: Column) -> Column:
    return _matches(value, r"\d").cast("array<int>")


def _permute_digits(digits: Column, cipher: Cipher) -> Column:
    return let(digits, lambda bound: cipher(bound, array_repeat(lit(10), size(bound))))


def _permute_alphanumeric(value: Column, cipher: Cipher) -> Column:
    """Permute digits among digits and letters among letters, keeping each letter's case."""

    def permuted(codes: Column) -> Column:
        def first(code: Column) -> Column:
            letter = when(code >= ord("a"), ord("a")).when(code >= ord("A"), ord("A"))
            return letter.otherwise(ord("0"))

        digits = transform(codes, lambda code: code - first(code))
        radices = transform(
            codes, lambda code: when(code >= ord("A"), 26).otherwise(10)
        )
        return zip_with(
            codes, cipher(digits, radices), lambda old, new: char(first(old) + new)
        )

    codes = transform(_matches(value, "[0-9A-Za-z]"), lambda symbol: F.ascii(symbol))
    return _replace_matches(value, "[0-9A-Za-z]", let(codes, permuted))


def _with_luhn_digit(digits: Column) -> Column:
    def worth(digit: Column, place: Column) -> Column:
        return (
            when(place % 2 == 1, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    total = aggregate(transform(reverse(digits), worth), lit(0), lambda a, b: a + b)
    return concat(digits, array(pmod(-total, lit(10))))


def _permute_card_number(value: Column, cipher: Cipher) -> Column:
    """Keeps the first digit, which tells the network, and gives a right check digit."""

    def replaced(digits: Column) -> Column:
        account = _permute_digits(F.slice(digits, 2, size(digits) - 2), cipher)
        number = let(concat(F.slice(digits, 1, 1), account), _with_luhn_digit)
        is_valid = _with_luhn_digit(F.slice(digits, 1, size(digits) - 1)) == digits
        return when(is_valid, _replace_matches(value, r"\d", number))

    return let(_extract_digits(value), replaced)


def _permute_iban(value: Column, cipher: Cipher) -> Column:
    """Keeps the country and gives right check digits."""
    country = substring(value, 1, 2)

    def append(remainder: Column, symbol: Column) -> Column:
        worth = position(symbol, lit(string.digits + string.ascii_uppercase)) - 1
        return (remainder * when(worth < 10, 10).otherwise(100) + worth) % 97

    def completed(account: Column) -> Column:
        symbols = _matches(concat(account, country, lit("00")), r"\w")
        check = 98 - aggregate(symbols, lit(0), append)
        return concat(country, lpad(check.cast("string"), 2, "0"), account)

    account = substr(value, lit(5))
    return when(
        completed(account) == value,
        let(_permute_alphanumeric(account, cipher), completed),
    )


def _permute_ssn(value: Column, cipher: Cipher) -> Column:
    """Stays among the 898 areas, 99 groups and 9,999 serial numbers that are issued."""

    def written(digits: Column) -> Column:
        area = digits[0] + 1 + (digits[0] >= 665).cast("int")
        return format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)

    area, group, serial = (split(value, "-")[nth].cast("int") for nth in range(3))
    digits = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    return let(cipher(digits, lit([898, 99, 9999])), written)


def _permute_phone_number(value: Column, cipher: Cipher) -> Column:
    """Keeps a leading 1 or the first two digits of another country code."""

    def replaced(digits: Column) -> Column:
        count = size(digits)
        kept = when(value.rlike(r"^\+[2-9]"), 2).otherwise(count - 10)
        subscriber = _permute_digits(F.slice(digits, kept + 1, count), cipher)
        number = concat(F.slice(digits, 1, kept), subscriber)
        return when(count.between(9, 15), _replace_matches(value, r"\d", number))

    return let(_extract_digits(value), replaced)


def _permute_ip_address(value: Column, cipher: Cipher) -> Column:
    """Keeps the number of digits of each octet."""
    octets = split(value, r"\.")
    firsts = transform(octets, lambda octet: lit(_OCTET_OFFSETS)[length(octet) - 1])
    radices = transform(octets, lambda octet: lit(_OCTET_RADICES)[length(octet) - 1])
    digits = zip_with(octets, firsts, lambda octet, first: octet.cast("int") - first)
    moved = zip_with(
        cipher(digits, radices), firsts, lambda digit, first: digit + first
    )
    return array_join(moved.cast("array<string>"), ".")


def _permute_email(value: Column, cipher: Cipher) -> Column:
    """Keeps the punctuation and the top-level domain."""
    name, ending = (regexp_extract(value, r"(.*)(\.\w+)", nth) for nth in (1, 2))
    return concat(_permute_alphanumeric(name, cipher), ending)


def _build_date_format(pattern: str, *layouts: str) -> PiiFormat:
    """Dates are permuted as days, so a day has the same pseudonym in all layouts."""
    per_block = _DAY_RADICES[1]

    def moved(day: Column, cipher: Cipher) -> Column:
        number = datediff(day, lit(_FIRST_DAY))
        digits = array(floor(number / per_block), number % per_block)
        other = let(
            cipher(digits, lit(list(_DAY_RADICES))), lambda d: d[0] * per_block + d[1]
        )
        return when(day.isNotNull(), date_add(lit(_FIRST_DAY), other))

    def replace(value: Column, cipher: Cipher) -> Column:
        def in_layout(layout: str) -> Column:
            day = to_date(try_to_timestamp(value, lit(layout)))
            return date_format(let(day, lambda bound: moved(bound, cipher)), layout)

        return coalesce(*map(in_layout, layouts))

    return PiiFormat("date", pattern, replace)


PII_FORMATS = (
    PiiFormat(
        "email",
        r"[\w.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        _permute_email,
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{0,2}\d)?",
        _permute_iban,
    ),
    PiiFormat("card", r"[2-6]\d{12,18}", _permute_card_number),
    PiiFormat(
        "card",
        r"[2-6]\d{3}(?:(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _permute_card_number,
    ),
    PiiFormat("ssn", r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", _permute_ssn),
    PiiFormat(
        "ip", rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}", _permute_ip_address
    ),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}",
        _permute_phone_number,
    ),
    PiiFormat("phone", r"\+1 ?\d{3} ?\d{3}[ -]?\d{4}", _permute_phone_number),
    PiiFormat(
        "phone", r"\+[2-9](?:(?:[ -]| ?\(|\) ?)?\d){8,14}", _permute_phone_number
    ),
    _build_date_format(rf"{_YEAR_PATTERN}-\d\d-\d\d", "yyyy-MM-dd"),
    _build_date_format(rf"{_YEAR_PATTERN}/\d\d/\d\d", "yyyy/MM/dd"),
    _build_date_format(rf"\d\d/\d\d/{_YEAR_PATTERN}", "MM/dd/yyyy", "dd/MM/yyyy"),
    _build_date_format(rf"\d\d\.\d\d\.{_YEAR_PATTERN}", "dd.MM.yyyy"),
    _build_date_format(rf"{_MONTH_PATTERN} [1-9]\d?, {_YEAR_PATTERN}", "MMMM d, yyyy"),
    _build_date_format(rf"[1-9]\d? {_MONTH_PATTERN} {_YEAR_PATTERN}", "d MMMM yyyy"),
)


def _replace_pii(
    docs: DataFrame, secret: str, formats: Sequence[PiiFormat], inverse: bool
) -> DataFrame:
    if not secret:
        raise ValueError("pseudonyms need a secret key")

    def attempt(form: PiiFormat, value: Column) -> Column:
        key = lit(hashlib.sha256(f"{form.kind}:{secret}".encode()).hexdigest())
        new = form.replace(
            value, lambda digits, radices: permute(digits, radices, key, inverse)
        )
        outcome = struct(lit(form.kind).alias("kind"), new.alias("new"))
        return when(value.rlike(f"^(?:{form.pattern})$"), outcome)

    def outcome(value: Column) -> Column:
        return coalesce(*[attempt(form, value) for form in formats])

    # A value must not be part of a longer word or of a longer number with points in it.
    choices = "|".join(form.pattern for form in formats)
    candidate = rf"(?<![0-9A-Za-z])(?<!\d\.)(?:{choices})(?![0-9A-Za-z]|\.\d)"
    text = col("text")
    found = when(text.rlike("[0-9@]"), _matches(text, candidate)).otherwise(array())
    written = zip_with(
        "found", "outcomes", lambda old, result: coalesce(result["new"], old)
    )
    kinds = F.filter("outcomes", lambda result: result["new"].isNotNull())["kind"]
    rewritten = when(
        size("found") > 0, _replace_matches(text, candidate, written)
    ).otherwise(text)
    return (
        docs.select("doc_id", "text", found.alias("found"))
        .withColumn("outcomes", transform("found", outcome))
        .select(
            "doc_id",
            rewritten.alias("text"),
            size(kinds).cast("long").alias("n_replaced"),
            array_sort(array_distinct(kinds)).alias("kinds"),
        )
    )


def pseudonymize(
    docs: DataFrame, secret: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """``(doc_id, text, n_replaced, kinds)`` for every row, with its personal data replaced.

    It covers payment cards, IBANs, US social security numbers, IPv4 addresses, phone numbers,
    e-mail addresses and the days of 1900 to 2099. Look-alikes that are not valid stay, as does
    all other text; a null text stays null. Rows are independent, so ids may be null or repeated.

    Whoever knows ``secret`` can undo the replacement. Keys derived from it appear in the query
    plan, so guard event logs as you guard the secret.
    """
    return _replace_pii(docs, secret, formats, inverse=False)


def restore(
    docs: DataFrame, secret: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Undo :func:`pseudonymize`.

    Dates with slashes and the year last are read month first if they can be. One that was written
    day first is therefore not restored if its pseudonym can be read both ways.
    """
    return _replace_pii(docs, secret, formats, inverse=True)
