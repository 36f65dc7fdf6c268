"""Tests that pseudonyms are valid, consistent and reversible. All PII and keys are synthetic."""

import ipaddress
import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import expr, lit

from skyledger.llm.feistel import permute
from skyledger.llm.jobs import DEMO_SECRET, pseudonymized_texts
from skyledger.llm.pseudonyms import pseudonymize, restore
from tests.llm.corpora import collect_multiset, documents, read_stored_rows

SECRET = "a made-up key"
DATES = {
    "1985-03-27": "%Y-%m-%d",
    "1985/03/27": "%Y/%m/%d",
    "03/27/1985": "%m/%d/%Y",
    "27.03.1985": "%d.%m.%Y",
    "March 27, 1985": "%B %d, %Y",
    "27 March 1985": "%d %B %Y",
}
PII_VALUES = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "iban": ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"],
    "ssn": ["123-45-6789", "899-99-9999", "667-01-0001"],
    "ip": ["192.0.2.17", "255.255.255.255"],
    "phone": ["+1 (202) 555-0143", "202-555-0143", "+12025550143", "+44 20 7946 0958"],
    "email": ["jo.doe7@mail.example.com", "Jo.Doe7@Mail.Example.com"],
    "date": [*DATES, "1900-01-01", "2099-12-31", "2000-02-29"],
}
NON_PII_TEXTS = [
    None,
    "",
    "4111111111111112 and 0000000000000000 and GB83 WEST 1234 5698 7654 32",
    "666-45-6789, 123-00-6789, 256.1.1.1, 1.2.3.4.5, 2023-02-29, 13/13/2020, 1899-12-31",
    "Version 2.0 of a4111111111111111 costs 0.4111111111111111 @ é😀",
]
ALL_VALUES = [value for values in PII_VALUES.values() for value in values]
FILLER_TEXT = "filler " * 200_000
LONG_TEXT = FILLER_TEXT + "; ".join(ALL_VALUES) + "."
TEXTS = [*ALL_VALUES, *NON_PII_TEXTS, LONG_TEXT]
ROWS = [*enumerate(TEXTS), (0, TEXTS[0]), (None, TEXTS[0])]


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "0", text)))


def extract_digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(number):
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(extract_digits(number)[::-1])
    )
    return sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 == 0


@pytest.fixture(scope="module")
def hidden(spark):
    return pseudonymize(documents(spark, ROWS), SECRET).collect()


@pytest.fixture(scope="module")
def pseudonyms(hidden):
    return {TEXTS[row.doc_id or 0]: row.text for row in hidden}


def test_feistel_network_is_invertible_keyed_permutation(spark):
    digits = expr("array(id % 3, id div 3 % 10, id div 30)")
    radices = lit([3, 10, 7])
    ciphertext, other_ciphertext = (
        permute(digits, radices, lit(key)) for key in ("one key", "another")
    )
    decrypted = permute(ciphertext, radices, lit("one key"), inverse=True)
    rows = (
        spark.range(210)
        .select(digits, ciphertext, other_ciphertext, decrypted)
        .collect()
    )
    plaintext, ciphertext, other_ciphertext, decrypted = zip(*rows)
    assert sorted(ciphertext) == sorted(plaintext) and decrypted == plaintext
    assert (
        sum(
            a == b or a == c for a, b, c in zip(ciphertext, plaintext, other_ciphertext)
        )
        < 10
    )


def test_replaces_only_pii_and_preserves_format(hidden, pseudonyms):
    detections = {TEXTS[row.doc_id or 0]: (row.n_replaced, row.kinds) for row in hidden}
    for pii_type, values in PII_VALUES.items():
        for value in values:
            assert detections[value] == (1, [pii_type]) and pseudonyms[value] != value
            assert shape(pseudonyms[value]) == shape(value) or "March" in value
    assert all(
        pseudonyms[text] == text and detections[text] == (0, [])
        for text in NON_PII_TEXTS
    )


def test_pseudonyms_are_valid(pseudonyms):
    assert all(passes_luhn(pseudonyms[card]) for card in PII_VALUES["card"])
    assert all(
        ipaddress.ip_address(pseudonyms[address]) for address in PII_VALUES["ip"]
    )
    for iban in (pseudonyms[value].replace(" ", "") for value in PII_VALUES["iban"]):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert (
        len({extract_digits(pseudonyms[card]) for card in PII_VALUES["card"][:2]}) == 1
    )
    assert (
        len(
            {
                extract_digits(pseudonyms[phone])[-10:]
                for phone in PII_VALUES["phone"][:3]
            }
        )
        == 1
    )
    assert len({pseudonyms[address].lower() for address in PII_VALUES["email"]}) == 1
    assert (
        len({datetime.strptime(pseudonyms[date], fmt) for date, fmt in DATES.items()})
        == 1
    )
    assert (
        pseudonyms[LONG_TEXT]
        == FILLER_TEXT + "; ".join(map(pseudonyms.get, ALL_VALUES)) + "."
    )


def test_restore_recovers_original_rows(spark, hidden):
    docs_df = documents(spark, [(row.doc_id, row.text) for row in hidden])
    assert collect_multiset(restore(docs_df, SECRET), "doc_id", "text") == Counter(ROWS)


def test_pseudonymizes_and_restores_sample_documents(spark, sample_tables):
    rows = read_stored_rows(sample_tables, "documents", "doc_id", "text")
    actual = {
        row.doc_id: row.text
        for row in pseudonymized_texts(spark, sample_tables).collect()
    }
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|(?:\d+\.){3}\d+|\b[2-6]\d{15}\b"
    )
    for doc_id, text in rows:
        values = [
            v for v in pii_pattern.findall(text) if not v.isdigit() or passes_luhn(v)
        ]
        assert not any(value in actual[doc_id] for value in values)
        assert values or actual[doc_id] == text
    restored_df = restore(documents(spark, actual.items()), DEMO_SECRET)
    assert (
        collect_multiset(restored_df, "doc_id", "text")
        == Counter(rows)
        != Counter(actual.items())
    )
