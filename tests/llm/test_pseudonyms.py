"""Pseudonymization masks every value, preserves format and linkage, and is reversible with the key.

All personal data and keys in this module are synthetic.
"""

from __future__ import annotations

import hashlib
import random
import re
from datetime import datetime, timedelta
from ipaddress import ip_address

import pytest

from lakewarden.llm import queries
from lakewarden.llm.feistel import Permutation
from lakewarden.llm.pseudonyms import Pseudonymizer, pseudonymize, pseudonymize_column
from tests.compare import assert_rows_equal
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text

SECRET_KEY = b"made up for the test"
FORWARD = Pseudonymizer(SECRET_KEY)
BACK = Pseudonymizer(SECRET_KEY, restore=True)

PII_VALUES = [
    ("card", "4111111111111111"),
    ("card", "4111-1111-1111-1111"),
    ("card", "3782 822463 10005"),
    ("iban", "DE89370400440532013000"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("iban", "FR14 2004 1010 0505 0001 3M02 606"),
    ("iban", "MT84 MALT 0110 0001 2345 MTLC AST0 01S"),
    ("iban", "ES91 2100 0418 4502 0005 1332"),
    ("ssn", "123-45-6789"),
    ("phone", "+1 (017) 555-0113"),
    ("phone", "212.555.0100"),
    ("phone", "+44 20 7946 0000"),
    ("ipv4", "192.0.2.17"),
    ("date", "2000-02-29"),
    ("date", "31.12.2099"),
    ("date", "01/01/1900"),
    ("date", "25/12/1990"),
    ("date", "1990/12/25"),
    ("date", "7/4/1984"),
    ("date", "13/4/1984"),
    ("date", "4.11.1984"),
    ("date", "4 July 1984"),
    ("date", "May 17, 1984"),
    ("date", "September 30, 1984"),
    ("ipv6", "2001:db8::8a2e:370:7334"),
    ("ipv6", "2001:0DB8:0000:0000:0000:00A0:0000:0001"),
    ("ipv6", "fe80::1ff:fe23"),
    ("mac", "00:00:5e:00:53:af"),
    ("email", "Zoë.o_b+7@mail3.example.com"),
    ("secret", "0123456789abcdef0123456789abcdef"),
    ("secret", "Made-up_token_0123456789"),
]
NON_PII_VALUES = [
    "4111111111111112",
    "41111111111111110000000",
    "0.4111111111111111",
    "DE88370400440532013000",
    "666-45-6789",
    "000-000-0000 and order 123 456 7890",
    "192.0.2.256 and 192.0.02.1 and 1.2.3.4.5",
    "2001-02-29 and 1899-12-31",
    "13/13/1990 and 31 April 1990 and Feb 30, 1990 and May 1990",
    "at 12:30:45 or 2024:01:05, in x[1::2], 2001:db8::1::2 or face::off",
    "00:11:22:33:44:55:66:77",
    "version 4.0. costs 12,50 @ home",
    "key: internationalizations",
]


def shape(text):
    return [(char.isdigit(), char.isupper(), char.isalnum() or char) for char in text]


@pytest.mark.parametrize("size", [1, 2, 3, 10, 97, 1000])
def test_permutation_is_single_cycle_and_invertible(size):
    permuted = [
        Permutation(SECRET_KEY).number(value, size, "t") for value in range(size)
    ]
    visited, value = set(), 0
    while value not in visited:
        visited.add(value)
        value = permuted[value]
    assert len(visited) == size
    assert [Permutation(SECRET_KEY, -1).number(x, size, "t") for x in permuted] == list(
        range(size)
    )


@pytest.mark.parametrize(("kind", "value"), PII_VALUES)
def test_pseudonym_is_different_valid_value_with_same_format(kind, value):
    prefix = "token = '" if kind == "secret" else "😀 see ("
    original = text = f"{prefix}{value}'). End"
    expected_spans = [
        {"kind": kind, "start": len(prefix), "end": len(prefix) + len(value)}
    ]
    for _ in range(30):
        masked, spans = FORWARD.rewrite(text)
        assert (
            spans == expected_spans and masked != text and shape(masked) == shape(text)
        )
        assert BACK.rewrite(masked) == (text, expected_spans)
        text = masked
    assert Pseudonymizer(b"another key").rewrite(original) != FORWARD.rewrite(original)


@pytest.mark.parametrize("text", NON_PII_VALUES)
def test_values_failing_validation_are_unchanged(text):
    assert FORWARD.rewrite(text) == (text, [])


@pytest.mark.parametrize(
    ("before", "value", "after"),
    [
        ("卡号", "4111111111111111", "。"),
        ("电话", "212-555-0100", "是"),
        ("ssn_", "123-45-6789", ""),
        ("", "ES91 2100 0418 4502 0005 1332", " 100 EUR"),
        ("token=", "Made7up" * 800, ""),
        ('"', "0123456789abcdef" * 100, '"'),
        ("", f"{'madeup' * 900}@example.com", ""),
    ],
    ids=lambda part: part[:12],
)
def test_value_is_fully_masked_regardless_of_length_and_context(before, value, after):
    masked, (span,) = FORWARD.rewrite(before + value + after)
    assert (span["start"], span["end"]) == (len(before), len(before + value))
    assert not any(value[i : i + 11] in masked for i in range(len(value) - 10))
    assert BACK.rewrite(masked)[0] == before + value + after


def test_ipv4_pseudonyms_match_reference_feistel_network():
    def encrypt(number):
        left, right = divmod(number, 100)
        for round_idx in range(10):
            message = (
                hashlib.sha256(SECRET_KEY).digest()
                + f"ipv4/{10_000:x}/{round_idx}/{right:x}".encode()
            )
            left, right = (
                right,
                (left + int(hashlib.shake_256(message).hexdigest(16), 16)) % 100,
            )
        return left * 100 + right

    cycle = [".".join(f"{number:04}") for number in sorted(range(10_000), key=encrypt)]
    assert FORWARD.rewrite(" to ".join(cycle[:500]))[0] == " to ".join(cycle[1:501])


def test_pseudonyms_are_consistent_across_formats():
    def mask(text):
        return FORWARD.rewrite(text)[0]

    assert mask("4111 1111 1111 1111").replace(" ", "") == mask("4111111111111111")
    national_number = mask("212-555-0100").replace("-", "")
    assert re.sub(r"\D", "", mask("+1 (212) 555-0100")) == f"1{national_number}"
    assert mask("ANN@EXAMPLE.COM").lower() == mask("ann@example.com")
    masked_date = datetime.strptime(mask("1984-07-04"), "%Y-%m-%d")
    assert mask("04.07.1984 07/04/1984") == f"{masked_date:%d.%m.%Y %m/%d/%Y}"


def test_ipv6_pseudonyms_are_consistent_across_notations():
    notations = ["2001:db8::a0:1", "2001:0DB8:0000:0000:0000:0000:00A0:0001"]
    (masked,) = {ip_address(FORWARD.rewrite(address)[0]) for address in notations}
    assert masked != ip_address(notations[0])


def test_timestamp_date_is_replaced_and_time_is_preserved():
    assert FORWARD.rewrite("1984-07-04T10:20:30Z")[0] == (
        FORWARD.rewrite("1984-07-04")[0] + "T10:20:30Z"
    )


@pytest.mark.parametrize(
    "form", ["{0:%d/%m/%Y}", "{0.month}/{0.day}/{0.year}", "{0:%d %B %Y}"]
)
def test_date_pseudonyms_do_not_collide_within_a_year(form):
    dates = [form.format(datetime(2000, 1, 1) + timedelta(days)) for days in range(366)]
    masked = [FORWARD.rewrite(text)[0] for text in dates]
    assert len(set(masked)) == 366 and all(map(str.__ne__, masked, dates))
    assert [BACK.rewrite(text)[0] for text in masked] == dates


def test_detects_adjacent_values():
    values = [value for kind, value in PII_VALUES if kind != "secret"]
    for first in values:
        for second in values:
            spans = FORWARD.rewrite(f"{first} {second}")[1]
            assert [span["end"] - span["start"] for span in spans] == [
                len(first),
                len(second),
            ]


def test_documents_round_trip_with_edge_cases_and_column_name_collisions(spark):
    long_text = f"{generate_text(random.Random(1), 100_000)} 192.0.2.17 {'7' * 100_000}"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, "192.0.2.17"),
        (21, "192.0.2.17"),
        (None, "a@b.cd"),
    ]
    docs_df = documents(spark, rows, ["spans"])
    masked_df = pseudonymize(docs_df, SECRET_KEY)
    assert_rows_equal(
        masked_df,
        [(doc_id, text and FORWARD.rewrite(text)[0], "spans") for doc_id, text in rows],
    )
    assert masked_df.filter("contains(text, '192.0.2.17')").isEmpty()
    assert_rows_equal(
        masked_df.select(
            "doc_id", pseudonymize_column("text", SECRET_KEY, restore=True)["text"]
        ),
        rows,
    )
    assert pseudonymize(documents(spark, []), SECRET_KEY).isEmpty()


def test_replaces_only_selected_pii_kinds():
    text = "192.0.2.17 on 2000-02-29"
    assert (
        Pseudonymizer(SECRET_KEY, ["date"])
        .rewrite(text)[0]
        .startswith("192.0.2.17 on ")
    )
    with pytest.raises(ValueError, match="need a key"):
        Pseudonymizer(b"")


def test_masks_all_emails_phones_and_ips_in_sample(spark, sample_export):
    docs_df = spark.read.parquet(f"{sample_export}/documents.parquet")
    originals = dict(docs_df.select("doc_id", "text").collect())
    pii_pattern = re.compile(r"\S+@\S+|\+1 \(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+")
    match_count = 0
    for row in queries.pseudonymized_texts(spark, sample_export).collect():
        values = pii_pattern.findall(originals[row.doc_id])
        assert not any(value in row.text for value in values)
        assert (row.text == originals[row.doc_id]) == (row.n_replaced == 0)
        match_count += len(values)
    assert match_count > 10
