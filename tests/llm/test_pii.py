"""Test PII detection and redaction against a Python regex reference. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pyarrow.parquet as pq

from menuledger.llm import queries
from menuledger.llm.pii import find_personal_data, redact_personal_data
from tests.llm.support import (
    VERY_LONG_TEXT,
    document_table,
    documents,
    get_executed_plan,
    uses_python_udf,
    read_sample_rows,
    collect_sorted_tuples,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    checksum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(extract_digits(value)[::-1])
    )
    return 13 <= len(extract_digits(value)) <= 19 and checksum % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_scan(doc_id, text):
    spans = [
        [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
    ]
    serialized_spans = ",".join(span for kind_spans in spans for span in kind_spans)
    return (
        doc_id,
        *map(len, spans),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    ), serialized_spans


def detect_spans(spark, *texts):
    rows = collect_sorted_tuples(find_personal_data(documents(spark, enumerate(texts))))
    return [
        [
            (span.kind, texts[doc_id][span.start : span.end], span.score)
            for span in spans
        ]
        for doc_id, spans in rows
    ]


def test_pii_query_matches_reference_scan(spark, sample_folder, tmp_path):
    rng = random.Random(9)
    fragments = [
        *"@..  -+()_a19é😀٣\n",
        "a@b.cd",
        "x.y",
        "10.0.",
        "255.",
        "256",
        "0" * 12,
    ]
    fragments += ["4111 1111 1111 1111", "+44 20", "7946"]
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 80))) for _ in range(1500)
    ]
    rows = list(
        enumerate(
            [
                None,
                "a@b.c_d@e.f",
                *fuzzed_texts,
                *(row["text"] for row in read_sample_rows(sample_folder)),
            ]
        )
    )
    pq.write_table(document_table(rows), tmp_path / "documents.parquet")
    findings_df = queries.detect_document_pii(spark, str(tmp_path))
    actual = collect_sorted_tuples(findings_df)
    for row, (expected, serialized_spans) in zip(
        actual, (reference_pii_scan(*row) for row in rows), strict=True
    ):
        assert row[:6] == expected and row[6].startswith(serialized_spans)
    assert all(sum(row[column] for row in actual) > 20 for column in (1, 2, 3, 4))
    assert not uses_python_udf(findings_df) and "Exchange" not in get_executed_plan(
        findings_df
    )


def test_validates_checksums_and_adjusts_score_by_context(spark):
    expected = {
        "paid 4111-1111-1111-1111": [("card", "4111-1111-1111-1111", 0.7)],
        "VISA: 4111111111111111": [("card", "4111111111111111", 1.0)],
        "4111111111111111 is the invoice": [("card", "4111111111111111", 0.5)],
        "discard 4111111111111111": [("card", "4111111111111111", 0.7)],
        "card 4111111111111112": [],
        "see version 1.2.3.4": [("ip", "1.2.3.4", 0.4)],
        "to GB82 WEST 1234 5698 7654 32 today": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.8)
        ],
        "Konto NL91ABNA0417164300": [("iban", "NL91ABNA0417164300", 1.0)],
        "Konto NL92ABNA0417164300": [],
        "Social Security no. 123-45-6789": [("ssn", "123-45-6789", 0.6)],
        "part 123-45-6789": [],
        "SSN 666-45-6789": [],
        "SSN" + " " * 50 + "123-45-6789": [],
        "NHS number 943 476 5919": [("nhs", "943 476 5919", 0.5)],
        "NHS number 943 476 5918": [],
        "Téléphone (212) 555-0142": [("local_phone", "(212) 555-0142", 0.5)],
        "call +1 (212) 555-0142": [("phone", "+1 (212) 555-0142", 0.9)],
    }
    assert dict(zip(expected, detect_spans(spark, *expected))) == expected


def test_detects_numbers_regardless_of_trailing_text(spark):
    iban = "BE68 5390 0754 7034"
    card = "4111 1111 1111 1111"
    expected = {
        f"{iban}.": [("iban", iban, 0.8)],
        f"{iban} BIC GKCCBEBB": [("iban", iban, 0.8)],
        f"{card} 12/25": [("card_among_digits", card, 0.5)],
        f"Visa 12/25 {card}": [("card_among_digits", card, 0.8)],
        "3782-822463-10005 1234": [("card_among_digits", "3782-822463-10005", 0.5)],
        "4111 1111 1111 1112 13/25": [],
        "from 2001:db8::8a2e:370:7334, fe80::1": [
            ("ipv6", "2001:db8::8a2e:370:7334", 0.6),
            ("ipv6", "fe80::1", 0.6),
        ],
        "IP:2001:0db8:0:0:0:ff00:42:8329.": [
            ("ipv6", "2001:0db8:0:0:0:ff00:42:8329", 0.9)
        ],
        "2024:12:30 or 2001::1::2 or 2001:1:2:3:4:5:6:7:8 or face::beeping": [],
    }
    assert dict(zip(expected, detect_spans(spark, *expected))) == expected
    redacted = redact_personal_data(
        documents(spark, [(1, f"{iban} BIC, {card} 12/25")])
    )
    assert collect_sorted_tuples(redacted, "text") == [
        ("[IBAN] BIC, [CARD_AMONG_DIGITS] 12/25",)
    ]


def test_redaction_merges_overlapping_spans(spark):
    expected = {
        "😀 a@b.cd, é 10.0.0.1 and 10.0.0.2.": "😀 [EMAIL], é [IP] and [IP].",
        "x10.0.0.1_10.0.0.2@b.cd+44 20 7946 0000": "[EMAIL][PHONE]",
        "nothing here": "nothing here",
        None: "",
    }
    redacted = collect_sorted_tuples(
        redact_personal_data(documents(spark, enumerate(expected))), "doc_id", "text"
    )
    assert redacted == list(enumerate(expected.values()))


def test_handles_long_inputs_and_many_matches(spark):
    long_prefixes = [
        "a" * 1_000_000 + " @",
        "1 " * 500_000,
        "7" * 1_000_000,
        "+1" + "(" * 1_000_000,
        VERY_LONG_TEXT,
    ]
    texts = [f"{prefix}, 10.0.0.1" for prefix in long_prefixes]
    *prefixed_spans, long_domain_spans, repeated_spans = detect_spans(
        spark, *texts, "a@b" + ".c" * 200_000, "é 10.0.0.1, " * 20_000
    )
    assert prefixed_spans == [[("ip", "10.0.0.1", 0.6)]] * len(long_prefixes)
    assert [len(value) for _, value, _ in long_domain_spans] == [400_003]
    assert repeated_spans == [("ip", "10.0.0.1", 0.6)] * 20_000


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert collect_sorted_tuples(find_personal_data(odd_docs)) == [
        (doc_id, []) for doc_id in (None, -6, 1, 2, 3, 4, 4, 5, 5)
    ]
    assert collect_sorted_tuples(find_personal_data(no_docs)) == []
