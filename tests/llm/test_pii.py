"""Test that anchor expansion matches the reference regexes and detects additional PII types.

All addresses, numbers and keys are synthetic.
"""

import re
import time
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.llm.pii import (
    BASE_PII_TYPES,
    find_personal_data,
    redact_personal_data,
    find_pii_spans,
)
from smeltery.llm.queries import personal_data
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    supplied,
)
from tests.support import to_multiset, get_data_folder


def passes_luhn(digits):
    weighted_digits = [
        "0246813579"[int(digit)] if index % 2 else digit
        for index, digit in enumerate(digits[::-1])
    ]
    return sum(map(int, weighted_digits)) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text, digits: 10 <= len(digits) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *"aB@.- +(0٣",
    "1.",
    "255.",
    "256",
    "007",
    "4111 1111",
    "11111111",
    "é😀",
    "x.y",
]


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=8, max_size=40).map("".join))
@settings(deadline=None, max_examples=1500)
def test_parsers_match_reference_regexes(text):
    assert [
        span for span in find_pii_spans(text.encode()) if span.kind in BASE_PII_TYPES
    ] == find_reference_spans(text)


@pytest.mark.parametrize(
    "text, found",
    [
        (
            "a@b.c@d.e and 1.2.3.4.5.6.7.8",
            [("email", "a@b.c"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")],
        ),
        ("999.1.2.3.4 and 4111 1111 1111 1111 1", []),
        ("see ftp://ann:pw@host/x.", [("url", "ftp://ann:pw@host/x")]),
        (
            "https://example.org/users/ann or https://example.org/news",
            [("url", "https://example.org/users/ann")],
        ),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32, iban GB83WEST12345698765432",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("Account no.: 12-345678, on account 12", [("account", "12-345678")]),
        ("SSN 123-45-6789, ssn 666-45-6789", [("ssn", "123-45-6789")]),
        ("Tel. (020) 555-0100, hotel 5550100", [("tel", "(020) 555-0100")]),
        ("She lives at 12 Old Mill Road in town", [("address", "12 Old Mill Road")]),
        (
            'API_TOKEN = "a1b2c3d4e5", a token of thanks, password: forgotten',
            [("secret", "a1b2c3d4e5")],
        ),
    ],
)
def test_anchor_expansion_returns_only_valid_spans(text, found):
    assert [
        (kind, text[start:end]) for kind, start, end in find_pii_spans(text.encode())
    ] == found


@pytest.mark.parametrize(
    "unit", ["1", "1.", "a@", "+1 ", "token=", "http://", "tel 1 ", "account A"]
)
def test_scans_repeated_anchors_in_linear_time(unit):
    start_time = time.process_time()
    find_pii_spans((unit * 50_000).encode())
    assert time.process_time() - start_time < 10


def test_spans_match_reference_regexes_on_sample_documents(spark):
    def summarize_spans(text):
        spans = find_reference_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        return (
            *(sum(span[0] == kind for span in spans) for kind in BASE_PII_TYPES),
            sha256(serialized.encode()).hexdigest(),
        )

    actual = personal_data(spark, get_data_folder("sf0.01")).collect()
    texts = supplied("sf0.01", "documents", "doc_id", "text")
    assert to_multiset(row[:-1] for row in actual) == to_multiset(
        (doc_id, *summarize_spans(text)) for doc_id, text in texts
    )
    assert any("secret:" in row.spans for row in actual)


def test_redacts_overlapping_spans_and_preserves_edge_case_rows(spark):
    long_text = generate_text(2, 200_000)
    input_rows = [
        (1, "é ann@10.0.0.1, +1 (555) 010-0000."),
        (2, f"{long_text} ann@example.org"),
        *make_edge_case_documents(),
    ]
    redacted_rows = [
        (1, "é [EMAIL], [PHONE]."),
        (2, f"{long_text} [EMAIL]"),
        *make_edge_case_documents(),
    ]
    assert to_multiset(
        redact_personal_data(documents(spark, input_rows))
    ) == to_multiset(documents(spark, redacted_rows))
    assert [
        row.spans
        for row in find_personal_data(documents(spark, redacted_rows)).collect()
    ] == [[]] * len(redacted_rows)
