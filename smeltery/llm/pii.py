"""Finding and redacting personal data by anchor expansion.

One Aho-Corasick automaton finds every anchor in a single sweep: at-signs, digits, schemes and cue words. Only there
do the parsers of ``pii_parsers`` look at the text. Each document is handled on its own, so nothing is shuffled.
"""

import string
from functools import cache
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm import pii_parsers as parsers
from smeltery.llm.tasks import map_texts

_SCHEMES = (
    "http",
    "https",
    "ftp",
    "sftp",
    "ssh",
    "smtp",
    "postgres",
    "postgresql",
    "mysql",
    "mongodb",
    "redis",
)

# Parser and anchors for each PII type. Spans with the same start offset are sorted in this order.
PII_DETECTORS: dict[str, tuple[parsers.Parser, list[str]]] = {
    "email": (parsers.email, ["@"]),
    "ip": (parsers.ip_address, [f"{digit}." for digit in string.digits]),
    "card": (parsers.card, list(string.digits)),
    "phone": (parsers.phone, [f"+{digit}" for digit in string.digits]),
    "url": (parsers.personal_url, [f"{scheme}://" for scheme in _SCHEMES]),
    "iban": (parsers.iban, ["iban"]),
    "account": (
        parsers.account,
        ["account", "acct", "customer", "passport", "konto", "compte", "cuenta"],
    ),
    "ssn": (parsers.social_security, ["ssn", "social security"]),
    "tel": (parsers.local_phone, ["tel", "telephone", "phone", "mobile", "fax"]),
    "address": (parsers.street_address, ["address", "lives at", "ship to"]),
    "secret": (
        parsers.secret,
        ["password", "passwd", "secret", "token", "apikey", "api_key", "access_key"],
    ),
}

# PII types detected by format alone, without a keyword or URL scheme.
BASE_PII_TYPES = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """A PII match from code point offset ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


@cache
def _build_anchor_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, (parse, anchors) in PII_DETECTORS.items():
        for anchor in anchors:
            automaton.add_word(anchor, (kind, parse, len(anchor)))
    automaton.make_automaton()
    return automaton


def find_pii_spans(content: bytes) -> list[Span]:
    """Return the PII spans in UTF-8 text, sorted by start offset.

    When candidates of the same kind overlap, the leftmost takes precedence, even if it fails validation.
    """
    text = content.decode()
    min_starts = dict.fromkeys(PII_DETECTORS, 0)
    spans = []
    for last_index, (kind, parse, length) in _build_anchor_automaton().iter(
        content.lower().decode()
    ):
        anchor = last_index + 1 - length
        if anchor >= min_starts[kind] and (
            candidate := parse(text, anchor, last_index + 1, min_starts[kind])
        ):
            start, min_starts[kind], is_valid = candidate
            if is_valid:
                spans.append(Span(kind, start, min_starts[kind]))
    return sorted(
        spans, key=lambda span: (span.start, list(PII_DETECTORS).index(span.kind))
    )


def _redact_text(content: bytes) -> str:
    text, segments, cursor = content.decode(), [], 0
    for kind, start, end in find_pii_spans(content):
        if start >= cursor:
            segments += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*segments, text[cursor:]])


def find_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``spans``, the list of each text's personal data as (kind, start, end). A column of that name is replaced.

    Texts of any length are searched whole; null and empty ones get an empty list. Spans of different kinds may
    overlap. Every row gives one row, whatever its other columns hold and however often it is repeated.
    """
    return_type = "array<struct<kind: string, start: int, end: int>>"
    spans = map_texts(
        docs.sparkSession,
        text_column,
        lambda texts: [find_pii_spans(text) for text in texts],
        return_type,
    )
    return docs.withColumn("spans", spans)


def redact_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace each span reported by ``find_personal_data`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Nulls, rows and other columns are preserved.
    """
    redacted = map_texts(
        docs.sparkSession,
        text_column,
        lambda texts: [_redact_text(text) for text in texts],
        "string",
    )
    return docs.withColumn(
        text_column, F.when(F.col(text_column).isNotNull(), redacted)
    )
