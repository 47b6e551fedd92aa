"""Tests that WARC records round-trip regardless of payload. The nested and corrupt archives are synthetic."""

import gzip
import random
from datetime import UTC, datetime
from itertools import accumulate

import pytest
from pyspark.errors import PythonException

from smeltery.llm.queries import page_archive
from smeltery.llm.statements import PAGE_ARCHIVE_SQL
from smeltery.llm.warc import archived_pages, write_warc
from smeltery.llm.warc_reader import read_warc
from smeltery.runtime import create_literal_df
from tests.llm.support import (
    SCHEMAS,
    run_duckdb_query,
    with_conflicting_columns,
    write_tables,
)
from tests.support import to_multiset, get_data_folder

LARGE_PAYLOAD = "é" * 500


def make_warc_record(payload, length=None):
    content_length = len(payload) if length is None else length
    header = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n"
        % content_length
    )
    return header + payload + b"\r\n\r\n"


def make_adversarial_payloads():
    """Return payloads with bare magic bytes, nested archives, and fake records that end on real record boundaries."""
    inner_record = make_warc_record(b"inner")
    next_payload = b"the next payload"
    return [
        b"",
        b"WARC/1.0\r\n" * 20,
        inner_record * 12,
        make_warc_record(inner_record * 3) * 2,
        inner_record[:-4],
        make_warc_record(b"", len(make_warc_record(next_payload)))[:-4],
        next_payload,
        make_warc_record(b"", 10**15),
        gzip.compress(inner_record) * 4,
        random.Random(0).randbytes(3000),
    ]


@pytest.mark.parametrize("section_bytes", [37, 700, 1 << 24])
@pytest.mark.parametrize("zipped", [False, True])
def test_reads_only_top_level_records(spark, tmp_path, section_bytes, zipped):
    payloads = make_adversarial_payloads() * 2
    members = [
        (
            gzip.compress(make_warc_record(payload), 0)
            if zipped
            else make_warc_record(payload)
        )
        for payload in payloads
    ]
    (tmp_path / "100% a name.warc").write_bytes(b"".join(members))
    (tmp_path / "empty.warc").touch()
    records = read_warc(spark, str(tmp_path), section_bytes).collect()
    offsets = accumulate(map(len, members[:-1]), initial=0)
    assert sorted((row.offset, bytes(row.payload)) for row in records) == list(
        zip(offsets, payloads, strict=True)
    )


def test_truncated_record_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "damaged.warc").write_bytes(
        make_warc_record(b"first")
        + make_warc_record(b"cut short", 30)
        + make_warc_record(b"unreachable")
    )
    with pytest.raises(
        PythonException,
        match=f"no whole record at offset {len(make_warc_record(b'first'))}",
    ):
        read_warc(spark, str(tmp_path), 64).collect()
    assert [
        row.payload
        for row in read_warc(spark, str(tmp_path), 64, strict=False).collect()
    ] == [b"first"]


def test_supplied_pages_match_reference_sql(spark):
    folder = get_data_folder("sf0.01")
    assert to_multiset(page_archive(spark, folder)) == to_multiset(
        run_duckdb_query(PAGE_ARCHIVE_SQL, folder)
    )


def test_duplicate_and_edge_case_pages_match_reference_sql(spark, any_size, tmp_path):
    texts = (
        [LARGE_PAYLOAD] * 9
        + [LARGE_PAYLOAD[1:] + "e"] * 2
        + [None, "", "\r\n\r\n", "x" * 3_000_000]
    )
    texts += [make_warc_record(b"x").decode() * 30] * 2
    urls = [
        None,
        "",
        "http://example.org/a b\r\nWARC-Type: forged",
        "http://example.org/é\u00a0x",
    ]
    folder = write_tables(
        tmp_path, pages=[(i - 3, urls[i % 4], text) for i, text in enumerate(texts)]
    )
    assert to_multiset(page_archive(spark, folder)) == to_multiset(
        run_duckdb_query(PAGE_ARCHIVE_SQL, folder)
    )


def test_null_and_duplicate_ids_are_archived_and_revisits_reference_their_response(
    spark, tmp_path
):
    rows = [
        (2, "a", LARGE_PAYLOAD),
        (2, "a", LARGE_PAYLOAD),
        (1, "b", LARGE_PAYLOAD),
        (None, "c", LARGE_PAYLOAD),
        (None, None, None),
    ]
    path = str(tmp_path / "archives")
    pages_df = with_conflicting_columns(
        create_literal_df(spark, rows, SCHEMAS["pages"])
    )
    write_warc(pages_df, path, datetime(2025, 1, 2, tzinfo=UTC))
    records_df = read_warc(spark, path)
    assert to_multiset(
        archived_pages(records_df).select("page_id", "record_type", "refers_to")
    ) == to_multiset(
        [
            *[(2, "response", None)] * 2,
            (1, "revisit", 2),
            (None, "revisit", 2),
            (None, "response", None),
        ]
    )
    records_by_url = {
        row.fields["warc-target-uri"]: row for row in records_df.collect()
    }
    assert (
        records_by_url["b"].fields["warc-refers-to"]
        == records_by_url["a"].fields["warc-record-id"]
    )
    assert (records_by_url["a"].payload, records_by_url["b"].payload) == (
        LARGE_PAYLOAD.encode(),
        b"",
    )
    assert records_by_url["b"].fields["warc-date"] == "2025-01-02T00:00:00Z"
