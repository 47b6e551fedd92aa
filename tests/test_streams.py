"""Tests that streams process input exactly once, even if they crash between a commit and its checkpoint."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from smeltery.runtime import create_literal_df
from smeltery.sources.deliveries import lay_out_files
from smeltery.sources.raw import read_raw
from smeltery.sources.schemas import ARCHIVED_LINES_SCHEMA, SALES
from smeltery.sources.warehouse import Table
from smeltery.specs import get_job_sql
from smeltery.streaming import changelog, replay, sinks
from smeltery.streaming.ingest import FileIngest, ingest_new_files
from smeltery.streaming.sales import start_sales_deduplication
from tests.support import (
    VALID_LINES,
    assert_matches_sql,
    to_multiset,
    write_landing_files,
)


def crash_after_commits(monkeypatch, table_names):
    """Inject a crash after each given table commits in the second replay batch, restarting the stream each time."""
    pending_crashes = set()
    original_commit = Table.commit
    original_catch_up = replay.catch_up
    original_land = replay.ReplayFeed.land
    crashed_tables = []

    def land_and_schedule_crashes(feed, batch_index):
        original_land(feed, batch_index)
        if batch_index == 1:
            pending_crashes.update(table_names)

    def commit_then_crash(table, *args):
        version = original_commit(table, *args)
        if table.name in pending_crashes:
            pending_crashes.remove(table.name)
            crashed_tables.append(table.name)
            raise ConnectionError("This crash is made up for the test")
        return version

    def catch_up_with_restarts(start_query):
        try:
            original_catch_up(start_query)
        except StreamingQueryException as error:
            assert "made up for the test" in str(error)
            catch_up_with_restarts(start_query)

    monkeypatch.setattr(replay.ReplayFeed, "land", land_and_schedule_crashes)
    monkeypatch.setattr(Table, "commit", commit_then_crash)
    monkeypatch.setattr(replay, "catch_up", catch_up_with_restarts)
    return crashed_tables


def test_changelog_writes_only_batch_keys_and_compaction_preserves_rows(
    spark, warehouse, monkeypatch
):
    def make_df(*rows):
        return create_literal_df(spark, rows, "number string, value int")

    monkeypatch.setattr(changelog, "COMPACT_EVERY", 2)
    log = changelog.ChangeLog(
        warehouse, "silver", "numbers", make_df().schema, "number"
    )
    unchanged_rows = [(f"K{number}", 0) for number in range(2, 1000)]
    log.append(0, make_df(("K0", 0), ("K1", 0), (None, 0), *unchanged_rows))
    initial_version = log.table.current()
    log.append(1, make_df(("k1 ", 1), ("K1", 2)))
    assert (
        initial_version.folders.items() < log.table.current().folders.items()
        and log.table.read(partitions=[1]).count() == 2
    )
    assert log.rows_before(1, make_df(("k1", 9)).select("number")).collect() == [
        ("K1", 0)
    ]

    log.append(2, make_df((None, 3)), cleared=make_df(("k0", 0)).select("number"))
    for batch_id in (3, 4):
        assert to_multiset(spark.table("silver.numbers")) == to_multiset(
            [("k1 ", 1), ("K1", 2), (None, 3), *unchanged_rows]
        )
        log.append(batch_id, make_df())
    assert (
        to_multiset(log.read())
        == to_multiset(log.table.read().select("number", "value"))
        and log.table.read().count() == 1001
    )


def test_stream_settings_do_not_modify_session_conf(spark):
    original_conf = spark.conf.getAll
    stream_df = sinks.with_settings(
        spark.readStream.format("rate").load(), sinks.SMALL_STATE_CONF
    )
    assert (
        stream_df.isStreaming
        and stream_df.sparkSession.conf.get("spark.sql.shuffle.partitions") == "4"
    )
    assert spark.conf.getAll == original_conf


def test_duplicates_are_dropped_across_restarts(spark, warehouse, odd_folder):
    table = warehouse.table("bronze", "distinct_sales")
    sales_df = read_raw(spark, odd_folder, SALES)
    replay.replay_tables(
        [sales_df.union(sales_df)],
        table,
        lambda stream_df: start_sales_deduplication(stream_df, table),
        waves=4,
    )
    assert len(table.current().folders) == 4
    sinks.compact_batches(table)
    assert table.current().folders.keys() == {"0", "3"}
    assert_matches_sql(
        spark.table(table.name).drop(sinks.BATCH_ID_COLUMN),
        get_job_sql("stream_distinct_sales"),
        odd_folder,
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_each_landed_file_is_ingested_once(spark, warehouse, tmp_path):
    landing_path = tmp_path / "landing"
    first_date = date(2024, 10, 31)
    second_date = date(2024, 11, 30)
    # Include a deliberately malformed line.
    write_landing_files(
        landing_path, first_date, {SALES: [*VALID_LINES[SALES], "broken"]}
    )
    ingest_new_files(spark, str(landing_path), warehouse.folder)
    write_landing_files(landing_path, second_date, {SALES: VALID_LINES[SALES] * 2})
    counts_df = ingest_new_files(spark, str(landing_path), warehouse.folder)
    assert to_multiset(counts_df) == to_multiset(
        [(first_date, SALES, 1, 1), (second_date, SALES, 2, 0)]
    )


def test_file_chunks_preserve_line_numbers_across_batches(spark, warehouse, tmp_path):
    text_by_line_no = {
        line_no: "broken" if line_no in (11, 15) else VALID_LINES[SALES][0]
        for line_no in range(1, 26)
    }
    lines = [(date(2024, 10, 31), SALES, 1, *line) for line in text_by_line_no.items()]
    lay_out_files(
        create_literal_df(spark, lines, ARCHIVED_LINES_SCHEMA),
        str(tmp_path / "landing"),
        lines_per_piece=10,
    )
    ingest = FileIngest(warehouse)
    replay.catch_up(
        lambda: ingest.start(str(tmp_path / "landing"), max_files_per_batch=1)
    )
    assert sorted(row.line_no for row in ingest.quarantine.read().collect()) == [11, 15]
    assert (
        len(ingest.tables[SALES].current().folders) == 3
        and ingest.tables[SALES].read().count() == 22
    )
