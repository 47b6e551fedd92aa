"""Exactly-once streaming sinks for warehouse tables."""

import uuid
from collections.abc import Callable, Mapping
from types import MappingProxyType
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from smeltery.runtime import scratch_space
from smeltery.sources.schemas import BIGINT, extend_schema
from smeltery.sources.warehouse import CommitMetadata, Table

# Keyword arguments for ``DataStreamWriter.trigger``.
Trigger = Mapping[str, Any]
AVAILABLE_NOW_TRIGGER: Trigger = MappingProxyType({"availableNow": True})

BATCH_ID_COLUMN = "batch_id"

STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
ROCKSDB_STATE_CONF = {
    f"{STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}

# Daily and monthly aggregates have only a few thousand rows, so they don't need a state store on every cluster core.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}


def with_settings(stream_df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind a stream to a new session with config overrides, so that they don't affect other jobs."""
    spark = stream_df.sparkSession
    view_name = f"stream_{uuid.uuid4().hex}"
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    stream_df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _start(writer: DataStreamWriter, table: Table, trigger: Trigger) -> StreamingQuery:
    return (
        writer.option("checkpointLocation", table.checkpoint_folder)
        .trigger(**trigger)
        .start()
    )


def start_append_sink(
    stream_df: DataFrame,
    table: Table,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    output_mode: str = "append",
) -> StreamingQuery:
    """Append each micro-batch of a stream to a table."""
    declare_batched_table(table, stream_df.schema)

    def write_batch(rows: DataFrame, batch_id: int) -> None:
        append_batch(table, rows, batch_id)

    return _start(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(write_batch),
        table,
        trigger,
    )


def start_aggregate_sink(
    agg_df: DataFrame, table: Table, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Overwrite a table with a streaming aggregate after each micro-batch. Intended for low-cardinality date keys."""
    table.declare(agg_df.schema)

    def overwrite_table(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(batch_df)

    writer = with_settings(agg_df, SMALL_STATE_CONF).writeStream
    return _start(
        writer.outputMode("complete").foreachBatch(overwrite_table), table, trigger
    )


def start_foreach_batch(
    stream_df: DataFrame,
    table: Table,
    batch_fn: Callable[[DataFrame, int], None],
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Call ``batch_fn`` with each micro-batch of a stateless stream and its ID.

    The last batch may be replayed after a crash.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_space(table.spark):
            batch_fn(batch_df, batch_id)

    return _start(
        stream_df.writeStream.foreachBatch(process_with_cleanup), table, trigger
    )


def declare_batched_table(
    table: Table, schema: StructType, metadata: CommitMetadata | None = None
) -> None:
    """Declare a table partitioned by batch ID for ``append_batch``. Reject an existing table with another schema."""
    batched_schema = extend_schema(schema, **{BATCH_ID_COLUMN: BIGINT})
    if table.exists() and not table.has_columns(batched_schema):
        raise ValueError(
            f"{table.name} was not written by this stream; appending would discard its rows"
        )
    table.declare(batched_schema, BATCH_ID_COLUMN, metadata)


def append_batch(table: Table, rows: DataFrame, batch_id: int) -> None:
    """Append a micro-batch as its own partition. This is idempotent: a replayed batch overwrites its partition."""
    table.replace_partitions(
        rows.withColumn(BATCH_ID_COLUMN, F.lit(batch_id).cast(BIGINT)), BATCH_ID_COLUMN
    )


def compact_batches(table: Table, min_batch_id: int = 0) -> None:
    """Compact the partitions of a stopped stream, starting at ``min_batch_id``.

    The latest batch is excluded because it may be replayed.
    """
    batch_ids = sorted(
        batch_id
        for batch_id in map(int, table.current().folders)
        if batch_id >= min_batch_id
    )[:-1]
    if len(batch_ids) > 1:
        compacted_df = table.read(partitions=batch_ids).withColumn(
            BATCH_ID_COLUMN, F.lit(batch_ids[0]).cast(BIGINT)
        )
        table.replace_partitions(
            compacted_df.hint("rebalance"), BATCH_ID_COLUMN, emptied=batch_ids
        )
