"""A merge-on-read change log for streaming upserts, whose write cost scales with batch size rather than table size.

Each batch appends the new rows for its changed keys, and a view exposes each key's latest batch. Consecutive batches
are compacted periodically, so a row is rewritten only once each time the stream grows by a factor of ``COMPACT_EVERY``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from smeltery.operators.joins import filter_by_key_membership
from smeltery.runtime import materialize
from smeltery.sources.catalog import publish_sql_view
from smeltery.sources.schemas import BIGINT, TEXT, extend_schema
from smeltery.sources.warehouse import Warehouse
from smeltery.streaming.sinks import (
    BATCH_ID_COLUMN,
    append_batch,
    declare_batched_table,
)

COMPACT_EVERY = 16

# Flags a tombstone: a key-only row that marks the key's earlier rows as deleted.
_IS_TOMBSTONE = "is_removal"


class ChangeLog:
    """The view ``name`` over the table ``<name>_changes``. Keys are null-safe and ignore case and trailing spaces."""

    def __init__(
        self, warehouse: Warehouse, layer: str, name: str, schema: StructType, key: str
    ):
        self.table = warehouse.table(layer, f"{name}_changes")
        self._schema, self._key = schema, key
        declare_batched_table(
            self.table, extend_schema(schema, **{_IS_TOMBSTONE: BooleanType()})
        )
        publish_sql_view(
            warehouse.spark,
            f"{self.table.namespace}.{name}",
            self._current_sql(self.table.name),
        )

    def read(self) -> DataFrame:
        """Read the current rows."""
        return self.table.spark.sql(
            self._current_sql("{changes}"), changes=self.table.read()
        )

    def rows_before(self, batch_id: int, keys: DataFrame) -> DataFrame:
        """Read the rows for ``keys`` as they were before a batch, so that a retry starts from the same state."""
        changes = self.table.read(partitions=self._batches(0, batch_id))
        matched_df = materialize(filter_by_key_membership(changes, self._key, keys))
        return self.table.spark.sql(self._current_sql("{changes}"), changes=matched_df)

    def append(
        self, batch_id: int, df: DataFrame, cleared: DataFrame | None = None
    ) -> None:
        """Replace all rows for the keys in ``df``, and tombstone the earlier rows of the keys in ``cleared``."""
        changes = df.withColumn(_IS_TOMBSTONE, F.lit(False))
        if cleared is not None:
            tombstones = (
                cleared.toDF(self._key)
                .distinct()
                .withColumn(_IS_TOMBSTONE, F.lit(True))
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        append_batch(self.table, changes, batch_id)
        compaction_span = 1
        while batch_id and batch_id % (compaction_span * COMPACT_EVERY) == 0:
            compaction_span *= COMPACT_EVERY
        self._compact(batch_id - compaction_span, batch_id)

    def _compact(self, first: int, stop: int) -> None:
        """Compact committed batches in ``[first, stop)`` into one. Tombstones are needed only if earlier ones exist."""
        if len(batch_ids := self._batches(first, stop)) > 1:
            latest_df = self.table.spark.sql(
                self._newest_sql("{changes}"),
                changes=self.table.read(partitions=batch_ids),
            )
            compacted_df = latest_df.filter(
                F.lit(first > 0) | ~F.col(_IS_TOMBSTONE)
            ).withColumn(BATCH_ID_COLUMN, F.lit(first).cast(BIGINT))
            self.table.replace_partitions(
                compacted_df.hint("rebalance"), BATCH_ID_COLUMN, emptied=batch_ids
            )

    def _batches(self, first: int, stop: int) -> list[int]:
        return [
            batch_id
            for batch_id in map(int, self.table.current().folders)
            if first <= batch_id < stop
        ]

    def _newest_sql(self, changes: str) -> str:
        key = (
            f"upper(rtrim({self._key}))"
            if self._schema[self._key].dataType == TEXT
            else self._key
        )
        latest_batch_sql = f"SELECT {key} AS changed_key, max({BATCH_ID_COLUMN}) AS newest_batch FROM {changes} GROUP BY {key}"
        return f"SELECT * FROM {changes} SEMI JOIN ({latest_batch_sql}) ON {key} <=> changed_key AND {BATCH_ID_COLUMN} = newest_batch"

    def _current_sql(self, changes: str) -> str:
        return f"SELECT {', '.join(self._schema.names)} FROM ({self._newest_sql(changes)}) WHERE NOT {_IS_TOMBSTONE}"
