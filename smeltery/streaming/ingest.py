"""Streaming ingestion of extract files from a landing folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from smeltery.operators.cleanse import prepend_literal_columns, union_all
from smeltery.runtime import run_concurrently
from smeltery.sources.delimited import LineValidation, read_lines
from smeltery.sources.deliveries import FORMATS, add_path_partition_columns
from smeltery.sources.raw import read_raw
from smeltery.sources.schemas import (
    BRONZE_SCHEMAS,
    DELIVERED_SCHEMAS,
    EXTRACT_LINES,
    REJECTED_LINES_SCHEMA,
)
from smeltery.sources.warehouse import Warehouse
from smeltery.streaming import sinks
from smeltery.streaming.replay import catch_up, replay_files
from smeltery.streaming.sinks import AVAILABLE_NOW_TRIGGER, Trigger


class FileIngest:
    """Appends parsed rows from landing files to one table per source, and invalid lines to a quarantine table."""

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self.tables = {
            source: warehouse.table("bronze", f"{source}_arrivals")
            for source in BRONZE_SCHEMAS
        }
        self.quarantine = warehouse.table("quarantine", "arrived_lines")
        for source, table in self.tables.items():
            sinks.declare_batched_table(table, DELIVERED_SCHEMAS[source])
        sinks.declare_batched_table(self.quarantine, REJECTED_LINES_SCHEMA)

    def start(
        self,
        landing_folder: str,
        trigger: Trigger = AVAILABLE_NOW_TRIGGER,
        max_files_per_batch: int = 10_000,
    ) -> StreamingQuery:
        """Watch a landing folder. Files must be moved in atomically; each is then ingested exactly once."""
        lines = read_lines(
            self._spark.readStream.option("maxFilesPerTrigger", max_files_per_batch),
            landing_folder,
        )
        return sinks.start_foreach_batch(
            add_path_partition_columns(lines), self.quarantine, self._ingest, trigger
        )

    def line_counts(self) -> DataFrame:
        """Count accepted rows and quarantined lines per delivery date and source."""
        accepted_dfs = [
            prepend_literal_columns(
                table.read().select("delivery_date"), source_name=source, accepted=True
            )
            for source, table in self.tables.items()
        ]
        rejected_df = prepend_literal_columns(
            self.quarantine.read().select("delivery_date", "source_name"),
            accepted=False,
        )
        return (
            union_all([*accepted_dfs, rejected_df])
            .groupBy("delivery_date", "source_name")
            .agg(
                F.count_if("accepted").alias("rows_accepted"),
                F.count_if(~F.col("accepted")).alias("rows_rejected"),
            )
        )

    def _ingest(self, lines: DataFrame, batch_id: int) -> None:
        # Cache the batch because every source's write reads it. Lost blocks are recomputed from the input files.
        lines.persist()
        try:
            validation = LineValidation(lines, FORMATS)
            write_tasks = [
                partial(
                    sinks.append_batch,
                    table,
                    validation.accepted_rows(source),
                    batch_id,
                )
                for source, table in self.tables.items()
                if any(counts.accepted for counts in validation.tallies(source))
            ]
            if any(
                counts.rejected
                for source in self.tables
                for counts in validation.tallies(source)
            ):
                write_tasks.append(
                    partial(
                        sinks.append_batch,
                        self.quarantine,
                        validation.rejected_lines(),
                        batch_id,
                    )
                )
            run_concurrently(self._spark, *write_tasks)
        finally:
            lines.unpersist()


def ingest_new_files(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Ingest the files added to a landing folder since the last run, and return cumulative line counts."""
    ingest = FileIngest(Warehouse(spark, target))
    catch_up(lambda: ingest.start(folder))
    return ingest.line_counts()


def stream_file_ingest(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Replay the archived files through streaming ingestion, and return the line counts."""
    ingest = FileIngest(Warehouse(spark, target))
    replay_files(
        read_raw(spark, folder, EXTRACT_LINES), ingest.quarantine, ingest.start
    )
    return ingest.line_counts()
