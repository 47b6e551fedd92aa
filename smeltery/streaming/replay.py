"""Replay stored data through a stream, to backfill a streaming table or to test a deployment.

The replayed files are stored next to the stream's checkpoint. A rerun with the same input therefore resumes an
interrupted replay without reprocessing data, and a run with different input continues the same stream.
"""

import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from smeltery.runtime import estimate_size_bytes, run_concurrently
from smeltery.sources import files
from smeltery.sources.deliveries import FILE_KEY_COLUMNS, lay_out_files
from smeltery.sources.warehouse import (
    Table,
    get_compression_codec,
    concurrent_partition_writers,
)

NUM_WAVES = 3


class ReplayFeed:
    """Stages stored data as numbered groups of files (waves) and moves them to ``inbox`` one wave at a time."""

    def __init__(self, df: DataFrame, folder: str):
        self.spark, self._folder = df.sparkSession, folder
        self._name = uuid.uuid5(
            uuid.NAMESPACE_URL, f"{sorted(df.inputFiles())} {estimate_size_bytes(df)}"
        ).hex
        self._waiting = f"{folder}/waiting-{self._name}"
        self.inbox = f"{folder}/inbox"
        files.make_folder(self.spark, self.inbox)

    def prepare(self, write_waves: Callable[[str], None]) -> None:
        """Stage the files with ``write_waves``, unless a previous run already staged them."""
        if not files.exists(self.spark, self._waiting):
            temp_folder = files.ScratchFolder(self.spark, self._folder)
            write_waves(f"{temp_folder.path}/waves")
            files.move(self.spark, f"{temp_folder.path}/waves", self._waiting)
            temp_folder.remove()

    def land(self, wave: int) -> None:
        """Atomically move a wave's files into the inbox."""
        if files.exists(self.spark, f"{self._waiting}/wave={wave}"):
            files.move(
                self.spark,
                f"{self._waiting}/wave={wave}",
                f"{self.inbox}/{self._name}-{wave}",
            )


def read_parquet_stream(
    spark: SparkSession, inbox: str, schema: StructType
) -> DataFrame:
    """Recursively read the Parquet files under a folder as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(inbox)
    )


def catch_up(start: Callable[[], StreamingQuery]) -> None:
    """Start a streaming query that stops after processing all available input, and await its termination."""
    query = start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _run_waves(
    feeds: Sequence[ReplayFeed], start: Callable[[], StreamingQuery], waves: int
) -> None:
    """Restart the query for each wave, so that it resumes from its checkpoint as a scheduled job would."""
    for wave in range(waves):
        for feed in feeds:
            feed.land(wave)
        catch_up(start)


def replay_tables(
    sources: Sequence[DataFrame],
    table: Table,
    start: Callable[..., StreamingQuery],
    waves: int = NUM_WAVES,
) -> None:
    """Replay the sources in random waves through ``start``, which takes one stream per source and writes ``table``."""
    feeds = [
        ReplayFeed(df, f"{table.replay_folder}/{index}")
        for index, df in enumerate(sources)
    ]

    def stage_source(index: int) -> None:
        waves_df = sources[index].withColumn(
            "wave", F.floor(F.rand(seed=index) * waves)
        )
        feeds[index].prepare(
            partial(
                waves_df.write.parquet,
                partitionBy="wave",
                compression=get_compression_codec(table.spark),
            )
        )

    with concurrent_partition_writers(table.spark):
        run_concurrently(
            table.spark,
            *[partial(stage_source, index) for index in range(len(sources))],
        )
    streams = [
        read_parquet_stream(table.spark, feed.inbox, df.schema)
        for feed, df in zip(feeds, sources, strict=True)
    ]
    _run_waves(feeds, lambda: start(*streams), waves)


def replay_files(
    archived_lines: DataFrame,
    table: Table,
    start: Callable[[str], StreamingQuery],
    waves: int = NUM_WAVES,
) -> None:
    """Replay all archived files, split into waves by hash, into the landing folder passed to ``start``."""
    feed = ReplayFeed(archived_lines, table.replay_folder)
    waves_df = archived_lines.withColumn(
        "wave", F.pmod(F.xxhash64(*FILE_KEY_COLUMNS), waves)
    )
    feed.prepare(partial(lay_out_files, waves_df, outer_folders=["wave"]))
    _run_waves([feed], lambda: start(feed.inbox), waves)
