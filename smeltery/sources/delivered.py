"""A common interface for querying deliveries stored as physical files or in a line archive.

A physical file is identified by its path in ``file``, an archived one by ``file_no``. Only the six sources are read.
"""

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.operators.cleanse import prepend_literal_columns, union_all
from smeltery.runtime import create_literal_df
from smeltery.sources.delimited import LineValidation, extract_headers
from smeltery.sources.deliveries import (
    FILE_KEY_COLUMNS,
    FORMATS,
    Delivery,
    find_deliveries,
)
from smeltery.sources.formats import ACCEPTED, REJECT_REASONS, validate_lines_by_source
from smeltery.sources.raw import has_raw_table, read_raw
from smeltery.sources.schemas import BRONZE_SCHEMAS, EXTRACT_LINES

VOLUMES_SCHEMA = (
    "delivery_date date, source_name string, files bigint, rows_accepted bigint"
)

_LINES_SCHEMA = "delivery_date date, source_name string, _path string, _offset bigint, line_text string"


class DeliveredFiles:
    """The files for the given deliveries and sources, validated together in a single pass."""

    def __init__(
        self,
        spark: SparkSession,
        deliveries: Sequence[Delivery],
        sources: Sequence[str] = tuple(BRONZE_SCHEMAS),
    ):
        self._spark = spark
        self.dates = [delivery.delivery_date for delivery in deliveries]
        self._lines = {
            (source, delivery.delivery_date): delivery.lines(spark, source)
            for delivery in deliveries
            for source in sources
            if delivery.has_files(spark, source)
        }

    def has(self, source: str, delivery_date: date) -> bool:
        """Check whether a delivery has a file, even an empty one, for a source."""
        return (source, delivery_date) in self._lines

    @cached_property
    def _all_lines(self) -> DataFrame:
        dated_dfs = [
            prepend_literal_columns(lines, delivery_date=day)
            for (_, day), lines in self._lines.items()
        ]
        return (
            union_all(dated_dfs)
            if dated_dfs
            else create_literal_df(self._spark, [], _LINES_SCHEMA)
        )

    @cached_property
    def inspection(self) -> LineValidation:
        """Validation results for all lines, tagged with their ``delivery_date``."""
        return LineValidation(self._all_lines, FORMATS)

    def headers(self) -> DataFrame:
        """Return the ``header`` of each non-empty file."""
        return extract_headers(self._all_lines)

    def volumes(self) -> DataFrame:
        """Count files and accepted lines per delivery and source. The result follows ``VOLUMES_SCHEMA``."""
        stats_by_key = {
            (day, source): self.inspection.tally(source, day)
            for source, day in self._lines
        }
        return create_literal_df(
            self._spark,
            [
                (*key, stats.files, stats.accepted)
                for key, stats in stats_by_key.items()
            ],
            VOLUMES_SCHEMA,
        )

    def rejected_lines(self) -> DataFrame:
        """Return each rejected line with its ``line_no`` and ``reason``."""
        return self.inspection.rejected_lines()

    def accepted_rows(self, source: str) -> DataFrame:
        """Return the typed rows of a source from all deliveries, with ``delivery_date`` as the first column."""
        return self.inspection.accepted_rows(source)

    def rows_of(self, source: str, delivery_date: date) -> DataFrame:
        """Return the typed rows of a source from a single delivery."""
        return self.inspection.accepted_rows(source, self._lines[source, delivery_date])


class LineArchive:
    """Runs the ``DeliveredFiles`` queries directly on archived lines, without reconstructing the files."""

    def __init__(self, lines: DataFrame, sources: Sequence[str]):
        self._lines = lines.filter(F.col("source_name").isin(*sources))
        self._data = self._lines.filter(F.col("line_no") != 1)

    @cached_property
    def dates(self) -> list[date]:
        """The dates of the deliveries that include any of the sources, oldest first."""
        return sorted(
            day for (day,) in self._lines.select("delivery_date").distinct().collect()
        )

    def headers(self) -> DataFrame:
        """Return the ``header`` of each file, or null if line 1 is missing."""
        header = F.when(F.col("line_no") == 1, F.col("line_text")).alias("header")
        per_file = (
            self._lines.select(*FILE_KEY_COLUMNS, header)
            .distinct()
            .groupBy(*FILE_KEY_COLUMNS)
        )
        return per_file.agg(F.max("header").alias("header"))

    def volumes(self) -> DataFrame:
        """Count files and accepted lines per delivery and source. The result follows ``VOLUMES_SCHEMA``."""
        is_accepted = (F.col("line_no") != 1) & (
            validate_lines_by_source(FORMATS) == ACCEPTED
        )
        per_source = self._lines.groupBy("delivery_date", "source_name")
        file_count = F.count_distinct("file_no")
        accepted_count = F.count_if(is_accepted)
        return per_source.agg(
            file_count.alias("files"), accepted_count.alias("rows_accepted")
        )

    def rejected_lines(self) -> DataFrame:
        """Return each rejected line with its ``reason``."""
        return self._data.withColumn(
            "reason", validate_lines_by_source(FORMATS)
        ).filter(F.col("reason").isin(*REJECT_REASONS))

    def accepted_rows(self, source: str) -> DataFrame:
        """Return the typed rows of a source from all deliveries, with ``delivery_date`` as the first column."""
        return FORMATS[source].parse(
            self._data.filter(F.col("source_name") == source), keep=["delivery_date"]
        )


def open_deliveries(
    spark: SparkSession,
    folder: str,
    sources: Sequence[str] = tuple(BRONZE_SCHEMAS),
    archives: Sequence[str] = (EXTRACT_LINES,),
) -> DeliveredFiles | LineArchive:
    """Open the first of ``archives`` found in a folder, falling back to its landed or exported files."""
    if archive := next(
        (name for name in archives if has_raw_table(spark, folder, name)), None
    ):
        return LineArchive(read_raw(spark, folder, archive), sources)
    deliveries = [
        delivery
        for delivery in find_deliveries(spark, folder)
        if not delivery.paths.keys().isdisjoint(sources)
    ]
    return DeliveredFiles(spark, deliveries, sources)
