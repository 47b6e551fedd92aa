"""Strict reader for delimited files: every line is skipped, accepted or rejected with a reason.

The first line of a file and blank lines are skipped. Files are read as text in parallel splits, regardless of size.
A file may also arrive as a folder of chunks that share one header and one error budget. Each chunk is named after its
first line number, as in ``<file>/first_line=1000001``, so line numbers stay correct whenever the chunk is read.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from smeltery.operators.cleanse import prepend_literal_columns
from smeltery.runtime import is_small, materialize
from smeltery.sources.formats import (
    ACCEPTED,
    REJECT_REASONS,
    LineFormat,
    is_blank,
    validate_lines_by_source,
)

# Maximum number of rejected lines allowed per file before the load fails.
DEFAULT_MAX_ERRORS = 10

CHUNK_PARTITION_COLUMN = "first_line"


class ErrorBudgetExceeded(ValueError):
    """Raised when a file has more rejected lines than the load allows."""


def read_lines(
    reader: DataFrameReader | DataStreamReader, path: str | list[str]
) -> DataFrame:
    """Read a file, or a folder recursively, into ``_path``, ``_offset`` and ``line_text`` columns.

    Lines end in LF or CRLF. ``_offset`` is the starting byte offset of the split that contains the line.
    """
    text = F.col("value")
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_offset"),
        F.when(text.endswith("\r"), F.regexp_replace(text, r"\r\z", ""))
        .otherwise(text)
        .alias("line_text"),
    )


@dataclass(frozen=True)
class SourceStats:
    """Validation statistics for the files of one source."""

    files: int = 0
    accepted: int = 0
    rejected: int = 0
    worst_file: str | None = None
    worst_file_rejected: int = 0
    header_passes_as_data: bool = False

    def enforce(self, max_errors: int | None) -> None:
        """Raise ``ErrorBudgetExceeded`` if any file has more than ``max_errors`` rejected lines."""
        if max_errors is not None and self.worst_file_rejected > max_errors:
            raise ErrorBudgetExceeded(
                f"{self.worst_file} has {self.worst_file_rejected} rejected lines; {max_errors} are allowed"
            )


class LineValidation:
    """Single-pass validation of lines from ``read_lines``, each labelled with its ``source_name``.

    Each task shuffles only its rejected lines and a count of the rest. Extra columns added by the caller, such as
    a delivery date, are treated as tags: statistics are grouped by them, and they are included in all output rows.
    """

    def __init__(self, lines: DataFrame, formats: Mapping[str, LineFormat]):
        self._lines = lines
        self._formats = formats
        self._tags = [
            name
            for name in lines.columns
            if name not in ("source_name", "_path", "_offset", "line_text")
        ]
        self._findings = materialize(self._find())
        self._tallies = self._count()

    def tally(self, source: str, *tag_values: Any) -> SourceStats:
        """Return the statistics for a source and one combination of tag values."""
        return self._tallies.get((source, *tag_values), SourceStats())

    def tallies(self, source: str) -> list[SourceStats]:
        """Return the statistics for a source, one entry per combination of tag values."""
        return [stats for (name, *_), stats in self._tallies.items() if name == source]

    def accepted_rows(self, source: str, lines: DataFrame | None = None) -> DataFrame:
        """Return the typed rows of a source, optionally limited to the already validated files read by ``lines``.

        Validation depends only on the line text, so a small set of rejected lines is removed with an anti join instead
        of revalidating every line. That set normally includes the headers. Only when a header is also valid data, as
        in a file with only text columns, is the first split of each file numbered to locate it.
        """
        lines = (self._lines if lines is None else lines).filter(
            F.col("source_name") == source
        )
        line_format = self._formats[source]
        tags = [tag for tag in self._tags if tag in lines.columns]
        if any(stats.header_passes_as_data for stats in self.tallies(source)):
            first_split_data = _add_file_and_position(
                _add_read_order(lines.filter(_is_first_split()))
            ).filter(F.col("_place") > 1)
            lines = lines.filter(~_is_first_split()).unionByName(
                first_split_data.select(*lines.columns)
            )
        if not is_small(self._findings):
            return line_format.parse(lines, tags)
        rejected = (
            self._findings.filter(F.col("source_name") == source)
            .select("line_text")
            .dropna()
        )
        return line_format.convert(
            lines.filter(~is_blank()).join(F.broadcast(rejected), "line_text", "anti"),
            tags,
        )

    def rejected_lines(self) -> DataFrame:
        """Return each rejected line with its source, file, line number and reason."""
        prior_splits = (
            Window.partitionBy("_path")
            .orderBy("_offset")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        splits = (
            self._findings.groupBy("_path", "_offset")
            .agg(F.sum("_lines").alias("_split_lines"))
            .withColumn(
                "_lines_before",
                _chunk_start_line()
                - 1
                + F.zeroifnull(F.sum("_split_lines").over(prior_splits)),
            )
        )
        rejected = self._findings.filter(
            F.col("verdict").isin(*REJECT_REASONS) & ~_is_first_line()
        )
        line_no = (F.col("_lines_before") + F.col("_place")).alias("line_no")
        return rejected.join(splits, ["_path", "_offset"]).select(
            *self._tags,
            "source_name",
            "file",
            line_no,
            "line_text",
            F.col("verdict").alias("reason"),
        )

    def _find(self) -> DataFrame:
        """Validate and aggregate each split: one row per rejected line, one for accepted lines and one for blanks."""
        validated = _add_read_order(self._lines).withColumn(
            "verdict", validate_lines_by_source(self._formats)
        )
        is_rejected = F.col("verdict").isin(*REJECT_REASONS)
        aggregated = validated.groupBy(
            *self._tags,
            "source_name",
            "_path",
            "_offset",
            "verdict",
            F.when(is_rejected, F.col("line_text")).alias("line_text"),
            F.when(is_rejected, F.col("_place")).alias("_rejected_at"),
        ).agg(F.count("*").alias("_lines"), F.min("_place").alias("_place"))
        return _add_file_and_position(aggregated.drop("_rejected_at"))

    def _count(self) -> dict[tuple, SourceStats]:
        is_accepted = F.col("verdict") == ACCEPTED
        is_rejected = F.col("verdict").isin(*REJECT_REASONS)
        data_line_count = F.col("_lines") - _is_first_line().cast("int")
        known_source_results = self._findings.filter(
            F.col("source_name").isin(*self._formats)
        )
        per_file = known_source_results.groupBy(
            F.struct("source_name", *self._tags).alias("source"), "file"
        ).agg(
            F.sum(F.when(is_accepted, data_line_count).otherwise(0)).alias("good"),
            F.sum(F.when(is_rejected, data_line_count).otherwise(0)).alias("bad"),
            F.bool_or(is_accepted & _is_first_line()).alias("header_passes"),
        )
        per_source = per_file.groupBy("source").agg(
            F.count("*"),
            F.sum("good"),
            F.sum("bad"),
            F.max_by("file", "bad"),
            F.max("bad"),
            F.bool_or("header_passes"),
        )
        return {
            tuple(key): SourceStats(*metrics) for key, *metrics in per_source.collect()
        }


def extract_headers(lines: DataFrame) -> DataFrame:
    """Return the ``header`` of each non-empty ``file``, along with any columns added by the caller."""
    extra_columns = [
        name for name in lines.columns if name not in ("_path", "_offset", "line_text")
    ]
    first_splits = _add_read_order(lines.filter(_is_first_split())).groupBy(
        *extra_columns, "_path"
    )
    return first_splits.agg(F.min_by("line_text", "_place").alias("header")).select(
        *extra_columns, _source_file_path(), "header"
    )


def _add_read_order(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_place", F.monotonically_increasing_id())


def _source_file_path() -> Column:
    return F.regexp_replace(
        "_path", rf"/{CHUNK_PARTITION_COLUMN}=\d+(/[^/]*)?$", ""
    ).alias("file")


def _chunk_start_line() -> Column:
    start_line = F.substring_index(
        F.substring_index("_path", f"/{CHUNK_PARTITION_COLUMN}=", -1), "/", 1
    )
    return F.coalesce(
        F.when(
            F.col("_path").contains(f"/{CHUNK_PARTITION_COLUMN}="),
            start_line.try_cast("bigint"),
        ),
        F.lit(1),
    )


def _is_first_split() -> Column:
    """Check whether a line is in the first split of its file, the only split that can contain a header."""
    return (F.col("_offset") == 0) & (_chunk_start_line() == 1)


def _add_file_and_position(df: DataFrame) -> DataFrame:
    """Add ``file`` and convert ``_place`` to a 1-based position within each split.

    The window is safe for any file size, because a split is at most ``spark.sql.files.maxPartitionBytes`` long.
    """
    split_start = F.min("_place").over(Window.partitionBy("_path", "_offset"))
    return df.withColumns(
        {"file": _source_file_path(), "_place": F.col("_place") - split_start + 1}
    )


def _is_first_line() -> Column:
    return (F.col("_place") == 1) & _is_first_split()


def csv_ingest(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    separator: str = ",",
    max_errors: int | None = DEFAULT_MAX_ERRORS,
) -> DataFrame:
    """Read delimited files, folders or globs into typed rows, dropping malformed lines.

    Raises ``ErrorBudgetExceeded`` if a file has more than ``max_errors`` malformed lines.
    """
    lines = prepend_literal_columns(read_lines(spark.read, path), source_name="extract")
    validation = LineValidation(lines, {"extract": LineFormat(schema, separator)})
    validation.tally("extract").enforce(max_errors)
    return validation.accepted_rows("extract")
