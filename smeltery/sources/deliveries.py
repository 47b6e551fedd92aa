"""Deliveries of extract files, which reach the warehouse in one of three layouts.

* A landing folder holds any number of deliveries, as ``delivery_date=<yyyy-MM-dd>/source_name=<table>/<any files>``.
* An export folder holds a single delivery, with table ``<system>_<name>`` in the file ``source_<system>/<name>.csv``.
* A line archive is a table with one row per delivered line, from which the files can be reconstructed.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smeltery.functions.measures import integer_divide
from smeltery.operators.cleanse import prepend_literal_columns
from smeltery.runtime import new_scratch_path
from smeltery.sources import files
from smeltery.sources.delimited import CHUNK_PARTITION_COLUMN, read_lines
from smeltery.sources.formats import LineFormat
from smeltery.sources.raw import has_raw_table, read_raw
from smeltery.sources.schemas import BRONZE_SCHEMAS, EXTRACT_LINES

FORMATS = {table: LineFormat(schema) for table, schema in BRONZE_SCHEMAS.items()}

FILE_KEY_COLUMNS = ("delivery_date", "source_name", "file_no")

# An archived file with more lines than this is written in chunks, so that no single task writes the whole file.
LINES_PER_CHUNK = 1_000_000


@dataclass(frozen=True)
class Delivery:
    """One full extract, with a file or folder path for each source table it covers."""

    delivery_date: date
    paths: Mapping[str, str]

    def has_files(self, spark: SparkSession, table: str) -> bool:
        """Check whether at least one file, even an empty one, was delivered for a table."""
        return table in self.paths and files.has_data_files(spark, self.paths[table])

    def lines(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the lines delivered for a table, with the table name in ``source_name``."""
        return prepend_literal_columns(
            read_lines(spark.read, self.paths[table]), source_name=table
        )


def _list_partition_folders(
    spark: SparkSession, folder: str, column: str
) -> dict[str, str]:
    prefix = f"{column}="
    names = files.list_folder(spark, folder)
    return {
        name.removeprefix(prefix): f"{folder}/{name}"
        for name in names
        if name.startswith(prefix)
    }


def list_landed_deliveries(spark: SparkSession, landing: str) -> list[Delivery]:
    """List the deliveries in a landing folder, oldest first."""
    return [
        Delivery(
            date.fromisoformat(day),
            _list_partition_folders(spark, folder, "source_name"),
        )
        for day, folder in _list_partition_folders(
            spark, landing, "delivery_date"
        ).items()
    ]


def get_export_delivery(
    spark: SparkSession, folder: str, delivery_date: date
) -> Delivery:
    """Build a ``Delivery`` from an export folder, matching file names case-insensitively."""
    paths = {
        f"{system.removeprefix('source_')}_{name.lower().removesuffix('.csv')}": f"{folder}/{system}/{name}"
        for system in files.list_folder(spark, folder)
        if system.startswith("source_")
        for name in files.list_folder(spark, f"{folder}/{system}")
    }
    return Delivery(
        delivery_date,
        {table: path for table, path in paths.items() if table in BRONZE_SCHEMAS},
    )


def find_deliveries(
    spark: SparkSession,
    folder: str,
    table: str | None = None,
    archive: str = EXTRACT_LINES,
) -> list[Delivery]:
    """List the deliveries in a folder with any of the three layouts, oldest first.

    An export is treated as delivered today. For a line archive, only ``table`` is reconstructed if it is given.
    """
    if has_raw_table(spark, folder, archive):
        lines = read_raw(spark, folder, archive)
        landing = new_scratch_path(spark, "landing")
        lay_out_files(
            lines if table is None else lines.filter(F.col("source_name") == table),
            landing,
        )
        return list_landed_deliveries(spark, landing)
    if not files.exists(spark, folder):
        raise FileNotFoundError(folder)
    export = get_export_delivery(spark, folder, date.today())
    return [export] if export.paths else list_landed_deliveries(spark, folder)


def add_path_partition_columns(lines: DataFrame) -> DataFrame:
    """Add ``delivery_date`` and ``source_name``, parsed from each line's path in the landing folder."""

    def extract_partition_value(column: str) -> Column:
        return F.substring_index(F.substring_index("_path", f"/{column}=", -1), "/", 1)

    return lines.withColumns(
        {
            "delivery_date": extract_partition_value("delivery_date").try_cast("date"),
            "source_name": extract_partition_value("source_name"),
        }
    )


def lay_out_files(
    archived_lines: DataFrame,
    landing: str,
    outer_folders: Sequence[str] = (),
    lines_per_piece: int = LINES_PER_CHUNK,
) -> None:
    """Reconstruct the delivered text files from archived lines and write them to a new landing folder.

    ``outer_folders`` lists extra columns, constant within a file, to use as the top-level partition columns.
    """
    partition_columns = [*outer_folders, *FILE_KEY_COLUMNS, CHUNK_PARTITION_COLUMN]
    line_no = F.col("line_no")
    text = F.col("line_text")
    chunk_index = integer_divide(
        F.greatest(line_no, F.lit(1)) - 1, F.lit(lines_per_piece)
    )
    chunked = archived_lines.withColumns(
        {
            CHUNK_PARTITION_COLUMN: chunk_index * lines_per_piece + 1,
            "_is_data": line_no != 1,
        }
    )
    row_number = F.row_number().over(
        Window.partitionBy(*partition_columns).orderBy("_is_data", line_no)
    )
    # Insert a blank header if the archive has none, so that the first data line is not skipped on read.
    blank_header = F.when(
        (row_number == 1) & (F.col(CHUNK_PARTITION_COLUMN) == 1) & F.col("_is_data"),
        "\n",
    )
    # Use a CRLF line ending for text that ends in CR, so that the trailing CR is preserved on read.
    extra_cr = F.when(text.endswith("\r"), "\r")
    (
        chunked.withColumn("line_text", F.concat_ws("", blank_header, text, extra_cr))
        .sortWithinPartitions(*partition_columns, "_is_data", line_no)
        .select(*partition_columns, "line_text")
        .write.partitionBy(*partition_columns)
        .text(landing)
    )
