"""File-level checks on deliveries, which catch problems that line-level validation cannot.

The input is a landing folder, an export folder or a line archive. For an archive, pre-load checks read
``inbox_lines``, the deliveries not yet validated, if the folder contains that table.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smeltery.runtime import create_literal_df, materialize
from smeltery.sources.delivered import open_deliveries
from smeltery.sources.deliveries import FORMATS
from smeltery.sources.formats import ACCEPTED, validate_lines_by_source
from smeltery.sources.schemas import BRONZE_SCHEMAS, EXTRACT_LINES, INBOX_LINES

# A full extract is probably truncated or duplicated if its row count changes by more than this fraction between deliveries.
VOLUME_TOLERANCE = 0.2

ARCHIVE_PRECEDENCE = (INBOX_LINES, EXTRACT_LINES)


def _expected_header() -> Column:
    headers = [
        F.lit(text)
        for table, schema in BRONZE_SCHEMAS.items()
        for text in (table, ",".join(schema.names))
    ]
    return F.try_element_at(F.create_map(*headers), "source_name")


def _normalize_header(column: str) -> Column:
    """Lowercase a header and remove spaces, quotes and any byte order mark, none of which affect its meaning."""
    return F.lower(F.translate(column, ' "\ufeff', ""))


def classify_headers(headers: DataFrame) -> DataFrame:
    """Compare each ``header`` with the schema for its ``source_name``, adding ``status`` and a ``harmless`` flag."""
    actual = F.split(_normalize_header("header"), ",")
    expected = F.split(_expected_header(), ",")
    status = (
        F.when(F.isnull("header") | (_normalize_header("header") == ""), "missing")
        .when(actual == expected, "matches")
        .when(F.sort_array(actual) == F.sort_array(expected), "reordered")
        .otherwise("different")
    )
    return headers.withColumn("status", status).withColumn(
        "harmless", F.col("status") == "matches"
    )


def check_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Compare every file's header with the declared columns, since fields are mapped by position only.

    ``status`` is ``matches``, ``reordered``, ``different`` or ``missing``, and only the first is ``harmless``. Swapped
    string columns load without any rejected lines, so only this check detects them.
    """
    return classify_headers(
        open_deliveries(spark, folder, archives=ARCHIVE_PRECEDENCE).headers()
    )


def delivery_volumes(
    spark: SparkSession, folder: str, tolerance: float = VOLUME_TOLERANCE
) -> DataFrame:
    """Compare each source's accepted row count with its previous delivery, before a full reload overwrites the data.

    Every delivery has a row for each of the six sources. A missing source has zero counts and is flagged
    ``suspicious``, and the next delivery is compared with the last one that included it.
    """
    deliveries = open_deliveries(spark, folder, archives=ARCHIVE_PRECEDENCE)
    join_keys = ["delivery_date", "source_name"]
    expected_df = create_literal_df(
        spark,
        product(deliveries.dates, BRONZE_SCHEMAS),
        "delivery_date date, source_name string",
    )
    preceding_window = (
        Window.partitionBy("source_name")
        .orderBy("delivery_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_missing = F.col("files") == 0
    volumes = (
        expected_df.join(deliveries.volumes(), join_keys, "left")
        .fillna(0, ["files", "rows_accepted"])
        .withColumn(
            "rows_before",
            F.last(F.when(~is_missing, F.col("rows_accepted")), ignorenulls=True).over(
                preceding_window
            ),
        )
    )
    row_count_change = F.col("rows_accepted") - F.col("rows_before")
    is_suspicious = is_missing | F.coalesce(
        F.abs(row_count_change) > F.col("rows_before") * tolerance, F.lit(False)
    )
    return volumes.withColumns(
        {
            "growth": F.try_divide(row_count_change, "rows_before"),
            "suspicious": is_suspicious,
        }
    )


def triage_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Classify rejected lines by whether they can be repaired, can be dropped or must be resent by the source.

    ``remedy`` is ``drop_repeated_header``, ``replace_semicolons``, ``trim_trailing_comma`` or ``resend``. A
    repairable line includes a ``mended_text`` that passes validation.
    """
    rejected_df = materialize(
        open_deliveries(spark, folder).rejected_lines()
    ).withColumnRenamed("line_text", "original")
    has_commas = F.col("original").contains(",")
    candidate_text = F.when(
        has_commas, F.regexp_replace("original", r",\z", "")
    ).otherwise(F.translate("original", ";", ","))
    revalidated_df = rejected_df.withColumn("line_text", candidate_text).withColumn(
        "mended", validate_lines_by_source(FORMATS) == ACCEPTED
    )
    remedy = (
        F.when(
            _normalize_header("original") == _expected_header(), "drop_repeated_header"
        )
        .when(~F.col("mended"), "resend")
        .when(has_commas, "trim_trailing_comma")
        .otherwise("replace_semicolons")
    )
    repaired_text = F.when(F.col("mended"), F.col("line_text"))
    return revalidated_df.select(
        *rejected_df.drop("original").columns,
        remedy.alias("remedy"),
        repaired_text.alias("mended_text")
    )
