"""Bronze layer loads: each file delivery is a full refresh of the six raw tables."""

import logging
import time
from collections import defaultdict
from collections.abc import Collection, Sequence
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.operators.cleanse import union_all
from smeltery.operators.profile import column_profile
from smeltery.plans.loads import (
    LayerLoad,
    LoadReport,
    TableLoad,
    read_audit,
    record_loads,
    timed,
)
from smeltery.runtime import frees_scratch, create_literal_df, run_concurrently
from smeltery.sources.delimited import DEFAULT_MAX_ERRORS
from smeltery.sources.delivered import DeliveredFiles
from smeltery.sources.deliveries import Delivery, find_deliveries
from smeltery.sources.schemas import BRONZE_SCHEMAS, REJECTED_LINES_SCHEMA
from smeltery.sources.warehouse import Table, Version, Warehouse

log = logging.getLogger(__name__)


def get_rejected_lines_table(warehouse: Warehouse) -> Table:
    """Return the quarantine table for lines rejected by bronze loads, partitioned by delivery date."""
    return warehouse.table("quarantine", "bronze_lines")


def stage_accepted_rows(
    table: Table, files: DeliveredFiles, source: str, delivery_date: date
) -> Version:
    """Stage a source's accepted rows from one delivery, recording the delivery date in the version metadata."""
    return table.stage(
        files.rows_of(source, delivery_date),
        notes={"delivery_date": delivery_date.isoformat()},
    )


class _DeliveryLoad:
    """Bronze load for one delivery. The constructor validates the tables; ``run`` overwrites those that passed.

    ``shared_files`` holds validation results for the delivery. If it is None, each table is validated separately.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        delivery: Delivery,
        shared_files: DeliveredFiles | None,
        max_errors: int,
    ):
        self._day = delivery.delivery_date
        self._max_errors = max_errors
        self._load = LayerLoad(warehouse, "bronze", BRONZE_SCHEMAS, self._day)
        self.report = self._load.report
        self.files = {
            name: shared_files or DeliveredFiles(warehouse.spark, [delivery], [name])
            for name in BRONZE_SCHEMAS
        }
        with timed(self.report):
            self._load.validate(self._check)

    def run(self, superseded: Collection[str] = ()) -> set[str]:
        """Load the valid tables that are not ``superseded`` and return the names of those loaded."""

        def stage_table(table: Table, table_load: TableLoad) -> Version | None:
            if table_load.table_name in superseded:
                return None
            table_load.rows_written = table_load.rows_read - table_load.rows_rejected
            return stage_accepted_rows(
                table,
                self.files[table_load.table_name],
                table_load.table_name,
                self._day,
            )

        self._load.run(stage_table, unwritten="superseded")
        return {
            table_load.table_name
            for table_load in self.report.tables
            if table_load.status == "loaded"
        }

    def _check(self, table_load: TableLoad) -> None:
        name = table_load.table_name
        if not self.files[name].has(name, self._day):
            raise FileNotFoundError(
                f"The delivery of {self._day} has no file for {name}"
            )
        counts = self.files[name].inspection.tally(name, self._day)
        table_load.rows_read, table_load.rows_rejected = (
            counts.accepted + counts.rejected,
            counts.rejected,
        )
        counts.enforce(self._max_errors)


def _try_validate_deliveries(
    spark: SparkSession, deliveries: Sequence[Delivery]
) -> DeliveredFiles | None:
    """Validate all files in one pass. Return None on a read error, since it cannot be attributed to one table."""
    files = DeliveredFiles(spark, deliveries)
    try:
        return files if files.inspection else None
    except (PySparkException, Py4JJavaError):
        log.warning("A delivered file is unreadable; reading table by table")
        return None


def _get_rejected_lines(
    spark: SparkSession, loads: Sequence[_DeliveryLoad]
) -> DataFrame:
    """Return the rejected lines for all tables that were not skipped."""
    keys_by_files = defaultdict(list)
    for load in loads:
        for table_load in load.report.tables:
            if table_load.rows_rejected:
                keys_by_files[load.files[table_load.table_name]].append(
                    f"{load.report.delivery_date} {table_load.table_name}"
                )
    load_key = F.concat_ws(" ", "delivery_date", "source_name")
    rejected_dfs = [
        files.rejected_lines().filter(load_key.isin(keys))
        for files, keys in keys_by_files.items()
    ]
    return (
        union_all(rejected_dfs)
        if rejected_dfs
        else create_literal_df(spark, [], REJECTED_LINES_SCHEMA)
    )


def load_deliveries(
    warehouse: Warehouse,
    deliveries: Sequence[Delivery],
    max_errors: int = DEFAULT_MAX_ERRORS,
    every_load: bool = False,
) -> list[LoadReport]:
    """Load each bronze table from its latest valid delivery and return one load report per delivery.

    A table fails if a delivery has no file for it, or if one of its files has more than ``max_errors`` rejected
    lines. That delivery's remaining tables are then skipped. All deliveries are validated, audited and have their
    rejected lines quarantined. Unless ``every_load`` is set, an older one is written only where no newer one loaded.
    """
    spark = warehouse.spark
    start_time = time.monotonic()
    if not deliveries:
        for name, schema in BRONZE_SCHEMAS.items():
            if not warehouse.table("bronze", name).exists():
                warehouse.table("bronze", name).declare(schema)
        return []
    shared_files = _try_validate_deliveries(spark, deliveries)
    validation_ms = int((time.monotonic() - start_time) * 1000)
    loads = [
        _DeliveryLoad(warehouse, delivery, shared_files, max_errors)
        for delivery in deliveries
    ]
    rejected_df = _get_rejected_lines(spark, loads)
    delivery_dates = [delivery.delivery_date for delivery in deliveries]

    def run_loads() -> None:
        loaded_tables: set[str] = set()
        for load in loads if every_load else reversed(loads):
            loaded_tables |= load.run(superseded=() if every_load else loaded_tables)
            load.report.duration_ms += validation_ms // len(loads)
        record_loads(warehouse, [load.report for load in loads])

    quarantine = get_rejected_lines_table(warehouse)
    run_concurrently(
        spark,
        run_loads,
        lambda: quarantine.replace_partitions(
            rejected_df, "delivery_date", emptied=delivery_dates
        ),
    )
    return [load.report for load in loads]


def get_loaded_delivery_dates(warehouse: Warehouse) -> dict[str, date | None]:
    """Return the date of the delivery currently loaded in each bronze table."""
    iso_dates = {
        name: warehouse.table("bronze", name).notes().get("delivery_date")
        for name in BRONZE_SCHEMAS
    }
    return {
        name: date.fromisoformat(iso_date) if iso_date else None
        for name, iso_date in iso_dates.items()
    }


def drop_superseded_deliveries(
    warehouse: Warehouse, deliveries: Sequence[Delivery]
) -> list[Delivery]:
    """Filter out deliveries older than the oldest one currently loaded in bronze."""
    min_loaded_date = min(
        loaded_date or date.min
        for loaded_date in get_loaded_delivery_dates(warehouse).values()
    )
    return [
        delivery for delivery in deliveries if delivery.delivery_date >= min_loaded_date
    ]


def describe_bronze(warehouse: Warehouse) -> DataFrame:
    """Profile each bronze column: its loaded delivery date and its row, null and distinct counts."""
    loaded_dates = get_loaded_delivery_dates(warehouse).items()
    loaded_dates_df = create_literal_df(
        warehouse.spark, loaded_dates, "table_name string, held_delivery date"
    )
    return (
        column_profile(
            {name: warehouse.table("bronze", name).read() for name in BRONZE_SCHEMAS}
        )
        .join(loaded_dates_df, "table_name")
        .select(
            "table_name",
            "column_name",
            "held_delivery",
            "row_count",
            "null_count",
            "distinct_count",
        )
    )


@frees_scratch
def load_bronze(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    max_errors: int = DEFAULT_MAX_ERRORS,
    strict: bool = False,
) -> DataFrame:
    """Reload each of the six raw tables from its latest valid delivery and return their column profiles.

    Every failed load is logged and audited with its error. With ``strict``, a failure in the latest delivery
    also raises ``LoadError``, since bronze is then stale.
    """
    warehouse = Warehouse(spark, target)
    reports = load_deliveries(warehouse, find_deliveries(spark, folder), max_errors)
    if strict and reports:
        reports[-1].raise_if_failed()
    return describe_bronze(warehouse)


@frees_scratch
def load_audit(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Reload the six raw tables from every delivery and return the audit rows for those loads.

    The stored rows also record each delivery's total duration as ``run_duration_ms``. This includes an equal share of
    the time spent in the validation pass over all deliveries.
    """
    warehouse = Warehouse(spark, target)
    run_ids = [
        report.run_id
        for report in load_deliveries(
            warehouse, find_deliveries(spark, folder), every_load=True
        )
    ]
    return (
        read_audit(warehouse)
        .filter(F.col("run_id").isin(run_ids))
        .drop("run_id", "run_started_utc", "run_duration_ms")
    )
