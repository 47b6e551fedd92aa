"""Write-audit-publish: a delivery is either published atomically to all layers or blocked, leaving them unchanged."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.measures import total
from smeltery.plans.bronze import get_rejected_lines_table, stage_accepted_rows
from smeltery.plans.cleansing import to_silver
from smeltery.plans.gold import stage_star
from smeltery.plans.layers import DEFAULT_AS_OF, Layers
from smeltery.plans.publishing import commit_gold, get_gold_table
from smeltery.quality.deliveries import classify_headers
from smeltery.runtime import frees_scratch, create_literal_df, run_concurrently
from smeltery.sources.delimited import DEFAULT_MAX_ERRORS
from smeltery.sources.delivered import DeliveredFiles
from smeltery.sources.deliveries import Delivery, find_deliveries
from smeltery.sources.schemas import (
    BIGINT,
    BRONZE_SCHEMAS,
    DATE,
    FACT_SALES,
    INBOX_LINES,
    TEXT,
    columns,
)
from smeltery.sources.warehouse import Table, Version, Warehouse

log = logging.getLogger(__name__)

PUBLISHED = "published"

DECISIONS_SCHEMA = columns(
    delivery_date=DATE,
    outcome=TEXT,
    source_name=TEXT,
    visible_delivery=DATE,
    fact_rows=BIGINT,
    revenue=BIGINT,
)


class DeliveryBlockedError(RuntimeError):
    """Raised when the latest delivery is blocked, leaving the warehouse stale."""


@dataclass(frozen=True)
class QualityThresholds:
    """Data quality thresholds. Volumes are percentages of the last published delivery's accepted line counts."""

    least_volume: float = 75
    most_volume: float = 150
    most_unmatched: float = 20
    max_errors: int = DEFAULT_MAX_ERRORS


class GateDecision(NamedTuple):
    """The quality gate outcome for a delivery and the resulting published state."""

    delivery_date: date
    outcome: str
    source_name: str | None
    visible_delivery: date | None
    fact_rows: int
    revenue: int


class _FactMetrics(NamedTuple):
    rows: int = 0
    revenue: int = 0
    without_product: int = 0


def get_decisions_table(warehouse: Warehouse) -> Table:
    """Return the audit table with one row per evaluated delivery."""
    return warehouse.table("audit", "delivery_decisions")


class _QualityGate:
    """Evaluates inspected deliveries sequentially, committing its state with each decision."""

    def __init__(
        self,
        warehouse: Warehouse,
        files: DeliveredFiles,
        as_of: datetime,
        thresholds: QualityThresholds,
    ):
        self._warehouse = warehouse
        self._delivered = files
        self._as_of = as_of
        self._limits = thresholds
        self._audit = get_decisions_table(warehouse)
        self._fact = get_gold_table(warehouse, FACT_SALES)
        invalid_headers_df = classify_headers(files.headers()).filter(
            ~F.col("harmless")
        )
        self._bad_headers, self._visible, self._inspection = run_concurrently(
            warehouse.spark,
            lambda: set(
                map(
                    tuple,
                    invalid_headers_df.select("source_name", "delivery_date")
                    .distinct()
                    .collect(),
                )
            ),
            lambda: self._figures(self._fact.version()),
            lambda: files.inspection,
        )

    def decide(self, delivery_date: date) -> GateDecision:
        if failure := self._file_fault(delivery_date):
            return self._hold(delivery_date, *failure)
        upstream_versions, gold_versions = self._build(delivery_date)
        metrics = self._figures(gold_versions[FACT_SALES])
        if 100 * metrics.without_product > self._limits.most_unmatched * metrics.rows:
            return self._hold(delivery_date, "integrity", None)

        decision = GateDecision(
            delivery_date, PUBLISHED, None, delivery_date, metrics.rows, metrics.revenue
        )
        volumes = {
            source: self._inspection.tally(source, delivery_date).accepted
            for source in BRONZE_SCHEMAS
        }
        quarantine = get_rejected_lines_table(self._warehouse)
        rejected_df = self._delivered.rejected_lines().filter(
            F.col("delivery_date") == delivery_date
        )
        audit_versions = {
            quarantine: quarantine.stage_partitions(
                rejected_df, "delivery_date", emptied=[delivery_date]
            ),
            self._audit: self._stage_decision(
                decision, {"visible": delivery_date.isoformat(), "volumes": volumes}
            ),
        }
        commit_gold(
            self._warehouse,
            gold_versions,
            together_with=upstream_versions | audit_versions,
        )
        self._visible = metrics
        return decision

    def _file_fault(self, delivery_date: date) -> tuple[str, str] | None:
        """Return the first failed file-level check and the first source that fails it, or None if all pass."""
        thresholds = self._limits
        baseline = self._audit.notes().get("volumes", {})

        def has_volume_anomaly(source: str) -> bool:
            scaled_count = 100 * self._inspection.tally(source, delivery_date).accepted
            return (
                not thresholds.least_volume * baseline[source]
                <= scaled_count
                <= thresholds.most_volume * baseline[source]
            )

        checks = {
            "absent": lambda source: not self._inspection.tally(
                source, delivery_date
            ).files,
            "header": lambda source: (source, delivery_date) in self._bad_headers,
            "rejects": lambda source: self._inspection.tally(
                source, delivery_date
            ).worst_file_rejected
            > thresholds.max_errors,
            "volume": lambda source: source in baseline and has_volume_anomaly(source),
        }
        return next(
            (
                (reason, source)
                for reason, fails in checks.items()
                for source in BRONZE_SCHEMAS
                if fails(source)
            ),
            None,
        )

    def _build(
        self, delivery_date: date
    ) -> tuple[dict[Table, Version], dict[str, Version]]:
        """Stage the bronze, silver and gold tables from a single delivery."""
        staged_versions: dict[Table, Version] = {}

        def read_staged(layer: str, source: str) -> DataFrame:
            table = self._warehouse.table(layer, source)
            return table.read(staged_versions[table])

        def stage_source(source: str) -> None:
            bronze, silver = (
                self._warehouse.table(layer, source) for layer in ("bronze", "silver")
            )
            staged_versions[bronze] = stage_accepted_rows(
                bronze, self._delivered, source, delivery_date
            )
            staged_versions[silver] = silver.stage(
                to_silver(source, read_staged("bronze", source), self._as_of)
            )

        spark = self._warehouse.spark
        run_concurrently(
            spark, *[partial(stage_source, source) for source in BRONZE_SCHEMAS]
        )
        layers = Layers(
            spark,
            self._as_of,
            partial(read_staged, "bronze"),
            partial(read_staged, "silver"),
        )
        return staged_versions, stage_star(self._warehouse, layers)

    def _figures(self, fact_version: Version | None) -> _FactMetrics:
        if fact_version is None:
            return _FactMetrics()
        agg_exprs = (
            F.count("*"),
            total("sales_amount"),
            F.count_if(F.isnull("product_key")),
        )
        return _FactMetrics(*self._fact.read(fact_version).agg(*agg_exprs).first())

    def _hold(
        self, delivery_date: date, outcome: str, source: str | None
    ) -> GateDecision:
        published_date = self._audit.notes().get("visible")
        decision = GateDecision(
            delivery_date,
            outcome,
            source,
            published_date and date.fromisoformat(published_date),
            *self._visible[:2],
        )
        self._audit.commit(self._stage_decision(decision, {}))
        log.error(
            "The delivery of %s is held back: %s%s",
            delivery_date,
            outcome,
            f" in {source}" if source else "",
        )
        return decision

    def _stage_decision(self, decision: GateDecision, metadata: Mapping) -> Version:
        decision_df = create_literal_df(
            self._warehouse.spark, [decision], DECISIONS_SCHEMA
        )
        return self._audit.stage_partitions(
            decision_df, "delivery_date", notes=metadata
        )


def run_quality_gate(
    warehouse: Warehouse,
    deliveries: Sequence[Delivery],
    as_of: datetime,
    thresholds: QualityThresholds = QualityThresholds(),
) -> list[GateDecision]:
    """Evaluate deliveries newer than the last evaluated one, in date order, and return the new decisions."""
    audit_table = get_decisions_table(warehouse)
    audit_table.declare(DECISIONS_SCHEMA, "delivery_date")
    watermark = max(
        map(date.fromisoformat, audit_table.current().folders), default=None
    )
    pending = [
        delivery
        for delivery in deliveries
        if watermark is None or delivery.delivery_date > watermark
    ]
    if not pending:
        return []
    gate = _QualityGate(
        warehouse, DeliveredFiles(warehouse.spark, pending), as_of, thresholds
    )
    return [
        gate.decide(delivery_date)
        for delivery_date in sorted(delivery.delivery_date for delivery in pending)
    ]


@frees_scratch
def delivery_gate(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    least_volume: float = QualityThresholds.least_volume,
    most_volume: float = QualityThresholds.most_volume,
    most_unmatched: float = QualityThresholds.most_unmatched,
    strict: bool = False,
) -> DataFrame:
    """Validate each new delivery, then publish it to all layers or block it, and return the full decision history.

    A delivery is blocked by the first failed check: an ``absent`` source, an incompatible ``header``, too many
    ``rejects`` in a file, a source's ``volume`` outside the thresholds relative to the last published delivery, or
    referential ``integrity`` (more than ``most_unmatched`` percent of sales have no matching product). Blocked
    deliveries are logged. With ``strict``, ``DeliveryBlockedError`` is raised if the latest delivery is blocked.
    """
    warehouse = Warehouse(spark, target)
    deliveries = find_deliveries(spark, folder, archive=INBOX_LINES)
    run_quality_gate(
        warehouse,
        deliveries,
        as_of,
        QualityThresholds(least_volume, most_volume, most_unmatched),
    )
    decisions_df = get_decisions_table(warehouse).read()
    if (
        strict
        and (latest := decisions_df.orderBy(F.desc("delivery_date")).first())
        and latest.outcome != PUBLISHED
    ):
        raise DeliveryBlockedError(
            f"The delivery of {latest.delivery_date} is held back: {latest.outcome}"
        )
    return decisions_df
