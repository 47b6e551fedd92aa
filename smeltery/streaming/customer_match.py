"""Join streams of CRM customers, ERP demographics and ERP locations, regardless of arrival order.

A stream-stream join cannot retract an unmatched row or a superseded record. Instead, the records from all sources are
stored as state keyed by customer number, and each batch recomputes the join for the customer numbers it affects.
All tables are change logs, so a batch writes only the rows for its own customer IDs and numbers.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from smeltery.operators.cleanse import (
    drop_null_keys,
    prepend_literal_columns,
    union_all,
)
from smeltery.operators.joins import balanced_join
from smeltery.plans.cleansing import (
    clean_table,
    get_latest_customer_records,
    standardize_customers,
)
from smeltery.plans.dimensional import customer_rows
from smeltery.plans.layers import DEFAULT_AS_OF, open_layers
from smeltery.runtime import materialize, run_concurrently
from smeltery.sources.schemas import (
    BRONZE_SCHEMAS,
    CUSTOMERS,
    DATE,
    DEMOGRAPHICS,
    GOLD_CUSTOMER_SCHEMA,
    LOCATIONS,
    TEXT,
    extend_schema,
)
from smeltery.sources.warehouse import Warehouse
from smeltery.streaming import sinks
from smeltery.streaming.changelog import ChangeLog
from smeltery.streaming.replay import replay_tables
from smeltery.streaming.sinks import AVAILABLE_NOW_TRIGGER, Trigger

ERP_SOURCES = (DEMOGRAPHICS, LOCATIONS)

# Join state: one row per latest CRM record and per cleaned ERP row, with the customer number as the join key.
EVIDENCE_SCHEMA = extend_schema(
    BRONZE_SCHEMAS[CUSTOMERS],
    cid=TEXT,
    bdate=DATE,
    gen=TEXT,
    cntry=TEXT,
    source_name=TEXT,
    number=TEXT,
)

# Source name for an existing CRM record that a batch may supersede. Its customer number must be reprocessed.
CHALLENGED = "challenged"


def _filter_by_source(df: DataFrame, source: str) -> DataFrame:
    return df.filter(F.col("source_name") == source).select(
        *BRONZE_SCHEMAS[source].names
    )


class CustomerMatcher:
    """Incrementally maintains each customer's joined CRM and ERP rows in ``combined``."""

    def __init__(self, warehouse: Warehouse, as_of: datetime):
        self._spark = warehouse.spark
        self._as_of = as_of
        self._newest = ChangeLog(
            warehouse,
            "silver",
            "newest_crm_records",
            BRONZE_SCHEMAS[CUSTOMERS],
            "cst_id",
        )
        self._evidence = ChangeLog(
            warehouse, "silver", "customer_evidence", EVIDENCE_SCHEMA, "number"
        )
        self.combined = ChangeLog(
            warehouse,
            "gold",
            "current_customers",
            GOLD_CUSTOMER_SCHEMA,
            "customer_number",
        )

    def start(
        self,
        customers: DataFrame,
        demographics: DataFrame,
        locations: DataFrame,
        trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    ) -> StreamingQuery:
        """Read the three raw streams in one query, so that they share one checkpoint."""
        sources = {
            CUSTOMERS: customers,
            DEMOGRAPHICS: demographics,
            LOCATIONS: locations,
        }
        stream_df = union_all(
            (
                prepend_literal_columns(df, source_name=name)
                for name, df in sources.items()
            ),
            fill_missing=True,
        )
        return sinks.start_foreach_batch(
            stream_df, self.combined.table, self._apply, trigger
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_crm = drop_null_keys(
            _filter_by_source(batch_df, CUSTOMERS), ["cst_id"]
        )
        existing_crm = self._newest.rows_before(batch_id, incoming_crm.select("cst_id"))
        source_dfs = {
            CHALLENGED: existing_crm,
            CUSTOMERS: get_latest_customer_records(
                existing_crm.unionByName(incoming_crm)
            ),
            **{
                name: clean_table(name, _filter_by_source(batch_df, name), self._as_of)
                for name in ERP_SOURCES
            },
        }
        tagged_df = union_all(
            (
                prepend_literal_columns(df, source_name=name)
                for name, df in source_dfs.items()
            ),
            fill_missing=True,
        )
        changes = materialize(
            tagged_df.withColumn("number", F.coalesce("cst_key", "cid"))
        )
        is_existing_crm = F.col("source_name") == CHALLENGED
        latest_crm = _filter_by_source(changes, CUSTOMERS)
        invalidated_keys = changes.filter(is_existing_crm).select("number")

        previous_state = self._evidence.rows_before(batch_id, changes.select("number"))
        retained_state = balanced_join(
            previous_state, latest_crm.select("cst_id"), ["cst_id"], "anti"
        )
        updated_state = materialize(
            retained_state.unionByName(changes.filter(~is_existing_crm))
        )
        crm_df = standardize_customers(_filter_by_source(updated_state, CUSTOMERS))
        erp_dfs = [_filter_by_source(updated_state, name) for name in ERP_SOURCES]
        run_concurrently(
            self._spark,
            lambda: self._newest.append(batch_id, latest_crm),
            lambda: self._evidence.append(
                batch_id, updated_state, cleared=invalidated_keys
            ),
            lambda: self.combined.append(
                batch_id, customer_rows(crm_df, *erp_dfs), cleared=invalidated_keys
            ),
        )


def stream_customer_match(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Replay CRM customers, ERP demographics and ERP locations as streams, and return the joined rows."""
    layers = open_layers(spark, folder, up_to="bronze")
    matcher = CustomerMatcher(Warehouse(spark, target), as_of)
    replay_tables(
        [layers.bronze(name) for name in (CUSTOMERS, *ERP_SOURCES)],
        matcher.combined.table,
        matcher.start,
    )
    return matcher.combined.read()
