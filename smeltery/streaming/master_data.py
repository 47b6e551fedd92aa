"""Streaming upserts of customer records and product versions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from smeltery.incremental.merges import PRODUCT_HISTORY, history_rows
from smeltery.operators.cleanse import add_load_timestamp, drop_null_keys
from smeltery.plans.cleansing import clean_customers
from smeltery.plans.layers import DEFAULT_AS_OF, read_customer_records, open_layers
from smeltery.sources.schemas import (
    BRONZE_SCHEMAS,
    CLEANED_SCHEMAS,
    CUSTOMERS,
    PRODUCTS,
    SILVER_SCHEMAS,
    extend_schema,
)
from smeltery.sources.warehouse import Warehouse
from smeltery.streaming import sinks
from smeltery.streaming.changelog import ChangeLog
from smeltery.streaming.replay import replay_tables
from smeltery.streaming.sinks import AVAILABLE_NOW_TRIGGER, Trigger


def streamed_customers(warehouse: Warehouse) -> ChangeLog:
    """Return ``silver.streamed_customers``. Each row retains its raw record, because tie-breaking uses raw values."""
    schema = extend_schema(SILVER_SCHEMAS[CUSTOMERS], raw=BRONZE_SCHEMAS[CUSTOMERS])
    return ChangeLog(warehouse, "silver", "streamed_customers", schema, "cst_id")


def streamed_products(warehouse: Warehouse) -> ChangeLog:
    """Return ``silver.streamed_products``, the version history of every product."""
    return ChangeLog(
        warehouse, "silver", "streamed_products", PRODUCT_HISTORY, "raw_key"
    )


def start_customer_upsert(
    raw_records: DataFrame,
    customers: ChangeLog,
    as_of: datetime,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Upsert the latest record for each customer. Arrival order and duplicates do not affect the result."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = (
            customers.rows_before(batch_id, batch_df.select("cst_id"))
            .select("raw.*")
            .unionByName(batch_df)
        )
        customers.append(
            batch_id,
            add_load_timestamp(
                clean_customers(candidates_df.withColumn("raw", F.struct("*"))), as_of
            ),
        )

    return sinks.start_foreach_batch(
        drop_null_keys(raw_records, ["cst_id"]), customers.table, upsert_batch, trigger
    )


def start_product_history(
    raw_versions: DataFrame,
    history: ChangeLog,
    as_of: datetime,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Merge each incoming version into its product's history and recompute the validity periods."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = history.rows_before(batch_id, batch_df.select("prd_key")).select(
            "raw.*"
        )
        history.append(batch_id, history_rows(existing_df.unionByName(batch_df), as_of))

    return sinks.start_foreach_batch(raw_versions, history.table, merge_batch, trigger)


def stream_customer_upsert(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Replay all CRM records as a stream of upserts, and return the latest cleaned record for each customer."""
    customers = streamed_customers(Warehouse(spark, target))
    records = read_customer_records(folder, open_layers(spark, folder, up_to="bronze"))
    replay_tables(
        [records],
        customers.table,
        lambda stream: start_customer_upsert(stream, customers, as_of),
    )
    return customers.read().select(*CLEANED_SCHEMAS[CUSTOMERS].names)


def stream_product_history(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Replay the product versions as an out-of-order stream, and return the resulting history."""
    history = streamed_products(Warehouse(spark, target))
    versions = open_layers(spark, folder, up_to="bronze").bronze(PRODUCTS)
    replay_tables(
        [versions],
        history.table,
        lambda stream: start_product_history(stream, history, as_of),
    )
    return history.read().select(*CLEANED_SCHEMAS[PRODUCTS].names)
