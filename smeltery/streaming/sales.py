"""Structured Streaming jobs for sales order lines."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from smeltery.functions import faults
from smeltery.functions.dates import month_of, parse_int_date
from smeltery.functions.measures import total
from smeltery.operators.checks import any_of
from smeltery.plans.cleansing import clean_sales, to_silver
from smeltery.plans.dimensional import fact_rows
from smeltery.plans.gold import STREAMED, publish_dimension
from smeltery.plans.layers import DEFAULT_AS_OF, open_layers
from smeltery.plans.publishing import (
    DIMENSIONS,
    register_star,
    get_gold_table,
    read_star,
)
from smeltery.quality.assertions import (
    LATER_DATES,
    ORDER_DATE,
    BRONZE_WHITESPACE_CHECK_COLUMNS,
)
from smeltery.runtime import frees_scratch, run_concurrently
from smeltery.sources.schemas import (
    FACT_SCHEMA,
    FACT_SALES,
    LOAD_TIME_COLUMN,
    SALES,
    SALES_DATE_COLUMNS,
    SALES_MEASURE_COLUMNS,
)
from smeltery.sources.warehouse import Table, Warehouse
from smeltery.streaming import sinks
from smeltery.streaming.replay import replay_tables
from smeltery.streaming.sinks import AVAILABLE_NOW_TRIGGER, Trigger


def start_silver_sales(
    raw_df: DataFrame,
    table: Table,
    as_of: datetime,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Clean incoming sales rows and append them to the table. The query is stateless and needs no shuffle."""
    return sinks.start_append_sink(to_silver(SALES, raw_df, as_of), table, trigger)


def start_sales_deduplication(
    raw_df: DataFrame, table: Table, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Append only the first occurrence of each row. Duplicates may arrive at any time, so state is never evicted.

    On a stream, ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation combines
    them before the shuffle. ``current_timestamp`` is fixed per micro-batch, so a row is new if its earliest and
    latest timestamps are equal.
    """
    grouped = raw_df.withColumn("seen_at", F.current_timestamp()).groupBy(
        *raw_df.columns
    )
    flagged_df = grouped.agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
    deduplicated_df = sinks.with_settings(
        flagged_df.filter("is_new").drop("is_new"), sinks.ROCKSDB_STATE_CONF
    )
    return sinks.start_append_sink(
        deduplicated_df, table, trigger, output_mode="update"
    )


def start_fact_sales(
    raw_df: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Append incoming sales to the fact table, using keys from the dimension versions at the stream's first start."""
    fact_table = get_gold_table(warehouse, FACT_SALES)
    dimension_versions = {
        name: get_gold_table(warehouse, name).current().number for name in DIMENSIONS
    }
    sinks.declare_batched_table(
        fact_table, FACT_SCHEMA, dimension_versions | {STREAMED: True}
    )
    register_star(warehouse)
    star = read_star(warehouse)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sinks.append_batch(
            fact_table,
            fact_rows(batch_df, star.dim_products, star.dim_customers),
            batch_id,
        )

    return sinks.start_foreach_batch(
        clean_sales(raw_df), fact_table, write_batch, trigger
    )


def compute_daily_totals(raw_df: DataFrame) -> DataFrame:
    """Aggregate raw sales by cleaned order date. Accepts a batch or streaming DataFrame."""
    return (
        clean_sales(raw_df)
        .groupBy(F.col("sls_order_dt").alias("order_date"))
        .agg(
            F.count("*").alias("line_count"),
            total("sls_quantity").alias("units"),
            total("sls_sales").alias("revenue"),
            F.count_if(F.col("sls_ship_dt") > F.col("sls_due_dt")).alias(
                "late_shipments"
            ),
        )
    )


def count_monthly_check_failures(raw_df: DataFrame) -> DataFrame:
    """Count raw sales rows that fail each quality check, by order month. Accepts a batch or streaming DataFrame."""
    checks = {
        "bad_spaces": any_of(
            [faults.is_padded(name) for name in BRONZE_WHITESPACE_CHECK_COLUMNS[SALES]]
        ),
        "bad_dates": any_of(
            [
                faults.classify_int_date_error(name).isNotNull()
                for name in SALES_DATE_COLUMNS
            ]
        ),
        "bad_sequence": faults.is_after_any(ORDER_DATE, LATER_DATES),
        "bad_measures": faults.has_inconsistent_measures(*SALES_MEASURE_COLUMNS),
    }
    return (
        raw_df.withColumns(checks)
        .groupBy(month_of(parse_int_date(ORDER_DATE)).alias("order_month"))
        .agg(
            F.count("*").alias("line_count"),
            *[F.count_if(name).alias(name) for name in checks],
            F.count_if(any_of([F.col(name) for name in checks])).alias("bad_lines"),
        )
    )


def _load_raw_sales(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [open_layers(spark, folder, up_to="bronze").bronze(SALES)]


def stream_silver_sales(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Replay sales as a stream, clean them into the silver table, and return the stored rows."""
    table = Warehouse(spark, target).table("silver", SALES)
    replay_tables(
        _load_raw_sales(spark, folder),
        table,
        lambda df: start_silver_sales(df, table, as_of),
    )
    return table.read().drop(LOAD_TIME_COLUMN, sinks.BATCH_ID_COLUMN)


def stream_distinct_sales(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Replay sales as a stream, deduplicate them, and return the stored rows."""
    table = Warehouse(spark, target).table("bronze", "distinct_sales")
    replay_tables(
        _load_raw_sales(spark, folder),
        table,
        lambda df: start_sales_deduplication(df, table),
    )
    return table.read().drop(sinks.BATCH_ID_COLUMN)


@frees_scratch
def stream_fact_sales(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish both dimensions, replay sales as a stream into the fact table, and return the stored rows."""
    warehouse = Warehouse(spark, target)
    layers = open_layers(spark, folder, as_of)
    fact_table = get_gold_table(warehouse, FACT_SALES)
    if not fact_table.exists():
        run_concurrently(
            spark, lambda: layers.dim_customers, lambda: layers.dim_products
        )
        for name in DIMENSIONS:
            publish_dimension(warehouse, name, layers)
    replay_tables(
        [layers.bronze(SALES)], fact_table, lambda df: start_fact_sales(df, warehouse)
    )
    return read_star(warehouse).fact_sales


def stream_daily_sales(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Replay sales as a stream, maintain daily totals, and return the stored totals."""
    table = Warehouse(spark, target).table("gold", "daily_sales")
    replay_tables(
        _load_raw_sales(spark, folder),
        table,
        lambda df: sinks.start_aggregate_sink(compute_daily_totals(df), table),
    )
    return table.read()


def stream_quality_counts(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Replay raw sales as a stream, run the quality checks, and return the stored monthly failure counts."""
    table = Warehouse(spark, target).table("audit", "sales_faults_by_month")
    replay_tables(
        _load_raw_sales(spark, folder),
        table,
        lambda df: sinks.start_aggregate_sink(count_monthly_check_failures(df), table),
    )
    return table.read()
