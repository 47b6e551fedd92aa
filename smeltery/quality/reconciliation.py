"""Reconciliation between source systems and between layers."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.codes import coalesce_known_values, standardize_values
from smeltery.functions.dates import format_int_date, month_of, truncate_to_date
from smeltery.functions.measures import total
from smeltery.operators.checks import reconcile_sources
from smeltery.operators.cleanse import prepend_literal_columns, union_all
from smeltery.operators.joins import Lookup, lookup_join
from smeltery.plans.cleansing import COUNTRY_SPELLINGS, clean_sales, clean_table
from smeltery.plans.layers import (
    CUSTOMER_DIM_KEYS,
    DEFAULT_AS_OF,
    PRODUCT_DIM_KEYS,
    open_layers,
)
from smeltery.sources.schemas import (
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SALES_DATE_COLUMNS,
    SALES_MEASURE_COLUMNS,
)

# The columns whose values the silver rules may change.
CLEANSED_COLUMNS = {
    CUSTOMERS: ("cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"),
    PRODUCTS: ("prd_cost", "prd_line", "prd_end_dt"),
    SALES: (*SALES_DATE_COLUMNS, *SALES_MEASURE_COLUMNS),
    DEMOGRAPHICS: ("cid", "bdate", "gen"),
    LOCATIONS: ("cid", "cntry"),
}


def reconcile_gender(spark: SparkSession, folder: str) -> DataFrame:
    """List every combination of CRM and ERP gender with its resolved value."""
    layers = open_layers(spark, folder)
    # Only distinct combinations matter, so duplicates can be dropped before the join.
    crm = layers.silver(CUSTOMERS).select("cst_key", "cst_gndr")
    erp = layers.silver(DEMOGRAPHICS).select("cid", "gen").distinct()
    joined = lookup_join(crm, Lookup(erp, "cst_key", "cid"))
    return reconcile_sources(
        joined,
        ["cst_gndr", "gen"],
        coalesce_known_values(["cst_gndr", "gen"]).alias("new_gen"),
    )


def reconcile_countries(spark: SparkSession, folder: str) -> DataFrame:
    """List every raw ERP country value with its standardised name in silver."""
    locations = open_layers(spark, folder).bronze(LOCATIONS)
    return reconcile_sources(
        locations,
        ["cntry"],
        standardize_values("cntry", COUNTRY_SPELLINGS).alias("country"),
    )


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile monthly sales lines and amounts across the three layers, to show the effect of cleansing and joins.

    For a warehouse, each layer is read as stored, so merged orders or a stale layer also appear as differences.
    """
    layers = open_layers(spark, folder)
    cleaned_sales = clean_sales(
        layers.bronze(SALES).withColumn("raw_amount", F.col("sls_sales"))
    )
    bronze_totals = cleaned_sales.groupBy(
        month_of("sls_order_dt").alias("order_month")
    ).agg(
        F.count("*").alias("source_lines"),
        F.sum("raw_amount").alias("bronze_amount"),
        F.count_if(~F.equal_null("raw_amount", "sls_sales")).alias("repaired_lines"),
    )
    silver_by_month = layers.silver(SALES).groupBy(
        month_of("sls_order_dt").alias("order_month")
    )
    silver_totals = silver_by_month.agg(F.sum("sls_sales").alias("silver_amount"))
    sales = layers.sales_with(counted=[CUSTOMER_DIM_KEYS, PRODUCT_DIM_KEYS])
    fanout = F.greatest(CUSTOMER_DIM_KEYS.matches, F.lit(1)) * F.greatest(
        PRODUCT_DIM_KEYS.matches, F.lit(1)
    )
    amount = fanout * F.col("sales_amount")
    is_unmatched = F.least(CUSTOMER_DIM_KEYS.matches, PRODUCT_DIM_KEYS.matches) == 0
    gold_totals = sales.groupBy(month_of("order_date").alias("order_month")).agg(
        F.sum(fanout).alias("gold_lines"),
        F.sum(amount).alias("gold_amount"),
        F.sum(F.when(is_unmatched, amount)).alias("unmatched_amount"),
    )
    metric_columns = [
        "source_lines",
        "bronze_amount",
        "silver_amount",
        "repaired_lines",
        *gold_totals.columns[1:],
    ]
    totals_by_month = union_all(
        [bronze_totals, silver_totals, gold_totals], fill_missing=True
    ).groupBy("order_month")
    return totals_by_month.agg(*[total(name).alias(name) for name in metric_columns])


def _count_column_changes(name: str) -> Column:
    """Compare a cleaned column with its original in the ``raw`` struct and count the values by type of change."""
    before, after = F.col("raw")[name], F.col(name)
    if name in SALES_DATE_COLUMNS:
        after = format_int_date(after)
    elif name == "prd_end_dt":
        before = truncate_to_date(before)
    is_filled = before.isNull() & after.isNotNull()
    is_nullified = before.isNotNull() & after.isNull()
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count_if(before.eqNullSafe(after)).alias("unchanged"),
        F.count_if(is_filled).alias("filled"),
        F.count_if(is_nullified).alias("blanked"),
        F.count_if(before != after).alias("rewritten"),
    )


def cleansing_impact(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count, per column, the values that the silver rules leave unchanged, fill, set to null or rewrite."""
    layers = open_layers(spark, folder, as_of)

    def count_table_changes(table: str) -> DataFrame:
        cleaned = clean_table(
            table, layers.bronze(table).withColumn("raw", F.struct("*")), as_of
        )
        counts = cleaned.agg(
            F.array(*map(_count_column_changes, CLEANSED_COLUMNS[table])).alias(
                "counts"
            )
        )
        return prepend_literal_columns(
            counts.select(F.inline("counts")), table_name=table
        )

    return union_all(map(count_table_changes, CLEANSED_COLUMNS))
