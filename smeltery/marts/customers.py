"""Customer marts: sales metrics by customer, cohort, period and demographic group."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smeltery.functions.dates import month_of
from smeltery.functions.keys import normalize_key
from smeltery.functions.measures import total
from smeltery.operators.cleanse import drop_null_keys
from smeltery.operators.quantiles import add_rank_scores
from smeltery.operators.sketches import distinct_sketches, merged_distinct_count
from smeltery.plans.layers import CUSTOMER_DIM_KEYS, DEFAULT_AS_OF, open_layers
from smeltery.runtime import frees_scratch, materialize, small_tasks
from smeltery.sources.schemas import SALES
from smeltery.sources.warehouse import Warehouse, full_refresh


def demographic_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue and buyers for every combination of country, gender and marital status, with subtotals.

    ``totalled`` is the grouping ID, a bitmask of the rolled-up columns: 4 for country, 2 for gender, 1 for marital status.
    """
    group_cols = ["country", "gender", "marital_status"]
    # Pre-aggregate by customer so the cube expands customer rows instead of sales lines.
    measures = [F.count("*").alias("lines"), F.sum("sales_amount").alias("amount")]
    per_customer = open_layers(spark, folder).totals_per(
        CUSTOMER_DIM_KEYS, ["customer_id", *group_cols], measures
    )
    cube = per_customer.cube(*group_cols).agg(
        F.grouping_id().cast("int").alias("totalled"),
        total("lines").alias("line_count"),
        F.count_distinct("customer_id").alias("buyers"),
        total("amount").alias("revenue"),
    )
    return cube.select("totalled", *group_cols, "line_count", "buyers", "revenue")


@frees_scratch
def customer_report(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write a gold mart with each customer's lifetime orders, revenue, and first and last order dates."""
    dim_cols = ["customer_key", "customer_id", "country"]
    measure_cols = ["order_count", "products", "units", "revenue"]
    # Two distinct counts in one aggregation would triple the rows. Run separately, each holds at most one entry per row.
    with small_tasks(spark):
        lifetime_totals = open_layers(spark, folder, as_of).totals_per(
            CUSTOMER_DIM_KEYS,
            dim_cols,
            [
                F.count_distinct("product_key").alias("products"),
                F.sum("quantity").alias("units"),
                F.sum("sales_amount").alias("revenue"),
            ],
            from_other_side=["product_key"],
            whole_dimension=True,
            unjoined=[
                F.count_distinct(normalize_key("order_number")).alias("order_count"),
                F.min("order_date").alias("first_order"),
                F.max("order_date").alias("last_order"),
            ],
        )
    zero_filled = lifetime_totals.select(
        *dim_cols, *measure_cols, "first_order", "last_order"
    ).fillna(0, measure_cols)
    report = zero_filled.withColumn(
        "average_order", F.try_divide("revenue", "order_count")
    )
    return full_refresh(
        report, Warehouse(spark, target).table("gold", "customer_report")
    )


def _customer_months(spark: SparkSession, folder: str) -> DataFrame:
    sales = open_layers(spark, folder).silver(SALES)
    valid_sales = drop_null_keys(sales, ["sls_cust_id", "sls_order_dt"])
    return valid_sales.select(
        "sls_cust_id", month_of("sls_order_dt").alias("order_month")
    )


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    # Both windows have one row per month in each partition, so even a catch-all account causes no skew.
    active_months = _customer_months(spark, folder).distinct()
    cohorts = active_months.withColumn(
        "cohort_month", F.min("order_month").over(Window.partitionBy("sls_cust_id"))
    )
    months_since = (
        F.months_between("order_month", "cohort_month")
        .cast("int")
        .alias("months_since")
    )
    return (
        cohorts.groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def rollup_buyers_by_period(monthly_sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches to month, quarter, year and grand total, without rescanning sales."""
    map_args = [
        arg
        for level in ("month", "quarter", "year")
        for arg in (F.lit(level), F.trunc("order_month", level))
    ]
    periods = F.explode(F.create_map(*map_args, F.lit("all"), F.lit(None))).alias(
        "level", "period_start"
    )
    return (
        monthly_sketches.select("*", periods)
        .groupBy("level", "period_start")
        .agg(
            F.sum("row_count").alias("line_count"),
            merged_distinct_count("sketch").alias("buyers"),
        )
    )


def approx_period_buyers(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write a distinct-count sketch of each month's buyers, and merge them to estimate distinct buyers per period."""
    sketches = distinct_sketches(
        _customer_months(spark, folder), ["order_month"], "sls_cust_id"
    )
    return rollup_buyers_by_period(
        full_refresh(sketches, Warehouse(spark, target).table("gold", "monthly_buyers"))
    )


def compute_rfm_metrics(sales: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each buyer's recency, frequency and monetary value from sales with a positive amount before ``as_of``."""
    as_of_date = F.lit(as_of.date())
    is_eligible = (
        F.isnotnull("sls_cust_id")
        & (F.col("sls_sales") > 0)
        & (F.col("sls_order_dt") < as_of_date)
    )
    return (
        sales.filter(is_eligible)
        .groupBy(F.col("sls_cust_id").alias("customer_id"))
        .agg(
            F.datediff(as_of_date, F.max("sls_order_dt")).alias("recency_days"),
            F.count_distinct(normalize_key("sls_ord_num")).alias("frequency"),
            F.sum("sls_sales").alias("monetary"),
        )
    )


def rfm_scores(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value (RFM); 5 is best."""
    rfm_metrics = materialize(
        compute_rfm_metrics(open_layers(spark, folder).silver(SALES), as_of)
    )
    return add_rank_scores(
        rfm_metrics,
        levels=5,
        r_score=-F.col("recency_days"),
        f_score=F.col("frequency"),
        m_score=F.col("monetary"),
    )
