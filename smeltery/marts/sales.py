"""Sales marts: revenue, margin and delivery performance over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smeltery.functions.dates import month_of
from smeltery.functions.keys import normalize_key
from smeltery.functions.measures import total
from smeltery.incremental.changes import join_effective_product_version
from smeltery.operators.quantiles import add_cumulative_counts, percentile_from_counts
from smeltery.plans.layers import open_layers
from smeltery.runtime import materialize
from smeltery.sources.schemas import PRODUCTS, SALES


def monthly_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly revenue, orders and buyers, with year-to-date revenue and year-over-year growth."""
    sales = open_layers(spark, folder).silver(SALES).filter(F.isnotnull("sls_order_dt"))
    monthly_totals = sales.groupBy(month_of("sls_order_dt").alias("order_month")).agg(
        F.count_distinct(normalize_key("sls_ord_num")).alias("order_count"),
        F.count_distinct("sls_cust_id").alias("buyers"),
        total("sls_quantity").alias("units"),
        total("sls_sales").alias("revenue"),
    )
    year = F.year("order_month")
    ytd_window = Window.partitionBy(year).orderBy("order_month")
    prior_year_window = (
        Window.partitionBy(F.month("order_month")).orderBy(year).rangeBetween(-1, -1)
    )
    return monthly_totals.withColumns(
        {
            "revenue_to_date": F.sum("revenue").over(ytd_window),
            "prior_revenue": F.sum("revenue").over(prior_year_window),
        }
    ).withColumn("growth", F.try_divide("revenue", "prior_revenue") - 1)


def monthly_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Report gross margin by month and product line, using the product cost effective on each order date."""
    layers = open_layers(spark, folder)
    sales = layers.silver(SALES).select(
        "sls_prd_key", "sls_order_dt", "sls_sales", "sls_quantity"
    )
    valid_sales = sales.dropna(subset=["sls_sales", "sls_quantity"])
    revenue = F.sum("sls_sales")
    cost = F.sum(F.col("sls_quantity") * F.col("prd_cost"))
    return (
        join_effective_product_version(valid_sales, layers.silver(PRODUCTS))
        .filter(F.isnotnull("prd_start_dt"))
        .groupBy(month_of("sls_order_dt").alias("order_month"), "prd_line")
        .agg(
            F.count("*").alias("line_count"),
            revenue.alias("revenue"),
            cost.alias("total_cost"),
            (revenue - cost).alias("margin"),
            F.try_divide(revenue - cost, revenue).alias("margin_rate"),
            F.count_if(F.col("prd_cost") <= 0).alias("uncosted_lines"),
        )
    )


def shipping_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Report days to ship (mean, exact median and 95th percentile) and the late shipment rate by year and country."""
    facts = open_layers(spark, folder).sales_with(customer=["country"])
    shipments = facts.withColumns(
        {
            "order_year": F.year("order_date"),
            "days": F.datediff("shippin_date", "order_date"),
        }
    )
    group_cols = ["order_year", "country"]
    histogram = (
        shipments.filter((F.col("days") >= 0) & F.isnotnull("due_date"))
        .groupBy(*group_cols, "days")
        .agg(
            F.count("*").alias("count"),
            F.count_if(F.col("shippin_date") > F.col("due_date")).alias("late"),
        )
    )
    line_count = F.sum("count")
    return (
        add_cumulative_counts(materialize(histogram), group_cols, "days")
        .groupBy(*group_cols)
        .agg(
            line_count.alias("line_count"),
            (F.sum(F.col("days") * F.col("count")) / line_count).alias("mean_days"),
            percentile_from_counts("days", 50).alias("median_days"),
            percentile_from_counts("days", 95).alias("p95_days"),
            (F.sum("late") / line_count).alias("late_share"),
        )
    )
