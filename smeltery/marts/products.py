"""Product marts: category rollups, revenue rankings and lifetime sales metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.keys import normalize_key
from smeltery.functions.measures import total
from smeltery.operators.cleanse import drop_null_keys
from smeltery.operators.ordered import add_running_totals, top_n_per_group
from smeltery.plans.layers import PRODUCT_DIM_KEYS, open_layers
from smeltery.runtime import frees_scratch, small_tasks
from smeltery.sources.warehouse import Warehouse, full_refresh

# A product gets the first class whose threshold exceeds the cumulative revenue percentage of higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def _units_and_revenue() -> list[Column]:
    return [total("quantity").alias("units"), total("sales_amount").alias("revenue")]


def category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up sales from subcategory to grand total, with each row's share of total revenue.

    ``level`` distinguishes subtotal rows from rows whose category or subcategory is null in the data.
    """
    hierarchy = ["category", "subcategory"]
    measures = [F.count("*").alias("line_count"), *_units_and_revenue()]
    per_product = open_layers(spark, folder).totals_per(
        PRODUCT_DIM_KEYS, ["product_key", *hierarchy], measures
    )
    level = F.when(F.grouping("category") == 1, "total").when(
        F.grouping("subcategory") == 1, "category"
    )
    totals = per_product.rollup(*hierarchy).agg(
        level.otherwise("subcategory").alias("level"),
        *[total(name).alias(name) for name in ("line_count", "units", "revenue")],
        # Each product appears once in the hierarchy, so a distinct count is unnecessary.
        F.count("product_key").alias("products"),
    )
    revenue_share = F.try_divide(
        "revenue", per_product.agg(F.sum("revenue")).scalar()
    ).alias("revenue_share")
    return totals.select(
        "level", *hierarchy, "line_count", "units", "revenue", "products", revenue_share
    )


def top_products(spark: SparkSession, folder: str, top_n: int = 5) -> DataFrame:
    """Return the top N products by revenue for each category and year."""
    dim_cols = ["product_key", "product_number", "product_name"]
    yearly_totals = open_layers(spark, folder).totals_per(
        PRODUCT_DIM_KEYS,
        [*dim_cols, "category"],
        _units_and_revenue(),
        by=[F.year("order_date").alias("order_year")],
    )
    group_cols = ["order_year", "category"]
    valid_totals = drop_null_keys(yearly_totals, ["product_key", "order_year"])
    ranked = top_n_per_group(
        valid_totals, "place", group_cols, [F.desc("revenue"), "product_key"], top_n
    )
    return ranked.select(*group_cols, "place", *dim_cols, "revenue", "units")


@frees_scratch
def product_report(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write a gold mart with each product's lifetime orders, buyers, revenue, and first and last sale dates."""
    # Keep tasks small: the distinct counts hold nearly two aggregation entries per input row.
    with small_tasks(spark):
        lifetime_totals = open_layers(spark, folder).totals_per(
            PRODUCT_DIM_KEYS,
            ["product_key", "product_number", "product_name", "category"],
            [
                F.count_distinct(normalize_key("order_number")).alias("order_count"),
                F.count_distinct("customer_id").alias("buyers"),
                *_units_and_revenue(),
                F.min("order_date").alias("first_sale"),
                F.max("order_date").alias("last_sale"),
            ],
            from_other_side=["customer_id"],
            whole_dimension=True,
        )
    zero_filled = lifetime_totals.fillna(
        0, ["order_count", "buyers", "units", "revenue"]
    )
    report = zero_filled.withColumn("average_price", F.try_divide("revenue", "units"))
    return full_refresh(
        report, Warehouse(spark, target).table("gold", "product_report")
    )


def _abc_class() -> Column:
    preceding_revenue = (F.col("running_revenue") - F.col("revenue")).cast(
        "decimal(20, 0)"
    )
    total_revenue = F.col("all_revenue").cast("decimal(20, 0)")
    classes = [
        F.when(preceding_revenue * 100 < total_revenue * percent, name)
        for name, percent in ABC_THRESHOLDS.items()
    ]
    return F.coalesce(*classes, F.lit("C"))


def product_abc(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all current products by revenue (positive amounts only) and assign ABC classes by cumulative share."""
    revenue = F.sum(F.when(F.col("sales_amount") > 0, F.col("sales_amount"))).alias(
        "revenue"
    )
    products = open_layers(spark, folder).totals_per(
        PRODUCT_DIM_KEYS,
        ["product_key", "product_number"],
        [revenue],
        whole_dimension=True,
    )
    ranked = add_running_totals(
        products.fillna(0, "revenue"),
        keys=[],
        order=[F.desc("revenue"), "product_key"],
        running={"place": F.lit(1), "running_revenue": "revenue"},
        overall={"all_revenue": "revenue"},
    )
    return ranked.withColumn("abc_class", _abc_class()).drop("all_revenue")
