"""Year-over-year revenue bridge (price-volume analysis)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smeltery.functions.measures import total, integer_divide
from smeltery.plans.layers import PRODUCT_DIM_KEYS, open_layers

# Wide enough for any 64-bit integer, so multiplying two values is exact.
_EXACT_DECIMAL_TYPE = "decimal(19, 0)"


def _with_prior_year(yearly_totals: DataFrame) -> DataFrame:
    """Return current and prior-year ``units`` and ``revenue`` per product and year, null for years without sales."""
    exploded = yearly_totals.withColumn("years_on", F.explode(F.lit([0, 1])))
    year = (F.col("order_year") + F.col("years_on")).alias("order_year")
    return exploded.groupBy(year, "category", "product_key").agg(
        *[
            F.max(F.when(F.col("years_on") == year_offset, F.col(name))).alias(
                prefix + name
            )
            for year_offset, prefix in enumerate(["", "prior_"])
            for name in ("units", "revenue")
        ]
    )


def revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each category's year-over-year revenue change into new products, lost products, volume and price.

    The volume effect is a product's change in units times its prior-year average price, truncated to whole currency
    units. The price effect is the remainder. Only sales with a product, a date, an amount and a positive quantity are
    included. A year is reported only if both it and the prior year have such sales.
    """
    year = F.when(
        F.isnotnull("sales_amount") & (F.col("quantity") > 0), F.year("order_date")
    ).alias("order_year")
    measures = [
        F.sum("quantity").alias("units"),
        F.sum("sales_amount").alias("revenue"),
    ]
    yearly_totals = open_layers(spark, folder).totals_per(
        PRODUCT_DIM_KEYS, ["product_key", "category"], measures, by=[year]
    )

    units, revenue, prior_units, prior_revenue = map(
        F.col, ("units", "revenue", "prior_units", "prior_revenue")
    )
    volume_effect = integer_divide(
        (units - prior_units).cast(_EXACT_DECIMAL_TYPE)
        * prior_revenue.cast(_EXACT_DECIMAL_TYPE),
        prior_units,
    )
    bridges = (
        _with_prior_year(yearly_totals.dropna(subset=["product_key", "order_year"]))
        .groupBy("order_year", "category")
        .agg(
            F.sum(prior_revenue).alias("prior_revenue"),
            total(F.when(prior_units.isNull(), revenue)).alias("new_revenue"),
            total(F.when(units.isNull(), prior_revenue)).alias("lost_revenue"),
            total(volume_effect).alias("volume_effect"),
            total(revenue - prior_revenue - volume_effect).alias("price_effect"),
            F.sum(revenue).alias("revenue"),
        )
    )
    year_window = Window.partitionBy("order_year")
    min_category_count = F.least(
        F.count(prior_revenue).over(year_window), F.count(revenue).over(year_window)
    )
    reported = (
        bridges.withColumn("is_reported", min_category_count > 0)
        .filter("is_reported")
        .drop("is_reported")
    )
    return reported.fillna(0, ["prior_revenue", "revenue"])
