"""Forecasting daily orders per product line."""

from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.codes import UNKNOWN
from smeltery.functions.keys import normalize_key
from smeltery.models.features import (
    assemble_feature_vector,
    one_hot_encode,
    one_hot_encode_weekday,
)
from smeltery.operators.cleanse import drop_null_keys
from smeltery.plans.cleansing import PRODUCT_LINES
from smeltery.plans.layers import open_layers
from smeltery.runtime import materialize

TRAIN_START_DATE = date(2021, 1, 1)
FORECAST_START_DATE = date(2024, 10, 1)
FORECAST_END_DATE = date(2024, 12, 31)


def daily_orders(
    facts: DataFrame, trained_from: date, forecast_from: date, forecast_to: date
) -> DataFrame:
    """Count distinct orders per day, zero-filling gaps, for each product line with an order in the training period."""
    daily_counts = materialize(
        drop_null_keys(facts, ["product_line", "order_number"])
        .filter(F.col("order_date").between(trained_from, forecast_to))
        .groupBy("product_line", "order_date")
        .agg(F.count_distinct(normalize_key("order_number")).alias("actual_orders"))
    )
    product_lines = (
        daily_counts.filter(F.col("order_date") < forecast_from)
        .select("product_line")
        .distinct()
    )
    date_spine = product_lines.withColumn(
        "order_date", F.explode(F.sequence(F.lit(trained_from), F.lit(forecast_to)))
    )
    return date_spine.join(daily_counts, ["product_line", "order_date"], "left").fillna(
        0, "actual_orders"
    )


def _build_features(forecast_from: date) -> Column:
    year_offset = F.datediff("order_date", F.lit(forecast_from)) / 365.25
    week_of_year = F.least(F.floor((F.dayofyear("order_date") - 1) / 7), F.lit(51))
    return assemble_feature_vector(
        [year_offset, year_offset * year_offset],
        one_hot_encode(F.col("product_line"), [*PRODUCT_LINES.values(), UNKNOWN]),
        one_hot_encode_weekday("order_date"),
        one_hot_encode(week_of_year, range(52)),
    )


def forecast_orders(daily_counts: DataFrame, forecast_from: date) -> DataFrame:
    """Train on the days before ``forecast_from`` and return the remaining days with a ``forecast_orders`` column.

    A single Poisson regression fits an intercept per product line. Trend, weekday and seasonal effects are pooled,
    so low-volume lines benefit from the data of high-volume ones.
    """
    is_training = F.col("order_date") < forecast_from
    if daily_counts.isEmpty():
        return daily_counts.withColumn("forecast_orders", F.lit(0.0))
    features = _build_features(forecast_from)
    training_df = daily_counts.filter(is_training)
    regression = GeneralizedLinearRegression(
        family="poisson",
        labelCol="actual_orders",
        predictionCol="forecast_orders",
        regParam=1e-3,
        tol=1e-3,
    )
    model = regression.fit(training_df.select("*", features))
    return model.transform(
        daily_counts.filter(~is_training).select("*", features)
    ).drop("features")


def order_forecast(
    spark: SparkSession,
    folder: str,
    trained_from: date = TRAIN_START_DATE,
    forecast_from: date = FORECAST_START_DATE,
    forecast_to: date = FORECAST_END_DATE,
) -> DataFrame:
    """Return forecast and actual daily orders per product line for a holdout period."""
    facts = open_layers(spark, folder).sales_with(
        customer=None, product=["product_line"]
    )
    return forecast_orders(
        materialize(daily_orders(facts, trained_from, forecast_from, forecast_to)),
        forecast_from,
    )
