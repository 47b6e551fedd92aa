"""Predicting the probability that an order ships after its due date."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.keys import normalize_key
from smeltery.models.features import assemble_feature_vector, one_hot_encode
from smeltery.operators.cleanse import drop_null_keys
from smeltery.plans.layers import open_layers
from smeltery.runtime import materialize
from smeltery.sources.schemas import SALES, SALES_DATE_COLUMNS

SCORING_START_DATE = date(2024, 1, 1)

# Pseudocount added to each label for every feature combination, which keeps the coefficients finite.
SMOOTHING = 0.001


def aggregate_orders(sales: DataFrame) -> DataFrame:
    """Aggregate sales lines with no missing dates into orders, with the label and the features known at order time."""
    valid_lines = drop_null_keys(sales, ["sls_ord_num", *SALES_DATE_COLUMNS])
    order_date = F.min("sls_order_dt")
    due_date = F.min("sls_due_dt")
    return valid_lines.groupBy(normalize_key("sls_ord_num").alias("order_number")).agg(
        order_date.alias("order_date"),
        (F.max("sls_ship_dt") > due_date).alias("is_late"),
        F.datediff(due_date, order_date).alias("promised_days"),
        F.count("*").alias("lines"),
        F.weekday(order_date).alias("weekday"),
        F.month(order_date).alias("month"),
    )


def _build_features() -> Column:
    """Build the feature vector. Promised days and line count are log-scaled, not clipped, to dampen outliers."""
    days = F.col("promised_days")
    log_lines = F.log("lines")
    log_lead_time, log_overdue = (
        F.log1p(F.greatest(duration, F.lit(0))) for duration in (days, -days)
    )
    return assemble_feature_vector(
        [
            log_lead_time,
            1 / (1 + log_lead_time),
            log_overdue,
            (days < 0).cast("int"),
            log_lines,
            log_lines * log_lines,
        ],
        one_hot_encode(F.col("weekday"), range(1, 7)),
        one_hot_encode(F.col("month"), range(2, 13)),
    )


def predict_late_probabilities(
    training_df: DataFrame, scoring_df: DataFrame
) -> DataFrame:
    """Fit a logistic regression on ``training_df`` and add ``late_probability`` to ``scoring_df``.

    Orders are pre-aggregated, so the solver iterates over one weighted row per feature combination
    and label. If the training set is empty, the probability defaults to 0.5.
    """
    label_counts = materialize(
        training_df.groupBy("promised_days", "lines", "weekday", "month")
        .agg(
            F.array(F.count_if(~F.col("is_late")), F.count_if("is_late")).alias(
                "outcomes"
            )
        )
        .select("*", F.posexplode("outcomes").alias("label", "orders"))
    )
    if label_counts.isEmpty():
        return scoring_df.withColumn("late_probability", F.lit(0.5))
    examples = label_counts.select(
        _build_features(), "label", (F.col("orders") + SMOOTHING).alias("weight")
    )
    model = LogisticRegression(
        weightCol="weight", regParam=1e-4, maxIter=50, tol=1e-4
    ).fit(examples)
    predictions = model.transform(scoring_df.select("*", _build_features()))
    return predictions.select(
        *scoring_df.columns, vector_to_array("probability")[1].alias("late_probability")
    )


def late_shipment_model(
    spark: SparkSession, folder: str, scored_from: date = SCORING_START_DATE
) -> DataFrame:
    """Train on orders placed before ``scored_from`` and predict the late shipment probability of the rest."""
    orders = materialize(aggregate_orders(open_layers(spark, folder).silver(SALES)))
    is_training = F.col("order_date") < scored_from
    predictions = predict_late_probabilities(
        orders.filter(is_training), orders.filter(~is_training)
    )
    return predictions.select(
        "order_number", "order_date", "is_late", "late_probability"
    )
