"""Customer segmentation using k-means on RFM metrics."""

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.marts.customers import compute_rfm_metrics
from smeltery.models.features import assemble_feature_vector
from smeltery.plans.layers import DEFAULT_AS_OF, open_layers
from smeltery.runtime import materialize
from smeltery.sources.schemas import SALES

MEASURES = ("recency_days", "frequency", "monetary")


def segment_buyers(buyers: DataFrame, segments: int, seed: int = 0) -> DataFrame:
    """Add a k-means ``segment`` column. The measures are long-tailed, so they are log-transformed and standardised."""
    if buyers.isEmpty():
        return buyers.withColumn("segment", F.lit(0))
    features = buyers.select(
        "*", assemble_feature_vector([F.log1p(name) for name in MEASURES])
    )
    scaled = (
        StandardScaler(inputCol="features", outputCol="point", withMean=True)
        .fit(features)
        .transform(features)
    )
    # The default block solver fails when there are fewer distinct points than segments.
    k_means = KMeans(
        featuresCol="point",
        predictionCol="segment",
        k=segments,
        seed=seed,
        maxIter=40,
        tol=0.01,
        solver="row",
    )
    return k_means.fit(scaled).transform(scaled).select(*buyers.columns, "segment")


def customer_segments(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF, segments: int = 5
) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value (RFM)."""
    return segment_buyers(
        materialize(
            compute_rfm_metrics(open_layers(spark, folder).silver(SALES), as_of)
        ),
        segments,
    )
