"""Predicting product lines that are missing from the source data."""

from datetime import date
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.codes import UNKNOWN
from smeltery.functions.keys import normalize_key
from smeltery.functions.measures import total
from smeltery.operators.joins import balanced_join
from smeltery.plans.layers import open_layers
from smeltery.runtime import materialize

TEST_START_DATE = date(2023, 1, 1)


def _extract_terms() -> Column:
    """Return the distinct tokens of the product name plus a category term, so every product has at least one term."""
    tokens = F.regexp_extract_all(
        F.lower(F.coalesce("product_name", F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    return F.array_append(
        F.array_distinct(tokens),
        F.concat_ws(":", F.lit("category"), normalize_key("category_id")),
    )


def predict_product_lines(products: DataFrame, is_training: Column) -> DataFrame:
    """Add ``predicted_line`` using a naive Bayes classifier trained on the rows where ``is_training`` is true.

    Term counts stay in a DataFrame that is joined to the products' terms, so there is no limit on vocabulary size.
    """
    class_counts = dict(
        sorted(products.filter(is_training).groupBy("product_line").count().collect())
    )
    if not class_counts:
        return products.withColumn("predicted_line", F.lit(None).cast("string"))
    terms = products.withColumn("term", F.explode(_extract_terms()))
    count_cols = {line: f"uses_{i}" for i, line in enumerate(class_counts)}
    count_exprs = [
        F.count_if(F.col("product_line") == line).alias(name)
        for line, name in count_cols.items()
    ]
    term_counts = materialize(
        terms.filter(is_training).groupBy("term").agg(*count_exprs)
    )
    smoothed_totals = term_counts.agg(
        *[F.sum(F.col(name) + 1).alias(name) for name in count_cols.values()]
    ).first()

    def score_class(line: str) -> Column:
        log_likelihood = total(
            F.log((F.col(count_cols[line]) + 1) / smoothed_totals[count_cols[line]])
        )
        return F.struct(
            (log_likelihood + log(class_counts[line])).alias("score"),
            F.lit(line).alias("line"),
        )

    joined = balanced_join(
        terms.select("product_key", "term"),
        term_counts,
        ["term"],
        "left",
        right_is_unique=True,
    )
    predicted_line = F.array_max(F.array(*map(score_class, class_counts)))[
        "line"
    ].alias("predicted_line")
    return products.join(
        joined.groupBy("product_key").agg(predicted_line), "product_key"
    )


def product_line_model(
    spark: SparkSession, folder: str, tested_from: date = TEST_START_DATE
) -> DataFrame:
    """Predict product lines from names and categories. Products starting on or after ``tested_from`` are held out."""
    split = (
        F.when(F.col("product_line") == UNKNOWN, "unknown")
        .when(F.col("start_date") >= tested_from, "test")
        .otherwise("train")
    )
    products = open_layers(spark, folder).dim_products.withColumn("role", split)
    predictions = predict_product_lines(products, F.col("role") == "train")
    return predictions.select("product_key", "product_line", "role", "predicted_line")
