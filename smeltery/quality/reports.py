"""Data quality reports: one row per assertion with its violation count. Violations never raise an exception."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from smeltery.operators import checks
from smeltery.operators.cleanse import prepend_literal_columns, union_all
from smeltery.plans.layers import DEFAULT_AS_OF, Layers, open_layers
from smeltery.quality.assertions import bronze_rules, gold_rules, silver_rules
from smeltery.runtime import frees_scratch, run_concurrently
from smeltery.sources.warehouse import Warehouse, full_refresh

RULES_BY_LAYER = {"bronze": bronze_rules, "silver": silver_rules, "gold": gold_rules}


def store_report(warehouse: Warehouse, layers: Layers, layer: str) -> DataFrame:
    """Run one layer's assertions, write the report to ``audit.quality_<layer>`` and return it."""
    report = checks.quality_report(RULES_BY_LAYER[layer](layers))
    return full_refresh(
        prepend_literal_columns(report, layer=layer),
        warehouse.table("audit", f"quality_{layer}"),
    )


@frees_scratch
def quality_report_bronze(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Run the 25 assertions on the raw tables."""
    return store_report(
        Warehouse(spark, target), open_layers(spark, folder, as_of), "bronze"
    )


@frees_scratch
def quality_report_silver(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Run the 18 assertions on the cleaned tables, to report the violations that remain after cleansing."""
    return store_report(
        Warehouse(spark, target), open_layers(spark, folder, as_of), "silver"
    )


@frees_scratch
def quality_report_gold(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Run the three assertions on the star schema."""
    return store_report(Warehouse(spark, target), open_layers(spark, folder), "gold")


@frees_scratch
def quality_report(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Run all 46 assertions on the three layers."""
    warehouse = Warehouse(spark, target)
    layers = open_layers(spark, folder, as_of)
    return union_all(
        run_concurrently(
            spark,
            *[
                partial(store_report, warehouse, layers, layer)
                for layer in RULES_BY_LAYER
            ],
        )
    )
