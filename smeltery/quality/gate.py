"""Validation of silver sales lines: valid lines are accepted and the rest are quarantined with their reasons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions import faults
from smeltery.operators.joins import flag_unmatched
from smeltery.operators.sampling import sample_per_group
from smeltery.plans.layers import Layers, open_layers
from smeltery.quality.assertions import (
    LATER_DATES,
    ORDER_DATE,
    build_customer_lookup,
    build_product_lookup,
)
from smeltery.runtime import frees_scratch
from smeltery.sources.schemas import CLEANED_SCHEMAS, SALES, SALES_MEASURE_COLUMNS
from smeltery.sources.warehouse import Warehouse, concurrent_partition_writers

SAMPLE_SIZE = 50


def add_violation_reasons(layers: Layers) -> DataFrame:
    """Return silver sales lines with their failed checks as comma-separated ``reasons``, empty for valid lines."""
    columns = CLEANED_SCHEMAS[SALES].names
    sales = layers.silver(SALES).select(*columns)
    sales = flag_unmatched(sales, "no_product", build_product_lookup(layers))
    sales = flag_unmatched(sales, "no_customer", build_customer_lookup(layers))
    violation_conditions = {
        "spaces": faults.is_padded("sls_ord_num") | faults.is_padded("sls_prd_key"),
        "product": F.col("no_product"),
        "customer": F.col("no_customer"),
        "sequence": faults.is_after_any(ORDER_DATE, LATER_DATES),
        "measures": faults.has_inconsistent_measures(*SALES_MEASURE_COLUMNS),
    }
    reasons = F.concat_ws(
        ",",
        *[
            F.when(condition, reason)
            for reason, condition in violation_conditions.items()
        ]
    )
    return sales.select(*columns, reasons.alias("reasons"))


@frees_scratch
def sales_quarantine(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Overwrite the accepted and quarantined sales tables in one pass, and return the quarantined lines."""
    warehouse = Warehouse(spark, target)
    accepted = warehouse.table("silver", "accepted_sales")
    quarantine = warehouse.table("quarantine", "sales_quarantine")
    sales = add_violation_reasons(open_layers(spark, folder))
    status = F.when(F.col("reasons") == "", "passed").otherwise("held")
    with concurrent_partition_writers(spark):
        staged = accepted.stage(
            sales.withColumn("verdict", status), partition_by="verdict"
        )
    accepted.commit(
        accepted.stage_share(accepted, staged, "passed", CLEANED_SCHEMAS[SALES])
    )
    return quarantine.read(
        quarantine.commit(
            quarantine.stage_share(accepted, staged, "held", sales.schema)
        )
    )


def violation_sample(
    spark: SparkSession, folder: str, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of invalid sales lines per violation reason, for manual review."""
    invalid_sales = add_violation_reasons(open_layers(spark, folder)).filter(
        F.col("reasons") != ""
    )
    violations = invalid_sales.withColumn(
        "reason", F.explode(F.split("reasons", ","))
    ).drop("reasons")
    return sample_per_group(violations, "reason", size, seed)
