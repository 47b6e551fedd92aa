"""End-to-end warehouse refresh: from delivered files to bronze, silver, gold and the data quality reports."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from smeltery.operators.cleanse import union_all
from smeltery.plans.bronze import load_deliveries, drop_superseded_deliveries
from smeltery.plans.dimensional import StarSchema, denormalize_star
from smeltery.plans.gold import publish_star
from smeltery.plans.layers import DEFAULT_AS_OF, Layers, StoredLayers, get_layer_reader
from smeltery.plans.loads import LoadReport
from smeltery.plans.silver import reload_silver
from smeltery.quality.reports import store_report
from smeltery.runtime import scratch_space, run_concurrently
from smeltery.sources.deliveries import Delivery, find_deliveries
from smeltery.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RefreshResult:
    """The result of a refresh: load reports for each delivery and for silver, the star schema and assertion results."""

    bronze: list[LoadReport]
    silver: LoadReport
    star: StarSchema
    quality: DataFrame


def refresh(
    warehouse: Warehouse,
    deliveries: Sequence[Delivery],
    as_of: datetime,
    by_day: bool = False,
) -> RefreshResult:
    """Load every layer from delivered files, skipping deliveries superseded by an earlier refresh.

    A failed bronze load is audited and reported but does not block downstream layers, which use the current
    contents of bronze. Failed assertions are also non-blocking.
    """
    bronze_loads = load_deliveries(
        warehouse, drop_superseded_deliveries(warehouse, deliveries)
    )
    read_bronze = get_layer_reader(warehouse, "bronze")
    read_silver = get_layer_reader(warehouse, "silver")
    silver_load = reload_silver(warehouse, read_bronze, as_of)
    layers = Layers(warehouse.spark, as_of, read_bronze, read_silver)
    # Some bronze assertions look up keys in silver, so the bronze report must also wait for the silver load.
    star, *reports = run_concurrently(
        warehouse.spark,
        lambda: publish_star(warehouse, layers, by_day),
        lambda: store_report(warehouse, layers, "bronze"),
        lambda: store_report(warehouse, layers, "silver"),
    )
    reports.append(
        store_report(warehouse, StoredLayers(warehouse, as_of, star), "gold")
    )
    return RefreshResult(bronze_loads, silver_load, star, union_all(reports))


def warehouse_refresh(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    by_day: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Refresh the whole warehouse from delivered files and return every sale with its main dimension attributes.

    With ``strict``, a failure in the latest delivery raises ``LoadError`` after all layers are built.
    """
    with scratch_space(spark):
        result = refresh(
            Warehouse(spark, target), find_deliveries(spark, folder), as_of, by_day
        )
    if strict and result.bronze:
        result.bronze[-1].raise_if_failed()
    customer_columns = ["customer_key", "customer_id", "gender", "birthdate", "country"]
    product_columns = ["product_key", "product_number", "category", "cost"]
    sales_columns = ["order_number", "order_date", "sales_amount", "quantity", "price"]
    return denormalize_star(result.star, customer_columns, product_columns).select(
        *sales_columns, *customer_columns, *product_columns
    )
