"""Unified access to the bronze, silver and gold layers for checks, marts and models.

For a loaded warehouse, the stored tables are read. For a folder of raw tables, downstream layers are derived
lazily, and only as far as a job needs them.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import cache, cached_property, partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.keys import normalize_key_if_string
from smeltery.operators.checks import join_fanout
from smeltery.operators.cleanse import drop_null_keys, union_all
from smeltery.operators.joins import Lookup, balanced_join, count_matches, enrich_master
from smeltery.operators.ordered import explode_sequence
from smeltery.plans import dimensional
from smeltery.plans.cleansing import to_silver
from smeltery.plans.dimensional import (
    SALES_COLUMN_MAPPING,
    StarSchema,
    attribute_lookup,
)
from smeltery.plans.publishing import read_star
from smeltery.runtime import is_small, materialize, run_concurrently
from smeltery.sources import files
from smeltery.sources.raw import has_raw_table, read_raw
from smeltery.sources.schemas import (
    BRONZE_SCHEMAS,
    CATEGORIES,
    CUSTOMER_DELTA,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SILVER_SCHEMAS,
)
from smeltery.sources.warehouse import Warehouse

# Default load timestamp. It is fixed so that reruns are deterministic; schedulers pass their own.
DEFAULT_AS_OF = datetime(2025, 1, 1)

TableReader = Callable[[str], DataFrame]


class DimensionKeys(NamedTuple):
    """The key columns that join a cleaned sales line to one dimension of the star schema."""

    sales_key: str
    business_key: str
    surrogate_key: str

    @property
    def matches(self) -> str:
        """The name of the column that counts the dimension rows matching a sales line."""
        return f"{self.business_key}_matches"


CUSTOMER_DIM_KEYS = DimensionKeys("sls_cust_id", "customer_id", "customer_key")
PRODUCT_DIM_KEYS = DimensionKeys("sls_prd_key", "product_number", "product_key")


class Layers:
    """The three layers, with gold derived lazily. ``bronze`` and ``silver`` take a source table name."""

    def __init__(
        self,
        spark: SparkSession,
        as_of: datetime,
        bronze: TableReader,
        silver: TableReader | None = None,
    ):
        self.spark = spark
        self.as_of = as_of
        self.bronze: TableReader = cache(bronze)
        self.silver: TableReader = cache(
            silver or (lambda table: to_silver(table, self.bronze(table), as_of))
        )
        self._silver_is_stored = silver is not None
        self._stored_columns: dict[tuple[str, ...], DataFrame] = {}

    @cached_property
    def customer_ids(self) -> DataFrame:
        """The ``cst_id`` of every cleaned customer. Deduplication is skipped, so ids may repeat."""
        customers = (
            self.silver(CUSTOMERS) if self._silver_is_stored else self.bronze(CUSTOMERS)
        )
        return drop_null_keys(customers, ["cst_id"]).select("cst_id")

    @cached_property
    def customer_rows(self) -> DataFrame:
        """The customer dimension without its surrogate key, which avoids a sort."""
        return dimensional.customer_rows(
            *map(self.silver, (CUSTOMERS, DEMOGRAPHICS, LOCATIONS))
        )

    @cached_property
    def product_rows(self) -> DataFrame:
        """The product dimension without its surrogate key."""
        return dimensional.product_rows(self.silver(PRODUCTS), self.silver(CATEGORIES))

    @cached_property
    def dim_customers(self) -> DataFrame:
        """The customer dimension."""
        return dimensional.add_customer_surrogate_key(self.customer_rows)

    @cached_property
    def dim_products(self) -> DataFrame:
        """The product dimension."""
        return dimensional.add_product_surrogate_key(self.product_rows)

    @cached_property
    def star(self) -> StarSchema:
        """Both dimensions and the fact table, with consistent surrogate keys."""
        customers, products, sales = run_concurrently(
            self.spark,
            lambda: self.dim_customers,
            lambda: self.dim_products,
            lambda: self.silver(SALES),
        )
        return StarSchema(
            customers, products, dimensional.fact_rows(sales, products, customers)
        )

    def dimension(self, dim_keys: DimensionKeys, columns: Sequence[str]) -> DataFrame:
        """Return the given dimension columns, computed once. The surrogate key is generated only if requested."""
        unique_columns = tuple(dict.fromkeys(columns))
        if dim_keys.surrogate_key in unique_columns:
            return (
                self.dim_customers
                if dim_keys == CUSTOMER_DIM_KEYS
                else self.dim_products
            ).select(*unique_columns)
        if unique_columns not in self._stored_columns:
            dim_df = (
                self.customer_rows
                if dim_keys == CUSTOMER_DIM_KEYS
                else self.product_rows
            )
            self._stored_columns[unique_columns] = materialize(
                dim_df.select(*unique_columns)
            )
        return self._stored_columns[unique_columns]

    def sales_with(
        self,
        customer: Sequence[str] | None = (),
        product: Sequence[str] | None = (),
        counted: Sequence[DimensionKeys] = (),
    ) -> DataFrame:
        """Return one row per fact row with its order number, dates, measures and the requested dimension columns.

        Pass None to skip a dimension entirely, for jobs that are unaffected by its join fan-out.
        A dimension in ``counted`` causes no fan-out either, and adds only its ``matches`` column: 0 where the fact
        has no key for it, and otherwise the number of rows the join would produce.
        """
        requested = {CUSTOMER_DIM_KEYS: customer, PRODUCT_DIM_KEYS: product}
        columns_by_dim = {
            dim_keys: names
            for dim_keys, names in requested.items()
            if names is not None and dim_keys not in counted
        }
        sales = self._with_matches(self._sales_joined_to(columns_by_dim), counted)
        return sales.select(
            *SALES_COLUMN_MAPPING.values(),
            *chain(*columns_by_dim.values()),
            *(dim_keys.matches for dim_keys in counted),
        )

    def totals_per(
        self,
        dim_keys: DimensionKeys,
        attributes: Sequence[str],
        measures: Sequence[Column],
        by: Sequence[Column] = (),
        from_other_side: Sequence[str] = (),
        whole_dimension: bool = False,
        unjoined: Sequence[Column] = (),
    ) -> DataFrame:
        """Aggregate the fact table by dimension row and ``by``, with that row's ``attributes`` as leading columns.

        Sales are pre-aggregated, so only the totals are joined to the dimension. Besides the sales columns,
        ``measures`` may use the other dimension's columns listed in ``from_other_side``. Sales with no matching
        dimension row are kept, with null attributes. With ``whole_dimension``, dimension rows without sales
        are kept instead, with null measures.

        ``unjoined`` holds additional duplicate-insensitive aggregates of the sales columns, such as distinct
        counts, min and max. They are computed separately to keep their columns out of the other dimension's join.
        """

        def aggregate_sales(sales: DataFrame, agg_exprs: Sequence[Column]) -> DataFrame:
            return sales.groupBy(
                normalize_key_if_string(sales, self._link(dim_keys)[0]).alias("_link"),
                *by,
            ).agg(*agg_exprs)

        def build_totals() -> DataFrame:
            sales = self._sales_joined_to(
                {
                    (
                        PRODUCT_DIM_KEYS
                        if dim_keys == CUSTOMER_DIM_KEYS
                        else CUSTOMER_DIM_KEYS
                    ): from_other_side
                }
            )
            aggregated_df = aggregate_sales(sales, measures)
            if unjoined:
                combined_df = union_all(
                    [
                        aggregate_sales(self._sales_joined_to({}), unjoined),
                        aggregated_df,
                    ],
                    fill_missing=True,
                )
                group_keys = combined_df.columns[: 1 + len(by)]
                measure_names = combined_df.columns[1 + len(by) :]
                aggregated_df = combined_df.groupBy(*group_keys).agg(
                    *[F.max(name).alias(name) for name in measure_names]
                )
            return materialize(aggregated_df)

        def select_attributes() -> DataFrame:
            join_key = self._link(dim_keys)[1]
            dim_df = self.dimension(dim_keys, [join_key, *attributes])
            return dim_df.select(
                normalize_key_if_string(dim_df, join_key).alias("_link"), *attributes
            )

        totals_df, attributes_df = run_concurrently(
            self.spark, build_totals, select_attributes
        )
        left_df, right_df = (
            (attributes_df, totals_df)
            if whole_dimension
            else (totals_df, attributes_df)
        )
        return balanced_join(left_df, right_df, ["_link"], "left").select(
            *attributes, *totals_df.columns[1:]
        )

    def _link(self, dim_keys: DimensionKeys) -> tuple[str, str]:
        """Return the join key names as (sales column, dimension column)."""
        return dim_keys.sales_key, dim_keys.business_key

    def _lookup(self, dim_keys: DimensionKeys, attributes: Sequence[str]) -> Lookup:
        """Build the lookup that joins sales lines to a dimension on its business key.

        A dimension that adds no columns affects the result only through fan-out on duplicate keys. A large one is
        filtered to those keys, which usually avoids shuffling the sales.
        """
        join_key = dim_keys.business_key
        dim_df = self.dimension(dim_keys, [join_key, *attributes])
        if not attributes and not is_small(dim_df):
            dim_df = materialize(
                explode_sequence(
                    join_fanout(dim_df, [join_key]), "_copy", "duplicates"
                ).select(join_key)
            )
        return attribute_lookup(dim_df, dim_keys.sales_key, join_key, attributes)

    def _sales_joined_to(
        self, columns_by_dim: dict[DimensionKeys, Sequence[str]]
    ) -> DataFrame:
        lookup_tasks = [
            partial(self._lookup, dim_keys, attributes)
            for dim_keys, attributes in columns_by_dim.items()
        ]
        sales, *lookups = run_concurrently(
            self.spark, partial(self.silver, SALES), *lookup_tasks
        )
        return enrich_master(sales, lookups).withColumnsRenamed(SALES_COLUMN_MAPPING)

    def _with_matches(
        self, sales: DataFrame, dimensions: Sequence[DimensionKeys]
    ) -> DataFrame:
        lookups = run_concurrently(
            self.spark,
            *[
                partial(self._lookup, dim_keys, [dim_keys.business_key])
                for dim_keys in dimensions
            ],
        )
        return count_matches(
            sales,
            {
                dim_keys.matches: lookup
                for dim_keys, lookup in zip(dimensions, lookups, strict=True)
            },
        )


class StoredLayers(Layers):
    """The three layers of a warehouse whose star schema has been published."""

    def __init__(self, warehouse: Warehouse, as_of: datetime, star: StarSchema):
        super().__init__(
            warehouse.spark,
            as_of,
            get_layer_reader(warehouse, "bronze"),
            get_layer_reader(warehouse, "silver"),
        )
        self.star = star
        self.dim_customers = star.dim_customers
        self.dim_products = star.dim_products
        self.customer_rows = star.dim_customers.drop(CUSTOMER_DIM_KEYS.surrogate_key)
        self.product_rows = star.dim_products.drop(PRODUCT_DIM_KEYS.surrogate_key)

    def _link(self, dim_keys: DimensionKeys) -> tuple[str, str]:
        return dim_keys.surrogate_key, dim_keys.surrogate_key

    def _sales_joined_to(
        self, columns_by_dim: dict[DimensionKeys, Sequence[str]]
    ) -> DataFrame:
        return dimensional.denormalize_star(
            self.star,
            columns_by_dim.get(CUSTOMER_DIM_KEYS, ()),
            columns_by_dim.get(PRODUCT_DIM_KEYS, ()),
        )

    def _with_matches(
        self, sales: DataFrame, dimensions: Sequence[DimensionKeys]
    ) -> DataFrame:
        return sales.withColumns(
            {
                dim_keys.matches: F.isnotnull(dim_keys.surrogate_key).cast("bigint")
                for dim_keys in dimensions
            }
        )


def get_layer_reader(warehouse: Warehouse, layer: str) -> TableReader:
    """Return a reader for stored bronze or silver tables that excludes any extra metadata columns."""
    schemas = {"bronze": BRONZE_SCHEMAS, "silver": SILVER_SCHEMAS}[layer]
    return (
        lambda table: warehouse.table(layer, table).read().select(*schemas[table].names)
    )


def list_stored_layers(spark: SparkSession, folder: str) -> list[str]:
    """List the layers stored in a folder. The list is empty unless the folder is a warehouse."""
    return [
        layer
        for layer in ("bronze", "silver", "gold")
        if files.exists(spark, f"{folder}/{layer}")
    ]


def open_layers(
    spark: SparkSession,
    folder: str,
    as_of: datetime = DEFAULT_AS_OF,
    up_to: str = "gold",
) -> Layers:
    """Open a warehouse folder or a folder of raw Parquet tables.

    For a warehouse, stored layers up to and including ``up_to`` are read, and downstream layers are recomputed.
    """
    stored_layers = list_stored_layers(spark, folder)
    if not stored_layers:
        return Layers(spark, as_of, lambda table: read_raw(spark, folder, table))
    warehouse = Warehouse(spark, folder)
    if up_to == "gold" and (star := read_star(warehouse)):
        return StoredLayers(warehouse, as_of, star)
    use_silver = "silver" in stored_layers and up_to != "bronze"
    return Layers(
        spark,
        as_of,
        get_layer_reader(warehouse, "bronze"),
        get_layer_reader(warehouse, "silver") if use_silver else None,
    )


def open_layers_with_fallback(
    warehouse: Warehouse, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> Layers:
    """Open a warehouse's bronze and silver tables, falling back to ``folder`` for any that are missing.

    Anything built from these is consistent with the warehouse's own silver layer, including merged deltas.
    """
    fallback = open_layers(warehouse.spark, folder, as_of, up_to="silver")

    def table_exists(layer: str, table: str) -> bool:
        return warehouse.table(layer, table).exists()

    def read_bronze(table: str) -> DataFrame:
        return (
            get_layer_reader(warehouse, "bronze")(table)
            if table_exists("bronze", table)
            else fallback.bronze(table)
        )

    def read_silver(table: str) -> DataFrame:
        if table_exists("silver", table):
            return get_layer_reader(warehouse, "silver")(table)
        return (
            to_silver(table, read_bronze(table), as_of)
            if table_exists("bronze", table)
            else fallback.silver(table)
        )

    return Layers(warehouse.spark, as_of, read_bronze, read_silver)


def read_customer_records(folder: str, layers: Layers) -> DataFrame:
    """Return the raw customer records of an opened folder, including the customer delta if present."""
    records = layers.bronze(CUSTOMERS)
    if has_raw_table(layers.spark, folder, CUSTOMER_DELTA):
        return records.unionByName(read_raw(layers.spark, folder, CUSTOMER_DELTA))
    return records
