"""Storage and publishing of the star schema: gold tables, each exposed through a view with its public name.

Surrogate keys are row numbers that shift when the data changes, so a fact table is only valid with the dimensions
it was built from. They are therefore committed together, and each fact version records the dimension versions and
the silver state that it reflects.
"""

from collections.abc import Mapping
from dataclasses import replace

from smeltery.plans.dimensional import StarSchema
from smeltery.sources.catalog import publish_sql_view
from smeltery.sources.schemas import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_SCHEMA,
    FACT_SALES,
    SILVER_SCHEMAS,
)
from smeltery.sources.warehouse import Table, Version, Warehouse

DIMENSIONS = (DIM_CUSTOMERS, DIM_PRODUCTS)


def get_gold_table(warehouse: Warehouse, name: str) -> Table:
    """Return the stored table that backs a gold view."""
    return warehouse.table("gold", f"stored_{name}")


def get_silver_state(
    warehouse: Warehouse, staged: Mapping[Table, Version] | None = None
) -> dict[str, list[str]]:
    """Return the lineage of each stored or ``staged`` silver table: its full load id, then the deltas merged since."""
    tables = {name: warehouse.table("silver", name) for name in SILVER_SCHEMAS}
    versions = {
        name: (staged or {}).get(table) or table.version()
        for name, table in tables.items()
    }
    return {
        name: [
            version.notes.get("loaded_as", version.content_id),
            *version.notes.get("deltas", []),
        ]
        for name, version in versions.items()
        if version
    }


def commit_gold(
    warehouse: Warehouse,
    staged: Mapping[str, Version],
    together_with: Mapping[Table, Version] | None = None,
) -> None:
    """Publish the staged gold tables, keyed by name, and any tables in ``together_with`` in a single commit."""
    versions = {
        get_gold_table(warehouse, name): version for name, version in staged.items()
    }
    if fact_version := staged.get(FACT_SALES):
        new_dim_versions = {
            name: get_gold_table(warehouse, name).next_number()
            for name in DIMENSIONS
            if name in staged
        }
        metadata = (
            fact_version.notes
            | new_dim_versions
            | {"silver": get_silver_state(warehouse, together_with)}
        )
        versions[get_gold_table(warehouse, FACT_SALES)] = replace(
            fact_version, notes=metadata
        )
    warehouse.commit_together({**(together_with or {}), **versions})
    register_star(warehouse)


def read_star_from_catalog(warehouse: Warehouse) -> StarSchema:
    """Read the star schema through its three catalog views, as a SQL user would."""
    return StarSchema(
        *(
            warehouse.spark.table(f"{warehouse.prefix}gold.{name}")
            for name in (*DIMENSIONS, FACT_SALES)
        )
    )


def read_star(warehouse: Warehouse) -> StarSchema | None:
    """Read the fact table with the dimension versions it was built from. Return None if no fact table is stored."""
    fact_table = get_gold_table(warehouse, FACT_SALES)
    fact_version = fact_table.version()
    if fact_version is None:
        return None
    customers = get_gold_table(warehouse, DIM_CUSTOMERS)
    products = get_gold_table(warehouse, DIM_PRODUCTS)
    return StarSchema(
        customers.read(customers.version(fact_version.notes[DIM_CUSTOMERS])),
        products.read(products.version(fact_version.notes[DIM_PRODUCTS])),
        fact_table.read(fact_version).select(*FACT_SCHEMA.names),
    )


def register_star(warehouse: Warehouse) -> None:
    """Register each stored star schema table and its view in the catalog, replacing any existing definitions."""
    for name in (*DIMENSIONS, FACT_SALES):
        table = get_gold_table(warehouse, name)
        if version := table.version():
            table.register(version)
            columns = ", ".join(
                FACT_SCHEMA.names if name == FACT_SALES else version.schema.names
            )
            publish_sql_view(
                warehouse.spark,
                f"{table.namespace}.{name}",
                f"SELECT {columns} FROM {table.name}",
            )


def register_warehouse(warehouse: Warehouse) -> None:
    """Register all stored tables and gold views in the catalog. Required for sessions without a metastore."""
    for table in warehouse.tables():
        table.register()
    register_star(warehouse)


def unused_folders(warehouse: Warehouse) -> list[str]:
    """List the folders that no current table references. Delete them only while no reads or loads are running."""
    fact_metadata = get_gold_table(warehouse, FACT_SALES).notes()
    pinned_versions = {
        get_gold_table(warehouse, name): [number]
        for name, number in fact_metadata.items()
        if name in DIMENSIONS
    }
    tables = warehouse.tables()
    referenced_writes = {
        write
        for table in tables
        for write in table.needed_writes(pinned_versions.get(table, ()))
    }
    return [
        folder
        for table in tables
        for folder in table.unused_folders()
        if folder.rpartition("/")[2] not in referenced_writes
    ]
