"""The warehouse's 46 data quality assertions: 25 on bronze, 18 on silver and 3 on gold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions import faults
from smeltery.functions.keys import remove_key_separator
from smeltery.operators import checks
from smeltery.operators.checks import Rule
from smeltery.operators.joins import Lookup
from smeltery.plans.layers import (
    CUSTOMER_DIM_KEYS,
    PRODUCT_DIM_KEYS,
    Layers,
    DimensionKeys,
    TableReader,
)
from smeltery.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_SALES,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SALES_DATE_COLUMNS,
    SALES_MEASURE_COLUMNS,
)

PRIMARY_KEYS = {CUSTOMERS: "cst_id", PRODUCTS: "prd_id"}

# Columns that should have no leading or trailing spaces.
SILVER_WHITESPACE_CHECK_COLUMNS = {
    CUSTOMERS: (
        "cst_key",
        "cst_firstname",
        "cst_lastname",
        "cst_marital_status",
        "cst_gndr",
    ),
    PRODUCTS: ("prd_key", "prd_nm"),
    SALES: ("sls_ord_num", "sls_prd_key"),
}
BRONZE_WHITESPACE_CHECK_COLUMNS = SILVER_WHITESPACE_CHECK_COLUMNS | {
    CATEGORIES: ("cat", "subcat", "maintenance")
}

ORDER_DATE, *LATER_DATES = SALES_DATE_COLUMNS


def build_product_lookup(layers: Layers) -> Lookup:
    """Build the foreign key lookup from sales lines to cleaned product versions, both current and historical."""
    return Lookup(layers.silver(PRODUCTS), "sls_prd_key", "prd_key")


def build_customer_lookup(layers: Layers) -> Lookup:
    """Build the foreign key lookup from sales lines to cleaned customers."""
    return Lookup(layers.customer_ids, "sls_cust_id", "cst_id")


def find_orphan_location_ids(layers: Layers) -> DataFrame:
    """Return the raw location ids that match no cleaned customer even after hyphens are removed."""
    customer_lookup = Lookup(layers.silver(CUSTOMERS), "cid", "cst_key")
    return checks.find_orphan_normalized_keys(
        layers.bronze(LOCATIONS), remove_key_separator("cid"), customer_lookup
    )


def _build_common_rules(
    layers: Layers,
    read_table: TableReader,
    whitespace_columns: dict[str, tuple[str, ...]],
) -> list[Rule]:
    products = read_table(PRODUCTS)
    sales = read_table(SALES)
    ends_before_start = faults.is_after_any("prd_start_dt", ["prd_end_dt"])
    parent_lookups = {
        "orphan_sales_products": build_product_lookup(layers),
        "orphan_sales_customers": build_customer_lookup(layers),
    }
    return [
        *(
            Rule(
                table,
                "key_violations",
                key,
                checks.key_violations(read_table(table), [key]),
            )
            for table, key in PRIMARY_KEYS.items()
        ),
        *(
            Rule(
                table,
                "check_whitespace",
                name,
                read_table(table),
                faults.is_padded(name),
            )
            for table, names in whitespace_columns.items()
            for name in names
        ),
        Rule(
            PRODUCTS,
            "check_costs",
            "prd_cost",
            products,
            faults.is_missing_or_negative("prd_cost"),
        ),
        Rule(PRODUCTS, "check_period_order", "prd_end_dt", products, ends_before_start),
        Rule(
            SALES,
            "check_date_sequence",
            ORDER_DATE,
            sales,
            faults.is_after_any(ORDER_DATE, LATER_DATES),
        ),
        Rule(
            SALES,
            "check_measures",
            "sls_sales",
            sales,
            faults.has_inconsistent_measures(*SALES_MEASURE_COLUMNS),
        ),
        Rule(
            DEMOGRAPHICS,
            "check_future_dates",
            "bdate",
            read_table(DEMOGRAPHICS),
            faults.is_future("bdate", layers.as_of),
        ),
        *(
            Rule(
                SALES,
                name,
                lookup.key,
                checks.find_orphan_keys(sales, lookup),
                F.col("row_count"),
            )
            for name, lookup in parent_lookups.items()
        ),
    ]


def bronze_rules(layers: Layers) -> list[Rule]:
    """List the assertions on the raw tables. The three orphan key checks look up their keys in silver."""
    sales = layers.bronze(SALES)
    return [
        *_build_common_rules(layers, layers.bronze, BRONZE_WHITESPACE_CHECK_COLUMNS),
        *(
            Rule(SALES, "check_int_dates", name, sales, faults.is_out_of_bounds(name))
            for name in SALES_DATE_COLUMNS
        ),
        Rule(LOCATIONS, "orphan_locations", "cid", find_orphan_location_ids(layers)),
    ]


def silver_rules(layers: Layers) -> list[Rule]:
    """List the assertions on the cleaned tables. Cleansing does not repair everything, so some may fail."""
    return _build_common_rules(layers, layers.silver, SILVER_WHITESPACE_CHECK_COLUMNS)


def gold_rules(layers: Layers) -> list[Rule]:
    """List the assertions on the star schema: no customer or product fan-out, and no sale without a product."""
    # Products are joined on product number, so the number is null exactly when a sale has no matching product.
    product_totals = layers.totals_per(
        PRODUCT_DIM_KEYS, ["product_number"], [F.count("*").alias("lines")]
    )
    unmatched_line_count = F.when(F.isnull("product_number"), F.col("lines"))

    def build_fanout_rule(table: str, dim_keys: DimensionKeys) -> Rule:
        key = dim_keys.business_key
        return Rule(
            table,
            "join_fanout",
            key,
            checks.join_fanout(layers.dimension(dim_keys, [key]), [key]),
        )

    return [
        build_fanout_rule(DIM_CUSTOMERS, CUSTOMER_DIM_KEYS),
        build_fanout_rule(DIM_PRODUCTS, PRODUCT_DIM_KEYS),
        Rule(
            FACT_SALES,
            "star_integrity",
            "product_key",
            product_totals,
            unmatched_line_count,
        ),
    ]
