"""Cleansing rules for each raw table.

Every ``clean_`` function passes extra columns through, so callers can retain the raw row or
metadata columns. Only customers and products require a shuffle, and only customer cleansing drops rows.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from smeltery.functions.codes import (
    decode_codes,
    fill_missing,
    merge_synonyms,
    standardize_values,
)
from smeltery.functions.dates import (
    nullify_future_dates,
    parse_int_date,
    truncate_to_date,
)
from smeltery.functions.keys import remove_key_separator, strip_key_prefix
from smeltery.functions.measures import repair_amount, repair_price, repair_quantity
from smeltery.operators.cleanse import (
    KeyPart,
    add_load_timestamp,
    conform_to_schema,
    drop_null_keys,
    split_composite_key,
    trim_columns,
)
from smeltery.operators.history import derive_end_dates, latest_per_key
from smeltery.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SALES_DATE_COLUMNS,
    SALES_MEASURE_COLUMNS,
    SILVER_SCHEMAS,
)

# CRM code-to-label mappings.
MARITAL_STATUSES = {"S": "Single", "M": "Married"}
GENDERS = {"F": "Female", "M": "Male"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other sales", "T": "Touring"}

# ERP spelling variants for each label, and the ERP customer number prefix.
GENDER_SPELLINGS = {"Female": ("F", "FEMALE"), "Male": ("M", "MALE")}
COUNTRY_SPELLINGS = {"Germany": ("DE",), "United States": ("US", "USA")}
ERP_CUSTOMER_PREFIX = "NAS"

# A raw product key is a five-character category, a hyphen and the product number.
PRODUCT_KEY_PARTS = {"cat_id": KeyPart(1, 5, replace=("-", "_")), "prd_key": KeyPart(7)}

# Raw columns that break ties between records with the same date, keeping results deterministic.
CUSTOMER_ATTRIBUTES = (
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_marital_status",
    "cst_gndr",
)
PRODUCT_TIE_BREAK = (
    "prd_id",
    "prd_key",
    "prd_nm",
    "prd_cost",
    "prd_line",
    "prd_end_dt",
)


def get_latest_customer_records(raw: DataFrame) -> DataFrame:
    """Return the latest raw record for each customer ID. Records with a null ID are dropped."""
    return latest_per_key(
        drop_null_keys(raw, ["cst_id"]),
        ["cst_id"],
        "cst_create_date",
        CUSTOMER_ATTRIBUTES,
    )


def standardize_customers(df: DataFrame) -> DataFrame:
    """Trim the names and decode marital status and gender."""
    return trim_columns(df, ["cst_firstname", "cst_lastname"]).withColumns(
        {
            "cst_marital_status": decode_codes("cst_marital_status", MARITAL_STATUSES),
            "cst_gndr": decode_codes("cst_gndr", GENDERS),
        }
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """Deduplicate customers by ID and standardize their attributes."""
    return standardize_customers(get_latest_customer_records(raw))


def rebuild_product_periods(raw: DataFrame, end: str = "prd_end_dt") -> DataFrame:
    """Set each version's end date to the day before the next one starts, since source end dates are unreliable."""
    return derive_end_dates(raw, ["prd_key"], "prd_start_dt", end, PRODUCT_TIE_BREAK)


def clean_products(raw: DataFrame) -> DataFrame:
    """Rebuild the validity periods, split the composite key, fill missing costs and decode the product line.

    Versions are grouped by the full raw key, so the periods are derived before it is split.
    """
    return split_composite_key(
        rebuild_product_periods(raw), "prd_key", PRODUCT_KEY_PARTS
    ).withColumns(
        {
            "prd_cost": fill_missing("prd_cost", 0),
            "prd_line": decode_codes("prd_line", PRODUCT_LINES),
            "prd_start_dt": truncate_to_date("prd_start_dt"),
            "prd_end_dt": truncate_to_date("prd_end_dt"),
        }
    )


def repair_measures(raw: DataFrame) -> DataFrame:
    """Repair amount, quantity and price, each from the raw values of the other two."""
    return raw.withColumns(
        {
            "sls_sales": repair_amount(*SALES_MEASURE_COLUMNS),
            "sls_quantity": repair_quantity(*SALES_MEASURE_COLUMNS),
            "sls_price": repair_price(*SALES_MEASURE_COLUMNS),
        }
    )


def clean_sales(raw: DataFrame) -> DataFrame:
    """Parse the three integer dates and repair the three measures."""
    return repair_measures(raw).withColumns(
        {name: parse_int_date(name) for name in SALES_DATE_COLUMNS}
    )


def clean_demographics(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Strip the ID prefix, set future birth dates to null and standardize gender values."""
    return raw.withColumns(
        {
            "cid": strip_key_prefix("cid", ERP_CUSTOMER_PREFIX),
            "bdate": nullify_future_dates("bdate", as_of),
            "gen": merge_synonyms("gen", GENDER_SPELLINGS),
        }
    )


def clean_locations(raw: DataFrame) -> DataFrame:
    """Remove hyphens from IDs and standardize country names."""
    return raw.withColumns(
        {
            "cid": remove_key_separator("cid"),
            "cntry": standardize_values("cntry", COUNTRY_SPELLINGS),
        }
    )


def clean_table(table_name: str, raw: DataFrame, as_of: datetime) -> DataFrame:
    """Apply the cleansing rules for one of the six source tables. Categories pass through unchanged."""
    transforms = {
        CUSTOMERS: clean_customers,
        PRODUCTS: clean_products,
        SALES: clean_sales,
        DEMOGRAPHICS: lambda df: clean_demographics(df, as_of),
        LOCATIONS: clean_locations,
        CATEGORIES: lambda df: df,
    }
    return transforms[table_name](raw)


def to_silver(table_name: str, raw: DataFrame, as_of: datetime) -> DataFrame:
    """Clean a raw table, add the load timestamp and conform the result to its silver schema."""
    return conform_to_schema(
        add_load_timestamp(clean_table(table_name, raw, as_of), as_of),
        SILVER_SCHEMAS[table_name],
    )
