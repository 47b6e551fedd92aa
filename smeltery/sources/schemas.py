"""Names and schemas of the warehouse tables. File fields map to these columns by position."""

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
DEMOGRAPHICS = "erp_cust_az12"
LOCATIONS = "erp_loc_a101"
CATEGORIES = "erp_px_cat_g1v2"

CUSTOMER_DELTA = "crm_cust_delta"
PRODUCT_DELTA = "crm_prd_delta"
SALES_DELTA = "crm_sales_delta"
EXTRACT_LINES = "extract_lines"
INBOX_LINES = "inbox_lines"
ERASURE_REQUESTS = "erasure_requests"

DIM_CUSTOMERS = "dim_customers"
DIM_PRODUCTS = "dim_products"
FACT_SALES = "fact_sales"

LOAD_TIME_COLUMN = "dwh_create_date"

# Maximum length of a delivered text field, in characters.
MAX_TEXT_LENGTH = 50

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def extend_schema(schema: StructType, **types: DataType) -> StructType:
    """Copy a schema, overriding the types of existing columns and appending new ones."""
    return columns(**{field.name: field.dataType for field in schema} | types)


# The six source tables, in load order.
BRONZE_SCHEMAS = {
    CUSTOMERS: columns(
        cst_id=BIGINT,
        cst_key=TEXT,
        cst_firstname=TEXT,
        cst_lastname=TEXT,
        cst_marital_status=TEXT,
        cst_gndr=TEXT,
        cst_create_date=DATE,
    ),
    PRODUCTS: columns(
        prd_id=BIGINT,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=INT,
        prd_line=TEXT,
        prd_start_dt=TIMESTAMP,
        prd_end_dt=TIMESTAMP,
    ),
    SALES: columns(
        sls_ord_num=TEXT,
        sls_prd_key=TEXT,
        sls_cust_id=BIGINT,
        sls_order_dt=INT,
        sls_ship_dt=INT,
        sls_due_dt=INT,
        sls_sales=INT,
        sls_quantity=INT,
        sls_price=INT,
    ),
    DEMOGRAPHICS: columns(cid=TEXT, bdate=DATE, gen=TEXT),
    LOCATIONS: columns(cid=TEXT, cntry=TEXT),
    CATEGORIES: columns(id=TEXT, cat=TEXT, subcat=TEXT, maintenance=TEXT),
}

SALES_DATE_COLUMNS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
SALES_MEASURE_COLUMNS = ("sls_sales", "sls_quantity", "sls_price")

# Table schemas after cleansing; the silver layer adds the load timestamp.
CLEANED_SCHEMAS = BRONZE_SCHEMAS | {
    PRODUCTS: columns(
        prd_id=BIGINT,
        cat_id=TEXT,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=INT,
        prd_line=TEXT,
        prd_start_dt=DATE,
        prd_end_dt=DATE,
    ),
    SALES: extend_schema(
        BRONZE_SCHEMAS[SALES],
        **dict.fromkeys(SALES_DATE_COLUMNS, DATE),
        **dict.fromkeys(SALES_MEASURE_COLUMNS, BIGINT)
    ),
}

SILVER_SCHEMAS = {
    table: extend_schema(schema, **{LOAD_TIME_COLUMN: TIMESTAMP})
    for table, schema in CLEANED_SCHEMAS.items()
}

# Gold customer dimension, excluding the surrogate key.
GOLD_CUSTOMER_SCHEMA = columns(
    customer_id=BIGINT,
    customer_number=TEXT,
    first_name=TEXT,
    last_name=TEXT,
    gender=TEXT,
    birthdate=DATE,
    country=TEXT,
    marital_status=TEXT,
    create_date=DATE,
)

# Existing reports rely on the spelling "shippin_date".
FACT_SCHEMA = columns(
    order_number=TEXT,
    product_key=BIGINT,
    customer_key=BIGINT,
    order_date=DATE,
    shippin_date=DATE,
    due_date=DATE,
    sales_amount=BIGINT,
    quantity=BIGINT,
    price=BIGINT,
)

# Schemas for the raw rows retained from every delivery and for rejected lines.
DELIVERED_SCHEMAS = {
    table: StructType([StructField("delivery_date", DATE), *schema])
    for table, schema in BRONZE_SCHEMAS.items()
}
REJECTED_LINES_SCHEMA = columns(
    delivery_date=DATE,
    source_name=TEXT,
    file=TEXT,
    line_no=BIGINT,
    line_text=TEXT,
    reason=TEXT,
)

ARCHIVED_LINES_SCHEMA = columns(
    delivery_date=DATE, source_name=TEXT, file_no=BIGINT, line_no=BIGINT, line_text=TEXT
)

# Schemas of all tables that a raw Parquet folder may contain.
RAW_SCHEMAS = BRONZE_SCHEMAS | {
    CUSTOMER_DELTA: BRONZE_SCHEMAS[CUSTOMERS],
    PRODUCT_DELTA: BRONZE_SCHEMAS[PRODUCTS],
    SALES_DELTA: BRONZE_SCHEMAS[SALES],
    EXTRACT_LINES: ARCHIVED_LINES_SCHEMA,
    INBOX_LINES: ARCHIVED_LINES_SCHEMA,
    ERASURE_REQUESTS: columns(
        request_id=BIGINT, cst_id=BIGINT, cst_key=TEXT, received_on=DATE
    ),
}
