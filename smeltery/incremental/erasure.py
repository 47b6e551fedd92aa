"""Apply customer erasure requests to every table in a warehouse.

Each row has one data subject key: its customer id, or its customer number for ERP rows and CRM records with no id. A
request covers its customer id, the number it specifies and the numbers on that id's records, excluding any number
still held by a customer who did not request erasure.
"""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.dates import month_of
from smeltery.functions.keys import (
    normalize_key,
    remove_key_separator,
    strip_key_prefix,
)
from smeltery.incremental.deltas import fingerprint, has_merged, noting_merge
from smeltery.incremental.periods import MONTH
from smeltery.incremental.star import LAST_KEY, last_key, update_gold
from smeltery.operators.cleanse import prepend_literal_columns, union_all
from smeltery.operators.joins import balanced_join, measured_join
from smeltery.plans.cleansing import ERP_CUSTOMER_PREFIX
from smeltery.plans.dimensional import fact_rows
from smeltery.plans.gold import STREAMED, fact_sales
from smeltery.plans.ingest import ingest_rejects
from smeltery.plans.layers import DEFAULT_AS_OF, Layers, open_layers_with_fallback
from smeltery.plans.publishing import (
    commit_gold,
    get_gold_table,
    read_star,
    unused_folders,
)
from smeltery.plans.silver import load_silver
from smeltery.quality.gate import sales_quarantine
from smeltery.runtime import frees_scratch, materialize, run_concurrently
from smeltery.sources import files
from smeltery.sources.formats import VALUE_PATTERNS
from smeltery.sources.raw import has_raw_table, read_raw
from smeltery.sources.schemas import (
    BIGINT,
    BRONZE_SCHEMAS,
    CUSTOMERS,
    DEMOGRAPHICS,
    DIM_CUSTOMERS,
    ERASURE_REQUESTS,
    FACT_SCHEMA,
    FACT_SALES,
    LOCATIONS,
    SALES,
)
from smeltery.sources.warehouse import (
    SET_ASIDE,
    Table,
    Version,
    Warehouse,
    cluster_by_partition,
    delete_owned_folders,
)

log = logging.getLogger(__name__)

# A copy of silver sales. It is erased too, but excluded from the report to avoid double counting.
_UNREPORTED_TABLES = {("silver", "accepted_sales")}


def _subject_key_from_id(customer_id: Column) -> Column:
    return F.concat(F.lit("id "), customer_id.cast("string"))


def _subject_key_from_number(number: Column) -> Column:
    return F.concat(F.lit("number "), F.nullif(normalize_key(number), F.lit("")))


def _subject_key_from_rejected_line() -> Column:
    """Extract a best-effort subject key from a rejected line by field position, splitting on commas or semicolons."""
    first, second, third = (
        F.get(F.split("line_text", "[,;]", 4), index) for index in range(3)
    )

    def parse_id_key(field: Column) -> Column:
        return _subject_key_from_id(
            F.when(
                field.rlike(rf"\A(?:{VALUE_PATTERNS[BIGINT]})\z"),
                field.try_cast(BIGINT),
            )
        )

    source = F.col("source_name")
    return (
        F.when(
            source == CUSTOMERS,
            F.coalesce(parse_id_key(first), _subject_key_from_number(second)),
        )
        .when(source == SALES, parse_id_key(third))
        .when(
            source == DEMOGRAPHICS,
            _subject_key_from_number(strip_key_prefix(first, ERP_CUSTOMER_PREFIX)),
        )
        .when(
            source == LOCATIONS, _subject_key_from_number(remove_key_separator(first))
        )
    )


def _infer_subject_key(layer: str, columns: list[str]) -> Column | None:
    """Infer the subject key expression from a table's columns, or return None if it has no customer identifier."""
    if "line_text" in columns:
        return _subject_key_from_rejected_line()
    erp_id = F.col("cid")
    if layer == "bronze":
        erp_id = (
            remove_key_separator(erp_id)
            if "cntry" in columns
            else strip_key_prefix(erp_id, ERP_CUSTOMER_PREFIX)
        )
    key_exprs = {
        **{
            name: _subject_key_from_id(F.col(name))
            for name in ("cst_id", "sls_cust_id", "customer_id")
        },
        **{
            name: _subject_key_from_number(F.col(name))
            for name in ("cst_key", "customer_number", "number")
        },
        "cid": _subject_key_from_number(erp_id),
    }
    candidates = [expr for name, expr in key_exprs.items() if name in columns]
    return F.coalesce(*candidates) if candidates else None


def _resolve_request_subjects(requests: DataFrame, layers: Layers) -> DataFrame:
    """Map each ``request_id`` to every ``subject`` key it erases."""
    ids = requests.select("request_id", "cst_id").dropna()
    matched_records = balanced_join(
        layers.bronze(CUSTOMERS).select("cst_id", "cst_key"), ids, ["cst_id"]
    )
    candidates = union_all(
        df.select("request_id", "cst_key") for df in (requests, matched_records)
    )
    retained = balanced_join(layers.silver(CUSTOMERS), ids, ["cst_id"], "anti")
    number = _subject_key_from_number(F.col("cst_key")).alias("subject")
    numbers = balanced_join(
        candidates.select("request_id", number),
        retained.select(number),
        ["subject"],
        "anti",
    )
    return (
        numbers.union(ids.select("request_id", _subject_key_from_id(F.col("cst_id"))))
        .dropna()
        .distinct()
    )


def _stage_delete(
    table: Table, df: DataFrame, leaving: Column
) -> tuple[Version, DataFrame]:
    """Stage a delete of the rows matching ``leaving``, and return the staged version and the deleted rows.

    The table's layout is preserved. For unpartitioned tables, both results come from a single pass.
    """
    version = table.current()
    metadata = dict(version.notes)
    columns = version.schema.names
    partition_col = version.partition_by
    if {"customer_id", "customer_key"} <= set(columns):
        metadata[LAST_KEY] = last_key(table, "customer_key")
    if partition_col is None:
        return table.stage_except(
            df.select(*columns, leaving.alias(SET_ASIDE)), metadata
        )
    retained, deleted = (
        df.filter(condition).select(*columns) for condition in (~leaving, leaving)
    )
    return (
        table.stage(
            cluster_by_partition(retained, partition_col), partition_col, metadata
        ),
        deleted,
    )


def _flag_subject_rows(
    df: DataFrame, subject: Column, subjects: DataFrame
) -> DataFrame:
    """Add the ``subject`` key and a ``claimed`` flag that is true when the key is in ``subjects``."""
    lookup = subjects.withColumn("claimed", F.lit(True))
    joined = measured_join(
        df.withColumn("subject", subject),
        lookup,
        ["subject"],
        "left",
        right_is_unique=True,
    )
    return joined.withColumn("claimed", F.isnotnull("claimed"))


def _erase_rows(
    table: Table, subject: Column, subjects: DataFrame
) -> tuple[Version, DataFrame]:
    """Stage a delete of the subjects' rows, and return the staged version and the erased rows."""
    staged, erased = _stage_delete(
        table, _flag_subject_rows(table.read(), subject, subjects), F.col("claimed")
    )
    return staged, erased.withColumn("subject", subject)


def _erase_facts(
    warehouse: Warehouse, erased_sales: DataFrame, erased_customers: DataFrame
) -> tuple[Version, DataFrame]:
    """Stage a delete of the fact rows built from the erased sales and customers, and return the version and those rows.

    Sales with no matching customer have a null ``customer_key``. They are deleted by value, one fact row per sale.
    """
    table = get_gold_table(warehouse, FACT_SALES)
    star = read_star(warehouse)
    erased = materialize(
        fact_rows(erased_sales, star.dim_products, erased_customers, keep=["subject"])
    )
    has_null_key = F.isnull("customer_key")
    erased_orphans = erased.filter(has_null_key).select(*FACT_SCHEMA.names)
    facts = measured_join(
        star.fact_sales,
        erased.select("customer_key").distinct(),
        ["customer_key"],
        "anti",
    )
    if table.current().partition_by is None:
        staged, orphans = _stage_delete(table, facts, has_null_key)
        table.add_to(staged, orphans.exceptAll(erased_orphans))
    else:
        retained = facts.filter(~has_null_key).union(
            star.fact_sales.filter(has_null_key).exceptAll(erased_orphans)
        )
        staged, _ = _stage_delete(
            table,
            retained.withColumn(MONTH, month_of("order_date")),
            leaving=F.lit(False),
        )
    return staged, erased


def _get_logical_table_name(warehouse: Warehouse, table: Table) -> tuple[str, str]:
    namespace, _, name = table.name.partition(".")
    return namespace.removeprefix(warehouse.prefix), name.removeprefix("stored_")


def _erase_tables(
    warehouse: Warehouse, layers: Layers, subjects: DataFrame
) -> dict[Table, tuple[Version, DataFrame]]:
    """Stage the erasure in every table with customer data, and return each table's staged version and erased rows."""
    layer_by_table = {
        table: _get_logical_table_name(warehouse, table)[0]
        for table in warehouse.tables()
    }
    keys = {
        table: _infer_subject_key(layer, table.current().schema.names)
        for table, layer in layer_by_table.items()
    }
    tasks = {
        table: partial(_erase_rows, table, key, subjects)
        for table, key in keys.items()
        if key is not None
    }
    outcomes = dict(
        zip(tasks, run_concurrently(warehouse.spark, *tasks.values()), strict=True)
    )
    if read_star(warehouse):
        if (sales := warehouse.table("silver", SALES)) in outcomes:
            _, erased_sales = outcomes[sales]
        else:
            erased_sales = _flag_subject_rows(
                layers.silver(SALES),
                _subject_key_from_id(F.col("sls_cust_id")),
                subjects,
            ).filter("claimed")
        _, erased_customers = outcomes[get_gold_table(warehouse, DIM_CUSTOMERS)]
        outcomes[get_gold_table(warehouse, FACT_SALES)] = _erase_facts(
            warehouse, erased_sales, erased_customers
        )
    return outcomes


def _report(
    requests: DataFrame,
    claims: DataFrame,
    outcomes: dict[tuple, tuple[DataFrame, DataFrame]],
) -> DataFrame:
    """Count erased rows per request and table. ``outcomes`` maps (layer, table) to its retained and erased rows."""
    table_cols = ["layer", "table_name"]
    results = [
        (dict(zip(table_cols, name, strict=True)), *dfs)
        for name, dfs in outcomes.items()
        if name not in _UNREPORTED_TABLES
    ]
    erased = union_all(
        prepend_literal_columns(df.select("subject"), **labels)
        for labels, _, df in results
    )
    remaining_counts = union_all(
        prepend_literal_columns(df.agg(F.count("*").alias("rows_left")), **labels)
        for labels, df, _ in results
    )
    matches = claims.join(erased.groupBy("subject", *table_cols).count(), "subject")
    counts = (
        matches.groupBy("request_id", *table_cols)
        .agg(F.sum("count").alias("rows_erased"))
        .join(remaining_counts, table_cols)
    )
    return (
        requests.select("request_id")
        .join(counts, "request_id", "left")
        .fillna(0, "rows_erased")
    )


def apply_erasure_requests(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Erase the rows covered by ``requests`` from a loaded warehouse and return the stored audit report.

    All tables and the report are committed atomically, so an interrupted erasure changes nothing and is safe to
    retry. Reapplying the same requests erases no additional rows.

    After the commit, only superseded folders written by this run are deleted. Folders from earlier runs (listed by
    ``smeltery unused``) and streaming input and checkpoint folders are left in place and logged as warnings.
    """
    spark = warehouse.spark
    audit = warehouse.table("audit", "erasures")
    erasure_id = fingerprint(requests)
    if get_gold_table(warehouse, FACT_SALES).notes().get(STREAMED):
        raise ValueError(
            "The sales of a streamed fact are not in silver, so not all of them can be traced"
        )
    if not has_merged(audit, erasure_id):
        layers = open_layers_with_fallback(warehouse, warehouse.folder)
        update_gold(warehouse, layers)
        request_subjects = materialize(_resolve_request_subjects(requests, layers))
        subjects = materialize(request_subjects.select("subject").distinct())
        try:
            outcomes = _erase_tables(warehouse, layers, subjects)
            rows_by_table = {
                _get_logical_table_name(warehouse, table): (table.read(version), erased)
                for table, (version, erased) in outcomes.items()
            }
            report = prepend_literal_columns(
                _report(requests, request_subjects, rows_by_table),
                erasure_id=erasure_id,
            )
            staged = {table: version for table, (version, _) in outcomes.items()}
            staged[audit] = audit.stage_partitions(
                report, "erasure_id", notes=noting_merge(audit, erasure_id)
            )
        finally:
            # Discard before committing, so that active folders never contain erased rows.
            for table in warehouse.tables():
                table.discard_set_aside()
        gold = {
            name: get_gold_table(warehouse, name)
            for name in (DIM_CUSTOMERS, FACT_SALES)
        }
        commit_gold(
            warehouse,
            {
                name: staged.pop(table)
                for name, table in gold.items()
                if table in staged
            },
            staged,
        )
    stream_dirs = [
        folder
        for table in warehouse.tables()
        for folder in (table.checkpoint_folder, table.replay_folder)
    ]
    for folder in [
        *delete_owned_folders(unused_folders(warehouse)),
        *filter(partial(files.exists, spark), stream_dirs),
    ]:
        log.warning("Erased rows may remain in %s, which is yours to delete", folder)
    return audit.read(partitions=[erasure_id]).drop("erasure_id")


def _load_warehouse(warehouse: Warehouse, folder: str, as_of: datetime) -> None:
    """Load a folder's source tables into bronze, then build silver, both quarantine tables and the star schema."""
    spark = warehouse.spark
    warehouse_dir = warehouse.folder
    bronze_loads = [
        partial(warehouse.table("bronze", name).replace, read_raw(spark, folder, name))
        for name in BRONZE_SCHEMAS
    ]
    run_concurrently(
        spark, *bronze_loads, partial(ingest_rejects, spark, folder, warehouse_dir)
    )
    load_silver(spark, warehouse_dir, warehouse_dir, as_of)
    sales_quarantine(spark, warehouse_dir, warehouse_dir)
    fact_sales(spark, warehouse_dir, warehouse_dir, as_of)


@frees_scratch
def erase_customer(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Apply a folder's erasure requests to every layer and quarantine table, and report the affected tables.

    The report has one row per request and matched table, with no customer names, ids or numbers. A warehouse with
    no star schema is first loaded from the folder's source tables, which are never modified.
    """
    warehouse = Warehouse(spark, target)
    if read_star(warehouse) is None and has_raw_table(spark, folder, CUSTOMERS):
        _load_warehouse(warehouse, folder, as_of)
    return apply_erasure_requests(warehouse, read_raw(spark, folder, ERASURE_REQUESTS))
