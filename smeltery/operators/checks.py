"""Data quality checks. Each returns the failing rows, so an empty result means that the check passed."""

from collections.abc import Mapping, Callable, Sequence
from datetime import datetime
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions import ColumnOrName, as_column, faults
from smeltery.functions.keys import normalize_key_if_string
from smeltery.functions.measures import total
from smeltery.operators.cleanse import prepend_literal_columns, union_all
from smeltery.operators.history import latest_first_order
from smeltery.operators.joins import Lookup, flag_unmatched, find_unknown_keys
from smeltery.operators.ordered import add_group_row_number


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine boolean conditions with OR."""
    return reduce(or_, conditions)


def sort_report(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sort a report in ascending order, nulls first.

    The source partition ID is the final sort key, so many rows with equal values do not skew a single task.
    """
    with_partition_id = rows.withColumn("_origin", F.spark_partition_id())
    return with_partition_id.orderBy(*map(F.asc_nulls_first, columns), "_origin").drop(
        "_origin"
    )


def _unpivot_invalid_values(
    rows: DataFrame,
    columns: Sequence[str],
    is_invalid: Callable[[str], Column],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return invalid values as ``column_name`` and ``value``, unpivoting only the rows that contain one."""
    invalid_rows = rows.filter(any_of([is_invalid(name) for name in columns]))
    return invalid_rows.unpivot(
        list(keep), list(columns), "column_name", "value"
    ).filter(is_invalid("value"))


def check_whitespace(
    rows: DataFrame, columns: Sequence[str], leading_only: bool = False
) -> DataFrame:
    """Return values with leading or trailing spaces; ``has_leading`` flags those with a leading space."""
    padded = _unpivot_invalid_values(
        rows, columns, lambda name: faults.is_padded(name, leading_only)
    )
    return padded.withColumn(
        "has_leading", faults.is_padded("value", leading_only=True)
    )


def check_non_negative(rows: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is null or negative."""
    return rows.filter(faults.is_missing_or_negative(column))


def check_period_order(rows: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Return rows whose period ends before it starts."""
    return rows.filter(faults.is_after_any(start_col, [end_col]))


def check_int_dates(
    rows: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    min_date: int = faults.EARLIEST_INT_DATE,
    max_date: int = faults.LATEST_INT_DATE,
) -> DataFrame:
    """Return invalid ``yyyymmdd`` values with their ``reason`` and the ``keep`` columns. Zero is reported as null."""
    unpivoted = rows.unpivot(list(keep), list(columns), "column_name", "value")
    classified = unpivoted.withColumn(
        "reason", faults.classify_int_date_error("value", min_date, max_date)
    )
    return classified.filter(F.col("reason").isNotNull()).withColumn(
        "value", F.nullifzero("value")
    )


def check_date_sequence(
    rows: DataFrame, first_col: str, later_cols: Sequence[str]
) -> DataFrame:
    """Return rows where the date in ``first_col`` is after any date in ``later_cols``."""
    return rows.filter(faults.is_after_any(first_col, later_cols))


def check_measures(
    rows: DataFrame, amount_col: str, quantity_col: str, price_col: str
) -> DataFrame:
    """Return rows whose amount, quantity or price is null, non-positive or inconsistent with the others."""
    return rows.filter(
        faults.has_inconsistent_measures(amount_col, quantity_col, price_col)
    )


def check_future_dates(rows: DataFrame, column: str, as_of: datetime) -> DataFrame:
    """Return rows dated after the ``as_of`` date."""
    return rows.filter(faults.is_future(column, as_of))


def _count_by_key(
    rows: DataFrame, keys: Sequence[str], count_col: str, exact: bool
) -> DataFrame:
    return rows.groupBy(
        *[normalize_key_if_string(rows, key, exact).alias(key) for key in keys]
    ).agg(F.count("*").alias(count_col))


def _is_duplicate_or_null(count_col: str, keys: Sequence[str]) -> Column:
    return any_of([F.col(count_col) > 1, *map(F.isnull, keys)])


def key_violations(
    rows: DataFrame, keys: Sequence[str], exact: bool = False
) -> DataFrame:
    """Return duplicate or null keys, with their row counts in ``total_duplicates``."""
    return _count_by_key(rows, keys, "total_duplicates", exact).filter(
        _is_duplicate_or_null("total_duplicates", keys)
    )


def join_fanout(
    joined: DataFrame, keys: Sequence[str], exact: bool = False
) -> DataFrame:
    """Return keys with multiple rows after a join, counted in ``duplicates``. A single null key is allowed."""
    return _count_by_key(joined, keys, "duplicates", exact).filter(
        F.col("duplicates") > 1
    )


def find_duplicate_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    tie_break: Sequence[str] = (),
    exact: bool = False,
) -> DataFrame:
    """Return all rows with a duplicate or null key, numbered latest first in ``flag_last``."""
    partition_keys = [normalize_key_if_string(rows, key, exact) for key in keys]
    ranked = add_group_row_number(
        rows,
        "flag_last",
        partition_keys,
        latest_first_order(order_by, tie_break),
        group_size="_rows",
    )
    return ranked.filter(_is_duplicate_or_null("_rows", keys)).drop("_rows")


def _satisfies_not_in(parent: Lookup) -> Column:
    """Return a condition that is true when an unmatched key satisfies SQL ``NOT IN``."""
    parent_has_null = parent.table.agg(F.bool_or(F.isnull(parent.table_key))).scalar()
    parent_is_empty = parent_has_null.isNull()
    return parent_is_empty | (~parent_has_null & F.isnotnull(parent.key))


def find_orphan_rows(
    child: DataFrame, parent: Lookup, null_aware: bool = True, exact: bool = False
) -> DataFrame:
    """Return child rows with no matching key in the parent.

    With ``null_aware``, SQL ``NOT IN`` semantics apply: null means unknown, so null child keys are not reported
    and any null parent key suppresses all orphans, while an empty parent makes every row an orphan. Unlike
    ``NOT IN``, this does not force a broadcast of the parent. Without ``null_aware``, nulls never match.
    """
    unmatched = (
        flag_unmatched(child, "_orphan", parent, exact)
        .filter("_orphan")
        .drop("_orphan")
    )
    return unmatched.filter(_satisfies_not_in(parent)) if null_aware else unmatched


def find_orphan_keys(
    child: DataFrame, parent: Lookup, exact: bool = False
) -> DataFrame:
    """Return the keys ``find_orphan_rows`` would report, with their ``row_count``. Shuffles counts, not full rows."""
    parent_keys = parent.table.select(
        normalize_key_if_string(parent.table, parent.table_key, exact).alias(parent.key)
    ).distinct()
    counts = _count_by_key(child, [parent.key], "row_count", exact)
    return find_unknown_keys(counts, parent_keys, parent.key).filter(
        _satisfies_not_in(parent)
    )


def find_orphan_normalized_keys(
    child: DataFrame, cleaned_key: Column, parent: Lookup, null_aware: bool = True
) -> DataFrame:
    """Return ``cleaned_key`` values missing from the parent, to check whether key cleansing is sufficient."""
    return find_orphan_rows(
        child.select(cleaned_key.alias(parent.key)), parent, null_aware
    )


def star_integrity(fact: DataFrame, **dimensions: Lookup) -> DataFrame:
    """Return fact rows with an unmatched dimension key. Each keyword names the flag column for its dimension."""
    flagged = fact
    for flag_col, dimension in dimensions.items():
        flagged = flag_unmatched(flagged, flag_col, dimension)
    return flagged.filter(any_of([F.col(flag_col) for flag_col in dimensions]))


def reconcile_sources(
    rows: DataFrame, columns: Sequence[str], resolved: ColumnOrName
) -> DataFrame:
    """Return each distinct combination of source values with its resolved value, sorted by ``columns``."""
    return sort_report(rows.select(*columns, as_column(resolved)).distinct(), columns)


class Rule(NamedTuple):
    """A data quality rule. Each row is one violation, unless ``violations`` gives a per-row condition or count."""

    table_name: str
    rule: str
    column_name: str
    rows: DataFrame
    violations: Column | None = None


def quality_report(rules: Sequence[Rule]) -> DataFrame:
    """Count the violations of every rule. Rules on the same DataFrame share a scan, and all share one aggregation."""
    rules_by_df: dict[int, dict[str, Rule]] = {}
    named_rules = {f"_rule_{index}": rule for index, rule in enumerate(rules)}
    for name, rule in named_rules.items():
        rules_by_df.setdefault(id(rule.rows), {})[name] = rule
    violations = union_all(
        map(_evaluate_rules, rules_by_df.values()), fill_missing=True
    )
    results = violations.agg(
        F.array(
            *[_rule_result_struct(name, rule) for name, rule in named_rules.items()]
        ).alias("findings")
    )
    return results.select(F.inline("findings")).withColumn(
        "passed", F.col("violations") == 0
    )


def _evaluate_rules(rules: Mapping[str, Rule]) -> DataFrame:
    """Evaluate rules that share a DataFrame, returning one violation count column per rule."""
    counts = {
        name: F.lit(1 if rule.violations is None else rule.violations)
        for name, rule in rules.items()
    }
    return next(iter(rules.values())).rows.select(
        [count.cast("bigint").alias(name) for name, count in counts.items()]
    )


def _rule_result_struct(count_col: str, rule: Rule) -> Column:
    metadata_cols = [
        F.lit(getattr(rule, name)).alias(name)
        for name in ("table_name", "rule", "column_name")
    ]
    return F.struct(*metadata_cols, total(count_col).alias("violations"))


def union_layers(**reports: DataFrame) -> DataFrame:
    """Union the same report from several layers, prepending a ``layer`` column that identifies the source."""
    return union_all(
        prepend_literal_columns(rows, layer=layer) for layer, rows in reports.items()
    )
