"""Daily snapshot of the order backlog: lines that are ordered but not yet shipped.

Order lines are not exploded into one row per open day, because outlier dates could span millennia. Instead, each line
emits deltas on its order, due and shipping dates, and a running sum of those deltas gives the daily balances.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smeltery.functions.keys import normalize_key
from smeltery.functions.measures import total
from smeltery.operators.cleanse import union_all
from smeltery.plans.layers import open_layers
from smeltery.runtime import frees_scratch, materialize
from smeltery.sources.warehouse import Warehouse, full_refresh

FIRST_DAY = date(2021, 1, 1)
LAST_DAY = date(2024, 12, 31)

_FLOW_COLUMNS = ("ordered_lines", "shipped_lines")
_BALANCE_COLUMNS = ("open_lines", "open_orders", "open_amount", "overdue_lines")


def _build_delta(day: Column, **measures: Column) -> Column:
    fields = [
        measures.get(name, F.lit(0)).cast("bigint").alias(name)
        for name in (*_FLOW_COLUMNS, *_BALANCE_COLUMNS)
    ]
    return F.struct(day.alias("day"), *fields)


def _compute_line_deltas(intervals: DataFrame) -> DataFrame:
    order_date, ship_date, lines, amount = map(
        F.col, ("order_date", "shippin_date", "lines", "amount")
    )
    overdue_from = F.greatest(order_date, "due_date")
    overdue = F.when(
        F.isnotnull("due_date") & (overdue_from < ship_date), lines
    ).otherwise(0)
    deltas = F.array(
        _build_delta(
            order_date, ordered_lines=lines, open_lines=lines, open_amount=amount
        ),
        _build_delta(overdue_from, overdue_lines=overdue),
        _build_delta(
            ship_date,
            shipped_lines=lines,
            open_lines=-lines,
            open_amount=-amount,
            overdue_lines=-overdue,
        ),
    )
    return intervals.select("category", F.inline(deltas))


def _compute_order_deltas(intervals: DataFrame) -> DataFrame:
    """Compute open-order deltas, trimming overlapping intervals so an order counts once while any line is open.

    Each order has one row per order date here, so the number of dates bounds the size of its window partition.
    """
    grouped = intervals.filter(F.isnotnull("order")).groupBy(
        "category", "order", "order_date"
    )
    preceding = (
        Window.partitionBy("category", "order")
        .orderBy("order_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    disjoint_intervals = (
        grouped.agg(F.max("shippin_date").alias("until"))
        .withColumn("since", F.greatest("order_date", F.max("until").over(preceding)))
        .filter(F.col("since") < F.col("until"))
    )
    deltas = F.array(
        _build_delta(F.col("since"), open_orders=F.lit(1)),
        _build_delta(F.col("until"), open_orders=F.lit(-1)),
    )
    return disjoint_intervals.select("category", F.inline(deltas))


def compute_daily_backlog(
    facts: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return daily flows and open balances per ``category``, from ``first_day`` through ``last_day``."""
    intervals = materialize(
        facts.filter(F.col("shippin_date") >= F.col("order_date"))
        .groupBy(
            "category",
            normalize_key("order_number").alias("order"),
            "order_date",
            "shippin_date",
            "due_date",
        )
        .agg(F.count("*").alias("lines"), total("sales_amount").alias("amount"))
    )
    calendar_day = F.explode(
        F.sequence(F.lit(first_day), F.lit(last_day), F.expr("INTERVAL 1 DAY"))
    ).alias("day")
    date_spine = (
        intervals.select("category").distinct().select("category", calendar_day)
    )
    # Roll all deltas before first_day into an opening balance on the preceding day.
    snapshot_date = F.greatest("day", F.lit(first_day - timedelta(1))).alias(
        "snapshot_date"
    )
    cumulative_window = Window.partitionBy("category").orderBy("snapshot_date")
    return (
        union_all(
            [
                _compute_line_deltas(intervals),
                _compute_order_deltas(intervals),
                date_spine,
            ],
            fill_missing=True,
        )
        .filter(F.col("day") <= last_day)
        .groupBy(snapshot_date, "category")
        .agg(*[total(name).alias(name) for name in (*_FLOW_COLUMNS, *_BALANCE_COLUMNS)])
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in _BALANCE_COLUMNS}
        )
        .filter(F.col("snapshot_date") >= first_day)
    )


@frees_scratch
def order_backlog(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Write the daily backlog per category: lines ordered and shipped, plus open lines, orders and amount.

    A line is open from its order date through the day before it ships, and overdue from its due date onward. Lines
    with a null order or shipping date, or that ship before they are ordered, are excluded.
    """
    facts = open_layers(spark, folder).sales_with(product=["category"])
    table = Warehouse(spark, target).table("gold", "order_backlog")
    return full_refresh(compute_daily_backlog(facts, first_day, last_day), table)
