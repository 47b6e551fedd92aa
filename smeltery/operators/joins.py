"""Equi-joins that handle data skew, where one join key holds a large share of the rows.

Adaptive query execution (AQE) can split a skewed partition on the left side, and on both sides of an inner join,
without scanning the data first. These joins are structured so that AQE can do so, and salt keys only where it cannot.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from smeltery.functions.keys import normalize_key_if_string
from smeltery.operators.cleanse import drop_null_keys
from smeltery.runtime import (
    get_max_broadcast_bytes,
    measure_memory_bytes,
    hot_rows,
    is_small,
    create_literal_df,
    materialize,
    run_concurrently,
    get_salt_bucket_count,
)

# The sample fraction is chosen so that a key at the hot-key threshold appears about this many times.
SAMPLED_ROWS_PER_HOT_KEY = 100

SKEW_JOIN_SETTING = "spark.sql.adaptive.skewJoin.enabled"

# A hash table cannot spill, so a lookup with more bytes than this per shuffle partition uses a sort-merge join.
MAX_HASHED_BYTES = 64 * 2**20


class Lookup(NamedTuple):
    """A lookup table and its join keys: the main DataFrame's ``key`` is joined to ``table_key``, which is then dropped.

    Set ``is_unique`` if ``table_key`` has no duplicates, to skip hot-key detection on the table. Set ``is_stored`` if
    the table is cheap to re-read, so that ``measured_join`` can be used.
    """

    table: DataFrame
    key: str
    table_key: str
    is_unique: bool = False
    is_stored: bool = False


def find_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the hot keys found by sampling, with their sampled ``count``. Use this only for skew handling."""
    threshold = hot_rows(df.sparkSession)
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / threshold)
    return (
        df.select(*on)
        .sample(fraction, seed=0)
        .groupBy(*on)
        .count()
        .filter(F.col("count") > threshold * fraction)
    )


def _is_skew_join_enabled(spark: SparkSession) -> bool:
    return all(
        spark.conf.get(name).lower() == "true"
        for name in ("spark.sql.adaptive.enabled", SKEW_JOIN_SETTING)
    )


def _estimate_salt_buckets(
    df: DataFrame, on: Sequence[str], key_hash: Column
) -> dict[int, int]:
    """Map the hash of each key that is too large for one task to the number of salt buckets it needs.

    A bucket holds ``hot_rows`` rows or an even share per task, whichever is larger. At most one key per task can exceed
    an even share, so only that many keys are collected, and their buckets total at most twice the task count.
    """
    if is_small(df):
        return {}
    spark = df.sparkSession
    num_tasks = get_salt_bucket_count(df.sparkSession)
    counts = dict(
        find_hot_keys(df, on)
        .select(key_hash, "count")
        .orderBy(F.desc("count"))
        .limit(num_tasks)
        .collect()
    )
    bucket_size = max(
        min(hot_rows(spark), SAMPLED_ROWS_PER_HOT_KEY), sum(counts.values()) / num_tasks
    )
    return {
        key: ceil(count / bucket_size)
        for key, count in counts.items()
        if count > bucket_size
    }


def _add_salt(
    df: DataFrame,
    key_hash: Column,
    buckets: Mapping[int, int],
    replicas: Mapping[int, int],
) -> DataFrame:
    """Add ``_salt``: one salt value for keys in ``buckets``, a row per salt value for keys in ``replicas``, else 0.

    For keys in ``buckets``, the salt is derived from the input partition ID, which is stable across task retries and
    spreads out identical rows.
    """
    salt_plan = [
        (key, buckets.get(key, 1), replicas.get(key, 1))
        for key in {*buckets, *replicas}
    ]
    plan_df = F.broadcast(
        create_literal_df(
            df.sparkSession, salt_plan, "_hash bigint, _pieces int, _repeats int"
        )
    )
    bucket_id = F.spark_partition_id() % F.coalesce("_pieces", F.lit(1))
    replica_id = F.explode(F.sequence(F.lit(0), F.coalesce("_repeats", F.lit(1)) - 1))
    replicated = df.join(plan_df, key_hash == F.col("_hash"), "left").withColumn(
        "_salt", replica_id
    )
    return replicated.select(
        *df.columns, (F.col("_salt") + bucket_id).alias("_salt"), "_repeats"
    )


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    key_source: DataFrame | None = None,
    right_is_unique: bool = False,
) -> DataFrame:
    """Join on shared columns with skew handling; ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.

    Spark broadcasts a right side that is under the broadcast threshold. If only the left side is that small, as a
    streaming micro-batch may be, the right side is first filtered to the left side's keys without a shuffle.

    Otherwise, any side that AQE will not split is sampled for hot keys: the right side of a left join, and the others
    only if AQE skew handling is disabled. A hot key's rows are spread across salt buckets on the side that has more
    of them, and replicated to every bucket on the other side.

    ``condition`` is an additional join predicate. ``key_source`` is a cheaper DataFrame to read keys from instead
    of ``left``; it must contain every key of ``left`` that can match.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"Unsupported join type: {how}")
    right, left_keys = drop_null_keys(right, on), (
        left if key_source is None else key_source
    )
    if not is_small(right) and is_small(left_keys):
        right = materialize(
            _join(right, left_keys.select(*on).distinct(), on, "semi", None)
        )
    if is_small(right):
        return _join(left, right, on, how, condition)

    # Equal keys must have the same hash even if they are int on one side and bigint on the other.
    common_types = left.select(*on).union(right.select(*on)).schema
    key_hash, right_hash = (
        F.xxhash64(
            *[F.col(prefix + key.name).cast(key.dataType) for key in common_types]
        )
        for prefix in ("", "_right_")
    )
    salt_manually = not _is_skew_join_enabled(left.sparkSession)
    sample_right = not right_is_unique and (
        how == "left" and condition is None or how == "inner" and salt_manually
    )
    left_buckets, right_buckets = run_concurrently(
        left.sparkSession,
        lambda: (
            _estimate_salt_buckets(left_keys, on, key_hash) if salt_manually else {}
        ),
        lambda: _estimate_salt_buckets(right, on, key_hash) if sample_right else {},
    )
    right_splits = {
        key: buckets
        for key, buckets in right_buckets.items()
        if buckets > left_buckets.get(key, 1)
    }
    left_splits = {
        key: buckets for key, buckets in left_buckets.items() if key not in right_splits
    }
    if not left_splits and not right_splits:
        # AQE splits a skewed join only if no adjacent operator shares its shuffle. The extra hash key ensures that.
        hashes_match = key_hash == right_hash
        return _join(
            left,
            right,
            on,
            how,
            hashes_match if condition is None else hashes_match & condition,
        )

    salted_left = _add_salt(left, key_hash, left_splits, right_splits)
    salted_right = _add_salt(right, key_hash, right_splits, left_splits).drop(
        "_repeats"
    )
    joined = _join(
        salted_left,
        salted_right.withColumn("_matched", F.lit(True)),
        [*on, "_salt"],
        how,
        condition,
    )
    if how == "left" and right_splits:
        # These keys are known to exist on the right, so a replica without a match is not a real unmatched row.
        joined = joined.filter(
            F.col("_matched") | (F.coalesce("_repeats", F.lit(1)) == 1)
        )
    return joined.drop("_salt", "_matched", "_repeats")


def measured_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    key_source: DataFrame | None = None,
    right_is_unique: bool = False,
) -> DataFrame:
    """Return the same rows as ``balanced_join``, optimized for a much smaller right side that is cheap to re-read.

    The right side is measured first. If it is under ``get_max_broadcast_bytes``, it is broadcast and the left side is
    not shuffled. Otherwise, a shuffle hash join avoids sorting the left side, provided the hash tables fit in memory.
    """
    spark = left.sparkSession
    if not is_small(right) and not is_small(left if key_source is None else key_source):
        right = drop_null_keys(right, on)
        right_bytes = measure_memory_bytes(right)
        if right_bytes < get_max_broadcast_bytes(spark):
            return _join(left, F.broadcast(right), on, how, None)
        if right_bytes <= MAX_HASHED_BYTES * int(
            spark.conf.get("spark.sql.shuffle.partitions")
        ):
            right = right.hint("shuffle_hash")
    return balanced_join(
        left, right, on, how, key_source=key_source, right_is_unique=right_is_unique
    )


def _join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    """Join two DataFrames, preserving the left column order and dropping the right side's join keys."""
    right_aliases = {key: f"_right_{key}" for key in on}
    predicates = [F.col(key) == F.col(alias) for key, alias in right_aliases.items()]
    if condition is not None:
        predicates.append(condition)
    return left.join(right.withColumnsRenamed(right_aliases), predicates, how).drop(
        *right_aliases.values()
    )


def materialize_for_join(df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Materialize an expensive DataFrame if joining it to any of ``other_dfs`` would scan its keys first."""
    scans_keys = is_small(df) or not _is_skew_join_enabled(df.sparkSession)
    return materialize(df) if scans_keys and not all(map(is_small, other_dfs)) else df


def filter_by_key_membership(
    df: DataFrame, key: str, keys_df: DataFrame, how: str = "semi"
) -> DataFrame:
    """Keep (``semi``) or drop (``anti``) the rows whose ``key`` appears in the single-column ``keys_df``.

    String comparison ignores case and trailing spaces, and null matches null.
    """

    def build_null_safe_key(source_df: DataFrame, column: str) -> Column:
        return F.struct(
            normalize_key_if_string(source_df, column).alias("value")
        ).alias("_key")

    distinct_keys = keys_df.select(
        build_null_safe_key(keys_df, keys_df.columns[0])
    ).distinct()
    return measured_join(
        df.select("*", build_null_safe_key(df, key)), distinct_keys, ["_key"], how
    ).drop("_key")


def enrich_master(
    master: DataFrame, lookups: Sequence[Lookup], exact: bool = False
) -> DataFrame:
    """Left join several lookup tables onto the master DataFrame.

    Unmatched rows are kept with nulls. Duplicate lookup keys deliberately multiply the row, so that the
    fan-out check can report them. String keys ignore case and trailing spaces unless ``exact`` is set,
    and null keys never match.
    """
    # Non-string keys are compared as is, so skip the copy, which would widen every shuffled row.
    join_keys = [
        (
            f"_key_{index}"
            if isinstance(master.schema[lookup.key].dataType, StringType)
            else lookup.key
        )
        for index, lookup in enumerate(lookups)
    ]
    normalized_keys = {
        name: normalize_key_if_string(master, lookup.key, exact)
        for name, lookup in zip(join_keys, lookups, strict=True)
        if name != lookup.key
    }
    enriched = keyed_df = master.withColumns(normalized_keys)
    for key, lookup in zip(join_keys, lookups, strict=True):
        columns = lookup.table.drop(lookup.table_key).columns
        table = lookup.table.select(
            *columns,
            normalize_key_if_string(lookup.table, lookup.table_key, exact).alias(key),
        )
        join_fn = measured_join if lookup.is_stored else balanced_join
        enriched = join_fn(
            enriched,
            table,
            [key],
            "left",
            key_source=keyed_df,
            right_is_unique=lookup.is_unique,
        )
    return enriched.drop(*normalized_keys)


def lookup_join(df: DataFrame, lookup: Lookup, exact: bool = False) -> DataFrame:
    """Left join a single lookup table, with the same semantics as ``enrich_master``."""
    return enrich_master(df, [lookup], exact)


def count_matches(master: DataFrame, lookups: Mapping[str, Lookup]) -> DataFrame:
    """Add a column per named lookup counting the rows ``enrich_master`` would match, without duplicating master rows.

    Most keys match exactly one row, so for a large lookup only keys with zero or multiple matches are joined, and only
    distinct keys are shuffled to find them. If those keys can be broadcast, the master rows are not shuffled.
    """
    keys = {name: f"_key_{name}" for name in lookups}
    keyed_df = master.withColumns(
        {
            keys[name]: normalize_key_if_string(master, lookup.key)
            for name, lookup in lookups.items()
        }
    )
    # Match count for keys missing from the joined counts. A small lookup is joined in full, so its default is 0.
    default_counts = {
        name: 0 if is_small(lookup.table) else 1 for name, lookup in lookups.items()
    }

    def build_count_lookup(name: str, lookup: Lookup) -> Lookup:
        key = keys[name]
        df = lookup.table.select(
            normalize_key_if_string(lookup.table, lookup.table_key).alias(key),
            F.lit(1).alias(name),
        )
        if default_counts[name]:
            df = df.union(keyed_df.select(key, F.lit(0)))
        counts = (
            df.groupBy(key)
            .agg(F.sum(name).alias(name))
            .filter(F.col(name) != default_counts[name])
        )
        return Lookup(materialize(counts), key, key, is_unique=True, is_stored=True)

    def get_match_count(name: str) -> Column:
        return F.when(F.isnull(keys[name]), 0).otherwise(
            F.coalesce(name, F.lit(default_counts[name]))
        )

    count_lookups = run_concurrently(
        master.sparkSession,
        *[partial(build_count_lookup, *item) for item in lookups.items()],
    )
    joined = enrich_master(keyed_df, count_lookups, exact=True)
    return joined.withColumns({name: get_match_count(name) for name in lookups}).drop(
        *keys.values()
    )


def find_unknown_keys(
    aggregated: DataFrame, known_keys: DataFrame, key: str
) -> DataFrame:
    """Return the rows whose ``key`` is not in ``known_keys``. Both inputs must have one row per key.

    Uses an outer join because Spark may push an anti join below the aggregation, which would shuffle every
    row of a hot key to one task.
    """
    flagged_keys = known_keys.select(key, F.lit(True).alias("_known"))
    return (
        aggregated.join(flagged_keys, key, "left")
        .filter(F.isnull("_known"))
        .drop("_known")
    )


def flag_unmatched(
    df: DataFrame, flag_column: str, lookup: Lookup, exact: bool = False
) -> DataFrame:
    """Add ``flag_column``, which is true where the row's key is null or missing from the lookup.

    When the lookup is too large to broadcast, only distinct keys are shuffled to find the missing ones.
    Those are usually few enough to broadcast instead, which avoids shuffling the full rows.
    """
    keyed_df = df.withColumn("_key", normalize_key_if_string(df, lookup.key, exact))
    known_keys = lookup.table.select(
        normalize_key_if_string(lookup.table, lookup.table_key, exact).alias("_key")
    ).distinct()
    if is_small(known_keys):
        keys_df = known_keys
        is_unmatched = F.isnull("_listed")
    else:
        missing_keys = materialize(
            find_unknown_keys(keyed_df.select("_key").distinct(), known_keys, "_key")
        )
        # distinct() tells Spark the keys are unique, so it can prune the join from plans that do not use the flag.
        keys_df = missing_keys.distinct()
        is_unmatched = F.isnotnull("_listed") | F.isnull("_key")
    joined = balanced_join(
        keyed_df,
        keys_df.withColumn("_listed", F.lit(True)),
        ["_key"],
        "left",
        right_is_unique=True,
    )
    return joined.withColumn(flag_column, is_unmatched).drop("_key", "_listed")
