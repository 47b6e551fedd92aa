"""Spark session utilities: shared scratch space, size estimation and concurrent actions."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from smeltery.sources import files

# A key or window partition with more rows than this is split across several tasks.
HOT_ROWS_SETTING = "spark.smeltery.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

MAX_CONCURRENT_ACTIONS = 8

# A table is broadcast if its measured size is within both this fraction of the smallest heap and this byte limit.
BROADCAST_HEAP_FRACTION = 0.1
MAX_BROADCAST_BYTES = 256 * 2**20
# Per-row hash table overhead, excluding the values.
ROW_OVERHEAD_BYTES = 32

SMALL_TASK_BYTES = 16 * 2**20

_checkpoint_setup_lock = threading.Lock()
_conf_override_lock = threading.Lock()
_active_conf_overrides: dict[tuple, tuple[int, ExitStack]] = {}
_active_scratch_space: ContextVar[files.ScratchFolder | None] = ContextVar(
    "scratch_space", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if configured_dir:
        return configured_dir
    sc = spark.sparkContext
    with _checkpoint_setup_lock:
        if sc.getCheckpointDir() is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="smeltery-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, valid until the application or active ``scratch_space`` ends."""
    scratch = _active_scratch_space.get() or files.ScratchFolder(
        spark, get_checkpoint_dir(spark)
    )
    return f"{scratch.path}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete data materialised inside the block on exit, so that a streaming job does not fill the disk."""
    scratch = files.ScratchFolder(spark, get_checkpoint_dir(spark))
    token = _active_scratch_space.set(scratch)
    try:
        yield
    finally:
        _active_scratch_space.reset(token)
        scratch.remove()


def frees_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to run in its own ``scratch_space``. Its result must read only persisted tables."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> DataFrame:
        with scratch_space(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def keeps_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to materialise its result and delete its intermediate scratch data."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> DataFrame:
        path = new_scratch_path(spark, "rows")
        with scratch_space(spark):
            return materialize(job(spark, *args, **kwargs), path)

    return wrapper


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to scratch space, or to a given new ``path``, and read them back.

    The result is computed once, survives executor loss and has a known size, which Spark uses to
    choose join strategies.
    """
    path = path or new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimiser's size estimate for ``rows`` without triggering a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the session's broadcast threshold."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def measure_memory_bytes(rows: DataFrame) -> int:
    """Scan ``rows`` to estimate their size as an in-memory hash table, for which file size is a poor proxy."""

    def estimate_bytes(value: Column, data_type: DataType) -> Column:
        if isinstance(data_type, StructType):
            return sum(
                (
                    estimate_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                F.lit(16),
            )
        if isinstance(data_type, ArrayType):
            return F.zeroifnull(
                F.aggregate(
                    value,
                    F.lit(24),
                    lambda acc, x: acc + estimate_bytes(x, data_type.elementType),
                )
            )
        return (
            F.zeroifnull(F.octet_length(value)) + 16
            if isinstance(data_type, StringType)
            else F.lit(8)
        )

    row_bytes = sum(
        (estimate_bytes(rows[field.name], field.dataType) for field in rows.schema),
        F.lit(ROW_OVERHEAD_BYTES),
    )
    return rows.agg(F.sum(row_bytes)).first()[0] or 0


def _get_conf_bytes(spark: SparkSession, name: str, default: str) -> int:
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(name, default)
    )


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the size limit for a broadcast table, per ``measure_memory_bytes``, or 0 if broadcasts are disabled."""
    if spark._jconf.autoBroadcastJoinThreshold() <= 0:
        return 0
    roles = (
        ["driver"]
        if spark.sparkContext.master.partition("[")[0] == "local"
        else ["driver", "executor"]
    )
    min_heap_bytes = min(
        _get_conf_bytes(spark, f"spark.{role}.memory", "1g") for role in roles
    )
    max_result_bytes = (
        _get_conf_bytes(spark, "spark.driver.maxResultSize", "1g")
        or MAX_BROADCAST_BYTES
    )
    return min(
        int(min_heap_bytes * BROADCAST_HEAP_FRACTION),
        max_result_bytes,
        MAX_BROADCAST_BYTES,
    )


def hot_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is considered too skewed for a single task."""
    return int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def get_salt_bucket_count(spark: SparkSession) -> int:
    """Return the number of salt buckets to spread a hot key across."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], Any],
    at_most: int = MAX_CONCURRENT_ACTIONS,
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(at_most) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings inside the block and restore them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Like ``configured``, but reference-counted across threads: the last block to exit restores the settings."""
    key = (spark, *settings)
    with _conf_override_lock:
        ref_count, exit_stack = _active_conf_overrides.get(key, (0, ExitStack()))
        if not ref_count:
            exit_stack.enter_context(configured(spark, settings))
        _active_conf_overrides[key] = ref_count + 1, exit_stack
    try:
        yield
    finally:
        with _conf_override_lock:
            ref_count, exit_stack = _active_conf_overrides.pop(key)
            if ref_count > 1:
                _active_conf_overrides[key] = ref_count - 1, exit_stack
            else:
                exit_stack.close()


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Cap scan and shuffle partition sizes inside the block, so that larger inputs produce more tasks.

    Spark sizes partitions by compressed bytes, but a task that sorts or aggregates needs 10 to 30 times that in memory.
    """
    defaults = {
        "spark.sql.files.maxPartitionBytes": "128m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
    }
    sizes = {
        name: min(_get_conf_bytes(spark, name, default), SMALL_TASK_BYTES)
        for name, default in defaults.items()
    }
    with tuned(spark, {name: str(size) for name, size in sizes.items()}):
        yield


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python tuples without starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
