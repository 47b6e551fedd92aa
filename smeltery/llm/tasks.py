"""Helpers that corpus operators use to pass rows to Python tasks as Arrow batches, split into size-limited chunks."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from smeltery.runtime import estimate_size_bytes, new_scratch_path, get_checkpoint_dir
from smeltery.sources import files

# Vectorised steps process about this much text at a time, which bounds memory use and improves CPU cache locality.
CHUNK_BYTES = 1 << 20

Batches = Iterable[pa.RecordBatch]

_ship_lock = threading.Lock()
_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library as a zip file on shared storage, so current and future executors can import it."""
    with _ship_lock:
        if spark.sparkContext in _contexts_with_library:
            return
        package_dir = Path(__file__).resolve().parents[1]
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{files.ScratchFolder(spark, get_checkpoint_dir(spark)).path}/{package_dir.name}-tasks.zip"
        files.write_bytes_atomically(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _contexts_with_library.add(spark.sparkContext)


def to_utf8(text: str | Column) -> Column:
    """Convert a text column to valid UTF-8 bytes, treating null as the empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit(""))).cast("binary")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame that is too small to be read in parallel. Larger DataFrames are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    return (
        df.repartition(parallelism)
        if CHUNK_BYTES < size_bytes < 4 * CHUNK_BYTES * parallelism
        else df
    )


def materialize_bucketed(df: DataFrame, column: str, buckets: int) -> DataFrame:
    """Write ``df`` to scratch space bucketed by ``column`` and read it back, to avoid later shuffles on that column.

    Bucketing metadata requires a catalog table. The table is external, so it is dropped right away without losing data.
    """
    spark = df.sparkSession
    name = f"scratch_{uuid.uuid4().hex}"
    limit = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    df.write.bucketBy(min(buckets, limit), column).saveAsTable(
        name, "parquet", path=new_scratch_path(spark, "buckets")
    )
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def sample_by_id(df: DataFrame, max_rows: int, total_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` of ``total_rows`` rows by taking the lowest ``id`` hashes.

    A limit sends each partition's top rows to a single task, so rows are first filtered by a hash threshold.
    """
    fraction = min((2 * max_rows + 100) / max(total_rows, 1), 1)
    id_hash = F.xxhash64("id")
    return (
        df.where(id_hash <= int(fraction * 2**64) - 2**63 - 1)
        .orderBy(id_hash, "id")
        .limit(max_rows)
    )


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``id`` and UTF-8 ``text``, so that other input columns cannot collide with intermediate ones."""
    return docs.select(F.col(id_column).alias("id"), to_utf8(text_column).alias("text"))


def get_column_type(df: DataFrame, column: str) -> str:
    """Return a column's data type as a DDL string."""
    return df.schema[column].dataType.simpleString()


def chunks(
    batches: Batches,
    column: str = "text",
    limit: int = CHUNK_BYTES,
    length: Callable = pc.binary_length,
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into chunks whose total ``column`` length exceeds ``limit`` by at most one value."""
    for batch in batches:
        chunk_ids = (
            lengths_to_offsets(length(batch[column]).to_numpy() + 1)[:-1] // limit
        )
        for offset, n_rows in zip(
            *np.unique(chunk_ids, return_index=True, return_counts=True)[1:],
            strict=True,
        ):
            yield batch.slice(offset, n_rows)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[tuple]], schema: str | StructType
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield tuples of columns in ``schema`` order."""
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    spark: SparkSession,
    text: str | Column,
    func: Callable[[list[bytes]], Iterable],
    dtype: str,
) -> Column:
    """Compute a column of type ``dtype``. ``func`` takes a chunk of UTF-8 texts and returns one value per text."""
    ship_library(spark)
    result_type = DataType.fromDDL(dtype)
    arrow_type = to_arrow_type(result_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        text_chunks = chunks([pa.record_batch({"text": texts})])
        results = [
            pa.array(func(chunk["text"].to_pylist()), arrow_type)
            for chunk in text_chunks
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(process_batch, result_type)(to_utf8(text))
