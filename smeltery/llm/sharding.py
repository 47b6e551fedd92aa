"""Shard assignment using Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own preference order over the slots of a prime-sized lookup table, and the shards claim their most
preferred free slot in round-robin order. Slots are split evenly, and adding or removing a shard moves few rows between
the other shards. The table has a fixed size, so it is broadcast and assigning a row takes one hash and one lookup.
"""

from collections.abc import Iterator, Sequence
from itertools import cycle, islice
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

DEFAULT_SLOTS = 65_537
# Caps the broadcast size while still allowing 100 slots per shard for 40,000 shards.
MAX_SLOTS = 1 << 22


def _generate_slot_permutation(shard: int, slots: int) -> Iterator[int]:
    """Yield each slot once, in the shard's preference order. Any step works because the slot count is prime."""
    shard_key = str(shard).encode()
    offset = xxh64_intdigest(shard_key, 1) % slots
    step = xxh64_intdigest(shard_key, 2) % (slots - 1) + 1
    return ((offset + i * step) % slots for i in range(slots))


def build_lookup_table(shards: Sequence[int], slots: int = DEFAULT_SLOTS) -> list[int]:
    """Return the shard for each slot. Slot counts per shard differ by at most one, and input order does not matter."""
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % divisor == 0 for divisor in range(2, isqrt(slots) + 1)
    ):
        raise ValueError(
            f"The number of slots must be a prime of at most {MAX_SLOTS}, not {slots}."
        )
    preferences = {
        shard: _generate_slot_permutation(shard, slots) for shard in sorted(shards)
    }
    if not 0 < len(preferences) <= slots:
        raise ValueError(f"There must be between 1 and {slots} shards.")
    slot_to_shard = [None] * slots
    for shard in islice(cycle(preferences), slots):
        slot_to_shard[
            next(slot for slot in preferences[shard] if slot_to_shard[slot] is None)
        ] = shard
    return slot_to_shard


def assign_shards(
    df: DataFrame,
    shards: Sequence[int],
    key: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add or replace the ``slot`` and ``shard`` columns without a shuffle.

    Assignment depends only on the key, which is cast to string so that widening its type moves no rows. Rows with equal
    keys share a shard, as do all rows with a null key. Duplicate rows are kept, and empty input gives empty output.
    """
    shard_ids = pa.array(build_lookup_table(shards, slots), pa.int32())
    lookup = df.sparkSession.createDataFrame(
        pa.table({"slot": pa.array(range(slots), pa.int32()), "shard": shard_ids})
    )
    slot = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(slots)).cast("int")
    return df.withColumn("slot", slot).drop("shard").join(F.broadcast(lookup), "slot")


def write_shards(
    df: DataFrame,
    path: str,
    shards: Sequence[int],
    key: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Write ``df`` as Parquet partitioned by shard to ``path``, which must not exist, and return the data read back.

    Adaptive query execution splits a large shard into several files, so no single task has to write all of it.
    """
    sharded = assign_shards(df, shards, key, slots)
    sharded.hint("rebalance", "shard").write.parquet(
        path, partitionBy="shard", compression="zstd"
    )
    return df.sparkSession.read.schema(sharded.schema).parquet(path)
