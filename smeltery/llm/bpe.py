"""Byte-level BPE tokenization using a global shuffle of distinct words.

1. Split texts into pre-tokens (words) and dictionary-encode them per block of documents. Each position stores only its
   word's dictionary index (slot), so even a very frequent word is shuffled only once per block.
2. Hash-partition the words into buckets and encode each distinct word in the corpus exactly once.
3. Join the token IDs back to their blocks and reassemble each text by position, without shuffling the positions again.

The positions of each chunk are packed into one row, as are the words of each (block, bucket) pair. Storing one row per
position or word would take many times the size of the corpus.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import cache, partial
from itertools import chain, count, groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from xxhash import xxh3_64_intdigest

from smeltery.llm.bpe_merges import Ranks, encode_word, pre_tokenize
from smeltery.llm.packing import pack_numbers, pack_words, unpack_numbers, unpack_words
from smeltery.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    chunks,
    map_batches,
    materialize_bucketed,
    lengths_to_offsets,
    ship_library,
    select_id_and_text,
    get_column_type,
)
from smeltery.runtime import estimate_size_bytes, get_salt_bucket_count

# Flush a block once it holds this much text, to bound task memory during pre-tokenization and reassembly.
DEFAULT_BLOCK_BYTES = 64 << 20

# Gives about 1M words per bucket for 20B distinct words, while keeping the number of shuffle rows per block low.
_BUCKET_SOFT_LIMIT = 1 << 14


def compute_bucket_count(corpus_bytes: int, block_bytes: int, tasks: int) -> int:
    """Return the bucket count: about one per block up to a soft limit, rounded up to a multiple of ``tasks``.

    A task caches the words of one bucket at a time, so running fewer tasks does not increase memory per task.
    """
    return tasks * ceil(
        min(corpus_bytes // block_bytes + 1, _BUCKET_SOFT_LIMIT) / tasks
    )


def _pack_positions(slots: np.ndarray, num_known_slots: int) -> bytes:
    """Pack the slot of each position. Slots are assigned sequentially, so a word's first occurrence is stored as 0."""
    is_new = (
        slots
        > np.maximum.accumulate(np.concatenate([[num_known_slots - 1], slots]))[:-1]
    )
    return pack_numbers(
        np.concatenate([[num_known_slots], np.where(is_new, 0, slots + 1)])
    )


def _unpack_positions(packed: bytes) -> np.ndarray:
    num_known_slots, codes = np.split(unpack_numbers(packed), [1])
    return np.where(codes == 0, num_known_slots + np.cumsum(codes == 0), codes) - 1


def _bucket_words(block_id: int, words: list[bytes], buckets: int) -> tuple:
    """Hash-partition a block's words into one packed row per bucket. ``words`` must be in slot order."""
    slots_by_bucket = defaultdict(list)
    for slot, word in enumerate(words):
        slots_by_bucket[xxh3_64_intdigest(word) % buckets].append(slot)
    slot_deltas = [
        pack_numbers(np.diff(slots, prepend=0)) for slots in slots_by_bucket.values()
    ]
    packed = [
        pack_words(words[slot] for slot in slots) for slots in slots_by_bucket.values()
    ]
    return (
        [block_id] * len(packed),
        *[pa.nulls(len(packed))] * 3,
        list(slots_by_bucket),
        slot_deltas,
        packed,
    )


def _pre_tokenize_blocks(
    buckets: int, block_bytes: int, batches: Batches
) -> Iterator[tuple]:
    """Yield one row of positions per chunk of texts, and the bucketed words at the end of each block."""
    block_id = TaskContext.get().partitionId() << 32
    slot_by_word = defaultdict(count().__next__)
    size_bytes = 0
    for chunk in chunks(batches, limit=min(4 * CHUNK_BYTES, block_bytes)):
        words, word_indices, counts = pre_tokenize(chunk["text"].to_pylist())
        num_known_slots = len(slot_by_word)
        slots = np.fromiter(map(slot_by_word.__getitem__, words), np.int32, len(words))[
            word_indices
        ]
        ids = pa.ListArray.from_arrays([0, len(chunk)], chunk["id"])
        yield [block_id], ids, [pack_numbers(counts)], [
            _pack_positions(slots, num_known_slots)
        ], *[pa.nulls(1)] * 3
        size_bytes += chunk["text"].nbytes
        if size_bytes >= block_bytes:
            yield _bucket_words(block_id, list(slot_by_word), buckets)
            block_id = block_id + 1
            slot_by_word = defaultdict(count().__next__)
            size_bytes = 0
    yield _bucket_words(block_id, list(slot_by_word), buckets)


def _encode_word_buckets(ranks: Broadcast, batches: Batches) -> Iterator[tuple]:
    """Encode each row's words as token IDs. Rows arrive sorted by bucket, and the cache is reset for each bucket."""
    rows = (row for chunk in chunks(batches, "words") for row in chunk.to_pylist())
    for _, bucket_rows in groupby(rows, itemgetter("bucket")):
        encode_cached = cache(lambda word: tuple(encode_word(word, ranks.value)))
        for row in bucket_rows:
            encoded = list(map(encode_cached, unpack_words(row["words"])))
            lengths = list(map(len, encoded))
            tokens = np.fromiter(chain.from_iterable(encoded), np.uint32)
            yield [row["block"]], [row["slots"]], [pack_numbers(lengths)], [
                pack_numbers(tokens)
            ]


def _broadcast_token_bytes(spark: SparkSession, ranks: Ranks) -> Broadcast:
    """Broadcast the token-to-bytes lookup table, which has one row per vocabulary entry."""
    tokens = pa.array(ranks.values(), pa.int32())
    token_bytes = pa.array(ranks.keys(), pa.binary())
    return spark.sparkContext.broadcast(
        pa.record_batch({"token": tokens, "bytes": token_bytes})
    )


def _decode_token_lists(vocab: pa.RecordBatch, token_lists: pa.Array) -> pa.Array:
    """Decode each list of token IDs by looking up the tokens' bytes and concatenating them in order."""
    tokens = token_lists.flatten()
    offsets = lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
    token_bytes = vocab["bytes"].take(pc.index_in(tokens, vocab["token"]))
    return pc.binary_join(pa.ListArray.from_arrays(offsets, token_bytes), b"")


def _reassemble_block(layout: pa.Table, encoded_words: pa.Table) -> pa.Table:
    """Look up the token IDs for each position in a block by slot, and split the result by document."""

    def unpack_column(column: str) -> list[np.ndarray]:
        return [
            unpack_numbers(packed) for packed in encoded_words[column].to_pylist()
        ] or [np.zeros(0, np.int64)]

    lengths = np.concatenate(unpack_column("lengths"))
    tokens = np.concatenate(unpack_column("tokens")).astype(np.int32)
    index_by_slot = np.argsort(
        np.concatenate(
            [np.cumsum(slot_deltas) for slot_deltas in unpack_column("slots")]
        )
    )
    token_lists = pa.ListArray.from_arrays(lengths_to_offsets(lengths), tokens)
    tables = []
    for ids, counts, positions in zip(
        layout["ids"], layout["counts"], layout["positions"], strict=True
    ):
        words = token_lists.take(index_by_slot[_unpack_positions(positions.as_py())])
        text_offsets = words.offsets.take(
            lengths_to_offsets(unpack_numbers(counts.as_py()))
        )
        tables.append(
            pa.table(
                {
                    "id": ids.values,
                    "token_ids": pa.ListArray.from_arrays(text_offsets, words.values),
                }
            )
        )
    return pa.concat_tables(tables)


def encode_texts(
    docs: DataFrame,
    ranks: Ranks,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = DEFAULT_BLOCK_BYTES,
    decode: bool = False,
) -> DataFrame:
    """Tokenize each row's full text and return its ID and ``token_ids``. Special tokens are treated as plain text.

    Null and empty texts produce no tokens. Document IDs are passed through, so they may be null or duplicated. Each
    input row produces one output row. Other columns are ignored.

    If ``decode`` is set, also add the column that ``decode_tokens`` would, in the tasks that already hold the tokens.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs, id_column, text_column)
    id_type = get_column_type(texts, "id")
    tasks = get_salt_bucket_count(spark)
    layout_fields = f"ids array<{id_type}>, counts binary, positions binary"
    schema = f"block long, {layout_fields}, bucket int, slots binary, words binary"
    pre_tokenize_fn = partial(
        _pre_tokenize_blocks,
        compute_bucket_count(estimate_size_bytes(docs), block_bytes, tasks),
        block_bytes,
    )
    # Materialize so that positions and words share the same block boundaries even if a task is retried.
    pre_tokenized = materialize_bucketed(
        map_batches(texts, pre_tokenize_fn, schema), "block", tasks
    )

    packed_words = pre_tokenized.filter(F.col("bucket").isNotNull()).select(
        "bucket", "block", "slots", "words"
    )
    by_bucket = packed_words.repartitionById(tasks, "bucket").sortWithinPartitions(
        "bucket"
    )
    encode_fn = partial(_encode_word_buckets, spark.sparkContext.broadcast(ranks))
    encoded_words = map_batches(
        by_bucket, encode_fn, "block long, slots binary, lengths binary, tokens binary"
    )

    broadcast_vocab = _broadcast_token_bytes(spark, ranks)

    def finalize_block(layout: pa.Table, encoded_words: pa.Table) -> pa.Table:
        block = _reassemble_block(layout, encoded_words)
        if not decode:
            return block
        decoded = [
            _decode_token_lists(broadcast_vocab.value, token_lists)
            for token_lists in block["token_ids"].chunks
        ]
        return block.append_column("decoded", pa.chunked_array(decoded))

    layout = pre_tokenized.filter(F.col("bucket").isNull()).select(
        "block", "ids", "counts", "positions"
    )
    blocks = layout.groupBy("block").cogroup(encoded_words.groupBy("block"))
    output_schema = f"id {id_type}, token_ids array<int>" + (
        ", decoded binary" if decode else ""
    )
    return blocks.applyInArrow(finalize_block, output_schema).withColumnRenamed(
        "id", id_column
    )


def decode_tokens(
    df: DataFrame, ranks: Ranks, tokens_column: str = "token_ids"
) -> DataFrame:
    """Decode lists of token IDs into a binary ``decoded`` column, replacing any existing column of that name.

    The token-to-bytes table has only one row per vocabulary entry, so it is broadcast for a vectorized lookup with no
    shuffle. Each input row produces one output row. A null or empty list decodes to empty bytes, and a list containing
    a null or unknown ID decodes to null.
    """
    broadcast_vocab = _broadcast_token_bytes(df.sparkSession, ranks)

    def decode_batch(token_lists: pa.Array) -> pa.Array:
        token_chunks = chunks(
            [pa.record_batch({"tokens": token_lists})],
            "tokens",
            length=pc.list_value_length,
        )
        return pa.concat_arrays(
            [
                _decode_token_lists(broadcast_vocab.value, chunk["tokens"])
                for chunk in token_chunks
            ]
        )

    ship_library(df.sparkSession)
    return df.withColumn(
        "decoded",
        F.arrow_udf(decode_batch, BinaryType())(F.coalesce(tokens_column, F.array())),
    )
