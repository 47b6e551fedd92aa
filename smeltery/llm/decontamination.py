"""Benchmark decontamination using a prefix-filtered set join (Chaudhuri et al., 2006; Xiao et al., 2008).

Each window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency. A document that
contains the window contains all of its shingles, so the prefix is just the rarest shingle, which is used as the join
key. Candidates must fit the whole window within the document bounds and are then verified word by word.

Hashes and the bitmap filter are used only for candidate generation. The benchmark is never collected to the driver, so
it can be of any size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.llm.tasks import (
    Batches,
    chunks,
    map_batches,
    select_id_and_text,
    get_column_type,
    to_utf8,
)
from smeltery.llm.tokens import Tokens, build_byte_class_table, mix_hashes
from smeltery.runtime import materialize

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
# A document is contaminated if at least 1 / TOLERANCE_DENOMINATOR of its words are covered by matches.
TOLERANCE_DENOMINATOR = 20

_WORD_BYTES = build_byte_class_table(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
# The filter uses about 1,000 bits per shingle, capped at 2 ** 27 bits (16 MB) in total.
_MAX_FILTER_BITS = 27


def _shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every shingle of ``width`` consecutive words."""
    hashes = word_hashes
    for offset in range(1, width):
        hashes = mix_hashes(hashes[:-1]) + word_hashes[offset:]
    return hashes


@dataclass(frozen=True)
class _ShingleFilter:
    """A size-bounded bitmap filter that reduces shuffle volume, with few false positives and no false negatives."""

    widths: list[int]
    shift: int
    bitmap: np.ndarray

    @classmethod
    def of(cls, shingles: DataFrame) -> Broadcast:
        count, widths = shingles.agg(
            F.count("*"), F.collect_set(F.least("length", F.lit(SHINGLE_WORDS)))
        ).first()
        index_bits = min(count.bit_length() + 10, _MAX_FILTER_BITS)
        bit = F.shiftrightunsigned("shingle", 64 - index_bits)
        mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int")
        )
        sparse_bitmap = (
            shingles.groupBy(F.shiftright(bit, 6)).agg(F.bit_or(mask)).toArrow()
        )
        bitmap = np.zeros(1 << index_bits - 6, np.uint64)
        bitmap[sparse_bitmap[0].to_numpy()] = (
            sparse_bitmap[1].to_numpy().view(np.uint64)
        )
        return shingles.sparkSession.sparkContext.broadcast(
            cls(widths, 64 - index_bits, bitmap)
        )

    def passing(
        self, words: Tokens
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each width, yield the shingles that pass the filter, their text indices and their first word indices."""
        word_hashes = words.hashes()
        for width in self.widths:
            shingles = _shingle_hashes(word_hashes, width)
            bit = shingles >> np.uint64(self.shift)
            word_idx = np.flatnonzero(
                self.bitmap[(bit >> np.uint64(6)).view(np.int64)]
                >> (bit & np.uint64(63))
                & 1
            )
            text_idx = np.searchsorted(words.bounds, word_idx, side="right") - 1
            within_text = word_idx + width <= words.bounds[text_idx + 1]
            yield shingles[word_idx[within_text]].view(np.int64), text_idx[
                within_text
            ], word_idx[within_text]


def _extract_windows(window_words: int, batches: Batches) -> Iterator[tuple]:
    for chunk in chunks(batches):
        words = Tokens.of(chunk["text"].to_pylist(), _WORD_BYTES)
        hashes, word_strings = words.hashes(), words.spell(slice(None))
        ids, windows, shingles = [], [], []
        for item_id, first, stop in zip(
            chunk["id"].to_pylist(), words.bounds[:-1], words.bounds[1:], strict=True
        ):
            if length := min(window_words, stop - first):
                width = min(SHINGLE_WORDS, length)
                starts = range(first, stop - length + 1)
                ids += [item_id] * len(starts)
                windows += [word_strings[start : start + length] for start in starts]
                item_shingles = _shingle_hashes(hashes[first:stop], width).view(
                    np.int64
                )
                shingles += sliding_window_view(
                    item_shingles, length - width + 1
                ).tolist()
        yield ids, windows, shingles


def _count_shingles(sieve: Broadcast, batches: Batches) -> Iterator[tuple]:
    for chunk in chunks(batches):
        for shingles, _, _ in sieve.value.passing(
            Tokens.of(chunk["text"].to_pylist(), _WORD_BYTES)
        ):
            yield np.unique(shingles, return_counts=True)


def _select_prefix_shingles(windows: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the rarest ``shingle`` of each distinct window and its ``offset`` within the window.

    Shingles are ranked by corpus frequency, then by frequency across windows. Windows with a shingle that appears in
    no document cannot match and are dropped.
    """
    unique_windows = windows.select(
        "words", F.size("words").alias("length"), "shingles"
    ).distinct()
    exploded = materialize(
        unique_windows.select(
            "words", "length", F.posexplode("shingles").alias("offset", "shingle")
        )
    )
    corpus_counts = map_batches(
        texts.select("text"),
        partial(_count_shingles, _ShingleFilter.of(exploded)),
        "shingle long, uses long",
    )
    counts = corpus_counts.unionByName(
        exploded.select("shingle", F.lit(1).alias("windows")), allowMissingColumns=True
    )
    frequencies = counts.groupBy("shingle").agg(
        F.sum("uses").alias("uses"), F.sum("windows").alias("windows")
    )
    sort_key = F.struct(
        F.coalesce("uses", F.lit(0)).alias("uses"), "windows", "shingle", "offset"
    )
    rarest = (
        exploded.join(frequencies, "shingle")
        .groupBy("words", "length")
        .agg(F.min(sort_key).alias("rarest"))
    )
    return rarest.filter(F.col("rarest.uses") > 0).select(
        "words", "length", "rarest.shingle", "rarest.offset"
    )


def _generate_probes(
    sieve: Broadcast, window_words: int, batches: Batches
) -> Iterator[tuple]:
    """Yield one row per document with a null shingle, and one row per candidate shingle with its context words."""
    for chunk in chunks(batches):
        texts = chunk["text"].to_pylist()
        words = Tokens.of(texts, _WORD_BYTES)
        digests = pa.array([sha256(text).digest() for text in texts])
        n_words = np.diff(words.bounds)
        yield chunk["id"], digests, n_words, *[pa.nulls(len(texts))] * 4
        for shingles, text_idx, word_idx in sieve.value.passing(words):
            starts = np.maximum(word_idx - window_words + 1, words.bounds[text_idx])
            stops = np.minimum(word_idx + window_words, words.bounds[text_idx + 1])
            context = pa.array(
                map(words.spell, map(slice, starts, stops)), pa.list_(pa.string())
            )
            position = word_idx - words.bounds[text_idx]
            yield pa.nulls(len(text_idx)), digests.take(text_idx), n_words[
                text_idx
            ], shingles, position, word_idx - starts, context


def _find_window_matches(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join on the prefix shingle, apply the length and positional filters, and verify that the words match."""
    start = F.col("position") - F.col("offset")
    long_enough = F.col("n_words") >= F.col("length")
    in_bounds = start.between(0, F.col("n_words") - F.col("length"))
    candidate = F.slice(
        "around", F.col("words_before") - F.col("offset") + 1, F.col("length")
    )
    verified = probes.join(prefixes, "shingle").filter(
        F.when(long_enough & in_bounds, candidate == F.col("words"))
    )
    return verified.select(
        "digest", "words", start.alias("start"), (start + F.col("length")).alias("stop")
    )


def _aggregate_matches(matches: DataFrame, windows: DataFrame) -> DataFrame:
    """For each text, count the words covered by at least one match and collect the matching benchmark item IDs."""
    preceding_rows = (
        Window.partitionBy("digest")
        .orderBy("start", "stop")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new_words = F.greatest(
        F.col("stop") - F.greatest("start", F.max("stop").over(preceding_rows)),
        F.lit(0),
    )
    hit_counts = (
        matches.select("digest", n_new_words.alias("new"))
        .groupBy("digest")
        .agg(F.sum("new").alias("n_hit"))
    )
    matched_items = (
        matches.select("digest", "words")
        .distinct()
        .join(windows.select("words", "item"), "words")
    )
    item_ids = matched_items.groupBy("digest").agg(
        F.sort_array(F.collect_set("item")).alias("item_ids")
    )
    return hit_counts.join(item_ids, "digest")


def _compute_overlap(
    texts: DataFrame, items: DataFrame, window_words: int, tolerance_denominator: int
) -> DataFrame:
    """Return overlap statistics for each text. Matches are keyed by ``digest``, so duplicates are verified once."""
    window_schema = f"item {get_column_type(items, 'id')}, words array<string>, shingles array<long>"
    windows = materialize(
        map_batches(
            items.distinct(), partial(_extract_windows, window_words), window_schema
        )
    )
    prefixes = materialize(_select_prefix_shingles(windows, texts))
    probe_schema = (
        f"id {get_column_type(texts, 'id')}, digest binary, n_words long, "
        "shingle long, position long, words_before int, around array<string>"
    )
    docs_and_probes = materialize(
        map_batches(
            texts,
            partial(_generate_probes, _ShingleFilter.of(prefixes), window_words),
            probe_schema,
        )
    )
    probes = docs_and_probes.filter(F.col("shingle").isNotNull()).drop("id").distinct()
    hits = materialize(
        _aggregate_matches(materialize(_find_window_matches(probes, prefixes)), windows)
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return (
        docs_and_probes.filter(F.col("shingle").isNull())
        .join(hits, "digest", "left")
        .select(
            "id",
            "digest",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            ((n_hit > 0) & (n_hit * tolerance_denominator >= F.col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def benchmark_overlap(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window_words: int = WINDOW_WORDS,
    tolerance_denominator: int = TOLERANCE_DENOMINATOR,
) -> DataFrame:
    """Return each document's ID, ``n_words``, ``n_hit``, sorted matching ``item_ids`` and ``contaminated`` flag.

    ``items`` must have ``item_id`` and ``text`` columns. Words are runs of ASCII alphanumeric or non-ASCII characters,
    with A-Z lowercased. A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    ``n_hit`` counts the words covered by a matching window. A document is contaminated if at least
    ``1 / tolerance_denominator`` of its words are covered.

    Texts are searched in full; null and empty texts have no words and are never contaminated. Each input row produces
    one output row, even if its ID is null or duplicated. ``item_ids`` is deduplicated, and items with a null ID count
    towards ``n_hit`` but are not listed. If ``items`` is empty, no document is contaminated. Other columns are ignored.
    """
    overlap = _compute_overlap(
        select_id_and_text(docs, id_column, text_column),
        select_id_and_text(items, "item_id", "text"),
        window_words,
        tolerance_denominator,
    )
    return overlap.drop("digest").withColumnRenamed("id", id_column)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    text_column: str = "text",
    window_words: int = WINDOW_WORDS,
    tolerance_denominator: int = TOLERANCE_DENOMINATOR,
) -> DataFrame:
    """Drop the rows that ``benchmark_overlap`` flags as contaminated, preserving all columns."""
    texts = docs.select(F.lit(0).alias("id"), to_utf8(text_column).alias("text"))
    overlap = _compute_overlap(
        texts,
        select_id_and_text(items, "item_id", "text"),
        window_words,
        tolerance_denominator,
    )
    contaminated = materialize(
        overlap.filter("contaminated").select("digest").distinct()
    )
    return docs.join(
        contaminated,
        F.unhex(F.sha2(to_utf8(docs[text_column]), 256)) == contaminated["digest"],
        "left_anti",
    )
