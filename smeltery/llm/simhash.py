"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and a self-join of their binary trie."""

from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from smeltery.llm.hamming_trie import (
    BITS,
    DEFAULT_SUBTREE_SIZE,
    link_close_fingerprints,
)
from smeltery.llm.tasks import map_texts, to_utf8
from smeltery.operators.graph import find_component_roots
from smeltery.operators.joins import balanced_join
from smeltery.runtime import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Bit counts are summed as uint16, so this is the largest batch of shingles that cannot overflow.
_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a signed 64-bit SimHash: the bits that are set in over half of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than ``shingle_words``
    is treated as a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    subtree_size: int = DEFAULT_SUBTREE_SIZE,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. They are deduplicated before the
    search, so any number of exact duplicates costs no more to search than one document.

    Texts are never truncated. Null and empty texts have fingerprint zero and therefore form one group.
    Each input row produces one output row, including duplicates. Rows with a null id are linked as usual but never
    supply the ``component_id``, which is null if the group contains only such rows. Other columns are ignored.
    """
    fingerprint = map_texts(
        docs.sparkSession,
        text_column,
        lambda texts: [compute_simhash(text, shingle_words) for text in texts],
        "long",
    )
    hashed = materialize(
        docs.select(F.col(id_column).alias("id"), fingerprint.alias("fingerprint"))
    )
    distinct_hashes = materialize(
        hashed.groupBy("fingerprint").agg(F.min("id").alias("least_id"))
    )

    edges = link_close_fingerprints(
        distinct_hashes.select("fingerprint"), max_distance, subtree_size
    )
    child_roots = find_component_roots(edges).select(
        F.col("child").alias("fingerprint"), F.col("parent").alias("root")
    )
    members = child_roots.unionByName(
        child_roots.select(F.col("root").alias("fingerprint"), "root").distinct()
    )
    min_ids = (
        members.join(distinct_hashes, "fingerprint")
        .groupBy("root")
        .agg(F.min("least_id").alias("linked_id"))
    )
    components = distinct_hashes.join(
        balanced_join(members, min_ids, ["root"]), "fingerprint", "left"
    )
    component_id = F.coalesce("linked_id", "least_id")
    # Materialize to isolate the final join, so adaptive query execution can split partitions with skewed fingerprints.
    components = materialize(
        components.withColumn("component_id", component_id).select(
            "fingerprint", "component_id"
        )
    )
    return hashed.join(components, "fingerprint").select(
        F.col("id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row from each of the ``near_duplicate_groups``, preserving all columns.

    The row with the minimum id is kept. Null ids sort last, so they are kept only if the group has no other id. Ties
    on id are broken by text digest, and ties on both id and text are broken arbitrarily.

    The anti-join uses only dropped or duplicate ids. Texts are shuffled once, or not at all if those ids are broadcast.
    """
    doc_id = docs[id_column]
    digest = F.unhex(F.sha2(to_utf8(docs[text_column]), 256))
    key = F.struct(
        doc_id.isNull().alias("ranks_last"), doc_id.alias("id"), digest.alias("digest")
    )
    keyed_docs = docs.select(key.alias("name"), docs[text_column].alias("text"))
    groups = near_duplicate_groups(
        keyed_docs, "name", "text", shingle_words, max_distance
    )
    flagged = groups.select(
        "name", "name.id", (F.col("name") == F.col("component_id")).alias("stays")
    )
    id_counts = flagged.groupBy("id").agg(
        F.count_if("stays").alias("staying"), F.count("*").alias("rows")
    )
    dupes = materialize(
        id_counts.filter((F.col("staying") == 0) | (F.col("rows") > 1)).drop("rows")
    )
    unaffected = docs.join(dupes, doc_id.eqNullSafe(dupes["id"]), "left_anti")
    ambiguous = dupes.filter("staying > 0")
    if ambiguous.isEmpty():
        return unaffected

    # A non-unique id does not identify which rows to keep, so match those rows on their digest as well.
    retained = flagged.filter("stays").join(
        ambiguous, F.col("name.id").eqNullSafe(ambiguous["id"]), "left_semi"
    )
    retained = materialize(retained.select("name").distinct())
    matched = (
        docs.join(retained, key == retained["name"], "left_semi")
        .select(key, F.struct("*"))
        .toDF("name", "row")
    )
    return unaffected.union(matched.dropDuplicates(["name"]).select("row.*"))
