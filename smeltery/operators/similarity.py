"""Fuzzy matching of records by edit distance, without comparing all pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.operators.joins import balanced_join
from smeltery.runtime import materialize

# Strings that share a segment (one third of a string) are compared directly, unless more than this many share it.
CROWDED_THIRD = 128

# Some segment is unchanged, with at most ``segment`` edits before it and ``2 - segment`` after, which bounds its shift.
_SEGMENT_SHIFTS = [
    (length_diff, segment, shift)
    for length_diff in range(3)
    for segment in range(3)
    for shift in range(-segment, segment + 1)
    if abs(length_diff - shift) <= 2 - segment
]


def find_pairs_within_one_edit(
    df: DataFrame, id_column: str, block_key: str, text_columns: Sequence[str]
) -> DataFrame:
    """Find all ID pairs with the same ``block_key`` and a total edit distance of at most 1 across ``text_columns``.

    Returns ``id_a`` < ``id_b`` and their ``distance``, 0 or 1. Rows with a null in any of these inputs are excluded.

    Identical spellings are deduplicated first. Two spellings one edit apart become equal when a wildcard replaces
    one character in both, or replaces a character in one and is inserted in the other. Spellings that share such a
    pattern are matches, so the cost scales with the output size rather than the block size. Only hashes are
    shuffled to find candidates, and every candidate is verified against the original strings.
    """
    valid_df = df.select(id_column, block_key, *text_columns).dropna().distinct()
    records = materialize(
        valid_df.withColumn("_spelling", F.xxhash64(block_key, *text_columns))
    )
    patterns = materialize(
        _patterns(
            _find_candidate_texts(
                records.drop(id_column).distinct(), block_key, text_columns
            )
        )
    )

    masked = patterns.filter("_replaces").select(
        "_pattern", F.col("_spelling").alias("_other")
    )
    fuzzy_pairs = balanced_join(
        patterns, masked, ["_pattern"], condition=F.col("_spelling") != F.col("_other")
    ).select(
        F.least("_spelling", "_other").alias("_spelling"),
        F.greatest("_spelling", "_other").alias("_other"),
    )
    exact_pairs = (
        records.groupBy("_spelling")
        .count()
        .filter(F.col("count") > 1)
        .select("_spelling", "_spelling")
    )
    candidates = materialize(fuzzy_pairs.union(exact_pairs).distinct())

    record_lookup = records.select(
        "_spelling", F.struct(id_column, block_key, *text_columns)
    )
    candidates_with_a = materialize(
        balanced_join(record_lookup.toDF("_spelling", "_a"), candidates, ["_spelling"])
    )
    a, b = F.col("_a"), F.col("_b")
    ids = (a[id_column], b[id_column])
    return (
        balanced_join(record_lookup.toDF("_other", "_b"), candidates_with_a, ["_other"])
        .filter((a[id_column] != b[id_column]) & (a[block_key] == b[block_key]))
        .groupBy(F.least(*ids).alias("id_a"), F.greatest(*ids).alias("id_b"))
        .agg(
            F.min(sum(F.levenshtein(a[text], b[text]) for text in text_columns)).alias(
                "distance"
            )
        )
        .filter(F.col("distance") <= 1)
    )


def _find_candidate_texts(
    spellings: DataFrame, block_key: str, text_columns: Sequence[str]
) -> DataFrame:
    """Return each ``_text`` whose ``_context`` (block key and other text columns) is shared with another spelling."""
    text_structs = [
        F.struct(
            F.xxhash64(
                F.lit(text),
                block_key,
                *[other for other in text_columns if other != text]
            ).alias("_context"),
            F.col(text).alias("_text"),
        )
        for text in text_columns
    ]
    exploded = spellings.select("_spelling", F.inline(F.array(*text_structs)))
    shared_contexts = (
        exploded.groupBy("_context")
        .count()
        .filter(F.col("count") > 1)
        .select("_context")
    )
    return balanced_join(exploded, shared_contexts, ["_context"], "semi")


def _patterns(texts_df: DataFrame) -> DataFrame:
    """Hash each string with a wildcard at every position, both as a substitution and as an insertion."""
    prefix_length = F.col("_kept")
    is_substitution = F.col("_replaces")
    prefix = F.left("_text", prefix_length)
    suffix = F.substr("_text", prefix_length + 1 + is_substitution.cast("int"))
    return (
        texts_df.withColumn("_kept", F.explode(F.sequence(F.lit(0), F.length("_text"))))
        .withColumn("_replaces", F.explode(F.lit([False, True])))
        .filter(~is_substitution | (prefix_length < F.length("_text")))
        .select(
            "_spelling",
            "_replaces",
            F.xxhash64("_context", prefix_length, prefix, suffix).alias("_pattern"),
        )
    )


def find_pairs_within_two_edits(
    df: DataFrame, id_column: str, block_key: str, text: str
) -> DataFrame:
    """Find all pairs ``id_a`` < ``id_b`` with the same ``block_key`` and an edit distance of at most 2 on ``text``.

    Two edits leave one of the shorter string's three segments unchanged, shifted by at most two positions (Li et al.,
    2011), so only strings that share a segment are compared. Strings with a very common segment are matched by
    symmetric delete instead, which avoids quadratic work on large blocks. Nulls never match.
    """
    valid_df = materialize(df.select(id_column, block_key, text).dropna().distinct())

    def explode_segments(specs: Sequence[tuple[int, int, int]]) -> DataFrame:
        return valid_df.withColumn(
            "_third",
            F.explode(F.array(*[_third(block_key, text, *spec) for spec in specs])),
        )

    index_df = explode_segments([(0, segment, 0) for segment in range(3)])
    probe_df = explode_segments(_SEGMENT_SHIFTS)
    hot_segments = materialize(
        index_df.groupBy("_third")
        .count()
        .filter(F.col("count") > CROWDED_THIRD)
        .select("_third")
    )
    rare_index, rare_probes = (
        balanced_join(side, hot_segments, ["_third"], "anti")
        for side in (index_df, probe_df)
    )
    ids = (F.col(id_column), F.col("_id"))
    is_match = (
        (ids[0] != ids[1])
        & (F.col(block_key) == F.col("_block"))
        & (F.levenshtein(text, "_text") <= 2)
    )
    matches = balanced_join(
        rare_probes,
        rare_index.toDF("_id", "_block", "_text", "_third"),
        ["_third"],
        "inner",
        is_match,
    )
    pairs = matches.select(F.least(*ids).alias("id_a"), F.greatest(*ids).alias("id_b"))
    if not hot_segments.isEmpty():
        # A string's probes include its own segments, so this selects both records of each remaining pair.
        hot_records = (
            balanced_join(probe_df, hot_segments, ["_third"], "semi")
            .drop("_third")
            .distinct()
        )
        pairs = pairs.union(
            _find_pairs_by_symmetric_delete(hot_records, id_column, block_key, text)
        )
    return pairs.distinct()


def _third(
    block_key: str, text: str, length_diff: int, segment: int, shift: int
) -> Column:
    """Hash the substring that aligns with ``segment`` of a string shorter by ``length_diff``, offset by ``shift``."""
    length = F.length(text) - length_diff
    start, end = ((length * bound / 3).cast("int") for bound in (segment, segment + 1))
    return F.xxhash64(
        block_key,
        length,
        F.lit(segment),
        F.substr(text, start + shift + 1, end - start),
    )


def _find_pairs_by_symmetric_delete(
    valid_df: DataFrame, id_column: str, block_key: str, text: str
) -> DataFrame:
    """Return the pairs of ``find_pairs_within_two_edits``, possibly with duplicates, for distinct rows without nulls.

    Matching strings become equal after deleting at most two characters from each. A string has many deletion variants,
    but only strings that share one are compared, so the cost scales with the number of similar pairs.
    """
    records = materialize(
        valid_df.withColumn("_record", F.xxhash64(id_column, block_key, text))
    )
    # Position 0 deletes nothing. Delete the later position first so that the earlier one does not shift.
    positions = records.withColumn(
        "_later", F.explode(F.sequence(F.lit(0), F.length(text)))
    )
    positions = positions.withColumn(
        "_earlier",
        F.explode(F.sequence(F.lit(0), F.greatest(F.col("_later") - 1, F.lit(0)))),
    )
    variant = F.col(text)
    for position in ("_later", "_earlier"):
        variant = F.concat(
            F.left(variant, F.col(position) - 1), F.substr(variant, F.col(position) + 1)
        )
    variants = materialize(
        positions.select(F.xxhash64(block_key, variant).alias("_form"), "_record")
    )

    is_ordered = F.col("_record") < F.col("_other")
    candidates = balanced_join(
        variants, variants.toDF("_form", "_other"), ["_form"], condition=is_ordered
    ).drop("_form")
    pairs = materialize(candidates.distinct())
    record_lookup = records.select("_record", F.struct(id_column, block_key, text))
    joined = balanced_join(pairs, record_lookup.toDF("_record", "_a"), ["_record"])
    joined = balanced_join(
        joined, record_lookup.toDF("_other", "_b"), ["_other"], key_source=pairs
    )
    a, b = F.col("_a"), F.col("_b")
    ids = (a[id_column], b[id_column])
    matches = joined.filter(
        (ids[0] != ids[1])
        & (a[block_key] == b[block_key])
        & (F.levenshtein(a[text], b[text]) <= 2)
    )
    return matches.select(F.least(*ids).alias("id_a"), F.greatest(*ids).alias("id_b"))
