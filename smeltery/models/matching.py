"""Customer entity resolution: matching IDs that refer to the same person and merging them into master records.

Uses probabilistic record linkage (Fellegi and Sunter, 1969). The m-probabilities are estimated from IDs that once
shared a customer number, and the u-probabilities (chance agreement) from randomly paired IDs. Their log ratios
are the match weights used to score each candidate pair.
"""

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.codes import UNKNOWN
from smeltery.functions.keys import normalize_key
from smeltery.operators.cleanse import prepend_literal_columns, union_all
from smeltery.operators.graph import connected_components, link_by_shared_key
from smeltery.operators.joins import balanced_join
from smeltery.operators.similarity import find_pairs_within_two_edits
from smeltery.plans.cleansing import clean_customers
from smeltery.plans.dimensional import enrich_customers
from smeltery.plans.layers import DEFAULT_AS_OF, read_customer_records, open_layers
from smeltery.quality.identity import link_by_customer_number
from smeltery.runtime import keeps_only_result, materialize
from smeltery.sources.schemas import DEMOGRAPHICS, LOCATIONS

NAME_FIELDS = ("first_name", "last_name")
# The ERP can have multiple rows per customer, so each of these fields is an array of all its values.
ARRAY_FIELDS = ("birthdate", "gender", "country")
FIELDS = (*NAME_FIELDS, *ARRAY_FIELDS)

# Comparison levels for a field. A missing value has zero match weight.
MISSING, DIFFERENT, TWO_EDITS, ONE_EDIT, EQUAL = LEVELS = range(5)

# Birth dates on or before this date are placeholders.
PLACEHOLDER_BIRTHDATE = "1900-01-01"
MATCH_THRESHOLD = 0.9

# The comparison level of each field for one record pair.
ComparisonPattern = tuple[int, ...]


@dataclass(frozen=True)
class MatchModel:
    """The prior log odds that two random IDs match, and the match weight of each field and comparison level."""

    prior: float
    weights: list[list[float]]

    def probability(self, pattern: Column) -> Column:
        """Return the match probability for a column of comparison patterns."""
        match_weight = sum(
            F.get(F.lit(weights), pattern[i]) for i, weights in enumerate(self.weights)
        )
        return 1 / (1 + F.exp(-(match_weight + self.prior)))


def fit_match_model(
    match_counts: Mapping[ComparisonPattern, int],
    random_counts: Mapping[ComparisonPattern, int],
    candidate_counts: Mapping[ComparisonPattern, int],
    profile_count: int,
) -> MatchModel:
    """Fit the model from pair counts per comparison pattern. There are at most a few hundred patterns.

    The number of true matches, which sets the prior, is estimated by expectation-maximisation.
    """

    def estimate_level_probs(
        counts: Mapping[ComparisonPattern, int], field_index: int, expected_level: int
    ) -> list[float]:
        level_counts = Counter(
            {level: 1.0 if level == expected_level else 0.05 for level in LEVELS}
        )
        for pattern, pair_count in counts.items():
            level_counts[pattern[field_index]] += pair_count
        return [
            level_counts[level] / (level_counts.total() - level_counts[MISSING])
            for level in LEVELS
        ]

    weights = []
    for i in range(len(FIELDS)):
        m_probs, u_probs = estimate_level_probs(
            match_counts, i, EQUAL
        ), estimate_level_probs(random_counts, i, DIFFERENT)
        weights.append(
            [
                0.0 if level == MISSING else math.log(m_probs[level] / u_probs[level])
                for level in LEVELS
            ]
        )

    likelihood_ratios = {
        pattern: math.exp(sum(weights[i][level] for i, level in enumerate(pattern)))
        for pattern in candidate_counts
    }
    total_pairs, expected_matches = max(profile_count * (profile_count - 1) / 2, 1), 1.0
    for _ in range(50):
        match_odds = {
            pattern: ratio * expected_matches / total_pairs
            for pattern, ratio in likelihood_ratios.items()
        }
        expected_matches = max(
            sum(
                candidate_counts[pattern] * odds / (1 + odds)
                for pattern, odds in match_odds.items()
            ),
            1.0,
        )
    return MatchModel(math.log(expected_matches / total_pairs), weights)


def build_customer_profiles(
    crm_records: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Build one profile per ID from raw CRM and cleaned ERP data. Unknown names are null and unknown arrays are empty."""

    def null_if_unknown(name: str) -> Column:
        return F.when(~F.col(name).isin(UNKNOWN, ""), F.col(name))

    def sort_or_empty(values: Column) -> Column:
        return F.sort_array(F.coalesce(values, F.array()))

    erp_id = normalize_key("cid").alias("cid")
    valid_birthdate = F.when(F.col("bdate") > PLACEHOLDER_BIRTHDATE, F.col("bdate"))
    demographics_by_id = demographics.groupBy(erp_id).agg(
        F.collect_set(valid_birthdate).alias("bdate"),
        F.collect_set(null_if_unknown("gen")).alias("gen"),
    )
    countries_by_id = locations.groupBy(erp_id).agg(
        F.collect_set(null_if_unknown("cntry")).alias("cntry")
    )
    genders = F.when(null_if_unknown("cst_gndr").isNull(), F.col("gen")).otherwise(
        F.array("cst_gndr")
    )
    return enrich_customers(
        clean_customers(crm_records), demographics_by_id, countries_by_id
    ).select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_create_date").alias("create_date"),
        null_if_unknown("cst_firstname").alias("first_name"),
        null_if_unknown("cst_lastname").alias("last_name"),
        sort_or_empty(F.col("bdate")).alias("birthdate"),
        sort_or_empty(genders).alias("gender"),
        sort_or_empty(F.col("cntry")).alias("country"),
    )


def _generate_candidate_pairs(profiles: DataFrame) -> DataFrame:
    """Generate candidate ID pairs using three blocking rules, avoiding all-pairs comparison within any block.

    * Exact duplicates are paired with the lowest ID in their group. Only that ID is used by the other two rules.
    * Records that share a birth date, and whose full names are within an edit distance of two, are paired.
    * A record without a birth date is paired with a record that has one and shares its name and country, unless
      that name and country map to multiple birth dates, which makes the match ambiguous.
    """
    exact_pairs = link_by_shared_key(
        profiles.select("customer_id", F.struct(*FIELDS).alias("all")),
        "customer_id",
        "all",
    )
    deduped = materialize(
        profiles.dropna(subset=NAME_FIELDS)
        .groupBy(*FIELDS)
        .agg(F.min("customer_id").alias("customer_id"))
    )
    by_birthdate = deduped.select(
        "customer_id",
        F.explode("birthdate").alias("born"),
        F.concat_ws(" ", *NAME_FIELDS).alias("name"),
    )
    fuzzy_pairs = find_pairs_within_two_edits(
        by_birthdate, "customer_id", "born", "name"
    )

    by_country = deduped.withColumn("country", F.explode_outer("country")).withColumn(
        "namesake", F.struct(*NAME_FIELDS, "country")
    )
    has_birthdate = F.size("birthdate") > 0
    unambiguous_names = (
        by_country.filter(has_birthdate)
        .groupBy("namesake")
        .agg(
            (F.min("birthdate") == F.max("birthdate")).alias("has_one_date"),
            F.min("customer_id").alias("dated"),
        )
        .filter("has_one_date")
    )
    name_matches = balanced_join(
        by_country.filter(~has_birthdate), unambiguous_names, ["namesake"]
    )
    id_cols = ("dated", "customer_id")
    return fuzzy_pairs.union(exact_pairs).union(
        name_matches.select(F.least(*id_cols), F.greatest(*id_cols))
    )


def _sample_random_pairs(profiles: DataFrame, profile_count: int) -> DataFrame:
    """Sample pseudorandom ID pairs by hash bucket, as non-matches for estimating the u-probabilities."""
    buckets = profiles.groupBy(
        F.pmod(F.xxhash64("customer_id"), max(profile_count // 2, 1))
    )
    pairs = buckets.agg(
        F.min("customer_id").alias("id_a"), F.max("customer_id").alias("id_b")
    )
    return pairs.filter(F.col("id_a") < F.col("id_b")).select("id_a", "id_b")


def _with_comparison_patterns(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add a ``pattern`` column with each pair's comparison level per field. Arrays count as equal if they overlap."""

    def compare_field(name: str) -> Column:
        left = F.col(f"a.{name}")
        right = F.col(f"b.{name}")
        if name in ARRAY_FIELDS:
            is_missing = (F.size(left) == 0) | (F.size(right) == 0)
            return (
                F.when(is_missing, MISSING)
                .when(F.arrays_overlap(left, right), EQUAL)
                .otherwise(DIFFERENT)
            )
        distance = F.levenshtein(left, right, 2)
        return (
            F.when(distance.isNull(), MISSING)
            .when(distance == -1, DIFFERENT)
            .otherwise(EQUAL - distance)
        )

    records = profiles.select("customer_id", F.struct(*FIELDS))
    joined = balanced_join(pairs, records.toDF("id_a", "a"), ["id_a"])
    joined = balanced_join(
        joined, records.toDF("id_b", "b"), ["id_b"], key_source=pairs
    )
    return joined.select(
        *pairs.columns, F.array(*map(compare_field, FIELDS)).alias("pattern")
    )


def score_pairs(profiles: DataFrame, known_links: DataFrame) -> DataFrame:
    """Fit a match model on ``known_links`` and return ``id_a``, ``id_b`` and ``probability`` for each candidate pair."""
    countries = F.sort_array(
        F.array_distinct(F.transform("country", lambda country: F.lower(country)))
    )
    normalized = profiles.withColumns(
        {**{name: F.lower(name) for name in NAME_FIELDS}, "country": countries}
    )
    known_pairs = known_links.toDF("id_a", "id_b")
    profile_count = profiles.count()
    pairs_by_kind = {
        "known": known_pairs,
        "strangers": _sample_random_pairs(profiles, profile_count),
        "candidate": _generate_candidate_pairs(normalized).union(known_pairs),
    }
    pairs = union_all(
        prepend_literal_columns(id_pairs, kind=kind)
        for kind, id_pairs in pairs_by_kind.items()
    )
    comparisons = materialize(
        _with_comparison_patterns(materialize(pairs.distinct()), normalized)
    )
    counts: dict[str, dict[ComparisonPattern, int]] = {
        kind: {} for kind in pairs_by_kind
    }
    for kind, pattern, count in (
        comparisons.groupBy("kind", "pattern").count().collect()
    ):
        counts[kind][tuple(pattern)] = count
    model = fit_match_model(
        counts["known"], counts["strangers"], counts["candidate"], profile_count
    )
    candidates = comparisons.filter(F.col("kind") == "candidate")
    return candidates.select(
        "id_a", "id_b", model.probability(F.col("pattern")).alias("probability")
    )


def build_master_records(profiles: DataFrame, matches: DataFrame) -> DataFrame:
    """Map each ID to its master record: the lowest ID in its cluster, with the latest known value of each field.

    Records with a single value for a field take precedence. If a multi-valued record is chosen, its maximum is used.
    """
    edges = matches.select(F.col("id_a").alias("node_a"), F.col("id_b").alias("node_b"))
    members = materialize(
        connected_components(
            profiles, "customer_id", edges, "master_id", "cluster_size"
        )
    )
    recency = F.struct("create_date", "customer_id")
    master_records = members.groupBy("master_id").agg(
        *[
            F.max_by(name, F.when(F.isnotnull(name), recency)).alias(name)
            for name in NAME_FIELDS
        ],
        *[
            F.max_by(
                F.array_max(name),
                F.when(F.size(name) > 0, F.struct(F.size(name) == 1, recency)),
            ).alias(name)
            for name in ARRAY_FIELDS
        ],
    )
    best_match = (
        matches.select(
            F.explode(F.array("id_a", "id_b")).alias("customer_id"), "probability"
        )
        .groupBy("customer_id")
        .agg(F.max("probability").alias("match_probability"))
    )
    id_map = members.select("customer_id", "master_id", "cluster_size")
    return balanced_join(
        id_map.join(best_match, "customer_id", "left"),
        master_records,
        ["master_id"],
        key_source=id_map,
    )


@keeps_only_result
def customer_match_model(
    spark: SparkSession,
    folder: str,
    as_of: datetime = DEFAULT_AS_OF,
    threshold: float = MATCH_THRESHOLD,
) -> DataFrame:
    """Match customer IDs that refer to the same person, and return every ID with its merged master record."""
    layers = open_layers(spark, folder, as_of)
    crm_records = read_customer_records(folder, layers)
    profiles = materialize(
        build_customer_profiles(
            crm_records, layers.silver(DEMOGRAPHICS), layers.silver(LOCATIONS)
        )
    )
    scored_pairs = score_pairs(profiles, link_by_customer_number(crm_records))
    return build_master_records(
        profiles, scored_pairs.filter(F.col("probability") >= threshold)
    )
