"""Entity resolution for people with multiple player IDs, which key-based deduplication cannot detect."""

from __future__ import annotations

import math
import unicodedata
from dataclasses import dataclass
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    greatest,
    length,
    levenshtein,
    lit,
    lower,
    nullif,
    regexp_replace,
    sequence,
    struct,
    substr,
    substring_index,
    translate,
    when,
    xxhash64,
)

from tallyhouse.functions.rows import all_of, explode_records
from tallyhouse.functions.text import concat_matching_names
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.dedup import first_per_key
from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.validation import valid_rows, validate
from tallyhouse.plans.datasets import PEOPLE
from tallyhouse.sources.workspace import checkpoint

EXTERNAL_ID_COLUMNS = ("scoutid", "registryid")

ATTRIBUTE_COLUMNS = (
    "birthyear",
    "birthmonth",
    "birthday",
    "birthcity",
    "namefirst",
    "namelast",
    "namegiven",
    "weight",
    "height",
)
NAME_FIELDS = ("surname", "first_name")


@dataclass(frozen=True)
class MatchField:
    """A field compared between two records as an exact match, a fuzzy match (``within`` edits or units) or a mismatch.

    ``same_person`` and ``twins`` are the (exact, fuzzy) match probabilities under each hypothesis. ``chance`` is the
    prior probability of an exact match between unrelated people; a fuzzy match is ``neighbors`` times as likely.
    """

    name: str
    chance: float
    same_person: tuple[float, float]
    twins: tuple[float, float]
    within: int = 0
    neighbors: int = 0


MATCH_FIELDS = (
    MatchField(
        "surname",
        0.001,
        same_person=(0.6, 0.35),
        twins=(0.9, 0.08),
        within=2,
        neighbors=3,
    ),
    MatchField(
        "first_name",
        0.005,
        same_person=(0.9, 0.098),
        twins=(0.001, 0.01),
        within=2,
        neighbors=2,
    ),
    MatchField(
        "birthyear",
        0.03,
        same_person=(0.94, 0.03),
        twins=(0.94, 0.03),
        within=1,
        neighbors=2,
    ),
    MatchField("birthmonth", 1 / 12, same_person=(0.98, 0), twins=(0.98, 0)),
    MatchField(
        "birthday",
        1 / 30,
        same_person=(0.96, 0.02),
        twins=(0.96, 0.02),
        within=1,
        neighbors=2,
    ),
    MatchField("birthplace", 0.005, same_person=(0.95, 0), twins=(0.95, 0)),
    MatchField(
        "height",
        0.1,
        same_person=(0.85, 0.12),
        twins=(0.35, 0.4),
        within=1,
        neighbors=2,
    ),
    MatchField(
        "weight",
        0.02,
        same_person=(0.75, 0.18),
        twins=(0.1, 0.4),
        within=5,
        neighbors=10,
    ),
)
# Weight of the ``chance`` priors, as an equivalent number of observed record pairs.
PRIOR_PAIRS = 100_000
# Assumed fractions of records with a duplicate and with a twin in the same dataset.
DUPLICATE_RATE, TWIN_RATE = 0.03, 0.01

BIRTH_DATE = ("birthyear", "birthmonth", "birthday")
BIRTHPLACE = ("birthplace",)
PHYSIQUE = ("height", "weight")
# Each rule selects candidate pairs by a fuzzy match on one name field and an exact match on the other listed fields.
BLOCKING_RULES = (
    *[
        (fuzzy_field, (exact_field, *group_a, *group_b))
        for fuzzy_field, exact_field in permutations(NAME_FIELDS)
        for group_a, group_b in combinations((BIRTH_DATE, BIRTHPLACE, PHYSIQUE), 2)
    ],
    *[
        (fuzzy_field, (*BIRTH_DATE, *BIRTHPLACE, *PHYSIQUE))
        for fuzzy_field in NAME_FIELDS
    ],
    ("first_name", (*BIRTH_DATE, *BIRTHPLACE)),
)

# ASCII replacements for Latin letters with a stroke, which Unicode normalization doesn't decompose.
STROKED_LETTERS = {"ø": "o", "ł": "l", "đ": "d", "ħ": "h"}


def cluster_identities(people: DataFrame) -> DataFrame:
    """Map each player ID in raw ``people`` to the smallest ID transitively linked to it by shared external IDs."""
    external_ids = explode_records(
        {"register": name, "outside_id": col(name)} for name in EXTERNAL_ID_COLUMNS
    )
    id_mappings = valid_rows(people, PEOPLE.rules).select("playerid", external_ids)
    clusters = connected_components(id_mappings, "playerid", ["outside_id", "register"])
    return clusters.toDF("playerid", "master_id", "cluster_size")


def fuzzy_matches(people: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """Find likely duplicate records in raw ``people`` that are not linked by external IDs.

    Candidates share a signature from ``BLOCKING_RULES``, ignoring case, accents, punctuation and one character of the
    fuzzy name field. Each record is compared with the first record for each of its signatures. This avoids block size
    limits and all-pairs comparisons, and a twin sorting first in one block cannot mask a match in another.

    ``match_weight`` sums the log2 likelihood ratios of ``MATCH_FIELDS`` (Fellegi and Sunter, 1969): rare agreements add
    more than common ones, and disagreements subtract. ``probability`` is the posterior for the same person versus
    unrelated people or twins. Returns the best match per pair of identity clusters, if it reaches ``min_probability``.
    """
    clusters = cluster_identities(people).select("playerid", "master_id")
    records = checkpoint(
        _extract_match_fields(validate(people, PEOPLE.rules, ATTRIBUTE_COLUMNS)).join(
            clusters, "playerid"
        )
    )
    record_count = records.count()
    u_probs = _estimate_chance_agreement(records)

    pairs = _generate_candidate_pairs(records, record_count).withColumns(
        {field.name: _comparison_level(field) for field in MATCH_FIELDS}
    )
    weight = sum(
        _match_weight(field, _non_match_probabilities(field, u_probs[field.name]))
        for field in MATCH_FIELDS
    )
    weight_vs_twins = sum(_match_weight(field, field.twins) for field in MATCH_FIELDS)
    odds_against = (
        record_count * F.pow(2.0, -weight) + TWIN_RATE * F.pow(2.0, -weight_vs_twins)
    ) / DUPLICATE_RATE
    left, right = col("record"), col("first")
    scored_pairs = pairs.select(
        left["playerid"].alias("playerid"),
        right["playerid"].alias("match_id"),
        left["master_id"].alias("master_id"),
        right["master_id"].alias("match_master_id"),
        left["name"].alias("name"),
        right["name"].alias("match_name"),
        concat_matching_names(
            {field.name: col(field.name) < 2 for field in MATCH_FIELDS}
        ).alias("agreeing"),
        F.round(weight, 2).alias("match_weight"),
        F.round(1 / (1 + odds_against), 6).alias("probability"),
    )
    sort_order = ["probability DESC", "match_weight DESC", "playerid", "match_id"]
    best_matches = first_per_key(
        scored_pairs, ["master_id", "match_master_id"], sort_order
    )
    return best_matches.filter(col("probability") >= min_probability)


def _comparison_level(field: MatchField) -> Column:
    """Compare a field within a pair: 0 for an exact match, 1 for fuzzy, 2 for a mismatch, null if either side is null."""
    left = col("record")[field.name]
    right = col("first")[field.name]
    if field.name in NAME_FIELDS:
        # Scale the edit distance limit by length, since two edits would match unrelated short names.
        max_distance = greatest(length(left), length(right)) / 2.5
        is_fuzzy_match = levenshtein(left, right, threshold=field.within).between(
            0, max_distance
        )
    else:
        is_fuzzy_match = (
            F.abs(left.cast("bigint") - right) <= field.within
            if field.within
            else lit(False)
        )
    return when(left == right, 0).when(is_fuzzy_match, 1).when(left != right, 2)


def _non_match_probabilities(field: MatchField, u_prob: float) -> tuple[float, float]:
    return u_prob, min(field.neighbors * u_prob, (1 - u_prob) / 2)


def _match_weight(field: MatchField, non_match_probs: tuple[float, float]) -> Column:
    """Return the log2 likelihood ratio of a field's comparison level: same person versus ``non_match_probs``."""
    level_probs = [
        (exact, fuzzy, 1 - exact - fuzzy)
        for exact, fuzzy in (field.same_person, non_match_probs)
    ]
    weights = [
        math.log2(m_prob / u_prob) if m_prob else 0.0
        for m_prob, u_prob in zip(*level_probs)
    ]
    return coalesce(lit(weights)[col(field.name)], lit(0.0))


def _normalize_text(text: Column) -> Column:
    """Lowercase text and strip accents and non-alphanumeric characters. Return null if the result is empty."""
    latin_chars = map(chr, range(0xC0, 0x250))
    accent_map = {
        char: unicodedata.normalize("NFD", char)[0]
        for char in latin_chars
        if char.islower()
    } | STROKED_LETTERS
    unaccented = translate(
        lower(text), "".join(accent_map), "".join(accent_map.values())
    )
    return nullif(regexp_replace(unaccented, r"[^\p{L}\p{N}]", ""), lit(""))


def _extract_match_fields(people: DataFrame) -> DataFrame:
    first_name = coalesce("namefirst", substring_index("namegiven", " ", 1))
    return people.select(
        "playerid",
        concat_ws(" ", first_name, "namelast").alias("name"),
        _normalize_text(col("namelast")).alias("surname"),
        _normalize_text(first_name).alias("first_name"),
        _normalize_text(col("birthcity")).alias("birthplace"),
        *BIRTH_DATE,
        *PHYSIQUE,
    )


def _assign_shared_blocks(records: DataFrame, record_count: int) -> DataFrame:
    """Return a row per record and ``block`` shared with another identity cluster. ``varied`` names the fuzzy field."""

    def build_block(fuzzy_field: str, exact_fields: tuple[str, ...]) -> dict:
        all_non_null = all_of(
            col(name).isNotNull() for name in (fuzzy_field, *exact_fields)
        )
        return {
            "block": when(
                all_non_null,
                xxhash64(lit(" ".join([fuzzy_field, *exact_fields])), *exact_fields),
            ),
            "varied": fuzzy_field,
        }

    blocks = explode_records(build_block(*rule) for rule in BLOCKING_RULES)
    blocked = records.select(
        "playerid", xxhash64("master_id").alias("cluster"), blocks
    ).dropna(subset=["block"])
    shared_blocks = (
        blocked.groupBy("block")
        .agg((F.min("cluster") != F.max("cluster")).alias("shared"))
        .filter("shared")
    )
    names = records.select("playerid", "master_id", *NAME_FIELDS)
    return salted_join(
        blocked, shared_blocks, ["block"], at_most_rows=record_count
    ).join(names, "playerid")


def _generate_candidate_pairs(records: DataFrame, record_count: int) -> DataFrame:
    """Pair each ``record`` with the ``first`` record for each of its signatures, if they are in different clusters.

    Nearly all blocks contain one person, so single-character deletion variants are generated only for shared blocks.
    """
    name = when(col("varied") == "surname", col("surname")).otherwise(col("first_name"))
    blocked = checkpoint(_assign_shared_blocks(records, record_count))
    blocked = blocked.withColumn("at", explode(sequence(lit(0), length(name))))
    variant = concat(F.left(name, col("at")), substr(name, col("at") + 2))
    # Each name has one variant per character, so shuffle only hashes and IDs rather than the names.
    signatures = blocked.select(
        "block", xxhash64(variant).alias("variant"), "master_id", "playerid"
    )

    first_records = signatures.groupBy("variant", "block").agg(
        F.min(struct("master_id", "playerid")).alias("first")
    )
    pairs = salted_join(signatures, first_records, ["variant", "block"]).filter(
        "master_id != first.master_id"
    )
    pairs = checkpoint(
        pairs.selectExpr(
            "playerid AS record_id", "first.playerid AS first_id"
        ).distinct()
    )
    for side in ("first", "record"):
        attributes = records.selectExpr(
            f"playerid AS {side}_id", f"struct(*) AS {side}"
        )
        pairs = salted_join(
            pairs, attributes, [f"{side}_id"], at_most_rows=record_count
        )
    return pairs


def _estimate_chance_agreement(records: DataFrame) -> dict[str, float]:
    """Estimate each field's u-probability (exact match rate for random record pairs), shrunk toward its prior."""
    string_df = records.select(
        *[col(field.name).cast("string") for field in MATCH_FIELDS]
    )
    value_counts = (
        string_df.unpivot([], string_df.columns, "trait", "value")
        .dropna()
        .groupBy("trait", "value")
        .count()
    )
    priors = {field.name: field.chance for field in MATCH_FIELDS}
    count = col("count").cast("double")
    pair_counts = (
        value_counts.groupBy("trait")
        .agg(F.sum(count * (count - 1)), F.sum(count) * (F.sum(count) - 1))
        .collect()
    )
    return priors | {
        name: (matches + PRIOR_PAIRS * priors[name]) / (total + PRIOR_PAIRS)
        for name, matches, total in pair_counts
    }
