"""Fuzzy matching of misspelt options to known names.

To avoid pairwise comparison, each known name is split into ``max_distance + 1`` segments. Any spelling within
that edit distance contains one segment unchanged, near its original position (Li et al., "Pass-Join", 2011).
An equi-join on the segments finds the candidate matches with no false negatives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    length,
    levenshtein,
    lit,
    struct,
    substr,
)

from polltide.core.binding import pushdown_barrier
from polltide.core.joins import join_lookup
from polltide.functions.text import normalise_name
from polltide.operators.sheet import required_names

_SEGMENT_KEY = ["race_id", "length", "piece_no", "piece"]


def get_known_names(races: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each race's contenders and the names in its ``other`` and ``undecided`` rules."""
    contenders = races.select("race_id", explode(required_names()).alias("name"))
    rule_names = rules.filter("rule_kind IN ('other', 'undecided')").selectExpr(
        "race_id", "match_text AS name"
    )
    return contenders.unionByName(rule_names).distinct()


def suggest_aliases(
    spellings: DataFrame, known_names: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Suggest the nearest known name within ``max_distance`` edits for each unmatched harmonised spelling."""
    unmatched = join_lookup(
        spellings,
        known_names.withColumnRenamed("name", "renamed"),
        ["race_id", "renamed"],
        "anti",
    )
    probes = _build_probe_segments(
        unmatched.withColumn(
            "folded", pushdown_barrier(normalise_name(col("raw_option")))
        ),
        max_distance,
    )
    segment_index = _build_segment_index(
        known_names.withColumn(
            "folded_name", pushdown_barrier(normalise_name(col("name")))
        ),
        max_distance,
    )
    best_matches = (
        probes.join(segment_index, _SEGMENT_KEY)
        .withColumn("distance", levenshtein("folded", "folded_name"))
        .filter(col("distance") <= max_distance)
        .groupBy("race_id", "raw_option", "n_rows")
        .agg(F.min(struct("distance", "name")).alias("best"))
    )
    return best_matches.selectExpr(
        "race_id", "raw_option", "best.name AS suggestion", "best.distance", "n_rows"
    )


def _build_segment_index(known_names: DataFrame, max_distance: int) -> DataFrame:
    """Split each known name into ``max_distance + 1`` segments, one per row."""
    return (
        known_names.withColumn("length", length("folded_name"))
        .withColumn("piece_no", _explode_range(0, max_distance))
        .withColumn(
            "piece", _extract_segment(col("folded_name"), max_distance, shift=lit(0))
        )
    )


def _build_probe_segments(unmatched: DataFrame, max_distance: int) -> DataFrame:
    """Generate probe segments for each unmatched name, for every length and shift within ``max_distance`` edits."""
    return (
        unmatched.withColumn("growth", _explode_range(-max_distance, max_distance))
        .withColumn("shift", _explode_range(-max_distance, max_distance))
        # Edits before the segment shift it; edits after it must account for the remaining length difference.
        .filter(F.abs("shift") + F.abs(col("growth") - col("shift")) <= max_distance)
        .withColumn("length", length("folded") - col("growth"))
        .withColumn("piece_no", _explode_range(0, max_distance))
        .withColumn(
            "piece", _extract_segment(col("folded"), max_distance, shift=col("shift"))
        )
    )


def _extract_segment(text: Column, max_distance: int, shift: Column) -> Column:
    start, end = (
        floor(col("length") * (col("piece_no") + i) / (max_distance + 1))
        for i in (0, 1)
    )
    return substr(text, (start + shift + 1).cast("int"), (end - start).cast("int"))


def _explode_range(first: int, last: int) -> Column:
    return explode(lit(list(range(first, last + 1))))
