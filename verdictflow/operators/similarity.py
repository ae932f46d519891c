"""Exact similarity joins that generate candidate pairs from join keys to avoid a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdictflow.operators.joins import lookup_join
from verdictflow.operators.ordered import with_rank
from verdictflow.runtime.folders import materialize
from verdictflow.runtime.sizing import reused

_ANY_POSITION = 0
# Prevents rounding errors from making a filter stricter than the threshold it is derived from.
_EPSILON = 1e-9


def _delete_char_expr(text_col: str) -> str:
    return f"concat(left({text_col}, i - 1), substring({text_col}, i + 1))"


def one_edit_pairs(
    left: DataFrame, left_col: str, right: DataFrame, right_col: str
) -> DataFrame:
    """Join two tables of distinct, non-empty strings on an edit distance of one code point.

    Each string is indexed by its single-character deletions, hashed with the deleted position.
    Two different strings share such a key only if they are one edit apart, so the join produces
    few rows beyond the final result.
    """
    positions = "sequence(1, length({text}) + {extra})"
    left_keys = f"""concat(
        transform({positions.format(text=left_col, extra=0)}, i -> xxhash64(i, {_delete_char_expr(left_col)})),
        transform({positions.format(text=left_col, extra=1)}, i -> xxhash64(i, {left_col})),
        transform({positions.format(text=left_col, extra=0)},
                  i -> xxhash64({_ANY_POSITION}, {_delete_char_expr(left_col)})))"""
    right_keys = f"""concat(
        transform({positions.format(text=right_col, extra=0)}, i -> xxhash64(i, {_delete_char_expr(right_col)})),
        array(xxhash64({_ANY_POSITION}, {right_col})))"""

    # Key generation is quadratic in string length, so filter out lengths that cannot match first.
    lengths = left.selectExpr(
        f"explode(sequence(length({left_col}) - 1, length({left_col}) + 1)) AS _length"
    ).distinct()
    with_length = right.withColumn("_length", F.length(right_col))
    eligible = lookup_join(
        with_length, lengths, "_length", "left_semi", [right_col]
    ).drop("_length")
    return (
        eligible.selectExpr("*", f"explode({right_keys}) AS _key")
        .join(left.selectExpr("*", f"explode({left_keys}) AS _key"), "_key")
        .filter(f"levenshtein({left_col}, {right_col}, 1) = 1")
        .drop("_key")
        .distinct()
    )


def find_similar_sets(
    members: DataFrame, sets: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Find all pairs of a marked and an unmarked set with Jaccard similarity >= ``threshold``.

    ``members`` has distinct rows ``(set_id, member)``, and ``sets`` one row ``(set_id, size,
    marked)`` for each set to compare, none smaller than ``min_size``. Returns ``marked_id``,
    ``set_id``, ``shared`` and ``similarity``.

    Uses prefix filtering with the positional bound of Xiao, Wang, Lin and Yu, 2008. With members
    ordered by ascending frequency, similar sets must have overlapping prefixes. Very frequent
    members sort last and so generate no candidates.
    """
    members = reused(
        lookup_join(members, sets, "set_id", "inner", spread_by=["member"])
    )
    frequencies = members.groupBy("member").agg(F.count("*").alias("frequency"))
    with_frequency = lookup_join(
        members, frequencies, "member", "inner", spread_by=["set_id"]
    )
    ranked = with_rank(with_frequency, ["set_id"], ["frequency", "member"], "place")
    ranked = materialize(
        ranked.selectExpr(
            "set_id", "member", "marked", "size", "size - place + 1 AS remaining"
        )
    )

    # Two sets meet the threshold if their overlap is at least this fraction of their summed sizes.
    overlap_ratio = f"{threshold / (1 + threshold) - _EPSILON}D"
    min_match_size = f"greatest({threshold}D * size, {min_size})"
    prefixes = ranked.filter(
        f"remaining >= {overlap_ratio} * (size + {min_match_size})"
    )
    marked_prefixes = prefixes.filter("marked").selectExpr(
        "member",
        "set_id AS marked_id",
        "size AS marked_size",
        "remaining AS marked_remaining",
    )
    # Always materialize: candidates can outnumber input rows, and the next join checks sizes.
    candidates = materialize(
        lookup_join(
            prefixes.filter("NOT marked"),
            marked_prefixes,
            "member",
            "inner",
            ["set_id"],
        )
        .filter(
            f"least(remaining, marked_remaining) >= {overlap_ratio} * (size + marked_size)"
        )
        .selectExpr("marked_id", "set_id", "size + marked_size AS sizes")
        .distinct()
    )

    marked_members = ranked.filter("marked").selectExpr("set_id AS marked_id", "member")
    candidate_members = lookup_join(
        marked_members, candidates, "marked_id", "inner", ["member"]
    )
    return (
        candidate_members.join(
            ranked.filter("NOT marked"), ["set_id", "member"], "left_semi"
        )
        .groupBy("marked_id", "set_id", "sizes")
        .agg(F.count("*").alias("shared"))
        .selectExpr(
            "marked_id", "set_id", "shared", "shared / (sizes - shared) AS similarity"
        )
        .filter(F.col("similarity") >= threshold)
    )
