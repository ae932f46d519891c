"""Skew-aware joins between a large DataFrame and a lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdictflow.functions.log import POSITION_COLUMNS
from verdictflow.runtime import sizing


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] = POSITION_COLUMNS,
    unique: bool = False,
) -> DataFrame:
    """Equi-join ``rows`` to ``lookup_df`` without sending all rows of a hot key to one task.

    Broadcasts the lookup table if it is known to fit; otherwise uses :func:`salted_join`. ``how``
    is ``left``, ``inner``, ``left_semi`` or ``left_anti``. If the table's keys are ``unique`` and
    its size allows, a shuffle hash join avoids sorting ``rows``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if sizing.fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), keys, how)
    return salted_join(
        rows,
        lookup_df,
        keys,
        how,
        spread_by,
        unique and sizing.fits_hash_join(lookup_df),
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
    spread_by: Sequence[str],
    use_hash_join: bool = False,
) -> DataFrame:
    """Equi-join with the hot keys of ``rows`` salted; safe for a table larger than its own input.

    Salts are derived from ``spread_by``, the columns that distinguish rows sharing a key. Lookup
    rows are replicated once per salt, for hot keys only. ``use_hash_join`` requests a shuffle hash
    join, in which each task holds its partition of the lookup table in memory.
    """
    if sizing.fits_one_task(rows):
        return rows.join(lookup_df, keys, how)

    hot_keys = F.broadcast(_hot_keys(rows, keys, spread_by))
    num_salts = F.coalesce("_salts", F.lit(1))

    def with_salt_counts(df: DataFrame) -> DataFrame:
        return df.withColumn("_key", F.xxhash64(*keys)).join(hot_keys, "_key", "left")

    # Align the join key types, because equal values of different types hash differently.
    lookup_df = lookup_df.withColumns(
        {key: F.col(key).cast(rows.schema[key].dataType) for key in keys}
    )
    salted_df = with_salt_counts(rows).withColumn(
        "_salt", F.pmod(F.hash(*spread_by), num_salts)
    )
    replicated_df = with_salt_counts(lookup_df).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    if use_hash_join:
        replicated_df = replicated_df.hint("shuffle_hash")
    return (
        salted_df.drop("_key", "_salts")
        .join(replicated_df.drop("_key", "_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def _hot_keys(
    rows: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Return hashes of the most frequent keys, including null, with the salt count for each.

    The limit bounds the broadcast size. Any key it excludes has less than one slice's share of
    all rows and is joined unsalted.
    """
    spark = rows.sparkSession
    max_slices = sizing.slice_limit(spark)
    return (
        rows.filter(sizing.in_sample([*keys, *spread_by], sizing.slice_rows(spark)))
        .groupBy(F.xxhash64(*keys).alias("_key"))
        .agg(F.ceil(F.count("*") / sizing.SAMPLES_PER_SLICE).alias("slices"))
        .filter("slices > 1")
        .orderBy(F.desc("slices"), "_key")
        .limit(max_slices)
        .selectExpr("_key", f"CAST(least(slices, {max_slices}) AS int) AS _salts")
    )
