"""Mix sources to target weights using hash-based sampling, without sorting the documents.

Every document has a deterministic pseudo-random sample key. To upsample a source by 2.4x, each
document is included twice, plus once more if its sample key is below a threshold chosen to select
0.4 of the source's size. The threshold is found by radix selection on histograms of size by sample
key, where each pass refines only the bucket in which the cumulative size crossed the target.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdictflow.llm.frames import (
    add_lookup_column,
    let,
    stored,
    materialize_with_cleanup,
    make_unique_name,
)

_DIGIT_BITS = 12
_SAMPLE_KEY_BITS = 5 * _DIGIT_BITS
# monotonically_increasing_id stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def word_count(text_col: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    n_words = F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(n_words, F.lit(0)).cast("long")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_repeats: float = 3,
    size: Column | None = None,
    seed: int = 0,
    into: str = "mix",
) -> DataFrame:
    """Add a struct column ``into`` with each document's sampling plan.

    The struct holds ``size``, ``source_size``, and the per-budget ``targets`` and ``copies``.

    A budget is a multiple of the corpus size, allocated to sources by ``weights`` (source, weight).
    Each target is capped at ``max_repeats`` times its source's size, and the excess is
    redistributed to the other sources. ``copies`` is the number of times the document is sampled.
    Each source ends up within half a document of its target. The mixes are nested: a larger budget
    never yields fewer copies of a document. ``size`` defaults to the word count.

    Null is treated as a regular source. A source without a positive weight is excluded; if it has
    several weights, the largest is used. A document with a null or zero size is never sampled. Rows
    with the same ``doc_id``, or with a null ``doc_id`` and the same size, share a sample key and
    count as one document. The result depends only on the rows and ``seed``. Empty input yields
    empty output.
    """
    if not budgets or min(budgets) < 0 or max_repeats <= 0:
        raise ValueError(
            "give at least one budget, none negative, and a positive max_repeats"
        )
    size = F.greatest((word_count() if size is None else size).cast("long"), F.lit(0))

    def make_sample_key(size: Column) -> Column:
        doc_hash = F.xxhash64(F.lit(seed), "doc_id", F.when(F.isnull("doc_id"), size))
        return F.shiftrightunsigned(doc_hash, 64 - _SAMPLE_KEY_BITS)

    def build_sampling_plan() -> DataFrame:
        doc_sizes = stored(
            docs.select(_source_join_key(), "doc_id", size.alias("size"))
        )
        quotas = stored(_compute_quotas(doc_sizes, weights, budgets, max_repeats))
        sample_keys = doc_sizes.filter("size > 0").select(
            "key", "size", make_sample_key(doc_sizes.size).alias("ticket")
        )
        quota = F.struct(
            "budget", "target", "epochs", F.zeroifnull("threshold").alias("threshold")
        )
        return (
            quotas.join(
                _compute_sampling_thresholds(sample_keys, quotas),
                ["key", "budget"],
                "left",
            )
            .groupBy("key", "source_size")
            .agg(F.sort_array(F.collect_list(quota)).alias("quotas"))
            .select("key", F.struct("source_size", "quotas").alias("plan"))
        )

    def apply_plan(source_plan: Column, size: Column) -> Column:
        def count_copies(quota: Column) -> Column:
            extra_copy = (make_sample_key(size) < quota["threshold"]).cast("int")
            return F.when(size > 0, quota["epochs"] + extra_copy).otherwise(0)

        return F.struct(
            size.alias("size"),
            source_plan["source_size"].alias("source_size"),
            source_plan["quotas"]["target"].alias("targets"),
            F.transform(source_plan["quotas"], count_copies).alias("copies"),
        )

    return add_lookup_column(
        docs,
        into,
        _source_join_key(),
        materialize_with_cleanup(docs.sparkSession, build_sampling_plan),
        lambda source_plan: let(
            size, lambda doc_size: apply_plan(source_plan, doc_size)
        ),
        spread_by=F.col("doc_id"),
    )


def build_mixed_corpus(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: float = 3,
    into: str = "copy",
) -> DataFrame:
    """Return one row per sampled copy, with a zero-based copy index in the column ``into``."""
    mix_col = make_unique_name(into, *docs.columns)
    mixed = mix_sources(docs, weights, [budget], max_repeats, into=mix_col)
    copy_ids = F.transform(
        F.array_repeat(F.lit(0), F.col(mix_col)["copies"][0]), lambda _, i: i
    )
    return mixed.withColumn(into, F.explode(copy_ids)).drop(mix_col)


def assign_round_robin_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = stored(docs.select("source").distinct())
    indexed_sources = stored(
        sources.orderBy(F.asc_nulls_last("source")).withColumn(
            "id", F.monotonically_increasing_id()
        )
    ).withColumn("part", F.shiftright("id", _ROW_BITS))
    # The global window sees only one row per partition, regardless of the number of sources.
    offset = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    offsets = (
        indexed_sources.groupBy("part").count().select("part", offset.alias("before"))
    )
    rank = F.col("before") + F.col("id") % 2**_ROW_BITS
    weight = F.array(*(F.lit(float(weight)) for weight in cycle))[rank % len(cycle)]
    return indexed_sources.join(offsets, "part").select(
        "source", weight.alias("weight")
    )


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("key")


def _compute_quotas(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    max_repeats: float,
) -> DataFrame:
    """Compute the ``target``, full ``epochs`` and remainder (``need``) per source and budget."""
    weights = weights.groupBy(_source_join_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = stored(
        doc_sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "key", "left")
        .withColumn("weight", F.greatest("weight", F.lit(0.0)))
        .withColumn("most", F.col("source_size") * float(max_repeats))
    )
    targets = [
        F.least(sources.weight * _solve_size_per_weight(sources, b), "most")
        for b in budgets
    ]
    return (
        sources.select("*", F.posexplode(F.array(*targets)).alias("budget", "target"))
        .withColumn(
            "epochs", F.expr("int(zeroifnull(floor(try_divide(target, source_size))))")
        )
        .withColumn("need", F.expr("target - epochs * source_size"))
    )


def _solve_size_per_weight(sources: DataFrame, budget: float) -> float:
    """Increase the size per unit of weight until no more sources hit their cap (water-filling)."""
    size_per_weight, prev_n_capped = 0.0, None
    while True:
        has_weight = sources.weight > 0
        is_capped = has_weight & (sources.weight * size_per_weight >= sources.most)
        total_size, n_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, sources.most).otherwise(0.0)),
            F.sum(F.when(~is_capped, sources.weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return size_per_weight
        size_per_weight = max(
            size_per_weight, (budget * total_size - capped_size) / uncapped_weight
        )
        prev_n_capped = n_capped


def _compute_sampling_thresholds(
    sample_keys: DataFrame, quotas: DataFrame
) -> DataFrame:
    """Find the sample key threshold whose selected size is nearest ``need``, for each quota."""
    pending = quotas.filter("need > 0").selectExpr(
        "key", "budget", "need", "0L AS parent"
    )
    cumulative_size = F.sum("size").over(
        Window.partitionBy("key", "parent").orderBy("bucket")
    )
    resolved = []
    for shift in range(_SAMPLE_KEY_BITS - _DIGIT_BITS, -1, -_DIGIT_BITS):
        sample_keys = sample_keys.withColumn("bucket", F.shiftright("ticket", shift))
        histogram = (
            sample_keys.groupBy("key", "bucket")
            .agg(
                F.expr("sum(size) size"),
                F.expr("min(ticket) low"),
                F.expr("max(ticket) high"),
            )
            .withColumn("parent", F.shiftright("bucket", _DIGIT_BITS))
            .withColumn("before", cumulative_size - F.col("size"))
        )
        boundaries = stored(
            histogram.join(pending, ["key", "parent"])
            .filter("before <= need AND need < before + size")
            .withColumn("need", F.expr("need - before"))
        )
        resolved.append(boundaries.filter("low = high"))
        unresolved = boundaries.filter("low < high")
        if unresolved.isEmpty():
            break
        pending = unresolved.selectExpr("key", "budget", "need", "bucket AS parent")
        sample_keys = stored(
            sample_keys.join(unresolved, ["key", "bucket"], "left_semi")
        )
    return reduce(DataFrame.unionByName, resolved).selectExpr(
        "key", "budget", "low + int(2 * need >= size) AS threshold"
    )
