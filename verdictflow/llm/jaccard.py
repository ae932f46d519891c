"""Exact Jaccard similarity self-join on word shingles, and near-duplicate clustering.

The join uses adaptive prefix filtering (after Wang, Li and Feng, 2012). Each text's shingles are
sorted by ascending frequency. Two texts with a required overlap of ``a`` shingles must share ``m``
of them before their last ``a - m``. A text can therefore extend its prefix by ``m - 1`` shingles
and require ``m`` matches instead of one, reading more postings but verifying fewer candidates.
Each text uses the ``m`` with the lowest estimated cost.

Identical texts are deduplicated before the join. For clustering, texts in a large group are first
compared with a few leaders only; the full join then skips all pairs within the resulting clusters.
The cost of a group of near duplicates is therefore linear in its size rather than quadratic. Its
shingles and leaders are hot keys, and are salted in every join that involves them.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdictflow.llm.batches import whole_text
from verdictflow.llm.components import components
from verdictflow.llm.frames import (
    add_lookup_column,
    let,
    row_key,
    stored,
    materialize_with_cleanup,
    make_unique_name,
)
from verdictflow.llm.shingles import find_shared_shingles, summarize_shingles
from verdictflow.operators.joins import lookup_join, salted_join

_MAX_PREFIX_MATCHES = 6
# Cost model: verifying this many shingles of a candidate costs about one posting read.
_SHINGLES_PER_POSTING = 8
# A shingle that occurs in more texts than this is high-frequency (counted in ``crowded``).
_LARGE_GROUP_THRESHOLD = 8
_MAX_LEADER_ATTEMPTS = 3
# Parity sketch of 16 64-bit words, in which each shingle flips one bit. The Hamming distance
# between two sketches is a lower bound on the size of the sets' symmetric difference.
_SKETCH_EXPR = """
    transform(sequence(0, 15), word -> aggregate(shared, 0L, (bits, shingle) ->
        if(shiftrightunsigned(shingle, 60) = word,
           bits ^ shiftleft(1L, int(shiftright(shingle, 54) & 63)),
           bits)))"""


def cluster_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5, into: str = "duplicates"
) -> DataFrame:
    """Add a struct column ``into`` with each row's ``n_shingles`` and ``component_id``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text's shingle set is its distinct
    n-grams of ``width`` words; a shorter text forms a single shingle. Two documents match if the
    Jaccard similarity of their sets is at least ``threshold``. Clusters are the connected
    components of the matches, and ``component_id`` is the smallest ``doc_id`` in the cluster.
    There are no false negatives. Shingles are compared by 64-bit hashes.

    A text that is null or has no words has an empty set and matches nothing, not even other empty
    sets. Every row gets a result, including duplicate rows. Rows with a null or non-unique
    ``doc_id`` match by text as usual; a cluster with only null ids has a null ``component_id``.
    """
    clusters = _assign_clusters(docs, threshold, width)
    result = F.struct("n_shingles", F.col("keeper.doc_id").alias("component_id"))
    return add_lookup_column(docs, into, row_key(), clusters.select("doc", result))


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each :func:`cluster_near_duplicates` cluster.

    Texts with no words are always kept. Ties on both ``doc_id`` and text are broken arbitrarily.
    """
    clusters = _assign_clusters(docs, threshold, width).filter("n_shingles > 0")
    # Join back only the affected rows: false to drop a row, true to keep one of its exact copies.
    keep_flags = clusters.filter("doc <> keeper OR repeats > 1").selectExpr(
        "doc", "doc = keeper"
    )
    flag_col = make_unique_name(*docs.columns)
    flagged = add_lookup_column(docs, flag_col, row_key(), keep_flags)
    deduped = flagged.filter(F.isnull(flag_col))
    if not clusters.filter("doc = keeper AND repeats > 1").isEmpty():
        deduped = deduped.union(
            flagged.filter(F.col(flag_col)).dropDuplicates(["doc_id", "text"])
        )
    return deduped.drop(flag_col)


def find_similar_pairs(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a document-to-representative mapping.

    Each distinct text is represented by its smallest ``doc_id``. The first DataFrame holds
    ``doc_id`` < ``other_id``, their ``overlap`` in shingles and their ``similarity``. The second
    maps each ``doc_id`` to its ``representative_id``. Shingling follows
    :func:`cluster_near_duplicates`. Prefer that function if groups of near duplicates can be
    large, because this one returns a row for every pair.
    """
    texts, members = _deduplicate_texts(docs, width)
    prefix_join = _PrefixJoin.over(texts, threshold, width)
    edges = prefix_join.links(prefix_join.sets.withColumn("class", F.col("node")))
    min_doc_ids = stored(members.groupBy("node").agg(F.min("doc.doc_id").alias("name")))
    doc_edges = edges.join(min_doc_ids, "node").join(
        min_doc_ids.toDF("other", "other_name"), "other"
    )
    pairs = doc_edges.selectExpr(
        "least(name, other_name) AS doc_id",
        "if(name <=> least(name, other_name), other_name, name) AS other_id",
        "overlap",
        "similarity",
    )
    membership = lookup_join(members, min_doc_ids, "node", spread_by=["doc"])
    return pairs, membership.selectExpr("doc.doc_id", "name AS representative_id")


def _deduplicate_texts(docs: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Return distinct texts keyed by ``node``, and each ``doc`` with its ``node`` and ``size``."""
    digest = F.unhex(F.sha2(whole_text(), 256)).alias("digest")
    texts = stored(
        docs.select(whole_text().alias("text"))
        .distinct()
        .withColumn("summary", summarize_shingles(F.col("text"), width))
        .select(
            F.monotonically_increasing_id().alias("node"), digest, "text", "summary.*"
        )
    )
    doc_counts = docs.groupBy(row_key().alias("doc"), digest).agg(
        F.count("*").alias("repeats")
    )
    nodes = texts.select("digest", "node", "size")
    members = lookup_join(stored(doc_counts), nodes, "digest", spread_by=["doc"])
    return texts, stored(members.drop("digest"))


def _assign_clusters(docs: DataFrame, threshold: float, width: int) -> DataFrame:
    """Return ``repeats``, ``n_shingles`` and the representative (``keeper``) per ``doc``."""

    def build_clusters() -> DataFrame:
        texts, members = _deduplicate_texts(docs, width)
        node_components = _PrefixJoin.over(texts, threshold, width).components()
        members = stored(
            lookup_join(members, node_components, "node", spread_by=["doc"]).withColumn(
                "component", F.coalesce("component", "node")
            )
        )
        representatives = members.groupBy("component").agg(
            F.expr("min(struct(doc.doc_id IS NULL, doc)).doc AS keeper"),
            F.count("*").alias("docs"),
        )
        return lookup_join(
            members,
            stored(representatives.filter("docs > 1")),
            "component",
            spread_by=["doc"],
        ).selectExpr(
            "doc",
            "repeats",
            "size AS n_shingles",
            "if(size > 0 AND docs > 1, keeper, doc) keeper",
        )

    return materialize_with_cleanup(docs.sparkSession, build_clusters)


@dataclass(frozen=True)
class _PrefixJoin:
    """Set similarity self-join with adaptive prefix filtering.

    ``sets`` holds the texts with enough shared shingles to reach the threshold. Each row has its
    ``node``, set ``size``, minimum required overlap (``least_overlap``), ``shared`` shingles by
    ascending frequency, number of high-frequency shingles (``crowded``), and the number of prefix
    ``matches`` required of a candidate. Shingles unique to a text would sort first and are omitted.
    """

    sets: DataFrame
    threshold: Fraction

    @staticmethod
    def over(texts: DataFrame, threshold: float, width: int) -> "_PrefixJoin":
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        threshold_ratio = Fraction(threshold).limit_denominator(10**6)
        p, q = threshold_ratio.as_integer_ratio()
        sorted_shingles = F.sort_array(F.collect_list(F.struct("frequency", "shingle")))
        sets = (
            find_shared_shingles(texts, width)
            # A bucket holds few shingles per text, so map-side aggregation would not help.
            .repartition("node")
            .groupBy("node")
            .agg(sorted_shingles.alias("tokens"))
            .join(texts.select("node", "size"), "node")
            .withColumn("least_overlap", F.expr(f"int(({p} * size + {q - 1}) div {q})"))
            .filter("size(tokens) >= least_overlap")
            .select(
                "node",
                "size",
                "least_overlap",
                F.col("tokens.shingle").alias("shared"),
                F.expr(
                    f"size(filter(tokens.frequency, f -> f > {_LARGE_GROUP_THRESHOLD})) AS crowded"
                ),
                let(F.col("tokens.frequency"), _choose_prefix_matches).alias("matches"),
            )
        )
        return _PrefixJoin(stored(sets), threshold_ratio)

    def components(self) -> DataFrame:
        """Return the connected ``component`` of every ``node`` with at least one edge."""
        initial_clusters = components(self._verified(self._leader_pairs()))
        sets = self.sets.join(initial_clusters, "node", "left")
        edges = self.links(sets.withColumn("class", F.coalesce("component", "node")))
        return components(edges.select("node", "other").union(initial_clusters))

    def links(self, sets: DataFrame) -> DataFrame:
        """Return all similar pairs (node, other, overlap, similarity) that differ in ``class``.

        Candidates are generated only from shingles shared across clusters, with the cluster that
        has fewer texts first. They are then pruned by a positional filter and by parity sketches.
        """
        postings = stored(self._prefixes(sets, "class"))
        cluster_pairs = stored(self._meetings(postings))
        sketches = self.sets.selectExpr(
            "node", "size(shared) AS count", f"{_SKETCH_EXPR} AS sketch"
        )
        matched = salted_join(
            postings, cluster_pairs, ["shingle"], "left_semi", spread_by=["node"]
        )
        left = stored(matched.join(sketches, "node"))
        right = left.select(
            "shingle",
            F.col("class").alias("other_class"),
            F.struct("node", "size", "matches", "rest", "count", "sketch").alias(
                "other"
            ),
        )
        hamming_dist = " + ".join(
            f"bit_count(sketch[{w}] ^ other.sketch[{w}])" for w in range(16)
        )
        max_overlap = f"(count + other.count - ({hamming_dist})) div 2"
        # The larger text of a pair is the probe side, so its required match count applies.
        min_matches = (
            "if((size, node) > (other.size, other.node), matches, other.matches)"
        )
        probes = salted_join(
            left, cluster_pairs, ["shingle", "class"], "inner", spread_by=["node"]
        )
        return self._verified(
            salted_join(
                right, probes, ["shingle", "other_class"], "inner", spread_by=["other"]
            )
            .filter(
                self._suffices(
                    f"least(rest, other.rest) + {min_matches}", "size + other.size"
                )
            )
            .filter(self._suffices(max_overlap, "size + other.size"))
            # Normalize the pair order, since the cluster with fewer texts varies by shingle.
            .selectExpr(
                "least(node, other.node) AS node",
                "greatest(node, other.node) AS other",
                f"{min_matches} AS asked",
            )
            .groupBy("node", "other", "asked")
            .agg(F.count("*").alias("found"))
            .filter("found >= asked")
        )

    def _meetings(self, postings: DataFrame) -> DataFrame:
        """Return the candidate cluster pairs (``class``, ``other_class``) for each ``shingle``."""
        cluster_stats = postings.groupBy("shingle", "class").agg(
            F.count("*").alias("texts"),
            F.min("size").alias("size"),
            F.max("rest").alias("rest"),
            F.max("matches").alias("matches"),
        )
        probes = cluster_stats.filter(self._covers("rest + matches", "size"))
        # Only the smaller text of a pair is indexed, so assume the other is at least as large.
        index = cluster_stats.filter(
            self._suffices(f"rest + {_MAX_PREFIX_MATCHES}", "2 * size")
        )
        sort_keys = "struct(texts, class), struct(other.texts, other.class)"
        return (
            probes.join(
                index.select("shingle", F.struct("*").alias("other")), "shingle"
            )
            .filter("class <> other.class")
            .filter(
                self._suffices("least(rest, other.rest) + matches", "size + other.size")
            )
            .selectExpr(
                "shingle",
                f"least({sort_keys}).class class",
                f"greatest({sort_keys}).class other_class",
            )
            .distinct()
        )

    def _covers(self, overlap: str, size: str) -> str:
        """Build a SQL predicate for ``overlap >= threshold * size`` in integer arithmetic."""
        p, q = self.threshold.as_integer_ratio()
        return f"{q}L * ({overlap}) >= {p}L * ({size})"

    def _suffices(self, overlap: str, size_sum: str) -> str:
        """Build the Jaccard threshold predicate from two sets' overlap and summed sizes."""
        return self._covers(overlap, f"{size_sum} - ({overlap})")

    def _prefixes(self, sets: DataFrame, extra_col: str) -> DataFrame:
        """Explode each set's longest prefix; ``rest`` counts the shingles after ``shingle``."""
        length = f"size(shared) - least_overlap + {_MAX_PREFIX_MATCHES}"
        return (
            sets.selectExpr(
                "*", "size(shared) AS count", f"slice(shared, 1, {length}) AS prefix"
            )
            .selectExpr("*", "posexplode(prefix) AS (place, shingle)")
            .selectExpr(
                "node",
                "size",
                "matches",
                extra_col,
                "shingle",
                "count - place - 1 AS rest",
            )
        )

    def _leader_pairs(self) -> DataFrame:
        """Pair each text with the most common leaders of its high-frequency prefix shingles.

        A shingle's leader is the text with the fewest rarer shingles, i.e. the least distinctive.
        """
        frequent_postings = stored(
            self._prefixes(self.sets, "crowded").filter("rest < crowded")
        )
        leaders = frequent_postings.groupBy("shingle").agg(
            F.expr("min(struct(size - rest, node)).node other")
        )
        rank = F.row_number().over(
            Window.partitionBy("node").orderBy(F.desc("count"), "other")
        )
        return (
            lookup_join(
                frequent_postings, leaders, "shingle", "inner", spread_by=["node"]
            )
            .filter("node <> other")
            .groupBy("node", "other")
            .count()
            .withColumn("rank", rank)
            .filter(F.col("rank") <= _MAX_LEADER_ATTEMPTS)
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the similarity threshold.

        The joins are salted because one text may be paired with every member of a large group.
        """
        pairs = stored(candidates.select("node", "other"))
        sets = self.sets.select("node", "size", "shared")
        other_sets = sets.toDF("other", "other_size", "other_shared")
        with_node_sets = salted_join(
            pairs, sets, ["node"], "inner", spread_by=["other"]
        )
        return (
            salted_join(
                with_node_sets, other_sets, ["other"], "inner", spread_by=["node"]
            )
            .withColumn(
                "overlap",
                F.size(F.array_intersect("shared", "other_shared")).cast("long"),
            )
            .filter(self._suffices("overlap", "size + other_size"))
            .withColumn("similarity", F.expr("overlap / (size + other_size - overlap)"))
            .select("node", "other", "overlap", "similarity")
        )


def _choose_prefix_matches(frequencies: Column) -> Column:
    """Choose the required match count that minimizes posting read plus verification cost.

    Requiring one match yields at most one candidate per posting. Requiring ``m`` matches reads
    ``m - 1`` more posting lists and is assumed to reduce the candidates by a factor of ``m``.
    """
    min_length = F.size(frequencies) - F.col("least_overlap") + 1

    def count_postings(length: Column) -> Column:
        return F.aggregate(
            F.slice(frequencies, 1, length), F.lit(0.0), lambda acc, x: acc + x - 1
        )

    def estimate_cost(matches: Column) -> Column:
        verify_cost = (
            count_postings(min_length) / matches * F.col("size") / _SHINGLES_PER_POSTING
        )
        cost = count_postings(min_length + matches - 1) + verify_cost
        return F.struct(cost.alias("cost"), matches.alias("matches"))

    match_counts = F.sequence(
        F.lit(1), F.least(F.lit(_MAX_PREFIX_MATCHES), "least_overlap")
    )
    return F.array_min(F.transform(match_counts, estimate_cost))["matches"]
