"""Test the graph and similarity operators against brute-force results."""

import itertools
import random
from statistics import fmean

from tests.support import assert_same_rows, make_dataframe
from verdictflow.operators import graph, similarity


def test_connected_components_of_long_chain_star_and_isolated_pair(spark):
    chain = [f"c{n}" for n in random.Random(1).sample(range(300), 300)]
    star = ["hub", *(f"leaf{n}" for n in range(100))]
    edges = [
        *itertools.pairwise(chain),
        *(("hub", leaf) for leaf in star),
        ("a", ""),
        ("", "a"),
    ]
    labels = graph.connected_components(
        make_dataframe(spark, edges, "node string, other string")
    ).collect()
    components = {}
    for node, component in labels:
        components.setdefault(component, []).append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, [chain, star, ["a", ""]])
    )


def test_find_nearest_goals_handles_long_chains_cycles_and_ties(spark):
    chain = [(f"n{hop}", f"n{hop - 1}") for hop in range(2, 12)]
    extra_edges = [
        ("n1", "z"),
        ("n1", "y"),
        ("n3", "n9"),
        ("far", "n1"),
        ("far", "m"),
        ("m", "x"),
    ]
    dead_ends = [("z", "x"), ("p", "q"), ("q", "p")]
    edges_df = make_dataframe(
        spark, [*chain, *extra_edges, *dead_ends], "node string, target string"
    )
    result_df = graph.find_nearest_goals(
        edges_df, make_dataframe(spark, zip("xyz"), "node string")
    )
    expected = [(f"n{hop}", hop, "y") for hop in range(1, 12)] + [
        ("m", 1, "x"),
        ("far", 2, "x"),
    ]
    assert_same_rows(result_df.collect(), expected)


def test_finds_all_pairs_at_edit_distance_one(any_spark):
    alphabet = "ab\U0001f600"
    candidates = [
        "".join(t)
        for size in (1, 2, 3, 4)
        for t in itertools.product(alphabet, repeat=size)
    ]
    originals = candidates[::7]

    def generate_single_edits(text):
        splits = [(text[:i], text[i:]) for i in range(len(text) + 1)]
        edits = {
            a + char + b[skip:]
            for a, b in splits
            for char in ["", *alphabet]
            for skip in (0, 1)
        }
        return edits - {text}

    pairs_df = similarity.one_edit_pairs(
        make_dataframe(any_spark, zip(originals), "a string"),
        "a",
        make_dataframe(any_spark, zip(candidates), "b string"),
        "b",
    )
    expected = [
        (a, b)
        for a in originals
        for b in generate_single_edits(a).intersection(candidates)
    ]
    assert_same_rows(pairs_df.select("a", "b").collect(), expected)


def test_finds_all_similar_sets_when_every_set_shares_a_member(spark):
    rng = random.Random(2)
    sets = {
        n: {"shared", *rng.sample("abcdefghijkl", rng.randrange(1, 9))}
        for n in range(80)
    }
    members_df = make_dataframe(
        spark, [(n, m) for n in sets for m in sets[n]], "set_id int, member string"
    )
    sizes = [(n, len(sets[n]), n % 3 == 0) for n in sets]
    for threshold in (0.5, 0.6):
        result_df = similarity.find_similar_sets(
            members_df,
            make_dataframe(spark, sizes, "set_id int, size bigint, marked boolean"),
            threshold,
        )
        pairs = [
            (
                a,
                b,
                len(sets[a] & sets[b]),
                len(sets[a] & sets[b]) / len(sets[a] | sets[b]),
            )
            for a, b in itertools.product(sets, sets)
            if a % 3 == 0 and b % 3 != 0
        ]
        assert_same_rows(
            result_df.collect(), [pair for pair in pairs if pair[3] >= threshold]
        )


def test_label_propagation_handles_hubs_without_broadcast(split_spark, capsys):
    rng = random.Random(2)
    edges = {
        (visitor, node) for visitor in range(70) for node in (0, rng.randrange(50))
    }
    edges |= {(0, node) for node in range(50)}
    seed_scores = {node: float(node % 2) for node in range(1, 20)}
    scores = {node: seed_scores.get(node, 0.0) for node in range(50)}
    visitors_by_node = {
        node: [v for v, n in edges if n == node] for node in scores.keys() - seed_scores
    }
    for _ in range(2):
        visitor_scores = [
            fmean(scores[n] for v, n in edges if v == visitor) for visitor in range(70)
        ]
        scores |= {
            node: fmean(visitor_scores[v] for v in visitors)
            for node, visitors in visitors_by_node.items()
        }

    propagated_df = graph.propagate_labels(
        make_dataframe(split_spark, edges, "visitor int, node int"),
        make_dataframe(split_spark, seed_scores.items(), "node int, score double"),
        steps=2,
    )
    propagated_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert_same_rows(
        propagated_df.collect(),
        [(n, len(visitors), scores[n]) for n, visitors in visitors_by_node.items()],
    )
