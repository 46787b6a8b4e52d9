"""Test the graph operators against pure-Python references, in single-task and join-based modes."""

import random
from collections import Counter, defaultdict

import pytest

from clickledger.operators import identity, matrices, navigation
from clickledger.plans import journeys
from clickledger.plans.journeys_sql import SESSION_STEPS
from tests.helpers import (
    assert_same_rows,
    click,
    make_events_df,
    make_df,
    rows,
    sql_rows,
)


def reference_page_rank(steps, iterations):
    graphs = defaultdict(lambda: defaultdict(list))
    for company, src, dst in steps:
        graphs[company][src] += [] if dst in (None, src) else [dst]
    for company, graph in graphs.items():
        scores = dict.fromkeys(graph, 1 / len(graph))
        for _ in range(iterations):
            contributions = Counter()
            for node, neighbors in graph.items():
                for dst in neighbors or graph:
                    contributions[dst] += scores[node] / len(neighbors or graph)
            scores = {
                node: 0.15 / len(graph) + 0.85 * contributions[node] for node in graph
            }
        yield from ((company, node, score) for node, score in scores.items())


@pytest.fixture(scope="module")
def company_steps(awkward):
    return [(c, src, dst) for c, _, src, dst in sql_rows(awkward, SESSION_STEPS) if c]


def test_page_rank_matches_reference(spark, awkward, company_steps):
    actual = journeys.module_navigation_rank(spark, awkward).collect()
    assert_same_rows(actual, reference_page_rank(company_steps, iterations=20))


def test_page_rank_matches_reference_above_single_task_limit(
    spark, company_steps, monkeypatch
):
    monkeypatch.setattr(navigation, "STEPS_PER_TASK", 20)
    weighted_edges = [(*step, count) for step, count in Counter(company_steps).items()]
    schema = "company string, from_event string, to_event string, transitions long"
    actual = navigation.page_rank(
        make_df(spark, weighted_edges, schema), iterations=3
    ).collect()
    assert_same_rows(actual, reference_page_rank(company_steps, iterations=3))


def test_reach_probability_matches_fixed_point_iteration(spark, awkward):
    successors = defaultdict(list)
    for _, label, src, dst in sql_rows(awkward, SESSION_STEPS):
        successors[label, src].append((label, dst))
    probs = {}
    for _ in range(300):
        probs = {
            node: (
                1.0
                if "ยืนยัน" in node[1]
                else sum(probs.get(n, 0) for n in neighbors) / len(neighbors)
            )
            for node, neighbors in successors.items()
        }
    actual = journeys.confirm_reach_probability(spark, awkward).collect()
    assert_same_rows(actual, [(*node, prob) for node, prob in probs.items()])


@pytest.mark.parametrize("tile_side", [matrices.TILE_SIDE, 2])
def test_reach_probability_handles_self_loop_and_dead_end(
    spark, monkeypatch, tile_side
):
    monkeypatch.setattr(matrices, "TILE_SIDE", tile_side)
    steps = [
        (0, "form", "goal", 0.5),
        (0, "form", "form", 0.01),
        (0, "form", "help", 0.49),
        (0, "menu", "form", 1.0),
        (0, "help", "help", 0.9),
        (0, "help", None, 0.1),
        (0, "goal", "help", 1.0),
        (1, "form", None, 1.0),
    ]
    chain_df = make_df(
        spark,
        steps,
        "label int, from_event string, to_event string, probability double",
    )
    assert rows(navigation.reach_probability(chain_df, "goal")) == [
        (0, "form", pytest.approx(50 / 99, rel=1e-12)),
        (0, "goal", 1.0),
        (0, "help", 0.0),
        (0, "menu", pytest.approx(50 / 99, rel=1e-12)),
        (1, "form", 0.0),
    ]


def test_reach_probability_is_exact_for_cycle_with_low_exit_probability(spark):
    steps = [(0, "a", "b", 0.999), (0, "a", "goal", 0.001), (0, "b", "a", 0.999)]
    steps += [(0, "b", None, 0.001), (0, "goal", None, 1.0)]
    chain_df = make_df(
        spark,
        steps,
        "label int, from_event string, to_event string, probability double",
    )
    actual = navigation.reach_probability(chain_df, "goal").collect()
    assert_same_rows(
        actual, [(0, "a", 1 / 1.999), (0, "b", 0.999 / 1.999), (0, "goal", 1.0)]
    )


def test_connected_components_map_long_chains_to_minimum_node(spark):
    names = [f"account {i:03d}" for i in range(120)]
    random.Random(1).shuffle(names)
    chains = [names[:70], sorted(names[70:118]), names[118:]]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    actual_df = identity.connected_components(
        make_df(spark, edges * 2, "high string, low string")
    )
    expected = [
        (name, min(chain)) for chain in chains for name in chain if name != min(chain)
    ]
    assert rows(actual_df) == sorted(expected)


def test_opaque_id_inherits_group_company_only_when_unambiguous(spark):
    visits = [
        ("ann@x.example", "1"),
        ("id-1", "1"),
        ("id-1", "2"),
        ("id-2", "2"),
        ("bo@x.example", "3"),
        ("cy@y.example", "3"),
        ("id-3", "3"),
        ("qa@vendor.example", "2"),
        ("qa@vendor.example", "3"),
        ("id-3", ""),
        ("id-4", ""),
    ]
    events_df = make_events_df(
        spark, [click(user, "2024-01-01", browser=b) for user, b in visits]
    )
    assert rows(identity.stitch_identities(events_df)) == [
        ("ann@x.example", "ann@x.example", 3, "x"),
        ("bo@x.example", "bo@x.example", 3, "x"),
        ("cy@y.example", "bo@x.example", 3, "y"),
        ("id-1", "ann@x.example", 3, "x"),
        ("id-2", "ann@x.example", 3, "x"),
        ("id-3", "bo@x.example", 3, None),
        ("id-4", "id-4", 1, None),
    ]
