"""Tests that citation depths match a reference breadth-first search, with and without shortcut edges."""

import random

import pytest

from entrymill.operators import citations
from entrymill.storage import scratch_folder
from tests.helpers import make_df


def compute_expected_depths(graph):
    depths, queue = {"0": 0}, ["0"]
    for key in queue:
        for cited in graph[key]:
            if cited in graph and cited not in depths:
                depths[cited] = depths[key] + 1
                queue.append(cited)
    return depths


def compute_depths_and_level_count(spark, graph):
    entries = make_df(spark, "entry_id string, entry_refs array<string>", graph.items())
    with scratch_folder(spark) as scratch:
        reachable_df = citations.with_cited(
            entries, entries.filter("entry_id = '0'"), scratch
        )
        n_levels = len((scratch / "levels").list_names())
        return dict(reachable_df.select("entry_id", "depth").collect()), n_levels


@pytest.mark.parametrize("max_shortcuts", [0, 700, 10**6], ids=["none", "some", "all"])
def test_shortcut_edges_preserve_depths(spark, monkeypatch, max_shortcuts):
    monkeypatch.setattr(citations, "PLAIN_LEVELS", 2)
    monkeypatch.setattr(citations, "MAX_SHORTCUTS", max_shortcuts)
    rng = random.Random(3)
    graph = {
        str(n): [str(n + rng.randint(1, 5)), str(n + rng.randint(-6, 6)), None]
        for n in range(50)
    }
    assert compute_depths_and_level_count(spark, graph)[0] == compute_expected_depths(
        graph
    )


def test_long_chain_converges_in_few_levels(spark, monkeypatch):
    monkeypatch.setattr(citations, "PLAIN_LEVELS", 2)
    cycle_graph = {str(n): [str((n + 1) % 500)] for n in range(500)}
    depths, n_levels = compute_depths_and_level_count(spark, cycle_graph)
    assert depths == compute_expected_depths(cycle_graph)
    assert n_levels <= 12
