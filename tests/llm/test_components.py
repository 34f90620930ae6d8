import random
from itertools import pairwise

import pytest

from creditloom.llm import components
from creditloom.runtime import create_local_df
from tests.llm import corpus


@pytest.mark.parametrize("edges_per_task", [10**6, 150])
def test_matches_union_find_on_path_star_and_random_graphs(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", edges_per_task)
    rng = random.Random(0)
    edges = [
        *pairwise(range(60)),
        *pairwise(rng.sample(range(100, 160), 60)),
        (7, 7),
        (900, 900),
    ]
    edges += [(leaf, 499) for leaf in range(300, 499)] * 2
    edges += [(rng.randrange(-200, 0), rng.randrange(-200, 0)) for _ in range(110)]
    roots = corpus.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = components.connected_components(
        create_local_df(spark, edges, components.EDGE_SCHEMA)
    )
    assert sorted(actual.collect()) == sorted(
        item for item in roots.items() if item[0] != item[1]
    )
