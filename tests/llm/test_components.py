"""Connected components against a plain search on small graphs."""

import random

import pytest

from sensorlake.llm.keys import components

CHANCE = random.Random(3)
GRAPHS = {
    "empty": [],
    "loop": [(1, 1)],
    "chain": [(i, i + 1) for i in range(60)],
    "star": [(0, i) for i in range(1, 50)],
    "random, with repeated pairs": [(CHANCE.randrange(-80, 80), CHANCE.randrange(-80, 80)) for _ in range(70)] * 2,
}


@pytest.mark.parametrize("pairs", GRAPHS.values(), ids=GRAPHS)
def test_components_are_named_by_their_smallest_node(spark, pairs):
    root = {n: n for pair in pairs if pair[0] != pair[1] for n in pair}
    for a, b in pairs:
        if a != b:
            low, high = sorted((root[a], root[b]))
            root = {n: low if r == high else r for n, r in root.items()}
    found = [tuple(r) for r in components(spark.createDataFrame(pairs, "x long, y long")).collect()]
    assert sorted(found) == sorted(root.items())
