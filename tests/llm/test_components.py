import random

from duebook.llm.components import components


def test_components_of_paths_stars_and_chance_graphs(spark):
    pick = random.Random(4)
    edges = [(k, k + 1) for k in range(100, 160)] + [(200, 200 + k) for k in range(40)] + [(pick.randrange(300, 400), pick.randrange(300, 400)) for _ in range(45)] + [(5, 5)]
    near: dict[int, set[int]] = {}
    for a, b in edges:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    expected = {}
    for node in sorted(near):
        todo = [] if node in expected else [node]
        while todo:
            if (now := todo.pop()) not in expected:
                expected[now] = node
                todo += near[now]
    rows = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(rows) == len(expected) and {row["node"]: row["component"] for row in rows} == expected
