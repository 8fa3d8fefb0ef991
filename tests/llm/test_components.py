import random

from chemfold.llm.components import connected_components


def test_components_of_chains_stars_and_random_graphs(spark, scratch):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(150, 100 + i) for i in range(50)] + [(rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)]
    parent = {x: x for link in links for x in link}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((top(a), top(b)))
        parent[high] = low
    got = connected_components(spark.createDataFrame(links, "a long, b long"), f"{scratch}/graph").collect()
    assert {r.node: r.component for r in got} == {x: top(x) for x, y in parent.items() if any(x in link and link[0] != link[1] for link in links)}
    assert connected_components(spark.createDataFrame([], "a long, b long"), f"{scratch}/none").count() == 0
