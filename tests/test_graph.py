import random

from trendline.operators.graph import connected_components


def components(links):
    """The smallest node of each node's component, by plain union-find."""
    up = {}

    def root(x):
        while up.setdefault(x, x) != x:
            x = up[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        up[max(a, b)] = min(a, b)
    return {x: root(x) for x in list(up)}


def found(spark, links, kind="bigint"):
    df = spark.createDataFrame(links, f"src {kind}, dst {kind}")
    rows = connected_components(df).collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.label for r in rows}


def test_long_chain_in_shuffled_order_is_one_component(spark):
    names = list(range(3000))
    random.Random(5).shuffle(names)
    links = list(zip(names, names[1:]))
    assert found(spark, links) == dict.fromkeys(names, 0)


def test_random_graph_stars_loops_and_repeats(spark):
    draw = random.Random(7)
    links = [(draw.randrange(900), draw.randrange(900)) for _ in range(500)]
    links += [(2000, 2000), (5, 5), *links[:50], *((3000 + i, 2999) for i in range(300))]
    assert found(spark, links) == components(links)


def test_strings_nulls_and_no_edges(spark):
    assert found(spark, [("b", "a"), ("c", "b"), (None, "a"), ("z", None)], "string") == {
        "a": "a", "b": "a", "c": "a"}
    assert found(spark, []) == {}
