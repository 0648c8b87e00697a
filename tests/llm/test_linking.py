"""Components found in several rounds equal those of all links."""

from itertools import combinations

from pyspark.sql import functions as F

from centwise.llm.linking import connect


def test_later_rounds_join_components_of_earlier_ones(spark):
    keys = {1: range(0, 14), 2: range(10, 22), 3: range(30, 33)}
    members = spark.createDataFrame([(k, n) for k, nodes in keys.items() for n in nodes], "key bigint, node bigint")
    expected = {n: n for nodes in keys.values() for n in nodes}
    pairs = {p for nodes in keys.values() for p in combinations(nodes, 2)}
    for a, b in pairs:
        if (a + b) % 9 == 1:
            low, high = sorted((expected[a], expected[b]))
            expected = {n: low if c == high else c for n, c in expected.items()}
    assert 1 < len(set(expected.values())) < len(expected)

    found = connect(members, lambda tried: tried.where((F.col("a") + F.col("b")) % 9 == 1))
    labels = {r["node"]: r["component"] for r in found.collect()}
    assert {n: labels.get(n, n) for n in expected} == expected
    assert len(labels) == found.count()
