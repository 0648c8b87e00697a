"""Connected groups of near-equal items, found without comparing all pairs of a large group.

Candidates share a key. First every item is compared with one other: the most central
item of its keys, which shares keys with the most others. Copies of one original can
differ too much from each other, but rarely from the original, so most of a large group
is one component after that. Then a key's items are compared with a few of them, the
hubs, and in later rounds with 32 times as many, or with all where that is little work,
but only if they are still in different components.
When no key has both untried pairs and more than one component left, the components
are exactly those of all links between items that share a key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centwise.session import fresh_folder

#: Rows a broadcast join side may have; larger sides are shuffled.
BROADCAST_ROWS = 1_000_000
#: Pairs of rows up to which all items of the open keys are compared in one round:
#: with a condition that drops most pairs inside the join, and without one.
FILTERED_PAIRS, PLAIN_PAIRS = 1 << 27, 1 << 20


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a table in the shared folder: computed once, read by many steps, safe from lost executors."""
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def bounded(side: DataFrame) -> DataFrame:
    """``side`` marked for broadcast if it is small enough to send to every executor."""
    return F.broadcast(side) if side.count() <= BROADCAST_ROWS else side


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``): the smallest node it is connected to.

    Every node points to its smallest neighbour, pointers are followed three
    steps, and links are redrawn between what their ends point to, until none
    are left. Repeated links and links from a node to itself do no harm.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("up")).where("node > up")
    edges = written(edges.distinct(), "links")
    labels = written(edges.select("node").union(edges.select("up")).distinct().withColumn("component", F.col("node")), "labels")

    def moved(rows: DataFrame, name: str, up: DataFrame) -> DataFrame:
        steps = up.select(F.col("node").alias("at"), F.col("up").alias("to"))
        return rows.join(steps, F.col(name) == F.col("at"), "left").withColumn(name, F.coalesce("to", name)).drop("at", "to")

    while not edges.isEmpty():
        up = written(edges.groupBy("node").agg(F.min("up").alias("up")), "pointers")
        up = written(moved(moved(up, "up", up), "up", up), "pointers")
        labels = written(moved(labels, "component", up), "labels")
        edges = moved(moved(edges, "node", up), "up", up)
        edges = edges.select(F.greatest("node", "up").alias("node"), F.least("node", "up").alias("up"))
        edges = written(edges.where("node > up").distinct(), "links")
    return labels


def joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` of ``components`` after more ``links``: only components that these touch are joined anew."""
    if links.isEmpty():
        return labels
    known = labels.select(F.col("node").alias("end"), "component")
    ends = links.select(F.explode(F.array("a", "b")).alias("end")).distinct().join(known, "end", "left")
    ends = written(ends.select("end", F.coalesce("component", "end").alias("now"), F.col("component").isNull().alias("new")), "ends")
    one, other = (ends.select(F.col("end").alias(s), F.col("now").alias(f"now_{s}")) for s in "ab")
    between = links.join(one, "a").join(other, "b").select(F.col("now_a").alias("a"), F.col("now_b").alias("b"))
    moves = components(between).select(F.col("node").alias("at"), F.col("component").alias("to"))
    rows = labels.union(ends.where("new").select("end", "now")).join(moves, F.col("component") == F.col("at"), "left")
    return written(rows.select("node", F.coalesce("to", "component").alias("component")), "labels")


def connect(
    members: DataFrame,
    check: Callable[[DataFrame], DataFrame],
    hubs: int = 2,
    rank: Column | None = None,
    fits: Callable[[str, str], Column] | None = None,
) -> DataFrame:
    """``node, component`` of the items that ``check`` links to others.

    ``members`` has ``key, node`` (bigint, no nulls), without repeats. ``check``
    gets pairs ``a, b`` and returns those that are links. Keys with the same
    items count once: the one whose ``rank``, summed over its members, is least.
    ``fits`` gives a condition between two members of a key, named by the two
    prefixes that it gets; a link has to meet it for one of the keys that count.
    """
    marks = [F.bit_xor(F.xxhash64("node", F.lit(seed))).alias(f"mark{seed}") for seed in (1, 2)]
    ranks = F.struct(F.sum(rank if rank is not None else F.lit(0)).alias("rank"), "key")
    groups = members.groupBy("key").agg(F.count(F.lit(1)).alias("n"), ranks.alias("first"), *marks).where("n > 1")
    groups = groups.groupBy("n", "mark1", "mark2").agg(F.min("first").alias("first")).select("first.key", "n")
    place = F.pmod(F.xxhash64("node", F.lit(3)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    central = F.sum("n").over(Window.partitionBy("node"))
    rows = written(members.join(groups, "key").withColumn("place", place).withColumn("central", central), "members")

    first = rows.groupBy("key").agg(F.min(F.struct(-F.col("central"), "place", "node")).alias("first"))
    first = rows.join(first, "key").groupBy("node").agg(F.min("first").alias("first")).where("node != first.node")
    pairs = first.select(F.least("node", "first.node").alias("a"), F.greatest("node", "first.node").alias("b")).distinct()
    labels = components(written(check(pairs).select("a", "b"), "found"))
    tried, at_once = 0, FILTERED_PAIRS if fits else PLAIN_PAIRS
    while True:
        now = rows.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
        split = now.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.max("n").alias("n"))
        split = written(split.where((F.col("low") < F.col("high")) & (F.col("n") > tried)).select("key", "n"), "open")
        most, all_pairs = split.agg(F.max("n"), F.sum(F.col("n") * F.col("n").cast("double"))).first()
        if not most:
            return labels
        if all_pairs <= at_once:
            hubs = most
        now = now.join(split.select("key"), "key", "left_semi")
        first = now.where((F.col("place") >= tried / F.col("n")) & (F.col("place") < hubs / F.col("n"))).alias("x")
        later = F.struct("x.place", "x.node") < F.struct("y.place", "y.node")
        untried = (F.col("x.key") == F.col("y.key")) & (F.col("x.component") != F.col("y.component")) & later
        pairs = first.join(now.alias("y"), untried & fits("x", "y") if fits else untried)
        pairs = pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
        labels = joined(labels, written(check(pairs).select("a", "b"), "found"))
        if hubs >= most:
            return labels
        tried, hubs = hubs, hubs * 32
