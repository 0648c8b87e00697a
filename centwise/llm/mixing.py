"""Mix sources of documents to target weights that change over the training run.

Each source has a weight at the start and at the end of training, linear in
between. Its average weight sets its share of all words; a share stops at
``most`` times what the source holds, and the excess goes to the others by
weight. A source's documents form an endless repeated stream in hashed order;
the mix takes the stream up to the source's target. The place of a document in
training is where the integral of the source's weight schedule reaches the
document's part of that target. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centwise.llm.text import column, n_words
from centwise.operators.ordering import number_globally

#: Hash ranges per source: a source's running total is summed by range, then inside each range.
RANGES = 4096


def source_targets(sizes: DataFrame, weights: DataFrame, most: float = 3.0) -> DataFrame:
    """``source, source_size, start_weight, end_weight, target`` from sizes and weight schedules.

    ``sizes`` has one row per source. Sources in order of size per weight reach
    their limit first, so one running sum over the source table finds which
    are limited: the share left to the others, per unit of weight, must exceed
    theirs. A source without a schedule weighs 0 and is not taken.
    """
    known = sizes.alias("s").join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")), "left")
    weight = F.coalesce((F.col("start_weight") + F.col("end_weight")) / 2, F.lit(0.0))
    table = known.select("s.source", "source_size", "start_weight", "end_weight", weight.alias("weight"))
    table = table.withColumn("most", F.when(F.col("weight") > 0, F.col("source_size") * F.lit(float(most))).otherwise(0))
    order = Window.orderBy(F.when(F.col("weight") > 0, F.col("most") / F.col("weight")).otherwise(-1), "source")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    rate = F.when(F.col("weight") > 0, left / F.sum("weight").over(after))
    table = table.withColumns({"rate": rate, "place": F.row_number().over(order)})
    free = F.col("rate") * F.col("weight") <= F.col("most")
    table = table.withColumn("level", F.min_by(F.when(free, F.col("rate")), F.when(free, F.col("place"))).over(everything))
    target = F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most")))
    return table.select("source", "source_size", "start_weight", "end_weight", target.alias("target"))


def mix_sources(docs: DataFrame, weights: DataFrame, most: int = 3) -> DataFrame:
    """Add ``size, source_size, target, copies, taken, positions`` to every document.

    ``copies`` is how often the mix takes the document (0..``most``), ``taken``
    the words that makes, and ``positions`` one training position (0 to 1) for
    each copy. A document is taken when its middle lies before the end of the
    source's target, so a source misses its target by half a document at most.
    ``weights`` has ``source, start_weight, end_weight``, one row per source.
    Null is a source like any other, null or empty texts have size 0 and are
    taken once per started pass, repeated rows count each, and columns of the
    input with the names added are replaced. The result depends on the rows
    alone, not on their order.
    """
    # Columns keep apart from those added here by position; those not asked for, such as texts, are not moved.
    sized = docs.select(
        *[column(c).alias(f"row_{i}") for i, c in enumerate(docs.columns)],
        F.col("source").alias("of"),
        n_words(F.col("text")).alias("size"),
        F.xxhash64("doc_id", F.lit("mix")).alias("hashed"),
        F.xxhash64("text").alias("tie"),
    ).withColumn("part", F.pmod(F.shiftright("hashed", 20), F.lit(RANGES)))
    ranges = sized.groupBy("of", "part").agg(F.sum("size").alias("range_size"))
    before = Window.partitionBy("of").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.withColumn("range_start", F.coalesce(F.sum("range_size").over(before), F.lit(0)))
    sizes = ranges.groupBy(F.col("of").alias("source")).agg(F.sum("range_size").alias("source_size"))
    plan = starts.join(source_targets(sizes, weights, most), F.col("of").eqNullSafe(F.col("source")))
    plan = plan.drop("of", "range_size").withColumnRenamed("part", "range")
    inside = Window.partitionBy("of", "part").orderBy("hashed", "tie").rowsBetween(Window.unboundedPreceding, 0)
    summed = sized.withColumn("upto", F.sum("size").over(inside))
    taken = summed.join(plan, F.col("of").eqNullSafe(F.col("source")) & (F.col("part") == F.col("range")))
    taken = taken.withColumn("middle", F.col("range_start") + F.col("upto") - F.col("size") / 2)
    passes = F.ceil((F.col("target") - F.col("middle")) / F.col("source_size"))
    copies = F.when(F.col("source_size") > 0, F.greatest(F.lit(0), F.least(passes, F.lit(most)))).otherwise(1)
    taken = taken.withColumn("copies", copies.cast("int"))
    a, b = F.col("start_weight"), F.col("end_weight")

    def position(copy):
        """Where the schedule's integral reaches the document's part of the target."""
        share = F.least(F.lit(1.0), (copy * F.col("source_size") + F.col("middle")) / F.greatest("target", F.lit(1.0)))
        return (a + b) * share / (a + F.sqrt(a * a + (b * b - a * a) * share))

    places = F.transform(F.sequence(F.lit(0), F.greatest("copies", F.lit(1)) - 1), position)
    added = {
        "size": F.col("size"),
        "source_size": F.col("source_size"),
        "target": F.col("target"),
        "copies": F.col("copies"),
        "taken": F.col("copies") * F.col("size"),
        "positions": F.when(F.col("copies") > 0, places).otherwise(F.array().cast("array<double>")),
    }
    kept = [F.col(f"row_{i}").alias(c) for i, c in enumerate(docs.columns) if c.lower() not in added]
    return taken.select(*kept, *[c.alias(n) for n, c in added.items()])


def first_places(docs: DataFrame, weights: DataFrame, most: int = 3) -> DataFrame:
    """The documents in the order in which training first meets them, those not taken last.

    Adds the columns of ``mix_sources``, with ``first_position`` (0 to 1) and
    ``first_place``: the number, from 1, of the document's first copy among all
    copies of all sources, sorted by training position. Both are null for documents
    that are not taken. ``docs`` has ``doc_id``, ``source`` and ``text``.
    """
    mixed = mix_sources(docs, weights, most).drop("text")
    copies = mixed.select("*", F.posexplode_outer("positions").alias("copy", "first_position"))
    order = [F.col("first_position").asc_nulls_last(), F.xxhash64("doc_id").asc(), F.col("copy").asc()]
    placed = number_globally(copies, order, "first_place")
    place = F.when(F.col("first_position").isNotNull(), F.col("first_place"))
    return placed.where("coalesce(copy, 0) = 0").withColumn("first_place", place).drop("copy")


def training_order(docs: DataFrame, weights: DataFrame, most: int = 3) -> DataFrame:
    """The mix itself: each document once per copy, sorted by the column ``training_position`` (0 to 1).

    An input column of that name is replaced.
    """
    packed = docs.select("doc_id", "source", "text", F.struct(*[column(c) for c in docs.columns]).alias("whole"))
    mixed = mix_sources(packed, weights, most).select("whole", F.explode("positions").alias("training_position"))
    kept = [F.col("whole").getField(c).alias(c) for c in docs.columns if c.lower() != "training_position"]
    return mixed.orderBy("training_position", F.xxhash64("whole.doc_id")).select(*kept, "training_position")
