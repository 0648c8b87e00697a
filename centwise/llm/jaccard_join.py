"""Join documents whose sets of word shingles overlap, by vertical partitioning.

All shingles have one global order. It is cut into fragments, every document's set
falls into one segment per fragment, and the overlap of a pair is counted segment
by segment and summed. Three exact bounds keep the pairs few:

* in the order that puts rare shingles first, similar sets share one of their
  first shingles, so only these are matched, and what precedes the first that two
  sets share is in one of them only;
* sizes of similar sets lie close together;
* a set's parity sketch flips one of 512 bits per shingle, and the bits in which
  two sketches differ are never more than the shingles in which the sets differ.

How rare a shingle is comes from counts of hashed shingles over the whole corpus,
in a table of fixed size. Any order gives the same result; a good one is faster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centwise.llm.linking import bounded, connect, written
from centwise.llm.text import SPACED, column, distinct, free_name, gram_hashes, mix, word_hashes

COUNT_BITS = 21
FRAGMENTS = 8
_CHUNK = 1 << 16


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text."""
    return distinct(gram_hashes(word_hashes(text, SPACED)[0], width))


def _identity(grams: np.ndarray) -> int:
    """One number for a set of shingle hashes, the same for equal sets."""
    total = grams.sum(dtype=np.uint64) + np.uint64(len(grams))
    return int(mix(np.array([total])).view(np.int64)[0])


def parity_sketch(grams: np.ndarray) -> np.ndarray:
    """512 bits as 8 numbers; each hash of the set flips one bit."""
    flips = np.bincount((grams & np.uint64(511)).astype(np.int64), minlength=512) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.int64)


def segments_of(node: int, grams: np.ndarray) -> list[dict]:
    """The parts of a sorted set of hashes that fall into each fragment of their order, one row for each."""
    cuts = np.searchsorted(grams >> np.uint64(61), np.arange(FRAGMENTS + 1, dtype=np.uint64))
    pieces = [(f, grams[cuts[f] : cuts[f + 1]].view(np.int64)) for f in range(FRAGMENTS)]
    return [{"node": node, "fragment": f, "grams": g} for f, g in pieces if len(g)]


SEGMENT = "node bigint, fragment int, grams array<bigint>"


def segment_rows(sets: Iterable[tuple[int, np.ndarray]]) -> pd.DataFrame:
    """The segments of several sets."""
    return pd.DataFrame([s for node, grams in sets for s in segments_of(node, grams)], columns=["node", "fragment", "grams"])


def slices(batches: Iterator[pd.DataFrame], rows: int = 512) -> Iterator[pd.DataFrame]:
    """The batches in short pieces, so that what is made of one stays small."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at : at + rows]


def similar_pairs(
    pairs: DataFrame, nodes: DataFrame, segments_for: Callable[[DataFrame], DataFrame], percent: int
) -> DataFrame:
    """The pairs ``a, b`` whose sets share ``percent`` of their union.

    ``nodes`` has ``node, n, parity`` of each set. ``segments_for`` returns the
    hashes (``node, fragment, grams``) of at least the nodes it is given; only
    pairs that the bounds let through need them. Overlaps are counted per
    fragment and summed per pair; a segment that comes twice counts once.
    """
    left, right = (
        nodes.select(F.col("node").alias(s), F.col("n").alias(f"n_{s}"), F.col("parity").alias(f"parity_{s}")) for s in "ab"
    )
    both = F.col("n_a") + F.col("n_b")
    flips = F.zip_with("parity_a", "parity_b", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differ = F.aggregate(flips, F.lit(0), lambda s, x: s + x)
    near = pairs.join(left, "a").join(right, "b").where(
        (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")) & ((100 + percent) * differ <= (100 - percent) * both)
    )
    near = written(near.select("a", "b", both.alias("both")), "near")
    segments = segments_for(near.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    one = segments.select(F.col("node").alias("a"), "fragment", F.col("grams").alias("grams_a"))
    two = segments.select(F.col("node").alias("b"), "fragment", F.col("grams").alias("grams_b"))
    shared = near.join(one, "a").join(two, ["b", "fragment"])
    counted = F.size(F.array_intersect("grams_a", "grams_b"))
    partial = shared.groupBy("a", "b", "fragment").agg(F.max(counted).alias("overlap"), F.first("both").alias("both"))
    summed = partial.groupBy("a", "b").agg(F.sum("overlap").alias("overlap"), F.first("both").alias("both"))
    return summed.where((100 + percent) * F.col("overlap") >= percent * F.col("both")).select("a", "b")


def shared_keys(keys: DataFrame) -> DataFrame:
    """The distinct rows of ``keys`` whose ``key`` stands in several rows.

    ``keys`` is computed twice rather than stored: it is much larger than the
    result, and most of its keys are unique.
    """
    shared = written(keys.groupBy("key").count().where("count > 1").select("key"), "shared-keys")
    return written(keys.join(bounded(shared), "key", "left_semi").distinct(), "members")


def _summaries(width: int):
    """Per document: set size, set identity and parity sketch; then the task's shingle counts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << COUNT_BITS, np.uint32)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                grams = shingle_set(text, width)
                if not len(grams):
                    rows.append((0, None, None))
                    continue
                np.add.at(counts, (grams >> np.uint64(64 - COUNT_BITS)).astype(np.int64), np.uint32(1))
                rows.append((len(grams), _identity(grams), parity_sketch(grams)))
            out = pd.DataFrame(rows, columns=["n_shingles", "node", "parity"], dtype=object)
            yield out.assign(doc=batch["doc"].astype(object).where(batch["doc"].notna(), None), chunk=None, counts=None)
        small = np.minimum(counts, 65535).astype(np.uint16)
        for at in range(0, len(small), _CHUNK):
            one = {"n_shingles": 0, "node": None, "parity": None, "doc": None}
            yield pd.DataFrame([one | {"chunk": at // _CHUNK, "counts": small[at : at + _CHUNK].tobytes()}], dtype=object)

    return run


def _total_counts(parts: DataFrame) -> np.ndarray:
    """The sum of all tasks' counts: one table of fixed size."""

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(_CHUNK, np.uint64)
        for counts in rows["counts"]:
            total += np.frombuffer(counts, np.uint32 if len(counts) > 2 * _CHUNK else np.uint16)
        small = np.minimum(total, 2**32 - 1).astype(np.uint32)
        return pd.DataFrame({"chunk": [rows["chunk"].iloc[0]], "counts": [small.tobytes()]})

    some = parts.withColumn("salt", F.pmod(F.xxhash64("counts"), F.lit(32)))
    some = some.groupBy("chunk", "salt").applyInPandas(add, "chunk int, counts binary")
    table = np.zeros(1 << COUNT_BITS, np.uint32)
    for row in some.groupBy("chunk").applyInPandas(add, "chunk int, counts binary").collect():
        table[row["chunk"] * _CHUNK : (row["chunk"] + 1) * _CHUNK] = np.frombuffer(row["counts"], np.uint32)
    return table


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    Two documents are linked when their sets of ``width``-word shingles share at
    least ``percent`` of their union; a component is what links connect, named
    by its smallest ``doc_id``. A shorter text is one shingle; a text without
    words is linked with nothing and its own component. Repeated rows stay
    repeated, and a null ``doc_id`` never names a component that has another.
    Shingles and sets are compared by 64-bit hashes.
    """
    spark, text = docs.sparkSession, docs.select(F.col("doc_id").alias("doc"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    summary = f"doc {kind}, n_shingles bigint, node bigint, parity array<bigint>, chunk int, counts binary"
    made = written(text.mapInPandas(_summaries(width), summary), "shingle-sets")
    sets = made.where("chunk is null").select("doc", "n_shingles", "node", "parity")
    order = spark.sparkContext.broadcast(_total_counts(made.where("chunk is not null").select("chunk", "counts")))

    def first_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, seen = order.value, set()
        for part in slices(batches):
            keys, nodes, spans = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for one in part["text"]:
                grams = shingle_set(one, width)
                if not len(grams) or (node := _identity(grams)) in seen:
                    continue  # an equal set of this task already stands for it
                seen.add(node)
                if len(seen) > 100_000:
                    seen.clear()
                n = len(grams) - -(-percent * len(grams) // 100) + 1
                rank = counts[grams >> np.uint64(64 - COUNT_BITS)]
                keys.append(grams[np.argsort(rank, kind="stable")[:n]])
                nodes.append(np.full(n, node))
                # The shingles from this one on, and all of them, in one number: half the bytes to shuffle.
                spans.append((len(grams) - np.arange(n) << 32) + len(grams))
            yield pd.DataFrame(
                {"key": np.concatenate(keys).view(np.int64), "node": np.concatenate(nodes), "spans": np.concatenate(spans)}
            )

    members = shared_keys(text.select("text").mapInPandas(first_shingles, "key bigint, node bigint, spans bigint"))
    members = members.select(
        "key", "node", F.shiftright("spans", 32).alias("later"), F.col("spans").bitwiseAND(F.lit((1 << 32) - 1)).alias("size")
    )
    nodes = sets.where("node is not null").groupBy("node").agg(
        F.min("doc").alias("doc"), F.first("n_shingles").alias("n"), F.first("parity").alias("parity")
    )
    nodes = written(nodes.join(members.select("node").distinct(), "node", "left_semi"), "candidates")

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in slices(batches):
            sets = [shingle_set(one, width) for one in part["text"]]
            yield segment_rows((_identity(grams), grams) for grams in sets)

    def segments_for(wanted: DataFrame) -> DataFrame:
        chosen = text.join(bounded(wanted.join(nodes, "node").select("doc").distinct()), "doc", "left_semi")
        return chosen.select("text").mapInPandas(segments, SEGMENT)

    def can_overlap(one: str, other: str) -> Column:
        """Sets that share this shingle and none before it can share enough: ``later`` counts it and what follows."""
        most = F.least(f"{one}.later", f"{other}.later")
        return (100 + percent) * most >= percent * (F.col(f"{one}.size") + F.col(f"{other}.size"))

    labels = connect(
        members, lambda pairs: similar_pairs(pairs, nodes, segments_for, percent), rank=-F.col("later"), fits=can_overlap
    )
    joined = sets.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = joined.where("component is not null").groupBy("component").agg(F.min("doc").alias("component_id"))
    named = joined.join(smallest, "component", "left")
    return named.select(F.col("doc").alias("doc_id"), "n_shingles", F.coalesce("component_id", "doc").alias("component_id"))


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of every component: the one with the smallest ``doc_id``.

    Rows are told apart by id and text, so different texts that share an id, or
    have none, are judged each on its own; rows without an id come last. Of rows
    that repeat both, one stays. Texts without words stay.
    """
    row = free_name(docs, "row")
    identity = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_hash"))
    keyed = docs.withColumn(row, identity)
    found = written(jaccard_components(keyed.select(column(row).alias("doc_id"), "text"), width, percent), "components")
    found = found.withColumnRenamed("doc_id", row)
    copies = found.where(column(row) != F.col("component_id")).select(row).distinct()
    rest = keyed.join(bounded(copies), row, "left_anti")
    again = found.where("n_shingles > 0").groupBy(row).count().where("count > 1").select(row)
    again = bounded(written(again, "repeated"))
    once = rest.join(again, row, "left_semi").dropDuplicates([row])
    return rest.join(again, row, "left_anti").unionByName(once).select(*[column(c) for c in docs.columns])
