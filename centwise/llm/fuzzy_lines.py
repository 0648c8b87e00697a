"""Keep one of all lines that are nearly alike, anywhere in a corpus.

A line is the set of its character shingles. One hash per shingle, dealt to 30
bins, gives a MinHash signature; ten bands of three bins make similar lines meet
(a pair at similarity 0.8 is missed once in about 1,300). Pairs that meet are compared
exactly, links are joined into components, and the first line of each stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centwise.llm.jaccard_join import SEGMENT, parity_sketch, segment_rows, shared_keys, similar_pairs, slices
from centwise.llm.linking import bounded, connect, written
from centwise.llm.text import column, distinct, free_name, gram_hashes, mix

BANDS, ROWS = 10, 3
BINS = BANDS * ROWS
_EMPTY = np.uint64(2**64 - 1)


def line_shingles(lines: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all lines and the line each belongs to; ends are padded, so a line has one per character."""
    pad = "\n" * width
    codes = np.frombuffer((pad.join(lines) + pad).encode("utf-32-le", "surrogatepass"), "<u4")
    grams = gram_hashes(codes.astype(np.uint64), width)
    return grams[codes[: len(grams)] != 10], np.repeat(np.arange(len(lines)), [len(x) for x in lines])


def signatures(lines: list[str], width: int) -> np.ndarray:
    """One row of band keys per line (no line may be empty)."""
    grams, owner = line_shingles(lines, width)
    least = np.full(len(lines) * BINS, _EMPTY)
    bins = ((grams >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    np.minimum.at(least, owner * BINS + bins, grams)
    least = least.reshape(-1, BINS)
    filled, attempt = least.copy(), 0
    while (empty := filled == _EMPTY).any():  # an empty bin borrows from the same other bins in every line
        attempt += 1
        source = mix(np.arange(BINS, dtype=np.uint64) + np.uint64(attempt * BINS)) % np.uint64(BINS)
        filled[empty] = least[:, source.astype(np.int64)][empty]
    bands = filled.reshape(len(lines), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2]).copy()
    for row in range(ROWS):
        keys = mix(keys * np.uint64(31) + bands[:, :, row])
    return keys.view(np.int64)


def _runs(lines: list[str], most: int = 1 << 19) -> Iterator[slice]:
    """Slices of the lines with about ``most`` characters each."""
    start = size = 0
    for i, line in enumerate(lines):
        size += len(line)
        if size >= most:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(lines):
        yield slice(start, len(lines))


def similar_lines(docs: DataFrame, width: int = 8, percent: int = 80) -> DataFrame:
    """``doc_id, line_no, keep`` for every line of ``docs`` (``doc_id, text``) that is not empty.

    Lines end at line breaks and are numbered from 0. Two lines are linked when
    they share ``percent`` of their ``width``-character shingles; of each
    component the line with the smallest ``doc_id`` and number is kept. Rows
    that repeat a ``doc_id`` and line number keep or lose the line together.
    """
    parts = F.posexplode(F.split("text", "\n"))
    lines = docs.select("doc_id", parts.alias("line_no", "line")).where("line <> ''").withColumn("node", F.xxhash64("line"))

    def bands(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            new = [(n, x) for n, x in zip(batch["node"], batch["line"]) if not (n in seen or seen.add(n))]
            if len(seen) > 500_000:
                seen.clear()
            texts = [x for _, x in new]
            for run in _runs(texts):
                nodes = np.array([n for n, _ in new[run]], np.int64)
                yield pd.DataFrame({"key": signatures(texts[run], width).ravel(), "node": np.repeat(nodes, BANDS)})

    members = shared_keys(lines.select("node", "line").mapInPandas(bands, "key bigint, node bigint"))

    def sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [distinct(line_shingles([x], width)[0]) for x in batch["line"]]
            yield pd.DataFrame({"node": batch["node"], "n": list(map(len, sets)), "parity": list(map(parity_sketch, sets))})

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in slices(batches):
            sets = [distinct(line_shingles([x], width)[0]) for x in part["line"]]
            yield segment_rows(zip(part["node"], sets))

    def one_of_each(wanted: DataFrame) -> DataFrame:
        """One row for every wanted line; a line's first document stands for it."""
        first = lines.join(bounded(wanted), "node", "left_semi").groupBy("node")
        return first.agg(F.first("line").alias("line"))

    def segments_for(wanted: DataFrame) -> DataFrame:
        return one_of_each(wanted).mapInPandas(segments, SEGMENT)

    wanted = written(members.select("node").distinct(), "candidates")
    nodes = written(one_of_each(wanted).mapInPandas(sketches, "node bigint, n bigint, parity array<bigint>"), "sketches")
    labels = connect(members, lambda pairs: similar_pairs(pairs, nodes, segments_for, percent))
    places = lines.select("doc_id", "line_no", "node").join(labels, "node", "left")
    places = written(places.select("doc_id", "line_no", F.coalesce("component", "node").alias("component")), "lines")
    place = F.struct("doc_id", "line_no")
    firsts = places.where("doc_id is not null").groupBy("component").agg(F.min(place).alias("first"))
    again = places.join(firsts, "component", "left")
    return again.select("doc_id", "line_no", F.coalesce(place == F.col("first"), F.col("first").isNull()).alias("keep"))


def drop_similar_lines(docs: DataFrame, width: int = 8, percent: int = 80) -> DataFrame:
    """``docs`` without their repeated lines, plus ``n_lines`` and ``n_removed``.

    Empty lines and null texts stay as they are; a text can become empty. Rows
    are told apart by id and text, so different texts that share an id are judged
    each on its own. Rows without a ``doc_id`` keep all their lines.
    """
    row, gone, dropped = (free_name(docs, name) for name in ("row", "gone", "dropped_from"))
    keyed = docs.withColumn(row, F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("text_hash"))))
    lines = similar_lines(keyed.select(column(row).alias("doc_id"), "text"), width, percent)
    drops = lines.where("not keep and doc_id is not null").groupBy(F.col("doc_id").alias(dropped))
    joined = keyed.join(drops.agg(F.collect_set("line_no").alias(gone)), column(row) == column(dropped), "left")

    @F.pandas_udf("string")
    def without(texts: pd.Series, numbers: pd.Series) -> pd.Series:
        def rest(text: str, drop: set) -> str:
            return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in drop)

        return pd.Series([t if n is None else rest(t, set(n)) for t, n in zip(texts, numbers)], dtype=object)

    text = without("text", column(gone))
    old = F.split("text", "\n")
    names = [c for c in docs.columns if c.lower() not in ("text", "n_lines", "n_removed")]
    return joined.select(
        *[column(c) for c in names],
        text.alias("text"),
        F.coalesce(F.size(old), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size(gone), F.lit(0)).alias("n_removed"),
    )
