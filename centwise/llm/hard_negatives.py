"""Hard negatives for contrastive training: close vectors of other labels, just below a positive.

The index is an inverted multi-index. Two codebooks, one for each half of the
vector, are learned from a bounded sample; a vector's cell is its nearest centre in
both. A centre's score with half an anchor, plus or minus what the half's radius can
add, bounds the scores of all its vectors. A heap visits cells from the highest sum
of both bounds downwards and stops where no wanted score can follow, so results are
exact. Which part of the table an anchor reads depends on how well the data cluster.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centwise.llm.linking import written

#: Rows that meet in one comparison, on either side.
BLOCK_ROWS = 4096
#: Cells hold about this many rows on average.
CELL_ROWS = 1024
#: No score lies outside these limits.
LOWEST, HIGHEST = -(2**62), 2**62


def codebook(sample: np.ndarray, size: int, seed: int) -> np.ndarray:
    """``size`` centres of ``sample``, by ten rounds of k-means."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.choice(len(sample), size, replace=False)]
    for _ in range(10):
        home = nearest_centre(sample, centres)
        counts = np.bincount(home, minlength=size)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, sample)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def nearest_centre(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres * centres).sum(1) - 2 * rows @ centres.T, axis=1)


class MultiIndex:
    """Two codebooks, and the radius of every centre and the number of rows of every cell."""

    def __init__(self, sample: np.ndarray, size: int):
        self.width = sample.shape[1]
        self.cut = self.width // 2
        self.centres = [codebook(half, size, seed) for seed, half in enumerate(self.halves(sample))]
        self.radii = [np.zeros(size), np.zeros(size)]
        self.rows = np.zeros((size, size), np.int64)

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[:, : self.cut], vectors[:, self.cut :]

    def place(self, vectors: np.ndarray) -> pd.DataFrame:
        """Centre of each vector in both codebooks, and how far it lies from them."""
        out = {}
        for side, half, centres in zip("ab", self.halves(vectors), self.centres):
            home = nearest_centre(half, centres)
            out[side], out[f"{side}_far"] = home, np.sqrt(((half - centres[home]) ** 2).sum(1))
        return pd.DataFrame(out)

    def fill(self, cells: list) -> None:
        """Take radii and row counts from one summary row (``a, b, a_far, b_far, n``) per cell."""
        for cell in cells:
            self.rows[cell["a"], cell["b"]] = cell["n"]
            for side, name in enumerate("ab"):
                at = cell[name]
                self.radii[side][at] = max(self.radii[side][at], cell[f"{name}_far"])

    def visits(self, anchor: np.ndarray) -> Iterator[tuple[int, float, float]]:
        """Cells with rows, highest possible score first, each with its highest and lowest possible score."""
        high, low = [], []
        for half, centres, radii in zip(self.halves(anchor[None]), self.centres, self.radii):
            score, spread = centres @ half[0], np.sqrt(half[0] @ half[0]) * radii
            slack = 1e-9 * (np.abs(score) + spread) + 1e-9  # rounding must not cut off a score
            high.append(score + spread + slack)
            low.append(score - spread - slack)
        first, second = (np.argsort(-bound) for bound in high)
        heap, size = [(-high[0][first[0]] - high[1][second[0]], 0, 0)], len(first)
        while heap:
            bound, i, j = heapq.heappop(heap)
            a, b = first[i], second[j]
            if self.rows[a, b]:
                yield int(a * size + b), -bound, low[0][a] + low[1][b]
            if j + 1 < size:
                heapq.heappush(heap, (-high[0][a] - high[1][second[j + 1]], i, j + 1))
            if j == 0 and i + 1 < size:
                heapq.heappush(heap, (-high[0][first[i + 1]] - high[1][b], i + 1, 0))

    def cells(self, anchor: np.ndarray, lows: np.ndarray, highs: np.ndarray, rows: int | None) -> list[int]:
        """Cells that can hold a score of a window, up to the first ones that hold ``rows`` rows if that is given."""
        out, held = [], 0
        for cell, most, least in self.visits(anchor):
            if most < lows.min() or rows is not None and held >= rows:
                break
            if ((least <= highs) & (lows <= most)).any():
                out.append(cell)
                held += self.rows.flat[cell]
        return out


def scores(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    most = np.abs(vectors).max(initial=0) * np.abs(others).max(initial=0) * vectors.shape[1]
    if most < 2**53:
        return (vectors @ others.T).astype(np.int64)
    return vectors.astype(np.int64) @ others.astype(np.int64).T


def _best_in_windows(k: int, same_label: bool):
    """For every anchor and window of one block of rows: the ``k`` highest scores inside it."""

    def compare(stored: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = {"anchor_id": [], "place": [], "vec_id": [], "score": []}
        if len(stored) and len(asked):
            ids, labels = stored["vec_id"].to_numpy(), stored["label"].to_numpy()
            found = scores(np.stack(asked["vector"]), np.stack(stored["vector"]))
            for row, anchor, label, lows, highs in zip(found, asked["anchor_id"], asked["label"], asked["lows"], asked["highs"]):
                fits = ((labels == label) == same_label) & (ids != anchor)
                for place, (low, high) in enumerate(zip(lows, highs)):
                    at = np.flatnonzero(fits & (row >= low) & (row <= high))
                    if len(at) > k:  # ties with the last one stay in
                        at = at[row[at] >= np.partition(row[at], len(at) - k)[len(at) - k]]
                    best = at[np.lexsort((ids[at], -row[at]))[:k]]
                    out["anchor_id"] += [anchor] * len(best)
                    out["place"] += [place] * len(best)
                    out["vec_id"] += ids[best].tolist()
                    out["score"] += row[best].tolist()
        return pd.DataFrame(out, dtype="int64")

    return compare


class WindowSearch:
    """Exact search for the highest scores inside windows, over an indexed table."""

    def __init__(self, rows: DataFrame, sample: int):
        spark, n = rows.sparkSession, rows.count()
        share = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 40)) < F.lit(int(min(1.0, sample / max(n, 1)) * (1 << 40)))
        fit_on = rows.where(share).select("vec_id", "vector").orderBy("vec_id").toPandas()
        if not len(fit_on):
            fit_on = rows.select("vec_id", "vector").limit(1).toPandas()
        self.empty = not len(fit_on)
        if self.empty:
            return
        size = int(min(np.ceil(np.sqrt(n / CELL_ROWS)) + 1, -(-len(fit_on) // 8)))
        index = MultiIndex(np.stack(fit_on["vector"]), size)

        def place(vectors: pd.Series) -> pd.DataFrame:
            return index.place(np.stack(vectors) if len(vectors) else np.zeros((0, index.width)))

        made = F.pandas_udf(place, "a int, b int, a_far double, b_far double")
        placed = written(rows.withColumn("home", made("vector")).select("vec_id", "label", "vector", "home.*"), "cells")
        summary = placed.groupBy("a", "b").agg(F.max("a_far").alias("a_far"), F.max("b_far").alias("b_far"), F.count(F.lit(1)).alias("n"))
        index.fill(summary.collect())  # one row per cell, a number that the sample bounds
        self.index = spark.sparkContext.broadcast(index)
        held = [(cell, -(-n // BLOCK_ROWS)) for cell, n in enumerate(index.rows.ravel().tolist()) if n]
        self.blocks = spark.createDataFrame(held, "cell int, stored_blocks int")
        self.rows = placed.select("vec_id", "label", "vector", (F.col("a") * size + F.col("b")).alias("cell"))

    def _compared(self, asked: DataFrame, k: int, same_label: bool, rows: int | None) -> DataFrame:
        index = self.index

        def cells(vectors: pd.Series, lows: pd.Series, highs: pd.Series) -> pd.Series:
            return pd.Series([index.value.cells(*anchor, rows) for anchor in zip(vectors, lows, highs)], dtype=object)

        chosen = F.pandas_udf(cells, "array<int>")("vector", "lows", "highs")
        asked = written(asked.withColumn("cell", F.explode(chosen)), "visits")
        # A cell's rows and its anchors are dealt into blocks; every block of the one meets every block of the other.
        blocks = asked.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("asked_blocks"))
        blocks = F.broadcast(blocks.join(self.blocks, "cell"))  # one row per cell

        def dealt(side: DataFrame, key: str, own: str, other: str) -> DataFrame:
            mine = F.pmod(F.xxhash64(key), F.col(f"{own}_blocks")).cast("int")
            every = F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1))
            return side.join(blocks, "cell").withColumn(own, mine).withColumn(other, every).drop("asked_blocks", "stored_blocks")

        keys = ["cell", "stored", "asked"]
        meet = dealt(self.rows, "vec_id", "stored", "asked").groupBy(*keys).cogroup(dealt(asked, "anchor_id", "asked", "stored").groupBy(*keys))
        found = meet.applyInPandas(_best_in_windows(k, same_label), "anchor_id bigint, place int, vec_id bigint, score bigint")
        order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    def best(self, asked: DataFrame, k: int, same_label: bool) -> DataFrame:
        """``anchor_id, place, rank, vec_id, score``: the ``k`` highest scores in each window of each anchor.

        ``asked`` has ``anchor_id, label, vector`` and the windows' limits ``lows,
        highs``. The first cells give a score that ``k`` rows reach; from there on,
        only cells that can reach it are visited.
        """
        first = self._compared(asked, k, same_label, 4 * CELL_ROWS)
        reached = first.where(F.col("rank") == k).groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("place", "score"))).alias("reached"))
        raised = F.transform("lows", lambda low, i: F.greatest(low, F.coalesce(F.try_element_at("reached", i), low)))
        asked = asked.join(reached, "anchor_id", "left").withColumn("lows", raised).drop("reached")
        return self._compared(asked, k, same_label, None)


def whole_vectors(table: DataFrame, scale: int) -> DataFrame:
    """One ``vec_id, label, vector`` per id: components times ``scale``, rounded down.

    Rows without a label and vectors with null or non-finite components are left
    out, as are those that are not as long as most. A repeated id keeps its
    smallest label and vector.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = table.where("vec_id is not null and label is not null and size(embedding) > 0").where(finite)
    down = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    good = good.select("vec_id", F.col("label").cast("bigint").alias("label"), down.alias("vector"))
    usual = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    kept = good.where(F.size("vector") == (usual["n"] if usual else 0))
    return kept.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")


def mine_hard_negatives(
    table: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 5,
    window: tuple[int, int] = (80, 100),
    scale: int = 256,
    sample: int = 8192,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``table`` has ``vec_id, embedding, label``, ``anchors`` the ``vec_id`` of the
    rows to mine for. A score is the inner product of two vectors in steps of
    1/``scale``, a whole number; higher ones come first, ties go to the smaller id.
    An anchor's ``positives`` are its best other rows of the same label. Each gets
    the best ``negatives`` rows of other labels that score between ``window[0]``
    and ``window[1]`` percent of it; fewer if there are no more, none for a positive
    below zero. Rows that ``whole_vectors`` leaves out take no part. At most about
    ``sample`` vectors fit the codebooks; all are indexed and searched exactly.
    """
    rows = written(whole_vectors(table, scale), "vectors")
    search = WindowSearch(rows, sample)
    if search.empty:
        none = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
        return table.sparkSession.createDataFrame([], none)
    asked = rows.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi").withColumnRenamed("vec_id", "anchor_id")
    everything = asked.withColumns({"lows": F.array(F.lit(LOWEST)), "highs": F.array(F.lit(HIGHEST))})
    best = written(search.best(everything, positives, same_label=True), "positives")
    # Limits in whole numbers: window[0] * positive <= 100 * negative <= window[1] * positive.
    pair = F.struct(
        (F.col("rank") - 1).alias("place"),
        F.expr(f"(score * {window[0]} + 99) div 100").alias("low"),
        F.expr(f"(score * {window[1]}) div 100").alias("high"),
    )
    windows = best.where("score >= 0").groupBy("anchor_id").agg(F.array_sort(F.collect_list(pair)).alias("windows"))
    asked = asked.join(windows, "anchor_id").select(
        "anchor_id", "label", "vector", F.col("windows.low").alias("lows"), F.col("windows.high").alias("highs")
    )
    found = search.best(asked, negatives, same_label=False).select(
        "anchor_id", "place", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")
    )
    paired = best.select(
        "anchor_id", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    return found.join(paired, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
