"""Approximate nearest neighbours over learned partitions.

A bounded sample of the vectors is linked to its nearest neighbours. The graph is
cut into equal parts that keep neighbours together, and a softmax classifier
learns which part a vector belongs to. Every vector is stored in its most
probable part; a query is compared with all vectors of its several most probable
parts, as many as reach the wanted recall on the sample, and more where these hold
too few vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nearest(queries: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the ``k`` vectors closest to each query, in no order."""
    k, out = min(k, len(vectors)), []
    norms = (vectors * vectors).sum(1)
    for at in range(0, len(queries), 512):
        far = norms - 2 * queries[at : at + 512] @ vectors.T
        out.append(np.argpartition(far, k - 1, axis=1)[:, :k])
    return np.concatenate(out)


def balanced_parts(links: np.ndarray, vectors: np.ndarray, parts: int, rng: np.random.Generator) -> np.ndarray:
    """A part for every node of a neighbour graph: equal sizes, few links between parts.

    Seeds spread over the sample start the parts. Then every node in turn moves
    to the part that holds most of its neighbours, while parts stay within a
    tenth of equal size.
    """
    n = len(vectors)
    most = int(np.ceil(n / parts * 1.1))
    centres = vectors[rng.choice(n, parts, replace=False)]
    for _ in range(8):
        near = nearest(vectors, centres, 1)[:, 0]
        centres = np.array([vectors[near == p].mean(0) if (near == p).any() else vectors[rng.integers(n)] for p in range(parts)])
    far = ((vectors[:, None, :] - centres[None]) ** 2).sum(2) if n * parts < 4e6 else None
    order, part, held = rng.permutation(n), np.full(n, -1), np.zeros(parts, int)
    for i in order:
        gaps = far[i] if far is not None else ((vectors[i] - centres) ** 2).sum(1)
        part[i] = int(np.argmin(np.where(held < most, gaps, np.inf)))
        held[part[i]] += 1
    for _ in range(5):
        for i in order:
            votes = np.bincount(part[links[i]], minlength=parts).astype(float)
            votes[part[i]] += 0.5
            votes[(held >= most) & (np.arange(parts) != part[i])] = -1
            best = int(np.argmax(votes))
            held[part[i]] -= 1
            held[best] += 1
            part[i] = best
    return part


class Router:
    """A softmax classifier from vectors to parts, and how many parts a query needs."""

    def __init__(self, sample: np.ndarray, parts: int, k: int, recall: float, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = sample.mean(0), max(float(sample.std()), 1e-12)
        x = (sample - self.mean) / self.scale
        parts = max(1, min(parts, len(x) // 8))
        links = nearest(x, x, k + 1)
        part = balanced_parts(links, x, parts, rng)
        wanted = np.zeros((len(x), parts))
        np.add.at(wanted, (np.arange(len(x))[:, None], part[links]), 1 / links.shape[1])
        self.weights, self.bias = np.zeros((x.shape[1], parts)), np.zeros(parts)
        speed_w, speed_b = np.zeros_like(self.weights), np.zeros(parts)
        for step in range(60 * max(1, len(x) // 256)):
            rows = rng.integers(len(x), size=256)
            error = (self.chances(sample[rows]) - wanted[rows]) / len(rows)
            speed_w = 0.9 * speed_w - 0.3 * (x[rows].T @ error + 1e-5 * self.weights)
            speed_b = 0.9 * speed_b - 0.3 * error.sum(0)
            self.weights, self.bias = self.weights + speed_w, self.bias + speed_b
        chances = self.chances(sample)
        home, ranked = chances.argmax(1), np.argsort(-chances, axis=1)
        place = np.empty_like(ranked)
        np.put_along_axis(place, ranked, np.arange(parts)[None, :], axis=1)
        needed = np.sort(np.take_along_axis(place, home[links], axis=1).ravel())
        self.probes = int(needed[int(np.ceil(recall * len(needed))) - 1]) + 1

    def chances(self, vectors: np.ndarray) -> np.ndarray:
        raw = (vectors - self.mean) / self.scale @ self.weights + self.bias
        raw = np.exp(raw - raw.max(1, keepdims=True))
        return raw / raw.sum(1, keepdims=True)

    def ranked(self, vectors: np.ndarray, n: int) -> np.ndarray:
        return np.argsort(-self.chances(vectors), axis=1, kind="stable")[:, :n]


def usable_vectors(table: DataFrame) -> DataFrame:
    """One ``vec_id, embedding`` per id: complete, finite, not zero, and as long as most vectors.

    A repeated id keeps its smallest vector.
    """
    good = table.where("vec_id is not null and embedding is not null and size(embedding) > 0").select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding")
    )
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = good.where(finite & F.exists("embedding", lambda x: x != 0))
    usual = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("embedding") == (usual["n"] if usual else 0)).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def search(
    table: DataFrame,
    queries: DataFrame,
    k: int = 10,
    sample: int = 8192,
    part_rows: int = 4096,
    recall: float = 0.98,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` nearest other vectors found, nearest first.

    A query gets fewer than ``k`` rows only if the table has fewer other vectors.
    Both tables have ``vec_id, embedding`` as ``usable_vectors`` returns them.
    At most about ``sample`` vectors, chosen by a hash of their id, fit the
    partitions. ``score`` is the Euclidean distance in double precision, ties
    go to the smaller id. Parts and queries are split into blocks of about
    ``part_rows`` rows, so a part that holds most vectors becomes many tasks.
    No vectors or no queries give no rows.
    """
    spark, size = table.sparkSession, table.count()
    found = "query_id bigint, vec_id bigint, score double"
    share = int(min(1.0, sample / max(1, size)) * 1_000_000)
    fit_on = table.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < F.lit(share)).orderBy("vec_id").toPandas()
    if len(fit_on) < 2:
        fit_on = table.limit(2).toPandas()
    if not len(fit_on):
        return spark.createDataFrame([], found).select("query_id", F.lit(1).alias("rank"), "vec_id", "score")
    router = Router(np.stack(fit_on["embedding"]), int(np.clip(size // part_rows, 1, 256)), k, recall)
    shared = spark.sparkContext.broadcast(router)

    @F.pandas_udf("array<int>")
    def home(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(shared.value.ranked(np.stack(vectors), 1))) if len(vectors) else pd.Series([], dtype=object)

    def sizes(rows: DataFrame) -> dict[int, int]:
        return {r["part"]: r["count"] for r in rows.groupBy("part").count().collect()}

    stored = table.select("vec_id", "embedding", home("embedding")[0].alias("part"))
    stored_sizes = sizes(stored)
    held = np.array([stored_sizes.get(p, 0) for p in range(len(router.bias))])

    @F.pandas_udf("array<int>")
    def probes(vectors: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype=object)
        ranked = shared.value.ranked(np.stack(vectors), len(held))
        enough = (np.cumsum(held[ranked], axis=1) <= k).sum(1) + 1  # k others and the query itself
        return pd.Series([parts[: max(shared.value.probes, n)] for parts, n in zip(ranked, enough)])

    asked = queries.select("vec_id", "embedding", F.explode(probes("embedding")).alias("part"))
    blocks = {
        side: {p: -(-n // part_rows) for p, n in counts.items()}
        for side, counts in (("stored", stored_sizes), ("asked", sizes(asked)))
    }

    def block(side: str) -> Column:
        pairs = [F.lit(x) for p, n in blocks[side].items() for x in (p, n)]
        return F.coalesce(F.create_map(*pairs)[F.col("part")], F.lit(1)) if pairs else F.lit(1)

    def cut(rows: DataFrame, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("vec_id"), block(own)).cast("int").alias(own)
        return rows.select("*", mine, F.explode(F.sequence(F.lit(0), block(other).cast("int") - 1)).alias(other))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        rows = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(left) and len(right):
            ids, vectors = left["vec_id"].to_numpy(), np.stack(left["embedding"])
            norms = (vectors * vectors).sum(1)
            for query, vector in zip(right["vec_id"], right["embedding"]):
                far = norms - 2 * vectors @ vector + vector @ vector
                slack = 1e-9 * (norms.max() + vector @ vector)  # ties and rounding stay in
                last = np.partition(far, min(k, len(far) - 1))[min(k, len(far) - 1)]
                near = np.flatnonzero((far <= last + slack) & (ids != query))
                exact = np.sqrt(((vectors[near] - vector) ** 2).sum(1))
                best = np.lexsort((ids[near], exact))[:k]
                rows.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": exact[best]}))
        return pd.concat(rows).astype({"query_id": "int64", "vec_id": "int64"})

    keys = ["part", "stored", "asked"]
    pairs = cut(stored, "stored", "asked").groupBy(*keys).cogroup(cut(asked, "asked", "stored").groupBy(*keys))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = pairs.applyInPandas(compare, found).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
