"""Shuffle a table reproducibly and deal it into shards of equal row counts.

Rows are numbered 0..N-1 in key order. A keyed Feistel network permutes those
numbers; a number that leaves 0..N-1 is permuted again until it returns (cycle
walking), so the result is a permutation of exactly N positions. Position p is
slot ``p // shards`` of shard ``p % shards``. Nothing is stored: any row's place,
and the row at any place, follow from N, the shard count and the seed. A table whose
order matters is cut into stretches, and rows are shuffled only inside theirs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centwise.llm.text import column, free_name, mix, with_fields
from centwise.session import fresh_folder

ROUNDS = 6


def permute(numbers: np.ndarray, size: int, seed: int = 0, back: bool = False) -> np.ndarray:
    """The place of each row number in a shuffle of ``size`` rows; ``back`` inverts it."""
    half = np.uint64(max(1, -(-max(size - 1, 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed % 2**32) * np.uint64(1000003))
    out = np.asarray(numbers).astype(np.uint64)
    walking = np.ones(len(out), bool)
    while walking.any():
        left, right = out[walking] >> half, out[walking] & mask
        for key in keys[::-1] if back else keys:
            if back:
                left, right = right ^ (mix(left ^ key) & mask), left
            else:
                left, right = right, left ^ (mix(right ^ key) & mask)
        out[walking] = (left << half) | right
        walking = out >= np.uint64(size)
    return out.astype(np.int64)


def permute_stretches(numbers: np.ndarray, size: int, stretches: int, seed: int = 0, back: bool = False) -> np.ndarray:
    """Like ``permute``, but every number stays in its part of ``stretches`` equal parts of 0..size-1."""
    numbers = np.asarray(numbers).astype(np.int64)
    length = max(1, -(-size // stretches))
    out, stretch = np.empty_like(numbers), numbers // length
    for s in np.unique(stretch):
        own, first = stretch == s, int(s) * length
        out[own] = first + permute(numbers[own] - first, min(length, size - first), seed + int(s), back)
    return out


def row_at(shard: int, slot: int, size: int, shards: int, seed: int = 0, stretches: int = 1) -> int:
    """The row number that lies in ``slot`` of ``shard``."""
    return int(permute_stretches(np.array([slot * shards + shard]), size, stretches, seed, back=True)[0])


def number_rows(df: DataFrame, keys: list[str], name: str, running: str | None = None) -> tuple[DataFrame, int]:
    """Add ``name`` = 0, 1, ... in the order of ``keys``, and return the row count.

    With ``running``, a column of whole numbers, also add ``<running>_before``:
    its sum over all earlier rows. The sorted rows are written once to the
    shared folder, each with its partition and its position there; what the
    partitions before add up to is one broadcast row per partition.
    """
    spark = df.sparkSession
    part, pos, first, total = (free_name(df, c) for c in ("part", "pos", "first", "total"))
    folder = fresh_folder(spark, "numbered")
    order = [column(k).asc_nulls_last() for k in keys]
    (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns({part: F.spark_partition_id(), pos: F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1))})
        .write.parquet(folder)
    )
    rows = spark.read.parquet(folder)
    summed = column(running) if running else F.lit(0)
    counts = rows.groupBy(part).agg(F.count(F.lit(1)).alias("n"), F.sum(summed).alias("t"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        part, *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(n) for c, n in (("n", first), ("t", total))]
    )
    added = [(column(first) + column(pos)).cast("bigint").alias(name)]
    if running:
        inside = Window.partitionBy(part).orderBy(pos).rowsBetween(Window.unboundedPreceding, -1)
        upto = F.coalesce(F.sum(summed).over(inside), F.lit(0)) + column(total)
        added.append(upto.cast("bigint").alias(f"{running}_before"))
    kept = [column(c) for c in df.columns if c != name]
    return rows.join(F.broadcast(offsets), part).select(*kept, *added), rows.count()


def shard_rows(df: DataFrame, keys: list[str], shards: int, seed: int = 0, stretches: int = 1) -> DataFrame:
    """Add ``shard`` (0..shards-1) and ``slot`` (gapless from 0 in each shard).

    Shard row counts differ by one at most, whatever the keys hold. ``keys``
    fix the row order before the shuffle, so equal input gives equal places
    however its files are cut; rows that agree on all keys may trade places.
    With several ``stretches``, slots follow the order of ``keys`` from stretch
    to stretch. Nulls sort last, an empty table stays empty, and input columns
    named ``shard`` or ``slot`` are replaced.
    """
    number = free_name(df, "row_number")
    numbered, size = number_rows(df, keys, number)

    @F.pandas_udf("shard int, slot bigint")
    def place(rows: pd.Series) -> pd.DataFrame:
        at = permute_stretches(rows.to_numpy(), size, stretches, seed)
        return pd.DataFrame({"shard": (at % shards).astype(np.int32), "slot": at // shards})

    return with_fields(numbered, place(column(number)), ["shard", "slot"]).drop(number)
