"""Row numbering and running totals that never hand a whole group to one task.

A plain ``row_number() OVER (PARTITION BY g ORDER BY o)`` sends every row
of ``g`` to one task. Statement data has hot groups (one business account
holds a large share of all lines; a single upload can be huge), so the
helpers here number rows in two levels instead:

* rows are cut into small *buckets* by a coarsening of the sort order;
* per-bucket counts (an aggregate, combined map-side) give each bucket its
  offset through a window over the much smaller count table;
* inside a bucket a normal window adds the local position.

For numbering over a whole table, ``number_globally`` range-partitions the
rows on the sort key (Spark samples the key, so partitions come out even
whatever the skew), numbers rows inside each partition and adds the sizes
of the partitions before it, a table with one row per partition. The
range-partitioned rows are written to the shared work folder first: the
sampled bounds must be the same for the size table and for the rows it
numbers, a lost executor does not recompute the whole upstream plan, and
later steps read only the columns that they need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centwise.session import stored


def _ordered(names: Sequence[str], ascending: Sequence[bool]) -> list[Column]:
    return [F.col(n).asc() if up else F.col(n).desc() for n, up in zip(names, ascending)]


def number_within(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    buckets: Sequence[tuple[str, Column, bool]],
    name: str,
) -> DataFrame:
    """Add ``name`` = 1..n within each ``by`` group in ``order``.

    ``buckets`` lists ``(column_name, expression, ascending)`` triples whose
    lexicographic order agrees with ``order`` (for example the date, then
    ``line_no div 4096`` descending). Group and bucket values must not be
    null. The result is the same as ``row_number()`` over ``by``/``order``.
    """
    bucket_names = [b[0] for b in buckets]
    with_buckets = df.withColumns({b[0]: b[1] for b in buckets})
    keys = [*by, *bucket_names]
    sizes = with_buckets.groupBy(*keys).agg(F.count(F.lit(1)).alias("_bucket_rows"))
    before = Window.partitionBy(*by).orderBy(*_ordered(bucket_names, [b[2] for b in buckets]))
    offsets = sizes.select(
        *keys,
        F.coalesce(
            F.sum("_bucket_rows").over(before.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_bucket_offset"),
    )
    inside = Window.partitionBy(*keys).orderBy(*order)
    return (
        with_buckets.join(offsets, keys)
        .withColumn(name, F.col("_bucket_offset") + F.row_number().over(inside))
        .drop("_bucket_offset", *bucket_names)
    )


def number_globally(
    df: DataFrame,
    order: Sequence[Column],
    name: str,
    partitions: int | None = None,
    start: Column | int = 1,
    marked: str | None = None,
) -> DataFrame:
    """Add ``name`` = start, start+1, ... over the whole table in ``order``.

    ``order`` must be a total order (unique), so the numbering is
    deterministic. The table is range-partitioned on the order once; the
    per-partition size table has one row per partition, which is the only
    thing broadcast.

    ``marked`` names a boolean column: rows for which it is true are left out,
    and with them all rows of the same place in ``order`` (then plain columns).
    So rows found to be superfluous can be struck off without a join.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order)
    if marked:
        struck = F.max(marked).over(Window.partitionBy(*order))
        ranged = ranged.withColumn(marked, struck).where(~F.col(marked)).drop(marked)
    placed = {"_part": F.spark_partition_id(), "_pos": F.monotonically_increasing_id()}
    ranged = stored(ranged.sortWithinPartitions(*order).withColumns(placed), "ranged")
    sizes = ranged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_part_rows"), F.min("_pos").alias("_part_first")
    )
    offsets = sizes.select(
        "_part",
        "_part_first",
        F.coalesce(
            F.sum("_part_rows").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_part_offset"),
    )
    first = start if isinstance(start, Column) else F.lit(start)
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(
            name,
            (first + F.col("_part_offset") + F.col("_pos") - F.col("_part_first")).cast("bigint"),
        )
        .drop("_part", "_pos", "_part_first", "_part_offset")
    )


def running_max_before(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    bucket: tuple[str, Column],
    value: str,
    name: str,
) -> DataFrame:
    """Add ``name`` = max of ``value`` over the earlier rows of the ``by`` group.

    Rows are earlier by ``order``; ``bucket`` is an ascending coarsening of
    that order (for example the month of the first order column). Bucket
    maxima are combined over the bucket table, so a hot group is handled by
    many tasks. Null when no earlier row exists.
    """
    bucket_name, bucket_expr = bucket
    with_bucket = df.withColumn(bucket_name, bucket_expr)
    keys = [*by, bucket_name]
    bucket_max = with_bucket.groupBy(*keys).agg(F.max(value).alias("_bucket_max"))
    before = Window.partitionBy(*by).orderBy(bucket_name).rowsBetween(Window.unboundedPreceding, -1)
    prior = bucket_max.select(*keys, F.max("_bucket_max").over(before).alias("_prior_buckets"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        with_bucket.join(prior, keys)
        .withColumn(name, F.greatest(F.col("_prior_buckets"), F.max(value).over(inside)))
        .drop("_prior_buckets", bucket_name)
    )
