import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from centwise.operators.ordering import number_globally, number_within, running_max_before


def _data(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    # One hot group holds about a third of the rows.
    data = [(0 if rnd.random() < 0.35 else rnd.randint(1, 40), rnd.randint(0, 20), i) for i in range(n)]
    rnd.shuffle(data)
    return spark.createDataFrame(data, "g bigint, day bigint, pos bigint").repartition(7)


def test_number_within_equals_row_number(spark):
    df = _data(spark)
    ours = number_within(
        df,
        by=["g"],
        order=[F.col("pos").desc()],
        buckets=[("_d", F.col("day"), True), ("_b", F.floor(F.col("pos") / 64), False)],
        name="n",
    )
    plain = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("day", F.col("pos").desc())))
    assert sorted(map(tuple, ours.select("g", "pos", "n").collect())) == sorted(
        map(tuple, plain.select("g", "pos", "n").collect())
    )


def test_number_globally_is_dense_and_ordered(spark):
    df = _data(spark)
    got = number_globally(df, [F.col("day"), F.col("pos")], "n", partitions=5, start=11).collect()
    ordered = sorted(got, key=lambda r: (r.day, r.pos))
    assert [r.n for r in ordered] == list(range(11, 11 + len(got)))


def test_number_globally_leaves_out_marked_places(spark):
    rows = [(1, False), (2, False), (2, True), (3, False), (3, False), (4, True)]
    df = spark.createDataFrame(rows, "pos bigint, gone boolean").repartition(3)
    got = number_globally(df, [F.col("pos")], "n", partitions=2, marked="gone").collect()
    assert sorted((r.n, r.pos) for r in got) == [(1, 1), (2, 3), (3, 3)]


def test_running_max_before(spark):
    df = _data(spark, n=800).withColumn("v", (F.col("pos") * 7919) % 1000)
    ours = running_max_before(df, ["g"], [F.col("day"), F.col("pos")], ("_b", F.floor(F.col("day") / 4)), "v", "m")
    plain = df.withColumn(
        "m", F.max("v").over(Window.partitionBy("g").orderBy("day", "pos").rowsBetween(Window.unboundedPreceding, -1))
    )
    assert sorted(map(tuple, ours.select("pos", "m").collect())) == sorted(map(tuple, plain.select("pos", "m").collect()))
