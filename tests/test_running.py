"""Range-split running sums equal a plain window running sum."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from affinity.operators.running import running_sum


def test_running_sum_matches_plain_window(spark):
    rnd = random.Random(1)
    # One hot key with most of the rows, a few light keys, and sparse positions.
    rows = [(1 if rnd.random() < 0.7 else rnd.randint(2, 6), p * 7 + rnd.randint(0, 3), rnd.randint(0, 5)) for p in range(600)]
    rows = list({(k, pos): (k, pos, v) for k, pos, v in rows}.values())
    df = spark.createDataFrame(rows, "k long, pos long, v long")
    plain = Window.partitionBy("k").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    want = sorted(map(tuple, df.withColumn("s", F.sum("v").over(plain)).collect()))
    for buckets in (1, 8, 64):
        split = running_sum(df, ["k"], "pos", "v", "s", buckets=buckets)
        got = sorted(map(tuple, split.select("k", "pos", "v", "s").collect()))
        assert got == want


def test_one_key(spark):
    df = spark.createDataFrame([(1, i, 1) for i in range(10)], "k long, pos long, v long")
    out = running_sum(df, ["k"], "pos", "v", "s")
    assert [r.s for r in out.orderBy("pos").collect()] == list(range(1, 11))
