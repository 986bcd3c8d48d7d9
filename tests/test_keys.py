"""Dense keys equal a global row_number, however the input is split."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from cardspend.operators.keys import exclusive_running_sum, with_dense_key, with_dense_line_key


def test_dense_key_matches_global_row_number(spark):
    rnd = random.Random(7)
    names = list({"".join(rnd.choice("abcXYZ áé") for _ in range(rnd.randint(0, 6))) for _ in range(400)})
    df = spark.createDataFrame([(n,) for n in names] + [(None,)], "name string")
    for parts in (1, 3, 11):
        keyed = with_dense_key(df.repartition(parts), [F.col("name").asc_nulls_last()], "k", partitions=parts + 2)
        got = {r.name: r.k for r in keyed.collect()}
        expected = sorted(names, key=lambda s: s.encode("utf-8"))
        assert [got[n] for n in expected] == list(range(1, len(expected) + 1))
        assert got[None] == len(expected) + 1


def test_line_key_spans_blocks_and_hot_files(spark):
    rows = [("big.csv", i) for i in range(1, 20001)]  # one large file over many blocks
    rows += [(f"f{j:03d}.csv", i) for j in range(50) for i in rnd_lines(j)]
    df = spark.createDataFrame(rows, "source_file string, line_no int").repartition(7)
    keyed = with_dense_line_key(df, "transaction_id", block=1000)
    got = keyed.select("source_file", "line_no", "transaction_id").collect()
    expected = {k: i + 1 for i, k in enumerate(sorted((r[0], r[1]) for r in rows))}
    assert len(got) == len(rows)
    assert all(expected[(r.source_file, r.line_no)] == r.transaction_id for r in got)


def rnd_lines(seed):
    rnd = random.Random(seed)
    return sorted(rnd.sample(range(1, 5000), rnd.randint(0, 40)))


def test_exclusive_running_sum(spark):
    rows = [(i, i % 7) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, v int").repartition(5)
    out = exclusive_running_sum(df, [F.col("k").asc()], "v", "before").orderBy("k").collect()
    running = 0
    for r in out:
        assert r.before == running
        running += r.v


def test_window_reference(spark):
    df = spark.createDataFrame([(i,) for i in range(100)], "x int")
    ref = df.withColumn("r", F.row_number().over(Window.orderBy("x")))
    keyed = with_dense_key(df, [F.col("x").asc()], "k")
    assert ref.join(keyed, "x").where(F.col("r") != F.col("k")).count() == 0


def test_members_are_numbered_per_dimension(spark, small_dir):
    from cardspend.operators import star as S
    from cardspend.plans.load import prepared

    members = S.dimension_members(prepared(spark, small_dir).clean)
    within = [F.col(c).asc_nulls_last() for c in ("d", "s1", "s2")]
    expected = members.withColumn("id", F.row_number().over(Window.partitionBy("kind").orderBy(*within)).cast("bigint"))
    assert sorted(map(str, S.number_members(members).collect())) == sorted(map(str, expected.select("kind", "id", "d", "s1", "s2").collect()))
