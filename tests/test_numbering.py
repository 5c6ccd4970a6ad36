"""Dense numbering follows the order over all ranges."""

from pyspark.sql import functions as F

from clickyield.operators.numbering import number_rows


def test_numbers_are_dense_and_in_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 100003).alias("first_seen"), F.col("id").alias("member"))
    small = {r.member: r.n for r in number_rows(df, ["first_seen"], "n").collect()}
    assert sorted(small.values()) == list(range(1, 5001))
    by_order = sorted(df.collect(), key=lambda r: r.first_seen)
    assert [small[r.member] for r in by_order] == list(range(1, 5001))


def test_numbering_with_offset_and_composite_order(spark):
    rows = [(d, c) for d in range(3) for c in ("b", "a", None)]
    df = spark.createDataFrame(rows, "d int, c string")
    got = number_rows(df, ["d", "c"], "id", start=11).orderBy("id").collect()
    assert [r.id for r in got] == list(range(11, 20))
    assert [(r.d, r.c) for r in got][:3] == [(0, None), (0, "a"), (0, "b")]
