import time

from pyspark.sql import functions as F

from postsearch.plans.cards import timeline_without_self

ENTRY = "array<struct<text:string,n:int>>"


def shown(spark, timeline, text):
    row = spark.createDataFrame([(timeline, text)], f"timeline {ENTRY}, text string")
    left = row.select(timeline_without_self(F.col("timeline"), F.col("text"))).first()[0]
    return left if left is None else [tuple(e) for e in left]


def test_only_the_first_equal_entry_goes(spark):
    entries = [("a", 1), ("b", 2), (None, 3), ("b", 4), ("c", 5)]
    for text, gone in (("a", 0), ("b", 1), ("c", 4)):
        assert shown(spark, entries, text) == entries[:gone] + entries[gone + 1:]
    assert shown(spark, entries, "d") == shown(spark, entries, None) == entries
    assert shown(spark, [], "a") == shown(spark, [("a", 1)], "a") == []
    assert shown(spark, None, "a") is None


def test_a_long_timeline_is_read_once(spark):
    long = spark.range(1).select(F.transform(F.sequence(F.lit(1), F.lit(60_000)), lambda n: F.struct(
        n.cast("string").alias("text"), n.alias("n"))).alias("timeline"), F.lit("59999").alias("text"))
    start = time.monotonic()
    left = long.repartition(2).select(timeline_without_self(F.col("timeline"), F.col("text")).alias("t"))
    assert left.select(F.size("t"), F.col("t")[59_998]["n"]).first() == (59_999, 60_000)
    # Looking for the text again for every entry would take several minutes.
    assert time.monotonic() - start < 20
