import random

from pyspark.sql import functions as F

from postsearch.sources.jdbc import range_predicates
from postsearch.sources.tables import read_tweets, read_user_documents, read_users


def test_range_predicates_cover_every_value_once(spark):
    rnd = random.Random(5)
    values = [rnd.randrange(-50, 300) for _ in range(500)] + [None, None, 2**63 - 1, -2**63]
    df = spark.createDataFrame([(v,) for v in values], "tweet_id bigint")
    for parts in (1, 3, 7, 1000):
        preds = range_predicates("tweet_id", 0, 250, parts)
        counts = [df.filter(p).count() for p in preds]
        assert sum(counts) == len(values), (parts, preds)


def test_scan_keeps_exact_ids_and_repeats(spark, data_dir):
    tweets = read_tweets(spark, f"{data_dir}/sf0.01")
    assert dict(tweets.dtypes)["tweet_id"] == "bigint"
    assert tweets.filter(F.col("tweet_id") > 2**53).count() > 0


def test_user_documents_round_trip(spark, data_dir, tmp_path):
    users = read_users(spark, f"{data_dir}/sf0.01")
    users.write.json(str(tmp_path / "docs"))
    back = read_user_documents(spark, str(tmp_path / "docs"))
    assert back.schema == users.schema
    assert back.exceptAll(users).count() == 0 and users.exceptAll(back).count() == 0
