"""Searches read current files, saved results know their limit, late batches lose."""
import json
import shutil

from postsearch import jobs
from postsearch.functions.entities import hashtags
from postsearch.operators import ingest
from postsearch.plans.ingest import ingest_lines
from postsearch.plans.search import SearchQuery
from postsearch.schemas import FEED_LINE
from postsearch.session import prepare_session
from postsearch.sources.tables import read_tweets, read_users
from pyspark.sql import functions as F


def made_up_line(post_id, day, name, original=None):
    """An invented capture line."""
    user = {"id": 7, "name": name, "screen_name": "u7", "verified": False, "profile_image_url_https": "",
            "followers_count": 1, "friends_count": 1, "listed_count": 1, "favourites_count": 1,
            "statuses_count": 1, "created_at": "Thu Sep 01 00:00:00 +0000 2022", "geo_enabled": False}
    post = {"id": post_id, "user": user, "created_at": f"{day} 10:00:00 +0000 2022", "text": "t", "source": "s",
            "quote_count": 0, "reply_count": 0, "retweet_count": 0, "favorite_count": 0,
            "filter_level": "low", "lang": "en"}
    return json.dumps(post | ({"retweeted_status": original} if original else {}))


def lines(spark, values):
    rows = [("f", i, values[i]) for i in range(len(values))]
    frame = spark.createDataFrame(rows, "file_name string, line_no long, value string")
    return frame.select("file_name", "line_no", F.lit("2022-09-05").cast("timestamp").alias("arrived_at"), "value").to(FEED_LINE)


def test_search_sees_a_new_file(spark, data_dir, tmp_path):
    base = str(tmp_path)
    posts = read_tweets(spark, f"{data_dir}/sf0.001")
    posts.write.parquet(f"{base}/tweet.parquet")
    read_users(spark, f"{data_dir}/sf0.001").write.parquet(f"{base}/user_docs.parquet")
    query = SearchQuery(keyword="the", limit=3)
    top = jobs.search_job(spark, base, query).first()
    added = posts.filter(F.col("tweet_id") == top["tweet_id"]).limit(1).withColumns(
        {"tweet_id": F.lit(1).cast("long"), "retweet_count": F.lit(10**9).cast("long")})
    added.coalesce(1).write.parquet(f"{base}/added")
    # Copied without Spark, as another program would add it.
    shutil.copy(next((tmp_path / "added").glob("part-*")), tmp_path / "tweet.parquet" / "part-added.parquet")
    assert jobs.search_job(spark, base, query).first()["tweet_id"] == 1


def test_dedupe_keeps_embedded_originals(spark, tmp_path):
    places = [str(tmp_path / name) for name in ("posts", "profiles", "rejected")]
    line = made_up_line(5, "Sun Sep 04", "a", json.loads(made_up_line(3, "Sat Sep 03", "b")))
    ingest_lines(lines(spark, [line, line]), *places, dedupe=True, include_embedded=True)
    assert sorted(r["tweet_id"] for r in spark.read.parquet(places[0]).collect()) == [3, 5]


def test_lines_that_are_not_one_object(spark):
    prepare_session(spark)
    good = made_up_line(5, "Sun Sep 04", "a")
    huge = made_up_line(10**20, "Sun Sep 04", "a")
    null_id = made_up_line(6, "Sun Sep 04", "a", json.loads(made_up_line(None, "Sat Sep 03", "b")))
    screened = ingest.screen_lines(lines(spark, [good, good + good, good + "}", good + "," + good, good[:-5], huge, null_id]))
    assert [r["reason"] for r in screened.orderBy("line_no").collect()] == \
        [None, "malformed", "malformed", "malformed", "malformed", "bad_type", None]
    assert ingest.retweet_links(screened).count() == 0


def test_tags_are_lowered_one_character_at_a_time(spark):
    row = spark.createDataFrame([("#ΟΔΟΣ #İx",)], "t string").select(hashtags(F.col("t"))).first()
    assert row[0] == ["οδοσ", "ix"]


def test_all_sort_keys_rank_every_match(spark, data_dir):
    for key in ("retweet_count", "reply_count", "followers_count", "friends_count", "favourites_count"):
        assert jobs.sort_by_metric_job(spark, f"{data_dir}/sf0.001", SearchQuery(keyword="the", sort_by=key)).count() > 0
