"""Reports over the stored post and profile tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsearch.operators.search import top_k
from postsearch.schemas import TWEET_COLUMNS


def top_users_by_followers(users: DataFrame, n: int = 10) -> DataFrame:
    return top_k(users, [F.col("followers_count").desc_nulls_last(),
                         F.col("user_id").asc_nulls_first()], n).select(
        "rank", "user_id", "screen_name", "name", "followers_count")


def top_users_by_tweets(tweets: DataFrame, users: DataFrame, n: int = 10) -> DataFrame:
    """Authors with most distinct stored posts; handles attached after the cut.

    The distinct count runs as a two-level aggregation (distinct pairs, then
    counts), both partially combined on the map side, so the automated account
    posting a tenth of all rows does not overload one task.
    """
    pairs = (tweets.filter(F.col("user_id").isNotNull() & F.col("tweet_id").isNotNull())
             .select("user_id", "tweet_id").distinct())
    counts = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("posts"))
    best = top_k(counts, [F.col("posts").desc(), F.col("user_id").asc()], n)
    handles = users.join(F.broadcast(best.select("user_id")), "user_id", "left_semi")
    return (best.join(handles.select("user_id", "screen_name"), "user_id", "left")
            .select("rank", "user_id", "screen_name", "posts"))


def original_counters(tweets: DataFrame) -> DataFrame:
    """Per original post id, its greatest captured repost counter."""
    return (tweets.filter(F.col("retweet_id").isNull() & F.col("tweet_id").isNotNull())
            .groupBy("tweet_id").agg(F.max("retweet_count").alias("retweet_count")))


def top_tweets_by_retweet_count(tweets: DataFrame, n: int = 10) -> DataFrame:
    vals = original_counters(tweets).filter(F.col("retweet_count").isNotNull())
    return top_k(vals, [F.col("retweet_count").desc(), F.col("tweet_id").asc()], n).select(
        "rank", "tweet_id", "retweet_count")


def stored_retweet_counts(tweets: DataFrame) -> DataFrame:
    """Per reposted id: the number of distinct repost ids pointing at it."""
    return (tweets.filter(F.col("retweet_id").isNotNull() & F.col("tweet_id").isNotNull())
            .select("retweet_id", "tweet_id").distinct()
            .groupBy("retweet_id").agg(F.count(F.lit(1)).alias("stored_retweets")))


def originals(tweets: DataFrame) -> DataFrame:
    """Distinct ids of stored original posts."""
    return (tweets.filter(F.col("retweet_id").isNull() & F.col("tweet_id").isNotNull())
            .select("tweet_id").distinct())


def top_tweets_by_stored_retweets(tweets: DataFrame, n: int = 10) -> DataFrame:
    counts = stored_retweet_counts(tweets).withColumnRenamed("retweet_id", "tweet_id")
    vals = (originals(tweets).join(counts, "tweet_id", "left")
            .select("tweet_id", F.coalesce("stored_retweets", F.lit(0)).alias("stored_retweets")))
    return top_k(vals, [F.col("stored_retweets").desc(), F.col("tweet_id").asc()], n).select(
        "rank", "tweet_id", "stored_retweets")


def retweet_count_gap(tweets: DataFrame) -> DataFrame:
    """Captured repost counter against reposts actually stored, per original."""
    counts = stored_retweet_counts(tweets).withColumnRenamed("retweet_id", "tweet_id")
    return (original_counters(tweets).join(counts, "tweet_id", "inner")
            .select("tweet_id", "retweet_count", "stored_retweets",
                    (F.col("retweet_count") - F.col("stored_retweets")).alias("gap")))


def user_tweet_counts(tweets: DataFrame, users: DataFrame) -> DataFrame:
    """Per author id: distinct posts, originals and reposts, first and last
    post time and whether a profile exists."""
    rows = tweets.filter(F.col("user_id").isNotNull())
    times = rows.groupBy("user_id").agg(F.min("created_at").alias("first_post"),
                                        F.max("created_at").alias("last_post"))
    ids = (rows.filter(F.col("tweet_id").isNotNull())
           .select("user_id", "tweet_id", F.col("retweet_id").isNull().alias("orig"))
           .distinct()
           .groupBy("user_id", "tweet_id")
           .agg(F.max(F.col("orig").cast("int")).alias("o"),
                F.max((~F.col("orig")).cast("int")).alias("r")))
    counts = ids.groupBy("user_id").agg(F.count(F.lit(1)).alias("posts"),
                                        F.sum("o").alias("originals"),
                                        F.sum("r").alias("reposts"))
    prof = users.select("user_id", F.lit(True).alias("_p")).filter(F.col("user_id").isNotNull())
    return (times.join(counts, "user_id", "left").join(prof, "user_id", "left")
            .select("user_id",
                    F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
                    F.coalesce("originals", F.lit(0)).cast("bigint").alias("originals"),
                    F.coalesce("reposts", F.lit(0)).cast("bigint").alias("reposts"),
                    "first_post", "last_post",
                    F.coalesce("_p", F.lit(False)).alias("has_profile")))


def tweets_without_profile(tweets: DataFrame, users: DataFrame) -> DataFrame:
    rows = (tweets.filter(F.col("user_id").isNotNull())
            .join(users.select("user_id"), "user_id", "left_anti"))
    return rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("post_rows"),
                                       F.count_distinct("tweet_id").alias("posts"))


def dangling_retweets(tweets: DataFrame) -> DataFrame:
    ids = tweets.filter(F.col("tweet_id").isNotNull()).select(
        F.col("tweet_id").alias("retweet_id")).distinct()
    rows = (tweets.filter(F.col("retweet_id").isNotNull())
            .join(ids, "retweet_id", "left_anti"))
    return rows.groupBy("retweet_id").agg(F.count(F.lit(1)).alias("reposts"),
                                          F.min("created_at").alias("first_repost"))


def duplicate_tweets(tweets: DataFrame) -> DataFrame:
    """Ids stored more than once: copies, and distinct versions among them.

    Versions are counted by first collapsing identical rows (all 12 columns,
    NULL equal to NULL) so the per-id aggregate only sees distinct versions.
    """
    rows = tweets.filter(F.col("tweet_id").isNotNull())
    versions = rows.groupBy(*TWEET_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy("tweet_id")
            .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("variants"))
            .filter(F.col("copies") > 1))


def retweet_user_pairs(tweets: DataFrame) -> DataFrame:
    """(reposter, original author, distinct linking repost ids)."""
    origs = (tweets.filter(F.col("retweet_id").isNull() & F.col("tweet_id").isNotNull()
                           & F.col("user_id").isNotNull())
             .select(F.col("tweet_id").alias("retweet_id"),
                     F.col("user_id").alias("author_id")).distinct())
    reposts = (tweets.filter(F.col("user_id").isNotNull() & F.col("retweet_id").isNotNull())
               .select("tweet_id", "user_id", "retweet_id"))
    linked = reposts.join(origs, "retweet_id")
    return (linked.groupBy("user_id", "author_id")
            .agg(F.count_distinct("tweet_id").alias("reposts")))
