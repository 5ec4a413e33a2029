"""Live reports over the streamed posts: hashtag trends, top posts, alerts.

Each report writes per-batch partial aggregates (see ``ingest.write_batch``)
and the final answer combines the partials.  Because upstream emits every
post id once, partial counts of distinct posts simply add up, and the result
equals the batch computation over all lines, whatever the batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsearch.functions.entities import hashtags
from postsearch.operators import ingest
from postsearch.operators.standing import count_matches


def hourly_tag_partials(posts: DataFrame) -> DataFrame:
    """(window_start, tag, posts) counted over one batch of distinct posts."""
    tagged = posts.select("tweet_id", F.date_trunc("hour", "created_at").alias("window_start"),
                          F.explode(hashtags(F.col("text"))).alias("tag"))
    return tagged.groupBy("window_start", "tag").agg(F.count(F.lit(1)).alias("posts"))


def hashtag_trends(partials: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most used tags of every hour from the accumulated partials."""
    totals = partials.groupBy("window_start", "tag").agg(F.sum("posts").cast("bigint").alias("posts"))
    w = Window.partitionBy("window_start").orderBy(F.col("posts").desc(), F.col("tag").asc())
    return (totals.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("window_start", F.col("rank").cast("int").alias("rank"), "tag", "posts"))


def original_counter_partials(lines: DataFrame) -> DataFrame:
    """Per original post id in one batch of lines, its greatest repost counter.

    Originals are accepted top-level posts with no repost link and the
    embedded originals that would themselves be accepted.
    """
    acc = ingest.accepted(ingest.screen_lines(lines))
    top = acc.filter(F.col("post.retweet_id").isNull()).select(
        F.col("post.tweet_id").alias("tweet_id"), F.col("post.retweet_count").alias("retweet_count"))
    emb = acc.filter(F.col("original").isNotNull()).select(
        F.col("original.tweet_id").alias("tweet_id"),
        F.col("original.retweet_count").alias("retweet_count"))
    both = top.unionByName(emb).filter(F.col("tweet_id").isNotNull()
                                       & F.col("retweet_count").isNotNull())
    return both.groupBy("tweet_id").agg(F.max("retweet_count").alias("retweet_count"))


def top_originals(partials: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` original ids with the greatest counter seen so far."""
    from postsearch.operators.search import top_k
    best = partials.groupBy("tweet_id").agg(F.max("retweet_count").alias("retweet_count"))
    return top_k(best, [F.col("retweet_count").desc(), F.col("tweet_id").asc()], n).select(
        F.col("rank").cast("int").alias("rank"), "tweet_id", "retweet_count")


def alert_partials(posts: DataFrame, requests: DataFrame) -> DataFrame:
    """Per standing request, matches among one batch of distinct posts.

    Matching follows batch search (keyword LIKE, time bounds, hashtag);
    ``username`` and the sort are ignored, so every match is kept.
    """
    return count_matches(posts, requests)


def search_alerts(partials: DataFrame) -> DataFrame:
    """Per request: distinct matching posts so far and the earliest match."""
    return partials.groupBy("request_id").agg(
        F.sum("matches").cast("bigint").alias("matches"),
        F.min("first_match").alias("first_match"))
