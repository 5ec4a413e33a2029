"""Counters of stored posts, brought up to date from later captures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsearch.operators.ingest import ARRIVAL_ORDER, accepted

COUNTERS = ["quote_count", "reply_count", "retweet_count", "favorite_count"]


def latest_counters(screened: DataFrame) -> DataFrame:
    """``tweet_id`` and ``latest`` (its four counters) of every captured post.

    A post is captured by its own line and inside every repost of it. The last line to
    arrive wins; on one line the post itself wins over the one inside.
    """
    copies = F.array(F.struct(F.lit(1).alias("outer"), F.col("post.tweet_id"), *[F.col(f"post.{c}") for c in COUNTERS]),
                     F.struct(F.lit(0).alias("outer"), F.col("original.tweet_id"),
                              *[F.col(f"original.{c}") for c in COUNTERS]))
    rows = accepted(screened).select(*ARRIVAL_ORDER, F.inline(copies)).where("tweet_id is not null")
    # A partial aggregate: a post inside a million reposts is one row per task.
    return rows.groupBy("tweet_id").agg(
        F.max_by(F.struct(*COUNTERS), F.struct(*ARRIVAL_ORDER, "outer")).alias("latest"))


def with_newest_counters(posts: DataFrame, screened: DataFrame) -> DataFrame:
    """``posts`` with all four counters of a captured post replaced, NULLs included;
    other rows and columns stay as they are."""
    joined = posts.join(latest_counters(screened), "tweet_id", "left")
    return joined.select(*[
        F.when(F.col("latest").isNotNull(), F.col(f"latest.{name}")).otherwise(F.col(name)).alias(name)
        if name in COUNTERS else F.col(name) for name in posts.columns])
