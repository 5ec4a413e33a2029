"""Stored posts with their author's profile as it stood when they were written."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsearch.operators.ingest import ARRIVAL_ORDER, post_authors

SNAPSHOT_FIELDS = ["name", "screen_name", "followers_count"]


def profiles_at_post_time(posts: DataFrame, screened: DataFrame) -> DataFrame:
    """Every row of ``posts`` with the latest profile seen up to its time.

    Accepted capture lines hold a snapshot of the author's profile at the time of the
    line's post. Each row gets the last one of its author that is not later, or NULLs.
    Time is cut into hours, so that a busy account is spread over many tasks; the last
    snapshot of earlier hours is handed on to every hour in which the author posted.
    """
    order = F.struct("post_tweet_id", *ARRIVAL_ORDER)
    seen = (post_authors(screened).where("user_id is not null")
            .groupBy("user_id", F.col("post_created_at").alias("created_at"))
            .agg(F.max_by(F.struct(F.col("post_created_at").alias("snapshot_at"), *SNAPSHOT_FIELDS), order)
                 .alias("snapshot")).withColumn("hour", F.date_trunc("hour", "created_at")))
    rows = posts.select("user_id", "created_at", F.date_trunc("hour", "created_at").alias("hour"),
                        F.struct("tweet_id", "retweet_count").alias("post"))

    # Per author and hour with posts or snapshots one row: the last snapshot before it.
    hours = (seen.select("user_id", "hour", "snapshot")
             .unionByName(rows.where("user_id is not null").select("user_id", "hour").distinct(), allowMissingColumns=True)
             .groupBy("user_id", "hour").agg(F.max("snapshot").alias("last")))
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = hours.select("user_id", "hour", F.last("last", ignorenulls=True).over(earlier).alias("snapshot")) \
        .where("snapshot is not null")

    # In one hour: what was handed on (without a time), then snapshots before posts.
    events = (handed_on.unionByName(seen, allowMissingColumns=True)
              .unionByName(rows, allowMissingColumns=True))
    so_far = Window.partitionBy("user_id", "hour").orderBy(
        F.col("created_at").asc_nulls_first(), F.col("post").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    return (events.withColumn("snapshot", F.last("snapshot", ignorenulls=True).over(so_far)).where("post is not null")
            .select("post.tweet_id", "user_id", "created_at", "post.retweet_count", "snapshot.*"))
