"""How reposts of an original spread: how many, how fast and to how large an audience."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def repost_spread(posts: DataFrame, users: DataFrame) -> DataFrame:
    """One row per stored original with stored reposts.

    ``reposts`` counts distinct posts, ``half_at`` is when half of them had come,
    ``last_at`` the time of the last one, ``audience`` the followers of all reposters.
    Repeated rows change nothing. The half-way repost is looked for among the counts per
    hour first and then in that hour alone, so a viral original is never sorted whole.
    """
    originals = (posts.where("retweet_id is null and tweet_id is not null")
                 .groupBy("tweet_id").agg(F.min("created_at").alias("posted_at")))
    rows = posts.where("retweet_id is not null and tweet_id is not null").select(
        F.col("retweet_id").alias("original"), "tweet_id", "user_id", "created_at")
    reposts = (rows.groupBy("original", "tweet_id").agg(F.min("created_at").alias("at"))
               .withColumn("hour", F.date_trunc("hour", "at")))
    all_hours = Window.partitionBy("original")
    hours = (reposts.groupBy("original", "hour").agg(F.count(F.lit(1)).alias("held"), F.max("at").alias("last"))
             .select("original", "hour", "held", F.sum("held").over(all_hours).alias("reposts"),
                     F.max("last").over(all_hours).alias("last_at"),
                     F.sum("held").over(all_hours.orderBy("hour")).alias("so_far")))
    half = F.ceil(F.col("reposts") / 2)
    middle = hours.where((F.col("so_far") >= half) & (F.col("so_far") - F.col("held") < half)).select(
        "original", "hour", "reposts", "last_at", (half - F.col("so_far") + F.col("held")).alias("wanted"))
    in_hour = Window.partitionBy("original", "hour").orderBy("at")
    halfway = (reposts.join(middle, ["original", "hour"]).withColumn("number", F.row_number().over(in_hour))
               .where("number = wanted").select("original", "reposts", F.col("at").alias("half_at"), "last_at"))
    audience = (rows.select("original", "user_id").distinct().join(users.select("user_id", "followers_count"), "user_id")
                .groupBy("original").agg(F.sum("followers_count").alias("audience")))
    return (originals.join(halfway.join(audience, "original", "left").withColumnRenamed("original", "tweet_id"), "tweet_id")
            .select("tweet_id", "posted_at", "reposts", "half_at", "last_at",
                    F.coalesce("audience", F.lit(0)).alias("audience")))
