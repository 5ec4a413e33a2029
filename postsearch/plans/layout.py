"""Lookup layout for search: posts partitioned by day, profiles and hashtag
rows sorted by their lookup key.

A search bounded in time then reads only the matching day folders (partition
pruning). A name lookup skips Parquet row groups by their min/max statistics, and so
does a tag lookup. The days of every tag are kept too, so that a tag search reads only
the folders of days on which the tag was used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postsearch.functions.entities import hashtags, normalize_tag
from postsearch.operators.entities import extract_entities
from postsearch.operators.search import filter_hashtag
from postsearch.schemas import TWEET, TWEET_COLUMNS


def write_search_tables(tweets: DataFrame, users: DataFrame, out_dir: str,
                        partitions: int | None = None) -> dict[str, str]:
    """Write the lookup tables below ``out_dir`` and return their paths.

    Posts are range-partitioned on (day, created_at) before the write, so each
    task writes a contiguous slice of days: a busy day is split across tasks
    instead of landing in one, and every day folder gets few files.
    """
    spark = tweets.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    paths = {"posts": f"{out_dir}/posts", "profiles": f"{out_dir}/profiles",
             "hashtags": f"{out_dir}/hashtags", "tag_days": f"{out_dir}/tag_days"}
    rows_by_day(tweets, n).write.mode("errorifexists").partitionBy("day").parquet(paths["posts"])
    users.orderBy("name", "user_id").write.mode("errorifexists").parquet(paths["profiles"])
    tagged_posts(tweets).orderBy("tag", "tweet_id").write.mode("errorifexists").parquet(paths["hashtags"])
    days_of_tags(tweets).orderBy("tag", "day").write.mode("errorifexists").parquet(paths["tag_days"])
    return paths


def rows_by_day(tweets: DataFrame, partitions: int) -> DataFrame:
    """Posts with their UTC day, each task holding a contiguous slice of time."""
    return (tweets.select(*TWEET_COLUMNS).withColumn("day", F.to_date("created_at"))
            .repartitionByRange(partitions, "day", "created_at"))


def tagged_posts(tweets: DataFrame) -> DataFrame:
    """Distinct (tag, tweet_id) of posts with an id."""
    return extract_entities(tweets).filter(F.col("kind") == "hashtag").select(F.col("value").alias("tag"), "tweet_id")


def days_of_tags(tweets: DataFrame) -> DataFrame:
    """Distinct (tag, day) of all posts."""
    return tweets.select(F.explode(hashtags(F.col("text"))).alias("tag"), F.to_date("created_at").alias("day")).distinct()


def read_posts_layout(spark: SparkSession, path: str) -> DataFrame:
    """The day-partitioned post table; filters on ``day`` prune folders."""
    schema = T.StructType(TWEET.fields + [T.StructField("day", T.DateType())])
    return spark.read.schema(schema).parquet(path)


def posts_with_tag(posts: DataFrame, tag_days: DataFrame, tag: str) -> DataFrame:
    """Posts of the layout that carry ``tag``, read from the days on which it was used."""
    days = tag_days.where(F.col("tag") == normalize_tag(F.lit(tag))).select("day")
    # One row per day; Spark looks these up before it chooses the folders to scan.
    return filter_hashtag(posts.join(F.broadcast(days), "day", "left_semi"), tag)


def posts_per_day(layout: DataFrame) -> DataFrame:
    """Rows per UTC day of the written layout."""
    return layout.groupBy("day").agg(F.count(F.lit(1)).alias("posts"))


def day_filter(day: str):
    """Predicate restricting a search on the layout to one UTC day."""
    return F.col("day") == F.lit(day).cast("date")
