"""Lookup tables of a store, kept up to date as posts are imported.

The store (see :mod:`postsearch.sources.store`) holds, beside ``tweet`` and ``user_docs``:
``posts_by_day``, the posts in a folder per day; ``profiles_by_name``; ``tags``, the posts
of every hashtag; and ``tag_days``, the days on which it was used. ``indexed`` names the
parts of ``tweet`` that the others cover, so that a refresh reads only newer ones.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postsearch.functions.entities import hashtags
from postsearch.plans.layout import (days_of_tags, posts_with_tag, read_posts_layout, rows_by_day,
                                     tagged_posts)
from postsearch.schemas import TWEET, USER
from postsearch.session import prepare_session
from postsearch.sources.store import Version, open_store

TAGS = T.StructType([T.StructField("tag", T.StringType()), T.StructField("tweet_id", T.LongType())])
TAG_DAYS = T.StructType([T.StructField("tag", T.StringType()), T.StructField("day", T.DateType())])
LOOKUPS = ("posts_by_day", "profiles_by_name", "tags", "tag_days", "indexed")


def refresh_lookups(spark: SparkSession, root: str) -> Version:
    """Add what ``tweet`` gained since the last refresh to the lookup tables, in one commit.

    Days without new posts are not written again. Where earlier posts were changed or
    removed, all lookup tables are written afresh.
    """
    prepare_session(spark)
    store = open_store(spark, root)
    stored, indexed = store.folders.get("tweet", []), store.folders.get("indexed", [])
    if not set(indexed) <= set(stored):
        indexed = []
        store = replace(store, folders={name: held for name, held in store.folders.items() if name not in LOOKUPS})
    new = [folder for folder in stored if folder not in indexed]
    users = store.read("user_docs", USER).orderBy("name", "user_id")
    if not new:
        return store.commit(replaced={"profiles_by_name": store.write(users, "profiles_by_name")})
    posts = spark.read.schema(TWEET).parquet(*new)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tags = tagged_posts(posts).join(store.read("tags", TAGS), ["tag", "tweet_id"], "left_anti")
    days = days_of_tags(posts).join(store.read("tag_days", TAG_DAYS), ["tag", "day"], "left_anti")
    written = {"posts_by_day": store.write(rows_by_day(posts, tasks), "posts_by_day", "day"),
               "tags": store.write(tags.orderBy("tag", "tweet_id"), "tags"),
               "tag_days": store.write(days.orderBy("tag", "day"), "tag_days")}
    covering = replace(store, folders={**store.folders, "indexed": stored})
    return covering.commit(written, {"profiles_by_name": store.write(users, "profiles_by_name")})


def read_posts_by_day(store: Version, since: Version | None = None) -> DataFrame:
    """The posts with their ``day``; only those added after ``since``, if given. A search
    within time bounds (``filter_time_range``) reads only the folders of its days."""
    known = since.folders.get("posts_by_day", []) if since else []
    parts = [read_posts_layout(store.spark, folder) for folder in store.folders.get("posts_by_day", [])
             if folder not in known]
    nothing = store.spark.createDataFrame([], T.StructType([*TWEET.fields, T.StructField("day", T.DateType())]))
    return reduce(DataFrame.unionByName, parts) if parts else nothing


def search_tag(store: Version, tag: str) -> DataFrame:
    """Every post that carries ``tag``, read from the days on which it was used."""
    return posts_with_tag(read_posts_by_day(store), store.read("tag_days", TAG_DAYS), tag)


def changed_days(before: Version, after: Version) -> DataFrame:
    """Per day that received posts between two refreshes: its posts before, the added
    ones, and how many hashtags were used on it for the first time (by posts with an id)."""
    old, new = read_posts_by_day(before), read_posts_by_day(after, before)

    def tags(posts: DataFrame) -> DataFrame:
        return posts.where("tweet_id is not null").select("day", F.explode(hashtags(F.col("text"))).alias("tag")).distinct()

    gained = tags(new).join(tags(old), ["day", "tag"], "left_anti").groupBy("day").agg(F.count("tag").alias("new_tags"))
    return (new.groupBy("day").agg(F.count(F.lit(1)).alias("posts_added"))
            .join(old.groupBy("day").agg(F.count(F.lit(1)).alias("posts_before")), "day", "left")
            .join(gained, "day", "left").na.fill(0)
            .select("day", "posts_before", "posts_added", "new_tags"))
