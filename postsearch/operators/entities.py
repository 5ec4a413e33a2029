"""Hashtags, mentions and links as rows, and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsearch.functions.entities import hashtags, mentions, urls


def extract_entities(tweets: DataFrame) -> DataFrame:
    """One row per distinct (tweet_id, kind, value) over posts with an id and text.

    Kinds: 'hashtag' and 'mention' (lower-cased) and 'url' (as written).
    Entities are found per row, exploded, then de-duplicated; repeated rows
    and repeated occurrences collapse in the final distinct.
    """
    rows = tweets.filter(F.col("tweet_id").isNotNull() & F.col("text").isNotNull())
    kinds = F.array(
        F.struct(F.lit("hashtag").alias("kind"), hashtags(F.col("text")).alias("values")),
        F.struct(F.lit("mention").alias("kind"), mentions(F.col("text")).alias("values")),
        F.struct(F.lit("url").alias("kind"), urls(F.col("text")).alias("values")),
    )
    per_kind = rows.select("tweet_id", F.explode(kinds).alias("k"))
    return (per_kind.select("tweet_id", F.col("k.kind").alias("kind"),
                            F.explode(F.col("k.values")).alias("value"))
            .distinct())


def post_tags(tweets: DataFrame, extra=("user_id", "created_at")) -> DataFrame:
    """(tweet_id, tag, extra columns) for every row carrying a tag, one per
    distinct tag of the row; rows are not yet de-duplicated across copies."""
    rows = tweets.filter(F.col("tweet_id").isNotNull() & F.col("text").isNotNull())
    return rows.select("tweet_id", *extra, F.explode(hashtags(F.col("text"))).alias("tag"))


def hashtag_daily_counts(tweets: DataFrame) -> DataFrame:
    """Per UTC day and tag: distinct posts and distinct authors using it."""
    tagged = post_tags(tweets).withColumn("day", F.to_date("created_at"))
    return (tagged.groupBy("day", "tag")
            .agg(F.count_distinct("tweet_id").alias("posts"),
                 F.count_distinct("user_id").alias("authors")))


def top_mentions(tweets: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` handles mentioned by most distinct posts, ties by handle."""
    rows = tweets.filter(F.col("tweet_id").isNotNull() & F.col("text").isNotNull())
    pairs = rows.select("tweet_id", F.explode(mentions(F.col("text"))).alias("handle")).distinct()
    counts = pairs.groupBy("handle").agg(F.count(F.lit(1)).alias("posts"))
    from postsearch.operators.search import top_k
    return top_k(counts, [F.col("posts").desc(), F.col("handle").asc()], n).select(
        "rank", "handle", "posts")


def most_used_hashtag(tweets: DataFrame) -> DataFrame:
    """One row: the tag carried by most distinct posts, ties to the smallest tag."""
    pairs = post_tags(tweets, extra=()).distinct()
    counts = pairs.groupBy("tag").agg(F.count(F.lit(1)).alias("posts"))
    return counts.orderBy(F.col("posts").desc(), F.col("tag").asc()).limit(1).select("tag")


def daily_top_posts(tweets: DataFrame, tag: DataFrame, n: int = 10) -> DataFrame:
    """For the tag in the one-row frame ``tag``: each UTC day's ``n`` posts
    with the highest repost counter (ties by tweet_id), repeats included.

    The per-day cut runs before the shuffle (window group limit), so a busy
    day sends at most ``n`` rows per task.
    """
    from pyspark.sql import Window
    from postsearch.schemas import TWEET_COLUMNS
    rows = (tweets.select(*TWEET_COLUMNS, F.explode(hashtags(F.col("text"))).alias("tag"))
            .join(F.broadcast(tag), "tag")
            .withColumn("day", F.to_date("created_at")))
    w = Window.partitionBy("day").orderBy(
        F.col("retweet_count").desc_nulls_last(), F.col("tweet_id").asc_nulls_first(),
        *[F.col(c).asc_nulls_first() for c in TWEET_COLUMNS
          if c not in ("retweet_count", "tweet_id")])
    return (rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("day", "rank", "tag", "tweet_id", "user_id", "created_at", "text",
                    "retweet_count"))


def related_hashtags(tweets: DataFrame, limit: int = 10, spread: int = 16) -> DataFrame:
    """For every hashtag the ``limit`` hashtags closest to it: ``tag, rank, related, together, closeness``.

    ``together`` counts the posts that carry both tags, ``closeness`` divides it by the
    posts that carry either. Pairs are formed inside each post, and the rest follows from
    the totals per tag; totals are copied ``spread`` times, so that the pairs of a tag
    found everywhere are joined in several tasks.
    """
    tags = extract_entities(tweets).where("kind = 'hashtag'")
    totals = tags.groupBy("value").agg(F.count(F.lit(1)).alias("posts")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    carried = tags.groupBy("tweet_id").agg(F.array_sort(F.collect_set("value")).alias("tags")).where(F.size("tags") > 1)
    pairs = (carried.select("tags", F.posexplode("tags").alias("at", "a"))
             .select("a", F.explode(F.slice("tags", F.col("at") + 2, F.size("tags"))).alias("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("together")))
    for one, other in (("a", "b"), ("b", "a")):
        pairs = (pairs.withColumn("part", F.pmod(F.hash(other), F.lit(spread)))
                 .join(totals.select(F.col("value").alias(one), "part", F.col("posts").alias(f"with_{one}")), [one, "part"])
                 .drop("part"))
    closeness = F.col("together") / (F.col("with_a") + F.col("with_b") - F.col("together"))
    both = F.array(F.struct(F.col("a").alias("tag"), F.col("b").alias("related")),
                   F.struct(F.col("b").alias("tag"), F.col("a").alias("related")))
    order = Window.partitionBy("tag").orderBy(F.desc("closeness"), F.desc("together"), "related")
    return (pairs.select(closeness.alias("closeness"), "together", F.inline(both))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
            .select("tag", "rank", "related", "together", "closeness"))
