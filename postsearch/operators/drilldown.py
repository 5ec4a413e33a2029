"""Reposts, author timelines and activity attached to search hits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsearch.schemas import TWEET_COLUMNS


def _newest_first_retweets(entries: Column) -> Column:
    """Sort (created_at, tweet_id, text, name) entries newest first and emit
    them as (created_at, tweet_id, name, text): ties by higher tweet_id, then
    text descending (NULLs last), then name."""
    return F.transform(
        F.sort_array(entries, asc=False),
        lambda e: F.struct(e["created_at"].alias("created_at"),
                           e["tweet_id"].alias("tweet_id"),
                           e["name"].alias("name"), e["text"].alias("text")))


def reposts_with_names(reposts: DataFrame, users: DataFrame) -> DataFrame:
    """Attach each repost's author name and handle (NULL without a profile)."""
    names = users.select("user_id", "name", "screen_name")
    return reposts.join(names, "user_id", "left")


def retweet_rollup(tweets: DataFrame, users: DataFrame,
                   originals: DataFrame | None = None,
                   preview: int | None = None) -> DataFrame:
    """Per reposted original, its stored reposts newest first.

    ``originals`` (a frame with a ``tweet_id`` column) restricts the rollup to
    those originals before anything is joined.  With ``preview`` only the
    first ``preview`` entries are listed (the cut runs per original before
    collecting, planned as a window group limit), while ``retweet_rows``
    always counts every repost row.
    Output: ``retweet_id, retweet_rows, retweets``.
    """
    reposts = tweets.filter(F.col("retweet_id").isNotNull()).select(
        "retweet_id", "tweet_id", "user_id", "created_at", "text")
    if originals is not None:
        ids = originals.select(F.col("tweet_id").alias("retweet_id")).distinct()
        reposts = reposts.join(ids, "retweet_id", "left_semi")
    named = reposts_with_names(reposts, users)
    entry = F.struct("created_at", "tweet_id", "text", "name")
    if preview is None:
        return (named.groupBy("retweet_id")
                .agg(F.count(F.lit(1)).alias("retweet_rows"),
                     F.collect_list(entry).alias("_e"))
                .select("retweet_id", "retweet_rows",
                        _newest_first_retweets(F.col("_e")).alias("retweets")))
    counts = named.groupBy("retweet_id").agg(F.count(F.lit(1)).alias("retweet_rows"))
    w = Window.partitionBy("retweet_id").orderBy(
        F.col("created_at").desc_nulls_last(), F.col("tweet_id").desc_nulls_last(),
        F.col("text").desc_nulls_last(), F.col("name").desc_nulls_last())
    first = (named.withColumn("_pos", F.row_number().over(w))
             .filter(F.col("_pos") <= preview)
             .groupBy("retweet_id").agg(F.collect_list(entry).alias("_e")))
    return (counts.join(first, "retweet_id")
            .select("retweet_id", "retweet_rows",
                    _newest_first_retweets(F.col("_e")).alias("retweets")))


TIMELINE_FIELDS = ["created_at", "favorite_count", "reply_count", "retweet_count", "text"]


def author_timelines(matches: DataFrame, authors: DataFrame | None = None) -> DataFrame:
    """Per author, the distinct (created_at, favorite_count, reply_count,
    retweet_count, text) of their matching posts, newest first.

    ``tweet_id`` is not compared, so a post stored twice appears once.
    ``authors`` (a frame with ``user_id``) restricts the work to those users
    before the distinct and the shuffle.
    Output: ``user_id, entries, timeline``.
    """
    rows = matches.filter(F.col("user_id").isNotNull())
    if authors is not None:
        rows = rows.join(authors.select("user_id").distinct(), "user_id", "left_semi")
    distinct = rows.select("user_id", *TIMELINE_FIELDS).distinct()
    return (distinct.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.sort_array(F.collect_list(F.struct(*TIMELINE_FIELDS)),
                              asc=False).alias("timeline")))


def user_activity(tweets: DataFrame, user_ids: DataFrame, n: int = 20) -> DataFrame:
    """Each given user's ``n`` latest stored posts, whatever any search matched.

    Identical repeated rows count once.  Order: created_at, tweet_id, then the
    remaining columns, all descending with NULLs last.  The per-user cut runs
    before the shuffle of the window (window group limit).
    """
    rows = (tweets.join(user_ids.select("user_id").distinct(), "user_id", "left_semi")
            .distinct())
    rest = [c for c in TWEET_COLUMNS if c not in ("user_id", "created_at", "tweet_id")]
    w = Window.partitionBy("user_id").orderBy(
        F.col("created_at").desc_nulls_last(), F.col("tweet_id").desc_nulls_last(),
        *[F.col(c).desc_nulls_last() for c in rest])
    return (rows.withColumn("pos", F.row_number().over(w))
            .filter(F.col("pos") <= n)
            .select("user_id", "pos", "tweet_id", "created_at", "text",
                    "retweet_count", "retweet_id"))


def reposts_of(tweets: DataFrame, users: DataFrame, hits: DataFrame) -> DataFrame:
    """Every stored repost of the given posts, one per row, with its author."""
    ids = hits.select(F.col("tweet_id").alias("retweet_id")).distinct()
    reposts = (tweets.filter(F.col("retweet_id").isNotNull())
               .join(ids, "retweet_id", "left_semi")
               .select("retweet_id", "tweet_id", "user_id", "created_at", "text"))
    return reposts_with_names(reposts, users).select(
        "retweet_id", "tweet_id", "user_id", "created_at", "text", "name", "screen_name")


def avatar_choice(users: DataFrame, avatar_status: DataFrame,
                  default_avatar: str = "default.png") -> DataFrame:
    """Per profile, the avatar to display: its picture when the last check
    returned 200, else ``default_avatar``.  Adds ``avatar`` and ``reachable``.

    The status table has one row per URL, so the left join never multiplies
    profiles.  Many profiles share the default avatar URL; that hot key is
    handled by adaptive skew-join splitting.
    """
    ok = (avatar_status.filter(F.col("status") == 200)
          .select(F.col("url").alias("_url"), F.lit(True).alias("_ok")))
    pic = F.col("profile_picture")
    joined = users.join(ok, pic == F.col("_url"), "left")
    reachable = pic.isNotNull() & (pic != "") & F.coalesce(F.col("_ok"), F.lit(False))
    return (joined.withColumn("reachable", reachable)
            .withColumn("avatar", F.when(F.col("reachable"), pic)
                        .otherwise(F.lit(default_avatar)))
            .drop("_url", "_ok"))
