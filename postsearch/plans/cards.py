"""Result cards: the first page of a search, ready for display."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsearch.operators.drilldown import avatar_choice
from postsearch.plans.search import SearchQuery, search

CARD_COLUMNS = ["rank", "tweet_id", "created_at", "text", "source", "favorite_count",
                "retweet_count", "reply_count", "name", "screen_name", "description",
                "location", "verified", "followers_count", "friends_count",
                "favourites_count", "avatar", "has_retweets", "retweets", "timeline"]


def timeline_without_self(timeline, text):
    """The timeline minus its first entry whose text equals the hit's text
    exactly (a NULL text equals nothing); other entries keep their order."""
    pos = F.coalesce(F.array_position(F.transform(timeline, lambda e: e["text"]), text),
                     F.lit(0)).cast("int")
    # Two slices rather than a filter, which would look for the position again
    # for every entry.
    return F.concat(F.slice(timeline, 1, F.greatest(pos - 1, F.lit(0))),
                    F.slice(timeline, pos + 1, F.size(timeline)))


def result_cards(tweets: DataFrame, users: DataFrame, avatar_status: DataFrame,
                 q: SearchQuery, page_size: int = 15, previews: int = 5,
                 default_avatar: str = "default.png") -> DataFrame:
    """Ranks 1..page_size of ``search`` with display defaults filled in:
    NULL strings become '', counters 0, flags false, lists empty; at most
    ``previews`` reposts; the timeline without the post itself; and the
    avatar replaced by ``default_avatar`` unless its last check returned 200.
    """
    page = search(tweets, users, q).filter(F.col("rank") <= page_size)
    # The page holds at most page_size rows: broadcast it to pick the URLs to check.
    urls = F.broadcast(page.select(F.col("profile_picture").alias("url")).distinct())
    status = avatar_status.join(urls, "url", "left_semi")
    with_avatar = avatar_choice(page, status, default_avatar)

    def s(c):
        return F.coalesce(F.col(c), F.lit(""))

    def n(c):
        return F.coalesce(F.col(c), F.lit(0).cast("bigint"))

    retweets = F.coalesce(F.col("retweets"), F.array().cast(with_avatar.schema["retweets"].dataType))
    timeline = F.coalesce(F.col("timeline"), F.array().cast(with_avatar.schema["timeline"].dataType))
    return with_avatar.select(
        "rank", "tweet_id", "created_at", s("text").alias("text"), s("source").alias("source"),
        n("favorite_count").alias("favorite_count"), n("retweet_count").alias("retweet_count"),
        n("reply_count").alias("reply_count"), s("name").alias("name"),
        s("screen_name").alias("screen_name"), s("description").alias("description"),
        s("location").alias("location"),
        F.coalesce(F.col("verified"), F.lit(False)).alias("verified"),
        n("followers_count").alias("followers_count"), n("friends_count").alias("friends_count"),
        n("favourites_count").alias("favourites_count"), "avatar",
        (F.size(retweets) > 0).alias("has_retweets"),
        F.slice(retweets, 1, previews).alias("retweets"),
        timeline_without_self(timeline, F.col("text")).alias("timeline"),
    ).orderBy("rank")
