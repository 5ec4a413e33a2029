"""The flagship search: filter, rank, cut to the top k, then attach drill-downs.

Plan, for stored posts ``tweets`` and profiles ``users``:

1. ``matches``: posts passing the keyword, hashtag and time filters.
2. ``hits``: matches ranked by the sort key and cut to ``limit`` rows.  When
   the key is a post counter, ranking happens before any join, so profiles
   are joined to ``limit`` rows only; a profile counter needs the profile
   join first.
3. ``retweets``: every stored repost of a hit (unfiltered), with reposter names.
4. ``timeline``: each hit author's distinct matching posts (before the cut).
5. Left-join both to ``hits`` and order by rank.

Cutting early is exact: the drill-downs are left joins to one row per key
and never decide which posts are hits.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsearch.operators import drilldown
from postsearch.operators.search import (
    check_sort, filter_hashtag, filter_keyword, filter_time_range,
    filter_user_name, sort_order, top_k)
from postsearch.schemas import (
    PROFILE_SORT_KEYS, RETWEET_ENTRY, TIMELINE_ENTRY, TWEET_COLUMNS)
from postsearch.session import ensure_checkpoint_dir

PROFILE_COLUMNS = ["name", "screen_name", "profile_picture", "description", "verified",
                   "followers_count", "friends_count", "favourites_count", "location"]
RESULT_COLUMNS = ["rank", "tweet_id", "user_id", "created_at", "text", "source",
                  "favorite_count", "retweet_count", "reply_count", *PROFILE_COLUMNS,
                  "retweets", "timeline"]


@dataclass(frozen=True)
class SearchQuery:
    """Parameters of one search; a filter left as None is skipped.

    ``match``: "like" keeps % and _ as wildcards, "literal" does not.
    ``author_mode``: "annotate" keeps every matching post and attaches a profile
    only when the name filter accepts it; "restrict" keeps only posts whose
    author's name matches.
    """
    keyword: str | None = None
    hashtag: str | None = None
    username: str | None = None
    start: str | datetime | None = None
    end: str | datetime | None = None
    sort_by: str = "retweet_count"
    ascending: bool = False
    limit: int = 100
    match: str = "like"
    case_sensitive: bool = True
    author_mode: str = "annotate"

    def __post_init__(self):
        check_sort(self.sort_by)
        if self.author_mode not in ("annotate", "restrict"):
            raise ValueError(f"unknown author_mode {self.author_mode!r}")
        if self.limit <= 0:
            raise ValueError("limit must be positive")


def matching_posts(tweets: DataFrame, q: SearchQuery) -> DataFrame:
    """Posts passing the keyword, hashtag and time filters, repeats included."""
    out = tweets
    if q.keyword is not None:
        out = filter_keyword(out, q.keyword, q.match, q.case_sensitive)
    if q.hashtag is not None:
        out = filter_hashtag(out, q.hashtag)
    return filter_time_range(out, q.start, q.end)


def visible_profiles(users: DataFrame, q: SearchQuery) -> DataFrame:
    """Profiles the name filter lets through (all when ``username`` is None)."""
    if q.username is None:
        return users
    return filter_user_name(users, q.username)


def rank_hits(tweets: DataFrame, users: DataFrame, q: SearchQuery) -> DataFrame:
    """The top ``q.limit`` matching posts with their profile columns and rank."""
    matches = matching_posts(tweets, q).select(*TWEET_COLUMNS)
    profiles = visible_profiles(users, q).select("user_id", *PROFILE_COLUMNS)
    order = sort_order(q.sort_by, q.ascending)
    if q.author_mode == "restrict":
        matches = matches.join(profiles.select("user_id"), "user_id", "left_semi")
    if q.sort_by in PROFILE_SORT_KEYS:
        ranked = top_k(matches.join(profiles, "user_id", "left"), order, q.limit)
        return ranked
    hits = top_k(matches, order, q.limit)
    # Only the profiles of the k hits are needed: semi-join the profile table to
    # the hit authors (at most k ids, broadcast) before the join.
    hit_authors = F.broadcast(hits.select("user_id").distinct())
    few = profiles.join(hit_authors, "user_id", "left_semi")
    return hits.join(few, "user_id", "left")


def search(tweets: DataFrame, users: DataFrame, q: SearchQuery) -> DataFrame:
    """Run one search; one row per hit, ordered by ``rank``.

    Columns: rank, the hit's post fields, its author's profile fields (NULL
    without a visible profile), ``retweets`` (every stored repost, newest
    first, NULL when none) and ``timeline`` (the author's distinct matching
    posts, newest first, NULL when the author id is NULL).

    The search runs when it is called: the k hit rows are written to the
    checkpoint folder and the drill-downs start from them.
    """
    # The k hits feed the profile, repost and timeline lookups.  A checkpoint of
    # these k rows lets all of them reuse one ranking pass, and unlike a cached
    # frame it never answers a later search over changed files.
    ensure_checkpoint_dir(tweets.sparkSession)
    hits = rank_hits(tweets, users, q).checkpoint()
    hit_ids = F.broadcast(hits.select("tweet_id"))
    retweets = drilldown.retweet_rollup(tweets, users, originals=hit_ids).select(
        F.col("retweet_id").alias("tweet_id"), "retweets")
    matches = matching_posts(tweets, q)
    timelines = drilldown.author_timelines(
        matches, authors=F.broadcast(hits.select("user_id"))).select("user_id", "timeline")
    out = (hits.join(retweets, "tweet_id", "left")
           .join(timelines, "user_id", "left"))
    return out.select(
        *[c for c in RESULT_COLUMNS if c not in ("retweets", "timeline")],
        F.col("retweets").cast(f"array<{RETWEET_ENTRY.simpleString()}>").alias("retweets"),
        F.col("timeline").cast(f"array<{TIMELINE_ENTRY.simpleString()}>").alias("timeline"),
    ).orderBy("rank")
