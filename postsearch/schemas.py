"""Declared schemas for every table the engine reads or writes.

Nothing is inferred: every reader passes one of these schemas, so a column
that changes type upstream fails loudly instead of silently widening.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Stored post table: one row per captured post, appended by ingest.
TWEET = T.StructType([
    T.StructField("tweet_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("quote_count", T.LongType()),
    T.StructField("reply_count", T.LongType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("favorite_count", T.LongType()),
    T.StructField("filter_level", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("retweet_id", T.LongType()),
])
TWEET_COLUMNS = TWEET.fieldNames()

# Stored profile collection: one document per account, latest write kept.
USER = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("verified", T.BooleanType()),
    T.StructField("profile_picture", T.StringType()),
    T.StructField("followers_count", T.LongType()),
    T.StructField("friends_count", T.LongType()),
    T.StructField("listed_count", T.LongType()),
    T.StructField("favourites_count", T.LongType()),
    T.StructField("statuses_count", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("geo_enabled", T.BooleanType()),
])
USER_COLUMNS = USER.fieldNames()
# The profile fields compared by an upsert, in report order.
PROFILE_FIELDS = USER_COLUMNS[1:]

# Raw capture lines: one row per line of a capture file.
FEED_LINE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# Latest reachability check per avatar URL.
AVATAR_STATUS = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("checked_at", T.TimestampType()),
])

# Search form submissions, every field as typed.
SEARCH_REQUEST = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("hashtag", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("time_period_start", T.StringType()),
    T.StructField("time_period_end", T.StringType()),
    T.StructField("param_name", T.StringType()),
    T.StructField("sort_order", T.StringType()),
])
REQUEST_PARAMS = ["keyword", "hashtag", "username", "time_period_start",
                  "time_period_end", "param_name", "sort_order"]

# Entry types of the two drill-down lists attached to a search hit.
RETWEET_ENTRY = T.StructType([
    T.StructField("created_at", T.TimestampType()),
    T.StructField("tweet_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("text", T.StringType()),
])
TIMELINE_ENTRY = T.StructType([
    T.StructField("created_at", T.TimestampType()),
    T.StructField("favorite_count", T.LongType()),
    T.StructField("reply_count", T.LongType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("text", T.StringType()),
])

# Sort keys a search may rank by; the first group belongs to the post, the
# second to the author's profile.
POST_SORT_KEYS = ("retweet_count", "reply_count")
PROFILE_SORT_KEYS = ("followers_count", "friends_count", "favourites_count")
SORT_KEYS = ("retweet_count", "followers_count", "favourites_count",
             "friends_count", "reply_count")

# Profile snapshots also name the post that each profile came from.
VERSIONED_USER = T.StructType(USER.fields + [
    T.StructField("src_created_at", T.TimestampType()), T.StructField("src_tweet_id", T.LongType())])
