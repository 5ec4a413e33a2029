"""Turning raw capture lines into posts, profiles, repost links and rejects.

Every line is parsed exactly once by :func:`screen_lines`; the other
operators are projections of its result, so one scan of the capture files
feeds the post table, the profile table and the quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsearch.functions.json_checks import (
    line_problem, normalize_json_literals, post_columns, post_problem,
    profile_columns)
from postsearch.schemas import TWEET_COLUMNS, USER_COLUMNS

# Arrival order of capture lines: time of capture, then file, then position.
ARRIVAL_ORDER = ["arrived_at", "file_name", "line_no"]
_BLANK_LINE = r"^\s*$"


def screen_lines(lines: DataFrame, normalize_literals: bool = False) -> DataFrame:
    """Parse and check every capture line once.

    Input columns: ``file_name, line_no, arrived_at, value``.  Output keeps
    them and adds ``blank`` (skipped lines), ``reason`` (NULL for an accepted
    post), ``post`` (stored post columns including ``retweet_id``),
    ``author`` (the profile of the post's user), ``original`` (the embedded
    reposted post as a stored post, NULL unless it would itself be accepted)
    and ``original_author``.  ``post`` and ``author`` are meaningful only on
    accepted lines; use :func:`accepted` before reading them.

    With ``normalize_literals`` the string values "null", "true" and "false"
    become JSON literals before any rule is applied.
    """
    raw = F.col("value")
    text = normalize_json_literals(raw) if normalize_literals else raw
    base = ["file_name", "line_no", "arrived_at", "value"]
    # Three projections, so that each check is evaluated once per line and
    # later steps refer to its result instead of repeating the expression.
    parsed = lines.select(*base, text.alias("_text"))
    # The guard on spark_partition_id() is always true, but it makes the
    # parsed value non-deterministic, which stops the optimizer from pushing
    # later filters below this projection; pushed down, they would parse the
    # line again for every field they check.
    # The line is parsed as the first of two array elements: text after the
    # object would otherwise be ignored.
    guard = F.spark_partition_id() >= 0
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col("_text"), F.lit(",0]")))
    parsed = parsed.select(*base, "_text", F.when(guard, wrapped).alias("_w"))
    alone = (F.try_variant_get("_w", "$[1]", "int").eqNullSafe(F.lit(0))
             & F.variant_get("_w", "$[2]", "variant").isNull())
    parsed = parsed.select(*base, "_text", F.when(
        guard & alone, F.variant_get("_w", "$[0]", "variant")).alias("_v"))
    v = F.col("_v")
    blank = raw.rlike(_BLANK_LINE)
    checked = parsed.select(
        *base, "_v", blank.alias("blank"),
        F.when(~blank, line_problem(F.col("_text"), v)).alias("reason"),
        (F.variant_get(v, "$.retweeted_status", "variant").isNotNull()
         & post_problem(v, "$.retweeted_status").isNull()).alias("_embedded_ok"))
    emb = F.col("_embedded_ok")
    post = F.struct(
        *post_columns(v, "$"),
        F.when(emb, F.try_variant_get(v, "$.retweeted_status.id", "bigint")).alias("retweet_id"))
    author = F.struct(*profile_columns(v, "$.user"))
    original = F.when(emb, F.struct(
        *post_columns(v, "$.retweeted_status"),
        F.lit(None).cast("bigint").alias("retweet_id"),
        F.try_variant_get(v, "$.retweeted_status.user.name", "string").alias("author_name")))
    original_author = F.when(emb, F.struct(
        *profile_columns(v, "$.retweeted_status.user")))
    return checked.select(
        *base, "blank", "reason",
        post.alias("post"), author.alias("author"),
        original.alias("original"), original_author.alias("original_author"))


def accepted(screened: DataFrame) -> DataFrame:
    """Screened lines that hold an accepted post."""
    return screened.filter(~F.col("blank") & F.col("reason").isNull())


def rejected_lines(screened: DataFrame) -> DataFrame:
    """Quarantine rows: each rejected line with the first rule it broke."""
    return (screened.filter(F.col("reason").isNotNull())
            .select("file_name", "line_no", "value", "reason"))


def posts(screened: DataFrame) -> DataFrame:
    """Post rows to append to the post table, one per accepted line."""
    return accepted(screened).select("post.*").select(*TWEET_COLUMNS)


def post_authors(screened: DataFrame) -> DataFrame:
    """Each accepted line's author profile with the line's arrival and post order."""
    return accepted(screened).select(
        "author.*",
        F.col("post.created_at").alias("post_created_at"),
        F.col("post.tweet_id").alias("post_tweet_id"),
        *ARRIVAL_ORDER)


def retweet_links(screened: DataFrame) -> DataFrame:
    """Repost links: who reposted which original, and who wrote the original."""
    return (accepted(screened).filter(F.col("post.retweet_id").isNotNull())
            .select(F.col("post.tweet_id").alias("tweet_id"),
                    F.col("post.user_id").alias("user_id"),
                    F.col("post.created_at").alias("created_at"),
                    F.col("post.retweet_id").alias("retweet_id"),
                    F.col("original.user_id").alias("original_user_id"),
                    F.col("original.created_at").alias("original_created_at")))


def _arrival_key() -> Column:
    return F.struct(*[F.col(c) for c in ARRIVAL_ORDER])


def embedded_originals(screened: DataFrame) -> DataFrame:
    """Originals embedded in accepted reposts, one row per id: the latest arrival.

    ``max_by`` is a partial aggregate, so a viral original embedded in millions
    of reposts is combined on the map side before the shuffle.
    """
    rows = accepted(screened).filter(F.col("original").isNotNull())
    latest = (rows.groupBy(F.col("original.tweet_id").alias("tweet_id"))
              .agg(F.max_by(F.col("original"), _arrival_key()).alias("o")))
    return latest.select(*[F.col(f"o.{c}").alias(c) for c in TWEET_COLUMNS + ["author_name"]])


def embedded_authors(screened: DataFrame) -> DataFrame:
    """Authors of embedded originals, one per user id, from the latest embedded copy."""
    rows = accepted(screened).filter(F.col("original_author").isNotNull())
    latest = (rows.groupBy(F.col("original_author.user_id").alias("user_id"))
              .agg(F.max_by(F.col("original_author"), _arrival_key()).alias("u")))
    return latest.select(*[F.col(f"u.{c}").alias(c) for c in USER_COLUMNS])


def latest_profiles(screened: DataFrame, version: str = "arrival",
                    keep_version: bool = False) -> DataFrame:
    """One current profile per author id from accepted lines.

    ``version="arrival"``: the last line to arrive wins.  ``version="event"``:
    the line whose post has the greatest ``(created_at, tweet_id)`` wins, ties
    by arrival, so late lines with older snapshots never replace a newer one.
    The whole profile of the winning line is kept, NULL fields included.
    With ``keep_version`` the winning post time and id are kept as
    ``src_created_at`` and ``src_tweet_id`` for later comparisons.
    """
    rows = post_authors(screened)
    prof = F.struct(*[F.col(c) for c in USER_COLUMNS],
                    F.col("post_created_at").alias("src_created_at"),
                    F.col("post_tweet_id").alias("src_tweet_id"))
    if version == "arrival":
        order = _arrival_key()
    elif version == "event":
        order = F.struct("post_created_at", "post_tweet_id", *ARRIVAL_ORDER)
    else:
        raise ValueError(f"unknown version {version!r}")
    latest = rows.groupBy("user_id").agg(F.max_by(prof, order).alias("p"))
    cols = USER_COLUMNS + (["src_created_at", "src_tweet_id"] if keep_version else [])
    return latest.select(*[F.col(f"p.{c}").alias(c) for c in cols])


def _null_safe_anti(left: DataFrame, right_ids: DataFrame) -> DataFrame:
    """Rows of ``left`` whose tweet_id equals no id in ``right_ids`` (NULL = NULL)."""
    ids = right_ids.select(F.col("tweet_id").alias("_id")).distinct()
    return left.join(ids, left["tweet_id"].eqNullSafe(ids["_id"]), "left_anti")


def new_posts_only(screened: DataFrame, stored: DataFrame) -> DataFrame:
    """Ingested posts, one per tweet_id (the latest arrival), never an id the
    stored post table already holds (a NULL id counts as one ordinary value).
    Running it again on the stored table plus its result returns nothing."""
    rows = accepted(screened)
    latest = (rows.groupBy(F.col("post.tweet_id").alias("tweet_id"))
              .agg(F.max_by(F.col("post"), _arrival_key()).alias("p"))
              .select("p.*").select(*TWEET_COLUMNS))
    return _null_safe_anti(latest, stored)


def posts_with_embedded(screened: DataFrame, stored: DataFrame,
                        dedupe: bool = False) -> DataFrame:
    """Ingested posts plus embedded originals that neither the batch nor the
    stored table holds, so the batch adds no dangling repost link.  With
    ``dedupe`` the ingested posts are those of :func:`new_posts_only`."""
    batch = new_posts_only(screened, stored) if dedupe else posts(screened)
    extra = embedded_originals(screened).select(*TWEET_COLUMNS)
    extra = _null_safe_anti(_null_safe_anti(extra, posts(screened).select("tweet_id")),
                            stored.select("tweet_id"))
    return batch.unionByName(extra)


def profile_history(screened: DataFrame) -> DataFrame:
    """Every distinct profile snapshot seen for an account in accepted lines.

    One row per (user_id, snapshot of the 13 other fields): how many lines
    carried it and its first and last arrival.  Counter changes make new
    snapshots, so this is the raw material for audience-growth reports.
    """
    rows = post_authors(screened)
    snap = F.struct(*[F.col(c) for c in USER_COLUMNS[1:]])
    return (rows.groupBy("user_id", snap.alias("profile"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.min("arrived_at").alias("first_seen"),
                 F.max("arrived_at").alias("last_seen"))
            .select("user_id", "profile.*", "lines", "first_seen", "last_seen"))
