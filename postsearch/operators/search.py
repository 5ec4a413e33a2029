"""Filters and ranking used by every search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsearch.functions.entities import has_hashtag, normalize_tag
from postsearch.functions.text import contains_like, keyword_match
from postsearch.functions.timestamps import utc_timestamp
from postsearch.schemas import SORT_KEYS, TWEET_COLUMNS


def filter_keyword(tweets: DataFrame, keyword: str, match: str = "like",
                   case_sensitive: bool = True) -> DataFrame:
    """Posts whose text contains ``keyword``; NULL text never matches."""
    return tweets.filter(keyword_match(F.col("text"), keyword, match, case_sensitive))


def filter_time_range(tweets: DataFrame, start=None, end=None) -> DataFrame:
    """Posts with ``start <= created_at <= end``; a bound left as None is open.

    On a table with a ``day`` of ``created_at`` (see :mod:`postsearch.plans.layout`) the
    days are bounded too, so that only their folders are read.
    """
    cond = F.lit(True)
    by_day = "day" in tweets.columns
    if start is not None:
        cond = cond & (F.col("created_at") >= utc_timestamp(start))
        cond = cond & (F.col("day") >= F.to_date(utc_timestamp(start))) if by_day else cond
    if end is not None:
        cond = cond & (F.col("created_at") <= utc_timestamp(end))
        cond = cond & (F.col("day") <= F.to_date(utc_timestamp(end))) if by_day else cond
    return tweets.filter(cond)


def filter_hashtag(tweets: DataFrame, tag: str) -> DataFrame:
    """Posts carrying ``tag`` as a whole hashtag, ignoring case and a leading '#'."""
    return tweets.filter(has_hashtag(F.col("text"), normalize_tag(F.lit(tag))))


def filter_user_name(users: DataFrame, fragment: str) -> DataFrame:
    """Profiles whose display name is LIKE '%fragment%' (case-sensitive)."""
    return users.filter(contains_like(F.col("name"), fragment))


def sort_order(sort_by: str, ascending: bool, tie_columns=TWEET_COLUMNS,
               tie_first: str = "tweet_id") -> list[Column]:
    """Total order of a ranked search.

    The sort key goes first: descending puts NULLs last, ascending puts them
    first.  Ties go to ``tie_first`` ascending, then every remaining column
    ascending with NULLs first, so the ranking is deterministic even when a
    post was stored twice with different counters.
    """
    key = F.col(sort_by)
    first = key.asc_nulls_first() if ascending else key.desc_nulls_last()
    rest = [F.col(c).asc_nulls_first() for c in tie_columns
            if c not in (sort_by, tie_first)]
    return [first, F.col(tie_first).asc_nulls_first(), *rest]


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k in ``rank_col``.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each partition keeps
    its own k best rows and only those reach the final merge, so the cost does
    not depend on how many rows match.  Numbering then runs on k rows only.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def check_sort(sort_by: str, order: str | None = None) -> None:
    if sort_by not in SORT_KEYS:
        raise ValueError(f"unknown sort key {sort_by!r}; expected one of {SORT_KEYS}")


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Number every row 1..N in ``order`` without funnelling rows into one task.

    Rows are range-partitioned and sorted on ``order`` (so partition i holds
    only rows before partition i+1), each row takes its position inside its
    partition, and that layout is checkpointed to the shared folder so it is
    fixed.  A table of per-partition counts (one row per partition) gives
    each partition's offset.  ``order`` must be total (add tie-breakers).
    """
    from postsearch.session import ensure_checkpoint_dir
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = df.columns
    laid_out = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                .select("*", F.spark_partition_id().alias("_pid"),
                        F.monotonically_increasing_id().alias("_mid"))
                .checkpoint())
    counts = laid_out.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a single-task window over these rows is bounded.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (laid_out.join(F.broadcast(offsets), "_pid")
            .select(*cols, (F.col("_off") + local + 1).alias(rank_col)))
