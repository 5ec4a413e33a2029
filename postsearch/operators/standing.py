"""Standing searches: how many posts of a batch match each request, and since when."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsearch.functions.anchors import find_anchors, literal_anchor
from postsearch.functions.entities import hashtags, normalize_tag
from postsearch.functions.text import like_test
from postsearch.operators.requests import validate_requests

#: Posts matched with all requests in one task.
BLOCK = 200_000


def _holders(keys: np.ndarray, posts: np.ndarray) -> dict:
    """The posts listed for every key, in ascending order."""
    return pd.Series(posts).groupby(keys).apply(lambda s: np.sort(s.to_numpy())).to_dict() if len(keys) else {}


def _count_in_block(posts: pd.DataFrame, requests: pd.DataFrame) -> pd.DataFrame:
    """Matches of every request in one block and the time of the first of them."""
    posts = posts.sort_values("time", ignore_index=True)
    texts, times, everything = posts["text"].to_numpy(), posts["time"].to_numpy(), np.arange(len(posts))
    with_anchor = _holders(*find_anchors(texts, [a for a in requests["anchor"].unique() if a]))
    tags = posts["tags"].explode().dropna()
    with_tag = _holders(tags.to_numpy(), tags.index.to_numpy())
    nothing, found = everything[:0], []
    for (anchor, keyword), same_keyword in requests.groupby(["anchor", "keyword"]):
        at, like = with_anchor.get(anchor, nothing) if anchor else everything, like_test(keyword)
        if like is not None:
            at = at[[like.search(text) is not None for text in texts[at]]]
        if not len(at):
            continue
        matching = np.zeros(len(posts), dtype=bool)
        matching[at] = True
        for tag, rows in same_keyword.groupby("tag", dropna=False):
            tagged = with_tag.get(tag, nothing) if isinstance(tag, str) else None
            when = times[at if tagged is None else tagged[matching[tagged]]]
            low = np.searchsorted(when, rows["start"], "left")
            number = np.searchsorted(when, rows["end"], "right") - low
            hit = number > 0
            found.append((rows["request_id"][hit], number[hit], when[low[hit]]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
    return pd.DataFrame(dict(zip(["request_id", "matches", "first"], columns)))


def count_matches(posts: DataFrame, requests: DataFrame) -> DataFrame:
    """``request_id, matches, first_match`` for every valid request that some post matches.

    A post matches by keyword (LIKE), time bounds and hashtag as in batch search; name and
    sort order are ignored. Repeated posts count each time. Posts are matched block by
    block, and a block gives one row per request, however many posts match.
    """
    asked = validate_requests(requests).where("valid").select(
        "request_id", "keyword", literal_anchor(F.col("keyword")).alias("anchor"),
        normalize_tag(F.col("hashtag")).alias("tag"),
        F.unix_micros("start_ts").alias("start"), F.unix_micros("end_ts").alias("end"))
    last = posts.count() // BLOCK
    blocks = posts.where("text is not null and created_at is not null").select(
        F.pmod(F.xxhash64("tweet_id", "text"), F.lit(last + 1)).alias("block"), "text",
        hashtags(F.col("text")).alias("tags"), F.unix_micros("created_at").alias("time"))
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long"))))
    found = blocks.groupBy("block").cogroup(asked.groupBy("block")).applyInPandas(
        _count_in_block, "request_id long, matches long, first long")
    return found.groupBy("request_id").agg(F.sum("matches").alias("matches"),
                                           F.timestamp_micros(F.min("first")).alias("first_match"))
