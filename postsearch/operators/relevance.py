"""Keyword search ranked by text relevance (BM25) over an inverted index."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postsearch.functions.entities import simple_lower
from postsearch.session import ensure_checkpoint_dir

#: How soon further occurrences of a word stop counting, and how much long texts lose.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
#: Posts whose numbers share all but so many last bits are scored together in one task.
BLOCK_BITS = 17
#: Up to so many words of searches are broadcast to pick their postings.
BROADCAST_TERMS = 200_000


def words(text: Column) -> Column:
    """Runs of Unicode letters, marks and digits, in lower case."""
    return F.array_remove(F.split(simple_lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")


def _documents(posts: DataFrame) -> DataFrame:
    """Posts with an id and a text. The hash tells texts under one id apart."""
    return posts.where("tweet_id is not null and text is not null").select(
        "tweet_id", "text", F.xxhash64("text").alias("text_hash"))


def build_index(posts: DataFrame, folder: str) -> None:
    """Write an inverted index of the distinct posts to ``folder``.

    ``posts``: the distinct posts and their words, numbered in order of id, then text.
    ``postings``: per word and post how often it occurs and how long the post is, every
    file sorted by word. ``words``: a number for each word and in how many posts it
    occurs. ``totals``: the number of posts and of their words.
    """
    spark = posts.sparkSession
    (_documents(posts).repartitionByRange("tweet_id").dropDuplicates(["tweet_id", "text"])
     .sortWithinPartitions("tweet_id", "text").withColumn("words", words(F.col("text")))
     .select(F.monotonically_increasing_id().alias("post"), "tweet_id", "text_hash", "words").write.parquet(f"{folder}/posts"))
    docs = spark.read.parquet(f"{folder}/posts").select("post", "words", F.size("words").alias("length"))
    docs.agg(F.count(F.lit(1)).alias("posts"), F.sum("length").alias("words")).write.parquet(f"{folder}/totals")
    # A post has few words, so counting one is a short scan.
    (docs.select("post", "length", "words", F.explode(F.array_distinct("words")).alias("word"))
     .select("word", "post", "length", (F.col("length") - F.size(F.array_remove("words", F.col("word")))).alias("times"))
     .sortWithinPartitions("word", "post").write.parquet(f"{folder}/postings"))
    (spark.read.parquet(f"{folder}/postings").groupBy("word").agg(F.count(F.lit(1)).alias("posts"))
     .withColumn("word_id", F.monotonically_increasing_id()).write.parquet(f"{folder}/words"))


def _best_of_block(limit: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """For one block of posts: the ``limit`` best of them for every search."""

    def best(postings: pd.DataFrame, terms: pd.DataFrame) -> pd.DataFrame:
        postings = postings.sort_values("word_id")
        posts, place = np.unique(postings["post"].to_numpy(), return_inverse=True)
        gain, held = postings["gain"].to_numpy(), postings["word_id"].to_numpy()
        terms = terms.sort_values(["search_id", "term"])
        low, high = (np.searchsorted(held, terms["term"], side) for side in ("left", "right"))
        search_ids, firsts = np.unique(terms["search_id"].to_numpy(), return_index=True)
        found = []
        for search, first, last in zip(search_ids, firsts, [*firsts[1:], len(terms)]):
            spans = [slice(a, b) for a, b in zip(low[first:last], high[first:last]) if a < b]
            if not spans:
                continue
            at, score = place[spans[0]], gain[spans[0]]
            if len(spans) > 1:
                # Every gain is positive, so a sum of 0 marks a post without any of the words.
                total = np.bincount(np.concatenate([place[s] for s in spans]),
                                    np.concatenate([gain[s] for s in spans]), len(posts))
                at = np.flatnonzero(total)
                score = total[at]
            score = np.round(score, 6)
            if len(score) > limit:
                good = np.flatnonzero(score >= np.partition(score, -limit)[-limit])
                at, score = at[good], score[good]
            order = np.lexsort((at, -score))[:limit]
            found.append((np.full(len(order), search), posts[at[order]], score[order]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
        return pd.DataFrame(dict(zip(["search_id", "post", "score"], columns)))

    return best


def most_relevant(spark: SparkSession, folder: str, posts: DataFrame, keywords: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` posts most relevant to each ``keyword``: ``keyword, rank, tweet_id, text, score``.

    ``folder`` holds the index of ``posts``. Keywords with the same words share one
    search, so case, punctuation, repetition and word order do not matter; a keyword
    without words finds nothing. Ties go to the smaller id, then the smaller text.

    Posts are scored block by block, and only the best ones of a block leave its task.
    """
    ensure_checkpoint_dir(spark)
    totals = spark.read.parquet(f"{folder}/totals").head()
    mean = (totals["words"] or 0) / max(totals["posts"], 1)
    typed = keywords.select("keyword").distinct().withColumn("search", F.array_sort(F.array_distinct(words(F.col("keyword")))))
    searches = (typed.groupBy("search").agg(F.collect_list("keyword").alias("keywords"))
                .withColumn("search_id", F.monotonically_increasing_id()).checkpoint())
    n = F.col("posts")
    terms = (searches.select("search_id", F.explode("search").alias("word"))
             .join(spark.read.parquet(f"{folder}/words"), "word")
             .select("search_id", "word", "word_id", F.log(1 + (totals["posts"] - n + 0.5) / (n + 0.5)).alias("weight"))
             .checkpoint())
    searched = terms.select("word", "word_id", "weight").distinct()
    if terms.count() <= BROADCAST_TERMS:
        searched = F.broadcast(searched)
    numbered = spark.read.parquet(f"{folder}/posts")
    block = F.shiftright("post", BLOCK_BITS).alias("block")
    norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(mean))
    gains = spark.read.parquet(f"{folder}/postings").join(searched, "word").select(
        block, "post", "word_id", (F.col("weight") * (SATURATION + 1) * F.col("times") / (F.col("times") + norm)).alias("gain"))
    asked = terms.select("search_id", F.col("word_id").alias("term")).crossJoin(F.broadcast(numbered.select(block).distinct()))
    best = gains.groupBy("block").cogroup(asked.groupBy("block")).applyInPandas(
        _best_of_block(limit), "search_id long, post long, score double")
    by_score = Window.partitionBy("search_id").orderBy(F.desc("score"), "post")
    hits = best.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= limit).join(numbered, "post")
    texts = _documents(posts).join(hits.select("tweet_id", "text_hash"), ["tweet_id", "text_hash"], "left_semi").distinct()
    return (hits.join(texts, ["tweet_id", "text_hash"]).join(searches, "search_id")
            .select(F.explode("keywords").alias("keyword"), "rank", "tweet_id", "text", "score"))
