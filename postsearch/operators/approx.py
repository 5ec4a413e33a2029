"""One-pass approximate reports with stated error bounds.

Each aggregate here is a mergeable sketch (a theta sketch for distinct
counts, a quantile summary for percentiles), so partial results are combined
on the map side and a hot group never ships its raw rows through a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsearch.operators.entities import post_tags
from postsearch.operators.search import top_k

# Theta sketches keep up to 2**16 hashes: counts up to that size are exact,
# larger ones have a relative standard error of about 0.4%, so a 5% error is
# more than ten standard errors away.
THETA_LG_ENTRIES = 16
# Accuracy of the quantile summary: rank error at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10_000


def _distinct_estimate(col: str):
    """Estimated number of distinct non-null values of ``col`` (0 when none)."""
    sketch = F.theta_sketch_agg(F.col(col), THETA_LG_ENTRIES)
    return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("double")


def approx_top_hashtags(tweets: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` hashtags carried by most distinct posts.

    Counting is exact (error 0, within any stated bound): distinct (post, tag)
    pairs, then a count per tag that is combined on the map side, so the hot
    tag in a tenth of all posts costs one partial count per task.
    """
    pairs = post_tags(tweets, extra=()).distinct()
    counts = pairs.groupBy("tag").agg(F.count(F.lit(1)).alias("est_posts"))
    return top_k(counts, [F.col("est_posts").desc(), F.col("tag").asc()], n).select(
        F.col("rank").cast("int").alias("rank"), "tag", "est_posts")


def approx_distinct_authors_per_hashtag(tweets: DataFrame) -> DataFrame:
    """Per tag, an estimate of its distinct non-null authors (0 when none)."""
    tagged = post_tags(tweets, extra=("user_id",))
    return tagged.groupBy("tag").agg(
        _distinct_estimate("user_id").alias("est_authors"))


def approx_distinct_retweeters(tweets: DataFrame) -> DataFrame:
    """Per reposted id, an estimate of the distinct accounts reposting it."""
    return (tweets.filter(F.col("retweet_id").isNotNull())
            .groupBy("retweet_id")
            .agg(_distinct_estimate("user_id").alias("est_reposters")))


def approx_engagement_quantiles(tweets: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of original posts' repost counter per
    language (NULL language is one group), with the exact group size."""
    rows = tweets.filter(F.col("retweet_id").isNull() & F.col("retweet_count").isNotNull())
    q = F.percentile_approx("retweet_count", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("posts"), q.alias("_q"))
    return agg.select("lang", "posts",
                      F.col("_q")[0].cast("bigint").alias("p50"),
                      F.col("_q")[1].cast("bigint").alias("p90"),
                      F.col("_q")[2].cast("bigint").alias("p99"))
