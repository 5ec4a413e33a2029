"""Full texts for stored posts whose text was cut off.

Long posts are captured with a text that ends in an ellipsis and, apart from it, the
full one. A repost quotes its original behind "RT @handle: " and is cut off too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsearch.operators.ingest import accepted

ELLIPSIS = "…"


def captured_full_texts(screened: DataFrame) -> DataFrame:
    """Distinct (id, full): the full texts of captured posts and of those inside reposts."""
    def text_at(path: str) -> Column:
        is_string = F.to_json(F.variant_get("parsed", path, "variant")).startswith('"')
        return F.when(is_string, F.try_variant_get("parsed", path, "string"))

    parsed = accepted(screened).select(F.col("post.tweet_id").alias("outer"), F.col("original.tweet_id").alias("inner"),
                                       F.try_parse_json("value").alias("parsed"))
    held = F.array(F.struct(F.col("outer").alias("id"), text_at("$.extended_tweet.full_text").alias("full")),
                   F.struct(F.col("inner").alias("id"), text_at("$.retweeted_status.extended_tweet.full_text").alias("full")))
    return parsed.select(F.inline(held)).where("id is not null and full is not null").distinct()


def with_full_texts(posts: DataFrame, full_texts: DataFrame) -> DataFrame:
    """``posts`` with every cut text replaced by the longest text that continues it.

    A text may be continued by a full text of its own post or, after its first ": ", by
    any full or stored text of the post that it repeats; of equally long ones the greatest
    counts. Other rows and columns stay as they are. Equal texts are looked up once, so
    an original with millions of reposts costs a few comparisons.
    """
    cut = posts.where(F.col("text").endswith(ELLIPSIS))
    stored = posts.select(F.col("tweet_id").alias("id"), F.col("text").alias("full")).dropna()
    head = F.substring_index("text", ": ", 1)

    def longest(key: str, texts: DataFrame, found: Column, name: str) -> DataFrame:
        pairs = (cut.where(F.col(key).isNotNull()).select(key, "text").distinct()
                 .join(texts, F.col(key) == F.col("id")).select(key, "text", found.alias("found")))
        stem = F.col("text").substr(F.lit(1), F.char_length("text") - 1)
        size = F.char_length("found")
        return (pairs.where(F.col("found").startswith(stem) & (size > F.char_length("text")))
                .groupBy(key, "text").agg(F.max(F.struct(size.alias("size"), "found")).alias(name)))

    own = longest("tweet_id", full_texts, F.col("full"), "_own")
    # Without ": " the text has no such continuation, and the result is null.
    quoted = longest("retweet_id", full_texts.union(stored).distinct(),
                     F.when(F.col("text").contains(": "), F.concat(head, F.lit(": "), "full")), "_quoted")
    best = F.greatest("_own", "_quoted")["found"]
    return (posts.join(own, ["tweet_id", "text"], "left").join(quoted, ["retweet_id", "text"], "left")
            .select(*[F.coalesce(best, "text").alias("text") if name == "text" else F.col(name) for name in posts.columns]))
