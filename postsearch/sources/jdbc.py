"""Parallel reads of the post table from a relational database.

Spark's JDBC source runs one query per partition.  The predicates below split
the id range into contiguous, non-overlapping ranges and add one partition
for NULL ids, so every row is read exactly once; ids stay 64-bit integers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postsearch.schemas import TWEET_COLUMNS


def range_predicates(column: str, lower: int, upper: int, partitions: int) -> list[str]:
    """WHERE clauses covering every value of ``column`` exactly once.

    The first range is open below and the last open above, so values outside
    [lower, upper] are still read; NULLs get their own clause.
    """
    if partitions < 1:
        raise ValueError("partitions must be at least 1")
    if upper < lower:
        lower, upper = upper, lower
    span = upper - lower + 1
    step = max(1, -(-span // partitions))
    cuts = [lower + i * step for i in range(1, partitions) if lower + i * step <= upper]
    preds = []
    prev = None
    for c in cuts:
        preds.append(f"{column} < {c}" if prev is None else f"{column} >= {prev} AND {column} < {c}")
        prev = c
    preds.append(f"{column} IS NOT NULL" if prev is None else f"{column} >= {prev}")
    preds.append(f"{column} IS NULL")
    return preds


def read_tweets_jdbc(spark: SparkSession, url: str, table: str, properties: dict,
                     partitions: int, lower: int | None = None,
                     upper: int | None = None) -> DataFrame:
    """Read the whole post table in ``partitions`` id ranges plus NULL ids.

    Bounds default to the table's own MIN and MAX of ``tweet_id``, read with
    one small query pushed to the database.
    """
    if lower is None or upper is None:
        bounds = spark.read.jdbc(
            url, f"(SELECT MIN(tweet_id) AS lo, MAX(tweet_id) AS hi FROM {table}) b",
            properties=properties).first()
        lower = bounds["lo"] if lower is None else lower
        upper = bounds["hi"] if upper is None else upper
    if lower is None:
        preds = ["1 = 1"]
    else:
        preds = range_predicates("tweet_id", int(lower), int(upper), partitions)
    return spark.read.jdbc(url, table, predicates=preds, properties=properties).select(
        *TWEET_COLUMNS)
