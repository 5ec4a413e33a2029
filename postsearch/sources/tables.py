"""Readers for the stored Parquet tables, each with its declared schema."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from postsearch import schemas

_SCHEMAS = {
    "tweet": schemas.TWEET,
    "user_docs": schemas.USER,
    "feed_lines": schemas.FEED_LINE,
    "avatar_status": schemas.AVATAR_STATUS,
    "search_requests": schemas.SEARCH_REQUEST,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` below ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema (column pruning and
    predicate pushdown reach the Parquet scan)."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_tweets(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tweet")


def read_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "user_docs")


def read_feed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_lines")


def read_avatar_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "avatar_status")


def read_search_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "search_requests")


def read_user_documents(spark: SparkSession, path: str, fmt: str = "json",
                        options: dict | None = None) -> DataFrame:
    """Read an exported profile collection with the declared 14-field schema.

    ``fmt`` names any Spark source holding one document per profile (JSON
    lines by default); nothing is inferred, '' and NULL stay distinct.
    """
    return (spark.read.format(fmt).options(**(options or {}))
            .schema(schemas.USER).load(path).select(*schemas.USER_COLUMNS))


@contextmanager
def cache_tables(*frames: DataFrame) -> Iterator[list[DataFrame]]:
    """Cache tables for the searches inside a ``with`` block, then release them.

    Cached tables lose Parquet filter pushdown, so only cache when many
    different searches follow.
    """
    cached = [df.persist() for df in frames]
    try:
        yield cached
    finally:
        for df in cached:
            df.unpersist()
