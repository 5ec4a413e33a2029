"""Parsing of the two timestamp formats the engine meets.

Feed dates look like ``Sat Sep 03 08:15:02 +0000 2022``; search bounds are
typed as ``yyyy-MM-dd HH:mm:ss`` in UTC.  Both parsers return NULL for text of
another form or for a time that does not exist, and never raise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a feed date: weekday, month, two-digit day, time, signed offset, year.
FEED_DATE_SHAPE = (
    r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "
    r"(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
    r"[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}$"
)
# The weekday is checked by shape only; Spark's parser rejects pattern 'EEE',
# so parsing starts at the month.
FEED_DATE_FORMAT = "MMM dd HH:mm:ss Z yyyy"

REQUEST_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
REQUEST_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_feed_timestamp(s: Column) -> Column:
    """Feed date string to a UTC timestamp (to the second), or NULL."""
    return F.when(
        s.rlike(FEED_DATE_SHAPE),
        F.try_to_timestamp(F.substring(s, 5, 1000), F.lit(FEED_DATE_FORMAT)),
    )


def parse_request_time(s: Column) -> Column:
    """Typed search bound to a UTC timestamp, or NULL; no trimming."""
    return F.when(
        s.rlike(REQUEST_TIME_SHAPE),
        F.try_to_timestamp(s, F.lit(REQUEST_TIME_FORMAT)),
    )


def utc_timestamp(value) -> Column:
    """A literal bound given as a ``yyyy-MM-dd HH:mm:ss`` string or a datetime."""
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value), REQUEST_TIME_FORMAT)
    return F.lit(value)
