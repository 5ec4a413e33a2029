"""Made-up capture lines for tests."""

from __future__ import annotations

import datetime as dt
import json

from postsearch.schemas import FEED_LINE

START = dt.datetime(2022, 9, 3, 9)


def date(seconds: int) -> str:
    return (START + dt.timedelta(seconds=seconds)).strftime("%a %b %d %H:%M:%S +0000 %Y")


def line(tweet_id, user_id=7, at=0, name="A", followers=1, inner=None, **fields) -> str:
    """A post object in the stream format, written ``at`` seconds after START."""
    user = {"id": user_id, "name": name, "screen_name": "s", "verified": False, "profile_image_url_https": "u",
            "followers_count": followers, "friends_count": 1, "listed_count": 1, "favourites_count": 1,
            "statuses_count": 1, "created_at": "Sat Apr 25 12:21:41 +0000 2015", "geo_enabled": False}
    post = {"id": tweet_id, "user": user, "created_at": date(at), "text": f"post {tweet_id}", "source": "web",
            "quote_count": 0, "reply_count": 0, "retweet_count": 0, "favorite_count": 0, "filter_level": "low",
            "lang": "en", **fields}
    if inner is not None:
        post["retweeted_status"] = json.loads(inner)
    return json.dumps(post)


def deletion(tweet_id) -> str:
    return json.dumps({"delete": {"status": {"id": tweet_id, "id_str": str(tweet_id)}}})


def capture(spark, files):
    """Lines of several files: ``files`` maps a name to (second of arrival, line) pairs."""
    rows = [(name, number, START + dt.timedelta(seconds=at), value)
            for name, held in files.items() for number, (at, value) in enumerate(held, 1)]
    return spark.createDataFrame(rows, FEED_LINE)
