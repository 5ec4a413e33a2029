import datetime as dt
import json
import os

import pytest

from postsearch.plans.ingest import RejectedLines, ingest_lines
from postsearch.schemas import FEED_LINE, TWEET


def line(pid, uid, name="A", rt=None):
    # Made-up post objects for the test.
    user = {"id": uid, "name": name, "screen_name": "s", "verified": False,
            "profile_image_url_https": "u", "followers_count": 1, "friends_count": 1,
            "listed_count": 1, "favourites_count": 1, "statuses_count": 1,
            "created_at": "Sat Apr 25 12:21:41 +0000 2015", "geo_enabled": False}
    obj = {"id": pid, "user": user, "created_at": "Sat Sep 03 08:15:02 +0000 2022",
           "text": f"post {pid}", "source": "web", "quote_count": 0, "reply_count": 0,
           "retweet_count": 0, "favorite_count": 0, "filter_level": "low", "lang": "en"}
    if rt is not None:
        obj["retweeted_status"] = rt
    return json.dumps(obj)


def frame(spark, values):
    t0 = dt.datetime(2022, 9, 3, 9)
    return spark.createDataFrame(
        [("f", i + 1, t0 + dt.timedelta(seconds=i), v) for i, v in enumerate(values)], FEED_LINE)


def paths(tmp_path):
    return str(tmp_path / "posts"), str(tmp_path / "profiles"), str(tmp_path / "quarantine")


def test_fail_mode_writes_nothing(spark, tmp_path):
    lines = frame(spark, [line(1, 7), "{broken"])
    posts, profiles, quarantine = paths(tmp_path)
    with pytest.raises(RejectedLines):
        ingest_lines(lines, posts, profiles, quarantine, on_error="fail")
    assert not any(os.path.exists(p) for p in (posts, profiles, quarantine))


def test_dedupe_appends_each_id_once_and_is_stable(spark, tmp_path):
    lines = frame(spark, [line(1, 7), line(2, 8), line(1, 7)])
    posts, profiles, quarantine = paths(tmp_path)
    assert ingest_lines(lines, posts, profiles, quarantine, dedupe=True).posts == 2
    assert ingest_lines(lines, posts, profiles, quarantine, dedupe=True).posts == 0
    assert spark.read.parquet(posts).count() == 2
