"""Streaming ingest equals batch ingest across batches and a restart."""

import datetime as dt
import json
import re

from postsearch.operators import ingest, standing
from postsearch.schemas import FEED_LINE, SEARCH_REQUEST, USER, USER_COLUMNS


def make_lines():
    # Made-up capture lines: repeats, a late older snapshot and a bad line.
    def post(pid, uid, minute, name, rt=0, text="hi #Tag"):
        return json.dumps({
            "id": pid, "created_at": f"Sat Sep 03 08:{minute:02d}:00 +0000 2022", "text": text,
            "source": "web", "quote_count": 0, "reply_count": 0, "retweet_count": rt,
            "favorite_count": 0, "filter_level": "low", "lang": "en",
            "user": {"id": uid, "name": name, "screen_name": "s", "verified": False,
                     "profile_image_url_https": "u", "followers_count": 1,
                     "friends_count": 1, "listed_count": 1, "favourites_count": 1,
                     "statuses_count": 1, "created_at": "Sat Apr 25 12:21:41 +0000 2015",
                     "geo_enabled": False}})
    values = [post(1, 7, 10, "new", 5), post(2, 8, 11, "b"), "{bad", post(1, 7, 10, "new", 6),
              "", post(3, 7, 5, "old", 1, "x #tag #other"), post(2, 8, 11, "b")]
    base = dt.datetime(2022, 9, 3, 9)
    return [("cap1", i + 1, base + dt.timedelta(minutes=i), v) for i, v in enumerate(values)]


def run(spark, tmp_path, start):
    rows = make_lines()
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    for part in (rows[:3], rows[3:]):
        spark.createDataFrame(part, FEED_LINE).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(FEED_LINE).option("maxFilesPerTrigger", 1).parquet(landing)
        start(stream, str(tmp_path), checkpoint).awaitTermination()
    return spark.createDataFrame(rows, FEED_LINE)


def test_alerts_match_in_blocks(spark, monkeypatch):
    # Made-up posts and requests: wildcards, tags in any case, bounds that touch or exclude.
    monkeypatch.setattr(standing, "BLOCK", 4)
    start = dt.datetime(2022, 9, 1)
    texts = ["a cat #Pets", "cot", "100% cat", "ct", None, "", "a_b", "x\\y #pets #pets", "line\nca\nt"]
    posts = [(n, start + dt.timedelta(hours=n), texts[n % len(texts)]) for n in range(40)]
    asked = [(keyword, tag, low, high) for keyword in ("cat", "c_t", "c%t", "%", "", "_", "100%", "x\\y", "dog")
             for tag in (None, "#PETS", "other") for low, high in ((0, 39), (5, 20), (9, 9), (20, 5))]
    requests = [(n, start, keyword, tag, None, str(start + dt.timedelta(hours=low)), str(start + dt.timedelta(hours=high)),
                 "retweet_count", "Descending") for n, (keyword, tag, low, high) in enumerate(asked)]
    expected = set()
    for n, (keyword, tag, low, high) in enumerate(asked):
        like = re.compile("".join({"%": ".*", "_": "."}.get(c, re.escape(c)) for c in keyword), re.S)
        hits = [at for i, at, text in posts if low <= i <= high and text is not None and like.search(text)
                and (tag is None or tag.lower().strip("#") in re.findall(r"#(\w+)", text.lower()))]
        if hits:
            expected.add((n, len(hits), hits[0]))
    found = standing.count_matches(spark.createDataFrame(posts, "tweet_id long, created_at timestamp, text string"),
                                   spark.createDataFrame(requests, SEARCH_REQUEST))
    assert set(map(tuple, found.collect())) == expected
