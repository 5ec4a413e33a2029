"""Relevance search, profiles over time, related tags and spread against plain Python."""
import datetime as dt
import math
import random
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from capture_lines import START, capture, line
from postsearch.operators import relevance
from postsearch.operators.entities import related_hashtags
from postsearch.operators.history import profiles_at_post_time
from postsearch.operators.ingest import screen_lines
from postsearch.operators.relevance import build_index, most_relevant
from postsearch.operators.spread import repost_spread

HOUR = 3600


def test_relevance(spark, tmp_path):
    texts = ["the cat sat", "The CAT, the cat!", "a dog", "cat", "", "...", "ΣΑΣ σας", "é́a no_underscore x9", None, "cat"]
    rows = [(i, text) for i, text in enumerate(texts)] + [(3, "cat"), (3, "a cat"), (None, "cat")]
    posts = spark.createDataFrame(rows, "tweet_id long, text string")
    keywords = ["cat", "CAT!", "the cat", "cat the cat", "dog underscore", "σασ", "", "%", "unknown", "cat"]
    build_index(posts, str(tmp_path / "index"))
    found = most_relevant(spark, str(tmp_path / "index"), posts, spark.createDataFrame([(k,) for k in keywords], "keyword string"), 3)

    def words(text):
        return re.findall(r"[^\W_]+(?:́\w*)?", "".join("σ" if c == "Σ" else c.lower() for c in text))

    docs = {(i, text): words(text) for i, text in rows if i is not None and text is not None}
    mean = sum(map(len, docs.values())) / len(docs)
    expected = []
    for keyword in set(keywords):
        scores = []
        for (i, text), held in docs.items():
            hits = set(words(keyword)) & set(held)
            n = {w: sum(w in other for other in docs.values()) for w in hits}
            if hits:
                scores.append((-round(sum(
                    math.log(1 + (len(docs) - n[w] + 0.5) / (n[w] + 0.5)) * 2.2 * held.count(w)
                    / (held.count(w) + 1.2 * (0.25 + 0.75 * len(held) / mean)) for w in hits), 6), i, text))
        expected += [(keyword, rank, i, text, -score) for rank, (score, i, text) in enumerate(sorted(scores)[:3], 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


@pytest.mark.parametrize("seed", range(2))
def test_profiles_at_post_time(spark, seed):
    rng = random.Random(seed)
    seen = [(rng.choice([1, 2, None]), rng.choice([0, 5, HOUR, 3 * HOUR, 3 * HOUR + 1, 70 * HOUR]), rng.choice([9, 10, None]), n)
            for n in range(40)]
    lines = capture(spark, {"f": [(n % 7, line(pid, user, at, name=f"n{n}" if n % 5 else None, followers=n))
                                  for user, at, pid, n in seen]})
    posts = [(n, rng.choice([1, 2, 3, None]), START + dt.timedelta(seconds=rng.choice(
        [-1, 0, 4, 5, 2 * HOUR, 3 * HOUR, 50 * HOUR, 80 * HOUR])), 4) for n in range(60)]
    posts.append(posts[0])
    found = profiles_at_post_time(spark.createDataFrame(
        posts, "tweet_id long, user_id long, created_at timestamp, retweet_count long"), screen_lines(lines))
    expected = Counter()
    for row in posts:
        mine = [((START + dt.timedelta(seconds=at), -1 if pid is None else pid, n % 7, n), n) for user, at, pid, n in seen
                if user is not None and user == row[1] and START + dt.timedelta(seconds=at) <= row[2]]
        (when, *_), n = max(mine, default=((None,), None))
        profile = (None,) * 4 if n is None else (when, f"n{n}" if n % 5 else None, "s", n)
        expected[(*row, *profile)] += 1
    assert Counter(map(tuple, found.collect())) == expected


def test_related_hashtags(spark):
    rng = random.Random(4)
    texts = [(i % 50, " ".join(f"#{t}" for t in ["Hot"] * (i % 3 > 0) + rng.sample("abcdeF", rng.randint(0, 4)))) for i in range(80)]
    tags = defaultdict(set)
    for i, text in texts:
        for tag in re.findall(r"#(\w+)", text.lower()):
            tags[tag].add(i)
    expected = []
    for tag, mine in tags.items():
        close = sorted((-len(mine & other) / len(mine | other), -len(mine & other), name)
                       for name, other in tags.items() if name != tag and mine & other)
        expected += [(tag, rank, name, -both, -value) for rank, (value, both, name) in enumerate(close[:2], 1)]
    found = related_hashtags(spark.createDataFrame(texts, "tweet_id long, text string"), limit=2, spread=3)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_repost_spread(spark):
    def at(seconds):
        return START + dt.timedelta(seconds=seconds)

    rows = [(1, 1, at(0), None), (1, 1, at(-5), None), (2, 1, at(0), None), (3, 1, at(0), 2),
            *[(10 + i, 20 + i % 3, at(i * 1000), 1) for i in range(9)], (10, 99, at(50), 1), (18, 20, at(9000), 1),
            (None, 21, at(99_999), 1), (40, 21, at(0), 77), (41, None, at(7), 2), (None, 5, at(0), None)]
    posts = spark.createDataFrame(rows, "tweet_id long, user_id long, created_at timestamp, retweet_id long")
    users = spark.createDataFrame([(20, 100), (21, None), (22, 5), (99, 1000)], "user_id long, followers_count long")
    found = {r[0]: tuple(r)[1:] for r in repost_spread(posts, users).collect()}
    assert found == {1: (at(-5), 9, at(4000), at(8000), 1105), 2: (at(0), 2, at(0), at(7), 0)}


def test_only_the_best_posts_leave_a_block(spark, tmp_path, monkeypatch):
    # Made-up scores of one block: 100 posts hold word 1, every tenth also word 2.
    postings = pd.DataFrame([(n, 1, 1.0) for n in range(100)] + [(n, 2, 0.5) for n in range(0, 100, 10)],
                            columns=["post", "word_id", "gain"])
    terms = pd.DataFrame([(7, 1), (8, 1), (8, 2), (9, 3)], columns=["search_id", "term"])
    best = relevance._best_of_block(2)(postings, terms)
    assert best.values.tolist() == [[7, 0, 1.0], [7, 1, 1.0], [8, 0, 1.5], [8, 10, 1.5]]

    posts = spark.createDataFrame([(n % 50, "cat " * (n % 7) + "dog") for n in range(200)], "tweet_id long, text string")
    keywords = spark.createDataFrame([("cat",), ("dog cat",)], "keyword string")
    build_index(posts, str(tmp_path / "index"))
    whole = most_relevant(spark, str(tmp_path / "index"), posts, keywords, 20).collect()
    monkeypatch.setattr(relevance, "BLOCK_BITS", 3)
    assert len(whole) == 40
    assert sorted(most_relevant(spark, str(tmp_path / "index"), posts, keywords, 20).collect()) == sorted(whole)
