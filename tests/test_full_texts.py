"""Completing cut texts, against plain Python on made-up posts."""
from collections import Counter

from capture_lines import capture, line
from postsearch.operators.full_texts import captured_full_texts, with_full_texts
from postsearch.operators.ingest import screen_lines


def extended(text):
    return {"extended_tweet": {"full_text": text}}


def test_cut_texts(spark):
    lines = [line(1, **extended("hello wide world")), line(1, **extended("hello wide w")), line(2, **extended(5)),
             line(9, inner=line(3, **extended("the original 😀 text in full"))), line(8, inner=line(4, lang=5, **extended("rejected x"))),
             line(None, **extended("hello nobody")), line(5, extended_tweet=7), line("6", **extended("bad id here")),
             line(7, **extended("same length b")), line(7, **extended("same length a")), "{", ""]
    full = captured_full_texts(screen_lines(capture(spark, {"f": list(enumerate(lines))})))
    known = [(1, "hello wide world"), (1, "hello wide w"), (3, "the original 😀 text in full"), (7, "same length b"), (7, "same length a")]
    assert sorted(map(tuple, full.collect())) == sorted(known)

    posts = [(1, None, "hello w…"), (1, None, "hello w…"), (1, None, "Hello w…"), (1, None, "hello wide world…"), (1, None, "hello w"),
             (20, 3, "RT @a: the orig…"), (21, 3, "RT @a: the orig…"), (22, 3, "RT @a the orig…"), (23, 30, "RT @b: sto…"),
             (24, 3, "see: this: the…"), (30, None, "stored: text"), (30, None, "stored: texts"), (7, None, "same…"), (None, None, "hello…"),
             (25, None, "RT @b: sto…"), (1, 30, "x: stored…"), (26, 30, "…"), (1, None, "…"), (27, 3, "a: …"), (28, 1, None), (6, None, "bad…")]
    stored = [(i, text) for i, _, text in posts if i is not None and text is not None]

    def expected(tweet_id, retweet_id, text):
        if text is None or not text.endswith("…"):
            return text
        found = [other for i, other in known if i == tweet_id]
        if ": " in text:
            found += [text[:text.index(": ") + 2] + other for i, other in known + stored if i == retweet_id]
        fitting = [other for other in found if other.startswith(text[:-1]) and len(other) > len(text)]
        return max(fitting, key=lambda other: (len(other), other), default=text)

    table = spark.createDataFrame(posts, "tweet_id long, retweet_id long, text string")
    result = Counter(map(tuple, with_full_texts(table, full).collect()))
    assert result == Counter((i, j, expected(i, j, text)) for i, j, text in posts)
    assert result[(21, 3, "RT @a: the original 😀 text in full")] == 1 and result[(23, 30, "RT @b: stored: texts")] == 1
