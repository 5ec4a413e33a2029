import datetime as dt
import json

from postsearch.operators import ingest

# Every line below is made up for the test.
USER = {"id": 7, "name": "Ann", "screen_name": "ann", "location": "Here",
        "description": "hi", "verified": False,
        "profile_image_url_https": "https://img.example/a.png", "followers_count": 5,
        "friends_count": 1, "listed_count": 0, "favourites_count": 2,
        "statuses_count": 9, "created_at": "Sat Apr 25 12:21:41 +0000 2015",
        "geo_enabled": True}


def post(**over):
    p = {"id": 100, "user": dict(USER), "created_at": "Sat Sep 03 08:15:02 +0000 2022",
         "text": "hello #Tag", "source": "web", "quote_count": 0, "reply_count": 1,
         "retweet_count": 2, "favorite_count": 3, "filter_level": "low", "lang": "en",
         "unknown_field": {"x": [1, 2]}}
    p.update(over)
    return p


def lines_df(spark, values):
    rows = [("f1", i + 1, dt.datetime(2022, 9, 3, 0, 0, i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, arrived_at timestamp, "
                                       "value string")


def reasons(spark, values, **kw):
    sc = ingest.screen_lines(lines_df(spark, values), **kw)
    return {r["line_no"]: ("blank" if r["blank"] else r["reason"])
            for r in sc.select("line_no", "blank", "reason").collect()}


def test_rejection_reasons(spark):
    no_lang = post()
    del no_lang["lang"]
    user_no_name = post(user={k: v for k, v in USER.items() if k != "name"})
    values = [
        json.dumps(post()),
        "",
        " \t\r",
        '{"id":',
        "[1, 2]",
        json.dumps(post()) + " trailing",
        '{"limit": {"track": 5}}',
        json.dumps(no_lang),
        json.dumps(user_no_name),
        json.dumps(post(user=None)),
        json.dumps(post(id="100")),
        json.dumps(post(user=dict(USER, verified="false"))),
        json.dumps(post(created_at="Sat Sep 31 08:15:02 +0000 2022")),
        json.dumps(post(created_at=None)),
        json.dumps(post(user=dict(USER, created_at="2015-04-25"))),
        json.dumps(post(quote_count=None, text=None)),
    ]
    got = reasons(spark, values)
    assert got == {1: None, 2: "blank", 3: "blank", 4: "malformed", 5: "malformed",
                   6: "malformed", 7: "missing_key", 8: "missing_key", 9: "missing_key",
                   10: "missing_key", 11: "bad_type", 12: "bad_type", 13: "bad_date",
                   14: "bad_date", 15: "bad_date", 16: None}


def test_post_projection_and_retweet_link(spark):
    original = post(id=1250000000000000001, text="orig")
    embedded_no_user = post(id=5, text="no user")
    del embedded_no_user["user"]
    values = [
        json.dumps(post(id=1250000000000000002, text="null",
                        created_at="Sat Apr 25 12:21:41 +0530 2020",
                        retweeted_status=original)),
        json.dumps(post(id=3, retweeted_status=embedded_no_user)),
    ]
    rows = {r["tweet_id"]: r for r in ingest.posts(
        ingest.screen_lines(lines_df(spark, values))).collect()}
    first = rows[1250000000000000002]
    assert first["text"] == "null"
    assert first["created_at"] == dt.datetime(2020, 4, 25, 6, 51, 41)
    assert first["retweet_id"] == 1250000000000000001
    assert rows[3]["retweet_id"] is None


def test_location_absent_versus_null(spark):
    absent = dict(USER)
    del absent["location"]
    values = [json.dumps(post(id=1, user=absent)),
              json.dumps(post(id=2, user=dict(USER, id=8, location=None)))]
    prof = {r["user_id"]: r for r in ingest.latest_profiles(
        ingest.screen_lines(lines_df(spark, values))).collect()}
    assert prof[7]["location"] == ""
    assert prof[8]["location"] is None


def test_literal_normalisation(spark):
    raw = json.dumps(post(text="null", user=dict(USER, verified="false",
                                                 description='say "null" ok')))
    assert reasons(spark, [raw]) == {1: "bad_type"}
    assert reasons(spark, [raw], normalize_literals=True) == {1: None}
    sc = ingest.screen_lines(lines_df(spark, [raw]), normalize_literals=True)
    row = ingest.accepted(sc).select("post.text", "author.verified", "author.description").first()
    assert row["text"] is None and row["verified"] is False
    assert row["description"] == 'say "null" ok'


def test_latest_profile_arrival_versus_event(spark):
    old_late = post(id=10, created_at="Sat Sep 03 08:00:00 +0000 2022",
                    user=dict(USER, name="Old"))
    new_early = post(id=11, created_at="Sat Sep 03 09:00:00 +0000 2022",
                     user=dict(USER, name="New"))
    sc = ingest.screen_lines(lines_df(spark, [json.dumps(new_early), json.dumps(old_late)]))
    assert ingest.latest_profiles(sc, "arrival").first()["name"] == "Old"
    assert ingest.latest_profiles(sc, "event").first()["name"] == "New"


def test_repeated_line_gives_two_posts_one_profile(spark):
    line = json.dumps(post())
    sc = ingest.screen_lines(lines_df(spark, [line, line]))
    assert ingest.posts(sc).count() == 2
    assert ingest.latest_profiles(sc).count() == 1


def test_profile_history_counts_snapshots(spark):
    # Made-up lines: the same profile twice, then with a new follower count.
    a = post(id=1, user=dict(USER, followers_count=5))
    b = post(id=2, user=dict(USER, followers_count=5))
    c = post(id=3, user=dict(USER, followers_count=6))
    sc = ingest.screen_lines(lines_df(spark, [json.dumps(a), json.dumps(b), json.dumps(c)]))
    got = sorted((r["followers_count"], r["lines"], r["first_seen"].second, r["last_seen"].second)
                 for r in ingest.profile_history(sc).collect())
    assert got == [(5, 2, 0, 1), (6, 1, 2, 2)]


def test_literal_normalisation_at_any_depth(spark):
    # Made-up post with literal strings nested in objects and arrays.
    raw = json.dumps(post(entities={"flags": ["true", "x", "null"], "deep": {"k": "false"}},
                          user=dict(USER, geo_enabled="true"), lang="null"))
    sc = ingest.screen_lines(lines_df(spark, [raw]), normalize_literals=True)
    row = ingest.accepted(sc).select("post.lang", "author.geo_enabled").first()
    assert row["lang"] is None and row["geo_enabled"] is True
    from postsearch.functions.json_checks import normalize_json_literals
    from pyspark.sql import functions as F
    out = spark.createDataFrame([(raw,)], "v string").select(
        normalize_json_literals(F.col("v")).alias("v")).first()["v"]
    obj = json.loads(out)
    assert obj["entities"] == {"flags": [True, "x", None], "deep": {"k": False}}
    assert set(obj) == set(json.loads(raw))


def test_repeated_key_takes_last_value(spark):
    from postsearch.session import prepare_session
    prepare_session(spark)
    # Made-up line whose "text" key appears twice.
    raw = json.dumps(post(text="first"))[:-1] + ', "text": "second"}'
    sc = ingest.screen_lines(lines_df(spark, [raw]))
    assert ingest.posts(sc).first()["text"] == "second"
