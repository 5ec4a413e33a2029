import math

import pytest
from pyspark.sql import functions as F

from postsearch import jobs
from postsearch.operators import approx, ingest
from postsearch.operators.entities import post_tags
from postsearch.operators.search import filter_hashtag
from postsearch.plans import layout
from postsearch.plans.search import SearchQuery, rank_hits
from postsearch.sources import tables


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.01"


def test_distinct_estimates_within_five_percent(spark, base):
    tweets = tables.read_tweets(spark, base)
    est = {r["tag"]: r["est_authors"] for r in approx.approx_distinct_authors_per_hashtag(tweets).collect()}
    exact = {r["tag"]: r["n"] for r in post_tags(tweets, extra=("user_id",))
             .groupBy("tag").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[t] - exact[t]) <= 0.05 * exact[t] for t in exact)
    est = {r["retweet_id"]: r["est_reposters"]
           for r in approx.approx_distinct_retweeters(tweets).collect()}
    exact = {r["retweet_id"]: r["n"] for r in tweets.filter("retweet_id IS NOT NULL")
             .groupBy("retweet_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantile_positions_within_bound(spark, base):
    tweets = tables.read_tweets(spark, base)
    got = {r["lang"]: r for r in approx.approx_engagement_quantiles(tweets).collect()}
    groups = {}
    for r in tweets.filter("retweet_id IS NULL AND retweet_count IS NOT NULL").collect():
        groups.setdefault(r["lang"], []).append(r["retweet_count"])
    for lang, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[lang]["posts"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == got[lang][col]]
            assert min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_layout_prunes_days_and_matches_table(spark, base, tmp_path):
    tweets, users = tables.read_tweets(spark, base), tables.read_users(spark, base)
    paths = layout.write_search_tables(tweets, users, str(tmp_path / "layout"))
    posts = layout.read_posts_layout(spark, paths["posts"])
    assert posts.count() == tweets.count()
    day = posts.filter(layout.day_filter("2022-09-10")).drop("day")
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    q = SearchQuery(keyword="the", start="2022-09-10 00:00:00", end="2022-09-10 23:59:59")
    a = rank_hits(day, users, q).collect()
    b = rank_hits(tweets, users, q).collect()
    assert sorted(map(str, a)) == sorted(map(str, b))
    from_bounds = rank_hits(posts, users, q)
    scan = next(line for line in from_bounds._jdf.queryExecution().executedPlan().toString().splitlines()
                if "PartitionFilters: [isnotnull(day" in line)
    assert "(day#" in scan and sorted(map(str, from_bounds.collect())) == sorted(map(str, b))
    tag = tweets.selectExpr("explode(regexp_extract_all(text, '#([a-zA-Z]+)( |$)', 1)) t").groupBy("t").count().orderBy(
        "count", "t").first()["t"]
    tagged = layout.posts_with_tag(posts, spark.read.parquet(paths["tag_days"]), "#" + tag)
    assert "dynamicpruning" in tagged._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, tagged.drop("day").collect())) == sorted(map(str, filter_hashtag(tweets, tag).collect()))
    names = [r["name"] for r in spark.read.parquet(paths["profiles"]).collect()]
    assert names == sorted(names, key=lambda n: (n is not None, n))


def test_search_job_rows_are_ranked_one_to_k(spark, base):
    ranks = [r["rank"] for r in jobs.search_job(spark, base).collect()]
    assert ranks == list(range(1, len(ranks) + 1)) and len(ranks) == 100


def test_event_order_ingest_stores_its_profiles(spark, base):
    found = jobs.ingest_feed_event_order_job(spark, base).collect()
    expected = ingest.latest_profiles(ingest.screen_lines(tables.read_feed_lines(spark, base)), "event").collect()
    assert sorted(map(str, found)) == sorted(map(str, expected))


def test_invalid_requests_are_reported(spark, base, tmp_path):
    jobs.search_batch_job(spark, base, invalid_to=str(tmp_path / "invalid"))
    found = {r[0]: r[1] for r in spark.read.parquet(str(tmp_path / "invalid")).collect()}
    checked = jobs.validate_search_requests_job(spark, base).where("not valid").collect()
    assert found and found == {r["request_id"]: r["reason"] for r in checked}


def test_refreshed_results_name_earlier_ranks(spark, base):
    found = jobs.refresh_saved_results_job(spark, base, limit=5).collect()
    before = {}
    for r in jobs.search_batch_job(spark, base, limit=5).collect():
        before.setdefault((r["request_id"], r["tweet_id"]), []).append(r["rank"])
    assert {r["rank"] for r in found} == {1, 2, 3, 4, 5}
    for r in found:
        assert r["previous_rank"] == min(before.get((r["request_id"], r["tweet_id"]), [None]))
    assert any(r["previous_rank"] is None for r in found) and any(r["previous_rank"] for r in found)
