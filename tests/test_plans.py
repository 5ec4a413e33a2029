"""Physical plans: no Cartesian products or nested-loop joins, no row-at-a-time
Python, and filters pushed into the Parquet scan."""

import pytest

from postsearch import jobs

JOBS = ["search", "result_cards", "drilldown_retweets", "drilldown_user_activity",
        "author_timelines", "filter_keyword", "search_by_user", "search_hashtag",
        "search_keyword_literal", "search_mention", "search_users_by_name", "agg_retweets",
        "retweet_preview", "avatar_fallback", "extract_entities", "hashtag_daily_counts",
        "top_mentions", "top_users_by_followers", "top_users_by_tweets",
        "top_tweets_by_retweet_count", "top_tweets_by_stored_retweets", "user_tweet_counts",
        "retweet_count_gap", "dangling_retweets", "tweets_without_profile", "duplicate_tweets",
        "retweet_user_pairs", "validate_search_requests", "saved_result_hit_rate",
        "screen_records", "ingest_feed", "ingest_feed_dedupe", "ingest_feed_with_embedded",
        "latest_user_profile", "ingest_feed_event_order", "profile_changes",
        "sink_upsert_users", "approx_top_hashtags", "approx_distinct_authors_per_hashtag",
        "approx_engagement_quantiles", "search_batch"]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_cartesian_or_row_python(spark, data_dir, name):
    plan = plan_of(getattr(jobs, f"{name}_job")(spark, f"{data_dir}/sf0.01"))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, bad


def test_search_pushes_time_bounds_into_scan(spark, data_dir):
    plan = plan_of(jobs.search_job(spark, f"{data_dir}/sf0.01"))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan
