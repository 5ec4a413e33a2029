"""Ready-to-run jobs: each reads the stored tables below ``base_dir`` and
returns the job's result as a DataFrame (nothing is collected).

``base_dir`` holds one Parquet table per name: ``tweet``, ``user_docs``,
``feed_lines``, ``avatar_status`` and ``search_requests``.  Parameters default
to the flagship search used by the reports; pass others as keyword arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsearch.functions.entities import hashtags, mentions
from postsearch.operators import approx, drilldown, entities, graph, history, ingest, metrics, profiles, relevance, spread
from postsearch.operators.requests import invalid_requests, validate_requests
from postsearch.operators.search import (
    filter_keyword, filter_time_range, filter_user_name, global_rank, sort_order, top_k)
from postsearch.plans import batch_search, layout, lookups, post_table, saved_results
from postsearch.plans.cards import result_cards, timeline_without_self
from postsearch.plans.ingest import ingest_lines
from postsearch.functions.timestamps import parse_feed_timestamp
from postsearch.plans.search import SearchQuery, matching_posts, rank_hits, search, visible_profiles
from postsearch.schemas import REQUEST_PARAMS, TWEET, TWEET_COLUMNS, USER, USER_COLUMNS, VERSIONED_USER
from postsearch.session import ensure_checkpoint_dir, new_work_dir, prepare_session
from postsearch.sources import tables
from postsearch.sources.sinks import append_table, latest_snapshot, write_snapshot
from postsearch.sources.store import open_store

# The flagship search: posts containing 'the' between 5 and 25 September 2022,
# most reposted first, top 100.
FLAGSHIP = SearchQuery(keyword="the", start="2022-09-05 00:00:00",
                       end="2022-09-25 00:00:00", sort_by="retweet_count",
                       ascending=False, limit=100)
DEFAULT_AVATAR = "default.png"


def _load(spark: SparkSession, base_dir: str, *names: str):
    prepare_session(spark)
    out = [tables.read_table(spark, base_dir, n) for n in names]
    return out[0] if len(out) == 1 else out


# ---------------------------------------------------------------- search

def search_job(spark: SparkSession, base_dir: str, query: SearchQuery = FLAGSHIP) -> DataFrame:
    """Top hits of one search with profile, reposts and author timeline."""
    tweets, users = _load(spark, base_dir, "tweet", "user_docs")
    return search(tweets, users, query)


def result_cards_job(spark: SparkSession, base_dir: str, query: SearchQuery = FLAGSHIP,
                     default_avatar: str = DEFAULT_AVATAR) -> DataFrame:
    """The first page (15 cards) of a search, display defaults filled in."""
    tweets, users, status = _load(spark, base_dir, "tweet", "user_docs", "avatar_status")
    return result_cards(tweets, users, status, query, default_avatar=default_avatar)


def drilldown_retweets_job(spark: SparkSession, base_dir: str,
                           query: SearchQuery = FLAGSHIP) -> DataFrame:
    """Every stored repost of each hit of a search, one per row, with its author."""
    tweets, users = _load(spark, base_dir, "tweet", "user_docs")
    hits = rank_hits(tweets, users, query)
    return drilldown.reposts_of(tweets, users, F.broadcast(hits.select("tweet_id")))


def drilldown_user_activity_job(spark: SparkSession, base_dir: str,
                                query: SearchQuery = FLAGSHIP, n: int = 20) -> DataFrame:
    """The ``n`` latest stored posts of each author of a search's hits."""
    tweets, users = _load(spark, base_dir, "tweet", "user_docs")
    hits = rank_hits(tweets, users, query)
    ids = F.broadcast(hits.filter(F.col("user_id").isNotNull()).select("user_id").distinct())
    return drilldown.user_activity(tweets, ids, n)


def author_timelines_job(spark: SparkSession, base_dir: str,
                         query: SearchQuery = FLAGSHIP) -> DataFrame:
    """Every matching author's distinct matching posts, before any top-k cut."""
    tweets = _load(spark, base_dir, "tweet")
    return drilldown.author_timelines(matching_posts(tweets, query))


def filter_keyword_job(spark: SparkSession, base_dir: str, keyword: str = "the") -> DataFrame:
    """Export every stored post containing a keyword (LIKE semantics), unranked."""
    tweets = _load(spark, base_dir, "tweet")
    return filter_keyword(tweets, keyword).select(*TWEET_COLUMNS)


def search_users_by_name_job(spark: SparkSession, base_dir: str, username: str = "ea",
                             limit: int = 100) -> DataFrame:
    """Profiles whose display name contains a string, largest audience first."""
    users = _load(spark, base_dir, "user_docs")
    found = filter_user_name(users, username)
    return top_k(found, [F.col("followers_count").desc_nulls_last(),
                         F.col("user_id").asc_nulls_first()], limit).select(
        "rank", "user_id", "name", "screen_name", "followers_count")


def search_by_user_job(spark: SparkSession, base_dir: str, username: str = "ea",
                       keyword: str = "", limit: int = 100) -> DataFrame:
    """Posts by authors whose name contains ``username``, by audience size."""
    tweets, users = _load(spark, base_dir, "tweet", "user_docs")
    q = SearchQuery(keyword=keyword, username=username, sort_by="followers_count",
                    author_mode="restrict", limit=limit)
    return rank_hits(tweets, users, q).select(
        "rank", "tweet_id", "user_id", "name", "followers_count", "created_at", "text"
    ).orderBy("rank")


def search_hashtag_job(spark: SparkSession, base_dir: str, limit: int = 100) -> DataFrame:
    """Posts carrying the most used hashtag (whole tag, any case), by repost counter.

    The tag is computed by Spark as a one-row frame and matched by an
    equi-join on the exploded tags of each row, so nothing goes through the
    driver.
    """
    tweets = _load(spark, base_dir, "tweet")
    tag = entities.most_used_hashtag(tweets)
    exploded = tweets.select(*TWEET_COLUMNS, F.explode(hashtags(F.col("text"))).alias("tag"))
    rows = exploded.join(F.broadcast(tag), "tag", "inner")
    ranked = top_k(rows, sort_order("retweet_count", False), limit)
    return ranked.select("rank", "tweet_id", "user_id", "created_at", "text",
                         "retweet_count", "tag").orderBy("rank")


def search_keyword_literal_job(spark: SparkSession, base_dir: str, keyword: str = "Update",
                               limit: int = 100) -> DataFrame:
    """Literal, case-insensitive keyword search ranked by repost counter."""
    tweets = _load(spark, base_dir, "tweet")
    q = SearchQuery(keyword=keyword, match="literal", case_sensitive=False, limit=limit)
    rows = matching_posts(tweets, q).select(*TWEET_COLUMNS)
    return top_k(rows, sort_order("retweet_count", False), limit).select(
        "rank", "tweet_id", "user_id", "created_at", "text", "retweet_count").orderBy("rank")


def search_mention_job(spark: SparkSession, base_dir: str, limit: int = 100) -> DataFrame:
    """Posts mentioning the handle of the most followed profile, newest first."""
    tweets, users = _load(spark, base_dir, "tweet", "user_docs")
    top = (users.filter(F.col("followers_count").isNotNull())
           .orderBy(F.col("followers_count").desc(), F.col("user_id").asc()).limit(1)
           .select(F.lower("screen_name").alias("handle")))
    exploded = tweets.select(*TWEET_COLUMNS, F.explode(mentions(F.col("text"))).alias("handle"))
    rows = exploded.join(F.broadcast(top), "handle", "left_semi").drop("handle")
    order = [F.col("created_at").desc(), F.col("tweet_id").desc()] + [
        F.col(c).asc_nulls_first() for c in TWEET_COLUMNS if c not in ("created_at", "tweet_id")]
    return top_k(rows, order, limit).select(
        "rank", "tweet_id", "user_id", "created_at", "text").orderBy("rank")


# ---------------------------------------------------------------- rollups

def agg_retweets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every reposted original, all its stored reposts, newest first."""
    tweets, users = _load(spark, base_dir, "tweet", "user_docs")
    return drilldown.retweet_rollup(tweets, users)


def retweet_preview_job(spark: SparkSession, base_dir: str, previews: int = 5) -> DataFrame:
    """For every reposted original, its newest reposts for a preview and the full count."""
    tweets, users = _load(spark, base_dir, "tweet", "user_docs")
    return drilldown.retweet_rollup(tweets, users, preview=previews).withColumnRenamed(
        "retweets", "preview")


def avatar_fallback_job(spark: SparkSession, base_dir: str,
                        default_avatar: str = DEFAULT_AVATAR) -> DataFrame:
    """Per profile, the avatar to show: its own when reachable, else a default."""
    users, status = _load(spark, base_dir, "user_docs", "avatar_status")
    return drilldown.avatar_choice(users, status, default_avatar).select(
        "user_id", "avatar", "reachable")


# ---------------------------------------------------------------- reports

def extract_entities_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return entities.extract_entities(_load(spark, base_dir, "tweet"))


def hashtag_daily_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return entities.hashtag_daily_counts(_load(spark, base_dir, "tweet"))


def top_mentions_job(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return entities.top_mentions(_load(spark, base_dir, "tweet"), n)


def top_users_by_followers_job(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return metrics.top_users_by_followers(_load(spark, base_dir, "user_docs"), n)


def top_users_by_tweets_job(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    tweets, users = _load(spark, base_dir, "tweet", "user_docs")
    return metrics.top_users_by_tweets(tweets, users, n)


def top_tweets_by_retweet_count_job(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return metrics.top_tweets_by_retweet_count(_load(spark, base_dir, "tweet"), n)


def top_tweets_by_stored_retweets_job(spark: SparkSession, base_dir: str,
                                      n: int = 10) -> DataFrame:
    return metrics.top_tweets_by_stored_retweets(_load(spark, base_dir, "tweet"), n)


def user_tweet_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    tweets, users = _load(spark, base_dir, "tweet", "user_docs")
    return metrics.user_tweet_counts(tweets, users)


def retweet_count_gap_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.retweet_count_gap(_load(spark, base_dir, "tweet"))


def dangling_retweets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.dangling_retweets(_load(spark, base_dir, "tweet"))


def tweets_without_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    tweets, users = _load(spark, base_dir, "tweet", "user_docs")
    return metrics.tweets_without_profile(tweets, users)


def duplicate_tweets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.duplicate_tweets(_load(spark, base_dir, "tweet"))


def retweet_user_pairs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.retweet_user_pairs(_load(spark, base_dir, "tweet"))


# ---------------------------------------------------------------- requests

def validate_search_requests_job(spark: SparkSession, base_dir: str) -> DataFrame:
    requests = _load(spark, base_dir, "search_requests")
    return validate_requests(requests).select(
        "request_id", "valid", "reason", "start_ts", "end_ts", "ascending")


def saved_result_hit_rate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often valid requests repeat an identical earlier request exactly.

    One aggregation: a parameter tuple is encoded as JSON with NULLs kept, so
    distinct encodings are distinct tuples, NULL equal to NULL.
    """
    requests = _load(spark, base_dir, "search_requests")
    checked = validate_requests(requests)
    params = F.to_json(F.struct(*REQUEST_PARAMS), {"ignoreNullFields": "false"})
    agg = checked.agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum(F.col("valid").cast("bigint")), F.lit(0)).alias("valid_requests"),
        F.count_distinct(F.when(F.col("valid"), params)).alias("distinct_searches"))
    hits = (F.col("valid_requests") - F.col("distinct_searches")).cast("bigint")
    return agg.select(
        F.col("requests").cast("bigint").alias("requests"),
        F.col("valid_requests").cast("bigint").alias("valid_requests"),
        F.col("distinct_searches").cast("bigint").alias("distinct_searches"),
        hits.alias("saved_hits"),
        F.when(F.col("valid_requests") > 0, hits / F.col("valid_requests"))
        .otherwise(F.lit(0.0)).cast("double").alias("hit_rate"))


# ---------------------------------------------------------------- ingest

def _screened(spark: SparkSession, base_dir: str, normalize_literals: bool = False):
    lines = _load(spark, base_dir, "feed_lines")
    return ingest.screen_lines(lines, normalize_literals=normalize_literals)


def screen_records_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Capture lines that ingest rejects, each with its reason."""
    return ingest.rejected_lines(_screened(spark, base_dir))


def _ingest(spark: SparkSession, base_dir: str, **options) -> str:
    """Ingest the capture lines into a new folder below the shared one and return
    its path.  ``tweet`` gets the new posts, ``profiles`` the next
    profile snapshot and ``quarantine`` the rejected lines; the stored tables
    are read but not copied."""
    posts, users = _load(spark, base_dir, "tweet", "user_docs")
    folder = new_work_dir(spark, "ingest")
    ingest_lines(_load(spark, base_dir, "feed_lines"), f"{folder}/tweet", f"{folder}/profiles",
                 f"{folder}/quarantine", stored_posts=posts, initial_profiles=users, **options)
    return folder


def _ingested(spark: SparkSession, base_dir: str, **options) -> DataFrame:
    """The posts that an ingest of the capture lines appends."""
    folder = _ingest(spark, base_dir, **options)
    return spark.read.schema(TWEET).parquet(f"{folder}/tweet").select(*TWEET_COLUMNS)


def ingest_feed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the capture lines and return the appended posts, one per accepted line."""
    return _ingested(spark, base_dir)


def normalize_literals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest after turning the strings null/true/false into JSON literals."""
    return ingest.posts(_screened(spark, base_dir, normalize_literals=True))


def link_retweets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.retweet_links(_screened(spark, base_dir))


def extract_embedded_originals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.embedded_originals(_screened(spark, base_dir))


def latest_user_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.latest_profiles(_screened(spark, base_dir), version="arrival")


def ingest_feed_event_order_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the capture lines and return the profiles they brought, newest post first.

    The stored snapshot keeps the time and id of the post that each profile came from.
    """
    profiles_root = f"{_ingest(spark, base_dir, version='event')}/profiles"
    return latest_snapshot(spark, profiles_root, VERSIONED_USER).where(
        "src_created_at is not null").select(*USER_COLUMNS)


def profile_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    users = _load(spark, base_dir, "user_docs")
    incoming = ingest.latest_profiles(_screened(spark, base_dir), version="arrival")
    return profiles.profile_changes(incoming, users)


def sink_upsert_users_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The next profile snapshot: stored profiles updated from the capture lines."""
    users = _load(spark, base_dir, "user_docs")
    incoming = ingest.latest_profiles(_screened(spark, base_dir), version="arrival")
    root = new_work_dir(spark, "profiles")
    write_snapshot(profiles.upsert_profiles(users, incoming), root)
    return latest_snapshot(spark, root).select(*USER_COLUMNS)


def sink_append_tweets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The post table after appending the ingested rows, without deduplication."""
    tweets = _load(spark, base_dir, "tweet")
    appended = new_work_dir(spark, "appended-posts")
    append_table(ingest.posts(_screened(spark, base_dir)), appended)
    return tweets.select(*TWEET_COLUMNS).unionByName(
        spark.read.schema(TWEET).parquet(appended).select(*TWEET_COLUMNS))


def ingest_feed_dedupe_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingested rows, one per post id (latest arrival), minus ids already stored."""
    return _ingested(spark, base_dir, dedupe=True)


def ingest_feed_with_embedded_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingested rows plus embedded originals held neither by the batch nor the table."""
    return _ingested(spark, base_dir, include_embedded=True)


def scan_tweet_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole post table, read in parallel splits with its declared types."""
    return _load(spark, base_dir, "tweet")


def scan_user_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole profile collection with the declared 14-field schema."""
    return _load(spark, base_dir, "user_docs")


# ---------------------------------------------------------------- approximate

def approx_top_hashtags_job(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    return approx.approx_top_hashtags(_load(spark, base_dir, "tweet"), n)


def approx_distinct_authors_per_hashtag_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_distinct_authors_per_hashtag(_load(spark, base_dir, "tweet"))


def approx_distinct_retweeters_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_distinct_retweeters(_load(spark, base_dir, "tweet"))


def approx_engagement_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_engagement_quantiles(_load(spark, base_dir, "tweet"))


# ---------------------------------------------------------------- graph

def user_influence_rank_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank of accounts where reposting passes influence to the author."""
    ensure_checkpoint_dir(spark)
    pairs = metrics.retweet_user_pairs(_load(spark, base_dir, "tweet"))
    return graph.influence_rank(pairs)


def user_retweet_components_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Communities of accounts connected by reposts, ignoring direction."""
    ensure_checkpoint_dir(spark)
    pairs = metrics.retweet_user_pairs(_load(spark, base_dir, "tweet"))
    return graph.connected_components(pairs)


# ---------------------------------------------------------------- batch search

def search_batch_job(spark: SparkSession, base_dir: str, limit: int = 100,
                     invalid_to: str | None = None) -> DataFrame:
    """Top hits of every valid submitted search request.

    Requests that cannot be run are written with their reason to ``invalid_to``, by
    default a new folder under the shared checkpoint folder.
    """
    tweets, users, requests = _load(spark, base_dir, "tweet", "user_docs", "search_requests")
    invalid_requests(requests).write.parquet(invalid_to or new_work_dir(spark, "invalid-requests"))
    return batch_search.search_batch(tweets, users, requests, limit)


def search_saved_result_job(spark: SparkSession, base_dir: str, store: str | None = None,
                            limit: int = 100) -> DataFrame:
    """Serve valid requests from saved results; report whose result each used.

    ``store`` is the saved-result table; by default a new one under the shared
    checkpoint folder.
    """
    tweets, users, requests = _load(spark, base_dir, "tweet", "user_docs", "search_requests")
    store = store or new_work_dir(spark, "saved-results")
    report, _ = saved_results.serve_requests(tweets, users, requests, store, limit=limit)
    return report


# ---------------------------------------------------------------- layout

def search_partitioned_job(spark: SparkSession, base_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Write the lookup layout and report rows per day read back from it."""
    tweets, users = _load(spark, base_dir, "tweet", "user_docs")
    out_dir = out_dir or new_work_dir(spark, "layout")
    paths = layout.write_search_tables(tweets, users, out_dir)
    return layout.posts_per_day(layout.read_posts_layout(spark, paths["posts"]))


# ---------------------------------------------------------------- operator views
# Each step of the flagship plan and of ingest, run alone over whole tables,
# so it can be inspected, tested and reused on its own.

def scan_json_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every capture line decoded: position, whether it holds a post, why not,
    and the post's id, author and UTC time when it does."""
    screened = _screened(spark, base_dir)
    ok = ~F.col("blank") & F.col("reason").isNull()
    return screened.select(
        "file_name", "line_no", "arrived_at", "blank", "reason", ok.alias("accepted"),
        F.when(ok, F.col("post.tweet_id")).alias("tweet_id"),
        F.when(ok, F.col("post.user_id")).alias("user_id"),
        F.when(ok, F.col("post.created_at")).alias("created_at"))


def project_users_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The author profile of every accepted capture line (14 fields)."""
    return ingest.accepted(_screened(spark, base_dir)).select("author.*")


def project_tweets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eleven post fields of every accepted capture line."""
    return ingest.posts(_screened(spark, base_dir)).drop("retweet_id")


def parse_feed_timestamps_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post and author dates of every line as typed and as UTC timestamps
    (NULL when the text is not a real date in the feed format)."""
    lines = _load(spark, base_dir, "feed_lines")
    v = F.try_parse_json("value")
    raw = lines.select("file_name", "line_no",
                       F.try_variant_get(v, "$.created_at", "string").alias("created_at_text"),
                       F.try_variant_get(v, "$.user.created_at", "string").alias("user_created_at_text"))
    return raw.select("*", parse_feed_timestamp(F.col("created_at_text")).alias("created_at"),
                      parse_feed_timestamp(F.col("user_created_at_text")).alias("user_created_at"))


def filter_user_name_job(spark: SparkSession, base_dir: str, username: str = "ea") -> DataFrame:
    """Every profile whose display name contains ``username`` (LIKE)."""
    return filter_user_name(_load(spark, base_dir, "user_docs"), username)


def filter_time_range_job(spark: SparkSession, base_dir: str,
                          query: SearchQuery = FLAGSHIP) -> DataFrame:
    """Every post inside the search's time bounds, both ends inclusive."""
    return filter_time_range(_load(spark, base_dir, "tweet"), query.start, query.end)


def join_match_authors_job(spark: SparkSession, base_dir: str,
                           query: SearchQuery = FLAGSHIP) -> DataFrame:
    """Every matching post with its author's profile (NULL without one)."""
    tweets, users = _load(spark, base_dir, "tweet", "user_docs")
    return matching_posts(tweets, query).join(visible_profiles(users, query).withColumnRenamed(
        "created_at", "user_created_at"), "user_id", "left")


def join_retweeter_names_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored repost with its author's name and handle."""
    tweets, users = _load(spark, base_dir, "tweet", "user_docs")
    reposts = tweets.filter(F.col("retweet_id").isNotNull()).select(
        "retweet_id", "tweet_id", "user_id", "created_at", "text")
    return drilldown.reposts_with_names(reposts, users)


def join_retweet_rollup_job(spark: SparkSession, base_dir: str,
                            query: SearchQuery = FLAGSHIP) -> DataFrame:
    """Every matching post with the rollup of its stored reposts (NULL when none)."""
    tweets, users = _load(spark, base_dir, "tweet", "user_docs")
    matches = matching_posts(tweets, query).select(*TWEET_COLUMNS)
    rollup = drilldown.retweet_rollup(tweets, users, originals=matches.select("tweet_id"))
    return matches.join(rollup.withColumnRenamed("retweet_id", "tweet_id"), "tweet_id", "left")


def join_same_author_job(spark: SparkSession, base_dir: str,
                         query: SearchQuery = FLAGSHIP) -> DataFrame:
    """Matching posts by the authors of the search's hits (the timeline input)."""
    tweets, users = _load(spark, base_dir, "tweet", "user_docs")
    hits = rank_hits(tweets, users, query)
    return matching_posts(tweets, query).join(
        F.broadcast(hits.select("user_id").distinct()), "user_id", "left_semi")


def distinct_timeline_job(spark: SparkSession, base_dir: str,
                          query: SearchQuery = FLAGSHIP) -> DataFrame:
    """Distinct timeline entries of all matches; tweet_id is not compared."""
    matches = matching_posts(_load(spark, base_dir, "tweet"), query)
    return matches.select("user_id", *drilldown.TIMELINE_FIELDS).distinct()


def join_author_timeline_job(spark: SparkSession, base_dir: str,
                             query: SearchQuery = FLAGSHIP) -> DataFrame:
    """The search's hits with their authors' timelines attached."""
    tweets, users = _load(spark, base_dir, "tweet", "user_docs")
    hits = rank_hits(tweets, users, query)
    timelines = drilldown.author_timelines(
        matching_posts(tweets, query), authors=F.broadcast(hits.select("user_id")))
    return hits.join(timelines, "user_id", "left").select(
        "rank", "tweet_id", "user_id", "entries", "timeline")


def top_k_results_job(spark: SparkSession, base_dir: str,
                      query: SearchQuery = FLAGSHIP) -> DataFrame:
    """The search's ranked hits with profile columns, before drill-downs."""
    tweets, users = _load(spark, base_dir, "tweet", "user_docs")
    return rank_hits(tweets, users, query)


def first_page_job(spark: SparkSession, base_dir: str, query: SearchQuery = FLAGSHIP,
                   page_size: int = 15) -> DataFrame:
    """Ranks 1..page_size of the full search result."""
    return search_job(spark, base_dir, query).filter(F.col("rank") <= page_size)


def timeline_without_self_job(spark: SparkSession, base_dir: str,
                              query: SearchQuery = FLAGSHIP) -> DataFrame:
    """Each hit's timeline minus its first entry with the hit's own text."""
    res = search_job(spark, base_dir, query)
    return res.select("rank", "tweet_id", timeline_without_self(
        F.coalesce("timeline", F.array().cast(res.schema["timeline"].dataType)),
        F.col("text")).alias("timeline"))


def card_flags_job(spark: SparkSession, base_dir: str, query: SearchQuery = FLAGSHIP) -> DataFrame:
    """Per hit: whether the author is verified and whether it has stored reposts."""
    res = search_job(spark, base_dir, query)
    return res.select("rank", "tweet_id",
                      F.coalesce("verified", F.lit(False)).alias("verified"),
                      F.coalesce(F.size("retweets") > 0, F.lit(False)).alias("has_retweets"))


def top_users_job(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Both top-user reports in one table: by followers and by stored posts."""
    tweets, users = _load(spark, base_dir, "tweet", "user_docs")
    a = metrics.top_users_by_followers(users, n).select(
        F.lit("followers").alias("by"), "rank", "user_id", "screen_name",
        F.col("followers_count").alias("value"))
    b = metrics.top_users_by_tweets(tweets, users, n).select(
        F.lit("posts").alias("by"), "rank", "user_id", "screen_name", F.col("posts").alias("value"))
    return a.unionByName(b)


def top_tweets_job(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Both top-post reports in one table: by captured counter and by stored reposts."""
    tweets = _load(spark, base_dir, "tweet")
    a = metrics.top_tweets_by_retweet_count(tweets, n).select(
        F.lit("retweet_count").alias("by"), "rank", "tweet_id", F.col("retweet_count").alias("value"))
    b = metrics.top_tweets_by_stored_retweets(tweets, n).select(
        F.lit("stored_retweets").alias("by"), "rank", "tweet_id",
        F.col("stored_retweets").alias("value"))
    return a.unionByName(b)


# ---------------------------------------------------------------- more reports

def profile_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct profile snapshots per account in the capture lines, with sightings."""
    return ingest.profile_history(_screened(spark, base_dir))


def hashtag_daily_top_posts_job(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Each day's most reposted posts carrying the most used hashtag."""
    tweets = _load(spark, base_dir, "tweet")
    return entities.daily_top_posts(tweets, entities.most_used_hashtag(tweets), n)


def sort_by_metric_job(spark: SparkSession, base_dir: str,
                       query: SearchQuery = FLAGSHIP) -> DataFrame:
    """Every match of the search with its rank under the search's order, no cut."""
    tweets, users = _load(spark, base_dir, "tweet", "user_docs")
    matches = matching_posts(tweets, query).select(*TWEET_COLUMNS)
    if query.sort_by not in TWEET_COLUMNS:
        key = visible_profiles(users, query).select("user_id", query.sort_by)
        matches = matches.join(key, "user_id", "left")
    return global_rank(matches, sort_order(query.sort_by, query.ascending))


# ---------------------------------------------------------------- table upkeep

def _new_store(spark: SparkSession, base_dir: str) -> str:
    """A new store below the shared folder that starts from the stored posts and
    profiles; their files are read where they are."""
    prepare_session(spark)
    root = new_work_dir(spark, "store")
    open_store(spark, root).commit({name: tables.table_path(base_dir, name) for name in ("tweet", "user_docs")})
    return root


def import_capture_files_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Import every capture file once and return the ledger: what each file brought."""
    root = _new_store(spark, base_dir)
    store = post_table.import_files(spark, root, _load(spark, base_dir, "feed_lines"))
    return store.read("ledger", post_table.LEDGER)


def purge_deleted_posts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The post table after removing what the delete notices in the capture lines name."""
    root = _new_store(spark, base_dir)
    return post_table.purge_deleted(spark, root, _load(spark, base_dir, "feed_lines")).read("tweet", TWEET)


def refresh_post_counters_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The post table with the counters of the latest capture of every post."""
    root = _new_store(spark, base_dir)
    return post_table.refresh_counters(spark, root, _load(spark, base_dir, "feed_lines")).read("tweet", TWEET)


def refresh_saved_results_job(spark: SparkSession, base_dir: str, limit: int = 100) -> DataFrame:
    """Import the capture files, run every saved search again and say where each hit
    ranked before."""
    root = _new_store(spark, base_dir)
    lines, requests = _load(spark, base_dir, "feed_lines", "search_requests")
    results = f"{root}/results"
    invalid_requests(requests).write.parquet(f"{root}/invalid_requests")

    def served(store):
        return saved_results.serve_requests(store.read("tweet", TWEET), store.read("user_docs", USER), requests,
                                            results, limit=limit)

    saved, before = served(open_store(spark, root))
    _, after = served(post_table.import_files(spark, root, lines))
    return saved_results.compare_results(saved, before, after)


def restore_cut_texts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The post table after importing the capture files and completing texts that were cut off."""
    root, lines = _new_store(spark, base_dir), _load(spark, base_dir, "feed_lines")
    post_table.import_files(spark, root, lines)
    return post_table.restore_texts(spark, root, lines).read("tweet", TWEET)


def refresh_search_tables_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Import the capture files, bring the lookup tables up to date and report every day
    that received posts."""
    root = _new_store(spark, base_dir)
    before = lookups.refresh_lookups(spark, root)
    post_table.import_files(spark, root, _load(spark, base_dir, "feed_lines"))
    return lookups.changed_days(before, lookups.refresh_lookups(spark, root))


# ---------------------------------------------------------------- analyses

def search_by_relevance_job(spark: SparkSession, base_dir: str, limit: int = 100) -> DataFrame:
    """The posts most relevant to the words of every keyword that was searched for."""
    tweets, requests = _load(spark, base_dir, "tweet", "search_requests")
    index = new_work_dir(spark, "relevance-index")
    relevance.build_index(tweets, index)
    return relevance.most_relevant(spark, index, tweets, requests, limit)


def profile_at_post_time_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored post with its author's profile as it stood when the post was written."""
    return history.profiles_at_post_time(_load(spark, base_dir, "tweet"), _screened(spark, base_dir))


def related_hashtags_job(spark: SparkSession, base_dir: str, limit: int = 10) -> DataFrame:
    """For every hashtag, the hashtags that share most posts with it."""
    return entities.related_hashtags(_load(spark, base_dir, "tweet"), limit)


def repost_spread_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many reposts every original drew, how fast they came and who could see them."""
    return spread.repost_spread(*_load(spark, base_dir, "tweet", "user_docs"))
