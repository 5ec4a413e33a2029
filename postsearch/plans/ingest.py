"""The ingest job: capture lines in, post table, profile snapshot and
quarantine out.

One parse of the lines feeds every output.  With ``on_error="fail"`` all
lines are validated before anything is written; with ``"quarantine"`` the
rejected lines are appended to the quarantine table with their reason and the
rest is ingested.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsearch.operators import ingest
from postsearch.operators.profiles import upsert_profiles, upsert_profiles_by_event
from postsearch.schemas import USER, USER_COLUMNS, VERSIONED_USER
from postsearch.session import prepare_session
from postsearch.sources.sinks import append_table, latest_snapshot, write_snapshot


class RejectedLines(ValueError):
    """Raised by a fail-fast ingest when some lines are rejected."""


@dataclass(frozen=True)
class IngestResult:
    posts: int
    rejected: int
    profiles: int
    snapshot: str


def ingest_lines(lines: DataFrame, posts_table: str, profiles_root: str,
                 quarantine_table: str, on_error: str = "quarantine",
                 dedupe: bool = False, include_embedded: bool = False,
                 version: str = "arrival", stored_posts: DataFrame | None = None,
                 initial_profiles: DataFrame | None = None) -> IngestResult:
    """Ingest capture lines into the stored tables.

    ``dedupe``: append each post id once (latest arrival) and never an id the
    post table holds.  ``include_embedded``: also store embedded originals and
    authors that neither the batch nor the stored tables hold.  ``version``:
    "arrival" (last line wins) or "event" (newest post wins) for profiles.
    ``stored_posts`` defaults to the post table; ``initial_profiles`` seeds the
    profile table when it has no snapshot yet.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError(f"unknown on_error {on_error!r}")
    spark = lines.sparkSession
    prepare_session(spark)
    screened = ingest.screen_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejects = ingest.rejected_lines(screened)
        n_rejected = rejects.count()
        if on_error == "fail" and n_rejected:
            raise RejectedLines(f"{n_rejected} lines rejected; nothing was written")

        if stored_posts is None and (dedupe or include_embedded):
            stored_posts = _read_or_empty(spark, posts_table)
        if include_embedded:
            new_posts = ingest.posts_with_embedded(screened, stored_posts, dedupe)
        elif dedupe:
            new_posts = ingest.new_posts_only(screened, stored_posts)
        else:
            new_posts = ingest.posts(screened)

        # Snapshots name the post that each profile came from, so that a later
        # batch with an older profile can be told.
        current = latest_snapshot(spark, profiles_root, VERSIONED_USER)
        if current is None:
            current = initial_profiles if initial_profiles is not None else \
                spark.createDataFrame([], USER)
        for field in VERSIONED_USER.fields[len(USER.fields):]:
            if field.name not in current.columns:
                current = current.withColumn(field.name, F.lit(None).cast(field.dataType))
        incoming = ingest.latest_profiles(screened, version, keep_version=True)
        upsert = upsert_profiles_by_event if version == "event" else upsert_profiles
        snapshot = upsert(current, incoming)
        if include_embedded:
            extra = ingest.embedded_authors(screened)
            have = snapshot.select(F.col("user_id").alias("_k"))
            extra = extra.join(have, extra["user_id"].eqNullSafe(have["_k"]), "left_anti")
            snapshot = snapshot.unionByName(extra.select(*USER_COLUMNS), allowMissingColumns=True)

        # Everything below is derived from the persisted parse; the profile
        # snapshot is written before the posts so that a failure in between
        # leaves no posts without their authors' profiles.
        name = write_snapshot(snapshot, profiles_root)
        n_posts = new_posts.count()
        append_table(new_posts, posts_table)
        if n_rejected:
            append_table(rejects, quarantine_table)
        n_profiles = latest_snapshot(spark, profiles_root).count()
        return IngestResult(n_posts, n_rejected, n_profiles, name)
    finally:
        screened.unpersist()


def _read_or_empty(spark, path: str) -> DataFrame:
    from postsearch.schemas import TWEET
    from postsearch.sources.sinks import _fs
    fs, p = _fs(spark, path)
    if fs.exists(p):
        return spark.read.schema(TWEET).parquet(path)
    return spark.createDataFrame([], TWEET)
