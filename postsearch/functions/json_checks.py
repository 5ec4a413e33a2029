"""Checks of raw JSON posts, using Spark's VARIANT type.

A post line is parsed once with ``try_parse_json``.  VARIANT keeps the JSON
type of every value and tells an absent key (SQL NULL) from a key holding JSON
null (a variant null), which ``from_json`` cannot do.  All checks below are
built-in expressions evaluated inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsearch.functions.timestamps import parse_feed_timestamp

# Required keys of a post object and the JSON kind each value must have
# (a JSON null is always allowed here; dates are checked separately).
POST_REQUIRED = [
    ("id", "int"), ("user", "object"), ("created_at", "date"), ("text", "string"),
    ("source", "string"), ("quote_count", "int"), ("reply_count", "int"),
    ("retweet_count", "int"), ("favorite_count", "int"),
    ("filter_level", "string"), ("lang", "string"),
]
# Required keys of the nested user object.
USER_REQUIRED = [
    ("id", "int"), ("name", "string"), ("screen_name", "string"),
    ("verified", "bool"), ("profile_image_url_https", "string"),
    ("followers_count", "int"), ("friends_count", "int"),
    ("listed_count", "int"), ("favourites_count", "int"),
    ("statuses_count", "int"), ("created_at", "date"), ("geo_enabled", "bool"),
]
# How the JSON text of a value of each expected kind looks.  Testing the
# serialised value is several times cheaper than schema_of_variant.
_INTEGER_JSON = r"^-?[0-9]+$"

# A JSON string value (never a key) that reads exactly null, true or false.
LITERAL_STRING_VALUE = r'(?<!\\)"(null|true|false)"(?=\s*[,}\]])'

REASONS = ("malformed", "missing_key", "bad_type", "bad_date")


def normalize_json_literals(raw: Column) -> Column:
    """Turn string values "null", "true", "false" into JSON literals, at any depth.

    Keys are untouched: a key is followed by ':' while a value is followed by
    ',', '}' or ']'.  The look-behind skips escaped quotes inside other strings.
    """
    return F.regexp_replace(raw, LITERAL_STRING_VALUE, "$1")


def field(v: Column, path: str) -> Column:
    """The variant at ``path`` (SQL NULL when a key on the way is absent)."""
    return F.variant_get(v, path, "variant")


def _wrong_kind(v: Column, path: str, kind: str) -> Column:
    """True when the value at ``path`` is neither JSON null nor of ``kind``."""
    js = F.to_json(field(v, path))
    if kind == "int":
        # Stored as 64-bit integers, so a longer number is no valid value.
        ok = js.rlike(_INTEGER_JSON) & js.try_cast("bigint").isNotNull()
    elif kind == "bool":
        ok = js.isin("true", "false")
    else:
        ok = js.startswith('"')
    return (js != F.lit("null")) & ~ok


def _present(v: Column, path: str) -> Column:
    return field(v, path).isNotNull()


def _is_json_null(v: Column, path: str) -> Column:
    return F.coalesce(F.is_variant_null(field(v, path)), F.lit(False))


def _any(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | F.coalesce(c, F.lit(False))
    return out


def _required(prefix: str):
    post = [(f"{prefix}.{k}", kind) for k, kind in POST_REQUIRED]
    user = [(f"{prefix}.user.{k}", kind) for k, kind in USER_REQUIRED]
    return post, user


def post_problem(v: Column, prefix: str = "$") -> Column:
    """First rule a post object at ``prefix`` breaks, or NULL when it is accepted.

    Returns 'missing_key', 'bad_type' or 'bad_date'; whether the line is one
    JSON object at all is checked by the caller.
    """
    post, user = _required(prefix)
    missing = _any([~_present(v, p) for p, _ in post + user]
                   + [_is_json_null(v, f"{prefix}.user")])
    bad_type = _any([_wrong_kind(v, p, kind) for p, kind in post + user if kind != "object"])
    bad_date = _any([
        parse_feed_timestamp(F.variant_get(v, f"{prefix}.created_at", "string")).isNull(),
        parse_feed_timestamp(F.variant_get(v, f"{prefix}.user.created_at", "string")).isNull(),
    ])
    return (F.when(missing, F.lit("missing_key"))
            .when(bad_type, F.lit("bad_type"))
            .when(bad_date, F.lit("bad_date")))


def line_problem(raw: Column, v: Column) -> Column:
    """Reason a non-blank line is rejected, or NULL when it is an accepted post.

    'malformed' covers text that is not exactly one JSON object: unparsable
    or truncated text, arrays, scalars and trailing content after the object.
    """
    trimmed = F.trim(raw, F.lit(" \t\r\n"))
    one_object = (v.isNotNull() & trimmed.startswith(F.lit("{"))
                  & trimmed.endswith(F.lit("}")))
    return F.when(~one_object, F.lit("malformed")).otherwise(post_problem(v, "$"))


def post_columns(v: Column, prefix: str = "$") -> list[Column]:
    """The eleven stored post columns read from the post object at ``prefix``.

    Values of the wrong type read as NULL, so the projection can run before
    the line is known to be accepted; only accepted lines are kept.
    """
    def get(key, typ):
        return F.try_variant_get(v, f"{prefix}.{key}", typ)
    return [
        get("id", "bigint").alias("tweet_id"),
        get("user.id", "bigint").alias("user_id"),
        parse_feed_timestamp(get("created_at", "string")).alias("created_at"),
        get("text", "string").alias("text"),
        get("source", "string").alias("source"),
        get("quote_count", "bigint").alias("quote_count"),
        get("reply_count", "bigint").alias("reply_count"),
        get("retweet_count", "bigint").alias("retweet_count"),
        get("favorite_count", "bigint").alias("favorite_count"),
        get("filter_level", "string").alias("filter_level"),
        get("lang", "string").alias("lang"),
    ]


def profile_columns(v: Column, prefix: str = "$.user") -> list[Column]:
    """The fourteen profile fields read from the user object at ``prefix``.

    ``location`` and ``description`` become '' when the key is absent and stay
    NULL when the key holds null.
    """
    def get(key, typ):
        return F.try_variant_get(v, f"{prefix}.{key}", typ)

    def optional_text(key):
        return (F.when(field(v, f"{prefix}.{key}").isNull(), F.lit(""))
                .otherwise(F.try_variant_get(v, f"{prefix}.{key}", "string")))
    return [
        get("id", "bigint").alias("user_id"),
        get("name", "string").alias("name"),
        get("screen_name", "string").alias("screen_name"),
        optional_text("location").alias("location"),
        optional_text("description").alias("description"),
        get("verified", "boolean").alias("verified"),
        get("profile_image_url_https", "string").alias("profile_picture"),
        get("followers_count", "bigint").alias("followers_count"),
        get("friends_count", "bigint").alias("friends_count"),
        get("listed_count", "bigint").alias("listed_count"),
        get("favourites_count", "bigint").alias("favourites_count"),
        get("statuses_count", "bigint").alias("statuses_count"),
        parse_feed_timestamp(get("created_at", "string")).alias("created_at"),
        get("geo_enabled", "boolean").alias("geo_enabled"),
    ]


def only_object(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add column ``name``: the JSON value that the column ``text`` holds, NULL if it does
    not hold exactly one.

    The text is parsed as the first of two array elements, as the parser ignores what
    follows a value. The guard is always true; it keeps the optimizer from parsing the
    text again for every field that is read.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(",0]")))
    rows = rows.withColumn("_parsed", F.when(F.spark_partition_id() >= 0, wrapped))
    alone = (F.try_variant_get("_parsed", "$[1]", "int").eqNullSafe(F.lit(0))
             & F.variant_get("_parsed", "$[2]", "variant").isNull())
    return rows.withColumn(name, F.when(alone, F.variant_get("_parsed", "$[0]", "variant"))).drop("_parsed")


def integer_at(v: Column, path: str) -> Column:
    """The 64-bit integer at ``path``, NULL if there is none or a value of another kind."""
    text = F.to_json(field(v, path))
    return F.when(text.rlike(_INTEGER_JSON), text.try_cast("bigint"))
