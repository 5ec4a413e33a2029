"""Hashtags, mentions and links found in post text.

The three patterns below define what counts as an entity everywhere in the
engine (entity extraction, hashtag and mention search, trends), so that every
job agrees on the same tags.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hashtag: '#' at the start or after a character that is not a letter, mark,
# digit, '_', '&' or '/', then a maximal run of letters, marks, digits or '_'.
HASHTAG_PATTERN = r"(?:^|[^\p{L}\p{M}\p{N}_&/])#([\p{L}\p{M}\p{N}_]+)"
# Mention: '@' at the start or after a character that is not an ASCII letter,
# digit or '_', then a maximal run of ASCII letters, digits or '_'.
MENTION_PATTERN = r"(?:^|[^A-Za-z0-9_])@([A-Za-z0-9_]+)"
# Link: a maximal run of non-white-space characters starting with http:// or
# https://, at the start or after any Unicode white space.
URL_PATTERN = r"(?:^|(?<=\p{IsWhite_Space}))(https?://\P{IsWhite_Space}*)"


def simple_lower(text: Column) -> Column:
    """Lower case, character by character: two capitals have a longer or
    position-dependent form under full lower-casing."""
    return F.lower(F.translate(text, "İΣ", "iσ"))


def hashtags(text: Column) -> Column:
    """Distinct lower-cased hashtags of a text, as an array (NULL text: NULL)."""
    return F.array_distinct(F.transform(
        F.regexp_extract_all(text, F.lit(HASHTAG_PATTERN), 1), simple_lower))


def mentions(text: Column) -> Column:
    """Distinct lower-cased mentioned handles of a text."""
    return F.array_distinct(F.transform(
        F.regexp_extract_all(text, F.lit(MENTION_PATTERN), 1), lambda t: F.lower(t)))


def urls(text: Column) -> Column:
    """Distinct links of a text, as written."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(URL_PATTERN), 1))


def normalize_tag(tag: Column) -> Column:
    """A typed tag as the lower-cased form entities use: one leading '#' dropped."""
    return simple_lower(F.regexp_replace(tag, r"^#", ""))


def has_hashtag(text: Column, tag: Column) -> Column:
    """True when the text carries the (already normalised) tag as a whole tag."""
    return F.coalesce(F.array_contains(hashtags(text), tag), F.lit(False))


def has_mention(text: Column, handle: Column) -> Column:
    """True when the text mentions the (lower-cased) handle."""
    return F.coalesce(F.array_contains(mentions(text), handle), F.lit(False))
