"""Keyword and name matching on text columns."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def like_contains_pattern(fragment: str) -> str:
    """The LIKE pattern for "text contains ``fragment``".

    ``%`` and ``_`` inside the fragment stay wildcards, as typed by the user.
    Backslash is LIKE's escape character, so a typed backslash is doubled to
    stand for itself (otherwise ``a\\b`` would be rejected as a bad escape).
    """
    return "%" + fragment.replace("\\", "\\\\") + "%"


def like_contains_pattern_col(fragment: Column) -> Column:
    """Column form of :func:`like_contains_pattern`, for per-row keywords."""
    escaped = F.replace(fragment, F.lit("\\"), F.lit("\\\\"))
    return F.concat(F.lit("%"), escaped, F.lit("%"))


def contains_like(text: Column, fragment: str) -> Column:
    """Case-sensitive LIKE '%fragment%'; a NULL text never matches."""
    return F.coalesce(text.like(like_contains_pattern(fragment)), F.lit(False))


def contains_like_col(text: Column, fragment: Column) -> Column:
    """LIKE '%fragment%' where the fragment is itself a column."""
    return F.coalesce(F.like(text, like_contains_pattern_col(fragment)), F.lit(False))


def contains_literal(text: Column, fragment: str, case_sensitive: bool = True) -> Column:
    """Plain substring test: every character of ``fragment`` stands for itself."""
    if case_sensitive:
        hit = text.contains(F.lit(fragment))
    else:
        hit = F.lower(text).contains(F.lower(F.lit(fragment)))
    return F.coalesce(hit, F.lit(False))


def keyword_match(text: Column, keyword: str, match: str = "like",
                  case_sensitive: bool = True) -> Column:
    """Keyword predicate in one of the two matching modes.

    ``match="like"`` keeps ``%`` and ``_`` as wildcards; ``"literal"`` treats
    every character literally.  Case-insensitive LIKE lower-cases both sides.
    """
    if match == "literal":
        return contains_literal(text, keyword, case_sensitive)
    if match != "like":
        raise ValueError(f"unknown match mode {match!r}")
    if case_sensitive:
        return contains_like(text, keyword)
    return F.coalesce(F.lower(text).like(like_contains_pattern(keyword.lower())),
                      F.lit(False))


def like_test(keyword: str) -> re.Pattern | None:
    """What a text must also fulfil when it holds the longest literal part of ``keyword``."""
    inner = keyword.strip("%")
    if not re.search("[%_]", inner):
        return None
    return re.compile("".join({"%": ".*", "_": "."}.get(c) or re.escape(c) for c in inner), re.DOTALL)
