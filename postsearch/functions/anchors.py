"""Finding the texts that may match many keywords at once.

A LIKE keyword such as ``vacc%ne`` can only match text that contains its
longest literal segment (``vacc``).  Every text is scanned once with an
Aho-Corasick automaton over the segments of all keywords; the exact LIKE test
then runs only on the texts found instead of on every combination.
"""

from __future__ import annotations

from array import array

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

try:
    import ahocorasick
except ImportError:
    ahocorasick = None


def literal_anchor(keyword: Column) -> Column:
    """The longest run of characters of a LIKE keyword without % or _
    (the first one on a tie); '' when the keyword has none."""
    pieces = F.split(keyword, "[%_]")
    ranked = F.transform(pieces, lambda p, i: F.struct(F.length(p).alias("n"), (-i).alias("i"),
                                                        p.alias("p")))
    return F.coalesce(F.array_max(ranked)["p"], F.lit(""))


def _scan(texts: np.ndarray, anchors: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Every (number of an anchor, place of a text that holds it), each pair once, by place."""
    if ahocorasick is None:
        raise RuntimeError("pyahocorasick is required for multi-keyword search")
    if not anchors:
        return np.array([], dtype=int), np.array([], dtype=int)
    auto = ahocorasick.Automaton()
    for number, anchor in enumerate(anchors):
        auto.add_word(anchor, number)
    auto.make_automaton()
    numbers, sizes = array("i"), []
    for text in texts:
        held = {number for _, number in auto.iter(text)}
        numbers.extend(held)
        sizes.append(len(held))
    return np.array(numbers, dtype=int), np.repeat(np.arange(len(texts)), sizes)


def find_anchors(texts: np.ndarray, anchors: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Every (anchor, place of a text that holds it), as two arrays, each pair once."""
    numbers, places = _scan(texts, anchors)
    return np.array(anchors, dtype=object)[numbers], places


def places_by_key(keys: list, numbers: np.ndarray, places: np.ndarray) -> dict:
    """The places listed for the number of each key, in the order given."""
    order = np.argsort(numbers, kind="stable")
    ends = np.cumsum(np.bincount(numbers, minlength=len(keys)))
    return dict(zip(keys, np.split(places[order], ends[:-1]))) if keys else {}


def texts_by_anchor(texts: np.ndarray, anchors: list[str]) -> dict[str, np.ndarray]:
    """For every anchor the places of the texts that hold it, ascending; '' is in every text."""
    real = [anchor for anchor in anchors if anchor]
    return {"": np.arange(len(texts))} | places_by_key(real, *_scan(texts, real))
