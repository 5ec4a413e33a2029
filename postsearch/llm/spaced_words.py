"""Cut texts before spaces and number the distinct pieces of a batch."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def spaced_words(texts: pa.Array, runs: str, cut: str) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """(distinct pieces, piece number of every piece in order, pieces per text).

    A text is split at each space, which is left out. ``runs`` finds the texts with
    longer white space, where only some spaces are limits; those are split by the
    regular expression ``cut`` instead.
    """
    lists = pc.split_pattern(texts, " ")
    irregular = np.flatnonzero(pc.match_substring_regex(texts, runs).to_numpy(zero_copy_only=False))
    offsets = lists.offsets.to_numpy().astype(np.int64)
    starts, counts = offsets[:-1] - offsets[0], np.diff(offsets)
    flat = lists.flatten().cast(pa.large_string())
    if len(irregular):
        splits = [re.split(cut, texts[int(at)].as_py()) for at in irregular]
        sizes = np.array([len(x) for x in splits])
        starts[irregular] = len(flat) + np.cumsum(sizes) - sizes
        counts[irregular] = sizes
        flat = pa.concat_arrays([flat, pa.array([x for xs in splits for x in xs], pa.large_string())])
    coded = flat.dictionary_encode()
    order = np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False)[order], counts
