"""Word shingles of whole texts as 64-bit hashes, computed batch-wise on Arrow arrays.

Every function works on a batch of texts at once: words are hashed once per
distinct word of the batch, shingles are combined from the word hashes, and no
Python loop runs over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BATCH_BYTES = 4_000_000


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective scrambling of 64-bit integers; each seed gives another order."""
    x = values ^ np.uint64(seed * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[pa.Array]:
    """Cut a batch of texts into runs of about ``limit`` bytes, nulls as empty texts.

    A longer text forms a run of its own, so memory is bounded by the limit and
    the longest single text.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word in order, number of words per text).

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case and every other character as it stands.
    """
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    flat = words.flatten()
    full = pc.not_equal(flat, "")
    offsets = words.offsets.to_numpy()
    present = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    counts = np.diff(present[offsets - offsets[0]])
    coded = flat.filter(full).dictionary_encode()
    known = np.fromiter((xxhash.xxh3_64_intdigest(w.as_buffer()) for w in coded.dictionary),
                        dtype=np.uint64, count=len(coded.dictionary))
    return known[coded.indices.to_numpy(zero_copy_only=False)], counts


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(distinct shingle hashes of each text in ascending order, set size per text).

    A text with fewer than ``size`` words has its whole word sequence as its only
    shingle; a text without words has none.
    """
    hashes, counts = word_hashes(texts)
    starts = np.concatenate([[0], np.cumsum(counts)])[:-1]
    doc = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(hashes)) - starts[doc]
    width = np.minimum(counts, size)
    heads = np.flatnonzero(place <= (counts - width)[doc])
    doc = doc[heads]
    value = mix(np.full(len(heads), 1, dtype=np.uint64), 7) * width[doc].astype(np.uint64)
    for step in range(size):
        inside = step < width[doc]
        word = hashes[np.minimum(heads + step, len(hashes) - 1)] if len(hashes) else hashes
        value = np.where(inside, mix(value ^ word, step + 1), value)
    order = np.lexsort((value, doc))
    doc, value = doc[order], value[order]
    first = np.ones(len(value), dtype=bool)
    first[1:] = (doc[1:] != doc[:-1]) | (value[1:] != value[:-1])
    return value[first], np.bincount(doc[first], minlength=len(counts))
