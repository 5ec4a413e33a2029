"""Align the tokens of two tokenizers over the bytes of each text.

Both token sequences spell the same bytes, so each is a sparse 0/1 matrix of tokens by
bytes, A and B. The row products of A and the transpose of B say which tokens overlap
(and by how many bytes). Where tokens of both end at the same byte, the text is cut into
groups; the same product over tokens by groups says which tokens share a group.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsearch.llm.shingles import text_slices

#: Bytes of text aligned side by side; their distinct links are counted together.
SLICE_BYTES = 1_000_000
#: A link is stored as its id in A times this, plus its id in B.
IDS = 1 << 15

_TOKENS = ("doc_id {id}, n_a long, n_b long, n_groups long, n_links long, n_shared long, groups string, "
           "links binary, times binary, slice long, slice_links array<struct<link:int,docs:long>>")


@dataclass
class Rows:
    """A sparse 0/1 matrix by rows: row i holds ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray

    @staticmethod
    def runs(sizes: np.ndarray) -> Rows:
        """Row i holds the ``sizes[i]`` columns that follow those of row i - 1."""
        starts = np.concatenate([[0], np.cumsum(sizes)])
        return Rows(starts, np.arange(starts[-1]))

    def transposed(self, width: int) -> Rows:
        owner = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        order = np.argsort(self.columns, kind="stable")
        return Rows(np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=width))]), owner[order])

    def product(self, other: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, column, value) of every nonzero entry of ``self`` times ``other``.

        Each row of the result adds up the rows of ``other`` that its columns name;
        this is done for all rows at once.
        """
        begin, sizes = other.starts[self.columns], np.diff(other.starts)[self.columns]
        before = np.cumsum(sizes) - sizes
        column = other.columns[np.arange(sizes.sum()) + np.repeat(begin - before, sizes)]
        row = np.repeat(np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts)), sizes)
        width = int(other.columns.max(initial=0)) + 1
        entry = row * width + column
        if (np.diff(entry) < 0).any():
            entry = np.sort(entry, kind="stable")
        heads = np.flatnonzero(np.diff(entry, prepend=-1))
        return entry[heads] // width, entry[heads] % width, np.diff(heads, append=len(entry))


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves; the other bytes, in order, are
    shown by the characters from U+0100 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


class Aligner:
    """Both tokenizers, with the bytes of every token."""

    def __init__(self, byte_level_path: str, pieces_path: str):
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a = Tokenizer.from_file(byte_level_path)
        # The names of special tokens are plain text inside a text.
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        byte_of = byte_characters()
        special = {token.content for token in self.a.get_added_tokens_decoder().values()}
        spelled = {number: token.encode() if token in special else bytes(byte_of[char] for char in token)
                   for token, number in self.a.get_vocab(with_added_tokens=True).items()}
        self.a_bytes = pa.array([spelled.get(i, b"") for i in range(max(spelled) + 1)], pa.large_binary())
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = pa.array(
            [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
             for i, piece in enumerate(pieces)], pa.large_binary())

        self.a_sizes, self.b_sizes = (pc.binary_length(x).to_numpy().astype(np.int64)
                                      for x in (self.a_bytes, self.b_bytes))

    def tokens(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of every text; none where a tokenizer does not keep the bytes."""
        spaced = [" " + text if text else "" for text in texts]
        a = [np.array(x.ids, np.int64) for x in self.a.encode_batch_fast(spaced, add_special_tokens=False)]
        b = [np.array(x, np.int64) for x in self.b.encode(texts, num_threads=1)]
        for at, text in enumerate(spaced):
            whole = text.encode()
            if _spelled(self.a_bytes, a[at]) != whole or _spelled(self.b_bytes, b[at]) != whole:
                a[at] = b[at] = np.zeros(0, np.int64)
        return a, b


def _spelled(vocabulary: pa.Array, ids: np.ndarray) -> bytes:
    return vocabulary.take(pa.array(ids)).buffers()[2].to_pybytes() if len(ids) else b""


@cache
def aligner(byte_level_path: str, pieces_path: str) -> Aligner:
    """The aligner of this process."""
    return Aligner(byte_level_path, pieces_path)


def overlaps(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(token of A, token of B, shared bytes) of all tokens that overlap, given their lengths."""
    return Rows.runs(a_sizes).product(Rows.runs(b_sizes).transposed(int(b_sizes.sum())))


def group_numbers(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token of A and of B; a group ends where tokens of both end."""
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
    return np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)


def shared_groups(a_groups: np.ndarray, b_groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(token of A, token of B) of all tokens that share a group."""
    a, b = (Rows(np.arange(len(groups) + 1), groups) for groups in (a_groups, b_groups))
    return a.product(b.transposed(int(b_groups.max(initial=-1)) + 1))[:2]


def _joined(values: pa.Array, sizes: np.ndarray, separator: str) -> pa.Array:
    """Join runs of ``sizes`` values each."""
    starts = np.concatenate([[0], np.cumsum(sizes)])
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), values), separator)


def _decimal(ids: np.ndarray, groups: np.ndarray, count: int) -> pa.Array:
    return _joined(pa.array(ids).cast(pa.string()), np.bincount(groups, minlength=count), ",")


def align(texts: list[str], both: Aligner) -> dict[str, pa.Array]:
    """Tokens, groups and links of every text, as the columns of :func:`aligned_tokens`."""
    a_lists, b_lists = both.tokens(texts)
    n_a, n_b = (np.fromiter(map(len, x), np.int64, len(x)) for x in (a_lists, b_lists))
    a, b = np.concatenate(a_lists), np.concatenate(b_lists)
    a_sizes, b_sizes = both.a_sizes[a], both.b_sizes[b]
    text_of = np.repeat(np.arange(len(texts)), n_a)
    left, right, _ = overlaps(a_sizes, b_sizes)

    # A text ends a group, so groups never cross from one text to the next.
    a_groups, b_groups = group_numbers(a_sizes, b_sizes)
    count = int(a_groups[-1]) + 1 if len(a) else 0
    group_text = text_of[np.flatnonzero(np.diff(a_groups, prepend=-1))]
    n_groups = np.bincount(group_text, minlength=len(texts))
    shared = np.bincount(a_groups, minlength=count) * np.bincount(b_groups, minlength=count)
    groups = pc.binary_join_element_wise(_decimal(a, a_groups, count), _decimal(b, b_groups, count), "|")

    # Distinct links per text, then the texts per distinct link.
    keys, times = np.unique(text_of[left] << 32 | a[left] * IDS + b[right], return_counts=True)
    link, ends = (keys & 0xFFFFFFFF).astype(np.int32), np.cumsum(np.bincount(keys >> 32, minlength=len(texts)))[:-1]
    distinct, docs = np.unique(link, return_counts=True)
    of_slice = pa.array([list(map(dict, zip(zip(["link"] * len(distinct), distinct.tolist()),
                                            zip(["docs"] * len(docs), docs.tolist()))))] + [None] * (len(texts) - 1),
                        pa.list_(pa.struct([("link", pa.int32()), ("docs", pa.int64())])))
    return {
        "n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(n_groups),
        "n_links": pa.array(np.bincount(text_of[left], minlength=len(texts))),
        "n_shared": pa.array(np.bincount(group_text, shared, len(texts)).astype(np.int64)),
        "groups": _joined(groups, n_groups, ";"),
        "links": pa.array([x.tobytes() for x in np.split(link, ends)], pa.binary()),
        "times": pa.array([x.tobytes() for x in np.split(times.astype(np.int32), ends)], pa.binary()),
        "slice_links": of_slice}


def aligned_tokens(docs: DataFrame, byte_level_path: str, pieces_path: str,
                   slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Tokenize every whole text of ``docs`` (doc_id, text) twice and align the tokens.

    A is the byte-level vocabulary of the tokenizers library at ``byte_level_path``,
    given a space and the text; B is the SentencePiece model at ``pieces_path``, which
    adds that space itself. Per row: ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``
    (overlapping tokens), ``n_shared`` (tokens in one group) and ``groups``, the ids as
    ``a1,a2|b1;a3|b2,b3``. For :func:`link_counts` there are also the text's distinct
    links and how often each occurs, packed as 32-bit integers, and for one row of each
    slice of the input all links of that slice.

    A text that is null or empty, or whose bytes one tokenizer changes, has no tokens.
    Repeated rows count each; other columns are ignored; an empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, number = aligner(byte_level_path, pieces_path), TaskContext.get().partitionId() << 32
        for batch in batches:
            at = 0
            for part in text_slices(batch["text"], slice_bytes):
                columns = align(part.to_pylist(), both)
                columns = {"doc_id": batch["doc_id"].slice(at, len(part)), **columns,
                           "slice": pa.array(np.full(len(part), number))}
                yield pa.RecordBatch.from_pydict({name: columns[name] for name in names})
                at, number = at + len(part), number + 1

    schema = _TOKENS.format(id=docs.schema["doc_id"].dataType.simpleString())
    names = [part.split(" ")[0] for part in schema.split(", ")]
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def link_counts(tokens: DataFrame) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to ``tokens``, a stored result of :func:`aligned_tokens`.

    A link's count is the number of documents that hold it. ``count_sum`` adds it up over
    a document's links; ``n_best`` says how many of them have the highest count of their
    token of A. Counts return to each slice once per distinct link, not per document.
    ``tokens`` must be read from files, as a slice is numbered by the task that made it.
    """
    found = tokens.where(F.col("slice_links").isNotNull()).select("slice", F.inline("slice_links"))
    counts = found.groupBy("link").agg(F.sum("docs").alias("count"))
    # At most one row per token of B.
    same_a = Window.partitionBy(F.floor(F.col("link") / IDS))
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(same_a))
    known = found.select(F.col("slice").alias("of_slice"), "link").join(counts, "link")
    kept = [name for name in tokens.columns if name not in ("links", "times", "slice", "slice_links")]
    schema = ", ".join(f"`{name}` {tokens.schema[name].dataType.simpleString()}" for name in kept)

    def add_up(rows: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("link")
        links, count, best = (known[name].to_numpy() for name in ("link", "count", "best"))
        sums, bests = [], []
        for held, times in zip(rows["links"].to_pylist(), rows["times"].to_pylist()):
            at, times = np.searchsorted(links, np.frombuffer(held, np.int32)), np.frombuffer(times, np.int32)
            sums.append(int(count[at] @ times))
            bests.append(int(times[best[at]].sum()))
        return rows.select(kept).append_column("n_best", pa.array(bests, pa.int64())).append_column(
            "count_sum", pa.array(sums, pa.int64()))

    return tokens.drop("slice_links").groupBy("slice").cogroup(known.groupBy("of_slice")).applyInArrow(
        add_up, f"{schema}, n_best long, count_sum long")
