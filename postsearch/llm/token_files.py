"""Token-id files compressed with one canonical Huffman code for the whole corpus.

A folder holds two Parquet tables. ``code``: the code length of every id, from which
the canonical code follows. ``docs``: per document, in ascending ``doc_id`` order
over the files, its number of ids, the ids before it in its file, the packed bits and
the bit offset of every BLOCK-th id, so that blocks can be decoded independently.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postsearch.llm.shingles import text_slices
from postsearch.llm.spaced_words import spaced_words

END_ID = 2
MAX_BITS = 16
BLOCK = 512
#: Pieces of text whose ids a worker remembers.
REMEMBERED = 1_000_000
#: A piece without white space but for the space before it.
PLAIN = r"\A ?[^\s\x0b\x1c-\x1f\x{85}\p{Z}]+\z"
#: Bytes of text encoded side by side.
SLICE_BYTES = 8_000_000
#: Ids per file, if the corpus fills all cores with such files.
FILE_IDS = 1 << 26
#: Documents packed or unpacked side by side.
DOCS = 1_000
#: Distinct pieces encoded in one call.
GROUP = 1_000


class PieceEncoder:
    """Encode texts by their distinct pieces.

    The vocabulary's split pattern always starts a token at a space that a visible
    character follows, so texts are cut there and each distinct piece is encoded
    once. The ids are those of the whole text. A text that holds a special token, which
    may include spaces, is encoded whole. Pieces and their ids stay in Arrow and
    numpy arrays, some 40 bytes each.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.line_break = self.tokenizer.encode("\n", add_special_tokens=False).ids[0]
        self.known = pa.array([], pa.large_string())
        self.ids, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)
        self.met_again = np.zeros(0, dtype=bool)

    def _forget(self) -> None:
        """Keep the pieces that were met again since the last call, the latest half at most."""
        kept = np.flatnonzero(self.met_again)[-REMEMBERED // 2:]
        mask = np.zeros(len(self.known), dtype=bool)
        mask[kept] = True
        self.ids = self.ids[np.repeat(mask, self.sizes)]
        self.known, self.sizes = self.known.take(pa.array(kept)), self.sizes[kept]
        self.met_again = np.zeros(len(kept), dtype=bool)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode new pieces and return their numbers. Those without white space go many
        at a time, one per line: a line break next to visible text is always a token of
        its own."""
        plain = pc.match_substring_regex(words, PLAIN).to_numpy(zero_copy_only=False)
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        words, lines = words.take(pa.array(order)), int(plain.sum())
        cuts = np.append(np.arange(0, lines, GROUP), lines)
        groups = pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()),
                                                         words[:lines].cast(pa.string())), "\n")
        found = self.tokenizer.encode_batch_fast(groups.to_pylist(), add_special_tokens=False)
        ids = np.fromiter((one for group in found for one in (*group.ids, self.line_break)), np.int32)
        breaks = ids == self.line_break
        others = [x.ids for x in self.tokenizer.encode_batch_fast(words[lines:].to_pylist(), add_special_tokens=False)]
        self.ids = np.concatenate([self.ids, ids[~breaks], *[np.array(x, np.int32) for x in others]])
        self.sizes = np.concatenate([self.sizes, np.diff(np.flatnonzero(breaks), prepend=-1) - 1,
                                     np.array([len(x) for x in others], np.int64)])
        numbers = np.empty(len(words), dtype=np.int64)
        numbers[order] = len(self.known) + np.arange(len(words))
        self.known = pa.concat_arrays([self.known, words])
        self.met_again = np.append(self.met_again, np.zeros(len(words), dtype=bool))
        return numbers

    def with_special_tokens(self, texts: pa.Array) -> np.ndarray:
        """Which texts hold a special token."""
        found = np.zeros(len(texts), dtype=bool)
        for token in self.special:
            found |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, ids per text), with END_ID after each text."""
        pieces, number, counts = spaced_words(texts, r" [\s\x0b\x1c-\x1f\x{85}\p{Z}]", r" (?=\S)")
        heads = np.cumsum(counts) - counts
        opening, which = np.unique(number[heads], return_inverse=True)
        number = number.astype(np.int64)
        number[heads] = len(pieces) + which
        empty = pa.scalar("", pa.large_string())
        words = pa.concat_arrays([pc.binary_join_element_wise(empty, pieces, pa.scalar(" ", pa.large_string())),
                                  pieces.take(pa.array(opening))])
        if len(self.known) > REMEMBERED:
            self._forget()
        at = pc.fill_null(pc.index_in(words, self.known), -1).to_numpy().astype(np.int64)
        new = at < 0
        self.met_again[at[~new]] = True
        if new.any():
            at[new] = self._learn(words.filter(pa.array(new)))
        starts, sizes = (np.cumsum(self.sizes) - self.sizes)[at], self.sizes[at]
        taken = sizes[number]
        taken_before = np.concatenate([[0], np.cumsum(taken)])
        totals = taken_before[heads + counts] - taken_before[heads] + 1
        text_of = np.repeat(np.arange(len(counts)), counts)
        out = np.full(totals.sum(), END_ID, dtype=np.int32)
        source = np.arange(taken.sum()) + np.repeat(starts[number] - taken_before[:-1], taken)
        out[np.arange(len(source)) + np.repeat(text_of, taken)] = self.ids[source]
        return out, totals


@cache
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of this process, so that later tasks know the pieces of earlier ones."""
    return PieceEncoder(path)


def encoded_ids(text: Column, tokenizer_path: str) -> Column:
    """The ids of a text as packed little-endian 32-bit integers, END_ID last."""
    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = piece_encoder(tokenizer_path)
        for batch in batches:
            values = []
            for part in text_slices(batch, SLICE_BYTES):
                whole = encoder.with_special_tokens(part)
                ids, totals = encoder.encode(pc.if_else(whole, "", part) if any(whole) else part)
                found = [x.tobytes() for x in np.split(ids, np.cumsum(totals)[:-1])]
                for at in np.flatnonzero(whole):
                    ids = encoder.tokenizer.encode(part[int(at)].as_py(), add_special_tokens=False).ids
                    found[at] = np.array([*ids, END_ID], np.int32).tobytes()
                values += found
            yield pa.array(values, pa.binary())

    return encode(text)


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Optimal prefix-code lengths of at most ``limit`` bits (package-merge)."""
    order = np.argsort(counts, kind="stable")
    weights, n = counts[order], len(counts)
    lengths = np.zeros(n, dtype=np.int64)
    if n == 1:
        return np.ones(1, dtype=np.int64)
    if n > 1 << limit:
        raise ValueError(f"{n} symbols do not fit codes of {limit} bits")
    level, leaves = weights, [np.ones(n, dtype=bool)]
    for _ in range(limit - 1):
        pairs = level[:len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([weights, pairs])
        place = np.argsort(merged, kind="stable")
        level = merged[place]
        leaves.append(place < n)
    take = 2 * n - 2
    for is_leaf in reversed(leaves):
        own = int(is_leaf[:take].sum())
        lengths[:own] += 1
        take = 2 * (take - own)
    result = np.empty(n, dtype=np.int64)
    result[order] = lengths
    return result


class HuffmanCode:
    """The canonical code of (id, length) pairs, with tables to write and read it."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order], lengths[order]
        spans = 1 << (MAX_BITS - lengths)
        starts = np.cumsum(spans) - spans
        self.length = np.zeros(int(ids.max(initial=0)) + 1, dtype=np.int64)
        self.code = np.zeros_like(self.length)
        self.length[ids] = lengths
        self.code[ids] = starts >> (MAX_BITS - lengths)
        self.id_at = np.zeros(1 << MAX_BITS, dtype=np.int32)
        self.bits_at = np.ones(1 << MAX_BITS, dtype=np.int64)
        self.id_at[:spans.sum()] = np.repeat(ids, spans)
        self.bits_at[:spans.sum()] = np.repeat(lengths, spans)

    def pack(self, ids: np.ndarray, totals: np.ndarray) -> tuple[list[bytes], list[np.ndarray]]:
        """(packed bits, bit offsets of every BLOCK-th id) per document."""
        bits = self.length[ids]
        ends = np.concatenate([[0], np.cumsum(bits)])
        firsts = np.cumsum(totals) - totals
        used = ends[firsts + totals] - ends[firsts]
        size = (used + 7) // 8
        begin = np.cumsum(size) - size
        at = ends[:-1] + np.repeat(8 * begin - ends[firsts], totals)
        value = self.code[ids] << (24 - (at & 7) - bits)
        byte, room = at >> 3, int(size.sum()) + 3
        data = sum(np.bincount(byte + step, (value >> (16 - 8 * step)) & 255, room) for step in range(3))
        data = data.astype(np.uint8)
        return ([data[b:b + s].tobytes() for b, s in zip(begin.tolist(), size.tolist())],
                [at[f:f + t:BLOCK] - 8 * b for f, t, b in zip(firsts.tolist(), totals.tolist(), begin.tolist())])

    def unpack(self, packed: list[bytes], marks: list[np.ndarray], totals: np.ndarray) -> np.ndarray:
        """The ids of all documents. Blocks are decoded side by side, one id each per step."""
        data = np.frombuffer(b"".join(packed) + bytes(3), np.uint8).astype(np.int64)
        window = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        sizes = np.fromiter(map(len, packed), np.int64, len(packed))
        blocks = np.fromiter(map(len, marks), np.int64, len(marks))
        at = np.concatenate(marks) + np.repeat(8 * (np.cumsum(sizes) - sizes), blocks)
        number = np.arange(len(at)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        left = np.minimum(np.repeat(totals, blocks) - number * BLOCK, BLOCK)
        target = np.repeat(np.cumsum(totals) - totals, blocks) + number * BLOCK
        order = np.argsort(-left, kind="stable")
        at, left, target = at[order], left[order], target[order]
        ids = np.empty(totals.sum(), dtype=np.int32)
        active = np.searchsorted(-left, -np.arange(BLOCK), side="left")
        for step in range(BLOCK):
            n = active[step]
            if not n:
                break
            here = at[:n]
            prefix = (window[here >> 3] >> (24 - MAX_BITS - (here & 7))) & ((1 << MAX_BITS) - 1)
            ids[target[:n] + step] = self.id_at[prefix]
            here += self.bits_at[prefix]
        return ids


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str) -> None:
    """Encode every whole text of ``docs`` (doc_id, text) and write the files to ``folder``.

    A null text counts as empty and gives END_ID alone; rows without a ``doc_id``
    come first; repeated rows are all written; other columns are ignored. An empty
    table gives empty files. ``folder`` must not exist yet.
    """
    spark = docs.sparkSession
    (docs.select("doc_id", encoded_ids(F.col("text"), tokenizer_path).alias("ids"))
     .write.option("compression", "zstd").parquet(f"{folder}/ids"))
    ids = spark.read.parquet(f"{folder}/ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, dtype=np.int64)
        for batch in batches:
            for value in batch["ids"]:
                found = np.bincount(np.frombuffer(value.as_buffer(), np.int32), minlength=len(total))
                found[:len(total)] += total
                total = found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["id", "times"])

    rows = ids.select("ids").mapInArrow(count, "id long, times long").groupBy("id").agg(F.sum("times")).collect()
    table = np.array(sorted(map(tuple, rows)), dtype=np.int64).reshape(-1, 2)
    lengths = code_lengths(table[:, 1]) if len(table) else table[:, 1]
    spark.createDataFrame([(int(a), int(b)) for a, b in zip(table[:, 0], lengths)], "id long, bits long") \
        .coalesce(1).write.parquet(f"{folder}/code")
    code = HuffmanCode(table[:, 0], lengths)

    @F.arrow_udf("struct<n_tokens:long,bits:binary,marks:array<long>>")
    def pack(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            totals = pc.binary_length(batch).to_numpy(zero_copy_only=False).astype(np.int64) // 4
            bits, marks = [], []
            for start in range(0, len(batch), DOCS):
                part = [np.frombuffer(x.as_buffer(), np.int32) for x in batch.slice(start, DOCS)]
                more_bits, more_marks = code.pack(np.concatenate(part), totals[start:start + DOCS])
                bits += more_bits
                marks += more_marks
            yield pa.StructArray.from_arrays(
                [pa.array(totals), pa.array(bits, pa.binary()), pa.array(marks, pa.list_(pa.int64()))],
                names=["n_tokens", "bits", "marks"])

    # Ranges of doc_id follow from that column alone, so every document is packed once.
    files = int(table[:, 1].sum()) // FILE_IDS + spark.sparkContext.defaultParallelism
    limits = sorted(set(ids.approxQuantile("doc_id", [i / files for i in range(1, files)], 0.1 / files)))
    part = F.coalesce(F.aggregate(F.lit([int(x) for x in limits]).cast("array<long>"), F.lit(0),
                                  lambda n, limit: n + (limit <= F.col("doc_id")).cast("int")), F.lit(0))
    before = Window.partitionBy("part").orderBy("doc_id", "n_tokens").rowsBetween(Window.unboundedPreceding, -1)
    (ids.select("doc_id", part.alias("part"), pack("ids").alias("packed")).select("part", "doc_id", "packed.*")
     .repartitionById(len(limits) + 1, "part")
     .withColumn("before", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).write.parquet(f"{folder}/docs"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids``: the ids as packed little-endian 32-bit integers
    and, in ``start``, the number of ids of all documents before this one."""
    rows = spark.read.parquet(f"{folder}/code").collect()
    table = np.array(sorted(map(tuple, rows)), dtype=np.int64).reshape(-1, 2)
    code = HuffmanCode(table[:, 0], table[:, 1])

    @F.arrow_udf("binary")
    def unpack(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for totals, bits, marks in batches:
            totals, values = totals.to_numpy(zero_copy_only=False), []
            for start in range(0, len(totals), DOCS):
                part = totals[start:start + DOCS]
                ids = code.unpack(bits.slice(start, DOCS).to_pylist(),
                                  [x.values.to_numpy() for x in marks.slice(start, DOCS)], part)
                values += [x.tobytes() for x in np.split(ids, np.cumsum(part)[:-1])]
            yield pa.array(values, pa.binary())

    docs = spark.read.parquet(f"{folder}/docs")
    # One row per file: the ids in all files before it.
    parts = docs.groupBy("part").agg(F.sum("n_tokens").alias("held"))
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("part", F.coalesce(F.sum("held").over(ahead), F.lit(0)).alias("base"))
    return (docs.join(F.broadcast(bases), "part")
            .select("doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens",
                    unpack("n_tokens", "bits", "marks").alias("ids")))
