"""Similarity join of documents on their word-shingle sets (Jaccard).

A document of n shingles that reaches similarity t with another one shares at
least ceil(t n) shingles with it. So under ANY global order of the shingles the
first n - ceil(t n) + 1 of them, its prefix, hold one shared shingle. The join
uses several orders and lets a pair through only if it passes all of them:

1. rarest first over the whole corpus: drops each document whose prefix holds
   only shingles that no other document has, which is nearly every document;
2. rarest first among the distinct sets that remain, ties in hash order: the
   shared prefix shingles join the documents into candidate groups;
3. the same frequencies with ties in two further hash orders: a group falls apart into
   documents that are still connected by pairs which pass all orders.

Only inside these parts are whole sets compared, and only then are links drawn.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsearch.llm.shingles import mix, shingle_sets, text_slices
from postsearch.llm.worker_memory import tidy
from postsearch.operators.graph import connected_components
from postsearch.session import ensure_checkpoint_dir, new_work_dir

#: Documents compared with each other in one task; larger groups are cut into
#: blocks, and every pair of blocks is a task of its own.
BLOCK = 700
#: Hash seeds of the orders that each pair is checked under.
ORDERS = (1, 2)
COLUMNS = 1_024
#: Up to this many document ids are broadcast instead of shuffling texts. The driver builds
#: the table of ids, at about 80 bytes each.
BROADCAST_IDS = 250_000


def _joinable(ids: DataFrame, path: str) -> DataFrame:
    """Write a list of ids and read it back, to be broadcast if it is short enough."""
    ids.write.parquet(path)
    written = ids.sparkSession.read.parquet(path)
    return F.broadcast(written) if written.count() <= BROADCAST_IDS else written


def _portions(rows: DataFrame, size: int, parts: int) -> DataFrame:
    """Shingle hashes of all documents, packed by (batch of documents, hash range).

    Part -1 of a batch lists its documents, their set sizes and how many of their
    shingles another document of the batch has. The other parts hold each distinct
    shingle of the batch once, cut to 32 bits, those of a single document first
    and in document order (``counts`` per document).
    """
    schema = "batch long, part int, bucket int, ids array<long>, counts array<int>, held array<int>, hashes binary"

    @tidy
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        batch_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            done = 0
            for texts in text_slices(batch["text"]):
                ids = batch["doc_id"].slice(done, len(texts)).to_pylist()
                done += len(texts)
                hashes, sizes = shingle_sets(texts, size)
                doc = np.repeat(np.arange(len(ids)), sizes)
                part = ((hashes >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
                short = hashes.astype(np.uint32)
                key = (part.astype(np.uint64) << np.uint64(32)) | short
                distinct, which, times = np.unique(key, return_inverse=True, return_counts=True)
                alone = times[which] == 1
                held = np.bincount(doc[~alone], minlength=len(ids))
                rows = [(batch_id, -1, batch_id % parts, ids, sizes.tolist(), held.tolist(), None)]
                order = np.flatnonzero(alone)[np.argsort(part[alone], kind="stable")]
                edges = np.searchsorted(part[order], np.arange(parts + 1))
                repeated = distinct[times > 1]
                cuts = np.searchsorted(repeated >> np.uint64(32), np.arange(parts + 1))
                for at in range(parts):
                    own = order[edges[at]:edges[at + 1]]
                    more = repeated[cuts[at]:cuts[at + 1]].astype(np.uint32)
                    if len(own) or len(more):
                        rows.append((batch_id, at, at, None,
                                     np.bincount(doc[own], minlength=len(ids)).tolist(), None,
                                     np.concatenate([short[own], more]).tobytes()))
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(columns, (
                        pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64()),
                        pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary()))],
                    names=["batch", "part", "bucket", "ids", "counts", "held", "hashes"])
                batch_id += 1

    return rows.mapInArrow(pack, schema)


def _count_shared(table: pd.DataFrame) -> pd.DataFrame:
    """For one hash range: per batch and document, the shingles that another batch has too."""
    listed = table[table["part"] < 0]
    packed = table[table["part"] >= 0]
    found = []
    if len(packed):
        blobs = [np.frombuffer(blob, dtype=np.uint32) for blob in packed["hashes"]]
        _, which, times = np.unique(np.concatenate(blobs), return_inverse=True, return_counts=True)
        shared, at = times[which] > 1, 0
        for blob, counts in zip(blobs, packed["counts"]):
            doc = np.repeat(np.arange(len(counts)), counts)
            found.append(np.bincount(doc[shared[at:at + len(doc)]], minlength=len(counts)).tolist())
            at += len(blob)
    return pd.DataFrame({
        "batch": [*listed["batch"], *packed["batch"]],
        "ids": [*listed["ids"], *[None] * len(packed)],
        "sizes": [*listed["counts"], *[None] * len(packed)],
        "shared": [*listed["held"], *found]})


def _add_up(table: pd.DataFrame) -> pd.DataFrame:
    """For one batch: its documents with set size and number of shared shingles."""
    head = table[table["ids"].notna()].iloc[0]
    return pd.DataFrame({"doc_id": pd.array(head["ids"], dtype="Int64"), "n_shingles": head["sizes"],
                         "shared": np.sum(np.stack(table["shared"].tolist()), axis=0)})


def shared_counts(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, shared``: per input row its number of distinct shingles
    and how many of them some other row has.

    Only packed 32-bit hashes cross the network, each once per batch of documents,
    so a shingle found in every document costs no task more than another one. A
    clash of two short hashes can only make a count too high, never too low.
    """
    spark = docs.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    packed = _portions(docs.select("doc_id", "text"), size, parts)
    return (packed.groupBy("bucket").applyInPandas(
        _count_shared, "batch long, ids array<long>, sizes array<int>, shared array<int>")
        .groupBy("batch").applyInPandas(_add_up, "doc_id long, n_shingles long, shared long"))


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, the shingle set of its text and a 128-bit key of that set."""

    @tidy
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_slices(batch["text"]):
                hashes, sizes = shingle_sets(texts, size)
                ends = np.concatenate([[0], np.cumsum(sizes)])
                total = [np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes, seed))])[ends]
                         for seed in (101, 102)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(done, len(texts)),
                     *[pa.array(np.diff(t).view(np.int64)) for t in total],
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                              pa.array(hashes.view(np.int64)))],
                    names=["doc_id", "key1", "key2", "shingles"])
                done += len(texts)

    return docs.select("doc_id", "text").mapInArrow(
        make, "doc_id long, key1 long, key2 long, shingles array<long>")


def _needed(count, percent: int):
    """Shingles that a set of ``count`` has in common with any set it links with."""
    return F.ceil(count * percent / 100)


def _parts(linked: np.ndarray) -> np.ndarray:
    """A label for every row, equal for rows that links of a symmetric matrix connect."""
    label = np.arange(len(linked))
    for at in range(len(linked)):
        label[np.isin(label, label[np.flatnonzero(linked[at])])] = label[at]
    return label


def _links_in_block(percent: int):
    """Compare the sets of one candidate group (or two blocks of it) and link them."""

    def link(table: pd.DataFrame) -> pd.DataFrame:
        table = table.drop_duplicates("node").reset_index(drop=True)
        n = len(table)
        sizes = np.array([len(x) for x in table["shingles"]])
        doc = np.repeat(np.arange(n), sizes)
        hashes = np.concatenate(table["shingles"].tolist()).astype(np.int64)
        _, column, times = np.unique(hashes, return_inverse=True, return_counts=True)
        need = -(-sizes * percent // 100)

        def overlap(doc: np.ndarray, column: np.ndarray, n: int) -> np.ndarray:
            """Number of columns that each pair of ``n`` rows has in common."""
            order = np.argsort(column, kind="stable")
            doc, column = doc[order], column[order]
            column = np.cumsum(np.diff(column, prepend=column[:1]) > 0)
            total = np.zeros((n, n), dtype=np.float32)
            for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
                low, high = np.searchsorted(column, [start, start + COLUMNS])
                held = np.zeros((n, min(COLUMNS, int(column[-1]) + 1 - start)), dtype=np.float32)
                held[doc[low:high], column[low:high] - start] = 1
                total += held @ held.T
            return total

        passed = np.ones((n, n), dtype=bool)
        first = np.cumsum(sizes) - sizes
        for seed in ORDERS:
            order = np.lexsort((mix(hashes.view(np.uint64), seed), times[column], doc))
            place = np.arange(len(doc)) - first[doc]
            inside = order[place <= (sizes - need)[doc]]
            inside = inside[times[column[inside]] > 1]
            passed &= overlap(doc[inside], column[inside], n) > 0
        candidates, label = _parts(passed), np.arange(n)
        for part in np.flatnonzero(np.bincount(candidates) > 1):
            rows = np.flatnonzero(candidates == part)
            inside = (candidates[doc] == part) & (times[column] > 1)
            common = overlap(np.searchsorted(rows, doc[inside]), column[inside], len(rows))
            union = sizes[rows, None] + sizes[None, rows] - common
            label[rows] = rows[_parts(passed[np.ix_(rows, rows)] & (100 * common >= percent * union))]
        # A link to the smallest member of each part is enough for the components.
        node = table["node"].to_numpy()
        smallest = np.full(n, np.iinfo(np.int64).max)
        np.minimum.at(smallest, label, node)
        smallest = smallest[label]
        return pd.DataFrame({"user_id": smallest, "author_id": node})[smallest != node]

    return link


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of percent/100 or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are
    separated by ASCII white space, with A-Z in lower case. Returns one row per
    input row: ``doc_id, n_shingles, component_id`` (the smallest ``doc_id`` that
    links lead to). A document without words (null, empty or blank text) has an
    empty set and links with nothing; one with fewer than ``size`` words has its
    whole sequence as the only shingle. Equal sets are linked. A row without a
    ``doc_id`` keeps a null component. An empty table gives an empty result.
    The same input must be read in the same order when a lost task is repeated,
    as file scans do.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    folder = new_work_dir(spark, "shingle-join")
    shared_counts(docs, size).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    near = (counts.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
                         & (F.col("shared") >= _needed(F.col("n_shingles"), percent)))
            .select("doc_id").distinct())
    near = _joinable(near, f"{folder}/near")
    _sets(docs.join(near, "doc_id", "left_semi"), size).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    equal = ["key1", "key2"]
    owners = sets.groupBy(*equal).agg(F.min("doc_id").alias("node"))
    same = sets.join(owners, equal).select(F.col("node").alias("user_id"), F.col("doc_id").alias("author_id"))

    distinct = (sets.join(owners.select(F.col("node").alias("doc_id"), *equal), ["doc_id", *equal], "left_semi")
                .dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("node"), "shingles"))
    held = distinct.select("node", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    often = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    rare_first = Window.partitionBy("node").orderBy("times", F.xxhash64("shingle"), "shingle")
    of_node = Window.partitionBy("node")
    prefix = (held.join(often, "shingle")
              .withColumn("place", F.row_number().over(rare_first))
              .withColumn("alone", F.col("n") - F.count(F.lit(1)).over(of_node))
              .where(F.col("alone") + F.col("place") <= F.col("n") - _needed(F.col("n"), percent) + 1)
              .select("shingle", "node").checkpoint())
    stars = (prefix.join(prefix.groupBy("shingle").agg(F.min("node").alias("user_id")), "shingle")
             .where("node != user_id").select("user_id", F.col("node").alias("author_id")).distinct())
    groups = connected_components(stars).select(
        F.col("user_id").alias("node"), F.col("component_id").alias("group"),
        F.ceil(F.col("component_size") / BLOCK).alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    tasks = (groups.withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("node", "group", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high")))
    links = (distinct.join(tasks, "node").groupBy("group", "low", "high")
             .applyInPandas(_links_in_block(percent), "user_id long, author_id long"))
    found = connected_components(same.unionByName(links)).select(
        F.col("user_id").alias("doc_id"), "component_id")
    return counts.join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one left of each group of similar ones: that with the
    smallest ``doc_id``. Columns are unchanged; rows without a ``doc_id`` stay."""
    found = similar_documents(docs, size, percent)
    dropped = found.where("component_id < doc_id").select("doc_id").distinct()
    dropped = _joinable(dropped, new_work_dir(docs.sparkSession, "near-copies"))
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
