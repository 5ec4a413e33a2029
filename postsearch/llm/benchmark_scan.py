"""Find passages of a benchmark inside documents.

Windows the size of a benchmark item get a 64-bit SimHash. Fingerprints are
matched through four 16-bit blocks: within a distance of 15 bits at least one
block differs in three bits or fewer, and such blocks meet when one side is
varied by one bit and the other by two. Candidates are then compared exactly.

A window can only be similar enough to an item if it has a shingle in common with
it, so windows are laid where a document has a shingle of the benchmark, in the
position that the shingle has in its item. Everything runs on built-in functions.
Arrays are unnested with ``explode_outer``: for a plain ``explode`` the optimizer adds
a filter that computes the whole array, words and all, a second time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsearch.session import ensure_checkpoint_dir

SHINGLE = 5
BLOCKS, BLOCK_BITS = 4, 16
RADIUS = 15
#: Shingles of a benchmark that are broadcast to every task (16 bytes each).
BROADCAST_SHINGLES = 2_000_000


def words_of(text: Column) -> Column:
    """Words (runs of letters and digits) in lower case."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def shingle_at(words: Column, place: Column) -> Column:
    return F.xxhash64(*[F.get(words, place + step) for step in range(SHINGLE)])


def places(words: Column) -> Column:
    """Positions of all shingles, first 0; null for a text of fewer than SHINGLE words."""
    return F.when(F.size(words) >= SHINGLE, F.sequence(F.lit(0), F.size(words) - SHINGLE))


def with_weighted_shingles(rows: DataFrame, words: str, name: str) -> DataFrame:
    """Add the shingles of ``words``, weighted by how often they occur: the n-th
    occurrence of one is an element of its own, so set operations respect weights."""
    hashes = F.transform(places(F.col(words)), lambda place: shingle_at(F.col(words), place))
    return rows.withColumn("hashes", hashes).withColumn(name, F.transform(
        "hashes", lambda value, at: F.xxhash64(value, F.size(F.filter(
            F.slice("hashes", F.lit(1), at), lambda other: other == value))))).drop("hashes", words)


def simhash(shingles: Column) -> Column:
    """64 majority votes over the bits of all shingles."""
    def vote(bit: Column) -> Column:
        ones = F.aggregate(shingles, F.lit(0), lambda total, value: total + F.getbit(value, bit))
        return F.when(2 * ones > F.size(shingles), F.expr("1L")).otherwise(F.expr("0L"))

    bits = F.transform(F.sequence(F.lit(0), F.lit(63)), vote)
    return F.aggregate(bits, F.expr("0L"), lambda total, bit: F.shiftleft(total, 1).bitwiseOR(bit))


def block_keys(fingerprint: Column, changed: int) -> Column:
    """All (block number, block) pairs with up to ``changed`` bits of the block flipped."""
    flips = [mask for mask in range(1 << BLOCK_BITS) if mask.bit_count() <= changed]
    blocks = F.array(*[F.struct(
        F.lit(at).alias("at"),
        F.shiftrightunsigned(fingerprint, at * BLOCK_BITS).bitwiseAND((1 << BLOCK_BITS) - 1).alias("bits"))
        for at in range(BLOCKS)])
    return F.flatten(F.transform(blocks, lambda block: F.transform(
        F.lit(flips), lambda flip: F.struct(block["at"].alias("at"),
                                            block["bits"].bitwiseXOR(flip.cast("long")).alias("bits")))))


def find_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Documents that hold a passage as similar to a benchmark item as ``similarity``.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored. Similarity is the weighted Jaccard
    similarity of five-word shingles between the item and an item-sized window.
    Returns one row per document and item: ``doc_id, item_id, start_word, n_words,
    similarity`` for the most similar window, the earliest among equals. Null and
    empty texts, and items shorter than five words, match nothing; an empty table
    on either side gives an empty result. Repeated rows count once.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    items = (benchmark.select("item_id", words_of(F.col("text")).alias("words"))
             .where(F.size("words") >= SHINGLE))
    marks = items.select(F.size("words").alias("n_words"), "words", F.explode_outer(places(F.col("words"))).alias("offset"))
    marks = marks.select(shingle_at(F.col("words"), F.col("offset")).alias("mark"), "offset", "n_words").distinct()
    if marks.count() <= BROADCAST_SHINGLES:
        marks = F.broadcast(marks)

    texts = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    start = F.greatest(F.col("place") - F.col("offset"), F.lit(0))
    windows = (texts.select("doc_id", "words", F.explode_outer(places(F.col("words"))).alias("place"))
               .where(F.col("place").isNotNull())
               .withColumn("mark", shingle_at(F.col("words"), F.col("place")))
               .join(marks, "mark")
               .select("doc_id", start.alias("start_word"), "n_words",
                       F.slice("words", start + 1, F.col("n_words")).alias("window"))
               .groupBy("doc_id", "start_word", "n_words").agg(F.min("window").alias("window"))
               .where(F.size("window") >= SHINGLE))

    def fingerprinted(rows: DataFrame, words: str, shingles: str, print_: str, changed: int) -> DataFrame:
        rows = with_weighted_shingles(rows, words, shingles)
        # Written out, or conditions of the join below would be pushed down and
        # compute the whole chain of arrays once per condition and element.
        rows = rows.withColumn(print_, simhash(F.col(shingles))).checkpoint()
        return rows.withColumn("block", F.explode_outer(block_keys(F.col(print_), changed)))

    known = fingerprinted(items, "words", "item_shingles", "item_print", 2)
    seen = fingerprinted(windows, "window", "window_shingles", "window_print", 1)
    common = F.size(F.array_intersect("window_shingles", "item_shingles"))
    reached = common / (F.size("window_shingles") + F.size("item_shingles") - common)
    best = F.struct("similarity", (-F.col("start_word")).alias("place"), "n_words")
    return (seen.join(known, "block")
            .where(F.bit_count(F.col("window_print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
            .withColumn("similarity", reached)
            .where(F.col("similarity") >= similarity)
            .groupBy("doc_id", "item_id").agg(F.max(best).alias("best"))
            .select("doc_id", "item_id", (-F.col("best.place")).alias("start_word"),
                    F.col("best.n_words").alias("n_words"), F.col("best.similarity").alias("similarity")))
