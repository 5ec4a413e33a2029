"""Mix sources to target weights, measured in words.

Every row gets a random key from a hash of its content. Keys are uniform, so equal
ranges of them cut each source into parts of equal size, and sorting the parts sorts
the source. Prefix sums of the parts, then of the rows inside a part, say how many
words of the source lie before a row. A source gives whole epochs first, then rows in
key order until its budget is met to the word.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
#: A source is repeated at most this many times.
MAX_EPOCHS = 3
#: Each source is cut into 2 ** PART_BITS key ranges.
PART_BITS = 12
_GAP = r"[\x20\x09-\x0D]"


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.size(F.array_remove(F.split(text, _GAP + "+"), "")), F.lit(0)).cast("long")


def first_words(text: Column, words: Column) -> Column:
    """``text`` up to the end of its word number ``words``, white space kept."""
    pieces = F.split(text, f"(?<=[^\\x20\\x09-\\x0D])(?={_GAP})")
    return F.array_join(F.slice(pieces, 1, words.cast("int")), "")


def source_targets(totals: DataFrame, weights: Sequence[int] = WEIGHTS, epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to ``totals`` (source, source_size and more), one row per source.

    The sources, in code point order with null last, take ``weights`` in turn and
    share the sum of all sizes. No target exceeds ``epochs`` times its source; what is
    cut off goes to the others by weight. All uncapped targets are then the same
    multiple of their weight, so ordering the sources by the multiple at which they
    are full tells which are capped. The windows see one row per source.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.array(*map(F.lit, weights))
    full = F.struct(F.col("cap") / F.col("weight"), F.col("number"))
    everything = Window.partitionBy()
    smaller = Window.orderBy("full").rowsBetween(Window.unboundedPreceding, -1)
    shared = (totals.withColumn("number", number)
              .withColumn("weight", F.element_at(turn, (F.col("number") % len(weights) + 1).cast("int")))
              .withColumn("cap", F.col("source_size") * epochs).withColumn("full", full)
              .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(smaller), F.lit(0)))
              .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(smaller), F.lit(0)))
              # The multiple that holds if every smaller source is capped and this one is not.
              .withColumn("multiple", F.col("left") / F.col("open")))
    level = F.min(F.when(F.col("multiple") * F.col("weight") <= F.col("cap"), F.struct("full", "multiple"))).over(everything)
    return shared.select(*totals.columns, F.when(F.col("full") < level["full"], F.col("cap").cast("double"))
                         .otherwise(level["multiple"] * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[int] = WEIGHTS, epochs: int = MAX_EPOCHS) -> DataFrame:
    """How many words the mix takes of every row of ``docs`` (doc_id, text, source).

    Returns ``row`` (all columns of the input), ``size`` (its words), ``source_size``,
    ``target`` and ``taken``. ``taken`` counts repeats: whole copies, and for one row
    per source perhaps a part. Over a source it adds up to the target, rounded.
    A null text or one without words has size 0 and gives nothing; a null source is a
    source of its own. Rows equal in ``doc_id`` and text each count, and may change
    places. The same rows give the same mix in any order and partitioning. An empty
    table gives an empty result.
    """
    key = F.xxhash64("doc_id", "text")
    rows = docs.select(
        F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"), F.col("source"),
        # Null and every string as distinct strings, for joins on equal sources.
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"),
        count_words(F.col("text")).alias("size"), key.alias("key"),
        F.shiftrightunsigned(key, 64 - PART_BITS).alias("part"))
    parts = rows.groupBy("source_key", "source", "part").agg(F.sum("size").alias("held"))
    earlier = Window.partitionBy("source_key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = parts.groupBy("source_key", "source").agg(F.sum("held").alias("source_size"))
    limits = (parts.withColumn("ahead", F.coalesce(F.sum("held").over(earlier), F.lit(0)))
              .join(F.broadcast(source_targets(totals, weights, epochs)), "source_key")
              .select("source_key", "part", "ahead", "source_size", "target"))
    before = Window.partitionBy("source_key", "part").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, -1)
    budget = F.round("target").cast("long")
    whole = F.coalesce(F.try_divide(budget, F.col("source_size")).cast("long"), F.lit(0))
    rest = budget - whole * F.col("source_size") - F.col("ahead") - F.coalesce(F.sum("size").over(before), F.lit(0))
    # The shuffle for this join also serves the sort of the parts.
    return (rows.join(limits.hint("shuffle_hash"), ["source_key", "part"])
            .select("row", "size", "source_size", "target",
                    (whole * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))).alias("taken")))


def mixed_texts(mix: DataFrame) -> DataFrame:
    """The texts of a mix, one row per copy: ``row``, ``epoch`` (from 0) and ``text``,
    which is cut after its last word within the budget."""
    taken, size = F.col("taken"), F.col("size")
    copies = F.sequence(F.lit(0), F.ceil(taken / size).cast("int") - 1)
    return (mix.where("taken > 0").withColumn("epoch", F.explode(copies)).select(
        "row", "epoch", F.when(taken >= (F.col("epoch") + 1) * size, F.col("row.text"))
        .otherwise(first_words(F.col("row.text"), taken - F.col("epoch") * size)).alias("text")))
