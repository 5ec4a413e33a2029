"""Exact deduplication by sorting documents on their content.

Spark samples splitters, cuts the rows into ranges of normalised text and sorts
every range externally, so equal texts become neighbours. Neighbouring texts are
compared whole; a run of equal texts is one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Copies of one text that a single task sorts; a longer run is cut into slices.
RUN_ROWS = 20_000
PREFIX_CHARS = 32


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case and nothing else changed; null becomes ''."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def mark_copies(docs: DataFrame, run_rows: int = RUN_ROWS) -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z.

    Returns one row per input row: ``row`` (all input columns as a struct, so no
    input name can clash), ``keep_id`` (the largest ``doc_id`` of the group),
    ``group_size``, ``kept`` and ``text_sha256`` (hex, of the normalised text).
    Exactly one row of each group is kept, also when a row occurs twice. A null
    text equals an empty one; a null ``doc_id`` is kept only if its group has no
    other id. An empty table gives an empty result.

    A text with more than ``run_rows`` copies is cut into slices by ``doc_id`` so
    that no task sorts it alone. At most 1/run_rows of all rows are such texts;
    their digests are broadcast with the group's totals, which join the slices.
    """
    digest = F.sha2(normalised(F.col("text")).cast("binary"), 256)
    long_runs = (docs.select(digest.alias("text_sha256"), "doc_id")
                 .groupBy("text_sha256")
                 .agg(F.count(F.lit(1)).alias("copies"), F.max("doc_id").alias("top_id"))
                 .where(F.col("copies") > run_rows))
    slices = F.ceil(F.col("copies") / run_rows)
    ranged = (docs.select(F.struct("*").alias("row"))
              .withColumn("text_sha256", F.sha2(normalised(F.col("row.text")).cast("binary"), 256))
              .join(F.broadcast(long_runs), "text_sha256", "left")
              .withColumn("prefix", F.substring(normalised(F.col("row.text")), 1, PREFIX_CHARS))
              .withColumn("slice", F.coalesce(F.pmod(F.xxhash64("row.doc_id"), slices), F.lit(0)))
              .repartitionByRange("prefix", "text_sha256", "slice"))
    run = (Window.partitionBy("prefix", "text_sha256", "slice", "content")
           .orderBy(F.col("row.doc_id").desc_nulls_last()))
    whole = run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    compared = (ranged.withColumn("content", normalised(F.col("row.text")))
                .withColumns({"first_id": F.first("row.doc_id").over(whole),
                              "rows": F.count(F.lit(1)).over(whole),
                              "place": F.row_number().over(run)}))
    keep_id = F.coalesce("top_id", "first_id")
    return compared.select(
        "row", keep_id.alias("keep_id"), F.coalesce("copies", "rows").alias("group_size"),
        ((F.col("place") == 1) & F.col("row.doc_id").eqNullSafe(keep_id)).alias("kept"),
        "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents with one row left of each group of equal texts, columns unchanged."""
    return mark_copies(docs).where("kept").select("row.*")
