"""Prepare a corpus for training: from raw documents to sampled token sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is written
as Parquet and read again as the next stage's ``docs``. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsearch.llm import benchmark_scan, content_sort, cross_parsing, segment_sampling, shingle_join
from postsearch.session import ensure_checkpoint_dir, new_work_dir
from postsearch.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no learned language: those without text or without a letter."""
    model = cross_parsing.learn_languages(docs)
    found = cross_parsing.language_of(F.col("text"), docs, model)
    return docs.where(found["lang"] != cross_parsing.UNKNOWN)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return content_sort.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles agree to 80 percent."""
    return shingle_join.drop_near_copies(docs, size=5, percent=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = benchmark_scan.find_passages(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def sample_segmentations(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two sampled segmentations of every document that is left."""
    return docs.select("doc_id", segment_sampling.sampled_segmentations(
        F.col("text"), F.col("doc_id"), segment_sampling.read_model()).alias("samples"))


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("segmentation sampling", sample_segmentations),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared folder and read again."""
    ensure_checkpoint_dir(spark)
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
