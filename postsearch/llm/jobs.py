"""Ready-to-run jobs over the ``documents`` table and its companions.

``job(spark, base_dir)`` reads the tables below ``base_dir``, applies one operator
with production settings to all rows and returns its result.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postsearch.llm import (benchmark_scan, content_sort, cross_parsing, license_rules, merkle_log, mixing,
                            personal_data, pseudo_likelihood, reshard, segment_sampling, shingle_join,
                            token_alignment, token_files)
from postsearch.session import ensure_checkpoint_dir, new_work_dir
from postsearch.sources.tables import table_path


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(table_path(base_dir, "documents"))


def token_files_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the corpus as Huffman-coded token files and summarise what they hold.

    The vocabulary is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    folder = new_work_dir(spark, "token-files")
    token_files.write_token_files(read_documents(spark, base_dir), folder,
                                  os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def licences_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every licence that a document states, with its licence sentences."""
    return license_rules.licences_of(read_documents(spark, base_dir))


def reshard_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Turn 20 shards dealt by source, one of them far too large, into 24 equal ones."""
    old_shard = F.crc32(F.coalesce("source", F.lit("")).cast("binary")) % 20
    shards = reshard.reshard(read_documents(spark, base_dir), old_shard, new_work_dir(spark, "shards"))
    return shards.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "old_shard")


def benchmark_passages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item and place."""
    return benchmark_scan.find_passages(read_documents(spark, base_dir),
                                        spark.read.parquet(table_path(base_dir, "benchmark")))


def pseudo_likelihood_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well each document's tokens can be told from their neighbours.

    The vocabulary is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path, folder = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), new_work_dir(spark, "tokens")
    (read_documents(spark, base_dir).select("doc_id", token_files.encoded_ids(F.col("text"), path).alias("ids"))
     .write.option("compression", "zstd").parquet(folder))
    tokens = spark.read.parquet(folder)
    network = pseudo_likelihood.train_network(tokens, Tokenizer.from_file(path).get_vocab_size())
    return (tokens.select("doc_id", pseudo_likelihood.scored(F.col("ids"), tokens, network).alias("found"))
            .select("doc_id", "found.log_prob", "found.n_tokens",
                    F.try_divide("found.log_prob", "found.n_tokens").alias("per_token")))


def near_copies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of documents whose 3-word shingles agree to 90 percent or more."""
    return shingle_join.similar_documents(read_documents(spark, base_dir), size=3, percent=90)


def exact_copies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays and the number of copies."""
    return content_sort.mark_copies(read_documents(spark, base_dir)).select(
        "row.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def personal_data_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    rows = read_documents(spark, base_dir).select("doc_id", personal_data.found_in(F.col("text")).alias("found"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(
            ":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))), ",")

    def of_kind(*kinds):
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    base = of_kind(*personal_data.ALWAYS)
    return rows.select(
        "doc_id", *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.ALWAYS],
        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"),
        F.array_max("found.score").alias("top_score"))


def language_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document its predicted language, learned from two thirds of the labels.

    Rows whose crc32 of ``doc_id`` leaves 1 when divided by 3 are held out, so the
    labels there measure the accuracy.
    """
    docs = read_documents(spark, base_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = cross_parsing.learn_languages(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        cross_parsing.language_of(F.col("text"), docs, model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def segmentations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two distinct sampled segmentations of every document, keyed by ``doc_id``, and
    whether each gives the text back when decoded."""
    return read_documents(spark, base_dir).select("doc_id", segment_sampling.sampled_segmentations(
        F.col("text"), F.col("doc_id"), segment_sampling.read_model()).alias("samples"))


def mixture_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a mix of all sources, weighted 5, 2 and 1 in turn, takes of every document."""
    return mixing.mix_sources(read_documents(spark, base_dir)).select(
        "row.doc_id", "size", "source_size", "target", "taken", "row.source")


def manifest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write a Merkle manifest of the corpus, a tree per language, and check every document.

    A third of the documents, by the crc32 of ``doc_id``, are checked as if someone had
    put their text in lower case; the proofs of those with capitals must fail.
    """
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    rows = read_documents(spark, base_dir).select(
        "doc_id", F.col("lang").alias("tree"), merkle_log.row_digest(*fields, F.col("text")).alias("digest"),
        F.when(altered, merkle_log.row_digest(*fields, lower)).alias("altered"))
    found = merkle_log.folded(F.coalesce("altered", "digest"), F.col("path"))
    return (merkle_log.write_manifest(rows, new_work_dir(spark, "manifest"), "doc_id")
            .select("doc_id", F.col("digest").alias("leaf"), "subroot", "root",
                    merkle_log.hex_sha256(merkle_log.siblings(F.col("path"))).alias("proof_sha256"),
                    found.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def token_alignment_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Align the byte-level tokens and the SentencePiece tokens of every document.

    The vocabularies are ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder
    that TOKENIZER_DIR names.
    """
    folder = new_work_dir(spark, "token-alignment")
    tokens = token_alignment.aligned_tokens(
        read_documents(spark, base_dir), *[os.path.join(os.environ["TOKENIZER_DIR"], name)
                                           for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")])
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    (tokens.withColumn("groups_sha256", digest).drop("groups")
     .write.option("compression", "zstd").parquet(folder))
    return token_alignment.link_counts(spark.read.parquet(folder)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_shared")
