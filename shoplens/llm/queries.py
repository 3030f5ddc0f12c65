"""The operators of this package over the tables of a data folder.

Each function takes (spark, data_dir).  `documents` has doc_id, text, lang, source and n_chars.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplens.llm import (
    curve_shards, decontamination, jaccard_join, licence_scan, licence_texts, permutation_index, personal_data,
    prefix_tree, quality, repeated_passages, sentence_pieces, spelling_variants, web_archive,
)
from shoplens.session import scratch_path

PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _first(frame: DataFrame, *names: str) -> DataFrame:
    """The frame with these columns first."""
    return frame.select(*names, *[c for c in frame.columns if c not in names])


def piece_model_path() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and disclosing terms in every document."""
    return personal_data.find_personal_data(_table(spark, data_dir, "documents"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near duplicates of each other."""
    return jaccard_join.near_duplicates(_table(spark, data_dir, "documents"))


def licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence texts and notices in every document."""
    known = spark.createDataFrame(licence_texts.LICENCE_TEXTS, "license_id string, text string")
    return licence_scan.scan_licences(_table(spark, data_dir, "documents"), known)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is good enough to keep."""
    return _first(quality.judge_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")),
                  "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain passages of benchmark items."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without passages found elsewhere: word counts and a digest."""
    return repeated_passages.remove_repeats(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of equal row counts along a Hilbert curve over source, language and length."""
    shards = curve_shards.assign_shards(_table(spark, data_dir, "documents"), 8, ["source", "lang", "n_chars"])
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back."""
    archives = web_archive.write_archives(_table(spark, data_dir, "pages"), scratch_path(spark, "warc"))
    return _first(web_archive.read_archives(archives), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return sentence_pieces.encode_documents(_table(spark, data_dir, "documents").select("doc_id", "text"), piece_model_path()).drop("text")


def spelling_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of all documents with their more frequent spelling."""
    return spelling_variants.spelling_variants(_table(spark, data_dir, "documents"))


def conversation_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix tree of all conversations.  Each group of five shares the first turns of its
    first member, from none to eight of them."""
    paths = prefix_tree.turn_paths(_table(spark, data_dir, "conversations"))
    conv = F.col("conv_id")
    return prefix_tree.prefix_tree(prefix_tree.with_shared_heads(
        paths, F.pmod(F.crc32(conv.cast("string").cast("binary")), F.lit(9)).cast("int"), conv - conv % 5, 8))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = _table(spark, data_dir, "embeddings")
    return permutation_index.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
