"""Corpus jobs over a folder of tables; each takes a session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import (
    decontaminate, language_model, line_dedup, near_duplicates, nearest, packing, quality, repeated_passages, suffixes, token_files,
    tokenizer_alignment, whitening,
)
from reelhouse.llm.vectors import finite, of_one_length
from reelhouse.session import work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))


def token_file_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the corpus as token files and reads each document's place and checksum back."""
    path = work_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), path, _tokenizer("byte_bpe_50k.json"), end_id=2)
    return token_files.with_checksums(token_files.read_token_files(spark, path))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text counts and whether the quality rules keep it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    harmful = quality.learn_harmful_beginnings(docs, _table(spark, folder, "labels"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability")
    return quality.judge(docs, harmful=harmful).select("doc_id", *[f"quality.{n}" for n in names])


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates, and whether it is the one that stays."""
    return near_duplicates.group_near_duplicates(_table(spark, folder, "documents"))


def test_items_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain, one row per document and item."""
    items = decontaminate.split_answer(_table(spark, folder, "benchmark"))
    return decontaminate.find_test_items(_table(spark, folder, "documents"), items)


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat an earlier one, and a hash of what stays."""
    cleaned = repeated_passages.remove_repeated_passages(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log10 probability under a bigram model of the corpus, and under its words alone."""
    return language_model.score_documents(_table(spark, folder, "documents"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents share, with the documents that share them."""
    return suffixes.find_shared_passages(_table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus without lines that nearly repeat an earlier one."""
    return line_dedup.drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def _vectors(spark: SparkSession, folder: str) -> DataFrame:
    """``vec_id, vector``: the embeddings without those that are null or hold a null or non-finite entry."""
    rows = _table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return of_one_length(rows.where(finite("vector")), "vector")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding on its first 16 whitened components, fitted on every distinct vector once.

    Entries are whole numbers of 1/64, offset so that none is negative. ``deviation``
    is the squared distance from the mean, times the square of the number of vectors.
    """
    rows = whitening.whole_numbers(_vectors(spark, folder), "vector", scale=64, offset=1_000_000)
    fitted = whitening.fit_whitening(whitening.distinct_vectors(rows, "vector"), "vector", count=16)
    if fitted is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*[F.lit(float(v / fitted.total)) for v in fitted.variance])
    off = F.zip_with("vector", F.array(*[F.lit(s) for s in fitted.sums]), lambda x, s: x * F.lit(fitted.rows) - s)
    deviation = F.aggregate(off, F.lit(0).cast("long"), lambda a, d: a + d * d)
    return whitening.whiten(rows.withColumn("deviation", deviation), "vector", fitted).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.rows).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(explained, F.col("at") + 1).alias("explained"), F.lit(fitted.error).alias("identity_error"))


def tokenizer_alignment_digest(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a sentencepiece tokenizer cut each document, and how usual their pairs of ids are."""
    return tokenizer_alignment.align_tokenizers(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    rows = _vectors(spark, folder).where(F.exists("vector", lambda c: c != 0))
    return nearest.find_nearest(rows, rows.where("vec_id % 20 = 0"), k=20)
