"""Prepares a document corpus for training, from raw texts to packed sequences.

Each stage takes the session, the documents that the stage before it kept, and the
folder of tables. Results lie in Parquet between stages, so a lost executor costs
one stage's work at most; each is removed once the next stage has written its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import decontaminate, line_dedup, near_duplicates, packing, quality
from reelhouse.session import WorkTables


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    harmful = quality.learn_harmful_beginnings(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.keep_good(docs, harmful=harmful)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops lines that repeat an earlier one, and documents of which nothing is left."""
    cleaned = line_dedup.drop_repeated_lines(docs).where("n_lines_removed = 0 or text rlike '[^\\\\s]'")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    items = decontaminate.split_answer(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return decontaminate.drop_contaminated(docs, items)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the tokens of every document in sequences of 4096."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_test_items),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Takes the ``documents`` table through all stages and returns the placed pieces."""
    docs, work = spark.read.parquet(f"{sf_dir}/documents.parquet"), WorkTables(spark)
    for name, stage in STAGES:
        table = name.replace(" ", "-")
        docs = work.store(stage(spark, docs, sf_dir), table)
        work.drop_all_but(table)
    return docs
