"""From raw documents to packed training sequences, one stored stage after another."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.exact_dedup import drop_exact_copies
from tickflow.llm.language_id import UNKNOWN, identify_languages, learn_languages
from tickflow.llm.packing import pack
from tickflow.llm.shingles import drop_near_copies
from tickflow.llm.storage import shared_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which a language was found, that is, which hold letters at all."""
    whole = docs.select(F.struct("*").alias("doc"), "text")
    found = identify_languages(whole, learn_languages(docs), ["doc"])
    return found.where(F.col("lang_pred") != UNKNOWN).select("doc.*")


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of texts that share most of their five-word shingles."""
    return drop_near_copies(docs, width=5, percent=80)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all remaining documents in sequences of 4,096 tokens."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return pack(docs, file.read())


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", keep_one_exact_copy),
    ("near copies", keep_one_near_copy),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in `sf_dir`, each reading what the last one stored."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
