"""Corpus preparation over the stored tables: each function takes a session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm import byte_bpe, token_counts
from tickflow.llm.class_model import score_documents
from tickflow.llm.exact_dedup import exact_groups
from tickflow.llm.language_id import identify_languages, learn_languages
from tickflow.llm.lexical_search import search
from tickflow.llm.main_text import extract_main_text
from tickflow.llm.packing import pack
from tickflow.llm.shingles import similar_documents
from tickflow.llm.vectors import similar_vectors


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(parts: int):
    return F.crc32(F.col("doc_id").cast("string")) % parts == 2


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of embeddings with equal labels and a cosine of 0.93 or more."""
    return similar_vectors(_table(spark, sf_dir, "embeddings"), 0.93)


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document with the one that stays for its text."""
    return exact_groups(_table(spark, sf_dir, "documents")).drop("row_number")


def class_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's probability under a class bigram model learned from six sevenths of them."""
    scores = score_documents(_table(spark, sf_dir, "documents"), ~_held_out(7))
    return scores.withColumn("training", ~F.col("training")).withColumnRenamed("training", "held_out")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles have a Jaccard similarity of 0.85 or more."""
    return similar_documents(_table(spark, sf_dir, "documents"), width=4, percent=85)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pieces of all documents and their places in sequences of 4,096 tokens."""
    with open(_tokenizer("word_bpe_49k.json"), encoding="utf-8") as file:
        return pack(_table(spark, sf_dir, "documents"), file.read(), end=2, size=4096)


def byte_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes that they decode to."""
    ranks = byte_bpe.read_ranks(_tokenizer("byte_bpe_multi_50k.tiktoken"))
    encoded = byte_bpe.encode_texts(_table(spark, sf_dir, "documents"), ranks, ["doc_id"])
    ids = encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    decoded = byte_bpe.decode_ids(ids, ranks, ["doc_id", "n_tokens", "ids_sha256"])
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def unigram_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's number of tokens in its best segmentation by a unigram vocabulary."""
    pieces = token_counts.read_pieces(_tokenizer("piece_bpe_32k.model"))
    return token_counts.count_tokens(_table(spark, sf_dir, "documents"), pieces, ["doc_id"])


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of each web page."""
    return extract_main_text(_table(spark, sf_dir, "pages"), ["page_id", "url"])


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of them."""
    docs = _table(spark, sf_dir, "documents")
    samples = learn_languages(docs.where(~_held_out(4)))
    return identify_languages(docs.withColumn("held_out", _held_out(4)), samples, ["doc_id", "held_out"])


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
