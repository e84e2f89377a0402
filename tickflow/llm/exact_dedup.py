"""Exact de-duplication of documents by the ordered lists of their chunks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.storage import cut, store

#: A chunk has 1,024 characters at least and ends after the next sentence or line end, at 8,192 at most.
CHUNK = r"(?s).{1024,8192}?(?<=[.!?\n]\s)|.{1,8192}"


def exact_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", row: Column | None = None) -> DataFrame:
    """One row per row of `docs`: the group of equal texts that it belongs to and whether it stays.

    Texts are cut where their content says so, and each distinct chunk gets one
    identifier, verified by its SHA-256. Texts are equal when their ordered
    identifier lists are equal; only digests are shuffled, never a text.

    Null texts count as empty, and all empty texts are equal. Of a group the
    row with the largest `key` stays (a null key is the smallest; of rows that
    repeat a key exactly one stays). Other columns of `docs` are ignored.

    Returns doc_id, keep_id, group_size, kept, text_sha256 and row_number, which is
    `row`, a different number in each row of `docs`, or made here. An empty table
    gives no rows.
    """
    row = F.monotonically_increasing_id() if row is None else row
    whole = F.coalesce(F.col(text), F.lit(""))
    chunks = F.transform(F.regexp_extract_all(whole, F.lit(CHUNK), F.lit(0)), lambda c: F.unhex(F.sha2(c, 256)))
    rows = cut(docs.select(row.alias("row_number"), F.col(key).alias("doc_id"), F.sha2(whole, 256).alias("text_sha256"), chunks.alias("chunks")))

    placed = rows.select("row_number", F.posexplode("chunks").alias("place", "digest"))
    short = F.xxhash64("digest")
    known = placed.groupBy("digest").agg(F.count("*").alias("uses")).withColumn("short", short)
    nth = F.row_number().over(Window.partitionBy("short").orderBy("digest"))
    chunk_ids = known.select("digest", F.struct("short", nth.alias("nth")).alias("chunk_id"))
    recipes = (
        placed.join(chunk_ids, "digest")
        .groupBy("row_number")
        .agg(F.sort_array(F.collect_list(F.struct("place", "chunk_id"))).alias("recipe"))
        .select("row_number", F.col("recipe.chunk_id").alias("recipe"))
    )
    listed = rows.drop("chunks").join(recipes, "row_number", "left")
    listed = cut(listed.withColumn("recipe", F.coalesce("recipe", F.array().cast("array<struct<short:bigint,nth:int>>"))))
    groups = listed.groupBy("recipe").agg(
        F.max(F.struct("doc_id", "row_number")).alias("last"), F.count("*").alias("group_size")
    )
    return listed.join(groups, "recipe").select(
        "doc_id",
        F.col("last.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row_number") == F.col("last.row_number")).alias("kept"),
        "text_sha256",
        "row_number",
    )


def drop_exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with one row of each group of equal texts, chosen as in `exact_groups`.

    All columns are kept as they are, whatever their names. Rows are numbered once and stored
    with their numbers, so the result does not depend on how Spark cuts `docs` into tasks. An empty
    table stays empty.
    """
    numbered = store(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")))
    texts = numbered.select("row", F.col("doc").getField(key).alias("doc_id"), F.col("doc").getField(text).alias("text"))
    dropped = exact_groups(texts, row=F.col("row")).where(~F.col("kept")).select(F.col("row_number").alias("row"))
    return numbered.join(dropped, "row", "left_anti").select("doc.*")
