"""Packing tokenised documents into training sequences of one length."""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.storage import cut
from tickflow.llm.texts import held, map_texts
from tickflow.llm.word_bpe import WordBpe

#: Pieces ranked in one task when their places are given out.
RANKED = 500_000


def pack_histogram(counts: dict[int, int], size: int) -> list[tuple[int, tuple[int, ...]]]:
    """Packing patterns, as (number of sequences, piece lengths), for `counts` pieces of each length.

    Lengths are placed longest first, each into the emptiest sequences open, many
    equal sequences at a time; new sequences open when even those have no room.
    """
    patterns: defaultdict[int, Counter] = defaultdict(Counter)  # by free room: how often each pattern occurs
    emptiest: list[int] = []

    def put(room: int, pattern: tuple, number: int) -> None:
        if room not in patterns:
            heapq.heappush(emptiest, -room)
        patterns[room][pattern] += number

    for length, left in sorted(counts.items(), reverse=True):
        placed = []
        while left:
            room = -emptiest[0] if emptiest else 0
            if room < length:
                placed.append((size - length, (length,), left))
                break
            pattern, number = patterns[room].popitem()
            used = min(left, number)
            if used < number:
                patterns[room][pattern] = number - used
            elif not patterns[room]:
                del patterns[room]
                heapq.heappop(emptiest)
            left -= used
            put(room - length, (*pattern, length), used)
        for new in placed:
            put(*new)
    return [(number, pattern) for group in patterns.values() for pattern, number in group.items()]


def slots(patterns: list[tuple[int, tuple[int, ...]]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), sorted: where the pieces of each length go by rank."""
    rows, next_rank, sequence = [], Counter(), 0
    for number, pattern in patterns:
        offset = 0
        for length in pattern:
            rows.append((length, next_rank[length], sequence, offset))
            next_rank[length] += number
            offset += length
        sequence += number
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def token_pieces(docs: DataFrame, tokenizer: str, end: int, size: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's token ids, closed by the id `end`, cut after each `size` ids.

    `tokenizer` is the text of a tokenizer file. Returns doc_id, start, length,
    ids_crc32 (of little-endian unsigned 32-bit ids) and doc_tokens. A null or
    empty text is one piece that holds `end` alone.
    """
    close = end.to_bytes(4, "little")

    def prepare():
        encoder = held(WordBpe, tokenizer)

        def function(texts):
            ids = [found + close for found in encoder.encode(texts)]
            return {"doc_tokens": [len(x) // 4 for x in ids],
                    "sums": [[crc32(x[at : at + 4 * size]) for at in range(0, len(x), 4 * size)] for x in ids]}

        return function

    found = map_texts(docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")), ["doc_id"], "text", prepare, "doc_tokens bigint, sums array<bigint>")
    start = (F.col("at") * size).cast("long")
    return found.select("doc_id", "doc_tokens", F.posexplode("sums").alias("at", "ids_crc32")).select(
        "doc_id", start.alias("start"), F.least(F.lit(size).cast("long"), F.col("doc_tokens") - start).alias("length"), "ids_crc32", "doc_tokens"
    )


def pack(docs: DataFrame, tokenizer: str, end: int = 2, size: int = 4096, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Places every token of `docs` in a sequence of at most `size` tokens.

    The pieces of `token_pieces` are packed by the histogram of their lengths, which
    has `size` entries at most; pieces of one length take its places by rank.
    Adds sequence_id and offset to the pieces. Repeated rows are packed like
    others, and an empty table gives no sequences.
    """
    pieces = cut(token_pieces(docs, tokenizer, end, size, key, text))
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    table = slots(pack_histogram(counts, size))

    # A length may hold most pieces, so ranks are counted in buckets and then shifted.
    buckets = sum(counts.values()) // RANKED + 1
    bucket = F.pmod(F.xxhash64("doc_id", "start"), F.lit(buckets))
    pieces = pieces.withColumn("bucket", bucket)
    sizes = pieces.groupBy("length", "bucket").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("bucket")) - F.col("count")
    sizes = sizes.select("length", "bucket", before.alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "start")) - 1
    ranked = pieces.withColumn("within", within).join(sizes, ["length", "bucket"])
    ranked = ranked.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("before") + F.col("within")).alias("rank"))

    def place(batches):
        marks = table[:, 0] << 48 | table[:, 1]
        for batch in batches:
            length, rank = (batch.column(name).to_numpy() for name in ("length", "rank"))
            row = table[np.searchsorted(marks, length << 48 | rank, "right") - 1]
            added = [pa.array(row[:, 2] + rank - row[:, 1]), pa.array(row[:, 3])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *added], names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    key_type = pieces.schema["doc_id"].dataType.simpleString()
    return ranked.mapInArrow(place, f"doc_id {key_type}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint")
