"""Near-duplicate embeddings by randomly rotated binary codes."""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.blocks import compare_blocks
from tickflow.llm.components import connected_components
from tickflow.llm.storage import cut

#: Vectors of a label that share a band's key on average.
BUCKET = 512
#: Odds that a pair exactly at the threshold shares no band's key.
MISSED = 1e-5
#: Standard deviations allowed for between an estimated and the true cosine.
DEVIATIONS = 6.0


def bands(vectors: int, threshold: float) -> tuple[int, int]:
    """(bands, bits in each band's key) for labels of up to so many vectors."""
    bits = max(0, math.ceil(math.log2(max(1, vectors) / BUCKET)))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return (1 if agree == 1 else math.ceil(math.log(MISSED) / math.log(1 - agree))), bits


@lru_cache(maxsize=16)
def rotation(dimension: int, number: int = 0) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    return np.linalg.qr(np.random.default_rng([dimension, number]).normal(size=(dimension, dimension)))[0]


def band_keys(vectors: np.ndarray, number: int, bits: int) -> np.ndarray:
    """One key for each vector and band, made of the signs of rotated coordinates."""
    dimension = vectors.shape[1]
    turned = [vectors @ rotation(dimension, at) for at in range(-(-number * bits // dimension) or 1)]
    signs = (np.concatenate(turned, axis=1)[:, : number * bits] > 0).reshape(len(vectors), number, bits)
    return signs @ (1 << np.arange(bits, dtype=np.int64))


def cosines(vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Cosine of each two unit vectors, exact for those that may reach `threshold`, 0 for others.

    A code holds the signs of a vector's rotated coordinates and, as its correction,
    the cosine between the vector and its code. Dividing by the correction makes
    estimates unbiased, and it bounds their deviation.
    """
    dimension = vectors.shape[1]
    turned = vectors @ rotation(dimension)
    codes = np.where(turned > 0, 1.0, -1.0) / math.sqrt(dimension)
    correction = (codes * turned).sum(axis=1)
    estimate = codes @ turned.T / correction[:, None]
    deviation = np.sqrt(np.maximum(0, 1 - correction**2) / max(1, dimension - 1)) / correction
    one, two = np.nonzero(estimate + DEVIATIONS * deviation[:, None] >= threshold)
    exact = np.zeros_like(estimate)
    for start in range(0, len(one), 100_000):
        a, b = one[start : start + 100_000], two[start : start + 100_000]
        exact[a, b] = np.einsum("ij,ij->i", vectors[a], vectors[b])
    return np.maximum(exact, exact.T)


def similar_vectors(table: DataFrame, threshold: float = 0.93, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Groups of vectors with equal labels whose cosine is `threshold` or more.

    Equal vectors are compared once. Vectors meet if they share a key made of some
    signs of their codes; keys get longer and more numerous with the table, so that
    a pair at the threshold is missed with odds of `MISSED` at every size. Codes then
    decide which pairs need their exact cosine, taken in double precision.

    Returns vec_id, n_links (other vectors linked directly), component_id (smallest
    vec_id reachable, itself included) and kept (vec_id is component_id). Vectors that
    are null, empty or zero or hold null or non-finite components link with nothing,
    nor do vectors without a label or vec_id, or of different lengths. Other columns
    are ignored.
    """
    rows = table.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"), F.col(label).alias("label"))
    good = rows.where("vec_id is not null and label is not null and vector is not null")
    good = good.where("forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x != 0)")
    equal = cut(good.groupBy("label", "vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")))
    most = equal.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    number, bits = bands(most, threshold)

    def keyed(batches):
        for batch in batches:
            vectors = batch.column(0).to_pylist()
            keys = [band_keys(np.array([v]) / np.linalg.norm(v), number, bits)[0] for v in vectors]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.list_(pa.int64()))], names=[*batch.schema.names, "keys"])

    label_type = rows.schema["label"].dataType.simpleString()
    coded = equal.select("vector", "label", "first", "copies").mapInArrow(keyed, f"vector array<double>, label {label_type}, first bigint, copies bigint, keys array<bigint>")
    banded = coded.select("*", F.posexplode("keys").alias("band", "band_key")).withColumn("bucket", F.xxhash64("label", F.size("vector"), "band", "band_key"))

    def compare(found: list[tuple], across: bool) -> pa.RecordBatch:
        second, ids, vectors, copies, band, keys = map(np.array, zip(*found))
        vectors = vectors / np.linalg.norm(vectors, axis=1)[:, None]
        linked = np.triu(cosines(vectors, threshold) >= threshold, 1)
        one, two = np.nonzero(linked & (second[:, None] != second[None, :]) if across else linked)
        first = np.argmax(keys[one] == keys[two], axis=1) == band[0]  # a pair counts in the first band that it shares
        one, two = one[first], two[first]
        links = np.bincount(one, copies[two], len(ids)) + np.bincount(two, copies[one], len(ids))
        least = ids.copy()
        while len(one):
            before = least.copy()
            np.minimum.at(least, one, least[two])
            np.minimum.at(least, two, least[one])
            if (before == least).all():
                break
        some = links > 0
        return pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some].astype(np.int64)), pa.array(least[some])], names=["first", "links", "least"])

    found = cut(compare_blocks(banded, "bucket", "first", ["vector", "copies", "band", "keys"], compare, "first bigint, links bigint, least bigint"))
    groups = connected_components(found.select(F.col("first").alias("a"), F.col("least").alias("b")))
    others = equal.join(found.groupBy("first").agg(F.sum("links").alias("links")), "first", "left").join(groups, F.col("first") == F.col("node"), "left")
    known = others.select(
        F.col("label").alias("_label"), F.col("vector").alias("_vector"), F.coalesce("component", "first").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    result = rows.join(known, (F.col("label") == F.col("_label")) & (F.col("vector") == F.col("_vector")) & F.col("vec_id").isNotNull(), "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
