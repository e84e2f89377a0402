"""Sets of word shingles, and their join by Jaccard similarity."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.blocks import compare_blocks
from tickflow.llm.components import connected_components
from tickflow.llm.storage import cut
from tickflow.llm.texts import Words, map_texts, slices

#: Shingles whose overlaps are counted at once.
FRAGMENT = 4096
#: Odds at which a similar pair may agree in no fragment that counts.
MISSED = 1e-6
#: Most orders for one size; where more were needed, thinner fragments count too.
ORDERS = 16


def mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct `width`-word shingles.

    Words are runs of anything but ASCII white space, A-Z in lower case. A text of
    fewer words has its whole sequence as one shingle, and one without words none.
    """
    words = Words.lower_ascii(texts)
    hashes = np.array([xxhash.xxh3_64_intdigest(word) for word in words.distinct], np.uint64)[words.places]
    rolled = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for at in range(width):
        rolled = mix(rolled + hashes[at : at + len(rolled)])
    sets = []
    for start, end in zip(words.starts[:-1], words.starts[1:]):
        if end - start >= width:
            sets.append(np.unique(rolled[start : end - width + 1]))
        elif end > start:
            whole = np.array([end - start], np.uint64)
            for value in hashes[start:end]:
                whole = mix(whole + value)
            sets.append(whole)
        else:
            sets.append(hashes[:0])
    return sets


def miss_odds(common: int, differing: int, number: int, least: int) -> float:
    """Odds that none of `number` fragments holds `least` or more of the `common` shingles and no differing one."""
    free = np.zeros(number + 1)  # by how many fragments hold no differing shingle
    free[number] = 1
    for _ in range(differing):
        taken = free * np.arange(number + 1) / number
        free -= taken
        free[:-1] += taken[1:]
    left = np.zeros(common + 1)  # by how many common shingles are left when all free fragments so far got too few
    left[common], have, missed = 1, np.arange(common + 1), free[0]
    for count in range(1, number):
        share = 1 / (number - count + 1)
        got = left * (1 - share) ** have
        left = got.copy()
        for k in range(1, min(least, common + 1)):
            got = got * (have - k + 1) / k * (share / (1 - share))
            left[:-k] += got[k:]
        missed += free[count] * left.sum()
    return float(missed)


class Partition:
    """Cuts the order of all shingles into so many fragments that similar sets agree in a whole one.

    Sets of one size level, or of neighbouring ones, that reach the similarity of
    `percent` differ in at most `differing(level)` shingles, so with more fragments
    than that at least one holds the same shingles in both. Fragments with few
    shingles would also join documents that only share a passage, and are passed
    over. Similar sets may agree in such fragments alone, so the shingles are cut in
    several orders, which follow hashes: as many as it takes to bring the odds that
    a similar pair agrees in none down to `MISSED`, for the worst pair of each level.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.borders = [1]
        while self.borders[-1] < 1 << 40:
            self.borders.append(self.borders[-1] * 100 // percent + 1)
        self.cuts: list[tuple[int, int]] = [(0, 0)]
        for level in range(1, len(self.borders)):
            self.cuts.append(self._cut(level))
            if self.differing(level) >= (60 if self.cuts[-1][0] == 1 else 400):  # larger sets have better odds
                break

    def level(self, size: int) -> int:
        """Sets that reach the similarity are at most one level apart."""
        return int(np.searchsorted(self.borders, size, "right"))

    def differing(self, level: int) -> int:
        """Most shingles that are in one set only, in pairs whose larger set is of `level`."""
        union = 2 * (self.borders[level] - 1) * 100 // (100 + self.percent)
        return union * (100 - self.percent) // 100

    @staticmethod
    def fragments(differing: int) -> int:
        return differing + (1 if differing <= 24 else 6)

    def _cut(self, level: int) -> tuple[int, int]:
        """(orders, least shingles of a fragment that counts) for pairs whose larger set is of `level`."""
        most, smallest = self.differing(level), self.borders[level - 1]
        if not most:
            return 0, 0
        apart = 100 - self.percent
        few = smallest * apart // 100
        unions = [smallest] * (few > 0) + [-(-100 * k // apart) for k in range(few + 1, most + 1, 1 + (most - few) // 8)]
        for least in range(2 if most <= 1 else 3 if most <= 3 else 4 if most < 60 else 6, 0, -1):
            odds = max(miss_odds(union - union * apart // 100, union * apart // 100, self.fragments(most), least) for union in unions)
            orders = math.ceil(math.log(MISSED) / math.log(odds)) if 0 < odds < 1 else 1 if odds <= 0 else ORDERS + 1
            if orders <= ORDERS:
                break
        return orders, least

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """A key for each fragment of `shingles` that counts, for this level and the next."""
        level, found = self.level(len(shingles)), [shingles[:0]]
        for at in (level, level + 1):
            differing = self.differing(at)
            if not differing:  # only equal sets reach the similarity
                continue
            (orders, least), number = self.cuts[min(at, len(self.cuts) - 1)], self.fragments(differing)
            for order in range(orders):
                placed = shingles if not order else np.sort(mix(shingles + np.uint64(order)))
                fragment = (placed >> np.uint64(32)) * np.uint64(number) >> np.uint64(32)
                starts = np.searchsorted(fragment, np.arange(number + 1, dtype=np.uint64))
                sums = np.concatenate([placed[:1] * np.uint64(0), np.cumsum(mix(placed + np.uint64(at)))])
                counts = np.flatnonzero(np.diff(starts) >= least)
                found.append(mix(sums[starts[counts + 1]] - sums[starts[counts]] + np.uint64(order)))
        return np.concatenate(found)


def _settle(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer (key, owner) rows that connect the same owners: each key once, and each link once under a key of its own."""
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    new = np.r_[True, keys[1:] != keys[:-1]]
    least = owners[np.flatnonzero(new)][np.cumsum(new) - 1]
    links = np.unique(np.stack([owners[~new], least[~new]]), axis=1)
    links = links[:, links[0] != links[1]]
    own = mix(mix(links[0].astype(np.uint64)) + links[1].astype(np.uint64))
    return np.concatenate([keys[new], own, own]), np.concatenate([owners[new], *links])


def candidate_groups(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Groups (node, component) of the documents (doc_id, text) that agree in some fragment, directly or through others.

    Each task first settles its own documents, so a key that very many documents
    share leaves it once.
    """
    partition = Partition(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, whole = batch.column(0).to_numpy(), batch.column(1).cast(pa.string())
            keys, owners = [], []
            for start, end in slices(whole):
                for owner, one in zip(ids[start:end], shingle_sets(whole.slice(start, end - start), width)):
                    keys.append(partition.keys(one) if len(one) else one)
                    owners.append(np.full(len(keys[-1]), owner))
            if sum(map(len, keys)):
                key, owner = _settle(np.concatenate(keys), np.concatenate(owners))
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(owner)], names=["key", "a"])

    least = F.min("a").over(Window.partitionBy("key"))
    return connected_components(texts.mapInArrow(run, "key bigint, a bigint").withColumn("b", least).select("a", "b"))


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Shingles that each two of `sets` share, counted by fragments of the order and summed."""
    column = np.unique(np.concatenate(sets), return_inverse=True)[1]
    row = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.bincount(column)[column] > 1
    total = np.diag(np.bincount(row[~shared], minlength=len(sets)))
    row, column = row[shared], np.cumsum(np.diff(column[shared], prepend=-1) > 0) - 1
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, FRAGMENT):
        a, b = np.searchsorted(column, [start, start + FRAGMENT])
        held = np.zeros((len(sets), int(column[b - 1]) + 1 - start), np.float32)
        held[row[a:b], column[a:b] - start] = 1
        total += (held @ held.T).astype(np.int64)
    return total


def _groups(ids: np.ndarray, similar: np.ndarray) -> np.ndarray:
    """For each of `ids` the least one that it reaches over the links in `similar`."""
    groups = ids.copy()
    while True:
        near = np.where(similar, groups[None, :], groups[:, None]).min(axis=1)
        if (near == groups).all():
            return groups
        groups = near


def similar_links(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join those `members` (group, doc_id, shingles) of a group which reach the similarity.

    What is returned joins the documents; it does not list every similar pair.
    """

    def compare(rows: list[tuple], across: bool) -> pa.RecordBatch:
        ids, second = np.array([row[1] for row in rows]), np.array([row[0] for row in rows])
        sets = [np.frombuffer(row[2], np.uint64) for row in rows]
        size, shared = np.array(list(map(len, sets))), _overlaps(sets)
        similar = 100 * shared >= percent * (size[:, None] + size[None, :] - shared)
        groups = _groups(ids, similar & (second[:, None] != second[None, :]) if across else similar)
        moved = groups != ids
        return pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(groups[moved])], names=["a", "b"])

    return compare_blocks(members, "group", "doc_id", ["shingles"], compare, "a bigint, b bigint")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of documents whose sets of `width`-word shingles have a Jaccard similarity of `percent` or more.

    The order of all shingles is cut into fragments. Documents that agree in a whole
    fragment are compared: their overlaps are counted fragment by fragment and summed
    for each pair. Of equal sets only one takes part. The odds that a similar pair is left
    out are one in a million at most.

    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable by
    links, itself included. A null or empty text, or one of white space, has no
    shingles and no links. Rows that repeat a doc_id count as one document; a null
    doc_id links with nothing. Other columns of `docs` are ignored.
    """
    texts = docs.select(F.col(key).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def digests():
        def function(found):
            sets = shingle_sets(found, width)
            sums = [[int(mix(one + np.uint64(salt)).sum().view(np.int64)) for one in sets] for salt in (1, 2)]
            return {"n_shingles": list(map(len, sets)), "x": sums[0], "y": sums[1]}

        return function

    sets = cut(map_texts(texts, ["doc_id"], "text", digests, "n_shingles bigint, x bigint, y bigint"))
    full = sets.where("doc_id is not null and n_shingles > 0")
    equal = full.groupBy("n_shingles", "x", "y").agg(F.min("doc_id").alias("b"))
    copies = cut(full.join(equal, ["n_shingles", "x", "y"]).where("doc_id != b").select(F.col("doc_id").alias("a"), "b"))

    named = texts.where("doc_id is not null")
    members = candidate_groups(named, width, percent).withColumnRenamed("component", "group")
    members = members.join(copies, F.col("node") == F.col("a"), "left_anti")

    def shingles():
        return lambda found: {"shingles": [one.tobytes() for one in shingle_sets(found, width)]}

    compared = named.join(members, F.col("doc_id") == F.col("node")).select("group", "doc_id", "text")
    links = similar_links(map_texts(compared, ["group", "doc_id"], "text", shingles, "shingles binary"), percent)
    groups = connected_components(links.union(copies))
    return sets.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with one document of each group of `similar_documents`, that with the smallest key; all columns are kept."""
    copies = similar_documents(docs, width, percent, key, text).where("doc_id != component_id").select(F.col("doc_id").alias("copy"))
    return docs.join(copies, docs[key] == copies["copy"], "left_anti")
