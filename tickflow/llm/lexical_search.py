"""Ranked lexical search of many items at once, by a tree over the items and one over the documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tickflow.llm.storage import store
from tickflow.llm.texts import Words, map_texts

#: Items searched for in one pass over the documents.
BLOCK = 500
#: Items and documents in a leaf of their tree.
ITEMS, DOCS = 4, 32
#: Entries of the matrix that holds the documents compared at once.
CELLS = 16_000_000
#: Stands for a missing document key, which comes last among equal scores.
NO_KEY = 2**63 - 1
#: Terms are runs of ASCII letters and digits and of everything beyond ASCII; other bytes become spaces.
TERM_BYTES = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)


def split_terms(texts: pa.Array) -> Words:
    """The terms of each text, A-Z in lower case."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    spaced = pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(TERM_BYTES[data]))
    return Words.lower_ascii(spaced)


def term_counts(docs: DataFrame, terms: list[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n (all terms of the document, with repeats) and the places in `terms` and frequencies of those it holds."""
    number = {term: at for at, term in enumerate(terms)}

    def function(texts: pa.Array) -> dict:
        words = split_terms(texts)
        ids = np.fromiter((number.get(word, -1) for word in words.distinct), np.int64, len(words.distinct))[words.places]
        owner = np.repeat(np.arange(len(texts)), np.diff(words.starts))
        found, times = np.unique((owner * len(terms) + ids)[ids >= 0], return_counts=True)
        ends = np.searchsorted(found, np.arange(len(texts) + 1) * len(terms)).astype(np.int32)
        return {"n": np.diff(words.starts), "terms": pa.ListArray.from_arrays(ends, found % len(terms)),
                "times": pa.ListArray.from_arrays(ends, times)}

    named = docs.select(F.coalesce(F.col(key), F.lit(NO_KEY)).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return map_texts(named, ["doc_id"], "text", lambda: function, "n bigint, terms array<int>, times array<int>")


@dataclass
class Node:
    """A range of items with the highest weight that any of them gives each term."""

    first: int
    last: int
    terms: np.ndarray
    weights: np.ndarray
    children: list[Node] = field(default_factory=list)
    #: Weights by term and item, in a leaf.
    matrix: np.ndarray | None = None


def item_tree(items: list[np.ndarray], weights: np.ndarray) -> tuple[Node, list[int]]:
    """A tree over items, each given by the places of its terms, and the order in which it numbers them."""
    order: list[int] = []

    def build(members: list[int]) -> Node:
        first, terms = len(order), np.unique(np.concatenate([items[m] for m in members]))
        if len(members) <= ITEMS:
            order.extend(members)
            matrix = np.stack([np.isin(terms, items[m]) * weights[terms] for m in members], 1)
            return Node(first, len(order), terms, weights[terms], [], matrix)

        def likeness(to: int) -> np.ndarray:
            return np.array([weights[np.intersect1d(items[m], items[to])].sum() for m in members])

        one = likeness(members[0])
        other = likeness(members[int(np.argmin(one))])
        members = [members[at] for at in np.argsort(other - one, kind="stable")]
        children = [build(members[: len(members) // 2]), build(members[len(members) // 2 :])]
        return Node(first, len(order), terms, weights[terms], children)

    return build(list(range(len(items)))), order


class Search:
    """The best documents of each item so far, and a search that leaves out batches that cannot change them."""

    def __init__(self, tree: Node, k: int):
        self.tree, self.k = tree, k
        self.scores = np.zeros((tree.last, k), tree.weights.dtype)
        self.keys = np.full((tree.last, k), NO_KEY)

    def add(self, keys: np.ndarray, impacts: np.ndarray) -> None:
        """Compare documents, given by the impact of each term on them, with all items."""
        # Documents led by the same term become neighbours, so that their maxima stay low.
        order = np.argsort(impacts.argmax(1), kind="stable")
        spare = -len(order) % DOCS
        self.rows = np.concatenate([impacts[order], np.zeros((spare, impacts.shape[1]), impacts.dtype)])
        self.row_keys = np.concatenate([keys[order], np.full(spare, NO_KEY)])
        self.levels = [self.rows.reshape(-1, DOCS, impacts.shape[1]).max(1)]
        while len(below := self.levels[-1]) > 1:
            if len(below) % 2:
                below = np.concatenate([below, np.zeros_like(below[:1])])
            self.levels.append(below.reshape(-1, 2, below.shape[1]).max(1))
        self._visit(self.tree, len(self.levels) - 1, np.zeros(1, int))

    def _visit(self, node: Node, level: int, batches: np.ndarray) -> None:
        """Descend into the pairs of `node` and `batches` whose bound reaches an item's weakest best score."""
        bounds = self.levels[level][np.ix_(batches, node.terms)].astype(node.weights.dtype) @ node.weights
        weakest = self.scores[node.first : node.last, -1].min()
        near = (bounds > 0) & (bounds >= weakest)
        if not near.any():
            return
        batches, bounds = batches[near], bounds[near]
        if level:
            batches = np.concatenate([2 * batches, 2 * batches + 1])
            batches = batches[batches < len(self.levels[level - 1])]
        if node.children:
            for child in node.children:
                self._visit(child, max(0, level - 1), batches)
        elif level:
            self._visit(node, level - 1, batches)
        else:
            for at in np.argsort(-bounds, kind="stable"):
                if bounds[at] < self.scores[node.first : node.last, -1].min():
                    break
                self._compare(node, slice(DOCS * batches[at], DOCS * (batches[at] + 1)))

    def _compare(self, leaf: Node, rows: slice) -> None:
        scores = self.rows[rows][:, leaf.terms].astype(leaf.matrix.dtype) @ leaf.matrix
        for item in range(leaf.first, leaf.last):
            new = scores[:, item - leaf.first]
            good = (new > 0) & (new >= self.scores[item, -1])
            if good.any():
                all_scores = np.concatenate([self.scores[item], new[good]])
                all_keys = np.concatenate([self.keys[item], self.row_keys[rows][good]])
                best = np.lexsort((all_keys, -all_scores))[: self.k]
                self.scores[item], self.keys[item] = all_scores[best], all_keys[best]


def _search_block(docs: DataFrame, items: list[tuple], id_type, k: int, key: str, text: str) -> DataFrame:
    words = split_terms(pa.array([item[1] or "" for item in items], pa.string()))
    held = [np.unique(words.places[a:b]) for a, b in zip(words.starts[:-1], words.starts[1:])]
    counts = store(term_counts(docs, words.distinct, key, text))
    n_docs, length = counts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(words.distinct), np.int64)
    for term, number in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = number
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1)))
    if weights.sum() * 10**6 >= 2**53:  # beyond what doubles hold exactly
        weights = weights.astype(np.int64)
    tree, order = item_tree(held, weights)
    ids = pa.array([items[at][0] for at in order], to_arrow_type(id_type))
    chunk = max(DOCS, CELLS // max(1, len(weights)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(tree, k)
        for batch in batches:
            for start in range(0, batch.num_rows, chunk):
                keys, n, terms, times = batch.slice(start, chunk).columns
                tf = times.flatten().to_numpy().astype(np.int64)
                sizes = np.diff(terms.offsets.to_numpy())
                long = np.repeat(100 - 90 + (90 * n.to_numpy() * n_docs) // max(1, length), sizes)
                impacts = np.zeros((len(keys), len(weights)), np.float32)  # whole numbers below 2 ** 20
                impacts[np.repeat(np.arange(len(keys)), sizes), terms.flatten().to_numpy()] = 10**9 * tf // (1000 * tf + 8 * long)
                search.add(keys.to_numpy(), impacts)
        item, place = np.nonzero(search.scores)
        found = [pa.array(item), ids.take(pa.array(item)), pa.array(search.keys[item, place]), pa.array(search.scores[item, place].astype(np.int64))]
        yield pa.RecordBatch.from_arrays(found, names=["item", "item_id", "doc_id", "score"])

    schema = f"item bigint, item_id {id_type.simpleString()}, doc_id bigint, score bigint"
    holders = counts.where(F.size("terms") > 0)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    best = holders.mapInArrow(run, schema).withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select("item_id", "rank", F.when(F.col("doc_id") != NO_KEY, F.col("doc_id")).alias("doc_id"), "score")


def search(docs: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", item_key: str = "item_id", text: str = "text") -> DataFrame:
    """The `k` documents that score highest for each item: item_id, rank, doc_id, score.

    A score sums, over the item's distinct terms, a weight that falls with the number of
    documents holding the term times an impact that grows with its frequency in the document and
    falls with the document's length. Only scores above 0 count; equal ones go by `key`, a whole
    number. Null texts hold no terms. Repeated documents are ranked like others, equal items are
    searched for once, other columns are ignored, and without documents or items there are no rows.

    Items are searched for in blocks, each with one pass over the documents; a task keeps
    `k` documents for each item of a block.
    """
    wanted = items.select(F.col(item_key).alias("id"), F.col(text).alias("text")).distinct()
    blocks = -(-wanted.count() // BLOCK)
    number = F.pmod(F.xxhash64("id", "text"), F.lit(max(1, blocks)))
    found = docs.sparkSession.createDataFrame([], f"item_id {items.schema[item_key].dataType.simpleString()}, rank int, doc_id bigint, score bigint")
    for block in range(blocks):
        rows = [tuple(row) for row in wanted.where(number == block).collect()]
        if rows:
            found = found.union(_search_block(docs, rows, items.schema[item_key].dataType, k, key, text))
    return found
