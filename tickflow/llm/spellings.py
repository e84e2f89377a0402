"""Grouping spelling variants: pairs of words that a one-edit transducer links within the vocabulary."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.storage import cut, store
from tickflow.llm.texts import slices

#: What separates words, once A-Z are in lower case.
SEPARATORS = "[^a-zÀ-ÿ]+"
#: Letters of a word that may differ within one partition, and the most pieces a word is cut into.
PIECE, PIECES = 4, 16


class Acceptor:
    """Minimal acyclic acceptors of several vocabularies; equal states are shared between them."""

    def __init__(self):
        self.known: dict[tuple, int] = {}
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []

    def _state(self, arcs: dict[str, int], final: bool) -> int:
        number = self.known.setdefault((final, *arcs.items()), len(self.arcs))
        if number == len(self.arcs):
            self.arcs.append(arcs)
            self.final.append(final)
        return number

    def add(self, words: list[str]) -> int:
        """The state that accepts exactly `words`, which are distinct and sorted."""
        path, last = [[{}, False]], ""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                state = self._state(*path.pop())
                path[-1][0][last[len(path) - 1]] = state

        for word in words:
            same = next((at for at, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
            close(same)
            path.extend([{}, False] for _ in word[same:])
            path[-1][1], last = True, word
        close(0)
        return self._state(*path[0])

    def shared(self, a: int, b: int) -> Iterator[str]:
        """Strings that both states accept."""
        todo = [(a, b, "")]
        while todo:
            a, b, read = todo.pop()
            if self.final[a] and self.final[b]:
                yield read
            for letter, state in self.arcs[a].items():
                if letter in self.arcs[b]:
                    todo.append((state, self.arcs[b][letter], read + letter))

    def near(self, left: int, right: int, to_end: bool) -> Iterator[tuple[str, str]]:
        """Pairs (a, b) of the composition left - one edit - right, each once.

        A letter of `a` is replaced by a greater one, or one is inserted before a different
        letter of `a` or, with `to_end`, behind its last.
        """
        todo = [(left, right, "")]
        while todo:
            left, right, read = todo.pop()
            for letter, after in self.arcs[right].items():
                if to_end and self.final[left] and self.final[after]:
                    yield read, read + letter
                for old, state in self.arcs[left].items():
                    if old == letter:
                        todo.append((state, after, read + letter))
                        continue
                    if old < letter:
                        for rest in self.shared(state, after):
                            yield read + old + rest, read + letter + rest
                    if old in self.arcs[after]:
                        for rest in self.shared(state, self.arcs[after][old]):
                            yield read + old + rest, read + letter + old + rest


def count_words(docs: DataFrame, text: str = "text", min_length: int = 6, min_count: int = 5) -> DataFrame:
    """Words of at least `min_length` letters (Latin, up to U+00FF) that occur `min_count` times or more: word, n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).cast(pa.string())
            for start, end in slices(texts):
                words = pc.split_pattern_regex(pc.ascii_lower(texts.slice(start, end - start)), SEPARATORS).flatten()
                found = words.filter(pc.greater_equal(pc.utf8_length(words), min_length)).value_counts()
                yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], names=["word", "n"])

    counted = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text")).mapInArrow(run, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) in both directions for all distinct `words` (word, n) that differ by one letter
    inserted, deleted or replaced.

    A word is cut into pieces of a few letters. Two near words agree outside one piece,
    so they meet in the partition of words that an acceptor reading the other letters
    first takes to one state. There, the acceptor of the words' differing pieces is composed
    with the one-edit transducer and with itself.
    """
    cuts = words.select("word", "n", F.length("word").alias("_length"), F.explode(F.expr("array(length(word) - 1, length(word))")).alias("_short"))
    cuts = cuts.where("_short > 0").withColumn("_pieces", F.least(F.ceil(F.col("_short") / PIECE), F.lit(PIECES)).cast("int"))
    cuts = cuts.withColumn("_piece", F.explode(F.expr("sequence(0, _pieces - 1)")))
    low = F.expr("int(_short * _piece div _pieces)")
    high = F.expr("int(_short * (_piece + 1) div _pieces + _length - _short)")
    rows = cuts.withColumn("_low", low).withColumn("_high", high).select(
        F.expr("concat(substring(word, 1, _low), substring(word, _high + 1))").alias("fixed"), "_short", "_low",
        F.expr("substring(word, _low + 1, _high - _low)").alias("free"), "n", F.expr("_length > _short").alias("longer"),
        F.expr("_piece = _pieces - 1").alias("last"),
    )
    state = ["fixed", "_short", "_low"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, found = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))), []
        for (fixed, _, low), members in groupby(rows, itemgetter(0, 1, 2)):
            members = list(members)
            short = sorted(free for *_, free, _, longer, _ in members if not longer)
            if not short or len(members) == 1:
                continue
            acceptor, counts = Acceptor(), {free: n for *_, free, n, _, _ in members}
            for a, b in acceptor.near(acceptor.add(short), acceptor.add(sorted(counts)), members[0][-1]):
                one, other = fixed[:low] + a + fixed[low:], fixed[:low] + b + fixed[low:]
                found += [(one, other, counts[b]), (other, one, counts[a])]
            if len(found) > 50_000:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found))), names=["word", "near", "near_n"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found))), names=["word", "near", "near_n"])

    return rows.repartition(*state).sortWithinPartitions(*state).mapInArrow(run, "word string, near string, near_n bigint")


def spelling_variants(docs: DataFrame, text: str = "text", min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Every frequent word with the form that it is probably a variant of.

    Returns word, form, root, n (occurrences), n_near (words one edit away) and form_n. A word's
    form is its most frequent near word, the first in code-point order among equals, if that
    is at least `ratio` times (2 or more) as frequent as the word. Roots follow forms to the last
    one; a word without a form is its own root. Null and empty texts hold no words, repeated rows
    count again, other columns are ignored, and an empty table gives no rows.
    """
    words = store(count_words(docs, text, min_length, min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    has_form = -F.col("best.rank") >= ratio * F.col("n")
    formed = cut(words.join(near, "word", "left").select(
        "word", F.when(has_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, -F.col("best.rank")).alias("form_n"),
    ))
    # Each round doubles the steps that the links span; forms grow in frequency, so chains are short.
    links, moved = formed.where("form is not null").select("word", F.col("form").alias("root")), True
    while moved:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = cut(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        moved = bool(links.where("next is not null").head(1))
        links = links.drop("next")
    return formed.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
