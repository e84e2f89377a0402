"""Scoring documents by a class-based bigram model."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.storage import store
from tickflow.llm.texts import Words, slices

#: Words that occur this often choose their class by themselves; rarer ones share that of their ending.
LEAST = 20
#: Groups of words by their endings.
ENDINGS = 256
#: A word that makes up this share of all tokens helps to found the classes, so there are at most as many as its inverse.
FOUNDING_SHARE = 1 / 1000
#: Classes, and rounds of exchanges that found them.
CLASSES, ROUNDS = 48, 12
#: Bits that tell tasks which words choose their class, two megabytes in all.
BITMAP = 1 << 24
#: Weight of the class shares in the smoothed transitions.
PRIOR = 5.0
#: How often a class stands beside a word, as `_neighbours` packs it; larger counts take several items.
BESIDE = np.dtype([("slot", "u1"), ("n", "u1")])


def packed(numbers: np.ndarray) -> bytes:
    """Small numbers in little room: all first bytes, then all second ones and so on, compressed."""
    return pa.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), "zstd", asbytes=True)


def unpacked(data: pa.Scalar, length: int, kind: type) -> np.ndarray:
    """The `length` numbers of type `kind` that `packed` made `data` of."""
    size = np.dtype(kind).itemsize
    if not length:
        return np.zeros(0, kind)
    planes = np.frombuffer(pa.decompress(data.as_buffer(), length * size, "zstd"), np.uint8).reshape(size, length)
    return np.ascontiguousarray(planes.T).view(kind)[:, 0]


def split_words(docs: DataFrame) -> DataFrame:
    """The texts of `docs` (doc_id, training, text) as numbers, one row for about ten megabytes of text.

    `places` holds, text after text, each token's place in `word`, the hashes of the distinct
    words, frequent ones first; `ending` is their ending group and `n` how often training texts have them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch.column(2).cast(pa.string())
            for start, end in slices(texts):
                found = Words.lower_ascii(texts.slice(start, end - start))
                hashes = np.array([xxhash.xxh3_64_intdigest(word) for word in found.distinct], np.uint64).view(np.int64)
                endings = np.array([xxhash.xxh3_64_intdigest(word.rstrip(".,;:!?|\"')")[-3:]) % ENDINGS for word in found.distinct], np.int32)
                hashes, first, place = np.unique(hashes, return_index=True, return_inverse=True)
                places, sizes = place[found.places], np.diff(found.starts).astype(np.int32)
                order = np.argsort(-np.bincount(places, minlength=len(hashes)), kind="stable")
                rank = np.empty(len(order), np.int32)
                rank[order] = np.arange(len(order))
                places, hashes, first = rank[places], hashes[order], first[order]
                training = batch.column(1).slice(start, end - start)
                learned = np.repeat(training.to_numpy(zero_copy_only=False), sizes)
                counts = np.bincount(places[learned], minlength=len(hashes))
                lists = [batch.column(0).slice(start, end - start), training, *map(pa.array, (sizes, hashes, endings[first], counts))]
                columns = [pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values) for values in lists]
                yield pa.RecordBatch.from_arrays([pa.array([part]), *columns, pa.array([packed(places)])], names=["part", "doc_id", "training", "size", "word", "ending", "n", "places"])
                part += 1

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "training", "text").mapInArrow(
        run, f"part bigint, doc_id array<{key}>, training array<boolean>, size array<int>, word array<bigint>, ending array<int>, n array<bigint>, places binary"
    )


@dataclass
class Part:
    """Tokens of some texts: places of their words, or their classes, and the number of tokens in each text."""

    places: np.ndarray
    sizes: np.ndarray

    @staticmethod
    def of(row: dict, training_only: bool) -> Part:
        sizes = row["size"].values.to_numpy()
        name, kind = ("classes", np.uint8) if "classes" in row else ("places", np.int32)
        places = unpacked(row[name], int(sizes.sum()), kind)
        if training_only:
            learned = row["training"].values.to_numpy(zero_copy_only=False)
            places, sizes = places[np.repeat(learned, sizes)], sizes[learned]
        return Part(places, sizes)

    @property
    def ends(self) -> np.ndarray:
        """Where the ends are in `chain`, but for the first."""
        return np.cumsum(self.sizes) + np.arange(1, len(self.sizes) + 1)

    def chain(self, values: np.ndarray, end) -> np.ndarray:
        """The value of each token's word, with `end` before the first and after each text."""
        inner = np.ones(len(self.places) + len(self.sizes) + 1, bool)
        inner[self.ends] = inner[0] = False
        chain = np.full(len(inner), end, np.result_type(values, type(end)))
        chain[inner] = values[self.places]
        return chain


def _rows(table: pa.Table | pa.RecordBatch) -> Iterator[dict]:
    for at in range(table.num_rows):
        yield {name: table.column(name)[at] for name in table.schema.names}


def _gain(values: np.ndarray) -> np.ndarray:
    return values * np.log(np.maximum(values, 1))


def class_gains(table: np.ndarray, out: np.ndarray, into: np.ndarray, itself: np.ndarray) -> np.ndarray:
    """How much the log likelihood of all class bigrams grows with a word's joining each class, but for a constant.

    `table` counts the class bigrams without the word, `out` and `into` the classes after
    and before it, `itself` its pairs with itself. All may have leading dimensions, one for each word.
    """
    base, itself = _gain(table), np.asarray(itself)[..., None]
    rows = (_gain(table + out[..., None, :]) - base).sum(axis=-1)
    columns = (_gain(table + into[..., :, None]) - base).sum(axis=-2)
    both = np.diagonal(table, axis1=-2, axis2=-1)
    corner = _gain(both + out + into + itself) - _gain(both + out) - _gain(both + into) + _gain(both)
    left, right = table.sum(axis=-1), table.sum(axis=-2)
    total = _gain(left + out.sum(axis=-1, keepdims=True) + into + itself) - _gain(left + into)
    total += _gain(right + into.sum(axis=-1, keepdims=True) + out + itself) - _gain(right + out)
    return rows + columns + corner - total


def exchange_clusters(pairs: np.ndarray, classes: int = CLASSES, rounds: int = ROUNDS) -> np.ndarray:
    """Class of each type by exchange clustering of the type bigrams `pairs`.

    Types start out by falling frequency, one class after another. In each round
    every type in turn moves to the class where the likelihood of all class bigrams
    is largest. Type 0, the end of a text, keeps a class of its own, 0.
    """
    counts = pairs.sum(axis=0)
    label = np.zeros(len(pairs), np.int64)
    order = [t for t in np.argsort(-counts, kind="stable") if t]
    label[order] = 1 + np.arange(len(order)) % (classes - 1)
    member = np.eye(classes)[label]
    table = member.T @ pairs @ member
    for _ in range(rounds):
        moved = 0
        for t in order:
            old, itself = label[t], pairs[t, t]
            out, into = pairs[t] @ member, pairs[:, t] @ member
            out[old] -= itself
            into[old] -= itself
            table[old] -= out
            table[:, old] -= into
            table[old, old] -= itself
            score = class_gains(table, out, into, itself)
            score[0] = -np.inf
            new = int(np.argmax(score))
            new = old if score[old] >= score[new] - 1e-9 else new
            table[new] += out
            table[:, new] += into
            table[new, new] += itself
            member[t, old], member[t, new], label[t] = 0, 1, new
            moved += new != old
        if not moved:
            break
    return label


@dataclass
class ClassModel:
    """`words` has word, ending, n and class of every training word; `ending_classes` serve all others.

    `table` counts class bigrams, class 0 being the end of a text, and `texts` the training texts.
    """

    words: DataFrame
    ending_classes: np.ndarray
    table: np.ndarray
    texts: int


def _bigrams(parts: DataFrame, types: int, type_of: Callable[[dict], np.ndarray]) -> np.ndarray:
    """How often each type follows each other one in training texts; `type_of` gives those of a row's words, and 0 is a text's end."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(types**2, np.int64)
        for batch in batches:
            for row in _rows(batch):
                chain = Part.of(row, training_only=True).chain(type_of(row).astype(np.int64), 0)
                table += np.bincount(chain[:-1] * types + chain[1:], minlength=len(table))
        filled = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(table[filled])], names=["pair", "n"])

    summed, pairs = parts.mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow(), np.zeros(types**2)
    pairs[summed["pair"].to_numpy()] = summed["n"].to_numpy()
    return pairs.reshape(types, types)


def _found_classes(parts: DataFrame, words: DataFrame, tokens: int) -> tuple[Callable[[np.ndarray, np.ndarray], np.ndarray], np.ndarray, np.ndarray]:
    """A function from hashes and endings of words to their first classes, the classes of all endings, and the counts of class bigrams.

    They are made from the bigrams of the most frequent words and of the endings of all others."""
    own = np.array(sorted(r[0] for r in words.where(F.col("n") >= tokens * FOUNDING_SHARE).select("word").collect()), np.int64)

    def type_of(hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(own, hashes), max(0, len(own) - 1))
        return np.where(own[at] == hashes, 1 + ENDINGS + at, 1 + endings) if len(own) else 1 + endings

    pairs = _bigrams(parts.select("training", "size", "word", "ending", "places"), 1 + ENDINGS + len(own), lambda row: type_of(row["word"].values.to_numpy(), row["ending"].values.to_numpy()))
    label = exchange_clusters(pairs)
    member = np.eye(CLASSES)[label]
    return lambda hashes, endings: label[type_of(hashes, endings)], label[1 : 1 + ENDINGS], member.T @ pairs @ member


def _neighbours(parts: DataFrame, words: DataFrame, classify: Callable) -> DataFrame:
    """For each of `words` the classes beside it, as (word, beside) with one row for each part that has the word.

    `beside` holds `BESIDE` items: slot c counts class c after the word, `CLASSES` + c before it, and the last one
    the word after itself. Tasks know `words` by a bitmap of fixed size, so a few others may be among them.
    """
    width, places = 2 * CLASSES + 1, F.col("word").bitwiseAND(BITMAP - 1)
    marked = words.groupBy(F.shiftright(places, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(word & 63 as int))")).alias("bits")).toArrow()
    bitmap = np.zeros(BITMAP // 64, np.int64)
    bitmap[marked["at"].to_numpy()] = marked["bits"].to_numpy()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in _rows(batch)):
            part, hashes = Part.of(row, training_only=True), row["word"].values.to_numpy()
            chain = part.chain(classify(hashes, row["ending"].values.to_numpy()), 0)
            often = np.flatnonzero(bitmap[(hashes & (BITMAP - 1)) >> 6] >> (hashes & 63) & 1)
            number = np.full(len(hashes), -1)
            number[often] = np.arange(len(often))
            own = part.chain(number, -1)
            before, after = own[:-1], own[1:]
            slots, times = np.unique(np.concatenate([
                (before * width + chain[1:])[before >= 0], (after * width + CLASSES + chain[:-1])[after >= 0],
                (before * width + width - 1)[(before >= 0) & (before == after)],
            ]), return_counts=True)
            items = (times + 254) // 255
            last, slots = np.cumsum(items) - 1, np.repeat(slots, items)
            beside = np.full(len(slots), 255, BESIDE)
            beside["slot"], beside["n"][last] = slots % width, times - 255 * (items - 1)
            found, starts = np.unique(slots // width, return_index=True)
            ends = (np.r_[starts, len(slots)] * BESIDE.itemsize).astype(np.int32)
            lists = pa.Array.from_buffers(pa.binary(), len(found), [None, pa.py_buffer(ends), pa.py_buffer(beside.tobytes())])
            yield pa.RecordBatch.from_arrays([pa.array(hashes[often[found]]), lists], names=["word", "beside"])

    return parts.select("training", "size", "word", "ending", "places").mapInArrow(count, "word bigint, beside binary")


def best_classes(table: np.ndarray, counts: np.ndarray, old: np.ndarray) -> np.ndarray:
    """The class that each word would move to from `old`, all others staying; `counts` has a row of slots for each word."""
    every, itself = np.arange(len(old)), counts[:, -1]
    out, into = counts[:, :CLASSES].copy(), counts[:, CLASSES:-1].copy()
    out[every, old] -= itself
    into[every, old] -= itself
    without = np.repeat(table[None], len(old), axis=0)
    without[every, old] -= out
    without[every, :, old] -= into
    without[every, old, old] -= itself
    gains = class_gains(without, out, into, itself)
    gains[:, 0] = -np.inf
    new = gains.argmax(axis=1)
    return np.where(gains[every, old] >= gains[every, new] - 1e-9, old, new)


def _moved(words: DataFrame, neighbours: DataFrame, table: np.ndarray, classify: Callable, least: int) -> DataFrame:
    """`words` with their classes, after each one of `least` occurrences has moved to its best class."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 128):
                some = batch.slice(start, 128)
                classes, often = classify(some.column(0).to_numpy(), some.column(1).to_numpy()), some.column(2).to_numpy() >= least
                lists, width = some.column(3).flatten(), 2 * CLASSES + 1
                row = np.repeat(np.arange(len(some)), some.column(3).value_lengths().fill_null(0).to_numpy())
                row = np.repeat(row, pc.binary_length(lists).to_numpy() // BESIDE.itemsize)
                beside = np.frombuffer(b"".join(lists.to_pylist()), BESIDE)
                counts = np.bincount(row * width + beside["slot"], beside["n"], len(some) * width).reshape(-1, width)
                if often.any():
                    classes[often] = best_classes(table, counts[often], classes[often])
                yield pa.RecordBatch.from_arrays([*some.columns[:3], pa.array(classes.astype(np.int32))], names=["word", "ending", "n", "class"])

    beside = neighbours.groupBy("word").agg(F.collect_list("beside").alias("beside"))  # one small row for each part
    return words.join(beside, "word", "left").select("word", "ending", "n", "beside").mapInArrow(choose, "word bigint, ending int, n bigint, class int")


def _with_classes(parts: DataFrame, words: DataFrame, ending_classes: np.ndarray) -> DataFrame:
    """The texts of `parts` as the classes of their tokens, with the number of tokens `known` from training texts
    and `weight`, the sum of log10(n + 1) over the tokens, where n is the count in all training texts.

    Most words of a text occur in one part only and go by their ending, so only others are sent back to the parts."""
    usual = F.get(F.lit(ending_classes.tolist()), F.col("ending"))
    known = words.select("word", F.col("n").alias("total"), "class", (F.col("class") != usual).alias("own"))
    seen = parts.select(F.col("part").alias("part"), F.posexplode(F.arrays_zip("word", "n")).alias("at", "found")).select("part", "at", "found.word", "found.n")
    changed = seen.join(known, "word").where("own or total != n").select("part", "at", "total", "class")

    def run(held: pa.Table, changed: pa.Table) -> pa.Table:
        (row,) = _rows(held.combine_chunks())
        n, classes = row["n"].values.to_numpy().copy(), ending_classes[row["ending"].values.to_numpy()].astype(np.uint8)
        at = changed["at"].to_numpy()
        n[at], classes[at] = changed["total"].to_numpy(), changed["class"].to_numpy()
        part = Part.of(row, training_only=False)
        ends = np.r_[0, np.cumsum(part.sizes)]
        sums = [np.diff(np.r_[0, np.cumsum(values[part.places])][ends]) for values in ((n > 0).astype(np.int64), np.log10(n + 1))]
        lists = [pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values)) for values in sums]
        return pa.table([*(held[name] for name in ("doc_id", "training", "size")), pa.array([packed(classes[part.places])]), *lists], names=["doc_id", "training", "size", "classes", "known", "weight"])

    texts = parts.select("part", "doc_id", "training", "size", "ending", "n", "places")
    key = parts.schema["doc_id"].dataType.simpleString()
    return texts.groupBy("part").cogroup(changed.groupBy("part")).applyInArrow(run, f"doc_id {key}, training array<boolean>, size array<int>, classes binary, known array<bigint>, weight array<double>")


def learn_classes(parts: DataFrame, least: int = LEAST) -> tuple[ClassModel, DataFrame]:
    """A class model of the training texts in `parts`, as `split_words` gives them, and all parts with the classes of their tokens.

    The most frequent words and the ending groups of all others found the classes by
    exchange clustering. Then every word with `least` occurrences moves to the class that suits its
    neighbours best, all words at once.
    """
    words = parts.select(F.inline(F.arrays_zip("word", "ending", "n"))).where("n > 0").groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))
    words = store(words)
    texts = parts.agg(F.coalesce(F.sum(F.size(F.filter("training", lambda x: x))), F.lit(0))).first()[0]
    tokens = texts + words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    classify, ending_classes, table = _found_classes(parts, words, tokens)
    neighbours = _neighbours(parts, words.where(F.col("n") >= least), classify)
    words = store(_moved(words, neighbours, table, classify, least))
    classed = store(_with_classes(parts, words, ending_classes), large_rows=True)
    table = _bigrams(classed.select("training", "size", "classes"), CLASSES, lambda row: np.arange(CLASSES))
    return ClassModel(words, ending_classes, table, texts), classed


def score_parts(parts: DataFrame, model: ClassModel) -> DataFrame:
    """Scores of all texts in `parts`, as `learn_classes` returns them; see `score_documents`."""
    texts, table, vocabulary = model.texts, model.table, np.zeros(CLASSES)
    vocabulary[0], total, distinct = 1, texts, int(texts > 0)
    for row in model.words.groupBy("class").agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect():
        vocabulary[row["class"]], total, distinct = row["words"], total + row["n"], distinct + row["words"]
    shares = (table.sum(axis=0) + 1) / (table.sum() + CLASSES)
    steps = np.log10((table + PRIOR * shares) / (table.sum(axis=1, keepdims=True) + PRIOR))
    emitted = np.log10(table.sum(axis=0) + vocabulary + 1)
    key = parts.schema["doc_id"].dataType.elementType.simpleString()

    def score(row: dict) -> pa.RecordBatch:
        part = Part.of(row, training_only=False)
        chain, sizes = part.chain(np.arange(CLASSES), 0), part.sizes + 1
        gained = np.cumsum(np.r_[0, steps[chain[:-1], chain[1:]] - emitted[chain[1:]]])
        known, weight = row["known"].values.to_numpy() + (texts > 0), row["weight"].values.to_numpy() + np.log10(texts + 1)
        scores = np.diff(gained[np.r_[0, part.ends]]) + weight
        columns = [sizes.astype(np.int64), known, np.full(len(sizes), total), weight - sizes * np.log10(total + distinct + 1), scores]
        return pa.RecordBatch.from_arrays([row["doc_id"].values, row["training"].values, *map(pa.array, columns)], names=["doc_id", "training", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    schema = f"doc_id {key}, training boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return parts.mapInArrow(lambda batches: (score(row) for batch in batches for row in _rows(batch)), schema)


def score_documents(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of each whole text under a class bigram model learned where `training` holds.

    Tokens are runs of anything but ASCII white space, A-Z in lower case, then one end
    for each text. Words are counted exactly, over all training texts, and put into
    classes by exchange clustering; those seen less than `LEAST` times go by their endings.
    A token's probability is that of its class after the last class times that of the
    word in its class, one unseen word in each class being allowed for.

    Returns doc_id, training, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (the same text under word counts plus one) and score. A null text is
    empty and has its end alone; a null `training` counts as false; repeated rows are
    learned from and scored like others, and an empty table gives no rows.
    """
    whole = docs.select(F.col(key).alias("doc_id"), F.coalesce(training, F.lit(False)).alias("training"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # Stored, since word numbers must mean the same however Spark cuts the table later.
    parts = store(split_words(whole), large_rows=True)
    model, classed = learn_classes(parts)
    return score_parts(classed, model)
