"""Running a function over the texts of a table, each distinct word being looked at once per slice."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Bytes of text handled at once; a longer text forms a slice of its own.
SLICE = 10_000_000
_HELD: dict[tuple, object] = {}


def held(make: Callable, *args):
    """`make(*args)`, kept for later tasks of the same Python process.

    A process keeps one such model only: workers outlive their stage, and the next
    stage's model takes the place of the last one's.
    """
    if (make, args) not in _HELD:
        _HELD.clear()
        _HELD[make, args] = make(*args)
    return _HELD[make, args]


def slices(texts: pa.Array, size: int = SLICE) -> Iterator[tuple[int, int]]:
    """Ranges of `texts` that hold about `size` bytes each."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = done = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
        yield start, end
        start, done = end, int(ends[end - 1])


def map_texts(
    docs: DataFrame, keep: list[str], text: str, prepare: Callable[[], Callable[[pa.Array], dict]], schema: str
) -> DataFrame:
    """`keep` of every row beside what a function makes of its text, a null text being empty.

    `prepare` runs once in each task and returns the function, which maps an array of
    texts to one list or array per column of `schema`.
    """
    picked = docs.select(*[F.col(k) for k in keep], F.coalesce(F.col(text), F.lit("")).alias("_text"))
    added = StructType.fromDDL(schema)
    out = StructType(picked.drop("_text").schema.fields + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function, arrow = prepare(), to_arrow_schema(out)
        for batch in batches:
            texts = batch.column(batch.num_columns - 1).cast(pa.string())
            for start, end in slices(texts, SLICE // 2):
                made = function(texts.slice(start, end - start))
                kept = [batch.column(k).slice(start, end - start) for k in range(len(keep))]
                columns = [*kept, *(made[f.name] for f in added.fields)]
                arrays = [x.cast(f.type) if isinstance(x, pa.Array) else pa.array(x, f.type) for x, f in zip(columns, arrow)]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow)
                del made, columns, arrays
                pa.default_memory_pool().release_unused()

    return picked.mapInArrow(run, out)


@dataclass
class Words:
    """The words of several texts: `distinct` ones, and for each place the number of its word."""

    distinct: list[str]
    places: np.ndarray
    #: Text k has the places from `starts[k]` to `starts[k + 1]`.
    starts: np.ndarray

    @staticmethod
    def of(lists: pa.ListArray) -> Words:
        starts = lists.offsets.to_numpy()
        coded = lists.values.slice(starts[0], starts[-1] - starts[0]).dictionary_encode()
        return Words(coded.dictionary.to_pylist(), coded.indices.to_numpy(), starts - starts[0])

    @staticmethod
    def lower_ascii(texts: pa.Array) -> Words:
        """Runs of anything but ASCII white space, A-Z in lower case."""
        words = Words.of(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
        if "" in words.distinct:  # left by white space at a text's ends
            full = words.places != words.distinct.index("")
            words.starts = np.r_[0, np.cumsum(full)][words.starts]
            words.places = words.places[full]
        return words

    def joined(self, pieces: list[bytes]) -> list[bytes]:
        """For each text the `pieces` of its words in order, `pieces` being parallel to `distinct`."""
        whole = pa.array(pieces, pa.binary()).take(pa.array(self.places))
        if not len(whole):
            return [b""] * (len(self.starts) - 1)
        ends = np.frombuffer(whole.buffers()[1], np.int32, len(whole) + 1, 4 * whole.offset)[self.starts]
        data = memoryview(whole.buffers()[2] or b"")
        return [bytes(data[a:b]) for a, b in zip(ends[:-1], ends[1:])]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """For each text the sum of `values` over its words, `values` being parallel to `distinct`."""
        total = np.cumsum(values[self.places], axis=0) if len(self.places) else np.zeros((0, *values.shape[1:]))
        return np.diff(np.concatenate([np.zeros((1, *values.shape[1:]), total.dtype), total])[self.starts], axis=0)


class Memo(dict):
    """Results by word, made in bulk by `make(list of words)` and forgotten when there are too many."""

    def __init__(self, make: Callable[[list], list], limit: int = 200_000):
        self.make, self.limit = make, limit

    def of(self, words: list) -> list:
        """The result for each of the distinct `words`."""
        if len(self) > self.limit:
            self.clear()
        found = list(map(self.get, words))
        new = [at for at, result in enumerate(found) if result is None]
        for at, result in zip(new, self.make([words[at] for at in new])):
            found[at] = self[words[at]] = result
        return found
