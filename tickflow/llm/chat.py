"""Formatting conversations for training, with a mask of what the assistant says."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tickflow.llm.texts import SLICE, slices

#: What opens and closes a turn; its role and a line end follow the opening.
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
#: Strings that tokenizers read as special tokens. Inside a text, a backslash after the first character breaks them.
CONTROLS = (OPEN, CLOSE, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
_REST = "|".join(re.escape(control[1:]) for control in CONTROLS)
TO_ESCAPE, ESCAPED = rf"([<\[])(\\*(?:{_REST}))", re.compile(rf"([<\[])\\(\\*(?:{_REST}))")
TURN = re.compile(rf"{re.escape(OPEN)}(.*?)\n(.*?){re.escape(CLOSE)}\n", re.DOTALL)
#: Longer strings are copied one by one, so that scatter indices stay small.
LONG = 1 << 16


def escape(texts: pa.Array) -> pa.Array:
    """`texts` without control strings; one that is escaped already gets another backslash."""
    return pc.replace_substring_regex(texts, TO_ESCAPE, r"\1\\\2")


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def assemble(segments: list[bytes | pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all rows, one after another, each holding its `segments` in order, and where rows begin and end.

    A segment is the same bytes in every row or an array of one string per row.
    """
    rows = next(len(s) for s in segments if isinstance(s, pa.Array))
    sizes = np.stack([np.full(rows, len(s)) if isinstance(s, bytes) else pc.binary_length(s).to_numpy() for s in segments], 1).astype(np.int64)
    ends = np.cumsum(sizes).reshape(sizes.shape)
    out = np.empty(int(ends[-1, -1]) if rows else 0, np.uint8)
    for segment, size, start in zip(segments, sizes.T, (ends - sizes).T):
        if isinstance(segment, bytes):
            out[start[:, None] + np.arange(len(segment))] = np.frombuffer(segment, np.uint8)
            continue
        source = np.frombuffer(segment.buffers()[1], np.int32, rows + 1, 4 * segment.offset)[:-1].astype(np.int64)
        data = np.frombuffer(segment.buffers()[2] or b"", np.uint8)
        for row in np.flatnonzero(size > LONG):
            out[start[row] : start[row] + size[row]] = data[source[row] : source[row] + size[row]]
        short = np.where(size > LONG, 0, size)
        within = np.arange(short.sum()) - np.repeat(np.cumsum(short) - short, short)
        out[np.repeat(start, short) + within] = data[np.repeat(source, short) + within]
    return out, np.r_[0, ends[:, -1]]


def _format(rows: pa.RecordBatch, part: int) -> pa.RecordBatch:
    """One row for each conversation of `rows`; the first continues one from its `part` on unless it begins there."""
    first = rows.column(3).to_numpy(zero_copy_only=False)
    begins = np.union1d([0], np.flatnonzero(first))
    role, text = rows.column(1), escape(rows.column(2))
    shown = escape(pc.replace_substring(pc.replace_substring(role, "\\", "\\\\"), "\n", "\\n"))
    data, ends = assemble([OPEN.encode(), shown, b"\n", text, CLOSE.encode() + b"\n"])
    bounds = np.r_[ends[begins], ends[-1]]
    texts = pa.StringArray.from_buffers(len(begins), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data))

    said = pc.equal(role, "assistant").to_numpy(zero_copy_only=False)
    length = pc.utf8_length(text).to_numpy().astype(np.int64)
    head = len(OPEN) + pc.utf8_length(shown).to_numpy() + 1
    after = np.cumsum(head + length + len(CLOSE) + 1)
    before = np.r_[0, after[:-1]]
    start = (before + head - np.repeat(before[begins], np.diff(np.r_[begins, len(first)])))[said]
    spans = pa.StructArray.from_arrays([pa.array(start), pa.array(start + length[said])], ["start", "end"])
    masks = pa.ListArray.from_arrays(np.r_[0, np.cumsum(said)][np.r_[begins, len(first)]].astype(np.int32), spans)
    parts = np.zeros(len(begins), np.int32)
    parts[0] = 0 if first[0] else part
    return pa.RecordBatch.from_arrays([rows.column(0).take(pa.array(begins)), pa.array(parts), texts, masks], names=["conv_id", "part", "text", "loss"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """Conversations of `turns` (conv_id, turn, role, text) as text with every turn marked.

    Returns conv_id, part, text and loss: the ranges of code points that hold what the
    assistant says. Each conversation is one row, with part 0; one of more than some ten million
    bytes goes on in parts 1, 2 and so on, which follow it directly. Texts that hold control strings are
    escaped and can be read back. Null roles and texts are empty, a null turn comes first, turns of equal
    number go by role and text, repeated rows stay, rows without conv_id form one conversation, and
    other columns are ignored. An empty table gives no rows.
    """
    text, role = (F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("text", "role"))
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    ordered = turns.select("conv_id", "turn", role, text).select("conv_id", "role", "text", (number == 1).alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, part = None, 0
        for batch in batches:
            texts = [batch.column(at).cast(pa.string()) for at in (1, 2)]
            batch = pa.RecordBatch.from_arrays([batch.column(0), *texts, batch.column(3)], names=["conv_id", "role", "text", "first"])
            for start, end in slices(batch.column(2)):
                rows = batch.slice(start, end - start)
                rows = rows if held is None else pa.concat_batches([held, rows])
                last = int(np.flatnonzero(np.r_[True, rows.column(3).to_numpy(zero_copy_only=False)[1:]])[-1])
                if last:
                    yield _format(rows.slice(0, last), part)
                    part = 0
                held = rows.slice(last)
                if pc.sum(pc.binary_length(held.column(2))).as_py() > SLICE:
                    part = 0 if held.column(3)[0].as_py() else part
                    yield _format(held, part)
                    held, part = None, part + 1
        if held is not None:
            yield _format(held, part)

    key = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(run, f"conv_id {key}, part int, text string, loss array<struct<start: bigint, end: bigint>>")


def read_turns(text: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a formatted conversation."""
    return [(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role)), unescape(said)) for role, said in TURN.findall(text)]


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say, read back from them: digests to compare corpora by.

    Takes rows as `format_conversations` returns them, the parts of a conversation together. Returns conv_id,
    n_turns, turns_sha256 (role, line end, text, line end of each turn), loss_chars and loss_sha256 (all text
    under the mask) and formatted_chars. Without conversations there are no rows.
    """
    key = formatted.schema["conv_id"].dataType
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list) -> pa.RecordBatch:
            columns = list(zip(*((c, n, a.hexdigest(), k, b.hexdigest(), m) for c, n, a, k, b, m in rows)))
            return pa.RecordBatch.from_arrays([pa.array(columns[0], to_arrow_type(key)), *map(pa.array, columns[1:])], names=names)

        done = []
        for batch in batches:
            for at in range(batch.num_rows):
                conv_id, part, text, loss = (column[at].as_py() for column in batch.columns)
                if not part:
                    if len(done) >= 10_000:
                        yield batch_of(done)
                        done = []
                    done.append([conv_id, 0, sha256(), 0, sha256(), 0])
                row = done[-1]
                for role, said in read_turns(text):
                    row[1] += 1
                    row[2].update(f"{role}\n{said}\n".encode())
                for span in loss:
                    said = unescape(text[span["start"] : span["end"]])
                    row[3] += len(said)
                    row[4].update(said.encode())
                row[5] += len(text)
        if done:
            yield batch_of(done)

    schema = f"conv_id {key.simpleString()}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return formatted.select("conv_id", "part", "text", "loss").mapInArrow(run, schema)
