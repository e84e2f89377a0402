"""Byte-level BPE by a sentencepiece model written straight from a rank file."""

from __future__ import annotations

import base64
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tickflow.llm.texts import Memo, Words, held, map_texts, slices

#: How the rank files split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The letter for each byte: itself if it is visible ASCII, else one from U+0100 on, so that no piece holds white space.
LETTERS = {byte: chr(byte if 0x21 <= byte <= 0x7E else 0x100 + byte) for byte in range(256)}
#: Text whose letters and digits `re` tells apart as PATTERN does; it is quicker than `regex`.
LATIN = re.compile(r"[ -~\n\t\u00c0-\u024f]*")
LATIN_PATTERN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+")
#: A space between white space, where a run of white space spans more than one word, or the mark of a first word.
WIDE = r"[\s\v\x{85}\p{Z}] [\s\v\x{85}\p{Z}]|\x00"


def read_ranks(path: str) -> dict[bytes, int]:
    """Bytes of each vocabulary entry and its rank."""
    with open(path, "rb") as file:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}


def build_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised BPE model: the unknown piece at 0, then rank r at r + 1 with score -r.

    Normalisation is the identity, and no space is added, dropped or escaped.
    """
    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type = model.trainer_spec.BPE
    model.trainer_spec.vocab_size = len(ranks) + 1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    model.pieces.add(piece="<unk>", score=0, type=sentencepiece_model_pb2.ModelProto.SentencePiece.UNKNOWN)
    for piece, rank in sorted(ranks.items(), key=lambda item: item[1]):
        model.pieces.add(piece=_letters(piece), score=-rank)
    return model.SerializeToString()


def _letters(piece: bytes) -> str:
    spaced = piece.decode("latin-1").replace(" ", LETTERS[0x20])
    return spaced if piece.isascii() and spaced.isprintable() else piece.decode("latin-1").translate(LETTERS)


class ByteBpe:
    """Encoder for one vocabulary; ids are its ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError("ranks must run from 0 without gaps")
        self.ranks, self.processor = ranks, SentencePieceProcessor(model_proto=build_model(ranks))
        self.pattern = regex.compile(PATTERN)
        self.packed = [max(0, i - 1).to_bytes(4, "little") for i in range(len(ranks) + 1)]
        self.words = Memo(self._encode_words)

    def _split(self, text: str) -> list[str]:
        return (LATIN_PATTERN if LATIN.fullmatch(text) else self.pattern).findall(text)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        split = [self._split(word[1:] if word[:1] == "\0" else " " + word) for word in words]
        parts = {part: part.encode() for word in split for part in word}
        merged = [part for part, piece in parts.items() if piece not in self.ranks]
        found = {part: self.packed[self.ranks[piece] + 1] for part, piece in parts.items() if piece in self.ranks}
        for part, ids in zip(merged, self.processor.encode([_letters(parts[p]) for p in merged], num_threads=1)):
            found[part] = b"".join(map(self.packed.__getitem__, ids))
        return [found[word[0]] if len(word) == 1 else b"".join(map(found.__getitem__, word)) for word in split]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        # No part of a split reaches over a space, so words can be looked up whole;
        # the first word of a text, which follows no space, is marked by a null byte.
        words = Words.of(pc.split_pattern(pc.binary_join_element_wise("\0", texts, ""), " "))
        ids = words.joined(self.words.of(words.distinct))
        for at in np.flatnonzero(pc.match_substring_regex(texts, WIDE)):
            ids[at] = self._encode_words(["\0" + texts[at].as_py()])[0]
        return ids


def _codec(ranks: tuple) -> ByteBpe:
    return ByteBpe(dict(ranks))


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], keep: list[str], text: str = "text") -> DataFrame:
    """`keep` and `ids`, the token ids of each text as little-endian unsigned 32-bit integers.

    Every split of a text is merged by itself, and special tokens are plain text. A
    null or empty text has no ids. Repeated rows and null keys are encoded like
    others; columns outside `keep` are dropped.
    """
    table = tuple(ranks.items())

    def prepare():
        codec = held(_codec, table)
        return lambda texts: {"ids": codec.encode(texts)}

    return map_texts(docs, keep, text, prepare, "ids binary")


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int], keep: list[str], ids: str = "ids") -> DataFrame:
    """`keep` and `decoded`, the bytes that each row's `ids` stand for; null ids count as none."""
    pieces = pa.array(sorted(ranks, key=ranks.get), pa.binary())
    picked = encoded.select(*keep, F.coalesce(F.col(ids), F.lit(b"")).alias("decoded"))
    schema = StructType(picked.schema.fields[:-1]).add("decoded", BinaryType())

    def run(batches):
        for batch in batches:
            packed = batch.column(len(keep)).cast(pa.binary())
            for start, end in slices(packed):
                part = packed.slice(start, end - start)
                ends = np.frombuffer(part.buffers()[1], np.int32, len(part) + 1, 4 * part.offset)
                numbers = np.frombuffer(part.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]].view(np.uint32)
                whole = pieces.take(pa.array(numbers))
                bounds = np.frombuffer(whole.buffers()[1], np.int32, len(whole) + 1, 4 * whole.offset)[(ends - ends[0]) // 4] if len(whole) else ends * 0
                decoded = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(bounds.astype(np.int32)), whole.buffers()[2]])
                yield pa.RecordBatch.from_arrays([*batch.slice(start, end - start).columns[:-1], decoded], names=batch.schema.names)

    return picked.mapInArrow(run, schema)
