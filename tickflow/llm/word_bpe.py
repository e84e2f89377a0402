"""Token ids of a BPE vocabulary with word ends, made in bulk for distinct words."""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from tickflow.llm.texts import Memo, Words

#: Words whose splits and lower case need no Unicode tables: visible ASCII and the letters from U+00C0 to U+00FF.
LATIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
#: White space to the split but not to the tokenizer.
SEPARATORS = r"[\x1c-\x1f]"


class WordBpe:
    """Ids as the tokenizer file gives them, special tokens being plain text.

    Words of Latin letters go through one merge table in which a line end marks a
    word's end; all others go through the tokenizer itself.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that the file writes as themselves
        hidden = [byte for byte in range(256) if byte not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}
        special = {token["content"] for token in json.loads(definition)["added_tokens"]}
        ranks = {}
        for token, number in json.loads(definition)["model"]["vocab"].items():
            if token not in special:
                word = token.removesuffix("</w>")
                ranks[bytes(map(byte_of.__getitem__, word)) + b"\n" * (word != token)] = number
        self.merges = tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})
        self.packed = {number: number.to_bytes(4, "little") for number in ranks.values()}
        self.ends = {number for piece, number in ranks.items() if piece.endswith(b"\n")}
        self.words = Memo(self._encode_words)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        split = [SPLIT.findall(word.lower()) if LATIN.fullmatch(word) else None for word in words]
        parts = list({part for word in split if word for part in word})
        found, ids, last = {}, [], 0
        whole = self.merges.encode_ordinary("".join(part + "\n" for part in parts))
        parts.reverse()
        for at, number in enumerate(whole):
            if number in self.ends:
                found[parts.pop()] = b"".join(map(self.packed.__getitem__, whole[last : at + 1]))
                last = at + 1
        return [
            b"".join(map(found.__getitem__, parts)) if parts is not None else self._exact(word)
            for word, parts in zip(words, split)
        ]

    def _exact(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return b"".join(number.to_bytes(4, "little") for number in ids)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        words = Words.of(pc.utf8_split_whitespace(texts))
        ids = words.joined(self.words.of(words.distinct))
        for at in np.flatnonzero(pc.match_substring_regex(texts, SEPARATORS)):
            ids[at] = self._exact(texts[at].as_py())
        return ids
