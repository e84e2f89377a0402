"""Counting the tokens of a unigram tokenizer without building them."""

from __future__ import annotations

import math

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from tickflow.llm.texts import Memo, Words, map_texts, held

SPACE = "▁"
#: How much worse than the worst piece a character outside the vocabulary scores.
UNKNOWN = 10.0


def read_pieces(path: str) -> dict[str, float]:
    """Pieces of a sentencepiece file and their scores.

    A file that ranks its pieces (score -r) instead of scoring them gets scores by
    Zipf's law, -log2(r + 2) in steps of 1/64, so that sums are exact.
    """
    with open(path, "rb") as file:
        model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    pieces = {piece.piece: piece.score for piece in model.pieces if piece.type == piece.NORMAL}
    if model.trainer_spec.model_type != model.trainer_spec.BPE:
        return pieces
    return {piece: -round(math.log2(2 - score) * 64) / 64 for piece, score in pieces.items()}


class PieceCounter:
    """Best segmentations by Viterbi search over the vocabulary's matches, keeping score and length only.

    As in the sentencepiece library, spaces become `SPACE`, one more is put in front
    of the text, a character outside the vocabulary costs `UNKNOWN` more than the
    worst piece and counts as its UTF-8 bytes, and of equal scores the one whose last
    piece is longest wins.
    """

    def __init__(self, pieces: dict[str, float]):
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("a piece may hold spaces at its start only")
        self.unknown = min(pieces.values()) - UNKNOWN
        self.matches = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.words = Memo(lambda words: [self.best(word.replace(" ", SPACE)) for word in words])

    def best(self, text: str) -> tuple[float, int]:
        """(score, number of pieces) of `text`, in which spaces are replaced."""
        ending = [[] for _ in text]
        for end, match in self.matches.iter(text):  # of one end, the longest comes first
            ending[end].append(match)
        scores, counts = [0.0], [0]
        for at, matches in enumerate(ending):
            best = number = None
            for length, score in matches:
                total = scores[at + 1 - length] + score
                if best is None or total > best:
                    best, number = total, counts[at + 1 - length] + 1
            if not matches or matches[-1][0] > 1:
                total = scores[at] + self.unknown
                if best is None or total > best:
                    best, number = total, counts[at] + len(text[at].encode())
            scores.append(best)
            counts.append(number)
        return scores[-1], counts[-1]

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Scores and numbers of pieces of `texts`, each distinct word being segmented once."""
        # A piece holds spaces at its start only, so a text falls apart before each run of spaces.
        parted = pc.replace_substring_regex(texts, "([^ ]) ", "\\1\0 ")
        words = Words.of(pc.split_pattern(pc.binary_join_element_wise(" ", parted, ""), "\0"))
        found = np.array(self.words.of(words.distinct), np.float64).reshape(-1, 2)
        totals = words.sums(found)
        for at in np.flatnonzero(pc.match_substring(texts, "\0")):
            totals[at] = self.best((" " + texts[at].as_py()).replace(" ", SPACE))
        empty = pc.equal(texts, "").to_numpy(zero_copy_only=False)
        totals[empty] = 0
        return totals[:, 0], totals[:, 1].astype(np.int64)


def _counter(pieces: tuple) -> PieceCounter:
    return PieceCounter(dict(pieces))


def count_tokens(docs: DataFrame, pieces: dict[str, float], keep: list[str], text: str = "text") -> DataFrame:
    """`keep`, n_tokens and best_score: the length and the score of each text's best segmentation.

    Scores are added in double precision. A null or empty text has no tokens;
    repeated rows and null keys are counted like others, other columns dropped.
    """
    table = tuple(pieces.items())

    def prepare():
        counter = held(_counter, table)
        return lambda texts: dict(zip(("best_score", "n_tokens"), counter.count(texts)))

    return map_texts(docs, keep, text, prepare, "n_tokens bigint, best_score double")
