"""Language identification by cross-parsing."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.texts import Memo, Words, held, map_texts

#: Labelled documents taken for each language, and letters of their words kept.
SAMPLE_DOCS, SAMPLE_LETTERS = 120, 60_000
UNKNOWN = "und"
LETTERS = regex.compile(r"\p{L}+")


class SuffixAutomaton:
    """All substrings of one text."""

    def __init__(self, text: str):
        self.next, link, length, last = [{}], [-1], [0], 0
        for letter in text:
            new = self._add({}, link, length, length[last] + 1)
            state = last
            while state >= 0 and letter not in self.next[state]:
                self.next[state][letter] = new
                state = link[state]
            if state >= 0:
                target = self.next[state][letter]
                if length[target] != length[state] + 1:
                    copy = self._add(dict(self.next[target]), link, length, length[state] + 1)
                    link[copy], link[target] = link[target], copy
                    while state >= 0 and self.next[state].get(letter) == target:
                        self.next[state][letter] = copy
                        state = link[state]
                    target = copy
                link[new] = target
            else:
                link[new] = 0
            last = new

    def _add(self, moves: dict, link: list, length: list, size: int) -> int:
        self.next.append(moves)
        link.append(0)
        length.append(size)
        return len(self.next) - 1

    def phrases(self, text: str) -> int:
        """How many longest matches, one after another, spell `text`; an unseen letter is one by itself."""
        moves, root, state, number = self.next, self.next[0], 0, 0
        for letter in text:
            after = moves[state].get(letter)
            if after is None:
                number += state > 0
                after = root.get(letter)
                if after is None:
                    number, after = number + 1, 0
            state = after
        return number + (state > 0)


def learn_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> dict[str, str]:
    """Sample text of each language in `docs`: distinct words, the most frequent first.

    At most `SAMPLE_DOCS` documents of a language, chosen by a hash of `key`, and
    `SAMPLE_LETTERS` letters of their words are used, whatever the table's size.
    Rows whose label or text is null teach nothing.
    """
    labelled = docs.select(F.col(key).alias("doc_id"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    labelled = labelled.where("lang is not null and text is not null")
    nth = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = labelled.select("doc_id", "lang").withColumn("nth", nth).where(F.col("nth") <= SAMPLE_DOCS)
    words = F.explode(F.split(F.lower("text"), r"\P{L}+"))
    sample = labelled.join(F.broadcast(chosen.select("doc_id", "lang").distinct()), ["doc_id", "lang"])
    most = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    counts = sample.select("lang", words.alias("word")).where("word != ''").groupBy("lang", "word").count()
    texts: dict[str, str] = {}
    for row in counts.withColumn("nth", most).where(F.col("nth") <= SAMPLE_LETTERS // 2).orderBy("lang", "nth").collect():
        known = texts.get(row["lang"], " ")
        if len(known) < SAMPLE_LETTERS:
            texts[row["lang"]] = known + row["word"][:SAMPLE_LETTERS] + " "
    return texts


class LanguageModel:
    """Languages compared by the phrases in which their sample texts spell a text."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        self.automata = [SuffixAutomaton(samples[language]) for language in self.languages]
        #: Bits that point at a phrase's place in the sample.
        self.bits = np.array([math.log2(len(samples[language])) for language in self.languages])
        self.words = Memo(self._phrases)

    def _phrases(self, words: list[str]) -> list[tuple]:
        found = []
        for word in words:
            runs = [f" {run} " for run in LETTERS.findall(word)]
            found.append((sum(map(len, runs)), *(sum(map(a.phrases, runs)) for a in self.automata)))
        return found

    def predict(self, texts) -> dict[str, list]:
        """Language and score of each text."""
        words = Words.of(pc.utf8_split_whitespace(pc.utf8_lower(texts)))
        made = np.array(self.words.of(words.distinct), np.int64).reshape(-1, len(self.languages) + 1)
        totals = words.sums(made)
        letters, costs = totals[:, 0], totals[:, 1:] * self.bits
        if not self.languages:
            return {"lang_pred": [UNKNOWN] * len(texts), "score": [0.0] * len(texts)}
        order = np.sort(np.c_[costs, np.full(len(costs), np.inf)], axis=1)
        score = np.where(letters > 0, 1 - order[:, 0] / np.maximum(order[:, 1], 1), 0.0)
        best = np.argmin(costs, axis=1)
        return {"lang_pred": [self.languages[b] if n else UNKNOWN for b, n in zip(best, letters)], "score": score}


def _model(samples: tuple) -> LanguageModel:
    return LanguageModel(dict(samples))


def identify_languages(docs: DataFrame, samples: dict[str, str], keep: list[str], text: str = "text") -> DataFrame:
    """`keep`, lang_pred and score for the whole text of each document.

    A text is spelled, word by word, in the longest phrases that occur in a
    language's sample; each phrase costs the bits that point at it. The language of
    the least cost wins, the first by name in a tie. The score is the share of the
    second language's cost that the winner saves, 1 if there is no second.

    A text that is null or has no letter is `und` with score 0, and so is every
    text where no language was learned.
    """
    table = tuple(sorted(samples.items()))
    return map_texts(docs, keep, text, lambda: held(_model, table).predict, "lang_pred string, score double")
