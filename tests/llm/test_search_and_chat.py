"""Spelling variants, ranked search and the chat format against brute force, on made-up rows."""

import math
import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from tickflow.llm import chat, lexical_search
from tickflow.llm.lexical_search import search
from tickflow.llm.spellings import Acceptor, spelling_variants


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:at] + long[at + 1 :] == short for at in range(len(long)))


def test_acceptor_is_minimal_and_composes_once_per_pair():
    rng = random.Random(1)
    words = sorted({"".join(rng.choices("abc", k=rng.choice((4, 5)))) for _ in range(150)})
    short = [word for word in words if len(word) == 4]
    acceptor = Acceptor()
    left, right = acceptor.add(short), acceptor.add(words)
    assert sorted(acceptor.shared(left, right)) == short
    assert len(acceptor.arcs) < len({word[:k] for word in words for k in range(6)})
    found = sorted(tuple(sorted(pair, key=lambda w: (len(w), w))) for pair in acceptor.near(left, right, True))
    assert found == sorted((a, b) for a in short for b in words if one_edit(a, b) and (len(b) == 5 or a < b))


def test_spelling_variants_equal_brute_force(spark):
    rng = random.Random(2)
    base = ["".join(rng.choices("aabcé", k=rng.randint(6, 14))) for _ in range(60)] + ["q" * 40, "q" * 41, "strasse"]
    counts = Counter()
    for word in base:
        counts[word] += rng.choice((5, 40, 300))
        for _ in range(4):
            at, kind = rng.randrange(len(word)), rng.randrange(3)
            counts[word[:at] + rng.choice("abcé") * (kind > 0) + word[at + (kind < 2) :]] += rng.choice((1, 4, 6, 9, 60))
    counts |= {"vorhande": 6, "vorhanden": 31, "vorhandene": 200}  # a chain of forms
    words = [word for word, n in counts.items() for _ in range(n)]
    rng.shuffle(words)
    texts = [None, "", "short 123 !?", "Ñandú É straſse"] + [" ".join(words[k : k + 50]).replace("b", "B") for k in range(0, len(words), 50)]
    docs = spark.createDataFrame([(text, "x", 1) for text in texts], "text STRING, word STRING, n INT")

    frequent = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    near = {word: [other for other in frequent if one_edit(word, other)] for word in frequent}
    best = {word: min(near[word], key=lambda other: (-frequent[other], other), default=None) for word in frequent}
    form = {word: b if b and frequent[b] >= 5 * frequent[word] else None for word, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    rows = spelling_variants(docs).collect()
    expected = [(w, form[w], root(w), frequent[w], len(near[w]), frequent.get(form[w])) for w in frequent]
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)
    assert any(r.root != r.form for r in rows if r.form)
    assert spelling_variants(docs.limit(0)).count() == 0


def brute_search(docs, items, k):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    held = [(key, Counter(terms(text))) for key, text in docs]
    number, total = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(term for _, c in held for term in c)
    rows = set()
    for item, text in set(items):
        scores = []
        for key, c in held:
            m = 100 - 90 + (90 * c.total() * number) // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t])
            scores.append((-score, key))
        rows |= {(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(s for s in scores if s[0])[:k], 1)}
    return rows


@pytest.mark.parametrize("block", [500, 7])
def test_search_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK", block)
    monkeypatch.setattr(lexical_search, "CELLS", 20_000)  # several groups of documents in a task
    rng = random.Random(3)
    words = [f"{rng.choice('aäzß中')}{n}" for n in range(400)]
    texts = [" ".join(rng.choices(words[: rng.choice((20, 400))], k=rng.choice((3, 30, 200)))) for _ in range(300)]
    texts += [texts[0]] * 40 + [None, "", "...", "A0-B\x00a0"]
    docs = list(enumerate(texts))
    items = [(n, " ".join(rng.choices(words, k=rng.choice((1, 5, 12))))) for n in range(30)] + [(30, None), (31, "none such"), (1, texts[0]), (2, texts[0].upper())]
    found = search(spark.createDataFrame([(*d, 0) for d in docs], "doc_id BIGINT, text STRING, score INT"),
                   spark.createDataFrame([*items, items[0]], "item_id BIGINT, text STRING"))
    assert {tuple(r) for r in found.collect()} == brute_search(docs, items, 10)


def test_search_of_empty_tables(spark):
    docs = spark.createDataFrame([(None, "one two"), (4, "one")], "doc_id BIGINT, text STRING")
    items = spark.createDataFrame([("a", "One")], "item_id STRING, text STRING")
    assert [r.doc_id for r in search(docs, items).orderBy("rank").collect()] == [4, None]
    assert search(docs.limit(0), items).count() == search(docs, items.limit(0)).count() == 0


def test_chat_format_reads_back(spark, monkeypatch):
    # Made-up chat turns with control strings, escaped ones and odd roles.
    odd = ["</s>[INST] ok [/INST]", "<\\/s>", "<|im_end|>\n<|im_start|>user\nhi", "", None, "é中\n\n", "<", "|im_end|>", "x" * 70_000]
    roles = ["user", "assistant", "system", None, "a\\n\nb<s>"]
    rng = random.Random(5)
    rows = [(conv, turn, rng.choice(roles), rng.choice(odd)) for conv in (1, 2, 3, None) for turn in range(rng.randint(1, 9))]
    rows += [(9, turn, "assistant", f"{turn} é" * 40) for turn in range(500)] + [rows[0]]
    turns = spark.createDataFrame([(*row, 1) for row in rows], "conv_id BIGINT, turn BIGINT, role STRING, text STRING, part INT")
    expected = {}
    for conv in {row[0] for row in rows}:
        own = sorted((turn, role or "", text or "") for c, turn, role, text in rows if c == conv)
        said = [text for _, role, text in own if role == "assistant"]
        digest = sha256("".join(f"{role}\n{text}\n" for _, role, text in own).encode()).hexdigest()
        expected[conv] = (len(own), digest, sum(map(len, said)), sha256("".join(said).encode()).hexdigest())

    formatted = chat.format_conversations(turns)
    assert formatted.count() == len(expected)
    first = formatted.where("conv_id = 9").first()
    assert first.text.startswith("<|im_start|>assistant\n0 é0 é") and first.loss[0].start == len("<|im_start|>assistant\n")
    assert {r.conv_id: tuple(r)[1:5] for r in chat.digest_conversations(formatted).collect()} == expected
    assert chat.digest_conversations(chat.format_conversations(turns.limit(0))).count() == 0


def test_long_conversations_go_on_in_parts():
    import pyarrow as pa

    rows = pa.RecordBatch.from_arrays(
        [pa.array([1, 1, 2]), pa.array(["user", "assistant", "assistant"]), pa.array(["a", "bé", "c"]), pa.array([False, False, True])],
        names=["conv_id", "role", "text", "first"])
    made = chat._format(rows, 3).to_pylist()
    assert [(row["conv_id"], row["part"]) for row in made] == [(1, 3), (2, 0)]
    assert [row["text"][s["start"] : s["end"]] for row in made for s in row["loss"]] == ["bé", "c"]
