"""Tokenisers against their libraries, packing, languages, scores, pages and WARC records, on made-up texts."""

import array
import gzip
import json
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickflow.llm.byte_bpe import PATTERN, decode_ids, encode_texts, read_ranks
from tickflow.llm.class_model import BESIDE, CLASSES, PRIOR, _neighbours, best_classes, learn_classes, score_documents, score_parts, split_words
from tickflow.llm.language_id import SuffixAutomaton, identify_languages, learn_languages
from tickflow.llm.html_blocks import text_blocks
from tickflow.llm.main_text import content_blocks, evidence, main_text
from tickflow.llm.packing import pack, pack_histogram
from tickflow.llm.storage import store
from tickflow.llm.token_counts import count_tokens
from tickflow.llm.warc import build_derivatives, derive, digest, read_headers, write_record

ODD = [None, "", " ", "a  b   c \n\n d \n \n", "It's we'll 12½ ²", "日本語 のテスト 😀", "a\0 \0b", "\x1c a\x1fb", "é" * 2000, "ΑΣ İx don't''s", "<|endoftext|> x", "the same words " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(ODD)), "doc_id BIGINT, text STRING").withColumn("ids", F.lit("x")).repartition(3)


def test_byte_bpe_equals_tiktoken_and_decodes(docs):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = encode_texts(docs, ranks, ["doc_id"])
    for row in encoded.collect():
        assert array.array("I", bytes(row.ids)).tolist() == library.encode_ordinary(ODD[row.doc_id] or "")
    assert {r.doc_id: bytes(r.decoded) for r in decode_ids(encoded, ranks, ["doc_id"]).collect()} == {n: (t or "").encode() for n, t in enumerate(ODD)}


def test_packing_places_every_token_once(docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    rows = pack(docs, definition, size=64).collect()
    for n, text in enumerate(ODD):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        pieces = sorted((r for r in rows if r.doc_id == n), key=lambda r: r.start)
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
        assert sum(r.length for r in pieces) == len(ids) == pieces[0].doc_tokens
        assert all(zlib.crc32(array.array("I", ids[r.start : r.start + r.length]).tobytes()) == r.ids_crc32 for r in pieces)
    for sequence in {r.sequence_id for r in rows}:
        places = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [p[0] for p in places] == [sum(p[1] for p in places[:k]) for k in range(len(places))]
        assert sum(p[1] for p in places) <= 64
    assert pack(docs.limit(0), definition).count() == 0


def test_histogram_packing_uses_every_piece():
    counts = {100: 7, 60: 1000, 40: 900, 7: 5000, 1: 3}
    used = Counter()
    for number, pattern in pack_histogram(counts, 100):
        assert sum(pattern) <= 100
        for length in pattern:
            used[length] += number
    assert used == counts


def test_token_counts_equal_brute_force(docs):
    pieces = {"▁": -3.0, "a": -2.0, "b": -2.0, "ab": -3.5, "▁a": -2.5, "▁▁": -4.0, "t": -2.0, "th": -3.0, "▁the": -4.0, "e": -1.5, "h": -2.5, "s": -2.0}

    def best(text):
        text, scores = "▁" + text.replace(" ", "▁"), [(0.0, 0)]
        for end in range(1, len(text) + 1):
            options = [(scores[start][0] + pieces[text[start:end]], -start, scores[start][1] + 1) for start in range(max(0, end - 5), end) if text[start:end] in pieces]
            if text[end - 1] not in pieces:
                options.append((scores[end - 1][0] - 14.0, 1 - end, scores[end - 1][1] + len(text[end - 1].encode())))
            score, _, number = max(options)
            scores.append((score, number))
        return scores[-1]

    for row in count_tokens(docs, pieces, ["doc_id"]).collect():
        assert (row.best_score, row.n_tokens) == (best(ODD[row.doc_id]) if ODD[row.doc_id] else (0.0, 0))


def test_languages_of_held_out_texts(spark):
    texts = {"en": "the quick brown fox jumps over the lazy dog and then it was there with this", "de": "der schnelle braune fuchs springt über den faulen hund und dann war es dort mit diesem"}
    rows = [(n, " ".join(texts[lang].split()[n % 5 :]), lang) for n in range(20) for lang in texts]
    docs = spark.createDataFrame(rows + [(50, None, "en"), (51, "12 !?", "en"), (52, "x", None)], "doc_id BIGINT, text STRING, lang STRING")
    samples = learn_languages(docs.where("doc_id < 10"))
    for row in identify_languages(docs, samples, ["doc_id", "lang"]).collect():
        assert 0 <= row.score <= 1
        assert row.lang_pred == ("und" if row.doc_id in (50, 51) else row.lang or row.lang_pred)
    assert {r.lang_pred for r in identify_languages(docs, {}, ["doc_id"]).collect()} == {"und"}


def test_class_model_beats_word_counts_on_held_out_texts(spark):
    rows = [(n, " ".join(f"{'ab'[n % 2]}{(n * k) % 17}" for k in range(1, 60)) if n else None) for n in range(300)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    found = {r.doc_id: r for r in score_documents(docs, F.col("doc_id") % 3 != 0).collect()}
    counts = Counter(w for n, t in rows if n % 3 for w in [*t.split(), "\0"])
    total, distinct = sum(counts.values()), len(counts)
    for n, text in rows:
        words = [*(text or "").split(), "\0"]
        assert (found[n].n_tokens, found[n].n_known, found[n].train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(found[n].base_score, sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words), rel_tol=1e-9)
    held = [found[n] for n in range(3, 300, 3)]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert score_documents(docs.limit(0), F.lit(True)).count() == 0


def test_words_move_to_the_class_that_makes_the_corpus_likeliest():
    random_numbers = np.random.default_rng(3)
    pairs, label = random_numbers.poisson(0.4, (40, 40)), random_numbers.integers(1, 6, 40)
    label[0] = 0

    def log_likelihood(label):
        table = np.zeros((CLASSES, CLASSES))
        np.add.at(table, (label[:, None], label[None, :]), pairs)
        return sum((values * np.log(np.maximum(values, 1))).sum() * sign for values, sign in ((table, 1), (table.sum(axis=0), -1), (table.sum(axis=1), -1)))

    member = np.eye(CLASSES)[label]
    counts = np.c_[pairs @ member, pairs.T @ member, np.diag(pairs)][1:]
    found = best_classes(member.T @ pairs @ member, counts, label[1:])
    for word, chosen in enumerate(found, 1):
        moved = [log_likelihood(np.where(np.arange(40) == word, other, label)) for other in range(1, CLASSES)]
        assert moved[chosen - 1] == pytest.approx(max(moved), abs=1e-6)
    assert (found != label[1:]).any()


def test_class_scores_equal_a_walk_through_each_text(spark):
    rng = random.Random(11)
    rows = [(n, rng.choice([None, "", "  "]) if n % 9 == 0 else " ".join(rng.choice("abcdefgh") * rng.randint(1, 4) for _ in range(n))) for n in range(60)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING").select("doc_id", (F.col("doc_id") % 4 > 0).alias("training"), F.coalesce("text", F.lit("")).alias("text"))
    parts = store(split_words(docs.repartition(3)))
    model, classed_parts = learn_classes(parts, least=5)
    hashes = {word: xxhash.xxh3_64_intdigest(word) for _, text in rows for word in (text or "").split()}
    known = {r.word % 2**64: (r.n, r["class"]) for r in model.words.collect()}
    counts = Counter(w for n, text in rows if n % 4 for w in (text or "").split())
    assert {hashes[w]: n for w, n in counts.items()} == {word: n for word, (n, _) in known.items()}

    def classed(word):
        ending = xxhash.xxh3_64_intdigest(word[-3:]) % len(model.ending_classes)
        return known[hashes[word]][1] if hashes[word] in known else int(model.ending_classes[ending])

    learned = [[0, *map(classed, (text or "").split()), 0] for n, text in rows if n % 4]
    moves, into = Counter(pair for chain in learned for pair in zip(chain, chain[1:])), Counter(c for chain in learned for c in chain[1:])
    left, size = Counter(c for chain in learned for c in chain[:-1]), Counter([0, *(c for _, c in known.values())])
    total = sum(into.values())
    for row in score_parts(classed_parts, model).collect():
        expected, last = 0.0, 0
        for word in [*(rows[row.doc_id][1] or "").split(), None]:
            now, n = (0, len(learned)) if word is None else (classed(word), counts[word])
            step = (moves[last, now] + PRIOR * (into[now] + 1) / (total + CLASSES)) / (left[last] + PRIOR)
            expected, last = expected + math.log10(step * (n + 1) / (into[now] + size[now] + 1)), now
        assert row.score == pytest.approx(expected)


def test_class_scores_do_not_depend_on_how_rows_are_cut(spark, tmp_path):
    rows = [(n, " ".join(f"w{n * k % 97}" for k in range(1, 40))) for n in range(300)]
    spark.createDataFrame(rows, "doc_id BIGINT, text STRING").repartition(8).write.parquet(f"{tmp_path}/docs")
    docs, setting = spark.read.parquet(f"{tmp_path}/docs"), "spark.sql.files.maxPartitionBytes"
    size, training = spark.conf.get(setting), F.col("doc_id") % 3 > 0
    expected = {r.doc_id: r.score for r in score_documents(docs, training).collect()}
    found = score_documents(docs, training)
    try:
        spark.conf.set(setting, "2000")  # the texts are cut otherwise than when their words were counted
        assert {r.doc_id: r.score for r in found.collect()} == pytest.approx(expected) and len(expected) == 300
    finally:
        spark.conf.set(setting, size)


def test_large_rows_are_stored_in_small_groups(spark):
    rows = spark.range(0, 60, 1, 1).select(F.expr("transform(sequence(1, 200000), x -> xxhash64(id, x))").alias("numbers"))
    stored = store(rows, large_rows=True)
    groups = [file.metadata.row_group(k) for file in (pq.ParquetFile(f.removeprefix("file:")) for f in stored.inputFiles()) for k in range(file.num_row_groups)]
    assert sum(group.num_rows for group in groups) == stored.count() == 60
    assert max(group.total_byte_size for group in groups) < 24 << 20


def test_counts_beside_frequent_words_are_whole(spark):
    text = " ".join(["often", "so"] * 700)
    docs = spark.createDataFrame([(1, True, text), (2, True, text)], "doc_id BIGINT, training BOOLEAN, text STRING").coalesce(1)
    parts = store(split_words(docs), large_rows=True)
    words = parts.select(F.explode("word").alias("word"))
    found = _neighbours(parts, words, lambda hashes, endings: np.full(len(hashes), 3)).collect()
    totals = sorted(np.frombuffer(b"".join(bytes(r.beside) for r in found if r.word == word), BESIDE)["n"].sum() for word in {r.word for r in found})
    assert totals == [2800, 2800]  # each of 1400 occurrences has a class on both sides


def test_main_text_leaves_out_what_surrounds_the_article():
    page = """<html><head><title>T</title><script>var a = "<p>no</p>"</script></head><body><header><a href=/>Home</a></header>
    <div class="cookie-notice">We use cookies</div><div id="content"><h1>Head &amp; line</h1><p>First
    <b>part<br>of it<p>Second.</p><div class="ad">Buy now</div></div><aside>More</aside><div class="comments"><p>Nice!</p></div><footer>c</footer>"""
    assert main_text(page) == "Head & line\n\nFirst part of it\n\nSecond."
    assert main_text("") == main_text("<") .replace("<", "") == ""


LONG = "This is a sentence of the article, and it goes on for quite a while so that it is clearly one of its paragraphs."


@pytest.mark.parametrize("name", ["layout with-sidebar", "post no-comments", "nav-fixed", "widget", "form"])
def test_names_of_page_wrappers_do_not_hide_the_article(name):
    opened, closed = ("<form>", "</form>") if name == "form" else (f'<div class="{name}">', "</div>")
    page = f'{opened}<div class="sidebar">Older posts</div><h1>Head</h1><p>{LONG}</p><p>{LONG}</p><div class="comments"><p>Nice!</p></div>{closed}'
    assert main_text(page) == f"Head\n\n{LONG}\n\n{LONG}"


def test_a_short_line_is_kept_by_its_neighbours():
    blocks = text_blocks(f"<div><p>{LONG}</p><p>Yes.</p><p>{LONG}</p></div><section><p>Yes.</p></section>")
    assert evidence(blocks[1]) < 0  # by itself it would go, as the last one does
    assert content_blocks(blocks) == blocks[:3]


def test_phrases_equal_a_search_for_the_longest_matches():
    rng = random.Random(3)
    for _ in range(300):
        sample, text = ("".join(rng.choices(letters, k=rng.randint(0, 12))) for letters in ("ab ", "abx "))
        number, at = 0, 0
        while at < len(text):
            at += max((n for n in range(1, len(text) - at + 1) if text[at : at + n] in sample), default=1)
            number += 1
        assert SuffixAutomaton(sample).phrases(text) == number


def test_numbers_that_are_no_letters_have_no_language(spark):
    docs = spark.createDataFrame([(n, text) for n, text in enumerate(["\u00bd \u00b2 \u2460", "a"])], "doc_id BIGINT, text STRING")
    assert [r.lang_pred for r in identify_languages(docs, {"en": " a "}, ["doc_id"]).orderBy("doc_id").collect()] == ["und", "en"]


def test_warc_derivatives_refer_to_their_source(spark):
    body = b"<title>T</title><p>One <a href='/x'>two</a></p>"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + body
    source = write_record({"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://a.example/b", "WARC-Date": "2025-01-01T00:00:00Z"}, http)
    table = spark.createDataFrame([(1, source), (2, None), (3, source[:-30])], "page_id BIGINT, record BINARY")
    rows = build_derivatives(table, ["page_id"]).collect()
    made = {r.warc_type: r for r in rows if r.page_id == 1}
    assert len(rows) == 4 and all(r.problem for r in rows if r.page_id > 1)
    for kind, other in (("metadata", "conversion"), ("conversion", "metadata")):
        _, headers, content = read_headers(bytes(made[kind].record))
        content = content[: int(headers["content-length"])]
        assert headers["warc-refers-to"] == "<urn:uuid:1>" and headers["warc-concurrent-to"] == made[other].record_id
        assert headers["warc-block-digest"] == digest(content) and headers["warc-source-payload-digest"] == digest(body)
        assert content == b"T\nOne two" or json.loads(content)["links"] == [{"element": "a", "url": "http://a.example/x"}]


def test_warc_derivatives_keep_all_headers_and_decode_bodies():
    page = b"<p>Plain words</p>"
    packed = gzip.compress(page)
    chunked = b"".join(b"%x\r\n%s\r\n" % (len(part), part) for part in (packed[:9], packed[9:])) + b"0\r\n\r\n"
    kept = {"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:1>", "WARC-IP-Address": "192.0.2.1", "WARC-Truncated": "length", "WARC-Block-Digest": "sha1:A"}
    for coding, body, payload, text, problem in (
        ("gzip\r\nTransfer-Encoding: chunked", chunked, packed, b"Plain words", None), ("gzip", page, page, b"Plain words", None),
        ("deflate", zlib.compress(page), zlib.compress(page), b"Plain words", None), ("odd", b"?", b"?", b"", "content coding odd is unknown"),
    ):
        http = f"HTTP/1.1 200 OK\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2\r\nContent-Encoding: {coding}\r\n\r\n".encode() + body
        metadata, conversion = derive(write_record(kept, http))
        facts, plain = (read_headers(one["record"])[2][:-4] for one in (metadata, conversion))
        facts = json.loads(facts)
        assert plain == text and conversion["problem"] == problem and metadata["payload_digest"] == digest(payload)
        assert kept.items() <= dict(facts["warc_headers"]).items()
        assert [value for name, value in facts["http_headers"] if name == "Set-Cookie"] == ["a=1", "b=2"]
