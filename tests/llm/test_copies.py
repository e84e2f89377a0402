"""Exact copies, near copies and similar vectors against brute force, on made-up texts."""

import random
import re

import numpy as np

from tickflow.llm.exact_dedup import drop_exact_copies, exact_groups
from tickflow.llm.shingles import Partition, drop_near_copies, miss_odds, similar_documents
from tickflow.llm.vectors import similar_vectors


def table(spark, texts):
    rows = [(n, text, "x", n) for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING, row_number STRING, component_id BIGINT")


def reachable(ids, linked):
    group = {i: i for i in ids}
    for a in ids:
        for b in ids:
            if b < a and linked(a, b):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return group


def test_exact_groups(spark):
    long = "One sentence of some length. " * 900
    docs = table(spark, ["a", None, "", "a", long, long + "x", long, "A"]).union(table(spark, ["a"]))
    rows = exact_groups(docs).collect()
    found = sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows)
    assert found == [(0, 3, 3, False), (0, 3, 3, False), (1, 2, 2, False), (2, 2, 2, True), (3, 3, 3, True), (4, 6, 2, False),
                     (5, 5, 1, True), (6, 6, 2, True), (7, 7, 1, True)]
    assert exact_groups(docs.limit(0)).count() == 0
    assert drop_exact_copies(docs.coalesce(1)).columns == docs.columns
    assert sorted(r.doc_id for r in drop_exact_copies(docs).collect()) == [2, 3, 5, 6, 7]


def test_exact_copies_do_not_depend_on_how_rows_are_cut(spark, scratch_dir):
    rows = [(n, f"text {n % 70}", n) for n in range(400)]
    spark.createDataFrame(rows, "doc_id BIGINT, text STRING, row INT").repartition(8).write.parquet(f"{scratch_dir}/docs")
    docs, setting = spark.read.parquet(f"{scratch_dir}/docs"), "spark.sql.files.maxPartitionBytes"
    size = spark.conf.get(setting)
    try:
        kept = drop_exact_copies(docs)
        spark.conf.set(setting, "1000")  # the rest of the work cuts the files otherwise
        assert sorted(r.doc_id for r in kept.collect()) == list(range(330, 400)) and kept.columns == docs.columns
    finally:
        spark.conf.set(setting, size)


def test_near_copies_equal_brute_force(spark):
    rng = random.Random(4)
    words = [f"w{n}" for n in range(3000)]
    texts = [None, "", " \t\n", "one two", "One  two", "one two three"]
    passage = rng.choices(words, k=60)
    for size in (7, 12, 20, 60, 300):
        base = rng.choices(words, k=size)
        for edits in (0, 0, 1, 1, 1, 2, 3, 5, 8):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(size)] = rng.choice(words)
            texts.append(" ".join(copy))
        texts.append(" ".join(passage + rng.choices(words, k=size)))
    for width, percent in ((4, 85), (5, 80)):
        sets = {}
        for n, text in enumerate(texts):
            found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
            sets[n] = {tuple(found[k : k + width]) for k in range(max(1, len(found) - width + 1))} if found else set()
        group = reachable(list(sets), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]))
        rows = {r.doc_id: r for r in similar_documents(table(spark, texts), width, percent).collect()}
        assert {n: r.component_id for n, r in rows.items()} == group
        assert {n: r.n_shingles for n, r in rows.items()} == {n: len(s) for n, s in sets.items()}
    kept = drop_near_copies(table(spark, texts), 5, 80)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_similar_sets_share_a_fragment():
    rng = np.random.default_rng(1)
    for percent in (80, 85):
        partition = Partition(percent)
        for size in (7, 13, 30, 200):
            gone = max(k for k in range(size) if 100 * (size - k) >= percent * size)
            for _ in range(200):
                whole = np.sort(rng.integers(0, 2**64, size, np.uint64))
                part = np.sort(rng.permutation(whole)[gone:])
                assert len(np.intersect1d(partition.keys(whole), partition.keys(part)))


def test_shortened_copies_share_a_fragment_at_every_size():
    rng = np.random.default_rng(2)
    partition = Partition(80)
    for size in (10, 20, 25, 260, 290, 300, 330):
        for _ in range(400):
            whole = np.sort(rng.integers(0, 2**64, size, np.uint64))
            part = np.sort(rng.permutation(whole)[size // 5 :])
            assert len(np.intersect1d(partition.keys(whole), partition.keys(part))), size


def test_miss_odds_equal_trials():
    rng = np.random.default_rng(5)
    for common, differing, number, least in ((40, 10, 11, 4), (5, 2, 3, 2), (232, 58, 86, 6)):
        missed = 0
        for _ in range(4000):
            held = np.bincount(rng.integers(0, number, common), minlength=number)
            held[rng.integers(0, number, differing)] = 0
            missed += held.max() < least
        assert abs(missed / 4000 - miss_odds(common, differing, number, least)) < 0.03


def test_similar_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    vectors = [(centres[n % 40] + rng.normal(size=16) * 0.28).tolist() for n in range(1500)]
    vectors += [vectors[0]] * 3 + [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 15]
    rows = [(n, v, None if n % 50 == 7 else n % 2, "x") for n, v in enumerate(vectors)]
    found = {r.vec_id: r for r in similar_vectors(spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT, band STRING")).collect()}
    good = [n for n, v, label, _ in rows if n < 1503 and label is not None]
    unit = np.array([vectors[n] for n in good]) / np.linalg.norm([vectors[n] for n in good], axis=1)[:, None]
    same = np.array([n % 2 for n in good])
    linked = (unit @ unit.T >= 0.93) & (same[:, None] == same[None, :])
    assert {n: found[n].n_links for n in good} == dict(zip(good, (linked.sum(axis=1) - 1).tolist()))
    least = np.array(good)
    for _ in range(50):
        least = np.where(linked, least[None, :], 10**6).min(axis=1)
    assert {n: found[n].component_id for n in good} == dict(zip(good, least.tolist()))
    assert all(found[n].n_links == 0 and found[n].kept for n in range(len(rows)) if n not in good)
