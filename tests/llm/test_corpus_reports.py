"""Clusters, repeated passages and source differences against direct versions of what they compute.

All texts are made up for these tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.llm import clustering, divergence, passages

CHANCE = random.Random(5)
VOCABULARY = ["".join(CHANCE.choices("abcdefgh", k=CHANCE.randint(1, 4))) for _ in range(200)]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_clusters(rows: list[tuple], start: list[list[int]], rounds: int) -> tuple[list[tuple[int, int]], list[list[int]]]:
    centroids = [list(c) for c in start]

    def assign():
        far = [[sum((x - y) ** 2 for x, y in zip(v, c)) for c in centroids] for _, v in rows]
        return [(d.index(min(d)), min(d)) for d in far]

    for _ in range(rounds):
        placed = assign()
        for k in range(len(centroids)):
            members = [v for (_, v), (c, _) in zip(rows, placed) if c == k]
            if members:
                centroids[k] = [sum(x) // len(members) for x in zip(*members)]
    return assign(), centroids


@pytest.mark.parametrize("spread", [1, 60, 1 << 26])
def test_clusters_equal_brute_force(spark, spread):
    rows = [(i, [CHANCE.randint(-spread, spread) + 5 * spread // 4 * (i % 7) * (spread < 100) for _ in range(8)]) for i in range(400)]
    rows += rows[:30] + [(None, rows[0][1])]
    table = spark.createDataFrame(rows, "id long, weights array<long>")
    start = clustering.hashed_start(table, 6)
    lot = lambda r: (r[0] is None, sha256(f"1:{r[0]}".encode()).hexdigest(), r[1])
    assert start.tolist() == [v for _, v in sorted(rows, key=lot)[:6]]
    found = clustering.cluster(table, start, rounds=4)
    placed, centroids = plain_clusters(rows, start.tolist(), 4)
    assert found.centroids == centroids
    assert Counter((r.id, r.cluster, r.distance) for r in found.members.collect()) == Counter((i, *p) for (i, _), p in zip(rows, placed))
    report = clustering.cluster_report(found).where("id = 7").collect()
    assert {r.inertia for r in report} == {sum(d for _, d in placed)}
    assert {r.cluster_inertia for r in report} == {sum(d for c, d in placed if c == report[0].cluster)}
    assert {r.centroid_sha256 for r in report} == {sha256(",".join(map(str, centroids[report[0].cluster])).encode()).hexdigest()}


def test_bounds_spare_distances_and_miss_none():
    chance = np.random.default_rng(3)
    rows = chance.integers(-9, 10, (2000, 6)) + 40 * chance.integers(0, 5, (2000, 1))
    history = rows[None, :5].copy()
    cluster, measured, measured_in = np.zeros(2000, int), np.zeros((2000, 5)), np.zeros((2000, 5), int)
    measurements = []
    for _ in range(8):
        cluster, distance, n = clustering.nearest(rows, cluster, measured, measured_in, history)
        plain = ((rows[:, None] - history[-1]) ** 2).sum(axis=2)
        assert (cluster == plain.argmin(axis=1)).all() and (distance == plain.min(axis=1)).all()
        measurements.append(n)
        means = [rows[cluster == k].sum(axis=0) // max(1, (cluster == k).sum()) for k in range(5)]
        history = np.append(history, [means], axis=0)
    assert measurements[0] == 10_000 and measurements[-1] < 4000


def test_no_vectors_give_no_clusters(spark):
    table = spark.createDataFrame([], "id long, weights array<long>")
    assert clustering.cluster_report(clustering.cluster(table, clustering.hashed_start(table, 16))).count() == 0


def plain_removal(rows: list[tuple], size: int) -> Counter:
    texts = [WORD.findall(t or "") for _, t in rows]
    keys = [float("inf") if i is None else i for i, _ in rows]
    first: dict[tuple, float] = {}
    for key, words in zip(keys, texts):
        for i in range(len(words) - size + 1):
            window = tuple(words[i:i + size])
            first[window] = min(key, first.get(window, key))
    out = Counter()
    for (i, _), key, words in zip(rows, keys, texts):
        gone = {j for a in range(len(words) - size + 1) if first[tuple(words[a:a + size])] < key for j in range(a, a + size)}
        out[i, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)] += 1
    return out


def documents_with_shared_passages() -> list[tuple]:
    draw = lambda n: CHANCE.choices(VOCABULARY, k=n)
    shared = [draw(n) for n in (12, 13, 14, 30, 100)]
    rows = []
    for i in range(150):
        words = draw(CHANCE.randint(0, 60))
        for _ in range(CHANCE.randint(0, 3)):
            at = CHANCE.randint(0, len(words))
            words[at:at] = CHANCE.choice(shared)
        rows.append((200 - i, CHANCE.choice([" ", "\n", " \t "]).join(words)))
    loop = " ".join(draw(5) * 40)
    return rows + rows[:9] + [(None, rows[3][1]), (None, rows[3][1]), (None, None), (-4, ""), (-5, " \n"), (-6, rows[5][1].upper()),
                              (500, loop), (501, loop + " é ends"), (502, "x " * 30_000), (503, "x " * 13)]


@pytest.mark.parametrize("size", [3, 13, 30])
def test_repeated_passages_equal_brute_force(spark, size):
    rows = documents_with_shared_passages()
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("kept", F.lit("mine")).repartition(4)
    found = passages.remove_repeated_passages(table, words=size)
    assert found.columns == [*table.columns, "passages"]
    out = found.collect()
    assert Counter((r.doc_id, r.passages.n_words, r.passages.n_removed, r.passages.kept) for r in out) == plain_removal(rows, size)
    for r in out:
        words = WORD.findall(r.text or "")
        for run in reversed(r.passages.removed):
            del words[run.first_word:run.first_word + run.words]
        assert " ".join(words) == r.passages.kept


def test_texts_without_repeats_or_rows_stay_whole(spark):
    table = spark.createDataFrame([(1, "a b c"), (2, " ".join(VOCABULARY))], "doc_id long, text string")
    assert {r.passages.n_removed for r in passages.remove_repeated_passages(table).collect()} == {0}
    assert passages.remove_repeated_passages(table.limit(0)).count() == 0


def plain_divergence(rows: list[tuple], listed: int) -> set[tuple]:
    rows = [tuple(x or "" for x in r) for r in rows]
    found = [(lang, source, re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))) for lang, source, text in rows]
    out = set()
    for lang in {r[0] for r in found}:
        mine = [(s, t) for k, s, t in found if k == lang]
        docs = Counter(t for _, terms in mine for t in set(terms))
        kept = [t for t, n in docs.items() if n >= 3]
        counts = {s: Counter() for s, _ in mine} | {None: Counter()}
        for s, terms in mine:
            for t in terms:
                if docs[t] >= 3:
                    counts[s][t] += 1
                    counts[None][t] += 1
        p = {s: {t: 1 + 1_000_000_000 * (c[t] + 1) // (sum(c.values()) + len(kept)) for t in kept} for s, c in counts.items()}
        value = lambda a, b: (a - b) ** 2 // b
        for s in set(counts) - {None}:
            pairs = [(-sum(value(p[s][t], p[o][t]) for t in kept), o) for o in counts if o not in (s, None)]
            terms = [(-value(p[s][t], p[None][t]), t) for t in kept if counts[s][t] and p[s][t] > p[None][t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:listed])):
                out |= {(lang, s, part, item, -v, rank) for rank, (v, item) in enumerate(items, 1)}
    return out


@pytest.mark.parametrize("blocks", [(2, 7), (16, 32_768)])
def test_source_divergence_equals_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(divergence, "SOURCE_BLOCK", blocks[0])
    monkeypatch.setattr(divergence, "TERM_BLOCK", blocks[1])
    monkeypatch.setattr(divergence, "LISTED_TERMS", 5)
    text = lambda i: " ".join(CHANCE.choices(VOCABULARY[i:i + 60], k=CHANCE.randint(0, 40))) + CHANCE.choice(["", " É1ü É", "\x00THE the"])
    rows = [(CHANCE.choice(["en", "de"]), f"s{i % 9}", text(i % 9)) for i in range(200)]
    rows += [(None, None, "a b"), ("", "x", None), ("xx", "alone", "only one one"), ("en", "empty", ""), ("en", "s0", "word " * 300_000)] + rows[:5]
    table = spark.createDataFrame(rows, "lang string, source string, text string").withColumn("n", F.lit("mine"))
    found = divergence.source_divergence(table)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    out = [tuple(r) for r in found.collect()]
    assert len(out) == len(set(out)) and set(out) == plain_divergence(rows, 5)


def test_no_documents_have_no_divergence(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
