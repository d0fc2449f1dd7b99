"""Corpus operations on small rows built here, against direct versions of what they compute.

All texts are made up for these tests, insults included.
"""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from candlewick.llm import (bpe, exact_dedup, importance, main_text, mixture, near_dedup, ngram_model, token_files, top_k,
                            toxicity, words)
from candlewick.session import new_work_dir

RANDOM = random.Random(7)
VOCABULARY = ["".join(RANDOM.choices("abcdefghijklmnop", k=RANDOM.randint(2, 7))) for _ in range(3000)]
LONG = " ".join(RANDOM.choices(VOCABULARY, k=400))
#: Odd rows: null, empty, white space, repeated rows, a null source, very long, other scripts, a special token.
ROWS = [(1, "The cat  sat.", "a"), (2, "The cat\tsat.", "a"), (3, None, None), (4, "", "b"), (5, " \n", "b"), (5, " \n", "b"),
        (6, LONG, "a"), (7, LONG.replace(LONG.split()[200], "changed", 1), "c"), (8, "x " * 30_000, "b"),
        (9, "naïve 東京 ½ ՘ it's<|endoftext|> end", None), (10, "one two", "c")]
#: The input's own columns stay, also those named like something an operation adds.
COLUMNS = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, COLUMNS).withColumn("ids", F.lit("mine")).withColumn("size", F.lit(-1))


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_exact_copies(docs):
    found = {(r.doc_id, r.kept): r for r in exact_dedup.find_copies(docs).collect()}
    assert found[2, False].keep_id == 1 and found[1, True].group_size == 2
    assert found[4, False].keep_id == 3 and found[3, True].group_size == 2
    assert found[5, True].group_size == 2 and (5, False) in found
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3, 5, 6, 7, 8, 9, 10]


def test_texts_behind_one_digest_are_told_apart(docs):
    found = exact_dedup.find_copies(docs, digest=lambda text: F.unhex(F.lit("00"))).collect()
    assert sum(r.kept for r in found) == 8 and {r.doc_id: r.keep_id for r in found}[2] == 1


def test_bpe_equals_the_tokenizers_library(docs, tokenizer):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(tokenizer)
    out = bpe.decode(bpe.encode(docs, tokenizer), tokenizer).collect()
    assert len(out) == len(ROWS)
    for r in out:
        assert r.ids == plain.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == (r.text or "")


def test_token_files_are_counted_across_blocks(spark, docs, tokenizer):
    listed = token_files.write_token_files(docs, new_work_dir(spark, "test-tokens"), tokenizer)
    one = listed.first()
    whole = {(r.path, r.position): r.n_tokens for r in token_files.scan_token_files(spark, listed, one.end_id, one.width).collect()}
    small = {(r.path, r.position): r.n_tokens for r in token_files.scan_token_files(spark, listed, one.end_id, one.width, 997).collect()}
    assert whole == small and len(whole) == len(ROWS)
    ids = {r.doc_id: len(r.ids) for r in bpe.encode(docs, tokenizer, special=False).collect()}
    assert all(whole[r.path, r.position] == ids[r.doc_id] for r in listed.collect())


def test_minimum_cut_is_the_cheapest_labelling():
    for _ in range(200):
        n = RANDOM.randint(1, 7)
        gain = [RANDOM.uniform(-3, 3) for _ in range(n)]
        ties = [(a, b, RANDOM.uniform(0, 2)) for a, b in itertools.combinations(range(n), 2) if RANDOM.random() < 0.5]

        def cost(label):
            return sum(abs(g) for g, k in zip(gain, label) if (g > 0) != bool(k)) + sum(w for a, b, w in ties if label[a] != label[b])

        assert cost(main_text.minimum_cut(gain, ties)) == pytest.approx(min(map(cost, itertools.product((0, 1), repeat=n))))


def test_main_text_leaves_boilerplate_out(spark):
    page = """<head><title>T</title></head><body class="has-sidebar"><header><h1>Site</h1></header><div id="cookie-notice">We use cookies.</div>
        <article><h1>Title</h1><p>First &amp; <b>long</b>\n paragraph.<br><p>Second one.</p><div class="ad">Buy now.</div><script>"</p>"</script></article>
        <section id="comments"><p>I liked this article very much.</p></section><footer>(c)</footer></body>"""
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p>Open <b")], "page_id long, html string")
    out = {r.page_id: r.text for r in main_text.extract_main_text(rows).collect()}
    assert out[1] == "Title\n\nFirst & long paragraph.\n\nSecond one." and out[2] == out[3] == ""


@pytest.mark.parametrize("markup", [
    "<body>{}<svg width='5'/>{}", "<body>{}<math/>{}<math><mi>x</mi></math>", "<head><title>Name</title><meta charset=utf-8>{}{}",
    "<body>{}<button>{}", "<body>{}<select>{}", "<body>{}<button>{}<button>Send</button>", "<body>{}<svg><svg></svg>y</svg>{}",
    "<head><script>'<button>'</script></head><body>{}{}<button>Send</button>"])
def test_page_text_goes_on_after_hidden_elements(markup):
    first, second = "The first paragraph has a few words.", "The second one is read as well."
    page = markup.format(f"<p>{first}</p>", f"<p>{second}</p>")
    assert main_text.main_text(f"<html>{page}") == f"{first}\n\n{second}"


def test_word_pair_model_equals_direct_counts(spark, docs):
    model = ngram_model.fit(docs, order=2)
    tokens = {r[0]: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), r[1] or "")) + ["</s>"] for r in ROWS}
    texts = [tokens[r[0]] for r in ROWS]
    count, pairs = Counter(w for t in texts for w in t), Counter(p for t in texts for p in zip(["<s>", *t], t))
    before, n, v = Counter(b for _, b in pairs), sum(map(len, texts)), len(count)
    assert (model.tokens, model.vocabulary, model.pairs) == (n, v, len(pairs))
    context, mass = Counter(), Counter()
    for (a, _), c in pairs.items():
        context[a] += c
        mass[a] += model.discounts[1][min(c, 3) - 1]

    def probability(a, b):
        cut = lambda c, by: by[min(c, 3) - 1] if c else 0
        lower = (before[b] - cut(before[b], model.discounts[0]) + model.lower_mass / (v + 1)) / len(pairs)
        return (pairs[a, b] - cut(pairs[a, b], model.discounts[1]) + mass[a] * lower) / context[a] if context[a] else lower

    assert sum(probability("the", b) for b in [*count, "<unknown>"]) == pytest.approx(1)
    for r in ngram_model.score_texts(docs, model).collect():
        t = tokens[r.doc_id]
        assert r.scores.score == pytest.approx(sum(math.log10(probability(a, b)) for a, b in zip(["<s>", *t], t)))
        assert r.scores.base_score == pytest.approx(sum(math.log10((count[b] + 1) / (n + v + 1)) for b in t))


def test_longer_contexts_equal_direct_counts(spark):
    texts = ["a b c a b d", "b c a b c", "e b c d", "a b c a", "c"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = ngram_model.fit(rows)
    padded = [["<s>", "<s>", *t.split(), "</s>"] for t in texts]
    plain = {k: Counter(tuple(p[i - k + 1:i + 1]) for p in padded for i in range(2, len(p))) for k in (1, 2, 3)}
    counts = {3: plain[3]} | {k: Counter(g[1:] for g in plain[k + 1]) for k in (2, 1)}
    counts[2].update({g: plain[2][g] - counts[2][g] for g in plain[2] if g[0] == "<s>"})
    cut = lambda k, c: model.discounts[k - 1][min(c, 3) - 1] if c else 0

    def probability(gram):
        k = len(gram)
        after = {g: c for g, c in counts[k].items() if g[:-1] == gram[:-1]}
        lower = probability(gram[1:]) if k > 1 else 1 / (len(plain[1]) + 1)
        if not after:
            return lower
        return (counts[k][gram] - cut(k, counts[k][gram]) + sum(cut(k, c) for c in after.values()) * lower) / sum(after.values())

    assert sum(probability(("b", "c", w)) for w in [*"abcde", "</s>", "<unknown>"]) == pytest.approx(1)
    unseen = spark.createDataFrame([(9, "d b c a z b c")], "doc_id long, text string")
    for r in ngram_model.score_texts(rows.unionByName(unseen), model).collect():
        p = ["<s>", "<s>", *r.text.split(), "</s>"]
        assert r.scores.score == pytest.approx(sum(math.log10(probability(tuple(p[i - 2:i + 1]))) for i in range(2, len(p))))


def test_top_k_equals_brute_force_with_ties(spark):
    rows = [(i, [float(RANDOM.randint(-2, 2)) / 64 for _ in range(6)]) for i in range(300)]
    odd = [(300, None), (301, [None] * 6), (302, [float("nan")] * 6), (303, [float("inf")] * 6)]
    vectors = top_k.integer_vectors(spark.createDataFrame(rows + odd, "id long, v array<float>"), "id", "v", 64)
    got = {}
    for r in top_k.top_k(vectors, vectors.where("id % 20 = 0"), 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    whole = {i: [round(x * 64) for x in v] for i, v in rows}
    assert got == {q: sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5] for q in range(0, 300, 20)}


def test_top_k_moves_each_stored_vector_once(spark):
    """Stored vectors are not packed into large records, nor copied for each group of queries."""
    vectors = spark.range(100).select("id", F.array("id").alias("weights"))
    plan = top_k.top_k(vectors, vectors, 3)._jdf.queryExecution().executedPlan().toString()
    assert "collect_list" not in plan and "Join" not in plan and plan.count("MapInArrow") == 1


def test_near_copies(docs):
    found = {r.doc_id: r for r in near_dedup.find_near_copies(docs).collect()}
    assert found[7].class_id == 6 and not found[7].kept and found[6].class_size == 2
    assert found[2].class_id == 1 and found[10].kept and found[8].kept


def test_near_copies_in_a_family_of_templated_texts_equal_brute_force(spark):
    chance = random.Random(11)
    template = chance.choices(VOCABULARY, k=400)
    family = [template + chance.choices(VOCABULARY, k=80) for _ in range(200)]
    copies = [text[:-30] + chance.choices(VOCABULARY, k=30) for text in family[::10]]
    table = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(family + copies)], "doc_id long, text string")
    weights = spark.sparkContext.broadcast(near_dedup.rarity(table, "text"))
    pairs = table.toDF("a", "left").join(table.toDF("b", "right"), F.expr("a < b"))
    root = list(range(len(family + copies)))
    for r in near_dedup.similarity(pairs, weights, "left", "right").where(F.col("similarity") >= near_dedup.SIMILARITY).collect():
        root = [min(root[r.a], root[r.b]) if x in (root[r.a], root[r.b]) else x for x in root]
    assert 150 < len(set(root)) <= 200
    assert {r.doc_id: r.class_id for r in near_dedup.find_near_copies(table).collect()} == dict(enumerate(root))


def test_null_and_repeated_keys_lose_no_text(spark):
    words = [" ".join(VOCABULARY[i:i + 60]) for i in range(0, 600, 100)]
    rows = [(None, words[0]), (4, words[0]), (5, words[0]), (None, words[1]), (7, words[2]), (7, words[3]), (6, words[3] + " more"), (None, words[4])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_dedup.drop_near_copies(table).collect()
    assert sorted((r.text, r.doc_id or 0) for r in kept) == sorted([(words[0], 4), (words[1], 0), (words[2], 7), (words[3] + " more", 6), (words[4], 0)])
    found = near_dedup.find_near_copies(table).collect()
    assert len(found) == len(rows) and sum(r.kept for r in found) == 5 and {r.class_id for r in found if r.doc_id == 5} == {4}


def test_samples_agree_as_often_as_sets_are_similar():
    left, right = (pa.array([" ".join(VOCABULARY[a:a + 1000])]) for a in (0, 200))
    draws = []
    for texts in (left, right):
        shingles, n, edges = near_dedup.shingle_counts(texts)
        draws.append(near_dedup.weighted_samples(shingles, n.astype(float), edges, 2000)[0])
    assert (draws[0] == draws[1]).mean() == pytest.approx(796 / 1196, abs=0.05)


def test_toxic_texts_are_found_in_unseen_documents(spark):
    def text(i):
        return " ".join(RANDOM.choices(VOCABULARY, k=40)) + (" you " + RANDOM.choice(["zzidiot", "zzmoron", "zzscum"]) if i % 5 == 0 else "")
    rows = spark.createDataFrame([(i, text(i)) for i in range(600)] + [(600, None), (605, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 7 == 0), int(i % 5 == 0)) for i in range(400)], "doc_id long, odd int, toxic int")
    chain = toxicity.fit_chain(rows, labels, ["odd", "toxic"])
    unseen = toxicity.score_toxicity(rows.where("doc_id >= 400 and text is not null"), chain).collect()
    assert sum((r.toxicity.toxic > 0.5) == (r.doc_id % 5 == 0) for r in unseen) >= 196


def test_memory_for_scoring_is_not_that_of_the_whole_batch():
    texts = pa.array([LONG] * 2000)
    chain = toxicity.Chain(words.word_hashes(texts[:1])[0][:1], [toxicity.Link("toxic", -1.0, [3.0])])
    tracemalloc.start()
    try:
        scores = toxicity.chain_scores(texts, chain)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(scores) == len(texts) and peak < 16 << 20


def test_importance_sample_has_its_size_and_prefers_the_target(spark):
    rows = spark.createDataFrame([(i, " ".join(RANDOM.choices(VOCABULARY, k=30)).upper() if i % 4 == 0 else " ".join(RANDOM.choices(VOCABULARY, k=30)))
                                  for i in range(400)], "doc_id long, text string")
    weighted = importance.importance_weights(rows, rows.where("doc_id % 4 > 0 and doc_id < 200"))
    taken = [r.doc_id for r in importance.gumbel_top_k(weighted, 0.5).where("selected").collect()]
    assert len(taken) == 200 and sum(i % 4 == 0 for i in taken) <= 2


def test_mix_meets_targets_without_using_a_document_more_than_twice(spark, docs):
    many = spark.createDataFrame([(i, " ".join(VOCABULARY[:i % 50]), f"s{min(i % 9, 3)}") for i in range(900)], COLUMNS)
    for table in (many, docs):
        mixed = mixture.words_taken(mixture.mix(table, block_words=64)).collect()
        assert all(r.taken <= 2 * r["size"] for r in mixed)
        assert abs(sum(r.taken for r in mixed) - 1.5 * sum(r["size"] for r in mixed)) <= 4
    mixed = mixture.mixed_documents(many, block_words=64)
    assert mixed.columns == many.columns
    taken, texts = mixed.collect(), {r.doc_id: r.text for r in many.collect()}
    assert all(r.text == texts[r.doc_id] for r in taken)
    # Each of the four sources may miss its target by half a document.
    assert abs(sum(len(r.text.split()) for r in taken) - 1.5 * sum(i % 50 for i in range(900))) <= 4 * 49 / 2 + 4


def test_empty_tables(spark, docs, tokenizer):
    empty = docs.limit(0)
    assert exact_dedup.drop_copies(empty).count() == near_dedup.drop_near_copies(empty).count() == 0
    assert bpe.token_digests(empty, tokenizer).count() == mixture.mixed_documents(empty).count() == 0
    assert token_files.token_counts(empty, new_work_dir(spark, "test-none"), tokenizer).count() == 0
    assert ngram_model.score_texts(docs, ngram_model.fit(empty)).count() == len(ROWS)


def test_word_hashes_do_not_depend_on_their_text():
    found, offsets, start = words.word_hashes(pa.array(["Hello  wOrld\n", None, "é x"]), prefixes=(3,))
    assert list(offsets) == [0, 2, 2, 4]
    assert list(found) + list(start[:2]) == list(words.word_hashes(pa.array(["hello world é x hel wor"]))[0])
