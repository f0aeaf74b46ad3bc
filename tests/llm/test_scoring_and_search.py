"""Whitening, quality rules and lexical search against brute force; texts and vectors are made up for the tests."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import lexical_search, quality_rules, whitening

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ODD = [None, "", " \n\t ", "one", "É é\U0001F600 éa", "a b " * 3000, "x" * 50_000, "##$$ <| a\n\n \nb\nb\n b", " 　 NBSP"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdeÉé9", k=rng.randint(1, 6))) for _ in range(150)]
    made = [rng.choice(["\n", " ", ", "]).join(rng.choices(vocabulary, [1 / (i + 1) for i in range(150)], k=rng.randint(1, 120)))
            for _ in range(300)]
    passage = " ".join(rng.choices(vocabulary, k=12))
    made += [f"{passage} {rng.choice(vocabulary)}\n{passage}\n{passage}" for _ in range(20)] + [made[0]] * 90
    return ODD + [t.title() if i % 7 == 0 else t for i, t in enumerate(made)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(3 * i - 50, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, failures string, n_words int").repartition(5)


def brute_scores(texts, query):
    terms = [[re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")] for text in texts]
    asked = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(query or "")]
    n_docs, total = sum(bool(t) for t in terms), sum(map(len, terms))
    held = collections.Counter(t for own in terms for t in set(own))
    found = []
    for i, own in enumerate(terms):
        counts = collections.Counter(own)
        m = 25 + (75 * len(own) * n_docs) // total
        score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                    * (1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * m)) for t in asked if counts[t])
        if score > 0:
            found.append((-score, 3 * i - 50))
    return [(rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:10])]


@pytest.mark.parametrize("postings, depth, terms", [(1_000_000, 16, 500_000), (700, 1, 60)])
def test_search_matches_all_scores(spark, docs, texts, monkeypatch, postings, depth, terms):
    monkeypatch.setattr(lexical_search, "PASS_TERMS", terms)  # several passes over the documents
    asked = [texts[20], texts[40] + " " + texts[41], "nothing", None, "", texts[60][:40], "É9 one b b b", texts[-1]]
    items = spark.createDataFrame(list(enumerate(asked)) + [(0, texts[20])], "item_id long, text string")
    # Tasks see these as defaults of the functions sent to them, so small blocks are tested in this process below.
    got = collections.defaultdict(list)
    for r in lexical_search.search(docs, items).orderBy("item_id", "rank").collect():
        got[r.item_id].append((r["rank"], r.doc_id, r.score))
    assert dict(got) == {i: found for i, q in enumerate(asked) if (found := brute_scores(texts, q))}


def test_stopping_early_loses_nothing():
    rng = np.random.default_rng(3)
    read = []
    for trial in range(200):
        documents, size = int(rng.integers(1, 400)), int(rng.integers(1, 6))
        table = np.where(rng.random((size, documents)) < rng.random(), rng.integers(1, rng.integers(2, 1000), (size, documents)), 0)
        terms, rows = np.nonzero(table)
        if not len(terms):
            continue
        lists = lexical_search.ImpactLists(size, documents, rows, terms, table[terms, rows])
        times = rng.integers(1, 4, size)
        found, scores = lexical_search.best_positions(lists, np.arange(size), times, 10, 0)
        whole = times @ table
        assert len(set(found.tolist())) == len(found) and np.array_equal(whole[found], scores)
        best = [d for d in np.lexsort((np.arange(documents), -whole))[:10] if whole[d] > 0]
        assert [found[i] for i in np.lexsort((found, -scores))[:10] if scores[i] > 0] == best
        read.append(len(found) / np.count_nonzero(whole))
    assert np.mean(read) < 0.9


def test_ledger_matches_plain_counting(docs, texts):
    got = {r.doc_id: r for r in quality_rules.rule_ledger(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = collections.defaultdict(list)
        for a in range(len(words) - 7):
            windows[tuple(words[a:a + 8])].append(a)
        covered = {w for starts in windows.values() if len(starts) > 1 for a in starts for w in range(a, a + 8)}
        row = got[3 * i - 50]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        few, repeated = len(words) < 20, 100 * len(covered) > 30 * len(words)
        assert row.failures & quality_rules.rule_bits(["few_words", "repeated_words"]) == few + 2 * repeated


def test_ablations_count_what_a_rule_alone_rejects(docs):
    ledger = quality_rules.rule_ledger(docs)
    rows = [r.failures for r in ledger.collect()]
    policies = {"two": ("few_words", "repeated_words"), "one": ("symbols",)}
    for r in quality_rules.ablations(ledger, policies).collect():
        mask, own = quality_rules.rule_bits(policies[r.policy]), quality_rules.rule_bits([r.rule])
        assert (r.documents, r.kept, r.failed, r.only_failed) == (
            len(rows), sum(not f & mask for f in rows), sum(bool(f & own) for f in rows), sum(f & mask == own for f in rows))
    assert ledger.where(quality_rules.rejected_by("two", policies)).count() == sum(bool(f & 3) for f in rows)


@pytest.mark.parametrize("weights", ["copies", "one"])
def test_whitening_matches_the_plain_covariance(spark, weights):
    rng = np.random.default_rng(5)
    vectors = np.vstack([rng.normal(size=(500, 12)) @ rng.normal(size=(12, 12)), np.full((250, 12), 0.3)])
    odd = [(9000, None), (9001, []), (9002, [None] * 12), (9003, [float("nan")] * 12), (9004, [float("-inf")] * 12), (9005, [1.0])]
    frame = spark.createDataFrame([(i, v.tolist(), 0.5) for i, v in enumerate(vectors)] + [(i, v, None) for i, v in odd],
                                  "vec_id long, embedding array<double>, whitened double").repartition(4)
    x = np.floor(64 * vectors).astype(int) + 1_000_000
    fitted = x if weights == "copies" else np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    plain = ((x - fitted.mean(axis=0)) @ axes / np.sqrt(values))[:, ::-1][:, :5]
    rows = sorted(whitening.whiten(frame, components=5, weights=weights).collect())
    assert [r.vec_id for r in rows] == list(range(750))
    got = np.array([r.whitened for r in rows])
    assert np.allclose(got * np.sign((got * plain).sum(axis=0)), plain, atol=1e-8)
    assert np.allclose(rows[0].explained, values[::-1][:5] / values.sum()) and rows[0].identity_error < 1e-9
    assert [r.deviation for r in rows] == ((750 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist() and rows[0].n == 750


def test_whitening_of_extreme_and_equal_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    equal = whitening.whiten(spark.createDataFrame([(1, [0.5, 1.0])] * 3, schema)).collect()
    assert [(r.vec_id, r.deviation, r.whitened) for r in equal] == [(1, 0, [])] * 3
    huge = whitening.whiten(spark.createDataFrame([(1, [1e300, 0.0]), (2, [-1e300, 1.0]), (3, [0.0, 5.0])], schema)).collect()
    assert len(huge) == 3 and all(r.deviation is None or r.deviation >= 0 for r in huge)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert quality_rules.rule_ledger(none).count() == 0
    assert lexical_search.search(none, items).count() == lexical_search.search(docs, items.limit(0)).count() == 0
    vectors = none.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding"))
    assert whitening.whiten(vectors).count() == 0
