"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import numpy as np

from firmlake.llm import lexical_search
from firmlake.llm.lexical_search import best_documents
from tests.llm.corpus import odd_documents, words

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(docs, items, limit=20):
    """Score all documents for each item in Python integers."""
    counted = [(doc_id, Counter(_terms(text))) for doc_id, text in docs if _terms(text)]
    n_docs, all_terms = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, count in counted:
            m = 75 + (25 * sum(count.values()) * n_docs) // all_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * ((10**9 * count[t]) // (1000 * count[t] + 12 * m))
                for t in _terms(text)
                if t in count
            )
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item_id, k + 1, doc_id, -score) for k, (score, doc_id) in enumerate(sorted(scores)[:limit])]
    return sorted(out)


def _found(spark, docs, items, limit=20):
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    return sorted(map(tuple, best_documents(frame, asked, limit).collect()))


def test_equals_scoring_all_documents(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "LEAF", 8)
    rng = random.Random(5)
    known = [words(rng, 1) for _ in range(400)]
    docs = [(i, " ".join(rng.choices(known[: 40 + i % 360], k=rng.randint(0, 80)))) for i in range(900)]
    docs += [(1000 + i, docs[i % 7][1].upper()) for i in range(60)]
    items = [(i, " ".join(rng.choices(known, k=rng.randint(0, 30)))) for i in range(40)]
    assert _found(spark, docs, items) == plain_search(docs, items)
    assert _found(spark, docs, items, 3) == plain_search(docs, items, 3)


def test_balls_leave_out_documents_of_other_words():
    """A query on one of two vocabularies scores few documents of the other."""
    rng = np.random.default_rng(0)
    rows = [np.sort(rng.choice(50, 12, replace=False)) + 50 * (i % 2) for i in range(4096)]
    vectors = lexical_search.Vectors(np.arange(0, 12 * 4097, 12), np.concatenate(rows), np.full(12 * 4096, 1000))
    tree = lexical_search.ball_tree(vectors, np.arange(4096), 100)
    leaf_vectors = []

    def leaves(ball):
        if ball.parts:
            for part in ball.parts:
                leaves(part)
        else:
            leaf_vectors.append(ball)

    leaves(tree)
    assert len(leaf_vectors) >= 16
    one_sided = [ball for ball in leaf_vectors if ball.terms.max() < 50 or ball.terms.min() >= 50]
    assert len(one_sided) >= len(leaf_vectors) - 2
    for ball in leaf_vectors:  # every member lies within the radius
        centre = np.zeros(100)
        centre[ball.terms] = ball.values
        for member in ball.members[:20]:
            point = np.zeros(100)
            point[rows[member]] = 1000
            assert np.linalg.norm(point - centre) <= ball.radius


def test_items_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 30)
    rng = random.Random(6)
    docs = [(i, words(rng, 30)) for i in range(30)]
    items = [(i, docs[i][1][:80]) for i in range(12)]
    assert _found(spark, docs, items) == plain_search(docs, items)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    items = [(1, None), (2, ""), (3, "word 漢字 END two"), (3, "word 漢字 END two"), (None, "tab")]
    asked = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, score string")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    found = Counter(map(tuple, best_documents(docs, asked).collect()))
    assert found == Counter(plain_search(rows, [items[2]]) + plain_search(rows, [items[4]]))
    assert best_documents(docs.limit(0), asked).count() == 0
    assert best_documents(docs, asked.limit(0)).count() == 0
