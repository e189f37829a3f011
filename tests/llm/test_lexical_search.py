"""Ranking with tries against scoring every document."""

import math
import random
import re
from collections import Counter

import pytest

from starmill.llm import lexical_search
from starmill.llm.lexical_search import rank_documents
from starmill.llm.tables import Workspace

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or ""))


def brute(docs, queries, k):
    held = [(i, terms(t)) for i, t in docs if terms(t)]
    n_docs, total = len(held), sum(sum(t.values()) for _, t in held)
    df = Counter(w for _, t in held for w in t)
    asked = {}
    for i, text in queries:
        asked.setdefault(i, set()).update(terms(text))
    rows = set()
    for item, wanted in asked.items():
        scored = []
        for i, found in held:
            m = 50 + 50 * sum(found.values()) * n_docs // total
            parts = [(w, found[w]) for w in wanted if w in found]
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * c // (1000 * c + 20 * m)) for w, c in parts)
            scored.append((-score, i))
        rows |= {(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scored)[:k]) if s < 0}
    return rows


def ranked(spark, docs, queries, k):
    d = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "0 AS rank", "'x' AS terms", "1 AS item_id")
    q = spark.createDataFrame(queries, "item_id long, text string").selectExpr("*", "0 AS term")
    rows = [tuple(r) for r in rank_documents(d, q, Workspace(spark, "test"), k=k).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("pass_terms", [20_000, 60])
def test_ranking_matches_scoring_all(spark, monkeypatch, pass_terms):
    monkeypatch.setattr(lexical_search, "PASS_TERMS", pass_terms)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    draw = lambda n: " ".join(words[min(int(rng.expovariate(0.02)), 299)] for _ in range(n))
    docs = [(i, draw(rng.randint(1, 60))) for i in range(900)]
    # Many copies of one text, NULL, empty and blank texts, signs only, letter case, and a very long text.
    docs += [(i, docs[0][1]) for i in range(900, 1200)] + [(2000, None), (2001, ""), (2002, " \n"), (2003, "?!"), (2004, "W1, É w2"), (2005, draw(20_000))]
    queries = [(i, draw(12)) for i in range(20)] + [(20, docs[0][1]), (21, None), (22, "nowhere"), (23, "W1 w1 É"), (23, "w7")]
    assert ranked(spark, docs, queries, 10) == brute(docs, queries, 10)


def test_empty_tables(spark):
    assert ranked(spark, [(1, "a")], [(1, "a")][:0], 5) == set()
    assert ranked(spark, [(1, "a")][:0], [(1, "a")], 5) == set()
    assert ranked(spark, [(1, "b")], [(1, "a")], 5) == set()
