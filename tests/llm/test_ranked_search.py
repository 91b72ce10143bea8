"""Ranked search against scores worked out for every document."""

import math
import random
import re
from collections import Counter

import pytest

from shelfcast.llm import ranked_search

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in TERMS.findall(text or "")]


def plain_search(docs, items, most):
    counted = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    n_docs = sum(bool(x) for _, x in counted)
    n_terms = sum(sum(x.values()) for _, x in counted)
    spread = Counter(x for _, words in counted for x in words)
    rows = []
    for item_id, text in items:
        scores = []
        for doc_id, words in counted:
            score = 0
            for term in terms_of(text):
                if words[term]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * spread[term] + 1)))
                    m = 100 - 75 + 75 * sum(words.values()) * n_docs // n_terms
                    score += weight * (1_000_000_000 * words[term] // (1000 * words[term] + 8 * m))
            if score:
                scores.append((-score, doc_id is None, doc_id))
        scores.sort()
        rows += [(item_id, i + 1, x[2], -x[0]) for i, x in enumerate(scores[:most])]
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(8)
    words = [f"w{int(1.07 ** i)}" for i in range(140)] + ["Été", "中文", "THE", "the", "-", "_x"]
    docs = [" ".join(rng.choices(words, k=int(rng.paretovariate(1) * 5) % 400)) for _ in range(1500)]
    docs += [None, "", "...", "w1 " * 900, docs[0], docs[0]]
    items = [" ".join(rng.choices(words, k=rng.randrange(1, 30))) for _ in range(30)] + [None, "nowhere", "THE the été"]
    return [*enumerate(docs), (7, docs[7]), (None, docs[9])], list(enumerate(items))


@pytest.mark.parametrize(("size", "queries"), [(1 << 23, 4096), (2_000, 4096), (60_000, 8)])
def test_results_match_scores_of_every_document(spark, make_docs, corpus, monkeypatch, size, queries):
    monkeypatch.setattr(ranked_search, "QUERIES", queries)
    monkeypatch.setattr(ranked_search, "SEGMENT_TERMS", size)
    docs, items = corpus
    found = ranked_search.search(make_docs(docs), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain_search(docs, items, 10)


def test_empty_tables_find_nothing(spark, make_docs):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.search(make_docs([]), items).count() == 0
    assert ranked_search.search(make_docs([(1, None)]), items).count() == 0
    assert ranked_search.search(make_docs([(1, "a")]), items.limit(0)).count() == 0
    assert ranked_search.search(make_docs([(1, "a")]), items.union(items)).count() == 2
