"""Ranked search equals a plain scoring of all documents."""

import math
import re

import numpy as np
import pandas as pd
import pytest

from ballotline.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda letter: letter[0].lower(), term) for term in TERM.findall(text or "")]


def brute_force(docs, queries, k):
    held = [(doc_id, terms(text)) for doc_id, text in docs]
    n_docs, words = sum(1 for _, own in held if own), sum(len(own) for _, own in held)
    wanted = {}
    for item, text in queries:
        wanted.setdefault(item, set()).update(terms(text))
    found = []
    for item, own_terms in wanted.items():
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in own for _, own in held) + 1))) for t in own_terms}
        scores = []
        for doc_id, own in held:
            m = 50 + 50 * len(own) * n_docs // max(words, 1)
            score = sum(weight[t] * (10 ** 9 * own.count(t) // (1000 * own.count(t) + 20 * m)) for t in own_terms)
            scores += [(-score, doc_id is None, doc_id or 0, doc_id)] if score > 0 else []
        found += [(item, rank, doc_id, -score) for rank, (score, _, _, doc_id) in enumerate(sorted(scores, key=lambda s: s[:3])[:k], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("group_terms", [3, 500_000])
def test_equals_plain_scoring(spark, corpus, odd_rows, group_terms, monkeypatch):
    monkeypatch.setattr(lexical_search, "GROUP_TERMS", group_terms)
    draw = np.random.default_rng(2)
    words = [f"{letter}{n}" for n in range(12) for letter in "Xyé"]
    chance = 1 / np.arange(1, len(words) + 1)
    text = lambda size: " ".join(draw.choice(words, size, p=chance / chance.sum()))
    docs = odd_rows + [(2 ** 60 + i, text(int(draw.integers(1, 60)))) for i in range(120)] + [(i, "x0 y0 É7, x3") for i in range(700, 720)]
    queries = [(1, "x0 y0 é3 X11"), (2, "word order\tchanges SLOWLY"), (3, None), (None, text(8)), (5, "y5"), (5, "é7 y5"), (6, "absent"), (7, "x0")]
    frame = spark.createDataFrame(queries, "item_id long, text string")
    for k in (3, 50):
        got = lexical_search.rank_documents(corpus(docs), frame, k).collect()
        assert sorted(map(tuple, got), key=str) == brute_force(docs, queries, k)


def test_empty_tables(spark, corpus):
    queries = spark.createDataFrame([(1, "any word")], "item_id long, text string")
    assert lexical_search.rank_documents(corpus([]), queries).collect() == []
    assert lexical_search.rank_documents(corpus([(1, "any word")]), queries.limit(0)).collect() == []


def test_common_terms_open_no_accumulators():
    size = 1000
    part = pd.DataFrame({"size": [10] * size, "terms": [[0, 1] if n < 5 else [1] for n in range(size)], "counts": [[1, 1] if n < 5 else [1] for n in range(size)]})
    postings = lexical_search.Postings(part, np.array([5000, 3]), size, 10 * size)
    places, scores = lexical_search.search(postings, np.array([0, 1]), 5, 1)
    assert places.tolist() == [0, 1, 2, 3, 4]
    assert set(scores.tolist()) == {postings.most.sum()}
