"""Winnowed fingerprints against a plain reading of the rule, and the guarantee they give."""

import numpy as np
import pytest

from ballotline.llm import winnowing

ALPHABET = list("abcde é漢😀")


def drawn(seed, length):
    return "".join(np.random.default_rng(seed).choice(ALPHABET, length))


@pytest.mark.parametrize("part", [50, 1 << 20])
@pytest.mark.parametrize("gram,window", [(5, 8), (16, 32), (1, 1), (3, 7)])
def test_smallest_rightmost_hash_of_each_window(gram, window, part, monkeypatch):
    monkeypatch.setattr(winnowing, "PART", part)
    for length in (1, 2, gram, gram + window - 1, gram + window, 400):
        text = drawn(length, length) if length < 400 else drawn(1, 150) + "a" * 100 + drawn(1, 150)
        size = min(gram, length)
        hashes = [int(winnowing.rolling_hashes(np.array([ord(c) + 1 for c in text[i:i + size]], "uint64"), size)[0]) for i in range(length - size + 1)]
        width = min(window, max(1, len(hashes) // 8))
        kept = {min(range(i, i + width), key=lambda at: (hashes[at], -at)) for i in range(len(hashes) - width + 1)}
        assert winnowing.winnow(text, gram, window).tolist() == [(hashes[at], at) for at in sorted(kept)]


def test_every_long_shared_passage_is_found():
    for seed in range(50):
        passage = drawn(seed, winnowing.GRAM + winnowing.WINDOW - 1)
        left, right = drawn(seed + 100, 90) + passage + drawn(seed + 200, 30), drawn(seed + 300, 10) + passage
        runs = winnowing.shared_runs(*(winnowing.winnow(text).tobytes().hex() for text in (left, right)))
        assert any(90 <= a <= 90 + winnowing.WINDOW and a - b == 80 for a, b in runs)


def test_documents(corpus, odd_rows):
    rows = winnowing.fingerprint_documents(corpus(odd_rows)).collect()
    found = {r.doc_id: r.fingerprint for r in rows}
    assert len(rows) == len(odd_rows)
    assert found[1] == found[2] == "" and found[4] == found[5] != "" and found[3] != "" and found[None] != ""
    assert winnowing.fingerprint_documents(corpus([])).collect() == []


def test_edited_texts_stay_alike(spark):
    text, other = drawn(7, 3000), drawn(8, 3000)
    rows = [(None, text, text[:2250] + other[:750], other), (2 ** 60 + 1, text, text, None), (2 ** 60 + 3, None, "", text)]
    got = {r.id: r for r in winnowing.compare(spark.createDataFrame(rows, "id long, text string, edited string, next string"), "text", ["edited", "next"]).collect()}
    assert 0.65 < got[None].near_edited < 0.85 and got[None].near_next < 0.05
    assert (got[2 ** 60 + 1].near_edited, got[2 ** 60 + 1].near_next) == (1, 0)
    assert (got[2 ** 60 + 3].near_edited, got[2 ** 60 + 3].near_next) == (1, 0)
