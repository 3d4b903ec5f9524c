"""Tokenizers against their libraries, prefix counts against encoding each prefix, packing as a whole."""

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ballotline.llm import packing, sentencepieces, token_counts
from ballotline.llm.units import tokenizer_path

PIECES = tokenizer_path("piece_bpe_32k.model")
WORDS = tokenizer_path("word_bpe_49k.json")
BYTES = tokenizer_path("byte_bpe_50k.json")
PARTS = [" ", "  ", "   ", "\n", "▁", "a", "the", "ing", "Then", "\x00", "\x1c", "ﬁ", "漢", "😀", "é", "\u0301", "İ", "Σ", "</s>", "<|endoftext|>",
         "\t", "'s", "'re", "'", "re", "1", "23", "....", "==", "\u00a0", "\u2028"]


def texts(n, seed=5):
    draw = random.Random(seed)
    return ["".join(draw.choice(PARTS) for _ in range(draw.randint(0, 14))) for _ in range(n)] + ["a" * 20000, " " * 20000, "ab" * 9000]


def test_pieces_equal_the_library():
    encoder = sentencepieces.PieceEncoder(PIECES)
    for text in texts(5000):
        assert encoder.encode(text) == encoder.library.encode(text), repr(text)


def test_word_counts_equal_the_library():
    counter = token_counts.PrefixCounter(WORDS)
    for text in texts(5000):
        assert counter.count(text) == len(counter.library.encode(text, add_special_tokens=False).ids), repr(text)


@pytest.mark.parametrize("word", ["internationalization", "don't", "we'retired", "x'vebc", "hello..."])
def test_prefix_counts_equal_encoding_each_prefix(word):
    counter = token_counts.PrefixCounter(WORDS)
    want = [len(counter.library.encode(word[:n], add_special_tokens=False).ids) for n in range(1, len(word) + 1)]
    assert counter.prefix_counts(word) == want


def test_cut_is_the_longest_start_within_the_budget():
    counter = token_counts.PrefixCounter(WORDS)
    text = "Internationalization takes time, unfortunately."
    for budget in range(12):
        start = counter.cut(text, budget)
        assert text.startswith(start) and counter.count(start) <= budget
        following = text[len(start):].split()
        assert not following or counter.count(start + " " + following[0]) > budget


def test_round_trip_of_odd_rows(corpus, odd_rows):
    library = sentencepieces.PieceEncoder(PIECES).library
    got = sentencepieces.round_trip(corpus(odd_rows), PIECES).collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = []
    for i, text in odd_rows:
        ids = library.encode(text or "")
        want.append((i, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids))))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    decoded = sentencepieces.decode(sentencepieces.encode(corpus([(4, "Same text here.")]), PIECES), PIECES)
    assert decoded.first().text == "Same text here."


@pytest.mark.parametrize("range_rows", [150, 1 << 17])
def test_packing_places_every_token_once(corpus, odd_rows, range_rows, monkeypatch):
    monkeypatch.setattr(packing, "RANGE_ROWS", range_rows)
    rows = odd_rows + [(100 + i, "word " * (i * 37 % 300)) for i in range(200)]
    length = 256
    pieces = packing.pack(packing.cut_documents(corpus(rows), BYTES, length), length).collect()
    library = Tokenizer.from_file(BYTES)
    crcs = defaultdict(int)
    for i, text in rows:
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        first = (len(ids) - 1) % length + 1
        bounds = [0, *range(first, len(ids) + 1, length)]
        for piece, (start, stop) in enumerate(zip(bounds, bounds[1:])):
            crcs[i, piece, start, stop - start, zlib.crc32(ids[start:stop].tobytes())] += 1
    for p in pieces:
        crcs[p.doc_id, p.piece, p.start, p.length, p.ids_crc32] -= 1
    assert not any(crcs.values())
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for places in sequences.values():
        at = 0
        for offset, size in sorted(places):
            assert offset == at
            at += size
        assert at <= length
    assert len(sequences) <= 1.02 * sum(p.length for p in pieces) / length + 1


def test_empty_tables(corpus):
    empty = corpus([])
    assert sentencepieces.round_trip(empty, PIECES).count() == 0
    assert token_counts.count_tokens(empty, WORDS).count() == 0
    assert packing.pack(packing.cut_documents(empty, BYTES, 64), 64).count() == 0
