"""Encoding and decoding with merge-type SentencePiece models.

The encoder finds the one token sequence that the model's merges lead to without
replaying the merges over the text:

* an Aho-Corasick automaton lists every piece that starts at each position;
* the encoder walks forward with the longest piece, and accepts it if the piece before
  it is compatible: replaying the merges of both side by side, none across their border
  would have come first;
* where no piece fits, it takes back the last one and tries that position's next shorter
  piece.  A bit per position marks those from which no way leads on, so none is tried twice.

Pieces never hold a space marker after another character, so words are encoded one by
one and remembered.  Decoding uses the library.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from ballotline.llm.merges import stay_apart
from ballotline.llm.units import Memo, add_computed, id_and_text, read_table, tokenizer_path

MARK = "▁"
WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


class PieceEncoder:
    """Exact encoder for one merge-type model file; made once per worker."""

    def __init__(self, model_file: str):
        self.library = model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
        self.ids = {model.id_to_piece(i): i for i in range(model.vocab_size()) if not any(f(i) for f in special)}
        self.ranks = {piece: -model.get_score(i) for piece, i in self.ids.items()}
        self.characters = {piece for piece in self.ids if len(piece) == 1}
        self.bytes = {b: model.piece_to_id(f"<0x{b:02X}>") for b in range(256)}
        if any(MARK in piece.lstrip(MARK) for piece in self.ids):
            raise ValueError("this model has pieces that span words")
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, (piece, len(piece) - 1))  # found by rising length
        self.automaton.make_automaton()
        self.halves = Memo(self.last_merge)
        self.shorter = Memo(self.next_shorter)
        across = lambda left, right: self.ranks.get(left + right)
        self.fits = Memo(lambda pair: stay_apart(*pair, across, self.ranks, self.halves))
        self.words = Memo(self.encode_word)

    def merge(self, text: str, without: str | None = None) -> list[str]:
        """The model's merges from single characters on: best score first, then leftmost."""
        parts: list[str] = list(text)
        before, after = list(range(-1, len(parts) - 1)), [*range(1, len(parts)), -1]
        queue: list[tuple[float, int, int, str]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right >= 0 and (rank := self.ranks.get(joined := parts[left] + parts[right])) is not None and joined != without:
                heapq.heappush(queue, (rank, left, right, joined))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while queue:
            _, left, right, joined = heapq.heappop(queue)
            if after[left] != right or not parts[left] or parts[left] + parts[right] != joined:
                continue
            parts[left], parts[right] = joined, ""
            after[left] = after[right]
            if after[right] >= 0:
                before[after[right]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [part for part in parts if part]

    def last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two pieces that `piece` is merged from; None for a character."""
        if len(piece) == 1:
            return None
        left, right = self.merge(piece, without=piece)
        return left, right

    def next_shorter(self, piece: str) -> str:
        """The longest other piece that `piece` starts with, or nothing."""
        return next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.ids), "")

    def backtrack(self, text: str) -> list[str]:
        """The compatible sequence of pieces that covers `text`, whose characters are all pieces."""
        longest = {end - reach: piece for end, (piece, reach) in self.automaton.iter(text)}
        fits, shorter, length = self.fits, self.shorter, len(text)
        dead_end = bytearray(length + 1)
        path: list[str] = []
        at, last, piece = 0, "", longest[0]
        while True:
            end = at + len(piece)
            if not dead_end[end] and (not last or fits[last, piece]):
                path.append(piece)
                if end == length:
                    return path
                at, last, piece = end, piece, longest[end]
                continue
            piece = shorter[piece]
            while not piece:
                dead_end[at] = 1
                piece = shorter[last]
                at -= len(path.pop())
                last = path[-1] if path else ""

    def encode_word(self, word: str) -> tuple[int, ...]:
        if self.characters.issuperset(word) and not word.startswith(MARK * 2):
            return tuple([self.ids[piece] for piece in self.backtrack(word)])
        # Runs of markers share one score, so only their order decides; characters that
        # are no pieces take part in no merge and become bytes.
        ids: list[int] = []
        for piece in self.merge(word):
            ids += [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode()]
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        text, words, ids = self.library.normalize(text), self.words, []
        if text[:1] != MARK or MARK * 2 in text:
            found = WORD.findall(text)
        else:
            found = [MARK + word for word in text[1:].split(MARK)]
        for word in found:
            ids += words[word]
        return ids

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


@lru_cache(maxsize=2)
def piece_encoder(model_file: str) -> PieceEncoder:
    return PieceEncoder(model_file)


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, ids: each text's token ids, without begin or end ids (an empty or null text has none)."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = piece_encoder(model_file)
        for part in parts:
            yield pd.DataFrame({"ids": [encoder.encode(text) for text in part.text]})

    return add_computed(id_and_text(docs), ["text"], run, "ids array<int>")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """doc_id, text: the texts of rows that `encode` returned."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = piece_encoder(model_file)
        for part in parts:
            yield pd.DataFrame({"text": ["" if ids is None else encoder.decode([int(i) for i in ids]) for ids in part.ids]})

    return add_computed(encoded.select("doc_id", "ids"), ["ids"], run, "text string")


def round_trip(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, n_tokens, and digests of each text's ids and of the text decoded from them.

    Shows in one pass, and without storing ids, whether two corpora or two versions of a
    tokenizer agree.  Repeated rows each give a row; other columns are ignored.
    """

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = piece_encoder(model_file)
        digits = [str(i) for i in range(encoder.library.vocab_size())]
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for part in parts:
            rows = []
            for text in part.text:
                ids = encoder.encode(text)
                rows.append((len(ids), digest(",".join([digits[i] for i in ids])), digest(encoder.decode(ids))))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return add_computed(id_and_text(docs), ["text"], run, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of every document under the 32k-piece model."""
    return round_trip(read_table(spark, sf_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))
