"""Exact token counts of texts and of all their prefixes, for tokenizers with word ends.

A word's last symbol carries the end mark, so cutting a word changes its tokens.  Dynamic
programming over a word finds, for each prefix, the last token of its encoding: the one
whose border with the encoding before it stays when both are merged again.  One pass so
gives the token count of every prefix, which answers how many tokens a text has, whether
it fits a budget, and where to cut it, without encoding anything again.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from unicodedata import is_normalized

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ballotline.llm.merges import stay_apart
from ballotline.llm.units import SPACE, Memo, add_computed, id_and_text, read_table, tokenizer_path

RUN = re.compile(f"[^{SPACE}]+")
SEPARATORS = re.compile("[\x1c-\x1f]")


class PrefixCounter:
    """Token counts under one tokenizer file (merges with an end-of-word suffix); made once per worker."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            stored = json.load(f)
        model = stored["model"]
        self.end = model["end_of_word_suffix"]
        if not self.end:
            raise ValueError("this tokenizer has no end-of-word suffix")
        self.tokens = set(model["vocab"])
        pairs = [tuple(merge) if isinstance(merge, list) else tuple(merge.split(" ")) for merge in model["merges"]]
        self.pairs = {pair: rank for rank, pair in enumerate(pairs)}
        self.ranks = {left + right: rank for (left, right), rank in self.pairs.items()}
        self.halves = dict.fromkeys(self.tokens) | {left + right: (left, right) for left, right in pairs}
        self.longest = max(map(len, self.tokens))
        self.library = Tokenizer.from_file(tokenizer_file)
        special = [token["content"] for token in stored["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        across = lambda left, right: self.pairs.get((left, right))
        self.borders = Memo(lambda pair: stay_apart(*pair, across, self.ranks, self.halves))
        self.letters = Memo(lambda c: "".join(word for word, _ in self.words_of(c)))
        self.words = Memo(lambda word: self.closed(word, len(word), *self.open_prefixes(word)))
        self.runs = Memo(self.count_run)

    def open_prefixes(self, word: str) -> tuple[list[str], list[int]]:
        """The last token and the token count of every prefix of `word` that more letters follow."""
        tokens, borders, longest = self.tokens, self.borders, self.longest
        last, counts = [""], [0]
        for stop in range(1, len(word)):
            for start in range(stop - 1, max(-1, stop - 1 - longest), -1):
                token = word[start:stop]
                if token in tokens and (not start or borders[last[start], token]):
                    last.append(token)
                    counts.append(counts[start] + 1)
                    break
        return last, counts

    def closed(self, word: str, stop: int, last: list[str], counts: list[int]) -> int:
        """Tokens of the first `stop` letters as a word of their own."""
        for start in range(stop - 1, max(-1, stop - 1 - self.longest), -1):
            token = word[start:stop] + self.end
            if token in self.tokens and (not start or self.borders[last[start], token]):
                return counts[start] + 1
        raise ValueError(f"the tokenizer lacks letters of {word!r}")

    def words_of(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        normal = self.library.normalizer.normalize_str(text) if self.library.normalizer else text
        return self.library.pre_tokenizer.pre_tokenize_str(normal)

    def parts(self, run: str) -> Iterator[str | None]:
        """The words, in the tokenizer's byte letters, of a stretch of text; None for a special token."""
        at = 0
        for match in [*(self.special.finditer(run) if self.special else ()), None]:
            if text := run[at:match.start() if match else None]:
                yield from (word for word, _ in self.words_of(text))
            if match:
                yield None
                at = match.end()

    def count_run(self, run: str) -> int:
        stem = run.rstrip(".,;:!?")
        if stem.isalpha() and "İ" not in stem and is_normalized("NFC", stem):  # a word, and punctuation after it
            words = ["".join(map(self.letters.__getitem__, stem)), *([run[len(stem):]] if stem != run else [])]
        else:
            words = self.parts(run)
        return sum([1 if word is None else self.words[word] for word in words])

    def prefix_counts(self, run: str) -> list[int]:
        """The token count of each prefix of a run of visible characters, by byte of its normal form.

        A special token inside the run counts as one position.
        """
        counts: list[int] = []
        for word in self.parts(run):
            before = counts[-1] if counts else 0
            if word is None:
                counts.append(before + 1)
                continue
            table = self.open_prefixes(word)
            counts += [before + self.closed(word, stop, *table) for stop in range(1, len(word) + 1)]
            if word[0] == "'" and len(word) == 3:  # 're, 've and 'll are one word, but two when cut after two letters
                counts[-2] = counts[-3] + self.closed(word[1], 1, [""], [0])
        return counts

    def count(self, text: str) -> int:
        return sum(map(self.runs.__getitem__, self.split(text)))

    @staticmethod
    def split(text: str) -> list[str]:
        """The runs of visible characters; str.split also parts at four separators that the tokenizer sees."""
        return RUN.findall(text) if SEPARATORS.search(text) else text.split()

    def ends(self, text: str) -> tuple[list[int], list[int]]:
        """Where each word of the text ends, and the tokens up to there."""
        found = list(RUN.finditer(text))
        totals = accumulate(self.runs[m.group()] for m in found)
        return [m.end() for m in found], list(totals)

    def cut(self, text: str, budget: int) -> str:
        """The text's longest start of whole words that has at most `budget` tokens."""
        ends, totals = self.ends(text)
        fitting = bisect_right(totals, budget)
        return text if fitting == len(ends) else text[:ends[fitting - 1]] if fitting else ""


@lru_cache(maxsize=2)
def prefix_counter(tokenizer_file: str) -> PrefixCounter:
    return PrefixCounter(tokenizer_file)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, n_bytes, n_tokens of every whole text; an empty or null text has none.

    Repeated rows each give a row; other columns are ignored.
    """

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = prefix_counter(tokenizer_file).count
        for part in parts:
            yield pd.DataFrame({"n_tokens": [count(text) for text in part.text]})

    texts = id_and_text(docs).select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text")
    return add_computed(texts, ["text"], run, "n_tokens long")


def truncate(docs: DataFrame, tokenizer_file: str, budget: int) -> DataFrame:
    """doc_id, text: each text cut after its last whole word within `budget` tokens."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = prefix_counter(tokenizer_file)
        for part in parts:
            yield pd.DataFrame({"text": [counter.cut(text, budget) for text in part.text]})

    return add_computed(id_and_text(docs), ["text"], run, "text string")


def document_token_counts(spark: SparkSession, sf_dir: str, limit: int = 2048) -> DataFrame:
    """Token counts of every document under the 49k-word model, and which exceed a context of `limit` tokens."""
    counts = count_tokens(read_table(spark, sf_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
