"""Document fingerprints by winnowing: few hashes that still catch every long shared passage.

All runs of `gram` characters are hashed with a rolling polynomial.  Of every `window`
consecutive hashes the smallest is kept, the rightmost if several are equal, together with
its position.  Two texts that share `window + gram - 1` characters anywhere therefore keep a
common hash, and the positions tell where the passage lies in each.

A fingerprint is text: for each kept hash eight hexadecimal digits and eight more for its
position.  So it can be stored, compared and read back in any tool.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ballotline.llm.units import add_computed, id_and_text

GRAM = 16
WINDOW = 32

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
MIX = np.uint64(0xD6E8FEB86659FD93)
PART = 1 << 20  # characters hashed at once
MARKS = np.dtype([("hash", ">u4"), ("start", ">u4")])


@lru_cache(maxsize=4)
def powers(base: int, count: int) -> np.ndarray:
    """base^0, base^1, ... modulo 2^64."""
    steps = np.full(count, base, "uint64")
    steps[0] = 1
    return np.multiply.accumulate(steps)


def rolling_hashes(characters: np.ndarray, gram: int) -> np.ndarray:
    """A 32-bit hash of each run of `gram` characters, each from the sums up to its ends."""
    size = 1 << max(10, int(len(characters)).bit_length())
    sums = np.zeros(len(characters) + 1, "uint64")
    np.cumsum(characters * powers(pow(BASE, -1, 2 ** 64), size)[:len(characters)], out=sums[1:])
    hashes = (sums[gram:] - sums[:-gram]) * powers(BASE, size)[:len(characters) - gram + 1]
    hashes ^= hashes >> np.uint64(32)
    return hashes * MIX >> np.uint64(32)


def slide_minimum(values: np.ndarray, window: int) -> np.ndarray:
    """The smallest of each `window` consecutive values."""
    width = 1
    while width < window:
        step = min(width, window - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> np.ndarray:
    """The kept hashes of a text and where their runs start, by position.

    Windows of short texts are an eighth of their runs, so that these keep several hashes too;
    a smaller window keeps all that a larger one does.  A text shorter than `gram` keeps the
    hash of all of it, an empty text none.
    """
    characters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype("uint64") + np.uint64(1)
    if not len(characters):
        return np.zeros(0, MARKS)
    gram = min(gram, len(characters))
    window = min(window, max(1, (len(characters) - gram + 1) // 8))
    kept = []
    for start in range(0, len(characters) - gram - window + 2, PART):  # PART windows at once, the last ones fewer
        hashes = rolling_hashes(characters[start:start + PART + gram + window - 2], gram)
        place = np.arange(start, start + len(hashes), dtype="uint64")
        smallest = slide_minimum(hashes << np.uint64(32) | np.uint64(2 ** 32 - 1) - place, window)
        kept.append(smallest[np.flatnonzero(np.diff(smallest, prepend=~smallest[:1]))])
    marks = np.concatenate(kept)
    marks = marks[np.flatnonzero(np.diff(marks, prepend=~marks[:1]))]
    found = np.empty(len(marks), MARKS)
    found["hash"], found["start"] = marks >> np.uint64(32), np.uint64(2 ** 32 - 1) - (marks & np.uint64(2 ** 32 - 1))
    return found


def read_marks(fingerprint: str) -> np.ndarray:
    """The hashes and positions of a fingerprint."""
    return np.frombuffer(bytes.fromhex(fingerprint), MARKS)


def likeness(left: np.ndarray, right: np.ndarray) -> float:
    """How much of two texts' kept hashes is common to both, from 0 to 1; two empty texts are alike."""
    a, b = np.unique(left["hash"]), np.unique(right["hash"])
    return 2 * len(np.intersect1d(a, b, assume_unique=True)) / (len(a) + len(b)) if len(a) or len(b) else 1.0


def shared_runs(left: str, right: str) -> list[tuple[int, int]]:
    """Where two fingerprints' common hashes lie: (position in the left text, in the right one).

    A hash that a text keeps several times is given at its first place there.
    """
    a, b = read_marks(left), read_marks(right)
    _, in_a, in_b = np.intersect1d(a["hash"], b["hash"], return_indices=True)
    return sorted(zip(a["start"][in_a].tolist(), b["start"][in_b].tolist()))


def compare(rows: DataFrame, text: str, others: list[str], gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """`rows` with fingerprints in place of its texts, and how alike they are.

    Column `text` gives fingerprint, each of `others` <name>_fingerprint and near_<name>, the
    likeness to `text` from 0 to 1.  A null text counts as empty, whose fingerprint is empty.
    """

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marks = lru_cache(maxsize=8)(lambda text: winnow(text or "", gram, window))  # a text often comes again in the next row
        for part in parts:
            found = []
            for first, *rest in part[[text, *others]].itertuples(index=False):
                own = marks(first)
                found.append([own.tobytes().hex()])
                for other in map(marks, rest):
                    found[-1] += [other.tobytes().hex(), likeness(own, other)]
            yield pd.DataFrame(found, columns=names)

    columns = ["fingerprint string", *(column for name in others for column in (f"{name}_fingerprint string", f"near_{name} double"))]
    names = [column.split()[0] for column in columns]
    return add_computed(rows, [text, *others], run, ", ".join(columns))


def fingerprint_documents(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """doc_id, fingerprint of every whole text.

    Equal texts have equal fingerprints.  Repeated rows and rows with a null doc_id each give
    a row, an empty table none; other columns are ignored.
    """
    return compare(id_and_text(docs), "text", [], gram, window)
