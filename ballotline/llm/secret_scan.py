"""Secrets in text: known shapes of credentials, and literals assigned to sensitive names.

Beside fixed patterns, texts are read as source code or configuration: assignments become
pairs of a name and a literal, names that stand for earlier constants are followed, and a
literal is reported if its name and its form together make a secret likely.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotline.llm.units import add_computed, id_and_text, read_table

KINDS = ("assign", "access", "hex", "literal")
BASE_KINDS = KINDS[:3]

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")

# A name, also a quoted one, and what gives it a value: =, :, :=, => or a declared type and =.
TARGET = re.compile(
    r"""(?<![A-Za-z0-9_])(?P<name>[A-Za-z_][A-Za-z0-9_.-]{0,99})\\*["']?[ \t]*(?::[ \t]*[A-Za-z_][A-Za-z0-9_.\[\]| ]{0,60}[ \t]=(?!=)|:=|=>|=(?!=)|:)[ \t]*"""
)
# The kinds of literals: in three quotes, in quotes that are escaped as part of a larger string, in quotes.
LITERAL = re.compile(
    r"""[rbfuRBFU]{0,2}(?:\"{3}(?P<triple>.*?)\"{3}|'{3}(?P<single_triple>.*?)'{3}|\\+["'](?P<escaped>[^"'\\\n]*)"""
    r"""|"(?P<double>(?:[^"\\\n]|\\.)*+)"|'(?P<single>(?:[^'\\\n]|\\.)*+)')""", re.S
)
BLOCK = re.compile(r"[|>][+-]?[ \t]*\n(?P<lines>(?:(?P<indent>[ \t]+)[^\n]*\n?)(?:(?P=indent)[^\n]*(?:\n|$))*)")
BARE = re.compile(r"""[^\s"'\\,;#(){}\[\]]+""")
JOIN = re.compile(r"[ \t]*(?:\+[ \t]*|\\\n[ \t]*)?")
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")

# How strongly a part of a name suggests that its value is a secret.
SENSITIVE = {
    "password": 3, "passwd": 3, "pwd": 3, "passphrase": 3, "secret": 3, "token": 2.5, "credential": 2.5, "credentials": 2.5,
    "apikey": 3, "key": 1.5, "auth": 1.5, "private": 1, "api": 1, "access": 1, "signing": 1, "encryption": 1,
}
HINTS = [part for part in SENSITIVE if not any(other in part for other in SENSITIVE if other != part)]  # every sensitive name has one
THRESHOLD = 4.5


def name_weight(name: str) -> float:
    return sum(SENSITIVE.get(part.lower(), 0) for part in set(NAME_PARTS.findall(name)))


def literal_weight(literal: str) -> float:
    """Up to 3 for a long literal of mixed characters; none for a short one, a placeholder or a phrase."""
    if "\n" in literal:  # a key over several lines
        lines = [line.strip() for line in literal.splitlines() if not line.strip().startswith("-----")]
        literal = "".join(lines)
    if len(literal) < 8 or re.search(r"\s|^[$<{%]|(.)\1{5}", literal):
        return -math.inf
    entropy = -sum(n / len(literal) * math.log2(n / len(literal)) for n in Counter(literal).values())
    kinds = sum(bool(re.search(kind, literal)) for kind in ("[a-z]", "[A-Z]", "[0-9]"))
    return min(entropy, 4) / 4 + (kinds > 1) + (bool(re.search("[0-9]", literal)) and len(literal) >= 12)


def read_value(text: str, at: int) -> tuple[list[list[tuple[int, int]]], str | None]:
    """The literals that a value at `at` consists of, as spans, and the constant that it names.

    Literals joined to one string are one list of spans; each argument of a call is one of its own.
    """
    if block := BLOCK.match(text, at):
        return [[block.span("lines")]], None
    joined = []
    while found := LITERAL.match(text, at):
        joined.append(found.span(found.lastgroup))
        at = JOIN.match(text, found.end()).end()
    if joined or not (bare := BARE.match(text, at)):
        return [joined] if joined else [], None
    if text[bare.end():bare.end() + 1] != "(":
        return [[bare.span()]], bare[0]
    line = text.find("\n", bare.end())
    return [[one.span(one.lastgroup)] for one in LITERAL.finditer(text, bare.end(), len(text) if line < 0 else line)], None


def assigned_literals(text: str) -> Iterator[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or by way of constants defined anywhere."""
    values = [(found["name"], *read_value(text, found.end())) for found in TARGET.finditer(text)]
    constants = {name: (literals, constant) for name, literals, constant in values}
    for name, literals, constant in values:
        if (weight := name_weight(name)) + 3 < THRESHOLD:
            continue
        followed = set()
        while constant in constants and constant not in followed:
            followed.add(constant)
            literals, constant = constants[constant]
        for spans in literals:
            if weight + literal_weight("".join([text[slice(*span)] for span in spans])) >= THRESHOLD:
                yield from spans


def find_secrets(text: str) -> list[tuple[int, str, int, int]]:
    """(start, kind, end, start of the secret itself), by start and then kind."""
    lower = text.lower()
    found = []
    if any(hint in lower for hint in HINTS):
        found += [(m.start(), "assign", m.end(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
        found += [(start, "literal", end, start) for start, end in dict.fromkeys(assigned_literals(text))]
    if "AKIA" in text:
        found += [(m.start(), "access", m.end(), m.start()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), "hex", m.end(), m.start()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda one: (one[0], KINDS.index(one[1]), one[2]))


def redact(text: str, mask: str = "[secret]") -> str:
    """The text with `mask` for each secret; names stay."""
    parts, at = [], 0
    for _, _, end, start in sorted(find_secrets(text), key=lambda one: one[3]):
        if end <= at:
            continue
        if start >= at:
            parts += [text[at:start], mask]
        at = end
    return "".join([*parts, text[at:]])


def scan(docs: DataFrame) -> DataFrame:
    """doc_id, the number of findings of each base kind, a digest of these, and all spans.

    A span is kind:start:end in characters, the end exclusive.  An empty or null text has
    none.  Repeated rows each give a row; other columns are ignored.
    """

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for text in part.text:
                found = find_secrets(text)
                counts = Counter(kind for _, kind, _, _ in found)
                written = [(kind, f"{kind}:{start}:{end}") for start, kind, end, _ in found]
                base = ",".join(span for kind, span in written if kind in BASE_KINDS)
                rows.append([*(counts[kind] for kind in BASE_KINDS), hashlib.sha256(base.encode()).hexdigest(), ",".join(span for _, span in written)])
            yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return add_computed(id_and_text(docs), ["text"], run, "n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redact_documents(docs: DataFrame) -> DataFrame:
    """The rows of `docs` with secrets masked in `text`; a null text stays null."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(redact, na_action="ignore")

    return docs.withColumn("text", masked("text"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document."""
    return scan(read_table(spark, sf_dir, "documents"))
