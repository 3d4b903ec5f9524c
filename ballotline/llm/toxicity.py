"""Toxic text by a weighted finite-state grammar over clauses.

A lexicon maps words to classes: insults, deeds that somebody is threatened with, the person
addressed, the speaker and their intention, negations and verbs of reporting.  Insults and
threatening deeds are learned from labelled documents, as word stems with weights.  Small
transducers read a clause's classes; each keeps its own state and scales what an insult or
threat adds.  Their composition scores a clause in one pass: an insult to somebody counts
more, a negated or reported one less.  A document's score is the probability that its clauses
together give.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotline.llm.units import Memo, add_computed, id_and_text, read_table

LABELLED_ROWS = 20_000  # labelled documents that the lexicon is learned from, at most
STEMS = range(3, 13)  # lengths of word stems
PLACES = 5  # different words that a stem must follow in toxic documents
CHANCE = 1e-4  # how likely a stem's share of toxic documents may be by chance
WORD = re.compile(r"[^\W\d_]+")
CLAUSE = re.compile(r"[.!?;\n]+")
QUOTE = re.compile(r"[\"“”„«»]")
NEAR = 100  # words between two uses of a stem that is an insult only where it is repeated
REPORTED_AFTER = 3  # words after a quotation among which a verb of reporting belongs to it

CLASSES = {
    "target": "you your yourself u ur he she they them him her du dich dir ihr sie tu toi te vous tú vosotros usted ustedes",
    "negation": "not no never isn aren wasn don doesn nicht kein keine nie ne pas jamais nunca ni",
    "report": "said says say wrote writes claimed called quoted sagte sagt schrieb dit disait écrit dijo dice escribió",
    "speaker": "i we ich wir je nous yo nosotros",
    "intent": "will ll shall gonna going want",
    "vow": "werde werden vais allons voy vamos",  # speaker and intention in one word
}
# Deeds that are a threat whether or not the labelled documents have them.
DEED = re.compile(r"kill|murder|strangl|hurt|stab(s|b.*)?$|töte|umbring|umzubring|erschieß|erwürg|tuer|étrangl|matar|asesin")
DEED_PRIOR = (3, 1)  # toxic and clean documents with such a threat that are taken for granted


@dataclass(frozen=True)
class Transducer:
    """States from 0 on; `step` gives the next state for a class, `factor` what a hit in a state is scaled by."""

    step: Callable[[int, str], int]
    factor: Callable[[int, str], float]


NEGATION = Transducer(lambda state, c: 4 if c == "negation" else max(0, state - 1), lambda state, c: 0.3 if state else 1.0)
REPORT = Transducer(lambda state, c: 1 if c == "report" else state, lambda state, c: 0.3 if state else 1.0)
TARGET = Transducer(lambda state, c: 1 if c == "target" else state, lambda state, c: 1.25 if state else 1.0)

# What a threat consists of, in any order: who speaks, that they intend it, whom it hits, the deed.
THREAT_PARTS = {"speaker": 1, "intent": 2, "vow": 3, "target": 4, "deed": 8}


def compose(*machines: Transducer) -> Callable[[list[tuple[str, float]]], float]:
    """One machine that runs all at once over a clause of (class, weight) and adds its hits up."""
    arcs = Memo(lambda at: (tuple(m.step(s, at[1]) for m, s in zip(machines, at[0])), math.prod(m.factor(s, at[1]) for m, s in zip(machines, at[0]))))

    def score(clause: list[tuple[str, float]]) -> float:
        state, total = (0,) * len(machines), 0.0
        for word_class, weight in clause:
            state, factor = arcs[state, word_class]
            total += weight * factor
        return total

    return score


def held_out(doc_id: Column, remainder: int = 0) -> Column:
    """Whether a document is in the fifth of all that is kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == remainder, F.lit(False))


FIXED = {word: name for name, words in CLASSES.items() for word in words.split()}


def repeated_stems(words: list[str], stems: Callable[[str], Iterable[str]]) -> dict[str, str]:
    """Stems that occur twice within NEAR words, after different words, and the word before the last such place."""
    last: dict[str, tuple[int, str]] = {}
    found = {}
    for at, (before, word) in enumerate(zip(["", *words], words)):
        for stem in stems(word):
            if stem in last and at - last[stem][0] <= NEAR and before != last[stem][1]:
                found[stem] = before
            last[stem] = at, before
    return found


def threatened_deeds(text: str) -> dict[str, str]:
    """Words of clauses in which a speaker intends something to somebody, and the word before the clause."""
    found, before = {}, ""
    for clause in CLAUSE.split(text):
        words = WORD.findall(clause)
        parts = 0
        for word in words:
            parts |= THREAT_PARTS.get(FIXED.get(word), 0)
        if parts == 7:
            found |= dict.fromkeys((word for word in words if word not in FIXED), before)
        before = words[-1] if words else before
    return found


@dataclass(frozen=True)
class Lexicon:
    """Word stems and their weights, as log odds."""

    stems: dict[str, float]  # insults wherever they stand
    repeated: dict[str, float]  # insults where a text repeats them, ordinary words elsewhere
    deeds: dict[str, float]  # threats where a speaker intends them to somebody
    deed: float  # the weight of other deeds that are known as threats
    bias: float  # log odds of a document without any


def stem_uses(text: str) -> Iterator[tuple[str, str, str]]:
    """How a text uses its words: (kind of use, stem, word before)."""
    words = WORD.findall(text)
    prefixes = Memo(lambda word: [word[:n] for n in STEMS if n <= len(word)])
    before = dict(zip(reversed(words), reversed(["", *words[:-1]])))  # of each word's first place
    yield from (("insult", stem, last) for stem, last in {stem: last for word, last in before.items() for stem in prefixes[word]}.items())
    yield from (("repeated", stem, last) for stem, last in repeated_stems(words, prefixes.__getitem__).items())
    deeds = threatened_deeds(text)
    yield from (("deed", stem, last) for stem, last in {stem: last for word, last in deeds.items() for stem in prefixes[word]}.items())
    if any(DEED.match(word) for word in deeds):
        yield "known deed", "", ""


def learn_lexicon(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> Lexicon:
    """Word stems that mark toxic documents, from at most `rows` labelled ones.

    A stem is taken in the way toxic documents use it: anywhere, repeatedly, or as a threat.
    Clean documents must hardly use it so, toxic ones after PLACES different words, and so
    many of its documents be toxic hardly by chance.  So the ordinary words of one text that
    was copied often are no insults, and a rare insult is learned however many other toxic
    documents there are.
    Of stems that begin alike, the one with most such places is taken, the longest if equal.
    """
    sample = labels.where("toxic is not null and doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = sample.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))

    def uses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        clean: dict[tuple[str, str], int] = defaultdict(int)
        for batch in batches:
            found = []
            for doc_id, toxic, text in zip(batch.doc_id, batch.toxic, batch.text):
                for kind, stem, before in stem_uses(text.lower()):
                    if toxic:
                        found.append((kind, stem, doc_id, before, 0))
                    else:
                        clean[kind, stem] += 1
            yield pd.DataFrame(found, columns=["kind", "stem", "doc_id", "before", "clean"], dtype="object").astype({"doc_id": "int64", "clean": "int64"})
        keys = pd.DataFrame(list(clean), columns=["kind", "stem"], dtype="object")
        yield keys.assign(doc_id=0, before=None, clean=pd.Series(list(clean.values()), dtype="int64"))

    texts = id_and_text(docs).join(F.broadcast(sample), "doc_id").select("doc_id", "toxic", "text")
    in_toxic = F.col("clean") == 0
    found = texts.mapInPandas(uses, "kind string, stem string, doc_id long, before string, clean long").groupBy("kind", "stem").agg(
        F.collect_set(F.when(in_toxic, F.col("doc_id"))).alias("toxic"),  # at most `rows` ids
        F.size(F.collect_set(F.when(in_toxic, F.col("before")))).alias("places"), F.sum("clean").alias("clean"),
    )
    counted = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = counted.get(1, 0), counted.get(0, 0)
    base = (n_toxic + 0.5) / (n_toxic + n_clean + 1)
    share = F.size("toxic") / (F.size("toxic") + F.col("clean"))
    # Chernoff's bound on the chance of such a share, as a logarithm.
    surprise = F.size("toxic") * F.log(share / base) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - base))).otherwise(0)
    useful = (F.col("places") >= PLACES) & (F.size("toxic") > 19 * F.col("clean")) & (share > base) & (surprise >= -math.log(CHANCE))
    table = found.where(useful | (F.col("kind") == "known deed")).orderBy(F.desc("places"), F.length("stem").desc(), "stem", F.desc("kind")).toPandas()

    def weight(toxic: int, clean: int) -> float:
        return math.log((toxic + 0.5) / (clean + 0.5)) + math.log((n_clean + 1) / (n_toxic + 1)) + 1

    chosen: dict[str, dict[str, float]] = {"insult": {}, "repeated": {}, "deed": {}}
    taken: set[str] = set()
    beginnings: set[str] = set()  # of chosen stems
    explained: set[int] = set()
    threats = DEED_PRIOR
    for kind, stem, ids, _, clean in table.itertuples(index=False):
        own = {stem[:n] for n in STEMS if n <= len(stem)}
        if kind == "known deed":
            threats = len(ids) + DEED_PRIOR[0], clean + DEED_PRIOR[1]
        elif stem not in beginnings and own.isdisjoint(taken):
            chosen[kind][stem] = weight(len(ids), clean)
            taken.add(stem)
            beginnings |= own
            explained |= set(ids)
    bias = math.log((n_toxic - len(explained) + 0.5) / (n_clean + 1))
    return Lexicon(chosen["insult"], chosen["repeated"], chosen["deed"], math.log(threats[0] / threats[1]) - bias, bias)


class ToxicityGrammar:
    """Scores texts with a lexicon; made once per task."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon
        self.classes = Memo(self.classify)
        self.clause = compose(NEGATION, REPORT, TARGET)

    def classify(self, word: str) -> tuple[str, float, str]:
        """A word's class, weight and stem."""
        for name, stems in (("insult", self.lexicon.stems), ("repeated", self.lexicon.repeated), ("deed", self.lexicon.deeds)):
            for n in STEMS:
                if word[:n] in stems:
                    return name, stems[word[:n]], word[:n]
        if DEED.match(word):
            return "deed", self.lexicon.deed, word
        return FIXED.get(word, "other"), 0.0, word

    def clauses(self, text: str) -> Iterator[tuple[list[str], bool]]:
        """The words of each clause, and whether it is a quotation that is reported as somebody's words."""
        for line in text.split("\n"):
            parts = QUOTE.split(line)
            plain = parts[:1]
            for at in range(1, len(parts), 2):  # between two quotation marks
                around = WORD.findall(CLAUSE.split(parts[at - 1])[-1])
                if at + 1 < len(parts):
                    around += WORD.findall(parts[at + 1])[:REPORTED_AFTER]
                if at + 1 < len(parts) and any(FIXED.get(word) == "report" for word in around):
                    yield from ((WORD.findall(clause), True) for clause in CLAUSE.split(parts[at]))
                    plain += parts[at + 1:at + 2]
                else:
                    plain += parts[at:at + 2]
            yield from ((WORD.findall(clause), False) for clause in CLAUSE.split(" ".join(plain)))

    def read(self, words: list[str], reported: bool, repeated: dict[str, str]) -> list[tuple[str, float]]:
        """A clause as classes and weights; what completes a threat carries the threat's weight."""
        clause = [("report", 0.0)] if reported else []
        parts, threat = 0, 0.0
        for word in words:
            name, weight, stem = self.classes[word]
            parts |= THREAT_PARTS.get(name, 0)
            if name == "deed":
                threat, weight = max(threat, weight), 0.0
            elif name == "repeated":
                name, weight = ("insult", weight) if stem in repeated else ("other", 0.0)
            clause.append((name, weight))
            if parts == 15:
                clause.append(("threat", threat))
                parts, threat = 0, 0.0
        return clause

    def score(self, text: str) -> float:
        text, total = text.lower(), 0.0
        words = WORD.findall(text)
        found = {self.classes[word][0] for word in set(words) if self.classes[word][1]}
        if found:
            stems = lambda word: [self.classes[word][2]] if self.classes[word][0] == "repeated" else []
            repeated = repeated_stems(words, stems) if "repeated" in found else {}
            for clause, reported in self.clauses(text):
                total += self.clause(self.read(clause, reported, repeated))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.lexicon.bias + total))))


def score_documents(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """doc_id, score (0 to 1) of every text; an empty or null one gets the score of a text without hits.

    Repeated rows each give a row; other columns are ignored.
    """

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grammar = ToxicityGrammar(lexicon)
        for part in parts:
            yield pd.DataFrame({"score": [grammar.score(text) for text in part.text]})

    return add_computed(id_and_text(docs), ["text"], run, "score double")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    lexicon = learn_lexicon(docs, labels.where(~held_out(F.col("doc_id"))))
    scores = score_documents(docs, lexicon)
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
