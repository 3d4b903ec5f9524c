"""Document ids stay exact beside null ones."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ballotline.llm import language_model, near_dedup, packing, secret_scan, sentencepieces, token_counts, toxicity
from ballotline.llm.units import tokenizer_path

LARGE = 2 ** 60  # floating-point numbers can't tell its neighbours apart
TEXTS = ["The river rises in spring, and people move their boats. Some of them wait for summer; others leave early in the year.",
         "A baker in the old town opens before dawn. Bread is warm by six, and the first guests talk about the weather and the news.",
         "Trains to the coast were late again today. Nobody could say why, but the station sold twice as much coffee as it usually does."]


@pytest.fixture
def rows(corpus):
    return corpus([(None, TEXTS[0]), *((LARGE + n, text) for n, text in enumerate(TEXTS))]).coalesce(1)


OPERATORS = {
    "pieces": lambda docs: sentencepieces.round_trip(docs, tokenizer_path("piece_bpe_32k.model")),
    "toxicity": lambda docs: toxicity.score_documents(docs, toxicity.Lexicon({}, {}, {}, 0.0, 0.0)),
    "packing": lambda docs: packing.pack(packing.cut_documents(docs, tokenizer_path("byte_bpe_50k.json"), 2048), 2048),
    "token counts": lambda docs: token_counts.count_tokens(docs, tokenizer_path("word_bpe_49k.json")),
    "secrets": secret_scan.scan,
    "language model": lambda docs: language_model.score(docs.withColumn("held_out", F.lit(False))),
    "near copies": lambda docs: near_dedup.link_documents(docs, 3, 3),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_large_ids_beside_a_null_one(rows, name):
    assert sorted((r.doc_id for r in OPERATORS[name](rows).collect()), key=str) == sorted([None, LARGE, LARGE + 1, LARGE + 2], key=str)


def staged(spark, docs):
    """The documents after each stage, none written."""
    found = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = found[name] = stage(spark, docs, "")
    return found


def test_pipeline_keeps_distinct_documents(spark, rows):
    found = staged(spark, rows)
    assert {r.doc_id for r in found["near dedup"].collect()} == {LARGE, LARGE + 1, LARGE + 2}
    assert {r.doc_id for r in found["packing"].collect()} == {LARGE, LARGE + 1, LARGE + 2}


def test_pipeline_of_odd_and_no_rows(spark, corpus, odd_rows):
    # A made-up credential; repeated, null and empty texts go, and one of each group of copies stays.
    docs = [*odd_rows, *((n, TEXTS[1]) for n in (20, 21, 21)), (30, f"{TEXTS[2]} The password: hunter2hunter2 was on the note.")]
    found = staged(spark, corpus(docs))
    kept = {r.doc_id: r.text for r in found["secret scans"].collect()}
    assert {20, 30} <= set(kept) and 21 not in kept and not {1, 2, 3} & set(kept) and "hunter2" not in kept[30]
    assert {r.doc_id for r in found["packing"].collect()} == set(kept)
    assert staged(spark, corpus([]))["packing"].collect() == []
