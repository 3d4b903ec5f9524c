import pytest

SCHEMA = "doc_id long, text string, kept string, n_words string, fingerprint int, n_chars long"


@pytest.fixture(scope="session")
def corpus(spark):
    """A function that makes a documents table of (doc_id, text) rows, with columns whose names operators use too."""

    def make(rows):
        return spark.createDataFrame([(i, text, "x", None, 7, None) for i, text in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Texts made up for the tests: null, empty, blank, repeated, very long, unusual characters."""
    long = "The word order changes slowly, and nobody minds. " * 4000
    return [(1, None), (2, ""), (3, " \n\t "), (4, "Same text here."), (5, "Same text here."), (5, "Same text here."), (None, "No id at all."),
            (6, long), (7, "漢字 😀 é\u0301 İstanbul <|endoftext|>  two  spaces\n\n"), (8, "don't we're 'll x'reb \x1c\u00a0.")]
