"""Shared pieces of the text operators: reading the corpus, worker-side memo tables."""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# White space of both Unicode and every tokenizer library used here.  Python's \s also
# holds the separators U+001C to U+001F, which the libraries treat as visible characters.
SPACE = " \t\n\x0b\x0c\r\x85\xa0  -     　"

# Words of the text statistics: runs of anything but the six ASCII white-space characters.
ASCII_SPACE = " \t\n\x0b\x0c\r"

PART = 500  # rows that a worker turns into Python objects at once


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def id_and_text(docs: DataFrame) -> DataFrame:
    """The two columns that the operators work on; a null text is an empty one."""
    return docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))


def add_computed(rows: DataFrame, texts: list[str], run: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], columns: str) -> DataFrame:
    """`rows` with `columns` in place of the columns `texts`, which `run` computes them from.

    `run` gets the texts a few hundred rows at a time and yields as many rows for each part.
    The other columns never leave Arrow, so ids stay exact whether or not some are null.
    """
    added = StructType.fromDDL(columns)
    kept = [field for field in rows.schema if field.name not in texts]
    names, added_schema = [field.name for field in kept], to_arrow_schema(added)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        others = deque()

        def parts() -> Iterator[pd.DataFrame]:
            for batch in batches:
                for start in range(0, batch.num_rows, PART):
                    part = batch.slice(start, PART)
                    others.append([part.column(name) for name in names])
                    yield pd.DataFrame({name: part.column(name).to_pandas() for name in texts})

        for found in run(parts()):
            computed = pa.RecordBatch.from_pandas(found, added_schema, preserve_index=False)
            yield pa.RecordBatch.from_arrays([*others.popleft(), *computed.columns], names + added.names)

    return rows.mapInArrow(work, StructType(kept + added.fields))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in `folder`, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Memo(dict):
    """Results of a pure function by argument, for one worker.

    Natural text repeats its words, so most lookups are one dictionary access.  Once it
    holds `limit` entries they become the older half, from which those still in use come
    back; arguments longer than `longest` are never kept.  So memory is bounded whatever
    the text.
    """

    def __init__(self, make: Callable, limit: int = 200_000, longest: int = 64):
        super().__init__()
        self.make, self.limit, self.longest = make, limit, longest
        self.older: dict = {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        self.keep(key, value)
        return value

    def keep(self, key, value) -> None:
        if len(key) <= self.longest:
            if len(self) >= self.limit:
                self.older = dict(self)
                self.clear()
            self[key] = value
