"""Packing tokenized documents into training sequences of fixed length, best fit first.

The packing goes in rounds over all documents at once.  In each round the documents without a
place and the gaps of the open sequences are sorted by size, largest first, in ranges that are
swept side by side.  Along this order every document takes its successor: the smallest gap
before it that no document between them has taken.  So the longest documents choose first.
A range is swept again with its shrunken gaps until none of them holds any of its documents.
What is left over, documents and gaps, is matched across ranges by rank; for that only the
number of leftovers per range goes to the driver.  When no gap holds any document, as many
sequences are opened as the remaining tokens need, each with one of the longest documents.

Every round is written to a table in the checkpoint folder, which also cuts the lineage.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ballotline.llm.units import add_computed, id_and_text, read_table, tokenizer_path
from ballotline.session import checkpoint_root, new_work_dir

# How byte-level tokenizers split text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RANGE_ROWS = 1 << 17  # documents and gaps that one task sorts and sweeps, about
MOVES = "document long, size long, sequence long, gap long, range int, rank long"

class DocumentTokens:
    """A document's token ids as little-endian 32-bit numbers; made once per worker.

    `tokenizer_file` is a byte-level tokenizer.  Where its merges also lie beside it as a rank
    file (the same name with .tiktoken), texts are encoded from that, several times faster.
    """

    def __init__(self, tokenizer_file: str, end_id: int):
        self.library = Tokenizer.from_file(tokenizer_file)
        self.end = np.uint32(end_id).astype("<u4").tobytes()
        self.fast = None
        rank_file = tokenizer_file.removesuffix(".json") + ".tiktoken"
        if os.path.exists(rank_file):
            with open(rank_file, "rb") as lines:
                ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
            special = {token.content: i for i, token in self.library.get_added_tokens_decoder().items()}
            self.fast = tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> bytes:
        try:
            ids = self.fast.encode_to_numpy(text, allowed_special="all") if self.fast else None
        except ValueError:  # its pattern gives up on white space that is millions of characters long
            ids = None
        if ids is None:
            ids = np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4")
        return ids.astype("<u4", copy=False).tobytes() + self.end


@lru_cache(maxsize=2)
def document_tokens(tokenizer_file: str, end_id: int) -> DocumentTokens:
    return DocumentTokens(tokenizer_file, end_id)


def cut_documents(docs: DataFrame, tokenizer_file: str, length: int, end_id: int = 0) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32: every document in pieces of at most `length` tokens.

    A document is its text's tokens and then `end_id`; an empty or null text has only that.
    Only documents longer than `length` are cut: all pieces are full but the first.
    """

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = document_tokens(tokenizer_file, end_id).encode
        for part in parts:
            documents = []
            for text in part.text:
                ids = encode(text)
                start, stop = 0, (len(ids) // 4 - 1) % length + 1
                pieces = []
                while start < len(ids) // 4:
                    pieces.append((len(pieces), start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                    start, stop = stop, stop + length
                documents.append(pieces)
            yield pd.DataFrame({"pieces": documents})

    found = add_computed(id_and_text(docs), ["text"], run, "pieces array<struct<piece:int,start:long,length:long,ids_crc32:long>>")
    return found.select("doc_id", F.inline("pieces"))


def match_successors(is_gap: np.ndarray) -> np.ndarray:
    """For each place in the order by size the gap that its document takes, or -1.

    Gaps open and documents close like brackets: counted along the order, a document takes the
    gap that opened the level which it closes.
    """
    depth = np.cumsum(np.where(is_gap, 1, -1))
    level = np.where(is_gap, depth, depth + 1)
    order = np.argsort(level, kind="stable")
    before, after = order[:-1], order[1:]
    pair = (level[before] == level[after]) & is_gap[before] & ~is_gap[after]
    taken = np.full(len(is_gap), -1)
    taken[after[pair]] = before[pair]
    return taken


def in_ranges(state: DataFrame, rows: int) -> DataFrame:
    """`state` (id, is_gap, size) with the number of the range by falling size that each row lies in.

    Ranges have about RANGE_ROWS rows; one that begins or ends within equal sizes splits these by hash.
    """
    ranges = rows // RANGE_ROWS + 1
    if ranges == 1:
        return state.withColumn("range", F.lit(0))
    key = -(F.shiftleft("size", 20) + F.pmod(F.xxhash64("id"), F.lit(1 << 20)))
    borders = state.agg(F.percentile_approx(key, [n / ranges for n in range(1, ranges)], 100 * ranges)).first()[0]

    @F.pandas_udf("int")
    def number(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(borders, keys.to_numpy(), "left").astype("int32"))

    return state.withColumn("range", number(key))


def sweep_range(rows: pd.DataFrame) -> pd.DataFrame:
    """The moves within a range: document, size, sequence, gap, range, rank.

    A row is a document with the sequence and gap that it took, or a leftover document or gap,
    with -1 for the other.  Leftovers that can match across ranges are numbered by size; all
    else has the range -1, also gaps that have shrunk.
    """
    rows = rows.sort_values(["size", "is_gap", "id"], ascending=False)
    number, is_gap, ids, size = int(rows.range.iloc[0]), rows.is_gap.to_numpy(), rows.id.to_numpy(), rows["size"].to_numpy()
    shrunk = np.zeros(len(ids), bool)
    moves = []
    while (placed := (taken := match_successors(is_gap)) >= 0).any():
        took = taken[placed]
        moves.append({"document": ids[placed], "size": size[placed], "sequence": ids[took], "gap": size[took], "range": -1, "rank": -1})
        size[took] -= size[placed]
        shrunk[took] = True
        stays = np.flatnonzero(~placed & (size > 0))
        stays = stays[np.lexsort((~is_gap[stays], -size[stays]))]
        is_gap, ids, size, shrunk = is_gap[stays], ids[stays], size[stays], shrunk[stays]
    documents, gaps = np.flatnonzero(~is_gap), np.flatnonzero(is_gap & ~shrunk)
    moves += [
        {"document": ids[documents], "size": size[documents], "sequence": -1, "gap": 0, "range": number, "rank": np.arange(len(documents))},
        {"document": -1, "size": 0, "sequence": ids[gaps], "gap": size[gaps], "range": number, "rank": np.arange(len(gaps))},
        {"document": -1, "size": 0, "sequence": ids[shrunk], "gap": size[shrunk], "range": -1, "rank": -1},
    ]
    return pd.concat([pd.DataFrame(move) for move in moves])


def match_across(left: list[Row]) -> list[tuple[int, bool, int, int, int, int]]:
    """Stretches of leftovers that match across ranges: (range, is_gap, first rank, last rank, number at rank 0, step).

    Documents and gaps of the same number belong together.  `left` has the leftovers' numbers by
    range, from the largest sizes on; documents take the latest gaps first.
    """
    open_gaps: list[list[int]] = []
    stretches, number = [], 0
    for row in sorted(left, key=lambda row: row.range):
        rank = 0
        while rank < row.documents and open_gaps:
            gap_range, gaps = open_gaps[-1]
            n = min(gaps, row.documents - rank)
            stretches.append((row.range, False, rank, rank + n - 1, number - rank, 1))
            stretches.append((gap_range, True, gaps - n, gaps - 1, number + gaps - 1, -1))
            rank, number = rank + n, number + n
            open_gaps[-1][1] -= n
            if not open_gaps[-1][1]:
                open_gaps.pop()
        if row.gaps:
            open_gaps.append([row.range, row.gaps])
    return stretches


def join_stretches(rows: DataFrame, stretches: list[tuple[int, bool, int, int, int, int]]) -> DataFrame:
    """The rows of `sweep_range` with the leftovers that match across ranges joined into one row each."""
    # At most two stretches for each range, and two for each range that they reach.
    table = rows.sparkSession.createDataFrame(stretches, "_range int, _is_gap boolean, _first long, _last long, _number long, _step int")
    own = F.expr("range = _range and (document < 0) = _is_gap and rank between _first and _last")
    number = F.coalesce(F.expr("_number + _step * rank"), F.expr("-1 - if(document < 0, sequence, document)"))
    numbered = rows.join(F.broadcast(table), own, "left").withColumn("_pair", number)
    return numbered.groupBy("_pair").agg(*[F.max(c).alias(c) for c in rows.columns]).drop("_pair")


def open_sequences(rows: DataFrame, left: list[Row], capacity: int) -> DataFrame:
    """As many sequences as the waiting documents' tokens need, or as cannot share one, each for one of the longest."""
    opened, starts = max(-(-sum(row.tokens or 0 for row in left) // capacity), sum(row.long for row in left)), []
    for row in left:
        starts += [F.lit(row.range), F.lit(min(opened, row.documents))]
        opened -= min(opened, row.documents)
    opens = F.expr("document >= 0 and sequence < 0") & (F.col("rank") < F.create_map(*starts)[F.col("range")])
    return rows.withColumns({"sequence": F.when(opens, F.col("document")).otherwise(F.col("sequence")), "gap": F.when(opens, capacity).otherwise(F.col("gap"))})


def place_documents(lengths: DataFrame, capacity: int) -> DataFrame:
    """id, sequence_id, offset for the rows of `lengths` (id, size), whose ids are distinct."""
    spark, folder = lengths.sparkSession, new_work_dir(lengths.sparkSession, "packing")
    rounds: list[str] = []

    def written(rows: DataFrame, name: str) -> DataFrame:
        rounds.append(f"{folder}/{len(rounds):05d}-{name}")
        rows.write.parquet(rounds[-1])
        return spark.read.schema(MOVES).parquet(rounds[-1])

    state = lengths.select("id", F.lit(False).alias("is_gap"), F.col("size").cast("long").alias("size")).where(F.col("size") < capacity)
    n_rows = state.count()
    while True:
        moves = in_ranges(state, n_rows).groupBy("range").applyInPandas(sweep_range, MOVES)
        rows = written(moves, "swept")
        is_document, waits = F.col("document") >= 0, F.col("sequence") < 0
        found = rows.groupBy("range").agg(
            F.count_if(is_document).alias("documents"), F.count_if(~is_document).alias("gaps"),
            F.sum(F.when(waits, F.col("size"))).alias("tokens"), F.count_if(waits & (F.col("size") * 2 > capacity)).alias("long"),
        ).orderBy("range").collect()
        left = [row for row in found if row.range >= 0]
        if not any(row.documents for row in left):
            break
        if stretches := match_across(left):
            rounds.pop()
            rows = written(join_stretches(rows, stretches), "joined")
        elif len(left) == len(found):  # no gap holds any document
            rounds.pop()
            rows = written(open_sequences(rows, left, capacity), "opened")
        n_rows = sum(row.documents + row.gaps for row in found)
        size = F.when(waits, F.col("size")).otherwise(F.col("gap") - F.col("size"))
        state = rows.where("document < 0 or sequence < 0 or range >= 0").select(
            F.when(waits, F.col("document")).otherwise(F.col("sequence")).alias("id"), (~waits).alias("is_gap"), size.alias("size")
        ).where("size > 0")
    placed = spark.read.schema(MOVES).parquet(*rounds).where("document >= 0 and sequence >= 0")
    places = placed.select(F.col("document").alias("id"), F.col("sequence").alias("sequence_id"), (capacity - F.col("gap")).alias("offset"))
    whole = lengths.where(F.col("size") == capacity).select("id", F.col("id").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return places.unionByName(whole)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """The rows of `pieces` (length and any other columns) with sequence_id and offset.

    Places in a sequence follow each other from 0 without gaps or overlap.  Every row gets
    one place, repeated rows too; an empty table gives an empty one.  Lengths must be from
    1 to `capacity`.
    """
    checkpoint_root(pieces.sparkSession)
    rows = pieces.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    places = place_documents(rows.select(F.col("_row").alias("id"), F.col("length").alias("size")), capacity)
    return rows.join(places.withColumnRenamed("id", "_row"), "_row").drop("_row")


def packed_documents(spark: SparkSession, sf_dir: str, length: int = 2048) -> DataFrame:
    """Every document's pieces and their places in sequences of `length` tokens."""
    return pack(cut_documents(read_table(spark, sf_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), length), length)
