"""Hard negatives for contrastive training: close rows of another label, by exact scores.

Components are rounded to whole numbers, so a score is a whole inner product.  It is built
from table lookups instead of products.  For every eight dimensions of an anchor, a table
holds the sums of all 256 subsets of its eight components.  The other vectors are stored as
bit planes, one byte for eight dimensions and one binary digit: that byte picks the subset
whose components the digit counts in.  Adding the lookups of a plane and shifting from plane
to plane gives the full score.

Anchors and rows meet in blocks of limited size, each pair of blocks in a task of its own.
A first pass finds each anchor's positives, a second one the negatives that lie below them.
Only the best few of each block leave it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotline.session import checkpoint_root

BLOCK = 2048  # rows, and anchors, in a block; larger ones shuffle less and take more memory
ANCHORS = 64  # anchors scored at once, so that their tables stay in the processor's cache
LARGEST = 2 ** 26  # components beyond this count as this


def whole_type(bound: int) -> np.dtype:
    """The smallest integer type for numbers up to `bound`."""
    return np.min_scalar_type(-max(int(bound), 256) - 1)


def pack_planes(vectors: np.ndarray, bits: int) -> np.ndarray:
    """(rows, bits, groups of eight dimensions): the binary digits of whole numbers, lowest first."""
    return np.stack([np.packbits(vectors >> bit & 1, axis=1, bitorder="little") for bit in range(bits)], axis=1)


def unpack_planes(planes: np.ndarray) -> np.ndarray:
    """The whole numbers that `pack_planes` got; the highest digit counts negative."""
    digits = np.unpackbits(planes, axis=2, bitorder="little").astype("int64")
    weights = 1 << np.arange(planes.shape[1])
    weights[-1] *= -1
    return np.einsum("rbd,b->rd", digits, weights)


def subset_sums(vectors: np.ndarray) -> np.ndarray:
    """(groups, 256, anchors): for eight dimensions each, the sums of all their subsets."""
    components = vectors.T.reshape(-1, 8, len(vectors))
    tables = np.zeros((len(components), 256, len(vectors)), whole_type(np.abs(vectors).sum(axis=1).max(initial=0)))
    for bit in range(8):
        tables[:, 1 << bit:2 << bit] = tables[:, :1 << bit] + components[:, bit, None].astype(tables.dtype)
    return tables


def look_up_scores(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """(rows, anchors): inner products of packed rows with the anchors of `tables`."""
    bits = planes.shape[1]
    scores = np.zeros((len(planes), tables.shape[2]), whole_type(int(np.abs(tables).max(initial=0)) * len(tables) << bits))
    for bit in reversed(range(bits)):
        plane = tables[0][planes[:, bit, 0]]
        for group in range(1, len(tables)):
            plane += tables[group][planes[:, bit, group]]
        scores <<= 1
        if bit == bits - 1:
            scores -= plane
        else:
            scores += plane
    return scores


def packed_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """vec_id, label, planes of the rows that can take part, one for each id."""
    unusable = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = rows.where("vec_id is not null and label is not null and embedding is not null").where(~unusable)
    usable = usable.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("_first")).select("vec_id", "_first.*")
    reach = F.greatest(F.abs(F.array_max("embedding")), F.abs(F.array_min("embedding"))).cast("double")
    largest = usable.agg(F.max(F.size("embedding")).alias("size"), F.max(reach).alias("reach")).first()
    width = -(-max(largest.size or 0, 1) // 8) * 8
    bits = int(min((largest.reach or 0) * scale + 1, LARGEST)).bit_length() + 1

    def pack(batches):
        for batch in batches:
            vectors = np.zeros((len(batch), width))
            for vector, given in zip(vectors, batch.embedding):
                vector[:len(given)] = given
            whole = np.clip(np.floor(vectors * scale), -LARGEST, LARGEST).astype("int64")
            yield batch[["vec_id", "label"]].assign(planes=[row.tobytes() for row in pack_planes(whole, bits)], bits=bits)

    return usable.mapInPandas(pack, "vec_id long, label long, planes binary, bits int")


def planes_of(block: pd.DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(block.planes), "uint8").reshape(len(block), int(block.bits.iloc[0]), -1)


def in_blocks(anchors: DataFrame, rows: DataFrame, block: int, find: Callable, schema: str) -> DataFrame:
    """What `find` returns for each pair of a block of anchors and a block of rows."""
    n_anchors, n_rows = (max(1, -(-side.count() // block)) for side in (anchors, rows))
    number = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    left = anchors.withColumn("_anchors", number(n_anchors)).withColumn("_rows", every(n_rows))
    right = rows.withColumn("_rows", number(n_rows)).withColumn("_anchors", every(n_anchors))

    def run(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        columns = [field.split()[0] for field in schema.split(", ")]
        found = [part for part in find(some, others.sort_values("vec_id", ignore_index=True)) if len(part[0])] if len(some) and len(others) else []
        return pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*found)))) if found else {c: [] for c in columns}).astype("int64")

    keys = ["_anchors", "_rows"]
    return left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(run, schema)


def best(found: DataFrame, keys: list[str], score: str, tie: str, count: int) -> DataFrame:
    """The `count` rows of each key with the highest scores, numbered from 1; the smaller `tie` goes first."""
    order = Window.partitionBy(keys).orderBy(F.desc(score), tie)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def find_positives(anchors: pd.DataFrame, rows: pd.DataFrame, count: int):
    """For each anchor the `count` best other rows of its label: (anchor, positive, score)."""
    planes, ids = planes_of(rows), rows.vec_id.to_numpy()
    for label, same in anchors.groupby("label"):
        own = np.flatnonzero(rows.label == label)
        for start in range(0, len(same) if len(own) else 0, ANCHORS):
            part = same.iloc[start:start + ANCHORS]
            scores = look_up_scores(subset_sums(unpack_planes(planes_of(part))), planes[own]).astype("int64")
            others = ids[own][:, None] != part.vec_id.to_numpy()
            order = np.where(others, -scores, np.iinfo("int64").max).argsort(axis=0, kind="stable")[:count]
            row, anchor = order.ravel(), np.tile(np.arange(len(part)), len(order))
            row, anchor = row[others[row, anchor]], anchor[others[row, anchor]]
            yield part.vec_id.to_numpy()[anchor], ids[own][row], scores[row, anchor]


def find_negatives(anchors: pd.DataFrame, rows: pd.DataFrame, count: int, low: int, high: int):
    """For each anchor and positive, the `count` best rows of other labels within `low` to `high`
    percent of the positive's score: (anchor, positive, negative, positive's score, negative's score)."""
    planes, ids, labels = planes_of(rows), rows.vec_id.to_numpy(), rows.label.to_numpy()
    for start in range(0, len(anchors), ANCHORS):
        part = anchors.iloc[start:start + ANCHORS]
        scores = look_up_scores(subset_sums(unpack_planes(planes_of(part))), planes).astype("int64")
        of = np.repeat(np.arange(len(part)), part.positive_ids.map(len))  # the anchor of each positive
        positives, positive_scores = (np.concatenate(part[name].to_list()).astype("int64") for name in ("positive_ids", "positive_scores"))
        least, most = -(-low * positive_scores // 100), high * positive_scores // 100
        floor, ceiling = np.full(len(part), np.iinfo("int64").max), np.full(len(part), np.iinfo("int64").min)
        np.minimum.at(floor, of, least)
        np.maximum.at(ceiling, of, most)
        row, anchor = np.nonzero((scores >= floor) & (scores <= ceiling) & (labels[:, None] != part.label.to_numpy()))
        value = scores[row, anchor]
        order = np.lexsort((row, -value, anchor))
        row, anchor, value = row[order], anchor[order], value[order]
        # One rising number for (anchor, falling score), in which each positive looks up where its range begins.
        top = value.max(initial=0)
        span = top - value.min(initial=0) + 2
        first = np.searchsorted(anchor * span + (top - value), of * span + np.clip(top - most, 0, span - 1))
        for nth in range(count):
            at = np.minimum(first + nth, len(value) - 1)
            fits = (first + nth < len(value)) & (anchor[at] == of) & (value[at] >= least) & (value[at] <= most) if len(value) else np.zeros(len(of), bool)
            at = at[fits]
            yield part.vec_id.to_numpy()[of[fits]], positives[fits], ids[row[at]], positive_scores[fits], value[at]


def mine(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256, block: int = BLOCK
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    `rows` has vec_id, label and embedding; `is_anchor` picks the anchors among them.  An
    anchor's positives are its best-scoring other rows of the same label.  For each, the
    `negatives` best rows of other labels are returned whose scores lie within `low` to
    `high` percent of the positive's, so that they are hard but hardly mislabelled.  Scores
    are inner products of components times `scale`, rounded down; ties go to the smaller id.

    Rows take no part if their id, label, vector or a component is null, or a component is
    not finite.  Of rows that share an id, the first by label and vector counts.  Shorter
    vectors are filled up with zeros.  A positive without such negatives gives no row, nor
    does an empty table.  Other columns are ignored.
    """
    checkpoint_root(rows.sparkSession)
    vectors = packed_vectors(rows, scale).checkpoint()
    anchors = vectors.where(is_anchor)
    found = in_blocks(anchors, vectors, block, lambda a, r: find_positives(a, r, positives), "anchor_id long, positive_id long, score long")
    chosen = best(found, ["anchor_id"], "score", "positive_id", positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list("positive_id").alias("positive_ids"), F.collect_list("score").alias("positive_scores")
    )
    found = in_blocks(
        anchors.join(chosen, "vec_id").checkpoint(), vectors, block, lambda a, r: find_negatives(a, r, negatives, low, high),
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
    )
    ranked = best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
