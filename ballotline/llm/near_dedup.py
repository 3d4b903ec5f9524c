"""Near duplicates by SimHash fingerprints and covering hash tables.

Each text gets a 64-bit fingerprint, the majority of its shingles' hashes bit by bit.  To
find all fingerprints within a few bits of each other, each is entered in 2^(r+1) - 1 tables
under the bits that a table's mask keeps.  Bits carry vectors of r+1 binary digits; mask v
keeps the bits whose vector has an odd product with v.  Any r vectors leave some v at right
angles to all of them, so every pair that differs in at most r bits meets in some table.

Equal fingerprints are entered once.  A table entry that very many fingerprints share is
entered again under further masks, which keep more bits, until at most a few hundred differ
in the bits left over; no entry is compared in full beyond that, and no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotline.llm.units import add_computed, id_and_text, read_table
from ballotline.operators.graph import component_rounds
from ballotline.session import checkpoint_root

SEED = 42
BITS = 64
CROWDED = 1000  # fingerprints in a table entry from which it is split by further masks


def fingerprint(text: str, words: int) -> int:
    """The majority of the hashes of all runs of `words` words; zero for a text without words."""
    found = text.encode().lower().split()  # bytes know only ASCII letters and white space
    if not found:
        return 0
    if len(found) < words:
        shingles = [b" ".join(found)]
    else:
        shingles = map(b" ".join, zip(*(found[i:] for i in range(words))))
    hashes = np.array([xxhash.xxh64_intdigest(shingle, SEED) for shingle in shingles], "<u8")
    ones = np.zeros(BITS, "int64")
    for start in range(0, len(hashes), 65536):
        part = hashes[start:start + 65536].view("uint8").reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype="int64")
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def masks(radius: int, level: int) -> list[int]:
    """The masks of one set of covering tables; each level deals the vectors to other bits."""
    vectors = 2 ** (radius + 1) - 1
    order = np.random.default_rng(level).permutation(BITS)
    vector_of = {int(bit): place % vectors + 1 for place, bit in enumerate(order)}
    return [sum(1 << bit for bit, vector in vector_of.items() if (vector & v).bit_count() % 2) for v in range(1, vectors + 1)]


def signed(value: int) -> int:
    return value - 2 ** BITS if value >= 2 ** (BITS - 1) else value


def close_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between nodes that join all fingerprints within `radius` bits.

    `prints` has each fingerprint once, with its node.  Within an entry, each group of
    linked fingerprints gives one link per member.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = []
            for entry, nodes in zip(batch.entry_prints, batch.nodes):
                left, nodes = np.asarray(entry, "int64").view("uint64"), np.asarray(nodes, "int64")
                while len(left) > 1:
                    reached = np.zeros(len(left), bool)
                    reached[0] = True
                    queue = [0]
                    while queue:
                        near = (np.bitwise_count(left ^ left[queue.pop()]) <= radius) & ~reached
                        reached |= near
                        queue += np.flatnonzero(near).tolist()
                    links += [(node, nodes[0]) for node in nodes[reached][1:].tolist()]
                    left, nodes = left[~reached], nodes[~reached]
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    entries = prints.select("print", "node", F.lit(0).cast("long").alias("table"), F.lit(0).cast("long").alias("kept"))
    found = None
    for level in range(8):
        own = masks(radius, level)
        table = F.posexplode(F.array([F.lit(signed(mask)) for mask in own])).alias("_n", "_mask")
        entries = entries.select("print", "node", "table", "kept", table).select(
            "print", "node", (F.col("table") * len(own) + F.col("_n")).alias("table"), F.col("kept").bitwiseOR(F.col("_mask")).alias("kept")
        ).withColumn("key", F.col("print").bitwiseAND(F.col("kept")))
        sizes = entries.groupBy("table", "key").count().where("count > 1").checkpoint()
        small = entries.join(sizes.where(F.col("count") <= CROWDED), ["table", "key"])
        groups = small.groupBy("table", "key").agg(F.collect_list("print").alias("entry_prints"), F.collect_list("node").alias("nodes"))
        links = groups.select("entry_prints", "nodes").mapInPandas(compare, "a long, b long")
        found = links if found is None else found.unionByName(links)
        crowded = sizes.where(F.col("count") > CROWDED)
        if crowded.isEmpty():
            return found
        entries = entries.join(crowded, ["table", "key"], "left_semi")
    raise RuntimeError("table entries stay crowded")  # at the last level all bits are kept


def link_documents(docs: DataFrame, words: int, radius: int) -> DataFrame:
    """doc_id, fingerprint, component_id for every row of `docs`.

    Texts are compared in lower case (A-Z) by runs of `words` words.  Fingerprints that
    differ in at most `radius` bits are linked; component_id is the least doc_id that links
    reach.  Empty and null texts share the fingerprint zero.  Repeated rows each give a row;
    a row with a null doc_id takes part in no link but those of its fingerprint's other rows.
    Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"print": np.array([fingerprint(text, words) for text in part.text], "uint64").view("int64")})

    prints = add_computed(id_and_text(docs), ["text"], run, "print long").checkpoint()
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("node")).checkpoint()
    labels, _ = component_rounds(close_links(distinct.where("node is not null"), radius))
    components = distinct.join(labels.withColumnRenamed("id", "node"), "node", "left").select(
        "print", F.coalesce("component", "node").alias("component_id")
    )
    fingerprint_text = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return prints.join(components, "print").select("doc_id", fingerprint_text.alias("fingerprint"), "component_id")


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word runs are linked by at most 3 bits."""
    return link_documents(read_table(spark, sf_dir, "documents"), words=3, radius=3)
