"""Connected components of ids.

Components are found by contraction.  In each round every id points to the least of itself
and its neighbours, pointers are followed on to where they point, and links are rewritten
between the ids pointed to.  Ids that nobody points to leave the graph, so rounds grow with the
logarithm of the longest chain, and later rounds work on ever fewer links.  Grouped minimums
combine map-side, so an id with very many links does not land on one task.  Each round's
tables are written to the shared checkpoint folder: the plan stays short, and a lost
executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotline.session import checkpoint_root


def component_rounds(links: DataFrame, limit: int | None = None) -> tuple[DataFrame, int]:
    """Ids that links join to a smaller one, with the least id they reach, and the rounds taken.

    `links` has columns `a` and `b`; ids without links, and the least id of each component,
    are not among the result's rows (id, component).  With `limit`, more rounds are an error.
    """
    checkpoint_root(links.sparkSession)
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    labels = None
    rounds = 0
    while not edges.isEmpty():
        rounds += 1
        if limit is not None and rounds > limit:
            raise RuntimeError(f"components are not complete after {limit} rounds")
        points = edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("to")).checkpoint()
        for _ in range(2):
            onward = points.select(F.col("id").alias("to"), F.col("to").alias("_next"))
            points = points.join(onward, "to", "left").select("id", F.coalesce("_next", "to").alias("to"))
        points = points.checkpoint()
        if labels is None:
            labels = points.withColumnRenamed("to", "component")
        else:
            moved = points.select(F.col("id").alias("component"), F.col("to").alias("_to"))
            merged_before = labels.join(moved, "component", "left").select("id", F.coalesce("_to", "component").alias("component"))
            new = points.join(labels, "id", "left_anti").withColumnRenamed("to", "component")
            labels = merged_before.unionByName(new).checkpoint()
        # An id that others point to may itself point on; its own pointer then stays as a link.
        edges = edges.unionByName(points.select(F.col("id").alias("a"), F.col("to").alias("b")))
        for end in ("a", "b"):
            pointed = points.select(F.col("id").alias(end), F.col("to").alias("_to"))
            edges = edges.join(pointed, end, "left").withColumn(end, F.coalesce("_to", end)).drop("_to")
        edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    if labels is None:
        labels = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return labels, rounds


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label every node with the least node id of its component.

    `nodes` has column `id`; `links` has columns `id` and `link` (one row per id and
    link value it carries).  Returns id, component, size.  Each link value ties its ids to
    the least of them, so a value with many ids gives as many links, not their pairs.
    """
    least = links.groupBy("link").agg(F.min("id").alias("b"))
    labels, _ = component_rounds(links.join(least, "link").select(F.col("id").alias("a"), "b"))
    labelled = nodes.select("id").distinct().join(labels, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("id", "component", "size")
