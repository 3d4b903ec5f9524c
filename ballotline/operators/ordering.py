"""Neighbour lookups along an ordered key that stay spread when one key is very hot.

A plain `lag` over `Window.partitionBy(key)` sorts all rows of a key in one task;
when one person id carries a large share of all records that task holds that share.
Here rows are first cut into (key, chunk) groups, with the chunk derived from the
leading order column, so the ordered windows run per chunk.  The neighbour across a
chunk boundary comes from each chunk's first or last row, one row per chunk, ranked
per key: a far smaller window.  Running sums and maxima, and the last state before an
event, are found in the same two steps.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def neighbour_in_order(
    df: DataFrame,
    key: str,
    order: list[str],
    chunk: Column,
    value: Column,
    out: str,
    direction: int = -1,
) -> DataFrame:
    """Add `out`: `value` of the previous (direction -1) or next (+1) row of the same key.

    `order` must sort rows within a key completely, and `chunk` must not decrease
    along it (for example the minute of the leading timestamp).  NULL when there is
    no such row.
    """
    ordering = [F.col(c) for c in order]
    within = Window.partitionBy(key, "_chunk").orderBy(*ordering)
    rows = df.withColumn("_chunk", chunk).withColumn("_value", value)
    shift = F.lag if direction < 0 else F.lead
    rows = rows.withColumn("_local", shift("_value").over(within)).withColumn(
        "_edge", F.row_number().over(within) if direction < 0 else F.row_number().over(
            Window.partitionBy(key, "_chunk").orderBy(*[o.desc() for o in ordering])
        )
    )
    ends = rows.groupBy(key, "_chunk").agg(
        (F.max if direction < 0 else F.min)(F.struct(*ordering, F.col("_value").alias("_v"))).alias("_end")
    )
    across = ends.select(
        key,
        "_chunk",
        shift(F.col("_end._v")).over(Window.partitionBy(key).orderBy("_chunk")).alias("_across"),
    )
    joined = rows.join(across, [key, "_chunk"], "left")
    return joined.withColumn(out, F.when(F.col("_edge") == 1, F.col("_across")).otherwise(F.col("_local"))).drop(
        "_chunk", "_value", "_local", "_edge", "_across"
    )


def running_in_order(
    df: DataFrame,
    key: str,
    order: str,
    chunk: Column,
    value: str,
    out: str,
    aggregate: Callable[[str], Column] = F.sum,
    include_row: bool = True,
) -> DataFrame:
    """Add `out`: the sum (or with `F.max` the maximum) of `value` over a key's rows up to each row.

    `order` must differ between the rows of a key, and `chunk` must not decrease along it.
    Without `include_row` only earlier rows count; `out` is NULL where there are none.
    """
    inside = Window.partitionBy(key, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0 if include_row else -1)
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    rows = df.withColumn("_chunk", chunk)
    chunks = rows.groupBy(key, "_chunk").agg(aggregate(value).alias("_of_chunk"))
    carried = chunks.select(key, "_chunk", aggregate("_of_chunk").over(before).alias("_carried"))
    both = rows.withColumn("_local", aggregate(value).over(inside)).join(carried, [key, "_chunk"])
    parts = F.array_compact(F.array("_carried", "_local"))
    total = F.array_max(parts) if aggregate is F.max else F.coalesce(F.col("_carried") + F.col("_local"), "_local", "_carried")
    return both.withColumn(out, total).drop("_chunk", "_local", "_carried")


def last_state_at(events: DataFrame, states: DataFrame, key: str, at: str, state: str, chunk: Callable[[Column], Column]) -> DataFrame:
    """Add `state` to each event: that of its key's last row in `states` at or before the event's time.

    `states` has the columns `key`, `at` and `state`, one row at most for a key and time.
    `chunk` turns a time into its chunk.  Both tables are cut into (key, chunk) groups, so a
    key that holds a large share of either table is spread over its chunks; the state that a
    chunk begins with comes from one row per earlier chunk.
    """
    kind = events.schema[at].dataType
    marks = states.select(key, F.col(at).cast(kind).alias(at), F.col(state).alias("_state"), F.lit(None).cast(events.schema).alias("_event"))
    rows = events.select(key, at, F.lit(None).cast(states.schema[state].dataType).alias("_state"), F.struct(*events.columns).alias("_event"))
    rows = rows.unionByName(marks).withColumn("_chunk", chunk(F.col(at)))
    # At equal times the state goes first.
    inside = Window.partitionBy(key, "_chunk").orderBy(at, F.col("_event").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.groupBy(key, "_chunk").agg(F.max_by("_state", F.when(F.col("_state").isNotNull(), F.col(at))).alias("_end"))
    carried = ends.select(key, "_chunk", F.last("_end", ignorenulls=True).over(before).alias("_carried"))
    local = rows.withColumn("_local", F.last("_state", ignorenulls=True).over(inside)).where(F.col("_event").isNotNull())
    found = local.join(carried, [key, "_chunk"]).select("_event.*", F.coalesce("_local", "_carried").alias(state))
    return found
