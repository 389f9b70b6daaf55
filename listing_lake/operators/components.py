"""Connected components of a graph given as links between ids.

Every round first points each id's larger neighbours at the smallest id
among its neighbours (large star), then points the smaller neighbours of
each id at their minimum (small star).  Both steps keep the components and
shorten paths, so a chain of n ids takes about log n rounds.  The loop ends
when a round changes no link; there is no limit on rounds.

A step is a minimum per id with map-side partial results, joined back to the
links.  The minimum has one row per id, so a hub with a third of all links
is skewed on one side of the join only, which adaptive execution splits.
Links are checkpointed every round to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every linked id.

    ``links`` has the two ends of a link in its first two columns, in any
    order and possibly repeated.  Links with a null end and links of an id
    to itself are ignored; an id without another link is not returned.
    """
    shared_dir(links.sparkSession)
    first, second = (F.col(f"`{c}`") for c in links.columns[:2])
    edges = (
        links.select(F.greatest(first, second).alias("high"), F.least(first, second).alias("low"))
        .where(first.isNotNull() & second.isNotNull() & (first != second))
        .distinct()
        .checkpoint()
    )
    state = _fingerprint(edges)
    while state[0]:
        edges = _small_star(_large_star(edges)).checkpoint()
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    roots = edges.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).union(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and order-free hash of distinct links."""
    row = edges.agg(
        F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low")), F.bit_xor(F.hash("high", "low"))
    ).first()
    return tuple(row)


def _large_star(edges: DataFrame) -> DataFrame:
    ends = edges.select(
        F.inline(F.array(F.struct(F.col("high").alias("id"), F.col("low").alias("other")),
                         F.struct(F.col("low").alias("id"), F.col("high").alias("other"))))
    )
    lowest = ends.groupBy("id").agg(F.min("other").alias("_lowest"))
    return (
        ends.join(lowest, "id")
        .where(F.col("other") > F.col("id"))
        .select(F.col("other").alias("high"), F.least("id", "_lowest").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("high").agg(F.min("low").alias("_lowest"))
    return (
        edges.join(lowest, "high")
        .select(F.inline(F.array(
            F.struct(F.col("low").alias("high"), F.col("_lowest").alias("low")),
            F.struct(F.col("high"), F.col("_lowest").alias("low")),
        )))
        .where(F.col("high") != F.col("low"))
        .distinct()
    )
