"""A manifest that proves every row of a dataset by one root digest.

A row's leaf is the digest of its fields.  The leaves of a group, in order of
their key, form a tree: eight consecutive nodes, or what is left of them, become
the digest of their joint text, until one node remains.  These subroots, ordered
by group, form the tree above, which ends in the root.

1. Leaves are sorted by range.  A leaf's place is its place in the range after
   the leaves of the group in earlier ranges, so a group with a third of all rows
   is numbered by many tasks.
2. Levels are built from the leaves up and stored as rows: each node with the
   node above it and the digests of its neighbours in the run of eight.
3. To check copies of the rows, a recursive query climbs the stored rows, folds
   each copy's digest with its neighbours into the next one, and collects the
   neighbours as the proof.  The eight leaves of a run share their way from the
   second level on and climb as one row, each with its own digest, which moves an
   eighth of the neighbours' digests.

Digests are stored as 32 bytes; where one enters another, it is text.  Nulls come
first in every order.  Rows with the same key are leaves of their own,
ordered by digest.  An empty table has no nodes and no proofs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listing_lake.session import work_dir

FAN_OUT = 8
# Spark ends recursive queries beyond this many rows; -1 lifts that.
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"
# Row numbers within a task's output, as monotonically_increasing_id counts them.
POSITION_BITS = 33

CLIMB_SQL = """
WITH RECURSIVE climb AS (
    SELECT node AS run, node, folded, X'' AS above FROM {runs}
    UNION ALL
    SELECT climb.run, nodes.parent,
           transform(climb.folded, digest -> unhex(sha2(lower(hex(concat(nodes.before, digest, nodes.after))), 256))),
           concat(climb.above, nodes.before, nodes.after)
    FROM climb JOIN {nodes} AS nodes ON climb.node = nodes.node
)
SELECT run, folded, above FROM climb WHERE node = {root}
"""


def leaf_digest(row: Column, fields: list[str]) -> Column:
    """Digest of the fields of a struct, each as its length in bytes and its
    value, so that no two rows have the same text."""
    def part(name: str) -> Column:
        value = row[name].cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*[part(name) for name in fields]), 256))


def numbered(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``rows`` with ``number``, their place from 0 in the order of columns."""
    by = [F.col(c).asc_nulls_first() for c in order]
    rows.repartitionByRange(*by).sortWithinPartitions(*by).select(
        "*", F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().bitwiseAND((1 << POSITION_BITS) - 1).alias("_position"),
    ).write.parquet(folder)
    placed = rows.sparkSession.read.parquet(folder)
    # One row per written partition.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start")
    )
    return placed.join(starts, "_part").withColumn("number", F.col("_start") + F.col("_position")).drop("_part", "_position", "_start")


def _next_size(size: Column) -> Column:
    return F.ceil(size / F.lit(FAN_OUT)).cast("long")


def _joined(digests: Column) -> Column:
    return F.aggregate(digests, F.unhex(F.lit("")), lambda joined, digest: F.concat(joined, digest))


def _text(digests: Column) -> Column:
    """Digests as text: lower-case hexadecimal digits."""
    return F.lower(F.hex(digests))


def _node_digest(children: Column) -> Column:
    """The digest of the joint text of digests."""
    return F.unhex(F.sha2(_text(children), 256))


def _node_rows(nodes: DataFrame, level: str) -> DataFrame:
    """Stored rows of one level: every node with its parent's name and digest
    and the digests of its run ``before`` and ``after`` it."""
    runs = nodes.groupBy("tree", F.floor(F.col("place") / FAN_OUT).alias("_above"), "size").agg(
        F.sort_array(F.collect_list(F.struct("place", "node", "digest"))).alias("_run")
    )
    digests = F.transform("_run", lambda node: node["digest"])
    slot = F.col("_slot")
    return runs.select(
        "tree", F.col("_above").alias("place"), _next_size(F.col("size")).alias("size"),
        F.concat_ws("/", F.lit(level), "tree", "_above").alias("parent"), _node_digest(_joined(digests)).alias("parent_digest"),
        digests.alias("_digests"), F.posexplode("_run").alias("_slot", "_node"),
    ).select(
        "_node.node", "_node.digest", "parent", "parent_digest", "tree", "place", "size", (slot == 0).alias("first"),
        _joined(F.slice("_digests", 1, slot)).alias("before"),
        _joined(F.slice("_digests", slot + 2, F.lit(FAN_OUT))).alias("after"),
    )


def _build(nodes: DataFrame, largest: int, name: str, folder: str) -> tuple[DataFrame, list[str]]:
    """Stores all levels above ``nodes`` and returns the top node of each tree
    and the levels' folders.  ``size`` is the number of nodes of a tree's level."""
    tops, stored = nodes.where("size = 1"), []
    while largest > 1:
        level = len(stored)
        stored.append(f"{folder}/{name}-{level}")
        _node_rows(nodes.where("size > 1"), f"{name}{level}").write.parquet(stored[-1])
        nodes = nodes.sparkSession.read.parquet(stored[-1]).where("first").select(
            F.col("parent").alias("node"), F.col("parent_digest").alias("digest"), "tree", "place", "size"
        )
        tops = tops.unionByName(nodes.where("size = 1"))
        largest = -(-largest // FAN_OUT)
    return tops, stored


def proofs(rows: DataFrame, group: str, key: str, fields: list[str]) -> DataFrame:
    """Every row's ``leaf``, ``subroot``, ``root`` and ``proof`` (the digests
    beside its way to the root), with ``folded_root``: the root that the row's
    copy leads to, and whether it is ``verified``.

    ``rows`` has ``original`` and ``copy``, structs with all ``fields``, among
    them ``group`` and ``key``.  The result starts with the original's key.
    """
    spark = rows.sparkSession
    folder = work_dir(spark, "manifest")
    leaves = numbered(rows.select(
        F.col("original")[group].alias("group"), F.col("original")[key].alias("key"),
        leaf_digest(F.col("original"), fields).alias("leaf"), leaf_digest(F.col("copy"), fields).alias("copy"),
    ), ["group", "key", "leaf", "copy"], f"{folder}/leaves")
    groups = leaves.groupBy("group").agg(F.min("number").alias("start"), F.count(F.lit(1)).alias("size"))
    trees = numbered(groups, ["group"], f"{folder}/groups").withColumnRenamed("number", "tree")
    sizes = trees.agg(F.max("size"), F.count(F.lit(1))).first()

    # Runs of leaves, each the first node above them.  A lone leaf is a node itself.
    placed = leaves.join(trees.withColumnRenamed("group", "_group"), F.col("group").eqNullSafe(F.col("_group")))
    runs = placed.groupBy("tree", F.floor((F.col("number") - F.col("start")) / FAN_OUT).alias("place"), "size").agg(
        F.sort_array(F.collect_list(F.struct("number", "key", "leaf", "copy"))).alias("leaves")
    )
    digests = F.transform("leaves", lambda leaf: leaf["leaf"])
    alone = F.col("size") == 1
    runs.select(
        F.concat_ws("/", F.lit("run"), "tree", "place").alias("node"), "tree", "place", _next_size(F.col("size")).alias("runs"),
        "leaves", F.when(alone, digests[0]).otherwise(_node_digest(_joined(digests))).alias("digest"),
        F.transform("leaves", lambda leaf, slot: F.when(alone, leaf["copy"]).otherwise(_node_digest(F.concat(
            _joined(F.slice(digests, 1, slot)), leaf["copy"], _joined(F.slice(digests, slot + 2, F.lit(FAN_OUT)))
        )))).alias("folded"),
    ).write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")

    subroots, levels = _build(
        runs.select("node", "digest", "tree", "place", F.col("runs").alias("size")), -(-(sizes[0] or 0) // FAN_OUT), "tree", folder
    )
    top, top_levels = _build(subroots.select(
        "node", "digest", F.lit(0).alias("tree"), F.col("tree").alias("place"), F.lit(sizes[1]).alias("size")
    ), sizes[1], "top", folder)
    root = top.select("node", _text(F.col("digest"))).first() or ("", "")
    stored = [spark.read.parquet(path) for path in levels + top_levels]
    links = [rows.select("node", "parent", "before", "after") for rows in stored]
    nodes = reduce(DataFrame.union, links) if links else runs.limit(0).selectExpr("node", "'' parent", "X'' before", "X'' after")
    _climb(runs.select("node", "folded"), nodes, root[0], f"{folder}/climb")

    beside = lambda slot: F.when(F.size("leaves") == 1, F.unhex(F.lit(""))).otherwise(
        F.concat(_joined(F.slice(digests, 1, slot)), _joined(F.slice(digests, slot + 2, F.lit(FAN_OUT))))
    )
    tops = subroots.select(F.col("tree").alias("_tree"), _text(F.col("digest")).alias("subroot"))
    return (
        runs.select("node", "tree", "leaves").join(spark.read.parquet(f"{folder}/climb"), F.col("node") == F.col("run"))
        .join(tops, F.col("tree") == F.col("_tree"))
        .select("subroot", F.inline(F.transform("leaves", lambda leaf, slot: F.struct(
            leaf["key"].alias(key), _text(leaf["leaf"]).alias("leaf"), _text(F.concat(beside(slot), "above")).alias("proof"),
            _text(F.get("folded", slot)).alias("folded_root"),
        ))))
        .select(key, "leaf", "subroot", F.lit(root[1]).alias("root"), "proof", "folded_root")
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )


def _climb(runs: DataFrame, nodes: DataFrame, root: str, folder: str) -> None:
    """Writes the way of every run of leaves up to the root."""
    spark = runs.sparkSession
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, -1)
    try:
        spark.sql(CLIMB_SQL, runs=runs, nodes=nodes, root=root).write.parquet(folder)
    finally:
        spark.conf.set(ROW_LIMIT, limit)


def proof_digests(rows: DataFrame, group: str, key: str, fields: list[str]) -> DataFrame:
    """The proofs of all rows, each as one digest."""
    found = proofs(rows, group, key, fields)
    return found.withColumn("proof_sha256", F.sha2("proof", 256)).drop("proof")
