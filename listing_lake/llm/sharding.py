"""Shards of bounded size by extendible hashing.

Documents are hashed, and a shard is a prefix of the hash's bits.  Only a
prefix whose documents exceed the byte limit is split on another bit, until
every shard fits.

The directory is built from sums per fine prefix, a few for each shard to be,
not by moving documents: sums at every shorter prefix follow from them, and
the shortest prefix that fits is the shard.  Where a fine prefix is itself
too large, the same step goes on below it.

A document larger than the limit gets a shard of its own.  A null text has no
bytes.  Identical rows, even a third of all, are told apart by the last bits
of their hash and can be split like others.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.session import work_dir

SHARD_BYTES = 64 << 20
HASH_BITS = 63
# Bits that tell identical rows apart.
ROW_BITS = 24
# Fine prefixes per shard to be, as a power of two.
SPARE_BITS = 4


def _prefix(depth: int | str, code: str = "code", bits: int | str = HASH_BITS):
    return F.expr(f"shiftright({code}, cast({bits} - {depth} as int))")


def assign_shards(documents: DataFrame, limit_bytes: int = SHARD_BYTES, columns: list[str] | None = None) -> DataFrame:
    """``columns`` of the documents (all by default) with ``n_bytes`` of the
    text, the ``shard`` (its bits after an ``s``) and ``shard_bytes``; columns
    of these names are replaced.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "sharding")
    carried = [c for c in columns or documents.columns if c not in ("n_bytes", "shard", "shard_bytes")]
    text = F.col("text").cast("string")
    row_mask = (1 << ROW_BITS) - 1
    code = F.xxhash64("doc_id", text).bitwiseAND((1 << HASH_BITS) - 1 - row_mask).bitwiseOR(
        F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(row_mask)
    )
    documents.select(
        F.struct(*[F.col(f"`{c}`") for c in carried]).alias("document"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), code.alias("code"),
    ).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    found, depth, scope = rows.withColumn("depth", F.lit(None).cast("int")).withColumn(
        "shard_bytes", F.lit(None).cast("long")), 0, rows.select("code", "n_bytes")
    largest = scope.agg(F.sum("n_bytes")).first()[0] or 0
    while True:
        fine = min(HASH_BITS, depth + SPARE_BITS + max(0, math.ceil(math.log2(max(largest, 1) / limit_bytes))))
        _directory(scope, depth, fine, limit_bytes).write.parquet(f"{folder}/directory-{fine}")
        directory = spark.read.parquet(f"{folder}/directory-{fine}")
        fitting = directory.where("fits").select("cell", F.col("leaf").alias("_leaf"), F.col("bytes").alias("_bytes"))
        found = found.withColumn("cell", _prefix(fine)).join(fitting, "cell", "left").withColumns({
            "depth": F.coalesce("depth", "_leaf"), "shard_bytes": F.coalesce("shard_bytes", "_bytes"),
        }).drop("cell", "_leaf", "_bytes")
        large = directory.where("NOT fits")
        largest = large.agg(F.max("bytes")).first()[0]
        if largest is None:
            break
        scope = scope.withColumn("cell", _prefix(fine)).join(large.select("cell"), "cell", "left_semi").drop("cell")
        depth = fine
    bits = F.expr(f"right(lpad(bin(shiftright(code, {HASH_BITS} - depth)), {HASH_BITS}, '0'), depth)")
    return found.select("document.*", "n_bytes", F.concat(F.lit("s"), bits).alias("shard"), "shard_bytes")


def _directory(rows: DataFrame, depth: int, fine: int, limit_bytes: int) -> DataFrame:
    """For every prefix of ``fine`` bits the shortest prefix, of ``depth`` bits
    at least, that fits, with its bytes; ``fits`` is false if none does."""
    cells = rows.groupBy(_prefix(fine).alias("cell")).agg(
        F.sum("n_bytes").alias("bytes"), F.count(F.lit(1)).alias("rows")
    )
    levels = cells.withColumn("leaf", F.explode(F.sequence(F.lit(depth), F.lit(fine)))).withColumn(
        "prefix", _prefix("leaf", "cell", fine)
    )
    sums = levels.groupBy("leaf", "prefix").agg(F.sum("bytes").alias("total"), F.sum("rows").alias("_rows"))
    whole = (F.col("total") <= limit_bytes) | (F.col("_rows") == 1) | F.lit(fine == HASH_BITS) & (F.col("leaf") == fine)
    best = levels.select("cell", "leaf", "prefix").join(sums.where(whole), ["leaf", "prefix"]).groupBy("cell").agg(
        F.min(F.struct("leaf", "total")).alias("best")
    )
    return cells.join(best, "cell", "left").select(
        "cell", F.col("best.leaf").alias("leaf"), F.coalesce("best.total", "bytes").alias("bytes"),
        F.col("best").isNotNull().alias("fits"),
    )


def write_shards(documents: DataFrame, path: str, limit_bytes: int = SHARD_BYTES) -> DataFrame:
    """Writes the documents as Parquet with one folder and one file per shard,
    and returns them as read back."""
    assigned = assign_shards(documents, limit_bytes)
    assigned.repartition("shard").write.partitionBy("shard").parquet(path)
    return documents.sparkSession.read.parquet(path)
