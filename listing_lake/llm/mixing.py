"""Mixing sources to target weights with a low-discrepancy schedule.

1. Each source gets its weight's share of all words, at most ``max_passes``
   times its own size; what a full source leaves is shared among the others
   by weight until none is above its limit.
2. The documents of a source form one shuffled stream of words, cut into
   blocks of equal size.
3. The mix is a row of slots of one block each.  Slot i lies at the i-th
   golden-ratio point, and the source whose share of the unit interval covers
   the point fills the slot.  So every stretch of the mix, not only the whole,
   holds the sources close to their shares.
4. The slots of a source, ranked, take its blocks in turn, pass after pass.
   The last slot may take a part of its block, so that the source reaches its
   target to the word.

Running positions are sums within cells plus sums of whole cells, so that a
source with a third of all documents is spread over thousands of tasks.

A null text has no words.  A null source is a source of its own, the last in
order.  Every row counts by itself, also when ids repeat or are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listing_lake.llm.rows import numbered_rows
from listing_lake.session import work_dir

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 256
MAX_PASSES = 3
# Slot points are multiples of the golden ratio in units of 2**-31.
POINT_BITS = 31
GOLDEN = 1327217885
CELL_BITS = 12
SLOTS_PER_CELL = 1 << 16


def cyclic_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Weights dealt in turn to sources in code point order, null last.
    ``sources`` has one row per source."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return sources.select("source", F.get(cycle, F.pmod(place, F.lit(len(weights)))).alias("weight"))


def source_targets(sources: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """``target`` words of each source from ``source_size`` and ``weight``."""
    limit = F.col("source_size") * F.lit(float(max_passes))
    total = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    level, full = 0.0, -1  # words per unit of weight; sources at their limit
    while True:
        above = F.col("weight") * level >= limit
        row = sources.agg(
            F.count_if(above), F.sum(F.when(above, limit).otherwise(0.0)),
            F.sum(F.when(above, 0.0).otherwise(F.col("weight"))),
        ).first()
        if row[0] == full or not row[2]:
            break
        full, level = row[0], (total - row[1]) / row[2]
    return sources.withColumn("target", F.least(limit, F.col("weight") * level))


def _positions(rows: DataFrame, group: str, order: list[str], amount: Column) -> DataFrame:
    """``rows`` with ``position``: the sum of ``amount`` over earlier rows of
    the group, by ``cell`` and then by ``order``."""
    counted = rows.withColumn("_amount", amount)
    earlier = Window.partitionBy(group).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = counted.groupBy(group, "cell").agg(F.sum("_amount").alias("_total")).select(
        group, "cell", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before")
    )
    inside = Window.partitionBy(group, "cell").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        counted.join(cells, [group, "cell"])
        .withColumn("position", F.col("_before") + F.coalesce(F.sum("_amount").over(inside), F.lit(0)))
        .drop("_amount", "_before", "cell")
    )


def _schedule(sources: DataFrame) -> DataFrame:
    """Every ``slot`` of the mix in order: ``number`` of the source that fills it
    and the slot's ``rank`` among the source's."""
    spark = sources.sparkSession
    total = sources.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    scale = float(1 << POINT_BITS) / max(total, 1)
    so_far = F.sum("slots").over(Window.orderBy("number"))
    shift = POINT_BITS - CELL_BITS
    spans = sources.select(
        "number", "slots",
        F.floor((so_far - F.col("slots")) * scale).alias("low"), F.floor(so_far * scale).alias("high"),
    ).where("low < high")
    spans = spans.withColumn("part", F.explode(F.sequence(F.shiftright("low", shift), F.shiftright(F.col("high") - 1, shift))))
    mask = (1 << POINT_BITS) - 1
    points = spark.range(total).select(
        F.col("id").alias("slot"), (F.col("id").bitwiseAND(mask) * GOLDEN).bitwiseAND(mask).alias("point")
    ).withColumn("part", F.shiftright("point", shift))
    filled = points.join(spans, "part").where("point >= low AND point < high").select(
        "number", "slots", "slot", F.floor(F.col("slot") / SLOTS_PER_CELL).alias("cell")
    )
    ranked = _positions(filled, "number", ["slot"], F.lit(1)).where("position < slots").select(
        "number", F.col("position").alias("rank"), "slot"
    )
    # The points give a source its slots but for a few; the mix ends with those.
    given = filled.groupBy("number").agg(F.count(F.lit(1)).alias("given"))
    rest = sources.join(given, "number", "left").withColumn("given", F.coalesce("given", F.lit(0)))
    rest = rest.where("given < slots").select("number", "given", F.explode(F.sequence("given", F.col("slots") - 1)).alias("rank"))
    return ranked.union(rest.select("number", "rank", F.col("rank") - F.col("given") + total))


def mix_sources(
    documents: DataFrame, weights=cyclic_weights, max_passes: int = MAX_PASSES, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Per document ``size``, ``source_size``, its source's ``target``, the
    words the mix has ``taken`` of it and the ``places`` in the mix, counted in
    words, where it takes the document's first word.

    ``documents`` has ``doc_id``, ``text`` and ``source``; ``weights`` gives
    the positive ``weight`` of every ``source`` of a one-column table.
    """
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", "text")
    return _mixed(rows, weights, max_passes, block_words).drop("row")


def _mixed(
    documents: DataFrame, weights=cyclic_weights, max_passes: int = MAX_PASSES, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """The mix of documents with a ``row`` number, which it returns as well."""
    spark = documents.sparkSession
    folder = work_dir(spark, "mixing")
    documents.select(
        "row",
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")

    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = weights(sources.select("source"))
    sources = sources.join(weighted, sources["source"].eqNullSafe(weighted["source"])).select(
        sources["source"], "source_size", F.col("weight").cast("double").alias("weight"),
        (F.row_number().over(Window.orderBy(sources["source"].asc_nulls_last())) - 1).alias("number"),
    )
    sources.write.parquet(f"{folder}/sources")
    block = F.lit(block_words)
    words = F.round("target").cast("long")
    rest = F.when(F.col("source_size") > 0, words % F.col("source_size")).otherwise(0)
    source_targets(spark.read.parquet(f"{folder}/sources"), max_passes).select(
        "number", "source", "source_size", "target",
        F.ceil(F.col("source_size") / block).alias("blocks"),
        F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0).alias("passes"),
        F.ceil(rest / block).alias("rest_blocks"),
        (rest - (F.ceil(rest / block) - 1) * block).alias("last_words"),
    ).withColumn("slots", F.col("passes") * F.col("blocks") + F.col("rest_blocks")).write.parquet(f"{folder}/targets")
    targets = spark.read.parquet(f"{folder}/targets")

    last = (F.col("rank") == F.col("slots") - 1) & (F.col("rest_blocks") > 0)
    slots = _schedule(targets.select("number", "slots")).join(targets, "number").select(
        "number", "slot", (F.col("rank") % F.col("blocks")).alias("block"),
        F.when(last, F.col("last_words")).otherwise(block).alias("words"),
    )

    shuffled = sizes.where("size > 0").join(
        targets.select("number", F.col("source").alias("_source")), F.col("source").eqNullSafe(F.col("_source"))
    ).select("row", "number", "size", F.xxhash64("doc_id", "size").alias("place"), "doc_id")
    shuffled = shuffled.withColumn("cell", F.shiftrightunsigned("place", 64 - CELL_BITS))
    placed = _positions(shuffled, "number", ["place", "doc_id", "size"], F.col("size"))
    end = F.col("position") + F.col("size")
    pieces = placed.select(
        "row", "number", "position", "size",
        F.explode(F.sequence(F.floor(F.col("position") / block), F.floor((end - 1) / block))).alias("block"),
    ).select(
        "row", "number", "block",
        F.greatest(F.lit(0), F.col("position") - F.col("block") * block).alias("low"),
        F.least(block, end - F.col("block") * block).alias("high"),
        (F.col("position") >= F.col("block") * block).alias("begins"),
    )
    taken = pieces.join(slots, ["number", "block"]).groupBy("row").agg(
        F.sum(F.greatest(F.lit(0), F.least("high", "words") - F.col("low"))).alias("taken"),
        F.sort_array(F.collect_list(
            F.when(F.col("begins") & (F.col("low") < F.col("words")), F.col("slot") * block + F.col("low"))
        )).alias("places"),
    )
    own = targets.select(F.col("source").alias("_source"), "source_size", "target")
    return (
        sizes.join(taken, "row", "left").join(own, F.col("source").eqNullSafe(F.col("_source")))
        .select(
            "row", "doc_id", "size", "source_size", "target",
            F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
            F.coalesce("places", F.array().cast("array<bigint>")).alias("places"),
        )
    )


def mixed_documents(documents: DataFrame) -> DataFrame:
    """Whole documents as often as the mix begins them, stored in its order."""
    rows = numbered_rows(documents)
    places = _mixed(rows.select("row", "document.doc_id", "document.source", "document.text")).select(
        "row", F.explode("places").alias("place")
    )
    mixed = rows.join(places, "row").select("place", "document")
    return mixed.repartitionByRange("place").sortWithinPartitions("place").select("document.*")
