"""Mix sources to target weights by systematic sampling.

A document's size is its number of words. Sources, in code-point order with the
null source last, have weights that repeat 1, 2, 3, and share the total size by
weight. No target exceeds ``ceiling`` times its source's size; what a source
cannot take is shared among the others by weight.

Within a source every document expects target / size copies. The documents
stand in a fixed order (small to large, so each stretch of sizes is thinned or
repeated evenly); their expected copies are summed along it, one random offset
per source is added, and a document is emitted once for every whole number that
its stretch of the sum crosses. Copies therefore differ from the expected
number by less than one and never exceed ``ceiling``.

The running sum is made in two steps: over cells of a source (a size band and a
hash slot, about 100,000 documents at most), and inside each cell. So no source,
however large, is ordered in one task.

Odd rows: a null text has size 0; sources without words have target 0 and no
copies; an empty table gives an empty result; rows that repeat an id are
separate documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.sources import documents, keep

WORD = r"[^\x20\x09-\x0D]+"
CELL_ROWS = 100_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...], ceiling: float) -> DataFrame:
    """Target size per source of ``sizes`` (source, source_size), one row per source.

    With the sources ordered by ceiling over weight, the share per unit of
    weight is (what is left) / (weight that is left) before each source; the
    largest of these is the level at which no source is above its ceiling.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    used, gone = (F.coalesce(F.sum(c).over(before), F.lit(0.0)) for c in ("most", "weight"))
    level = (F.sum("source_size").over(everything) - used) / (F.sum("weight").over(everything) - gone)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * F.lit(float(ceiling)))
        .withColumn("level", level)
        .withColumn("target", F.least("most", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), ceiling: float = 3.0, seed: int = 17,
                carry: tuple[str, ...] = (), doc_id: str = "doc_id", text: str = "text",
                source: str = "source") -> DataFrame:
    """One row per document: doc_id, size, source_size, target, copies, taken.

    ``carry`` names columns of ``docs`` to return in a struct column ``document``.
    """
    sized = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        *([F.struct(*carry).alias("document")] if carry else []),
    )
    if not carry:
        sized = keep(sized)
    sized = sized.withColumn("band", F.floor(F.log2(F.col("size") + 1.0) * 2).cast("int"))
    bands = sized.groupBy("source", "band").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("words"))
    rows, words = keep(bands), F.sum("words").alias("source_size")
    slots = {}
    for r in rows.groupBy("band").agg(F.max("n").alias("n")).collect():  # a few dozen bands
        slots[r["band"]] = -(-r["n"] // CELL_ROWS)
    most = max(slots.values(), default=1)
    slot = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(most)).cast("int")
    sized = sized.withColumn("slot", slot)
    in_cell = Window.partitionBy("source", "band", "slot").orderBy(
        "size", F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id")
    placed = sized.withColumn("place", F.row_number().over(in_cell))
    if most > 1:
        cells = sized.groupBy("source", "band", "slot").agg(F.count(F.lit(1)).alias("n"))
    else:
        cells = rows.select("source", "band", F.lit(0).alias("slot"), "n")
    before = Window.partitionBy("source").orderBy("band", "slot").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    plan = source_targets(rows.groupBy("source").agg(words), weights, ceiling)
    offset = F.pmod(F.xxhash64(F.lit(seed + 2), "source"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    plan = plan.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    plan = plan.withColumn("offset", offset)
    cells = cells.alias("c").join(plan.alias("p"), F.col("c.source").eqNullSafe(F.col("p.source"))).select(
        "c.source", "band", "slot", "before", "source_size", "target", "rate", "offset")
    reached = F.col("before") + F.col("place")
    copies = F.floor(reached * F.col("rate") + F.col("offset")) - F.floor((reached - 1) * F.col("rate") + F.col("offset"))
    return (
        placed.alias("d")
        .join(cells.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")) & (F.col("d.band") == F.col("c.band"))
              & (F.col("d.slot") == F.col("c.slot")))
        .select("doc_id", "size", "source_size", "target", copies.cast("long").alias("copies"),
                (copies * F.col("size")).cast("long").alias("taken"), *(["document"] if carry else []))
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents: how many words of each it takes."""
    return mix_sources(documents(spark, data_dir))
