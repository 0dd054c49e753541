"""Mixing sources to target weights by repeating and thinning documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import put_back, set_aside

WORD = r"[^\x20\x09-\x0D]+"


def cycle_weights(source_rank: Column, weights: tuple[float, ...] = (3.0, 1.0, 2.0)) -> Column:
    """Weights dealt to sources by their rank from 1, over and over."""
    return F.element_at(F.array(*map(F.lit, weights)), (F.pmod(source_rank - 1, F.lit(len(weights))) + 1).cast("int"))


def source_targets(
    sizes: DataFrame, share: float = 1.5, max_repeat: float = 2.0, weights: tuple[float, ...] = (3.0, 1.0, 2.0)
) -> DataFrame:
    """How many words each source should give to the mix.

    ``sizes`` has one row per ``source`` with its ``source_size``. Together the
    targets are ``share`` times all words, dealt by weight; sources take their
    weights in code point order, null last. A target stops at ``max_repeat``
    times its source's size and the excess goes to the others by weight, until
    none is above. If all stop there, the mix is smaller.

    Resharing settles at one level of words per unit of weight for every source
    below its limit. Sorted by the level at which they stop, the sources that
    stop are a prefix, so running sums find the level. One row per source takes
    part, never a document.
    """
    everything = Window.partitionBy(F.lit(0))
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    by_stop = everything.orderBy("stop", F.col("source").asc_nulls_last())
    before = by_stop.rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        sizes.withColumn("weight", cycle_weights(F.row_number().over(order), weights))
        .withColumn("most", max_repeat * F.col("source_size"))
        .withColumn("stop", F.col("most") / F.col("weight"))
        .withColumn("total", share * F.sum("source_size").over(everything))
        .withColumn("stopped", F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        .withColumn("open_weight", F.sum("weight").over(by_stop.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.col("total") - F.col("stopped")) / F.col("open_weight"))
        .withColumn("settled", F.max(F.when(F.col("level") < F.col("stop"), F.col("level"))).over(everything))
    )
    target = F.least("most", F.coalesce(F.col("settled") * F.col("weight"), F.col("most")))
    return ranked.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, seed: int = 17, share: float = 1.5, max_repeat: float = 2.0) -> DataFrame:
    """Decide how often the mix takes each document.

    ``docs`` has ``doc_id``, ``text`` and ``source``. Returns its rows and
    columns with these added, replacing columns of those names: ``size`` (words
    of the text, 0 for null), ``source_size`` and ``target`` of its source, and
    ``copies``. A source's rate is its target over its size; every document is
    taken floor(rate) times, and once more if a draw from its hash falls below
    the fraction. So the words taken come near the target on average, and the
    same rows always give the same mix. Repeated rows draw alike. A source
    without words has target 0 and gives no copies.

    Sizes combine before their shuffle, so a source with most rows is no
    hotter than any other. The table of sources joins back by Spark's choice.
    """
    sized = set_aside(docs, "doc_id", "text", "source").withColumn(
        "size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, share, max_repeat).withColumnRenamed("source", "mixed_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # Drawn before the join, so that a text no one asks for isn't carried through it.
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", F.xxhash64("text")), 11) / float(1 << 53)
    copies = F.floor(rate) + (F.col("mixing_draw") < rate - F.floor(rate)).cast("long")
    mixed = (
        sized.withColumn("mixing_draw", draw)
        .join(targets, F.col("source").eqNullSafe(F.col("mixed_source")), "left")
        .withColumn("copies", copies)
    )
    return put_back(mixed, docs.columns, ("doc_id", "text", "source"), ("size", "source_size", "target", "copies"))


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """Each row of ``mixed`` as often as ``copies`` says."""
    copies = F.sequence(F.lit(1), F.col("copies").cast("int"))
    return mixed.where("copies > 0").withColumn("copies", F.explode(copies)).drop("copies")
