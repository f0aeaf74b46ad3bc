"""Mixing sources to target weights by systematic sampling.

Each source has a target number of words and every document of it the same expected number of copies, target
over size.  Along the source's documents these expectations are summed up from a random offset, and a
document is taken once for every whole number that the sum passes in it.  Documents are lined up by size, so
that every size is taken in proportion and a source's words come out near the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.ordered_scan import ordered_scan

#: Weights of the sources in code-point order, repeating; null comes last.
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3


def word_count(text: str | Column) -> Column:
    """Number of words, split at spaces and the control characters 9 to 13; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Target of each source from ``source`` and ``size`` of all documents.

    Together the targets are as large as all sources.  A source's share follows its weight but stops at
    ``most`` times its size, and what it leaves goes to the others by weight.  With sources ordered by the
    weight at which they stop, this level is where the first source stays below its limit.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit", "place")
    stopped, everything = by_limit.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    # One row per source from here on.
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "place", F.row_number().over(in_order) - 1).withColumn(
        "weight", F.array(*[F.lit(w) for w in weights])[F.col("place") % len(weights)]).withColumn(
        "limit", most * F.col("source_size") / F.col("weight"))
    left = F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(stopped), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(stopped), F.lit(0))
    levels = sources.withColumn("level", left / open_weight)
    fits = F.when(F.col("level") <= F.col("limit"), F.struct("limit", "place", "level"))
    return levels.withColumn("shared", F.min(fits).over(everything)["level"]).select(
        "source", "place", "source_size",
        F.least(most * F.col("source_size").cast("double"), F.coalesce("shared", F.lit(0.0)) * F.col("weight")).alias("target"))


def planned_copies(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES,
                   seed: int = 17, order_col: str = "doc_id") -> DataFrame:
    """``order_col``, ``size``, ``source_size``, ``target`` and ``copies`` of every document.

    Documents without words count as size 0 and take part like others.  ``order_col`` holds distinct 64-bit
    integers; the result depends only on the rows and ``seed``.
    """
    sizes = docs.select(F.col(order_col).cast("long").alias(order_col), "source", word_count("text").alias("size")).checkpoint()
    targets = source_targets(sizes, weights, most).withColumnRenamed("source", "of")
    placed = sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("source", "of")
    ranked = ordered_scan(placed, ["size", order_col], F.lit(1).cast("long"), "sum", "rank", keys=["place"],
                          inclusive=False, sample_from=sizes)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("place", F.lit(seed)), F.lit(1024)) / 1024
    passed = F.floor((F.col("rank") + 1) * expected + offset) - F.floor(F.col("rank") * expected + offset)
    return ranked.select(order_col, "size", "source_size", "target", F.least(passed, F.lit(most)).cast("int").alias("copies"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 17) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as it is taken, in the same columns."""
    copies = planned_copies(docs, weights, most, seed).select(F.col("doc_id").alias("_tm_doc"), F.col("copies").alias("_tm_copies")).where(
        "_tm_copies > 0")
    return docs.join(copies, docs["doc_id"] == F.col("_tm_doc")).withColumn(
        "_tm_copy", F.explode(F.sequence(F.lit(1), F.col("_tm_copies")))).select(*[docs[c] for c in docs.columns])
