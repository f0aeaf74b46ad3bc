"""Shards of nearly equal size from a k-d tree over document metadata.

The tree is split level by level.  Each node is cut along its widest dimension at the weighted median, or at
the share that its shards on either side need.  The medians come from distributed histograms: one over the
dimension, then one over a hash of the text inside the bin that holds the median, so documents with equal
values can be told apart while equal texts never are.  Only histograms reach the driver, at most ``BINS``
rows for each shard.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordered_scan import ordered_scan

BINS = 2048


@dataclass(frozen=True)
class Cut:
    """Rows of ``node`` go to ``right`` if their bin is higher, or equal and their tie value is at least ``tie``."""

    node: int
    right: int
    dimension: int
    low: float
    step: float
    bin: int
    tie: float


def _bin(value: Column, low: float, step: float) -> Column:
    return F.least(F.floor((value - F.lit(low)) / F.lit(step)), F.lit(BINS - 1)).cast("long")


def _nearest(weights: dict[int, float], wanted: float) -> tuple[int, float]:
    """The bin in which the running weight passes ``wanted``, and the weight before it."""
    before = 0.0
    for place in sorted(weights):
        if before + weights[place] >= wanted:
            return place, before
        before += weights[place]
    return max(weights), before - weights[max(weights)]


def split_tree(rows: DataFrame, shards: int, dimensions: int) -> list[list[Cut]]:
    """The cuts of each level for ``rows`` with ``d0``, ``d1``, ... (numbers), ``tie`` in [0, 1) and ``size``."""
    leaves, levels = {0: shards}, []
    placed = rows.withColumn("node", F.lit(0))
    spans = None
    while open_nodes := [node for node, count in leaves.items() if count > 1]:
        ranges = placed.where(F.col("node").isin(open_nodes)).groupBy("node").agg(
            F.sum("size").alias("size"), *[f(f"d{d}").alias(f"{name}{d}") for d in range(dimensions)
                                           for name, f in (("low", F.min), ("high", F.max))]).collect()
        if not ranges:
            break
        if spans is None:
            spans = [max(ranges[0][f"high{d}"] - ranges[0][f"low{d}"], 1e-9) for d in range(dimensions)]
        plans = {}
        for r in ranges:
            widths = [(r[f"high{d}"] - r[f"low{d}"]) / spans[d] for d in range(dimensions)]
            d = int(np.argmax(widths))
            plans[r["node"]] = (d, r[f"low{d}"], max((r[f"high{d}"] - r[f"low{d}"]) / BINS, 1e-12), r["size"])
        place = F.lit(None).cast("long")
        for node, (d, low, step, _) in plans.items():
            place = F.when(F.col("node") == node, _bin(F.col(f"d{d}"), low, step)).otherwise(place)
        binned = placed.withColumn("bin", place).where("bin is not null")
        by_bin = _histogram(binned)
        wanted = {node: plan[3] * (leaves[node] // 2) / leaves[node] for node, plan in plans.items()}
        middle = {node: _nearest(by_bin[node], wanted[node]) for node in plans}
        inside = F.lit(False)
        for node, (at, _) in middle.items():
            inside = inside | ((F.col("node") == node) & (F.col("bin") == at))
        by_tie = _histogram(binned.where(inside).withColumn("bin", F.floor(F.col("tie") * BINS)))
        cuts = []
        for node, (d, low, step, size) in plans.items():
            at, before = middle[node]
            tie, left = _nearest(by_tie[node], wanted[node] - before)
            left += before
            if abs(left + by_tie[node][tie] - wanted[node]) < abs(left - wanted[node]):
                left, tie = left + by_tie[node][tie], tie + 1
            right = max(leaves) + 1
            # A large group of equal texts can leave one side heavier: it then gets more of the shards.
            share = min(leaves[node] - 1, max(1, round(leaves[node] * left / size))) if size else leaves[node] // 2
            leaves[right] = leaves[node] - share
            leaves[node] = share
            cuts.append(Cut(node, right, d, low, step, at, tie / BINS))
        levels.append(cuts)
        placed = rows.withColumn("node", shard_of(levels)).checkpoint()
        for node in set(open_nodes) - set(plans):
            leaves[node] = 1
    return levels


def _histogram(binned: DataFrame) -> dict[int, dict[int, float]]:
    out: dict[int, dict[int, float]] = {}
    for node, place, size in binned.groupBy("node", "bin").agg(F.sum("size")).collect():
        out.setdefault(node, {})[place] = size
    return out


def shard_of(levels: list[list[Cut]], node: int = 0, depth: int = 0) -> Column:
    """The leaf a row falls into, as one expression that tests each cut on its way once."""
    for level in range(depth, len(levels)):
        for cut in levels[level]:
            if cut.node == node:
                place = _bin(F.col(f"d{cut.dimension}"), cut.low, cut.step)
                beyond = (place > cut.bin) | ((place == cut.bin) & (F.col("tie") >= cut.tie))
                return F.when(beyond, shard_of(levels, cut.right, level + 1)).otherwise(
                    shard_of(levels, node, level + 1))
    return F.lit(node)


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Put every document into one of ``shards`` shards with nearly equal bytes; equal texts stay together.

    Size is the text's UTF-8 bytes plus 8 (a null text has none).  The tree's dimensions are the logarithm of
    the size and the share of multi-byte characters, which mostly follows the language; both depend on the
    text alone.  Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``, the place in the shard by
    ascending id.  Shards differ by little more than the largest group of equal texts.
    """
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + 8
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.log2(size.cast("double")).alias("d0"),
        ((F.octet_length(text) - F.char_length(text)) / size).cast("double").alias("d1"),
        (F.shiftrightunsigned(F.xxhash64(text), 11) / F.lit(float(2**53))).alias("tie")).checkpoint()
    kept = rows.select("doc_id", "size", "text_crc32", shard_of(split_tree(rows, shards, 2)).alias("shard"))
    return ordered_scan(kept, ["doc_id"], F.lit(1).cast("long"), "sum", "slot", keys=["shard"], inclusive=False)
