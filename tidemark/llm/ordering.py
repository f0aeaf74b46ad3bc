"""Documents in ascending id order, cut into blocks that tasks work through one row after another."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import shuffle_partitions

BLOCK = "_tm_id_block"


def with_id_blocks(docs: DataFrame, id_col: str) -> tuple[DataFrame, int]:
    """Add ``BLOCK`` (0, 1, ...: consecutive id ranges with similar row counts); also return how many there are.

    Boundaries are approximate quantiles from one pass over the id column; only they reach the driver.
    """
    n = shuffle_partitions(docs.sparkSession)
    cuts = docs.select(F.col(id_col).cast("double").alias("id")).approxQuantile(
        "id", [i / n for i in range(1, n)], 1 / (10 * n)) if n > 1 else []
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    keyed = docs.withColumn("_tm_id", F.col(id_col).cast("double"))
    if len(splits) == 2:
        return keyed.withColumn(BLOCK, F.lit(0)).drop("_tm_id"), 1
    cut = Bucketizer(splits=splits, inputCol="_tm_id", outputCol="_tm_block").transform(keyed)
    return cut.withColumn(BLOCK, F.col("_tm_block").cast("int")).drop("_tm_id", "_tm_block"), len(splits) - 1


def in_id_order(blocked: DataFrame, blocks: int, *order: str) -> DataFrame:
    """Give each block a partition of its own, in block order, sorted by ``order``."""
    return blocked.repartitionById(blocks, F.col(BLOCK)).sortWithinPartitions(*order)
