"""Streaming sources: folders of files read as unbounded feeds.

A folder that files are added to plays the part of a live feed (Spark's socket
source reads on the driver and cannot replay, so it is not used).  File
sources are replayable, so a restarted query resumes from its checkpoint
without losing or repeating input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

BEHAVIOR_LINES_SCHEMA = StructType([
    StructField("log_offset", LongType()),
    StructField("arrived_at", TimestampType()),
    StructField("line", StringType()),
])

WORD_LINES_SCHEMA = StructType([
    StructField("line_id", LongType()),
    StructField("sent_at", TimestampType()),
    StructField("line", StringType()),
])

AMOUNT_LINES_SCHEMA = StructType([
    StructField("line_id", LongType()),
    StructField("arrived_at", TimestampType()),
    StructField("line", StringType()),
])

ADDRESSES_SCHEMA = StructType([
    StructField("address_id", LongType()),
    StructField("address", StringType()),
    StructField("submitted_at", TimestampType()),
])


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path).isDirectory()


def stream_table(spark: SparkSession, path: str, schema: StructType,
                 max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Rows of the files under ``path`` as a stream; files are taken oldest first.

    ``path`` is normally a folder that files land in.  A single file is read
    through its folder with a file-name filter, so a table stored as one file
    can be replayed as a stream too.  By default a micro-batch takes all files
    that are there: a table's files need not be in time order, and with a limit
    the watermark of one batch could pass rows that a later one still brings.
    Set ``max_files_per_trigger`` only for folders whose files arrive in order.
    """
    reader = spark.readStream.schema(schema).format(fmt).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_directory(spark, path):
        return reader.load(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).load(folder)


def stream_text_lines(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of plain text files under ``path`` as a stream of ``line`` rows."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).withColumnRenamed("value", "line")
