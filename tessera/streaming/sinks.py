"""Running streams over landing folders, and idempotent micro-batch sinks.

Streams keep their state in RocksDB: on the executors' disks, with changes saved to the
checkpoint, so it may be far larger than memory and survives a lost executor. Every batch
opens and saves every part of the state, whatever it changes, so batches are cut by their
size, not by the number of files, and the state has a few parts for each core.

A micro-batch may be replayed after a failure. Each batch writes its rows into its own
``batch_id=N`` partition with dynamic partition overwrite, so a replay rewrites exactly
that partition and never doubles anything; readers take the latest version of each key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PARTITIONS = "spark.sql.shuffle.partitions"
STATE_PARTS_PER_CORE = 2
BATCH_BYTES = 512 << 20      # a batch takes files up to this size, and one at least
ROWS_PER_FILE = 500_000      # a landed file is sorted in one task


def land(rows: DataFrame, folder: str, order: str, files: int) -> int:
    """Add ``rows`` to the landing folder as files that are each a range of ``order``: about
    ``files``, or more if there are many rows. Returns the number aimed at."""
    files = max(files, -(-rows.count() // ROWS_PER_FILE))
    rows.repartitionByRange(files, order).sortWithinPartitions(order).write.mode("append").parquet(folder)
    return files


def arriving(spark: SparkSession, schema: StructType, source: str, files: str = "*.parquet",
             files_per_batch: int | None = None) -> DataFrame:
    """The Parquet files matching ``files`` in the folder ``source`` as a stream, in batches
    of BATCH_BYTES or of a fixed number of files."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", files)
    if files_per_batch is None:
        return reader.option("maxBytesPerTrigger", BATCH_BYTES).parquet(source)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(source)


def run_available(updates: DataFrame, checkpoint: str, write: Callable[[DataFrame, int], None]) -> None:
    """Process what the source of the streaming ``updates`` now holds, handing each batch and
    its number to ``write``, and stop. The same checkpoint goes on where the last run stopped."""
    spark = updates.sparkSession
    before = {name: spark.conf.get(name) for name in (STATE_PROVIDER, PARTITIONS)}
    # A checkpoint keeps the number of parts that its first run chose.
    parts = min(int(before[PARTITIONS]), STATE_PARTS_PER_CORE * spark.sparkContext.defaultParallelism)
    spark.conf.set(STATE_PROVIDER, ROCKS_DB)
    spark.conf.set(PARTITIONS, parts)
    try:
        query = (updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                 .foreachBatch(write).trigger(availableNow=True).start())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    query.awaitTermination()


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id`` (replacing a replayed one)."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def latest_per_key(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """Current table from an update log with this schema: for each key, its row from the latest batch."""
    log = _log(spark, path, schema)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return log.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch_id")


def _log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(path)


def last_batch_before(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """Rows of the latest batch earlier than ``batch_id`` (none, before the first)."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    log = _log(spark, path, schema).where(F.col("batch_id") < batch_id)
    last = log.agg(F.max("batch_id").alias("b"))
    return log.join(F.broadcast(last), log["batch_id"] == last["b"], "left_semi").drop("batch_id")
