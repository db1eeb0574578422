"""Streaming candidate jobs: a registry of first-seen candidate ids and a live top-k.

Feed lines arrive in line order. Both jobs keep one small state row per candidate id: the
registry its first line number and repeat count, the leaderboard its first line number and
score. A batch therefore costs what its own lines cost, however long the history. The
leaderboard is written under each batch's number, so a replayed batch rewrites the same
partition and a restart continues from the last committed one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import ranking
from tessera.sources.tables import SCHEMAS
from tessera.streaming.sinks import arriving, last_batch_before, latest_per_key, run_available, write_batch

REGISTRY = "candidate_id string, first_line_no bigint, repeats bigint"
BOARD = "candidate_id string, line_no bigint, score double"


def registry_updates(feed_stream: DataFrame) -> DataFrame:
    """Streaming (candidate_id, first_line_no, repeats) over valid lines."""
    # Other lines form a group without an id. They are dropped after the aggregate: a filter
    # before it would be merged with the parsing and repeat that.
    valid = F.col("outcome") == "valid"
    return ranking.classify_lines(feed_stream).groupBy("candidate_id").agg(
        F.min(F.when(valid, F.col("line_no"))).alias("first_line_no"), (F.count_if(valid) - 1).alias("repeats")).where("repeats >= 0")


def run_registry(spark: SparkSession, source: str, checkpoint: str, output: str,
                 files: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Stream the feed files now under ``source`` into the registry at ``output``."""
    run_available(registry_updates(arriving(spark, SCHEMAS["candidate_feed"], source, files, files_per_batch)), checkpoint,
                  lambda df, batch_id: write_batch(df, output, batch_id))
    return latest_per_key(spark, output, ["candidate_id"], REGISTRY)


def _merge_batch(changed: DataFrame, batch_id: int, output: str, k: int) -> None:
    """Write the top k of the previous board and the candidates that this batch touched."""
    before = last_batch_before(changed.sparkSession, output, batch_id, BOARD)
    pool = before.unionByName(changed.where("valid > 0").select("candidate_id", "first.*")).dropDuplicates(["candidate_id"])
    top = pool.orderBy(*ranking.best_first("score")).limit(k)
    write_batch(top, output, batch_id)


def run_leaderboard(spark: SparkSession, source: str, checkpoint: str, output: str, k: int = 100,
                    files: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Keep the top k current over the feed files now under ``source``; return the ranked,
    explained leaderboard."""
    run_available(ranking.first_scores(arriving(spark, SCHEMAS["candidate_feed"], source, files, files_per_batch)), checkpoint,
                  lambda df, batch_id: _merge_batch(df, batch_id, output, k))
    top = last_batch_before(spark, output, 1 << 62, BOARD)
    feed = spark.read.schema(SCHEMAS["candidate_feed"]).option("pathGlobFilter", files).parquet(source)
    return ranking.explained_leaderboard(feed, top, k)
