"""Connected components of a link table, by alternating star contractions.

Every node is re-linked to the smallest node it can see, first among its larger neighbours
and then among its smaller ones. The longest path shrinks by a constant factor each time,
so the number of passes grows with the logarithm of the path length. A hub with very many
links is a hot join key, which adaptive execution splits; its minimum is combined on the
map side. Links never leave the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import checkpointed


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(low.select("a", F.col("m").alias("b"))).where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node except the roots themselves; ``root`` is the
    smallest node reachable. ``links`` has two bigint columns, in any order and direction;
    nulls and self-links are ignored, and an empty table gives an empty result."""
    a, b = links.columns
    now = checkpointed(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct())
    before = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        now = checkpointed(_small_star(_large_star(now)))
