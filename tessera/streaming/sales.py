"""Streaming sales summary: monthly figures per category, refreshed by every load of purchases.

A load may repeat transactions of itself or of any earlier load. The stream remembers the
transactions it has counted and keeps the running figures of every (month, category), so a
load costs what its own rows cost, and the history is never read again. Each load writes
only the groups it changed; the current table takes the latest version of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import SCHEMAS
from tessera.streaming.sinks import arriving, latest_per_key, run_available, write_batch

SUMMARY = "month date, category string, lines bigint, returned_lines bigint, revenue decimal(24,2)"


def monthly_sales(purchases_stream: DataFrame, products: DataFrame) -> DataFrame:
    """Streaming (month, category, lines, returned_lines, revenue), each transaction once.
    Purchases of unknown products form a null category."""
    once = purchases_stream.select("transaction_id", "product_id", "order_date", "return_flag", "net_amount").dropDuplicates(["transaction_id"])
    known = once.join(products.select("product_id", "category").distinct(), "product_id", "left")
    returned = F.col("return_flag") == 1
    return known.groupBy(F.trunc("order_date", "month").alias("month"), "category").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(returned).alias("returned_lines"),
        F.coalesce(F.sum(F.when(F.col("return_flag") == 0, F.col("net_amount"))), F.lit(0)).cast("decimal(24,2)").alias("revenue"))


def refresh_sales(spark: SparkSession, source: str, products: DataFrame, checkpoint: str, output: str,
                  files_per_load: int | None = None) -> DataFrame:
    """Count the purchase files that are new in the folder ``source`` into the summary at
    ``output`` and return the current summary."""
    stream = arriving(spark, SCHEMAS["purchases"], source, files_per_batch=files_per_load)
    run_available(monthly_sales(stream, products), checkpoint, lambda df, batch_id: write_batch(df, output, batch_id))
    return latest_per_key(spark, output, ["month", "category"], SUMMARY)
