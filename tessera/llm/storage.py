"""Intermediate tables in the cluster's shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tessera.session import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """``df``, computed once, written as Parquet to the shared folder and read from there.

    Later steps prune its columns and read it again after a lost executor. Beside a
    checkpoint it takes a fraction of the space; the files stay until the folder is cleared.
    """
    folder = f"{shared_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
