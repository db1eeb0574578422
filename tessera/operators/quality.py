"""Data-quality operators: declared-constraint checks reported as a violations table, and
null profiles.

A constraint check does not reject rows; it reports each breach as one row
``(table_name, rule, record_id, detail)``. Every rule is a filter, an aggregate keyed by the
checked columns, or an anti join, so all of them run distributed and a key shared by a
third of all rows is reduced by partial aggregation before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VIOLATION_COLUMNS = ["table_name", "rule", "record_id", "detail"]


def _rows(df: DataFrame, table: str, rule: str, record_id: Column, detail: Column) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                     record_id.cast("string").alias("record_id"), detail.cast("string").alias("detail"))


def duplicate_key(df: DataFrame, table: str, key: str, identical_ok: bool = False) -> DataFrame:
    """Ids on more than one row (one row per id). With ``identical_ok`` only ids whose rows
    are not all identical are reported."""
    if identical_ok:
        h = F.xxhash64(*[F.col(c) for c in df.columns])
        g = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.count_distinct(h).alias("variants")) \
            .where(F.col("variants") > 1)
        detail = F.format_string("%d rows in %d versions", F.col("n"), F.col("variants"))
    else:
        g = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        detail = F.format_string("%d rows", F.col("n"))
    return _rows(g, table, "duplicate_key", F.col(key), detail)


def shared_value(df: DataFrame, table: str, rule: str, key: str, value: Column, what: str) -> DataFrame:
    """Rows whose ``value`` is shared with a row of another id (one row per id involved)."""
    d = df.select(key, value.alias("_v")).where(F.col("_v").isNotNull()).distinct()
    shared = d.groupBy("_v").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    ids = d.join(shared, "_v").groupBy(key).agg(F.first("_v").alias("_v"))
    return _rows(ids, table, rule, F.col(key), F.concat(F.lit(f"{what} shared: "), F.col("_v").cast("string")))


def orphans(child: DataFrame, table: str, key: str, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose ``fk`` is missing from the parent (NULL references are not checked)."""
    missing = child.where(F.col(fk).isNotNull()).join(parent.select(F.col(pk).alias(fk)), fk, "left_anti")
    return _rows(missing, table, "orphan", F.col(key), F.concat(F.lit(f"{fk} not found: "), F.col(fk)))


def failing(df: DataFrame, table: str, rule: str, key: str, checks: dict[str, Column]) -> DataFrame:
    """Rows where a check is FALSE (a NULL passes, as in a SQL CHECK); one row per failed check."""
    parts = [_rows(df.where(~F.coalesce(cond, F.lit(True))), table, rule, F.col(key), F.lit(name))
             for name, cond in checks.items()]
    return reduce(DataFrame.unionByName, parts)


def in_set(col: str, allowed: list[str]) -> Column:
    return F.col(col).isin(*allowed)


def combine(parts: list[DataFrame]) -> DataFrame:
    """Union of rule outputs with one row per (table_name, rule, record_id)."""
    u = reduce(DataFrame.unionByName, parts)
    return u.groupBy("table_name", "rule", "record_id").agg(
        F.concat_ws("; ", F.array_sort(F.collect_set("detail"))).alias("detail"))


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, columns and NULL count per column of every table, one aggregate pass per table.
    Empty strings and NaN are values, not NULLs."""
    parts = []
    for name, df in tables.items():
        cols = df.columns
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
        arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
                        for i, c in enumerate(cols)])
        parts.append(agg.select(F.lit(name).alias("table_name"), F.explode(arr).alias("x"), "_rows")
                     .select("table_name", "x.column_name", F.col("_rows").alias("rows"),
                             F.lit(len(cols)).alias("columns"), F.col("x.nulls").alias("nulls"),
                             F.try_divide(F.col("x.nulls") * 100.0, F.col("_rows")).alias("null_pct")))
    return reduce(DataFrame.unionByName, parts)
