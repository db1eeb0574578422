"""Global order statistics without a single-partition window.

A window with an ORDER BY but no PARTITION BY moves every row into one task. At scale that
task is the whole job, so global positions, running sums, tiles, ranks and exact quantiles
are built here from three parallel steps instead:

1. range-partition the rows on the ordering (equal keys land in the same range),
2. compute the running value inside each range with a window partitioned by the range,
3. add the total of all earlier ranges, taken from a table with one row per range. That
   table is bounded by the partition count, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART = "_range_part"
# Rows that one range holds on average at most; more rows make more ranges.
ROWS_PER_RANGE = 2_000_000


def _ranges(df: DataFrame, order: list[Column], parts: int | None) -> DataFrame:
    """Range-partition on ``order``, tag each row with its range, and materialise the result.

    The rows are materialised first, so that sampling for the range bounds and sizing the
    ranges read the stored rows instead of computing them again. The tagged rows are read
    twice (running values within a range, and per-range totals), and both readers must see
    the same ranges; bounds sampled anew might differ, so they are stored as well.
    """
    stored = checkpointed(df)
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = parts or max(least, -(-stored.count() // ROWS_PER_RANGE))
    return checkpointed(stored.repartitionByRange(n, *order).withColumn(_PART, F.spark_partition_id()))


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint in the folder named by
    ``spark.checkpoint.dir`` (cutting its lineage)."""
    from tessera.session import use_shared_checkpoints
    use_shared_checkpoints(df.sparkSession)
    return df.checkpoint(eager=True)


def with_running_sum(df: DataFrame, order: list[Column], value: Column, out: str,
                     parts: int | None = None) -> DataFrame:
    """Add ``out`` = sum of ``value`` over all rows up to and including this one in ``order``.

    ``order`` must be a total order (add a unique tie-break) so the result is deterministic.
    """
    ranged = _ranges(df.withColumn("_rs_value", value), order, parts)
    local_w = Window.partitionBy(_PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_rs_local", F.sum("_rs_value").over(local_w))
    totals = ranged.groupBy(_PART).agg(F.sum("_rs_value").alias("_rs_part_total"))
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _PART, F.coalesce(F.sum("_rs_part_total").over(earlier), F.lit(0)).alias("_rs_offset"))
    return (local.join(F.broadcast(offsets), _PART)
            .withColumn(out, F.col("_rs_offset") + F.col("_rs_local"))
            .drop("_rs_value", "_rs_local", "_rs_offset", _PART))


def with_position(df: DataFrame, order: list[Column], out: str = "_pos",
                  parts: int | None = None) -> DataFrame:
    """1-based position of each row in a total ``order`` (a distributed ROW_NUMBER)."""
    return with_running_sum(df, order, F.lit(1).cast("bigint"), out, parts)


def ntile_of(position: str | Column, n: str | Column, q: int) -> Column:
    """NTILE(q) from a 1-based position and the row count: the first ``n mod q`` tiles get
    one row more than the others."""
    pos = F.col(position) if isinstance(position, str) else position
    cnt = F.col(n) if isinstance(n, str) else n
    base = F.floor(cnt / q)
    rem = cnt - base * q
    big = rem * (base + 1)
    return (F.when(pos <= big, F.floor((pos - 1) / (base + 1)) + 1)
            .otherwise(rem + F.floor((pos - big - 1) / F.greatest(base, F.lit(1))) + 1)).cast("int")


def with_ntile(df: DataFrame, order: list[Column], q: int, out: str,
               parts: int | None = None) -> DataFrame:
    """NTILE(q) over a total ``order`` of all rows."""
    positioned = with_position(df, order, "_nt_pos", parts)
    total = df.agg(F.count(F.lit(1)).alias("_nt_n"))
    return (positioned.crossJoin(F.broadcast(total))
            .withColumn(out, ntile_of("_nt_pos", "_nt_n", q))
            .drop("_nt_pos", "_nt_n"))


def with_rank(df: DataFrame, key: str, out: str, descending: bool = False, nulls_last: bool = True,
              parts: int | None = None) -> DataFrame:
    """Competition RANK of ``key`` over all rows (ties share, then gaps).

    rank = 1 + rows with a key strictly before this one, computed from per-key counts, so a
    hot key is one row after partial aggregation.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rk_n"))
    k = F.col(key)
    if descending:
        order = [k.desc_nulls_last() if nulls_last else k.desc_nulls_first()]
    else:
        order = [k.asc_nulls_last() if nulls_last else k.asc_nulls_first()]
    ranked = with_running_sum(counts, order, F.col("_rk_n"), "_rk_cum", parts)
    ranked = ranked.select(key, (F.col("_rk_cum") - F.col("_rk_n") + 1).cast("int").alias(out))
    return df.join(ranked, df[key].eqNullSafe(ranked[key]), "left").drop(ranked[key])


def exact_quantiles(df: DataFrame, value: str, probs: list[float], names: list[str],
                    by: list[str] | None = None, parts: int | None = None, accuracy: int = 10_000) -> DataFrame:
    """Quantiles by linear interpolation at position p (n - 1) of the ascending non-null
    values (the pandas / numpy default), one row per group of ``by``, as doubles.

    A sketch with a proven rank error of 1 / ``accuracy`` first gives two values that
    enclose each quantile. Only values between them are ordered, a few in ten thousand rows;
    all others are merely counted, beside the nearest value on either side. Equal values
    travel as one row with a count, so a hot value or group shrinks before it is shuffled.
    ``df`` is read twice.
    """
    by = by or []
    known = df.where(F.col(value).isNotNull()).select(*by, F.col(value).alias("_q_v"))
    edges = [min(1.0, max(0.0, p + side * 2 / accuracy)) for p in probs for side in (-1, 1)]
    sketch = known.groupBy(*by).agg(F.count(F.lit(1)).alias("_q_n"), F.percentile_approx("_q_v", edges, accuracy).alias("_q_e"))
    brackets = sketch.select(*by, "_q_n", F.inline(F.array(*[
        F.struct(F.lit(i).alias("_q_i"), F.lit(p).alias("_q_p"), F.get("_q_e", F.lit(2 * i)).alias("_q_from"),
                 F.get("_q_e", F.lit(2 * i + 1)).alias("_q_to")) for i, p in enumerate(probs)])))
    # Without groups the brackets have one row a quantile, so they are broadcast.
    placed = known.join(brackets, by) if by else known.crossJoin(F.broadcast(brackets))
    placed = placed.withColumn("_q_side", F.when(F.col("_q_v") < F.col("_q_from"), -1).when(F.col("_q_v") > F.col("_q_to"), 1).otherwise(0))
    key = [*by, "_q_i"]
    side = F.col("_q_side")
    counted = placed.groupBy(*key, "_q_p", "_q_n", "_q_side", F.when(side == 0, F.col("_q_v")).alias("_q_in")).agg(
        F.count(F.lit(1)).alias("_q_c"), F.when(side < 0, F.max("_q_v")).otherwise(F.min("_q_v")).alias("_q_v"))
    order = [F.col(c).asc_nulls_first() for c in [*key, "_q_side", "_q_v"]]
    spans = with_running_sum(counted, order, F.col("_q_c"), "_q_end", parts)
    starts = spans.groupBy(*key).agg(F.min(F.col("_q_end") - F.col("_q_c")).alias("_q_start"))
    first = F.col("_q_end") - F.col("_q_c") - F.col("_q_start")     # 0-based span of this value
    last = F.col("_q_end") - 1 - F.col("_q_start")
    # Outside the bracket, the value is known only for the position next to it.
    first, last = F.when(side < 0, last).otherwise(first), F.when(side > 0, first).otherwise(last)
    at = F.col("_q_p") * (F.col("_q_n") - 1)

    def value_at(position: Column) -> Column:
        found = F.max(F.when((first <= position) & (position <= last), F.col("_q_v"))).cast("double")
        return F.coalesce(found, F.raise_error(F.lit("a quantile lies outside its bracket")).cast("double"))
    found = spans.join(starts, key).groupBy(*key).agg(
        value_at(F.floor(at)).alias("_q_lo"), value_at(F.ceil(at)).alias("_q_hi"), F.first(at - F.floor(at)).alias("_q_t"))
    # numpy's form: interpolate from the nearer end to keep the rounding error small.
    lo, hi, t = F.col("_q_lo"), F.col("_q_hi"), F.col("_q_t")
    found = found.withColumn("_q", F.when(t >= 0.5, hi - (hi - lo) * (1 - t)).otherwise(lo + (hi - lo) * t))
    return found.groupBy(*by).agg(*[F.max(F.when(F.col("_q_i") == i, F.col("_q"))).alias(name) for i, name in enumerate(names)])
