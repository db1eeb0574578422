"""Distributed order statistics must equal Spark's single-partition window results."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators import ordering
from tessera.operators.ordering import exact_quantiles, with_ntile, with_rank, with_running_sum


@pytest.fixture(scope="module")
def values(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice([None, 1.0, 2.0, 2.0, 3.5, 8.0, 8.0, 8.0, 13.0]), rng.choice(["a", "b", "c"]))
            for i in range(1, 801)]
    return spark.createDataFrame(rows, "id long, v double, g string").repartition(5)


def _same(a, b):
    return sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


# As many ranges as the session shuffles into, one, and more than there are distinct values.
PARTS = [None, 1, 13]


@pytest.mark.parametrize("parts", PARTS)
def test_ntile_matches_window(values, parts):
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = with_ntile(values, order, 5, "t", parts=parts).select("id", "t")
    want = values.select("id", F.ntile(5).over(Window.orderBy(*order)).alias("t"))
    assert _same(got, want)


@pytest.mark.parametrize("parts", PARTS)
def test_rank_matches_window_with_ties_and_nulls(values, parts):
    got = with_rank(values, "v", "r", descending=True, parts=parts).select("id", "r")
    want = values.select("id", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last())).cast("int").alias("r"))
    assert _same(got, want)


@pytest.mark.parametrize("parts", PARTS)
def test_running_sum_matches_window(values, parts):
    order = [F.col("id").asc()]
    got = with_running_sum(values, order, F.coalesce("v", F.lit(0.0)), "s", parts=parts).select("id", "s")
    want = values.select("id", F.sum(F.coalesce("v", F.lit(0.0))).over(
        Window.orderBy("id").rowsBetween(Window.unboundedPreceding, 0)).alias("s"))
    assert _same(got, want)


@pytest.mark.parametrize("parts", PARTS)
def test_quantiles_match_numpy(values, parts):
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = exact_quantiles(values, "v", probs, [f"q{i}" for i in range(len(probs))], parts=parts).first()
    vals = np.array([r["v"] for r in values.collect() if r["v"] is not None])
    assert list(got) == pytest.approx(list(np.quantile(vals, probs)))


@pytest.mark.parametrize("parts", PARTS)
def test_grouped_quantiles_match_numpy(values, parts):
    got = {r["g"]: r["q"] for r in exact_quantiles(values, "v", [0.3], ["q"], by=["g"], parts=parts).collect()}
    for g, q in got.items():
        vals = np.array([r["v"] for r in values.collect() if r["v"] is not None and r["g"] == g])
        assert q == pytest.approx(np.quantile(vals, 0.3))


def test_quantiles_order_only_the_values_near_them(spark, monkeypatch):
    """Exact on many distinct values, of which few reach the ordering."""
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.lognormal(3, 2, 30_000), np.full(15_000, 7.25)])
    table = spark.createDataFrame([(float(v),) for v in vals], "v double").repartition(6)
    ordered = []

    def counting(df, *args, **kwargs):
        ordered.append(df.count())
        return with_running_sum(df, *args, **kwargs)
    monkeypatch.setattr(ordering, "with_running_sum", counting)
    probs = [0.0, 0.001, 0.25, 0.5, 0.9, 0.9999, 1.0]
    got = exact_quantiles(table, "v", probs, [f"q{i}" for i in range(len(probs))], accuracy=1000).first()
    assert list(got) == pytest.approx(list(np.quantile(vals, probs)), rel=1e-12)
    assert ordered[0] < 2_000


def test_quantiles_of_nothing_are_null(spark):
    nothing = spark.createDataFrame([(None,), (None,)], "v double")
    assert exact_quantiles(nothing, "v", [0.5], ["q"]).first()["q"] is None
