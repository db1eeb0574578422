"""Spark plans against the reference SQL run by DuckDB over the same Parquet tables."""

import math
from decimal import Decimal

import duckdb
import pytest

from tessera import jobs
from tessera.plans.reference_sql import QUERIES
from tessera.sources.tables import SCHEMAS


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    return v


def _close(a, b) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        # Money is rounded to cents in both engines; allow one cent for double rounding.
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=0.0100001)
    return a == b


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    cols, expected = _duck(sf001, QUERIES[name])
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected)
    # Match rows on their non-numeric columns (and whole-number rounding of numbers).
    numeric = {i for r in expected + got for i, v in enumerate(r) if isinstance(v, (float, Decimal))}
    text_idx = [i for i in range(len(cols)) if i not in numeric]
    by_key = {}
    for r in expected:
        by_key.setdefault(tuple(str(r[i]) for i in text_idx), []).append(r)
    for r in got:
        k = tuple(str(r[i]) for i in text_idx)
        assert k in by_key, f"unexpected row {r}"
        candidates = by_key[k]
        match = next((e for e in candidates if all(_close(x, y) for x, y in zip(r, e))), None)
        assert match is not None, f"{r} not in {candidates}"
        candidates.remove(match)


def test_each_slicer_set_adds_up_to_the_total(spark, sf001):
    for name, column in (("brand_measure_cube", "posts"), ("retail_measure_cube", "transactions"), ("placement_measure_cube", "applications")):
        sums = {r[0]: r[1] for r in getattr(jobs, name)(spark, sf001).groupBy("slicers").sum(column).collect()}
        assert len(sums) == (16 if name.startswith("placement") else 32)
        assert len(set(sums.values())) == 1
