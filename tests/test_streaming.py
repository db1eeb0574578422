"""Streams over files that land in two steps, with a restart in between, must equal the
batch answer over all rows."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera import jobs
from tessera.sources.tables import read_table
from tessera.streaming import candidates, sales, sinks
from tessera.streaming.sinks import land


def _land(src: str, order: str, folder, parts: int) -> list[str]:
    """Split a table into ``parts`` Parquet files in arrival order; returns their paths."""
    t = pq.read_table(src).sort_by(order)
    step = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        path = folder / f"part-{i}.parquet.pending"
        pq.write_table(t.slice(i * step, step), str(path))
        paths.append(str(path))
    return paths


def _release(path: str) -> None:
    # Files appear under their final name only when complete, as a landing folder expects.
    import os
    os.rename(path, path[: -len(".pending")])


def test_a_table_of_part_files_streams_like_one_file(spark, sf001, tmp_path):
    for table in ("posts", "candidate_feed"):
        spark.read.parquet(f"{sf001}/{table}.parquet").repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    for job in (jobs.stream_crisis_alerts, jobs.candidate_registry_stream):
        assert job(spark, str(tmp_path)).count() == job(spark, sf001).count() > 0


def _sales_summary(purchases, products):
    rows = {r["transaction_id"]: r for r in purchases.collect()}
    category = {r["product_id"]: r["category"] for r in products.collect()}
    found = {}
    for r in rows.values():
        group = found.setdefault((r["order_date"].replace(day=1), category.get(r["product_id"])), [0, 0, 0])
        group[0] += 1
        group[1] += r["return_flag"] == 1
        group[2] += r["net_amount"] if r["return_flag"] == 0 else 0
    return {(*key, *group) for key, group in found.items()}


def test_sales_summary_counts_repeated_loads_once(spark, sf001, tmp_path):
    purchases, products = read_table(spark, sf001, "purchases"), read_table(spark, sf001, "products")
    want = _sales_summary(purchases, products)
    source, ck, out = (str(tmp_path / name) for name in ("landing", "ck", "out"))
    part = F.pmod(F.hash("transaction_id"), F.lit(4))
    # Loads in no order of time; the later ones repeat rows of the earlier ones and of themselves.
    land(purchases.where(part <= 1), source, "customer_id", 2)
    sales.refresh_sales(spark, source, products, ck, out)
    land(purchases.where(part >= 1).union(purchases.where(part == 3)), source, "transaction_id", 1)
    land(purchases.where(part == 0), source, "net_amount", 1)
    got = sales.refresh_sales(spark, source, products, ck, out)
    assert {tuple(r) for r in got.collect()} == want
    again = sales.refresh_sales(spark, source, products, ck, out)
    assert {tuple(r) for r in again.collect()} == want


def test_crisis_alerts_at_the_stop_and_at_the_end(spark, sf001):
    posts = [r.asDict() for r in read_table(spark, sf001, "posts").select("post_id", "brand", "true_sentiment", "post_date", "collected_at").collect()]

    def alerts(phase, rows):
        first, hours = {}, {}
        for r in sorted(rows, key=lambda r: r["collected_at"]):
            first.setdefault(r["post_id"], r)
        for r in first.values():
            hour = hours.setdefault((r["brand"], r["post_date"].replace(minute=0, second=0, microsecond=0)), [0, 0])
            hour[0] += 1
            hour[1] += r["true_sentiment"] == "Negative"
        return {(phase, *key, n, bad, bad / n, bad / n > 0.4) for key, (n, bad) in hours.items()}
    stop = datetime(2023, 7, 1)
    want = alerts("stopped", [r for r in posts if r["collected_at"] < stop]) | alerts("final", posts)
    assert {tuple(r) for r in jobs.stream_crisis_alerts_restart(spark, sf001).collect()} == want
    before_all = jobs.stream_crisis_alerts_restart(spark, sf001, stop_at="2000-01-01 00:00:00", files=2)
    assert {tuple(r) for r in before_all.collect()} == alerts("final", posts)


@pytest.mark.parametrize("table, run", [
    ("candidate_feed", candidates.run_registry), ("candidate_feed", candidates.run_leaderboard)])
def test_many_small_files_make_one_batch(spark, data_root, tmp_path, table, run):
    source, out = str(tmp_path / "landing"), str(tmp_path / "out")
    read_table(spark, f"{data_root}/sf0.001", table).repartition(12).write.parquet(source)
    assert run(spark, source, str(tmp_path / "ck"), out).count() > 0
    assert [r["batch_id"] for r in spark.read.parquet(out).select("batch_id").distinct().collect()] == [0]


def test_landed_files_have_a_bounded_number_of_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "ROWS_PER_FILE", 100)
    assert land(spark.range(1000), str(tmp_path / "landing"), "id", 2) == 10
    rows = spark.read.parquet(str(tmp_path / "landing")).groupBy(F.input_file_name()).count().collect()
    assert len(rows) > 5 and max(r["count"] for r in rows) < 300
