"""Jobs that keep tables and reports: what they write is read back and compared."""

import uuid

import pytest

from tessera import jobs
from conftest import rows


@pytest.fixture
def folder(monkeypatch, tmp_path):
    """Send the outputs of a job to a folder that the test knows."""
    monkeypatch.setattr(jobs, "_run_dir", lambda spark, job: f"{tmp_path}/{job}-{uuid.uuid4().hex}")
    return lambda spark, job, table="": spark.read.parquet(f"{next(tmp_path.glob(job + '-*'))}/{table}")


def test_clean_sales_and_its_outliers(spark, odd, folder):
    clean = jobs.clean_sales(spark, odd)
    sales = spark.read.parquet(f"{odd}/purchases.parquet").where("return_flag = 0").select("transaction_id").distinct().count()
    report = rows(folder(spark, "clean_sales", "outliers"))
    assert len(report) == 1 and report[0]["sales_rows"] == sales
    assert report[0]["rows_kept"] == clean.count() == folder(spark, "clean_sales", "sales").count()
    assert report[0]["rows_removed"] == sales - clean.count() > 0


@pytest.mark.parametrize("job, query", [("rfm_segments", jobs.rfm_segments), ("student_features", jobs.student_feature_table),
                                        ("current_posts", jobs.posts_load_dedup)])
def test_tables_are_returned_as_written(spark, odd, folder, job, query):
    got = query(spark, odd)
    assert got.count() > 0 and got.exceptAll(folder(spark, job)).isEmpty()


def test_clean_text_stands_beside_the_posts(spark, odd, folder):
    got = jobs.post_text_cleaning(spark, odd)
    posts = folder(spark, "clean_posts", "posts")
    assert {"post_id", "text", "clean_text", "likes"} <= set(posts.columns) and posts.count() == got.count()
    means = rows(folder(spark, "clean_posts", "word_counts"))[0]
    after = [r["word_count_clean"] for r in got.collect()]
    assert means["mean_words_after"] == pytest.approx(sum(after) / len(after)) and means["mean_words_before"] > means["mean_words_after"]


def test_rejected_feed_lines_are_quarantined(spark, odd, folder):
    outcomes = rows(jobs.candidate_feed_validation(spark, odd))
    quarantine = rows(folder(spark, "feed_validation", "quarantine"))
    rejected = {r["line_no"]: r["outcome"] for r in outcomes if r["outcome"] != "accepted"}
    assert rejected and {r["line_no"]: r["reason"] for r in quarantine} == rejected
    counts = rows(folder(spark, "feed_validation", "counts"))
    assert sum(r["lines"] for r in counts) == len(outcomes)


def test_the_written_leaderboard_is_audited(spark, odd, folder):
    board = jobs.candidate_leaderboard(spark, odd)
    audit = folder(spark, "leaderboard", "audit")
    assert board.columns == ["candidate_id", "rank", "score", "reasoning"] and audit.columns == ["rule", "row_number", "detail"]
