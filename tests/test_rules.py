"""Hand-computed cases for placement, retail, brand and text rules on rows built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.functions.common import sunday_week_key
from tessera.plans import brand, placement, retail

STUDENT_COLS = ("student_id string, name string, email string, phone string, college string, branch string, "
                "cgpa decimal(4,2), backlogs int, internships_count int, projects_count int, skills string, "
                "certifications int, passout_year int, gap_year smallint, github_profile smallint, "
                "linkedin_profile smallint, city string, state string, created_at timestamp_ntz")
APP_COLS = ("application_id string, student_id string, company_id string, application_date date, status string, "
            "round_cleared int, interview_score decimal(5,2), package_offered_lpa decimal(6,2), offer_date date, "
            "joining_date date, created_at timestamp_ntz")


def student(sid, branch="CSE", cgpa="7.00", skills=None):
    return (sid, "N", f"{sid}@x", None, "C", branch, Decimal(cgpa), 0, 1, 1, skills, 0, 2024, 0, 1, 0, None, None,
            dt.datetime(2024, 1, 1))


def app(aid, sid, status, pkg=None, day=1):
    return (aid, sid, "CMP0000001", dt.date(2024, 1, day), status, 0, None,
            None if pkg is None else Decimal(pkg), None, None, dt.datetime(2024, 1, 1))


def test_three_placement_rates(spark):
    # Two students of one branch: one holds two accepted offers, the other never applied.
    s = spark.createDataFrame([student("S1"), student("S2")], STUDENT_COLS)
    a = spark.createDataFrame([app("A1", "S1", "Offer Accepted", "10.00"), app("A2", "S1", " offer accepted ", "12.00")],
                              APP_COLS)
    assert placement.placement_by_branch(s, a).first()["placement_rate_pct"] == Decimal("50.00")
    assert placement.placement_measures(s, a).first()["placement_rate"] == pytest.approx(1.0)
    assert placement.branch_package_summary(s, a).first()["placement_rate_pct"] == Decimal("66.67")


def test_cgpa_seven_falls_in_different_bands(spark):
    s = spark.createDataFrame([student("S1", cgpa="7.00")], STUDENT_COLS)
    a = spark.createDataFrame([], APP_COLS)
    assert placement.placement_rate_by_band(s, a).first()["cgpa_band"] == "6-7"
    assert placement.cgpa_band_outcomes(s, a).first()["cgpa_band"] == "7.0-7.9 (Good)"


def test_iqr_fences(spark):
    s = spark.createDataFrame([student(f"S{i}", cgpa=c) for i, c in enumerate(["1", "2", "4", "10"])], STUDENT_COLS)
    assert placement.cgpa_outlier_report(s).count() == 0
    s2 = spark.createDataFrame([student(f"S{i}", cgpa=c) for i, c in enumerate(["1", "2", "4", "14"])], STUDENT_COLS)
    r = placement.cgpa_outlier_report(s2).first()
    assert (r["q1"], r["q3"], r["student_id"]) == (1.75, 6.5, "S3")


def test_status_mapping_and_funnel(spark):
    a = spark.createDataFrame([app("A1", "S1", "Applied"), app("A2", "S1", " SHORTLISTED"), app("A3", "S2", None),
                               app("A4", "S2", "Offer Accepted"), app("A4", "S2", "Offer Accepted")], APP_COLS)
    rows = {r["status"]: r for r in placement.status_funnel(a).collect()}
    assert rows["Shortlisted"]["applications"] == 1
    assert rows["Applied"]["pct_of_total"] == Decimal("25.00")
    assert rows["Rejected"]["applications"] == 0
    assert rows["Applied"]["shortlist_rate"] == Decimal("0.6667")


def test_sunday_week_keys(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 7),)], "d date")
    assert [r[0] for r in df.select(sunday_week_key("d")).collect()] == [202353, 202401]


PURCHASE_COLS = ("transaction_id string, customer_id string, product_id string, order_date date, quantity int, "
                 "unit_price decimal(10,2), discount_amount decimal(10,2), gross_amount decimal(12,2), "
                 "net_amount decimal(12,2), channel string, payment_method string, region string, city string, "
                 "return_flag smallint, delivery_days int, order_year int, order_month int, order_quarter int")


def purchase(tid, cid, day, amount="10.00", returned=0):
    return (tid, cid, "P1", day, 1, Decimal(amount), None, None, Decimal(amount), "Online", "UPI", "North", None,
            returned, None, None, None, None)


def test_cohort_month_boundary(spark):
    p = spark.createDataFrame([purchase("T1", "C1", dt.date(2024, 1, 31)), purchase("T2", "C1", dt.date(2024, 2, 1))],
                              PURCHASE_COLS)
    got = sorted((r["cohort_month"], r["months_since_first"]) for r in retail.cohort_activity(p).collect())
    assert got == [("2024-01", 0), ("2024-01", 1)]


def test_tile_one_best_versus_quantile_scores(spark):
    # Five customers with distinct values; C5 is best on recency, frequency and spend.
    rows = []
    for i in range(1, 6):
        for j in range(i):
            rows.append(purchase(f"T{i}{j}", f"C{i}", dt.date(2024, 1, i * 5), f"{i * 10}.00"))
    p = spark.createDataFrame(rows, PURCHASE_COLS)
    tiles = {r["customer_id"]: r["customer_segment_rfm"] for r in retail.rfm_ntile_segments(p).collect()}
    assert tiles["C5"] == "Lost"
    clean = p.withColumn("category", F.lit("X")).withColumn("margin_pct", F.lit(1.0))
    quint = {r["customer_id"]: r["segment"] for r in retail.rfm_segments(clean).collect()}
    assert quint["C5"] == "Champions"


def test_copies_count_once(spark):
    rows = [purchase("T1", "C1", dt.date(2024, 1, 1), "5.00"), purchase("T1", "C1", dt.date(2024, 1, 1), "5.00"),
            purchase("T2", "C2", dt.date(2024, 1, 2), "7.00", returned=1)]
    p = spark.createDataFrame(rows, PURCHASE_COLS)
    r = retail.monthly_revenue(p).first()
    assert (r["total_revenue"], r["total_orders"]) == (Decimal("5.00"), 1)
    assert retail.payment_mix(p).first()["transactions"] == 2


POST_COLS = ("post_id string, brand string, platform string, category string, text string, true_sentiment string, "
             "vader_score decimal(6,4), textblob_score decimal(6,4), likes int, shares int, comments int, "
             "user_follower_count int, verified_user smallint, country string, post_date timestamp_ntz, "
             "collected_at timestamp_ntz")


def post(pid, brand_, label, likes, collected_day, day=1):
    return (pid, brand_, "Twitter", "Camera", "t", label, Decimal("0.1000"), None, likes, 0, 0, None, 0, "in",
            dt.datetime(2024, 1, day, 10), dt.datetime(2024, 1, collected_day, 12))


def test_latest_collection_wins(spark):
    p = spark.createDataFrame([post("P1", "B", "Negative", 1, 2), post("P1", "B", "Negative", 9, 5),
                               post("P2", "B", "Positive", 3, 2)], POST_COLS)
    d = brand.posts_load_dedup(p).where("post_id = 'P1'").first()
    assert (d["likes"], d["times_collected"]) == (9, 2)
    r = brand.sentiment_distribution(p).first()
    assert (r["total_posts"], r["negative"]) == (2, 1)


def test_crisis_flag_is_strict(spark):
    rows = [post(f"P{i}", "B", "Negative" if i < 2 else "Positive", 1, 2) for i in range(5)]
    r = brand.brand_measures(spark.createDataFrame(rows, POST_COLS)).first()
    assert r["crisis_flag"] == "✅ Normal"
