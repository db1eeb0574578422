"""Queries without reference SQL, checked against straightforward pandas versions."""

from decimal import Decimal

import pandas as pd

from tessera import jobs
from tessera.plans import brand


def _tables(folder):
    s = pd.read_parquet(f"{folder}/students.parquet").drop_duplicates("student_id")
    c = pd.read_parquet(f"{folder}/companies.parquet").drop_duplicates("company_id")
    a = pd.read_parquet(f"{folder}/applications.parquet").drop_duplicates("application_id")
    return s, c, a


def test_eligibility_gap_matches_pairwise_check(spark, sf001):
    s, c, a = _tables(sf001)
    rows = []
    for _, co in c.iterrows():
        def eligible(st):
            if st.cgpa is None or co.min_cgpa is None or not st.cgpa >= co.min_cgpa:
                return False
            return co.allows_backlogs == 1 or st.backlogs == 0
        el = s[s.apply(eligible, axis=1)]
        if len(el):
            applied = a[(a.company_id == co.company_id) & a.student_id.isin(el.student_id)].student_id.nunique()
            rows.append((co.company_id, len(el), applied, len(el) - applied))
    want = sorted(rows, key=lambda r: (-r[3], r[0]))[:20]
    got = [(r.company_id, r.eligible_students, r.students_applied, r.opportunity_gap)
           for r in jobs.eligibility_gap(spark, sf001).collect()]
    assert sorted(got) == sorted(want)


def test_cgpa_histogram_matches_exact_binning(spark, sf001):
    s, _, a = _tables(sf001)
    accepted = set(a[a.status.fillna("").str.strip().str.lower() == "offer accepted"].student_id)
    s = s.assign(placed=s.student_id.isin(accepted).astype(int),
                 cg=s.cgpa.apply(lambda v: None if v is None else min(max(v, Decimal(4)), Decimal(10))))
    want = {}
    for placed, g in s.groupby("placed"):
        vals = [int(v * 100) for v in g.cg if v is not None]
        lo, hi = min(vals), max(vals)
        if lo == hi:
            lo, hi = lo - 50, hi + 50
        for v in vals:
            b = min(20, 1 + ((v - lo) * 20) // (hi - lo))
            want[(placed, b)] = want.get((placed, b), 0) + 1
    out = jobs.cgpa_histogram(spark, sf001).collect()
    assert len(out) == 20 * len(want and {p for p, _ in want})
    assert {(r.is_placed, r.bin): r.students for r in out if r.students} == want


def test_first_vs_latest_matches_sorting(spark, sf001):
    _, _, a = _tables(sf001)
    a = a.assign(st=a.status.fillna("").str.strip().str.lower())
    want = {}
    for sid, g in a.groupby("student_id"):
        g = g.sort_values(["application_date", "application_id"])
        first, last = g.iloc[0], g.iloc[-1]
        if first.application_id != last.application_id:
            f, lt = first.package_offered_lpa, last.package_offered_lpa
            improved = f is not None and lt is not None and not pd.isna(f) and not pd.isna(lt) and lt > f
            want[sid] = "Improved" if improved else "Same/Declined"
    got = {r.student_id: r.package_trend for r in jobs.first_vs_latest(spark, sf001).collect()}
    assert got == want


def test_cohort_lifetime_value_adds_up(spark, sf001):
    sales = jobs.clean_sales(spark, sf001).select("customer_id", "order_date", "net_amount").toPandas()
    sales["month"] = [d.year * 12 + d.month for d in sales["order_date"]]
    sales["cohort"] = sales.groupby("customer_id")["month"].transform("min")
    latest, want = sales["month"].max(), []
    for cohort, rows in sales.groupby("cohort"):
        size, total = rows["customer_id"].nunique(), Decimal(0)
        for index in range(latest - cohort + 1):
            revenue = sum(rows[rows["month"] == cohort + index]["net_amount"], Decimal(0))
            total += revenue
            want.append((cohort, index, size, revenue, total, float(total) / size))
    got = [(r[0].year * 12 + r[0].month, *r[1:]) for r in jobs.cohort_lifetime_value(spark, sf001).collect()]
    assert sorted(got) == want


def test_brand_summary_reads_the_texts(spark):
    # Made-up posts: the stored scores contradict the texts.
    texts = [("A", "I love it, great phone", -0.9, "Positive")] * 3 + [("B", "I hate it, terrible phone", 0.9, "Negative")] * 2 + [("B", "phone", 0.9, None)]
    posts = spark.createDataFrame([(f"p{i}", b, t, s, label, i) for i, (b, t, s, label) in enumerate(texts)],
                                  "post_id string, brand string, text string, vader_score double, true_sentiment string, collected_at int")
    got = {r["brand"]: r for r in brand.scored_brand_summary(posts).collect()}
    assert tuple(got["A"])[1:4] == (3, 100.0, 0.0) and got["A"]["avg_valence"] > 0.3
    assert got["B"]["posts"] == 3 and got["B"]["negative_pct"] == 200 / 3 and -1 <= got["B"]["avg_valence"] < -0.2
