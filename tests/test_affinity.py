"""Product companions and company recommendations against comparing everything with everything."""

import pytest

from tessera import jobs
from tessera.plans import affinity
from tessera.sources.tables import read_table


def _companions(bought, k=5):
    buyers = {}
    for customer, product in bought:
        buyers.setdefault(product, set()).add(customer)
    rows = []
    for p, own in buyers.items():
        found = [(-len(own & other) / len(own | other), q, len(own & other)) for q, other in buyers.items() if q != p and own & other]
        rows += [(p, rank, q, shared, -score) for rank, (score, q, shared) in enumerate(sorted(found)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_companions_match_all_pairs(spark, data_root, folder):
    rows = read_table(spark, f"{data_root}/{folder}", "purchases").where("return_flag = 0").select("customer_id", "product_id").distinct().collect()
    want = _companions([tuple(r) for r in rows if None not in r])
    assert sorted(map(tuple, jobs.product_companions(spark, f"{data_root}/{folder}").collect())) == want


def test_customers_who_bought_nearly_everything(spark):
    # Made-up sales: 3 customers with 1,500 products each, so matrices of several tiles, and 40 small ones.
    bought = {(f"c{c}", f"p{p:04}") for c in range(3) for p in range(1600) if (p * 7 + c) % 16}
    bought |= {(f"s{c}", f"p{(c * 37 + i * i) % 1600:04}") for c in range(40) for i in range(c % 9)}
    sales = spark.createDataFrame([(f"t{i}", c, p, 0) for i, (c, p) in enumerate(sorted(bought) * 2)],
                                  "transaction_id string, customer_id string, product_id string, return_flag int")
    assert sorted(map(tuple, affinity.product_companions(sales).collect())) == _companions(bought)


def _skills(text):
    return {s.strip().lower() for s in (text or "").split("|")} - {""}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_recommendations_match_all_pairs(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    students, companies, apps = ({r[key]: r for r in read_table(spark, base, name).collect()} for name, key in
                                 (("students", "student_id"), ("companies", "company_id"), ("applications", "application_id")))
    placed = {a["student_id"] for a in apps.values() if (a["status"] or "").strip().lower() == "offer accepted"}
    applied = {(a["student_id"], a["company_id"]) for a in apps.values()}
    want = []
    for s in students.values():
        found = []
        for c in companies.values():
            able = None not in (s["cgpa"], c["min_cgpa"]) and s["cgpa"] >= c["min_cgpa"] and (c["allows_backlogs"] == 1 or s["backlogs"] == 0)
            taken = s["branch"] is not None and s["branch"].strip().lower() in _skills(c["branches_eligible"])
            matched, required = _skills(s["skills"]) & _skills(c["required_skills"]), _skills(c["required_skills"])
            if able and taken and matched and (s["student_id"], c["company_id"]) not in applied:
                found.append((-100 * len(matched) / len(required), c["company_id"], c["company_name"], len(matched), len(required)))
        if s["student_id"] not in placed:
            want += [(s["student_id"], rank, *row[1:], -row[0]) for rank, row in enumerate(sorted(found)[:5], 1)]
    got = jobs.company_recommendations(spark, base).collect()
    assert sorted(map(tuple, got)) == sorted(want) and want


def test_recommendations_do_not_depend_on_the_groups(spark, data_root, monkeypatch):
    base = f"{data_root}/sf0.001"
    want = sorted(map(tuple, jobs.company_recommendations(spark, base).collect()))
    for name, value in (("GROUP_STUDENTS", 20), ("GROUP_COMPANIES", 4), ("PAIRS", 7), ("TILE", 3)):
        monkeypatch.setattr(affinity, name, value)
    assert sorted(map(tuple, jobs.company_recommendations(spark, base).collect())) == want and want
