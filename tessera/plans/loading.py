"""Loading raw exports into typed tables, with every declared constraint checked.

Each ``*_violations`` function reports breaches of the tables' declared keys, references,
value sets and ranges as one violations table; ``write_typed_tables`` writes the conformed
tables (declared types and defaults, exact copies removed) next to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.common import STATUSES
from tessera.operators.quality import combine, duplicate_key, failing, in_set, orphans, shared_value
from tessera.sources.tables import conform_table

INTERVIEW_TYPES = ["Aptitude", "Technical", "HR", "Group Discussion", "Case Study", "Coding"]
INTERVIEW_RESULTS = ["Pass", "Fail", "On Hold"]
COMPANY_SIZES = ["Startup", "SME", "MNC", "Enterprise"]
WORK_MODES = ["Onsite", "Hybrid", "Remote"]
GENDERS = ["M", "F", "O"]
SEGMENTS = ["Regular", "Silver", "Gold", "Platinum"]
CHANNELS = ["Online", "Offline", "App"]
PLATFORMS = ["Twitter", "Reddit", "Instagram", "YouTube"]
LABELS = ["Positive", "Negative", "Neutral"]


def _flag_ok(c: str):
    return F.col(c).isin(0, 1)


def placement_violations(students: DataFrame, companies: DataFrame, applications: DataFrame,
                         interviews: DataFrame) -> DataFrame:
    """Key, uniqueness, reference, range and value-set breaches of the placement tables."""
    s, c, a, i = students, companies, applications, interviews
    parts = [
        duplicate_key(s, "students", "student_id"), duplicate_key(c, "companies", "company_id"),
        duplicate_key(a, "applications", "application_id"), duplicate_key(i, "interviews", "interview_id"),
        shared_value(s, "students", "unique_email", "student_id", F.lower(F.trim("email")), "email"),
        shared_value(a, "applications", "unique_pair", "application_id",
                     F.concat_ws("|", "student_id", "company_id"), "student/company pair"),
        orphans(a, "applications", "application_id", "student_id", s, "student_id"),
        orphans(a, "applications", "application_id", "company_id", c, "company_id"),
        orphans(i, "interviews", "interview_id", "application_id", a, "application_id"),
        failing(s, "students", "range", "student_id", {
            "cgpa outside [0, 10]": F.col("cgpa").between(0, 10), "backlogs below 0": F.col("backlogs") >= 0,
            "gap_year not 0/1": _flag_ok("gap_year"), "github_profile not 0/1": _flag_ok("github_profile"),
            "linkedin_profile not 0/1": _flag_ok("linkedin_profile")}),
        failing(c, "companies", "range", "company_id", {
            "min_cgpa outside [0, 10]": F.col("min_cgpa").between(0, 10),
            "allows_backlogs not 0/1": _flag_ok("allows_backlogs")}),
        failing(c, "companies", "enum", "company_id", {
            "company_size": in_set("company_size", COMPANY_SIZES), "work_mode": in_set("work_mode", WORK_MODES)}),
        failing(a, "applications", "enum", "application_id", {"status": in_set("status", STATUSES)}),
        failing(i, "interviews", "enum", "interview_id", {
            "interview_type": in_set("interview_type", INTERVIEW_TYPES), "result": in_set("result", INTERVIEW_RESULTS)}),
    ]
    return combine(parts)


def retail_violations(products: DataFrame, customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Key, uniqueness, reference, range and value-set breaches of the retail tables."""
    p, c, t = products, customers, purchases
    parts = [
        duplicate_key(p, "products", "product_id"), duplicate_key(c, "customers", "customer_id"),
        duplicate_key(t, "purchases", "transaction_id"),
        shared_value(c, "customers", "unique_email", "customer_id", F.lower(F.trim("email")), "email"),
        orphans(t, "purchases", "transaction_id", "customer_id", c, "customer_id"),
        orphans(t, "purchases", "transaction_id", "product_id", p, "product_id"),
        failing(t, "purchases", "range", "transaction_id", {
            "quantity <= 0": F.col("quantity") > 0, "return_flag not 0/1": _flag_ok("return_flag")}),
        failing(p, "products", "range", "product_id", {
            "cost_price <= 0": F.col("cost_price") > 0, "selling_price <= 0": F.col("selling_price") > 0}),
        failing(c, "customers", "range", "customer_id", {
            "age outside [0, 120]": F.col("age").between(0, 120), "email_opt_in not 0/1": _flag_ok("email_opt_in")}),
        failing(c, "customers", "enum", "customer_id", {
            "gender": in_set("gender", GENDERS), "customer_segment": in_set("customer_segment", SEGMENTS)}),
        failing(t, "purchases", "enum", "transaction_id", {"channel": in_set("channel", CHANNELS)}),
    ]
    return combine(parts)


def sentiment_violations(posts: DataFrame, brand_metrics: DataFrame) -> DataFrame:
    """Breaches of the posts and brand-metrics declarations. A re-collected post (same id,
    all rows identical) is not a key breach; differing rows under one id are."""
    p, m = posts, brand_metrics
    score_ok = {f"{c} outside [-1, 1]": F.col(c).between(-1, 1) for c in ("vader_score", "textblob_score")}
    count_ok = {f"{c} below 0": F.col(c) >= 0 for c in ("likes", "shares", "comments")}
    pct_ok = {f"{c} outside [0, 100]": F.col(c).between(0, 100)
              for c in ("positive_pct", "negative_pct", "neutral_pct", "market_share_pct")}
    parts = [
        duplicate_key(p, "posts", "post_id", identical_ok=True),
        failing(p, "posts", "enum", "post_id", {
            "platform": in_set("platform", PLATFORMS), "true_sentiment": in_set("true_sentiment", LABELS)}),
        failing(p, "posts", "range", "post_id", {**score_ok, **count_ok}),
        failing(p, "posts", "late", "post_id", {"collected before posted": F.col("collected_at") >= F.col("post_date")}),
        duplicate_key(m, "brand_metrics", "metric_id"),
        shared_value(m, "brand_metrics", "unique_pair", "metric_id", F.concat_ws("|", "brand", "month"), "brand/month"),
        failing(m, "brand_metrics", "range", "metric_id", pct_ok),
    ]
    return combine(parts)


def typed_table(df: DataFrame, name: str) -> DataFrame:
    """Declared types and defaults applied, exact copies removed."""
    return conform_table(df, name).dropDuplicates()


def write_typed_tables(tables: dict[str, DataFrame], violations: DataFrame, out_dir: str) -> DataFrame:
    """Write each conformed table and the violations table as Parquet under ``out_dir``
    (which must not exist yet) and return the violations as written."""
    for name, df in tables.items():
        typed_table(df, name).write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    violations.write.mode("errorifexists").parquet(f"{out_dir}/violations")
    return violations.sparkSession.read.parquet(f"{out_dir}/violations")

