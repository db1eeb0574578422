"""Campus placement analytics: the hiring funnel from students and companies to offers.

Inputs are the raw ``students``, ``companies``, ``applications`` and ``interviews`` tables.
Rows equal on their id are copies and count once. An application's status is mapped to one
of the eight declared names by a trimmed, case-insensitive match (anything else is NULL);
*accepted* means 'Offer Accepted' and a student is *placed* with at least one accepted
application.

Scale notes: per-student facts are aggregated from applications first (one shuffle on
student_id, partial aggregation on the map side) and then joined to students, so no query
fans a student out over its applications before aggregating. Companies form a dimension;
the planner broadcasts it when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.common import (ACCEPTED, STATUSES, canonical_status, count_when, div0, mean_exact,
                                      pct, ratio, round_to, skill_set, split_pipe)
from tessera.operators.ordering import exact_quantiles, with_ntile, with_rank

PKG = "decimal(8,2)"
SHORTLISTED_SET = ["Shortlisted", "Interview Scheduled", "Interviewed", "Selected", ACCEPTED]
OFFER_SET = ["Selected", ACCEPTED]


# ---------------------------------------------------------------------------- inputs

# Copies of a row are identical, so whole rows are compared: a hash aggregate over the columns
# that a query reads, where keeping a first row per key would need a sort.

def students_once(students: DataFrame) -> DataFrame:
    return students.distinct()


def companies_once(companies: DataFrame) -> DataFrame:
    return companies.distinct()


def interviews_once(interviews: DataFrame) -> DataFrame:
    return interviews.distinct()


def applications_once(applications: DataFrame) -> DataFrame:
    """One row per application_id with the mapped status in ``st`` (``status`` stays as stored)."""
    return applications.distinct().withColumn("st", canonical_status("status"))


def branch_key(c: str = "branch") -> Column:
    return F.upper(F.trim(F.col(c)))


def clipped_cgpa(c: str = "cgpa", lo: float = 4, hi: float = 10) -> Column:
    """Clamp to [lo, hi]; NULL stays NULL (``least``/``greatest`` would replace it)."""
    v = F.col(c)
    return (F.when(v < lo, F.lit(lo)).when(v > hi, F.lit(hi)).otherwise(v)).cast("decimal(4,2)")


def student_app_stats(apps: DataFrame) -> DataFrame:
    """Per-student application facts, aggregated once so later joins are one-to-one."""
    st, pkg = F.col("st"), F.col("package_offered_lpa")
    return apps.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("n_apps"),
        count_when(st == ACCEPTED).alias("n_accepted"),
        count_when(st.isin(*OFFER_SET)).alias("n_offers"),
        F.sum(pkg).alias("pkg_sum"), F.count(pkg).alias("pkg_n"),
        F.sum(F.when(st == ACCEPTED, pkg)).alias("acc_pkg_sum"),
        F.count(F.when(st == ACCEPTED, pkg)).alias("acc_pkg_n"),
        F.sum(F.coalesce(pkg, F.lit(0))).alias("pkg0_sum"),
        F.max(F.coalesce(pkg, F.lit(0))).alias("pkg0_max"))


def with_student_stats(students: DataFrame, applications: DataFrame) -> DataFrame:
    """Distinct students left-joined to their application facts (zeros without any)."""
    stats = student_app_stats(applications_once(applications))
    s = students_once(students).join(stats, "student_id", "left")
    zero_cols = ["n_apps", "n_accepted", "n_offers", "pkg_n", "acc_pkg_n"]
    return s.fillna(0, zero_cols).withColumn("placed", (F.col("n_accepted") > 0).cast("int"))


def _avg(sum_col: str, n_col: str) -> Column:
    return ratio(F.sum(sum_col), F.sum(n_col))


def _placement_rate_rows(by: Column, s: DataFrame) -> DataFrame:
    return s.groupBy(by).agg(F.count(F.lit(1)).alias("students"), F.sum("placed").alias("placed_n"))


# ---------------------------------------------------------------------------- rates

def placement_by_branch(students: DataFrame, applications: DataFrame) -> DataFrame:
    """Students, placed students and placement percentage per branch; students who never
    applied count in the denominator."""
    s = with_student_stats(students, applications)
    g = s.groupBy(branch_key().alias("branch")).agg(
        F.count(F.lit(1)).alias("total_students"), F.sum("placed").cast("bigint").alias("placed_students"))
    return g.select("branch", "total_students", "placed_students",
                    pct("placed_students", "total_students", 2, "decimal(7,2)").alias("placement_rate_pct"))


def cgpa_band_left(c: str = "cgpa") -> Column:
    v = F.col(c)
    return (F.when(v >= 9.0, "9.0-10.0 (Distinction)").when(v >= 8.0, "8.0-8.9 (Excellent)")
            .when(v >= 7.0, "7.0-7.9 (Good)").when(v >= 6.0, "6.0-6.9 (Average)")
            .otherwise("Below 6.0 (Below Average)"))


def cgpa_band_outcomes(students: DataFrame, applications: DataFrame) -> DataFrame:
    """Students, placed, mean package of all applications and placement percentage per
    left-closed band of the stored CGPA."""
    s = with_student_stats(students, applications)
    g = s.groupBy(cgpa_band_left().alias("cgpa_band")).agg(
        F.count(F.lit(1)).alias("total_students"), F.sum("placed").cast("bigint").alias("placed"),
        _avg("pkg_sum", "pkg_n").alias("avg"))
    return g.select("cgpa_band", "total_students", "placed", round_to(F.col("avg"), 2, PKG).alias("avg_package_lpa"),
                    pct("placed", "total_students", 2, "decimal(7,2)").alias("placement_pct"))


def internship_group(c: str = "internships_count") -> Column:
    v = F.col(c)
    return (F.when(v == 0, "No Internship").when(v == 1, "1 Internship").when(v == 2, "2 Internships")
            .otherwise("3+ Internships"))


def internship_outcomes(students: DataFrame, applications: DataFrame) -> DataFrame:
    """Placement rate and mean package by number of internships."""
    s = with_student_stats(students, applications)
    g = s.groupBy(internship_group().alias("internship_group")).agg(
        F.count(F.lit(1)).alias("total_students"), F.sum("placed").cast("bigint").alias("placed"),
        _avg("pkg_sum", "pkg_n").alias("avg"))
    return g.select("internship_group", "total_students", "placed",
                    pct("placed", "total_students", 2, "decimal(7,2)").alias("placement_rate_pct"),
                    round_to(F.col("avg"), 2, PKG).alias("avg_package_lpa"))


def branch_parity(students: DataFrame, applications: DataFrame) -> DataFrame:
    """Spread of branch placement rates (population standard deviation)."""
    s = with_student_stats(students, applications)
    rates = _placement_rate_rows(branch_key().alias("branch"), s) \
        .select((F.col("placed_n") * 100.0 / F.col("students")).alias("rate"))
    return rates.agg(F.count(F.lit(1)).alias("branches"), F.avg("rate").alias("mean_rate"),
                     F.coalesce(F.stddev_pop("rate"), F.lit(0.0)).alias("parity_stddev"))


def right_closed_band(c: Column) -> Column:
    return (F.when((c > 0) & (c <= 6), "<6.0").when((c > 6) & (c <= 7), "6-7").when((c > 7) & (c <= 8), "7-8")
            .when((c > 8) & (c <= 9), "8-9").when((c > 9) & (c <= 10), "9-10"))


def placement_rate_by_band(students: DataFrame, applications: DataFrame) -> DataFrame:
    """Placement rate per right-closed band of the clipped CGPA."""
    s = with_student_stats(students, applications)
    g = s.groupBy(right_closed_band(clipped_cgpa()).alias("cgpa_band")).agg(
        F.count(F.lit(1)).alias("students"), F.sum("placed").cast("bigint").alias("placed"))
    return g.select("cgpa_band", "students", "placed",
                    (F.col("placed") * 100.0 / F.col("students")).alias("placement_rate_pct"))


def batch_outcomes(students: DataFrame, applications: DataFrame) -> DataFrame:
    """Per passout year: students, application-weighted mean CGPA, placed, mean packages and
    year-over-year changes (on the rounded means)."""
    s = with_student_stats(students, applications)
    weight = F.greatest(F.col("n_apps"), F.lit(1))
    g = s.groupBy("passout_year").agg(
        F.count(F.lit(1)).alias("total_students"),
        F.try_divide(F.sum(F.col("cgpa") * weight).cast("decimal(30,4)"), F.sum(weight).cast("decimal(20,0)")).alias("cg"),
        F.sum("placed").cast("bigint").alias("placed"),
        _avg("pkg_sum", "pkg_n").alias("ap"), _avg("acc_pkg_sum", "acc_pkg_n").alias("aap"))
    w = Window.orderBy("passout_year")
    avg_pkg = round_to(F.col("ap"), 2, PKG)
    out = g.select("passout_year", "total_students", round_to(F.col("cg"), 2, "decimal(6,2)").alias("avg_cgpa"),
                   "placed", avg_pkg.alias("avg_package"), round_to(F.col("aap"), 2, PKG).alias("avg_accepted_package"))
    prev = F.lag("avg_package").over(w)
    return out.select("*", (F.col("placed") - F.lag("placed").over(w)).alias("yoy_change"),
                      F.round(F.try_divide((F.col("avg_package") - prev) * 100, prev), 2).cast("decimal(9,2)")
                      .alias("avg_package_growth_pct"))


def college_year_outcomes(students: DataFrame, applications: DataFrame) -> DataFrame:
    """Per (passout year, trimmed college): students, weighted mean CGPA, placed, percentage
    and mean accepted package."""
    s = with_student_stats(students, applications)
    weight = F.greatest(F.col("n_apps"), F.lit(1))
    g = s.groupBy("passout_year", F.trim("college").alias("college")).agg(
        F.count(F.lit(1)).alias("students"),
        F.try_divide(F.sum(F.col("cgpa") * weight).cast("decimal(30,4)"), F.sum(weight).cast("decimal(20,0)")).alias("cg"),
        F.sum("placed").cast("bigint").alias("placed"), _avg("acc_pkg_sum", "acc_pkg_n").alias("aap"))
    return g.select("passout_year", "college", "students", round_to(F.col("cg"), 2, "decimal(6,2)").alias("avg_cgpa"),
                    "placed", pct("placed", "students", 2, "decimal(7,2)").alias("placement_pct"),
                    round_to(F.col("aap"), 2, PKG).alias("avg_ctc_lpa"))


def branch_package_summary(students: DataFrame, applications: DataFrame) -> DataFrame:
    """Per branch over student-application rows (a student without applications is one
    row): rows, accepted percentage, mean and maximum package with missing as zero."""
    s = with_student_stats(students, applications)
    rows = F.greatest(F.col("n_apps"), F.lit(1))
    g = s.groupBy(branch_key().alias("branch")).agg(
        F.sum(rows).cast("bigint").alias("total_students"), F.sum("n_accepted").alias("acc"),
        F.sum(F.coalesce("pkg0_sum", F.lit(0))).alias("p"), F.max(F.coalesce("pkg0_max", F.lit(0))).alias("mx"))
    return g.select("branch", "total_students", pct("acc", "total_students", 2, "decimal(7,2)").alias("placement_rate_pct"),
                    round_to(ratio("p", "total_students"), 2, PKG).alias("avg_package_lpa"),
                    F.col("mx").cast("decimal(6,2)").alias("max_package_lpa"))


def branch_band_matrix(students: DataFrame, applications: DataFrame) -> DataFrame:
    """Placement percentage by branch across five left-closed CGPA bands, one column per band."""
    s = with_student_stats(students, applications)
    v = F.col("cgpa")
    band = F.when(v >= 9, "9+").when(v >= 8, "8-9").when(v >= 7, "7-8").when(v >= 6, "6-7").otherwise("<6")
    cells = s.groupBy(branch_key().alias("branch"), band.alias("band")).agg(
        pct(F.sum("placed"), F.count(F.lit(1)), 1, "decimal(5,1)").alias("p"))
    bands = ["9+", "8-9", "7-8", "6-7", "<6"]
    names = ["placed_9plus_pct", "placed_8to9_pct", "placed_7to8_pct", "placed_6to7_pct", "placed_below6_pct"]
    wide = cells.groupBy("branch").pivot("band", bands).agg(F.first("p"))
    return wide.select("branch", *[F.col(f"`{b}`").cast("decimal(5,1)").alias(n) for b, n in zip(bands, names)])


def placement_likelihood(students: DataFrame) -> DataFrame:
    """Rule-based likelihood label and estimate per student (first matching rule)."""
    c, i, b = F.col("cgpa"), F.col("internships_count"), F.col("backlogs")
    rules = [((c >= 8.5) & (i >= 2) & (b == 0), "Very High (>85%)", 90),
             ((c >= 7.5) & (i >= 1) & (b == 0), "High (65-85%)", 75),
             ((c >= 6.5) & (b <= 1), "Medium (40-65%)", 52),
             (c >= 6.0, "Low (20-40%)", 30)]
    label, est = F.lit("Very Low (<20%)"), F.lit(15)
    for cond, lab, e in reversed(rules):
        hit = F.coalesce(cond, F.lit(False))
        label, est = F.when(hit, lab).otherwise(label), F.when(hit, e).otherwise(est)
    return students_once(students).select("student_id", "name", "branch", "cgpa", label.alias("placement_probability"),
                                          est.cast("int").alias("estimated_placement_pct"))


def _composite(cgpa: Column) -> Column:
    return (5 * cgpa + 8 * F.col("internships_count") + 3 * F.col("certifications") + 4 * F.col("projects_count")
            + 2 * (F.col("github_profile") + F.col("linkedin_profile")) - 10 * F.col("backlogs")
            - 5 * F.col("gap_year"))


def top_students(students: DataFrame, applications: DataFrame, k: int = 50) -> DataFrame:
    """The k best rows by weighted profile score; a student repeats once per accepted offer
    and appears once as 'Unplaced' without any."""
    s = with_student_stats(students, applications)
    rows = s.withColumn("_rep", F.explode(F.array_repeat(F.lit(1), F.greatest(F.col("n_accepted"), F.lit(1)).cast("int"))))
    out = rows.select(
        "student_id", "name", "branch", "cgpa", "internships_count", "certifications", "projects_count",
        (F.col("github_profile") + F.col("linkedin_profile")).cast("int").alias("online_presence"),
        F.round(_composite(F.col("cgpa")), 2).cast("decimal(10,2)").alias("composite_score"),
        F.when(F.col("n_accepted") > 0, "Placed").otherwise("Unplaced").alias("placement_status"))
    return out.orderBy(F.col("composite_score").desc_nulls_last(), "student_id").limit(k)


# ---------------------------------------------------------------------------- students

def multi_offer_students(students: DataFrame, applications: DataFrame) -> DataFrame:
    """Students with more than one Selected or accepted application and their packages."""
    offers = applications_once(applications).where(F.col("st").isin(*OFFER_SET))
    g = offers.groupBy("student_id").agg(F.count(F.lit(1)).alias("offers_received"),
                                         F.max("package_offered_lpa").alias("hi"),
                                         mean_exact("package_offered_lpa").alias("avg")) \
        .where(F.col("offers_received") > 1)
    return students_once(students).join(g, "student_id").select(
        "student_id", "name", "branch", "cgpa", "offers_received",
        F.col("hi").cast(PKG).alias("highest_package_lpa"), round_to(F.col("avg"), 2, PKG).alias("avg_package_lpa"))


def unplaced_profiles(students: DataFrame, applications: DataFrame) -> DataFrame:
    """Students without a Selected or accepted application (including those who never
    applied), their application count and alphabetically last status."""
    apps = applications_once(applications)
    per = apps.groupBy("student_id").agg(F.count(F.lit(1)).alias("total_applications"),
                                         count_when(F.col("st").isin(*OFFER_SET)).alias("_off"),
                                         F.max("st").alias("last_status"))
    s = students_once(students).join(per, "student_id", "left").where(F.coalesce(F.col("_off"), F.lit(0)) == 0)
    return s.select("student_id", "name", "branch", "cgpa", "backlogs", "internships_count", "skills",
                    F.coalesce("total_applications", F.lit(0)).cast("bigint").alias("total_applications"),
                    "last_status")


def _only_statuses(students: DataFrame, applications: DataFrame, allowed: list[str], min_apps: int) -> DataFrame:
    apps = applications_once(applications)
    st = F.col("st")
    per = apps.groupBy("student_id").agg(F.count(F.lit(1)).alias("n"),
                                         count_when(st.isNotNull() & ~st.isin(*allowed)).alias("bad"))
    per = per.where((F.col("n") >= min_apps) & (F.col("bad") == 0))
    return students_once(students).join(per, "student_id")


def never_shortlisted(students: DataFrame, applications: DataFrame, min_apps: int = 3) -> DataFrame:
    """Students with at least ``min_apps`` applications, none past Applied or Rejected."""
    return _only_statuses(students, applications, ["Applied", "Rejected"], min_apps) \
        .select("student_id", "name", "cgpa", "branch", F.col("n").alias("applications_sent"))


def stuck_applicants(students: DataFrame, applications: DataFrame, min_apps: int = 5) -> DataFrame:
    """Students with at least ``min_apps`` applications, all still at Applied."""
    return _only_statuses(students, applications, ["Applied"], min_apps) \
        .select("student_id", "name", "cgpa", F.col("n").alias("apps"))


def package_ranks(students: DataFrame, applications: DataFrame, k: int = 5) -> DataFrame:
    """Top-k accepted packages per branch (competition rank) with the overall dense rank of
    packages among all accepted applications, computed before the cut.

    The per-branch filter on rank lets Spark keep only k rows (plus ties) per branch on
    each map task before shuffling, so a large branch does not load one task.
    """
    acc = applications_once(applications).where(F.col("st") == ACCEPTED) \
        .select("application_id", "student_id", "package_offered_lpa")
    rows = acc.join(students_once(students).select("student_id", "name", "branch", "cgpa"), "student_id") \
        .withColumn("branch", branch_key())
    w = Window.partitionBy("branch").orderBy(F.col("package_offered_lpa").desc_nulls_last())
    top = rows.withColumn("rank_in_branch", F.rank().over(w).cast("int")).where(F.col("rank_in_branch") <= k)
    # Dense rank = competition rank among distinct package values.
    distinct_pkgs = rows.select("package_offered_lpa").distinct()
    dense = with_rank(distinct_pkgs, "package_offered_lpa", "overall_rank", descending=True, nulls_last=True)
    return top.join(dense, top["package_offered_lpa"].eqNullSafe(dense["package_offered_lpa"])) \
        .select("application_id", "student_id", "name", "branch", "cgpa", top["package_offered_lpa"],
                "rank_in_branch", "overall_rank")


def student_feature_table(students: DataFrame, applications: DataFrame) -> DataFrame:
    """One model-ready feature row per student: clipped CGPA, placement flag, right-closed
    band, skill flags, composite score and application statistics."""
    apps = applications_once(applications)
    per = apps.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("total_apps"),
        count_when(F.col("st").isin(*SHORTLISTED_SET)).alias("shortlisted"),
        F.avg(F.coalesce(F.col("interview_score"), F.lit(0)).cast("double")).alias("avg_interview_score"),
        F.max(F.coalesce(F.col("package_offered_lpa"), F.lit(0))).alias("max_package"),
        count_when(F.col("st") == ACCEPTED).alias("_acc"))
    s = students_once(students).join(per, "student_id", "left")
    cg = clipped_cgpa()
    skills = F.col("skills")

    def flag(term: str) -> Column:
        return F.coalesce(skills.contains(term), F.lit(False)).cast("int")
    return s.select(
        "student_id", cg.alias("cgpa"),
        (F.coalesce(F.col("_acc"), F.lit(0)) > 0).cast("int").alias("is_placed"),
        right_closed_band(cg).alias("cgpa_band"),
        F.when(skills.isNull(), 0).otherwise(F.size(split_pipe(skills))).cast("int").alias("skills_count"),
        flag("Python").alias("has_python"), flag("SQL").alias("has_sql"), flag("Power BI").alias("has_powerbi"),
        F.coalesce(_composite(cg), F.lit(0)).cast("decimal(10,2)").alias("composite_score"),
        F.coalesce("total_apps", F.lit(0)).cast("bigint").alias("total_apps"),
        F.coalesce("shortlisted", F.lit(0)).cast("bigint").alias("shortlisted"),
        F.coalesce("avg_interview_score", F.lit(0.0)).alias("avg_interview_score"),
        F.coalesce("max_package", F.lit(0)).cast("decimal(6,2)").alias("max_package"))


def cgpa_outlier_report(students: DataFrame) -> DataFrame:
    """Students whose raw CGPA lies strictly outside the 1.5 IQR fences (reported only)."""
    s = students_once(students).where(F.col("cgpa").isNotNull()).select("student_id", "cgpa")
    q = exact_quantiles(s, "cgpa", [0.25, 0.75], ["q1", "q3"])
    iqr = F.col("q3") - F.col("q1")
    fences = q.select("q1", "q3", (F.col("q1") - 1.5 * iqr).alias("lower_fence"),
                      (F.col("q3") + 1.5 * iqr).alias("upper_fence"))
    v = F.col("cgpa").cast("double")
    return s.crossJoin(F.broadcast(fences)).where((v < F.col("lower_fence")) | (v > F.col("upper_fence"))) \
        .select("student_id", "cgpa", "q1", "q3", "lower_fence", "upper_fence")


def _placed_clipped(students: DataFrame, applications: DataFrame) -> DataFrame:
    s = with_student_stats(students, applications)
    return s.select("student_id", F.col("placed").alias("is_placed"), clipped_cgpa().alias("cgpa"),
                    F.coalesce(_composite(clipped_cgpa()), F.lit(0)).cast("double").alias("composite_score"))


def cgpa_histogram(students: DataFrame, applications: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width histogram of clipped CGPA per placement group over the group's own
    range; every bin is listed, empty ones with 0. Bin numbers are computed in exact
    integer hundredths, so the maximum lands in the last bin."""
    s = _placed_clipped(students, applications).where(F.col("cgpa").isNotNull()) \
        .withColumn("h", (F.col("cgpa") * 100).cast("long"))
    rng = s.groupBy("is_placed").agg(F.min("h").alias("mn"), F.max("h").alias("mx"))
    rng = rng.select("is_placed",
                     F.when(F.col("mn") == F.col("mx"), F.col("mn") - 50).otherwise(F.col("mn")).alias("lo"),
                     F.when(F.col("mn") == F.col("mx"), F.col("mx") + 50).otherwise(F.col("mx")).alias("hi"))
    b = F.least(F.lit(bins), F.lit(1) + F.floor((F.col("h") - F.col("lo")) * bins / (F.col("hi") - F.col("lo"))))
    counts = s.join(F.broadcast(rng), "is_placed").groupBy("is_placed", b.cast("int").alias("bin")) \
        .agg(F.count(F.lit(1)).alias("students"))
    grid = rng.select("is_placed", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    w = (F.col("hi") - F.col("lo")) / 100.0 / bins
    return grid.join(counts, ["is_placed", "bin"], "left").select(
        F.col("is_placed").cast("int"), "bin",
        (F.col("lo") / 100.0 + (F.col("bin") - 1) * w).alias("bin_low"),
        (F.col("lo") / 100.0 + F.col("bin") * w).alias("bin_high"),
        F.coalesce("students", F.lit(0)).cast("bigint").alias("students"))


def composite_score_box_stats(students: DataFrame, applications: DataFrame) -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR) and outlier counts of the
    composite score for placed and unplaced students."""
    s = _placed_clipped(students, applications)
    q = exact_quantiles(s, "composite_score", [0.25, 0.5, 0.75], ["q1", "median", "q3"], by=["is_placed"])
    iqr = F.col("q3") - F.col("q1")
    j = s.join(F.broadcast(q), "is_placed")
    v = F.col("composite_score")
    inside = (v >= F.col("q1") - 1.5 * iqr) & (v <= F.col("q3") + 1.5 * iqr)
    g = j.groupBy("is_placed", "q1", "median", "q3").agg(
        F.count(F.lit(1)).alias("students"),
        F.min(F.when(inside, v)).alias("whisker_low"), F.max(F.when(inside, v)).alias("whisker_high"))
    out = j.join(g.select("is_placed", "whisker_low", "whisker_high"), "is_placed") \
        .groupBy("is_placed").agg(count_when((v < F.col("whisker_low")) | (v > F.col("whisker_high"))).alias("outliers"))
    return g.join(out, "is_placed").select(F.col("is_placed").cast("int"), "students", "q1", "median", "q3",
                                           "whisker_low", "whisker_high", "outliers")


def cgpa_package_points(students: DataFrame, applications: DataFrame) -> DataFrame:
    """(clipped CGPA, package) points for every positive-package application of a placed student."""
    apps = applications_once(applications)
    placed = apps.where(F.col("st") == ACCEPTED).select("student_id").distinct()
    s = students_once(students).join(placed, "student_id", "left_semi")
    return apps.where(F.col("package_offered_lpa") > 0).join(
        s.select("student_id", clipped_cgpa().alias("cgpa"), "internships_count"), "student_id") \
        .select("application_id", "student_id", "cgpa", "package_offered_lpa", "internships_count")


# ---------------------------------------------------------------------------- skills

def _student_skills(students: DataFrame, applications: DataFrame, distinct: bool) -> DataFrame:
    s = with_student_stats(students, applications)
    arr = skill_set("skills")
    arr = F.array_distinct(arr) if distinct else arr
    return s.select("student_id", "placed", F.explode(arr).alias("skill"))


def skill_placement_rate(students: DataFrame, applications: DataFrame) -> DataFrame:
    """Students holding each skill, how many are placed, and the rate."""
    g = _student_skills(students, applications, True).groupBy(F.col("skill").alias("skill_name")).agg(
        F.count(F.lit(1)).alias("students_with_skill"), F.sum("placed").cast("bigint").alias("placed_with_skill"))
    return g.select("skill_name", "students_with_skill", "placed_with_skill",
                    pct("placed_with_skill", "students_with_skill", 2, "decimal(7,2)").alias("placement_rate_pct"))


def skill_gap(students: DataFrame, applications: DataFrame) -> DataFrame:
    """Occurrences of each skill among placed and unplaced students and the difference."""
    g = _student_skills(students, applications, False).groupBy("skill").agg(
        count_when(F.col("placed") == 1).alias("placed_count"), count_when(F.col("placed") == 0).alias("unplaced_count"))
    return g.select("skill", "placed_count", "unplaced_count",
                    (F.col("placed_count") - F.col("unplaced_count")).alias("advantage_for_placed"))


def top_skills(students: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent skills, counted exactly as written (no trimming or case folding)."""
    s = students_once(students).where(F.col("skills").isNotNull())
    g = s.select(F.explode(split_pipe("skills")).alias("skill")).groupBy("skill").agg(
        F.count(F.lit(1)).alias("occurrences"))
    return g.orderBy(F.col("occurrences").desc(), "skill").limit(k)


def skill_match(students: DataFrame, companies: DataFrame, applications: DataFrame) -> DataFrame:
    """Per applied (student, company) pair sharing a skill: matched skills, the company's
    required skill count and the match percentage over the full required list."""
    pairs = applications_once(applications).select("student_id", "company_id").distinct()
    st = students_once(students).select("student_id", F.array_distinct(skill_set("skills")).alias("ss"))
    co = companies_once(companies).select("company_id", F.array_distinct(skill_set("required_skills")).alias("rs"))
    j = pairs.join(st, "student_id").join(co, "company_id")
    matched = F.size(F.array_intersect(F.coalesce("ss", F.array()), F.coalesce("rs", F.array())))
    req = F.coalesce(F.size("rs"), F.lit(0))
    return j.select("student_id", "company_id", matched.cast("bigint").alias("matched_skills"),
                    req.cast("bigint").alias("required_skills_total")) \
        .where(F.col("matched_skills") >= 1) \
        .withColumn("skill_match_pct", pct("matched_skills", "required_skills_total", 0, "decimal(5,0)"))


# ---------------------------------------------------------------------------- companies

def _accepted_with_companies(companies: DataFrame, applications: DataFrame) -> DataFrame:
    return applications_once(applications).join(companies_once(companies), "company_id")


def top_recruiters(companies: DataFrame, applications: DataFrame, k: int = 10) -> DataFrame:
    """The k (name, sector, size) groups with the most accepted offers."""
    acc = _accepted_with_companies(companies, applications).where(F.col("st") == ACCEPTED)
    g = acc.groupBy("company_name", "sector", "company_size").agg(
        F.count(F.lit(1)).alias("offers_accepted"), mean_exact("package_offered_lpa").alias("avg"))
    return g.orderBy(F.col("offers_accepted").desc(), F.col("company_name").asc_nulls_first(),
                     F.col("sector").asc_nulls_first(), F.col("company_size").asc_nulls_first()).limit(k) \
        .select("company_name", "sector", "company_size", F.col("offers_accepted").alias("total_applications"),
                "offers_accepted", round_to(F.col("avg"), 2, PKG).alias("avg_package_lpa"))


def sector_packages(companies: DataFrame, applications: DataFrame) -> DataFrame:
    """Package statistics per sector over applications that carry a package."""
    j = _accepted_with_companies(companies, applications).where(F.col("package_offered_lpa").isNotNull())
    return j.groupBy("sector").agg(
        F.count_distinct("company_id").alias("companies_count"),
        round_to(mean_exact("package_offered_lpa"), 2, PKG).alias("avg_package_lpa"),
        F.min("package_offered_lpa").cast(PKG).alias("min_package_lpa"),
        F.max("package_offered_lpa").cast(PKG).alias("max_package_lpa"),
        count_when(F.col("st") == ACCEPTED).alias("total_joiners"))


def sector_conversion(companies: DataFrame, applications: DataFrame) -> DataFrame:
    """Applications, accepted offers and conversion percentage per sector."""
    g = _accepted_with_companies(companies, applications).groupBy("sector").agg(
        F.count(F.lit(1)).alias("total_applications"), count_when(F.col("st") == ACCEPTED).alias("offers_made"))
    return g.select("sector", "total_applications", "offers_made",
                    pct("offers_made", "total_applications", 2, "decimal(7,2)").alias("sector_conversion_pct"))


def shortlist_efficiency(companies: DataFrame, applications: DataFrame, min_apps: int = 10) -> DataFrame:
    """Shortlist and selection rates per (name, sector) with at least ``min_apps`` applications."""
    st = F.col("st")
    g = _accepted_with_companies(companies, applications).groupBy("company_name", "sector").agg(
        F.count(F.lit(1)).alias("applications_received"),
        count_when(st.isNotNull() & (st != "Applied")).alias("shortlisted"),
        count_when(st.isin(*OFFER_SET)).alias("selected")).where(F.col("applications_received") >= min_apps)
    return g.select("company_name", "sector", "applications_received", "shortlisted", "selected",
                    pct("shortlisted", "applications_received", 1, "decimal(5,1)").alias("shortlist_rate_pct"),
                    pct("selected", "applications_received", 1, "decimal(5,1)").alias("selection_rate_pct"))


def time_to_offer(applications: DataFrame, companies: DataFrame) -> DataFrame:
    """Days from application to offer per (company name, sector)."""
    j = _accepted_with_companies(companies, applications) \
        .where(F.col("application_date").isNotNull() & F.col("offer_date").isNotNull()) \
        .withColumn("days", F.datediff("offer_date", "application_date"))
    return j.groupBy("company_name", "sector").agg(
        round_to(mean_exact("days"), 0, "decimal(10,0)").alias("avg_days_to_offer"),
        F.min("days").cast("int").alias("min_days"), F.max("days").cast("int").alias("max_days"),
        F.count(F.lit(1)).alias("total_offers"))


def eligibility_gap(companies: DataFrame, students: DataFrame, applications: DataFrame, k: int = 20) -> DataFrame:
    """Per company: eligible students (CGPA and backlog rules), how many applied, the gap;
    the k largest gaps.

    Students are first counted per (cgpa, has-no-backlog): a table bounded by the CGPA
    domain, which is broadcast for the theta join with companies instead of pairing every
    company with every student.
    """
    s = students_once(students).select("student_id", "cgpa", F.coalesce(F.col("backlogs") == 0, F.lit(False)).alias("nb"))
    c = companies_once(companies).select("company_id", "company_name", "sector", "min_cgpa",
                                         F.coalesce(F.col("allows_backlogs") == 1, F.lit(False)).alias("ab"))
    groups = s.groupBy("cgpa", "nb").agg(F.count(F.lit(1)).alias("n"))

    def ok() -> Column:
        return F.coalesce(F.col("cgpa") >= F.col("min_cgpa"), F.lit(False)) & (F.col("ab") | F.col("nb"))
    eligible = c.join(F.broadcast(groups), ok()).groupBy("company_id").agg(F.sum("n").alias("eligible_students"))
    pairs = applications_once(applications).select("student_id", "company_id").distinct()
    applied = pairs.join(s, "student_id").join(c.select("company_id", "min_cgpa", "ab"), "company_id") \
        .where(ok()).groupBy("company_id").agg(F.count(F.lit(1)).alias("students_applied"))
    out = c.join(eligible, "company_id").join(applied, "company_id", "left") \
        .select("company_id", "company_name", "sector", "min_cgpa", F.col("eligible_students").cast("bigint"),
                F.coalesce("students_applied", F.lit(0)).cast("bigint").alias("students_applied"))
    out = out.withColumn("opportunity_gap", F.col("eligible_students") - F.col("students_applied"))
    return out.orderBy(F.col("opportunity_gap").desc(), "company_id").limit(k)


def company_visits(companies: DataFrame) -> DataFrame:
    """Per lower-cased trimmed company name with a dated visit: rows, distinct years, years
    in date order and the mean maximum package."""
    c = companies_once(companies).withColumn("name", F.lower(F.trim("company_name")))
    g = c.groupBy("name").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct(F.year("visit_date")).alias("years_visited"),
        F.sort_array(F.collect_list(F.when(F.col("visit_date").isNotNull(),
                                           F.struct("visit_date", F.year("visit_date").alias("y"))))).alias("vs"),
        mean_exact("package_max_lpa").alias("avg"),
        F.count("visit_date").alias("_dated"))
    return g.where(F.col("_dated") > 0)


def company_repeat_visits(companies: DataFrame) -> DataFrame:
    g = company_visits(companies)
    return g.select(F.col("name").alias("company_name"), "visits", "years_visited",
                    F.array_join(F.transform("vs", lambda x: x["y"].cast("string")), ",").alias("visit_years"),
                    round_to(F.col("avg"), 2, PKG).alias("avg_max_package"))


def company_return_rate(companies: DataFrame) -> DataFrame:
    """Percentage of company names with visits in at least two distinct years."""
    g = company_visits(companies).agg(F.count(F.lit(1)).alias("companies"),
                                      count_when(F.col("years_visited") >= 2).alias("returning"))
    return g.select("companies", "returning", pct("returning", "companies", 2, "decimal(7,2)").alias("return_rate_pct"))


def top_student_per_company(applications: DataFrame, companies: DataFrame, students: DataFrame) -> DataFrame:
    """Per company, the applicant with the highest interview score (ties: smallest id)."""
    a = applications_once(applications).where(F.col("interview_score").isNotNull())
    a = a.join(students_once(students).select("student_id", "name"), "student_id") \
        .join(companies_once(companies).select("company_id", "company_name"), "company_id")
    best = a.groupBy("company_id").agg(F.min_by(F.struct("company_name", "student_id", "name", "interview_score"),
                                                F.struct((-F.col("interview_score")).alias("s"), "application_id")).alias("b"))
    return best.select("company_id", "b.company_name", "b.student_id", "b.name", "b.interview_score")


# ---------------------------------------------------------------------------- applications

def status_funnel(applications: DataFrame) -> DataFrame:
    """Applications per status in funnel order with share of all applications, plus the
    shortlist, offer and accept conversion rates on every row."""
    a = applications_once(applications)
    st = F.col("st")
    counts = a.agg(F.count(F.lit(1)).alias("_total"),
                   *[count_when(st == s).alias(f"_c{i}") for i, s in enumerate(STATUSES)])
    known = sum(F.col(f"_c{i}") for i in range(8))
    short = known - F.col("_c0") - F.col("_c7")
    offered = F.col("_c4") + F.col("_c5") + F.col("_c6")

    def rate(n: Column, d: Column) -> Column:
        return F.round(F.try_divide(n.cast("decimal(20,0)"), d.cast("decimal(20,0)")), 4).cast("decimal(7,4)")
    stages = F.array(*[F.struct(F.lit(i + 1).alias("stage_order"), F.lit(s).alias("status"),
                                F.col(f"_c{i}").alias("applications")) for i, s in enumerate(STATUSES)])
    return counts.select(F.explode(stages).alias("x"), "_total", rate(short, known).alias("shortlist_rate"),
                         rate(offered, short).alias("offer_rate"), rate(F.col("_c5"), offered).alias("accept_rate")) \
        .select(F.col("x.stage_order").cast("int").alias("stage_order"), "x.status", "x.applications",
                pct(F.col("x.applications"), F.col("_total"), 2, "decimal(7,2)").alias("pct_of_total"),
                "shortlist_rate", "offer_rate", "accept_rate")


def monthly_application_trend(applications: DataFrame) -> DataFrame:
    """Monthly applications by outcome with a three-row rolling mean and month-over-month growth."""
    st = F.col("st")
    m = applications_once(applications).groupBy(F.date_format("application_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("total_applications"), count_when(st == "Selected").alias("selected"),
        count_when(st == "Rejected").alias("rejected"), count_when(st == ACCEPTED).alias("offers_accepted"))
    # One row per month: bounded by the calendar.
    w = Window.orderBy("month")
    w3 = w.rowsBetween(-2, 0)
    prev = F.lag("total_applications").over(w)
    return m.select("month", "total_applications", "selected", "rejected", "offers_accepted",
                    round_to(ratio(F.sum("total_applications").over(w3), F.count("total_applications").over(w3)), 2,
                             "decimal(14,2)").alias("rolling_3_avg"),
                    prev.alias("prev_month_total"),
                    pct(F.col("total_applications") - prev, prev, 2, "decimal(9,2)").alias("mom_growth_pct"))


def furthest_stage(applications: DataFrame) -> DataFrame:
    """Students per best status reached (priority order; NULL below all)."""
    order = [ACCEPTED, "Offer Declined", "Selected", "Interviewed", "Interview Scheduled", "Shortlisted",
             "Applied", "Rejected"]
    prio = F.lit(0)
    for i, s in enumerate(reversed(order)):
        prio = F.when(F.col("st") == s, F.lit(i + 1)).otherwise(prio)
    best = applications_once(applications).groupBy("student_id").agg(F.max_by("st", prio).alias("status"))
    return best.groupBy("status").agg(F.count(F.lit(1)).alias("students_at_stage"))


def package_distribution(applications: DataFrame) -> DataFrame:
    """Quartile (equal-count tiles by package then id), percent rank and deviation from the
    mean for every offered package, computed with distributed ordering."""
    a = applications_once(applications).where(F.col("package_offered_lpa").isNotNull()) \
        .select("application_id", "student_id", "package_offered_lpa")
    stats = a.agg(F.count(F.lit(1)).alias("_n"), mean_exact("package_offered_lpa").alias("_mean"))
    q = with_ntile(a, [F.col("package_offered_lpa").asc(), F.col("application_id").asc()], 4, "quartile")
    r = with_rank(q, "package_offered_lpa", "_r")
    return r.crossJoin(F.broadcast(stats)).select(
        "application_id", "student_id", "package_offered_lpa", "quartile",
        F.when(F.col("_n") <= 1, F.lit(0.0)).otherwise((F.col("_r") - 1) / (F.col("_n") - 1)).alias("percentile_rank"),
        F.round(F.col("package_offered_lpa") - F.col("_mean"), 2).cast("decimal(10,2)").alias("deviation_from_avg"))


def first_vs_latest(applications: DataFrame) -> DataFrame:
    """Status of each student's first and latest application and whether the package improved."""
    a = applications_once(applications)
    rec = F.struct("application_id", "st", "package_offered_lpa")
    g = a.groupBy("student_id").agg(F.min_by(rec, F.struct("application_date", "application_id")).alias("f"),
                                    F.max_by(rec, F.struct("application_date", "application_id")).alias("l"))
    improved = F.coalesce(F.col("l.package_offered_lpa") > F.col("f.package_offered_lpa"), F.lit(False))
    return g.where(F.col("f.application_id") != F.col("l.application_id")).select(
        "student_id", F.col("f.st").alias("first_app_status"), F.col("l.st").alias("latest_app_status"),
        F.when(improved, "Improved").otherwise("Same/Declined").alias("package_trend"))


def offer_declines(students: DataFrame, applications: DataFrame) -> DataFrame:
    """Declined against accepted offers per (branch, college)."""
    st = F.col("st")
    a = applications_once(applications).where(st.isin(ACCEPTED, "Offer Declined"))
    j = a.join(students_once(students).select("student_id", "branch", "college"), "student_id")
    g = j.groupBy(branch_key().alias("branch"), F.trim("college").alias("college")).agg(
        count_when(st == "Offer Declined").alias("declined_offers"),
        mean_exact(F.when(st == "Offer Declined", F.col("package_offered_lpa"))).alias("avg"),
        count_when(st == ACCEPTED).alias("accepted_offers"))
    return g.select("branch", "college", "declined_offers", round_to(F.col("avg"), 2, PKG).alias("avg_declined_package"),
                    "accepted_offers",
                    pct("declined_offers", F.col("declined_offers") + F.col("accepted_offers"), 2, "decimal(7,2)")
                    .alias("decline_rate_pct"))


def best_paid_branch(students: DataFrame, applications: DataFrame) -> DataFrame:
    """The branch with the highest mean accepted package."""
    a = applications_once(applications).where(F.col("st") == ACCEPTED)
    j = a.join(students_once(students).select("student_id", "branch"), "student_id")
    g = j.groupBy(branch_key().alias("branch")).agg(round_to(mean_exact("package_offered_lpa"), 2, PKG).alias("avg_pkg"))
    return g.orderBy(F.col("avg_pkg").desc_nulls_last(), F.col("branch").asc_nulls_first()).limit(1)


def branch_status_matrix(students: DataFrame, applications: DataFrame) -> DataFrame:
    """Zero-filled application counts by branch and status (one column per status)."""
    a = applications_once(applications).join(students_once(students).select("student_id", "branch"), "student_id")
    st = F.col("st")
    names = [s.lower().replace(" ", "_") for s in STATUSES]
    return a.groupBy(branch_key().alias("branch")).agg(
        *[count_when(st == s).alias(n) for s, n in zip(STATUSES, names)],
        count_when(st.isNull()).alias("unknown_status"))


def placement_kpi_summary(students: DataFrame, applications: DataFrame, companies: DataFrame) -> DataFrame:
    """One executive row over existing students and their applications."""
    s = students_once(students).select("student_id")
    a = applications_once(applications).join(s, "student_id", "left_semi")
    known_companies = a.join(companies_once(companies).select("company_id"), "company_id", "left_semi")
    st = F.col("st")
    pkg = F.col("package_offered_lpa")
    app_agg = a.agg(F.count(F.lit(1)).alias("total_applications"),
                    F.count_distinct(F.when(st == ACCEPTED, F.col("student_id"))).alias("placed_students"),
                    mean_exact(F.when(st == ACCEPTED, pkg)).alias("_avg"),
                    F.max(pkg).alias("_max"), F.min(F.when(st == ACCEPTED, pkg)).alias("_min"))
    comp = known_companies.agg(F.count_distinct("company_id").alias("total_companies"))
    stu = s.agg(F.count(F.lit(1)).alias("total_registered_students"))
    return stu.crossJoin(comp).crossJoin(app_agg).select(
        "total_registered_students", "total_companies", "total_applications", "placed_students",
        pct("placed_students", "total_registered_students", 2, "decimal(7,2)").alias("overall_placement_pct"),
        round_to(F.col("_avg"), 2, PKG).alias("avg_package_lpa"), F.col("_max").cast(PKG).alias("highest_package_lpa"),
        F.col("_min").cast(PKG).alias("lowest_package_lpa"))


def placement_kpis(students: DataFrame, companies: DataFrame, applications: DataFrame) -> DataFrame:
    """The headline KPI list as (kpi, text value) rows."""
    a = applications_once(applications)
    st, pkg = F.col("st"), F.col("package_offered_lpa")
    agg = a.agg(F.count(F.lit(1)).alias("apps"), count_when(st == ACCEPTED).alias("acc"),
                mean_exact(F.when(st == ACCEPTED, pkg)).alias("avg"), F.max(pkg).alias("mx"))
    n_s = students_once(students).agg(F.count(F.lit(1)).alias("stu"))
    n_c = companies_once(companies).agg(F.count(F.lit(1)).alias("comp"))
    j = n_s.crossJoin(n_c).crossJoin(agg)

    def two(c: Column) -> Column:
        # A decimal with scale 2 prints with exactly two places and no grouping.
        return c.cast("decimal(20,2)").cast("string")
    items = [("Total Students", F.col("stu").cast("string")), ("Total Companies", F.col("comp").cast("string")),
             ("Total Applications", F.col("apps").cast("string")), ("Offers Accepted", F.col("acc").cast("string")),
             ("Overall Placement %", two(pct("acc", "stu", 2))), ("Average Package (LPA)", two(F.round("avg", 2))),
             ("Highest Package (LPA)", two(F.col("mx")))]
    arr = F.array(*[F.struct(F.lit(k).alias("kpi"), F.when(v.isNotNull(), v).alias("value")) for k, v in items])
    return j.select(F.explode(arr).alias("x")).select("x.kpi", "x.value")


# ---------------------------------------------------------------------------- interviews

def interview_type_stats(interviews: DataFrame) -> DataFrame:
    """Per interview type: count, mean score, passes, fails and pass rate."""
    r = F.col("result")
    g = interviews_once(interviews).groupBy("interview_type").agg(
        F.count(F.lit(1)).alias("total_interviews"), round_to(mean_exact("score"), 2, "decimal(7,2)").alias("avg_score"),
        count_when(r == "Pass").alias("pass_count"), count_when(r == "Fail").alias("fail_count"))
    return g.select("interview_type", "total_interviews", "avg_score", "pass_count", "fail_count",
                    pct("pass_count", "total_interviews", 2, "decimal(7,2)").alias("pass_rate_pct"))


def round_progression(interviews: DataFrame) -> DataFrame:
    """Per (round, type): interviews, passes, pass rate, mean score and mean duration."""
    g = interviews_once(interviews).groupBy("round_number", "interview_type").agg(
        F.count(F.lit(1)).alias("students_reached_round"), count_when(F.col("result") == "Pass").alias("passed"),
        round_to(mean_exact("score"), 2, "decimal(7,2)").alias("avg_score"),
        round_to(mean_exact("duration_minutes"), 0, "decimal(10,0)").alias("avg_duration_mins"))
    return g.select("round_number", "interview_type", "students_reached_round", "passed",
                    pct("passed", "students_reached_round", 2, "decimal(7,2)").alias("pass_rate_pct"),
                    "avg_score", "avg_duration_mins")


def interview_difficulty(companies: DataFrame, applications: DataFrame, interviews: DataFrame,
                         min_interviews: int = 5) -> DataFrame:
    """Per (company name, sector) with enough interviews: mean score, duration, fail rate."""
    i = interviews_once(interviews).join(applications_once(applications).select("application_id", "company_id"),
                                         "application_id")
    j = i.join(companies_once(companies).select("company_id", "company_name", "sector"), "company_id")
    g = j.groupBy("company_name", "sector").agg(
        F.count(F.lit(1)).alias("total_rounds_conducted"),
        round_to(mean_exact("score"), 2, "decimal(7,2)").alias("avg_interview_score"),
        round_to(mean_exact("duration_minutes"), 0, "decimal(10,0)").alias("avg_duration_mins"),
        count_when(F.col("result") == "Fail").alias("_fails")).where(F.col("total_rounds_conducted") >= min_interviews)
    return g.select("company_name", "sector", "total_rounds_conducted", "avg_interview_score", "avg_duration_mins",
                    (F.col("_fails") * 100.0 / F.col("total_rounds_conducted")).alias("fail_rate_pct"))


def student_drillthrough(students: DataFrame, applications: DataFrame, interviews: DataFrame,
                         companies: DataFrame) -> DataFrame:
    """Per application of an existing student: company, status, package and interview summary."""
    iv = interviews_once(interviews).groupBy("application_id").agg(
        F.count(F.lit(1)).alias("interview_rounds"), F.max("score").alias("best_interview_score"),
        F.max_by("result", F.struct("round_number", "interview_id")).alias("last_result"))
    a = applications_once(applications).join(
        students_once(students).select("student_id", F.trim("name").alias("student_name"), "branch"), "student_id")
    j = a.join(companies_once(companies).select("company_id", "company_name"), "company_id", "left") \
        .join(iv, "application_id", "left")
    return j.select("student_id", "student_name", "branch", "application_id", "application_date", "company_name",
                    "status", "package_offered_lpa", F.coalesce("interview_rounds", F.lit(0)).cast("bigint")
                    .alias("interview_rounds"), "best_interview_score", "last_result")


# ---------------------------------------------------------------------------- measures

def _measure_frame(students: DataFrame, applications: DataFrame) -> DataFrame:
    """Per student: branch key, state, passout year, skills and application facts."""
    st = F.col("st")
    apps = applications_once(applications)
    per = apps.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("apps"), count_when(st == ACCEPTED).alias("acc"),
        count_when(st.isNull() | (st != "Applied")).alias("not_applied"),
        F.sum(F.when(st.isin(*OFFER_SET), F.col("package_offered_lpa"))).alias("offer_pkg_sum"),
        F.count(F.when(st.isin(*OFFER_SET), F.col("package_offered_lpa"))).alias("offer_pkg_n"),
        F.sum(F.datediff("offer_date", "application_date")).alias("days_sum"),
        F.count(F.datediff("offer_date", "application_date")).alias("days_n"))
    s = students_once(students).join(per, "student_id", "left")
    return s.fillna(0, ["apps", "acc", "not_applied", "offer_pkg_n", "days_n"])


def placement_measures(students: DataFrame, applications: DataFrame, skill: str = "python") -> DataFrame:
    """Dashboard placement measures per branch (upper-cased, NULL as 'UNKNOWN')."""
    s = _measure_frame(students, applications).withColumn(
        "branch", F.coalesce(branch_key(), F.lit("UNKNOWN")))
    has_skill = F.coalesce(F.lower(F.col("skills")).contains(skill.lower()), F.lit(False))
    g = s.groupBy("branch").agg(
        F.count(F.lit(1)).alias("n"), F.sum("acc").alias("acc"), F.sum("apps").alias("apps"),
        F.sum("not_applied").alias("na"), F.sum("offer_pkg_sum").alias("ops"), F.sum("offer_pkg_n").alias("opn"),
        F.sum("days_sum").alias("ds"), F.sum("days_n").alias("dn"),
        count_when(F.col("acc") == 0).alias("unplaced"),
        count_when(has_skill).alias("sk_n"), F.sum(F.when(has_skill, F.col("acc"))).alias("sk_acc"))
    rate = div0(F.col("acc"), F.col("n"))
    out = g.select("branch", rate.alias("placement_rate"),
                   F.try_divide(F.col("ops").cast("double"), F.col("opn").cast("double")).alias("avg_package"),
                   (div0(F.col("acc"), F.col("apps")) * 100.0).alias("conversion_rate"),
                   (div0(F.col("na"), F.col("apps")) * 100.0).alias("shortlist_rate"),
                   F.try_divide(F.col("ds").cast("double"), F.col("dn").cast("double")).alias("days_to_offer"),
                   F.col("unplaced").cast("bigint"),
                   (div0(F.coalesce(F.col("sk_acc"), F.lit(0)), F.col("sk_n")) - rate).alias("skill_boost"))
    # One row per branch: the ranking window is bounded by the number of branches.
    return out.withColumn("branch_rank", F.dense_rank().over(Window.orderBy(F.col("placement_rate").desc())).cast("int")) \
        .select("branch", "placement_rate", "avg_package", "conversion_rate", "shortlist_rate", "days_to_offer",
                "unplaced", "branch_rank", "skill_boost")


def placement_rate_by_state(students: DataFrame, applications: DataFrame, branches: list[str] | None = None,
                            passout_years: list[int] | None = None) -> DataFrame:
    """Placement measures per student state under optional branch and passout-year slicers;
    the slicers select students and applications follow them."""
    s = _measure_frame(students, applications)
    if branches:
        s = s.where(branch_key().isin(*[b.strip().upper() for b in branches]))
    if passout_years:
        s = s.where(F.col("passout_year").isin(*passout_years))
    g = s.groupBy("state").agg(F.count(F.lit(1)).alias("students"), F.sum("acc").alias("acc"),
                               F.sum("apps").alias("apps"), F.sum("not_applied").alias("na"))
    return g.select("state", "students", div0(F.col("acc"), F.col("students")).alias("placement_rate"),
                    (div0(F.col("acc"), F.col("apps")) * 100.0).alias("conversion_rate"),
                    (div0(F.col("na"), F.col("apps")) * 100.0).alias("shortlist_rate"))


def placement_period_measures(applications: DataFrame, as_of: str | None = None) -> DataFrame:
    """Month-to-date applications against the previous month and year-to-date offered
    package value (crore), at ``as_of`` (default: the latest application date)."""
    a = applications_once(applications).select("application_date", "offer_date", "package_offered_lpa")
    if as_of is None:
        anchor = a.agg(F.max("application_date").alias("as_of"))
    else:
        anchor = a.sparkSession.range(1).select(F.lit(as_of).cast("date").alias("as_of"))
    j = a.crossJoin(F.broadcast(anchor))
    d, o, t = F.col("application_date"), F.col("offer_date"), F.col("as_of")
    month0 = F.trunc(t, "month")
    g = j.agg(count_when((d >= month0) & (d <= t)).alias("mtd_applications"),
              count_when((d >= F.add_months(month0, -1)) & (d < month0)).alias("prev_month_applications"),
              F.sum(F.when((o >= F.trunc(t, "year")) & (o <= t), F.col("package_offered_lpa"))).alias("_ytd"))
    g = anchor.crossJoin(g)
    prev = F.col("prev_month_applications")
    return g.select("as_of", F.coalesce("mtd_applications", F.lit(0)).cast("bigint").alias("mtd_applications"),
                    F.coalesce(prev, F.lit(0)).cast("bigint").alias("prev_month_applications"),
                    F.when(F.coalesce(prev, F.lit(0)) == 0, F.lit(0.0))
                    .otherwise((F.col("mtd_applications") - prev) * 100.0 / prev).alias("mom_growth_pct"),
                    (F.coalesce(F.col("_ytd"), F.lit(0)) / 100).cast("decimal(20,4)").alias("ytd_package_cr"))


def approx_package_quantiles(applications: DataFrame, companies: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Approximate package quartiles and 90th percentile per sector from mergeable
    quantile sketches; every returned value is one of the sector's packages."""
    j = _accepted_with_companies(companies, applications).where(F.col("package_offered_lpa").isNotNull())
    accuracy = int(round(1.0 / rank_error)) * 10
    g = j.groupBy("sector").agg(F.count(F.lit(1)).alias("rows"),
                                F.percentile_approx("package_offered_lpa", [0.25, 0.5, 0.75, 0.9], accuracy).alias("q"))
    return g.select("sector", "rows", *[F.col("q")[i].cast("decimal(6,2)").alias(n)
                                        for i, n in enumerate(["p25", "p50", "p75", "p90"])])
