"""Jobs: each binds one query to the raw tables under a folder.

Every function takes ``(spark, base_dir)``, reads the Parquet tables it needs from
``base_dir`` with their declared schemas, and returns the query's DataFrame. Jobs that keep
a table or a report write them to a new folder under ``tables/<job>`` of the shared storage
and return the table as written. The queries themselves live in ``tessera.plans`` and take DataFrames, so they run
unchanged over any source (Parquet, CSV, a catalog table, a stream's micro-batch).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ordering import checkpointed
from tessera.operators.quality import null_profile as profile_tables
from tessera.plans import affinity, brand, cubes, forecast, loading, ml, placement, ranking, retail, runs
from tessera.plans.explanations import explain
from tessera.session import shared_dir
from tessera.sources.tables import SCHEMAS, read_csv, read_table, write_csv
from tessera.streaming import candidates, crisis, sales
from tessera.streaming.sinks import land

Job = Callable[[SparkSession, str], DataFrame]


def _t(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]


def _run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of a job, under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/tables/{job}/run-{uuid.uuid4().hex}"


def _written(df: DataFrame, folder: str) -> DataFrame:
    """``df`` written as Parquet to a new folder, and read from there."""
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _query(plan: Callable[..., DataFrame], *tables: str) -> Job:
    """The job that applies ``plan`` to these tables."""
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return plan(*_t(spark, base_dir, *tables))
    return job


def _on_clean_sales(plan: Callable[[DataFrame], DataFrame]) -> Job:
    """The job that applies ``plan`` to the clean sales."""
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return plan(_clean(spark, base_dir))
    return job


# ------------------------------------------------------------------------------ retail

monthly_revenue = _query(retail.monthly_revenue, "purchases")
top_products = _query(retail.top_products, "products", "purchases")
category_performance = _query(retail.category_performance, "products", "purchases")
segment_ltv = _query(retail.segment_ltv, "customers")
regional_revenue = _query(retail.regional_revenue, "purchases")
category_returns = _query(retail.category_returns, "purchases", "products")
channel_performance = _query(retail.channel_performance, "purchases")
revenue_yoy = _query(retail.revenue_yoy, "purchases")
season_revenue = _query(retail.season_revenue, "purchases")
payment_mix = _query(retail.payment_mix, "purchases")
customer_acquisition = _query(retail.customer_acquisition, "customers")
reorder_alerts = _query(retail.reorder_alerts, "products", "purchases")
customer_pareto = _query(retail.customer_pareto, "purchases")
top_product_per_category = _query(retail.top_product_per_category, "products", "purchases")
repeat_buyer_rate = _query(retail.repeat_buyer_rate, "purchases")
churned_customers = _query(retail.churned_customers, "purchases")
cohort_activity = _query(retail.cohort_activity, "purchases")
_clean = _query(retail.clean_sales, "purchases", "products")


def clean_sales(spark, base_dir):
    """Write the clean sales table and, beside it, how many rows were removed as outliers."""
    folder = _run_dir(spark, "clean_sales")
    clean = _written(_clean(spark, base_dir), f"{folder}/sales")
    _written(retail.outlier_report(*_t(spark, base_dir, "purchases"), clean), f"{folder}/outliers")
    return clean


retail_kpis = _on_clean_sales(retail.retail_kpis)


def rfm_segments(spark, base_dir):
    """Write the customer RFM table."""
    return _written(retail.rfm_segments(_clean(spark, base_dir)), _run_dir(spark, "rfm_segments"))


def rfm_segment_summary(spark, base_dir):
    return retail.rfm_segment_summary(retail.rfm_segments(_clean(spark, base_dir)))


rfm_ntile_segments = _query(retail.rfm_ntile_segments, "purchases")
cohort_retention = _on_clean_sales(retail.cohort_retention)
cohort_lifetime_value = _on_clean_sales(retail.cohort_lifetime_value)
revenue_breakdown = _on_clean_sales(retail.revenue_breakdown)
monthly_revenue_series = _on_clean_sales(retail.monthly_revenue_series)
product_companions = _query(affinity.product_companions, "purchases")
retail_measures = _query(retail.retail_measures, "purchases", "products")
retail_measure_cube = _query(cubes.retail_measure_cube, "purchases", "products")
retail_period_measures = _query(retail.retail_period_measures, "purchases")
approx_sales_trim_bounds = _query(retail.approx_sales_trim_bounds, "purchases")
approx_monthly_active_customers = _query(retail.approx_monthly_active_customers, "purchases")


def retail_csv_import(spark, base_dir):
    """Export the retail tables as CSV files and join purchases to names from those files alone."""
    names, folder = ["purchases", "products", "customers"], _run_dir(spark, "retail_csv")
    for name, table in zip(names, _t(spark, base_dir, *names)):
        write_csv(table, f"{folder}/{name}")
    return retail.named_purchases(*[read_csv(spark, f"{folder}/{name}", name) for name in names])


# ------------------------------------------------------------------------------ placement

placement_by_branch = _query(placement.placement_by_branch, "students", "applications")
top_recruiters = _query(placement.top_recruiters, "companies", "applications")
cgpa_band_outcomes = _query(placement.cgpa_band_outcomes, "students", "applications")
sector_packages = _query(placement.sector_packages, "companies", "applications")
monthly_application_trend = _query(placement.monthly_application_trend, "applications")
multi_offer_students = _query(placement.multi_offer_students, "students", "applications")
unplaced_profiles = _query(placement.unplaced_profiles, "students", "applications")
never_shortlisted = _query(placement.never_shortlisted, "students", "applications")
stuck_applicants = _query(placement.stuck_applicants, "students", "applications")
eligibility_gap = _query(placement.eligibility_gap, "companies", "students", "applications")
placement_period_measures = _query(placement.placement_period_measures, "applications")
interview_type_stats = _query(placement.interview_type_stats, "interviews")
interview_difficulty = _query(placement.interview_difficulty, "companies", "applications", "interviews")
internship_outcomes = _query(placement.internship_outcomes, "students", "applications")
skill_placement_rate = _query(placement.skill_placement_rate, "students", "applications")
package_ranks = _query(placement.package_ranks, "students", "applications")
furthest_stage = _query(placement.furthest_stage, "applications")
package_distribution = _query(placement.package_distribution, "applications")
first_vs_latest = _query(placement.first_vs_latest, "applications")
company_repeat_visits = _query(placement.company_repeat_visits, "companies")
company_recommendations = _query(affinity.company_recommendations, "students", "companies", "applications")
skill_match = _query(placement.skill_match, "students", "companies", "applications")
batch_outcomes = _query(placement.batch_outcomes, "students", "applications")
placement_kpi_summary = _query(placement.placement_kpi_summary, "students", "applications", "companies")
time_to_offer = _query(placement.time_to_offer, "applications", "companies")
offer_declines = _query(placement.offer_declines, "students", "applications")
branch_band_matrix = _query(placement.branch_band_matrix, "students", "applications")
college_year_outcomes = _query(placement.college_year_outcomes, "students", "applications")
top_students = _query(placement.top_students, "students", "applications")
shortlist_efficiency = _query(placement.shortlist_efficiency, "companies", "applications")
round_progression = _query(placement.round_progression, "interviews")
sector_conversion = _query(placement.sector_conversion, "companies", "applications")
skill_gap = _query(placement.skill_gap, "students", "applications")
top_skills = _query(placement.top_skills, "students")
placement_likelihood = _query(placement.placement_likelihood, "students")
branch_package_summary = _query(placement.branch_package_summary, "students", "applications")
best_paid_branch = _query(placement.best_paid_branch, "students", "applications")
top_student_per_company = _query(placement.top_student_per_company, "applications", "companies", "students")
cgpa_package_points = _query(placement.cgpa_package_points, "students", "applications")
branch_parity = _query(placement.branch_parity, "students", "applications")
company_return_rate = _query(placement.company_return_rate, "companies")
placement_rate_by_band = _query(placement.placement_rate_by_band, "students", "applications")
branch_status_matrix = _query(placement.branch_status_matrix, "students", "applications")
placement_rate_by_state = _query(placement.placement_rate_by_state, "students", "applications")


def student_feature_table(spark, base_dir):
    """Write the student feature table."""
    features = placement.student_feature_table(*_t(spark, base_dir, "students", "applications"))
    return _written(features, _run_dir(spark, "student_features"))


cgpa_outlier_report = _query(placement.cgpa_outlier_report, "students")
cgpa_histogram = _query(placement.cgpa_histogram, "students", "applications")
composite_score_box_stats = _query(placement.composite_score_box_stats, "students", "applications")
student_drillthrough = _query(placement.student_drillthrough, "students", "applications", "interviews", "companies")
status_funnel = _query(placement.status_funnel, "applications")
placement_kpis = _query(placement.placement_kpis, "students", "companies", "applications")
placement_measures = _query(placement.placement_measures, "students", "applications")
placement_measure_cube = _query(cubes.placement_measure_cube, "students", "companies", "applications")
approx_package_quantiles = _query(placement.approx_package_quantiles, "applications", "companies")


# ------------------------------------------------------------------------------ brand

def posts_load_dedup(spark, base_dir):
    """Write the current posts table, merged from all loads."""
    return _written(brand.posts_load_dedup(*_t(spark, base_dir, "posts")), _run_dir(spark, "current_posts"))


sentiment_distribution = _query(brand.sentiment_distribution, "posts")
monthly_sentiment = _query(brand.monthly_sentiment, "posts")
platform_sentiment = _query(brand.platform_sentiment, "posts")
viral_negative_posts = _query(brand.viral_negative_posts, "posts")
category_complaints = _query(brand.category_complaints, "posts")
category_negativity = _query(brand.category_negativity, "posts")
verified_influence = _query(brand.verified_influence, "posts")
sentiment_volatility = _query(brand.sentiment_volatility, "brand_metrics")
weekly_sentiment_change = _query(brand.weekly_sentiment_change, "posts")
brand_head_to_head = _query(brand.brand_head_to_head, "posts")
country_brand_rank = _query(brand.country_brand_rank, "posts")
sentiment_spikes = _query(brand.sentiment_spikes, "posts")
weighted_sentiment = _query(brand.weighted_sentiment, "posts")
share_of_voice = _query(brand.share_of_voice, "posts")
hourly_negativity = _query(brand.hourly_negativity, "posts")
crisis_index = _query(brand.crisis_index, "posts")
negative_word_counts = _query(brand.negative_word_counts, "posts")
engagement_sample = _query(brand.engagement_sample, "posts")
brand_measures = _query(brand.brand_measures, "posts")
brand_measure_cube = _query(cubes.brand_measure_cube, "posts")
brand_kpi_status = _query(brand.brand_kpi_status, "posts")


def post_text_cleaning(spark, base_dir):
    """Write the posts with their clean text and the mean word counts before and after."""
    posts, folder = *_t(spark, base_dir, "posts"), _run_dir(spark, "clean_posts")
    cleaned = _written(brand.posts_with_clean_text(posts), f"{folder}/posts")
    _written(brand.cleaning_report(posts), f"{folder}/word_counts")
    return cleaned.select("post_id", "clean_text", "word_count_clean")


post_sentiment_scoring = _query(brand.post_sentiment_scoring, "posts")
scored_brand_summary = _query(brand.scored_brand_summary, "posts")
stored_score_accuracy = _query(brand.stored_score_accuracy, "posts")
sarcasm_review_queue = _query(brand.sarcasm_review_queue, "posts")


# ------------------------------------------------------------------------------ loading and profiling

def placement_tables_load(spark, base_dir):
    names = ["students", "companies", "applications", "interviews"]
    tables = dict(zip(names, _t(spark, base_dir, *names)))
    violations = loading.placement_violations(**tables)
    return loading.write_typed_tables(tables, violations, _run_dir(spark, "placement_tables"))


def retail_tables_load(spark, base_dir):
    names = ["products", "customers", "purchases"]
    tables = dict(zip(names, _t(spark, base_dir, *names)))
    violations = loading.retail_violations(**tables)
    return loading.write_typed_tables(tables, violations, _run_dir(spark, "retail_tables"))


def sentiment_tables_check(spark, base_dir):
    out = _run_dir(spark, "sentiment_checks")
    loading.sentiment_violations(*_t(spark, base_dir, "posts", "brand_metrics")) \
        .write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def null_profile(spark, base_dir):
    names = ["students", "companies", "applications", "interviews", "posts", "brand_metrics", "products",
             "customers", "purchases", "candidate_feed"]
    return profile_tables({n: read_table(spark, base_dir, n) for n in names if n in SCHEMAS})


# ------------------------------------------------------------------------------ candidate ranking

def candidate_feed_validation(spark, base_dir):
    """Write every line's outcome, the rejected lines with their reason, and lines per outcome."""
    feed, folder = *_t(spark, base_dir, "candidate_feed"), _run_dir(spark, "feed_validation")
    outcomes = _written(ranking.candidate_feed_validation(feed), f"{folder}/outcomes")
    _written(ranking.rejected_lines(feed, outcomes), f"{folder}/quarantine")
    _written(ranking.validation_report(outcomes), f"{folder}/counts")
    return outcomes


_scored = _query(ranking.scored, "candidate_feed")


def candidate_title_relevance(spark, base_dir):
    return _scored(spark, base_dir).select("candidate_id", "current_title", "title_score")


def candidate_experience_score(spark, base_dir):
    return _scored(spark, base_dir).select("candidate_id", "years", "experience_score")


def candidate_employer_mix(spark, base_dir):
    return _scored(spark, base_dir).select("candidate_id", "total_months", "product_months", "product_ratio",
                                           "background")


def candidate_behaviour_multiplier(spark, base_dir):
    return _scored(spark, base_dir).select("candidate_id", "behaviour_multiplier")


def candidate_risk_penalty(spark, base_dir):
    return _scored(spark, base_dir).select("candidate_id", "risk_penalty")


def candidate_availability_factors(spark, base_dir):
    return _scored(spark, base_dir).select("candidate_id", "inactivity_factor", "notice_factor")


def candidate_keyword_signals(spark, base_dir):
    return ranking.keyword_signals(_scored(spark, base_dir))


def candidate_fraud_tiers(spark, base_dir):
    return _scored(spark, base_dir).select("candidate_id", F.col("fraud.tier").alias("fraud_tier"),
                                           F.col("fraud.factor").alias("fraud_factor"),
                                           F.col("fraud.reason").alias("reason"))


def technical_fit_score(spark, base_dir):
    return _scored(spark, base_dir).select("candidate_id", "title_score", "experience_score", "product_ratio",
                                           *[f"{n}_score" for n in ranking.KEYWORD_FAMILIES], "technical_score")


def candidate_score_breakdown(spark, base_dir):
    return ranking.score_breakdown(_scored(spark, base_dir))


def leaderboard_explanations(spark, base_dir):
    top = explain(ranking.leaderboard(_scored(spark, base_dir)), list(ranking.KEYWORD_FAMILIES))
    return top.select("candidate_id", "rank", "final_score", "reasoning")


def candidate_leaderboard(spark, base_dir):
    """Rank the feed, write the leaderboard file and its audit, and return it as written."""
    board = ranking.ranked_leaderboard(*_t(spark, base_dir, "candidate_feed"))
    folder = _run_dir(spark, "leaderboard")
    path = f"{folder}/board"
    ranking.write_leaderboard(board, path)
    _written(ranking.audit_leaderboard(ranking.read_lines(spark, path)), f"{folder}/audit")
    return spark.read.option("header", True).option("escape", '"').csv(path)


def leaderboard_audit(spark, base_dir):
    """Write the leaderboard, read the file back as text and list every rule it breaks."""
    board = ranking.ranked_leaderboard(*_t(spark, base_dir, "candidate_feed"))
    path = _run_dir(spark, "leaderboard")
    ranking.write_leaderboard(board, path)
    return ranking.audit_leaderboard(ranking.read_lines(spark, path))


# ------------------------------------------------------------------------------ streaming

def _stream_dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    root = _run_dir(spark, job)
    return f"{root}/checkpoint", f"{root}/output"


def _table_files(base_dir: str, table: str) -> str:
    """A pattern for a table to stream, be it one file or a folder of part files."""
    return f"{base_dir}/{{{table}}}.parquet"


def stream_crisis_alerts(spark, base_dir):
    checkpoint, output = _stream_dirs(spark, "crisis_alerts")
    return crisis.run_crisis_alerts(spark, _table_files(base_dir, "posts"), checkpoint, output)


def stream_crisis_alerts_restart(spark, base_dir, stop_at="2023-07-01 00:00:00", files=4):
    """Keep the alerts over posts landed up to ``stop_at``, stop, and go on with the rest:
    the whole alert table at the stop and at the end."""
    posts, root = *_t(spark, base_dir, "posts"), _run_dir(spark, "crisis_alerts_restart")
    stop = F.lit(stop_at).cast("timestamp_ntz")
    tables = []
    for phase, arrived in (("stopped", F.col("collected_at") < stop), ("final", F.col("collected_at") >= stop)):
        land(posts.where(arrived), f"{root}/landing", "collected_at", files)
        alerts = crisis.run_crisis_alerts(spark, f"{root}/landing", f"{root}/checkpoint", f"{root}/alerts")
        tables.append(_written(alerts.select(F.lit(phase).alias("phase"), "*"), f"{root}/{phase}"))
    return tables[0].union(tables[1])


def stream_sales_refresh(spark, base_dir, loads=4):
    """Refresh the monthly sales summary with purchases that land in several loads."""
    purchases, products = _t(spark, base_dir, "purchases", "products")
    root = _run_dir(spark, "sales_refresh")
    files = land(purchases, f"{root}/landing", "order_date", loads)
    return sales.refresh_sales(spark, f"{root}/landing", products, f"{root}/checkpoint", f"{root}/summary", -(-files // loads))


def candidate_registry_stream(spark, base_dir):
    checkpoint, output = _stream_dirs(spark, "candidate_registry")
    return candidates.run_registry(spark, _table_files(base_dir, "candidate_feed"), checkpoint, output)


def stream_candidate_leaderboard(spark, base_dir):
    checkpoint, state = _stream_dirs(spark, "live_leaderboard")
    return candidates.run_leaderboard(spark, _table_files(base_dir, "candidate_feed"), checkpoint, state)


# ------------------------------------------------------------------------------ models, forecasts and runs

def _placement_models(spark, base_dir, folds=0):
    return ml.placement_models(*_t(spark, base_dir, "students", "applications"), folds)


def placement_classifier_comparison(spark, base_dir):
    return ml.placement_classifier_comparison(_placement_models(spark, base_dir, folds=5))


def placement_roc_curves(spark, base_dir):
    return ml.roc_curves(_placement_models(spark, base_dir))


def placement_class_report(spark, base_dir):
    return ml.placement_class_report(_placement_models(spark, base_dir))


def placement_feature_importance(spark, base_dir):
    return ml.placement_feature_importance(_placement_models(spark, base_dir))


def placement_risk_scores(spark, base_dir):
    students, applications = _t(spark, base_dir, "students", "applications")
    return ml.placement_risk_scores(students, applications, ml.placement_models(students, applications))


rfm_kmeans_segments = _on_clean_sales(ml.rfm_kmeans_segments)
complaint_topics = _query(ml.complaint_topics, "posts")


def revenue_forecast(spark, base_dir):
    # The series (categories x months) is read by several fitting passes: materialise it once.
    series = checkpointed(retail.monthly_revenue_series(_clean(spark, base_dir)))
    return forecast.seasonal_forecast(series, ["category"])


def retail_analysis_run(spark, base_dir):
    return runs.retail_analysis_run(*_t(spark, base_dir, "purchases", "products", "customers"), _run_dir(spark, "retail_run"))


def sentiment_analysis_run(spark, base_dir):
    return runs.sentiment_analysis_run(*_t(spark, base_dir, "posts"), _run_dir(spark, "sentiment_run"))


def placement_analysis_run(spark, base_dir):
    names = ["students", "companies", "applications", "interviews"]
    return runs.placement_analysis_run(*_t(spark, base_dir, *names), _run_dir(spark, "placement_run"))
