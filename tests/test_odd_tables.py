"""Every batch job runs over the small tables with nulls, repeated rows and repeated keys,
and keeps one row per declared key."""

import pytest
from pyspark.sql import functions as F

from tessera import jobs

# Query -> the columns that identify one output row.
KEYS = {
    "monthly_revenue": ["order_year", "order_month"], "top_products": ["product_id"], "category_performance": ["category"],
    "segment_ltv": ["customer_segment"], "regional_revenue": ["region", "order_year"], "category_returns": ["category"],
    "channel_performance": ["channel", "order_year"], "revenue_yoy": ["order_year"], "season_revenue": ["season"],
    "payment_mix": ["payment_method"], "customer_acquisition": ["reg_month"], "reorder_alerts": ["product_id"],
    "customer_pareto": ["customer_id"], "top_product_per_category": ["category"], "churned_customers": ["customer_id"],
    "cohort_activity": ["cohort_month", "months_since_first"], "clean_sales": ["transaction_id"],
    "rfm_segments": ["customer_id"], "rfm_segment_summary": ["segment"], "rfm_ntile_segments": ["customer_id"],
    "cohort_retention": ["cohort_month", "cohort_index"], "revenue_breakdown": ["dimension", "value"],
    "monthly_revenue_series": ["category", "ds"], "retail_measures": ["category"],
    "approx_monthly_active_customers": ["month", "region"],
    "placement_by_branch": ["branch"], "top_recruiters": ["company_name", "sector", "company_size"],
    "cgpa_band_outcomes": ["cgpa_band"], "sector_packages": ["sector"], "monthly_application_trend": ["month"],
    "multi_offer_students": ["student_id"], "unplaced_profiles": ["student_id"], "never_shortlisted": ["student_id"],
    "stuck_applicants": ["student_id"], "eligibility_gap": ["company_id"], "interview_type_stats": ["interview_type"],
    "interview_difficulty": ["company_name", "sector"], "internship_outcomes": ["internship_group"],
    "skill_placement_rate": ["skill_name"], "package_ranks": ["application_id"], "furthest_stage": ["status"],
    "package_distribution": ["application_id"], "first_vs_latest": ["student_id"], "company_repeat_visits": ["company_name"],
    "skill_match": ["student_id", "company_id"], "batch_outcomes": ["passout_year"], "time_to_offer": ["company_name", "sector"],
    "offer_declines": ["branch", "college"], "branch_band_matrix": ["branch"], "college_year_outcomes": ["passout_year", "college"],
    "shortlist_efficiency": ["company_name", "sector"], "round_progression": ["round_number", "interview_type"],
    "sector_conversion": ["sector"], "skill_gap": ["skill"], "top_skills": ["skill"], "placement_likelihood": ["student_id"],
    "branch_package_summary": ["branch"], "top_student_per_company": ["company_id"], "cgpa_package_points": ["application_id"],
    "placement_rate_by_band": ["cgpa_band"], "branch_status_matrix": ["branch"], "placement_rate_by_state": ["state"],
    "student_feature_table": ["student_id"], "cgpa_outlier_report": ["student_id"], "cgpa_histogram": ["is_placed", "bin"],
    "composite_score_box_stats": ["is_placed"], "student_drillthrough": ["application_id"], "status_funnel": ["stage_order"],
    "placement_kpis": ["kpi"], "placement_measures": ["branch"], "approx_package_quantiles": ["sector"],
    "posts_load_dedup": ["post_id"], "sentiment_distribution": ["brand"], "monthly_sentiment": ["brand", "post_month"],
    "platform_sentiment": ["platform", "brand"], "viral_negative_posts": ["post_id"], "category_complaints": ["brand", "category"],
    "category_negativity": ["category"], "verified_influence": ["brand", "user_type"], "sentiment_volatility": ["brand"],
    "weekly_sentiment_change": ["brand", "yr_week"], "brand_head_to_head": ["left_brand", "right_brand"],
    "country_brand_rank": ["country", "brand"], "sentiment_spikes": ["brand", "dt"], "weighted_sentiment": ["brand", "post_month"],
    "share_of_voice": ["post_month", "brand"], "hourly_negativity": ["hour_of_day"], "crisis_index": ["brand", "day"],
    "negative_word_counts": ["brand", "word"], "engagement_sample": ["post_id"], "brand_measures": ["brand"],
    "brand_kpi_status": ["brand", "kpi"], "post_text_cleaning": ["post_id"], "stored_score_accuracy": ["method"],
    "candidate_feed_validation": ["line_no"], "candidate_title_relevance": ["candidate_id"],
    "candidate_experience_score": ["candidate_id"], "candidate_employer_mix": ["candidate_id"],
    "candidate_behaviour_multiplier": ["candidate_id"], "candidate_risk_penalty": ["candidate_id"],
    "candidate_availability_factors": ["candidate_id"], "candidate_score_breakdown": ["candidate_id"],
    "leaderboard_audit": ["rule", "row_number"], "null_profile": ["table_name", "column_name"],
    "placement_tables_load": ["table_name", "rule", "record_id"], "retail_tables_load": ["table_name", "rule", "record_id"],
    "sentiment_tables_check": ["table_name", "rule", "record_id"],
}
NO_KEY = ["retail_kpis", "repeat_buyer_rate", "retail_period_measures", "approx_sales_trim_bounds", "branch_parity",
          "company_return_rate", "placement_kpi_summary", "placement_period_measures", "best_paid_branch",
          "post_sentiment_scoring", "sarcasm_review_queue", "candidate_keyword_signals", "candidate_fraud_tiers",
          "technical_fit_score", "leaderboard_explanations", "candidate_leaderboard", "revenue_forecast"]


@pytest.mark.parametrize("name", sorted(KEYS))
def test_runs_and_keys_are_unique(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    keys = KEYS[name]
    dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    assert dup.count() == 0


@pytest.mark.parametrize("name", NO_KEY)
def test_runs(spark, odd, name):
    getattr(jobs, name)(spark, odd).collect()
