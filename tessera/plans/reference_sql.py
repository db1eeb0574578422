"""Reference SQL (DuckDB dialect) stating what some queries return, over the raw tables
registered as views under their own names. Used to cross-check the Spark plans."""

# Retail: sales are non-returned purchase rows; copies of a row count once.
MONTHLY_SALES_REVENUE_SQL = """
WITH s AS (SELECT DISTINCT * FROM purchases WHERE return_flag = 0),
m AS (SELECT year(order_date) AS order_year, month(order_date) AS order_month, quarter(order_date) AS order_quarter,
             sum(net_amount) AS rev, count(*) AS total_orders, count(DISTINCT customer_id) AS unique_customers
      FROM s GROUP BY 1, 2, 3)
SELECT order_year, order_month, order_quarter, round(rev, 2) AS total_revenue, total_orders, unique_customers,
       round(rev / total_orders, 2) AS avg_order_value,
       round(avg(rev) OVER (ORDER BY order_year, order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 2) AS rolling_3m
FROM m
"""

YEARLY_SALES_GROWTH_SQL = """
WITH y AS (SELECT year(order_date) AS order_year, round(sum(net_amount), 2) AS revenue
           FROM (SELECT DISTINCT * FROM purchases WHERE return_flag = 0) GROUP BY 1),
l AS (SELECT order_year, revenue, lag(revenue) OVER (ORDER BY order_year) AS prev_year_revenue FROM y)
SELECT order_year, revenue, prev_year_revenue,
       round(100 * (revenue - prev_year_revenue) / nullif(prev_year_revenue, 0), 2) AS yoy_growth_pct
FROM l
"""

SEASONAL_SALES_SQL = """
SELECT CASE WHEN month(order_date) IN (10, 11, 12) THEN 'Festive Season'
            WHEN month(order_date) IN (6, 7) THEN 'Monsoon Sale'
            WHEN month(order_date) IN (1, 2) THEN 'New Year' ELSE 'Regular' END AS season,
       count(*) AS orders, round(sum(net_amount), 2) AS revenue, round(avg(net_amount), 2) AS avg_order_value
FROM (SELECT DISTINCT * FROM purchases WHERE return_flag = 0)
GROUP BY 1
"""

PAYMENT_METHOD_MIX_SQL = """
SELECT payment_method, count(*) AS transactions, round(sum(net_amount), 2) AS revenue,
       round(avg(net_amount), 2) AS avg_transaction, round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS usage_pct
FROM (SELECT DISTINCT * FROM purchases)
GROUP BY payment_method
"""

CATEGORY_RETURNS_SQL = """
SELECT p.category, count(*) AS total_orders, count(*) FILTER (WHERE t.return_flag = 1) AS returns,
       round(100.0 * count(*) FILTER (WHERE t.return_flag = 1) / count(*), 2) AS return_rate_pct,
       round(coalesce(sum(t.net_amount) FILTER (WHERE t.return_flag = 1), 0), 2) AS revenue_lost_to_returns
FROM (SELECT DISTINCT * FROM purchases) t JOIN products p USING (product_id)
GROUP BY p.category
"""

CUSTOMER_REGISTRATIONS_SQL = """
WITH m AS (SELECT strftime(registration_date, '%Y-%m') AS reg_month, count(*) AS new_customers
           FROM (SELECT DISTINCT * FROM customers) GROUP BY 1)
SELECT reg_month, new_customers,
       sum(new_customers) OVER (ORDER BY reg_month NULLS FIRST ROWS UNBOUNDED PRECEDING) AS cumulative_customers
FROM m
"""

REPEAT_BUYERS_SQL = """
WITH c AS (SELECT customer_id, count(DISTINCT transaction_id) AS n FROM purchases WHERE return_flag = 0 GROUP BY 1)
SELECT count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       100.0 * count(*) FILTER (WHERE n >= 2) / nullif(count(*), 0) AS repeat_rate_pct
FROM c
"""

# Placement: statuses match the declared names trimmed and case-insensitively.
BRANCH_PLACEMENT_SQL = """
WITH s AS (SELECT DISTINCT student_id, upper(trim(branch)) AS branch FROM students),
p AS (SELECT DISTINCT student_id FROM applications WHERE lower(trim(status)) = 'offer accepted')
SELECT s.branch, count(*) AS total_students, count(p.student_id) AS placed_students,
       round(100.0 * count(p.student_id) / count(*), 2) AS placement_rate_pct
FROM s LEFT JOIN p USING (student_id)
GROUP BY s.branch
"""

INTERVIEW_TYPE_SQL = """
SELECT interview_type, count(*) AS total_interviews, round(avg(score), 2) AS avg_score,
       count(*) FILTER (WHERE result = 'Pass') AS pass_count, count(*) FILTER (WHERE result = 'Fail') AS fail_count,
       round(100.0 * count(*) FILTER (WHERE result = 'Pass') / count(*), 2) AS pass_rate_pct
FROM (SELECT DISTINCT * FROM interviews)
GROUP BY interview_type
"""

ROUND_PROGRESSION_SQL = """
SELECT round_number, interview_type, count(*) AS students_reached_round,
       count(*) FILTER (WHERE result = 'Pass') AS passed,
       round(100.0 * count(*) FILTER (WHERE result = 'Pass') / count(*), 2) AS pass_rate_pct,
       round(avg(score), 2) AS avg_score, round(avg(duration_minutes), 0) AS avg_duration_mins
FROM (SELECT DISTINCT * FROM interviews)
GROUP BY round_number, interview_type
"""

SECTOR_CONVERSION_SQL = """
SELECT c.sector, count(*) AS total_applications,
       count(*) FILTER (WHERE lower(trim(a.status)) = 'offer accepted') AS offers_made,
       round(100.0 * count(*) FILTER (WHERE lower(trim(a.status)) = 'offer accepted') / count(*), 2)
           AS sector_conversion_pct
FROM (SELECT DISTINCT * FROM applications) a JOIN companies c USING (company_id)
GROUP BY c.sector
"""

TOP_SKILLS_AS_WRITTEN_SQL = """
SELECT skill, count(*) AS occurrences
FROM (SELECT unnest(string_split(skills, '|')) AS skill
      FROM (SELECT DISTINCT student_id, skills FROM students) WHERE skills IS NOT NULL)
GROUP BY skill
ORDER BY occurrences DESC, skill
LIMIT 10
"""

# Brand: a post counts once, as its row with the latest collection time.
CURRENT_POSTS = """
WITH cur AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY collected_at DESC) = 1)
"""

BRAND_LABEL_DISTRIBUTION_SQL = CURRENT_POSTS + """
SELECT brand, count(*) AS total_posts, count(*) FILTER (WHERE true_sentiment = 'Positive') AS positive,
       count(*) FILTER (WHERE true_sentiment = 'Negative') AS negative,
       count(*) FILTER (WHERE true_sentiment = 'Neutral') AS neutral,
       round(100.0 * count(*) FILTER (WHERE true_sentiment = 'Positive') / count(*), 2) AS pos_pct,
       round(100.0 * count(*) FILTER (WHERE true_sentiment = 'Negative') / count(*), 2) AS neg_pct,
       avg(vader_score::DOUBLE) AS avg_score
FROM cur GROUP BY brand
"""

HOURLY_NEGATIVITY_SQL = CURRENT_POSTS + """
SELECT hour(post_date) AS hour_of_day,
       round(100.0 * count(*) FILTER (WHERE true_sentiment = 'Negative') / count(*), 2) AS neg_pct,
       count(*) AS post_count
FROM cur GROUP BY 1
"""

CATEGORY_COMPLAINTS_SQL = CURRENT_POSTS + """
SELECT brand, category, count(*) AS total, count(*) FILTER (WHERE true_sentiment = 'Negative') AS complaints,
       round(100.0 * count(*) FILTER (WHERE true_sentiment = 'Negative') / count(*), 2) AS complaint_rate_pct
FROM cur GROUP BY brand, category
"""

QUERIES = {
    "monthly_revenue": MONTHLY_SALES_REVENUE_SQL,
    "revenue_yoy": YEARLY_SALES_GROWTH_SQL,
    "season_revenue": SEASONAL_SALES_SQL,
    "payment_mix": PAYMENT_METHOD_MIX_SQL,
    "category_returns": CATEGORY_RETURNS_SQL,
    "customer_acquisition": CUSTOMER_REGISTRATIONS_SQL,
    "repeat_buyer_rate": REPEAT_BUYERS_SQL,
    "placement_by_branch": BRANCH_PLACEMENT_SQL,
    "interview_type_stats": INTERVIEW_TYPE_SQL,
    "round_progression": ROUND_PROGRESSION_SQL,
    "sector_conversion": SECTOR_CONVERSION_SQL,
    "top_skills": TOP_SKILLS_AS_WRITTEN_SQL,
    "sentiment_distribution": BRAND_LABEL_DISTRIBUTION_SQL,
    "hourly_negativity": HOURLY_NEGATIVITY_SQL,
    "category_complaints": CATEGORY_COMPLAINTS_SQL,
}
