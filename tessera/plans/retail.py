"""Retail analytics: revenue, products, customers, RFM, cohorts and dashboard measures.

Inputs are the raw ``purchases``, ``products`` and ``customers`` tables. Purchases may hold
exact copies (double loads), so every query first keeps one row per ``transaction_id``.
*Sales* are purchase rows with ``return_flag = 0``. Money is summed as exact decimals and
rounded half up once, at the end.

Scale notes: every aggregate is a hash aggregate with map-side partial aggregation, so a
customer or product holding a third of all rows is reduced before the shuffle. Products
are a fixed-size dimension; the planner broadcasts it when its measured size allows and
falls back to a shuffle join otherwise. Global orderings (tiles, ranks, running shares,
quantiles) use ``tessera.operators.ordering`` rather than a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.common import count_when, div0, mean_exact, pct, ratio, round_to
from tessera.operators.ordering import checkpointed, exact_quantiles, ntile_of, with_ntile, with_rank

MONEY = "decimal(24,2)"


# ---------------------------------------------------------------------------- inputs

def purchases_once(purchases: DataFrame, *cols: str) -> DataFrame:
    """One row per transaction_id, optionally pruned to ``cols``. Copies are identical, so
    whole rows are compared: a hash aggregate, where keeping a first row would need a sort."""
    df = purchases.select("transaction_id", *[c for c in cols if c != "transaction_id"]) if cols else purchases
    return df.distinct()


def sales_rows(purchases: DataFrame, *cols: str) -> DataFrame:
    """Sales: non-returned purchase rows, once per transaction_id. The filter is applied
    before de-duplication so it reaches the Parquet scan."""
    return purchases_once(purchases.where(F.col("return_flag") == 0), *cols)


def _with_calendar(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "order_year": F.year("order_date"),
        "order_month": F.month("order_date"),
        "order_quarter": F.quarter("order_date"),
    })


# ---------------------------------------------------------------------------- revenue

def monthly_revenue(purchases: DataFrame) -> DataFrame:
    """Monthly sales revenue, orders, customers and order value, with a three-row rolling
    mean of the unrounded revenue (months without sales are skipped)."""
    sales = _with_calendar(sales_rows(purchases, "customer_id", "order_date", "net_amount"))
    monthly = sales.groupBy("order_year", "order_month", "order_quarter").agg(
        F.sum("net_amount").alias("rev"),
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"))
    # One row per month: this window is bounded by the calendar, not by the data.
    w = Window.orderBy("order_year", "order_month").rowsBetween(-2, 0)
    return monthly.select(
        "order_year", "order_month", "order_quarter",
        round_to(F.col("rev"), 2, MONEY).alias("total_revenue"),
        "total_orders", "unique_customers",
        round_to(ratio("rev", "total_orders"), 2, MONEY).alias("avg_order_value"),
        round_to(ratio(F.sum("rev").over(w), F.count("rev").over(w)), 2, MONEY).alias("rolling_3m"))


def revenue_yoy(purchases: DataFrame) -> DataFrame:
    """Yearly sales revenue, the previous year's and growth on the rounded values."""
    yearly = (sales_rows(purchases, "order_date", "net_amount")
              .groupBy(F.year("order_date").alias("order_year"))
              .agg(F.round(F.sum("net_amount"), 2).cast(MONEY).alias("revenue")))
    prev = F.lag("revenue").over(Window.orderBy("order_year"))
    return yearly.select(
        "order_year", "revenue", prev.alias("prev_year_revenue"),
        F.round(F.try_divide((F.col("revenue") - prev) * 100, prev), 2).cast("decimal(9,2)")
        .alias("yoy_growth_pct"))


def regional_revenue(purchases: DataFrame) -> DataFrame:
    """Sales revenue, customers and revenue per customer per (region, year), ranked by the
    unrounded revenue within each year."""
    agg = (sales_rows(purchases, "customer_id", "order_date", "net_amount", "region")
           .groupBy("region", F.year("order_date").alias("order_year"))
           .agg(F.sum("net_amount").alias("rev"), F.count_distinct("customer_id").alias("customers")))
    w = Window.partitionBy("order_year").orderBy(F.col("rev").desc())
    return agg.select(
        "region", "order_year", round_to(F.col("rev"), 2, MONEY).alias("revenue"), "customers",
        round_to(ratio("rev", "customers"), 2, MONEY).alias("revenue_per_customer"),
        F.rank().over(w).cast("int").alias("region_rank"))


def canonical_channel(c: str | Column = "channel") -> Column:
    """Trimmed, case-insensitive match to Online / Offline / App; other text stays trimmed."""
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    key = F.lower(t)
    return (F.when(key == "online", "Online").when(key == "offline", "Offline")
            .when(key == "app", "App").otherwise(t))


def channel_performance(purchases: DataFrame) -> DataFrame:
    """Sales orders, revenue, mean line value and share of the year's revenue per channel."""
    agg = (sales_rows(purchases, "order_date", "net_amount", "channel")
           .groupBy(canonical_channel().alias("channel"), F.year("order_date").alias("order_year"))
           .agg(F.count(F.lit(1)).alias("orders"), F.sum("net_amount").alias("rev"),
                mean_exact("net_amount").alias("avg")))
    year_total = F.sum("rev").over(Window.partitionBy("order_year"))
    return agg.select(
        "channel", "order_year", "orders", round_to(F.col("rev"), 2, MONEY).alias("revenue"),
        round_to(F.col("avg"), 2, MONEY).alias("avg_order_value"),
        pct(F.col("rev"), year_total, 2, "decimal(7,2)").alias("channel_share_pct"))


def season_of(month: Column) -> Column:
    return (F.when(month.isin(10, 11, 12), "Festive Season").when(month.isin(6, 7), "Monsoon Sale")
            .when(month.isin(1, 2), "New Year").otherwise("Regular"))


def season_revenue(purchases: DataFrame) -> DataFrame:
    """Sales orders, revenue and mean line value for festive, monsoon, new-year and regular
    months."""
    return (sales_rows(purchases, "order_date", "net_amount")
            .groupBy(season_of(F.month("order_date")).alias("season"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 round_to(F.sum("net_amount"), 2, MONEY).alias("revenue"),
                 round_to(mean_exact("net_amount"), 2, MONEY).alias("avg_order_value")))


def payment_mix(purchases: DataFrame) -> DataFrame:
    """Per payment method over all lines, returns included: count, revenue, mean, share."""
    agg = (purchases_once(purchases, "payment_method", "net_amount")
           .groupBy("payment_method")
           .agg(F.count(F.lit(1)).alias("transactions"), F.sum("net_amount").alias("rev"),
                mean_exact("net_amount").alias("avg")))
    return agg.select(
        "payment_method", "transactions", round_to(F.col("rev"), 2, MONEY).alias("revenue"),
        round_to(F.col("avg"), 2, MONEY).alias("avg_transaction"),
        pct(F.col("transactions"), F.sum("transactions").over(Window.partitionBy()), 2, "decimal(7,2)")
        .alias("usage_pct"))


# ---------------------------------------------------------------------------- products

def _sales_with_products(purchases: DataFrame, products: DataFrame, *cols: str) -> DataFrame:
    sales = sales_rows(purchases, "product_id", "quantity", "net_amount", *cols)
    return sales.join(products.select("product_id", "product_name", "category", "cost_price"), "product_id")


def top_products(products: DataFrame, purchases: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the most sales revenue, with their competition rank among all
    products (ties by product_id)."""
    per = (_sales_with_products(purchases, products)
           .groupBy("product_id", "product_name", "category")
           .agg(F.count(F.lit(1)).alias("total_orders"),
                F.sum("quantity").cast("bigint").alias("units_sold"),
                F.sum("net_amount").alias("rev"), mean_exact("net_amount").alias("avg")))
    # One row per product (a dimension), so the rank window is bounded by the catalogue.
    ranked = per.withColumn("revenue_rank", F.rank().over(Window.orderBy(F.col("rev").desc())).cast("int"))
    return (ranked.orderBy(F.col("rev").desc(), "product_id").limit(k)
            .select("product_id", "product_name", "category", "total_orders", "units_sold",
                    round_to(F.col("rev"), 2, MONEY).alias("total_revenue"),
                    round_to(F.col("avg"), 2, MONEY).alias("avg_order_revenue"), "revenue_rank"))


def category_performance(products: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per category: sales orders, units, revenue, gross profit, margin as a ratio of sums
    and revenue share."""
    per = (_sales_with_products(purchases, products)
           .groupBy("category")
           .agg(F.count(F.lit(1)).alias("total_orders"),
                F.sum("quantity").cast("bigint").alias("units_sold"),
                F.sum("net_amount").alias("rev"),
                F.sum(F.col("net_amount") - F.col("quantity") * F.col("cost_price")).alias("gp")))
    total = F.sum("rev").over(Window.partitionBy())
    return per.select(
        "category", "total_orders", "units_sold",
        round_to(F.col("rev"), 2, MONEY).alias("total_revenue"),
        round_to(F.col("gp"), 2, MONEY).alias("gross_profit"),
        pct(F.col("gp"), F.col("rev"), 2, "decimal(9,2)").alias("margin_pct"),
        pct(F.col("rev"), total, 2, "decimal(7,2)").alias("revenue_share_pct"))


def category_returns(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Per category over all lines: lines, returns, return rate and returned revenue."""
    rows = purchases_once(purchases, "product_id", "net_amount", "return_flag") \
        .join(products.select("product_id", "category"), "product_id")
    per = rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("total_orders"),
        count_when(F.col("return_flag") == 1).alias("returns"),
        F.sum(F.when(F.col("return_flag") == 1, F.col("net_amount"))).alias("lost"))
    return per.select(
        "category", "total_orders", "returns",
        pct("returns", "total_orders", 2, "decimal(7,2)").alias("return_rate_pct"),
        round_to(F.coalesce(F.col("lost"), F.lit(0)), 2, MONEY).alias("revenue_lost_to_returns"))


def top_product_per_category(products: DataFrame, purchases: DataFrame) -> DataFrame:
    """The product name with the highest sales revenue in each category (names sharing a
    category add up; ties by name)."""
    per = (_sales_with_products(purchases, products)
           .groupBy("category", "product_name").agg(F.sum("net_amount").alias("rev")))
    best = per.groupBy("category").agg(
        F.min_by(F.struct("product_name", "rev"), F.struct((-F.col("rev")).alias("r"), F.col("product_name")))
        .alias("b"))
    return best.select("category", F.col("b.product_name").alias("product_name"),
                       round_to(F.col("b.rev"), 2, MONEY).alias("revenue"))


def reorder_alerts(products: DataFrame, purchases: DataFrame, as_of: str | None = None,
                   days: int = 30) -> DataFrame:
    """Products whose stock is below their reorder level, with the shortage and purchase
    lines (returns included) since ``as_of - days``; ``as_of`` defaults to the latest order."""
    rows = purchases_once(purchases, "product_id", "order_date")
    low = products.where(F.col("stock_quantity") < F.col("reorder_level"))
    if as_of is None:
        bound = rows.agg(F.date_sub(F.max("order_date"), days).alias("_from"))
    else:
        bound = rows.sparkSession.range(1).select(F.date_sub(F.lit(as_of).cast("date"), days).alias("_from"))
    recent = (rows.crossJoin(F.broadcast(bound)).where(F.col("order_date") >= F.col("_from"))
              .join(low.select("product_id"), "product_id", "left_semi")
              .groupBy("product_id").agg(F.count(F.lit(1)).alias("recent_orders_30d")))
    return (low.join(recent, "product_id", "left")
            .select("product_id", "product_name", "category", "stock_quantity", "reorder_level",
                    (F.col("reorder_level") - F.col("stock_quantity")).cast("int").alias("shortage"),
                    F.coalesce("recent_orders_30d", F.lit(0)).cast("bigint").alias("recent_orders_30d")))


# ---------------------------------------------------------------------------- customers

def segment_ltv(customers: DataFrame) -> DataFrame:
    """Per stored customer tier: customers and statistics of stored lifetime value, order
    count and loyalty points."""
    once = customers.select("customer_id", "customer_segment", "lifetime_value", "total_orders",
                            "loyalty_points").distinct()
    return once.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        round_to(mean_exact("lifetime_value"), 2, "decimal(16,2)").alias("avg_ltv"),
        F.min("lifetime_value").cast("decimal(16,2)").alias("min_ltv"),
        F.max("lifetime_value").cast("decimal(16,2)").alias("max_ltv"),
        round_to(mean_exact("total_orders"), 1, "decimal(10,1)").alias("avg_orders"),
        round_to(mean_exact("loyalty_points"), 0, "decimal(12,0)").alias("avg_loyalty_pts"))


def customer_acquisition(customers: DataFrame) -> DataFrame:
    """New registrations per month and their running total (a NULL month sorts first)."""
    monthly = (customers.select("customer_id", "registration_date").distinct()
               .groupBy(F.date_format("registration_date", "yyyy-MM").alias("reg_month"))
               .agg(F.count(F.lit(1)).alias("new_customers")))
    w = Window.orderBy(F.col("reg_month").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("reg_month", "new_customers",
                          F.sum("new_customers").over(w).cast("bigint").alias("cumulative_customers"))


def customer_pareto(purchases: DataFrame, k: int = 50) -> DataFrame:
    """The k biggest-spending customers with orders, the cumulative share of revenue held by
    customers spending at least as much, and their spend quintile among all customers.

    Only the top k rows are ever ordered: their positions are 1..k, so their quintile
    needs just the customer count, and their cumulative share needs only the spend values
    at or above the k-th one.
    """
    per = (sales_rows(purchases, "customer_id", "net_amount").groupBy("customer_id")
           .agg(F.round(F.sum("net_amount"), 2).cast(MONEY).alias("total_spent"),
                F.count(F.lit(1)).alias("orders")))
    totals = per.agg(F.count(F.lit(1)).alias("_n"), F.sum("total_spent").alias("_all"))
    top = per.orderBy(F.col("total_spent").desc(), "customer_id").limit(k)
    cut = top.agg(F.min("total_spent").alias("_cut"))
    at_or_above = (per.crossJoin(F.broadcast(cut)).where(F.col("total_spent") >= F.col("_cut"))
                   .groupBy("total_spent").agg(F.sum("total_spent").alias("_s")))
    cum_w = Window.orderBy(F.col("total_spent").desc()).rangeBetween(Window.unboundedPreceding, 0)
    cum = at_or_above.select("total_spent", F.sum("_s").over(cum_w).alias("_cum"))
    pos = F.row_number().over(Window.orderBy(F.col("total_spent").desc(), "customer_id"))
    return (top.join(cum, "total_spent").crossJoin(F.broadcast(totals))
            .withColumn("_pos", pos)
            .select("customer_id", "total_spent", "orders",
                    pct(F.col("_cum"), F.col("_all"), 2, "decimal(7,2)").alias("cumulative_pct"),
                    ntile_of("_pos", "_n", 5).alias("quintile")))


def repeat_buyer_rate(purchases: DataFrame) -> DataFrame:
    """Share of buying customers with at least two distinct sales transactions."""
    per = sales_rows(purchases, "customer_id").groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    agg = per.agg(F.count(F.lit(1)).alias("customers"), count_when(F.col("n") >= 2).alias("repeat_buyers"))
    return agg.select("customers", "repeat_buyers",
                      F.try_divide(F.col("repeat_buyers") * 100.0, F.col("customers")).alias("repeat_rate_pct"))


def churned_customers(purchases: DataFrame, as_of: str | None = None, days: int = 90) -> DataFrame:
    """Customers whose last sale on or before ``as_of`` is more than ``days`` days earlier;
    ``as_of`` defaults to the latest order date over all purchases."""
    if as_of is None:
        bound = purchases.agg(F.max("order_date").alias("_as_of"))
    else:
        bound = purchases.sparkSession.range(1).select(F.lit(as_of).cast("date").alias("_as_of"))
    sales = sales_rows(purchases, "customer_id", "order_date").crossJoin(F.broadcast(bound)) \
        .where(F.col("order_date") <= F.col("_as_of"))
    last = sales.groupBy("customer_id").agg(F.max("order_date").alias("last_purchase_date"),
                                             F.first("_as_of").alias("_as_of"))
    return (last.withColumn("days_since_last", F.datediff("_as_of", "last_purchase_date").cast("int"))
            .where(F.col("days_since_last") > days)
            .select("customer_id", "last_purchase_date", "days_since_last"))


def cohort_activity(purchases: DataFrame) -> DataFrame:
    """Distinct active customers per first-purchase month and months since, all lines."""
    return _cohorts(purchases_once(purchases, "customer_id", "order_date")) \
        .select(F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
                F.col("idx").alias("months_since_first"),
                F.col("active").alias("active_customers"))


def _cohorts(rows: DataFrame) -> DataFrame:
    """(cohort month, month index, distinct customers) from (customer_id, order_date) rows.

    Rows first shrink to distinct (customer, month) pairs with map-side combining, so a
    heavy customer contributes at most one row per month before any window runs.
    """
    pairs = rows.select("customer_id", F.trunc("order_date", "month").alias("m")).distinct()
    first = F.min("m").over(Window.partitionBy("customer_id"))
    idx = (F.year("m") - F.year("cohort")) * 12 + (F.month("m") - F.month("cohort"))
    return (pairs.withColumn("cohort", first).withColumn("idx", idx.cast("int"))
            .groupBy("cohort", "idx").agg(F.count(F.lit(1)).alias("active")))


# ---------------------------------------------------------------------------- clean sales

def clean_sales(purchases: DataFrame, products: DataFrame, lo: float = 0.01, hi: float = 0.99) -> DataFrame:
    """Sales with both extreme tails of line value trimmed (inclusive interpolated quantile
    bounds) and enriched with month, weekday, category, gross profit and margin."""
    sales = sales_rows(purchases, "customer_id", "product_id", "order_date", "quantity",
                       "net_amount", "channel", "region")
    bounds = exact_quantiles(sales, "net_amount", [lo, hi], ["_lo", "_hi"])
    kept = (sales.crossJoin(F.broadcast(bounds))
            .where((F.col("net_amount").cast("double") >= F.col("_lo"))
                   & (F.col("net_amount").cast("double") <= F.col("_hi")))
            .drop("_lo", "_hi"))
    enriched = kept.join(products.select("product_id", "category", "cost_price"), "product_id", "left")
    gp = F.col("net_amount") - F.col("quantity") * F.col("cost_price")
    return enriched.select(
        "transaction_id", "customer_id", "product_id", "order_date", "quantity", "net_amount",
        "channel", "region",
        F.trunc("order_date", "month").alias("year_month"),
        F.date_format("order_date", "EEEE").alias("day_of_week"),
        F.dayofweek("order_date").isin(1, 7).alias("is_weekend"),
        "category", "cost_price",
        gp.cast(MONEY).alias("gross_profit"),
        F.try_divide(gp.cast("double") * 100.0, F.col("net_amount").cast("double")).alias("margin_pct"))


def outlier_report(purchases: DataFrame, clean: DataFrame) -> DataFrame:
    """One row: sales before trimming, rows kept and removed, and the range of line values kept."""
    kept = clean.agg(F.count(F.lit(1)).alias("rows_kept"), F.min("net_amount").alias("lowest_kept"),
                     F.max("net_amount").alias("highest_kept"))
    return sales_rows(purchases, "return_flag").agg(F.count(F.lit(1)).alias("sales_rows")).crossJoin(kept).withColumn(
        "rows_removed", F.col("sales_rows") - F.col("rows_kept"))


def retail_kpis(clean: DataFrame) -> DataFrame:
    """Headline KPIs over clean sales; the margin is a mean of line margins."""
    return clean.agg(
        F.sum("net_amount").cast(MONEY).alias("total_revenue"),
        F.count(F.lit(1)).alias("total_orders"),
        F.try_divide(F.sum("net_amount").cast("double"), F.count(F.lit(1)).cast("double")).alias("aov"),
        F.count_distinct("customer_id").alias("total_customers"),
        F.avg("margin_pct").alias("avg_margin_pct"))


def revenue_breakdown(clean: DataFrame) -> DataFrame:
    """Clean-sales revenue and share by category, by channel and by region, in one pass
    (grouping sets) and one long table."""
    g = clean.groupingSets([["category"], ["channel"], ["region"]], "category", "channel", "region") \
        .agg(F.sum("net_amount").alias("revenue"), F.grouping_id().alias("_gid"))
    dim = (F.when(F.col("_gid") == 3, "category").when(F.col("_gid") == 5, "channel").otherwise("region"))
    value = F.when(F.col("_gid") == 3, F.col("category")).when(F.col("_gid") == 5, F.col("channel")) \
        .otherwise(F.col("region"))
    total = F.sum("revenue").over(Window.partitionBy("_gid"))
    return g.select(dim.alias("dimension"), value.alias("value"), F.col("revenue").cast(MONEY).alias("revenue"),
                    (F.col("revenue").cast("double") * 100.0 / total.cast("double")).alias("share_pct"))


def monthly_revenue_series(clean: DataFrame) -> DataFrame:
    """Forecast-ready monthly revenue series per category, plus an 'ALL' series."""
    g = clean.groupingSets([["category", "year_month"], ["year_month"]], "category", "year_month") \
        .agg(F.sum("net_amount").alias("y"), F.grouping_id().alias("_gid"))
    return g.select(F.when(F.col("_gid") == 0, F.col("category")).otherwise(F.lit("ALL")).alias("category"),
                    F.col("year_month").alias("ds"), F.col("y").cast(MONEY).alias("y"))


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Active customers per cohort and month index as a percentage of the cohort's month-0
    size (missing cells stay absent)."""
    cells = _cohorts(clean.select("customer_id", "order_date"))
    size = F.max(F.when(F.col("idx") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return cells.select(F.col("cohort").alias("cohort_month"), F.col("idx").alias("cohort_index"),
                        F.col("active").alias("active_customers"), size.alias("cohort_size"),
                        (F.col("active") * 100.0 / size).alias("retention_pct"))


def cohort_lifetime_value(clean: DataFrame) -> DataFrame:
    """Revenue per customer that each monthly cohort has brought in, month by month since its
    first purchase, up to the latest month with sales; months without any are filled in.

    Sales are summed per customer and month first. The windows after that run over months.
    """
    spent = clean.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(F.sum("net_amount").alias("revenue"))
    spent = spent.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    cells = checkpointed(spent.groupBy("cohort_month", "month").agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("customers")))
    cohorts = cells.where("month = cohort_month").select("cohort_month", F.col("customers").alias("cohort_size"))
    months = F.explode(F.sequence("cohort_month", "latest", F.expr("interval 1 month"))).alias("month")
    grid = cohorts.crossJoin(F.broadcast(cells.agg(F.max("month").alias("latest")))).select("cohort_month", "cohort_size", months)
    filled = grid.join(cells.drop("customers"), ["cohort_month", "month"], "left").withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast(MONEY))
    so_far = F.sum("revenue").over(Window.partitionBy("cohort_month").orderBy("month")).cast(MONEY)
    index = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    return filled.select("cohort_month", index.cast("int").alias("cohort_index"), "cohort_size", "revenue", so_far.alias("cumulative_revenue")).withColumn(
        "lifetime_value", F.col("cumulative_revenue").cast("double") / F.col("cohort_size"))


def named_purchases(purchases: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Every purchase with the names of its product and customer, null where unknown."""
    rows = purchases_once(purchases, "customer_id", "product_id", "order_date", "quantity", "net_amount", "channel")
    return (rows.join(products.select("product_id", "product_name", "supplier").distinct(), "product_id", "left")
            .join(customers.select("customer_id", "customer_name", "email").distinct(), "customer_id", "left")
            .select("transaction_id", "customer_id", "product_id", "order_date", "quantity", "net_amount", "channel",
                    "product_name", "supplier", "customer_name", "email"))


# ---------------------------------------------------------------------------- RFM

RFM_RULES_SCORES = [
    ("Champions", lambda r, f, m: (r >= 4) & (f >= 4) & (m >= 4)),
    ("Loyal Customers", lambda r, f, m: (r >= 3) & (f >= 3)),
    ("New Customers", lambda r, f, m: (r >= 4) & (f <= 2)),
    ("Potential Loyalists", lambda r, f, m: (r >= 3) & (m >= 3)),
    ("At Risk", lambda r, f, m: (r <= 2) & (f >= 3)),
    ("Cannot Lose Them", lambda r, f, m: (r <= 2) & (m >= 3)),
    ("Lost", lambda r, f, m: r <= 1),
]


def _first_match(rules, r: Column, f: Column, m: Column, default: str = "Others") -> Column:
    expr = F.lit(default)
    for label, rule in reversed(rules):
        expr = F.when(rule(r, f, m), F.lit(label)).otherwise(expr)
    return expr


def rfm_table(clean: DataFrame) -> DataFrame:
    """Recency (days to the day after the latest sale), frequency and spend per customer."""
    snapshot = clean.agg(F.date_add(F.max("order_date"), 1).alias("_snap"))
    per = clean.groupBy("customer_id").agg(F.max("order_date").alias("_last"),
                                           F.count(F.lit(1)).alias("frequency"),
                                           F.sum("net_amount").cast(MONEY).alias("monetary"))
    return (per.crossJoin(F.broadcast(snapshot))
            .select("customer_id", F.datediff("_snap", "_last").cast("int").alias("recency"),
                    "frequency", "monetary"))


def rfm_segments(clean: DataFrame) -> DataFrame:
    """Quintile scores from interpolated quantile edges (equal values share a score),
    recency reversed, their total and a named segment."""
    # One row per customer, read by the quantile pass and the scoring pass: materialised
    # once (a reliable checkpoint) instead of being recomputed from raw purchases by each.
    rfm = checkpointed(rfm_table(clean))
    probs, names = [0.2, 0.4, 0.6, 0.8], ["e1", "e2", "e3", "e4"]
    # All three measures in one long table, so one ordering pass yields every edge.
    long = rfm.select(F.explode(F.array(
        F.struct(F.lit("r").alias("measure"), F.col("recency").cast("double").alias("v")),
        F.struct(F.lit("f").alias("measure"), F.col("frequency").cast("double").alias("v")),
        F.struct(F.lit("m").alias("measure"), F.col("monetary").cast("double").alias("v")))).alias("x")) \
        .select("x.*")
    edges = exact_quantiles(long, "v", probs, names, by=["measure"])
    # Three rows of four edges each: a bounded table, pivoted to one row and broadcast.
    wide = edges.groupBy().pivot("measure", ["r", "f", "m"]).agg(*[F.first(n).alias(n) for n in names])
    out = rfm.crossJoin(F.broadcast(wide))
    for measure, prefix in (("recency", "r"), ("frequency", "f"), ("monetary", "m")):
        below = sum((F.col(measure).cast("double") > F.col(f"{prefix}_{n}")).cast("int") for n in names)
        score = (F.lit(5) - below) if prefix == "r" else (F.lit(1) + below)
        out = out.withColumn(f"{prefix}_score", score.cast("int"))
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return out.select("customer_id", "recency", "frequency", "monetary", "r_score", "f_score", "m_score",
                      (r + f + m).cast("int").alias("rfm_score"),
                      _first_match(RFM_RULES_SCORES, r, f, m).alias("segment"))


def rfm_segment_summary(rfm: DataFrame) -> DataFrame:
    """Per segment: customers, share of customers and mean recency, frequency and spend."""
    per = rfm.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        mean_exact("recency").alias("r"), mean_exact("frequency").alias("f"),
        mean_exact("monetary").alias("m"))
    return per.select(
        "segment", "customers",
        pct(F.col("customers"), F.sum("customers").over(Window.partitionBy()), 1, "decimal(5,1)").alias("share_pct"),
        round_to(F.col("r"), 1, "decimal(12,1)").alias("avg_recency"),
        round_to(F.col("f"), 1, "decimal(12,1)").alias("avg_frequency"),
        round_to(F.col("m"), 1, "decimal(24,1)").alias("avg_monetary"))


RFM_RULES_TILES = [
    ("Champions", lambda r, f, m: (r >= 4) & (f >= 4) & (m >= 4)),
    ("Loyal Customers", lambda r, f, m: (r >= 3) & (f >= 3)),
    ("New Customers", lambda r, f, m: (r >= 4) & (f <= 2)),
    ("Potential Loyalists", lambda r, f, m: (r >= 3) & (m >= 3)),
    ("At Risk", lambda r, f, m: (r <= 2) & (f >= 3)),
    ("Lost", lambda r, f, m: (r <= 1) & (f <= 1)),
]


def rfm_ntile_segments(purchases: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    """Equal-count tiles of recency (ascending), frequency and spend (descending), tile 1
    being the best, with ties by customer_id; a total and seven labels.

    The labels read tiles >= 4 as good, so with tile 1 best the best customers end up Lost;
    that is the rule as specified and is kept.
    """
    per = (sales_rows(purchases, "customer_id", "order_date", "net_amount").groupBy("customer_id")
           .agg(F.datediff(F.lit(as_of).cast("date"), F.max("order_date")).cast("int").alias("recency_days"),
                F.count(F.lit(1)).alias("frequency"),
                F.round(F.sum("net_amount"), 2).cast(MONEY).alias("monetary")))
    cid = F.col("customer_id").asc()
    out = with_ntile(per, [F.col("recency_days").asc(), cid], 5, "r_score")
    out = with_ntile(out, [F.col("frequency").desc(), cid], 5, "f_score")
    out = with_ntile(out, [F.col("monetary").desc(), cid], 5, "m_score")
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return out.select("customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score",
                      (r + f + m).cast("int").alias("rfm_total"),
                      _first_match(RFM_RULES_TILES, r, f, m).alias("customer_segment_rfm"))


# ---------------------------------------------------------------------------- measures

def retail_measures(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Dashboard measures per product category and in total ('ALL'), returns included.

    One grouping-sets pass computes the category rows and the total together.
    """
    rows = purchases_once(purchases, "customer_id", "product_id", "order_date", "quantity",
                          "net_amount", "return_flag") \
        .join(products.select("product_id", "category", "cost_price"), "product_id", "left")
    month = F.month("order_date")
    g = rows.groupingSets([["category"], []], "category").agg(
        F.sum("net_amount").alias("rev"),
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum(F.col("net_amount") - F.col("quantity") * F.coalesce("cost_price", F.lit(0))).alias("gp"),
        count_when(F.col("return_flag") == 1).alias("returns"),
        F.sum(F.when(month >= 10, F.col("net_amount"))).alias("festive"),
        F.sum(F.when(month <= 9, F.col("net_amount"))).alias("rest"),
        F.grouping_id().alias("_gid"))
    rest = F.coalesce(F.col("rest"), F.lit(0))
    lift = F.when(rest == 0, F.lit(-100.0)).otherwise(
        100.0 * (F.coalesce(F.col("festive"), F.lit(0)).cast("double") / 3.0) / (rest.cast("double") / 9.0) - 100.0)
    return g.select(
        F.when(F.col("_gid") == 1, F.lit("ALL")).otherwise(F.col("category")).alias("category"),
        F.col("rev").cast(MONEY).alias("revenue"),
        div0(F.col("rev"), F.col("n")).alias("aov"),
        F.col("gp").cast(MONEY).alias("gross_profit"),
        (div0(F.col("gp"), F.col("rev")) * 100.0).alias("gross_margin_pct"),
        (div0(F.col("returns"), F.col("n")) * 100.0).alias("return_rate_pct"),
        div0(F.col("rev"), F.col("customers")).alias("revenue_per_customer"),
        F.coalesce(F.col("festive"), F.lit(0)).cast(MONEY).alias("festive_revenue"),
        lift.alias("festive_lift_pct"))


def retail_period_measures(purchases: DataFrame, as_of: str | None = None) -> DataFrame:
    """Time-bound measures at ``as_of`` (default: the latest order date): year-over-year
    growth, the dashboard's retention rate, trailing three-month revenue and the revenue
    share of the top 20% of customers (ties at the cut included)."""
    rows = purchases_once(purchases, "customer_id", "order_date", "net_amount")
    if as_of is None:
        anchor = rows.agg(F.max("order_date").alias("as_of"), F.min("order_date").alias("_first"))
    else:
        anchor = rows.agg(F.min("order_date").alias("_first")) \
            .select(F.lit(as_of).cast("date").alias("as_of"), "_first")
    r = rows.crossJoin(F.broadcast(anchor))
    yr = F.year("order_date")
    per = r.agg(
        F.first("as_of").alias("as_of"),
        F.sum(F.when(yr == F.year("as_of"), F.col("net_amount"))).alias("cur"),
        F.sum(F.when(yr == F.year("as_of") - 1, F.col("net_amount"))).alias("prev"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct(F.when((F.col("order_date") >= F.col("_first"))
                                & (F.col("order_date") < F.add_months("_first", 1)), F.col("customer_id")))
        .alias("early"),
        F.sum(F.when((F.col("order_date") > F.add_months("as_of", -3)) & (F.col("order_date") <= F.col("as_of")),
                     F.col("net_amount"))).alias("r3"),
        F.sum("net_amount").alias("total"))
    spend = rows.groupBy("customer_id").agg(F.sum("net_amount").alias("spend"))
    ranked = with_rank(spend, "spend", "_rank", descending=True)
    cutoff = per.select(F.round(F.col("customers") * 0.2, 0).alias("_cut"))
    top = (ranked.crossJoin(F.broadcast(cutoff)).where(F.col("_rank") <= F.col("_cut"))
           .agg(F.sum("spend").alias("top")))
    prev = F.coalesce(F.col("prev"), F.lit(0))
    return per.crossJoin(top).select(
        "as_of",
        F.when(prev == 0, F.lit(0.0)).otherwise(
            (F.coalesce(F.col("cur"), F.lit(0)) - prev).cast("double") * 100.0 / prev.cast("double"))
        .alias("revenue_growth_pct"),
        F.try_divide((F.col("customers") - F.col("early")) * 100.0, F.col("customers")).alias("retention_rate_pct"),
        F.coalesce(F.col("r3"), F.lit(0)).cast(MONEY).alias("rolling_3m_revenue"),
        (div0(F.coalesce(F.col("top"), F.lit(0)), F.col("total")) * 100.0).alias("top20_share_pct"))


# ---------------------------------------------------------------------------- sketches

def approx_sales_trim_bounds(purchases: DataFrame, lo: float = 0.01, hi: float = 0.99,
                             rank_error: float = 0.001) -> DataFrame:
    """Approximate trim bounds from mergeable quantile sketches (rank error at most
    ``rank_error`` of the sales count), and the exact number of sales kept between them."""
    sales = sales_rows(purchases, "net_amount")
    accuracy = int(round(1.0 / rank_error)) * 10
    b = sales.agg(F.percentile_approx("net_amount", [lo, hi], accuracy).alias("q"),
                  F.count(F.lit(1)).alias("sales"))
    b = b.select("sales", F.col("q")[0].alias("low"), F.col("q")[1].alias("high"))
    kept = (sales.crossJoin(F.broadcast(b)).where(F.col("net_amount").between(F.col("low"), F.col("high")))
            .agg(F.count(F.lit(1)).alias("kept")))
    return b.crossJoin(kept).select(
        "sales", F.col("low").cast("decimal(12,2)").alias("low"),
        F.col("high").cast("decimal(12,2)").alias("high"), "kept")


def approx_monthly_active_customers(purchases: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buying customers per (month, region) and per month ('ALL'), from
    HyperLogLog++ sketches merged across partitions."""
    sales = sales_rows(purchases, "customer_id", "order_date", "region") \
        .withColumn("month", F.trunc("order_date", "month"))
    g = sales.groupingSets([["month", "region"], ["month"]], "month", "region").agg(
        F.approx_count_distinct("customer_id", rsd).alias("active_customers"), F.grouping_id().alias("_gid"))
    return g.select("month", F.when(F.col("_gid") == 1, F.lit("ALL")).otherwise(F.col("region")).alias("region"),
                    F.col("active_customers").cast("bigint").alias("active_customers"))
