"""Brand sentiment analytics over collected social posts and vendor brand metrics.

Posts arrive raw and may be collected again later with grown counters; a post counts once,
as its row with the latest ``collected_at`` (identical copies are interchangeable). The
*label* is the hand label ``true_sentiment``; the *score* is the stored ``vader_score``.

Scale notes: the current row per post comes from one hash aggregate (``max_by``) keyed by
post_id. Every brand-level result is then a partial-then-final aggregate, so a brand with a
third of all posts is reduced on the map side. Windows run only over aggregated rows
(brand x day, brand x week, months), never over raw posts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.common import count_when, div0, mean_exact, pct, round_to, sunday_week_key
from tessera.operators import text as tx
from tessera.operators.ordering import checkpointed

POST_COLUMNS = ["post_id", "brand", "platform", "category", "text", "true_sentiment", "vader_score",
                "textblob_score", "likes", "shares", "comments", "user_follower_count", "verified_user",
                "country", "post_date", "collected_at"]


# ---------------------------------------------------------------------------- inputs

def current_posts(posts: DataFrame, *cols: str) -> DataFrame:
    """One row per post_id: the one with the latest ``collected_at`` (optionally pruned)."""
    keep = [c for c in (cols or POST_COLUMNS) if c not in ("post_id", "collected_at")]
    latest = posts.groupBy("post_id").agg(
        F.max_by(F.struct(*keep, "collected_at"), "collected_at").alias("r"))
    return latest.select("post_id", "r.*")


def posts_load_dedup(posts: DataFrame) -> DataFrame:
    """The current posts table: each post's latest collection with its month, first
    collection time and number of distinct collections. A pure function of all loads, so
    re-running it over any order, split or repetition of the loads gives the same table."""
    g = posts.groupBy("post_id").agg(
        F.max_by(F.struct(*[c for c in POST_COLUMNS if c != "post_id"]), "collected_at").alias("r"),
        F.min("collected_at").alias("first_collected_at"),
        F.count_distinct("collected_at").alias("times_collected"))
    return g.select("post_id", *[F.col(f"r.{c}") for c in POST_COLUMNS if c != "post_id"],
                    F.date_format("r.post_date", "yyyy-MM").alias("post_month"), "first_collected_at",
                    "times_collected")


def _is(label: str) -> Column:
    return F.col("true_sentiment") == label


# ---------------------------------------------------------------------------- brand views

def sentiment_distribution(posts: DataFrame) -> DataFrame:
    """Per brand: posts, label counts, positive and negative percentages, mean score."""
    g = current_posts(posts, "brand", "true_sentiment", "vader_score").groupBy("brand").agg(
        F.count(F.lit(1)).alias("total_posts"), count_when(_is("Positive")).alias("positive"),
        count_when(_is("Negative")).alias("negative"), count_when(_is("Neutral")).alias("neutral"),
        F.avg(F.col("vader_score").cast("double")).alias("avg_score"))
    return g.select("brand", "total_posts", "positive", "negative", "neutral",
                    pct("positive", "total_posts", 2, "decimal(7,2)").alias("pos_pct"),
                    pct("negative", "total_posts", 2, "decimal(7,2)").alias("neg_pct"), "avg_score")


def monthly_sentiment(posts: DataFrame) -> DataFrame:
    """Mentions, mean score and positive percentage per (brand, month)."""
    g = current_posts(posts, "brand", "true_sentiment", "vader_score", "post_date") \
        .groupBy("brand", F.date_format("post_date", "yyyy-MM").alias("post_month")).agg(
            F.count(F.lit(1)).alias("mentions"), mean_exact("vader_score").alias("avg"),
            count_when(_is("Positive")).alias("_pos"))
    return g.select("brand", "post_month", "mentions", round_to(F.col("avg"), 4, "decimal(9,4)").alias("avg_vader"),
                    pct("_pos", "mentions", 2, "decimal(7,2)").alias("pos_pct"))


def platform_sentiment(posts: DataFrame) -> DataFrame:
    """Mean score, posts and mean engagement per (platform, brand)."""
    p = current_posts(posts, "brand", "platform", "vader_score", "likes", "shares", "comments")
    eng = F.col("likes") + F.col("shares") + F.col("comments")
    g = p.groupBy("platform", "brand").agg(mean_exact("vader_score").alias("avg"), F.count(F.lit(1)).alias("post_count"),
                                           F.sum(eng).alias("eng"))
    return g.select("platform", "brand", round_to(F.col("avg"), 4, "decimal(9,4)").alias("avg_sentiment"), "post_count",
                    F.round(F.try_divide(F.coalesce("eng", F.lit(0)).cast("decimal(20,0)"),
                                         F.col("post_count").cast("decimal(20,0)")), 0)
                    .cast("decimal(14,0)").alias("avg_engagement"))


def viral_negative_posts(posts: DataFrame, k: int = 10) -> DataFrame:
    """The k negative posts with the highest likes + 3 shares + 2 comments."""
    p = current_posts(posts, "brand", "text", "true_sentiment", "likes", "shares", "comments", "post_date") \
        .where(_is("Negative"))
    v = (F.col("likes") + 3 * F.col("shares") + 2 * F.col("comments")).cast("bigint")
    return p.select("post_id", "brand", F.substring("text", 1, 100).alias("text_preview"), v.alias("viral_score"),
                    "post_date").orderBy(F.col("viral_score").desc_nulls_last(), "post_id").limit(k)


def category_complaints(posts: DataFrame) -> DataFrame:
    """Negative counts and rate per (brand, category)."""
    g = current_posts(posts, "brand", "category", "true_sentiment").groupBy("brand", "category").agg(
        F.count(F.lit(1)).alias("total"), count_when(_is("Negative")).alias("complaints"))
    return g.select("brand", "category", "total", "complaints",
                    pct("complaints", "total", 2, "decimal(7,2)").alias("complaint_rate_pct"))


def category_negativity(posts: DataFrame) -> DataFrame:
    """Negative share per category, banded red (> 35%), amber (> 25%) or blue."""
    p = current_posts(posts, "category", "true_sentiment") \
        .where(F.col("category").isNotNull() & F.col("true_sentiment").isNotNull())
    g = p.groupBy("category").agg(F.count(F.lit(1)).alias("posts"), count_when(_is("Negative")).alias("negatives"))
    neg = F.col("negatives") * 100.0 / F.col("posts")
    return g.select("category", "posts", "negatives", neg.alias("neg_pct"),
                    F.when(neg > 35, "red").when(neg > 25, "amber").otherwise("blue").alias("band"))


def verified_influence(posts: DataFrame) -> DataFrame:
    """Posts, mean engagement and mean score of verified against regular users per brand."""
    p = current_posts(posts, "brand", "verified_user", "vader_score", "likes", "shares", "comments")
    eng = F.col("likes") + F.col("shares") + F.col("comments")
    g = p.groupBy("brand", F.when(F.col("verified_user") == 1, "Verified").otherwise("Regular").alias("user_type")) \
        .agg(F.count(F.lit(1)).alias("posts"), mean_exact(eng).alias("eng"), mean_exact("vader_score").alias("avg"))
    return g.select("brand", "user_type", "posts", round_to(F.col("eng"), 0, "decimal(14,0)").alias("avg_engagement"),
                    round_to(F.col("avg"), 4, "decimal(9,4)").alias("avg_sentiment"))


def sentiment_volatility(brand_metrics: DataFrame) -> DataFrame:
    """Mean, population standard deviation and range of the vendor's monthly scores."""
    m = brand_metrics.distinct()
    v = F.col("avg_sentiment_score")
    g = m.groupBy("brand").agg(mean_exact(v).alias("mean"), F.stddev_pop(v.cast("double")).alias("sd"),
                               (F.max(v) - F.min(v)).alias("rng"))
    return g.select("brand", round_to(F.col("mean"), 4, "decimal(9,4)").alias("mean_sentiment"),
                    round_to(F.col("sd"), 4, "decimal(9,4)").alias("sentiment_volatility"),
                    F.col("rng").cast("decimal(7,3)").alias("sentiment_range"))


def weekly_sentiment_change(posts: DataFrame) -> DataFrame:
    """Per (brand, Sunday-based week): rounded mean score, change from the brand's previous
    week row and posts."""
    g = current_posts(posts, "brand", "vader_score", "post_date") \
        .groupBy("brand", sunday_week_key("post_date").alias("yr_week")).agg(
            mean_exact("vader_score").alias("avg"), F.count(F.lit(1)).alias("posts")) \
        .withColumn("avg_score", round_to(F.col("avg"), 4, "decimal(9,4)"))
    prev = F.lag("avg_score").over(Window.partitionBy("brand").orderBy("yr_week"))
    return g.select("brand", "yr_week", "avg_score", (F.col("avg_score") - prev).cast("decimal(10,4)").alias("wow_change"),
                    "posts")


def brand_head_to_head(posts: DataFrame, pairs: list[tuple[str, str]] | None = None) -> DataFrame:
    """Mean scores of two brands side by side and their difference, for each pair (default:
    every unordered pair of brands present, the alphabetically smaller on the left).

    Brand means are aggregated once and joined to the pair table, whatever the pair count.
    """
    means = current_posts(posts, "brand", "vader_score").groupBy("brand").agg(mean_exact("vader_score").alias("m"))
    if pairs is None:
        brands = means.select("brand")
        pair_df = brands.alias("l").join(brands.alias("r"), F.col("l.brand") < F.col("r.brand")) \
            .select(F.col("l.brand").alias("left_brand"), F.col("r.brand").alias("right_brand"))
    else:
        pair_df = posts.sparkSession.createDataFrame(pairs, "left_brand string, right_brand string")
    lm = means.select(F.col("brand").alias("left_brand"), F.col("m").alias("lm"))
    rm = means.select(F.col("brand").alias("right_brand"), F.col("m").alias("rm"))
    j = pair_df.join(lm, "left_brand", "left").join(rm, "right_brand", "left")
    return j.select(F.concat_ws(" vs ", "left_brand", "right_brand").alias("comparison"), "left_brand", "right_brand",
                    round_to(F.col("lm"), 4, "decimal(9,4)").alias("left_score"),
                    round_to(F.col("rm"), 4, "decimal(9,4)").alias("right_score"),
                    round_to(F.col("lm") - F.col("rm"), 4, "decimal(9,4)").alias("advantage"))


def country_brand_rank(posts: DataFrame) -> DataFrame:
    """Brands ranked by mean score within each (trimmed, upper-cased) country."""
    g = current_posts(posts, "brand", "country", "vader_score") \
        .groupBy(F.upper(F.trim("country")).alias("country"), "brand").agg(
            F.count(F.lit(1)).alias("mentions"), mean_exact("vader_score").alias("avg"))
    w = Window.partitionBy("country").orderBy(F.col("avg").desc_nulls_last())
    return g.select("country", "brand", "mentions", round_to(F.col("avg"), 4, "decimal(9,4)").alias("avg_sentiment"),
                    F.rank().over(w).cast("int").alias("brand_rank_in_country"))


def sentiment_spikes(posts: DataFrame, z: float = 2.0, k: int = 20) -> DataFrame:
    """The k brand-days whose rounded daily mean deviates most from the brand's history."""
    d = current_posts(posts, "brand", "vader_score", "post_date") \
        .groupBy("brand", F.to_date("post_date").alias("dt")).agg(
            round_to(mean_exact("vader_score"), 4, "decimal(9,4)").alias("daily_score"), F.count(F.lit(1)).alias("posts"))
    w = Window.partitionBy("brand")
    ds = F.col("daily_score").cast("double")
    zz = F.try_divide(ds - F.avg(ds).over(w), F.nullif(F.stddev_pop(ds).over(w), F.lit(0.0)))
    out = d.withColumn("_z", zz)
    return out.orderBy(F.abs("_z").desc_nulls_last(), "brand", "dt").limit(k).select(
        "brand", "dt", "daily_score", "posts", F.round("_z", 2).cast("decimal(9,2)").alias("z_score"),
        F.when(F.abs("_z") > z, "SPIKE").otherwise("Normal").alias("alert_flag"))


def weighted_sentiment(posts: DataFrame) -> DataFrame:
    """Per (brand, month): engagement-weighted mean score (likes + 2 shares + comments),
    plain mean and total engagement."""
    p = current_posts(posts, "brand", "vader_score", "likes", "shares", "comments", "post_date")
    w = F.col("likes") + 2 * F.col("shares") + F.col("comments")
    s = F.col("vader_score")
    g = p.groupBy("brand", F.date_format("post_date", "yyyy-MM").alias("post_month")).agg(
        F.sum(s * w).alias("sw"), F.sum(w).alias("w"),
        mean_exact(s).alias("avg"), F.sum(F.col("likes") + F.col("shares") + F.col("comments")).alias("eng"))
    ws = F.when(F.col("w") == 0, F.lit(None)).otherwise(
        F.try_divide(F.col("sw").cast("decimal(30,4)"), F.col("w").cast("decimal(20,0)")))
    return g.select("brand", "post_month", round_to(ws, 4, "decimal(9,4)").alias("weighted_sentiment"),
                    round_to(F.col("avg"), 4, "decimal(9,4)").alias("simple_avg_sentiment"),
                    F.col("eng").cast("bigint").alias("total_engagement"))


def share_of_voice(posts: DataFrame) -> DataFrame:
    """Brand mentions as a share of all mentions per month, plus an overall 'ALL' month,
    from one grouping-sets pass."""
    p = current_posts(posts, "brand", "post_date").withColumn("post_month", F.date_format("post_date", "yyyy-MM"))
    g = p.groupingSets([["post_month", "brand"], ["brand"]], "post_month", "brand") \
        .agg(F.count(F.lit(1)).alias("brand_mentions"), F.grouping_id().alias("_gid"))
    g = g.withColumn("post_month", F.when(F.col("_gid") == 2, F.lit("ALL")).otherwise(F.col("post_month")))
    total = F.sum("brand_mentions").over(Window.partitionBy("post_month"))
    return g.select("post_month", "brand", "brand_mentions", total.alias("total_market_mentions"),
                    pct(F.col("brand_mentions"), total, 2, "decimal(7,2)").alias("share_of_voice_pct"))


def hourly_negativity(posts: DataFrame) -> DataFrame:
    """Negative percentage and posts per hour of day."""
    g = current_posts(posts, "true_sentiment", "post_date").groupBy(F.hour("post_date").alias("hour_of_day")).agg(
        count_when(_is("Negative")).alias("_neg"), F.count(F.lit(1)).alias("post_count"))
    return g.select(F.col("hour_of_day").cast("int"), pct("_neg", "post_count", 2, "decimal(7,2)").alias("neg_pct"),
                    "post_count")


def crisis_index(posts: DataFrame, z: float = 2.0) -> DataFrame:
    """Daily z-score of negative post counts per brand over a zero-filled day grid.

    The grid is brands x days between the first and last post day: bounded by the
    calendar and the brand count, so it is built directly and joined to the daily counts.
    """
    p = current_posts(posts, "brand", "true_sentiment", "post_date").withColumn("day", F.to_date("post_date"))
    counts = p.groupBy("brand", "day").agg(count_when(_is("Negative")).alias("n"))
    days = p.agg(F.min("day").alias("a"), F.max("day").alias("b")) \
        .select(F.explode(F.sequence("a", "b")).alias("day"))
    grid = p.select("brand").distinct().crossJoin(days)
    g = grid.join(counts, ["brand", "day"], "left").withColumn("negatives", F.coalesce("n", F.lit(0)).cast("bigint"))
    w = Window.partitionBy("brand")
    x = F.col("negatives").cast("double")
    zz = F.try_divide(x - F.avg(x).over(w), F.nullif(F.stddev_pop(x).over(w), F.lit(0.0)))
    return g.select("brand", "day", "negatives", zz.alias("z_score"),
                    F.coalesce(zz > z, F.lit(False)).alias("alert"))


def negative_word_counts(posts: DataFrame, stopwords: list[str] | None = None, lemmas: dict | None = None,
                         k: int | None = None) -> DataFrame:
    """Per brand, frequency of each cleaned word longer than three characters in negative
    posts; optionally each brand's k most frequent (ties by word)."""
    p = current_posts(posts, "brand", "text", "true_sentiment").where(_is("Negative"))
    words = p.select("brand", F.explode(tx.clean_text(F.col("text"), stopwords, lemmas)).alias("w")) \
        .select("brand", F.lower(F.trim("w")).alias("word")).where(F.length("word") > 3)
    g = words.groupBy("brand", "word").agg(F.count(F.lit(1)).alias("freq"))
    if k is not None:
        # Filtering on the rank lets Spark keep k rows per brand on the map side first.
        r = F.row_number().over(Window.partitionBy("brand").orderBy(F.col("freq").desc(), "word"))
        g = g.withColumn("_r", r).where(F.col("_r") <= k).drop("_r")
    return g


def engagement_sample(posts: DataFrame, n: int = 500, seed: int = 42) -> DataFrame:
    """A seeded sample of min(n, brand posts) posts per brand with score and log engagement.

    Posts are ordered by a seeded hash of their id; the per-brand limit lets Spark keep n
    rows per brand per map task before the shuffle, so a large brand costs no more."""
    p = current_posts(posts, "brand", "vader_score", "likes", "shares", "comments")
    r = F.row_number().over(Window.partitionBy("brand").orderBy(F.xxhash64(F.lit(seed), "post_id"), "post_id"))
    s = p.withColumn("_r", r).where(F.col("_r") <= n)
    return s.select("post_id", "brand", F.col("vader_score").alias("score"),
                    F.log1p((F.col("likes") + F.col("shares") + F.col("comments")).cast("double")).alias("log_engagement"))


# ---------------------------------------------------------------------------- dashboard

def brand_measures(posts: DataFrame, as_of: str | None = None) -> DataFrame:
    """Dashboard brand measures per brand, unrounded; ``as_of`` defaults to the latest post."""
    p = current_posts(posts, "brand", "true_sentiment", "vader_score", "likes", "shares", "comments",
                      "verified_user", "post_date")
    if as_of is None:
        anchor = p.agg(F.max("post_date").alias("_as_of"))
    else:
        anchor = p.sparkSession.range(1).select(F.lit(as_of).cast("timestamp_ntz").alias("_as_of"))
    j = p.crossJoin(F.broadcast(anchor))
    s = F.col("vader_score").cast("double")
    t, a = F.col("post_date"), F.col("_as_of")
    m0 = F.date_trunc("month", a)
    cur = (t >= m0) & (t <= a)
    prev = (t >= F.add_months(m0, -1).cast("timestamp_ntz")) & (t < m0)
    lk, sh, cm = (F.coalesce(F.col(c), F.lit(0)) for c in ("likes", "shares", "comments"))
    g = j.groupBy("brand").agg(
        F.count(F.lit(1)).alias("posts"), count_when(_is("Positive")).alias("pos"), count_when(_is("Negative")).alias("neg"),
        F.sum(s * (lk + 2 * sh + cm)).alias("sw"), F.sum(lk + 2 * sh + cm).alias("w"),
        F.avg(F.when(cur, s)).alias("cur"), F.avg(F.when(prev, s)).alias("prev"),
        F.sum(lk + 3 * sh + 2 * cm).alias("eng"),
        F.avg(F.when(F.col("verified_user") == 1, s)).alias("v1"), F.avg(F.when(F.col("verified_user") == 0, s)).alias("v0"))

    def diff(a_: str, b_: str) -> Column:
        return F.when(F.col(a_).isNull() & F.col(b_).isNull(), F.lit(None).cast("double")) \
            .otherwise(F.coalesce(F.col(a_), F.lit(0.0)) - F.coalesce(F.col(b_), F.lit(0.0)))

    total = F.sum("posts").over(Window.partitionBy())
    neg_share = div0(F.col("neg"), F.col("posts"))
    return g.select(
        "brand", "posts", (div0(F.col("pos") - F.col("neg"), F.col("posts")) * 100.0).alias("net_sentiment"),
        (div0(F.col("posts"), total) * 100.0).alias("share_of_voice"),
        div0(F.coalesce(F.col("sw"), F.lit(0.0)), F.col("w")).alias("weighted_sentiment"),
        diff("cur", "prev").alias("mom_sentiment_change"),
        F.when(neg_share > 0.4, "⚠️ CRISIS").otherwise("✅ Normal").alias("crisis_flag"),
        (neg_share * 100.0).alias("complaint_rate"), F.col("eng").cast("bigint").alias("total_engagement"),
        diff("v1", "v0").alias("verified_premium"))


# Dashboard thresholds per KPI: (good when above/below, good bound, critical bound).
KPI_THRESHOLDS = {
    "net_sentiment": ("higher", 20.0, 0.0),
    "negative_rate": ("lower", 25.0, 35.0),
    "share_of_voice": ("higher", 33.0, 25.0),
}


def brand_kpi_status(posts: DataFrame) -> DataFrame:
    """Good / Warning / Critical per brand for net sentiment, negative rate and share of voice."""
    g = current_posts(posts, "brand", "true_sentiment").groupBy("brand").agg(
        F.count(F.lit(1)).alias("n"), count_when(_is("Positive")).alias("pos"), count_when(_is("Negative")).alias("neg"))
    total = F.sum("n").over(Window.partitionBy())
    vals = g.select("brand", ((F.col("pos") - F.col("neg")) * 100.0 / F.col("n")).alias("net_sentiment"),
                    (F.col("neg") * 100.0 / F.col("n")).alias("negative_rate"),
                    (F.col("n") * 100.0 / total).alias("share_of_voice"))
    rows = []
    for kpi, (direction, good, critical) in KPI_THRESHOLDS.items():
        v = F.col(kpi)
        if direction == "higher":
            status = F.when(v > good, "Good").when(v >= critical, "Warning").otherwise("Critical")
        else:
            status = F.when(v < good, "Good").when(v <= critical, "Warning").otherwise("Critical")
        rows.append(F.struct(F.lit(kpi).alias("kpi"), v.alias("value"), status.alias("status")))
    return vals.select("brand", F.explode(F.array(*rows)).alias("x")).select("brand", "x.kpi", "x.value", "x.status")


# ---------------------------------------------------------------------------- text

def post_text_cleaning(posts: DataFrame, stopwords: list[str] | None = None, lemmas: dict | None = None) -> DataFrame:
    """Cleaned text and its word count for every current post."""
    toks = tx.clean_text(F.col("text"), stopwords, lemmas)
    return current_posts(posts, "text").select("post_id", F.array_join(toks, " ").alias("clean_text"),
                                               F.size(toks).cast("int").alias("word_count_clean"))


def posts_with_clean_text(posts: DataFrame, stopwords: list[str] | None = None, lemmas: dict | None = None) -> DataFrame:
    """Every current post with its cleaned text and word count beside the stored columns."""
    toks = tx.clean_text(F.col("text"), stopwords, lemmas)
    return current_posts(posts).select("*", F.array_join(toks, " ").alias("clean_text"),
                                       F.size(toks).cast("int").alias("word_count_clean"))


def cleaning_report(posts: DataFrame, stopwords: list[str] | None = None, lemmas: dict | None = None) -> DataFrame:
    """Mean word count before (white-space tokens of the raw text) and after cleaning."""
    p = current_posts(posts, "text")
    raw = F.size(F.filter(F.split(F.trim(F.col("text")), r"(?U)\s+"), lambda w: w != ""))
    return p.agg(F.avg(raw).alias("mean_words_before"),
                 F.avg(F.size(tx.clean_text(F.col("text"), stopwords, lemmas))).alias("mean_words_after"))


def post_sentiment_scoring(posts: DataFrame) -> DataFrame:
    """Valence (pos, neg, neu, compound) and polarity/subjectivity scores of each current
    post's raw text, both labels and the ensemble vote."""
    p = current_posts(posts, "brand", "text", "true_sentiment")
    s = tx.add_polarity_scores(tx.add_valence_scores(p, "text", "v"), "text", "t")
    out = s.select("post_id", "brand", "true_sentiment",
                   F.col("v.pos").alias("vader_pos"), F.col("v.neg").alias("vader_neg"), F.col("v.neu").alias("vader_neu"),
                   F.col("v.compound").alias("vader_compound"), F.col("t.polarity").alias("tb_polarity"),
                   F.col("t.subjectivity").alias("tb_subjectivity"))
    out = out.withColumn("vader_sentiment", tx.valence_label(F.col("vader_compound"))) \
        .withColumn("tb_sentiment", tx.polarity_label(F.col("tb_polarity")))
    return out.withColumn("ensemble_sentiment", tx.ensemble_label(F.col("vader_sentiment"), F.col("tb_sentiment")))


def scored_brand_summary(posts: DataFrame) -> DataFrame:
    """Per brand: posts, positive and negative share of the hand labels, and the mean valence
    computed from the raw texts (stored scores play no part)."""
    p = tx.add_valence_scores(current_posts(posts, "brand", "text", "true_sentiment"), "text", "v")
    share = {name: (count_when(_is(label)) * 100.0 / F.count(F.lit(1))).alias(name) for name, label in
             (("positive_pct", "Positive"), ("negative_pct", "Negative"))}
    return p.groupBy("brand").agg(F.count(F.lit(1)).alias("posts"), *share.values(),
                                  F.avg(F.coalesce("v.compound", F.lit(0.0))).alias("avg_valence"))


def label_accuracy(scored: DataFrame, methods: dict[str, str], truth: str = "true_sentiment") -> DataFrame:
    """Share of rows whose predicted label equals the truth label, per method (a NULL on
    either side is a miss)."""
    aggs = []
    for name, col in methods.items():
        aggs.append(F.struct(F.lit(name).alias("method"),
                             count_when(F.col(col) == F.col(truth)).alias("correct")))
    g = scored.agg(F.count(F.lit(1)).alias("posts"), F.array(*aggs).alias("m"))
    return g.select("posts", F.explode("m").alias("x")).select(
        F.col("x.method").alias("method"), "posts", F.col("x.correct").alias("correct"),
        F.try_divide(F.col("x.correct").cast("double"), F.col("posts").cast("double")).alias("accuracy"))


def stored_score_accuracy(posts: DataFrame) -> DataFrame:
    """Accuracy against the hand labels of labels from the stored scores and their vote."""
    p = current_posts(posts, "true_sentiment", "vader_score", "textblob_score")
    lab = p.select("true_sentiment", tx.valence_label(F.col("vader_score")).alias("vader"),
                   tx.polarity_label(F.col("textblob_score")).alias("textblob"))
    lab = lab.withColumn("ensemble", tx.ensemble_label(F.col("vader"), F.col("textblob")))
    return label_accuracy(lab, {"vader": "vader", "textblob": "textblob", "ensemble": "ensemble"})


def sarcasm_review_queue(posts: DataFrame, subjectivity: float = 0.7) -> DataFrame:
    """Posts that read highly subjective with a positive valence label but a negative
    polarity label, queued for human review as likely sarcasm."""
    # Scores are materialised first: a filter on them would otherwise be pushed below the
    # scoring projection and evaluate the per-token scoring twice.
    s = checkpointed(post_sentiment_scoring(posts))
    return s.where((F.col("tb_subjectivity") > subjectivity) & (F.col("vader_sentiment") == "Positive")
                   & (F.col("tb_sentiment") == "Negative")) \
        .select("post_id", "brand", "vader_compound", "tb_polarity", "tb_subjectivity")
