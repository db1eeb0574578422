"""End-to-end analysis runs: each chains one domain's jobs the way an analyst's script
would, writes the exported files under an output folder, and returns a report table of
(section, metric, value) rows. Every step is a distributed job; only report-sized values
are gathered, and no raw table passes through the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import checkpointed
from tessera.plans import brand, forecast, ml, placement, retail
from tessera.sources.tables import once_per_key, write_csv


def _metrics(df: DataFrame, section: str, cols: list[str] | None = None) -> DataFrame:
    """A one-row DataFrame as (section, metric, value) rows."""
    cols = cols or df.columns
    arr = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("string").alias("value")) for c in cols])
    return df.select(F.lit(section).alias("section"), F.explode(arr).alias("x")).select("section", "x.metric", "x.value")


def _rows(df: DataFrame, section: str, key: str, value: str) -> DataFrame:
    return df.select(F.lit(section).alias("section"), F.col(key).cast("string").alias("metric"),
                     F.col(value).cast("string").alias("value"))


def _report(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def retail_analysis_run(purchases: DataFrame, products: DataFrame, customers: DataFrame, out_dir: str) -> DataFrame:
    """Clean sales, KPIs, the monthly forecast, RFM segments with clusters and cohort
    retention; writes the segment and forecast files. The segment file names each customer,
    with city and stored tier, so that it can be used for mailings as it is."""
    clean = retail.clean_sales(purchases, products).persist()
    kpis = retail.retail_kpis(clean)
    series = checkpointed(retail.monthly_revenue_series(clean).where(F.col("category") == "ALL"))
    fc = forecast.seasonal_forecast(series, ["category"])
    rfm = checkpointed(retail.rfm_segments(clean))      # read by the file and by two parts of the report
    clusters = ml.rfm_kmeans_segments(clean)
    segments = rfm.join(clusters.select("customer_id", "cluster"), "customer_id", "left")
    known = once_per_key(customers.select("customer_id", "customer_name", "city", "customer_segment"), "customer_id")
    write_csv(segments.join(known, "customer_id", "left"), f"{out_dir}/rfm_segments")
    unknown = rfm.join(known, "customer_id", "left_anti").agg(F.count(F.lit(1)).alias("without_customer_record"))
    write_csv(fc.drop("category"), f"{out_dir}/forecast")
    retention = retail.cohort_retention(clean).where(F.col("cohort_index") == 1) \
        .agg(F.min("retention_pct").alias("min_month1_retention"), F.max("retention_pct").alias("max_month1_retention"))
    summary = retail.rfm_segment_summary(rfm)
    parts = [_metrics(kpis, "kpis"),
             _metrics(fc.agg(F.first("mape").alias("in_sample_mape")), "forecast"),
             _rows(summary, "rfm_customers", "segment", "customers"),
             _metrics(unknown, "rfm_customers"),
             _metrics(clusters.agg(F.first("silhouette").alias("silhouette")), "clusters"),
             _metrics(retention, "cohorts")]
    report = _report(parts)
    out = report.collect()
    clean.unpersist()
    return report.sparkSession.createDataFrame(out, report.schema)


def sentiment_analysis_run(posts: DataFrame, out_dir: str) -> DataFrame:
    """Clean text, score with both lexicons and the ensemble, measure label accuracy, model
    complaint topics and write the enriched posts."""
    current = brand.current_posts(posts)
    scored = brand.post_sentiment_scoring(posts)
    cleaned = brand.post_text_cleaning(posts)
    enriched = current.join(cleaned, "post_id").join(scored.drop("brand", "true_sentiment"), "post_id")
    write_csv(enriched, f"{out_dir}/enriched_posts")
    acc = brand.label_accuracy(scored, {"vader": "vader_sentiment", "textblob": "tb_sentiment",
                                        "ensemble": "ensemble_sentiment"})
    words = brand.cleaning_report(posts)
    topics = ml.complaint_topics(posts)
    parts = [_metrics(words, "cleaning"), _rows(acc, "accuracy", "method", "accuracy"),
             _rows(brand.brand_measures(posts), "net_sentiment", "brand", "net_sentiment"),
             _metrics(topics.agg(F.count_distinct("brand").alias("brands_modelled"),
                                 F.count(F.lit(1)).alias("topic_terms")), "topics")]
    report = _report(parts)
    return report.sparkSession.createDataFrame(report.collect(), report.schema)


def placement_analysis_run(students: DataFrame, companies: DataFrame, applications: DataFrame,
                           interviews: DataFrame, out_dir: str) -> DataFrame:
    """Clean, engineer student features, report KPIs and chart data, and compare classifiers."""
    feats = placement.student_feature_table(students, applications)
    write_csv(feats, f"{out_dir}/student_features")
    kpis = placement.placement_kpi_summary(students, applications, companies)
    by_band = placement.placement_rate_by_band(students, applications)
    funnel = placement.status_funnel(applications)
    outliers = placement.cgpa_outlier_report(students).agg(F.count(F.lit(1)).alias("cgpa_outliers"))
    interviews_n = placement.interviews_once(interviews).agg(F.count(F.lit(1)).alias("interviews"))
    models = placement_models(students, applications)
    parts = [_metrics(kpis, "kpis"), _metrics(outliers, "quality"), _metrics(interviews_n, "tables"),
             _rows(by_band, "placement_rate_by_band", "cgpa_band", "placement_rate_pct"),
             _rows(funnel, "funnel", "status", "applications"),
             _rows(models, "model_auc", "model", "auc")]
    report = _report(parts)
    return report.sparkSession.createDataFrame(report.collect(), report.schema)


def placement_models(students: DataFrame, applications: DataFrame) -> DataFrame:
    return ml.placement_classifier_comparison(ml.placement_models(students, applications, folds=5))
