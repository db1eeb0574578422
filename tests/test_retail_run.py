"""The retail analysis run and the files that it exports."""

from tessera.plans import runs


def test_segment_file_names_its_customers(spark, data_root, tmp_path):
    purchases, products, customers = (spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet") for t in ("purchases", "products", "customers"))
    report = {(r["section"], r["metric"]): r["value"] for r in
              runs.retail_analysis_run(purchases, products, customers, str(tmp_path)).collect()}
    written = spark.read.option("header", True).csv(str(tmp_path / "rfm_segments")).select("customer_id", "customer_name").toPandas()
    names = dict(customers.select("customer_id", "customer_name").collect())
    assert written["customer_id"].is_unique and len(written) > 0
    known = written[written["customer_id"].isin(list(names))]
    assert [n.strip() for n in known["customer_name"]] == [names[i].strip() for i in known["customer_id"]]
    assert int(report["rfm_customers", "without_customer_record"]) == len(written) - len(known)
