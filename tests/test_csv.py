"""Every value survives the way through CSV files."""

from datetime import date
from decimal import Decimal

from tessera import jobs
from tessera.sources.tables import SCHEMAS, read_csv, read_table, write_csv

# Made-up texts that CSV files are known to damage.
TEXTS = ["", None, " ", "  padded ", "a,b", 'say "x"', '""', '"', "back\\slash", 'both\\"', "\\", "two\nlines", "cr\rlf\r\n", "\n", "NA", "null", "007",
         "#note", "'", "\t", "Ünïcode 日本 x", "\\N", "nan", "-"]


def test_odd_texts_survive(spark, tmp_path):
    schema = SCHEMAS["customers"]
    fixed = {"registration_date": date(2020, 2, 29), "lifetime_value": Decimal("10.50"), "age": None}
    texts = {f.name for f in schema.fields if f.dataType.simpleString() == "string"}
    rows = [tuple((fixed | dict.fromkeys(texts, text) | {"customer_id": f"c{i}"}).get(name) for name in schema.names) for i, text in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, schema)
    write_csv(df, str(tmp_path / "customers"))
    assert sorted(read_csv(spark, str(tmp_path / "customers"), "customers").collect()) == sorted(df.collect())


def test_import_equals_the_tables(spark, sf001):
    purchases, products, customers = (read_table(spark, sf001, name).collect() for name in ("purchases", "products", "customers"))
    product = {r["product_id"]: (r["product_name"], r["supplier"]) for r in products}
    customer = {r["customer_id"]: (r["customer_name"], r["email"]) for r in customers}
    own = ("customer_id", "product_id", "order_date", "quantity", "net_amount", "channel")
    want = {r["transaction_id"]: (*[r[c] for c in own], *product.get(r["product_id"], (None, None)), *customer.get(r["customer_id"], (None, None)))
            for r in purchases}
    got = jobs.retail_csv_import(spark, sf001).collect()
    assert len(got) == len(want) and {r[0]: tuple(r)[1:] for r in got} == want
