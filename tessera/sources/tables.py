"""Declared schemas of the raw tables, and the readers that apply them.

Every table is read with its declared schema so that types are fixed at the edge: money
stays decimal, flags stay 0/1 smallints and timestamps carry no zone. Nothing is inferred.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DecimalType, DoubleType, IntegerType, LongType,
                               ShortType, StringType, StructField, StructType, TimestampNTZType)

# Column lists and types of the raw exports, one DDL string per table.
_DDL = {
    "students": (
        "student_id string, name string, email string, phone string, college string, branch string, "
        "cgpa decimal(4,2), backlogs int, internships_count int, projects_count int, skills string, "
        "certifications int, passout_year int, gap_year smallint, github_profile smallint, "
        "linkedin_profile smallint, city string, state string, created_at timestamp_ntz"
    ),
    "companies": (
        "company_id string, company_name string, sector string, company_size string, min_cgpa decimal(3,1), "
        "allows_backlogs smallint, package_min_lpa decimal(6,2), package_max_lpa decimal(6,2), bond_years int, "
        "required_skills string, branches_eligible string, visit_date date, city string, work_mode string"
    ),
    "applications": (
        "application_id string, student_id string, company_id string, application_date date, status string, "
        "round_cleared int, interview_score decimal(5,2), package_offered_lpa decimal(6,2), offer_date date, "
        "joining_date date, created_at timestamp_ntz"
    ),
    "interviews": (
        "interview_id string, application_id string, round_number int, interview_type string, "
        "score decimal(5,2), result string, interviewer_feedback string, duration_minutes int, "
        "created_at timestamp_ntz"
    ),
    "posts": (
        "post_id string, brand string, platform string, category string, text string, true_sentiment string, "
        "vader_score decimal(6,4), textblob_score decimal(6,4), likes int, shares int, comments int, "
        "user_follower_count int, verified_user smallint, country string, post_date timestamp_ntz, "
        "collected_at timestamp_ntz"
    ),
    "brand_metrics": (
        "metric_id int, brand string, month string, total_mentions int, avg_sentiment_score decimal(6,3), "
        "positive_pct decimal(5,2), negative_pct decimal(5,2), neutral_pct decimal(5,2), "
        "market_share_pct decimal(5,2), nps_score decimal(5,2)"
    ),
    "products": (
        "product_id string, product_name string, category string, sub_category string, brand string, "
        "cost_price decimal(10,2), selling_price decimal(10,2), discount_pct decimal(5,2), weight_kg decimal(8,3), "
        "stock_quantity int, reorder_level int, supplier string, launch_date date"
    ),
    "customers": (
        "customer_id string, customer_name string, email string, phone string, gender string, age int, "
        "city string, state string, registration_date date, customer_segment string, total_orders int, "
        "lifetime_value decimal(12,2), preferred_category string, email_opt_in smallint, loyalty_points int"
    ),
    "purchases": (
        "transaction_id string, customer_id string, product_id string, order_date date, quantity int, "
        "unit_price decimal(10,2), discount_amount decimal(10,2), gross_amount decimal(12,2), "
        "net_amount decimal(12,2), channel string, payment_method string, region string, city string, "
        "return_flag smallint, delivery_days int, order_year int, order_month int, order_quarter int"
    ),
    "candidate_feed": "line_no bigint, line string",
}

_SIMPLE_TYPES = {
    "string": StringType(), "int": IntegerType(), "bigint": LongType(), "smallint": ShortType(),
    "double": DoubleType(), "boolean": BooleanType(), "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
}


def _schema(ddl: str) -> StructType:
    """StructType from the ``name type, ...`` lists above (built without a running JVM)."""
    fields = []
    for name, typ in re.findall(r"(\w+) (decimal\(\d+,\d+\)|\w+)", ddl):
        if typ.startswith("decimal"):
            p, s = re.findall(r"\d+", typ)
            dtype = DecimalType(int(p), int(s))
        else:
            dtype = _SIMPLE_TYPES[typ]
        fields.append(StructField(name, dtype, True))
    return StructType(fields)


SCHEMAS: dict[str, StructType] = {name: _schema(ddl) for name, ddl in _DDL.items()}

# Identifier column of each table: rows equal on it are copies of one record.
KEYS = {
    "students": "student_id",
    "companies": "company_id",
    "applications": "application_id",
    "interviews": "interview_id",
    "posts": "post_id",
    "brand_metrics": "metric_id",
    "products": "product_id",
    "customers": "customer_id",
    "purchases": "transaction_id",
    "candidate_feed": "line_no",
}

# Declared column defaults, applied when a value is absent on load.
DEFAULTS = {
    "students": {"backlogs": 0, "internships_count": 0, "projects_count": 1, "certifications": 0,
                 "gap_year": 0, "github_profile": 0, "linkedin_profile": 0},
    "companies": {"allows_backlogs": 0, "bond_years": 0},
    "applications": {"round_cleared": 0},
    "interviews": {},
    "posts": {"likes": 0, "shares": 0, "comments": 0, "verified_user": 0},
    "brand_metrics": {},
    "products": {"discount_pct": 0, "stock_quantity": 0, "reorder_level": 50},
    "customers": {"total_orders": 0, "lifetime_value": 0, "email_opt_in": 1, "loyalty_points": 0},
    "purchases": {"discount_amount": 0, "return_flag": 0},
    "candidate_feed": {},
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw Parquet table with its declared schema (column pruning still applies)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


# One text format for writing and reading: every text survives, be it empty, quoted, padded
# or spread over lines. Null is an unquoted empty field; the reader's own marker for it holds
# characters that no sensible text has, so that texts such as 'NA' or 'null' stay texts.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "emptyValue": '""',
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_csv(spark: SparkSession, path: str, name: str | None = None,
             date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Header CSV as ``write_csv`` makes it; typed by the declared schema when ``name`` is
    given, otherwise by inference. Line breaks in texts keep a file from being split, so
    large tables should come as many files."""
    reader = spark.read.options(**CSV_FORMAT | {"emptyValue": "", "nullValue": "\0null\0"}, multiLine=True, dateFormat=date_format)
    if name:
        return reader.schema(SCHEMAS[name]).csv(path)
    return reader.option("inferSchema", True).csv(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Header CSV export that ``read_csv`` reads back value for value."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_FORMAT, nullValue="").csv(path)


def conform_table(df: DataFrame, name: str) -> DataFrame:
    """Cast to the declared schema, add absent columns as NULL and fill declared defaults."""
    schema = SCHEMAS[name]
    defaults = DEFAULTS[name]
    cols: list[Column] = []
    present = set(df.columns)
    for field in schema.fields:
        value = F.col(field.name).try_cast(field.dataType) if field.name in present \
            else F.lit(None).cast(field.dataType)
        if field.name in defaults:
            value = F.coalesce(value, F.lit(defaults[field.name]).cast(field.dataType))
        cols.append(value.alias(field.name))
    return df.select(*cols)


def once_per_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per key; used where rows sharing a key are identical copies."""
    return df.dropDuplicates([key] if isinstance(key, str) else key)
