"""Readers for the market-basket tables, always with a declared schema (never inferred).

Every table is one Parquet dataset named ``<name>.parquet`` under a root folder. Column pruning and
filter push-down reach the scan because callers project and filter the returned DataFrame lazily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STORE_SALES = T.StructType([
    T.StructField("ss_ticket_number", T.LongType()),
    T.StructField("ss_line", T.IntegerType()),
    T.StructField("ss_item_sk", T.LongType()),
    T.StructField("ss_customer_sk", T.LongType()),
    T.StructField("ss_store_sk", T.LongType()),
    T.StructField("ss_sold_ts", T.TimestampType()),
    T.StructField("ss_quantity", T.IntegerType()),
    T.StructField("ss_sales_price", T.DecimalType(7, 2)),
])

WEB_CLICKSTREAMS = T.StructType([
    T.StructField("wcs_click_sk", T.LongType()),
    T.StructField("wcs_user_sk", T.LongType()),
    T.StructField("wcs_item_sk", T.LongType()),
    T.StructField("wcs_web_page_sk", T.IntegerType()),
    T.StructField("wcs_action", T.StringType()),
    T.StructField("wcs_click_ts", T.TimestampType()),
    T.StructField("wcs_received_ts", T.TimestampType()),
    T.StructField("wcs_referrer", T.StringType()),
])

KV_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

PRODUCT_DIM = T.StructType([
    T.StructField("i_item_sk", T.LongType()),
    T.StructField("i_item_id", T.StringType()),
    T.StructField("i_rec_start_ts", T.TimestampType()),
    T.StructField("i_rec_end_ts", T.TimestampType()),
    T.StructField("i_category_id", T.IntegerType()),
    T.StructField("i_category", T.StringType()),
    T.StructField("i_class_id", T.IntegerType()),
    T.StructField("i_brand", T.StringType()),
    T.StructField("i_product_name", T.StringType()),
    T.StructField("i_current_price", T.DecimalType(7, 2)),
])

STORE_DIM = T.StructType([
    T.StructField("s_store_sk", T.LongType()),
    T.StructField("s_store_id", T.StringType()),
    T.StructField("s_store_name", T.StringType()),
    T.StructField("s_city", T.StringType()),
    T.StructField("s_state", T.StringType()),
    T.StructField("s_open_ts", T.TimestampType()),
    T.StructField("s_closed_ts", T.TimestampType()),
])

SHOPPERS = T.StructType([
    T.StructField("c_customer_sk", T.LongType()),
    T.StructField("c_customer_id", T.StringType()),
    T.StructField("c_first_name", T.StringType()),
    T.StructField("c_last_name", T.StringType()),
    T.StructField("c_email", T.StringType()),
    T.StructField("c_birth_year", T.IntegerType()),
    T.StructField("c_signup_ts", T.TimestampType()),
])

SCHEMAS = {
    "store_sales": STORE_SALES,
    "web_clickstreams": WEB_CLICKSTREAMS,
    "kv_lines": KV_LINES,
    "product_dim": PRODUCT_DIM,
    "store_dim": STORE_DIM,
    "shoppers": SHOPPERS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the known tables under ``root`` with its declared schema."""
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}; known: {sorted(SCHEMAS)}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def store_sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "store_sales")


def web_clickstreams(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "web_clickstreams")


def kv_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "kv_lines")


def product_dim(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_dim")


def shoppers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shoppers")
