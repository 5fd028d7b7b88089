"""Declared schemas and readers for the raw input tables.

Every input is read with an explicit schema so that a batch job, a restart
and a streaming job all see the same column types, and no job pays for schema
inference over a large log.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GAME_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("received_time", T.TimestampType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("app_version", T.StringType()),
        T.StructField("parameters", T.StringType()),
    ]
)

STORE_RECEIPTS_SCHEMA = T.StructType(
    [
        T.StructField("receipt_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("store", T.StringType()),
        T.StructField("product_sku", T.StringType()),
        T.StructField("price_usd_micros", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("purchase_time", T.TimestampType()),
        T.StructField("updated_time", T.TimestampType()),
        T.StructField("is_sandbox", T.BooleanType()),
    ]
)

ACCOUNT_FLAGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("flag", T.StringType()),
        T.StructField("flagged_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("revoked_at", T.TimestampType()),
    ]
)

ARENA_MATCHES_SCHEMA = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("match_time", T.TimestampType()),
        T.StructField("heroines", T.ArrayType(T.StringType())),
        T.StructField("result", T.StringType()),
    ]
)

APP_BUILDS_SCHEMA = T.StructType(
    [
        T.StructField("build_number", T.LongType()),
        T.StructField("app_version", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("released_at", T.TimestampType()),
        T.StructField("min_os", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]
)

CAMPAIGN_SPEND_SCHEMA = T.StructType(
    [
        T.StructField("spend_date", T.DateType()),
        T.StructField("utm_campaign", T.StringType()),
        T.StructField("network", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("spend_usd", T.DecimalType(12, 2)),
        T.StructField("impressions", T.LongType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("reported_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "game_events": GAME_EVENTS_SCHEMA,
    "store_receipts": STORE_RECEIPTS_SCHEMA,
    "account_flags": ACCOUNT_FLAGS_SCHEMA,
    "arena_matches": ARENA_MATCHES_SCHEMA,
    "app_builds": APP_BUILDS_SCHEMA,
    "campaign_spend": CAMPAIGN_SPEND_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of an input table: ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_game_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "game_events")


def read_store_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "store_receipts")


def read_account_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "account_flags")


def read_arena_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "arena_matches")


def read_campaign_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "campaign_spend")


def read_app_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "app_builds")
