"""Readers for the stored input tables (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def raw_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged raw article rows with their batch columns, typed as declared."""
    from newslake.schemas import RAW_BATCH_SCHEMA

    df = read_table(spark, data_dir, "raw_articles")
    return df.select(
        [F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_BATCH_SCHEMA.fields]
    )


def utc_date(ts):
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour(ts):
    """Hour of day (0-23) of an instant in UTC, whatever the session time zone."""
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(86400)) / 3600).cast("int")
