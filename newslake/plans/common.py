"""Shared pieces of the job plans: inputs, vocabularies, batch selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.operators.clean import Vocabulary
from newslake.sources.tables import raw_articles, read_table


def vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    return Vocabulary.load(
        read_table(spark, data_dir, "country_aliases"),
        read_table(spark, data_dir, "category_rules"),
    )


def busiest_batch(rows: DataFrame) -> tuple:
    """(batch_date, batch_hour) holding the most rows, earliest on ties.

    A partial aggregate per hour, then a top-1: one small row reaches the driver.
    """
    top = (
        rows.groupBy("batch_date", "batch_hour")
        .count()
        .orderBy(F.col("count").desc(), F.col("batch_date").asc(), F.col("batch_hour").asc())
        .first()
    )
    if top is None:
        raise ValueError("no staged rows")
    return top["batch_date"], top["batch_hour"]


def resolve_batch(spark: SparkSession, data_dir: str, batch=None) -> tuple:
    if batch is not None:
        return batch
    return busiest_batch(raw_articles(spark, data_dir))


def one_batch(df: DataFrame, batch) -> DataFrame:
    d, h = batch
    return df.filter((F.col("batch_date") == F.lit(d)) & (F.col("batch_hour") == F.lit(int(h))))
