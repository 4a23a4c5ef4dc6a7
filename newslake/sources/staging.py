"""Staging folders: raw hourly CSV batches and cleaned hourly batches.

Raw layout (one RFC 4180 dialect for writer and reader)::

    <root>/batch_date=<yyyy-MM-dd>/batch_hour=<h>/extractor_file=<name>/part-*.csv

Each file keeps the fourteen raw columns in order with a header.  Writes use
dynamic partition overwrite, so re-staging one extractor's hour replaces only
that folder.  Cleaned batches are Parquet partitioned by date and hour and are
replaced hour by hour the same way.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslake.schemas import CLEAN_SCHEMA, RAW_COLUMNS, RAW_SCHEMA

EXTRACTOR_PARTITION = "extractor_file"

# Writer and reader share these options: RFC 4180 quoting with doubled
# quotes, no trimming of field edges, UTF-8, a header line.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_PARTITION_FIELDS = [
    T.StructField("batch_date", T.DateType()),
    T.StructField("batch_hour", T.IntegerType()),
]


class MissingBatch(FileNotFoundError):
    """Raised when a requested hour has no staged files."""


def _hour_path(root: str, batch_date, batch_hour: int) -> str:
    return f"{root.rstrip('/')}/batch_date={batch_date}/batch_hour={int(batch_hour)}"


def _cluster(df: DataFrame, keys: list[str], files_per_folder: int) -> DataFrame:
    """Cluster rows by folder keys; with several files per folder, a salt from
    the row's content spreads one large (hot) folder over that many tasks."""
    # A fixed partition count: adaptive coalescing would otherwise pack many
    # small folders into one task, and the per-file commit cost runs serially.
    n = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), int(files_per_folder))
    if files_per_folder <= 1:
        return df.repartition(n, *keys)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(int(files_per_folder)))
    return df.withColumn("__salt", salt).repartition(n, *keys, "__salt").drop("__salt")


def write_raw_batches(
    df: DataFrame, root: str, max_records_per_file: int = 0, files_per_folder: int = 1, part: str = ""
) -> None:
    """Stage raw rows as CSV, one folder per batch date, hour and extractor.

    Writers that share an hour each name their ``part`` of it, which gets
    folders of its own: writing the same part again replaces just that part.

    ``df`` holds the fourteen raw columns and ``batch_date``, ``batch_hour``.
    Rows are clustered by the three folder keys so each folder gets one file
    (or ``files_per_folder`` files, written by as many tasks, for very large
    hours); only the folders present in ``df`` are replaced.
    """
    staged = df.select(*RAW_COLUMNS, "batch_date", "batch_hour").withColumn(
        EXTRACTOR_PARTITION, F.concat(F.coalesce(F.col("extractor"), F.lit("unknown")), F.lit(part and f".{part}"))
    )
    keys = ["batch_date", "batch_hour", EXTRACTOR_PARTITION]
    (
        _cluster(staged, keys, files_per_folder)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_records_per_file)
        .options(**CSV_OPTIONS)
        .partitionBy(*keys)
        .csv(root)
    )


def _raw_reader(spark: SparkSession, root: str):
    schema = T.StructType(
        RAW_SCHEMA.fields + _PARTITION_FIELDS + [T.StructField(EXTRACTOR_PARTITION, T.StringType())]
    )
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .option("basePath", root)
    )


def read_raw_batches(spark: SparkSession, root: str) -> DataFrame:
    """All staged hours, typed as declared (every raw column a string)."""
    try:
        df = _raw_reader(spark, root).csv(root)
    except AnalysisException as e:
        raise MissingBatch(f"no staged files under {root}") from e
    return df.select(*RAW_COLUMNS, "batch_date", "batch_hour")


def read_raw_batch(spark: SparkSession, root: str, batch_date, batch_hour: int) -> DataFrame:
    """One staged hour from all its part files; a missing hour raises MissingBatch."""
    path = _hour_path(root, batch_date, batch_hour)
    try:
        df = _raw_reader(spark, root).csv(path)
    except AnalysisException as e:
        raise MissingBatch(f"hour {batch_date} {batch_hour} has no staged files") from e
    return df.select(*RAW_COLUMNS, "batch_date", "batch_hour")


def write_clean_batches(df: DataFrame, root: str, files_per_folder: int = 1) -> None:
    """Write cleaned rows partitioned by batch date and hour, replacing those hours only."""
    rows = df.select(*[f.name for f in CLEAN_SCHEMA.fields], "batch_date", "batch_hour")
    (
        _cluster(rows, ["batch_date", "batch_hour"], files_per_folder)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_date", "batch_hour")
        .parquet(root)
    )


def _clean_schema() -> T.StructType:
    return T.StructType(CLEAN_SCHEMA.fields + _PARTITION_FIELDS)


def read_clean_batches(spark: SparkSession, root: str) -> DataFrame:
    """All cleaned hours with their batch columns."""
    try:
        return spark.read.schema(_clean_schema()).option("basePath", root).parquet(root)
    except AnalysisException as e:
        raise MissingBatch(f"no cleaned output under {root}") from e


def read_clean_batch(spark: SparkSession, root: str, batch_date, batch_hour: int) -> DataFrame:
    """One cleaned hour, from all its files; a missing hour raises MissingBatch."""
    path = _hour_path(root, batch_date, batch_hour)
    try:
        return spark.read.schema(_clean_schema()).option("basePath", root).parquet(path)
    except AnalysisException as e:
        raise MissingBatch(f"hour {batch_date} {batch_hour} has no cleaned output") from e
