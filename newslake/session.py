"""Session helpers: shared work folders, durable materialization, size checks."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Largest row count a lookup table may have to be shipped to every task
# (as a broadcast side or a literal map).  Closed dimensions, alias tables and
# rule lists are far below it; anything larger takes a shuffle join.
BROADCAST_ROW_LIMIT = 100_000


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app: str = "newslake") -> SparkSession:
    """Create or fetch a session with the settings the jobs expect.

    Without ``shuffle_partitions`` the cluster's own setting stays.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Listing pages are large rows: keep page-parsing batches small.
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the running context or ``spark.checkpoint.dir``; only when both
    are unset (a local run or a test) is a private folder created and set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return (sc.getCheckpointDir() or conf).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="newslake-ckpt-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one job run, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_copy(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and read it back from Parquet files in the shared folder.

    For rows with long texts: the copy is compressed, and later steps read
    only the columns they use.
    """
    path = run_folder(df.sparkSession, "copy")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_rows(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT):
    """Collect a lookup table only if it has at most ``limit`` rows, else None."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return rows


def fits_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``limit`` rows (counted, not estimated)."""
    return df.limit(limit + 1).count() <= limit
