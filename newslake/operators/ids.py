"""Dense, stable surrogate ids without a single-task window.

A global ``row_number()`` moves every row into one task.  Instead rows are
range-partitioned on the order, sorted within partitions, tagged with their
partition and position, and stored so the layout is fixed.  A tiny
per-partition count table (one row per partition, broadcast) gives each
partition its offset.  Ties never straddle a partition boundary because range
partitioning sends equal keys to one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslake.session import stored_copy


def _order_expr(c) -> Column:
    if isinstance(c, str):
        return F.col(c).asc_nulls_first()
    return c


def assign_sequence(
    df: DataFrame,
    order: list,
    id_col: str,
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = start, start+1, ... following ``order`` (NULLs first).

    ``order`` must be a total order over the rows for ids to be reproducible.
    """
    spark = df.sparkSession
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [_order_expr(c) for c in order]
    tagged = (
        df.repartitionByRange(num_partitions, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mono", F.monotonically_increasing_id())
    )
    tagged = stored_copy(tagged)
    per_part = tagged.groupBy("__pid").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__mono").alias("__first")
    )
    # One row per partition: a bounded table, numbered on one task.
    w = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("__offset", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    out = tagged.join(F.broadcast(offsets.select("__pid", "__offset", "__first")), "__pid")
    out = out.withColumn(
        id_col, (F.lit(int(start)) + F.col("__offset") + F.col("__mono") - F.col("__first")).cast("long")
    )
    return out.drop("__pid", "__mono", "__offset", "__first")
