"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNIT = float(1 << 31)
MAX_LABELS = 1000


def spread(key: Column) -> Column:
    """A number in [0, 1) that depends only on ``key``."""
    return F.hash(key, F.lit("sample")).cast("double") / (2 * _UNIT) + 0.5


def class_sample(rows: DataFrame, key: str, label: str, size: int) -> DataFrame:
    """About ``size`` rows in all, shared evenly among the labels, chosen by a hash of ``key``.

    A label with fewer rows than its share keeps all of them.  The column
    ``weight`` says how many rows each one stands for.  The labels themselves
    are counted over all rows; more than MAX_LABELS distinct ones are an error.
    """
    counts = rows.groupBy(label).count().orderBy(F.desc("count"), label).limit(MAX_LABELS + 1).collect()
    if len(counts) > MAX_LABELS:
        raise ValueError(f"{label} has more than {MAX_LABELS} distinct labels to learn")
    if not counts:
        return rows.limit(0).withColumn("weight", F.lit(1.0))
    share = size / len(counts)
    rates = F.create_map(*(F.lit(x) for c in counts for x in (c[label], share / c["count"])))
    rate = F.try_element_at(rates, F.col(label))
    return rows.filter(spread(F.col(key)) < rate).withColumn("weight", F.greatest(F.lit(1.0), 1 / rate))
