"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the number of times the mix takes it on average.
The rates are those closest to one in entropy whose words add up to each
source's target; they are exponentially tilted by document size and stay
between zero and two.  The convex dual has one multiplier per source, found by
Newton steps whose sums Spark computes.  Rates are then rounded into whole
copies such that each source keeps its total.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslake.operators.ids import assign_sequence
from newslake.session import materialize

# Weights of the sources in code-point order, repeated; the share of all words
# that the mix takes; and the most copies of one document.
WEIGHTS, SHARE, MOST = (5.0, 2.0, 1.0), 1.5, 2
# Newton steps end once every source is this close to its target, in words.
CLOSE, MAX_STEPS = 0.5, 60


def document_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``id``, ``source`` and ``size`` (words) of every row; a null text has none."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    size = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    return docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), size.alias("size"))


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE) -> DataFrame:
    """``key``, ``source_size`` and ``target`` of every source.

    Targets split ``share`` of all words by weight.  None exceeds MOST times
    its source's words; what is above goes to the others by weight, which
    comes to ``min(cap, level * weight)`` with one level for all.
    """
    totals = sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    ranked = assign_sequence(totals, ["key"], "place", start=0)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    sources = materialize(ranked.select("key", "source_size", weight.alias("weight"), (F.lit(float(MOST)) * F.col("source_size")).alias("cap")))
    wanted = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        full = F.col("cap") <= F.col("weight") * level
        capped, rest = sources.agg(F.sum(F.when(full, F.col("cap")).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        following = (wanted - capped) / rest if rest else level
        if not rest or following <= level * (1 + 1e-12):
            break
        level = following
    return sources.select("key", "source_size", F.least("cap", F.col("weight") * level).alias("target"))


def tilted_rates(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the rate of every (key, size) cell of ``cells``, which counts its documents in ``n``.

    A rate is ``2 / (1 + exp(-tilt * size / mean size))``.  From a tilt of zero
    the Newton steps approach each source's solution from one side.
    """
    mean = cells.groupBy("key").agg((F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean"))
    state = materialize(targets.join(mean, "key").withColumn("tilt", F.lit(0.0)))
    rate = MOST / (1 + F.exp(-F.col("tilt") * F.col("size") / F.col("mean")))
    # At the cap every document is taken whole; the tilt would have no end.
    full = F.col("target") >= MOST * F.col("source_size") * (1 - 1e-9)
    for _ in range(MAX_STEPS):
        words = F.col("n") * F.col("size")
        sums = (
            cells.filter("size > 0").join(state.filter(~full), "key").groupBy("key")
            .agg(
                (F.sum(words * rate) - F.first("target")).alias("excess"),
                F.sum(words * F.col("size") / F.col("mean") * rate * (1 - rate / MOST)).alias("slope"),
            )
        )
        step = F.coalesce(F.col("excess") / F.when(F.col("slope") > 0, F.col("slope")), F.lit(0.0))
        state = materialize(state.join(sums, "key", "left").withColumn("tilt", F.col("tilt") - step).withColumn("off", F.coalesce(F.abs("excess"), F.lit(0.0))).drop("excess", "slope"))
        if (state.agg(F.max("off")).first()[0] or 0.0) <= CLOSE:
            break
        state = state.drop("off")
    else:
        raise RuntimeError(f"sources are not within {CLOSE} words of their targets after {MAX_STEPS} steps")
    rated = F.when(full, F.lit(float(MOST))).otherwise(rate)
    return cells.join(state.select("key", "source_size", "target", "mean", "tilt"), "key").withColumn("rate", F.when(F.col("size") > 0, rated).otherwise(1.0)).drop("mean", "tilt")


def _whole_copies(cells: pd.DataFrame) -> pd.DataFrame:
    """Copies of each cell of one source, largest documents first; smaller ones make up for rounding."""
    cells = cells.sort_values("size", ascending=False, ignore_index=True)
    owed, copies = 0.0, []
    for size, n, rate in zip(cells["size"], cells["n"], cells["rate"]):
        owed += size * n * rate
        taken = min(MOST * n, max(0, round(owed / size))) if size else n
        owed -= size * taken
        copies.append(taken)
    return cells.assign(copies=np.array(copies, dtype=np.int64))


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: tuple = WEIGHTS, share: float = SHARE) -> DataFrame:
    """How often the mix takes each row.

    Returns ``id``, ``size``, ``source_size``, ``target`` and ``copies`` (0 to
    2), one row per input row.  Rows without a source form one, ordered last;
    rows without words are taken once and count nothing.  The choice depends
    only on ids, sources and sizes, so reruns agree.
    """
    spark = docs.sparkSession
    # Nulls sort last: no source name begins with a higher code point.
    key = F.coalesce(F.concat(F.lit("0"), F.col("source")), F.lit("1"))
    # One size of a hot source may belong to very many rows, such as copies of
    # one text: they are ranked in as many parts as there are shuffle partitions.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sizes = document_sizes(docs, id_col, text_col, source_col).select("id", "size", key.alias("key"), F.xxhash64("id").alias("order"))
    sizes = materialize(sizes.withColumn("part", F.pmod(F.col("order"), F.lit(parts))))
    counted = materialize(sizes.groupBy("key", "size", "part").agg(F.count("*").alias("rows")))
    cells = counted.groupBy("key", "size").agg(F.sum("rows").alias("n"))
    rated = tilted_rates(cells, source_targets(sizes, weights, share))
    # A group here has at most one row per document length.
    whole = rated.groupBy("key").applyInPandas(_whole_copies, "key string, size long, n long, source_size long, target double, rate double, copies long")
    earlier = Window.partitionBy("key", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counted.withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0))).drop("rows")
    place = F.col("before") + F.row_number().over(Window.partitionBy("key", "size", "part").orderBy("order", "id"))
    planned = offsets.join(whole, ["key", "size"])
    copies = F.floor(F.col("copies") / F.col("n")) + (place <= F.col("copies") % F.col("n")).cast("long")
    return sizes.join(planned, ["key", "size", "part"]).select("id", "size", "source_size", "target", copies.alias("copies"))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` with every row as often as the mix takes it, columns unchanged.

    Rows that share an id are all taken as often as the one taken most.
    """
    plan = plan_mix(docs, id_col, text_col, source_col).groupBy(F.col("id").alias("plan_id")).agg(F.max("copies").alias("copies"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"))
    taken = rows.join(plan.filter("copies > 0"), F.col("id").eqNullSafe(F.col("plan_id")))
    return taken.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")


def source_mix(spark, data_dir: str) -> DataFrame:
    """The words that a mix of all documents takes from each, with its source's target."""
    plan = plan_mix(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
