"""A stored star that readers see load by load, whole or not at all.

Every load writes its rows to folders of its own and then publishes one small
manifest, a single file that names all folders of all tables::

    <root>/data/<version>-<run>/<table>      rows of one load
    <root>/snapshots/version=<n>/            the manifest after load n

A reader opens the latest manifest, or that of any past load.  What a stopped
load left behind is named by no manifest.  Rows are replaced by leaving their
folders out of the next manifest.  One load at a time may write.

Articles lie in a folder for each publication month and carry a digest of
their identity, so a load compares digests of the months it touches and never
moves stored texts.  The manifest keeps the highest id given out by each table.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslake.schemas import ARTICLE_SCHEMA, CLEAN_BATCH_SCHEMA, RAW_BATCH_SCHEMA
from newslake.sources.warehouse import PUB_MONTH, SCHEMAS, TABLES, Star, pub_month

# The star's tables, the quarantine, and the hours loaded so far.
STORED = SCHEMAS | {
    "article": T.StructType(ARTICLE_SCHEMA.fields + [T.StructField("digest", T.BinaryType())]),
    "rejected": T.StructType(CLEAN_BATCH_SCHEMA.fields + [T.StructField("reasons", T.ArrayType(T.StringType()))]),
    "hours": T.StructType(RAW_BATCH_SCHEMA.fields[-2:]),
}
NUMBERED = {"author": "author_id", "source": "source_id", "category": "category_id", "article": "article_id"}
MANIFEST = "name string, month string, path string, highest long"
# Articles that one task writes.
WRITTEN_ROWS = 100_000


@dataclass
class Snapshot:
    """The tables of a star after one load; ``parts`` are the rows of its manifest."""

    spark: SparkSession
    root: str
    version: int
    parts: list

    def table(self, name: str, months: list[str] | None = None) -> DataFrame:
        """One table; of the articles only the given publication months, where given."""
        wanted = lambda p: p.name == name and p.path and (months is None or name != "article" or p.month in months)
        paths = [f"{self.root}/{p.path}" for p in self.parts if wanted(p)]
        if not paths:
            return self.spark.createDataFrame([], STORED[name])
        return self.spark.read.schema(STORED[name]).parquet(*paths)

    def highest(self) -> dict[str, int]:
        return {p.name: p.highest for p in self.parts if p.path is None}

    def star(self, months: list[str] | None = None) -> Star:
        return Star(*[self.table(name, months) for name in TABLES], self.highest())


def open_snapshot(spark: SparkSession, root: str, version: int | None = None) -> Snapshot | None:
    """The star after the latest load, or after load ``version``; None where there is none."""
    try:
        manifests = spark.read.schema(f"{MANIFEST}, version int").parquet(f"{root}/snapshots")
    except AnalysisException:
        return None
    if version is None:
        version = manifests.agg(F.max("version")).first()[0]
    parts = manifests.filter(F.col("version") == version).collect() if version else []
    return Snapshot(spark, root, version, parts) if parts else None


def publish(
    spark: SparkSession,
    root: str,
    before: Snapshot | None,
    added: dict[str, DataFrame],
    replaced: dict[str, DataFrame] | None = None,
    months: list[str] | None = None,
) -> Snapshot:
    """Store the tables of one load and publish them together, on top of ``before``.

    Rows of ``added`` join those stored.  Tables of ``replaced`` take the place
    of the stored ones; with ``months``, articles do so in these months only.
    """
    version = before.version + 1 if before else 1
    folder = f"data/{version:06}-{uuid.uuid4().hex[:12]}"
    replaced = replaced or {}
    gone = lambda p: p.name in replaced and (p.name != "article" or months is None or p.month in months)
    parts = [(p.name, p.month, p.path) for p in (before.parts if before else []) if p.path and not gone(p)]
    highest = before.highest() if before else {}
    for name, df in [*added.items(), *replaced.items()]:
        path = f"{folder}/{name}-{'new' if name in replaced else 'added'}"
        rows = df.select([F.col(f.name).cast(f.dataType) for f in STORED[name].fields])
        if name == "article":
            rows = rows.withColumn(PUB_MONTH, pub_month(F.col("publication_date")))
            # New articles lie in the order of their hours, so a task meets few months
            # and no text moves; a small load takes one task.
            rows.coalesce(rows.count() // WRITTEN_ROWS + 1).write.partitionBy(PUB_MONTH).parquet(f"{root}/{path}")
        else:
            rows.write.parquet(f"{root}/{path}")
        if name in NUMBERED:
            top = spark.read.schema(STORED[name]).parquet(f"{root}/{path}").agg(F.max(NUMBERED[name])).first()[0]
            highest[name] = max(highest.get(name, 0), top or 0)
        if name == "article":
            written = spark.read.schema(f"{PUB_MONTH} string").parquet(f"{root}/{path}").distinct().collect()
            parts += [(name, month, f"{path}/{PUB_MONTH}={month}") for (month,) in written]
        else:
            parts.append((name, None, path))
    rows = [(*part, None) for part in parts] + [(name, None, None, top) for name, top in highest.items()]
    spark.createDataFrame(rows, MANIFEST).coalesce(1).write.mode("append").parquet(f"{root}/snapshots/version={version}")
    return open_snapshot(spark, root, version)
