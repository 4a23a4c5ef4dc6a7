"""Cleaning operators: deduplication, placeholders, label and date normalization.

``clean_rows`` is the whole hourly cleaning step.  It is one exact-duplicate
aggregation (the only shuffle, with a map-side partial aggregate) followed by
projections that stay inside whole-stage codegen: no Python runs per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslake.functions.dates import parse_date
from newslake.functions.labels import (
    alias_map,
    canonical_category_expr,
    canonical_country_expr,
    category_rule_list,
    null_regions,
)
from newslake.functions.text import fold
from newslake.schemas import BATCH_COLUMNS, RAW_COLUMNS

# Whole-cell values that mean "no value" in staged rows.
PLACEHOLDERS = ["", "[Removed]", "https://removed.com"]

# Digest of a row as it was staged, where equal rows are dropped later.
RAW_DIGEST = "raw_digest"


@dataclass
class Vocabulary:
    """Compiled country aliases and category rules."""

    aliases: DataFrame
    alias_literal: Column | None
    category_rules: list

    @classmethod
    def load(cls, aliases: DataFrame, rules: DataFrame) -> "Vocabulary":
        return cls(aliases, alias_map(aliases), category_rule_list(rules))

    def country(self, df: DataFrame, col: str, out: str) -> DataFrame:
        """Add ``out`` = canonical country of ``col``."""
        if self.alias_literal is not None:
            return df.withColumn(out, canonical_country_expr(F.col(col), self.alias_literal))
        # Alias table too large for a literal: an equi-join on the folded label.
        key = "__folded_country"
        a = self.aliases.select(F.col("alias").alias(key), F.col("country_name").alias("__alias_target"))
        joined = df.withColumn(key, fold(F.col(col))).join(a, key, "left")
        return joined.withColumn(
            out, null_regions(F.coalesce(F.col("__alias_target"), F.col(key)))
        ).drop(key, "__alias_target")

    def category(self, col: Column) -> Column:
        return canonical_category_expr(col, self.category_rules)


def dedup_exact(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Drop rows equal in all raw columns (plus the batch, when present).

    NULL equals NULL and nothing is normalized first.
    """
    if keys is None:
        keys = RAW_COLUMNS + [c for c in BATCH_COLUMNS if c in df.columns]
    return df.dropDuplicates(keys)


def null_placeholders(df: DataFrame, cols: list[str] | None = None, values: list[str] | None = None) -> DataFrame:
    """Whole-cell placeholder values become NULL in every given column; rows stay."""
    cols = cols or [c for c in RAW_COLUMNS if c in df.columns]
    values = PLACEHOLDERS if values is None else values
    return df.withColumns({c: F.when(~F.col(c).isin(*values), F.col(c)) for c in cols})


def missing_source_rows(df: DataFrame) -> DataFrame:
    """Rows that credit no source: NULL or exactly empty."""
    return df.filter(F.col("source").isNull() | (F.col("source") == ""))


def clean_rows(raw: DataFrame, vocab: Vocabulary, keep_repeats: bool = False) -> DataFrame:
    """The cleaning step: dedup, placeholders, country, category, date.

    Keeps the raw column order (``publication_date`` becomes a DATE) and any
    batch columns.  Rows that differ only in spelling both stay.  With
    ``keep_repeats`` equal rows all stay, with an equal ``raw_digest``: the star
    load drops them without moving their texts.
    """
    keep = RAW_COLUMNS + [c for c in BATCH_COLUMNS if c in raw.columns]
    if keep_repeats:
        digest = F.unhex(F.sha2(F.to_json(F.struct(*keep), {"ignoreNullFields": "true"}), 256))
        df, added = raw.withColumn(RAW_DIGEST, digest), [RAW_DIGEST]
    else:
        df, added = dedup_exact(raw), []
    df = null_placeholders(df)
    df = vocab.country(df, "country", "__country")
    df = df.withColumns(
        {
            "country": F.col("__country"),
            "category": vocab.category(F.col("category")),
            "publication_date": parse_date(F.col("publication_date")),
        }
    ).drop("__country")
    return df.select(*keep, *added)


def published_on(df: DataFrame, day_col: str = "batch_date") -> DataFrame:
    """Articles dated on the given day column; NULL dates never match."""
    return df.filter(F.col("publication_date") == F.col(day_col))


def distinct_sorted(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of ``col`` numbered from 1 in byte order, NULL first.

    Numbered with the distributed sequence (no single-task window), so even
    a large set of distinct junk labels spreads over range partitions.
    """
    from newslake.operators.ids import assign_sequence

    d = df.select(col).distinct()
    numbered = assign_sequence(d, [F.col(col).asc_nulls_first()], "pos", 1)
    return numbered.select(F.col("pos").cast("int").alias("pos"), F.col(col))
