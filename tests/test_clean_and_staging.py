"""Cleaning operators and the staged CSV round trip."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from newslake.operators.clean import Vocabulary, clean_rows, dedup_exact, null_placeholders
from newslake.schemas import RAW_BATCH_SCHEMA, RAW_COLUMNS
from newslake.sources import staging

D1 = dt.date(2024, 1, 5)


def raw_row(**kw):
    base = {c: None for c in RAW_COLUMNS}
    base.update(title="t", url="u", extractor="lagune_web", lang="fr", batch_date=D1, batch_hour=3)
    base.update(kw)
    return tuple(base[f.name] for f in RAW_BATCH_SCHEMA.fields)


@pytest.fixture()
def vocab(spark):
    aliases = spark.createDataFrame([("maroc", "morocco"), ("afrique", "africa")], "alias string, country_name string")
    rules = spark.createDataFrame(
        [(1, "contains", "sport", "sport"), (2, "equals", "actus", None)],
        "rule_pos int, match_kind string, label string, category_name string",
    )
    return Vocabulary.load(aliases, rules)


def test_dedup_is_exact_and_per_hour(spark):
    rows = [
        raw_row(title="a"),
        raw_row(title="a"),
        raw_row(title="a", batch_hour=4),
        raw_row(title="A"),
        raw_row(title="a", source=""),
        raw_row(title="a", source=None),
    ]
    df = spark.createDataFrame(rows, RAW_BATCH_SCHEMA)
    assert dedup_exact(df).count() == 4


def test_null_placeholders_keep_rows(spark):
    rows = [raw_row(title="[Removed]", image_url="https://removed.com", source=""),
            raw_row(title="Sign [Removed] today", source=" [Removed]")]
    out = null_placeholders(spark.createDataFrame(rows, RAW_BATCH_SCHEMA)).collect()
    assert len(out) == 2
    assert out[0].title is None and out[0].image_url is None and out[0].source is None
    assert out[1].title == "Sign [Removed] today" and out[1].source == " [Removed]"


def test_clean_rows_keeps_spellings_and_stays_in_jvm(spark, vocab):
    rows = [
        raw_row(country="Maroc", category="Autres sports", publication_date="9 oct. 2024 à 10:15"),
        raw_row(country="Morocco", category="Autres sports", publication_date="9 oct. 2024 à 10:15"),
        raw_row(country="Afrique", category="Actus", publication_date="1706745600"),
        raw_row(country="Afrique", category="Actus", publication_date="1706745600"),
    ]
    cleaned = clean_rows(spark.createDataFrame(rows, RAW_BATCH_SCHEMA), vocab)
    got = sorted((r.country or "", r.category or "", r.publication_date) for r in cleaned.collect())
    assert got == [("", "", dt.date(2024, 2, 1)), ("morocco", "sport", dt.date(2024, 10, 9)),
                   ("morocco", "sport", dt.date(2024, 10, 9))]
    plan = cleaned._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_stage_round_trip_is_lossless(spark, workdir):
    # Made-up values with CSV-hostile content for the test.
    tricky = [
        raw_row(title='quote " and, comma', description="line one\nline two\r\nthree", source="  padded  "),
        raw_row(title="accents éèç — ‘x’", content="x" * 5000, extractor="sahel_brief", batch_hour=7),
        raw_row(title="empty", author_name="", publication_date=None),
    ]
    df = spark.createDataFrame(tricky, RAW_BATCH_SCHEMA)
    root = os.path.join(workdir, "raw")
    staging.write_raw_batches(df, root)
    back = staging.read_raw_batches(spark, root)
    assert [f.dataType.simpleString() for f in back.schema.fields][:14] == ["string"] * 14

    def norm(r):
        return tuple(("" if v is None else v) for v in r)

    assert sorted(map(norm, back.collect())) == sorted(map(norm, df.collect()))
    # One file per date, hour and extractor, each with a header.
    hour = staging.read_raw_batch(spark, root, D1, 3)
    assert hour.count() == 2


def test_restaging_one_extractor_replaces_only_its_file(spark, workdir):
    root = os.path.join(workdir, "raw")
    a = spark.createDataFrame([raw_row(title="a1"), raw_row(title="b1", extractor="sahel_brief")], RAW_BATCH_SCHEMA)
    staging.write_raw_batches(a, root)
    staging.write_raw_batches(spark.createDataFrame([raw_row(title="a2")], RAW_BATCH_SCHEMA), root)
    titles = sorted(r.title for r in staging.read_raw_batch(spark, root, D1, 3).collect())
    assert titles == ["a2", "b1"]


def test_missing_hour_is_reported(spark, workdir):
    root = os.path.join(workdir, "raw")
    staging.write_raw_batches(spark.createDataFrame([raw_row()], RAW_BATCH_SCHEMA), root)
    with pytest.raises(staging.MissingBatch):
        staging.read_raw_batch(spark, root, D1, 22).count()


def test_reordered_header_fails_the_read(spark, workdir):
    root = os.path.join(workdir, "raw")
    folder = os.path.join(root, "batch_date=2024-01-05", "batch_hour=3", "extractor_file=x")
    os.makedirs(folder)
    cols = list(RAW_COLUMNS)
    cols[0], cols[1] = cols[1], cols[0]
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write(",".join(cols) + "\n" + ",".join(["v"] * 14) + "\n")
    with pytest.raises(Exception):
        staging.read_raw_batch(spark, root, D1, 3).collect()


def test_hot_hour_can_spread_over_several_files(spark, workdir):
    root = os.path.join(workdir, "raw")
    rows = [raw_row(title=f"t{i}") for i in range(40)]
    staging.write_raw_batches(spark.createDataFrame(rows, RAW_BATCH_SCHEMA), root, files_per_folder=4)
    folder = os.path.join(root, "batch_date=2024-01-05", "batch_hour=3", "extractor_file=lagune_web")
    files = [f for f in os.listdir(folder) if f.endswith(".csv")]
    assert 1 < len(files) <= 4
    assert staging.read_raw_batch(spark, root, D1, 3).count() == 40
