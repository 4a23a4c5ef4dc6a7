"""Star loading: get-or-create dimensions, fact identity, ids, rejects."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from newslake.operators.warehouse import load_rows
from newslake.schemas import CLEAN_BATCH_SCHEMA, RAW_COLUMNS
from newslake.sources import warehouse as wh
from newslake.sources.seeds import seed_dimensions
from newslake.sources.tables import read_table

D = dt.date(2024, 1, 5)


def clean_row(hour, **kw):
    base = {c: None for c in RAW_COLUMNS}
    base.update(title="t", url="u", extractor="lagune_web", lang="fr", country="benin", batch_date=D, batch_hour=hour)
    base.update(kw)
    return tuple(base[f.name] for f in CLEAN_BATCH_SCHEMA.fields)


ROWS = [
    clean_row(1, title="b", author_name="Awa", author_url="/a1", category="politics", source="S1"),
    clean_row(1, title="a", author_name="Awa", author_url="/a2", category="culture"),
    clean_row(1, title="a", author_name="Awa", author_url="/a2", category="culture"),
    clean_row(1, title="bad", lang="de"),
    clean_row(1, title="long", author_name="x" * 101),
    clean_row(2, title="c", country=None, category="culture", source="S0"),
    clean_row(2, title="b", author_name="Awa", author_url="/a1", category="politics", source="S1"),
    clean_row(3, title="b", author_name="Awa", author_url="/a1", category="politics", source="S1", country="morocco"),
    clean_row(3, title="d", category="agriculture", publication_date=dt.date(2024, 1, 2)),
    clean_row(3, title="e", country="atlantide"),
]


@pytest.fixture()
def seeds(spark, small_dir):
    return wh.seed_star(spark, seed_dimensions(spark, read_table(spark, small_dir, "dimension_files")))


def snapshot(star):
    facts = sorted(tuple(r) for r in star.articles.collect())
    authors = sorted(tuple(r) for r in star.authors.collect())
    sources = sorted(tuple(r) for r in star.sources.collect())
    cats = sorted((r.category_id, r.category_name) for r in star.categories.collect())
    return facts, authors, sources, cats


def test_seeds(seeds):
    countries = {r.country_id: (r.country_name, r.country_code) for r in seeds.countries.collect()}
    assert countries[3] == ("benin", "BJ") and countries[56] == (None, "ZZ") and len(countries) == 56
    assert countries[36] == ("namibia", "NA")
    cats = {r.category_id: r.category_name for r in seeds.categories.collect()}
    assert len(cats) == 20 and cats[20] is None and cats[15] == "sport"


def test_all_hours_at_once_equals_hour_by_hour(spark, seeds):
    clean = spark.createDataFrame(ROWS, CLEAN_BATCH_SCHEMA)
    once = load_rows(seeds, clean)
    star = seeds
    for hour in (1, 2, 3):
        star = load_rows(star, clean.filter(F.col("batch_hour") == hour)).star
    assert snapshot(once.star) == snapshot(star)

    facts = once.new_facts
    assert facts.count() == 5  # a, b (benin), c, b (morocco), d
    ids = sorted(r.article_id for r in facts.collect())
    assert ids == [1, 2, 3, 4, 5]
    first = {r.title: r.article_id for r in facts.filter(F.col("first_batch_hour") == 1).collect()}
    assert first == {"a": 1, "b": 2}
    authors = {r.author_id: (r.author_name, r.author_url) for r in once.star.authors.collect()}
    assert authors == {1: ("Awa", "/a1"), 2: ("Awa", "/a2"), 3: (None, None)}
    cats = {r.category_name: r.category_id for r in once.new_categories.collect()}
    assert cats == {"culture": 21, "agriculture": 22}
    null_country = facts.filter(F.col("title") == "c").first()
    assert null_country.country_id == 56


def test_rejects_carry_reasons_and_create_nothing(spark, seeds):
    clean = spark.createDataFrame(ROWS, CLEAN_BATCH_SCHEMA)
    res = load_rows(seeds, clean)
    reasons = {r.title: r.reasons for r in res.rejected.collect()}
    assert reasons == {"bad": ["unknown_language"], "long": ["author_too_long"], "e": ["unknown_country"]}
    names = [r.author_name for r in res.star.authors.collect()]
    assert "x" * 101 not in names


def test_reload_adds_nothing(spark, seeds):
    clean = spark.createDataFrame(ROWS, CLEAN_BATCH_SCHEMA)
    first = load_rows(seeds, clean)
    again = load_rows(first.star, clean)
    assert again.new_facts.count() == 0
    assert again.new_authors.count() == 0 and again.new_sources.count() == 0 and again.new_categories.count() == 0


def test_warehouse_round_trip_and_month_pruning(spark, seeds, workdir):
    clean = spark.createDataFrame(ROWS, CLEAN_BATCH_SCHEMA)
    res = load_rows(seeds, clean)
    wh.write_star(res.star, workdir)
    back = wh.read_star(spark, workdir)
    assert snapshot(back) == snapshot(res.star)
    jan = wh.read_articles_in_months(spark, workdir, ["2024-01"])
    assert [r.title for r in jan.collect()] == ["d"]


def test_hourly_load_into_stored_star_is_repeatable(spark, seeds, workdir):
    from newslake.plans.star import load_into_warehouse

    clean = spark.createDataFrame(ROWS, CLEAN_BATCH_SCHEMA)
    wh.write_star(seeds, workdir)
    first = load_into_warehouse(spark, workdir, clean.filter(F.col("batch_hour") <= 2))
    assert first.count() == 3
    second = load_into_warehouse(spark, workdir, clean.filter(F.col("batch_hour") == 3))
    assert sorted(r.article_id for r in second.collect()) == [4, 5]
    again = load_into_warehouse(spark, workdir, clean)
    assert again.count() == 0
    star = wh.read_star(spark, workdir)
    assert star.articles.count() == 5 and star.authors.count() == 3
    rejected = spark.read.parquet(f"{workdir}/rejected")
    assert {r.title for r in rejected.collect()} == {"bad", "long", "e"}


def test_duplicate_check_is_a_hash_join(spark, seeds):
    from newslake.operators.warehouse import ID_IDENTITY, null_safe_on

    clean = spark.createDataFrame(ROWS, CLEAN_BATCH_SCHEMA)
    first = load_rows(seeds, clean)
    stored = first.star.articles.select(*ID_IDENTITY)
    probe = first.new_facts.select(*ID_IDENTITY)
    anti = probe.join(stored, null_safe_on(probe, stored, [(c, c) for c in ID_IDENTITY]), "left_anti")
    plan = anti._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_numbering_uses_no_single_partition_window(spark, seeds):
    from newslake.operators.ids import assign_sequence

    df = spark.range(0, 1000).selectExpr("id % 7 AS k", "id")
    out = assign_sequence(df, ["k", "id"], "seq", 1)
    plan = out._jdf.queryExecution().executedPlan().toString().splitlines()
    # Only the per-partition count table (one row per partition) meets on one task.
    for i, line in enumerate(plan):
        if "Exchange SinglePartition" in line:
            assert "HashAggregate(keys=[__pid" in plan[i + 1]
    rows = out.orderBy("seq").collect()
    assert [r.seq for r in rows] == list(range(1, 1001))
    assert [(r.k, r.id) for r in rows] == sorted((r.k, r.id) for r in rows)


def test_seed_files_keep_line_order_quotes_and_blank_member(spark, workdir):
    import os

    from newslake.sources.seeds import lines_from_files, parse_seed_lines

    paths = {}
    for dim, text in {
        "country": 'country_name,country_code\nnamibia,NA\n"sao tome & principe",ST\n,ZZ\n',
        "category": "category_name\nsport\nmusic\n\n",
    }.items():
        paths[dim] = os.path.join(workdir, f"{dim}.csv")
        with open(paths[dim], "w", encoding="utf-8") as fh:
            fh.write(text)
    members = parse_seed_lines(lines_from_files(spark, paths))
    got = {(r.dimension, r.member_id): (r.name, r.code) for r in members.collect()}
    assert got == {
        ("country", 1): ("namibia", "NA"),
        ("country", 2): ("sao tome & principe", "ST"),
        ("country", 3): (None, "ZZ"),
        ("category", 1): ("sport", None),
        ("category", 2): ("music", None),
        ("category", 3): (None, None),
    }


def test_equal_articles_are_found_without_sorting_or_grouping_texts(spark, seeds):
    from newslake.operators.warehouse import ClosedKeys, identities, keyed_rows

    clean = spark.createDataFrame(ROWS, CLEAN_BATCH_SCHEMA).withColumn("row", F.monotonically_increasing_id())
    found = identities(keyed_rows(clean, seeds, ClosedKeys.of(seeds)))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan
    assert not [line for line in plan.splitlines() if "Aggregate(" in line and "title" in line]
    first = {(r.title, r.country_name): r.first_batch_hour for r in found.collect()}
    assert first["b", "benin"] == 1 and first["b", "morocco"] == 3 and len(first) == found.count() == 8


def test_texts_stay_where_they_are_while_equal_articles_are_dropped(spark, seeds):
    from newslake.operators.warehouse import ClosedKeys, identities, keyed_rows

    # Hours descend and NULL ones come first, over several tasks and more than one bitmap.
    rows = spark.range(0, 70_000, 1, 3).select(
        F.lit(f"{D}").cast("date").alias("batch_date"),
        F.when(F.col("id") % 10 < 9, 9 - F.col("id") % 10).cast("int").alias("batch_hour"),
        F.floor(F.col("id") / 10).cast("string").alias("title"),
    )
    clean = rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in CLEAN_BATCH_SCHEMA.fields])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = identities(keyed_rows(clean.withColumn("row", F.monotonically_increasing_id()), seeds, ClosedKeys.of(seeds)))
        assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
        got = found.groupBy("first_batch_hour").agg(F.count("*"), F.count_distinct("title")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert [tuple(r) for r in got] == [(None, 7000, 7000)]
