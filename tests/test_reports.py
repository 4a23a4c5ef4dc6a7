"""Reports and small listings against plain Python, over rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from newslake.functions.text import fold_py
from newslake.operators.clean import distinct_sorted, published_on
from newslake.operators.feeds import first_n_per_group, uncovered_requests
from newslake.plans import reports
from newslake.plans import star as star_plans
from newslake.schemas import RAW_BATCH_SCHEMA, RAW_COLUMNS
from newslake.sources.tables import read_table
from newslake.sources.warehouse import quarantine

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def folder(spark, small_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("tables"))
    for name in ("dimension_files", "country_aliases", "category_rules"):
        read_table(spark, small_dir, name).write.parquet(f"{out}/{name}.parquet")
    titles = ["Élection élection à Cotonou", "Pont de Cotonou", "le pont", "Pluie, pluie", "42"]
    rows = []
    for i in range(60):
        row = dict.fromkeys(RAW_COLUMNS) | {"title": titles[i * i % 5], "url": f"u{i}", "extractor": "lagune_web", "lang": "fr"}
        row |= {"country": ["Bénin", "Maroc", None][i % 3], "author_name": [None, "Awa"][i % 2], "category": ["Sport", "Mode"][i % 2]}
        row |= {"publication_date": f"2024-03-{1 + i % 31:02}", "batch_date": dt.date(2024, 4, 1), "batch_hour": 1}
        rows.append(tuple(row[f.name] for f in RAW_BATCH_SCHEMA.fields))
    spark.createDataFrame(rows, RAW_BATCH_SCHEMA).write.parquet(f"{out}/raw_articles.parquet")
    return out


def test_trending_words(spark, folder):
    import regex

    recent, earlier = Counter(), Counter()
    codes = {"Bénin": "BJ", "Maroc": "MA", None: "ZZ"}
    for r in read_table(spark, folder, "raw_articles").collect():
        for word in set(regex.findall(r"[\p{L}\p{M}]+", fold_py(r.title))):
            (recent if r.publication_date >= "2024-03-25" else earlier)[codes[r.country], word] += 1
    expected = []
    for code in codes.values():
        ranked = sorted((-(n + 1) / (earlier[c, w] + 1), -n, w.encode(), w, earlier[c, w]) for (c, w), n in recent.items() if c == code)
        expected += [(code, i, w, -n, before, -growth) for i, (growth, n, _, w, before) in enumerate(ranked[:3], 1)]
    assert sorted(map(tuple, reports.trending_words(spark, folder, top=3).collect())) == sorted(expected)


def test_listings(spark, folder):
    assert {(r.name, r.URL) for r in star_plans.list_authors(spark, folder).collect()} == {(None, None), ("Awa", None)}
    names = {r.id: r.name for r in star_plans.list_categories(spark, folder).collect()}
    assert names[15] == "sport" and len(names) == len(set(names.values())) >= 20


def test_small_operators(spark):
    rows = spark.createDataFrame([("b", 3), (None, 1), ("a", 2), ("b", 1), ("b", 2)], "label string, pos int")
    assert [tuple(r) for r in distinct_sorted(rows, "label").orderBy("pos").collect()] == [(1, None), (2, "a"), (3, "b")]
    assert sorted(tuple(r) for r in first_n_per_group(rows.filter("label is not null"), ["label"], "pos", 2).collect()) == [("a", 2), ("b", 1), ("b", 2)]
    day = dt.date(2024, 1, 2)
    dated = spark.createDataFrame([(day, day), (dt.date(2024, 1, 1), day), (None, day)], "publication_date date, batch_date date")
    assert [r.publication_date for r in published_on(dated).collect()] == [day]


def test_equal_rejected_rows_are_all_kept_once(spark, workdir):
    hour = lambda h, n: spark.createDataFrame([(dt.date(2024, 1, 1), h, "bad", ["unknown_country"])] * n, "batch_date date, batch_hour int, title string, reasons array<string>")
    for rows in (hour(1, 2), hour(2, 3), hour(1, 2), hour(2, 3)):
        quarantine(rows, workdir)
    assert spark.read.parquet(f"{workdir}/rejected").groupBy("batch_hour").count().rdd.collectAsMap() == {1: 2, 2: 3}


def test_catchup_requests_cover_each_uncovered_minute_once(spark):
    start = dt.datetime(2024, 1, 1, tzinfo=UTC)
    at = lambda h: start + dt.timedelta(hours=h)
    calls = [
        ("wire_feed", "togo", -5, 10, '{"status": "ok", "articles": []}'),
        ("wire_feed", "togo", 10, 20, '{"status": "error"}'),
        ("wire_feed", "togo", 8, 9, '{"status": "ok"}'),
        ("wire_feed", "togo", 70, 60, '{"status": "ok"}'),
        ("wire_feed", "togo", 80, 300, '{"status": "ok"}'),
        ("headline_feed", "mali", 0, 40, "[]"),
        ("headline_feed", "mali", 40, 99, '[{"title": "x"}]'),
        ("headline_feed", "mali", 90, 100, '{"status": "ok"}'),
        ("headline_feed", "niger", 0, 100, "not json"),
        ("other", "chad", 0, 1, "[]"),
    ]
    schema = "extractor string, lang string, keyword string, from_ts timestamp, to_ts timestamp, payload string"
    df = spark.createDataFrame([(e, "fr", k, at(a), at(b), p) for e, k, a, b, p in calls], schema)
    found = uncovered_requests(df, at(0), at(100))
    hours = lambda c: ((F.unix_seconds(c) - int(start.timestamp())) / 3600).cast("int")
    rows = sorted(tuple(r) for r in found.select("keyword", hours(F.col("from_ts")), hours(F.col("to_ts"))).collect())
    assert rows == [("mali", 99, 100), ("niger", 0, 25), ("niger", 25, 50), ("niger", 50, 75), ("niger", 75, 100), ("togo", 10, 35), ("togo", 35, 60), ("togo", 60, 80)]
    # Once these requests have succeeded, nothing is left to fetch.
    done = found.withColumn("payload", F.when(F.col("extractor") == "wire_feed", '{"status": "ok"}').otherwise("[]"))
    assert uncovered_requests(df.unionByName(done), at(0), at(100)).count() == 0
