"""Jobs on a stored star, over a small history made up for these tests."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from newslake.operators.clean import clean_rows
from newslake.operators.search import SearchArgs, search_articles
from newslake.operators.warehouse import load_rows
from newslake.plans import reports, stored
from newslake.plans.common import vocabulary
from newslake.plans.star import build_star, cleaned_history, seeded
from newslake.schemas import RAW_BATCH_SCHEMA, RAW_COLUMNS
from newslake.session import run_folder
from newslake.sources import snapshots
from newslake.sources.snapshots import open_snapshot, publish
from newslake.sources.tables import read_table

DAYS = [dt.date(2024, 3, 28), dt.date(2024, 3, 29), dt.date(2024, 4, 2)]


def raw(day, hour, **kw):
    row = dict.fromkeys(RAW_COLUMNS) | {"title": "t", "url": "u", "extractor": "lagune_web", "lang": "fr", "country": "Bénin"}
    row |= {"batch_date": DAYS[day], "batch_hour": hour, "publication_date": "2024-03-27"} | kw
    return tuple(row[f.name] for f in RAW_BATCH_SCHEMA.fields)


ROWS = [
    raw(0, 5, title="a", category="Politique"),
    raw(0, 5, title="a", category=" Politique"),  # equal to the one before once its category is mended
    raw(0, 6, title="late", publication_date="2024-04-01", author_name="Awa"),
    *[raw(1, h, title=f"n{h}", source="S1", publication_date=f"2024-03-{20 + h}") for h in range(12)],
    raw(1, 3, title="a", category="Politique"),  # another hour stored it already
    raw(1, 3, title="later", author_name="Issa"),
    raw(1, 4, title="r", country="atlantide"),
    *[raw(1, 4, title="r", country=spelled) for spelled in ("atlantide ", " atlantide", "Benin ")],
    raw(1, 4, title="r", lang="EN"),
    raw(1, 4, title="r", lang="de", country="Maroc"),
    raw(2, 0, title="later", author_name="Issa"),
    raw(2, 0, title="c", category="Culture ", country=None, publication_date=None),
    raw(2, 1, title="c", category="culture", country=None, publication_date=None),
    raw(2, 1, title="m", country="Maroc", lang="en"),
]

SEARCHED = ["country", "lang", "category", "author", "source", "start_date", "end_date"]
SEARCHES = [
    ("bj", None, None, None, None, None, None),
    ("BJ", "", None, None, None, "2024-03-01", "2024-03-19"),
    ("bj", None, None, None, None, "2024-03-01", "2024-03-20"),
    ("bénin", None, None, None, None, None, None),
    ("Benin", None, "POLITICS", None, None, "2024-03-27", None),
    (None, None, None, "awa", None, "2024-05-01", "2024-04-01"),
    (None, None, None, None, None, None, None),
    (None, None, None, None, None, "2024-13-01", "2024-04-01"),
]


@pytest.fixture(scope="module")
def folder(spark, small_dir, tmp_path_factory):
    """A folder of tables: the fixed ones, the history above and some searches."""
    out = str(tmp_path_factory.mktemp("tables"))
    for name in ("dimension_files", "country_aliases", "category_rules"):
        read_table(spark, small_dir, name).write.parquet(f"{out}/{name}.parquet")
    spark.createDataFrame(ROWS, RAW_BATCH_SCHEMA).write.parquet(f"{out}/raw_articles.parquet")
    calls = spark.createDataFrame([(i, *a) for i, a in enumerate(SEARCHES)], "call_id long, " + ", ".join(f"{c} string" for c in SEARCHED))
    plain = {"sort_field": F.lit(None).cast("string"), "sort_dir": F.lit("x"), "page_limit": F.lit(None).cast("int"), "page_offset": F.lit(0)}
    calls.withColumns(plain).write.parquet(f"{out}/search_calls.parquet")
    return out


def named(star):
    """How often the star holds each fact, by dimension names."""
    from newslake.plans.streams import star_by_name

    return Counter(map(tuple, star_by_name(star).collect()))


def contents(snapshot):
    return {name: Counter(map(str, snapshot.table(name).collect())) for name in ("article", "author", "source", "category", "rejected", "hours")}


def test_missed_hours_complete_the_star(spark, folder):
    root = run_folder(spark, "test")
    stored.store_history(spark, folder, root, cleaned_history(spark, folder).filter(F.col("batch_date") != F.lit(DAYS[1])))
    before = open_snapshot(spark, root)
    added = stored.load_missed_hours(spark, folder, root).collect()
    after = open_snapshot(spark, root)
    assert {r.title for r in added} == {f"n{h}" for h in range(12)}
    assert [r.article_id for r in sorted(added, key=lambda r: r.batch_hour)] == list(range(before.highest()["article"] + 1, after.highest()["article"] + 1))
    assert named(after.star()) == named(build_star(spark, folder).star)
    assert not before.table("article").exceptAll(after.table("article")).count()
    assert after.table("rejected").count() == 6
    # Finding nothing missed and loading a known hour again both change nothing.
    assert stored.load_missed_hours(spark, folder, root).count() == 0
    again = cleaned_history(spark, folder).filter(F.col("batch_date") == F.lit(DAYS[1]))
    assert stored.load_hours(spark, root, again).count() == 0
    assert contents(open_snapshot(spark, root)) == contents(after)
    assert stored.load_missed_hours(spark, folder).count() == 12


def test_readers_see_whole_loads_only(spark, folder):
    root = run_folder(spark, "test")
    first = stored.store_history(spark, folder, root)
    held = contents(first)
    more = first.table("author").limit(1).withColumn("author_id", F.lit(99).cast("long"))
    # A load that fails at its last table: its author is written, but never seen.
    with pytest.raises(Exception, match="source_id"):
        publish(spark, root, first, {"author": more, "source": more})
    assert contents(open_snapshot(spark, root)) == held
    second = publish(spark, root, first, {"author": more})
    assert second.table("author").count() == first.table("author").count() + 1 and second.highest()["author"] == 99
    assert contents(open_snapshot(spark, root, first.version)) == held
    assert open_snapshot(spark, f"{root}-none") is None


def test_quarantined_rows_load_once_mended(spark, folder):
    root = run_folder(spark, "test")
    before = stored.store_history(spark, folder, root)
    assert before.table("rejected").count() == 6
    found = stored.reload_quarantine(spark, folder, root).select("title", "country_name", "lang_code").collect()
    assert sorted(map(tuple, found)) == [("r", "benin", "en"), ("r", "benin", "fr")]
    after = open_snapshot(spark, root)
    left = Counter((r.country, r.lang, tuple(r.reasons)) for r in after.table("rejected").collect())
    unknown = ("unknown_country",)
    assert left == {("atlantide", "fr", unknown): 1, ("atlantide ", "fr", unknown): 1, (" atlantide", "fr", unknown): 1, ("morocco", "de", ("unknown_language",)): 1}
    assert stored.reload_quarantine(spark, folder, root).count() == 0
    assert open_snapshot(spark, root).version == after.version


def test_stray_categories_are_merged(spark, folder):
    root = run_folder(spark, "test")
    before = stored.store_history(spark, folder, root)
    ids = {(r.title, r.category_name): r.article_id for r in before.table("article").join(before.table("category"), "category_id").collect()}
    found = stored.merge_stray_categories(spark, folder, root).collect()
    politics, culture = ids["a", "politics"], ids["c", "culture"]
    moves = {" politique": ("politics", ids["a", " politique"], politics), "culture ": ("culture", ids["c", "culture "], culture)}
    expected = set()
    for old, (new, stray, right) in moves.items():
        kept = min(stray, right)
        expected.add((stray, old, new, kept))
        if kept != right:
            expected.add((right, new, new, kept))
    assert set(map(tuple, found)) == expected
    after = open_snapshot(spark, root)
    assert {r.article_id for r in before.table("article").collect()} - {r.article_id for r in after.table("article").collect()} == {
        max(stray, right) for _, stray, right in moves.values()
    }
    assert not {" politique", "culture "} & {r.category_name for r in after.table("category").collect()}
    assert stored.merge_stray_categories(spark, folder, root).count() == 0
    # The mended article counts as stored: loading its hour again adds just the stray spelling.
    again = cleaned_history(spark, folder).filter(F.col("batch_date") == F.lit(DAYS[0]))
    assert [r.category_name for r in stored.load_hours(spark, root, again).collect()] == [" politique"]


def test_country_digest_equals_one_search_per_country(spark, folder):
    root = run_folder(spark, "test")
    star = stored.store_history(spark, folder, root).star()
    found = stored.publish_country_digest(spark, folder, root, start="2024-03-21", end="2024-04-01", limit=4)
    expected = Counter()
    for code in ("BJ", "MA", "ZZ", "TG"):
        page = search_articles(star, SearchArgs(country=code, start_date="2024-03-21", end_date="2024-04-01", limit=4))
        expected.update(str((code, *r)) for r in page.collect())
    assert Counter(str(tuple(r)) for r in found.collect()) == expected


def test_unanswered_searches_by_hand(spark, folder):
    star = build_star(spark, folder).star
    count = lambda a, ranged: search_articles(star, SearchArgs(**{k: v for k, v in zip(SEARCHED, a) if ranged or "date" not in k}, limit=100)).count()
    expected = {}
    for a in SEARCHES[:-1]:
        key = tuple((v or "").lower() or None for v in a[:5])
        calls_before, empty, _ = expected.get(key, (0, 0, 0))
        expected[key] = (calls_before + 1, empty + (count(a, True) == 0), count(a, False))
    found = {tuple(r)[:5]: tuple(r)[5:] for r in reports.unanswered_searches(spark, folder).collect()}
    assert found == expected


def test_new_articles_alert_saved_searches(spark, folder):
    root = run_folder(spark, "test")
    early = cleaned_history(spark, folder).filter(F.col("batch_date") == F.lit(DAYS[0]))
    stored.store_history(spark, folder, root, early)
    found = stored.alert_saved_searches(spark, folder, (DAYS[1], 3), root).collect()
    # That hour adds "n3" and "later" about Benin; "a" was stored before.
    assert sorted((r.call_id, r.title) for r in found) == [(0, "later"), (0, "n3")]
    assert stored.alert_saved_searches(spark, folder, (DAYS[1], 3), root).count() == 0


def test_equal_rows_are_dropped_without_moving_their_texts(spark, folder):
    staged = spark.createDataFrame([r for r in ROWS for _ in range(3)], RAW_BATCH_SCHEMA)
    repeated = clean_rows(staged, vocabulary(spark, folder), keep_repeats=True)
    assert repeated.count() == 3 * len(ROWS) and "Exchange" not in repeated._jdf.queryExecution().toString()
    once, thrice = (load_rows(seeded(spark, folder), rows) for rows in (clean_rows(staged, vocabulary(spark, folder)), repeated))
    for table in ("new_facts", "new_authors", "new_categories", "rejected", "hours"):
        a, b = getattr(once, table), getattr(thrice, table)
        assert a.columns == b.columns and Counter(map(str, a.collect())) == Counter(map(str, b.collect()))


def test_articles_are_published_by_the_tasks_that_hold_them(spark, folder, monkeypatch):
    monkeypatch.setattr(snapshots, "WRITTEN_ROWS", 10)
    article = stored.store_history(spark, folder, run_folder(spark, "test")).table("article").limit(1)
    many = article.crossJoin(spark.range(0, 40, 1, 4)).withColumn("article_id", F.col("id")).drop("id")
    many = many.repartitionByRange(4, "article_id")
    written = publish(spark, run_folder(spark, "test"), None, {"article": many}).table("article")
    files = written.groupBy(F.col("_metadata.file_path")).agg(F.min("article_id").alias("low"), F.max("article_id").alias("high"), F.count("*").alias("n")).orderBy("low").collect()
    assert len(files) == 4 and all(f.high - f.low + 1 == f.n for f in files)
