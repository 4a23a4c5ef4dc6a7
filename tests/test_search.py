"""Search over a small hand-made star: filters, order, pages, replay, JSON."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from newslake.operators import search as S
from newslake.operators.replay import call_tuples, normalize_calls, ranked_facts, replay
from newslake.operators.warehouse import load_rows
from newslake.schemas import CLEAN_BATCH_SCHEMA, RAW_COLUMNS
from newslake.sources import warehouse as wh
from newslake.sources.seeds import seed_dimensions
from newslake.sources.tables import read_table


def row(i, **kw):
    base = {c: None for c in RAW_COLUMNS}
    base.update(title=f"t{i}", url=f"u{i}", extractor="lagune_web", lang="fr", country="benin",
                batch_date=dt.date(2024, 1, 1), batch_hour=i % 3)
    base.update(kw)
    return tuple(base[f.name] for f in CLEAN_BATCH_SCHEMA.fields)


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


ROWS = (
    [row(i, publication_date=day(i % 7), author_name="Rédaction", author_url=f"/r{i % 2}") for i in range(12)]
    + [row(100 + i, publication_date=None, lang="en", country="morocco", source="Wire") for i in range(4)]
    + [row(200 + i, publication_date=day(40 + i), category="politics", country="togo") for i in range(5)]
)


@pytest.fixture(scope="module")
def star(spark, small_dir):
    seeds = wh.seed_star(spark, seed_dimensions(spark, read_table(spark, small_dir, "dimension_files")))
    return load_rows(seeds, spark.createDataFrame(ROWS, CLEAN_BATCH_SCHEMA)).star


def ids(df):
    return sorted(r.article_id for r in df.select("article_id").collect())


def test_country_code_or_name(star):
    bj = ids(S.filter_country(star, star.articles, "bj"))
    assert bj == ids(S.filter_country(star, star.articles, "BJ")) == ids(S.filter_country(star, star.articles, "Benin"))
    assert len(bj) == 12
    assert ids(S.filter_country(star, star.articles, "Bénin")) == []
    assert len(ids(S.filter_country(star, star.articles, ""))) == 21


def test_language_and_names(star):
    assert len(ids(S.filter_language(star, star.articles, "English"))) == 4
    both_urls = S.filter_by_name(star, star.articles, author="RÉDACTION")
    assert len(ids(both_urls)) == 12
    assert len(ids(S.filter_by_name(star, star.articles, category="Politics", author="rédaction"))) == 0


def test_date_range_needs_both_bounds(star):
    assert len(ids(S.filter_date_range(star.articles, "2024-01-01", None))) == 21
    assert len(ids(S.filter_date_range(star.articles, "2024-01-02", "2024-01-03"))) == 4
    with pytest.raises(ValueError):
        S.filter_date_range(star.articles, "2024-13-01", "2024-12-31")


def test_display_names_without_broadcast(star, monkeypatch):
    """Large dimensions are shuffled, but never the facts that name no author or source."""
    columns = ["article_id", "author_name", "author_url", "category_name", "country_name", "country_code", "lang_name", "source_name"]
    small = sorted(map(tuple, S.join_star(star).select(columns).collect()), key=lambda r: r[0])
    monkeypatch.setattr(S, "fits_broadcast", lambda dim: False)
    large = S.join_star(star)
    assert sorted(map(tuple, large.select(columns).collect()), key=lambda r: r[0]) == small
    assert len(small) == 21
    assert "Union" in large._jdf.queryExecution().optimizedPlan().toString()


def test_order_and_pages_tile(star):
    ordered = S.order_articles(star.articles).orderBy("position").collect()
    assert [r.position for r in ordered] == list(range(1, 22))
    assert all(r.publication_date is None for r in ordered[:4])
    tiles = []
    for off in range(0, 21, 5):
        tiles += [r.article_id for r in S.paginate(star.articles, "desc", 5, off).orderBy("position").collect()]
    assert tiles == [r.article_id for r in ordered]
    asc = S.order_articles(star.articles, order="DESC").orderBy("position").collect()
    assert all(r.publication_date is None for r in asc[-4:])


@pytest.mark.parametrize(
    "kwargs", [{"limit": 0}, {"limit": 101}, {"offset": -1}, {"order_by": "title"},
               {"start_date": "2024-02-30", "end_date": "2024-03-01"}],
)
def test_bad_arguments_raise(star, kwargs):
    with pytest.raises(ValueError):
        S.search_articles(star, S.SearchArgs(**kwargs))


def test_search_result_shape_and_json(star):
    res = S.search_articles(star, S.SearchArgs(country="BJ", lang="fr", limit=3)).collect()
    assert [r.position for r in res] == [1, 2, 3]
    assert res[0].country.code == "BJ" and res[0].language.code == "fr"
    out = S.export_json(S.search_articles(star, S.SearchArgs(country="MA", limit=2))).collect()
    obj = json.loads(out[0].json)
    assert set(obj) == {"id", "author", "category", "source", "country", "language", "publication_date", "title",
                        "description", "img_url", "url", "content_preview", "content"}
    assert obj["publication_date"] is None and obj["author"] == {"id": obj["author"]["id"], "name": None, "url": None}


def test_replay_matches_one_search_per_call(spark, star):
    calls = [
        (1, None, None, None, None, None, None, None, None, None, None, None),
        (2, "bj", "fr", None, "rédaction", None, "2024-01-02", "2024-01-05", None, "desc", 3, 1),
        (3, "Benin", None, None, "Rédaction", None, None, None, None, "asc", 4, 2),
        (4, None, "en", None, None, "wire", None, None, "publication_date", "DESC", 2, 1),
        (5, "tg", None, "politics", None, None, "2024-02-10", "2024-03-01", None, "down", 10, 0),
        (6, None, None, None, None, None, "2024-02-30", "2024-03-01", None, None, 10, 0),
        (7, None, None, None, None, None, None, None, "title", None, 10, 0),
        (8, None, None, None, None, None, None, None, None, None, 0, 0),
        (9, None, None, None, None, None, None, None, None, None, 5, -1),
        (10, "xx", None, None, None, None, None, None, None, None, 5, 0),
        (11, None, None, None, None, None, "2024-01-03", None, None, "asc", 5, 18),
        (12, "", "", "", "", "", "", "", "", "", None, None),
    ]
    schema = ("call_id long, country string, lang string, category string, author string, source string, "
              "start_date string, end_date string, sort_field string, sort_dir string, page_limit int, page_offset int")
    got = {}
    for r in replay(star, spark.createDataFrame(calls, schema)).collect():
        got.setdefault(r.call_id, []).append(r)
    errors = {c: rows[0].error for c, rows in got.items() if rows[0].error}
    assert errors == {6: "bad_date", 7: "bad_sort_field", 8: "bad_limit", 9: "bad_offset"}
    assert 10 not in got
    for c in calls:
        if c[0] in errors or c[0] == 10:
            continue

        def given(v):
            return v if v not in (None, "") else None

        args = S.SearchArgs(
            country=c[1], lang=c[2], category=c[3], author=c[4], source=c[5], start_date=c[6], end_date=c[7],
            order_by=given(c[8]) or "publication_date", order=given(c[9]) or "desc",
            limit=10 if c[10] is None else c[10], offset=0 if c[11] is None else c[11],
        )
        expected = [(r.position, r.id) for r in S.search_articles(star, args).select("position", "id").collect()]
        actual = sorted((r.position, r.article_id) for r in got.get(c[0], []))
        assert actual == expected, c


def test_page_plans_as_top_k(star):
    page = S.paginate(star.articles, "desc", 10, 20)
    plan = page._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_replay_numbers_only_articles_that_calls_ask_for(spark, star):
    columns = "call_id long, country string, lang string, category string, author string, source string, start_date string, end_date string"
    columns += ", sort_field string, sort_dir string, page_limit int, page_offset int"
    asked = [(i, "togo", *[None] * 10) for i in range(3)]
    tuples = call_tuples(star, normalize_calls(spark.createDataFrame(asked, columns)))
    numbered, days = ranked_facts(star.articles, tuples)
    assert sorted(numbered.columns) == ["article_id", "publication_date", "seq"]
    assert ids(numbered) == ids(S.filter_country(star, star.articles, "togo"))
    assert [r.n_all for r in days.collect()] == [5]
