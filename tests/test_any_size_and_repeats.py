"""Results don't depend on size limits, repeated loads add nothing, and a bad page harms only itself."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from newslake.functions import labels, text
from newslake.operators import search, warehouse
from newslake.operators.html_cards import PROFILES, extract_cards
from newslake.plans import reports, star
from newslake.sources import warehouse as stored


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_closed_dimensions_of_any_size(spark, small_dir, monkeypatch):
    clean = star.cleaned_history(spark, small_dir).limit(300).persist()
    seeds = star.seeded(spark, small_dir)
    listed = warehouse.ClosedKeys.of(seeds)
    monkeypatch.setattr(warehouse, "bounded_rows", lambda df: None)
    joined = warehouse.ClosedKeys.of(seeds)
    assert joined.tables and not joined.maps
    assert rows_of(warehouse.validate(clean, joined)) == rows_of(warehouse.validate(clean, listed))
    resolve = lambda keys: keys.resolve(clean.select("url", "country", "lang", "extractor"), "country", "lang", "extractor")
    assert rows_of(resolve(joined)) == rows_of(resolve(listed))


def test_category_rules_of_any_number(spark, monkeypatch):
    rules = [("contains", "sport", "sport"), ("equals", "afrique", None), ("contains", "a", "with a")]
    values = spark.createDataFrame([("Transport",), ("Afrique",), ("Écho",), ("Santé",), (None,)], "label string")
    found = lambda: [r[0] for r in values.select(labels.canonical_category_expr(F.col("label"), rules)).collect()]
    assert found() == ["sport", None, "echo", "with a", None]
    monkeypatch.setattr(labels, "MAX_COMPILED_RULES", 0)
    assert found() == ["sport", None, "echo", "with a", None]


def test_searches_with_any_number_of_members(spark, monkeypatch):
    facts = spark.createDataFrame([(1, 10), (2, 11), (3, 12), (4, None)], "article_id long, author_id long")
    authors = spark.createDataFrame([(10, "Awa"), (11, "AWA"), (12, "Ben")], "author_id long, author_name string")
    for limit in (1000, 1):
        monkeypatch.setattr(search, "MAX_LISTED_MEMBERS", limit)
        found = search._name_semi(facts, authors, "author_id", "author_name", "awa")
        assert found.columns == facts.columns and sorted(r.article_id for r in found.collect()) == [1, 2]


def test_a_bad_link_or_deep_nesting_spares_the_page():
    """The pages are made up for this test."""
    card = '<div class="brief"><h2><a href="{}">Title</a></h2><div class="subhead">d</div><time class="date">t</time><p>p</p><ul class="countries"><li><a>Mali</a></li></ul></div>'
    page = '<div id="results">' + card.format("http://[x/a") + card.format("/good") + "</div>" + "<b>" * 5000
    bad, good = extract_cards(page, "https://news.example/", PROFILES["sahel_brief"])
    assert bad["missing"] == ["url"] and bad["url"] is None
    assert good["missing"] == [] and good["url"] == "https://news.example/good"


@pytest.mark.parametrize("label, folded", [("été", "ete"), ("άβ", "άβ"), ("й", "й")])
def test_folding_keeps_the_marks_of_other_scripts(spark, label, folded):
    assert spark.range(1).select(text.fold(F.lit(label))).first()[0] == folded == text.fold_py(label)


def test_an_hour_loaded_again_changes_no_table(spark, small_dir, workdir):
    count = lambda: {name: stored.read_table(spark, workdir, name).count() for name in stored.TABLES} | {"rejected": spark.read.parquet(f"{workdir}/rejected").count()}
    first = star.run_hour(spark, small_dir, root=workdir).collect()
    before = count()
    assert first and before["rejected"] >= 0
    assert star.run_hour(spark, small_dir, root=workdir).count() == 0
    assert star.load_hour(spark, small_dir, root=workdir).count() == 0
    assert count() == before


def test_the_quarantine_takes_each_row_once(spark, workdir):
    rows = spark.createDataFrame([("2024-01-01", 1, "u", ["unknown_country"]), ("2024-01-01", 2, None, ["unknown_language"])], "batch_date string, batch_hour int, url string, reasons array<string>")
    for _ in range(2):
        stored.quarantine(rows, workdir)
    stored.quarantine(rows.withColumn("batch_hour", F.lit(3)), workdir)
    assert spark.read.parquet(f"{workdir}/rejected").count() == 4


def test_reports_account_for_every_article(spark, small_dir):
    articles = star.build_star(spark, small_dir).star.articles
    total, with_url = articles.count(), articles.filter("url is not null").count()
    pairs = reports.search_by_source_counts(spark, small_dir)
    assert pairs.agg(F.sum("articles")).first()[0] == total
    assert pairs.count() == pairs.select("source_name", "country_code").distinct().count()
    current = reports.current_articles(spark, small_dir).persist()
    assert current.agg(F.sum("versions")).first()[0] == with_url
    newest = articles.groupBy("url").agg(F.max("article_id").alias("article_id"))
    assert current.join(newest, ["url", "article_id"]).count() == current.count()
    assert current.filter("country_codes <> array_sort(country_codes) or size(country_codes) = 0").isEmpty()
