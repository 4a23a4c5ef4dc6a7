"""Card extraction from stored listing pages and catalogs from home pages.

All pages here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from newslake.operators import listing as L
from newslake.operators.html_cards import PROFILES, catalog_menu, catalog_nav, catalog_sitemap, extract_cards

SCRIPT = "<script>var s = '</p><div class=\"card\">';</script>"


def byline_card(title, times=("10 janvier 2024",), country="Bénin", image=True):
    t = "".join(f"<time>{x}</time>" for x in times)
    c = f'<a data-taxonomy="pays" href="/pays/x/">{country}</a>' if country else ""
    img = '<img src="/img/1.jpg">' if image else ""
    return (
        '<div class="card"><div class="box">x</div><div class="box">'
        f'<h3><a href="/2024/a/" title="{title}">{title}</a></h3>'
        '<div class="byline"><a href="/author/k/">Koffi &amp; Co</a></div>'
        f'{t}{c}<a data-taxonomy="category" href="/cat/p/">Politique</a>{img}'
        '<div class="excerpt">\n  Un  texte long <b>gras\n</div></div></div>'
    )


def test_byline_cards_dates_links_and_rejects():
    html = (
        f"<html><head>{SCRIPT}</head><body><div class='river'>"
        + byline_card("Un", times=())
        + byline_card("Deux", times=("8 janvier 2024", "7 janvier 2024"))
        + byline_card("Trois", country=None)
        + "</div></body></html>"
    )
    cards = extract_cards(html, "https://www.lagune-web.example/pays/benin/", PROFILES["lagune_web"])
    assert [c["item_pos"] for c in cards] == [0, 1, 2]
    assert cards[0]["publication_date"] is None and cards[0]["missing"] == []
    assert cards[1]["publication_date"] == "7 janvier 2024"
    assert cards[0]["url"] == "https://www.lagune-web.example/2024/a/"
    assert cards[0]["author_name"] == "Koffi & Co"
    assert cards[0]["image_url"] == "https://www.lagune-web.example/img/1.jpg"
    assert cards[0]["description"] == "Un texte long gras"
    assert cards[2]["missing"] == ["country"]


def teaser(cls, title, image=True, date="3 janvier 2024"):
    img = '<a href="/a/"><img src="https://img.example/1.jpg"></a>' if image else ""
    return (
        f'<article class="{cls}">{img}<div class="body"><h4><a href="/2024/{title}/"><span>{title}</span></a></h4>'
        f'<p>Texte de {title}<p></div><div class="foot"><span>{date}</span></div></article>'
    )


def test_teaser_cards_skip_promos_and_imageless():
    html = (
        "<section>" + teaser("teaser teaser--promo", "promo") + teaser("teaser", "a") + teaser("teaser", "b", image=False)
        + teaser("teaser", "c") + "</section>"
    )
    cards = extract_cards(html, "https://hebdo-continental.example/pays/kenya/", PROFILES["hebdo_continental"])
    assert [(c["item_pos"], c["title"], c["missing"]) for c in cards] == [
        (0, "a", []), (1, "b", ["image_url"]), (2, "c", [])
    ]
    assert cards[0]["description"] == "Texte de a"


def test_briefing_cards_first_country_only():
    html = (
        '<div id="results"><div class="brief"><h2><a href="/2024/x/">T &amp;amp; U</a></h2>'
        '<div class="subhead">Sub</div><time class="date">4th October 2024</time>'
        '<ul class="countries"><li><a href="/c/chad/">Chad</a></li><li><a href="/c/mali/">Mali</a></li></ul>'
        "<p>Preview</p></div>"
        '<div class="brief"><h2><a href="/2024/y/">No country</a></h2><div class="subhead">S</div>'
        '<time class="date">4th October 2024</time><p>P</p></div></div>'
    )
    cards = extract_cards(html, "https://www.sahel-brief.example/countries/chad/", PROFILES["sahel_brief"])
    assert cards[0]["country"] == "Chad" and cards[0]["title"] == "T &amp; U"
    assert cards[0]["content_preview"] == "Preview"
    assert cards[1]["missing"] == ["country"]


def test_catalog_layouts():
    menu = '<ul class="menu"><li><a href="/pays/benin/"><span class="menu-label">Bénin</span></a></li></ul>'
    assert catalog_menu(menu, "https://www.lagune-web.example/")[0]["country_url"] == (
        "https://www.lagune-web.example/pays/benin/"
    )
    sitemap = (
        '<ul class="sitemap-list"><li><a class="sitemap-link" href="/a/">\n  Burkina  Faso </a></li></ul>'
        '<ul class="sitemap-list"><li><a class="sitemap-link" href="/b/">Togo</a></li></ul>'
    )
    rows = catalog_sitemap(sitemap, "https://hebdo-continental.example/")
    assert [(r["item_pos"], r["country_name"]) for r in rows] == [(0, "Burkina Faso"), (1, "Togo")]
    nav = (
        '<nav class="countries"><a class="row" href="https://s.example/countries/burkina%20faso">Burkina Faso</a></nav>'
        '<nav class="countries"><a class="row" href="https://s.example/about">About</a></nav>'
    )
    rows = catalog_nav(nav, "https://s.example/")
    assert len(rows) == 1 and rows[0]["country_identifier"] == "burkina%20faso"


def test_distributed_extraction_accepts_plus_rejects_equal_all(spark):
    html = "<section>" + teaser("teaser", "a") + teaser("teaser", "b", image=False) + "</section>"
    pages = spark.createDataFrame(
        [(1, "https://hebdo-continental.example/pays/kenya/", html, "hebdo_continental", "Kenya",
          dt.datetime(2024, 1, 4, 4, 57))],
        "page_id long, url string, html string, extractor string, country string, fetched_at timestamp",
    )
    cards = L.extract_cards_df(pages)
    ok = L.accepted_cards(cards)
    bad = L.rejected_cards(cards)
    assert ok.count() + bad.count() == cards.count() == 2
    row = L.cards_to_raw_rows(ok).collect()[0]
    assert row.country == "Kenya" and row.batch_hour == 4 and row.batch_date == dt.date(2024, 1, 4)
    assert bad.select(F.col("missing")).first()[0] == ["image_url"]


def test_frontier_templates_restart_per_catalog_row(spark):
    catalog = spark.createDataFrame(
        [
            ("lagune_web", 0, "Bénin", "https://www.lagune-web.example/pays/benin/"),
            ("lagune_web", 1, "Togo", "https://www.lagune-web.example/pays/togo/"),
            ("hebdo_continental", 0, "Kenya", "https://hebdo-continental.example/pays/kenya/"),
            ("sahel_brief", 0, "Chad", "https://www.sahel-brief.example/countries/chad"),
        ],
        "extractor string, item_pos int, country_name string, country_url string",
    )
    rows = {(r.extractor, r.item_pos, r.page_no): r.page_url for r in L.page_frontier(catalog, 3).collect()}
    assert len(rows) == 12
    assert rows[("lagune_web", 1, 1)] == "https://www.lagune-web.example/pays/togo/"
    assert rows[("lagune_web", 1, 3)] == "https://www.lagune-web.example/pays/togo/page/3/"
    assert rows[("hebdo_continental", 0, 2)] == "https://hebdo-continental.example/pays/kenya/?page=2"
    assert rows[("sahel_brief", 0, 2)] == "https://www.sahel-brief.example/countries/chad/page/2"


def test_pages_are_parsed_a_few_at_a_time():
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_schema

    page = {"url": "https://www.lagune-web.example/pays/benin/", "html": f"<div class='river'>{byline_card('Un')}</div>", "extractor": "lagune_web", "country": None, "fetched_at": None}
    n = 2 * L.PAGES_AT_ONCE + 1
    batch = pa.RecordBatch.from_pylist([{"page_id": i, **page} for i in range(n)])
    parsed = [b.column("page_id").to_pylist() for b in L._cards_of_batches(to_arrow_schema(L.CARD_SCHEMA))([batch])]
    assert max(map(len, parsed)) == L.PAGES_AT_ONCE and sum(parsed, []) == list(range(n))
