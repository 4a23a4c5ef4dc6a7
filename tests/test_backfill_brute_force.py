"""The whole-history star against a plain-Python replay of hour-by-hour loading."""

from __future__ import annotations

import os

import pytest

from newslake.operators.warehouse import FACT_ORDER, load_rows
from newslake.plans.star import cleaned_history, seeded


def _key(v):
    # NULL first, then UTF-8 byte order.
    return (0, b"") if v is None else (1, v.encode("utf-8") if isinstance(v, str) else v)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ids_follow_hour_then_natural_order(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    clean = cleaned_history(spark, data_dir)
    star = seeded(spark, data_dir)
    result = load_rows(star, clean)

    countries = {r.country_name for r in star.countries.collect() if r.country_name is not None}
    rows = [r.asDict() for r in clean.collect()]
    accepted = [
        r for r in rows
        if (r["country"] is None or r["country"] in countries)
        and r["lang"] in ("en", "fr")
        and r["extractor"] in {"lagune_web", "hebdo_continental", "sahel_brief", "headline_feed", "wire_feed"}
        and all(r[c] is None or len(r[c]) <= 100 for c in ("author_name", "category", "source"))
    ]
    seen_facts, authors, sources, expected = set(), {}, {}, {}
    next_id = 1
    for hour in sorted({(r["batch_date"], r["batch_hour"]) for r in accepted}):
        batch = [r for r in accepted if (r["batch_date"], r["batch_hour"]) == hour]
        new_authors = sorted({(r["author_name"], r["author_url"]) for r in batch} - set(authors),
                             key=lambda k: (_key(k[0]), _key(k[1])))
        for k in new_authors:
            authors[k] = len(authors) + 1
        new_sources = sorted({r["source"] for r in batch} - set(sources), key=_key)
        for k in new_sources:
            sources[k] = len(sources) + 1
        idents = {}
        for r in batch:
            ident = (r["url"], r["title"], r["publication_date"], r["description"], r["content_preview"], r["content"],
                     r["image_url"], r["author_name"], r["author_url"], r["category"], r["country"], r["lang"],
                     r["extractor"], r["source"])
            if ident not in seen_facts:
                idents[ident] = True
        for ident in sorted(idents, key=lambda t: tuple(_key(v) for v in t)):
            seen_facts.add(ident)
            expected[next_id] = ident
            next_id += 1

    got = {}
    for r in result.new_facts.collect():
        got[r.article_id] = tuple(r[c] for c in FACT_ORDER)
    assert got == expected
    got_authors = {(r.author_name, r.author_url): r.author_id for r in result.star.authors.collect()}
    assert got_authors == authors
    got_sources = {r.source_name: r.source_id for r in result.star.sources.collect()}
    assert got_sources == sources


def test_backfill_twice_into_one_warehouse_adds_nothing(spark, small_dir, workdir):
    from newslake.plans.star import backfill
    from newslake.sources import warehouse as wh

    first, root = backfill(spark, small_dir, workdir)
    before = {n: wh.read_table(spark, root, n).count() for n in ("article", "author", "source", "category")}
    again, root2 = backfill(spark, small_dir, workdir)
    assert root2 == root
    assert again.new_facts.count() == 0
    after = {n: wh.read_table(spark, root, n).count() for n in ("article", "author", "source", "category")}
    assert after == before and before["article"] == first.new_facts.count()


def test_rejection_counts_match_validation(spark, small_dir):
    from collections import Counter

    from newslake.operators.warehouse import ClosedKeys, validate
    from newslake.plans.star import rejection_counts

    keys = ClosedKeys.of(seeded(spark, small_dir))
    rows = validate(cleaned_history(spark, small_dir), keys).collect()
    expected = Counter((r.extractor, reason) for r in rows for reason in r.reasons)
    got = {(r.extractor, r.reason): r.rows for r in rejection_counts(spark, small_dir).collect()}
    assert got == dict(expected) and got
