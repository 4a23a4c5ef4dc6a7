"""Feed normalization on made-up payloads, and stream restarts."""

from __future__ import annotations

import datetime as dt
import json
import os

from newslake.operators import feeds as FD
from newslake.streaming import jobs

SCHEMA = ("request_id long, extractor string, lang string, keyword string, from_ts timestamp, to_ts timestamp, "
          "payload string")
TO = dt.datetime(2024, 1, 8, 5, 33)
FROM = TO - dt.timedelta(hours=25)


def responses(spark):
    # Payloads are made up for the test.
    flat = json.dumps([
        {"title": "A", "media": "M", "datetime": "2024-01-07T19:01:43", "desc": "d", "link": "l1", "img": ""},
        {"title": "B", "media": None, "datetime": None, "desc": "d", "link": "l2", "img": "i"},
    ])
    nested_ok = json.dumps({"status": "ok", "totalResults": 2, "articles": [
        {"source": {"id": None, "name": "Wire"}, "author": "W", "title": "[Removed]", "description": "x",
         "url": "https://removed.com", "urlToImage": None, "publishedAt": "2023-12-31T16:34:50Z", "content": "c"},
        {"source": {"id": None, "name": "Wire"}, "author": None, "title": "Sign [Removed] today", "description": "",
         "url": "u3", "urlToImage": "i3", "publishedAt": "2024-01-08T05:00:00Z", "content": None},
    ]})
    nested_err = json.dumps({"status": "error", "articles": []})
    return spark.createDataFrame(
        [
            (1, "headline_feed", "en", "Tunisia", FROM, TO, flat),
            (2, "wire_feed", "fr", "Côte d’Ivoire", FROM, TO, nested_ok),
            (3, "wire_feed", "fr", "Ghana", FROM, TO, nested_err),
            (4, "headline_feed", "en", "Mali", FROM, TO, '{"not": "an array"}'),
        ],
        SCHEMA,
    )


def test_flat_and_nested_shapes(spark):
    r = responses(spark)
    flat = FD.normalize_flat_feed(r).orderBy("item_pos").collect()
    assert [(x.item_pos, x.url, x.image_url, x.source) for x in flat] == [(0, "l1", "", "M"), (1, "l2", "i", None)]
    assert flat[0].publication_date == "1704654103" and flat[1].publication_date is None
    nested = FD.normalize_nested_feed(r).orderBy("item_pos").collect()
    assert [x.request_id for x in nested] == [2, 2]
    assert nested[0].source == "Wire" and nested[0].title == "[Removed]"
    assert nested[0].publication_date == str(int(dt.datetime(2023, 12, 31, 16, 34, 50, tzinfo=dt.timezone.utc).timestamp()))


def test_raw_rows_and_lookback(spark):
    rows = {(x.request_id, x.item_pos): x for x in FD.to_raw_rows(FD.tag_provenance(responses(spark))).collect()}
    assert len(rows) == 4
    first = rows[(2, 0)]
    assert first.title is None and first.url is None and first.country == "Côte d’Ivoire"
    assert rows[(2, 1)].title == "Sign [Removed] today" and rows[(2, 1)].description is None
    assert first.batch_date == dt.date(2024, 1, 8) and first.batch_hour == 5
    kept = {(x.request_id, x.item_pos) for x in FD.lookback_filter(FD.tag_provenance(responses(spark))).collect()}
    assert kept == {(1, 0), (2, 1)}


def test_request_grid(spark):
    kw = spark.createDataFrame([("Ghana",), ("Bénin",)], "keyword string")
    grid = FD.request_grid(kw, ["en", "fr"], dt.datetime(2024, 3, 31, 23))
    rows = grid.collect()
    assert len(rows) == 4 and rows[0].from_text == "2024-03-30T22:00:00" and rows[0].to_text == "2024-03-31T23:00:00"


def test_feed_stream_restart_stages_nothing_twice(spark, workdir):
    src = os.path.join(workdir, "feeds")
    responses(spark).coalesce(1).write.parquet(src)
    out, ckpt = os.path.join(workdir, "out"), os.path.join(workdir, "ckpt")
    jobs.stream_feed_responses(spark, src, out, ckpt)
    first = spark.read.parquet(os.path.join(out, "_rows")).count()
    # A restart over the same files with the same checkpoint adds nothing.
    jobs.stream_feed_responses(spark, src, out, ckpt)
    assert spark.read.parquet(os.path.join(out, "_rows")).count() == first == 4
    # A new file streams in on the next run.
    responses(spark).filter("request_id = 1").coalesce(1).write.mode("append").parquet(src)
    jobs.stream_feed_responses(spark, src, out, ckpt)
    assert spark.read.parquet(os.path.join(out, "_rows")).count() == 6
    staged = jobs.read_staged(spark, os.path.join(out, "raw"))
    assert staged.count() == 6


def test_item_counts_match_a_count_by_hand(spark):
    r = responses(spark)
    got = {(x.extractor, x.keyword): (x.calls, x.items, x.distinct_urls, x.dated_items)
           for x in FD.item_counts(r).collect()}
    assert got == {
        ("headline_feed", "Tunisia"): (1, 2, 2, 1),
        ("wire_feed", "Côte d’Ivoire"): (1, 2, 2, 2),
        ("wire_feed", "Ghana"): (1, 0, 0, 0),
        ("headline_feed", "Mali"): (1, 0, 0, 0),
    }


def test_raw_stream_absorbs_replayed_files(spark, small_dir, workdir):
    import shutil

    from pyspark.sql import functions as F

    from newslake.operators.clean import Vocabulary
    from newslake.schemas import RAW_BATCH_SCHEMA, RAW_COLUMNS
    from newslake.sources import staging
    from newslake.sources import warehouse as wh
    from newslake.sources.seeds import seed_dimensions
    from newslake.sources.tables import read_table

    def raw(title, hour, **kw):
        base = {c: None for c in RAW_COLUMNS}
        base.update(title=title, url=f"u-{title}", extractor="wire_feed", lang="en", country="Maroc",
                    publication_date="1704654103", batch_date=dt.date(2024, 1, 7), batch_hour=hour)
        base.update(kw)
        return tuple(base[f.name] for f in RAW_BATCH_SCHEMA.fields)

    rows = [raw("a", 1), raw("a", 1), raw("b", 1, source="Wire"), raw("a", 2), raw("c", 2, lang="de")]
    staged, root, ckpt = (os.path.join(workdir, x) for x in ("raw", "wh", "ckpt"))
    staging.write_raw_batches(spark.createDataFrame(rows, RAW_BATCH_SCHEMA), staged)
    wh.write_star(wh.seed_star(spark, seed_dimensions(spark, read_table(spark, small_dir, "dimension_files"))), root)
    vocab = Vocabulary.load(read_table(spark, small_dir, "country_aliases"), read_table(spark, small_dir, "category_rules"))
    jobs.ingest_raw_stream(spark, staged, root, vocab, ckpt, max_files=1)
    facts = wh.read_table(spark, root, "article")
    assert sorted(r.title for r in facts.collect()) == ["a", "b"]
    assert facts.filter(F.col("country_id") == 34).count() == 2
    # Replay the first hour's file under a new name: nothing new may appear.
    folder = os.path.join(staged, "batch_date=2024-01-07", "batch_hour=1", "extractor_file=wire_feed")
    src = [f for f in os.listdir(folder) if f.endswith(".csv")][0]
    shutil.copy(os.path.join(folder, src), os.path.join(folder, "replayed-" + src))
    jobs.ingest_raw_stream(spark, staged, root, vocab, ckpt, max_files=1)
    assert wh.read_table(spark, root, "article").count() == 2
    rejected = spark.read.parquet(os.path.join(root, "rejected"))
    assert [r.title for r in rejected.select("title").distinct().collect()] == ["c"]


def test_raw_stream_cleans_rows_once(spark, workdir, monkeypatch):
    from newslake.operators.clean import Vocabulary
    from newslake.plans import star
    from newslake.schemas import RAW_BATCH_SCHEMA
    from newslake.sources import staging

    given = {"title": "a", "extractor": "wire_feed", "batch_date": dt.date(2024, 1, 7), "batch_hour": 1}
    rows = [tuple(given.get(f.name) for f in RAW_BATCH_SCHEMA.fields)]
    staging.write_raw_batches(spark.createDataFrame(rows, RAW_BATCH_SCHEMA), f"{workdir}/raw")
    aliases = spark.createDataFrame([], "alias string, country_name string")
    rules = spark.createDataFrame([], "rule_pos int, match_kind string, label string, category_name string")
    loaded = []
    monkeypatch.setattr(star, "load_into_warehouse", lambda spark, root, clean: loaded.append((clean.count(), clean._jdf.queryExecution().optimizedPlan().toString())))
    jobs.ingest_raw_stream(spark, f"{workdir}/raw", f"{workdir}/wh", Vocabulary.load(aliases, rules), f"{workdir}/ckpt")
    # The load gets stored rows, so it repeats no step of the cleaning.
    [(count, plan)] = loaded
    assert count == 1 and "Aggregate" not in plan


def test_flat_payload_with_leading_white_space(spark):
    # A made-up payload with white space before the array.
    payload = "\n  " + json.dumps([{"title": "A", "media": None, "datetime": "2024-01-07T19:01:43+01:00",
                                    "desc": "d", "link": "l", "img": None}])
    df = spark.createDataFrame([(9, "headline_feed", "en", "Mali", FROM, TO, payload)], SCHEMA)
    rows = FD.normalize_flat_feed(df).collect()
    assert len(rows) == 1 and rows[0].publication_date == "1704650503"
