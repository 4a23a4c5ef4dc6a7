"""Queries whose result SQL can state, compared with DuckDB over the same tables."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest

from newslake.plans import cleaning, feeds, star

CASES = [
    ("missing_source_rows", cleaning.missing_source_rows, cleaning.MISSING_SOURCE_ROWS_SQL),
    ("dedup_raw_exact", cleaning.dedup_raw_exact, cleaning.DEDUP_RAW_EXACT_SQL),
    ("null_placeholders", cleaning.null_placeholders, cleaning.NULL_PLACEHOLDERS_SQL),
    ("list_countries", star.list_countries, star.LIST_COUNTRIES_SQL),
    ("list_languages", star.list_languages, star.LIST_LANGUAGES_SQL),
    ("feed_request_grid", feeds.feed_request_grid, feeds.FEED_REQUEST_GRID_SQL),
]


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for name in ("raw_articles", "dimension_files", "feed_responses"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_matches_reference_sql(spark, data_root, name, query, sql, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    got = Counter(tuple(r) for r in query(spark, data_dir).collect())
    want = Counter(duck(data_dir, sql))
    assert got == want
