"""Label and date rules checked value by value against plain Python versions,
over every distinct raw value of the stored tables."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from newslake.functions.text import fold_py
from newslake.plans import cleaning
from newslake.sources.tables import read_table

MONTHS = [("juin", 6), ("juil", 7), ("jan", 1), ("fev", 2), ("feb", 2), ("mar", 3), ("avr", 4), ("apr", 4),
          ("mai", 5), ("may", 5), ("jun", 6), ("jul", 7), ("aou", 8), ("aug", 8), ("sep", 9), ("oct", 10),
          ("nov", 11), ("dec", 12)]


def parse(text):
    if text is None:
        return None
    if re.fullmatch(r"[0-9]+(\.[0-9]+)?", text):
        secs = int(text.split(".")[0])
        if secs > 253402300799:
            return None
        return dt.date(1970, 1, 1) + dt.timedelta(days=secs // 86400)
    if re.match(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        try:
            return dt.date(int(text[:4]), int(text[5:7]), int(text[8:10]))
        except ValueError:
            return None
    tokens = text.split(" ")
    if len(tokens) < 3:
        return None
    day = re.sub(r"(st|nd|rd|th|er)\Z", "", tokens[0])
    month_tok = re.sub(r"\.\Z", "", fold_py(tokens[1]) or "")
    month = next((n for p, n in MONTHS if month_tok.startswith(p)), None)
    if not re.fullmatch(r"[0-9]{1,2}", day) or month is None or not re.fullmatch(r"[0-9]{4}", tokens[2]):
        return None
    try:
        return dt.date(int(tokens[2]), month, int(day))
    except ValueError:
        return None


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_dates(spark, data_dir):
    for r in cleaning.parse_publication_date(spark, data_dir).collect():
        assert r.parsed == parse(r.publication_date), r.publication_date


def test_countries(spark, data_dir):
    aliases = {r.alias: r.country_name for r in read_table(spark, data_dir, "country_aliases").collect()}
    for r in cleaning.canonical_country(spark, data_dir).collect():
        c = fold_py(r.label)
        c = aliases.get(c, c)
        expected = None if c in ("africa", "monde", "moyen-orient") else c
        assert r.country == expected, r.label


def test_categories(spark, data_dir):
    rules = sorted(read_table(spark, data_dir, "category_rules").collect(), key=lambda r: r.rule_pos)
    for r in cleaning.canonical_category(spark, data_dir).collect():
        c = fold_py(r.label)
        expected = c
        if c is not None:
            for rule in rules:
                hit = rule.label in c if rule.match_kind == "contains" else rule.label == c
                if hit:
                    expected = rule.category_name
                    break
        assert r.category == expected, r.label
