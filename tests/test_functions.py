"""Column functions: label folding, vocabularies and date parsing."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newslake.functions.dates import date_parts, parse_date
from newslake.functions.labels import canonical_category_expr, canonical_country_expr
from newslake.functions.text import fold, fold_py


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v")).alias("o")).collect()]


def test_fold_examples(spark):
    values = ["Bénin", "BENIN", "Côte d’Ivoire", "Œuvre", "Straße", "São Tomé-et-Príncipe", "Togo ", "", None,
              "“Q” – x — y", "Ελλάδα", " Économie", "Ǽrø ǿ"]
    got = _one(spark, values, fold)
    assert got == ["benin", "benin", "cote d'ivoire", "oeuvre", "strasse", "sao tome-et-principe", "togo ", None, None,
                   '"q" - x - y', "ελλάδα", " economie", "aerø ø"]
    assert got == [fold_py(v) for v in values]


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("aéÉçœÆß’“–  xYz-'ñÑøΩ")), max_size=12))
def test_fold_is_idempotent_and_ignores_case(value):
    once = fold_py(value)
    assert fold_py(once) == once
    assert fold_py(value.upper()) == fold_py(value.lower()) or "ß" in value or "ẞ" in value


def test_canonical_country(spark):
    amap = F.create_map(
        F.lit("maroc"), F.lit("morocco"),
        F.lit("rd congo"), F.lit("democratic republic of the congo"),
        F.lit("cote d'ivoire"), F.lit("ivory coast"),
        F.lit("afrique"), F.lit("africa"),
    )
    values = ["Maroc", "RD Congo", "Côte d’Ivoire", "Afrique", "Monde", "Moyen-Orient", "Atlantide", "BENIN", None, "",
              "Maroc "]
    got = _one(spark, values, lambda c: canonical_country_expr(c, amap))
    assert got == ["morocco", "democratic republic of the congo", "ivory coast", None, None, None, "atlantide",
                   "benin", None, None, "maroc "]


def test_canonical_category_first_rule_wins(spark):
    rules = [
        ("contains", "sport", "sport"),
        ("contains", "athletisme", "sport"),
        ("equals", "economie", "business-economy-finance"),
        ("equals", "actus", None),
        ("equals", "politique", "politics"),
    ]
    values = ["Économie", "Transport", "Autres sports", "Athlétisme", "Actus", "Culture", " Politique", None]
    got = _one(spark, values, lambda c: canonical_category_expr(c, rules))
    assert got == ["business-economy-finance", "sport", "sport", "sport", None, "culture", " politique", None]


def test_parse_dates(spark):
    cases = {
        "15 janvier 2024": dt.date(2024, 1, 15),
        "9 octobre 2024": dt.date(2024, 10, 9),
        "9 oct. 2024 à 10:15": dt.date(2024, 10, 9),
        "31 février 2024": None,
        "4th October 2024": dt.date(2024, 10, 4),
        "1er août 2024": dt.date(2024, 8, 1),
        "1728460800": dt.date(2024, 10, 9),
        "1728460800.0": dt.date(2024, 10, 9),
        "2024-10-09": dt.date(2024, 10, 9),
        "2024-02-01T07:12:00Z": dt.date(2024, 2, 1),
        "il y a 2 heures": None,
        "": None,
        None: None,
        "15 févr. 2024 à 02:49": dt.date(2024, 2, 15),
        "21st December 2023": dt.date(2023, 12, 21),
        "5 juin 2024": dt.date(2024, 6, 5),
        "5 juil. 2024": dt.date(2024, 7, 5),
        "5 Jun 2024": dt.date(2024, 6, 5),
        "99999999999999999999": None,
        "2024-13-01": None,
        "1 janvier 24": None,
        "1706745600\n": None,
        "9 octobre 2024\n": None,
        "9th\n October 2024": None,
    }
    got = _one(spark, list(cases), parse_date)
    assert got == list(cases.values())


def test_date_audit_parts(spark):
    df = spark.createDataFrame([("1er août 2024",), ("1706745600",)], "v string")
    parts = date_parts(F.col("v"))
    rows = df.select(*[parts[k].alias(k) for k in parts]).collect()
    assert rows[0].asDict() == {
        "day_part": "1er", "month_part": "août", "year_part": "2024", "day_no": 1, "month_no": 8, "year_no": 2024,
        "parsed": dt.date(2024, 8, 1),
    }
    assert rows[1].day_no is None and rows[1].month_part is None and rows[1].parsed == dt.date(2024, 2, 1)


def test_a_label_is_folded_once_for_each_row(spark):
    labels = spark.createDataFrame([("Bénin",)], "v string")
    aliases = F.create_map(F.lit("benin"), F.lit("benin"))
    rules = [("contains", "sport", "sport"), ("equals", "monde", None), ("equals", "art", "culture")]
    for made in (canonical_country_expr(F.col("v"), aliases), canonical_category_expr(F.col("v"), rules), parse_date(F.col("v"))):
        plan = labels.select(made.alias("o"))._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("translate(") == 1
