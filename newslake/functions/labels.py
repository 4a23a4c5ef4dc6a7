"""Country and category vocabularies as column expressions.

Both vocabularies are small, fixed tables (an alias list and an ordered rule
list).  They are read once, their size is checked, and they are compiled into
a map literal or a ``CASE WHEN`` chain, so the per-row work stays inside
whole-stage codegen with no join at all.  ``operators.clean`` falls back to a
join when an alias table is too large to ship as a literal.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslake.functions.text import fold, once
from newslake.session import bounded_rows

# Longer rule lists are searched in an array rather than compiled one by one.
MAX_COMPILED_RULES = 500

# Region words that name no country; they become NULL (the row stays).
REGION_WORDS = ["africa", "monde", "moyen-orient"]


def null_regions(country: Column) -> Column:
    """NULL for region words, the value otherwise."""
    return F.when(~country.isin(*REGION_WORDS) | country.isNull(), country)


def alias_map(aliases: DataFrame) -> Column | None:
    """A literal map alias -> country name, or None when the table is too large."""
    rows = bounded_rows(aliases.select("alias", "country_name"))
    if rows is None:
        return None
    if not rows:
        return F.create_map().cast("map<string,string>")
    flat = []
    for r in rows:
        flat += [F.lit(r["alias"]), F.lit(r["country_name"])]
    return F.create_map(*flat)


def canonical_country_expr(label: Column, amap: Column) -> Column:
    """fold, then alias lookup (exact), then region words to NULL."""
    mapped = once(fold(label), lambda c: F.coalesce(F.try_element_at(amap, c), c))
    return once(mapped, null_regions)


def category_rule_list(rules: DataFrame) -> list[tuple[str, str, str | None]]:
    """The ordered rules as (match_kind, label, category_name); the list is kept by hand."""
    rows = sorted(rules.select("rule_pos", "match_kind", "label", "category_name").collect(), key=lambda r: r["rule_pos"])
    out = []
    for r in rows:
        if r["match_kind"] not in ("contains", "equals"):
            raise ValueError(f"unknown match kind {r['match_kind']!r}")
        out.append((r["match_kind"], r["label"], r["category_name"]))
    return out


def canonical_category_expr(label: Column, rules: list[tuple[str, str, str | None]]) -> Column:
    """fold, then the first matching rule's category; no match passes through."""
    return once(fold(label), lambda c: _first_match(c, rules))


def _first_match(c: Column, rules: list[tuple[str, str, str | None]]) -> Column:
    if len(rules) > MAX_COMPILED_RULES:
        # One array literal instead of an expression per rule.
        listed = F.from_json(F.lit(json.dumps([{"k": k, "l": t, "r": r} for k, t, r in rules])), "array<struct<k: string, l: string, r: string>>")
        hit = F.try_element_at(F.filter(listed, lambda r: F.when(r["k"] == "contains", c.contains(r["l"])).otherwise(c == r["l"])), F.lit(1))
        return F.when(hit.isNull(), c).otherwise(hit["r"])
    out = c
    for kind, text, result in reversed(rules):
        cond = c.contains(F.lit(text)) if kind == "contains" else (c == F.lit(text))
        out = F.when(cond, F.lit(result).cast("string")).otherwise(out)
    return out
