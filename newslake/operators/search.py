"""Article search over the star: filters, ordering, paging and result shaping.

Filters resolve against the dimensions first, so the predicates that reach
the fact scan are on ids and dates (pushed down to Parquet).  Ordering and
paging plan as a top-k (``TakeOrderedAndProject``); the five display joins run
on the page only (at most 100 rows), never on the filtered facts.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslake.operators.ids import assign_sequence
from newslake.session import bounded_rows, fits_broadcast, materialize
from newslake.sources.warehouse import Star

SORT_FIELDS = ("publication_date",)
MAX_LIMIT = 100


def _given(value) -> bool:
    return value is not None and value != ""


DATE_TEXT = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_bound(value: str) -> dt.date:
    """A ``YYYY-MM-DD`` bound; anything else (or an impossible date) is an error."""
    import re

    try:
        if not re.fullmatch(DATE_TEXT, value):
            raise ValueError(value)
        return dt.datetime.strptime(value, "%Y-%m-%d").date()
    except (TypeError, ValueError) as e:
        raise ValueError(f"invalid date {value!r}, expected YYYY-MM-DD") from e


@dataclass
class SearchArgs:
    country: str | None = None
    lang: str | None = None
    category: str | None = None
    author: str | None = None
    source: str | None = None
    start_date: str | None = None
    end_date: str | None = None
    order_by: str = "publication_date"
    order: str = "desc"
    limit: int = 10
    offset: int = 0

    def check(self) -> "SearchArgs":
        """Raise ValueError for arguments the search rejects."""
        if not 1 <= int(self.limit) <= MAX_LIMIT:
            raise ValueError(f"limit must be between 1 and {MAX_LIMIT}")
        if int(self.offset) < 0:
            raise ValueError("offset must not be negative")
        if _given(self.start_date) and _given(self.end_date):
            parse_bound(self.start_date)
            parse_bound(self.end_date)
        if self.order_by not in SORT_FIELDS:
            raise ValueError(f"cannot order by {self.order_by!r}")
        return self


# --------------------------------------------------------------------------
# Filters.

# More matching members than this are joined instead of listed in the filter.
MAX_LISTED_MEMBERS = 1000


def _code_or_name(facts: DataFrame, dim: DataFrame, id_col: str, name_col: str, code_col: str, value: str) -> DataFrame:
    """Facts of the members matching a two-letter code or a name (case-insensitive).

    Few matches become a literal list, which reaches the file scan; many are joined.
    """
    col = code_col if len(value) == 2 else name_col
    members = dim.filter(F.lower(F.col(col)) == F.lower(F.lit(value))).select(id_col)
    return _of_members(facts, members, id_col)


def _of_members(facts: DataFrame, members: DataFrame, id_col: str) -> DataFrame:
    rows = bounded_rows(members, MAX_LISTED_MEMBERS)
    if rows is None:
        return facts.join(members, id_col, "left_semi").select(*facts.columns)
    return facts.filter(F.col(id_col).isin([r[0] for r in rows])) if rows else facts.limit(0)


def filter_country(star: Star, facts: DataFrame, value: str | None) -> DataFrame:
    """Facts of one country given by code (two characters) or name; NULL/'' = all."""
    if not _given(value):
        return facts
    return _code_or_name(facts, star.countries, "country_id", "country_name", "country_code", value)


def filter_language(star: Star, facts: DataFrame, value: str | None) -> DataFrame:
    """Facts in one language given by code (two characters) or name; NULL/'' = all."""
    if not _given(value):
        return facts
    return _code_or_name(facts, star.languages, "lang_id", "lang_name", "lang_code", value)


def _name_semi(facts: DataFrame, dim: DataFrame, id_col: str, name_col: str, value: str) -> DataFrame:
    members = dim.filter(F.lower(F.col(name_col)) == F.lower(F.lit(value))).select(id_col)
    return _of_members(facts, members, id_col)


def filter_by_name(
    star: Star, facts: DataFrame, category: str | None = None, author: str | None = None, source: str | None = None
) -> DataFrame:
    """Whole-name, case-insensitive matches on category, author and source (ANDed)."""
    if _given(category):
        facts = _name_semi(facts, star.categories, "category_id", "category_name", category)
    if _given(author):
        facts = _name_semi(facts, star.authors, "author_id", "author_name", author)
    if _given(source):
        facts = _name_semi(facts, star.sources, "source_id", "source_name", source)
    return facts


def filter_date_range(facts: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Inclusive date range, applied only when both bounds are given."""
    if not (_given(start) and _given(end)):
        return facts
    lo, hi = parse_bound(start), parse_bound(end)
    if "pub_month" in facts.columns:
        # Stored facts are partitioned by month: prune the months outside the range.
        facts = facts.filter(F.col("pub_month").between(F.lit(lo.strftime("%Y-%m")), F.lit(hi.strftime("%Y-%m"))))
    return facts.filter(F.col("publication_date").between(F.lit(lo), F.lit(hi)))


# --------------------------------------------------------------------------
# Order and pages.


def sort_keys(order: str) -> list[Column]:
    """Exactly 'desc' sorts newest first with undated first; anything else ascending, undated last."""
    if order == "desc":
        return [F.col("publication_date").desc_nulls_first(), F.col("article_id").asc()]
    return [F.col("publication_date").asc_nulls_last(), F.col("article_id").asc()]


def order_articles(facts: DataFrame, order_by: str = "publication_date", order: str = "desc") -> DataFrame:
    """Every fact with its 1-based position in the sort order (distributed numbering)."""
    if order_by not in SORT_FIELDS:
        raise ValueError(f"cannot order by {order_by!r}")
    return assign_sequence(facts, sort_keys(order), "position", 1)


def paginate(facts: DataFrame, order: str, limit: int, offset: int) -> DataFrame:
    """One page as a top-k: positions offset+1 .. offset+limit."""
    if not 1 <= int(limit) <= MAX_LIMIT:
        raise ValueError(f"limit must be between 1 and {MAX_LIMIT}")
    if int(offset) < 0:
        raise ValueError("offset must not be negative")
    keys = sort_keys(order)
    page = facts.orderBy(*keys).offset(int(offset)).limit(int(limit))
    # The page holds at most 100 rows; numbering it on one task is bounded.
    return page.withColumn("position", (F.row_number().over(Window.orderBy(*keys)) + F.lit(int(offset))).cast("long"))


# --------------------------------------------------------------------------
# Attaching dimensions.


def _lookup(df: DataFrame, dim: DataFrame, id_col: str, small_left: bool = False) -> DataFrame:
    if small_left:
        # A page: shrink the dimension to the page's members first.
        dim = dim.join(F.broadcast(df.select(id_col).distinct()), id_col, "left_semi")
        return df.join(F.broadcast(dim), id_col, "left")
    if fits_broadcast(dim):
        return df.join(F.broadcast(dim), id_col, "left")
    # Very many facts share the member without any name: they need no join.
    names = [F.col(c) for c in dim.columns if c != id_col]
    unnamed = F.coalesce(*(c.cast("string") for c in names)).isNull()
    members = [r[0] for r in dim.filter(unnamed).select(id_col).limit(1).collect()]
    alone = F.col(id_col).isNull() | F.col(id_col).isin(members) if members else F.col(id_col).isNull()
    empty = {f.name: F.lit(None).cast(f.dataType) for f in dim.schema if f.name != id_col}
    return df.filter(~alone).join(dim.filter(~unnamed), id_col, "left").unionByName(df.filter(alone).withColumns(empty))


def join_star(star: Star, facts: DataFrame | None = None, page: bool = False) -> DataFrame:
    """Facts with author, category, country, language and source attached (not the extractor)."""
    facts = star.articles if facts is None else facts
    out = _lookup(facts, star.authors.select("author_id", "author_name", "author_url"), "author_id", page)
    out = _lookup(out, star.categories.select("category_id", "category_name"), "category_id", page)
    out = _lookup(out, star.countries.select("country_id", "country_name", "country_code"), "country_id", page)
    out = _lookup(out, star.languages.select("lang_id", "lang_name", "lang_code"), "lang_id", page)
    out = _lookup(out, star.sources.select("source_id", "source_name"), "source_id", page)
    return out


NESTED_FIELDS = ["publication_date", "title", "description", "img_url", "url", "content_preview", "content"]


def nest_article(joined: DataFrame) -> list[Column]:
    """Columns of a search result record: id, five nested objects, seven fields."""
    return [
        F.col("article_id").alias("id"),
        F.struct(
            F.col("author_id").alias("id"), F.col("author_name").alias("name"), F.col("author_url").alias("url")
        ).alias("author"),
        F.struct(F.col("category_id").alias("id"), F.col("category_name").alias("name")).alias("category"),
        F.struct(F.col("source_id").alias("id"), F.col("source_name").alias("name")).alias("source"),
        F.struct(
            F.col("country_id").alias("id"), F.col("country_name").alias("name"), F.col("country_code").alias("code")
        ).alias("country"),
        F.struct(
            F.col("lang_id").alias("id"), F.col("lang_name").alias("name"), F.col("lang_code").alias("code")
        ).alias("language"),
        *[F.col(c) for c in NESTED_FIELDS],
    ]


def filtered_facts(star: Star, args: SearchArgs) -> DataFrame:
    facts = star.articles
    facts = filter_country(star, facts, args.country)
    facts = filter_language(star, facts, args.lang)
    facts = filter_by_name(star, facts, args.category, args.author, args.source)
    return filter_date_range(facts, args.start_date, args.end_date)


def search_articles(star: Star, args: SearchArgs) -> DataFrame:
    """Filtered, ordered, paginated, nested article search.

    The top-k page is computed (and checkpointed) when called; the display
    joins on it stay lazy.
    """
    args.check()
    page = paginate(filtered_facts(star, args), args.order, args.limit, args.offset)
    # The page (at most 100 rows) is read by six joins; compute the top-k once.
    page = materialize(page)
    joined = join_star(star, page, page=True)
    return joined.select(F.col("position"), *nest_article(joined)).orderBy("position")


def export_json(results: DataFrame) -> DataFrame:
    """(position, json): one JSON object per result with explicit nulls."""
    body = [c for c in results.columns if c != "position"]
    return results.select(
        "position", F.to_json(F.struct(*body), {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}).alias("json")
    )
