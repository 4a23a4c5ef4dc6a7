"""Answering a log of search calls in one set-based job.

A call filters on up to five dimensions (country, language, category,
author, source), an optional date range, and pages through the facts in
date order.  Running one search per call would be a driver loop; joining
every call to every matching fact would grow with calls x facts.  Instead:

1. Each call is validated with column expressions; its filters resolve to id
   sets by equi-joins with the dimensions.  A call becomes one row per id
   combination (a *tuple*), tagged with the *shape* (bitmask) of the filters
   it gives.
2. Facts are matched with the distinct tuples of the log and numbered by
   tuple in the descending order (date, NULLs first, then id) with the
   distributed numbering of ``operators.ids``: no single-task window, hot
   tuples spread over range partitions.  Only ids and dates take part.
3. The facts of one day in a tuple have consecutive numbers, so the tuple's
   days with their first number and count (one entry per calendar day) tell
   which numbers a page holds, for either direction and any date range.  Only
   these are looked up (for a name that matched several members, the first
   offset+limit of each tuple), and URLs are added to the finished pages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslake.operators.ids import assign_sequence
from newslake.session import fits_broadcast, materialize
from newslake.sources.warehouse import Star

FILTERS = [
    # (call column, fact id column, bit)
    ("country", "country_id", 1),
    ("lang", "lang_id", 2),
    ("category", "category_id", 4),
    ("author", "author_id", 8),
    ("source", "source_id", 16),
]
TUPLE = [f"t_{fid}" for _, fid, _ in FILTERS]
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _given(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def _valid_date(c: Column) -> Column:
    return c.rlike(DATE_TEXT) & F.try_to_date(c, "yyyy-MM-dd").isNotNull()


def normalize_calls(calls: DataFrame) -> DataFrame:
    """Defaults, the first failing check as ``error``, and the sort direction."""
    limit = F.coalesce(F.col("page_limit"), F.lit(10))
    offset = F.coalesce(F.col("page_offset"), F.lit(0))
    field = F.when(_given(F.col("sort_field")), F.col("sort_field")).otherwise(F.lit("publication_date"))
    direction = F.when(_given(F.col("sort_dir")), F.col("sort_dir")).otherwise(F.lit("desc"))
    both = _given(F.col("start_date")) & _given(F.col("end_date"))
    error = (
        F.when((limit < 1) | (limit > 100), F.lit("bad_limit"))
        .when(offset < 0, F.lit("bad_offset"))
        .when(both & ~(_valid_date(F.col("start_date")) & _valid_date(F.col("end_date"))), F.lit("bad_date"))
        .when(field != "publication_date", F.lit("bad_sort_field"))
    )
    return calls.select(
        "call_id",
        *[c for c, _, _ in FILTERS],
        limit.cast("long").alias("lim"),
        offset.cast("long").alias("off"),
        (direction == "desc").alias("desc"),
        F.when(both, F.try_to_date(F.col("start_date"), "yyyy-MM-dd")).alias("d_start"),
        F.when(both, F.try_to_date(F.col("end_date"), "yyyy-MM-dd")).alias("d_end"),
        error.alias("error"),
    )


def _matches(star: Star, calls: DataFrame) -> dict[str, DataFrame]:
    """Per filter: (call_id, id) for every member a given value matches."""
    out = {}

    def code_or_name(dim, id_col, name_col, code_col, value):
        members = dim.select(
            F.col(id_col).alias("mid"),
            F.explode(
                F.array(
                    F.struct(F.lit(True).alias("two"), F.lower(F.col(code_col)).alias("key")),
                    F.struct(F.lit(False).alias("two"), F.lower(F.col(name_col)).alias("key")),
                )
            ).alias("k"),
        ).select("mid", "k.two", "k.key")
        asked = calls.filter(_given(F.col(value))).select(
            "call_id", (F.length(value) == 2).alias("two"), F.lower(F.col(value)).alias("key")
        )
        return asked.join(members, ["two", "key"]).select("call_id", "mid")

    def by_name(dim, id_col, name_col, value):
        members = dim.select(F.col(id_col).alias("mid"), F.lower(F.col(name_col)).alias("key"))
        asked = calls.filter(_given(F.col(value))).select("call_id", F.lower(F.col(value)).alias("key"))
        return asked.join(members, "key").select("call_id", "mid")

    out["country"] = code_or_name(star.countries, "country_id", "country_name", "country_code", "country")
    out["lang"] = code_or_name(star.languages, "lang_id", "lang_name", "lang_code", "lang")
    out["category"] = by_name(star.categories, "category_id", "category_name", "category")
    out["author"] = by_name(star.authors, "author_id", "author_name", "author")
    out["source"] = by_name(star.sources, "source_id", "source_name", "source")
    return out


def call_tuples(star: Star, valid: DataFrame) -> DataFrame:
    """One row per valid call and id combination of its given filters."""
    matches = _matches(star, valid)
    mask = reduce(lambda a, b: a + b, [F.when(_given(F.col(c)), F.lit(bit)).otherwise(F.lit(0)) for c, _, bit in FILTERS])
    rows = valid.withColumn("mask", mask)
    for c, fid, _ in FILTERS:
        m = matches[c].withColumnRenamed("mid", f"t_{fid}")
        rows = rows.join(m, "call_id", "left")
        rows = rows.filter(~_given(F.col(c)) | F.col(f"t_{fid}").isNotNull()).withColumn(
            f"t_{fid}", F.when(_given(F.col(c)), F.col(f"t_{fid}")).otherwise(F.lit(-1)).cast("long")
        )
    tuples_per_call = Window.partitionBy("call_id")
    return rows.withColumn("n_tuples", F.count(F.lit(1)).over(tuples_per_call))


def by_filters_given(rows: DataFrame, tuples: DataFrame) -> DataFrame:
    """``rows`` once for each set of filters that ``tuples`` hold, with just these dimension ids as the key."""
    # The distinct sets of filters given: at most 32 values.
    masks = [r[0] for r in tuples.select("mask").distinct().collect()]
    rows = rows.withColumn("mask", F.explode(F.array(*[F.lit(m) for m in masks]).cast("array<int>")))
    part = lambda column, bit: F.when(F.col("mask").bitwiseAND(F.lit(bit)) != 0, F.col(column)).otherwise(F.lit(-1)).cast("long")
    return rows.withColumns({f"t_{column}": part(column, bit) for _, column, bit in FILTERS})


def ranked_facts(facts: DataFrame, tuples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The facts of each distinct tuple numbered in descending order, and each tuple's days.

    The first table is (seq, article_id, publication_date).  The second has
    one row per tuple with facts: their number ``n_all`` and ``days``, newest
    first, each with its date, its first ``seq``, its count and the number of
    facts of the tuple that come before it.
    """
    group = ["mask", *TUPLE]
    asked = materialize(tuples.select(*group).distinct().withColumn("tuple", F.monotonically_increasing_id()))
    keyed = by_filters_given(facts.select("article_id", "publication_date", *[fid for _, fid, _ in FILTERS]), asked)
    found = keyed.join(F.broadcast(asked) if fits_broadcast(asked) else asked, group)
    seq = assign_sequence(
        found.select("tuple", "publication_date", "article_id"),
        ["tuple", F.col("publication_date").desc_nulls_first(), F.col("article_id").asc()],
        "seq",
    )
    per_day = seq.groupBy("tuple", "publication_date").agg(F.min("seq").alias("first"), F.count(F.lit(1)).alias("cnt"))
    days = per_day.groupBy("tuple").agg(
        F.sum("cnt").alias("n_all"),
        F.min("first").alias("start"),
        F.sort_array(F.collect_list(F.struct("first", "cnt", "publication_date"))).alias("days"),
    )
    with_before = F.transform("days", lambda d: d.withField("before", d["first"] - F.col("start")))
    return seq.drop("tuple"), asked.join(days.withColumn("days", with_before), "tuple").select(*group, "n_all", "days")


def replay(star: Star, calls: DataFrame) -> DataFrame:
    """(call_id, position, article_id, url, error) for every logged call."""
    norm = normalize_calls(calls)
    errors = norm.filter(F.col("error").isNotNull()).select(
        "call_id",
        F.lit(None).cast("long").alias("position"),
        F.lit(None).cast("long").alias("article_id"),
        F.lit(None).cast("string").alias("url"),
        "error",
    )
    valid = norm.filter(F.col("error").isNull())
    # Read by several actions below: one row per call and id combination.
    tuples = materialize(call_tuples(star, valid))
    if tuples.isEmpty():
        return errors
    ranks, days = ranked_facts(star.articles, tuples)

    # The days a call can show, in its own direction; those of a date range follow one another.
    oldest_first = F.transform(F.reverse("days"), lambda d: d.withField("before", F.col("n_all") - d["before"] - d["cnt"]))
    directed = F.when(F.col("desc"), F.col("days")).otherwise(oldest_first)
    in_range = lambda d: F.col("d_start").isNull() | d["publication_date"].between(F.col("d_start"), F.col("d_end"))
    single = F.col("n_tuples") == 1
    t = tuples.join(days, ["mask", *TUPLE]).select(
        "call_id",
        "desc",
        "off",
        "lim",
        F.when(single, F.col("off")).otherwise(F.lit(0)).alias("skip"),
        (F.col("off") + F.col("lim")).alias("end"),
        F.filter(directed, in_range).alias("days"),
    )
    # Places within the range: those from ``skip`` to ``end`` are wanted.
    t = t.withColumn("base", F.get("days", F.lit(0))["before"])
    on_page = lambda d: (d["before"] - F.col("base") < F.col("end")) & (d["before"] - F.col("base") + d["cnt"] > F.col("skip"))
    t = t.withColumn("day", F.explode(F.filter("days", on_page)))
    place = F.col("day.before") - F.col("base")
    low = F.col("day.first") + F.greatest(F.col("skip") - place, F.lit(0))
    high = F.col("day.first") + F.least(F.col("end") - place, F.col("day.cnt")) - 1
    wanted = t.select("call_id", "desc", "off", "lim", "skip", F.explode(F.sequence(low, high)).alias("seq"))
    hits = wanted.join(ranks, "seq")
    # At most (tuples x (offset + limit)) rows per call.
    order = Window.partitionBy("call_id").orderBy(
        F.when(F.col("desc"), F.col("publication_date")).desc_nulls_first(),
        F.when(~F.col("desc"), F.col("publication_date")).asc_nulls_last(),
        F.col("article_id").asc(),
    )
    paged = hits.withColumn("position", (F.row_number().over(order) + F.col("skip")).cast("long")).filter(
        (F.col("position") > F.col("off")) & (F.col("position") <= F.col("off") + F.col("lim"))
    )
    urls = star.articles.select("article_id", "url")
    found = paged.select("call_id", "position", "article_id").join(urls, "article_id")
    found = found.select("call_id", "position", "article_id", "url", F.lit(None).cast("string").alias("error"))
    return found.unionByName(errors)
