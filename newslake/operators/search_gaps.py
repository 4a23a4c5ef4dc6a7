"""Matching articles with a log of searches, without ranking any article:
which searches find nothing, and which ones new articles answer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslake.operators.replay import FILTERS, TUPLE, by_filters_given, call_tuples, normalize_calls
from newslake.session import fits_broadcast, materialize
from newslake.sources.warehouse import Star

NAMES = [name for name, _, _ in FILTERS]


def match_searches(star: Star, calls: DataFrame, articles: DataFrame) -> DataFrame:
    """``call_id`` and ``article_id``, ``url`` and ``title`` of every article that passes all filters of a search.

    Searches that the search rejects or that name none of the five filters are
    left out; paging and sorting don't matter.
    """
    named = F.greatest(*[F.coalesce(F.col(name) != "", F.lit(False)) for name in NAMES])
    tuples = materialize(call_tuples(star, normalize_calls(calls).filter("error is null").filter(named)))
    keyed = by_filters_given(articles.select("article_id", "url", "title", "publication_date", *[column for _, column, _ in FILTERS]), tuples)
    hits = keyed.join(tuples.select("call_id", "mask", *TUPLE, "d_start", "d_end"), ["mask", *TUPLE])
    in_range = F.col("d_start").isNull() | F.coalesce(F.col("publication_date").between(F.col("d_start"), F.col("d_end")), F.lit(False))
    # An article has one member of each dimension, so it meets a search once.
    return hits.filter(in_range).select("call_id", "article_id", "url", "title")


def unanswered_searches(star: Star, calls: DataFrame) -> DataFrame:
    """Per combination of the five filters: its calls, those that match no article, and the articles it matches.

    Calls that the search rejects are left out.  Values count in lower case;
    NULL and empty ones are not given.  ``articles`` ignores the date ranges.

    The facts are first counted by dimension ids and day, and only these
    counts meet the combinations asked for.  A combination then needs no more
    than the days on which it has articles to answer all its date ranges.
    """
    given = {name: F.when(F.col(name) != "", F.lower(name)) for name in NAMES}
    valid = normalize_calls(calls).filter("error is null").withColumns(given)
    key = F.to_json(F.struct(*NAMES), {"ignoreNullFields": "true"})
    asked = valid.groupBy(*NAMES, "d_start", "d_end").agg(F.count("*").alias("calls")).withColumn("call_id", key)
    asked = materialize(asked)

    tuples = materialize(call_tuples(star, asked.select("call_id", *NAMES).distinct()).select("call_id", "mask", *TUPLE))
    ids = [column for _, column, _ in FILTERS]
    days = star.articles.groupBy(*ids, "publication_date").agg(F.count("*").alias("n"))
    days = by_filters_given(days, tuples)
    wanted = F.broadcast(tuples) if fits_broadcast(tuples) else tuples
    found = days.join(wanted, ["mask", *TUPLE]).groupBy("call_id").agg(
        F.sum("n").alias("articles"), F.collect_set("publication_date").alias("days")
    )
    found = F.broadcast(found) if fits_broadcast(found) else found

    ranged = F.exists("days", lambda day: day.between(F.col("d_start"), F.col("d_end")))
    answered = F.coalesce(F.when(F.col("d_start").isNull(), F.col("articles") > 0).otherwise(ranged), F.lit(False))
    counted = asked.join(found, "call_id", "left").withColumn("empty", F.when(answered, F.lit(0)).otherwise(F.col("calls")))
    return counted.groupBy(*NAMES).agg(
        F.sum("calls").alias("calls"), F.sum("empty").cast("long").alias("empty_calls"), F.coalesce(F.max("articles"), F.lit(0)).alias("articles")
    )
