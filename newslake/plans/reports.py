"""Reports over the star: what the feeds cover and what is current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslake.functions.text import fold
from newslake.operators import search_gaps
from newslake.plans.star import build_star
from newslake.sources.tables import read_table


def search_by_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles per source and country, to see which outlets cover which country.

    Articles are counted by id first, so only one row per pair meets the
    dimensions; the NULL source and the NULL country count as members.
    """
    star = build_star(spark, data_dir).star
    pairs = star.articles.groupBy("source_id", "country_id").agg(F.count("*").alias("articles"))
    named = pairs.join(star.sources, "source_id", "left").join(star.countries, "country_id", "left")
    # Two members of one name would be one line of the report.
    return named.groupBy("source_name", "country_name", "country_code").agg(F.sum("articles").alias("articles"))


def current_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article loaded last for each URL, with its number of versions and their countries."""
    star = build_star(spark, data_dir).star
    latest = F.max_by(F.struct("article_id", "title", "publication_date", "description"), "article_id")
    rows = star.articles.filter("url is not null").select("url", "article_id", "title", "publication_date", "description", "country_id")
    coded = rows.join(star.countries.select("country_id", "country_code"), "country_id", "left")
    found = coded.groupBy("url").agg(latest.alias("a"), F.count("*").alias("versions"), F.collect_set("country_code").alias("codes"))
    return found.select("url", "a.*", "versions", F.array_sort("codes").alias("country_codes"))


def unanswered_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """What users search for and the star cannot answer, per combination of filters."""
    return search_gaps.unanswered_searches(build_star(spark, data_dir).star, read_table(spark, data_dir, "search_calls"))


def trending_words(
    spark: SparkSession,
    data_dir: str,
    week: tuple[str, str] = ("2024-03-25", "2024-03-31"),
    earlier: tuple[str, str] = ("2024-02-26", "2024-03-24"),
    top: int = 10,
) -> DataFrame:
    """The title words of each country whose articles grew most in a week, against an earlier period.

    A word counts once for each article; growth is (articles + 1) / (earlier
    articles + 1).  Both periods include their last day.
    """
    star = build_star(spark, data_dir).star
    within = lambda period: F.col("publication_date").between(*[F.lit(day).cast("date") for day in period])
    titles = star.articles.filter(within(week) | within(earlier))
    found = F.array_distinct(F.regexp_extract_all(fold(F.col("title")), F.lit(r"([\p{L}\p{M}]+)"), F.lit(1)))
    words = titles.select("country_id", within(week).alias("recent"), F.explode(found).alias("word"))
    counts = words.groupBy("country_id", "word").agg(F.count_if("recent").alias("articles"), F.count_if(~F.col("recent")).alias("earlier_articles"))
    grown = counts.filter("articles > 0").withColumn("growth", (F.col("articles") + 1) / (F.col("earlier_articles") + 1))
    best = Window.partitionBy("country_id").orderBy(F.desc("growth"), F.desc("articles"), "word")
    ranked = grown.withColumn("position", F.row_number().over(best)).filter(F.col("position") <= top)
    coded = ranked.join(star.countries, "country_id")
    return coded.select("country_code", "position", "word", "articles", "earlier_articles", "growth")
