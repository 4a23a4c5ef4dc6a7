"""Search jobs over the star of the whole history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newslake.operators import search as S
from newslake.plans.star import build_star
from newslake.session import run_folder
from newslake.sources.warehouse import Star

# The flagship request: the ten latest French-language articles about Benin in 2024.
FLAGSHIP = S.SearchArgs(country="BJ", lang="fr", start_date="2024-01-01", end_date="2024-12-31")


def full_star(spark: SparkSession, data_dir: str) -> Star:
    return build_star(spark, data_dir).star


def join_star(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = S.join_star(full_star(spark, data_dir))
    return joined.select(
        "article_id",
        "author_name",
        "author_url",
        "category_name",
        "country_name",
        "country_code",
        "lang_name",
        "lang_code",
        "source_name",
        "publication_date",
        "title",
    )


def nest_article(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = S.join_star(full_star(spark, data_dir))
    return joined.select(*S.nest_article(joined))


def filter_country(spark: SparkSession, data_dir: str, value: str = "bj") -> DataFrame:
    star = full_star(spark, data_dir)
    return S.filter_country(star, star.articles, value).select("article_id", "country_id")


def filter_language(spark: SparkSession, data_dir: str, value: str = "FR") -> DataFrame:
    star = full_star(spark, data_dir)
    return S.filter_language(star, star.articles, value).select("article_id", "lang_id")


def filter_by_name(
    spark: SparkSession, data_dir: str, category: str = "Politics", author: str = "RÉDACTION", source: str | None = None
) -> DataFrame:
    star = full_star(spark, data_dir)
    return S.filter_by_name(star, star.articles, category, author, source).select(
        "article_id", "category_id", "author_id"
    )


def filter_date_range(spark: SparkSession, data_dir: str, start: str = "2024-02-01", end: str = "2024-02-29") -> DataFrame:
    star = full_star(spark, data_dir)
    return S.filter_date_range(star.articles, start, end).select("article_id", "publication_date")


def order_articles(spark: SparkSession, data_dir: str, order_by: str = "publication_date", order: str = "desc") -> DataFrame:
    star = full_star(spark, data_dir)
    # Numbering stores its rows: leave the texts out.
    facts = star.articles.select("article_id", "publication_date")
    return S.order_articles(facts, order_by, order).select("position", "article_id", "publication_date")


def paginate_articles(spark: SparkSession, data_dir: str, limit: int = 10, offset: int = 20) -> DataFrame:
    star = full_star(spark, data_dir)
    return S.paginate(star.articles, "desc", limit, offset).select("position", "article_id", "publication_date")


def search_articles(spark: SparkSession, data_dir: str, args: S.SearchArgs = FLAGSHIP) -> DataFrame:
    """Flagship: the ten latest French-language articles about Benin in 2024, nested."""
    return S.search_articles(full_star(spark, data_dir), args)


def search_warehouse(spark: SparkSession, root: str, args: S.SearchArgs = FLAGSHIP) -> DataFrame:
    """Search a stored star (as written by the backfill or hourly loads)."""
    from newslake.sources.warehouse import read_star_for_search

    return S.search_articles(read_star_for_search(spark, root), args)


def export_articles_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship results as JSON objects with explicit nulls, also written as JSON lines."""
    out = S.export_json(search_articles(spark, data_dir))
    out.orderBy("position").select("json").coalesce(1).write.mode("overwrite").text(run_folder(spark, "export"))
    return out


def replay_search_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged search call answered against the full star: its page or its error."""
    from newslake.operators.replay import replay
    from newslake.sources.tables import read_table

    return replay(full_star(spark, data_dir), read_table(spark, data_dir, "search_calls"))
