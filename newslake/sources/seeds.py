"""Seeding the closed dimensions from the lines of their CSV files.

Each dimension file has a header line and one member per later line; member
ids follow line order from 1.  Lines are parsed with ``from_csv`` (double
quotes), an empty field is NULL, and the text ``NA`` stays a code.  An empty
last line is a member too: the category with a NULL name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names of each seeded table, by dimension.
DIMENSION_COLUMNS = {
    "country": {"id": "country_id", "name": "country_name", "code": "country_code"},
    "language": {"id": "lang_id", "name": "lang_name", "code": "lang_code"},
    "category": {"id": "category_id", "name": "category_name"},
    "extractor": {
        "id": "extractor_id",
        "name": "extractor_name",
        "url": "extractor_url",
        "description": "extractor_description",
    },
}


def lines_from_files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """(dimension, line_no, line) from whole CSV files, keeping line order and blank lines.

    Only the final line terminator is discarded, so a blank last line stays a
    member.
    """
    frames = []
    for dim, path in paths.items():
        text = spark.read.text(path, wholetext=True)
        body = F.regexp_replace(F.col("value"), r"\r?\n\z", "")
        frames.append(
            text.select(F.posexplode(F.split(body, r"\r?\n", -1)).alias("pos", "line")).select(
                F.lit(dim).alias("dimension"), (F.col("pos") + 1).cast("int").alias("line_no"), "line"
            )
        )
    out = spark.createDataFrame([], "dimension string, line_no int, line string")
    for f in frames:
        out = out.unionByName(f)
    return out


def parse_seed_lines(dimension_files: DataFrame) -> DataFrame:
    """All members of the four seeded dimensions as (dimension, member_id, name, code, url).

    Header lines name the fields; they are four short rows, read on the driver.
    """
    lines = dimension_files.dropDuplicates(["dimension", "line_no"])
    headers = {
        r["dimension"]: [h.strip() for h in r["line"].split(",")]
        for r in lines.filter(F.col("line_no") == 1).select("dimension", "line").collect()
    }
    frames = []
    for dim, fields in headers.items():
        if dim not in DIMENSION_COLUMNS:
            continue
        ddl = ", ".join(f"`f{i}` STRING" for i in range(len(fields)))
        parsed = F.from_csv(F.col("line"), ddl, {"quote": '"', "escape": '"', "nullValue": "", "mode": "PERMISSIVE"})
        cols = DIMENSION_COLUMNS[dim]

        def field(role, parsed=parsed, cols=cols, fields=fields):
            name = cols.get(role)
            if name is None or name not in fields:
                return F.lit(None).cast("string")
            return parsed[f"f{fields.index(name)}"]

        frames.append(
            lines.filter((F.col("dimension") == dim) & (F.col("line_no") > 1)).select(
                F.lit(dim).alias("dimension"),
                (F.col("line_no") - 1).cast("long").alias("member_id"),
                field("name").alias("name"),
                field("code").alias("code"),
                field("url").alias("url"),
            )
        )
    out = lines.sparkSession.createDataFrame([], "dimension string, member_id long, name string, code string, url string")
    for f in frames:
        out = out.unionByName(f)
    return out


@dataclass
class SeedDimensions:
    countries: DataFrame
    languages: DataFrame
    categories: DataFrame
    extractors: DataFrame


def seed_dimensions(spark: SparkSession, dimension_files: DataFrame) -> SeedDimensions:
    """The four closed or seeded dimension tables, typed as in the star."""
    members = parse_seed_lines(dimension_files)

    def of(dim):
        return members.filter(F.col("dimension") == dim)

    countries = of("country").select(
        F.col("member_id").alias("country_id"),
        F.col("name").alias("country_name"),
        F.col("code").alias("country_code"),
    )
    languages = of("language").select(
        F.col("member_id").alias("lang_id"),
        F.col("name").alias("lang_name"),
        F.col("code").alias("lang_code"),
    )
    categories = of("category").select(
        F.col("member_id").alias("category_id"),
        F.col("name").alias("category_name"),
        F.lit(None).cast("date").alias("first_batch_date"),
        F.lit(None).cast("int").alias("first_batch_hour"),
    )
    extractors = of("extractor").select(
        F.col("member_id").alias("extractor_id"),
        F.col("name").alias("extractor_name"),
        F.lit(None).cast("string").alias("extractor_description"),
        F.col("url").alias("extractor_url"),
    )
    return SeedDimensions(countries, languages, categories, extractors)
