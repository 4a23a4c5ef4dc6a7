"""Loading cleaned rows into the star, set-based.

One function, ``load_rows``, loads any number of cleaned hours into a star:
the hourly job passes one hour, a backfill passes the whole history.  The
result equals loading the hours one after another in ascending order:

* a row is checked (``validate``) and rejected rows create nothing;
* authors, sources and categories are get-or-create on their natural keys
  (exact, NULL equal to NULL); a member new to the star is numbered in the
  hour that first uses it, by its natural key;
* a fact is new when its thirteen identity columns match no stored fact; it
  is numbered in the first hour that carries it, in a fixed order.

Closed dimensions (country, language, extractor) are tiny and size-checked;
they resolve through literal maps, without a join.  Open dimensions are
joined: broadcast when their row count is proven small, otherwise a shuffle
join in which the hot all-NULL key (no author, no source) is split off and
resolved by a literal.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslake.operators.clean import RAW_DIGEST
from newslake.operators.ids import assign_sequence
from newslake.session import bounded_rows, fits_broadcast, materialize, stored_copy
from newslake.sources.warehouse import Star

MAX_NAME_CHARS = 100

# Order in which new facts of one hour are numbered: article fields, then
# the dimension members by natural key.
FACT_ORDER = [
    "url",
    "title",
    "publication_date",
    "description",
    "content_preview",
    "content",
    "img_url",
    "author_name",
    "author_url",
    "category_name",
    "country_name",
    "lang_code",
    "extractor_name",
    "source_name",
]

# The natural identity of a fact (dimension members by natural key).
NATURAL_IDENTITY = FACT_ORDER

ID_IDENTITY = [
    "author_id",
    "category_id",
    "extractor_id",
    "country_id",
    "source_id",
    "lang_id",
    "publication_date",
    "title",
    "description",
    "img_url",
    "url",
    "content_preview",
    "content",
]

FIRST_BATCH = ["first_batch_date", "first_batch_hour"]


def fact_digest() -> Column:
    """SHA-256 over the thirteen identity columns; NULL equals NULL and differs from empty text."""
    return F.unhex(F.sha2(F.to_json(F.struct(*ID_IDENTITY), {"ignoreNullFields": "true"}), 256))


def null_safe_on(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]) -> Column:
    return reduce(lambda a, b: a & b, [left[l].eqNullSafe(right[r]) for l, r in pairs])


# --------------------------------------------------------------------------
# Closed dimensions.


@dataclass
class ClosedKeys:
    """Ids of the closed dimensions by name or code.

    A dimension small enough is a literal map (``maps``), so resolving it costs
    no join; a larger one is joined (``tables``).  A NULL country is the
    dimension's NULL member.
    """

    maps: dict[str, dict]
    tables: dict[str, DataFrame]
    null_country_id: int | None

    @classmethod
    def of(cls, star: Star) -> "ClosedKeys":
        members = {
            "country_id": star.countries.select(F.col("country_name").alias("key"), F.col("country_id").alias("id")),
            "lang_id": star.languages.select(F.col("lang_code").alias("key"), F.col("lang_id").alias("id")),
            "extractor_id": star.extractors.select(F.col("extractor_name").alias("key"), F.col("extractor_id").alias("id")),
        }
        null_country = members["country_id"].filter("key is null").select("id").first()
        maps, tables = {}, {}
        for name, df in members.items():
            named = df.filter("key is not null")
            rows = bounded_rows(named)
            if rows is None:
                tables[name] = named
            else:
                maps[name] = {r["key"]: r["id"] for r in rows}
        return cls(maps, tables, null_country[0] if null_country else None)

    def resolve(self, df: DataFrame, country: str, lang: str, extractor: str) -> DataFrame:
        """Add ``country_id``, ``lang_id`` and ``extractor_id``, NULL where unknown."""
        for name, col in (("country_id", country), ("lang_id", lang), ("extractor_id", extractor)):
            if name in self.tables:
                keyed = self.tables[name].select(F.col("key").alias("__key"), F.col("id").alias(name))
                df = df.join(keyed, F.col(col) == F.col("__key"), "left").drop("__key")
            elif self.maps[name]:
                pairs = [x for k, v in self.maps[name].items() for x in (F.lit(k), F.lit(int(v)).cast("long"))]
                df = df.withColumn(name, F.try_element_at(F.create_map(*pairs), F.col(col)))
            else:
                df = df.withColumn(name, F.lit(None).cast("long"))
        null_id = F.lit(self.null_country_id).cast("long")
        return df.withColumn("country_id", F.when(F.col(country).isNull(), null_id).otherwise(F.col("country_id")))


# --------------------------------------------------------------------------
# Validation.

REASONS = [
    "unknown_country",
    "unknown_language",
    "unknown_extractor",
    "author_too_long",
    "category_too_long",
    "source_too_long",
]


def rejection_reasons() -> Column:
    """Array of the constraint failures of a cleaned row with resolved keys, in a fixed order."""
    checks = [
        (F.col("country").isNotNull() & F.col("country_id").isNull(), "unknown_country"),
        (F.col("lang_id").isNull(), "unknown_language"),
        (F.col("extractor_id").isNull(), "unknown_extractor"),
        (F.coalesce(F.char_length("author_name") > MAX_NAME_CHARS, F.lit(False)), "author_too_long"),
        (F.coalesce(F.char_length("category") > MAX_NAME_CHARS, F.lit(False)), "category_too_long"),
        (F.coalesce(F.char_length("source") > MAX_NAME_CHARS, F.lit(False)), "source_too_long"),
    ]
    return F.array_compact(F.array(*[F.when(c, F.lit(name)) for c, name in checks]))


def validate(clean: DataFrame, keys: ClosedKeys) -> DataFrame:
    """Add ``reasons``: empty for rows the star accepts."""
    resolved = keys.resolve(clean, "country", "lang", "extractor")
    return resolved.select(*clean.columns, rejection_reasons().alias("reasons"))


# --------------------------------------------------------------------------
# Open dimensions: get-or-create.


# Hours a day's number leaves room for, and the day that stands for no date.
HOUR_RANGE = 2**20
NO_DAY = -(2**31)


# Bitmaps of 32,768 rows each that are sent to every task; more are joined by shuffle.
MAX_BITMAPS = 8192

# Rows, with their texts, that one task sorts: they fit in its memory.
SORTED_ROWS = 200_000


def _hour_number() -> Column:
    """Day and hour of a row's batch as one number."""
    day = F.coalesce(F.unix_date("batch_date"), F.lit(NO_DAY)).cast("long")
    return day * HOUR_RANGE + F.coalesce(F.col("batch_hour"), F.lit(-1)) + 1


def _first_batch(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key with the earliest (batch_date, batch_hour) that carries it.

    A partial aggregate runs map-side, so a hot key (e.g. no author) is
    combined before the shuffle.  Day and hour are compared as one number,
    which Spark aggregates by hashing; a struct would have all rows sorted.
    """
    first = df.withColumn("__hour", _hour_number()).groupBy(*keys).agg(F.min("__hour").alias("__first"))
    day = F.shiftright("__first", 20).cast("int")
    hour = F.col("__first").bitwiseAND(F.lit(HOUR_RANGE - 1)).cast("int") - 1
    return first.withColumns(
        {
            "first_batch_date": F.when(day != NO_DAY, F.date_from_unix_date(day)),
            "first_batch_hour": F.when(hour >= 0, hour),
        }
    ).drop("__first")


def new_members(
    accepted: DataFrame,
    existing: DataFrame,
    id_col: str,
    pairs: list[tuple[str, str]],
    highest: int | None = None,
) -> DataFrame:
    """Members used by ``accepted`` that ``existing`` lacks, numbered after ``highest`` or else its max id.

    ``pairs`` maps row columns to dimension columns.  New members are ordered
    by their first hour, then by natural key (NULL first).
    """
    row_cols = [p[0] for p in pairs]
    dim_cols = [p[1] for p in pairs]
    used = _first_batch(accepted.select(*row_cols, "batch_date", "batch_hour"), row_cols)
    used = used.select(*[F.col(r).alias(d) for r, d in pairs], *FIRST_BATCH)
    known = existing.select(*dim_cols)
    fresh = used.alias("u").join(
        known.alias("k"),
        reduce(lambda a, b: a & b, [F.col(f"u.{c}").eqNullSafe(F.col(f"k.{c}")) for c in dim_cols]),
        "left_anti",
    )
    return assign_sequence(fresh, FIRST_BATCH + dim_cols, id_col, _next_id(existing, id_col, highest))


def _next_id(stored: DataFrame, id_col: str, highest: int | None) -> int:
    if highest is None:
        highest = stored.agg(F.max(id_col)).first()[0] or 0
    return highest + 1


def attach_id(
    rows: DataFrame,
    dim: DataFrame,
    id_col: str,
    pairs: list[tuple[str, str]],
) -> DataFrame:
    """Left-join ``dim``'s id onto ``rows`` on null-safe equality of the key pairs."""
    dim_cols = [p[1] for p in pairs]
    d = dim.select(id_col, *[F.col(dc).alias(f"__d_{dc}") for dc in dim_cols])
    on = [(r, f"__d_{dc}") for r, dc in pairs]
    if fits_broadcast(d):
        joined = rows.join(F.broadcast(d), null_safe_on(rows, d, on), "left")
        return joined.drop(*[f"__d_{dc}" for dc in dim_cols])
    # Large dimension: the all-NULL key is hot; resolve it by literal and
    # shuffle-join the rest.
    all_null_row = reduce(lambda a, b: a & b, [F.col(r).isNull() for r, _ in pairs])
    all_null_dim = reduce(lambda a, b: a & b, [F.col(f"__d_{dc}").isNull() for dc in dim_cols])
    null_member = d.filter(all_null_dim).select(id_col).first()
    hot = rows.filter(all_null_row).withColumn(
        id_col, F.lit(null_member[0] if null_member else None).cast("long")
    )
    rest_rows = rows.filter(~all_null_row)
    rest_dim = d.filter(~all_null_dim)
    rest = rest_rows.join(rest_dim, null_safe_on(rest_rows, rest_dim, on), "left").drop(
        *[f"__d_{dc}" for dc in dim_cols]
    )
    return hot.unionByName(rest)


# --------------------------------------------------------------------------
# Facts.


def keyed_rows(accepted: DataFrame, star: Star, keys: ClosedKeys) -> DataFrame:
    """Accepted rows with the six dimension ids and their natural names."""
    df = accepted.select(
        "row",
        "batch_date",
        "batch_hour",
        "url",
        "title",
        "publication_date",
        "description",
        "content_preview",
        "content",
        F.col("image_url").alias("img_url"),
        "author_name",
        "author_url",
        F.col("category").alias("category_name"),
        F.col("country").alias("country_name"),
        F.col("lang").alias("lang_code"),
        F.col("extractor").alias("extractor_name"),
        F.col("source").alias("source_name"),
    )
    return keys.resolve(df, "country_name", "lang_code", "extractor_name")


def identities(keyed: DataFrame) -> DataFrame:
    """One row per natural fact identity, taken from the first hour carrying it.

    ``keyed`` numbers its rows in ``row``.  Only digests are grouped.  Bitmaps
    mark the rows chosen and go to where the texts lie, so no text moves.
    """
    identity = F.unhex(F.sha2(F.to_json(F.struct(*NATURAL_IDENTITY), {"ignoreNullFields": "true"}), 256))
    # Hour and row as one number, which Spark aggregates by hashing.
    rows = F.lit(Decimal(2**63))
    place = _hour_number().cast("decimal(18,0)") * rows + F.col("row")
    chosen = keyed.select(identity.alias("identity"), place.alias("place")).groupBy("identity").agg(F.min("place").alias("place"))
    chosen = chosen.select(F.pmod("place", rows).cast("long").alias("row"))
    bitmaps = chosen.groupBy(F.bitmap_bucket_number("row").alias("__bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("row")).alias("__chosen"))
    bitmaps = materialize(bitmaps)
    bit = F.bitmap_bit_position("row").cast("int")
    byte = F.conv(F.hex(F.substring("__chosen", F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
    marked = keyed.withColumn("__bucket", F.bitmap_bucket_number("row")).join(
        F.broadcast(bitmaps) if fits_broadcast(bitmaps, MAX_BITMAPS) else bitmaps, "__bucket"
    )
    first = marked.filter(F.getbit(byte, bit.bitwiseAND(F.lit(7))) == 1)
    return first.withColumnsRenamed({"batch_date": "first_batch_date", "batch_hour": "first_batch_hour"}).drop("row", "__bucket", "__chosen")


@dataclass
class LoadResult:
    star: Star
    new_authors: DataFrame
    new_sources: DataFrame
    new_categories: DataFrame
    new_facts: DataFrame
    rejected: DataFrame
    hours: DataFrame


def load_rows(star: Star, clean: DataFrame, stored_facts: DataFrame | None = None) -> LoadResult:
    """Load cleaned rows (with ``batch_date``, ``batch_hour``) into ``star``.

    ``stored_facts`` may restrict the duplicate check to the stored facts that
    can match (e.g. the batch's publication months); it defaults to all.
    Returns the new members, the new facts (article columns) and the rejected
    rows with their reasons, plus the hours loaded and the star with all of them
    appended.

    ``clean`` may hold equal rows if they carry a ``raw_digest``.  Accepted ones
    become one fact anyway, so only rejected ones are compared.
    """
    keys = ClosedKeys.of(star)
    checked = validate(clean, keys)
    if RAW_DIGEST in clean.columns:
        checked = checked.withColumn(RAW_DIGEST, F.when(F.size("reasons") > 0, F.col(RAW_DIGEST)))
    # The batch is read by several actions below: store it once, with its rows numbered.
    checked = stored_copy(checked.withColumn("row", F.monotonically_increasing_id()))
    rejected = checked.filter(F.size("reasons") > 0).drop("row")
    if RAW_DIGEST in clean.columns:
        rejected = rejected.distinct().drop(RAW_DIGEST)
    accepted = checked.filter(F.size("reasons") == 0).drop("reasons", RAW_DIGEST)

    authors = new_members(
        accepted,
        star.authors,
        "author_id",
        [("author_name", "author_name"), ("author_url", "author_url")],
        star.highest.get("author"),
    )
    sources = new_members(accepted, star.sources, "source_id", [("source", "source_name")], star.highest.get("source"))
    categories = new_members(
        accepted, star.categories, "category_id", [("category", "category_name")], star.highest.get("category")
    )

    all_authors = star.authors.unionByName(authors.select(*star.authors.columns))
    all_sources = star.sources.unionByName(sources.select(*star.sources.columns))
    all_categories = star.categories.unionByName(categories.select(*star.categories.columns))

    ident = identities(keyed_rows(accepted, star, keys))
    ident = attach_id(ident, all_authors, "author_id", [("author_name", "author_name"), ("author_url", "author_url")])
    ident = attach_id(ident, all_sources, "source_id", [("source_name", "source_name")])
    ident = attach_id(ident, all_categories, "category_id", [("category_name", "category_name")])

    stored = star.articles if stored_facts is None else stored_facts
    # Digests are compared, so no stored text moves.
    known = stored.select("digest" if "digest" in stored.columns else fact_digest().alias("digest"))
    fresh = ident.withColumn("digest", fact_digest()).join(known, "digest", "left_anti")
    start = _next_id(star.articles, "article_id", star.highest.get("article"))
    tasks = max(int(clean.sparkSession.conf.get("spark.sql.shuffle.partitions")), checked.count() // SORTED_ROWS)
    numbered = assign_sequence(fresh, FIRST_BATCH + FACT_ORDER, "article_id", start, tasks)
    facts = numbered.select(
        "article_id",
        "author_id",
        "category_id",
        "extractor_id",
        "country_id",
        "source_id",
        "lang_id",
        "publication_date",
        "title",
        "description",
        "img_url",
        "url",
        "content_preview",
        "content",
        "digest",
        *FIRST_BATCH,
        *[c for c in FACT_ORDER if c not in ("url", "title", "publication_date", "description", "content_preview", "content", "img_url")],
    )
    new_star = (
        star.with_table("author", all_authors)
        .with_table("source", all_sources)
        .with_table("category", all_categories)
        .with_table("article", star.articles.unionByName(facts.select(*star.articles.columns)))
    )
    hours = checked.select("batch_date", "batch_hour").distinct()
    return LoadResult(new_star, authors, sources, categories, facts, rejected, hours)
