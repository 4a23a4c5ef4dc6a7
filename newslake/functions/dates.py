"""Publication-date parsing as JVM-side column expressions.

Accepted forms, tried in order:

1. epoch seconds -- digits with an optional fraction -- giving their UTC date;
2. text starting ``yyyy-MM-dd`` (ISO dates and instants) -- that date;
3. ``<day> <month> <year> ...`` split on single spaces: the day may carry one
   ordinal suffix (st, nd, rd, th, er), the month is a French or English name
   or abbreviation matched by prefix after folding, the year has four digits.

Anything else, and impossible dates such as 31 February, give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from newslake.functions.text import fold, once

# Month-name prefixes (folded, lower-case) and their month numbers, French
# and English.
MONTH_PREFIXES = [
    ("jan", 1),
    ("fev", 2),
    ("feb", 2),
    ("mar", 3),
    ("avr", 4),
    ("apr", 4),
    ("mai", 5),
    ("may", 5),
    ("juin", 6),
    ("jun", 6),
    ("juil", 7),
    ("jul", 7),
    ("aou", 8),
    ("aug", 8),
    ("sep", 9),
    ("oct", 10),
    ("nov", 11),
    ("dec", 12),
]

# Patterns end with \z (end of input): Java's $ also matches before a final
# line terminator.

# Largest epoch second that is still a valid calendar date (9999-12-31).
_MAX_EPOCH_SECONDS = 253402300799

_EPOCH_RE = r"^[0-9]+(\.[0-9]+)?\z"
_ISO_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ORDINAL_RE = r"(st|nd|rd|th|er)\z"


def date_tokens(text: Column) -> Column:
    """The text split on single spaces."""
    return F.split(text, " ", -1)


def day_number(day_part: Column) -> Column:
    """Day token without one ordinal suffix, as an int when it is 1-2 digits."""
    stripped = F.regexp_replace(day_part, _ORDINAL_RE, "")
    return F.when(stripped.rlike(r"^[0-9]{1,2}\z"), stripped.cast("int"))


def _prefix_map(length: int) -> Column:
    pairs = []
    for prefix, number in MONTH_PREFIXES:
        if len(prefix) == length:
            pairs += [F.lit(prefix), F.lit(number)]
    return F.create_map(*pairs)


def month_number(month_part: Column) -> Column:
    """Month number of a French or English month token, else NULL.

    The folded token (without a trailing dot) is matched by prefix: the
    four-letter prefixes (juin, juil) first, then the three-letter ones.  Two
    map lookups keep the generated code small.
    """
    return once(
        F.regexp_replace(fold(month_part), r"\.\z", ""),
        lambda token: F.coalesce(
            F.try_element_at(_prefix_map(4), F.substring(token, 1, 4)),
            F.try_element_at(_prefix_map(3), F.substring(token, 1, 3)),
        ),
    )


def year_number(year_part: Column) -> Column:
    """Year token as an int when it is exactly four digits."""
    return F.when(year_part.rlike(r"^[0-9]{4}\z"), year_part.cast("int"))


def epoch_date(text: Column) -> Column:
    """UTC date of whole epoch seconds written as digits (fraction ignored)."""
    secs = F.regexp_extract(text, r"^([0-9]+)", 1).try_cast("bigint")
    days = F.floor(secs / F.lit(86400)).cast("int")
    return F.when(
        text.rlike(_EPOCH_RE) & (secs <= F.lit(_MAX_EPOCH_SECONDS)),
        F.date_add(F.lit("1970-01-01").cast("date"), days),
    )


def _make_date(year: Column, month: Column, day: Column) -> Column:
    text = F.concat_ws(
        "-",
        F.lpad(year.cast("string"), 4, "0"),
        F.lpad(month.cast("string"), 2, "0"),
        F.lpad(day.cast("string"), 2, "0"),
    )
    return F.try_to_date(text, "yyyy-MM-dd")


def text_date(text: Column) -> Column:
    """Date of a ``day month year`` text, NULL when any part is invalid."""

    def numbers(tokens: Column) -> Column:
        return F.struct(
            day_number(F.get(tokens, 0)).alias("d"), month_number(F.get(tokens, 1)).alias("m"), year_number(F.get(tokens, 2)).alias("y")
        )

    def date(found: Column) -> Column:
        d, m, y = found["d"], found["m"], found["y"]
        return F.when(d.isNotNull() & m.isNotNull() & y.isNotNull(), _make_date(y, m, d))

    return once(once(date_tokens(text), numbers), date)


def parse_date(text: Column) -> Column:
    """Parse a raw publication-date text into a DATE, or NULL."""
    iso = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    return (
        F.when(text.rlike(_EPOCH_RE), epoch_date(text))
        .when(text.rlike(_ISO_RE), iso)
        .otherwise(text_date(text))
    )


def date_parts(text: Column) -> dict[str, Column]:
    """The audit view of a date text: raw tokens, their numbers and the parse."""
    tokens = date_tokens(text)
    day_part, month_part, year_part = F.get(tokens, 0), F.get(tokens, 1), F.get(tokens, 2)
    return {
        "day_part": day_part,
        "month_part": month_part,
        "year_part": year_part,
        "day_no": day_number(day_part),
        "month_no": month_number(month_part),
        "year_no": year_number(year_part),
        "parsed": parse_date(text),
    }


def epoch_seconds_text(instant_text: Column) -> Column:
    """Whole epoch seconds, as decimal text, of an ISO-8601 instant.

    ``Z`` and a missing zone both mean UTC; an explicit ``+hh:mm`` offset is
    honoured.  The zone is always spelled out before parsing, so the session
    time zone never matters.  Fractions of a second are dropped.
    """
    m = F.regexp_extract(
        instant_text, r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z", 1
    )
    zone = F.regexp_extract(
        instant_text, r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z", 2
    )
    offset = F.when((zone == "") | (zone == "Z"), F.lit("+00:00")).otherwise(zone)
    text = F.concat(F.regexp_replace(m, " ", "T"), offset)
    ts = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    return F.when(m != "", F.unix_seconds(ts).cast("string"))
