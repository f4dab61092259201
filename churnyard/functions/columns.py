"""Column expressions used across the pipeline.

All of them are built-in Spark expressions, so they run inside whole-stage code generation on
the executors; none needs a Python UDF. Functions take and return ``Column`` objects and accept
a column name wherever a column is expected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feeds' date text: two-digit month, day, hour, minute, second and a four-digit year.
FEED_DATE_FORMAT = "MM-dd-yyyy HH:mm:ss"
FEED_DATE_SHAPE = r"^\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_email(c: Column | str) -> Column:
    """Unsalted SHA-1 of the UTF-8 bytes as 40 lower-case hex digits; NULL stays NULL.

    No trimming or case folding: ' a@x ' and 'A@x' hash differently from 'a@x'.
    """
    return F.sha1(_col(c).cast("binary"))


def title_case(c: Column | str) -> Column:
    """Title case one character at a time, keeping the length.

    The first character and each character right after a space take their title case; all
    others their lower case. Hyphens and apostrophes start no word. Spark's ``initcap`` lowers
    whole strings with context rules that change two letters: a capital dotted I inside a word
    would become two characters, and a capital sigma at a word end would become the final form.
    Those two are mapped to their single-character lower case first. A first character whose
    title case is longer than itself, such as a sharp s or a ligature, stays as it is.
    """
    s = _col(c)
    s = F.regexp_replace(s, "(?<=[^ ])İ", "i")
    s = F.regexp_replace(s, "(?<=[^ ])Σ", "σ")


    def title(word: Column) -> Column:
        first = F.substring(word, 1, 1)
        return F.concat(F.when(F.length(F.initcap(first)) == 1, F.initcap(first)).otherwise(first), F.lower(F.substr(word, F.lit(2))))

    return F.array_join(F.transform(F.split(s, " ", -1), title), " ")


def parse_feed_timestamp(c: Column | str) -> Column:
    """Read ``MM-dd-yyyy HH:mm:ss`` text as a UTC timestamp; anything else gives NULL.

    The shape test rejects one-digit fields and longer years before parsing, and the parser
    rejects dates that do not exist (day 30 of February); no error is raised.
    """
    s = _col(c)
    return F.when(s.rlike(FEED_DATE_SHAPE), F.try_to_timestamp(s, F.lit(FEED_DATE_FORMAT)))


def format_feed_timestamp(c: Column | str) -> Column:
    """Render a timestamp as the feeds' date text in the session zone, dropping fractions."""
    return F.date_format(_col(c), FEED_DATE_FORMAT)


def to_int(c: Column | str) -> Column:
    """Truncate toward zero to int (2.7 -> 2, -2.7 -> -2); values beyond int range give NULL."""
    return _col(c).try_cast("double").try_cast("int")


def flag_to_int(c: Column | str) -> Column:
    """true -> 1, false -> 0, NULL -> NULL."""
    return _col(c).cast("int")


def days_since(c: Column | str, as_of: dt.datetime | dt.date | Column) -> Column:
    """Calendar days from the session-zone date of a timestamp to the date of ``as_of``.

    Any time on the day before ``as_of`` gives 1; a later date gives a negative number.
    """
    day = as_of.date() if isinstance(as_of, dt.datetime) else as_of
    return F.datediff(day if isinstance(day, Column) else F.lit(day), F.to_date(_col(c)))


def calendar_parts(c: Column | str) -> dict[str, Column]:
    """Year, month, day of month, hour and minute of a timestamp, as the landing partitions."""
    ts = _col(c)
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "hour": F.hour(ts),
        "minute": F.minute(ts),
    }


def mask_url_host(c: Column | str, base: str) -> Column:
    """Replace every ``http://`` or ``https://`` and the text up to the next '/' with ``base``.

    A URL with no '/' after its scheme is unchanged. Applying it twice equals applying it once.
    """
    return F.regexp_replace(_col(c), "https?://[^/]*/", base.replace("\\", "\\\\").replace("$", "\\$"))


def scale_round(c: Column | str, scale: float, offset: float) -> Column:
    """``c * scale + offset`` rounded to a whole number, halves away from zero, as a double."""
    return F.round(_col(c).cast("double") * F.lit(scale) + F.lit(offset), 0).cast("double")


def unit_draw(key: Column | str, seed: int, purpose: str) -> Column:
    """A repeatable uniform number in [0, 1) per key.

    It is the first 8 hex digits of the MD5 of the UTF-8 text ``'{seed}:{purpose}:{key}'`` read
    as an unsigned integer and divided by 2^32. It depends on the key only, so it is stable under
    retries, repartitioning and row order. A NULL key gives NULL.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:{purpose}:"), _col(key)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long").cast("double") / F.lit(4294967296.0)


def draw_below(key: Column | str, seed: int, purpose: str, percent: Column | float) -> Column:
    """True when ``100 * u < percent`` for the repeatable draw ``u`` of the key."""
    p = percent if isinstance(percent, Column) else F.lit(float(percent))
    return (F.lit(100.0) * unit_draw(key, seed, purpose)) < p
